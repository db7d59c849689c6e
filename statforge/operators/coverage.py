"""Notice layout changes of the site: which elements that the page readers need are still there, day by day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statforge.functions.table_functions import register
from statforge.plans.staging import stage
from statforge.sources.pages import fetches, to_parse

#: What the readers of each kind of page look for.
SELECTORS = {
    "results": [
        ".results-all", ".results-sublist", ".standard-headline", ".result-con a.a-reset", ".team", ".result-score span",
        ".event-name", ".pagination-data",
    ],
    "match": [
        ".timeAndEvent .date", ".timeAndEvent .time", ".timeAndEvent .text-ellipsis", ".timeAndEvent .preposition + a",
        ".veto-box .standard-box", ".lineups .lineup", ".flagAlign .text-ellipsis", ".mapholder", ".mapname", ".results-team-score",
        ".matchstats", "table.totalstats", "table.ctstats", "table.tstats", ".player-nick", ".kd", ".adr", ".kast", "td.rating",
    ],
    "team_stats": ["table.stats-table", "img.flag"],
    "player_stats": ["table.stats-table", "img.flag"],
}

# A page's elements are numbered from 0 for each selector, so the last number tells how many there are, also where a page
# landed twice. Each task then sends one row for a page and selector, not one for every element.
ELEMENTS = """
SELECT kind, day, page_id, e.selector, CAST(max(e.pos) + 1 AS BIGINT) AS elements
FROM {pages} JOIN {wanted} USING (kind), LATERAL page_elements(html, selectors) e
GROUP BY kind, day, page_id, e.selector
"""


def selector_coverage(landed: DataFrame, selectors: dict[str, list[str]] = SELECTORS) -> DataFrame:
    """Per kind, selector and day of fetching: usable pages, pages where it matches anything, and all elements it matches."""
    spark = landed.sparkSession
    register(spark)
    # Sent to where the pages are read: dealing pages by kind would put nearly all of them into one task.
    wanted = F.broadcast(spark.createDataFrame(list(selectors.items()), "kind string, selectors array<string>"))
    pages = to_parse(landed, *selectors).withColumn("day", F.to_date("fetched_at"))
    per_page = spark.sql(ELEMENTS, pages=pages.select("page_id", "kind", "day", "html"), wanted=wanted)
    per_day = stage(per_page.groupBy("kind", "day", "selector").agg(F.count("*").alias("found"), F.sum("elements").alias("elements")), "coverage")
    days = fetches(pages).groupBy("kind", "day").agg(F.count("*").alias("pages"))
    every = days.join(wanted, "kind").select("kind", "day", "pages", F.explode("selectors").alias("selector"))
    none = F.lit(0).cast("long")
    return every.join(per_day, ["kind", "day", "selector"], "left").select(
        "kind", "selector", "day", "pages", F.coalesce("found", none).alias("found"), F.coalesce("elements", none).alias("elements")
    )
