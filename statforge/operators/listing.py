"""Results listing pages: listed matches, announced totals and the counted page prefix.

A year's results are listed newest first, 100 per page at offsets 0, 100, ...;
a crawl run reads pages until the first missing, failed or empty one. The
functions here turn the extracted listing into typed rows and decide which
pages of each (crawl_run, year) count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statforge.config import PAGE_SIZE
from statforge.functions.text import (
    absolute_url,
    empty_to_null,
    listing_date,
    match_id_of,
    to_int,
    to_long,
)
from statforge.operators.extract import extract_results
from statforge.sources.pages import fetches, latest_fetch, to_parse

META = ["crawl_run", "year", "page_offset"]


def extract_listing(landed: DataFrame) -> DataFrame:
    """Usable results pages, parsed once: (page_id, crawl_run, year, page_offset, pagination, blocks, rows)."""
    return extract_results(to_parse(landed, "results"), keep=META).dropDuplicates(["page_id"])


def listing_rows(extracted: DataFrame, with_event_text: bool = False) -> DataFrame:
    """One typed row per listed match; rows without two teams, two integer scores, a dated block or an id drop out."""
    r = extracted.select("page_id", *META, "blocks", F.inline("rows"))
    heading = F.get(F.col("blocks"), F.col("block"))["heading"]
    r = r.select(
        "page_id", *META, "pos",
        listing_date(heading).alias("date"),
        F.get("teams", 0).alias("team1"),
        to_int(F.get("scores", 0)).alias("score1"),
        F.get("teams", 1).alias("team2"),
        to_int(F.get("scores", 1)).alias("score2"),
        empty_to_null("event").alias("event"),
        absolute_url("href").alias("match_url"),
        match_id_of("href").alias("match_id"),
        (F.size("teams") >= 2).alias("_two_teams"),
        (F.size("scores") >= 2).alias("_two_scores"),
    )
    ok = (
        F.col("_two_teams") & F.col("_two_scores") & F.col("score1").isNotNull() & F.col("score2").isNotNull()
        & F.col("date").isNotNull() & F.col("match_id").isNotNull() & (F.col("match_id") != 0)
    )
    return r.where(ok).drop("_two_teams", "_two_scores")


def listing_quarantine(extracted: DataFrame) -> DataFrame:
    """Listing blocks left out because their heading is missing or is no date; the rest of the page is kept."""
    b = extracted.select("page_id", *META, F.inline("blocks"))
    return b.where(listing_date("heading").isNull()).withColumn(
        "reason", F.when(F.col("heading").isNull(), "no_heading").otherwise("heading_not_a_date")
    )


def page_counts(extracted: DataFrame) -> DataFrame:
    """Announced result total of each page and the number of 100-row pages it implies."""
    p = F.col("pagination")
    text = F.regexp_replace(p["text"], ",", "")
    after_of = F.regexp_extract(text, r"(?i)of\s+([0-9]+)", 1)
    first = F.regexp_extract(text, r"([0-9]+)", 1)
    n = F.coalesce(
        to_long(p["data_total"]), to_long(p["data_pages"]), to_long(after_of), to_long(first)
    )
    return extracted.select(
        "page_id", "year", "page_offset",
        n.alias("total_results"),
        F.ceil(n / F.lit(PAGE_SIZE)).cast("bigint").alias("total_pages"),
    )


def listing_prefix(landed: DataFrame, rows: DataFrame) -> DataFrame:
    """Per (crawl_run, year): pages at offsets 0, 100, ... before the first one that is missing, unusable or empty.

    The latest fetch of each offset decides. Groups hold one row per page (no
    html), so the ordering window is small; the prefix is where offset equals
    100 times its rank.
    """
    results = fetches(landed.where(F.col("kind") == "results"))
    latest = latest_fetch(results, ["crawl_run", "year", "page_offset"])
    listed = rows.groupBy("page_id").agg(F.count(F.lit(1)).alias("_n"))
    status = results.select("page_id", "status")
    present = (
        latest.join(status, "page_id")
        .join(listed, "page_id")
        .where((F.col("status") == "ok") & (F.col("_n") > 0) & (F.col("page_offset") % PAGE_SIZE == 0))
    )
    w = Window.partitionBy("crawl_run", "year").orderBy("page_offset")
    return (
        present.withColumn("_k", F.row_number().over(w) - 1)
        .where(F.col("page_offset") == F.col("_k") * PAGE_SIZE)
        .select("crawl_run", "year", "page_offset", "page_id")
    )


def counted_rows(rows: DataFrame, prefix: DataFrame) -> DataFrame:
    """Listing rows of pages in the counted prefix."""
    return rows.join(prefix.select("page_id"), "page_id", "left_semi")


def page_limit(rows: DataFrame, prefix: DataFrame, n: int) -> DataFrame:
    """Listing rows of the first n counted pages of each crawl run and year."""
    if n < 1:
        raise ValueError("n must be at least 1")
    keep = prefix.where(F.col("page_offset") < PAGE_SIZE * n).select("page_id")
    return rows.join(keep, "page_id", "left_semi").select("page_id", *META, "pos", "match_id")


def chosen_listing(counted: DataFrame, by: list[str]) -> DataFrame:
    """Per group, the listing row of the latest crawl run, its smallest offset, last position.

    Also counts the group's listing rows. A grouped ``max`` over an ordering
    struct: partial aggregation map-side, so a much-repeated match stays cheap.
    """
    order = F.struct(
        F.col("crawl_run"), (-F.col("page_offset")).alias("neg_offset"), F.col("pos"), F.col("page_id")
    )
    cols = [c for c in counted.columns if c not in by]
    return counted.groupBy(*by).agg(
        F.max_by(F.struct(*cols), order).alias("_row"), F.count(F.lit(1)).alias("page_rows")
    ).select(*by, "_row.*", "page_rows")


def stored_keys(match_results: DataFrame) -> DataFrame:
    return match_results.select(F.col("year").cast("int").alias("_year"), "match_id").distinct()


def new_match_ids(counted: DataFrame, match_results: DataFrame) -> DataFrame:
    """Listed (year, match_id) not yet stored under that year, with the chosen listing row."""
    listed = counted.withColumn("_year", F.col("year").try_cast("int"))
    fresh = listed.join(stored_keys(match_results), ["_year", "match_id"], "left_anti")
    chosen = chosen_listing(fresh.drop("_year"), ["year", "match_id"])
    return chosen.select("year", "match_id", "crawl_run", "page_offset", "pos", "match_url", "page_rows")


def batch_counts(counted: DataFrame, prefix: DataFrame, match_results: DataFrame) -> DataFrame:
    """Per counted page: rows listed, rows not yet stored, rows already stored."""
    stored = stored_keys(match_results).withColumn("_stored", F.lit(True))
    flagged = counted.withColumn("_year", F.col("year").try_cast("int")).join(stored, ["_year", "match_id"], "left")
    per_page = flagged.groupBy("page_id").agg(
        F.count(F.lit(1)).alias("listed"),
        F.count_if(F.col("_stored").isNull()).alias("new"),
    )
    return prefix.join(per_page, "page_id").select(
        "crawl_run", "year", "page_offset", "listed", "new", (F.col("listed") - F.col("new")).alias("skipped")
    )


def head_tail(counted: DataFrame, prefix: DataFrame, k: int = 5) -> DataFrame:
    """Per (crawl_run, year): the first k listed rows and the last k rows of the last counted page."""
    g = ["crawl_run", "year"]
    head = (
        counted.withColumn("n", F.row_number().over(Window.partitionBy(*g).orderBy("page_offset", "pos")))
        .where(F.col("n") <= k).withColumn("part", F.lit("head"))
    )
    last_page = prefix.groupBy(*g).agg(F.max("page_offset").alias("page_offset"))
    tail_rows = counted.join(last_page, g + ["page_offset"], "left_semi")
    tail = (
        tail_rows.withColumn("_r", F.row_number().over(Window.partitionBy(*g).orderBy(F.desc("pos"))))
        .where(F.col("_r") <= k)
        .withColumn("n", F.row_number().over(Window.partitionBy(*g).orderBy("pos")))
        .withColumn("part", F.lit("tail")).drop("_r")
    )
    cols = ["crawl_run", "year", "part", F.col("n").cast("int").alias("n"), "match_id", "match_url", "page_offset", "pos"]
    return head.select(*cols).unionByName(tail.select(*cols))
