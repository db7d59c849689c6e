"""Which results listing pages a crawl needs, and which of them it still has to fetch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statforge.config import PAGE_SIZE, SITE
from statforge.operators.listing import listing_prefix, listing_rows, page_counts
from statforge.sources.pages import fetches

GROUP = ["crawl_run", "year"]


def results_url(year: Column, offset: Column) -> Column:
    """Address of a results listing page; year ``all`` sets no dates."""
    dates = F.when(year != "all", F.concat(F.lit("startDate="), year, F.lit("-01-01&endDate="), year, F.lit("-12-31")))
    params = F.concat_ws("&", dates, F.when(offset != 0, F.concat(F.lit("offset="), offset.cast("string"))))
    return F.concat(F.lit(SITE + "/results"), F.when(params == "", "").otherwise(F.concat(F.lit("?"), params)))


def crawl_plan(landed: DataFrame, listing: DataFrame) -> DataFrame:
    """One row per listing page that each crawl run and year needs: its URL and whether it is landed, failed or missing.

    The first page announces how many pages there are. Where it doesn't, the
    plan goes up to the first page that isn't landed, or ends before the first
    one without any match. ``listing`` holds the parsed results pages.
    """
    latest = (
        fetches(landed.where(F.col("kind") == "results")).groupBy(*GROUP, "page_offset")
        .agg(F.max_by(F.struct("page_id", "status"), F.struct("fetched_at", "page_id")).alias("_f"))
        .select(*GROUP, "page_offset", "_f.*")
        .withColumn("state", F.when(F.col("status") == "ok", "landed").otherwise("failed"))
    )
    announced = latest.where((F.col("page_offset") == 0) & (F.col("state") == "landed")).join(
        page_counts(listing).select("page_id", "total_pages"), "page_id"
    ).select(*GROUP, "total_pages")
    in_a_row = listing_prefix(landed, listing_rows(listing)).groupBy(*GROUP).agg(F.count("*").alias("_listed"))
    groups = latest.select(*GROUP).distinct().join(announced, GROUP, "left").join(in_a_row, GROUP, "left")
    pages = F.coalesce("total_pages", F.coalesce("_listed", F.lit(0)) + 1)
    needed = groups.where(pages > 0).select(
        *GROUP, "total_pages", F.coalesce("_listed", F.lit(0)).alias("_listed"),
        F.explode(F.sequence(F.lit(0).cast("bigint"), pages - 1)).alias("_k"),
    ).withColumn("page_offset", (F.col("_k") * PAGE_SIZE).cast("int"))
    out = needed.join(latest.select(*GROUP, "page_offset", "state"), [*GROUP, "page_offset"], "left")
    past_the_end = F.col("total_pages").isNull() & (F.col("_k") == F.col("_listed")) & F.col("state").eqNullSafe("landed")
    return out.where(~past_the_end).select(
        *GROUP, "page_offset", results_url(F.col("year"), F.col("page_offset")).alias("url"),
        F.coalesce("state", F.lit("missing")).alias("state"), "total_pages",
    )
