"""Landed raw pages: fixed-schema read, one row per fetch, page status.

A crawler lands pages as rows ``(page_id, crawl_run, kind, url, year, ...,
html, fetched_at, landed_at)``. The same fetch may land more than once (the
copies are identical), a fetch may have failed (null html), or the site may
have answered with a bot-challenge page. Only pages with status ``ok`` feed
the extraction jobs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statforge.config import RESULTS_CONTENT_MARKERS
from statforge.functions.text import challenge_marker
from statforge.schemas import RAW_PAGES, names
from statforge.session import configure_for_pages

PAGE_COLUMNS = [c for c in names(RAW_PAGES) if c not in ("match_type", "map_name", "cs_version", "ranking_filter", "html")]


def read_raw_pages(spark: SparkSession, path: str) -> DataFrame:
    """Raw pages with their fixed schema (never inferred), in splits that are small enough to parse."""
    configure_for_pages(spark)
    return spark.read.schema(RAW_PAGES).parquet(path)


def page_status(html: Column | str = "html", kind: Column | str = "kind") -> Column:
    """failed (no html) > challenge > empty_results (results page without a listing) > ok."""
    html = F.col(html) if isinstance(html, str) else html
    kind = F.col(kind) if isinstance(kind, str) else kind
    has_listing = F.lit(False)
    for m in RESULTS_CONTENT_MARKERS:
        has_listing = has_listing | html.contains(m)
    return (
        F.when(html.isNull(), "failed")
        .when(challenge_marker(html).isNotNull(), "challenge")
        .when((kind == "results") & ~has_listing, "empty_results")
        .otherwise("ok")
    )


def landed_pages(raw: DataFrame) -> DataFrame:
    """Landed pages with their status; a fetch that landed twice is still there twice.

    Html isn't moved to drop such repeats: pages are parsed where they are read
    (but see ``to_parse``), and repeats are dropped from the parsed rows, or from
    the small columns (see ``fetches``).
    """
    return raw.withColumn("status", page_status())


#: Pages that a task parses, at most, when they are dealt anew.
PAGES_PER_TASK = 2_000


def to_parse(landed: DataFrame, *kinds: str) -> DataFrame:
    """Usable pages of some kinds, in such parts that no task has far more of them to parse than others.

    Parsing takes far longer than moving, and the pages of a kind often lie
    together: they may be in one file of many, or in one row group of a large
    file, which one task reads. Where a task would get more than twice its
    share, the pages are dealt anew; otherwise they are parsed where they are read.
    """
    spark = landed.sparkSession
    pages = landed.where(F.col("kind").isin(*kinds))
    per_task = pages.groupBy(F.spark_partition_id().alias("task")).agg(F.count("*").alias("n"))
    most, total = per_task.agg(F.max("n"), F.sum("n")).first()
    if total and most > 2 * total / spark.sparkContext.defaultParallelism:
        parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), total // PAGES_PER_TASK)
        pages = pages.repartition(parts, "page_id")
    return usable(pages)


def fetches(landed: DataFrame) -> DataFrame:
    """One row per page fetch, without the html."""
    return landed.drop("html").dropDuplicates(["page_id"])


def usable(pages: DataFrame, kind: str | None = None) -> DataFrame:
    out = pages.where(F.col("status") == "ok")
    return out if kind is None else out.where(F.col("kind") == kind)


def latest_fetch(pages: DataFrame, by: list[str]) -> DataFrame:
    """Per group, the page_id of its latest fetch (max fetched_at, then page_id).

    A grouped ``max`` over a small struct, so a group fetched over and over (one
    match can be a tenth of all rows) is reduced map-side before the shuffle.
    """
    return (
        pages.groupBy(*by)
        .agg(F.max(F.struct("fetched_at", "page_id")).alias("_latest"))
        .select(*by, F.col("_latest.page_id").alias("page_id"))
    )


def page_read(raw: DataFrame) -> DataFrame:
    """landed_page_read: page fetch rows with status, html and raw filters left out."""
    return fetches(raw.withColumn("status", page_status())).select(*PAGE_COLUMNS, "status")
