from datetime import datetime

from pyspark.sql import functions as F

from statforge.schemas import RAW_PAGES, names
from statforge.sources.pages import landed_pages, read_raw_pages, to_parse


def _page(i, kind):
    row = dict.fromkeys(names(RAW_PAGES))
    stamp = datetime(2024, 1, 1)
    row |= {"page_id": i, "crawl_run": 1, "kind": kind, "url": f"/{i}", "year": "2024", "html": "<p>result-con</p>", "fetched_at": stamp, "landed_at": stamp}
    return tuple(row[c] for c in names(RAW_PAGES))


def test_pages_of_a_kind_that_lie_in_one_file_are_parsed_by_many_tasks(spark, tmp_path):
    for i, kind in enumerate(["results", *["match"] * 7]):
        rows = [_page(1000 * i + k, kind) for k in range(400)]
        spark.createDataFrame(rows, RAW_PAGES).coalesce(1).write.mode("append").parquet(str(tmp_path / "raw"))
    landed = landed_pages(read_raw_pages(spark, str(tmp_path / "raw")))
    per_task = [r["count"] for r in to_parse(landed, "results").groupBy(F.spark_partition_id()).count().collect()]
    assert sum(per_task) == 400
    assert max(per_task) < 300


def test_failed_pages_and_other_kinds_are_not_parsed(spark):
    rows = [_page(1, "match"), _page(2, "results"), (*_page(3, "match")[:11], None, *_page(3, "match")[12:])]
    assert [r["page_id"] for r in to_parse(landed_pages(spark.createDataFrame(rows, RAW_PAGES)), "match").collect()] == [1]


def test_a_task_takes_many_small_files(spark, tmp_path):
    rows = [_page(i, "match") for i in range(64)]
    spark.createDataFrame(rows, RAW_PAGES).repartitionByRange(64, "page_id").write.parquet(str(tmp_path / "raw"))
    pages = read_raw_pages(spark, str(tmp_path / "raw"))
    assert pages.count() == 64
    assert pages.rdd.getNumPartitions() <= 2 * spark.sparkContext.defaultParallelism
