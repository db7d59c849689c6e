"""Merges: keep-last upserts are idempotent and per key; relaxed unions widen types."""

import datetime as dt
import os

from pyspark.sql import functions as F

from statforge import schemas
from statforge.operators import merge
from statforge.session import new_work_dir

T = dt.datetime(2026, 12, 1)


def _maps(spark, rows):
    return spark.createDataFrame(rows, schemas.MAP_RESULTS)


def _new(spark, rows):
    df = spark.createDataFrame(rows, "match_id long, map_order int, map_name string, score_team1 int, "
                                     "score_team2 int, year int, fetched_at timestamp, page_id long")
    return df.withColumn(merge.SEQ, merge.seq_new()).drop("fetched_at", "page_id")


def test_upsert_keep_last_and_idempotent(spark):
    path = os.path.join(new_work_dir(spark, "t-upsert"), "map_results")
    old = _maps(spark, [
        (1, 1, "Nuke", 16, 3, 2020), (1, 1, "Nuke", 16, 4, 2020),  # repeat: the later row stays
        (1, 2, "Mirage", 5, 16, 2020), (2, 1, "Train", 16, 0, 2021),
    ]).withColumn("_order", F.struct(F.lit("f").alias("file"), F.monotonically_increasing_id().alias("row")))
    merge.import_table(old, schemas.MAP_RESULTS, schemas.MAP_KEY, path)
    new = _new(spark, [
        (1, 1, "Nuke", 16, 9, 2020, T, 5), (1, 1, "Nuke", 16, 10, 2020, T, 6),  # later fetch wins
        (3, 1, "Ancient", 13, 16, 2020, T, 7),
    ])
    once = sorted(tuple(r) for r in merge.upsert(new, path, schemas.MAP_RESULTS, schemas.MAP_KEY).collect())
    twice = sorted(tuple(r) for r in merge.upsert(new, path, schemas.MAP_RESULTS, schemas.MAP_KEY).collect())
    assert once == twice == [
        (1, 1, "Nuke", 16, 10, 2020), (1, 2, "Mirage", 5, 16, 2020), (2, 1, "Train", 16, 0, 2021),
        (3, 1, "Ancient", 13, 16, 2020),
    ]


def test_union_relaxed_widens(spark):
    stored = spark.createDataFrame([(1, 1.5, "x")], "a long, b double, c string")
    batch = spark.createDataFrame([(2, "2.25", 7)], "a int, b string, d int")
    out = merge.union_relaxed(stored, batch)
    assert [f.name for f in out.schema] == ["a", "b", "c", "d"]
    assert [f.dataType.simpleString() for f in out.schema] == ["bigint", "string", "string", "int"]
    assert sorted(tuple(r) for r in out.collect()) == [(1, "1.5", "x", None), (2, "2.25", None, 7)]


def test_upsert_makes_an_absent_table(spark):
    path = os.path.join(new_work_dir(spark, "t-first"), "map_results")
    new = _new(spark, [(1, 1, "Nuke", 16, 9, 2027, T, 5)])
    assert [tuple(r) for r in merge.upsert(new, path, schemas.MAP_RESULTS, schemas.MAP_KEY).collect()] == [(1, 1, "Nuke", 16, 9, 2027)]
