"""Crawl progress as the crawler's resume file: one sorted JSON array of done keys per board.

The JSON form is the crawler's own resume format, so a board's keys are one
document by design; its size is bounded by the progress table, which holds at
most one row per grid cell and status mark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statforge.sources.files import write_file
from statforge.sources.stored import exists


def export_json(progress: DataFrame) -> DataFrame:
    """Per board: the distinct non-null keys as a JSON array sorted by code point, and their number."""
    keys = progress.where(F.col("combo_key").isNotNull()).groupBy("board").agg(
        F.array_sort(F.collect_set("combo_key")).alias("_k")
    )
    return keys.select("board", F.size("_k").cast("bigint").alias("n_keys"), F.to_json("_k").alias("keys_json"))


def write_json_files(exported: DataFrame, folder: str) -> None:
    """Write each board's array as the file ``{folder}/{board}.json``, from which the crawler and ``import_json`` read it."""
    for row in exported.toLocalIterator():
        write_file(exported.sparkSession, f"{folder}/{row['board']}.json", row["keys_json"])


def import_json(spark: SparkSession, folder: str, boards: list[str]) -> DataFrame:
    """Read resume files ``{folder}/{board}.json`` into (board, combo_key) rows; a missing file gives none."""
    out = spark.createDataFrame([], "board string, combo_key string")
    for board in boards:
        path = f"{folder}/{board}.json"
        if exists(spark, path):
            keys = F.explode(F.from_json("value", "array<string>")).alias("combo_key")
            out = out.unionByName(spark.read.text(path, wholetext=True).select(F.lit(board).alias("board"), keys))
    return out
