"""Staging: write a frame once to the shared folder and read it back.

Extraction runs Python over every page; staging its output as Parquet means
each branch that uses it (rows, counts, prefixes, three stored tables) reads
columnar data instead of re-parsing pages, and the written table cuts the
lineage, so a lost executor costs a re-read, not a re-parse of the corpus.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame

from statforge.session import new_work_dir


def stage(df: DataFrame, name: str, folder: str | None = None) -> DataFrame:
    spark = df.sparkSession
    path = os.path.join(folder, name) if folder else new_work_dir(spark, name)
    df.write.mode("overwrite").option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
