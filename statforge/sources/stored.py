"""Stored tables: explicit-schema reads that keep the table's row order.

"Last row in table order" decides several merges. Row order of a Parquet
table is (file, row within file); Spark exposes both through the hidden
``_metadata`` column, so the order is known without funnelling the table
through one task.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statforge.schemas import STORED

ORDER = "_order"


def table_path(folder: str, name: str) -> str:
    flat = os.path.join(folder, f"{name}.parquet")
    return flat if os.path.exists(flat) or "://" in folder else os.path.join(folder, name)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a path is there, in whatever store it names."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def read_table(spark: SparkSession, path: str, name: str, ordered: bool = False) -> DataFrame:
    """Read a stored table with its fixed schema; ``ordered`` adds the row-order struct ``_order``.

    A table that no run has written yet reads as an empty one.
    """
    if not exists(spark, path):
        df = spark.createDataFrame([], STORED[name])
        none = F.struct(F.lit(None).cast("string").alias("file"), F.lit(None).cast("long").alias("row"))
        return df.withColumn(ORDER, none) if ordered else df
    df = spark.read.schema(STORED[name]).parquet(path)
    if ordered:
        df = df.withColumn(
            ORDER, F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
        )
    return df


def read_stored(spark: SparkSession, folder: str, name: str, ordered: bool = False) -> DataFrame:
    return read_table(spark, table_path(folder, name), name, ordered)
