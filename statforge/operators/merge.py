"""Keyed merges of stored tables: keep-last, keep-first, relaxed unions, staged upserts.

Stored tables are Parquet folders partitioned by year. A merge never writes a
folder it is reading: the merged rows of the touched years go to a staging
folder first, then only those year partitions of the target are replaced
(dynamic partition overwrite). Dedupe is a grouped ``max_by``/``min_by`` over
an ordering struct, which aggregates map-side before the shuffle, so a key
that repeats many times does not pile up in one task.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructType,
)

from statforge.session import new_work_dir
from statforge.sources.stored import exists

SEQ = "_seq"


def seq_old(order: str = "_order") -> Column:
    """Ordering struct of stored rows: tier 0, then file and row within the file."""
    return F.struct(
        F.lit(0).alias("tier"), F.col(order)["file"].alias("file"),
        F.col(order)["row"].alias("a"), F.lit(0).cast("bigint").alias("b"),
    )


def seq_table() -> Column:
    """Ordering struct of stored rows that have one row per key already: before all new ones."""
    return F.struct(
        F.lit(0).alias("tier"), F.lit("").alias("file"), F.lit(0).cast("bigint").alias("a"), F.lit(0).cast("bigint").alias("b"),
    )


def seq_new(ts: str = "fetched_at", tie: str = "page_id") -> Column:
    """Ordering struct of new rows: tier 1 (new beats old), then fetch time and page id."""
    return F.struct(
        F.lit(1).alias("tier"), F.lit("").alias("file"),
        F.unix_micros(F.col(ts)).alias("a"), F.col(tie).cast("bigint").alias("b"),
    )


def keep_last(df: DataFrame, keys: list[str], order: str = SEQ, keep_order: bool = False) -> DataFrame:
    """One row per key: the row with the greatest ``order``.

    ``keep_order`` keeps the order column, as a later merge of the result needs it.
    """
    cols = [c for c in df.columns if c not in keys and c != order] + ([order] if keep_order else [])
    return df.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col(order)).alias("_r")).select(*keys, "_r.*")


def keep_first(df: DataFrame, keys: list[str], order: str) -> DataFrame:
    """One row per key: the row with the smallest ``order``."""
    cols = [c for c in df.columns if c not in keys and c != order]
    return df.groupBy(*keys).agg(F.min_by(F.struct(*cols), F.col(order)).alias("_r")).select(*keys, "_r.*")


def write_partitioned(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    (df.write.mode(mode).partitionBy("year").option("compression", "zstd")
     .option("partitionOverwriteMode", "dynamic").parquet(path))


def import_table(stored: DataFrame, schema: StructType, keys: list[str], path: str) -> DataFrame:
    """Write a stored flat table as a year-partitioned table, repeats of a key collapsed to the last row."""
    rows = keep_last(stored.withColumn(SEQ, seq_old()).drop("_order"), keys)
    write_partitioned(rows.select(*schema.names), path)
    return read_partitioned(stored.sparkSession, path, schema)


def read_partitioned(spark, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def touched_years(new_rows: DataFrame) -> list:
    """Distinct years of a batch; bounded by the number of year partitions."""
    return sorted(r[0] for r in new_rows.select("year").distinct().collect())


def upsert(new_rows: DataFrame, path: str, schema: StructType, keys: list[str]) -> DataFrame:
    """Merge ``new_rows`` (with a ``_seq`` order column) into the table at ``path``; keep-last per key.

    Only the year partitions that ``new_rows`` touches are read, merged, staged
    and replaced; other years are not rewritten. Columns are the union of the
    table's and the batch's; a column missing on one side is null there.
    Returns the table after the merge. A table that isn't there yet is made first.
    """
    if SEQ not in new_rows.columns:
        raise ValueError(f"new rows need the order column {SEQ} to merge by")
    spark = new_rows.sparkSession
    if not exists(spark, path):
        write_partitioned(spark.createDataFrame([], schema), path)
    years = touched_years(new_rows)
    if not years:
        return read_partitioned(spark, path, schema)
    old = (
        spark.read.schema(schema).parquet(path)
        .where(F.col("year").isin(years))
        .withColumn("_order", F.struct(F.col("_metadata.file_path").alias("file"),
                                       F.col("_metadata.row_index").alias("row")))
        .withColumn(SEQ, seq_old()).drop("_order")
    )
    merged = keep_last(old.unionByName(new_rows, allowMissingColumns=True), keys)
    staged_path = new_work_dir(spark, "staged-" + os.path.basename(path.rstrip("/")))
    write_partitioned(merged.select(*schema.names), staged_path)
    staged = spark.read.schema(schema).parquet(staged_path).select(*schema.names)
    write_partitioned(staged, path)
    return read_partitioned(spark, path, schema)


def replace_by(old_rows: DataFrame, new_rows: DataFrame, by: list[str], cells: DataFrame) -> DataFrame:
    """Old rows of groups not in ``cells`` (kept as they are, repeats included) plus all new rows."""
    kept = old_rows.join(cells.select(*by).distinct(), by, "left_anti")
    return kept.unionByName(new_rows.select(*old_rows.columns))


_NUMERIC_RANK = {ByteType: 0, ShortType: 1, IntegerType: 2, LongType: 3, FloatType: 4, DoubleType: 5}


def _is_numeric(t) -> bool:
    return type(t) in _NUMERIC_RANK or isinstance(t, DecimalType)


def _widen(a, b):
    if a == b:
        return a
    if _is_numeric(a) and _is_numeric(b):
        integral = all(type(t) in (ByteType, ShortType, IntegerType, LongType) for t in (a, b))
        return LongType() if integral else DoubleType()
    return StringType()


def union_relaxed(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Union by name with null fill and explicit type widening.

    A column numeric on one side and text on the other becomes text on both;
    integer with floating becomes floating. Column order is the stored
    table's, new columns at the end. No row is deduplicated.
    """
    st, bt = dict((f.name, f.dataType) for f in stored.schema), dict((f.name, f.dataType) for f in batch.schema)
    order = list(stored.columns) + [c for c in batch.columns if c not in st]
    target = {c: _widen(st[c], bt[c]) if c in st and c in bt else (st.get(c) or bt.get(c)) for c in order}

    def side(df, types):
        return df.select(*[
            (F.col(c).cast(target[c]) if c in types else F.lit(None).cast(target[c])).alias(c) for c in order
        ])

    return side(stored, st).unionByName(side(batch, bt))


def replace_partitions(path: str, schema: StructType, staged: DataFrame, years: list) -> None:
    """Replace the given year partitions of the table at ``path`` with ``staged``.

    Dynamic overwrite replaces the years ``staged`` holds; a listed year with
    no staged rows is overwritten with an empty file, so its old rows are gone.
    Other years are not touched.
    """
    spark = staged.sparkSession
    got = set(touched_years(staged))
    write_partitioned(staged, path)
    empty = spark.createDataFrame([], StructType([f for f in schema.fields if f.name != "year"]))
    for y in years:
        if y not in got:
            empty.write.mode("overwrite").option("compression", "zstd").parquet(os.path.join(path, f"year={y}"))
