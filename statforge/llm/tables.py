"""Reading the corpus tables, and the helpers that several operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from statforge.session import ship_package

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of a data folder, which may be any URI that Spark reads."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def unused(df: DataFrame, name: str) -> str:
    """A column name that ``df`` doesn't have yet: ``name``, with underscores added while it is taken."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def text_key(text: Column) -> Column:
    """A 128-bit key of a text, for joining results back to their row without moving the text (null: as empty)."""
    whole = F.coalesce(text, F.lit(""))
    return F.struct(F.xxhash64(whole).alias("a"), F.xxhash64(F.lit("second"), whole).alias("b"))


def hex_digest(items: Column) -> Column:
    """Lowercase hex SHA-256 of an array's elements as strings, sorted and comma-joined."""
    return F.sha2(F.array_join(F.array_sort(F.transform(items, lambda x: x.cast("string"))), ","), 256)


def map_texts(
    documents: DataFrame,
    keep: list[str],
    new: dict[str, tuple[str, pa.DataType]],
    start: Callable[[], Callable[[list[str | None]], dict[str, list]]],
) -> DataFrame:
    """``keep`` columns of documents as they are, with ``new`` columns computed from ``text``.

    new: by column, its type for Spark and for Arrow. start() runs once in each
    task and returns the function that turns a batch of texts into the columns.
    """
    ship_package(documents.sparkSession)
    text = unused(documents, "text_to_map")
    own = documents.select(*keep, documents["text"].alias(text))
    schema = StructType([documents.schema[c] for c in keep])
    for name, (kind, _) in new.items():
        schema = schema.add(StructType.fromDDL(f"{name} {kind}")[0])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for batch in batches:
            made = work(batch.column(text).to_pylist())
            columns = [batch.column(c) for c in keep] + [pa.array(made[c], kind) for c, (_, kind) in new.items()]
            yield pa.RecordBatch.from_arrays(columns, [*keep, *new])

    return own.mapInArrow(run, schema)
