"""Shards of near-equal size in which groups of documents stay together.

Longest-processing-time scheduling: groups, largest first, each go to the shard
with the least in it so far, which a heap names. One machine couldn't sort all
groups of a large corpus. So only those above a fixed fraction of all bytes
are units of their own, and smaller ones are dealt by hash into a fixed number
of bundles. The schedule then has ``2 * BUNDLES`` units at most, at any size of
the corpus, and no bundle weighs enough to tip a shard.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statforge.llm.tables import text_key, unused
from statforge.plans.staging import stage

SHARDS = 16
#: Bundles of small groups; also, a group of more than this part of all bytes is scheduled by itself.
BUNDLES = 1 << 15
#: Rows of a partition are numbered in the low bits of ``monotonically_increasing_id``.
ROW_BITS = 33


def schedule(sizes: dict[object, int], shards: int) -> dict[object, int]:
    """The shard of each unit: units by falling size (ties: by name), each to the least loaded shard (ties: the first)."""
    loads = [(0, shard) for shard in range(shards)]
    chosen = {}
    for unit in sorted(sizes, key=lambda u: (-sizes[u], u)):
        load, shard = loads[0]
        chosen[unit] = shard
        heapq.heapreplace(loads, (load + sizes[unit], shard))
    return chosen


def document_size(text: Column) -> Column:
    """UTF-8 bytes and one for the end of the document; a null text has no bytes."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def bundle_of(group: Column) -> Column:
    return F.pmod(group["a"], F.lit(BUNDLES)).cast("int")


def plan(sized: DataFrame, shards: int = SHARDS) -> tuple[DataFrame, DataFrame]:
    """Where groups go: (group, shard) of the large ones, and (bundle, shard) of all others.

    sized has the columns group (two long fields, a and b) and size. Neither
    table has more than ``BUNDLES`` rows.
    """
    spark = sized.sparkSession
    groups = stage(sized.groupBy("group").agg(F.sum("size").alias("size")), "shard-groups")
    total = groups.agg(F.sum("size")).first()[0] or 0
    large = F.col("size") > total / BUNDLES
    alone = groups.where(large).select("group.a", "group.b", "size").collect()
    bundles = groups.where(~large).groupBy(bundle_of(F.col("group")).alias("bundle")).agg(F.sum("size").alias("size")).collect()
    units = {(r["a"], r["b"]): r["size"] for r in alone} | {(r["bundle"],): r["size"] for r in bundles}
    chosen = schedule(units, shards)
    return (
        spark.createDataFrame([(u, s) for u, s in chosen.items() if len(u) == 2], "group struct<a: long, b: long>, shard int"),
        spark.createDataFrame([(u[0], s) for u, s in chosen.items() if len(u) == 1], "bundle int, shard int"),
    )


def with_shard(rows: DataFrame, group: str, shard: str, where: tuple[DataFrame, DataFrame]) -> DataFrame:
    """Rows with the shard of their group, by a plan of ``plan``."""
    own, bundle = unused(rows, "own_shard"), unused(rows, "bundle")
    large = where[0].select(F.col("group").alias(group), F.col("shard").alias(own))
    small = where[1].select(F.col("bundle").alias(bundle), F.col("shard").alias(shard))
    placed = rows.join(F.broadcast(large), group, "left").withColumn(bundle, bundle_of(F.col(group)))
    placed = placed.join(F.broadcast(small), bundle, "left")
    return placed.select(*rows.columns, F.coalesce(own, shard).alias(shard))


def shard_report(documents: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Per document row, the shard it goes to and its place there.

    Columns: doc_id, size (``document_size``), text_crc32 (of the UTF-8 text),
    law (always 'bytes': shards are of near-equal size), shard (from 0), slot
    (from 0 without gaps, by doc_id within a shard, nulls first) and grown_shard
    (always null: another number of shards makes a new plan). Equal texts share
    a shard; null and empty texts count as equal. Repeated rows are kept.
    """
    text = documents["text"]
    sized = stage(documents.select(
        "doc_id", document_size(text).alias("size"), F.crc32(F.coalesce(text, F.lit(""))).alias("text_crc32"),
        text_key(text).alias("group"),
    ), "sized-documents")
    placed = with_shard(sized, "group", "shard", plan(sized, shards)).drop("group")
    # Sorted over all tasks; a row's number in its partition, less that of the shard's first row there, is its place.
    ordered = placed.repartitionByRange("shard", "doc_id", "text_crc32").sortWithinPartitions("shard", "doc_id", "text_crc32")
    ordered = stage(ordered.withColumn("row", F.monotonically_increasing_id()), "sharded-documents")
    part = F.shiftright("row", ROW_BITS).alias("part")
    runs = ordered.groupBy("shard", part).agg(F.min("row").alias("first"), F.count("*").alias("n"))
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = runs.select("shard", "part", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    return ordered.withColumn("part", part).join(F.broadcast(starts), ["shard", "part"]).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        (F.col("row") + F.col("shift")).alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
    )


def write_shards(documents: DataFrame, folder: str, shards: int = SHARDS) -> None:
    """Write documents, with all their columns, as one folder ``shard=K`` of Parquet files for each shard."""
    group, shard = unused(documents, "text_group"), unused(documents, "shard")
    keyed = documents.withColumn(group, text_key(documents["text"]))
    sized = keyed.select(F.col(group).alias("group"), document_size(documents["text"]).alias("size"))
    with_shard(keyed, group, shard, plan(sized, shards)).drop(group).write.partitionBy(shard).parquet(folder)
