"""The prefix trie of conversations: which beginnings they share, and how much text storing each once would save.

Branched conversations are stored as references: one may begin with the first
turns of another and go on with its own. Their texts are never put together.
A turn is a map x -> ax + b modulo a prime, and a sequence of turns is the
product of their maps. Products can be joined and undone, so the fingerprint of
a branched beginning is that of the other conversation's head, times that of
its own turns up to there, without those that the head replaces.

No recursion over the trie is needed either. A node is represented by its
smallest member, and a conversation that represents a node also represents all
later ones on its way. So each conversation has one depth from which it does,
and the figures of a whole subtree are sums over its members.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import count

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from statforge.plans.staging import stage
from statforge.session import ship_package

PRIME = (1 << 61) - 1
PRODUCT = StructType([StructField("a", LongType()), StructField("b", LongType())])
#: Ids of a node's conversations are joined in ranges of so many numbers, then range by range.
ID_RANGE = 8192
WORD = r"[^\x20\x09-\x0D]+"
NODE = ["depth", "print"]


def joined(a1: int, b1: int, a2: int, b2: int) -> tuple[int, int]:
    """The map that applies the first map, then the second."""
    return a1 * a2 % PRIME, (a2 * b1 + b2) % PRIME


def undone(a: int, b: int) -> tuple[int, int]:
    back = pow(a, -1, PRIME)
    return back, -b * back % PRIME


def _then(first: pd.DataFrame, second: pd.DataFrame) -> pd.DataFrame:
    rows = zip(first["a"], first["b"], second["a"], second["b"], strict=True)
    return pd.DataFrame([joined(*map(int, r)) for r in rows], columns=["a", "b"], dtype="int64")


def _without(whole: pd.DataFrame, end: pd.DataFrame) -> pd.DataFrame:
    rows = zip(whole["a"], whole["b"], end["a"], end["b"], strict=True)
    return pd.DataFrame([joined(a, b, *undone(c, d)) for a, b, c, d in (map(int, r) for r in rows)], columns=["a", "b"], dtype="int64")


then = F.pandas_udf(_then, PRODUCT)
without = F.pandas_udf(_without, PRODUCT)


def nothing() -> Column:
    """The product of no turns."""
    return F.struct(F.lit(1).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))


def turn_key(role: Column, text: Column, seed: int) -> Column:
    """A turn's map, which also serves as its key: equal turns have equal ones."""
    return F.struct(
        (F.pmod(F.xxhash64(F.lit(2 * seed), role, text), F.lit(PRIME - 1)) + 1).alias("a"),
        F.pmod(F.xxhash64(F.lit(2 * seed + 1), role, text), F.lit(PRIME)).alias("b"),
    )


def with_keys(conversations: DataFrame, seed: int) -> DataFrame:
    """Turns with their keys. Null roles and texts are empty; turns of no conversation are left out."""
    c = conversations.where(conversations["conv_id"].isNotNull())
    role, text = F.coalesce(c["role"], F.lit("")), F.coalesce(c["text"], F.lit(""))
    return c.select("conv_id", "turn", role.alias("role"), text.alias("text"), turn_key(role, text, seed).alias("key"))


def keys_are_exact(turns: DataFrame) -> bool:
    """Whether turns with the same key have the same role and text. Only texts of repeated keys are compared."""
    repeated = stage(turns.groupBy("key").count().where("count > 1").select("key"), "repeated-turns")
    said = F.struct("role", "text")
    seen = turns.join(repeated, "key", "left_semi").groupBy("key").agg(F.min(said).alias("low"), F.max(said).alias("high"))
    return seen.where("low != high").isEmpty()


def in_order(turns: DataFrame) -> DataFrame:
    """Turns sorted over all tasks, each with its place and products in the part of its conversation that a task has.

    Columns: conv_id, part (task), at (from 1), key, words, said (words so far)
    and product (of all turns so far). A very long conversation has many parts.
    Turns of the same number stand in the order of role, then text.
    """
    order = ["conv_id", "turn", "role", "start", "key", "row"]
    words = F.regexp_count("text", F.lit(WORD)).cast("long").alias("words")
    small = turns.select(
        "conv_id", "turn", "role", F.substring("text", 1, 32).alias("start"), "key", words, F.monotonically_increasing_id().alias("row")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        conv, at, said, a, b = None, 0, 0, 1, 0
        for batch in batches:
            made = []
            for own, key_a, key_b, n in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "a", "b", "words")), strict=True):
                if own != conv:
                    conv, at, said, a, b = own, 0, 0, 1, 0
                at, said = at + 1, said + n
                a, b = joined(a, b, key_a, key_b)
                made.append((part, at, said, a, b))
            new = zip(("part", "at", "said", "pa", "pb"), zip(*made, strict=True), strict=True) if made else ()
            new = {name: pa.array(values, pa.int64()) for name, values in new}
            if new:
                yield pa.RecordBatch.from_arrays([*batch.columns, *new.values()], [*batch.schema.names, *new])

    flat = small.repartitionByRange(*order).sortWithinPartitions(*order).select("conv_id", "key.a", "key.b", "words")
    scanned = flat.mapInArrow(run, "conv_id long, a long, b long, words long, part long, at long, said long, pa long, pb long")
    return scanned.select(
        "conv_id", "part", "at", F.struct("a", "b").alias("key"), "words", "said",
        F.struct(F.col("pa").alias("a"), F.col("pb").alias("b")).alias("product"),
    )


def with_carries(turns: DataFrame) -> DataFrame:
    """``in_order`` turns with what came before their part: before_at, before_said, before_product.

    Only conversations that run over from one task to the next have several
    parts, so these are fewer than twice the tasks.
    """
    ends = turns.groupBy("conv_id", "part").agg(*[F.max_by(c, "at").alias(c) for c in ("at", "said", "product")])
    ends = stage(ends, "conversation-parts")
    several = ends.groupBy("conv_id").count().where("count > 1").select("conv_id")
    carried, last = [], None
    for r in ends.join(several, "conv_id", "left_semi").orderBy("conv_id", "part").collect():
        if last is None or last[0] != r["conv_id"]:
            last = (r["conv_id"], 0, 0, (1, 0))
        _, at, said, product = last
        carried.append((r["conv_id"], r["part"], at, said, product))
        last = (r["conv_id"], at + r["at"], said + r["said"], joined(*product, *r["product"]))
    table = turns.sparkSession.createDataFrame(
        carried, f"conv_id long, part long, before_at long, before_said long, before_product {PRODUCT.simpleString()}"
    )
    return turns.join(F.broadcast(table), ["conv_id", "part"], "left").withColumns({
        "before_at": F.coalesce("before_at", F.lit(0)), "before_said": F.coalesce("before_said", F.lit(0)),
        "before_product": F.coalesce("before_product", nothing()),
    })


def prefixes(turns: DataFrame, branches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every beginning of every rebuilt conversation, and the conversations with their lengths.

    Beginnings: conv_id, part, depth (number of turns), print, key (of the last
    turn), before (words before that turn) and length (turns of the whole).
    Conversations: conv_id, length and total (words).
    """
    placed = with_carries(turns)
    placed = placed.withColumns({"at": F.col("at") + F.col("before_at"), "said": F.col("said") + F.col("before_said")})
    whole = then("before_product", "product")
    heads = stage(branches.where("head > 0").select(F.col("conv_id").cast("long").alias("conv_id"), "base_id", "head"), "branches")
    most = heads.agg(F.max("head")).first()[0] or 0
    first = stage(placed.where(F.col("at") <= most).select(
        F.col("conv_id").alias("base_id"), "at", "key", "words", "said", whole.alias("print")
    ), "first-turns")
    taken = stage(heads.join(first, "base_id").where("at <= head").drop("base_id", "head"), "taken-turns")
    new = taken.groupBy("conv_id").agg(
        F.max("at").alias("new_at"), F.max("said").alias("new_said"), F.max_by("print", "at").alias("new_print")
    )
    old = heads.join(first.withColumnRenamed("base_id", "conv_id"), "conv_id").where("at = head").select(
        "conv_id", F.col("said").alias("old_said"), F.col("print").alias("old_print")
    )
    own = placed.groupBy("conv_id").agg(F.max("at").alias("own_at"), F.max("said").alias("own_said"))
    joints = own.join(heads.select("conv_id", "head"), "conv_id", "left").join(new, "conv_id", "left").join(old, "conv_id", "left")
    zero = {c: F.coalesce(c, F.lit(0)).cast("long") for c in ("head", "new_at", "new_said", "old_said")}
    rest = F.col("own_at") > F.col("head")
    joints = joints.withColumns(zero).select(
        "conv_id", "head", "new_at", "new_said", "old_said",
        without(F.coalesce("new_print", nothing()), F.coalesce("old_print", nothing())).alias("joint"),
        (F.col("new_at") + F.when(rest, F.col("own_at") - F.col("head")).otherwise(0)).alias("length"),
        (F.col("new_said") + F.when(rest, F.col("own_said") - F.col("old_said")).otherwise(0)).alias("total"),
    )
    joints = stage(joints, "joints")

    parts = placed.select("conv_id", "part", "before_product").distinct().join(joints, "conv_id")
    parts = parts.withColumn("joint", then("joint", "before_product")).drop("before_product")
    later = placed.join(parts, ["conv_id", "part"]).where("at > head").select(
        "conv_id", "part", (F.col("at") - F.col("head") + F.col("new_at")).alias("depth"), then("joint", "product").alias("print"),
        "key", (F.col("said") - F.col("words") - F.col("old_said") + F.col("new_said")).alias("before"), "length",
    )
    no_part = F.lit(-1).cast("long").alias("part")
    early = taken.join(joints.select("conv_id", "length"), "conv_id").select(
        "conv_id", no_part, F.col("at").alias("depth"), "print", "key", (F.col("said") - F.col("words")).alias("before"), "length"
    )
    none = F.lit(0).cast("long")
    empty = joints.select(
        "conv_id", no_part, none.alias("depth"), nothing().alias("print"), nothing().alias("key"), none.alias("before"), "length"
    )
    return stage(later.union(early).union(empty), "beginnings"), joints.select("conv_id", "length", "total")


def end_digests(beginnings: DataFrame) -> DataFrame:
    """(depth, print, ends_sha256) of all nodes where conversations end: the digest of their ids, ascending and comma-joined.

    Any number of conversations may end at one node. Their ids are joined by
    ranges first, and the digest then reads one range after the other.
    """
    low = (F.col("conv_id") - F.pmod("conv_id", F.lit(ID_RANGE))).alias("low")
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string")), ",")
    ranges = beginnings.where("depth = length").groupBy("depth", "print.a", "print.b", low).agg(ids.alias("ids"))
    node = ["depth", "a", "b"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, digest = None, None
        for batch in batches:
            done = []
            for depth, a, b, text in zip(*(batch.column(c).to_pylist() for c in (*node, "ids")), strict=True):
                if (depth, a, b) == last:
                    digest.update(b"," + text.encode())
                    continue
                if last:
                    done.append((*last, digest.hexdigest()))
                last, digest = (depth, a, b), hashlib.sha256(text.encode())
            yield pa.RecordBatch.from_pylist([dict(zip((*node, "sha"), d, strict=True)) for d in done], schema)
        if last:
            yield pa.RecordBatch.from_pylist([dict(zip((*node, "sha"), (*last, digest.hexdigest()), strict=True))], schema)

    schema = pa.schema([*((c, pa.int64()) for c in node), ("sha", pa.string())])
    read = ranges.repartition(*node).sortWithinPartitions(*node, "low").mapInArrow(run, "depth long, a long, b long, sha string")
    return read.select("depth", F.struct("a", "b").alias("print"), F.col("sha").alias("ends_sha256"))


def prefix_trie(conversations: DataFrame, branches: DataFrame) -> DataFrame:
    """One row per node of the trie of all conversations: each different beginning, from the empty one on.

    branches (conv_id, base_id, head) says which conversations start with the
    first ``head`` turns of another (all if it has fewer, none if it isn't
    there) in place of as many of their own; a conversation has one at most.
    Turns come in the order of turn, nulls first, then of role and text.

    Columns: conv_id (the smallest of the node's members, which all begin so),
    depth, parent_conv_id (conv_id of the parent; null at the root), n_convs
    (members), n_children, n_leaves (nodes without children in its subtree,
    itself included), saved_tokens (words that storing each node of the subtree
    once saves) and ends_sha256 (of the ids of members that end here). No
    conversations give no nodes.
    """
    ship_package(conversations.sparkSession)
    for seed in count():
        turns = with_keys(conversations, seed)
        beginnings, convs = prefixes(stage(in_order(turns), "turns"), branches)
        nodes = stage(beginnings.groupBy(*NODE).agg(
            F.min("conv_id").alias("conv_id"), F.max("length").alias("longest"), F.min("before").alias("before"),
            F.min("key").alias("key"), (F.min("key") != F.max("key")).alias("mixed"),
        ), "trie-nodes")
        # Equal prints with equal last turns have equal prints before them, so this proves whole beginnings equal.
        if nodes.where("mixed").isEmpty() and keys_are_exact(turns):
            break

    # From which depth on a conversation represents its nodes, the words before that, and whether it ends at a leaf.
    stands = nodes.groupBy("conv_id").agg(
        F.min("depth").alias("first"), F.min_by("before", "depth").alias("shared"), F.max(F.col("longest") == F.col("depth")).alias("leaf")
    )
    marks = convs.join(stands, "conv_id", "left").select(
        "conv_id", F.coalesce("first", F.col("length") + 1).alias("first"), F.coalesce("shared", "total").alias("shared"),
        F.coalesce("leaf", F.lit(False)).alias("leaf"),
    )
    parts = beginnings.select("conv_id", "part").distinct().join(marks, "conv_id")
    new_child = (F.col("length") > F.col("depth")) & (F.col("first") <= F.col("depth") + 1)
    figures = stage(beginnings.join(parts, ["conv_id", "part"]).groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.min_by("first", "conv_id").alias("first"),
        F.count_if(new_child).alias("n_children"), F.count_if("leaf").alias("n_leaves"),
        F.sum(F.greatest(F.col("shared") - F.col("before"), F.lit(0))).alias("saved_tokens"), F.min("key").alias("key"),
    ), "trie-figures")

    # A node whose conversation doesn't represent the parent too has to look the parent up.
    parents = figures.where("n_children > 0").select((F.col("depth") + 1).alias("depth"), F.col("print").alias("parent"), F.col("conv_id").alias("above"))
    seeking = figures.where("first = depth and depth > 1").select("depth", "print", without("print", "key").alias("parent"))
    found = seeking.join(parents.where("depth > 1"), ["depth", "parent"]).select(*NODE, "above")
    top = parents.where("depth = 1").select("depth", F.col("above").alias("top"))
    above = F.when(F.col("depth") > 0, F.coalesce("above", "top", "conv_id"))
    return (
        figures.join(found, NODE, "left").join(F.broadcast(top), "depth", "left").join(end_digests(beginnings), NODE, "left")
        .select(
            "conv_id", "depth", above.alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens",
            F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )
