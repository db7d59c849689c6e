"""Near-duplicate documents by SimHash: fingerprints a few bits apart, and the groups that they link.

Two 64-bit fingerprints with at most three different bits share at least five
of their eight bytes at the same position. The inverted index therefore lists
fingerprints by five positional bytes: each fingerprint is posted once for each
of the 56 choices of five positions, and every pair that reaches the guaranteed
number of shared bytes meets in a posting list, while no other pair does. In a
list, shared bytes are tallied and the bit distance is verified.

A list holds different fingerprints only (copies count once), of which there
can be 2^24 at most since 40 of their 64 bits are equal, so a list always fits
a task. Long lists are linked by looking up each fingerprint's neighbours in a
table of the remaining 24 bits, in time proportional to the list. Lists give a
spanning forest of their links, never all pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statforge.llm.tables import map_texts, unused
from statforge.plans.staging import stage

SHINGLE = 3
MAX_BITS = 3
BYTES = 8
SEED = 42
#: Lists up to this length are compared pair by pair: longer ones cost less through the table of neighbours.
PAIRWISE = 2_000


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """The SimHash of a text's word shingles, unsigned; 0 if it has no words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()  # bytes: A-Z and ASCII white space only
    if not words:
        return 0
    line = b" ".join(words)
    size = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(size + 1) - 1
    n = max(1, len(words) - shingle + 1)
    starts, stops = (ends - size)[:n].tolist(), ends[-n:].tolist()
    counts = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, n, 65_536):
        h = np.array([digest(line[a:b], SEED) for a, b in zip(starts[at : at + 65_536], stops[at : at + 65_536], strict=True)], "<u8")
        counts += np.unpackbits(h.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(counts * 2 > n, bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """(doc_id, text_hash, print): one row per document row; print is the fingerprint as a signed 64-bit number."""
    source = documents.select("doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"), "text")

    def start() -> Callable[[list[str | None]], dict[str, list]]:
        return lambda texts: {"print": np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64)}

    return map_texts(source, ["doc_id", "text_hash"], {"print": ("bigint", pa.int64())}, start)


def _groups(near: Iterator[tuple[np.ndarray, np.ndarray]], n: int) -> np.ndarray:
    """The smallest index that each of n members reaches over links given in blocks (replayable)."""
    label = np.arange(n)
    links = list(near)
    while True:
        before = label.copy()
        for a, b in links:
            low = np.minimum(label[a], label[b])
            np.minimum.at(label, a, low)
            np.minimum.at(label, b, low)
        label = label[label]
        if np.array_equal(before, label):
            return label


def linked(prints: np.ndarray, positions: tuple[int, ...], max_bits: int = MAX_BITS) -> np.ndarray:
    """For sorted different fingerprints with equal bytes at ``positions``: the index of the first one each is linked to."""
    n = len(prints)
    if n <= PAIRWISE:
        a, b = np.triu_indices(n, 1)
        differ = prints[a] ^ prints[b]
        shared = BYTES - np.count_nonzero(differ.view(np.uint8).reshape(-1, BYTES), axis=1)
        near = (shared >= BYTES - max_bits) & (np.bitwise_count(differ) <= max_bits)
        return _groups(iter([(a[near], b[near])]), n)
    rest = np.zeros(n, np.int64)
    for k, at in enumerate(p for p in range(BYTES) if p not in positions):
        rest |= ((prints >> np.uint64(8 * at)) & np.uint64(255)).astype(np.int64) << (8 * k)
    free = 8 * (BYTES - len(positions))
    where = np.full(1 << free, -1, np.int32)
    where[rest] = np.arange(n)
    flips = [sum(1 << b for b in bits) for k in range(1, max_bits + 1) for bits in combinations(range(free), k)]
    label = np.arange(n)
    while True:
        before = label.copy()
        for flip in flips:
            other = where[rest ^ flip]
            label = np.where(other >= 0, np.minimum(label, label[other]), label)
        label = label[label]
        if np.array_equal(before, label):
            return label


def links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(a, b) with a < b (signed): links between different fingerprints that connect all that ``max_bits`` connects."""
    choices = list(combinations(range(BYTES), BYTES - max_bits))
    masks = [sum(255 << (8 * p) for p in c) for c in choices]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    parts = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # few bytes become many rows: keep all tasks
    posted = prints.select("print").repartition(parts, "print").distinct().select(
        "print",
        F.posexplode(F.array(*[F.col("print").bitwiseAND(F.lit(m).cast("long")) for m in signed])).alias("choice", "bytes"),
    )
    lists = posted.groupBy("choice", "bytes").agg(F.collect_list("print").alias("prints")).where(F.size("prints") > 1)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            low, high = [], []
            for choice, members in zip(batch["choice"], batch["prints"], strict=True):
                own = np.sort(np.asarray(members, np.int64))
                first = linked(own.view(np.uint64), choices[choice], max_bits)
                other = first != np.arange(len(own))
                low.append(own[first[other]])
                high.append(own[other])
            yield pd.DataFrame({"a": np.concatenate(low), "b": np.concatenate(high)})

    return lists.select("choice", "prints").mapInPandas(run, "a bigint, b bigint").distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b): connected nodes have the same root, one of them.

    Each round hangs every tree on its smallest neighbour, shortens the paths
    to their top, and keeps only links between different trees. Every table is
    written to the shared folder, so rounds don't repeat earlier ones.
    """
    edges = stage(edges, "links")
    roots = None
    while not edges.isEmpty():
        both = edges.select("a", "b").union(edges.select("b", "a"))
        up = stage(both.groupBy("a").agg(F.least("a", F.min("b")).alias("top")), "tops")
        while True:
            above = up.select(F.col("a").alias("top"), F.col("top").alias("next"))
            raised = stage(up.join(above, "top").select("a", F.col("next").alias("top"), (F.col("next") != F.col("top")).alias("moved")), "tops")
            up = raised.select("a", "top")
            if raised.where("moved").isEmpty():
                break
        if roots is None:
            roots = up.select(F.col("a").alias("node"), F.col("top").alias("root"))
        else:
            moved = up.select(F.col("a").alias("root"), "top")
            roots = stage(roots.join(moved, "root", "left").select("node", F.coalesce("top", "root").alias("root")), "roots")
        edges = stage(
            edges.join(up, "a").select(F.col("top").alias("a"), "b")
            .join(up.select(F.col("a").alias("b"), F.col("top").alias("b_top")), "b")
            .where("a != b_top").select(F.least("a", "b_top").alias("a"), F.greatest("a", "b_top").alias("b")).distinct(),
            "links",
        )
    return roots if roots is not None else edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def near_duplicate_groups(documents: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, text_hash, print, component_id, keep), one row per document row.

    component_id is the smallest doc_id of all documents that links reach. keep
    marks one row of each group: the smallest by doc_id, then text_hash; equal
    rows of the kept document are all marked. Null and empty texts have print 0.
    Nulls in doc_id count as the largest id.
    """
    prints = stage(fingerprints(documents, shingle), "prints")
    order = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "text_hash")
    classes = stage(prints.groupBy("print").agg(F.min(order).alias("first")), "print-classes")
    trees = components(links(classes, max_bits)).withColumnRenamed("node", "print")
    rooted = stage(trees.join(classes, "print"), "rooted")
    tops = stage(rooted.groupBy("root").agg(F.min("first").alias("group_first")), "group-tops")
    grouped = stage(rooted.join(tops, "root").select("print", "group_first"), "grouped")
    all_classes = stage(
        classes.join(grouped, "print", "left").select("print", F.coalesce("group_first", "first").alias("group_first")), "classes"
    )
    return prints.join(all_classes, "print").select(
        "doc_id", "text_hash", "print", F.col("group_first.doc_id").alias("component_id"),
        (order == F.col("group_first")).alias("keep"),
    )


def one_of_each_group(documents: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """The documents that ``near_duplicate_groups`` keeps, one row each, with their columns as they are."""
    ids, hashes, own_hash = (unused(documents, c) for c in ("kept_id", "kept_hash", "own_text_hash"))
    groups = near_duplicate_groups(documents, shingle, max_bits)
    kept = groups.where("keep").select(F.col("doc_id").alias(ids), F.col("text_hash").alias(hashes)).distinct()
    own = F.xxhash64(F.coalesce("text", F.lit("")))
    same = F.col("doc_id").eqNullSafe(F.col(ids)) & (own == F.col(hashes))
    left = documents.join(kept, same, "left_semi").withColumn(own_hash, own)
    return left.dropDuplicates(["doc_id", own_hash]).drop(own_hash)


def near_duplicate_report(documents: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """Per document row: doc_id, fingerprint (16 hex digits) and component_id."""
    return near_duplicate_groups(documents, shingle, max_bits).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )
