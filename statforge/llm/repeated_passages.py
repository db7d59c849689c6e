"""Passages of fifty words or more that repeat across documents, by a sparse suffix array.

Of all suffixes only those at minimisers are kept: positions whose sixteen words
have the smallest hash in some stretch of fifty. Equal passages have equal
minimisers, so a repeated passage always meets itself at one. Kept suffixes whose
sixteen words occur in one text only are dropped. The rest are sorted with what
follows and precedes them, neighbours are compared, and matches are extended to
both sides as far as fifty-word windows repeat.

Texts that occur more than once, and equal surroundings of a suffix, are handled
once and their results joined back, so copies don't pile up in a task.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statforge.llm.tables import map_texts
from statforge.plans.staging import stage

PASSAGE = 50
GRAM = 16
#: Any fifty words hold this many runs of sixteen; the one with the smallest hash is a minimiser.
RUNS = PASSAGE - GRAM + 1
REMEMBER = 300_000
#: Different suffixes with the same first sixteen words that one task sorts and compares: about 100 MB, read as a stream.
LARGEST = 200_000
WORD = re.compile(r"\w+")
FACTOR = 0x9E3779B97F4A7C15


def words(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def minimisers(own: list[str], seen: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
    """Positions of a text's minimisers and the hash of the sixteen words at each; none in under fifty words."""
    if len(own) < PASSAGE:
        return np.zeros(0, np.int32), np.zeros(0, np.int64)
    if len(seen) > REMEMBER:
        seen.clear()
    for w in own:
        if w not in seen:
            seen[w] = xxhash.xxh64_intdigest(w)
    h = np.array([seen[w] for w in own], np.uint64)
    n = len(own) - GRAM + 1
    gram = np.zeros(n, np.uint64)
    for k in range(GRAM):
        gram = gram * np.uint64(FACTOR) + h[k : k + n]
    gram = (gram ^ (gram >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    at = [np.arange(s, e) + np.lib.stride_tricks.sliding_window_view(gram[s : e + RUNS - 1], RUNS).argmin(1)
          for s in range(0, n - RUNS + 1, 50_000) for e in [min(s + 50_000, n - RUNS + 1)]]
    at = np.unique(np.concatenate(at))
    return at.astype(np.int32), gram[at].view(np.int64)


def _surroundings(texts: DataFrame) -> DataFrame:
    """(text_hash, at, after, before) for each kept suffix: fifty words from it on, and those before it, nearest first."""

    def start() -> Callable[[list[str | None]], dict[str, list]]:
        return lambda rows: {"own": [words(t) for t in rows]}

    cut = map_texts(texts, ["text_hash", "kept"], {"own": ("array<string>", pa.list_(pa.string()))}, start)
    return cut.select("text_hash", "own", F.explode("kept").alias("at")).select(
        "text_hash", "at", F.array_join(F.slice("own", F.col("at") + 1, PASSAGE), " ").alias("after"),
        F.array_join(F.reverse(F.slice("own", F.greatest(F.col("at") - RUNS + 2, F.lit(1)), F.least("at", F.lit(RUNS - 1)))), " ").alias("before"),
    )


class Neighbours:
    """Compares suffixes in sorted order; for each, how far around it fifty-word windows occur in another text.

    For every split of fifty words into some before and the rest after the
    suffix, it remembers the words before of the suffixes that agree with the
    current one in the rest: in sorted order those are always the latest ones.
    Suffixes that agree within one text only wait until another text has the window.
    """

    #: Stands for the suffixes of a window that several texts have: like any of them, it has more than one text.
    SEVERAL = (None, None, None, 0, 1)

    def __init__(self) -> None:
        self.last: list[str] = []
        self.met: list[dict[int, list]] = [{} for _ in range(RUNS)]
        self.open: list[list] = []

    def add(self, key: int, after: str, before: str, low: int, high: int) -> Iterator[tuple[int, int, int]]:
        """Take the next suffix, with the lowest and highest hash of the texts that have it; gives (key, words before, words after) of those whose matches are complete."""
        own = after.split(" ")
        same = next((k for k, (a, b) in enumerate(zip(own, self.last, strict=False)) if a != b), min(len(own), len(self.last)))
        self.last = own
        if same < GRAM:
            yield from self.close()
        row = [key, -1, -1, low, high]  # key, most and least words before the suffix in a repeated window, texts
        self.open.append(row)
        chain, back = 0, before.split(" ") if before else []
        for k in range(min(RUNS, len(back) + 1)):
            if k:
                chain = hash((chain, back[k - 1]))
            if PASSAGE - k > same:
                self.met[k].clear()
            if PASSAGE - k > len(own):
                continue
            other = self.met[k].setdefault(chain, row)
            if other is row:
                continue
            if low == high == other[3] == other[4]:
                self.met[k].setdefault((chain,), []).append(row)
                continue
            for r in (row, *([] if other is self.SEVERAL else [other]), *self.met[k].pop((chain,), ())):
                r[1], r[2] = max(r[1], k), k if r[2] < 0 else min(r[2], k)
            self.met[k][chain] = self.SEVERAL
        for k in range(len(back) + 1, RUNS):
            if PASSAGE - k > same:
                self.met[k].clear()

    def close(self) -> Iterator[tuple[int, int, int]]:
        yield from ((key, most, PASSAGE - least) for key, most, least, *_ in self.open if most >= 0)
        self.open = []
        for m in self.met:
            m.clear()


def _matches(distinct: DataFrame) -> DataFrame:
    """(around, back, ahead): per different surroundings, the repeated words before and from the suffix on.

    Suffixes that can match begin with the same sixteen words, so they are
    sorted in one task, up to ``LARGEST`` of them.
    """
    shards = int(distinct.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    begun = distinct.withColumn("gram", F.xxhash64(F.substring_index("after", " ", GRAM)))
    large = stage(begun.groupBy("gram").count().where(F.col("count") > LARGEST).select("gram"), "large-groups")
    rest = begun.join(F.broadcast(large), "gram", "left_anti")
    placed = rest.repartition(shards, "gram").sortWithinPartitions("gram", "after", "before")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        near = Neighbours()
        for batch in batches:
            found = []
            for row in zip(batch["around"], batch["after"], batch["before"], batch["low"], batch["high"], strict=True):
                found += near.add(*row)
            yield pd.DataFrame(found, columns=["around", "back", "ahead"])
        yield pd.DataFrame([*near.close()], columns=["around", "back", "ahead"])

    own = placed.select("around", "after", "before", "low", "high").mapInPandas(run, "around bigint, back int, ahead int")
    return own.unionByName(_matches_of_large_groups(begun.join(F.broadcast(large), "gram", "left_semi")))


def _matches_of_large_groups(near: DataFrame) -> DataFrame:
    """The matches of suffixes of which too many begin alike for one task: by the hash of each fifty-word window around them."""
    near = near.select("around", "low", "high", F.split("after", " ").alias("a"), F.when(F.col("before") == "", F.array().cast("array<string>")).otherwise(F.split("before", " ")).alias("b"))
    windows = near.select("around", "low", "high", "a", "b", F.explode(F.sequence(F.lit(0), F.least(F.size("b"), F.lit(RUNS - 1)))).alias("k"))
    windows = windows.where(F.size("a") >= PASSAGE - F.col("k")).select(
        "around", "low", "high", "k", F.xxhash64("k", F.slice("a", F.lit(1), PASSAGE - F.col("k")), F.slice("b", F.lit(1), F.col("k"))).alias("window")
    )
    windows = stage(windows, "large-group-windows")
    shared = windows.groupBy("window").agg(F.min("low").alias("low"), F.max("high").alias("high")).where("low != high")
    return windows.join(shared, "window", "left_semi").groupBy("around").agg(
        F.max("k").alias("back"), (F.lit(PASSAGE) - F.min("k")).alias("ahead")
    )


def repeated_passages(documents: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_repeated, passages), one row per document row that shares a passage with another row.

    passages: [start, end) in words of every passage whose fifty-word windows all
    occur in another document as well, whatever the case and punctuation; a
    document row with the same text counts as another. n_repeated: words in
    them. Documents of fewer than fifty words, empty ones and nulls share none.
    """
    own = documents.select("doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"), "text")

    def start() -> Callable[[list[str | None]], dict[str, list]]:
        seen: dict[str, int] = {}

        def run(texts: list[str | None]) -> dict[str, list]:
            cut = [words(t) for t in texts]
            found = [minimisers(w, seen) for w in cut]
            return {"n_words": [len(w) for w in cut], "at": [f[0] for f in found], "gram": [f[1] for f in found]}

        return run

    new = {"n_words": ("int", pa.int32()), "at": ("array<int>", pa.list_(pa.int32())), "gram": ("array<bigint>", pa.list_(pa.int64()))}
    rows = stage(map_texts(own, ["doc_id", "text_hash"], new, start).where(F.col("n_words") >= PASSAGE), "minimisers")
    texts = rows.groupBy("text_hash").agg(
        F.count("*").alias("copies"), F.min("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"), F.first("at").alias("at"), F.first("gram").alias("gram")
    )
    texts = stage(texts, "texts")
    suffixes = texts.select("text_hash", F.explode(F.arrays_zip("at", "gram")).alias("s")).select("text_hash", "s.at", "s.gram")
    shared = suffixes.groupBy("gram").agg(F.min("text_hash").alias("low"), F.max("text_hash").alias("high")).where("low != high").select("gram")
    kept = suffixes.join(stage(shared, "shared-grams"), "gram").groupBy("text_hash").agg(F.collect_list("at").alias("kept"))
    kept = kept.join(texts.select("text_hash", F.col("doc_id").alias("one")), "text_hash")
    one = own.join(kept, "text_hash").where(F.col("doc_id").eqNullSafe(F.col("one"))).select("text_hash", "kept", "text")
    around = stage(_surroundings(one).withColumn("around", F.xxhash64("after", "before")), "surroundings")
    distinct = around.groupBy("around").agg(
        F.min("text_hash").alias("low"), F.max("text_hash").alias("high"), F.first("after").alias("after"), F.first("before").alias("before")
    )
    distinct = stage(distinct, "different-surroundings")
    back = F.when(F.col("before") == "", 0).otherwise(F.size(F.split("before", " ")))
    alike = distinct.where("low != high").select("around", back.alias("back"), F.size(F.split("after", " ")).alias("ahead")).where(F.col("back") + F.col("ahead") >= PASSAGE)
    matches = stage(_matches(distinct).unionByName(alike).groupBy("around").agg(F.max("back").alias("back"), F.max("ahead").alias("ahead")), "all-matches")
    spans = around.select("text_hash", "at", "around").join(matches, "around").select(
        "text_hash", F.struct((F.col("at") - F.col("back")).alias("start"), (F.col("at") + F.col("ahead")).alias("end")).alias("span")
    )
    copied = texts.where("copies > 1").select("text_hash", F.struct(F.lit(0).alias("start"), F.col("n_words").alias("end")).alias("span"))
    joined = F.aggregate(
        F.array_sort(F.collect_set("span")), F.array().cast("array<struct<start:int,end:int>>"),
        lambda done, s: F.when((F.size(done) > 0) & (F.element_at(done, -1)["end"] >= s["start"]), F.concat(
            F.slice(done, 1, F.size(done) - 1),
            F.array(F.struct(F.element_at(done, -1)["start"].alias("start"), F.greatest(F.element_at(done, -1)["end"], s["end"]).alias("end"))),
        )).otherwise(F.concat(done, F.array(s))),
    )
    passages = stage(spans.unionByName(copied).groupBy("text_hash").agg(joined.alias("passages")), "passages")
    total = F.aggregate("passages", F.lit(0), lambda n, s: n + s["end"] - s["start"])
    return rows.select("doc_id", "text_hash", "n_words").join(passages, "text_hash").select("doc_id", "n_words", total.alias("n_repeated"), "passages")
