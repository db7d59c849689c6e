"""Spelling variants: the words of a corpus that differ by one letter, and the form that each most likely stands for.

Trying every other word against each one would take the square of the
vocabulary. Instead, each word generates the words that one deleted or replaced
letter makes of it, and asks a Bloom filter whether the corpus has them. The
filters, one for each word length, are small enough to be sent to all tasks.
Only edits that a filter admits are shuffled to the vocabulary, where an exact
join removes those it admitted wrongly.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statforge.llm.tables import UPPER
from statforge.plans.staging import stage
from statforge.session import ship_package

#: Words of a text: runs of Latin letters of one byte (U+00C0 to U+00FF holds two signs that count as letters here).
RUN = "[A-Za-z\\u00C0-\\u00FF]+"
LETTERS = np.array([*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)], np.uint64)
MIN_LENGTH, MIN_COUNT = 5, 3

#: Filters have blocks of 64 bits, of which a word sets four; so many words share a block, up to the largest filters.
WORDS_A_BLOCK = 4
#: Blocks (of 8 bytes) of all filters sent at once. A length with more words gets a denser filter, which admits more edits.
MAX_BLOCKS = 1 << 21

#: Arrow batches that are worked on together, as the same edit is made to all words of a length at once.
BATCHES = 64

BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
INVERSE = pow(BASE, -1, 1 << 64)


def words_of(documents: DataFrame) -> DataFrame:
    """(doc_id, word): every word of every text, repeats included, with A-Z in lower case; null texts have none."""
    words = documents.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(RUN), F.lit(0))).alias("word"))
    return words.select("doc_id", F.translate("word", UPPER, UPPER.lower()).alias("word"))


def letters(words: list[str]) -> np.ndarray:
    """Words of one length as a matrix of code points."""
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), -1).astype(np.uint64)


def powers(n: int) -> np.ndarray:
    return np.array([pow(BASE, k, 1 << 64) for k in range(n)], np.uint64)


def keys(chars: np.ndarray) -> np.ndarray:
    """Polynomial hash of each row, modulo 2**64; an edit changes it by a term that is quick to compute."""
    return (chars * powers(chars.shape[1])).sum(axis=1, dtype=np.uint64)


def places(key: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """The block of each key, and its four bits there."""
    mixed = (key ^ (key >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    bits = np.zeros(len(key), np.uint64)
    for k in range(4):
        bits |= np.uint64(1) << ((mixed >> np.uint64(6 * k)) & np.uint64(63))
    return (mixed >> np.uint64(24)) % np.uint64(blocks), bits


def build_filters(vocabulary: DataFrame, blocks: dict[int, int]) -> dict[int, np.ndarray]:
    """A filter of ``blocks[length]`` blocks for each of these word lengths."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = by_length(batch.column("word").to_pylist())
            for length, index in words.items():
                block, bits = places(keys(index[1]), blocks[length])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(block), length, np.int32)), pa.array(block.astype(np.int32)), pa.array(bits.view(np.int64))],
                    ["length", "block", "bits"],
                )

    chosen = vocabulary.where(F.length("word").isin(list(blocks)))
    set_bits = chosen.select("word").mapInArrow(run, "length int, block int, bits long")
    table = set_bits.groupBy("length", "block").agg(F.bit_or("bits").alias("bits")).toArrow()
    length, block, bits = (table.column(c).to_numpy() for c in ("length", "block", "bits"))
    filters = {}
    for n, size in blocks.items():
        filters[n] = np.zeros(size, np.uint64)
        filters[n][block[length == n]] = bits[length == n].view(np.uint64)
    return filters


def by_length(words: list[str]) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """By word length, where such words are in the list and their letters."""
    found: dict[int, list[int]] = {}
    for k, word in enumerate(words):
        found.setdefault(len(word), []).append(k)
    return {n: (np.array(index), letters([words[k] for k in index])) for n, index in found.items()}


def edits(chars: np.ndarray, filters: dict[int, np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(row, letters) of the words one edit away that a filter admits: deletions, and replacements by a smaller letter.

    The reverse of such an edit is found from the other word. One of several
    equal letters in a row is deleted only once, so no pair comes up twice.
    """
    n, length = chars.shape
    power, key = powers(length), keys(chars)
    if length in filters:
        blocks = filters[length]
        for at in range(length):
            own = chars[:, at]
            for letter in LETTERS:
                rows = np.flatnonzero(own > letter)
                block, bits = places(key[rows] + (letter - own[rows]) * power[at], len(blocks))
                rows = rows[blocks[block] & bits == bits]
                if len(rows):
                    made = chars[rows]
                    made[:, at] = letter
                    yield rows, made
    if length - 1 in filters:
        blocks = filters[length - 1]
        before = np.zeros(n, np.uint64)
        for at in range(length):
            term = chars[:, at] * power[at]
            after = key - before - term
            rows = np.flatnonzero(chars[:, at] != chars[:, at - 1]) if at else np.arange(n)
            block, bits = places((before + after * np.uint64(INVERSE))[rows], len(blocks))
            rows = rows[blocks[block] & bits == bits]
            if len(rows):
                yield rows, np.delete(chars[rows], at, axis=1)
            before = before + term


def passes(lengths: dict[int, int]) -> list[dict[int, int]]:
    """Blocks of each length's filter, in as many rounds as it takes to send ``MAX_BLOCKS`` at most at once."""
    rounds: list[dict[int, int]] = [{}]
    for length, words in sorted(lengths.items()):
        size = min(-(-words // WORDS_A_BLOCK), MAX_BLOCKS)
        if sum(rounds[-1].values()) + size > MAX_BLOCKS:
            rounds.append({})
        rounds[-1][length] = size
    return rounds


def neighbours(vocabulary: DataFrame) -> DataFrame:
    """(word, n, other, other_n) for all words that differ by one inserted, deleted or replaced letter, both ways round."""
    spark = vocabulary.sparkSession
    ship_package(spark)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    lengths = {r[0]: r[1] for r in vocabulary.groupBy(F.length("word")).count().collect()}
    found = None
    for blocks in passes(lengths):
        sent = spark.sparkContext.broadcast(build_filters(vocabulary, blocks))

        def run(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            filters = sent.value
            while some := list(islice(batches, BATCHES)):
                table = pa.Table.from_batches(some)
                for index, chars in by_length(table.column("word").to_pylist()).values():
                    for rows, made in edits(chars, filters):
                        text = made.astype(np.uint32).tobytes().decode("utf-32-le")
                        width = made.shape[1]
                        edited = pa.array([text[k:k + width] for k in range(0, len(text), width)])
                        yield from table.take(index[rows]).append_column("other", edited).combine_chunks().to_batches()

        spread = vocabulary.select("word", "n").repartition(tasks, "word")  # few bytes, but much work
        near = spread.mapInArrow(run, "word string, n long, other string")
        found = near if found is None else found.union(near)
    exact = stage(found.join(vocabulary.select(F.col("word").alias("other"), F.col("n").alias("other_n")), "other"), "spelling-pairs")
    return exact.select("word", "n", "other", "other_n").union(exact.select("other", "other_n", "word", "n"))


def roots(forms: DataFrame) -> DataFrame:
    """(word, root) for all words of ``forms`` (word, form): where following the forms ends.

    Each round doubles the steps taken, and forms occur at least twice as often
    as their words, so few rounds are needed.
    """
    steps = stage(forms.select("word", F.col("form").alias("root")), "spelling-steps")
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stage(steps.join(onward, "root", "left"), "spelling-steps")
        steps = moved.select("word", F.coalesce("next", "root").alias("root"))
        if moved.where("next is not null").isEmpty():
            return steps


def variants(words: DataFrame) -> DataFrame:
    """Per word of five letters or more that occurs three times or more: its neighbours and its likely form.

    words has one row for each occurrence, in the column word; a null is none.
    Columns: word, form (the most frequent word one letter away, ties to the
    smallest, if it occurs at least twice as often; else null), root (where
    following forms ends; the word itself if it has none), n, n_near (number of
    neighbours) and form_n (how often the form occurs).
    """
    counts = words.groupBy("word").agg(F.count("word").alias("n"))
    vocabulary = stage(counts.where((F.length("word") >= MIN_LENGTH) & (F.col("n") >= MIN_COUNT)), "vocabulary")
    best = neighbours(vocabulary).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("less"), F.col("other").alias("form"))).alias("best")
    )
    likely = -F.col("best.less") >= 2 * F.col("n")
    known = stage(vocabulary.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(likely, F.col("best.form")).alias("form"), F.when(likely, -F.col("best.less")).alias("form_n"),
    ), "spelling-forms")
    return known.join(roots(known.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
