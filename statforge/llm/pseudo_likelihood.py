"""Language-model scores of documents: a masked pseudo-likelihood.

A small network sees the two words on either side of a place and predicts the
word that belongs there. A document's score is the sum of the log-probabilities
of all its words, each predicted from both sides.

The most frequent words are symbols of their own, the more of them the larger the
corpus is; all others share symbols by their ending, within which each word is as
likely as it is frequent in the whole corpus. The network first predicts a group
of about equally frequent symbols, then the symbol within it, so a word costs the
square root of their number. The counts behind this are a table with every word: those that are common
go to all tasks, the others are joined in. Training covers the whole corpus too,
with every word masked in one of the passes: each task follows the gradient over
the masked words of its own documents in numpy, from the current weights, and
Spark averages what the tasks arrive at.
"""

from __future__ import annotations

import math
import re
import zlib
from array import array
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statforge.llm.tables import map_texts
from statforge.plans.staging import stage
from statforge.session import ship_package

#: Fewest words that are symbols of their own; there are ``GROWTH`` times the fourth root of the corpus's words otherwise.
FREQUENT = 192
GROWTH = 16
ENDINGS = 64
#: Words at least this frequent are common. There are at most half a million of them, however large the corpus.
COMMON = 2e-6
HIDDEN = 24
SIDES = (-2, -1, 1, 2)
#: Each pass masks another part of the words; together they mask every word once.
PASSES = 2
#: Words of the first gradient steps of a task. Later steps take a ``SHARE``-th of the words before them, up to ``LARGEST``.
BATCH = 512
SHARE = 32
LARGEST = 16_384
RATE = 0.1
REMEMBER = 300_000
WORD = re.compile(r"\w+")


@dataclass
class Model:
    """What the network and the counts have learned.

    symbols: of frequent words. shared: by symbol, the log of how often the words
    that share it occur, 0 for a word of its own. common: how often each common
    word occurs that shares a symbol. counts: (word, n) of all words that do and
    occur more than once; any other word counts as one that occurs once.
    """

    symbols: dict[str, int]
    shared: np.ndarray
    weights: np.ndarray
    common: dict[str, int]
    counts: DataFrame | None

    @property
    def size(self) -> int:
        return len(self.shared)

    @property
    def width(self) -> int:
        """Symbols in a group."""
        return group_width(self.size)

    def parts(self, weights: np.ndarray) -> Parts:
        """Views of a flat weight vector."""
        cuts = np.cumsum([math.prod(shape) for shape in shapes(self.size)])
        return Parts(*(w.reshape(shape) for w, shape in zip(np.split(weights, cuts[:-1]), shapes(self.size), strict=True)))


class Parts(NamedTuple):
    """Weights of the network: a vector for each symbol on each side, with one for no word, and what turns their sum into groups and symbols."""

    table: np.ndarray
    bias: np.ndarray
    groups: np.ndarray
    group_bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray


def group_width(size: int) -> int:
    return math.isqrt(size - 1) + 1


def shapes(size: int) -> list[tuple[int, ...]]:
    groups = -(-size // group_width(size))
    return [(len(SIDES), size + 1, HIDDEN), (HIDDEN,), (groups, HIDDEN), (groups,), (size, HIDDEN), (size,)]


def ending(word: str) -> int:
    return zlib.crc32(word[-2:].encode()) % ENDINGS


def _ending(word: Column) -> Column:
    return (F.crc32(F.right(word, F.lit(2))) % ENDINGS).cast("int")


class Reader:
    """Turns texts into numbered words, their symbols and their neighbours."""

    def __init__(self, model: Model):
        self.model = model
        self.forget()

    def forget(self) -> None:
        """Start numbering anew; number 0 stands for no word."""
        self.numbers: dict[str, int] = {}
        self.words, self.symbols, self.log_counts = [""], array("i", [self.model.size]), array("d", [0.0])

    def number(self, word: str) -> int:
        """Number a new word; its log count is nan if only the table of counts can tell it."""
        n = self.numbers[word] = len(self.words)
        self.words.append(word)
        own = self.model.symbols.get(word)
        if own is None:
            common = self.model.common.get(word)
            self.symbols.append(len(self.model.symbols) + ending(word))
            self.log_counts.append(math.log(common) if common else math.nan)
        else:
            self.symbols.append(own)
            self.log_counts.append(0.0)
        return n

    def read(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of all words, and the number of words of each text."""
        if len(self.words) > REMEMBER:
            self.forget()
        numbers, line, lengths = self.numbers, array("i"), []
        for text in texts:
            own = [numbers.get(w) or self.number(w) for w in WORD.findall((text or "").lower())]
            line.extend(own)
            lengths.append(len(own))
        return np.array(line, np.int32), np.array(lengths, np.int64)


def read_words(documents: DataFrame, model: Model, name: str) -> DataFrame:
    """Each document's words as the network sees them, written once for all that use them.

    (doc_id, symbols, known, others): symbols as little-endian 32-bit integers,
    the summed log counts of common words, and the words whose count is in the
    table of counts only.
    """
    shared = documents.sparkSession.sparkContext.broadcast(replace(model, weights=np.empty(0), counts=None))

    def start() -> Callable[[list[str | None]], dict[str, list]]:
        reader = Reader(shared.value)

        def run(texts: list[str | None]) -> dict[str, list]:
            number, lengths = reader.read(texts)
            log_n, ends = np.array(reader.log_counts)[number], np.cumsum(lengths)
            symbols = np.array(reader.symbols, "<i4")[number].tobytes()
            owner = np.repeat(np.arange(len(texts)), lengths)
            others: list[list[str]] = [[] for _ in texts]
            for k in np.flatnonzero(np.isnan(log_n)).tolist():
                others[owner[k]].append(reader.words[number[k]])
            return {
                "symbols": [symbols[4 * (end - n) : 4 * end] for end, n in zip(ends.tolist(), lengths.tolist(), strict=True)],
                "known": np.bincount(owner, np.nan_to_num(log_n), len(texts)), "others": others,
            }

        return run

    new = {"symbols": ("binary", pa.binary()), "known": ("double", pa.float64()), "others": ("array<string>", pa.list_(pa.string()))}
    return stage(map_texts(documents, ["doc_id"] if "doc_id" in documents.columns else [], new, start), name)


def surroundings(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Symbols of all words, the symbols around each (``size`` for none), and the number of words of each text."""
    parts = [np.frombuffer(t, "<i4") for t in texts.to_pylist()]
    lengths = np.array([len(p) for p in parts], np.int64)
    symbols = np.concatenate([np.empty(0, np.int32), *parts])
    # Two places for no word lie between texts, and at both ends.
    at = np.arange(len(symbols)) + 2 * np.repeat(np.arange(1, len(parts) + 1), lengths)
    row = np.full(len(symbols) + 2 * len(parts) + 2, size, np.int32)
    row[at] = symbols
    return symbols, np.stack([row[at + side] for side in SIDES]), lengths


def hidden(w: Parts, around: np.ndarray) -> np.ndarray:
    """Hidden values, one column for each word: numpy sums along rows much faster than within short ones."""
    total = w.table[0][around[0]]
    for s in range(1, len(SIDES)):
        total += w.table[s][around[s]]
    return np.tanh(total.T + w.bias[:, None], order="C")


def choice(h: np.ndarray, out: np.ndarray, bias: np.ndarray, target: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log-probability of each target, and the probabilities of all that could stand there."""
    z = out @ h + bias[:, None]
    z -= z.max(0)
    chosen = z[target, np.arange(len(target))]
    p = np.exp(z, out=z)
    total = p.sum(0)
    p /= total
    return chosen - np.log(total), p


def runs(group: np.ndarray, width: int) -> Iterator[tuple[slice, slice]]:
    """For each group in sorted order: the places that have it, and its symbols."""
    starts = np.flatnonzero(np.diff(group, prepend=-1))
    for a, b in zip(starts, [*starts[1:], len(group)], strict=True):
        yield slice(a, b), slice(group[a] * width, (group[a] + 1) * width)


def log_probabilities(model: Model, target: np.ndarray, around: np.ndarray) -> np.ndarray:
    """Of each word given those around it, but for the log of its own count if it shares its symbol."""
    w, width = model.parts(model.weights), model.width
    result = np.empty(len(target))
    for k in range(0, len(target), LARGEST):
        order = k + np.argsort(target[k : k + LARGEST], kind="stable")
        t, h = target[order], hidden(w, around[:, order])
        found = choice(h, w.groups, w.group_bias, t // width)[0]
        for at, own in runs(t // width, width):
            found[at] += choice(h[:, at], w.out[own], w.out_bias[own], t[at] - own.start)[0]
        result[order] = found
    return result - model.shared[target]


def gradient(model: Model, weights: np.ndarray, target: np.ndarray, around: np.ndarray) -> np.ndarray:
    """Of the summed negative log-probability of these words, by weight."""
    order = np.argsort(target, kind="stable")
    t, around = target[order], around[:, order]
    w, result = model.parts(weights), np.zeros_like(weights)
    g, group = model.parts(result), t // model.width
    h = hidden(w, around)

    def learn(at: slice, own: slice, out: str, bias: str, target: np.ndarray) -> np.ndarray:
        p = choice(h[:, at], getattr(w, out)[own], getattr(w, bias)[own], target)[1]
        p[target, np.arange(len(target))] -= 1
        getattr(g, out)[own] = p @ h[:, at].T
        getattr(g, bias)[own] = p.sum(1)
        return getattr(w, out)[own].T @ p

    back = learn(slice(None), slice(None), "groups", "group_bias", group)
    for at, own in runs(group, model.width):
        back[:, at] += learn(at, own, "out", "out_bias", t[at] - own.start)
    back *= 1 - h * h
    g.bias[:] = back.sum(1)
    rows = back.astype(np.float64)
    for s in range(len(SIDES)):
        g.table[s] = np.stack([np.bincount(around[s], row, model.size + 1) for row in rows], 1)
    return result


class Learner:
    """Follows the gradient over the words it is given, in steps as long as what each weight has seen allows (Adagrad)."""

    def __init__(self, model: Model):
        self.model, self.weights, self.seen = model, model.weights.copy(), 0
        self.squares = np.ones_like(self.weights)

    def learn(self, target: np.ndarray, around: np.ndarray) -> None:
        k = 0
        while k < len(target):
            n = min(LARGEST, max(BATCH, self.seen // SHARE))
            grad = gradient(self.model, self.weights, target[k : k + n], around[:, k : k + n])
            self.squares += grad * grad
            self.weights -= RATE * grad / np.sqrt(self.squares)
            self.seen += len(target[k : k + n])
            k += n


def masked(lengths: np.ndarray, k: int, passes: int) -> np.ndarray:
    """Which words of texts of these lengths pass k masks, by their place in their text."""
    place = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    return place % passes == k


def word_counts(documents: DataFrame) -> DataFrame:
    """(word, n) over all documents, counted in each task before they are shuffled."""
    ship_package(documents.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def flush() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"word": pa.array(counts.keys(), pa.string()), "n": pa.array(counts.values(), pa.int64())})

        for batch in batches:
            for text in batch.column("text").to_pylist():
                counts.update(WORD.findall((text or "").lower()))
            if len(counts) > REMEMBER:
                yield flush()
                counts.clear()
        yield flush()

    return documents.select("text").mapInArrow(run, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def learn_words(documents: DataFrame) -> Model:
    """The words of all documents with their counts, and a network that knows no more than those. The driver gets the common words only."""
    counts = stage(word_counts(documents), "word-counts")
    total = counts.agg(F.sum("n")).first()[0] or 0
    top = counts.orderBy(F.desc("n"), "word").limit(max(FREQUENT, int(GROWTH * total**0.25))).collect()
    rare = counts
    if top:
        n, word = top[-1]["n"], top[-1]["word"]
        rare = counts.where((F.col("n") < n) | (F.col("n") == n) & (F.col("word") > word))
    sums = {r["ending"]: r["n"] for r in rare.groupBy(_ending(F.col("word")).alias("ending")).agg(F.sum("n").alias("n")).collect()}
    common = {r["word"]: r["n"] for r in rare.where(F.col("n") >= COMMON * total).collect()}
    # One more than there are, for a word that the corpus doesn't hold.
    endings = np.array([sums.get(k, 0) + 1.0 for k in range(ENDINGS)])
    shared = np.log(np.concatenate([np.ones(len(top)), endings]))
    model = Model({r["word"]: k for k, r in enumerate(top)}, shared, np.empty(0), common, rare.where("n > 1"))
    model.weights = first_weights(model, np.array([*(r["n"] for r in top), *endings], np.float64))
    return model


def train(documents: DataFrame, passes: int = PASSES) -> Model:
    """Fit the model on all documents. The driver gets the common words and the averaged weights only."""
    model = learn_words(documents)
    return fit(read_words(documents, model, "training-words"), model, passes)


def fit(words: DataFrame, model: Model, passes: int = PASSES) -> Model:
    """The model with a network trained on words that were read for it."""
    for k in range(passes):
        model = replace(model, weights=_one_pass(words, model, k, passes))
    return model


def first_weights(model: Model, counts: np.ndarray) -> np.ndarray:
    """Those of a network that predicts every symbol as often as it occurs, whatever stands around it."""
    weights = np.random.default_rng(0).normal(0, 0.1, sum(map(math.prod, shapes(model.size)))).astype(np.float32)
    w = model.parts(weights)
    w.out_bias[:] = np.log(counts)
    w.group_bias[:] = np.log(np.add.reduceat(counts, np.arange(0, model.size, model.width)))
    return weights


def _one_pass(words: DataFrame, model: Model, k: int, passes: int) -> np.ndarray:
    ship_package(words.sparkSession)
    shared = words.sparkSession.sparkContext.broadcast(replace(model, symbols={}, common={}, counts=None))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        learner, seen = Learner(model), 0
        for batch in batches:
            target, around, lengths = surroundings(batch.column("symbols"), model.size)
            mine = masked(lengths, k, passes)
            learner.learn(target[mine], around[:, mine])
            seen += len(target)
        if seen:
            weights = learner.weights
            columns = {"cell": np.arange(len(weights), dtype=np.int32), "total": weights.astype(np.float64) * seen, "n": np.full(len(weights), seen)}
            yield pa.RecordBatch.from_pydict(columns)

    sums = words.select("symbols").mapInArrow(run, "cell int, total double, n bigint").groupBy("cell").agg((F.sum("total") / F.sum("n")).alias("mean"))
    rows = sums.toPandas()
    weights = model.weights.copy()
    weights[rows["cell"].to_numpy(np.int64)] = rows["mean"]
    return weights


def score(documents: DataFrame, model: Model) -> DataFrame:
    """Per document row: doc_id, n_words, log_likelihood (0 without words) and per_word, its mean (null without words)."""
    return score_words(read_words(documents, model, "words-to-score"), model)


def train_and_score(documents: DataFrame) -> DataFrame:
    """``score`` of all documents by a model trained on them, with each text read once for both."""
    model = learn_words(documents)
    words = read_words(documents, model, "words")
    return score_words(words, fit(words, model))


def score_words(words: DataFrame, model: Model) -> DataFrame:
    """``score`` of documents whose words were read for this model."""
    ship_package(words.sparkSession)
    shared = words.sparkSession.sparkContext.broadcast(replace(model, symbols={}, common={}, counts=None))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            target, around, lengths = surroundings(batch.column("symbols"), model.size)
            owner = np.repeat(np.arange(len(lengths)), lengths)
            sums = np.bincount(owner, log_probabilities(model, target, around), len(lengths)) + batch.column("known").to_numpy()
            columns = [batch.column("doc_id"), pa.array(lengths), pa.array(sums), batch.column("others")]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "known", "others"])

    kind = words.schema["doc_id"].dataType.simpleString()
    scored = words.select("doc_id", "symbols", "known", "others").mapInArrow(run, f"doc_id {kind}, n_words bigint, known double, others array<string>")
    rows = stage(scored.withColumn("row", F.monotonically_increasing_id()), "word-scores")
    counted = rows.select("row", F.explode("others").alias("word")).join(model.counts, "word").groupBy("row").agg(F.sum(F.log("n")).alias("more"))
    out = rows.join(counted, "row", "left").select("doc_id", "n_words", (F.col("known") + F.coalesce("more", F.lit(0.0))).alias("log_likelihood"))
    return out.withColumn("per_word", F.try_divide("log_likelihood", "n_words"))
