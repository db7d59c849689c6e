"""Toxic spans and document scores from a linear-chain conditional random field.

The field has two states per word, plain and toxic. Only documents carry
labels, so words are labelled first: a word of a toxic document is toxic if it,
or its beginning, occurs in toxic documents far more often than chance allows.
The field is then trained on those labelled words (log-likelihood, gradient by
forward-backward), and a small logistic model maps what the word marginals of a
document add up to onto its label.

Training uses a sample of at most ``SAMPLE`` labelled documents; scoring runs
over every document where it is read, without a shuffle.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Callable
from dataclasses import dataclass
from sys import intern

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statforge.llm.tables import map_texts, unused

SAMPLE = 5_000
TOXIC_FROM = 0.3
#: Lengths of the word beginnings that count as features beside the word itself.
STEMS = (4, 5, 6, 7)
#: Words of one training sequence, and columns that scoring runs side by side.
STRETCH = 48
COLUMN = 512
#: Words whose scores a task remembers.
REMEMBER = 300_000
WORD = re.compile(r"\w+")


def features(word: str) -> list[str]:
    return ["=" + word, *(word[:n] for n in STEMS if len(word) >= n)]


@dataclass
class Field:
    """weights by feature; bias; move[i][j]: log-weight from state i to j; fit: document model on (1, log evidence, peak)."""

    weights: dict[str, float]
    bias: float
    move: np.ndarray
    fit: np.ndarray

    def emission(self, word: str) -> float:
        w = self.weights
        return self.bias + sum(w.get(f, 0.0) for f in features(word))


def _follow(a: np.ndarray, b: np.ndarray, c: np.ndarray, d: np.ndarray) -> np.ndarray:
    """x[t] = (a[t] x[t-1] + b[t]) / (c[t] x[t-1] + d[t]) for a whole batch of chains laid end to end.

    The first step of each chain doesn't depend on x. The batch is cut into
    columns: their composed steps give each column's start, then all columns
    run side by side.
    """
    n, rows = len(a), min(COLUMN, max(1, int(len(a) ** 0.5)))
    cols = -(-n // rows)
    pad = cols * rows - n
    a, b, c, d = (np.concatenate([v, np.full(pad, z)]).reshape(cols, rows).T for v, z in ((a, 1.0), (b, 0.0), (c, 0.0), (d, 1.0)))
    pa, pb, pc, pd_ = np.ones(cols), np.zeros(cols), np.zeros(cols), np.ones(cols)
    for t in range(rows):
        pa, pb, pc, pd_ = a[t] * pa + b[t] * pc, a[t] * pb + b[t] * pd_, c[t] * pa + d[t] * pc, c[t] * pb + d[t] * pd_
        total = pa + pb + pc + pd_
        pa, pb, pc, pd_ = pa / total, pb / total, pc / total, pd_ / total
    start, x = np.empty(cols), 1.0
    for k in range(cols):
        start[k] = x
        x = (pa[k] * x + pb[k]) / (pc[k] * x + pd_[k])
    out, x = np.empty((rows, cols)), start
    for t in range(rows):
        out[t] = x = (a[t] * x + b[t]) / (c[t] * x + d[t])
    return out.T.reshape(-1)[:n]


def messages(score: np.ndarray, lengths: np.ndarray, move: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward odds of the toxic state at every word of the chains laid end to end."""
    n = len(score)
    if not n:
        return np.zeros(0), np.zeros(0)
    w, t = np.exp(np.clip(score, -30, 30)), np.exp(move)
    ends = np.cumsum(lengths[lengths > 0])
    first = np.zeros(n, bool)
    first[np.concatenate([[0], ends[:-1]])] = True
    a, b, c, d = w * t[1, 1], w * t[0, 1], np.full(n, t[1, 0]), np.full(n, t[0, 0])
    a[first], b[first], c[first], d[first] = 0, w[first], 0, 1
    ahead = _follow(a, b, c, d)
    nxt = np.append(w[1:], 1.0)  # the odds that the next word brings, seen from this one
    a, b, c, d = t[1, 1] * nxt, np.full(n, t[1, 0]), t[0, 1] * nxt, np.full(n, t[0, 0])
    last = np.append(first[1:], True)
    a[last], b[last], c[last], d[last] = 0, 1, 0, 1
    return ahead, _follow(a[::-1], b[::-1], c[::-1], d[::-1])[::-1]


def marginals(score: np.ndarray, lengths: np.ndarray, move: np.ndarray) -> np.ndarray:
    """P(toxic) of every word."""
    ahead, back = messages(score, lengths, move)
    return ahead * back / (1 + ahead * back)


def _evidence(p: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Per chain: 1, log(1 + sum of word marginals over 0.05), highest marginal."""
    owner = np.repeat(np.arange(len(lengths)), lengths)
    total = np.bincount(owner, np.where(p > 0.05, p, 0), len(lengths))
    peak = np.zeros(len(lengths))
    np.maximum.at(peak, owner, p)
    return np.stack([np.ones(len(lengths)), np.log1p(total), peak], 1)


def _telling(docs: list[list[str]], toxic: np.ndarray) -> set[str]:
    """Features that occur in toxic documents far more often than chance allows.

    Documents that share their smallest long-word hash count once, so that
    copies of one toxic document don't make its ordinary words suspicious.
    """
    alike: dict[bool, dict[int, set[str]]] = {True: defaultdict(set), False: defaultdict(set)}
    for words, y in zip(docs, toxic, strict=True):
        group = min((zlib.crc32(w.encode()) for w in set(words) if len(w) > 8), default=zlib.crc32(" ".join(words).encode()))
        alike[bool(y)][group].update(words)
    toxic_in = Counter(f for own in alike[True].values() for f in {f for w in own for f in features(w)})
    toxic_in = {f: n for f, n in toxic_in.items() if n >= 3}
    plain_in = dict.fromkeys(toxic_in, 0)
    for own in alike[False].values():
        for f in {f for w in own for f in features(w) if f in plain_in}:
            plain_in[f] += 1
    sizes = {y: len(groups) for y, groups in alike.items()}
    base = sizes[True] / max(1, sizes[True] + sizes[False])
    found: dict[str, float] = {}
    least = 3 + np.log(len(toxic_in) + 1)  # so that less than one of all the features passes by chance
    for f, k in toxic_in.items():
        n = k + plain_in[f]
        # Chernoff bound on k or more of n at the base rate.
        if k > n * max(base, 0.5):
            p = k / n
            gain = k * np.log(p / base) + (n - k) * np.log((1 - p) / (1 - base) if p < 1 else 1)
            if gain > least:
                found[f] = p
    # A longer feature only counts if it tells more than the beginnings it has.
    return {f for f, p in found.items() if all(found.get(g, 0) < p for g in features(f.removeprefix("="))[1:] if g != f)}


def train(texts: list[str | None], labels: list[int], rounds: int = 80) -> Field:
    """Fit the field on labelled documents; with one class only, every score is that class's rate."""
    toxic = np.array(labels, bool)
    docs = [[*map(intern, WORD.findall(lower(t or "")))] for t in texts]  # repeated words are kept once
    blank = Field({}, -8.0, np.zeros((2, 2)), np.array([-4.0 if not toxic.any() else 4.0, 0, 0]))
    if toxic.all() or not toxic.any():
        return blank
    telling = _telling(docs, toxic)
    marked: dict[str, bool] = {}
    stretches, gold = [], []
    for k, (words, y) in enumerate(zip(docs, toxic, strict=True)):
        for at in range(0, len(words), STRETCH):
            part = words[at : at + STRETCH]
            for w in part if y else ():
                if w not in marked:
                    marked[w] = not telling.isdisjoint(features(w))
            hit = [bool(y) and marked[w] for w in part]
            if any(hit) or (k + at // STRETCH) % 20 == 0:
                stretches.append(part)
                gold += hit
    lengths, gold = np.array([len(s) for s in stretches], int), np.array(gold)
    common = Counter(w for part in stretches for w in part)
    index = {f: k for k, f in enumerate(sorted(telling | {"=" + w for w, n in common.items() if n >= 50}))}
    own = {w: [index[f] for f in features(w) if f in index] for w in common}
    flat = [w for part in stretches for w in part]
    feature = np.array([f for w in flat for f in own[w]], int)
    cell = np.repeat(np.arange(len(flat)), [len(own[w]) for w in flat])
    joined = np.ones(len(flat) - 1, bool)  # word t and t + 1 are of one stretch
    joined[np.cumsum(lengths)[:-1] - 1] = False
    left, right = np.flatnonzero(joined), np.flatnonzero(joined) + 1
    told = np.bincount(gold[left] * 2 + gold[right], minlength=4)
    n = len(index)
    at, speed = np.concatenate([np.zeros(n), [-4.0], np.zeros(4)]), np.zeros((2, n + 5))
    for step in range(1, rounds + 1):
        score, move = at[n] + np.bincount(cell, at[feature], len(flat)), at[n + 1 :].reshape(2, 2)
        ahead, back = messages(score, lengths, move)
        p = ahead * back / (1 + ahead * back)
        x, y = ahead[left], np.exp(score[right]) * back[right]
        pair = np.exp(move.reshape(4, 1)) * np.stack([np.ones(len(x)), y, x, x * y])
        off = gold - p
        grad = np.concatenate([np.bincount(feature, off[cell], n), [off.sum()], told - (pair / pair.sum(0)).sum(1)])
        grad -= 0.05 * at
        speed[0], speed[1] = 0.9 * speed[0] + 0.1 * grad, 0.98 * speed[1] + 0.02 * grad**2
        at += 0.2 * (speed[0] / (1 - 0.9**step)) / (np.sqrt(speed[1] / (1 - 0.98**step)) + 1e-6)
    weights, bias, move = at[:n], at[n], at[n + 1 :].reshape(2, 2)
    names = list(index)
    field = Field({f: float(w) for f, w in zip(names, weights, strict=True) if abs(w) > 0.01}, float(bias), move, np.zeros(3))
    seen: dict[str, float] = {}
    x = np.concatenate([_evidence(*_score_words(docs[k : k + 200], field, seen)) for k in range(0, len(docs), 200)])
    fit = np.array([-3.0, 1.0, 1.0])
    for _ in range(50):  # Newton steps on the penalised log-likelihood
        p = 1 / (1 + np.exp(-np.clip(x @ fit, -30, 30)))
        fit += np.linalg.solve((x * (p * (1 - p) + 1e-9)[:, None]).T @ x + 0.5 * np.eye(3), x.T @ (toxic - p) - 0.5 * fit * [0, 1, 1])
    field.fit = fit
    return field


def _score_words(docs: list[list[str]], field: Field, seen: dict[str, float]) -> tuple[np.ndarray, np.ndarray]:
    score = []
    for words in docs:
        for w in words:
            s = seen.get(w)
            if s is None:
                if len(seen) >= REMEMBER:
                    seen.clear()
                s = seen[w] = field.emission(w)
            score.append(s)
    lengths = np.array([len(w) for w in docs], int)
    return marginals(np.array(score), lengths, field.move), lengths


def fit_labels(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Field:
    """Train on at most ``sample`` documents with a label, chosen by a hash of their id.

    Documents without a label, or whose text or label is null, don't train.
    """
    known = labels.where(F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    rows = documents.where(F.col("text").isNotNull()).select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = rows.select("doc_id", "text", "toxic").toPandas().drop_duplicates("text").sort_values(["doc_id", "text"])
    return train(rows["text"].tolist(), rows["toxic"].tolist())


SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def lower(text: str) -> str:
    """The text in lower case, letter by letter, so that words stay where they are: a letter that becomes two is kept."""
    made = text.lower()
    return made if len(made) == len(text) else "".join([x if len(x := c.lower()) == 1 else c for c in text])


def score_documents(
    documents: DataFrame, field: Field, keep: list[str] | None = None, span_from: float = 0.5, score_name: str = "score", spans_name: str = "toxic_spans"
) -> DataFrame:
    """Add a score (0 to 1) and spans ([start, end) of each toxic word, in code points) to documents.

    keep: the columns to return beside them (all, if not given). A null text
    scores as an empty one. Columns of the new names are replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(field)

    def start() -> Callable[[list[str | None]], dict[str, list]]:
        field, seen = shared.value, {}

        def score(texts: list[str | None]) -> dict[str, list]:
            docs = [WORD.findall(lower(t or "")) for t in texts]
            p, lengths = _score_words(docs, field, seen)
            scores = 1 / (1 + np.exp(-np.clip(_evidence(p, lengths) @ field.fit, -30, 30)))
            at, spans = 0, []
            for text, n in zip(texts, lengths, strict=True):
                hits = set(np.flatnonzero(p[at : at + n] > span_from).tolist())
                found = enumerate(WORD.finditer(lower(text))) if hits else ()
                spans.append([{"start": m.start(), "end": m.end()} for k, m in found if k in hits])
                at += n
            return {score_name: scores, spans_name: spans}

        return score

    new = {score_name: ("double", pa.float64()), spans_name: ("array<struct<start:int,end:int>>", SPANS)}
    return map_texts(documents, [c for c in keep or documents.columns if c not in new], new, start)


def trainable(labels: DataFrame) -> DataFrame:
    """The labels to learn from: all but the quarter of ids that is held out for measuring."""
    return labels.where(~held_out())


def held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def toxicity_report(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document row: doc_id, held_out, score, predicted (1 from a score of 0.3 on) and toxic_spans."""
    scored = score_documents(documents, fit_labels(documents, trainable(labels)), ["doc_id"])
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), "toxic_spans")


def accepted(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score below ``TOXIC_FROM``, with their columns as they are."""
    score, spans = unused(documents, "score"), unused(documents, "toxic_spans")
    scored = score_documents(documents, fit_labels(documents, trainable(labels)), score_name=score, spans_name=spans)
    return scored.where(F.col(score) < TOXIC_FROM).select(*documents.columns)
