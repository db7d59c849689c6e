"""Exact top-k search by inner product, with cover trees over both the queries and the vectors.

Both sides are dealt into blocks of bounded size, and every pair of blocks is
one piece of work. In it, each side is indexed by a cover tree: a node has a
centre, and a radius that covers all below it. Pairs of nodes are visited from
the most promising on; by the triangle inequality no pair below (q, p) scores
more than  q.p + r_q |p| + r_p |q| + r_q r_p,  so the pair is dropped once every
query below q has k results better than that. The k best of all blocks are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from heapq import heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statforge.session import ship_package

K = 10
QUERY_BLOCK = 1_000
VECTOR_BLOCK = 4_000
LEAF = 48
#: Children of a node at most; what they don't cover is one more leaf.
CHILDREN = 32
NONE = np.iinfo(np.int64).min


@dataclass
class Node:
    rows: np.ndarray
    centre: np.ndarray
    radius: float
    children: list[Node] = field(default_factory=list)

    @property
    def norm(self) -> float:
        return float(np.sqrt(self.centre @ self.centre))


def cover_tree(points: np.ndarray, rows: np.ndarray, centre: int) -> Node:
    """A node over ``rows``: its children's centres are over half its radius apart and cover the rows within that."""
    gap = np.sqrt(((points[rows] - points[centre]) ** 2).sum(1))
    node = Node(rows, points[centre], float(gap.max()))
    if len(rows) <= LEAF or node.radius == 0:
        return node
    reach, left, seed = node.radius / 2, rows, centre
    for _ in range(CHILDREN):
        gap = np.sqrt(((points[left] - points[seed]) ** 2).sum(1))
        near = gap <= reach
        node.children.append(cover_tree(points, left[near], seed))
        left = left[~near]
        if not len(left):
            return node
        seed = int(left[np.argmax(gap[~near])])
    gap = np.sqrt(((points[left] - points[seed]) ** 2).sum(1))
    node.children.append(Node(left, points[seed], float(gap.max())))
    return node


def search(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids of each query's k best vectors, ties to the smaller id; NONE where there are fewer.

    A vector with the query's own id takes no part. Components are whole numbers.
    """
    best = np.full((len(queries), k), NONE)
    who = np.full((len(queries), k), np.iinfo(np.int64).max)
    # Products of doubles are exact up to 2^53; larger components take the slower whole-number product.
    exact = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * vectors.shape[1] < 2**53
    kind = np.float64 if exact else np.int64
    q_own, v_own = queries.astype(kind), vectors.astype(kind)

    def bound(q: Node, p: Node) -> float:
        top = float(q.centre @ p.centre) + q.radius * p.norm + p.radius * q.norm + q.radius * p.radius
        return top + 1e-9 * abs(top) + 1e-6

    def compare(q: Node, p: Node) -> None:
        scores = (q_own[q.rows] @ v_own[p.rows].T).astype(np.int64)
        names = np.broadcast_to(ids[p.rows], scores.shape)
        scores = np.where(names == query_ids[q.rows][:, None], NONE, scores)
        live = (scores >= best[q.rows, -1][:, None]).any(1)
        rows = q.rows[live]
        scores = np.concatenate([best[rows], scores[live]], 1)
        names = np.where(scores == NONE, np.iinfo(np.int64).max, np.concatenate([who[rows], names[live]], 1))
        order = np.lexsort((names, -scores.astype(np.float64) if exact else ~scores), axis=1)[:, :k]
        best[rows], who[rows] = np.take_along_axis(scores, order, 1), np.take_along_axis(names, order, 1)

    queue: list[tuple[float, int, Node, Node]] = []
    made = 0

    def offer(q: Node, p: Node) -> None:
        nonlocal made
        made += 1
        heappush(queue, (-bound(q, p), made, q, p))

    offer(*(cover_tree(x.astype(np.float64), np.arange(len(x)), 0) for x in (queries, vectors)))
    while queue:
        top, _, q, p = heappop(queue)
        if -top < best[q.rows, -1].min():
            continue
        if not p.children and not q.children:
            compare(q, p)
        elif p.children and (p.radius >= q.radius or not q.children):
            for child in p.children:
                offer(q, child)
        else:
            for child in q.children:
                offer(child, p)
    return best, who


def usable(vector: Column) -> Column:
    return vector.isNotNull() & ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))


def nearest(queries: DataFrame, vectors: DataFrame, k: int = K) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's k vectors with the highest inner product, ties to the smaller id.

    Both tables: vec_id and embedding, of one length, as whole numbers. Rows with
    a null id take no part, nor does a query's own id among its results. A query
    id that occurs more than once is answered for its smallest vector; a repeated
    vector row is a result of its own.
    """
    ship_package(vectors.sparkSession)
    vectors = vectors.where(F.col("vec_id").isNotNull())
    queries = queries.where(F.col("vec_id").isNotNull()).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    query_blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    vector_blocks = max(1, -(-vectors.count() // VECTOR_BLOCK))
    block = lambda n, salt: F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = queries.select("vec_id", "embedding", block(query_blocks, 1).alias("q"), every(vector_blocks).alias("p"))
    # Repeated rows of a hot id are spread over the blocks too.
    spread = F.pmod(F.monotonically_increasing_id(), F.lit(vector_blocks)).cast("int")
    right = vectors.select("vec_id", "embedding", spread.alias("p"), every(query_blocks).alias("q"))

    def run(q: pd.DataFrame, p: pd.DataFrame) -> pd.DataFrame:
        if not len(q) or not len(p):
            return pd.DataFrame({c: np.zeros(0, np.int64) for c in ("query_id", "vec_id", "score")})
        names = q["vec_id"].to_numpy()
        score, who = search(np.stack(q["embedding"]), names, np.stack(p["embedding"]), p["vec_id"].to_numpy(), k)
        real = score != NONE
        return pd.DataFrame({"query_id": np.repeat(names, real.sum(1)), "vec_id": who[real], "score": score[real]})

    found = left.groupBy("q", "p").cogroup(right.groupBy("q", "p")).applyInPandas(run, "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_rows(embeddings: DataFrame, scale: int = 1024, every: int = 100, k: int = K) -> DataFrame:
    """``nearest`` for the rows whose vec_id is divisible by ``every``, on components floor(scale * x).

    Vectors that are null, or hold a null or non-finite component, take no part.
    """
    whole = embeddings.where(usable(F.col("embedding"))).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("embedding")
    )
    return nearest(whole.where(F.col("vec_id") % every == 0), whole, k)
