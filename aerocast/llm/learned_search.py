"""Nearest neighbours by learned partitions.

A sample of the vectors is joined into a graph of near neighbours, and the graph is cut into parts of equal size with
few edges between them. A small classifier learns to tell from a vector in which parts its neighbours lie. Every vector of
the table is then stored with its most probable part; a query is compared exactly with all vectors of its several
most probable parts. How many parts that takes is found on sample vectors that taught nothing.

Parts are searched in blocks of bounded size, so neither a common vector nor a crowded part ends up in one task. Vectors
that are null or zero, hold a null or non-finite component, or have another length than most take no part.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerocast.sources.tables import read_table

SAMPLE = 9000          # different vectors that parts and classifier are learned from
PARTS = 16
GRAPH_NEIGHBOURS = 10
TARGET_RECALL = 0.96   # of the sample's nearest neighbours, for choosing how many parts a query visits
NEAREST = 20
BLOCK_ROWS = 8192      # vectors, or queries, that meet in one group
EVERY = 20             # one row in so many is a query


def _nearest(queries: np.ndarray, vectors: np.ndarray, k: int, same: bool) -> np.ndarray:
    """Row numbers of the k vectors with the largest inner product, in no order; ``same``: but for the row itself."""
    found = []
    for at in range(0, len(queries), 512):
        scores = queries[at:at + 512] @ vectors.T
        if same:
            scores[np.arange(len(scores)), np.arange(at, at + len(scores))] = -np.inf
        found.append(np.argpartition(-scores, min(k, scores.shape[1]) - 1, axis=1)[:, :k])
    return np.concatenate(found)


def cut_graph(vectors: np.ndarray, neighbours: np.ndarray, parts: int, rounds: int = 15) -> np.ndarray:
    """The part of each vertex. Parts differ little in size, and most edges stay within one.

    Vertices first go to the nearest of ``parts`` centres that has room; then those with more neighbours elsewhere
    move there while there is room.
    """
    n, every = len(vectors), np.arange(len(vectors))
    room = int(np.ceil(n / parts * 1.05))
    centres = vectors[np.linspace(0, n - 1, parts).astype(int)]
    for _ in range(4):
        scores = vectors @ centres.T
        part, left = np.zeros(n, int), np.full(parts, room)
        for i in np.argsort(-scores.max(axis=1), kind="stable"):
            part[i] = np.where(left > 0, scores[i], -np.inf).argmax()
            left[part[i]] -= 1
        sums = np.zeros_like(centres)
        np.add.at(sums, part, vectors)
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    a, b = np.repeat(every, neighbours.shape[1]), neighbours.ravel()
    for _ in range(rounds):
        ties = np.zeros((n, parts))
        np.add.at(ties, (a, part[b]), 1)
        np.add.at(ties, (b, part[a]), 1)
        gain, size = ties.max(axis=1) - ties[every, part], np.bincount(part, minlength=parts)
        for i in np.argsort(-gain, kind="stable")[:np.count_nonzero(gain > 0)]:
            to = ties[i].argmax()
            if size[to] < room:
                size[part[i]] -= 1
                size[to] += 1
                part[i] = to
    return part


@dataclass
class Router:
    """Softmax regression from a vector to the part that holds its neighbours."""

    weights: np.ndarray
    scale: float
    visits: int      # parts that a query visits
    dimensions: int

    def scores(self, vectors: np.ndarray) -> np.ndarray:
        return vectors / self.scale @ self.weights[:-1] + self.weights[-1]

    def most_probable(self, n: int) -> Column:
        """A pandas UDF from a vector to its ``n`` most probable parts."""
        router = self

        @F.pandas_udf("array<int>")
        def route(vectors: pd.Series) -> pd.Series:
            if vectors.empty:
                return pd.Series([], dtype=object)
            return pd.Series(list(np.argsort(-router.scores(np.stack(vectors)), axis=1, kind="stable")[:, :n].astype(np.int32)))

        return route


def fit_router(sample: np.ndarray, parts: int = PARTS, steps: int = 300) -> Router:
    """Cut the sample's neighbour graph and learn the way to its parts; a fifth of the sample only tests it."""
    different = np.unique(sample.astype(np.float32), axis=0)
    different = different[np.random.default_rng(0).permutation(len(different))]
    held = different[:len(different) // 5]
    vectors = different[len(held):]
    dimensions = sample.shape[1]
    if len(vectors) < 20 * parts:  # too few to need parts
        return Router(np.zeros((dimensions + 1, 1)), 1.0, 1, dimensions)
    neighbours = _nearest(vectors, vectors, GRAPH_NEIGHBOURS, same=True)
    part = cut_graph(vectors, neighbours, parts)
    target = np.zeros((len(vectors), parts))
    np.add.at(target, (np.repeat(np.arange(len(vectors)), GRAPH_NEIGHBOURS), part[neighbours].ravel()), 1 / GRAPH_NEIGHBOURS)
    target[np.arange(len(vectors)), part] += 0.5
    target /= target.sum(axis=1, keepdims=True)
    router = Router(np.zeros((dimensions + 1, parts)), float(vectors.std()) or 1.0, parts, dimensions)
    mean, square = np.zeros_like(router.weights), np.zeros_like(router.weights)
    x = np.c_[vectors / router.scale, np.ones(len(vectors))]
    for _ in range(steps):  # Adam
        p = np.exp((s := router.scores(vectors)) - s.max(axis=1, keepdims=True))
        slope = x.T @ (p / p.sum(axis=1, keepdims=True) - target) / len(x) + 1e-4 * router.weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        router.weights = router.weights - 0.05 * mean / (np.sqrt(square) + 1e-8)
    stored = router.scores(vectors).argmax(axis=1)
    order = np.argsort(np.argsort(-router.scores(held), axis=1), axis=1)
    place = order[np.arange(len(held))[:, None], stored[_nearest(held, vectors, NEAREST, same=False)]]
    found = np.array([(place < v).mean() for v in range(1, parts + 1)])
    router.visits = int(np.argmax(found >= TARGET_RECALL)) + 1
    return router


def _search(k: int):
    """The k nearest of a group's vectors for each of its queries, exactly."""
    def search(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(queries) and len(rows):
            rows = rows.sort_values("vec_id")
            ids, vectors = rows["vec_id"].to_numpy(), np.stack(rows["embedding"]).astype(np.float64)
            for at in range(0, len(queries), 256):
                some = queries.iloc[at:at + 256]
                wanted = np.stack(some["embedding"]).astype(np.float64)
                scores = wanted @ vectors.T
                scores[some["query_id"].to_numpy()[:, None] == ids] = -np.inf
                least = np.partition(scores, -min(k, len(ids)), axis=1)[:, -min(k, len(ids))]
                for query_id, q, s, bar in zip(some["query_id"], wanted, scores, least):
                    near = np.flatnonzero((s >= bar - 1e-9 * (1 + abs(bar))) & (s > -np.inf)) if bar > -np.inf \
                        else np.flatnonzero(s > -np.inf)
                    exact = (vectors[near] * q).sum(axis=1)  # summed in one order, so equal vectors tie
                    best = np.argsort(-exact, kind="stable")[:k]
                    out.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[near[best]], "score": exact[best]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    return search


def usable(column: str = "embedding") -> Column:
    """Whether a vector can be compared: finite, not null in any place and not zero."""
    return F.expr(f"{column} is not null and exists({column}, x -> x <> 0) and "
                  f"forall({column}, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = NEAREST, parts: int = PARTS) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` (vec_id, embedding) for each of ``queries``, without the query's own id.

    Nearness is the inner product in double precision; ties go to the smaller vec_id. Returns query_id, rank, vec_id, score.
    """
    vectors, queries = (t.select("vec_id", "embedding").where(F.col("vec_id").isNotNull() & usable()) for t in (vectors, queries))
    lengths = vectors.groupBy(F.size("embedding").alias("d")).count().orderBy(F.desc("count"), "d").collect()
    if not lengths:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    n, d = sum(r["count"] for r in lengths), lengths[0]["d"]
    vectors, queries = (t.where(F.size("embedding") == d) for t in (vectors, queries))
    share = int(min(1.0, SAMPLE / n) * 1_000_000)
    sample = vectors.where(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < share).select("embedding").toPandas()["embedding"]
    router = fit_router(np.stack(sample) if len(sample) else np.zeros((0, d)), parts)

    stored = vectors.withColumn("part", router.most_probable(1)("embedding")[0])
    asked = queries.select(F.col("vec_id").alias("query_id"), "embedding",
                           F.explode(router.most_probable(router.visits)("embedding")).alias("part"))
    # A row for each part; both tables' blocks follow from them.
    count = lambda t: {r["part"]: -(-r["count"] // BLOCK_ROWS) for r in t.groupBy("part").count().collect()}
    blocks, chunks = count(stored), count(asked)
    table = lambda of: F.array(*[F.lit(of.get(p, 1)) for p in range(router.weights.shape[1])])
    mine = lambda key, of: F.pmod(F.xxhash64(key), table(of)[F.col("part")].cast("long")).cast("int")
    all_of = lambda of: F.explode(F.sequence(F.lit(0), table(of)[F.col("part")] - 1))
    stored = stored.select("vec_id", "embedding", "part", mine("vec_id", blocks).alias("block"), all_of(chunks).alias("chunk"))
    asked = asked.select("query_id", "embedding", "part", mine("query_id", chunks).alias("chunk"), all_of(blocks).alias("block"))
    keys = ["part", "block", "chunk"]
    near = asked.groupBy(*keys).cogroup(stored.groupBy(*keys)).applyInPandas(_search(k), "query_id long, vec_id long, score double")
    return near.withColumn("rank", F.expr("row_number() over (partition by query_id order by score desc, vec_id)")).where(
        F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest neighbours, among all vectors, of every twentieth."""
    vectors = read_table(spark, data_dir, "embeddings", ["vec_id", "embedding"])
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % EVERY == 0))
