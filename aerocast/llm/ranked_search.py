"""The best documents for each of many queries, by an exact dual-tree search.

A document is a vector of term scores, a query a vector of term weights, and their match is the sum of products over the
query's terms. Queries form a tree, and so do the documents of each batch; every node holds the greatest value that each
term has below it. The product of two nodes' vectors bounds every match between them. Where that bound is below the
weakest k-th best score that the node's queries have so far, the pair is left out with all it holds; else it is split.
All of it is whole-number arithmetic, so nothing is lost to rounding.

Queries, their terms and the terms' weights are sent to all tasks: the memory they take grows with the queries, not with
the documents. Documents without terms match nothing. Query rows without terms get no results.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from aerocast.llm.components import _through
from aerocast.sources.tables import read_table

CELLS = 1 << 23          # values of a batch of documents that are held at once
QUERIES = 256            # queries that are searched for together
LEAF = 32                # documents that are no longer split
LEAF_QUERIES = 4
FIRST = 4096             # documents whose scores the search starts from
_PIECE = 1 << 20
_WORD = frozenset(b"0123456789abcdefghijklmnopqrstuvwxyz") | frozenset(range(128, 256))
_TO_WORDS = bytes(c if c in _WORD else 32 for c in bytes(range(256)).lower())


def terms(text: bytes | None) -> Counter:
    """How often each term occurs: runs of ASCII letters and digits and of all other characters beyond ASCII; A-Z count as a-z."""
    found: Counter = Counter()
    text = (text or b"").translate(_TO_WORDS)
    at = 0
    while at < len(text):
        end = text.find(b" ", at + _PIECE) if len(text) > at + _PIECE else -1
        end = len(text) if end < 0 else end
        found.update(text[at:end].split())
        at = end
    return found


@dataclass
class Node:
    """Rows ``lo`` to ``hi`` of a matrix, the columns they use, and the greatest value in each of these."""
    lo: int
    hi: int
    columns: np.ndarray
    most: np.ndarray
    parts: tuple[Node, ...] = ()


def hierarchy(values: np.ndarray, leaf: int) -> tuple[np.ndarray, Node]:
    """An order of the rows of ``values``, and a tree over the rows so ordered, with up to ``leaf`` rows in each leaf.

    Rows that share a column stay together.
    """
    order = np.arange(len(values))
    return order, _branch(values, order, 0, len(values), leaf)


def _branch(values: np.ndarray, order: np.ndarray, lo: int, hi: int, leaf: int) -> Node:
    """The node over ``order[lo:hi]``, which is sorted for it.

    Not a function within ``hierarchy``: one that calls itself there would keep ``values`` in memory until a garbage collection.
    """
    rows = order[lo:hi]
    parts: tuple[Node, ...] = ()
    if hi - lo > leaf:
        has = values[rows] > 0
        times = has.sum(axis=0)
        column = int(np.abs(2 * times - len(rows)).argmin())
        middle = int(times[column])
        if min(middle, len(rows) - middle) * 8 < len(rows):     # no column divides them evenly
            middle = len(rows) // 2
        else:
            order[lo:hi] = rows[np.argsort(~has[:, column], kind="stable")]
        del has
        parts = _branch(values, order, lo, lo + middle, leaf), _branch(values, order, lo + middle, hi, leaf)
        columns = np.union1d(parts[0].columns, parts[1].columns)
        most = np.zeros(len(columns), np.int64)
        for part in parts:
            at = np.searchsorted(columns, part.columns)
            most[at] = np.maximum(most[at], part.most)
    else:
        most = values[rows].max(axis=0)
        columns = np.flatnonzero(most)
        most = most[columns].astype(np.int64)
    return Node(lo, hi, columns, most, parts)


@dataclass
class Best:
    """The ``k`` best documents so far of each query: scores, then smaller ids first. ``floor`` is what a score must reach."""
    k: int
    floor: np.ndarray
    found: list[tuple[np.ndarray, np.ndarray]]

    def add(self, query: int, scores: np.ndarray, ids: np.ndarray) -> None:
        good = scores >= self.floor[query]
        if good.any():
            scores, ids = (np.concatenate(both) for both in zip(self.found[query], (scores[good], ids[good])))
            top = np.lexsort((ids, -scores))[:self.k]
            self.found[query] = scores[top], ids[top]
            if len(top) == self.k:
                self.floor[query] = max(self.floor[query], scores[top[-1]])


class Queries:
    """Some queries' weights in the order of the tree over them, and the ``numbers`` by which ``Best`` knows them."""

    def __init__(self, first: int, columns: np.ndarray, weights: np.ndarray):
        order, self.tree = hierarchy(weights, LEAF_QUERIES)
        self.numbers, self.columns, self.weights = first + order, columns, weights[order]


def search(queries: Queries, values: np.ndarray, ids: np.ndarray, best: Best) -> int:
    """Put the best rows of ``values`` for each of ``queries`` into ``best``; return how many pairs were scored."""
    order, documents = hierarchy(values, LEAF)
    scored, tie = 0, count()

    def bound(q: Node, d: Node) -> int:
        at = np.searchsorted(d.columns, q.columns)
        at[at == len(d.columns)] = 0
        return int((q.most * d.most[at])[d.columns[at] == q.columns].sum()) if len(d.columns) else 0

    waiting = [(-bound(queries.tree, documents), next(tie), queries.tree, documents)]
    while waiting:
        limit, _, q, d = heapq.heappop(waiting)
        if -limit < best.floor[queries.numbers[q.lo:q.hi]].min():
            continue
        if not q.parts and not d.parts:
            rows = order[d.lo:d.hi]
            numbers = queries.numbers[q.lo:q.hi]
            near = np.flatnonzero(queries.weights[q.lo:q.hi, d.columns] @ d.most >= best.floor[numbers])
            scores = values[np.ix_(rows, q.columns)].astype(np.int64) @ queries.weights[np.ix_(q.lo + near, q.columns)].T
            scored += scores.size
            for query, own in zip(numbers[near], scores.T):
                best.add(query, own, ids[rows])
            continue
        pairs = [(q, part) for part in d.parts] if d.parts and (d.hi - d.lo >= q.hi - q.lo or not q.parts) else [(part, d) for part in q.parts]
        for pair in pairs:
            heapq.heappush(waiting, (-bound(*pair), next(tie), *pair))
    return scored


def _query_terms(documents: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Per document: how many terms it has, and which of the queries' terms how often."""
    known = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = known.value
        for whole in batches:
            for at in range(0, whole.num_rows, 512):
                batch = whole.slice(at, 512)
                n, ends, found, times = [], [0], [], []
                for text in batch.column("text"):
                    own = terms(text.as_py())
                    n.append(own.total())
                    for term in own.keys() & numbers.keys():
                        found.append(numbers[term])
                        times.append(own[term])
                    ends.append(len(found))
                ends = pa.array(ends, pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(n, pa.int64()), pa.ListArray.from_arrays(ends, pa.array(found, pa.int32())),
                     pa.ListArray.from_arrays(ends, pa.array(times, pa.int64()))], ["doc_id", "n", "terms", "times"])

    return documents.mapInArrow(find, "doc_id long, n long, terms array<int>, times array<long>")


def best_documents(documents: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents (doc_id, text) that match each of ``queries`` (item_id, text) best, if they match at all.

    Returns item_id, rank, doc_id and score; equal scores rank by doc_id, nulls last. Rows that repeat an id are ranked
    each on their own.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary").alias("text"))
    asked = [(r[0], set(terms(r[1]))) for r in queries.select("item_id", F.col("text").cast("string").cast("binary")).toLocalIterator()]
    asked = [a for a in asked if a[1]]
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*(a[1] for a in asked))))}
    matched = _through(_query_terms(texts, vocabulary), "query-terms")
    total = matched.where("n > 0").agg(F.count("*").alias("N"), F.sum("n").alias("L")).first()
    held = dict(matched.select(F.explode("terms").alias("term")).groupBy("term").count().collect())  # terms of queries only
    df = np.array([held.get(i, 0) for i in range(len(vocabulary))])
    weight = np.floor(1000 * np.log((2 * total["N"] + 2) / (2 * df + 1))).astype(np.int64)

    groups = []  # of queries: the first one's number, the terms they use, and their weights
    for at in range(0, len(asked), QUERIES):
        rows = [sorted(vocabulary[t] for t in own) for _, own in asked[at:at + QUERIES]]
        columns = np.unique(np.concatenate(rows))
        weights = np.zeros((len(rows), len(columns)), np.int64)
        for row, own in zip(weights, rows):
            row[np.searchsorted(columns, own)] = weight[own]
        groups.append((at, columns, weights))

    shared = spark.sparkContext.broadcast(groups)
    n_queries, n_terms, n_documents, n_words = len(asked), max(len(vocabulary), 1), total["N"], total["L"]

    def rank(rows: DataFrame, floor: np.ndarray) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            empty = np.zeros(0, np.int64)
            best = Best(k, floor.copy(), [(empty, empty)] * n_queries)
            groups = [Queries(*group) for group in shared.value]
            for whole in batches:
                for at in range(0, whole.num_rows, step := max(LEAF, CELLS // n_terms)):
                    _search_batch(whole.slice(at, step), groups, n_terms, n_documents, n_words, best)
            sizes = [len(ids) for _, ids in best.found]
            scores, ids = (np.concatenate([f[i] for f in best.found] or [empty]) for i in (0, 1))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(np.arange(n_queries), sizes)), pa.array(ids, mask=ids == _NO_ID), pa.array(scores)],
                ["query", "doc_id", "score"])

        found = rows.mapInArrow(run, "query long, doc_id long, score long")
        order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    # The k-th best score among any documents is one that the k-th best of all can't be below.
    floor = np.ones(n_queries, np.int64)
    for query, score in rank(matched.limit(FIRST), floor).where(F.col("rank") == k).select("query", "score").collect():
        floor[query] = score
    items = spark.createDataFrame([(i, a[0]) for i, a in enumerate(asked)], f"query long, item_id {queries.schema['item_id'].dataType.simpleString()}")
    return rank(matched.where("size(terms) > 0"), floor).join(items, "query").select("item_id", "rank", "doc_id", "score")


_NO_ID = np.iinfo(np.int64).max     # stands for a null doc_id, which ranks after all others


def _search_batch(batch: pa.RecordBatch, groups: list[Queries], n_terms: int, n_documents: int, n_words: int, best: Best) -> None:
    """Search one batch of documents for all groups of queries."""
    lengths = batch.column("n").to_pylist()
    slack = np.array([8 * (10 + 90 * n * n_documents // n_words) for n in lengths], np.int64)
    found, times = batch.column("terms"), batch.column("times")
    row = np.repeat(np.arange(len(lengths)), np.diff(found.offsets.to_numpy()))
    times = times.flatten().to_numpy()
    values = np.zeros((len(lengths), n_terms), np.int32)
    values[row, found.flatten().to_numpy()] = 1_000_000_000 * times // (1000 * times + slack[row])
    ids = batch.column("doc_id").fill_null(_NO_ID).to_numpy()
    for queries in groups:
        search(queries, values[:, queries.columns], ids, best)


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return best_documents(read_table(spark, data_dir, "documents", ["doc_id", "text"]),
                          read_table(spark, data_dir, "benchmark", ["item_id", "text"]))
