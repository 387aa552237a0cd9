"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts, up to three bytes deep, with the counts of the byte that follows.
A byte seen in a context costs its probability there; one not seen costs the escape from that context plus what
it costs in the next shorter one (the escape probability of method C). The counts are frozen after training,
so the cost of every byte is known beforehand: the trees are laid out as tables, and a text's exact code length in
every language is a sum of looked-up costs. The language with the shortest code wins.

Bytes are first folded to 64 classes: letters without case, white space, digits, punctuation, and the commonest
other bytes, one class each. Texts are scored whole. A null text, and one without any letter, is ``und`` with score 0, as
is every text if there is nothing to learn from.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerocast.llm.buffers import Buffer, buffers
from aerocast.llm.holdout import is_held_out, sample_per_class
from aerocast.sources.tables import read_table

SAMPLE_PER_LANGUAGE = 1500   # documents of each language that its tree is built from
BUFFER_BYTES = 1 << 19
CONTEXT = 3
_START = b"\n" * CONTEXT     # what stands before every text
_LETTER = re.compile(r"[^\W\d_]")
_BITS = 6


def _fold_ascii() -> np.ndarray:
    """Classes of the ASCII bytes: 0 white space and control, 1 digits, 2 punctuation, 3 to 28 letters."""
    classes = np.full(256, 2, np.uint8)
    classes[:33] = 0
    classes[48:58] = 1
    classes[65:91] = classes[97:123] = np.arange(3, 29)
    return classes


def _grams(part: Buffer, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The classes of each byte and its context as one number, and where each piece's first one stands."""
    c = classes[part.data].astype(np.int32)
    n = len(c) - CONTEXT
    grams = np.zeros(max(n, 0), np.int32)
    for k in range(CONTEXT + 1):
        grams = (grams << _BITS) | c[k:k + len(grams)]
    return grams, part.starts


class ContextTrees:
    """The frozen trees of all languages as tables of costs in bits."""

    def __init__(self, languages: list[str], classes: np.ndarray, grams: np.ndarray, counts: np.ndarray):
        """``counts``: for each of ``grams``, how often each language has it."""
        self.languages, self.classes = languages, classes
        size = 1 << _BITS
        n = counts.sum(axis=0)
        order0 = np.zeros((size, len(languages)))
        np.add.at(order0, grams % size, counts)
        costs = -np.log2((order0 + 0.5) / (n + size / 2))
        for length in range(2, CONTEXT + 1):  # the trees' inner levels, every class in every context
            seen = np.zeros((size ** length, len(languages)))
            np.add.at(seen, grams % size ** length, counts)
            costs = self._deeper(seen, costs)
        self.shorter = costs.astype(np.float32)
        # The deepest level has only the byte sequences that some language has; the others escape.
        contexts = grams // size
        total = np.zeros((size ** CONTEXT, len(languages)))
        kinds = np.zeros_like(total)
        np.add.at(total, contexts, counts)
        np.add.at(kinds, contexts, counts > 0)
        escape = np.where(total > 0, -np.log2(np.maximum(kinds, 1) / np.maximum(total + kinds, 1)), 0)
        own = -np.log2(np.maximum(counts, 1) / np.maximum(total + kinds, 1)[contexts])
        self.escape = escape.astype(np.float32)
        self.grams = grams
        self.deepest = np.where(counts > 0, own, escape[contexts] + costs[grams % size ** CONTEXT]).astype(np.float32)

    @staticmethod
    def _deeper(seen: np.ndarray, costs: np.ndarray) -> np.ndarray:
        """Costs one level further down, from how often each class follows each context there."""
        size = 1 << _BITS
        by_context = seen.reshape(-1, size, seen.shape[1])
        total, kinds = by_context.sum(axis=1, keepdims=True), (by_context > 0).sum(axis=1, keepdims=True)
        escape = np.where(total > 0, -np.log2(np.maximum(kinds, 1) / np.maximum(total + kinds, 1)), 0)
        own = -np.log2(np.maximum(by_context, 1) / np.maximum(total + kinds, 1))
        fallback = np.broadcast_to(costs.reshape(-1, size, seen.shape[1]), (size, *costs.reshape(-1, size, seen.shape[1]).shape)
                                   ).reshape(by_context.shape)
        return np.where(by_context > 0, own, escape + fallback).reshape(seen.shape)

    def code_lengths(self, texts: list[bytes], where: np.ndarray) -> np.ndarray:
        """Bits that each text takes in each language. ``where``: :meth:`places` of the deepest level."""
        out = np.zeros((len(texts), len(self.languages)))
        for part in buffers([_START + t for t in texts], BUFFER_BYTES, CONTEXT):
            grams, starts = _grams(part, self.classes)
            if not len(grams):
                continue
            at = where[grams]
            bits = self.deepest[at]
            missing = np.flatnonzero(at < 0)
            rest = grams[missing]
            bits[missing] = self.escape[rest >> _BITS] + self.shorter[rest & (1 << _BITS * CONTEXT) - 1]
            for k in range(1, CONTEXT + 1):  # sequences that run from one piece into the next
                bits[starts[1:-1] - k] = 0
            sums = np.add.reduceat(bits, starts[:-1].clip(max=len(bits) - 1), axis=0, dtype=np.float64)
            np.add.at(out, part.owners, np.where(np.diff(starts)[:, None] > CONTEXT, sums, 0))
        return out

    def places(self) -> np.ndarray:
        where = np.full(1 << _BITS * (CONTEXT + 1), -1, np.int32)
        where[self.grams] = np.arange(len(self.grams))
        return where

    def predictor(self) -> Column:
        """A pandas UDF from text to (lang, score)."""
        trees = self

        @F.pandas_udf("lang string, score double")
        def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            where = trees.places()
            for texts in batches:
                lengths = trees.code_lengths([(t or "").encode("utf-8", "replace") for t in texts], where)
                best = lengths.argmin(axis=1)
                score = 1 / np.exp2(np.maximum(lengths.min(axis=1, keepdims=True) - lengths, -1000)).sum(axis=1)
                known = np.array([bool(t and _LETTER.search(t)) for t in texts], bool)
                yield pd.DataFrame({"lang": np.where(known, np.array(trees.languages, object)[best], "und"),
                                    "score": np.where(known, score, 0.0)})

        return predict


def fit(documents: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> ContextTrees | None:
    """Build the trees from ``documents`` (doc_id, text, lang); at most about ``per_language`` of each language.

    Only counts of byte sequences reach the driver.
    """
    teaching = documents.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    sample = sample_per_class(teaching, "lang", "doc_id", per_language).persist()

    def other_bytes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            n = np.zeros(256, np.int64)
            for text in rows["text"]:
                n += np.bincount(np.frombuffer(text.encode("utf-8", "replace"), np.uint8), minlength=256)
            yield pd.DataFrame({"byte": np.arange(128, 256), "n": n[128:]})

    classes = _fold_ascii()
    common = sample.mapInPandas(other_bytes, "byte int, n long").groupBy("byte").agg(F.sum("n").alias("n")).where("n > 0")
    for i, r in enumerate(common.orderBy(F.desc("n"), "byte").limit((1 << _BITS) - 29).collect()):
        classes[r["byte"]] = 29 + i

    def sequences(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for lang, texts in rows.groupby("lang")["text"]:
                for part in buffers([_START + t.encode("utf-8", "replace") for t in texts], BUFFER_BYTES, CONTEXT):
                    grams, n = np.unique(_grams(part, classes)[0], return_counts=True)
                    yield pd.DataFrame({"lang": lang, "gram": grams, "n": n})

    found = sample.mapInPandas(sequences, "lang string, gram int, n long").groupBy("lang", "gram").agg(
        F.sum("n").alias("n")).toPandas()
    sample.unpersist()
    if found.empty:
        return None
    table = found.pivot(index="gram", columns="lang", values="n").fillna(0)
    return ContextTrees(list(table.columns), classes, table.index.to_numpy(np.int64), table.to_numpy(float))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language; learn from the documents that are not held out."""
    documents = read_table(spark, data_dir, "documents", ["doc_id", "text", "lang"])
    trees = fit(documents.where(~is_held_out()))
    rows = documents.select("doc_id", "text", is_held_out().alias("held_out"))
    if trees is None:
        return rows.select("doc_id", "held_out", F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    return rows.withColumn("p", trees.predictor()("text")).select(
        "doc_id", "held_out", F.col("p.lang").alias("lang_pred"), F.col("p.score").alias("score"))
