"""Toxicity by compression distance.

Two Zstandard dictionaries are built, one from toxic and one from ordinary text. Both end in the same common
words, so they differ only in what is typical of a class. Every window of a text, a word, is compressed with
either dictionary, and the two lengths together say how strongly the window speaks for toxic text. That
strength is calibrated on labelled documents, as is the step from a document's windows to a probability.

Texts are scored whole. A null text counts as empty, and an empty text gets the score of a text without any
telling window. Rows with a null label teach nothing. With fewer than two classes to learn from, every score is 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerocast.llm.holdout import is_held_out, sample_per_class
from aerocast.sources.tables import read_table

SAMPLE_PER_CLASS = 6000       # labelled documents of each class that the model learns from
COMMON_WORDS = 3000           # ordinary words in both dictionaries
TYPICAL_WORDS = 600           # words typical of its class in each dictionary
WINDOW_BYTES = 40             # longer words are compared piece by piece
CACHED_WINDOWS = 400_000      # windows whose strength a task remembers
TELLING_FROM = 1.5            # a window counts if it is so much likelier in toxic text, as a logarithm
TOXIC_FROM = 0.3              # scores from here on are predicted toxic

_LETTERS = bytes(b if b >= 128 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))
#: Zstandard stores a short block as it is unless it gains; these bytes always do, so lengths tell.
_FILLER = bytes(24)


def windows(text: str | None) -> list[bytes]:
    """The words of a text in lower case, without digits and punctuation; long ones in pieces."""
    words = (text or "").encode("utf-8", "replace").translate(_LETTERS).split()
    if max(map(len, words), default=0) <= WINDOW_BYTES:
        return words
    return [w[i:i + WINDOW_BYTES] for w in words for i in range(0, len(w), WINDOW_BYTES)]


@dataclass
class CompressionModel:
    """Two dictionaries, the strength of each pair of compressed lengths, and a logistic calibration."""

    toxic: bytes = b""
    ordinary: bytes = b""
    strength: dict[int, float] = field(default_factory=dict)
    weights: tuple[float, ...] = ()

    def measure(self):
        """A function from a window to its length and its two compressed lengths, as one number."""
        settings = zstandard.ZstdCompressionParameters(
            window_log=17, hash_log=16, chain_log=16, search_log=4, min_match=4, target_length=64,
            strategy=zstandard.STRATEGY_DFAST, write_content_size=False)
        coders = []
        for content in (self.ordinary, self.toxic):
            words = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            words.precompute_compress(compression_params=settings)
            coders.append(zstandard.ZstdCompressor(dict_data=words, compression_params=settings).compress)
        ordinary, toxic = coders

        def lengths(window: bytes) -> int:
            padded = b" " + window + b" " + _FILLER
            return (len(window) * 256 + len(ordinary(padded))) * 256 + len(toxic(padded))

        return lengths

    def evidence(self, texts: pd.Series, known: dict[bytes, float], lengths) -> np.ndarray:
        """Per text: the summed strength of its different windows, the strongest, and their share."""
        out = np.zeros((len(texts), 3))
        for i, text in enumerate(texts):
            total = top = 0.0
            different = set(windows(text))
            for window in different:
                value = known.get(window)
                if value is None:
                    value = self.strength.get(lengths(window), 0.0)
                    value = known[window] = value if value >= TELLING_FROM else 0.0
                if value:
                    total += value
                    top = max(top, value)
            out[i] = total, top, total / (len(different) + 10)
            if len(known) > CACHED_WINDOWS:
                known.clear()
        return np.log1p(out)

    def scorer(self) -> Column:
        """A pandas UDF from text to the probability that it is toxic."""
        model = self

        @F.pandas_udf("double")
        def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            known, lengths = {}, model.measure() if model.weights else None
            for texts in batches:
                if not model.weights:
                    yield pd.Series(np.zeros(len(texts)))
                    continue
                x = model.evidence(texts, known, lengths)
                yield pd.Series(1 / (1 + np.exp(-np.clip(x @ model.weights[1:] + model.weights[0], -30, 30))))

        return score


def _dictionary(typical: list[str], common: list[str]) -> bytes:
    """The most telling words come last before the common ones: matches nearby are found first."""
    return (" " + " ".join([*reversed(typical), *reversed(common)]) + " ").encode()


def _fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-2) -> tuple[float, ...]:
    """Logistic regression by Newton's method; both classes weigh what they have in rows."""
    x = np.c_[np.ones(len(x)), x]
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w)), x.T @ (y - p) - ridge * w)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    return tuple(float(v) for v in w)


def fit(documents: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> CompressionModel:
    """Learn from ``documents`` (doc_id, text) marked in ``labels`` (doc_id, toxic 0 or 1).

    At most about ``per_class`` documents of either class are used. Only their word counts and evidence
    reach the driver, never texts.
    """
    marked = labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = sample_per_class(marked, "toxic", "doc_id", per_class)
    # The sample is bounded by per_class, so it may be sent to every task.
    sample = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("toxic", "text")
    sample = sample.repartition(2 * sample.sparkSession.sparkContext.defaultParallelism).persist()
    n = {r[0]: r[1] for r in sample.groupBy("toxic").count().collect()}
    if len(n) < 2:
        sample.unpersist()
        return CompressionModel()

    @F.pandas_udf("array<string>")
    def different_words(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [w.decode("utf-8", "ignore") for w in set(windows(t))])

    words = sample.select("toxic", F.explode(different_words("text")).alias("word")).groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("ordinary")).where("toxic + ordinary >= 3")
    share = {k: (F.col(k) + 0.5) / (n[v] + 1) for k, v in (("toxic", 1), ("ordinary", 0))}
    top = lambda by, most: [r[0] for r in words.orderBy(by.desc(), "word").limit(most).collect()]
    typical_toxic = top(F.col("toxic") * F.log(share["toxic"] / share["ordinary"]), TYPICAL_WORDS)
    left_out = set(typical_toxic)
    common = [w for w in top(F.col("ordinary"), COMMON_WORDS + 2 * TYPICAL_WORDS) if w not in left_out]
    model = CompressionModel(_dictionary(typical_toxic, common[:COMMON_WORDS]),
                             _dictionary(common[COMMON_WORDS:][:TYPICAL_WORDS], common[:COMMON_WORDS]))

    @F.pandas_udf("array<int>")
    def different_lengths(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        lengths, known = model.measure(), {}
        for texts in batches:
            found = []
            for text in texts:
                different = set(windows(text))
                known.update((w, lengths(w)) for w in different if w not in known)
                found.append(sorted({known[w] for w in different}))
            yield pd.Series(found)

    for r in sample.select("toxic", F.explode(different_lengths("text")).alias("pair")).groupBy("pair").agg(
            F.sum("toxic").alias("a"), F.sum(1 - F.col("toxic")).alias("b")).collect():
        model.strength[r["pair"]] = float(np.log((r["a"] + 0.5) / (n[1] + 1)) - np.log((r["b"] + 0.5) / (n[0] + 1)))

    @F.pandas_udf("array<double>")
    def evidence(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known, lengths = {}, model.measure()
        for texts in batches:
            yield pd.Series(list(model.evidence(texts, known, lengths)))

    rows = sample.select("toxic", evidence("text").alias("x")).collect()
    sample.unpersist()
    model.weights = _fit_logistic(np.array([r["x"] for r in rows]), np.array([float(r["toxic"]) for r in rows]))
    return model


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document of the corpus; learn from the labelled ones that are not held out."""
    documents = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    teaching = read_table(spark, data_dir, "labels", ["doc_id", "toxic"]).where(~is_held_out())
    score = fit(documents, teaching).scorer()
    return documents.select("doc_id", is_held_out().alias("held_out"), score("text").alias("score")).withColumn(
        "predicted", F.when(F.col("score") >= TOXIC_FROM, 1).otherwise(0))


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that are not predicted toxic, as they came."""
    score = fit(docs, read_table(spark, data_dir, "labels", ["doc_id", "toxic"]).where(~is_held_out())).scorer()
    return docs.withColumn("__score", score("text")).where(F.col("__score") < TOXIC_FROM).drop("__score")
