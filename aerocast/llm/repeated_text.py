"""Removing text that repeats, byte by byte, wherever it stands in the corpus.

Every byte goes that is covered by a string of 100 bytes which also starts earlier: in a document with a smaller
doc_id, or earlier in the same one. The corpus is parsed into phrases whose borders its content decides (:mod:`.phrases`), so
a repeated passage is parsed alike each time. The different phrases are the dictionary, and the order of their
places the parse. That answers the question for most strings at once:

- A phrase that stood earlier repeats with all its strings.
- A phrase that is new and whose trigger no other phrase has holds no repeated string.
- What is left are new phrases that share a trigger, at the borders of repeated passages. Their suffixes are brought
  into one order over the whole dictionary by their first 100 bytes, and a string that has an equal before it repeats.

Suffixes are only compared for equality, by 64-bit hashes, so the order among different ones is that of the hashes. Null
texts count as empty. Equal rows are one document: they don't make each other's text repeat. Rows with the same doc_id and
different texts are documents of their own, one after the other. Rows without a doc_id stand before all others and stay whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from aerocast.llm.buffers import buffers
from aerocast.llm.components import _through, columns
from aerocast.llm.phrases import LENGTH, Rolling, parse
from aerocast.sources.tables import read_table

BUFFER_BYTES = 1 << 16
NEIGHBOURS = 20               # strings of a phrase that are looked up together, by the bytes that all of them hold


@F.pandas_udf(BinaryType())  # a type by name would need a session on import
def _compressed(texts: pd.Series) -> pd.Series:
    coder = zstandard.ZstdCompressor(level=1)
    return texts.map(lambda t: None if t is None else coder.compress(t.encode("utf-8", "replace")))


def _texts(batch: pa.RecordBatch) -> list[bytes]:
    decoder = zstandard.ZstdDecompressor()
    return [decoder.decompress(t) if t else b"" for t in batch.column("text").to_pylist()]


_VERSION = 46                 # the bit where a place's version starts


def _place(start, trigger, strings, version=0):
    """Where strings of a document start, how far behind the trigger stands, and how many there are, in one number.

    ``version`` tells apart texts that share a doc_id; it is 0 for all others.
    """
    return version << _VERSION | start << 14 | trigger << 7 | strings


def _slices(batches: Iterator[pa.RecordBatch], rows: int = 512) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def _signed(hashes: np.ndarray) -> pa.Array:
    return pa.array(hashes.view(np.int64))


def _phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each phrase with its place."""
    for batch in _slices(batches):
        ids, versions = batch.column("doc_id"), batch.column("version").to_numpy().astype(np.int64)
        for part in buffers(_texts(batch), BUFFER_BYTES, LENGTH - 1):
            trigger, phrase, piece, start, offset, strings = parse(part)
            text = part.owners[piece]
            yield pa.RecordBatch.from_arrays(
                [_signed(trigger), _signed(phrase), ids.take(pa.array(text)),
                 pa.array(_place(start + part.offsets[piece], offset, strings, versions[text]))], ["trigger", "phrase", "doc_id", "place"])


def _borders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The strings of new phrases that share a trigger, some neighbours at a time: a hash of what all of them hold, counted
    from the trigger, and the bytes that they cover."""
    for batch in _slices(batches):
        cores, ids, starts, held, versions = [], [], [], [], []
        for doc_id, version, text, places in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "version")), _texts(batch),
                                                 batch.column("shared").to_pylist()):
            for place in places or ():
                start, trigger, strings = place >> 14, place >> 7 & 127, place & 127
                for before in range(0, trigger + 1, NEIGHBOURS):  # bytes that a string holds before the trigger
                    first = max(trigger - before - NEIGHBOURS + 1, 0)
                    end = min(trigger - before + 1, strings)
                    if first < end:
                        core = start + trigger - before
                        cores.append(xxhash.xxh64_intdigest(text[core:core + LENGTH - NEIGHBOURS + 1], before))
                        ids.append(doc_id)
                        versions.append(version)
                        starts.append(start + first)
                        held.append(text[start + first:start + end + LENGTH - 1])
        yield pa.RecordBatch.from_arrays(
            [_signed(np.array(cores, np.uint64)), pa.array(ids, pa.int64()), pa.array(versions, pa.int32()), pa.array(starts, pa.int64()),
             pa.array(held, pa.binary())], ["core", "doc_id", "version", "start", "held"])


def _suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A hash of the first LENGTH bytes of each suffix that has so many, with its place."""
    for batch in _slices(batches):
        held = batch.column("held").to_pylist()
        if not held:
            continue
        strings = np.array([len(h) - LENGTH + 1 for h in held])
        ends = np.cumsum([len(h) for h in held])
        inner = np.arange(strings.sum()) - np.repeat(np.cumsum(strings) - strings, strings)
        at = np.repeat(ends - strings - LENGTH + 1, strings) + inner
        hashes = Rolling(np.frombuffer(b"".join(held), np.uint8)).every(LENGTH)[at]
        row = pa.array(np.repeat(np.arange(len(held)), strings))
        starts = np.repeat(batch.column("start").to_numpy(zero_copy_only=False), strings) + inner
        versions = np.repeat(batch.column("version").to_numpy().astype(np.int64), strings)
        yield pa.RecordBatch.from_arrays([_signed(hashes), batch.column("doc_id").take(row), pa.array(_place(starts, 0, 1, versions))],
                                         ["suffix", "doc_id", "place"])


def covered(length: int, places: list[int]) -> tuple[np.ndarray, int]:
    """Which of ``length`` bytes the strings at ``places`` cover, and in how many runs."""
    change = np.zeros(length + 1, np.int64)
    if places:
        at = np.array(places, np.int64)
        np.add.at(change, at >> 14, 1)
        np.add.at(change, (at >> 14) + (at & 127) + LENGTH - 1, -1)
    inside = np.cumsum(change[:length]) > 0
    return inside, int(np.count_nonzero(np.diff(np.r_[False, inside].astype(np.int8)) == 1))


def _with_versions(documents: DataFrame) -> DataFrame:
    """Number texts that share a doc_id with others, by hash; all other documents are version 0."""
    text = F.xxhash64("text")
    shared = _through(documents.where("doc_id is not null").groupBy("doc_id").agg(
        F.min(text).alias("least"), F.max(text).alias("most")).where("least <> most").select(
        "doc_id", F.lit(True).alias(_SHARES_ID)), "shared-ids")
    version = F.when(F.col(_SHARES_ID), 1 + F.pmod(text, F.lit((1 << 17) - 2))).otherwise(0)
    return documents.join(shared, "doc_id", "left").select(*columns(documents), version.cast("int").alias(_VERSION_NAME))


#: Names that no column of a corpus is expected to have.
_SHARES_ID, _VERSION_NAME, _REPEATED, _AGAIN = "_shares_its_id", "_version_of_text", "_repeated_places", "_places_again"


def with_repeats(documents: DataFrame) -> DataFrame:
    """``documents`` (doc_id, text, and any others) with two lists of the places of strings that stood before.

    The text comes back compressed.
    """
    keyed = _with_versions(documents).withColumn("text", _compressed(F.col("text").cast("string"))).repartition("doc_id")  # one exchange of the texts serves all that follows
    texts = keyed.select("doc_id", F.col(_VERSION_NAME).alias("version"), "text")
    marked = texts.mapInArrow(_phrases, "trigger long, phrase long, doc_id long, place long").selectExpr(
        "doc_id", "place", "rank() over (partition by trigger, phrase order by doc_id, place) > 1 as repeated",
        "min(phrase) over (partition by trigger) <> max(phrase) over (partition by trigger) as shared")
    of_document = marked.where("repeated or shared").groupBy("doc_id").agg(
        F.expr("collect_list(place) filter (where repeated)").alias("repeated"),
        F.expr("collect_list(place) filter (where not repeated)").alias("shared"))
    own = "transform(filter({0}, p -> shiftright(p, {1}) = {2}), p -> p & {3}L)"
    borders = texts.join(of_document.select("doc_id", "shared"), "doc_id", "left").withColumn(
        "shared", F.expr(own.format("shared", _VERSION, "version", (1 << _VERSION) - 1))).mapInArrow(
        _borders, "core long, doc_id long, version int, start long, held binary")
    suffixes = borders.selectExpr("*", "count(*) over (partition by core) as n").where("n > 1").select(
        "doc_id", "version", "start", "held").mapInArrow(_suffixes, "suffix long, doc_id long, place long")
    again = suffixes.selectExpr("doc_id", "place", "rank() over (partition by suffix order by doc_id, place) > 1 as again").where(
        "again").groupBy("doc_id").agg(F.collect_list("place").alias(_AGAIN))
    found = keyed.join(of_document.select("doc_id", F.col("repeated").alias(_REPEATED)), "doc_id", "left").join(again, "doc_id", "left")
    return found.withColumns({c: F.expr(own.format(c, _VERSION, _VERSION_NAME, (1 << _VERSION) - 1)) for c in (_REPEATED, _AGAIN)})


def _places(batch: pa.RecordBatch) -> list[list[int]]:
    return [(a or []) + (b or []) for a, b in zip(batch.column(_REPEATED).to_pylist(), batch.column(_AGAIN).to_pylist())]


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats, and a checksum of what is left of it."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            rows = []
            for doc_id, text, places in zip(batch.column("doc_id").to_pylist(), _texts(batch), _places(batch)):
                inside, runs = covered(len(text), places)
                kept = np.frombuffer(text, np.uint8)[~inside].tobytes() if runs else text
                rows.append((doc_id, len(text), len(text) - len(kept), runs, sha256(kept).hexdigest()))
            yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], pa.schema(
                [(n, pa.int64()) for n in names[:4]] + [(names[4], pa.string())]))

    names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
    return with_repeats(read_table(spark, data_dir, "documents", ["doc_id", "text"])).mapInArrow(
        measure, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def drop_repeated_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents without repeated text. Characters that lose a byte go whole; n_chars follows the text."""
    @F.pandas_udf("string")
    def rest(texts: pd.Series, repeated: pd.Series, again: pd.Series) -> pd.Series:
        decoder, out = zstandard.ZstdDecompressor(), []
        for text, *places in zip(texts, repeated, again):
            if text is not None:
                text = decoder.decompress(text)
                inside, runs = covered(len(text), [p for some in places if some is not None for p in some])
                text = (np.frombuffer(text, np.uint8)[~inside].tobytes() if runs else text).decode("utf-8", "ignore")
            out.append(text)
        return pd.Series(out, dtype=object)

    kept = with_repeats(docs).withColumn("text", rest("text", _REPEATED, _AGAIN))
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return kept.select(*columns(docs))
