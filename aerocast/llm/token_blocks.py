"""Token ids on disk, packed to the fewest whole bits that the vocabulary needs.

The format is a folder of Parquet files whose rows are blocks. A block holds the ids of consecutive documents, each
in ``bits`` bits, lowest bit first, and says which documents they are and how many ids each has. As the width is
fixed, id number ``i`` of a block starts at bit ``i * bits``: a block, or any span of it, is unpacked with array
operations alone. Blocks are numbered within ``shard``, and shards hold ascending ranges of doc_id.

A block is closed by the first document that ends at or after BLOCK_IDS ids, so every document lies in one block.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerocast.llm.tokenizer import WordTokenizer, tokenizer_file
from aerocast.session import run_folder
from aerocast.sources.tables import read_table

BLOCK_IDS = 1 << 16
END_OF_DOCUMENT = 1
_BLOCK = "shard int, block int, bits int, doc_ids array<long>, lengths array<long>, data binary"
_DOCUMENT = "doc_id long, shard int, block int, before long, n_tokens long, ids_crc32 long"


def bits_needed(vocabulary_size: int) -> int:
    return max(1, (vocabulary_size - 1).bit_length())


def pack(ids: np.ndarray, bits: int) -> bytes:
    """``ids`` (below 2 ** bits) one after the other in ``bits`` bits each."""
    by_byte = np.ascontiguousarray(ids, "<u4").view(np.uint8).reshape(-1, 4)
    if bits % 8 == 0:
        return by_byte[:, :bits // 8].tobytes()
    return np.packbits(np.unpackbits(by_byte, axis=1, count=bits, bitorder="little"), bitorder="little").tobytes()


def unpack(data: bytes, bits: int, start: int, count: int) -> np.ndarray:
    """Ids ``start`` to ``start + count`` of a block; only their bytes are looked at."""
    first, last = start * bits // 8, -(-(start + count) * bits // 8)
    raw = np.frombuffer(data, np.uint8, last - first, first)
    wide = np.zeros((count, 4), np.uint8)
    if bits % 8 == 0:
        wide[:, :bits // 8] = raw.reshape(count, bits // 8)
    elif count:
        skip = start * bits % 8
        apart = np.unpackbits(raw, bitorder="little")[skip:skip + count * bits].reshape(count, bits)
        packed = np.packbits(apart, axis=1, bitorder="little")
        wide[:, :packed.shape[1]] = packed
    return wide.reshape(-1).view("<u4")


def write_tokens(documents: DataFrame, tokenizer: str, folder: str, end_id: int = END_OF_DOCUMENT) -> None:
    """Encode ``documents`` (doc_id, text) and write them to ``folder`` in ascending doc_id order.

    ``tokenizer`` is the content of a tokenizer file. ``end_id`` closes each document; null texts count as empty.
    """
    bits = bits_needed(max(WordTokenizer(tokenizer).vocabulary_size(), end_id + 1))
    end = np.array([end_id], "<u4").tobytes()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard = WordTokenizer.of_worker(tokenizer), TaskContext.get().partitionId()
        ids: list[bytes] = []
        doc_ids: list[int | None] = []
        held = number = 0

        def close() -> pa.RecordBatch:
            row = {"shard": shard, "block": number, "bits": bits, "doc_ids": doc_ids, "lengths": [len(x) // 4 for x in ids],
                   "data": pack(np.frombuffer(b"".join(ids), "<u4"), bits)}
            return pa.RecordBatch.from_pylist([row], pa.schema([
                ("shard", pa.int32()), ("block", pa.int32()), ("bits", pa.int32()), ("doc_ids", pa.list_(pa.int64())),
                ("lengths", pa.list_(pa.int64())), ("data", pa.binary())]))

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids.append(encoder.encode(text or "") + end)
                doc_ids.append(doc_id)
                held += len(ids[-1]) // 4
                if held >= BLOCK_IDS:
                    yield close()
                    ids, doc_ids, held, number = [], [], 0, number + 1
        if doc_ids:
            yield close()

    in_order = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    in_order.mapInArrow(blocks, _BLOCK).write.parquet(folder)


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """One row per stored document: where its ids start in the whole order, how many it has, and their checksum."""
    stored = spark.read.schema(_BLOCK).parquet(folder)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                n = np.array(row["lengths"], np.int64)
                ends = n.cumsum()
                ids = unpack(row["data"], row["bits"], 0, int(ends[-1])).tobytes()
                sums = [crc32(ids[4 * (e - k):4 * e]) for e, k in zip(ends.tolist(), n.tolist())]
                same = np.ones(len(n), np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(same * row["shard"]), pa.array(same * row["block"]),
                     pa.array(ends - n), pa.array(n), pa.array(sums, pa.int64())],
                    ["doc_id", "shard", "block", "before", "n_tokens", "ids_crc32"])

    # One row per block: the blocks' places follow from running sums within shards and over the shards.
    sizes = stored.select("shard", "block", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b).alias("n"))
    blocks_before = sizes.withColumn("in_shard", F.expr("sum(n) over (partition by shard order by block) - n"))
    shards = sizes.groupBy("shard").agg(F.sum("n").alias("n")).withColumn(
        "shard_start", F.expr("sum(n) over (order by shard) - n")).drop("n")
    places = blocks_before.join(shards, "shard").select("shard", "block", (F.col("in_shard") + F.col("shard_start")).alias("at"))
    return stored.mapInArrow(documents, _DOCUMENT).join(places, ["shard", "block"]).select(
        "doc_id", (F.col("at") + F.col("before")).alias("start"), "n_tokens", "ids_crc32", "shard", "block")


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as packed token ids and report each one as read back."""
    folder = run_folder(spark, "token-blocks")
    write_tokens(read_table(spark, data_dir, "documents", ["doc_id", "text"]),
                 tokenizer_file("word_bpe_49k.json", tokenizer_dir), folder)
    return read_documents(spark, folder)
