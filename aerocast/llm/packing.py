"""Packing documents into training sequences by minimum bin slack.

A document longer than a sequence is cut into full sequences and a remainder. The remainders, and the shorter
documents, are packed by their lengths alone: each sequence starts from the longest one left, and a subset-sum
over how many there are of every length finds the set that fills it closest to capacity. The sums that can be
reached are the bits of one integer, so that adding a length is a shift, and the kept integers lead back to how many
of each length were taken.

Documents are packed where they are read, in pools of bounded size, without a shuffle. Where no set fills a sequence,
as with many documents of one length, the longest piece left is cut to fill it. What is less than a sequence at the end of
a partition is cut at powers of two, lengths that need no padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerocast.llm.tokenizer import WordTokenizer, tokenizer_file
from aerocast.sources.tables import read_table

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1
POOL = 8192                  # remainders that are packed together
SEQUENCES_PER_TASK = 1 << 40  # numbers that each partition may give to its sequences
_ROWS = 256                  # placed pieces that a task holds before it hands them on
_PIECE = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
                    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])
PIECE = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def fill(counts: list[int], longest: int, capacity: int) -> dict[int, int]:
    """How many of each length to put into one bin, so that the least space is left.

    ``counts[length]`` says how many there are. One of the ``longest`` is always taken.
    """
    reached = 1 << longest
    within = (1 << capacity + 1) - 1
    steps: list[tuple[int, int, int]] = []  # length, how many at once, sums reached before
    for length in range(min(longest, capacity - longest), 0, -1):
        left, many = counts[length] - (length == longest), 1
        while left > 0 and length * many <= capacity - longest:
            many = min(many, left)
            steps.append((length, many, reached))
            reached |= reached << length * many & within
            left, many = left - many, many * 2
        if reached >> capacity:
            break
    total = reached.bit_length() - 1
    taken = {longest: 1}
    for length, many, before in reversed(steps):
        if not before >> total & 1:
            taken[length] = taken.get(length, 0) + many
            total -= length * many
    return taken


class Packer:
    """Gives every piece of a partition's documents its place in a sequence."""

    def __init__(self, capacity: int, first_sequence: int):
        self.capacity, self.next = capacity, first_sequence
        #: By length: doc_id, start, doc_tokens and ids of what is still to be packed.
        self.waiting: list[list[tuple[int | None, int, int, bytes]]] = [[] for _ in range(capacity)]
        self.counts = [0] * capacity
        self.n_waiting = self.tokens = self.longest = 0
        self.rows: list[tuple] = []

    def _place(self, piece: tuple[int | None, int, int, bytes], offset: int) -> int:
        doc_id, start, doc_tokens, ids = piece
        self.rows.append((doc_id, start, len(ids) // 4, ids, doc_tokens, self.next, offset))
        return offset + len(ids) // 4

    def _wait(self, piece: tuple[int | None, int, int, bytes]) -> None:
        n = len(piece[3]) // 4
        self.waiting[n].append(piece)
        self.counts[n] += 1
        self.n_waiting += 1
        self.tokens += n
        self.longest = max(self.longest, n)

    def _take(self, length: int) -> tuple[int | None, int, int, bytes]:
        self.counts[length] -= 1
        self.n_waiting -= 1
        self.tokens -= length
        piece = self.waiting[length].pop()
        while self.longest and not self.counts[self.longest]:
            self.longest -= 1
        return piece

    def add(self, doc_id: int | None, ids: bytes) -> None:
        n, cap = len(ids) // 4, self.capacity
        for start in range(0, n - cap + 1, cap):
            self._place((doc_id, start, n, ids[4 * start:4 * (start + cap)]), 0)
            self.next += 1
        if n % cap:
            self._wait((doc_id, n - n % cap, n, ids[4 * (n - n % cap):]))
            if self.n_waiting >= POOL:
                self.pack(keep=POOL // 8)

    def pack(self, keep: int = 0) -> None:
        """Fill sequences while more than ``keep`` remainders wait and they are enough for a full one."""
        while self.n_waiting > keep and self.tokens >= self.capacity:
            offset = 0
            for length, n in fill(self.counts, self.longest, self.capacity).items():
                for _ in range(n):
                    offset = self._place(self._take(length), offset)
            room = self.capacity - offset
            if room:
                doc_id, start, doc_tokens, ids = self._take(self.longest)  # longer than the room, or it would be in
                self._place((doc_id, start, doc_tokens, ids[:4 * room]), offset)
                self._wait((doc_id, start + room, doc_tokens, ids[4 * room:]))
            self.next += 1

    def finish(self) -> None:
        """Pack what waits; cut what is less than a sequence at powers of two."""
        self.pack()
        left, room, offset = self.tokens, 0, 0
        while self.n_waiting:
            doc_id, start, doc_tokens, ids = self._take(self.longest)
            while ids:
                if not room:
                    room, offset = 1 << left.bit_length() - 1, 0
                offset = self._place((doc_id, start, doc_tokens, ids[:4 * room]), offset)
                n = min(room, len(ids) // 4)
                start, ids, room, left = start + n, ids[4 * n:], room - n, left - n
                self.next += not room

    def take(self) -> pa.RecordBatch:
        columns = zip(*self.rows) if self.rows else [[]] * len(_PIECE)
        batch = pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _PIECE)], schema=_PIECE)
        self.rows = []
        return batch


def pack_documents(documents: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS,
                   end_id: int = END_OF_DOCUMENT) -> DataFrame:
    """Pack ``documents`` (doc_id, text) into sequences of at most ``capacity`` ids; one row per piece.

    ``tokenizer`` is the content of a tokenizer file; ``end_id`` closes each document, and a null text counts as
    empty. ``ids`` has the piece's ids, each as four bytes, lowest first; ``sequence_id`` and ``offset`` say where it goes. A sequence shorter than ``capacity`` has a power of
    two as its length if ``capacity`` is one.
    """
    end = np.array([end_id], "<u4").tobytes()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordTokenizer.of_worker(tokenizer)
        packer = Packer(capacity, TaskContext.get().partitionId() * SEQUENCES_PER_TASK)
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
                packer.add(doc_id.as_py(), encoder.encode(text.as_py() or "") + end)
                if len(packer.rows) >= _ROWS:
                    yield packer.take()
            yield packer.take()
        packer.finish()
        yield packer.take()

    return documents.select("doc_id", "text").mapInArrow(pieces, PIECE)


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of the corpus goes in sequences of 2048 ids, with the CRC32 of its ids in their place."""
    pieces = pack_documents(read_table(spark, data_dir, "documents", ["doc_id", "text"]),
                            tokenizer_file("byte_bpe_50k.json", tokenizer_dir))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def pack_corpus(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The training sequences of documents that went through the cleaning stages, with their ids."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))
