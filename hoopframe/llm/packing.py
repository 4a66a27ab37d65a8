"""Packing documents into training sequences with minimum bin slack.

Every document is tokenised and cut at multiples of the sequence length. Its
last piece, shorter than a sequence, goes to a pool. Sequences are then filled
one after another: a subset-sum table over the pool's lengths, kept as the
bits of one integer, shows which totals can be reached, and walking back
through it gives how many pieces of each length make the best one.

Each task packs what it reads, so nothing is shuffled and no step sees the
whole corpus. The pool is bounded by ``POOL_TOKENS``; what doesn't fill a
sequence stays for the next pool of the task.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopframe.llm.encoding import WordEncoder, tokenizer_file

CAPACITY = 1024
POOL_TOKENS = 1 << 21

PIECE_SCHEMA = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids binary"
)


def fullest_choice(counts: dict[int, int], capacity: int, lengths: int | None = None) -> dict[int, int]:
    """How many pieces of each length fill ``capacity`` with the least slack.

    ``counts`` has the number of pieces there are of each length; ``lengths``
    are those lengths as the bits of one integer, if the caller has them.
    Longer lengths are tried first, and the search ends as soon as some choice
    fills the capacity. Ties go to the choice with more of the longer pieces."""
    if lengths is None:
        lengths = sum(1 << x for x, n in counts.items() if x > 0 and n)
    within, half = (1 << (capacity + 1)) - 1, (1 << (capacity // 2 + 1)) - 1
    # No two pieces longer than half the capacity fit together, so what these
    # reach is their own lengths.
    reach, shorter, steps = 1 | lengths & within & ~half, lengths & half, []
    while shorter and not reach >> capacity & 1:
        length, before = shorter.bit_length() - 1, reach
        shorter ^= 1 << length
        for _ in range(min(counts[length], capacity // length)):
            wider = reach | (reach << length) & within
            if wider == reach:
                break
            reach = wider
        steps.append((length, before))
    total, chosen = reach.bit_length() - 1, {}
    for length, before in reversed(steps):
        n = 0
        while not before >> total & 1:
            total, n = total - length, n + 1
        if n:
            chosen[length] = n
    if total:
        chosen[total] = 1
    return chosen


class Packer:
    """Fills sequences from a pool of pieces.

    A piece is (document, start, ids as bytes); finished ones go to ``out``
    as (document, start, ids, sequence, offset)."""

    def __init__(self, capacity: int, first_sequence: int):
        self.capacity, self.sequence = capacity, first_sequence
        self.pool: dict[int, list] = defaultdict(list)
        self.counts: dict[int, int] = defaultdict(int)
        self.lengths = 0  # those in the pool, as bits
        self.tokens = 0
        self.out: list[tuple] = []

    def add(self, doc, ids: bytes) -> None:
        step = 4 * self.capacity
        for at in range(0, len(ids), step):
            piece = ids[at:at + step]
            if len(piece) == step:
                self._place([(doc, at // 4, piece)])
            else:
                self._keep((doc, at // 4, piece))

    def _keep(self, piece: tuple) -> None:
        length = len(piece[2]) // 4
        self.pool[length].append(piece)
        self.counts[length] += 1
        self.lengths |= 1 << length
        self.tokens += length

    def _take(self, length: int) -> tuple:
        piece = self.pool[length].pop()
        self.counts[length] -= 1
        if not self.pool[length]:
            del self.pool[length]
            self.lengths ^= 1 << length
        self.tokens -= length
        return piece

    def _place(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc, start, ids in pieces:
            self.out.append((doc, start, ids, self.sequence, offset))
            offset += len(ids) // 4
        self.sequence += 1

    def _fill(self, room: int) -> None:
        """One sequence of ``room`` tokens. Where no choice fills it, the next
        piece is cut; its rest goes back to the pool."""
        chosen = fullest_choice(self.counts, room, self.lengths)
        pieces = [self._take(length) for length, n in chosen.items() for _ in range(n)]
        slack = room - sum(len(p[2]) // 4 for p in pieces)
        if slack:
            doc, start, ids = self._take(min(self.pool))
            pieces.append((doc, start, ids[:4 * slack]))
            self._keep((doc, start + slack, ids[4 * slack:]))
        self._place(pieces)

    def fill(self, last: bool = False) -> None:
        """Fills sequences while the pool can. The last tokens of all, fewer
        than a sequence, go to sequences of powers of two, which need no
        padding."""
        while self.tokens >= self.capacity:
            self._fill(self.capacity)
        while last and self.tokens:
            self._fill(1 << (self.tokens.bit_length() - 1))


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = CAPACITY) -> DataFrame:
    """The pieces of all documents with their places in packed sequences.

    Each row is a piece: its document, its ``start`` and ``length`` there,
    ``sequence_id`` and ``offset``, and its ``ids`` (little-endian unsigned
    32-bit) with their CRC-32. A null text is empty and gives one piece that
    holds ``end_id`` alone; rows with a null or repeated ``doc_id`` are packed
    like any other; other columns are ignored. Sequence ids are unique, not
    gapless."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = WordEncoder(tokenizer_path), end_id.to_bytes(4, "little")
        packer = Packer(capacity, TaskContext.get().partitionId() << 36)

        def finished() -> pa.RecordBatch:
            docs_, starts, ids, sequences, offsets = zip(*packer.out)
            packer.out = []
            return pa.RecordBatch.from_pydict({
                "doc_id": pa.array([d[0] for d in docs_], pa.int64()), "start": pa.array(starts, pa.int64()),
                "length": pa.array([len(x) // 4 for x in ids], pa.int64()),
                "ids_crc32": pa.array([zlib.crc32(x) for x in ids], pa.int64()),
                "doc_tokens": pa.array([d[1] for d in docs_], pa.int64()),
                "sequence_id": pa.array(sequences, pa.int64()), "offset": pa.array(offsets, pa.int64()),
                "ids": pa.array(ids, pa.binary()),
            })

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = encoder.encode(text.as_py() or "") + end
                packer.add((doc_id, len(ids) // 4), ids)
                if packer.tokens >= POOL_TOKENS:
                    packer.fill()
                if len(packer.out) >= 2000:
                    yield finished()
        packer.fill(last=True)
        if packer.out:
            yield finished()

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(pack, PIECE_SCHEMA)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Packs all documents into sequences of at most 1,024 tokens."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return pack_documents(docs, tokenizer_file(), end_id=0).drop("ids")
