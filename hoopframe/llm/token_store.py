"""Token ids on disk as directly addressable codes.

A store is a Parquet dataset of segments, each a run of whole documents in
ascending ``doc_id`` order. A segment keeps its ids in levels of one byte:
level 0 has the lowest byte of every id, level 1 the next byte of the ids that
need one, and so on. Beside each level stand a bitmap, which marks the ids
that go on, and a rank directory, which counts the marks before every block of
512. The id at any position is found by one look at each level and never by
decoding a block.

Parquet is the container, uncompressed, so that writes are atomic, survive
lost executors and work on any storage that Spark reaches.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hoopframe.llm.encoding import WordEncoder, tokenizer_file
from hoopframe.session import new_output_dir

RANK_BLOCK = 512
SEGMENT_TOKENS = 1 << 18

SEGMENT_SCHEMA = (
    "part int, segment int, part_start long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, "
    "levels array<struct<codes: binary, goes_on: binary, ranks: binary>>"
)
_LEVELS = pa.list_(pa.struct([("codes", pa.binary()), ("goes_on", pa.binary()), ("ranks", pa.binary())]))


def encode_levels(ids: np.ndarray) -> list[dict[str, bytes]]:
    """The byte levels of ``ids`` with their bitmaps and rank directories."""
    levels, rest = [], ids.astype(np.uint32)
    while True:
        more = rest > 0xFF
        bits = np.packbits(more)
        per_block = np.add.reduceat(more, np.arange(0, len(more), RANK_BLOCK), dtype=np.uint32) if len(more) else []
        ranks = np.concatenate([[0], np.cumsum(per_block)]).astype("<u4")
        levels.append({"codes": rest.astype(np.uint8).tobytes(), "goes_on": bits.tobytes(), "ranks": ranks.tobytes()})
        rest = rest[more] >> 8
        if not len(rest):
            return levels


def decode_levels(levels: list[dict[str, bytes]]) -> np.ndarray:
    """All ids of a segment."""
    ids, at = np.zeros(len(levels[0]["codes"]), np.uint32), None
    for k, level in enumerate(levels):
        codes = np.frombuffer(level["codes"], np.uint8).astype(np.uint32)
        more = np.unpackbits(np.frombuffer(level["goes_on"], np.uint8), count=len(codes)).view(bool)
        if at is None:
            ids, at = codes, np.flatnonzero(more)
        else:
            ids[at] |= codes << (8 * k)
            at = at[more]
    return ids


def token_at(levels: list[dict[str, bytes]], i: int) -> int:
    """The id at position ``i`` of a segment, without decoding others."""
    value = 0
    for k, level in enumerate(levels):
        value |= level["codes"][i] << (8 * k)
        if not level["goes_on"][i >> 3] >> (7 - (i & 7)) & 1:
            break
        block = i // RANK_BLOCK
        before = int.from_bytes(level["ranks"][4 * block:4 * block + 4], "little")
        first, byte = block * RANK_BLOCK // 8, i >> 3
        partial = int.from_bytes(level["goes_on"][first:byte], "big").bit_count()
        i = before + partial + (level["goes_on"][byte] >> (8 - (i & 7))).bit_count()
    return value


def write_token_store(docs: DataFrame, path: str, tokenizer_path: str, end_id: int) -> None:
    """Encodes ``text`` of every row and writes the ids, each document closed
    by ``end_id``, in ascending ``doc_id`` order.

    Null texts are empty. Rows with a null ``doc_id`` come first; rows that
    share one stand together, in the order of a hash of their texts. Other
    columns are ignored. An empty table gives a store without segments.
    """

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = WordEncoder(tokenizer_path), TaskContext.get().partitionId()
        end, state = end_id.to_bytes(4, "little"), {"segment": 0, "start": 0}
        doc_ids: list[int | None] = []
        encoded: list[bytes] = []

        def close() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(encoded), "<u4")
            row = {
                "part": pa.array([part], pa.int32()), "segment": pa.array([state["segment"]], pa.int32()),
                "part_start": pa.array([state["start"]], pa.int64()), "n_tokens": pa.array([len(ids)], pa.int64()),
                "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
                "doc_tokens": pa.array([[len(x) // 4 for x in encoded]], pa.list_(pa.int64())),
                "levels": pa.array([encode_levels(ids)], _LEVELS),
            }
            state["segment"] += 1
            state["start"] += len(ids)
            doc_ids.clear()
            encoded.clear()
            return pa.RecordBatch.from_pydict(row)

        size = 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                doc_ids.append(doc_id)
                encoded.append(encoder.encode(text.as_py() or "") + end)
                size += len(encoded[-1]) // 4
                if size >= SEGMENT_TOKENS:
                    yield close()
                    size = 0
        if encoded:
            yield close()

    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        .repartitionByRange(*order).sortWithinPartitions(*order)
        .mapInArrow(segments, SEGMENT_SCHEMA)
        .write.option("compression", "uncompressed").option("parquet.enable.dictionary", "false").parquet(path)
    )


def read_segments(spark: SparkSession, path: str) -> DataFrame:
    """The segments of a store with ``start``, the number of ids before each.

    Only the sums of the parts, one row for each task that wrote, are put in
    one order and broadcast."""
    stored = spark.read.schema(SEGMENT_SCHEMA).parquet(path)
    parts = stored.groupBy(F.col("part").alias("_part")).agg(F.sum("n_tokens").alias("_tokens"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("_part", F.coalesce(F.sum("_tokens").over(before), F.lit(0)).alias("_before"))
    return (
        stored.join(F.broadcast(starts), F.col("part") == F.col("_part"))
        .withColumn("start", F.col("_before") + F.col("part_start")).drop("_part", "_before")
    )


def document_checksums(segments: DataFrame) -> DataFrame:
    """Place, length and CRC-32 of every stored document, from its codes."""

    def checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = decode_levels(row["levels"]).astype("<u4")
                ends = np.cumsum(row["doc_tokens"])
                starts = ends - row["doc_tokens"]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(row["doc_ids"], pa.int64()),
                    "start": pa.array(starts + row["start"], pa.int64()),
                    "n_tokens": pa.array(row["doc_tokens"], pa.int64()),
                    "ids_crc32": pa.array([zlib.crc32(ids[a:b]) for a, b in zip(starts, ends)], pa.int64()),
                })

    return segments.select("start", "doc_ids", "doc_tokens", "levels").mapInArrow(
        checksums, "doc_id long, start long, n_tokens long, ids_crc32 long")


def stored_token_checksums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the ids of all documents as a store, reads it back and returns
    each document's place, length and checksum in it."""
    path = new_output_dir(spark, "token-store")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    write_token_store(docs, path, tokenizer_file(), end_id=2)
    return document_checksums(read_segments(spark, path))
