"""Near-copies by SimHash fingerprints over an index of byte positions.

Fingerprints of 64 bits that differ in at most 3 bits differ in at most 3 of
their 8 bytes, so they share at least 5 bytes by position. An index by single
bytes would bring together one in 256 of all fingerprints. Its postings are
therefore kept for four positions at once, for the 14 sets of positions whose
numbers cancel out under exclusive or: any 5 positions contain one of these
sets, so no link is lost. A posting with very many fingerprints is split by a
fifth position, once for each of the other four, which loses none either. Within a posting the shared bytes are tallied, pairs
with fewer than 5 are dropped, and the rest are verified bit by bit.

Equal fingerprints count once, and a posting gives a tree of links rather
than all pairs, so groups of thousands of copies stay cheap.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopframe.llm.components import connected
from hoopframe.llm.rows import rows_without, text_hash
from hoopframe.session import reliable_checkpoint

SHINGLE_WORDS = 3
MAX_BITS = 3
SHARED_BYTES = 8 - MAX_BITS

#: Fingerprints in a posting beyond which it is split.
LARGE_POSTING = 20_000

POSITIONS = [s for s in combinations(range(8), 4) if s[0] ^ s[1] ^ s[2] ^ s[3] == 0]


def simhash(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of a text: a bit is 1 where over half of the hashes of
    its shingles, repeats included, have it. Texts without words give 0."""
    words = text.encode().lower().split()  # on bytes, both touch ASCII only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate([[0], ends[:-1]])
    n = max(1, len(words) - shingle_words + 1)
    spans = zip(starts[:n].tolist(), (ends[-n:] - 1).tolist())
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in spans], "<u8").view(np.uint8)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[at:at + (1 << 16)], bitorder="little")
        ones += bits.reshape(-1, 64).sum(0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * ones > n, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``fingerprint`` (as a signed long) of
    every row. Null texts are empty."""

    def fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([simhash(t.as_py() or "", shingle_words) for t in batch["text"]], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_hash"], pa.array(found.view(np.int64))],
                ["doc_id", "text_hash", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_hash().alias("text_hash"), "text").mapInArrow(
        fingerprint, "doc_id long, text_hash long, fingerprint long")


def link_tree(prints: np.ndarray, max_bits: int = MAX_BITS) -> list[tuple[int, int]]:
    """Links that join each group of reachable fingerprints: (member, first).

    Grows one group at a time; every member looks once at those that are
    still free."""
    free, links = prints, []
    while len(free):
        first, free = free[0], free[1:]
        grown = [first]
        while grown and len(free):
            differ = free ^ grown.pop()
            shared = (differ.view(np.uint8).reshape(-1, 8) == 0).sum(1)
            near = np.flatnonzero(shared >= 8 - max_bits)
            near = near[np.bitwise_count(differ[near]) <= max_bits]
            if len(near):
                grown.extend(free[near])
                links.extend((x, first) for x in free[near])
                free = np.delete(free, near)
    return links


def _posting(positions: tuple[int, ...]) -> F.Column:
    """Where a fingerprint stands in the index by these byte positions: their
    set as bits, and the bytes."""
    mask = int.from_bytes(bytes(0xFF if i in positions else 0 for i in range(8)), "little", signed=True)
    return F.struct(F.lit(sum(1 << i for i in positions)).alias("positions"),
                    F.col("fingerprint").bitwiseAND(F.lit(mask).cast("long")).alias("shared"))


def postings(prints: DataFrame) -> DataFrame:
    """``positions, shared, fingerprint`` of every posting, large ones split."""
    found = prints.select("fingerprint", F.inline(F.array(*map(_posting, POSITIONS))))
    large = reliable_checkpoint(
        found.groupBy("positions", "shared").count().filter(F.col("count") > LARGE_POSTING).drop("count"), "large-postings")
    if large.isEmpty():
        return found
    finer = F.coalesce(*[
        F.when(F.col("positions") == sum(1 << i for i in s), F.array(*[_posting((*s, i)) for i in range(8) if i not in s]))
        for s in POSITIONS])
    split = found.join(large, ["positions", "shared"], "left_semi").select("fingerprint", F.inline(finer))
    return found.join(large, ["positions", "shared"], "left_anti").unionByName(split)


def near_links(prints: DataFrame) -> DataFrame:
    """Links between distinct fingerprints (column ``fingerprint``) that join
    all that are within ``MAX_BITS`` bits, directly or through others."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links_of(keys: np.ndarray, found: np.ndarray) -> pa.RecordBatch:
            cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1
            bounds = np.concatenate([[0], cuts, [len(keys)]])
            pairs = [x for i in np.flatnonzero(np.diff(bounds) > 1)
                     for x in link_tree(found[bounds[i]:bounds[i + 1]])]
            both = np.array(pairs, np.uint64).reshape(-1, 2).view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(both[:, 0]), pa.array(both[:, 1])], ["a", "b"])

        keys, found = np.empty((0, 2), np.int64), np.empty(0, np.uint64)
        for batch in batches:
            new = np.stack([batch["positions"].to_numpy().astype(np.int64), batch["shared"].to_numpy()], 1)
            keys = np.concatenate([keys, new])
            found = np.concatenate([found, batch["fingerprint"].to_numpy().view(np.uint64)])
            # The last posting may go on in the next batch.
            last = len(keys) - int((keys[::-1] != keys[-1]).any(1).argmax()) if (keys != keys[-1]).any() else 0
            if last:
                yield links_of(keys[:last], found[:last])
                keys, found = keys[last:], found[last:]
        if len(keys):
            yield links_of(keys, found)

    return (
        postings(prints).select("positions", "shared", "fingerprint")
        .repartition("positions", "shared").sortWithinPartitions("positions", "shared")
        .mapInArrow(link, "a long, b long"))


def near_copy_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """For every row its ``fingerprint`` and ``component_id``, the smallest
    ``doc_id`` that links reach from it.

    Also ``root``, a fingerprint that stands for the component, and
    ``text_hash`` and ``row``, which number the row. Null ids are never
    the smallest; a component without other ids has a null one. Other columns
    are ignored."""
    rows = reliable_checkpoint(
        fingerprints(docs, shingle_words).withColumn("row", F.monotonically_increasing_id()), "fingerprints")
    prints = reliable_checkpoint(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id")), "distinct-prints")
    roots = connected(near_links(prints))
    named = prints.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "least_id", F.coalesce("root", "fingerprint").alias("root"))
    least = named.groupBy("root").agg(F.min("least_id").alias("component_id"))
    # Written first, so that both sides of the last join are shuffled for it
    # alone and a fingerprint with very many rows can be split over tasks.
    groups = reliable_checkpoint(named.join(least, "root").select("fingerprint", "root", "component_id"), "print-groups")
    return rows.join(groups, "fingerprint")


def without_near_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One document of each group of near-copies, the one with the smallest
    ``doc_id``, columns unchanged. Of rows that share this id, and of groups
    without ids, one row stays."""
    rows = reliable_checkpoint(near_copy_groups(docs, shingle_words), "near-copies")
    # A group without ids is known by its root alone.
    ids = rows.filter(F.col("doc_id").eqNullSafe(F.col("component_id")))
    kept = ids.groupBy("component_id", F.when(F.col("component_id").isNull(), F.col("root")).alias("of")).agg(
        F.min(F.struct("text_hash", "row")).alias("first"))
    first = kept.select("first.row", F.lit(True).alias("kept"))
    keys = rows.groupBy("doc_id", "text_hash").agg(F.min("row").alias("row"), F.count("*").alias("count"))
    return rows_without(docs, keys.join(first, "row", "left").fillna(False, ["kept"]))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and group of near-copies of every document."""
    groups = near_copy_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
