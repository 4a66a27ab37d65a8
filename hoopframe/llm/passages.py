"""Passages that documents share, found by FM-indexes over shards.

A document loses every window of words that a document with a smaller id has
too. Windows are brought together by what they say: each has an anchor, the
group of words with the smallest hash in it, so equal windows have equal anchors
wherever they stand. Anchors that only one document has are dropped first; they
are most. The stretches of text around the others are dealt out to shards by
anchor.

A shard is indexed as one text: its suffixes in order, their preceding words as a
wavelet tree, searched backwards for all windows at once. The interval that
remains of a window holds all its occurrences, of which the smallest document
counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopframe.llm.filter_audit import may_hold, raised
from hoopframe.session import materialize, reliable_checkpoint

WINDOW = 13
#: Words of an anchor.
ANCHOR = 5
#: Anchors in more documents than this deal out each window by itself, so that
#: a common phrase doesn't bring all its surroundings to one shard.
COMMON = 2_000
#: Stretches in a shard, about 16 words each.
SHARD = 40_000
#: Words whose hashes are remembered at most.
MAX_WORDS = 1_000_000

_LAST = (1 << 63) - 1


class _Hashes(dict):
    """The hash of each word."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= MAX_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def anchors(words: list[bytes], hashes: dict[bytes, int], window: int = WINDOW) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The anchors of a text in order: their keys, and where the windows of
    each start and end. All windows of a text, one after another, are covered."""
    n = len(words) - window + 1
    if n < 1:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    each = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    size = min(ANCHOR, window)
    keys = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        keys = keys * np.uint64(0x9E3779B97F4A7C15) + each[i:i + len(keys)]
        keys ^= keys >> np.uint64(32)
    at = np.lib.stride_tricks.sliding_window_view(keys, window - size + 1).argmin(1) + np.arange(n)
    starts = np.flatnonzero(np.diff(at, prepend=-1))
    return keys[at[starts]].view(np.int64), starts, np.append(starts[1:], n)


class FmIndex:
    """A text of numbers above 0, with 0 between its parts, in which patterns
    of up to ``depth`` numbers can be counted and located."""

    def __init__(self, text: np.ndarray, depth: int):
        rank, reach = text.astype(np.int64), 1
        while reach < depth:  # suffixes by twice as many numbers each time
            after = np.zeros(len(text), np.int64)
            after[:-reach] = rank[reach:] + 1
            rank = np.unique(rank * (int(rank.max()) + 2) + after, return_inverse=True)[1]
            reach *= 2
        self.order = np.argsort(rank, kind="stable")
        kinds = int(text.max()) + 1
        self.first = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=kinds))])
        # The wavelet tree of the numbers before each suffix, one level a bit.
        column, self.levels = text[self.order - 1], []
        for bit in reversed(range(max(1, (kinds - 1).bit_length()))):
            ones = (column >> bit & 1).astype(bool)
            packed = np.packbits(np.append(ones, np.zeros(64 + -len(ones) % 64, bool)), bitorder="little").view(np.uint64)
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)])
            self.levels.append((bit, packed, before, len(ones) - int(ones.sum())))
            column = np.concatenate([column[~ones], column[ones]])
        self.begins = self._walk(np.arange(kinds), np.zeros(kinds, np.int64))

    def _walk(self, number: np.ndarray, at: np.ndarray) -> np.ndarray:
        for bit, packed, before, zeros in self.levels:
            word = at >> 6
            ones = before[word] + np.bitwise_count(packed[word] & ((np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)))
            at = np.where(number >> bit & 1, zeros + ones, at - ones)
        return at

    def extend(self, number: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The suffixes that start with ``number`` and go on as those from
        ``low`` up to ``high``."""
        start = self.first[number] - self.begins[number]
        return start + self._walk(number, low), start + self._walk(number, high)


def first_holders(passages: list[str], holders: np.ndarray, window: int = WINDOW) -> list[np.ndarray]:
    """For each window of each passage, the smallest of the ``holders`` of the
    passages that have it."""
    ids: dict[str, int] = {}
    words = [[ids.setdefault(w, len(ids) + 1) for w in p.split(" ")] + [0] for p in passages]
    lengths = np.array([len(w) for w in words])
    text = np.fromiter((i for w in words for i in w), np.int64, int(lengths.sum()))
    index = FmIndex(text, window)
    counts = np.maximum(lengths - window, 0)
    begins = np.cumsum(lengths) - lengths
    at = np.repeat(begins - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
    found = np.repeat(holders, counts)
    # Windows leave the search once no other place can match them.
    left = np.arange(len(at))
    last = text[at + window - 1]
    low, high = index.first[last], index.first[last + 1]
    for back in range(window - 2, -1, -1):
        low, high = index.extend(text[at[left] + back], low, high)
        several = high - low > 1
        left, low, high = left[several], low[several], high[several]
    if len(left):
        holder = np.append(np.repeat(holders, lengths)[index.order], _LAST)
        spans, which = np.unique(low, return_inverse=True)
        ends = np.zeros(len(spans), np.int64)
        ends[which] = high
        found[left] = np.minimum.reduceat(holder, np.stack([spans, ends], 1).ravel())[::2][which]
    return np.split(found, np.cumsum(counts)[:-1])


def _key() -> list[Column]:
    """Names a document's row. Rows without an id come last in order."""
    return [F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST)).alias("doc"), F.xxhash64("text").alias("text_hash")]


def _words(text: pa.Scalar) -> list[bytes]:
    return text.as_buffer().to_pybytes().split() if text.is_valid else []  # on bytes, at ASCII white space only


def shared_anchors(docs: DataFrame, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Bloom filters of the anchors that several documents have, and of those
    that are ``COMMON``. Their size is bounded; a filter that is too full for
    its anchors lets others pass, which costs time but loses nothing."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _Hashes()
        for batch in batches:
            keys = [np.unique(anchors(_words(t), hashes, window)[0]) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(keys)), pa.array(np.repeat(batch["doc"].to_numpy(), [len(k) for k in keys]))], ["key", "doc"])

    holders = docs.select(_key()[0], "text").mapInArrow(find, "key long, doc long").groupBy("key").agg(
        F.min("doc").alias("least"), F.max("doc").alias("most"), F.count("*").alias("docs"))
    shared, n = materialize(holders.filter("least < most").select("key", "docs"), "shared-anchors")
    common = shared.filter(F.col("docs") > COMMON)
    return raised(shared.select("key"), n, least=1), raised(common.select("key"), common.count(), least=1)


def passages_of(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """The stretches of text around shared anchors: ``doc``, ``text_hash``,
    ``start`` (in words), ``anchor`` and ``passage``."""
    filters = docs.sparkSession.sparkContext.broadcast(shared_anchors(docs, window))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, (shared, common) = _Hashes(), filters.value
        for batch in batches:
            rows: list[list] = [[], [], [], [], []]
            for doc, text_hash, text in zip(batch["doc"].to_pylist(), batch["text_hash"].to_pylist(), batch["text"]):
                words = _words(text)
                keys, starts, ends = anchors(words, hashes, window)
                wanted = may_hold(shared, keys)
                keys, starts, ends = keys[wanted], starts[wanted], ends[wanted]
                for key, start, end, alone in zip(keys.tolist(), starts.tolist(), ends.tolist(), may_hold(common, keys)):
                    for a, b in [(i, i + 1) for i in range(start, end)] if alone else [(start, end)]:
                        passage = b" ".join(words[a:b + window - 1])
                        anchor = xxhash.xxh3_64_intdigest(passage) - (1 << 63) if alone else key
                        for column, value in zip(rows, (doc, text_hash, a, anchor, passage)):
                            column.append(value)
            kinds = pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.binary()
            columns = [pa.array(c, k) for c, k in zip(rows, kinds)]
            yield pa.RecordBatch.from_arrays([*columns[:4], columns[4].cast(pa.string())], ["doc", "text_hash", "start", "anchor", "passage"])

    return docs.select(*_key(), "text").mapInArrow(
        cut, "doc long, text_hash long, start int, anchor long, passage string")


def _index_shards(passages: DataFrame, window: int) -> DataFrame:
    """``anchor``, ``passage_hash``, and for each window of the passage the
    ``holders`` that come first. Each partition is one shard."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = pa.Table.from_batches(batches) if (batches := list(batches)) else []
        if len(shard):
            found = first_holders(shard["passage"].to_pylist(), shard["doc"].to_numpy(), window)
            yield from pa.table({"anchor": shard["anchor"], "passage_hash": shard["passage_hash"],
                                 "holders": pa.array(found, pa.list_(pa.int64()))}).to_batches(10_000)

    return passages.mapInArrow(search, "anchor long, passage_hash long, holders array<long>")


def repeated_windows(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """For every document with windows that a document with a smaller id has:
    ``doc``, ``text_hash`` and ``starts``, where they start in words."""
    passages = reliable_checkpoint(passages_of(docs, window).withColumn("passage_hash", F.xxhash64("passage")), "passages")
    distinct, n = materialize(
        passages.groupBy("anchor", "passage", "passage_hash").agg(F.min("doc").alias("doc")), "distinct-passages")
    # Written first, so that the last join can split passages with very many copies.
    held = reliable_checkpoint(_index_shards(distinct.repartition(n // SHARD + 1, "anchor"), window), "first-holders")
    starts = F.filter(F.transform("holders", lambda h, i: F.when(h < F.col("doc"), F.col("start") + i)), lambda s: s.isNotNull())
    return (
        passages.drop("passage").join(held, ["anchor", "passage_hash"]).select("doc", "text_hash", starts.alias("starts"))
        .filter(F.size("starts") > 0).groupBy("doc", "text_hash").agg(F.flatten(F.collect_list("starts")).alias("starts")))


def without_repeats(docs: DataFrame, window: int = WINDOW, digest: bool = False) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the words that are
    left, of every row; with ``digest`` their SHA-256.

    Every word goes that is in a window of ``window`` words which a document
    with a smaller ``doc_id`` has too. A null text has no words. Rows that share
    an id take nothing from each other; rows without an id come after all
    others. Other columns are ignored."""

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, kept = [], [], []
            for text, starts in zip(batch["text"], batch["starts"]):
                words, gone = _words(text), 0
                sizes.append(len(words))
                if starts.is_valid:
                    edges = np.zeros(len(words) + 1, np.int64)
                    at = np.unique(starts.values.to_numpy())
                    edges[at] += 1
                    edges[at + window] -= 1
                    stays = np.cumsum(edges[:-1]) == 0
                    gone = len(words) - int(stays.sum())
                    words = [words[i] for i in np.flatnonzero(stays)]
                removed.append(gone)
                rest = b" ".join(words)
                kept.append(sha256(rest).hexdigest() if digest else rest.decode())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                ["doc_id", "n_words", "n_removed", "kept"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), *_key(), "text").join(
        reliable_checkpoint(repeated_windows(docs, window), "repeats"), ["doc", "text_hash"], "left").select(
        "doc_id", "text", "starts").mapInArrow(remove, "doc_id long, n_words long, n_removed long, kept string")


def unique_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the passages of earlier ones."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return without_repeats(docs, digest=True).withColumnRenamed("kept", "kept_sha256")
