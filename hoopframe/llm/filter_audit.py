"""How filters of documents interact: what each removes, alone and after others.

Four filters look at a text by itself. The fifth drops a text that a document
with a smaller id has too. To find those, a counting Bloom filter over text
hashes is built in every task and merged; a text with a counter below 2 is
certainly the only one. Only the other texts are shuffled and compared in full.

Every document becomes a mask of the filters it fails. As masks are counted per
part of the corpus, the effect of every order of the filters follows from at
most 32 counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopframe.session import reliable_checkpoint

#: The filters, in the order of their bits in a mask.
FILTERS = "ABCDE"
REPEATED = 1 << FILTERS.index("E")

LEAST_WORDS = 50
LEAST_DISTINCT = 65  # of 100 words
MOST_CAPITALS = 5  # of 100 characters
MARKS = b"#$%&*|"
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_FOLLOWING = bytes(range(0x80, 0xC0))  # bytes of a character after its first

#: Counters for each text, how many of them a text raises, and how many stand
#: in one block. Beyond MOST_COUNTERS (128 MB as bits) the filter stops growing;
#: it then clears fewer texts, and the rest are still compared in full.
COUNTERS_PER_TEXT = 16
RAISED = 3
BLOCK_BITS = 18
MOST_COUNTERS = 1 << 30


def failed_alone(text: bytes) -> int:
    """The mask of the four filters that need no other document."""
    words = text.split()  # on bytes, at ASCII white space only
    characters = len(text.translate(None, _FOLLOWING))
    capitals = len(text) - len(text.translate(None, _CAPITALS))
    return (
        (len(words) < LEAST_WORDS)
        | (100 * len({*words}) < LEAST_DISTINCT * len(words)) << 1
        | (100 * capitals > MOST_CAPITALS * characters) << 2
        | (len(text.translate(None, MARKS)) < len(text)) << 3)


def _text() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def text_masks(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``part`` (the source), ``text_hash`` and the mask ``failed``
    of every document, without the filter for repeated texts."""

    def masks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            failed = [failed_alone(t.as_buffer().to_pybytes()) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["part"], batch["text_hash"], pa.array(failed, pa.int32())],
                ["doc_id", "part", "text_hash", "failed"])

    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"),
        F.xxhash64(_text()).alias("text_hash"), _text().alias("text"),
    ).mapInArrow(masks, "doc_id long, part string, text_hash long, failed int")


def _counters(hashes: np.ndarray, bits: int) -> np.ndarray:
    """The counters that each hash raises, one row for each hash."""
    values, rows = hashes.view(np.uint64), []
    for _ in range(RAISED):
        values = (values ^ values >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
        rows.append(values >> np.uint64(64 - bits))
    return np.stack(rows, 1).astype(np.int64)


def raised(hashes: DataFrame, texts: int, least: int = 2) -> np.ndarray:
    """The merged filter over the one column of ``hashes``, as one bit for each
    counter: whether at least ``least`` (1 or 2) of them raised it.

    Every task counts its own texts up to 2 and passes on the counters it
    touched, by blocks; tasks then add up a block each."""
    bits = min(max(int(texts * COUNTERS_PER_TEXT).bit_length(), BLOCK_BITS), MOST_COUNTERS.bit_length() - 1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, times = np.unique(batch[0].to_numpy(), return_counts=True)
            at = _counters(found, bits).ravel()
            order = np.argsort(at, kind="stable")
            at, firsts = np.unique(at[order], return_index=True)
            raised = np.minimum(np.add.reduceat(np.repeat(times, RAISED)[order], firsts), 2) if len(at) else times
            blocks, cuts = np.unique(at >> BLOCK_BITS, return_index=True)
            places = np.split((at & (1 << BLOCK_BITS) - 1).astype(np.int32), cuts[1:])
            yield pa.RecordBatch.from_pydict({
                "block": pa.array(blocks, pa.int64()),
                "places": pa.array([p.tobytes() for p in places[:len(blocks)]], pa.binary()),
                "raised": pa.array([r.astype(np.uint8).tobytes() for r in np.split(raised, cuts[1:])[:len(blocks)]], pa.binary()),
            })

    def merge(block: pa.Table) -> pa.Table:
        total = np.zeros(1 << BLOCK_BITS, np.uint8)
        for places, raised in zip(block["places"].to_pylist(), block["raised"].to_pylist()):
            at = np.frombuffer(places, np.int32)
            total[at] = np.minimum(total[at] + np.frombuffer(raised, np.uint8), 2)
        return pa.table({"block": block["block"][:1], "bits": pa.array([np.packbits(total >= least).tobytes()], pa.binary())})

    merged = hashes.mapInArrow(count, "block long, places binary, raised binary").groupBy("block").applyInArrow(
        merge, "block long, bits binary").toArrow()
    whole = np.zeros((1 << bits - BLOCK_BITS, (1 << BLOCK_BITS) // 8), np.uint8)
    for block, row in zip(merged["block"].to_pylist(), merged["bits"].to_pylist()):
        whole[block] = np.frombuffer(row, np.uint8)
    return whole.ravel()


def may_hold(whole: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes the merged filter may hold; False is certain."""
    at = _counters(hashes, len(whole).bit_length() + 2)
    return (whole[at >> 3] >> (7 - (at & 7)) & 1).all(1)


def may_repeat(spark: SparkSession, twice: np.ndarray, text_hash: Column) -> Column:
    """Whether other documents may have the text; False is certain."""
    shared = spark.sparkContext.broadcast(twice)

    @F.arrow_udf("boolean")
    def repeat(hashes: pa.Array) -> pa.Array:
        return pa.array(may_hold(shared.value, hashes.to_numpy(zero_copy_only=False)))

    return repeat(text_hash)


def failed_filters(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``part`` and the mask ``failed`` of every document.

    A null text is empty and a null source an empty part. Rows that share an
    id don't repeat each other; a row without an id repeats every row with one.
    Other columns are ignored."""
    spark = docs.sparkSession
    rows = reliable_checkpoint(text_masks(docs), "text-masks")
    twice = raised(rows.select("text_hash"), rows.count())
    texts = docs.select(F.col("doc_id").cast("long").alias("first_id"), _text().alias("text"), F.xxhash64(_text()).alias("first_hash"))
    firsts = texts.filter(may_repeat(spark, twice, F.col("first_hash"))).groupBy("text").agg(F.min("first_id").alias("first_id")).select(
        "first_id", F.xxhash64("text").alias("first_hash"), F.lit(True).alias("is_first"))
    marked = rows.withColumn("may_repeat", may_repeat(spark, twice, F.col("text_hash"))).join(
        reliable_checkpoint(firsts, "first-texts").distinct(),
        F.col("doc_id").eqNullSafe(F.col("first_id")) & (F.col("text_hash") == F.col("first_hash")), "left")
    repeated = F.when(F.col("may_repeat") & F.col("is_first").isNull(), REPEATED).otherwise(0)
    return marked.select("doc_id", "part", F.col("failed").bitwiseOR(repeated).alias("failed"))


def _effects(spark: SparkSession) -> DataFrame:
    """What happens to a document of each mask at each step of each order."""
    rows = []
    for order in permutations(range(len(FILTERS))):
        for step, own in enumerate(order, 1):
            before = sum(1 << f for f in order[:step - 1])
            for mask in range(1 << len(FILTERS)):
                fails, gone = mask >> own & 1, bool(mask & before)
                rows.append((
                    "".join(FILTERS[f] for f in order), step, mask, int(not gone and not fails), int(fails and not gone),
                    int(fails and gone), int(mask == 1 << own), 120 // mask.bit_count() if fails else 0))
    columns = "filter_order string, step int, failed int, kept int, removed int, redundant int, unique_fails int, shapley int"
    return spark.createDataFrame(rows, columns)


def audit_filters(failed: DataFrame, labels: DataFrame) -> DataFrame:
    """What every filter does at every place in every order, for each part.

    ``failed`` has ``doc_id, part, failed``; ``labels`` has ``doc_id, quality,
    toxic``. A document with several labels is good or toxic if one says so.
    Of the columns, ``shapley`` is what the step's filter removes, added up
    over all orders: its due share of all removals, times their number."""
    known = labels.filter("doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("bad"))
    counts = failed.join(known, "doc_id", "left").groupBy("part", "failed").agg(
        F.count("*").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"))
    # 19,200 rows, whatever the input.
    effects = F.broadcast(_effects(failed.sparkSession))
    sums = {name: F.col(name) * F.col("n") for name in ("kept", "removed", "redundant", "unique_fails")}
    sums |= {"good_lost": F.col("removed") * F.col("good"), "toxic_lost": F.col("removed") * F.col("bad"),
             "shapley": F.col("shapley") * F.col("n")}
    return counts.join(effects, "failed").groupBy("part", "filter_order", "step").agg(
        *[F.sum(column).alias(name) for name, column in sums.items()])


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit of all documents, by source."""
    docs, labels = (spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("documents", "labels"))
    return audit_filters(failed_filters(docs), labels)
