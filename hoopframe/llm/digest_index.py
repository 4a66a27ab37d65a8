"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table bucketed and sorted by digest, with one row for
each distinct text seen so far and the id of the document that stands for it.
A new batch is reduced to one row per digest, joined to the index as a
sort-merge anti-join, which moves only the batch, and what is new is appended.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopframe.llm.rows import rows_without, text_hash
from hoopframe.session import new_output_dir, reliable_checkpoint

#: White space other than a single space, which needs no change.
SPACE_RUNS = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"

#: Digests in a bucket of a new index, about 1 GB.
BUCKET_ROWS = 20_000_000


def open_index(spark: SparkSession, table: str, path: str, buckets: int = 32) -> None:
    """Makes the index at ``path`` known as ``table``, new or from earlier runs.

    ``buckets`` is fixed when an index is first written; take it so large
    that one bucket's digests (40 bytes each) sort within a task's memory."""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} (digest BINARY, keep_id BIGINT, batch STRING) USING parquet "
        f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'")


def text_digest(text: F.Column) -> F.Column:
    """SHA-256 of a text whose runs of white space are single spaces."""
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), SPACE_RUNS, " ").cast("binary"), 256))


def deduplicate(docs: DataFrame, table: str, batch: str, buckets: int = 32) -> DataFrame:
    """Decides for every row whether it stays, and adds new texts to the index.

    Returns one row per document: ``doc_id``, ``text_hash``, ``digest``,
    ``keep_id`` (the document that stands for the text), ``group_size`` (rows
    of this batch with the text) and ``kept``.

    Of equal texts the smallest ``doc_id`` stays, null ids last; of rows equal
    in both, one stays. A text that the index has from another batch keeps none
    of this one. ``batch`` names the batch: if it is given again, after a job
    that stopped half-way, it finds its own texts and the result is the same.
    Null texts are empty. Other columns are ignored."""
    spark = docs.sparkSession
    rows = reliable_checkpoint(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_hash().alias("text_hash"),
        text_digest(F.col("text")).alias("digest"), F.monotonically_increasing_id().alias("row"),
    ), "digests")
    groups = rows.groupBy("digest").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")).alias("first"),
        F.count("*").alias("group_size"))
    known, own = spark.table(table), F.col("batch") == batch
    fresh = reliable_checkpoint(
        groups.hint("merge").join(known.filter(~own).select("digest"), "digest", "left_anti")
        .select("digest", F.col("first.doc_id").alias("keep_id"), F.col("first.row").alias("keep_row")), "new-digests")
    missing = fresh.join(known.filter(own).select("digest"), "digest", "left_anti")
    missing.select("digest", "keep_id", F.lit(batch)).repartition(buckets, "digest").write.insertInto(table)

    # Written first, so that both sides of the last join are shuffled for it
    # alone and a text with very many copies can be split over tasks.
    chosen = reliable_checkpoint(
        groups.select("digest", "group_size")
        .join(spark.table(table).drop("batch"), "digest").join(fresh.select("digest", "keep_row"), "digest", "left"), "kept-digests")
    kept = F.coalesce(F.col("row") == F.col("keep_row"), F.lit(False))
    return rows.join(chosen, "digest").select(
        "doc_id", "text_hash", "digest", "keep_id", "group_size", kept.alias("kept"))


def _with_new_index(docs: DataFrame) -> DataFrame:
    spark = docs.sparkSession
    table, buckets = f"digests_{uuid.uuid4().hex}", max(32, docs.count() // BUCKET_ROWS)
    open_index(spark, table, new_output_dir(spark, "digest-index"), buckets)
    decided = deduplicate(docs, table, "first", buckets)
    spark.sql(f"DROP TABLE {table}")  # only its name; the result is written
    return decided


def without_exact_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without the copies of texts, columns unchanged."""
    return rows_without(docs, _with_new_index(docs).groupBy("doc_id", "text_hash").agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("count")))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, which one stands for its text in a new index."""
    decided = _with_new_index(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return decided.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
