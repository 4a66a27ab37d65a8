"""Picking documents again, with all their columns, from narrow decisions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopframe.session import reliable_checkpoint


def text_hash() -> F.Column:
    """Tells apart rows that share a ``doc_id``."""
    return F.xxhash64("text")


def rows_of(docs: DataFrame, keys: DataFrame, repeated: bool) -> DataFrame:
    """The rows of ``docs`` that ``keys`` names by ``doc_id`` and ``text_hash``.

    ``keys`` names each row once; its further columns are appended, and their
    names must be new. ``repeated`` says that some rows of ``docs`` are equal
    in id and text; then one of each such group is returned."""
    named = docs.withColumn("_text_hash", text_hash())
    key = keys.withColumnsRenamed({"doc_id": "_key_id", "text_hash": "_key_hash"})
    found = named.join(
        key, F.col("doc_id").eqNullSafe(F.col("_key_id")) & F.col("_text_hash").eqNullSafe(F.col("_key_hash")))
    if repeated:
        found = found.dropDuplicates(["doc_id", "_text_hash"])
    return found.drop("_text_hash", "_key_id", "_key_hash")


def rows_without(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, columns unchanged.

    ``keys`` has each ``doc_id`` and ``text_hash`` of ``docs`` once, with
    ``kept`` and ``count``, its number of rows; of several equal rows that are
    kept, one stays. Only keys that change something are joined, so that Spark
    can broadcast them where few rows go and whole texts need not move."""
    changed = reliable_checkpoint(keys.filter("NOT kept OR count > 1").select("doc_id", "text_hash", "kept"), "dropped-keys")
    # Packed, so that no column of the documents clashes with a key.
    named = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("own_id"), text_hash().alias("own_hash"))
    match = F.col("doc_id").eqNullSafe(F.col("own_id")) & F.col("text_hash").eqNullSafe(F.col("own_hash"))
    rest = named.join(changed, match, "left_anti")
    repeated = changed.filter("kept")
    if not repeated.isEmpty():
        rest = rest.unionByName(named.join(repeated, match, "left_semi").dropDuplicates(["own_id", "own_hash"]))
    return rest.select("row.*")
