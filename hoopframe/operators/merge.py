"""Keyed merges (upserts) of a batch into a stored table.

Parquet has no in-place MERGE, so a merge is expressed as joins and a union
and its result is written to a new folder:

    result = target rows whose key is not in the batch
           + batch rows, with the columns the ingest does not load carried
             over from the matching target row

A matched key takes the batch value even when it is NULL, and nothing is
deleted. When the batch is small (the nightly case) its keys are broadcast,
so the stored table is scanned once and never shuffled; above the bound the
planner falls back to shuffled joins on the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopframe.session import materialize, reliable_checkpoint

# Batches up to this many keys are broadcast into the merge joins.
BROADCAST_BATCH_ROWS = 5_000_000


def repeated_keys(batch: DataFrame, keys: list[str]) -> DataFrame:
    """The keys that ``batch`` has more than once, with their ``rowCount``.

    A hash aggregate over the keys alone, with map-side combine, so that a hot
    key costs one partial row per task."""
    return batch.groupBy(*keys).agg(F.count(F.lit(1)).alias("rowCount")).filter("rowCount > 1")


def _rows_with(batch: DataFrame, some: DataFrame, keys: list[str], how: str) -> DataFrame:
    """Semi or anti join on ``keys``, in which NULL equals NULL."""
    other = some.select(*[F.col(k).alias(f"_{k}") for k in keys])
    return batch.join(other, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys], how)


def key_groups(batch: DataFrame, keys: list[str]) -> DataFrame:
    """One row per batch key: ``keys``, ``rowCount``, ``identical`` (all its
    rows are equal) and, in ``_lo``, its smallest row.

    Comparing whole rows sorts them, so this is for repeated keys only."""
    rest = [c for c in batch.columns if c not in keys]
    row = F.struct(*rest)
    return (batch.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("rowCount"), F.min(row).alias("_lo"), F.max(row).alias("_hi"))
            .withColumn("identical", F.col("_lo").eqNullSafe(F.col("_hi")))
            .drop("_hi"))


def clean_rows(groups: DataFrame, columns: list[str], keys: list[str]) -> DataFrame:
    """The mergeable rows of ``key_groups``: one row per key whose rows are
    all identical."""
    rest = [c for c in columns if c not in keys]
    return groups.filter(F.col("identical")).select(*keys, *[F.col(f"_lo.{c}").alias(c) for c in rest]) \
        .select(columns)


def resolve_batch(batch: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """Split a batch into rows safe to merge and its key violations.

    Rows repeated identically collapse to one. Keys whose rows differ are
    quarantined: left out of the merge, so the target keeps its row.

    Returns ``(clean, violations)`` where violations has ``keys + rowCount,
    identical`` for every key seen more than once. Keys are counted first and
    written; only rows of repeated ones are compared, and in a batch without
    any the rest costs nothing. ``batch`` is read several times and should be
    a written table.
    """
    repeated = reliable_checkpoint(repeated_keys(batch, keys), "repeated-keys")
    groups = key_groups(_rows_with(batch, repeated, keys, "left_semi"), keys)
    clean = _rows_with(batch, repeated, keys, "left_anti").unionByName(clean_rows(groups, batch.columns, keys))
    return clean, groups.select(*keys, "rowCount", "identical")


def _maybe_broadcast(df: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(df) if rows <= BROADCAST_BATCH_ROWS else df


def upsert(target: DataFrame, batch: DataFrame, keys: list[str],
           keep: list[str] | None = None, batch_rows: int | None = None) -> DataFrame:
    """Merge ``batch`` into ``target`` on ``keys``.

    ``keep`` lists target columns the batch does not load; matched keys keep
    the target's values and new keys get NULL. ``batch`` must have unique
    keys (see ``resolve_batch``) and should be materialised, since it is read
    more than once; ``batch_rows`` is its size when already known.
    """
    keep = keep or []
    n = batch.count() if batch_rows is None else batch_rows
    batch_keys = _maybe_broadcast(batch.select(*keys), n)
    untouched = target.join(batch_keys, keys, "left_anti")
    if keep:
        kept = target.select(*keys, *keep).join(batch_keys, keys, "left_semi")
        updated = batch.join(_maybe_broadcast(kept, n), keys, "left")
    else:
        updated = batch
    for c in target.columns:
        if c not in updated.columns:
            updated = updated.withColumn(c, F.lit(None).cast(target.schema[c].dataType))
    return untouched.unionByName(updated.select(target.columns))


def write_merge(target: DataFrame, batch: DataFrame, keys: list[str], path: str,
                keep: list[str] | None = None, batch_rows: int | None = None,
                insert_only: bool = False) -> dict[str, int]:
    """Merges ``batch`` into ``target`` (as ``upsert`` does, or only its
    new keys when ``insert_only``), writes the result to ``path`` and returns
    ``inserted`` (batch keys absent from the target), ``updated`` (batch
    keys present in it) and ``rowsAfter``.

    The target keys matching the batch (with the kept columns), or for an
    insert the new keys, are written first; they are at most as many as the
    batch, give the counts, and feed the merge without being computed
    twice. ``rowsAfter`` is read from the written files' footers. Batch keys
    must be unique."""
    spark = target.sparkSession
    keep = keep or []
    n = batch.count() if batch_rows is None else batch_rows
    batch_keys = _maybe_broadcast(batch.select(*keys), n)
    if insert_only:
        new, inserted = materialize(
            batch.select(*keys).distinct().join(target.select(*keys), keys, "left_anti"), "merge-new")
        merged = target.unionByName(new, allowMissingColumns=True).select(target.columns)
        updated = n - inserted
    else:
        present, updated = materialize(target.select(*keys, *keep).join(batch_keys, keys, "left_semi"),
                                       "merge-present")
        untouched = target.join(batch_keys, keys, "left_anti")
        rows = batch.join(_maybe_broadcast(present, updated), keys, "left") if keep else batch
        for c in target.columns:
            if c not in rows.columns:
                rows = rows.withColumn(c, F.lit(None).cast(target.schema[c].dataType))
        merged = untouched.unionByName(rows.select(target.columns))
        inserted = n - updated
    merged.write.parquet(path)
    return {"inserted": inserted, "updated": updated, "rowsAfter": spark.read.parquet(path).count()}
