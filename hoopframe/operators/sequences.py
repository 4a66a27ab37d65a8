"""Looking back along ordered rows of one key, however many there are."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fetch_hour() -> Column:
    """The hour in which a page was fetched, as a number that grows with time."""
    return F.floor(F.unix_micros("fetchedAt") / F.lit(3_600_000_000))


def with_previous(rows: DataFrame, keys: list[str], order: list[str], chunk: Column, value: Column, name: str) -> DataFrame:
    """Adds ``name``: the latest ``value`` that isn't NULL among the earlier
    rows of the same ``keys``, in the order of the columns ``order``.

    ``chunk`` cuts a key's rows into consecutive parts of bounded size, so that
    no task sorts all rows of a frequent key. The last value of each part is
    handed on through a table with one row for each part."""
    parts = [*keys, "_chunk"]
    before = Window.partitionBy(*parts).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    cut = rows.withColumn("_chunk", chunk).withColumn("_value", value)
    last = cut.groupBy(*parts).agg(F.max_by("_value", F.when(F.col("_value").isNotNull(), F.struct(*order))).alias("_last"))
    earlier = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    handed = last.withColumn("_handed", F.last("_last", ignorenulls=True).over(earlier)).drop("_last")
    return (
        cut.withColumn("_near", F.last("_value", ignorenulls=True).over(before)).join(handed, parts)
        .withColumn(name, F.coalesce("_near", "_handed")).drop("_chunk", "_value", "_near", "_handed"))
