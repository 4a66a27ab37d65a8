"""Writing a table laid out for cheap reads of recent games."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def recency_layout_write(games: DataFrame, path: str) -> None:
    """Writes ``games`` partitioned by ``gameYear`` (calendar year of
    ``gameDate``; NULL dates go to the NULL partition) with rows newest
    first inside each partition.

    One range-partitioned sort on (year, date desc, id desc) does it: the
    partition column leads the sort, so the writer needs no second sort
    and every task writes already ordered files. A busy year is split over
    several tasks by the range bounds instead of landing in one."""
    laid = games.withColumn("gameYear", F.year("gameDate"))
    order = [F.col("gameYear").desc_nulls_last(), F.col("gameDate").desc_nulls_last(), F.col("gameId").desc()]
    laid.orderBy(*order).write.partitionBy("gameYear").parquet(path)


def layout_summary(written: DataFrame) -> DataFrame:
    """Rows, newest and oldest game date per written year partition."""
    return written.groupBy(F.col("gameYear").cast("int").alias("gameYear")).agg(
        F.count(F.lit(1)).alias("rowCount"), F.max("gameDate").alias("newestGameDate"),
        F.min("gameDate").alias("oldestGameDate"))
