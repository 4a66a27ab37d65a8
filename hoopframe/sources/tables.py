"""Reading the stored and raw tables, one Parquet dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Tables the jobs read, by name.
TABLE_NAMES = [
    "game_pages", "league_schedule", "player_info", "players", "games", "team_box",
    "player_box", "team_histories", "teams", "arenas", "coaches",
]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """All rows and columns of one table; later selects and filters are
    pruned and pushed into the Parquet scan by the optimizer."""
    return spark.read.parquet(table_path(data_dir, name))


def bounded_broadcast(df: DataFrame, max_rows: int = 2_000_000) -> DataFrame:
    """Broadcast ``df`` only when it holds at most ``max_rows`` rows.

    Dimension tables (team eras, arenas, coaches, teams, players) are small,
    but their size is checked here instead of assumed. Above the bound the
    frame is returned as is and the planner picks a shuffled join.
    """
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df


def restrict_to_keys(df: DataFrame, keys: DataFrame, column: str, max_literals: int = 10_000) -> DataFrame:
    """Rows of ``df`` whose ``column`` is among the values of the one-column
    frame ``keys``.

    A small key set (a few nights of scheduled games) becomes an ``IN``
    filter that reaches the Parquet scan, so row groups whose statistics
    exclude every key are never read; that matters for the page table,
    whose HTML column dwarfs the rest. A larger set is broadcast into a
    semi-join after the usual size check."""
    keys = keys.select(F.col(keys.columns[0]).alias(column)).filter(F.col(column).isNotNull()).distinct()
    n = keys.count()
    if n <= max_literals:
        values = [r[0] for r in keys.collect()]
        return df.filter(F.col(column).isin(values))
    return df.join(bounded_broadcast(keys), column, "left_semi")
