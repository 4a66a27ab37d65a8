"""Publishing: the three detailed views and six plain tables as CSV, the SQL
insert dump of every table, and the recency layout of the games table."""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopframe.functions.literals import insert_statement
from hoopframe.operators import views as V
from hoopframe.session import new_output_dir, reliable_checkpoint, run_concurrently
from hoopframe.sources.csv_export import write_csv
from hoopframe.sources.layout import layout_summary, recency_layout_write
from hoopframe.sources.sql_restore import read_inserts
from hoopframe.sources.tables import read_table

log = logging.getLogger(__name__)

# Plain tables exported unchanged, as (export name, table).
PLAIN_EXPORTS = [
    ("Players", "players"), ("CommonPlayerInfo", "player_info"), ("TeamHistories", "team_histories"),
    ("LeagueSchedule", "league_schedule"), ("Arenas", "arenas"), ("Coaches", "coaches"),
]

# Tables dumped as INSERT statements.
DUMP_TABLES = ["players", "teams", "games", "team_box", "player_box", "team_histories", "arenas",
               "coaches", "player_info", "league_schedule"]

def _newest(*tail: str) -> list:
    """Newest-first export order, with a last key that makes it total."""
    return [F.col("gameDate").desc_nulls_last(), F.col("gameId").desc(), *[F.col(c) for c in tail]]


def publish_exports(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes every export to ``out_dir/<ExportName>`` and returns
    ``exportName, rowCount``. The game-team names are computed once and
    checkpointed for the three views. A failing export is logged and
    reported with a NULL count; the others still run."""
    out_dir = out_dir or new_output_dir(spark, "publish_exports")

    def t(name):
        return read_table(spark, data_dir, name)

    with ThreadPoolExecutor(1) as pool:  # only the three views wait for the names, and fail with them
        named = pool.submit(lambda: reliable_checkpoint(V.game_teams(t("games"), t("team_histories"))))
    exports = [
        ("Games", lambda: V.detailed_games(named.result(), t("games")), _newest()),
        ("TeamStatistics", lambda: V.detailed_team_stats(named.result(), t("team_box")), _newest("teamId")),
        ("PlayerStatistics", lambda: V.detailed_player_stats(named.result(), t("player_box"), t("players")),
         _newest("personId")),
    ] + [(name, (lambda n=table: t(n)), None) for name, table in PLAIN_EXPORTS]
    def export(name, build, order):
        try:
            return write_csv(build(), f"{out_dir}/{name}", order)
        except Exception:
            log.exception("export %s failed", name)
            return None

    counts = run_concurrently({name: (lambda a=(name, build, order): export(*a)) for name, build, order in exports})
    results = [(name, counts[name]) for name, _, _ in exports]
    return spark.createDataFrame(results, "exportName string, rowCount bigint")


def insert_lines(df: DataFrame, table: str) -> DataFrame:
    """One ``INSERT`` statement per row of ``df``, in ``line``."""
    return df.select(insert_statement(table, df.schema).alias("line"))


def sql_insert_dump(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes one folder of INSERT statements per table to
    ``out_dir/<table>.sql`` and returns ``tableName, line`` for all of them,
    from a stage that holds each statement as one value. Text with line
    breaks gives one row here and several lines in its file."""
    out_dir = out_dir or new_output_dir(spark, "sql_insert_dump")

    def dump(table):
        lines = reliable_checkpoint(insert_lines(read_table(spark, data_dir, table), table), f"{table}-statements")
        lines.write.text(f"{out_dir}/{table}.sql")
        return lines.select(F.lit(table).alias("tableName"), "line")

    done = run_concurrently({t: (lambda t=t: dump(t)) for t in DUMP_TABLES})
    parts = [done[t] for t in DUMP_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def restore_differences(stored: DataFrame, restored: DataFrame) -> DataFrame:
    """``restoredRows, missingRows, extraRows``: how many rows of either table
    the other lacks, repeated rows counted as often as they occur.

    Equal rows are counted before they move, so only distinct ones are shuffled."""
    both = stored.select("*", F.lit(1).alias("_stored"), F.lit(0).alias("_restored")).unionByName(
        restored.select("*", F.lit(0).alias("_stored"), F.lit(1).alias("_restored")))
    per_row = both.groupBy(*stored.columns).agg(F.sum("_stored").alias("_stored"), F.sum("_restored").alias("_restored"))
    more = F.col("_restored") - F.col("_stored")
    return per_row.agg(*[F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias(name) for name, n in (
        ("restoredRows", F.col("_restored")), ("missingRows", F.greatest(-more, F.lit(0))), ("extraRows", F.greatest(more, F.lit(0))))])


def check_dump(spark: SparkSession, data_dir: str, dump_dir: str) -> DataFrame:
    """Restores every table from its statement files in ``dump_dir`` alone,
    writes it, and compares it with the stored one."""
    def restore(table):
        stored = read_table(spark, data_dir, table)
        restored = reliable_checkpoint(read_inserts(spark, f"{dump_dir}/{table}.sql", table, stored.schema), f"{table}-restored")
        return restore_differences(stored, restored).select(F.lit(table).alias("tableName"), "*").first()

    done = run_concurrently({t: (lambda t=t: restore(t)) for t in DUMP_TABLES})
    return spark.createDataFrame(
        [done[t] for t in DUMP_TABLES], "tableName string, restoredRows bigint, missingRows bigint, extraRows bigint")


def restore_sql_dump(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Dumps every table and proves that the dump restores: one row per table,
    with no missing and no extra rows if it does."""
    out_dir = out_dir or new_output_dir(spark, "sql_insert_dump")
    sql_insert_dump(spark, data_dir, out_dir)
    return check_dump(spark, data_dir, out_dir)


def games_recency_layout(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the games table by year, newest first, and summarises what was
    written by reading it back."""
    path = f"{out_dir or new_output_dir(spark, 'recency_layout')}/games"
    recency_layout_write(read_table(spark, data_dir, "games"), path)
    return layout_summary(spark.read.parquet(path))
