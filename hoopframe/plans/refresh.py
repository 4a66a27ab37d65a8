"""Ingest: turn landed pages into five batches and merge them into the
stored tables.

The job runs in three phases so that a bad input never leaves the tables
half-updated:

1. **Parse.** Classify every page (rejects are kept), pick each game's
   newest usable page and checkpoint the documents, which every batch reuses.
2. **Check.** Build the player, team, game, team-line and player-line
   batches, collapse identical repeats, quarantine keys whose rows
   disagree and drop over-long profiles. Every batch is materialised
   before anything is written.
3. **Merge.** Upsert players, teams, games, team lines and player lines in
   that order, each into a new folder, and report inserted and updated
   keys and the rows of each merged table.

Run twice on its own output, it inserts nothing and rewrites the same rows.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopframe.operators import flatten as FL
from hoopframe.operators import merge as M
from hoopframe.operators import profiles as PR
from hoopframe.operators.schedule import selected_games
from hoopframe.schemas import (
    GAMES_COLUMNS, PLAYER_BOX_COLUMNS, PLAYERS_COLUMNS, TEAM_BOX_COLUMNS, TEAMS_COLUMNS, names,
)
from hoopframe.session import materialize, new_output_dir, reliable_checkpoint, run_concurrently
from hoopframe.sources import pages as P
from hoopframe.sources.tables import bounded_broadcast, read_table, restrict_to_keys

# Stored tables in merge order, with their keys and the columns a merge keeps.
TARGETS = [
    ("players", ["personId"], []),
    ("teams", ["teamId"], None),
    ("games", ["gameId"], ["arenaId", "gameType", "tournamentRound"]),
    ("team_box", ["teamId", "gameId"], ["coachId"]),
    ("player_box", ["personId", "gameId"], []),
]
REPORT_SCHEMA = "tableName string, inserted bigint, updated bigint, rowsAfter bigint"


@dataclass
class Batch:
    """A checked batch: unique keys, with its row count and key violations."""
    rows: DataFrame
    count: int
    violations: DataFrame | None = None


@dataclass
class Batches:
    """The five checked batches, plus what was kept out of them."""
    players: Batch
    teams: Batch
    games: Batch
    team_box: Batch
    player_box: Batch
    page_rejects: DataFrame
    game_rejects: DataFrame
    player_rejects: DataFrame
    null_key_rejects: DataFrame
    length_rejects: DataFrame


def parse_pages(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parses every page once and returns ``(docs, rejects)``: the newest
    usable document per game, and the pages that cannot supply one with the
    reason. Both come from written tables, so every batch reuses them."""
    parsed = P.parsed_pages(pages)
    docs = P.spread_for_parse(reliable_checkpoint(P.latest_docs(parsed), "docs"))
    return docs, parsed.filter(F.col("outcome") != P.OK).select("fetchId", "gameId", "outcome")


def parse_documents(pages: DataFrame) -> DataFrame:
    """Newest usable document per game, written once for reuse and spread
    over the cores for the flattening that follows."""
    return P.spread_for_parse(reliable_checkpoint(P.latest_usable_docs(pages), "docs"))


def checked_batch(rows: DataFrame, keys: list[str], name: str) -> Batch:
    """Collapses identical repeats and quarantines keys whose rows differ.
    Rows that lack part of their key can't be merged and are left out;
    ``flatten.null_key_rejects`` reports them.
    The rows are written once and read for the key check and the merge."""
    stored = reliable_checkpoint(rows.dropna(subset=keys), name)
    clean, violations = M.resolve_batch(stored, keys)
    return Batch(clean, clean.count(), violations)


def build_batches(docs: DataFrame, player_info: DataFrame, page_rejects: DataFrame) -> Batches:
    """Builds and checks the five batches from the parsed documents."""
    first_seen = FL.first_seen_players(FL.roster_union(docs))
    profiles = reliable_checkpoint(PR.player_profiles(first_seen, player_info), "profiles")
    built = run_concurrently({
        "players": lambda: Batch(*materialize(PR.mergeable_profiles(profiles), "players-batch")),
        "teams": lambda: Batch(*materialize(FL.distinct_teams(docs), "teams-batch")),
        "games": lambda: checked_batch(FL.game_facts(docs), ["gameId"], "games-batch"),
        "team_box": lambda: checked_batch(FL.team_box_scores(docs), ["teamId", "gameId"], "team-box-batch"),
        "player_box": lambda: checked_batch(FL.player_box_scores(docs), ["personId", "gameId"],
                                            "player-box-batch"),
    })
    return Batches(
        **built,
        page_rejects=page_rejects,
        game_rejects=FL.game_fact_rejects(docs),
        player_rejects=FL.player_rejects(docs),
        null_key_rejects=FL.null_key_rejects(docs),
        length_rejects=PR.profile_length_rejects(profiles),
    )


def table_columns(name: str) -> list[str]:
    return names({"players": PLAYERS_COLUMNS, "teams": TEAMS_COLUMNS, "games": GAMES_COLUMNS,
                  "team_box": TEAM_BOX_COLUMNS, "player_box": PLAYER_BOX_COLUMNS}[name])


def merge_batches(spark: SparkSession, tables: dict[str, DataFrame], batches: Batches,
                  out_dir: str) -> DataFrame:
    """Merges the batches in order, writes each merged table to
    ``out_dir/<table>.parquet`` and returns the per-table report."""
    report = []
    for name, keys, keep in TARGETS:
        batch = getattr(batches, name)
        counts = M.write_merge(tables[name].select(table_columns(name)), batch.rows, keys,
                               f"{out_dir}/{name}.parquet", keep=keep, batch_rows=batch.count,
                               insert_only=keep is None)
        report.append((name, counts["inserted"], counts["updated"], counts["rowsAfter"]))
    return spark.createDataFrame(report, REPORT_SCHEMA)


def _write_side_outputs(batches: Batches, out_dir: str, pending: DataFrame | None) -> None:
    side = {
        "page_rejects": batches.page_rejects, "game_rejects": batches.game_rejects,
        "player_rejects": batches.player_rejects, "null_key_rejects": batches.null_key_rejects,
        "profile_length_rejects": batches.length_rejects,
        **{f"key_violations_{k}": getattr(batches, k).violations for k in ("games", "team_box", "player_box")},
    }
    if pending is not None:
        side["pending_games"] = pending
    run_concurrently({name: (lambda name=name, df=df: df.write.parquet(f"{out_dir}/_reports/{name}.parquet"))
                      for name, df in side.items()})


def _stored(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, tables_dir, name) for name, _, _ in TARGETS}


def prepare_batches(pages: DataFrame, player_info: DataFrame, reports_dir: str,
                    wanted: DataFrame | None = None) -> Batches:
    """Parses ``pages`` (only those of ``wanted`` game ids when given) and
    builds and checks the five batches. Rejects, key violations and
    still-pending games are written under ``reports_dir/_reports``."""
    if wanted is not None:
        wanted = bounded_broadcast(wanted.select("gameId").distinct())
        pages = restrict_to_keys(pages, wanted, "gameId")
    docs, rejects = parse_pages(pages)
    batches = build_batches(docs, player_info, rejects)
    pending = wanted.join(docs.select("gameId"), "gameId", "left_anti") if wanted is not None else None
    _write_side_outputs(batches, reports_dir, pending)
    return batches


def refresh(spark: SparkSession, pages: DataFrame, player_info: DataFrame,
            tables: dict[str, DataFrame], out_dir: str, wanted: DataFrame | None = None) -> DataFrame:
    """Parses ``pages`` (only those of ``wanted`` game ids when given),
    checks the batches and merges them into ``tables``, writing the merged
    tables and the reports to ``out_dir``."""
    batches = prepare_batches(pages, player_info, out_dir, wanted)
    return merge_batches(spark, tables, batches, out_dir)


def nightly_refresh(spark: SparkSession, data_dir: str, as_of: dt.date = dt.date(2027, 1, 9),
                    mode: str = "last_three_days", tables_dir: str | None = None,
                    out_dir: str | None = None) -> DataFrame:
    """Nightly ingest of the games a schedule mode selects for ``as_of``.

    Raw inputs (schedule, pages, biographies) come from ``data_dir``; the
    stored tables from ``tables_dir`` (default ``data_dir``). Merged tables
    go to ``out_dir``, a fresh folder under the shared work folder by default.
    """
    out_dir = out_dir or new_output_dir(spark, "nightly_refresh")
    wanted = selected_games(read_table(spark, data_dir, "league_schedule"), as_of, mode)
    return refresh(spark, read_table(spark, data_dir, "game_pages"), read_table(spark, data_dir, "player_info"),
                   _stored(spark, tables_dir or data_dir), out_dir, wanted)


def page_backfill(spark: SparkSession, data_dir: str, tables_dir: str | None = None,
                  out_dir: str | None = None) -> DataFrame:
    """Merges every game's newest usable page, for history loads and late
    corrections older than the nightly window."""
    out_dir = out_dir or new_output_dir(spark, "page_backfill")
    return refresh(spark, read_table(spark, data_dir, "game_pages"), read_table(spark, data_dir, "player_info"),
                   _stored(spark, tables_dir or data_dir), out_dir)


# ---- single-table merges --------------------------------------------------------

def _merge_one(spark: SparkSession, job: str, name: str, target: DataFrame, batch: Batch,
               keys: list[str], keep: list[str] | None = None, insert_only: bool = False) -> DataFrame:
    path = f"{new_output_dir(spark, job)}/{name}.parquet"
    M.write_merge(target.select(table_columns(name)), batch.rows, keys, path, keep=keep,
                  batch_rows=batch.count, insert_only=insert_only)
    return spark.read.parquet(path)


def _all_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_documents(read_table(spark, data_dir, "game_pages"))


def upsert_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Game facts of every newest usable page merged into the games table;
    arena, game type and round survive."""
    batch = checked_batch(FL.game_facts(_all_docs(spark, data_dir)), ["gameId"], "games-batch")
    return _merge_one(spark, "upsert_games", "games", read_table(spark, data_dir, "games"), batch,
                      ["gameId"], ["arenaId", "gameType", "tournamentRound"])


def upsert_team_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team lines merged on (teamId, gameId); the coach column survives."""
    batch = checked_batch(FL.team_box_scores(_all_docs(spark, data_dir)), ["teamId", "gameId"], "team-box-batch")
    return _merge_one(spark, "upsert_team_stats", "team_box", read_table(spark, data_dir, "team_box"), batch,
                      ["teamId", "gameId"], ["coachId"])


def upsert_player_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Player lines merged on (personId, gameId), whole rows replacing older
    ones; keys whose batch rows disagree are quarantined."""
    batch = checked_batch(FL.player_box_scores(_all_docs(spark, data_dir)), ["personId", "gameId"],
                          "player-box-batch")
    return _merge_one(spark, "upsert_player_stats", "player_box", read_table(spark, data_dir, "player_box"),
                      batch, ["personId", "gameId"])


def upsert_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned profiles merged into the players table, whole rows replacing
    older ones; profiles with over-long text are kept out."""
    docs = _all_docs(spark, data_dir)
    profiles = PR.player_profiles(FL.first_seen_players(FL.roster_union(docs)),
                                  read_table(spark, data_dir, "player_info"))
    rows, n = materialize(PR.mergeable_profiles(profiles), "players-batch")
    return _merge_one(spark, "upsert_players", "players", read_table(spark, data_dir, "players"), Batch(rows, n),
                      ["personId"])


def insert_new_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team ids seen in documents but not registered are added with their
    other columns NULL; registered teams are never changed."""
    rows, n = materialize(FL.distinct_teams(_all_docs(spark, data_dir)), "teams-batch")
    return _merge_one(spark, "insert_new_teams", "teams", read_table(spark, data_dir, "teams"), Batch(rows, n),
                      ["teamId"], insert_only=True)
