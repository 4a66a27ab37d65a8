"""Choosing which scheduled games a nightly run fetches, and finding the
ones still without a usable page."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopframe.functions.cleaning import game_id_text, utc_day
from hoopframe.session import reliable_checkpoint
from hoopframe.sources.pages import OK, classify_pages
from hoopframe.sources.tables import bounded_broadcast, restrict_to_keys

# Fetches of one game within a nightly run.
MAX_ATTEMPTS = 3

MODES = ["yesterday", "today", "tomorrow", "last_three_days"]


def _mode_predicates(as_of: dt.date) -> dict[str, object]:
    d = F.to_date("gameDateTimeEst")
    day = F.lit(as_of)
    return {
        "yesterday": d < day,
        "today": d <= day,
        "tomorrow": d <= F.date_add(day, 1),
        "last_three_days": d.between(F.date_sub(day, 3), F.date_sub(day, 1)),
    }


def schedule_window(schedule: DataFrame, as_of: dt.date, modes: list[str] | None = None) -> DataFrame:
    """Distinct ``(mode, gameId)`` for each selection mode, by the calendar
    date of the Eastern start time. Only ``last_three_days`` has a lower
    bound; none excludes games already loaded. A NULL time matches nothing."""
    modes = modes or MODES
    preds = _mode_predicates(as_of)
    unknown = set(modes) - set(preds)
    if unknown:
        raise ValueError(f"unknown schedule modes: {sorted(unknown)}")
    hits = F.filter(F.array(*[F.when(preds[m], F.lit(m)) for m in modes]), lambda x: x.isNotNull())
    return schedule.select(F.explode(hits).alias("mode"), "gameId").distinct()


def selected_games(schedule: DataFrame, as_of: dt.date, mode: str = "last_three_days") -> DataFrame:
    """Distinct game ids picked by one mode."""
    return schedule_window(schedule, as_of, [mode]).select("gameId")


def pending_games(schedule: DataFrame, pages: DataFrame, as_of: dt.date,
                  mode: str = "last_three_days") -> DataFrame:
    """Wanted games with no usable landed page yet. Only the pages of wanted
    games are read and parsed: the wanted ids (a few days of games) are
    pushed into the page scan as a filter ahead of the parse."""
    wanted = bounded_broadcast(selected_games(schedule, as_of, mode))
    mine = restrict_to_keys(pages, wanted, "gameId")
    found = classify_pages(mine).filter(F.col("outcome") == OK).select("gameId")
    return wanted.join(found, "gameId", "left_anti")


def page_retry_list(schedule: DataFrame, pages: DataFrame) -> DataFrame:
    """For every nightly run, the wanted games that it has no usable page of.

    A run is a UTC date on which pages were fetched. It wants the games of the
    three days before and fetches them anew, so usable pages of other nights
    don't count. Each row has the attempts so far, what the last one gave, the
    game's id in page addresses, and whether another attempt is due
    (``retry``); after ``MAX_ATTEMPTS`` the run gives the game up."""
    fetched = reliable_checkpoint(
        classify_pages(pages.select("fetchId", "gameId", "attempt", "status", "fetchedAt", "html"))
        .select(utc_day("fetchedAt").alias("runDate"), "gameId", "attempt", "status", "fetchedAt", "fetchId", "outcome"),
        "fetches")
    played = F.to_date("gameDateTimeEst")
    wanted = schedule.select("gameId", F.explode(F.array(*[F.date_add(played, n) for n in (1, 2, 3)])).alias("runDate"))
    wanted = wanted.distinct().join(fetched.select("runDate").distinct(), "runDate")
    tried = fetched.groupBy("runDate", "gameId").agg(
        F.max("attempt").alias("_attempts"), F.count_if(F.col("outcome") == OK).alias("_usable"),
        F.max(F.struct("fetchedAt", "fetchId", "outcome", "status")).alias("_last"))
    attempts = F.coalesce("_attempts", F.lit(0))
    return (wanted.join(tried, ["runDate", "gameId"], "left").filter(F.coalesce("_usable", F.lit(0)) == 0)
            .select("runDate", "gameId", game_id_text("gameId").alias("pageId"), attempts.cast("int").alias("attempts"),
                    F.col("_last.outcome").alias("lastOutcome"), F.col("_last.status").alias("lastStatus"),
                    (attempts < MAX_ATTEMPTS).alias("retry")))


def season_load_gaps(schedule: DataFrame, pages: DataFrame, games: DataFrame, as_of: dt.date) -> DataFrame:
    """Scheduled games before ``as_of`` that aren't stored, and where each was
    lost: ``not_fetched``, ``no_usable_page`` or ``not_loaded``.

    A postponed game counts by its newest slot. Only the pages of lost games
    are parsed."""
    due = schedule.groupBy("gameId").agg(F.max("gameDateTimeEst").alias("scheduledAt")).filter(F.to_date("scheduledAt") < F.lit(as_of))
    lost = reliable_checkpoint(due.join(games.select("gameId"), "gameId", "left_anti"), "lost-games")
    mine = restrict_to_keys(pages.select("fetchId", "gameId", "fetchedAt", "status", "html"), lost.select("gameId"), "gameId")
    fetched = classify_pages(mine).groupBy("gameId").agg(
        F.count("*").alias("pages"), F.max("fetchedAt").alias("lastFetchedAt"), F.count_if(F.col("outcome") == OK).alias("_usable"))
    stage = F.when(F.col("pages").isNull(), "not_fetched").when(F.col("_usable") == 0, "no_usable_page").otherwise("not_loaded")
    return lost.join(fetched, "gameId", "left").select(
        "gameId", "scheduledAt", F.coalesce("pages", F.lit(0).cast("bigint")).alias("pages"), "lastFetchedAt", stage.alias("stage"))


def schedule_conflicts(schedule: DataFrame) -> DataFrame:
    """Game ids with repeated, rescheduled or untimed entries. Exact copies
    are found by grouping on every column first (NULLs equal)."""
    per_row = schedule.groupBy(*schedule.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (per_row.groupBy("gameId")
            .agg(F.sum("_n").alias("rowCount"),
                 F.count_distinct("gameDateTimeEst").alias("distinctTimes"),
                 F.max(F.col("gameDateTimeEst").isNull()).alias("hasNullTime"),
                 F.count(F.lit(1)).alias("_distinct"))
            .filter((F.col("rowCount") > 1) | F.col("hasNullTime"))
            .select("gameId", "rowCount", "distinctTimes", "hasNullTime",
                    (F.col("rowCount") - F.col("_distinct")).alias("exactCopies")))


SCHEDULE_WINDOW_SQL = """
WITH s AS (SELECT gameId, CAST(gameDateTimeEst AS DATE) AS d FROM league_schedule WHERE gameDateTimeEst IS NOT NULL)
SELECT DISTINCT 'yesterday' AS mode, gameId FROM s WHERE d < DATE '2027-01-09'
UNION ALL SELECT DISTINCT 'today', gameId FROM s WHERE d <= DATE '2027-01-09'
UNION ALL SELECT DISTINCT 'tomorrow', gameId FROM s WHERE d <= DATE '2027-01-10'
UNION ALL SELECT DISTINCT 'last_three_days', gameId FROM s WHERE d BETWEEN DATE '2027-01-06' AND DATE '2027-01-08'
"""

SCHEDULE_CONFLICTS_SQL = """
WITH d AS (SELECT gameId, count(*) AS n FROM (SELECT DISTINCT * FROM league_schedule) GROUP BY gameId)
SELECT s.gameId, count(*) AS rowCount, count(DISTINCT s.gameDateTimeEst) AS distinctTimes,
       bool_or(s.gameDateTimeEst IS NULL) AS hasNullTime, count(*) - any_value(d.n) AS exactCopies
FROM league_schedule s JOIN d USING (gameId)
GROUP BY s.gameId HAVING count(*) > 1 OR bool_or(s.gameDateTimeEst IS NULL)
"""
