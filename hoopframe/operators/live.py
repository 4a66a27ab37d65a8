"""The course of live games, from the pages polled while they were played."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hoopframe.functions.json_fields import jint
from hoopframe.session import reliable_checkpoint
from hoopframe.sources.pages import OK, classify_pages

TIMELINE_COLUMNS = ["gameId", "fetchId", "fetchedAt", "gameStatus", "period", "homeScore", "awayScore",
                    "homeDelta", "awayDelta"]


def usable_polls(pages: DataFrame) -> DataFrame:
    """Every usable page with the game's status, period and score as the
    page showed them."""
    d = F.col("doc")
    c = classify_pages(pages.select("fetchId", "gameId", "fetchedAt", "status", "html"))
    return c.filter(F.col("outcome") == OK).select(
        "gameId", "fetchId", "fetchedAt",
        jint(d, "$.gameStatus").alias("gameStatus"), jint(d, "$.period").alias("period"),
        jint(d, "$.homeTeam.score").alias("homeScore"), jint(d, "$.awayTeam.score").alias("awayScore"))


def live_game_timeline(pages: DataFrame) -> DataFrame:
    """Every usable page of each game in (fetchedAt, fetchId) order, with
    the change of each side's score since the game's previous usable page
    (NULL for its first page or when either score is missing).

    A game polled live can hold a large share of all pages, so the
    previous page is not found with one window over the whole game. Pages
    are cut into (game, hour of fetch) chunks: inside a chunk a lag window
    gives the previous page, and a chunk's first page takes the last page
    of the game's closest earlier chunk from a frame with one row per
    chunk. The narrow polls are written once and serve both steps."""
    polls = reliable_checkpoint(usable_polls(pages), "polls").withColumn("_hour", F.date_trunc("hour", "fetchedAt"))
    order = [F.col("fetchedAt"), F.col("fetchId")]
    w = Window.partitionBy("gameId", "_hour").orderBy(*order)
    out = (polls.withColumn("_prevHome", F.lag("homeScore").over(w))
           .withColumn("_prevAway", F.lag("awayScore").over(w))
           .withColumn("_first", F.row_number().over(w) == 1))
    last = polls.groupBy("gameId", "_hour").agg(
        F.max(F.struct("fetchedAt", "fetchId", "homeScore", "awayScore")).alias("_last"))
    carry = last.withColumn("_carry", F.lag("_last").over(Window.partitionBy("gameId").orderBy("_hour"))) \
        .select("gameId", "_hour", "_carry")
    out = out.join(carry, ["gameId", "_hour"], "left")
    prev_home = F.when(F.col("_first"), F.col("_carry.homeScore")).otherwise(F.col("_prevHome"))
    prev_away = F.when(F.col("_first"), F.col("_carry.awayScore")).otherwise(F.col("_prevAway"))
    has_prev = ~F.col("_first") | F.col("_carry").isNotNull()
    return out.select(
        "gameId", "fetchId", "fetchedAt", "gameStatus", "period", "homeScore", "awayScore",
        F.when(has_prev, F.col("homeScore") - prev_home).alias("homeDelta"),
        F.when(has_prev, F.col("awayScore") - prev_away).alias("awayDelta"))
