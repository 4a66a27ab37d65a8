"""Alarms over streams of scheduled games and landed pages.

What a stream has seen is kept in small facts, which don't depend on the order
or the batches in which rows arrive. Alarms are read off these facts, so a page
that lands late can still take an alarm back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopframe.functions.cleaning import utc_day
from hoopframe.functions.json_fields import jint
from hoopframe.operators.sequences import fetch_hour, with_previous
from hoopframe.session import new_output_dir, reliable_checkpoint
from hoopframe.sources.pages import OK, classify_pages
from hoopframe.streaming.pages import PAGE_FILES, latest_rows, page_stream, read_batches, run_available, write_batch_once

SCHEDULE_FILES = "league_schedule*.parquet"
SCHEDULE_COLUMNS = "gameId bigint, gameDateTimeEst timestamp_ntz"
#: Nights after a game on which the ingest asks for its page.
NIGHTS = 3
#: Minutes without a page after which a game in progress is silent.
SILENCE = 15
IN_PROGRESS = 2


# --------------------------------------------------------------------------
# Games without a page in time

def game_nights(schedule: DataFrame, pages: DataFrame) -> DataFrame:
    """Streaming aggregate over both streams: per game, the dates for which it
    was scheduled (``slots``) and on which a usable page was fetched
    (``nights``). The row without a game has the last date of any page in
    ``latest``."""
    dated = schedule.filter("gameDateTimeEst IS NOT NULL").select(
        "gameId", F.to_date("gameDateTimeEst").alias("slot"), F.lit(None).cast("date").alias("night"), F.lit(None).cast("date").alias("day"))
    day = utc_day("fetchedAt")
    fetched = classify_pages(pages.select("gameId", "status", "fetchedAt", "html"))
    usable = F.struct("gameId", F.lit(None).cast("date").alias("slot"), F.when(F.col("outcome") == OK, day).alias("night"),
                      F.lit(None).cast("date").alias("day"))
    clock = F.struct(F.lit(None).cast("bigint").alias("gameId"), F.lit(None).cast("date").alias("slot"),
                     F.lit(None).cast("date").alias("night"), day.alias("day"))
    events = dated.unionByName(fetched.select(F.inline(F.array(usable, clock))))
    return events.groupBy("gameId").agg(
        F.collect_set("slot").alias("slots"), F.collect_set("night").alias("nights"), F.max("day").alias("latest"))


def overdue_slots(seen: DataFrame) -> DataFrame:
    """``gameId, scheduledDate, deadline`` of every slot that is over without a
    usable page on the nights after it, from the newest rows of ``game_nights``."""
    today = seen.filter("gameId IS NULL").agg(F.max("latest")).first()[0]
    slots = seen.filter("gameId IS NOT NULL").select("gameId", "nights", F.explode("slots").alias("scheduledDate"))
    deadline = F.date_add("scheduledDate", NIGHTS)
    in_time = F.exists("nights", lambda n: (n > F.col("scheduledDate")) & (n <= deadline))
    return slots.filter(~in_time & (deadline < F.lit(today).cast("date"))).select(
        "gameId", "scheduledDate", deadline.alias("deadline"))


def overdue_games(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Runs the stream over the schedule and pages landed so far and returns
    the games whose page didn't come in time.

    Running again with the same ``out_dir`` resumes and reads only new files."""
    out_dir = out_dir or new_output_dir(spark, "overdue_games")
    reader = spark.readStream.schema(SCHEDULE_COLUMNS).option("pathGlobFilter", SCHEDULE_FILES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    nights = game_nights(reader.parquet(data_dir), page_stream(spark, data_dir, max_files_per_trigger=max_files_per_trigger))
    log = f"{out_dir}/nights"
    run_available(nights.writeStream.outputMode("update").foreachBatch(
        lambda batch, batch_id: write_batch_once(batch, log, batch_id)), f"{out_dir}/checkpoint")
    written = read_batches(spark, log)
    if written is None:  # nothing has landed yet
        return overdue_slots(spark.createDataFrame([], nights.schema))
    return overdue_slots(reliable_checkpoint(latest_rows(written, ["gameId"]), "game-nights"))


# --------------------------------------------------------------------------
# Lead changes and silence in live games

def score_alerts(polls: DataFrame) -> DataFrame:
    """Alerts from polls (``gameId, fetchId, fetchedAt, gameStatus, homeScore,
    awayScore``; only rows with ``usable`` belong to a game's sequence).

    ``lead_change``: the side that leads isn't the one that led last.
    ``silent``: a game in progress has no page in the next ``SILENCE`` minutes,
    though later pages were fetched."""
    at, order = F.unix_micros("fetchedAt"), ["fetchedAt", "fetchId"]
    leader = F.nullif(F.signum(F.col("homeScore") - F.col("awayScore")), F.lit(0.0))
    pages = polls.filter("usable")
    led = with_previous(pages.withColumn("leader", leader), ["gameId"], order, fetch_hour(), F.col("leader"), "before")
    # The next page is the previous one when time runs backwards.
    back = led.withColumn("_at", -at).withColumn("_id", -F.col("fetchId"))
    timed = with_previous(back, ["gameId"], ["_at", "_id"], -fetch_hour(), at, "next")
    end = polls.agg(F.max(at)).first()[0]
    quiet = F.coalesce("next", F.lit(end).cast("long")) - at > SILENCE * 60_000_000
    alerts = F.array_compact(F.array(
        F.when(F.col("leader") != F.col("before"), F.lit("lead_change")),
        F.when((F.col("gameStatus") == IN_PROGRESS) & quiet, F.lit("silent"))))
    return timed.select(
        "gameId", "fetchId", "fetchedAt", F.explode(alerts).alias("alert"), "homeScore", "awayScore")


def lead_change_alerts(spark: SparkSession, pages_dir: str, out_dir: str | None = None,
                       pattern: str = PAGE_FILES, max_files_per_trigger: int | None = None) -> DataFrame:
    """Runs the stream over the pages landed so far and returns all alerts.

    The stream reduces each page to its score once; running again with the same
    ``out_dir`` reads only new files."""
    out_dir = out_dir or new_output_dir(spark, "lead_change_alerts")
    pages = classify_pages(page_stream(spark, pages_dir, pattern, max_files_per_trigger)
                           .select("gameId", "fetchId", "fetchedAt", "status", "html"))
    polls = pages.select("gameId", "fetchId", "fetchedAt", (F.col("outcome") == OK).alias("usable"),
                         jint("doc", "$.gameStatus").alias("gameStatus"), jint("doc", "$.homeTeam.score").alias("homeScore"),
                         jint("doc", "$.awayTeam.score").alias("awayScore"))
    log = f"{out_dir}/polls"
    run_available(polls.writeStream.foreachBatch(
        lambda batch, batch_id: write_batch_once(batch, log, batch_id)), f"{out_dir}/checkpoint")
    written = read_batches(spark, log)
    return score_alerts(spark.createDataFrame([], polls.schema) if written is None else written.drop("batch"))
