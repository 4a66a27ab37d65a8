"""Structured Streaming jobs over landed game pages.

Pages land as Parquet files in a folder; a file stream picks up new files,
and the stream's checkpoint remembers which files were applied, so a
restarted job resumes where it stopped and never applies a file twice.

Both jobs keep, per game, the newest usable page seen so far in a streaming
aggregation (state in the session's state store). The order is by
``(fetchedAt, fetchId)``, not by arrival, so a page that lands late with an
older fetch time never moves a game back. Each micro-batch's output counts
only once it has a completion mark; a replayed batch that finds its mark
writes nothing, and what a crash left half-written is never read.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopframe.functions.json_fields import jint
from hoopframe.operators import flatten as FL
from hoopframe.operators import merge as M
from hoopframe.schemas import GAME_FACT_COLUMNS, GAME_PAGES_COLUMNS, GAMES_COLUMNS, ddl, names
from hoopframe.session import new_output_dir, reliable_checkpoint
from hoopframe.sources.pages import OK, classify_pages
from hoopframe.sources.tables import read_table

# Landed page files in a folder, by name.
PAGE_FILES = "game_pages*.parquet"

LIVE_COLUMNS = ["gameId", "fetchId", "fetchedAt", "gameStatus", "period", "homeScore", "awayScore",
                "usablePages"]


def page_stream(spark: SparkSession, pages_dir: str, pattern: str = PAGE_FILES,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed pages of ``pages_dir`` whose file names match ``pattern``, as a
    stream."""
    reader = spark.readStream.schema(ddl(GAME_PAGES_COLUMNS)).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(pages_dir)


def usable_pages(pages: DataFrame) -> DataFrame:
    """Pages that supply a game document, with the document in ``doc``."""
    return (classify_pages(pages.select("fetchId", "gameId", "fetchedAt", "status", "html"))
            .filter(F.col("outcome") == OK).select("gameId", "fetchId", "fetchedAt", "doc"))


def write_batch_once(df: DataFrame, path: str, batch_id: int) -> None:
    """Writes a micro-batch's output below ``path`` unless that batch is
    complete there. Every attempt has its own folder; when it is written,
    a one-row file names it as the batch's output."""
    spark = df.sparkSession
    done = f"{path}/done/batch={batch_id}"
    try:
        if not spark.read.parquet(done).isEmpty():
            return
    except AnalysisException:  # not written yet, or without a finished file
        pass
    attempt = f"a-{uuid.uuid4().hex}"
    df.write.parquet(f"{path}/data/batch={batch_id}/attempt={attempt}")
    spark.createDataFrame([(attempt,)], "attempt string").coalesce(1).write.mode("append").parquet(done)


def read_batches(spark: SparkSession, path: str) -> DataFrame | None:
    """The output of all complete batches with its ``batch``; None if there
    is none yet."""
    try:
        done = spark.read.parquet(f"{path}/done").groupBy("batch").agg(F.min("attempt").alias("attempt"))
        written = spark.read.parquet(f"{path}/data")
    except AnalysisException:
        return None
    return written.join(F.broadcast(done), ["batch", "attempt"]).drop("attempt")


def run_available(query_writer, checkpoint: str) -> None:
    """Runs a stream over all that has landed and then stops it."""
    q = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def latest_rows(log: DataFrame, key: list[str]) -> DataFrame:
    """The row of each key from the newest batch that wrote it."""
    cols = [c for c in log.columns if c not in key and c != "batch"]
    latest = log.groupBy(*key).agg(F.max_by(F.struct(*cols), F.col("batch")).alias("_row"))
    return latest.select(*key, *[F.col(f"_row.{c}").alias(c) for c in cols])


# --------------------------------------------------------------------------
# Live scores

def live_scores(stream: DataFrame) -> DataFrame:
    """Streaming aggregate: per game, its newest usable page's fetch,
    status, period and score, and the number of usable pages so far."""
    d = F.col("doc")
    u = usable_pages(stream).select(
        "gameId", "fetchedAt", "fetchId",
        jint(d, "$.gameStatus").alias("gameStatus"), jint(d, "$.period").alias("period"),
        jint(d, "$.homeTeam.score").alias("homeScore"), jint(d, "$.awayTeam.score").alias("awayScore"))
    latest = F.max(F.struct("fetchedAt", "fetchId", "gameStatus", "period", "homeScore", "awayScore"))
    return u.groupBy("gameId").agg(latest.alias("s"), F.count(F.lit(1)).alias("usablePages")).select(
        "gameId", "s.fetchId", "s.fetchedAt", "s.gameStatus", "s.period", "s.homeScore", "s.awayScore",
        "usablePages")


def live_score_stream(spark: SparkSession, pages_dir: str, out_dir: str | None = None,
                      pattern: str = PAGE_FILES, max_files_per_trigger: int | None = None) -> DataFrame:
    """Runs the live-score stream over all pages landed so far and returns
    the current state: one row per game with a usable page.

    Each micro-batch writes the games it changed to ``updates``;
    the current table is, per game, its row from the newest batch. Running
    again with the same ``out_dir`` resumes from the checkpoint and applies
    only newly landed files."""
    out_dir = out_dir or new_output_dir(spark, "live_score_stream")
    updates = f"{out_dir}/updates"

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(batch, updates, batch_id)

    agg = live_scores(page_stream(spark, pages_dir, pattern, max_files_per_trigger))
    run_available(agg.writeStream.outputMode("update").foreachBatch(write), f"{out_dir}/checkpoint")
    log = read_batches(spark, updates)
    if log is None:  # no page has landed yet
        return spark.createDataFrame([], agg.schema).select(LIVE_COLUMNS)
    return latest_rows(log, ["gameId"]).select(LIVE_COLUMNS)


# --------------------------------------------------------------------------
# Incremental refresh of the games table

def latest_facts(stream: DataFrame) -> DataFrame:
    """Streaming aggregate: per landed game, the game facts of its newest
    usable page (facts may be incomplete; the merge drops those)."""
    facts = F.struct(*FL.fact_columns(F.col("doc")))
    u = usable_pages(stream).select("gameId", "fetchedAt", "fetchId", facts.alias("facts"))
    return u.groupBy("gameId").agg(F.max(F.struct("fetchedAt", "fetchId", "facts")).alias("s")) \
        .select(F.col("gameId").alias("pageGameId"), "s.facts")


def incremental_page_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                             pages_dir: str | None = None, pattern: str = PAGE_FILES,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Applies landed pages to the stored games table as they arrive and
    returns the table after the last batch.

    Each micro-batch writes the newest facts of the games it changed, and
    then a full version of the games table: the stored games of ``data_dir``
    with the newest facts of all games landed so far. As every version starts
    from the stored games, it doesn't matter how pages fall into batches; a
    game whose newest page lacks facts has its stored row. The arena, game
    type and round columns are kept. Pages come from ``pages_dir`` (default
    ``data_dir``)."""
    out_dir = out_dir or new_output_dir(spark, "incremental_page_refresh")
    facts_dir, versions = f"{out_dir}/facts", f"{out_dir}/games"
    initial = read_table(spark, data_dir, "games").select(names(GAMES_COLUMNS))
    keep = ["arenaId", "gameType", "tournamentRound"]

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(batch, facts_dir, batch_id)
        newest = latest_rows(read_batches(spark, facts_dir).filter(F.col("batch") <= batch_id), ["pageGameId"])
        facts = newest.select("facts.*").filter(FL.facts_complete()).select(names(GAME_FACT_COLUMNS))
        clean, _ = M.resolve_batch(reliable_checkpoint(facts, "newest-facts"), ["gameId"])
        merged = M.upsert(initial, clean, ["gameId"], keep)
        write_batch_once(merged, versions, batch_id)

    agg = latest_facts(page_stream(spark, pages_dir or data_dir, pattern, max_files_per_trigger))
    run_available(agg.writeStream.outputMode("update").foreachBatch(write), f"{out_dir}/checkpoint")
    stored = read_batches(spark, versions)
    if stored is None:  # no page has landed yet
        return initial
    last = stored.agg(F.max("batch")).first()[0]
    return stored.filter(F.col("batch") == last).select(names(GAMES_COLUMNS))
