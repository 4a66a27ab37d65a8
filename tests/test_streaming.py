"""The page streams give the batch results whatever the batch boundaries,
with late pages that carry older fetch times, and across restarts."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from hoopframe import jobs
from hoopframe.plans import refresh
from hoopframe.streaming import pages as streams
from tests.oracle import rows


def _split_pages(src_dir: str, parts: int) -> str:
    """Copies the landed pages into ``parts`` files, newest fetches first,
    so older pages of a game arrive in later files."""
    t = pq.read_table(f"{src_dir}/game_pages.parquet")
    t = t.take(pc.sort_indices(t, sort_keys=[("fetchedAt", "descending"), ("fetchId", "descending")]))
    out = tempfile.mkdtemp(prefix="pages-", dir=os.environ.get("TMPDIR", "/tmp"))
    step = -(-t.num_rows // parts)
    for i in range(parts):
        pq.write_table(t.slice(i * step, step), f"{out}/game_pages_{i}.parquet")
    return out


def _same(a, b) -> None:
    assert list(a.columns) == list(b.columns)
    assert rows(a.toPandas()) == rows(b.toPandas())


def _fresh() -> str:
    return tempfile.mkdtemp(prefix="stream-out-", dir=os.environ.get("TMPDIR", "/tmp"))


@pytest.mark.parametrize("where", ["sf001", "odd_dir"])
def test_incremental_refresh_equals_batch_upsert(spark, request, where):
    d = request.getfixturevalue(where)
    _same(streams.incremental_page_refresh(spark, d, out_dir=_fresh()), refresh.upsert_games(spark, d))


def test_incremental_refresh_ignores_batch_boundaries_and_late_pages(spark, sf001):
    pages = _split_pages(sf001, 4)
    got = streams.incremental_page_refresh(spark, sf001, out_dir=_fresh(), pages_dir=pages,
                                           max_files_per_trigger=1)
    _same(got, refresh.upsert_games(spark, sf001))


def test_incremental_refresh_resumes_after_a_stop(spark, sf001):
    pages = _split_pages(sf001, 3)
    staged = tempfile.mkdtemp(prefix="landing-", dir=os.environ.get("TMPDIR", "/tmp"))
    out = _fresh()
    os.link(f"{pages}/game_pages_0.parquet", f"{staged}/game_pages_0.parquet")
    streams.incremental_page_refresh(spark, sf001, out_dir=out, pages_dir=staged)
    for i in (1, 2):
        os.link(f"{pages}/game_pages_{i}.parquet", f"{staged}/game_pages_{i}.parquet")
    got = streams.incremental_page_refresh(spark, sf001, out_dir=out, pages_dir=staged)
    _same(got, refresh.upsert_games(spark, sf001))
    again = streams.incremental_page_refresh(spark, sf001, out_dir=out, pages_dir=staged)
    _same(again, got)


def _live_by_batch(spark, d):
    from pyspark.sql import functions as F
    from hoopframe.functions.json_fields import jint
    from hoopframe.sources import pages as P

    docs = P.latest_usable_docs(spark.read.parquet(f"{d}/game_pages.parquet"))
    doc = F.col("doc")
    return docs.select("gameId", "fetchId", "fetchedAt", jint(doc, "$.gameStatus").alias("gameStatus"),
                       jint(doc, "$.period").alias("period"), jint(doc, "$.homeTeam.score").alias("homeScore"),
                       jint(doc, "$.awayTeam.score").alias("awayScore"), "usablePages")


@pytest.mark.parametrize("where", ["sf001", "odd_dir"])
def test_live_scores_equal_newest_usable_page(spark, request, where):
    d = request.getfixturevalue(where)
    _same(streams.live_score_stream(spark, d, out_dir=_fresh()), _live_by_batch(spark, d))


def test_live_scores_ignore_batch_boundaries_and_restarts(spark, sf001):
    pages = _split_pages(sf001, 4)
    staged = tempfile.mkdtemp(prefix="landing-", dir=os.environ.get("TMPDIR", "/tmp"))
    out = _fresh()
    for i in range(4):
        os.link(f"{pages}/game_pages_{i}.parquet", f"{staged}/game_pages_{i}.parquet")
        got = streams.live_score_stream(spark, staged, out_dir=out, max_files_per_trigger=1)
    _same(got, _live_by_batch(spark, sf001))
    assert jobs.latest_usable_pages(spark, sf001).count() == got.count()


def test_a_replayed_batch_write_changes_nothing(spark):
    path = _fresh()
    first = spark.createDataFrame([(1, "a")], "gameId long, v string")
    # What an attempt leaves that stopped before its end: files without a mark.
    spark.createDataFrame([(9, "half")], first.schema).write.parquet(f"{path}/data/batch=3/attempt=a-0")
    os.makedirs(f"{path}/done/batch=3/_temporary")
    streams.write_batch_once(first, path, 3)
    streams.write_batch_once(spark.createDataFrame([(1, "b"), (2, "c")], first.schema), path, 3)
    assert [(r.gameId, r.v, r.batch) for r in streams.read_batches(spark, path).collect()] == [(1, "a", 3)]


def test_live_scores_before_any_page_has_landed(spark):
    assert streams.live_score_stream(spark, _fresh(), out_dir=_fresh()).count() == 0


def test_a_newest_page_without_a_score_restores_the_stored_row(spark, sf001):
    """Two made-up pages of one stored game: a complete one and a newer one
    without a score, in one batch and in two."""
    stored = spark.read.parquet(f"{sf001}/games.parquet").orderBy("gameId").first()
    schema = spark.read.parquet(f"{sf001}/game_pages.parquet").schema
    results = []
    for files in (1, 2):
        landing = _fresh()
        pages = []
        for n, score in enumerate(('"score": 3,', "")):
            html = ('<script type="application/json">{"props": {"pageProps": {"game": {"gameId": "00%d", "homeTeam": '
                    '{%s "teamId": %d}, "awayTeam": {"score": 2, "teamId": %d}}}}}</script>'
                    % (stored.gameId, score, stored.hometeamId, stored.awayteamId))
            pages.append((n, stored.gameId, 1, 200, dt.datetime(2027, 1, 8 + n), "", html))
        frames = [pages] if files == 1 else [[p] for p in pages]
        for n, part in enumerate(frames):
            table = spark.createDataFrame(part, schema).toPandas()
            table.to_parquet(f"{landing}/game_pages_{n}.parquet", coerce_timestamps="us")
        got = streams.incremental_page_refresh(spark, sf001, out_dir=_fresh(), pages_dir=landing, max_files_per_trigger=1)
        results.append([r for r in got.collect() if r.gameId == stored.gameId])
    assert results[0] == results[1] == [stored]
