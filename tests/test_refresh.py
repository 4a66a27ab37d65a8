"""Merges on small hand-made tables, and whole ingest runs: the report
counts, the rerun that changes nothing, and the backfill that equals the
single-table merges."""

from __future__ import annotations

import os
import tempfile

import pytest

from hoopframe.operators import merge as M
from hoopframe.plans import refresh
from hoopframe.sources.tables import read_table
from tests.oracle import rows


def _fresh() -> str:
    return tempfile.mkdtemp(prefix="merge-", dir=os.environ.get("TMPDIR", "/tmp"))


# The small tables in the merge tests are made up for the tests.


def test_upsert_overwrites_with_nulls_and_keeps_unloaded_columns(spark):
    target = spark.createDataFrame([(1, "a", 10, "keep1"), (2, "b", 20, "keep2"), (3, "c", 30, None)],
                                   "k long, name string, score int, extra string")
    batch = spark.createDataFrame([(2, None, 21), (4, "d", 40)], "k long, name string, score int")
    path = f"{_fresh()}/t.parquet"
    counts = M.write_merge(target, batch, ["k"], path, keep=["extra"])
    got = sorted(tuple(r) for r in spark.read.parquet(path).collect())
    assert got == [(1, "a", 10, "keep1"), (2, None, 21, "keep2"), (3, "c", 30, None), (4, "d", 40, None)]
    assert counts == {"inserted": 1, "updated": 1, "rowsAfter": 4}
    again = f"{_fresh()}/t.parquet"
    M.write_merge(spark.read.parquet(path), batch, ["k"], again, keep=["extra"])
    assert sorted(tuple(r) for r in spark.read.parquet(again).collect()) == got


def test_upsert_with_an_empty_batch_changes_nothing(spark):
    target = spark.createDataFrame([(1, "a")], "k long, name string")
    batch = spark.createDataFrame([], "k long, name string")
    path = f"{_fresh()}/t.parquet"
    assert M.write_merge(target, batch, ["k"], path) == {"inserted": 0, "updated": 0, "rowsAfter": 1}
    assert [tuple(r) for r in spark.read.parquet(path).collect()] == [(1, "a")]


def test_insert_new_never_updates(spark):
    target = spark.createDataFrame([(1, "East", True)], "teamId long, conference string, isActive boolean")
    ids = spark.createDataFrame([(1,), (2,), (2,)], "teamId long")
    path = f"{_fresh()}/t.parquet"
    counts = M.write_merge(target, ids.distinct(), ["teamId"], path, insert_only=True)
    assert sorted(tuple(r) for r in spark.read.parquet(path).collect()) == [(1, "East", True), (2, None, None)]
    assert counts == {"inserted": 1, "updated": 1, "rowsAfter": 2}


def test_resolve_batch_collapses_copies_and_quarantines_conflicts(spark):
    batch = spark.createDataFrame([(1, 1, 5), (1, 1, 5), (2, 1, 7), (2, 1, 8), (3, 1, None)],
                                  "personId long, gameId long, points int")
    clean, bad = M.resolve_batch(batch, ["personId", "gameId"])
    assert sorted(tuple(r) for r in clean.collect()) == [(1, 1, 5), (3, 1, None)]
    assert sorted(tuple(r) for r in bad.collect()) == [(1, 1, 2, True), (2, 1, 2, False)]


TABLES = ["players", "teams", "games", "team_box", "player_box"]


def _tables_equal(spark, a: str, b: str) -> None:
    for name in TABLES:
        x, y = read_table(spark, a, name), read_table(spark, b, name)
        assert list(x.columns) == list(y.columns), name
        assert rows(x.toPandas()) == rows(y.toPandas()), name


@pytest.mark.parametrize("where", ["sf001", "odd_dir"])
def test_nightly_refresh_rerun_is_a_no_op(spark, request, where):
    d = request.getfixturevalue(where)
    first_dir, second_dir = _fresh(), _fresh()
    first = {r["tableName"]: r for r in refresh.nightly_refresh(spark, d, out_dir=first_dir).collect()}
    assert list(first) == TABLES
    for name in TABLES:
        assert first[name]["rowsAfter"] == read_table(spark, first_dir, name).count()
        assert first[name]["rowsAfter"] >= read_table(spark, d, name).count()
    second = refresh.nightly_refresh(spark, d, tables_dir=first_dir, out_dir=second_dir).collect()
    for r in second:
        assert r["inserted"] == 0, r
        assert r["rowsAfter"] == first[r["tableName"]]["rowsAfter"]
    _tables_equal(spark, first_dir, second_dir)
    assert os.path.isdir(f"{first_dir}/_reports/pending_games.parquet")


@pytest.mark.parametrize("where", ["sf001", "odd_dir"])
def test_backfill_equals_single_table_merges_and_reruns_cleanly(spark, request, where):
    d = request.getfixturevalue(where)
    out = _fresh()
    report = {r["tableName"]: r for r in refresh.page_backfill(spark, d, out_dir=out).collect()}
    singles = {"players": refresh.upsert_players, "teams": refresh.insert_new_teams, "games": refresh.upsert_games,
               "team_box": refresh.upsert_team_stats, "player_box": refresh.upsert_player_stats}
    for name, job in singles.items():
        want = job(spark, d)
        got = read_table(spark, out, name)
        assert rows(got.toPandas()) == rows(want.toPandas()), name
        assert report[name]["rowsAfter"] == got.count()
        stored = read_table(spark, d, name).count()
        assert report[name]["rowsAfter"] == stored + report[name]["inserted"], name
    again = _fresh()
    for r in refresh.page_backfill(spark, d, tables_dir=out, out_dir=again).collect():
        assert r["inserted"] == 0, r
    _tables_equal(spark, out, again)
