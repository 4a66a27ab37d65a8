"""Reports without a SQL form, against pandas versions of their rules:
drift previews, key violations, approximate quantiles and distinct counts,
and newest-first positions. Flattened batches come from the jobs that the
plain-Python parse tests check."""

from __future__ import annotations

import math

import pandas as pd
import pytest

from hoopframe import jobs
from hoopframe.schemas import BOX_FIELDS


@pytest.fixture(params=["sf001", "odd_dir"])
def where(request):
    return request.getfixturevalue(request.param)


def _same(a, b) -> bool:
    if a is None or (isinstance(a, float) and math.isnan(a)) or a is pd.NaT or a is pd.NA:
        return b is None or (isinstance(b, float) and math.isnan(b)) or b is pd.NaT or b is pd.NA
    if b is None or (isinstance(b, float) and math.isnan(b)) or b is pd.NaT or b is pd.NA:
        return False
    return a == b


def _records(df) -> list[dict]:
    return [r.asDict() for r in df.collect()]


def test_game_fact_drift(spark, where):
    stored = {r["gameId"]: r for r in _records(spark.read.parquet(f"{where}/games.parquet"))}
    cols = ["gameDate", "gameDuration", "hometeamId", "awayteamId", "homeScore", "awayScore", "winner", "attendance"]
    want = {}
    for f in _records(jobs.game_facts(spark, where)):
        s = stored.get(f["gameId"])
        if s is None:
            continue
        changed = sorted(c for c in cols if not _same(s[c], f[c]))
        if changed:
            want[f["gameId"]] = changed
    got = {r["gameId"]: list(r["changed"]) for r in jobs.game_fact_drift(spark, where).collect()}
    assert got == want


def test_batch_key_violations(spark, where):
    batch = _records(jobs.player_box_scores(spark, where))
    groups = {}
    for r in batch:
        groups.setdefault((r["personId"], r["gameId"]), []).append(tuple(r.values()))
    want = {k: (len(v), len(set(v)) == 1) for k, v in groups.items() if len(v) > 1}
    got = {(r["personId"], r["gameId"]): (r["rowCount"], r["identical"])
           for r in jobs.batch_key_violations(spark, where).collect()}
    assert got == want


def test_box_score_drift(spark, where):
    cols = ["teamId", *BOX_FIELDS]
    src = {}
    for r in _records(jobs.player_box_scores(spark, where)):
        src.setdefault((r["personId"], r["gameId"]), set()).add(tuple(r[c] for c in cols))
    stored = {}
    for r in _records(spark.read.parquet(f"{where}/player_box.parquet")):
        stored.setdefault((r["personId"], r["gameId"]), []).append(tuple(r[c] for c in cols))
    games = {g for _, g in src} & {g for _, g in stored}
    want = {}
    for g in games:
        s_keys = {k for k in stored if k[1] == g}
        n_keys = {k for k in src if k[1] == g}
        changed = sum(1 for k in s_keys & n_keys
                      if any(not all(_same(a, b) for a, b in zip(old, new)) for old in stored[k] for new in src[k]))
        want[g] = (sum(len(stored[k]) for k in s_keys), sum(len(src[k]) for k in n_keys),
                   len(n_keys - s_keys), changed, len(s_keys - n_keys))
    got = {r["gameId"]: (r["storedLines"], r["newLines"], r["added"], r["changed"], r["kept"])
           for r in jobs.box_score_drift(spark, where).collect()}
    assert got == want


def _season(ts) -> int:
    return ts.year if ts.month >= 7 else ts.year - 1


def _played_points(spark, where, played_only=True):
    games = {r["gameId"]: r["gameDate"] for r in _records(spark.read.parquet(f"{where}/games.parquet"))
             if r["gameDate"] is not None}
    out = []
    for r in _records(spark.read.parquet(f"{where}/player_box.parquet")):
        if r["gameId"] not in games:
            continue
        if played_only and not (r["numMinutes"] is not None and r["numMinutes"] > 0 and r["points"] is not None):
            continue
        out.append((_season(games[r["gameId"]]), r["personId"], r["points"]))
    return out


def test_points_quantiles_within_the_allowed_error(spark, where):
    per = {}
    for season, _, pts in _played_points(spark, where):
        per.setdefault(season, []).append(pts)
    got = {r["season"]: r for r in jobs.points_quantiles_by_season(spark, where).collect()}
    assert set(got) == set(per)
    for season, pts in per.items():
        r, n = got[season], len(pts)
        assert r["rows"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = r[col]
            assert v in pts
            assert sum(p < v for p in pts) <= (q + 0.01) * n
            assert sum(p <= v for p in pts) >= (q - 0.01) * n


def test_approx_distinct_players_within_five_percent(spark, where):
    per = {}
    for season, pid, _ in _played_points(spark, where, played_only=False):
        per.setdefault(season, set()).add(pid)
    got = {r["season"]: r["players"] for r in jobs.approx_distinct_players(spark, where).collect()}
    assert set(got) == set(per)
    for season, ids in per.items():
        assert abs(got[season] - len(ids)) <= round(0.05 * len(ids))


def test_newest_first_positions(spark, where):
    got = jobs.newest_first_games(spark, where).toPandas()
    n = len(got)
    assert sorted(got["position"]) == list(range(1, n + 1))
    assert n == jobs.detailed_games(spark, where).count()
    g = got.sort_values("position")
    dated = [(d, i) for d, i in zip(g["gameDate"], g["gameId"]) if not pd.isna(d)]
    assert dated == sorted(dated, reverse=True)
    nulls = [pd.isna(d) for d in g["gameDate"]]
    assert nulls == sorted(nulls)


def test_date_slices_cover_every_dated_row_once(spark, where):
    from pyspark.sql import functions as F

    from hoopframe.operators import views as V

    gt = jobs.game_teams(spark, where)
    slices = jobs.date_slices(spark, where).collect()
    assert sum(r["rowCount"] for r in slices) == gt.filter(F.col("gameDate").isNotNull()).count()
    indexed = V.slice_index(gt).filter(F.col("gameDate").isNotNull())
    for r in slices:
        inside = indexed.filter((F.col("gameDate") > F.lit(r["sliceStart"])) & (F.col("gameDate") <= F.lit(r["sliceEnd"])))
        assert inside.count() == r["rowCount"]
        assert inside.filter(F.col("sliceIndex") != r["sliceIndex"]).count() == 0
