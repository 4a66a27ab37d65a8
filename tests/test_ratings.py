"""The win-probability model's held-out quality."""

from __future__ import annotations

import math

import pytest

from hoopframe import jobs
from hoopframe.operators import ratings as R


def _auc(labels, scores) -> float:
    pos = [s for l, s in zip(labels, scores) if l == 1]
    neg = [s for l, s in zip(labels, scores) if l == 0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


@pytest.mark.parametrize("where", ["sf0001", "sf001", "odd_dir"])
def test_win_probability_quality_on_held_out_games(spark, request, where):
    sf001 = request.getfixturevalue(where)
    got = jobs.win_probability_model(spark, sf001).toPandas()
    ex = R.margin_examples(spark.read.parquet(f"{sf001}/games.parquet"),
                           spark.read.parquet(f"{sf001}/team_box.parquet")).toPandas()
    held = ex[ex["gameId"] % 5 == 0]
    assert sorted(got["gameId"]) == sorted(held["gameId"])
    m = held.merge(got, on="gameId")
    p = m["homeWinProbability"].clip(1e-15, 1 - 1e-15)
    assert ((p >= 0) & (p <= 1)).all()
    logloss = -(m["label"] * p.map(math.log) + (1 - m["label"]) * (1 - p).map(math.log)).mean()
    assert _auc(m["label"].tolist(), p.tolist()) >= 0.80
    assert logloss <= 0.50


def test_win_probability_rises_with_third_quarter_margin(spark):
    """One-sided made-up games: every training game is a home loss."""
    games = spark.createDataFrame([(i, 1, 2, 80, 100 - i % 3) for i in range(1, 12)]
                                  + [(5 * i, 1, 2, 90, 80) for i in range(10, 20)],
                                  "gameId long, hometeamId long, awayteamId long, homeScore int, awayScore int")
    home = games.selectExpr("gameId", "hometeamId AS teamId", "true AS home", "20 AS q1Points", "20 AS q2Points",
                            "CAST(gameId % 31 AS INT) AS q3Points")
    away = games.selectExpr("gameId", "awayteamId AS teamId", "false AS home", "20 AS q1Points", "20 AS q2Points",
                            "15 AS q3Points")
    box = home.union(away)
    margin = {r.gameId: r.gameId % 31 for r in games.collect()}
    got = sorted((margin[r.gameId], r.homeWinProbability) for r in R.win_probability_model(games, box).collect())
    assert len(got) > 5
    assert all(p < q for (m, p), (n, q) in zip(got, got[1:]) if m < n)


def test_model_trains_after_other_jobs_wrote_stages(spark, sf001):
    from hoopframe.plans import refresh

    refresh.upsert_games(spark, sf001).count()
    assert jobs.win_probability_model(spark, sf001).count() > 0
