"""A learned win probability from the quarter-by-quarter score margin."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: L2 penalty of the model, and the least weight of a third-quarter point.
PENALTY = 0.01
LEAST_SLOPE = 1e-3
#: Stands for no bound; an infinite one fails on a margin that never varies.
FREE = 1e6


def margin_examples(games: DataFrame, team_box: DataFrame) -> DataFrame:
    """One row per usable game: ``gameId, m1, m2, m3`` (home minus away
    points after quarters one to three, cumulative) and ``label`` (1.0 when
    the home team won).

    A game is usable when it has exactly two team lines, the home line on
    the home team and the away line on the away team, all six quarter
    figures, and no tie. The lines are reduced per game with one
    aggregation, so no game's lines are joined to each other."""
    q = ["q1Points", "q2Points", "q3Points"]
    lines = team_box.select("gameId", "teamId", "home", *q)
    g = games.select("gameId", "hometeamId", "awayteamId", "homeScore", "awayScore")
    j = lines.join(g, "gameId")
    is_home = F.col("home") & (F.col("teamId") == F.col("hometeamId"))
    is_away = ~F.col("home") & (F.col("teamId") == F.col("awayteamId"))
    signed = [F.when(is_home, F.col(c)).when(is_away, -F.col(c)) for c in q]
    per_game = j.groupBy("gameId").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.count_if(is_home).alias("_home"), F.count_if(is_away).alias("_away"),
        *[F.sum(s).alias(f"_d{i + 1}") for i, s in enumerate(signed)],
        *[F.count(c).alias(f"_n{c}") for c in q],
        F.first(F.col("homeScore") > F.col("awayScore")).alias("_won"),
        F.first(F.col("homeScore") != F.col("awayScore")).alias("_decided"))
    ok = ((F.col("_lines") == 2) & (F.col("_home") == 1) & (F.col("_away") == 1)
          & F.col("_decided") & F.expr(" AND ".join(f"_n{c} = 2" for c in q)))
    return per_game.filter(ok).select(
        "gameId", F.col("_d1").cast("double").alias("m1"), (F.col("_d1") + F.col("_d2")).cast("double").alias("m2"),
        (F.col("_d1") + F.col("_d2") + F.col("_d3")).cast("double").alias("m3"),
        F.col("_won").cast("double").alias("label"))


def held_out(game_id) -> object:
    """The evaluation split: games whose id is a multiple of five."""
    return game_id % 5 == 0


def win_probability_model(games: DataFrame, team_box: DataFrame) -> DataFrame:
    """Home win probability of every held-out game from a logistic
    regression on the three quarter margins, trained on the other games.

    Every training game also teaches its mirror image, with both teams
    swapped, so that few or one-sided games still show both outcomes. The
    third-quarter margin's coefficient has a positive lower bound, so that
    probabilities rise with it. Training is Spark ML's distributed L-BFGS;
    scoring is a narrow projection. Without training games every probability
    is one half."""
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import vector_to_array
    from pyspark.ml.linalg import Matrices

    ex = margin_examples(games, team_box)
    margins = ["m1", "m2", "m3"]
    feats = VectorAssembler(inputCols=margins, outputCol="features")
    known = ex.filter(~held_out(F.col("gameId"))).select(*margins, "label")
    mirrored = known.select(*[(-F.col(m)).alias(m) for m in margins], (1 - F.col("label")).alias("label"))
    train, test = feats.transform(known.unionByName(mirrored)), feats.transform(ex.filter(held_out(F.col("gameId"))))
    if train.isEmpty():
        return test.select("gameId", F.lit(0.5).alias("homeWinProbability"))
    model = LogisticRegression(
        featuresCol="features", labelCol="label", maxIter=100, regParam=PENALTY,
        lowerBoundsOnCoefficients=Matrices.dense(1, 3, [-FREE, -FREE, LEAST_SLOPE])).fit(train)
    scored = model.transform(test)
    return scored.select("gameId", vector_to_array("probability")[1].alias("homeWinProbability"))
