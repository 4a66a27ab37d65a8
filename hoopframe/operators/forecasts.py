"""Forecasts of games that are still to be played."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopframe.operators.strength import pregame_features
from hoopframe.session import reliable_checkpoint

#: The newest seasons, which are forecast and never learnt from.
SCORED_SEASONS = 10
#: A margin counts in full only after many games; this many games halve it.
HALF_KNOWN = 8
#: Probabilities stay this far from 0 and 1.
EDGE = 1e-6


def _inputs(examples: DataFrame) -> DataFrame:
    """What the model sees of a game: the difference of both teams' margins, the
    same with margins of few games drawn to 0, and days of rest up to a week."""
    def margin(side: str) -> F.Column:
        return F.coalesce(F.col(f"{side}Margin"), F.lit(0.0))

    def settled(side: str) -> F.Column:
        return margin(side) * F.col(f"{side}Games") / (F.col(f"{side}Games") + HALF_KNOWN)

    def rest(side: str) -> F.Column:
        return F.least(F.coalesce(F.col(f"{side}RestDays"), F.lit(7)), F.lit(7))

    return examples.select(
        "gameId", "season", F.col("homeWin").cast("double").alias("label"),
        (margin("home") - margin("away")).alias("form"), (settled("home") - settled("away")).alias("settledForm"),
        (rest("home") - rest("away")).cast("double").alias("rest"))


def game_forecasts(games: DataFrame) -> DataFrame:
    """The home team's chance of winning each game of the ten newest seasons, by
    a logistic regression that learns from all earlier seasons.

    Only what is known before a game is used, so its own result and later ones
    change nothing. Without earlier seasons there are no forecasts."""
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import vector_to_array

    examples = reliable_checkpoint(_inputs(pregame_features(games).filter("homeWin IS NOT NULL")), "forecast-examples")
    newest = [r.season for r in examples.select("season").distinct().orderBy(F.desc("season")).limit(SCORED_SEASONS).collect()]
    first_scored = min(newest, default=0)
    vectors = VectorAssembler(inputCols=["form", "settledForm", "rest"], outputCol="features").transform(examples)
    known, scored = vectors.filter(F.col("season") < first_scored), vectors.filter(F.col("season") >= first_scored)
    if known.isEmpty():
        return examples.filter("false").select("gameId", "season", F.lit(0.5).alias("homeWinProbability"))
    model = LogisticRegression(maxIter=100, regParam=1e-4).fit(known.select("features", "label"))
    chance = vector_to_array("probability")[1]
    return model.transform(scored).select(
        "gameId", "season", F.least(F.greatest(chance, F.lit(EDGE)), F.lit(1 - EDGE)).alias("homeWinProbability"))


#: Ids of the current regular season's games.
CURRENT_SEASON = (22600000, 22699999)
#: Seasons that are played out at random, a block per task row. With this many,
#: chances are off by more than 0.01 about once in ten billion.
DRAWS, BLOCKS = 100_000, 50


def _current(table: DataFrame) -> DataFrame:
    return table.filter(F.col("gameId").between(*CURRENT_SEASON))


def remaining_games(games: DataFrame, schedule: DataFrame) -> DataFrame:
    """``gameId, home, away`` of the season's scheduled games without a result,
    if all their schedule rows agree on the two teams."""
    teams = F.struct(F.col("hometeamId").alias("home"), F.col("awayteamId").alias("away"))
    return (
        _current(schedule).groupBy("gameId").agg(F.min(teams).alias("teams"), F.max(teams).alias("other"))
        .filter(F.col("teams").eqNullSafe(F.col("other"))).select("gameId", "teams.*").filter("home <> away")
        .join(played_games(games), "gameId", "left_anti"))


def played_games(games: DataFrame) -> DataFrame:
    """The season's games with both scores and two different teams."""
    return _current(games).filter("hometeamId <> awayteamId AND homeScore IS NOT NULL AND awayScore IS NOT NULL")


def _first_places(records: DataFrame, open_games: DataFrame) -> DataFrame:
    """``teamId, firstPlaceChance``, by playing out the season many times.

    The season's teams and open games go to every task. Their number is bounded
    by the 100,000 ids of a season."""
    import numpy as np
    import pandas as pd

    teams = records.select("teamId", "conference", "wins").toPandas().sort_values(["conference", "teamId"], na_position="last")
    left = open_games.select("home", "away", "chance", "gameId").toPandas().sort_values("gameId")
    place = pd.Series(range(len(teams)), index=teams["teamId"])
    home, away = (place.reindex(left[side]).to_numpy(dtype="int64") for side in ("home", "away"))
    chance, ids, wins = left["chance"].to_numpy(), teams["teamId"].to_numpy(), teams["wins"].to_numpy()
    group = pd.factorize(teams["conference"], use_na_sentinel=False)[0]
    starts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]]) if len(teams) else np.array([], dtype=int)

    def play(batches):
        for batch in batches:
            for block in batch["id"] if len(ids) else []:
                random, to_do, first = np.random.default_rng(int(block)), DRAWS // BLOCKS, np.zeros(len(ids))
                while to_do:
                    n = min(to_do, max(1, 2_000_000 // max(len(home), len(ids))))
                    winner = np.where(random.random((n, len(home))) < chance, home, away)
                    at = winner + np.arange(n)[:, None] * len(ids)
                    total = wins + np.bincount(at.ravel(), minlength=n * len(ids)).reshape(n, len(ids))
                    best = total == np.maximum.reduceat(total, starts, axis=1)[:, group]
                    level = np.add.reduceat(best.astype("int64"), starts, axis=1)[:, group]
                    first += (best / level).sum(axis=0)
                    to_do -= n
                yield pd.DataFrame({"teamId": ids, "first": first})

    blocks = records.sparkSession.range(0, BLOCKS)
    return blocks.mapInPandas(play, "teamId bigint, first double").groupBy("teamId").agg(
        (F.sum("first") / DRAWS).alias("firstPlaceChance"))


def season_projection(games: DataFrame, schedule: DataFrame, teams: DataFrame) -> DataFrame:
    """Expected wins of every team at the end of the current regular season, and
    its chance to finish first in its conference.

    A team's strength is its share of wins, drawn to one half while few games
    are played; the stronger of two teams is the likelier winner."""
    won = F.col("homeScore") > F.col("awayScore")
    lost = F.col("homeScore") < F.col("awayScore")

    def side(team: str, wins: F.Column, losses: F.Column, remaining: int) -> F.Column:
        return F.struct(F.col(team).alias("teamId"), wins.cast("int").alias("wins"), losses.cast("int").alias("losses"),
                        F.lit(remaining).alias("remaining"))

    none = F.lit(0)
    open_games = reliable_checkpoint(remaining_games(games, schedule), "remaining-games")
    sides = played_games(games).select(F.inline(F.array(side("hometeamId", won, lost, 0), side("awayteamId", lost, won, 0)))).unionByName(
        open_games.select(F.inline(F.array(side("home", none, none, 1), side("away", none, none, 1)))))
    records = reliable_checkpoint(
        sides.groupBy("teamId").agg(*[F.sum(c).alias(c) for c in ("wins", "losses", "remaining")])
        .join(teams.select("teamId", "conference"), "teamId", "left")
        .withColumn("strength", (F.col("wins") + 1) / (F.col("wins") + F.col("losses") + 2)), "season-records")
    strength = {s: records.select(F.col("teamId").alias(s), F.col("strength").alias(f"{s}_s")) for s in ("home", "away")}
    home, away = F.col("home_s") * (1 - F.col("away_s")), F.col("away_s") * (1 - F.col("home_s"))
    chances = reliable_checkpoint(
        open_games.join(strength["home"], "home").join(strength["away"], "away").select(
            "gameId", "home", "away", (home / (home + away)).alias("chance")), "chances")
    more = chances.select(F.inline(F.array(
        F.struct(F.col("home").alias("teamId"), "chance"), F.struct(F.col("away").alias("teamId"), (1 - F.col("chance")).alias("chance"))
    ))).groupBy("teamId").agg(F.sum("chance").alias("more"))
    return records.join(more, "teamId", "left").join(_first_places(records, chances), "teamId").select(
        "teamId", "conference", "wins", "losses", "remaining",
        (F.col("wins") + F.coalesce("more", F.lit(0.0))).alias("expectedWins"), "firstPlaceChance")
