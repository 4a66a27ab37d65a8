"""How strong teams are: schedule-adjusted ratings, form before each game."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hoopframe.functions.seasons import season_of
from hoopframe.operators.linked import solve_linked
from hoopframe.session import reliable_checkpoint


def meetings(games: DataFrame) -> DataFrame:
    """Each game with a date, both scores and two different teams, once per
    side: ``gameId, gameDate, season, home, teamId, opponentId, margin``."""
    margin = F.col("homeScore") - F.col("awayScore")
    known = games.filter(F.col("gameDate").isNotNull() & margin.isNotNull() & (F.col("hometeamId") != F.col("awayteamId")))
    sides = F.array(
        F.struct(F.lit(True).alias("home"), F.col("hometeamId").alias("teamId"),
                 F.col("awayteamId").alias("opponentId"), margin.alias("margin")),
        F.struct(F.lit(False).alias("home"), F.col("awayteamId").alias("teamId"),
                 F.col("hometeamId").alias("opponentId"), (-margin).alias("margin")))
    return known.select("gameId", "gameDate", season_of("gameDate").alias("season"), F.inline(sides))


def schedule_adjusted_ratings(games: DataFrame) -> DataFrame:
    """Average scoring margin of every team and season, corrected for the
    opponents it met: a team's rating is its margin plus the mean rating of
    its opponents, each counted once per game.

    Ratings have mean 0 over teams that are linked by that season's games. They
    solve one linear equation per team, which needs only the number of games
    and the summed margin of each pair of teams."""
    pairs = reliable_checkpoint(
        meetings(games).groupBy("season", "teamId", "opponentId").agg(
            F.count("*").alias("games"), F.sum("margin").alias("margin")), "team-pairs")
    teams = pairs.groupBy("season", "teamId").agg(F.sum("games").alias("games"), F.sum("margin").alias("margin"))
    solved = solve_linked(
        pairs.select(F.col("season").alias("grp"), F.col("teamId").alias("node"), F.col("opponentId").alias("other"),
                     F.col("games").cast("double").alias("weight")),
        teams.select(F.col("season").alias("grp"), F.col("teamId").alias("node"),
                     F.col("margin").cast("double").alias("surplus")))
    rated = solved.select(F.col("grp").alias("season"), F.col("node").alias("teamId"), F.col("value").alias("rating"))
    average = F.col("margin") / F.col("games")
    return teams.join(rated, ["season", "teamId"]).select(
        "season", "teamId", "games", average.alias("avgMargin"), (F.col("rating") - average).alias("scheduleStrength"), "rating")


def pregame_features(games: DataFrame) -> DataFrame:
    """One row per game with both teams' record, margin and rest before it.

    Only games of the season with a strictly earlier start count, so games at
    the same time don't see each other. Sums run over a team's season and then
    leave out the games that start together with this one."""
    season = Window.partitionBy("season", "teamId")
    so_far, together = season.orderBy("gameDate"), Window.partitionBy("season", "teamId", "gameDate")

    def earlier(of: F.Column) -> F.Column:
        return F.sum(of).over(so_far) - F.sum(of).over(together)

    # The game before the first of those that start together.
    last = F.min(F.col("previous")).over(together)
    form = (
        meetings(games).withColumn("previous", F.lag("gameDate").over(so_far))
        .withColumn("played", earlier(F.lit(1))).withColumn("won", earlier((F.col("margin") > 0).cast("int")))
        .withColumn("margins", earlier(F.col("margin"))).withColumn("last", F.when(F.col("played") > 0, last)))
    seen = F.nullif("played", F.lit(0))
    side = F.struct("teamId", F.col("played").alias("games"), (F.col("won") / seen).alias("winPct"),
                    (F.col("margins") / seen).alias("margin"),
                    F.datediff(F.to_date("gameDate"), F.to_date("last")).alias("rest"))
    both = form.groupBy("gameId", "season").agg(
        F.max(F.when(F.col("home"), side)).alias("home"), F.max(F.when(~F.col("home"), side)).alias("away"),
        F.max(F.when(F.col("home"), F.col("margin"))).alias("margin"))
    names = {"games": "Games", "winPct": "WinPct", "margin": "Margin", "rest": "RestDays"}
    return both.select(
        "gameId", "season", F.col("home.teamId").alias("homeTeamId"), F.col("away.teamId").alias("awayTeamId"),
        *[F.col(f"{who}.{field}").alias(f"{who}{name}") for who in ("home", "away") for field, name in names.items()],
        F.when(F.col("margin") != 0, F.col("margin") > 0).alias("homeWin"))


PREGAME_FEATURES_SQL = """
WITH g AS (SELECT *, CAST(CASE WHEN month(gameDate) >= 7 THEN year(gameDate) ELSE year(gameDate) - 1 END AS INT) AS season
           FROM games WHERE gameDate IS NOT NULL AND homeScore IS NOT NULL AND awayScore IS NOT NULL AND hometeamId <> awayteamId),
t AS (SELECT season, hometeamId AS team, gameDate, homeScore - awayScore AS margin FROM g
      UNION ALL SELECT season, awayteamId, gameDate, awayScore - homeScore FROM g),
f AS (SELECT g.gameId, s.team, count(t.team) AS games, avg(CASE WHEN t.margin > 0 THEN 1.0 WHEN t.margin <= 0 THEN 0.0 END) AS winPct,
             avg(CAST(t.margin AS DOUBLE)) AS margin,
             CAST(datediff('day', CAST(max(t.gameDate) AS DATE), CAST(any_value(g.gameDate) AS DATE)) AS INT) AS rest
      FROM g, LATERAL (SELECT unnest([hometeamId, awayteamId]) AS team) s
      LEFT JOIN t ON t.season = g.season AND t.team = s.team AND t.gameDate < g.gameDate
      GROUP BY g.gameId, s.team)
SELECT g.gameId, g.season, hometeamId AS homeTeamId, awayteamId AS awayTeamId,
       h.games AS homeGames, h.winPct AS homeWinPct, h.margin AS homeMargin, h.rest AS homeRestDays,
       a.games AS awayGames, a.winPct AS awayWinPct, a.margin AS awayMargin, a.rest AS awayRestDays,
       CASE WHEN homeScore <> awayScore THEN homeScore > awayScore END AS homeWin
FROM g JOIN f h ON h.gameId = g.gameId AND h.team = g.hometeamId JOIN f a ON a.gameId = g.gameId AND a.team = g.awayteamId
"""
