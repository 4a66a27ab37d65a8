"""Season and career analytics over the stored box-score tables.

Sequence questions (streaks, form, rest days, stints) are ordered per team
or player. A whole team's history in one window would put a hot key into a
single task, so those jobs work on (entity, season) chunks, which are bounded
by a season's schedule, and carry what crosses a season boundary through a
small per-chunk frame.

Each job has a reference SQL constant beside it, used by the tests to check
the Spark plan against an independent engine over the same tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoopframe.functions.seasons import season_of
from hoopframe.sources.tables import bounded_broadcast

REGULAR_SEASON = "Regular Season"


def _dated_games(games: DataFrame, *cols: str) -> DataFrame:
    return games.filter(F.col("gameDate").isNotNull()).select("gameId", "gameDate", *cols) \
        .withColumn("season", season_of("gameDate"))


# --------------------------------------------------------------------------
# Team results

def team_appearances(games: DataFrame) -> DataFrame:
    """Each decided-or-tied game once per side: ``teamId, gameId, gameDate,
    season, own, opp`` (scores). Rows need a date, both ids and both scores."""
    g = games.filter(F.col("gameDate").isNotNull() & F.col("hometeamId").isNotNull()
                     & F.col("awayteamId").isNotNull() & F.col("homeScore").isNotNull()
                     & F.col("awayScore").isNotNull())
    sides = F.array(
        F.struct(F.col("hometeamId").alias("teamId"), F.col("homeScore").alias("own"), F.col("awayScore").alias("opp")),
        F.struct(F.col("awayteamId").alias("teamId"), F.col("awayScore").alias("own"), F.col("homeScore").alias("opp")))
    return g.select("gameId", "gameDate", "gameType", season_of("gameDate").alias("season"), F.inline(sides))


def team_season_records(games: DataFrame) -> DataFrame:
    """Regular-season won-lost-tied record per team and season."""
    a = team_appearances(games).filter(F.col("gameType") == REGULAR_SEASON)
    wins, losses = F.count_if(F.col("own") > F.col("opp")), F.count_if(F.col("own") < F.col("opp"))
    return (a.groupBy("teamId", "season")
            .agg(F.count(F.lit(1)).alias("games"), wins.alias("wins"), losses.alias("losses"),
                 F.count_if(F.col("own") == F.col("opp")).alias("ties"))
            .withColumn("winPct", F.col("wins") / F.nullif(F.col("wins") + F.col("losses"), F.lit(0)))
            .select("teamId", "season", "games", "wins", "losses", "ties", "winPct"))


TEAM_SEASON_RECORDS_SQL = """
WITH g AS (SELECT * FROM games WHERE gameType = 'Regular Season' AND gameDate IS NOT NULL
  AND hometeamId IS NOT NULL AND awayteamId IS NOT NULL AND homeScore IS NOT NULL AND awayScore IS NOT NULL),
a AS (
  SELECT hometeamId AS teamId, CASE WHEN month(gameDate) >= 7 THEN year(gameDate) ELSE year(gameDate) - 1 END AS season,
         homeScore AS own, awayScore AS opp FROM g
  UNION ALL
  SELECT awayteamId, CASE WHEN month(gameDate) >= 7 THEN year(gameDate) ELSE year(gameDate) - 1 END,
         awayScore, homeScore FROM g)
SELECT teamId, CAST(season AS INT) AS season, count(*) AS games,
       count(*) FILTER (WHERE own > opp) AS wins, count(*) FILTER (WHERE own < opp) AS losses,
       count(*) FILTER (WHERE own = opp) AS ties,
       CAST(count(*) FILTER (WHERE own > opp) AS DOUBLE)
         / NULLIF(count(*) FILTER (WHERE own > opp) + count(*) FILTER (WHERE own < opp), 0) AS winPct
FROM a GROUP BY teamId, season
"""


def daily_standings(games: DataFrame, teams: DataFrame) -> DataFrame:
    """Conference standings after every day with a regular-season game: each
    team's record so far, its rank and how many games it is behind.

    A team's record holds until the day of its next game. The days in between
    come from one array of dates per season, which a calendar year bounds."""
    a = team_appearances(games).filter(F.col("gameType") == REGULAR_SEASON).withColumn("day", F.to_date("gameDate"))
    daily = a.groupBy("season", "teamId", "day").agg(
        F.count_if(F.col("own") > F.col("opp")).alias("w"), F.count_if(F.col("own") < F.col("opp")).alias("l"),
        F.count_if(F.col("own") == F.col("opp")).alias("t"))
    days = daily.groupBy("season").agg(F.collect_set("day").alias("days"))
    own = Window.partitionBy("season", "teamId").orderBy("day")
    records = daily.select(
        "season", "teamId", "day", F.lead("day").over(own).alias("until"),
        *[F.sum(c).over(own).alias(name) for c, name in (("w", "wins"), ("l", "losses"), ("t", "ties"))])
    holds = F.filter("days", lambda d: (d >= F.col("day")) & (F.col("until").isNull() | (d < F.col("until"))))
    table = (
        records.join(days, "season").select("season", F.explode(holds).alias("standingsDate"), "teamId", "wins", "losses", "ties")
        .join(teams.select("teamId", "conference"), "teamId", "left")
        .withColumn("winPct", F.col("wins") / F.nullif(F.col("wins") + F.col("losses"), F.lit(0))))
    group = Window.partitionBy("season", "standingsDate", "conference")
    lead = F.col("wins") - F.col("losses")
    return table.select(
        "season", "standingsDate", "teamId", "conference", "wins", "losses", "ties", "winPct",
        F.when(F.col("winPct").isNotNull(), F.rank().over(group.orderBy(F.desc_nulls_last("winPct")))).alias("rank"),
        ((F.max(lead).over(group) - lead) / 2).alias("gamesBehind"))


DAILY_STANDINGS_SQL = """
WITH g AS (SELECT *, CAST(CASE WHEN month(gameDate) >= 7 THEN year(gameDate) ELSE year(gameDate) - 1 END AS INT) AS season,
                  CAST(gameDate AS DATE) AS day FROM games
           WHERE gameType = 'Regular Season' AND gameDate IS NOT NULL AND hometeamId IS NOT NULL AND awayteamId IS NOT NULL
             AND homeScore IS NOT NULL AND awayScore IS NOT NULL),
a AS (SELECT season, day, hometeamId AS teamId, homeScore - awayScore AS margin FROM g
      UNION ALL SELECT season, day, awayteamId, awayScore - homeScore FROM g),
r AS (SELECT d.season, d.day AS standingsDate, a.teamId, count(*) FILTER (WHERE margin > 0) AS wins,
             count(*) FILTER (WHERE margin < 0) AS losses, count(*) FILTER (WHERE margin = 0) AS ties
      FROM (SELECT DISTINCT season, day FROM g) d JOIN a ON a.season = d.season AND a.day <= d.day GROUP BY ALL),
c AS (SELECT r.*, conference, CAST(wins AS DOUBLE) / NULLIF(wins + losses, 0) AS winPct FROM r LEFT JOIN teams USING (teamId))
SELECT season, standingsDate, teamId, conference, wins, losses, ties, winPct,
       CASE WHEN winPct IS NOT NULL THEN CAST(1 + (SELECT count(*) FROM c o WHERE o.season = c.season AND o.standingsDate = c.standingsDate
         AND o.conference IS NOT DISTINCT FROM c.conference AND o.winPct > c.winPct) AS INT) END AS rank,
       ((SELECT max(o.wins - o.losses) FROM c o WHERE o.season = c.season AND o.standingsDate = c.standingsDate
         AND o.conference IS NOT DISTINCT FROM c.conference) - (wins - losses)) / 2.0 AS gamesBehind
FROM c
"""


def home_advantage_by_season(games: DataFrame) -> DataFrame:
    """How often and by how much home teams won, per season."""
    g = games.filter(F.col("gameDate").isNotNull() & F.col("homeScore").isNotNull()
                     & F.col("awayScore").isNotNull()).withColumn("season", season_of("gameDate"))
    hw, aw = F.count_if(F.col("homeScore") > F.col("awayScore")), F.count_if(F.col("homeScore") < F.col("awayScore"))
    return (g.groupBy("season")
            .agg(F.count(F.lit(1)).alias("games"), hw.alias("homeWins"), aw.alias("awayWins"),
                 F.count_if(F.col("homeScore") == F.col("awayScore")).alias("ties"),
                 F.avg((F.col("homeScore") - F.col("awayScore")).cast("double")).alias("avgMargin"))
            .withColumn("homeWinPct", F.col("homeWins") / F.nullif(F.col("homeWins") + F.col("awayWins"), F.lit(0)))
            .select("season", "games", "homeWins", "awayWins", "ties", "homeWinPct", "avgMargin"))


HOME_ADVANTAGE_BY_SEASON_SQL = """
WITH g AS (SELECT CAST(CASE WHEN month(gameDate) >= 7 THEN year(gameDate) ELSE year(gameDate) - 1 END AS INT) AS season,
                  homeScore, awayScore FROM games
           WHERE gameDate IS NOT NULL AND homeScore IS NOT NULL AND awayScore IS NOT NULL)
SELECT season, count(*) AS games, count(*) FILTER (WHERE homeScore > awayScore) AS homeWins,
       count(*) FILTER (WHERE homeScore < awayScore) AS awayWins, count(*) FILTER (WHERE homeScore = awayScore) AS ties,
       CAST(count(*) FILTER (WHERE homeScore > awayScore) AS DOUBLE)
         / NULLIF(count(*) FILTER (WHERE homeScore <> awayScore), 0) AS homeWinPct,
       avg(CAST(homeScore - awayScore AS DOUBLE)) AS avgMargin
FROM g GROUP BY season
"""


def head_to_head(games: DataFrame) -> DataFrame:
    """All-time record between every pair of teams that met, wherever played."""
    g = games.filter(F.col("hometeamId").isNotNull() & F.col("awayteamId").isNotNull()
                     & (F.col("hometeamId") != F.col("awayteamId"))
                     & F.col("homeScore").isNotNull() & F.col("awayScore").isNotNull())
    a_is_home = F.col("hometeamId") < F.col("awayteamId")
    a_score = F.when(a_is_home, F.col("homeScore")).otherwise(F.col("awayScore"))
    b_score = F.when(a_is_home, F.col("awayScore")).otherwise(F.col("homeScore"))
    return (g.select(F.least("hometeamId", "awayteamId").alias("teamA"),
                     F.greatest("hometeamId", "awayteamId").alias("teamB"),
                     a_score.alias("a"), b_score.alias("b"))
            .groupBy("teamA", "teamB")
            .agg(F.count(F.lit(1)).alias("games"), F.count_if(F.col("a") > F.col("b")).alias("teamAWins"),
                 F.count_if(F.col("a") < F.col("b")).alias("teamBWins"),
                 F.count_if(F.col("a") == F.col("b")).alias("ties")))


HEAD_TO_HEAD_SQL = """
WITH g AS (SELECT least(hometeamId, awayteamId) AS teamA, greatest(hometeamId, awayteamId) AS teamB,
                  CASE WHEN hometeamId < awayteamId THEN homeScore ELSE awayScore END AS a,
                  CASE WHEN hometeamId < awayteamId THEN awayScore ELSE homeScore END AS b
           FROM games WHERE hometeamId IS NOT NULL AND awayteamId IS NOT NULL AND hometeamId <> awayteamId
             AND homeScore IS NOT NULL AND awayScore IS NOT NULL)
SELECT teamA, teamB, count(*) AS games, count(*) FILTER (WHERE a > b) AS teamAWins,
       count(*) FILTER (WHERE a < b) AS teamBWins, count(*) FILTER (WHERE a = b) AS ties
FROM g GROUP BY teamA, teamB
"""


def overtime_by_season(games: DataFrame) -> DataFrame:
    """Share of games per season that ran past 48 minutes."""
    g = games.filter(F.col("gameDate").isNotNull() & F.col("gameDuration").isNotNull()) \
        .withColumn("season", season_of("gameDate"))
    return (g.groupBy("season")
            .agg(F.count(F.lit(1)).alias("games"), F.count_if(F.col("gameDuration") > 48).alias("overtimeGames"))
            .withColumn("share", F.col("overtimeGames") / F.col("games")))


OVERTIME_BY_SEASON_SQL = """
SELECT CAST(CASE WHEN month(gameDate) >= 7 THEN year(gameDate) ELSE year(gameDate) - 1 END AS INT) AS season,
       count(*) AS games, count(*) FILTER (WHERE gameDuration > 48) AS overtimeGames,
       CAST(count(*) FILTER (WHERE gameDuration > 48) AS DOUBLE) / count(*) AS share
FROM games WHERE gameDate IS NOT NULL AND gameDuration IS NOT NULL GROUP BY 1
"""


def arena_attendance(games: DataFrame, arenas: DataFrame) -> DataFrame:
    """Attendance per arena and season, with games above the arena's capacity."""
    cap = bounded_broadcast(arenas.select("arenaId", "capacity"))
    g = games.filter(F.col("arenaId").isNotNull() & F.col("attendance").isNotNull()
                     & F.col("gameDate").isNotNull()) \
        .select("arenaId", "attendance", season_of("gameDate").alias("season")) \
        .join(cap, "arenaId", "left")
    return (g.groupBy("arenaId", "season")
            .agg(F.count(F.lit(1)).alias("games"), F.avg("attendance").alias("avgAttendance"),
                 F.max("attendance").alias("maxAttendance"), F.max("capacity").alias("capacity"),
                 F.count_if(F.col("attendance") > F.col("capacity")).alias("overCapacity")))


ARENA_ATTENDANCE_SQL = """
SELECT g.arenaId, CAST(CASE WHEN month(gameDate) >= 7 THEN year(gameDate) ELSE year(gameDate) - 1 END AS INT) AS season,
       count(*) AS games, avg(CAST(attendance AS DOUBLE)) AS avgAttendance, max(attendance) AS maxAttendance,
       max(a.capacity) AS capacity, count(*) FILTER (WHERE attendance > a.capacity) AS overCapacity
FROM games g LEFT JOIN arenas a ON a.arenaId = g.arenaId
WHERE g.arenaId IS NOT NULL AND attendance IS NOT NULL AND gameDate IS NOT NULL
GROUP BY g.arenaId, 2
"""


def coach_records(team_box: DataFrame, coaches: DataFrame) -> DataFrame:
    """Won-lost record per coach over the team lines credited to them."""
    rec = (team_box.filter(F.col("coachId").isNotNull()).groupBy("coachId")
           .agg(F.count(F.lit(1)).alias("games"), F.count_if(F.col("win")).alias("wins"),
                F.count_if(~F.col("win")).alias("losses"), F.count_if(F.col("win").isNull()).alias("undecided")))
    names = bounded_broadcast(coaches.select("coachId", "firstName", "lastName"))
    return rec.join(names, "coachId", "left").select(
        "coachId", "firstName", "lastName", "games", "wins", "losses", "undecided")


COACH_RECORDS_SQL = """
SELECT t.coachId, c.firstName, c.lastName, count(*) AS games, count(*) FILTER (WHERE win) AS wins,
       count(*) FILTER (WHERE NOT win) AS losses, count(*) FILTER (WHERE win IS NULL) AS undecided
FROM team_box t LEFT JOIN coaches c ON c.coachId = t.coachId
WHERE t.coachId IS NOT NULL GROUP BY t.coachId, c.firstName, c.lastName
"""


# --------------------------------------------------------------------------
# Player results

def coach_season_records(team_box: DataFrame, games: DataFrame, coaches: DataFrame) -> DataFrame:
    """Won-lost record per coach, season and team, over the team lines
    credited to the coach whose game has a date."""
    lines = team_box.filter(F.col("coachId").isNotNull()).select("coachId", "teamId", "gameId", "win") \
        .join(_dated_games(games), "gameId")
    rec = (lines.groupBy("coachId", "season", "teamId")
           .agg(F.count(F.lit(1)).alias("games"), F.count_if(F.col("win")).alias("wins"),
                F.count_if(~F.col("win")).alias("losses"), F.count_if(F.col("win").isNull()).alias("undecided")))
    names = bounded_broadcast(coaches.select("coachId", "firstName", "lastName"))
    return rec.join(names, "coachId", "left").select(
        "coachId", "firstName", "lastName", "season", "teamId", "games", "wins", "losses", "undecided")


COACH_SEASON_RECORDS_SQL = """
SELECT t.coachId, c.firstName, c.lastName,
       CAST(CASE WHEN month(g.gameDate) >= 7 THEN year(g.gameDate) ELSE year(g.gameDate) - 1 END AS INT) AS season,
       t.teamId, count(*) AS games, count(*) FILTER (WHERE win) AS wins,
       count(*) FILTER (WHERE NOT win) AS losses, count(*) FILTER (WHERE win IS NULL) AS undecided
FROM team_box t JOIN games g ON g.gameId = t.gameId AND g.gameDate IS NOT NULL
LEFT JOIN coaches c ON c.coachId = t.coachId
WHERE t.coachId IS NOT NULL
GROUP BY t.coachId, c.firstName, c.lastName, season, t.teamId
"""


def _player_games(player_box: DataFrame, games: DataFrame, *game_cols: str) -> DataFrame:
    return player_box.join(_dated_games(games, *game_cols), "gameId")


def player_season_averages(player_box: DataFrame, games: DataFrame) -> DataFrame:
    """Per-game averages over the games a player played (minutes > 0)."""
    p = _player_games(player_box, games).filter(F.col("numMinutes") > 0)
    return (p.groupBy("personId", "season")
            .agg(F.count(F.lit(1)).alias("gamesPlayed"),
                 F.avg("points").alias("pointsPerGame"), F.avg("reboundsTotal").alias("reboundsPerGame"),
                 F.avg("assists").alias("assistsPerGame"), F.avg("numMinutes").alias("minutesPerGame")))


PLAYER_SEASON_AVERAGES_SQL = """
SELECT p.personId, CAST(CASE WHEN month(g.gameDate) >= 7 THEN year(g.gameDate) ELSE year(g.gameDate) - 1 END AS INT) AS season,
       count(*) AS gamesPlayed, avg(CAST(points AS DOUBLE)) AS pointsPerGame,
       avg(CAST(reboundsTotal AS DOUBLE)) AS reboundsPerGame, avg(CAST(assists AS DOUBLE)) AS assistsPerGame,
       avg(CAST(numMinutes AS DOUBLE)) AS minutesPerGame
FROM player_box p JOIN games g ON g.gameId = p.gameId
WHERE g.gameDate IS NOT NULL AND p.numMinutes > 0 GROUP BY 1, 2
"""


def player_career_totals(player_box: DataFrame, games: DataFrame) -> DataFrame:
    """Career lines, points, rebounds, assists and first and last game date."""
    dates = games.select("gameId", "gameDate")
    p = player_box.select("personId", "gameId", "points", "reboundsTotal", "assists").join(dates, "gameId", "left")
    return (p.groupBy("personId")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("points").alias("points"),
                 F.sum("reboundsTotal").alias("rebounds"), F.sum("assists").alias("assists"),
                 F.min("gameDate").alias("firstGameDate"), F.max("gameDate").alias("lastGameDate")))


PLAYER_CAREER_TOTALS_SQL = """
SELECT p.personId, count(*) AS lines, CAST(sum(points) AS BIGINT) AS points,
       CAST(sum(reboundsTotal) AS BIGINT) AS rebounds, CAST(sum(assists) AS BIGINT) AS assists,
       min(g.gameDate) AS firstGameDate, max(g.gameDate) AS lastGameDate
FROM player_box p LEFT JOIN games g ON g.gameId = p.gameId GROUP BY p.personId
"""


def scoring_leaders(player_box: DataFrame, games: DataFrame, top: int = 10, min_games: int = 20) -> DataFrame:
    """Top scorers per game of each regular season among qualified players.
    Ties share a rank, so a season may list more than ``top`` players."""
    p = (_player_games(player_box, games.filter(F.col("gameType") == REGULAR_SEASON))
         .filter((F.col("numMinutes") > 0) & F.col("points").isNotNull()))
    q = (p.groupBy("season", "personId")
         .agg(F.count(F.lit(1)).alias("gamesPlayed"), F.avg("points").alias("pointsPerGame"))
         .filter(F.col("gamesPlayed") >= min_games))
    w = Window.partitionBy("season").orderBy(F.col("pointsPerGame").desc())
    return q.withColumn("rank", F.rank().over(w).cast("int")).filter(F.col("rank") <= top)


SCORING_LEADERS_SQL = """
WITH q AS (
  SELECT CAST(CASE WHEN month(g.gameDate) >= 7 THEN year(g.gameDate) ELSE year(g.gameDate) - 1 END AS INT) AS season,
         p.personId, count(*) AS gamesPlayed, avg(CAST(p.points AS DOUBLE)) AS pointsPerGame
  FROM player_box p JOIN games g ON g.gameId = p.gameId
  WHERE g.gameType = 'Regular Season' AND g.gameDate IS NOT NULL AND p.numMinutes > 0 AND p.points IS NOT NULL
  GROUP BY 1, 2 HAVING count(*) >= 20),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY season ORDER BY pointsPerGame DESC) AS INT) AS rank FROM q)
SELECT season, personId, gamesPlayed, pointsPerGame, rank FROM r WHERE rank <= 10
"""


def player_game_highs(player_box: DataFrame, top: int = 3) -> DataFrame:
    """Each player's ``top`` highest-scoring games (points desc, then newest
    game id). The pick runs in two rounds: the top rows per (player, game-id
    block of a season's size) first, then the top rows over those few
    candidates, so a player with a very long career never fills one task."""
    p = player_box.filter(F.col("points").isNotNull()).select("personId", "gameId", "points")
    order = [F.col("points").desc(), F.col("gameId").desc()]
    block = (F.col("gameId") / F.lit(100_000)).cast("bigint")
    first = p.withColumn("_r", F.row_number().over(Window.partitionBy("personId", block).orderBy(*order))) \
        .filter(F.col("_r") <= top).drop("_r")
    return (first.withColumn("rank", F.row_number().over(Window.partitionBy("personId").orderBy(*order)).cast("int"))
            .filter(F.col("rank") <= top).select("personId", "rank", "gameId", "points"))


PLAYER_GAME_HIGHS_SQL = """
SELECT personId, rank, gameId, points FROM (
  SELECT personId, gameId, points,
         CAST(row_number() OVER (PARTITION BY personId ORDER BY points DESC, gameId DESC) AS INT) AS rank
  FROM player_box WHERE points IS NOT NULL) WHERE rank <= 3
"""


def double_doubles(player_box: DataFrame, games: DataFrame) -> DataFrame:
    """Double-doubles and triple-doubles per player and season."""
    tens = sum(F.coalesce((F.col(c) >= 10).cast("int"), F.lit(0))
               for c in ["points", "reboundsTotal", "assists", "steals", "blocks"])
    p = _player_games(player_box, games).withColumn("_n", tens)
    return (p.groupBy("personId", "season")
            .agg(F.count_if(F.col("_n") >= 2).alias("doubleDoubles"),
                 F.count_if(F.col("_n") >= 3).alias("tripleDoubles")))


DOUBLE_DOUBLES_SQL = """
WITH p AS (
  SELECT p.personId, CAST(CASE WHEN month(g.gameDate) >= 7 THEN year(g.gameDate) ELSE year(g.gameDate) - 1 END AS INT) AS season,
         coalesce(CAST(points >= 10 AS INT), 0) + coalesce(CAST(reboundsTotal >= 10 AS INT), 0)
         + coalesce(CAST(assists >= 10 AS INT), 0) + coalesce(CAST(steals >= 10 AS INT), 0)
         + coalesce(CAST(blocks >= 10 AS INT), 0) AS n
  FROM player_box p JOIN games g ON g.gameId = p.gameId WHERE g.gameDate IS NOT NULL)
SELECT personId, season, count(*) FILTER (WHERE n >= 2) AS doubleDoubles, count(*) FILTER (WHERE n >= 3) AS tripleDoubles
FROM p GROUP BY personId, season
"""


def points_quantiles_by_season(player_box: DataFrame, games: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of points per played
    game, per season. ``percentile_approx`` keeps a mergeable sketch per
    task, so no season's rows are ever gathered in one place."""
    p = _player_games(player_box.filter((F.col("numMinutes") > 0) & F.col("points").isNotNull()), games)
    q = F.percentile_approx("points", [0.5, 0.9, 0.99], accuracy)
    return (p.groupBy("season").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
            .select("season", "rows", F.col("_q")[0].cast("int").alias("p50"),
                    F.col("_q")[1].cast("int").alias("p90"), F.col("_q")[2].cast("int").alias("p99")))


def approx_distinct_players(player_box: DataFrame, games: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct players per season (HyperLogLog++, mergeable per
    task)."""
    p = _player_games(player_box.select("personId", "gameId"), games)
    return p.groupBy("season").agg(F.approx_count_distinct("personId", rsd).alias("players"))


# --------------------------------------------------------------------------
# Sequences per team or player, split into (entity, season) chunks

def _chunk_lag(rows: DataFrame, entity: str, carry: list[str]) -> DataFrame:
    """Adds ``prev_<c>`` for each ``carry`` column: the value of the entity's
    previous row in (gameDate, gameId) order, across season boundaries.

    Inside a chunk a lag window does it. A chunk's first row takes the last
    row of the entity's closest earlier chunk, found on a frame with one row
    per chunk."""
    order = [F.col("gameDate"), F.col("gameId")]
    w = Window.partitionBy(entity, "season").orderBy(*order)
    out = rows
    for c in carry:
        out = out.withColumn(f"prev_{c}", F.lag(c).over(w))
    out = out.withColumn("_first", F.row_number().over(w) == 1)
    key = [F.col("gameDate").alias("_d"), F.col("gameId").alias("_g")]
    last = rows.groupBy(entity, "season").agg(
        F.max(F.struct(*key, *[F.col(c).alias(f"_c_{c}") for c in carry])).alias("_last"))
    last = last.withColumn("_carry", F.lag("_last").over(Window.partitionBy(entity).orderBy("season"))) \
        .select(entity, "season", "_carry")
    out = out.join(last, [entity, "season"], "left")
    for c in carry:
        out = out.withColumn(f"prev_{c}", F.when(F.col("_first"), F.col(f"_carry._c_{c}"))
                             .otherwise(F.col(f"prev_{c}")))
    return out.drop("_first", "_carry")


def _chunk_running(rows: DataFrame, entity: str, flags: dict[str, Column]) -> DataFrame:
    """Adds ``seq`` (1-based row number per entity) and, for each flag, the
    running count of rows with the flag up to and including this row, across
    seasons. Counts per chunk are offset by the totals of earlier chunks."""
    order = [F.col("gameDate"), F.col("gameId")]
    w = Window.partitionBy(entity, "season").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    out = rows.withColumn("_one", F.lit(1))
    for name, cond in flags.items():
        out = out.withColumn(f"_f_{name}", F.coalesce(cond.cast("int"), F.lit(0)))
    cols = ["_one"] + [f"_f_{n}" for n in flags]
    totals = out.groupBy(entity, "season").agg(*[F.sum(c).alias(f"_t{c}") for c in cols])
    before = Window.partitionBy(entity).orderBy("season").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(entity, "season", *[F.coalesce(F.sum(f"_t{c}").over(before), F.lit(0)).alias(f"_o{c}")
                                               for c in cols])
    out = out.join(totals, [entity, "season"], "left")
    out = out.withColumn("seq", F.sum("_one").over(w) + F.col("_o_one"))
    for n in flags:
        out = out.withColumn(f"run_{n}", F.sum(f"_f_{n}").over(w) + F.col(f"_o_f_{n}"))
    return out.drop(*cols, *[f"_o{c}" for c in cols])


def team_recent_form(team_box: DataFrame, games: DataFrame, last: int = 10) -> DataFrame:
    """Record over the team's previous ``last`` games, going into each game.

    With ``seq`` the team's game number and ``W(s)`` its running win count,
    prior wins are ``W(seq-1) - W(seq-1-last)``; the second term is an
    equi-join on (teamId, seq), which spreads evenly."""
    rows = team_box.select("teamId", "gameId", "win").join(_dated_games(games), "gameId")
    r = _chunk_running(rows, "teamId", {"win": F.col("win")})
    r = r.withColumn("_before", F.col("run_win") - F.coalesce(F.col("win").cast("int"), F.lit(0)))
    back = r.select("teamId", (F.col("seq") + last + 1).alias("seq"), F.col("run_win").alias("_old"))
    return (r.join(back, ["teamId", "seq"], "left")
            .select("teamId", "gameId", "gameDate",
                    F.least(F.col("seq") - 1, F.lit(last)).cast("int").alias("priorGames"),
                    (F.col("_before") - F.coalesce("_old", F.lit(0))).cast("int").alias("priorWins")))


TEAM_RECENT_FORM_SQL = """
WITH r AS (SELECT t.teamId, t.gameId, g.gameDate, t.win FROM team_box t JOIN games g ON g.gameId = t.gameId
           WHERE g.gameDate IS NOT NULL)
SELECT teamId, gameId, gameDate,
       CAST(count(*) OVER w AS INT) AS priorGames,
       CAST(coalesce(sum(CASE WHEN win THEN 1 ELSE 0 END) OVER w, 0) AS INT) AS priorWins
FROM r WINDOW w AS (PARTITION BY teamId ORDER BY gameDate, gameId ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)
"""


def longest_streaks(team_box: DataFrame, games: DataFrame) -> DataFrame:
    """Longest winning and losing run per team and season; a NULL result
    (tie) ends both runs. Gaps and islands inside each (team, season)."""
    rows = team_box.select("teamId", "gameId", "win").join(_dated_games(games), "gameId")
    w = Window.partitionBy("teamId", "season").orderBy("gameDate", "gameId")
    state = F.when(F.col("win"), F.lit("W")).when(~F.col("win"), F.lit("L")).otherwise(F.lit("N"))
    r = rows.withColumn("_s", state).withColumn("_rn", F.row_number().over(w))
    r = r.withColumn("_grp", F.col("_rn") - F.row_number().over(
        Window.partitionBy("teamId", "season", "_s").orderBy("gameDate", "gameId")))
    runs = r.groupBy("teamId", "season", "_s", "_grp").agg(F.count(F.lit(1)).alias("_len"))
    best = runs.groupBy("teamId", "season").agg(
        F.coalesce(F.max(F.when(F.col("_s") == "W", F.col("_len"))), F.lit(0)).cast("int").alias("longestWinStreak"),
        F.coalesce(F.max(F.when(F.col("_s") == "L", F.col("_len"))), F.lit(0)).cast("int").alias("longestLosingStreak"),
        F.sum("_len").alias("games"))
    return best.select("teamId", "season", "games", "longestWinStreak", "longestLosingStreak")


LONGEST_STREAKS_SQL = """
WITH r AS (
  SELECT t.teamId, CAST(CASE WHEN month(g.gameDate) >= 7 THEN year(g.gameDate) ELSE year(g.gameDate) - 1 END AS INT) AS season,
         g.gameDate, t.gameId, CASE WHEN t.win THEN 'W' WHEN NOT t.win THEN 'L' ELSE 'N' END AS s
  FROM team_box t JOIN games g ON g.gameId = t.gameId WHERE g.gameDate IS NOT NULL),
k AS (SELECT *, row_number() OVER (PARTITION BY teamId, season ORDER BY gameDate, gameId)
               - row_number() OVER (PARTITION BY teamId, season, s ORDER BY gameDate, gameId) AS grp FROM r),
runs AS (SELECT teamId, season, s, grp, count(*) AS len FROM k GROUP BY ALL)
SELECT teamId, season, CAST(sum(len) AS BIGINT) AS games,
       CAST(coalesce(max(len) FILTER (WHERE s = 'W'), 0) AS INT) AS longestWinStreak,
       CAST(coalesce(max(len) FILTER (WHERE s = 'L'), 0) AS INT) AS longestLosingStreak
FROM runs GROUP BY teamId, season
"""


def back_to_back_games(games: DataFrame) -> DataFrame:
    """Team games played the calendar day after the team's previous game."""
    g = games.filter(F.col("gameDate").isNotNull())
    sides = F.array(F.col("hometeamId"), F.col("awayteamId"))
    rows = g.select("gameId", "gameDate", F.explode(sides).alias("teamId")) \
        .filter(F.col("teamId").isNotNull()).withColumn("season", season_of("gameDate"))
    r = _chunk_lag(rows, "teamId", ["gameDate", "gameId"])
    hit = F.date_add(F.to_date("prev_gameDate"), 1) == F.to_date("gameDate")
    return r.filter(hit).select("teamId", "gameId", "gameDate", F.col("prev_gameId").alias("previousGameId"))


BACK_TO_BACK_GAMES_SQL = """
WITH a AS (SELECT hometeamId AS teamId, gameId, gameDate FROM games WHERE gameDate IS NOT NULL AND hometeamId IS NOT NULL
           UNION ALL
           SELECT awayteamId, gameId, gameDate FROM games WHERE gameDate IS NOT NULL AND awayteamId IS NOT NULL),
l AS (SELECT *, lag(gameDate) OVER w AS pd, lag(gameId) OVER w AS pg FROM a
      WINDOW w AS (PARTITION BY teamId ORDER BY gameDate, gameId))
SELECT teamId, gameId, gameDate, pg AS previousGameId FROM l
WHERE CAST(pd AS DATE) + INTERVAL 1 DAY = CAST(gameDate AS DATE)
"""


def rest_days_split(team_box: DataFrame, games: DataFrame) -> DataFrame:
    """Win rate by days of rest (0, 1, 2, 3+) before a game; a team's first
    game of a season has no rest figure and is skipped."""
    rows = team_box.select("teamId", "gameId", "win").join(_dated_games(games), "gameId")
    w = Window.partitionBy("teamId", "season").orderBy("gameDate", "gameId")
    r = rows.withColumn("_prev", F.lag("gameDate").over(w)).filter(F.col("_prev").isNotNull())
    rest = F.greatest(F.datediff(F.to_date("gameDate"), F.to_date("_prev")) - 1, F.lit(0))
    bucket = F.when(rest >= 3, F.lit("3+")).otherwise(rest.cast("string"))
    return (r.withColumn("bucket", bucket).groupBy("bucket")
            .agg(F.count(F.lit(1)).alias("games"), F.count_if(F.col("win")).alias("wins"))
            .withColumn("winPct", F.col("wins") / F.col("games")))


REST_DAYS_SPLIT_SQL = """
WITH r AS (
  SELECT t.win, g.gameDate, lag(g.gameDate) OVER (
           PARTITION BY t.teamId, CASE WHEN month(g.gameDate) >= 7 THEN year(g.gameDate) ELSE year(g.gameDate) - 1 END
           ORDER BY g.gameDate, t.gameId) AS prev
  FROM team_box t JOIN games g ON g.gameId = t.gameId WHERE g.gameDate IS NOT NULL),
b AS (SELECT win, greatest(datediff('day', CAST(prev AS DATE), CAST(gameDate AS DATE)) - 1, 0) AS rest FROM r WHERE prev IS NOT NULL)
SELECT CASE WHEN rest >= 3 THEN '3+' ELSE CAST(rest AS VARCHAR) END AS bucket, count(*) AS games,
       count(*) FILTER (WHERE win) AS wins, CAST(count(*) FILTER (WHERE win) AS DOUBLE) / count(*) AS winPct
FROM b GROUP BY 1
"""


def comeback_wins(team_box: DataFrame) -> DataFrame:
    """Team wins after trailing at the end of the third quarter. Only games
    with exactly two lines of different teams count; each game's two lines
    meet in one hash aggregate on ``gameId``."""
    three = F.col("q1Points").cast("bigint") + F.col("q2Points") + F.col("q3Points")
    line = F.struct("teamId", three.alias("q3"), "win")
    pairs = (team_box.groupBy("gameId")
             .agg(F.count(F.lit(1)).alias("_n"), F.min(line).alias("a"), F.max(line).alias("b"))
             .filter((F.col("_n") == 2) & (F.col("a.teamId") != F.col("b.teamId"))))
    both = F.array(
        F.struct(F.col("a.teamId").alias("teamId"), F.col("a.win").alias("win"),
                 F.col("a.q3").alias("own"), F.col("b.q3").alias("opp")),
        F.struct(F.col("b.teamId").alias("teamId"), F.col("b.win").alias("win"),
                 F.col("b.q3").alias("own"), F.col("a.q3").alias("opp")))
    return (pairs.select("gameId", F.inline(both))
            .filter(F.col("win") & (F.col("own") < F.col("opp")))
            .select("gameId", "teamId", (F.col("opp") - F.col("own")).cast("int").alias("deficitAfterQ3")))


COMEBACK_WINS_SQL = """
WITH ok AS (SELECT gameId FROM team_box GROUP BY gameId HAVING count(*) = 2 AND count(DISTINCT teamId) = 2),
t AS (SELECT t.gameId, t.teamId, t.win, t.q1Points + t.q2Points + t.q3Points AS s FROM team_box t JOIN ok USING (gameId))
SELECT a.gameId, a.teamId, CAST(b.s - a.s AS INT) AS deficitAfterQ3
FROM t a JOIN t b ON a.gameId = b.gameId AND a.teamId <> b.teamId
WHERE a.win AND a.s < b.s
"""


def player_team_stints(player_box: DataFrame, games: DataFrame) -> DataFrame:
    """Maximal runs of a player's consecutive games with one team. A change
    of team against the previous game (across seasons too) starts a stint;
    the stint number is the running count of starts."""
    rows = player_box.filter(F.col("teamId").isNotNull()).select("personId", "gameId", "teamId") \
        .join(_dated_games(games), "gameId")
    r = _chunk_lag(rows, "personId", ["teamId"])
    starts = F.col("prev_teamId").isNull() | (F.col("prev_teamId") != F.col("teamId"))
    r = _chunk_running(r, "personId", {"start": starts})
    first = F.struct("gameDate", "gameId")
    return (r.groupBy("personId", F.col("run_start").cast("int").alias("stintNo"))
            .agg(F.first("teamId").alias("teamId"), F.min(first).alias("_a"), F.max(first).alias("_b"),
                 F.count(F.lit(1)).alias("games"))
            .select("personId", "stintNo", "teamId", F.col("_a.gameId").alias("firstGameId"),
                    F.col("_b.gameId").alias("lastGameId"), F.col("_a.gameDate").alias("firstGameDate"),
                    F.col("_b.gameDate").alias("lastGameDate"), "games"))


PLAYER_TEAM_STINTS_SQL = """
WITH r AS (SELECT p.personId, p.teamId, p.gameId, g.gameDate,
                  lag(p.teamId) OVER (PARTITION BY p.personId ORDER BY g.gameDate, p.gameId) AS prevTeam
           FROM player_box p JOIN games g ON g.gameId = p.gameId WHERE p.teamId IS NOT NULL AND g.gameDate IS NOT NULL),
s AS (SELECT *, CAST(sum(CASE WHEN prevTeam IS NULL OR prevTeam <> teamId THEN 1 ELSE 0 END)
                 OVER (PARTITION BY personId ORDER BY gameDate, gameId ROWS UNBOUNDED PRECEDING) AS INT) AS stintNo FROM r)
SELECT personId, stintNo, any_value(teamId) AS teamId,
       arg_min(gameId, (gameDate, gameId)) AS firstGameId, arg_max(gameId, (gameDate, gameId)) AS lastGameId,
       min(gameDate) AS firstGameDate, max(gameDate) AS lastGameDate, count(*) AS games
FROM s GROUP BY personId, stintNo
"""


def coach_history(team_box: DataFrame, games: DataFrame, coaches: DataFrame) -> DataFrame:
    """Each coach's spells with a team: maximal runs of the team's games under
    one coach, across seasons, with first and last game and record. Games
    without a known coach end no spell."""
    rows = team_box.filter("coachId IS NOT NULL").select("teamId", "gameId", "coachId", "win").join(_dated_games(games), "gameId")
    led = _chunk_lag(rows, "teamId", ["coachId"])
    led = _chunk_running(led, "teamId", {"spell": ~F.col("coachId").eqNullSafe(F.col("prev_coachId"))})
    spells = led.groupBy("teamId", F.col("run_spell").cast("int").alias("spellNo")).agg(
        F.max("coachId").alias("coachId"), F.min("gameDate").alias("firstGameDate"), F.max("gameDate").alias("lastGameDate"),
        F.count("*").alias("games"), F.count_if("win").alias("wins"), F.count_if(~F.col("win")).alias("losses"))
    names = bounded_broadcast(coaches.select("coachId", "firstName", "lastName"))
    return spells.join(names, "coachId", "left").select(
        "teamId", "spellNo", "coachId", "firstName", "lastName", "firstGameDate", "lastGameDate", "games", "wins", "losses")


COACH_HISTORY_SQL = """
WITH r AS (SELECT t.teamId, t.coachId, t.win, g.gameDate, g.gameId,
                  lag(t.coachId) OVER (PARTITION BY t.teamId ORDER BY g.gameDate, g.gameId) AS before
           FROM team_box t JOIN games g ON g.gameId = t.gameId WHERE t.coachId IS NOT NULL AND g.gameDate IS NOT NULL),
s AS (SELECT *, CAST(sum(CASE WHEN coachId IS DISTINCT FROM before THEN 1 ELSE 0 END)
                     OVER (PARTITION BY teamId ORDER BY gameDate, gameId ROWS UNBOUNDED PRECEDING) AS INT) AS spellNo FROM r)
SELECT s.teamId, s.spellNo, s.coachId, c.firstName, c.lastName, min(s.gameDate) AS firstGameDate, max(s.gameDate) AS lastGameDate,
       count(*) AS games, count(*) FILTER (WHERE win) AS wins, count(*) FILTER (WHERE NOT win) AS losses
FROM s LEFT JOIN coaches c ON c.coachId = s.coachId GROUP BY s.teamId, s.spellNo, s.coachId, c.firstName, c.lastName
"""


def team_efficiency_by_season(team_box: DataFrame, games: DataFrame) -> DataFrame:
    """Pace and points scored and allowed per 100 possessions of every team
    and season. Both sides of a game have the mean of their estimated
    possessions; games without exactly two complete lines are left out."""
    needed = ["points", "numMinutes", "fieldGoalsAttempted", "reboundsOffensive", "turnovers", "freeThrowsAttempted"]
    complete = F.lit(True)
    for c in needed:
        complete = complete & F.col(c).isNotNull()
    used = F.expr("fieldGoalsAttempted - reboundsOffensive + turnovers + 0.44D * freeThrowsAttempted")
    pairs = team_box.groupBy("gameId").agg(
        F.count("*").alias("_lines"), F.bool_and(complete).alias("_complete"), F.avg(used).alias("possessions"),
        F.sum("points").alias("_all"), F.collect_list(F.struct("teamId", "points", "numMinutes")).alias("_sides")
    ).filter("_lines = 2 AND _complete")
    lines = pairs.select("gameId", "possessions", "_all", F.inline("_sides")).join(_dated_games(games), "gameId")
    total = lines.groupBy("teamId", "season").agg(
        F.count("*").alias("games"), F.sum("possessions").alias("_poss"), F.sum("numMinutes").alias("_minutes"),
        F.sum("points").alias("_own"), F.sum(F.col("_all") - F.col("points")).alias("_allowed"))
    per_100 = 100 / F.nullif("_poss", F.lit(0.0))
    return total.select(
        "teamId", "season", "games", (240 * F.col("_poss") / F.nullif("_minutes", F.lit(0))).alias("pace"),
        (F.col("_own") * per_100).alias("offensiveRating"), (F.col("_allowed") * per_100).alias("defensiveRating"))


TEAM_EFFICIENCY_BY_SEASON_SQL = """
WITH p AS (SELECT *, fieldGoalsAttempted - reboundsOffensive + turnovers + 0.44 * freeThrowsAttempted AS used FROM team_box),
k AS (SELECT gameId, CAST(avg(used) AS DOUBLE) AS poss, sum(points) AS total FROM p GROUP BY gameId
      HAVING count(*) = 2 AND count(points) = 2 AND count(numMinutes) = 2 AND count(used) = 2)
SELECT teamId, CAST(CASE WHEN month(gameDate) >= 7 THEN year(gameDate) ELSE year(gameDate) - 1 END AS INT) AS season,
       count(*) AS games, 240 * sum(poss) / NULLIF(sum(numMinutes), 0) AS pace,
       100 * sum(points) / NULLIF(sum(poss), 0) AS offensiveRating,
       100 * sum(total - points) / NULLIF(sum(poss), 0) AS defensiveRating
FROM p JOIN k USING (gameId) JOIN games g USING (gameId) WHERE gameDate IS NOT NULL GROUP BY 1, 2
"""
