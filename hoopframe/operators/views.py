"""Published views: team names valid in each game's year, and the detailed
game, team-line and player-line views built on them, plus the export slicing
and paging helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hoopframe.session import reliable_checkpoint
from hoopframe.schemas import CHART_FIELDS, LINE_FIELDS, PLAYERS_COLUMNS, QUARTER_FIELDS, names
from hoopframe.sources.tables import bounded_broadcast

GAME_TEAMS_COLUMNS = [
    "gameId", "gameDate", "hometeamId", "awayteamId", "homeScore", "awayScore", "winner",
    "hometeamCity", "hometeamName", "awayteamCity", "awayteamName",
]


def _eras(histories: DataFrame, prefix: str) -> DataFrame:
    return histories.select(
        F.col("teamId").alias(f"_{prefix}Id"),
        F.col("teamCity").alias(f"{prefix}teamCity"), F.col("teamName").alias(f"{prefix}teamName"),
        F.col("yearFounded").alias(f"_{prefix}From"), F.col("yearActiveTill").alias(f"_{prefix}Till"))


def game_teams(games: DataFrame, histories: DataFrame) -> DataFrame:
    """Every game with the home and away city and name valid in the calendar
    year it was played (inclusive era years).

    An equi-join on the team id with the year range as a residual condition.
    The era table is a small dimension; it is broadcast after a size check,
    so the games side is never shuffled. A side without a matching era drops
    the game and overlapping eras repeat it; a NULL bound matches nothing.
    """
    eras = bounded_broadcast(histories.select("teamId", "teamCity", "teamName", "yearFounded", "yearActiveTill"))
    g = games.select(*GAME_TEAMS_COLUMNS[:7]).withColumn("_year", F.year("gameDate"))
    for side in ("home", "away"):
        e = _eras(eras, side)
        cond = ((g[f"{side}teamId"] == e[f"_{side}Id"])
                & g["_year"].between(e[f"_{side}From"], e[f"_{side}Till"]))
        g = g.join(e, cond, "inner")
    return g.select(GAME_TEAMS_COLUMNS)


def detailed_games(gt: DataFrame, games: DataFrame) -> DataFrame:
    """Game view: names from the game-team frame plus arena, attendance,
    game type and tournament round."""
    extra = games.select("gameId", "arenaId", "attendance", "gameType", "tournamentRound")
    return gt.join(extra, "gameId").select(
        "gameId", "gameDate", "hometeamCity", "hometeamName", "hometeamId",
        "awayteamCity", "awayteamName", "awayteamId", "homeScore", "awayScore", "winner",
        "arenaId", "attendance", "gameType", "tournamentRound")


def detailed_team_stats(gt: DataFrame, team_box: DataFrame) -> DataFrame:
    """Team-line view: own and opponent names and scores for that year. The
    stored ``home`` flag picks the side; NULL counts as away. ``win`` is kept
    as stored and the line's ``points`` is not shown."""
    j = gt.join(team_box, "gameId")
    home = F.coalesce(F.col("home"), F.lit(False))

    def pick(h, a):
        return F.when(home, F.col(h)).otherwise(F.col(a))

    return j.select(
        "gameId", "gameDate",
        pick("hometeamCity", "awayteamCity").alias("teamCity"),
        pick("hometeamName", "awayteamName").alias("teamName"),
        "teamId",
        pick("awayteamCity", "hometeamCity").alias("opponentTeamCity"),
        pick("awayteamName", "hometeamName").alias("opponentTeamName"),
        pick("awayteamId", "hometeamId").alias("opponentTeamId"),
        "home", "win",
        pick("homeScore", "awayScore").alias("teamScore"),
        pick("awayScore", "homeScore").alias("opponentScore"),
        *LINE_FIELDS, "plusMinusPoints", "numMinutes", *QUARTER_FIELDS, *CHART_FIELDS,
        "timeoutsRemaining", "seasonWins", "seasonLosses", "coachId")


def detailed_player_stats(gt: DataFrame, player_box: DataFrame, players: DataFrame) -> DataFrame:
    """Player-line view: player name, own and opponent team names for that
    year, result and box score.

    A player whose ``teamId`` equals the home team is home; any other id
    counts as away. ``win`` is 1 when the player's team is the winner (on a
    tie the away side's players get 1). The player line table is the big side:
    it is joined to the game-team frame on ``gameId`` and to the players
    dimension, broadcast after a size check, on ``personId``.
    """
    names_ = bounded_broadcast(players.select("personId", "firstName", "lastName"))
    j = player_box.join(gt, "gameId").join(names_, "personId")
    home = F.coalesce(F.col("teamId") == F.col("hometeamId"), F.lit(False))

    def pick(h, a):
        return F.when(home, F.col(h)).otherwise(F.col(a))

    return j.select(
        "firstName", "lastName", "personId", "gameId", "gameDate",
        pick("hometeamCity", "awayteamCity").alias("playerteamCity"),
        pick("hometeamName", "awayteamName").alias("playerteamName"),
        pick("awayteamCity", "hometeamCity").alias("opponentteamCity"),
        pick("awayteamName", "hometeamName").alias("opponentteamName"),
        F.coalesce(F.col("teamId") == F.col("winner"), F.lit(False)).cast("int").alias("win"),
        home.cast("int").alias("home"),
        "numMinutes", "points", *LINE_FIELDS, "plusMinusPoints")


def date_bounds(gt: DataFrame) -> DataFrame:
    """Earliest and latest game date; one row, NULLs when there are none."""
    return gt.agg(F.min("gameDate").alias("minDate"), F.max("gameDate").alias("maxDate"))


def _years_back(ts, years):
    # Subtracting whole years keeps month, day and time; 29 February becomes
    # 28 February in a common year.
    return ts - F.make_ym_interval(years.cast("int"), F.lit(0))


def slice_index(gt: DataFrame, years: int = 14) -> DataFrame:
    """Adds ``sliceIndex``: slice k holds rows with
    ``M - years*(k+1) < gameDate <= M - years*k`` for the newest date M.
    NULL dates get no slice. M is a scalar subquery, run once."""
    m = date_bounds(gt).select("maxDate").scalar()
    d = F.col("gameDate")
    approx = F.floor(F.months_between(m, d, False) / (12 * years)).cast("int")
    k = F.when(d <= _years_back(m, (approx + 1) * years), approx + 1) \
        .when(d > _years_back(m, approx * years), approx - 1).otherwise(approx)
    return gt.withColumn("sliceIndex", F.when(d.isNotNull(), k))


def date_slices(gt: DataFrame, years: int = 14) -> DataFrame:
    """One row per slice from the newest back to the one holding the oldest
    date, empty slices included, with the exclusive start, inclusive end
    and row count."""
    counts = slice_index(gt, years).filter(F.col("sliceIndex").isNotNull()) \
        .groupBy("sliceIndex").agg(F.count(F.lit(1)).alias("rowCount"))
    bounds = date_bounds(gt).filter(F.col("maxDate").isNotNull())
    oldest = F.floor(F.months_between("maxDate", "minDate", False) / (12 * years)).cast("int") + 1
    ks = bounds.select("maxDate", "minDate", F.explode(F.sequence(F.lit(0), oldest)).alias("sliceIndex"))
    ks = ks.filter(F.col("minDate") <= _years_back(F.col("maxDate"), F.col("sliceIndex") * years)) \
        .select("maxDate", "sliceIndex")
    return (ks.join(counts, "sliceIndex", "left")
            .select(F.col("sliceIndex").cast("int"),
                    _years_back(F.col("maxDate"), (F.col("sliceIndex") + 1) * years).alias("sliceStart"),
                    _years_back(F.col("maxDate"), F.col("sliceIndex") * years).alias("sliceEnd"),
                    F.coalesce("rowCount", F.lit(0)).alias("rowCount")))


def with_positions(df: DataFrame, order: list) -> DataFrame:
    """Adds ``position``, the 1-based place of each row in ``order``.

    A global row number over one window would pull every row into a single
    task. Instead the rows are range-partitioned and sorted once (and
    checkpointed, so both passes see the same order), each partition's row
    count is taken, and a row's position is its partition's offset plus its
    place inside the partition.
    """
    ordered = reliable_checkpoint(df.orderBy(*order).withColumn("_pid", F.spark_partition_id())
                                  .withColumn("_mid", F.monotonically_increasing_id()))
    offsets = (ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
               .withColumn("_offset", F.sum("_n").over(
                   Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
               .select("_pid", "_first", F.coalesce("_offset", F.lit(0)).alias("_offset")))
    return (ordered.join(F.broadcast(offsets), "_pid")
            .withColumn("position", F.col("_offset") + (F.col("_mid") - F.col("_first")) + 1)
            .drop("_pid", "_mid", "_first", "_offset"))


def newest_first_games(detailed: DataFrame) -> DataFrame:
    """Each row of the game view with its place in the newest-first export
    order (date descending with NULLs last, game id descending, then names)."""
    order = [F.col("gameDate").desc_nulls_last(), F.col("gameId").desc(),
             "hometeamCity", "hometeamName", "awayteamCity", "awayteamName"]
    return with_positions(detailed, order).select(
        "position", "gameId", "gameDate", "hometeamCity", "hometeamName", "awayteamCity", "awayteamName")


def table_page(players: DataFrame, offset: int = 100, size: int = 50) -> DataFrame:
    """One page of the players table in key order, as paged exports read it.
    A top-k sort: each task keeps only ``offset + size`` rows."""
    return players.orderBy("personId").offset(offset).limit(size).select(names(PLAYERS_COLUMNS))


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of each table, repeated rows included; empty gives 0."""
    parts = [df.agg(F.count(F.lit(1)).alias("rowCount")).select(F.lit(name).alias("tableName"), "rowCount")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


GAME_TEAMS_SQL = """
SELECT g.gameId, g.gameDate, g.hometeamId, g.awayteamId, g.homeScore, g.awayScore, g.winner,
       h.teamCity AS hometeamCity, h.teamName AS hometeamName, a.teamCity AS awayteamCity, a.teamName AS awayteamName
FROM games g
JOIN team_histories h ON h.teamId = g.hometeamId AND year(g.gameDate) BETWEEN h.yearFounded AND h.yearActiveTill
JOIN team_histories a ON a.teamId = g.awayteamId AND year(g.gameDate) BETWEEN a.yearFounded AND a.yearActiveTill
"""

DETAILED_GAMES_SQL = f"""
WITH gt AS ({GAME_TEAMS_SQL})
SELECT gt.gameId, gt.gameDate, hometeamCity, hometeamName, gt.hometeamId, awayteamCity, awayteamName, gt.awayteamId,
       gt.homeScore, gt.awayScore, gt.winner, g.arenaId, g.attendance, g.gameType, g.tournamentRound
FROM gt JOIN games g ON g.gameId = gt.gameId
"""

_LINE_SQL = ", ".join(f"t.{c}" for c in LINE_FIELDS)

DETAILED_TEAM_STATS_SQL = f"""
WITH gt AS ({GAME_TEAMS_SQL})
SELECT gt.gameId, gt.gameDate,
  CASE WHEN t.home THEN hometeamCity ELSE awayteamCity END AS teamCity,
  CASE WHEN t.home THEN hometeamName ELSE awayteamName END AS teamName, t.teamId,
  CASE WHEN t.home THEN awayteamCity ELSE hometeamCity END AS opponentTeamCity,
  CASE WHEN t.home THEN awayteamName ELSE hometeamName END AS opponentTeamName,
  CASE WHEN t.home THEN gt.awayteamId ELSE gt.hometeamId END AS opponentTeamId,
  t.home, t.win,
  CASE WHEN t.home THEN gt.homeScore ELSE gt.awayScore END AS teamScore,
  CASE WHEN t.home THEN gt.awayScore ELSE gt.homeScore END AS opponentScore,
  {_LINE_SQL}, t.plusMinusPoints, t.numMinutes, t.q1Points, t.q2Points, t.q3Points, t.q4Points,
  {", ".join(f"t.{c}" for c in CHART_FIELDS)}, t.timeoutsRemaining, t.seasonWins, t.seasonLosses, t.coachId
FROM gt JOIN team_box t ON t.gameId = gt.gameId
"""

DETAILED_PLAYER_STATS_SQL = f"""
WITH gt AS ({GAME_TEAMS_SQL})
SELECT p.firstName, p.lastName, t.personId, gt.gameId, gt.gameDate,
  CASE WHEN t.teamId = gt.hometeamId THEN hometeamCity ELSE awayteamCity END AS playerteamCity,
  CASE WHEN t.teamId = gt.hometeamId THEN hometeamName ELSE awayteamName END AS playerteamName,
  CASE WHEN t.teamId = gt.hometeamId THEN awayteamCity ELSE hometeamCity END AS opponentteamCity,
  CASE WHEN t.teamId = gt.hometeamId THEN awayteamName ELSE hometeamName END AS opponentteamName,
  CAST(CASE WHEN t.teamId = gt.winner THEN 1 ELSE 0 END AS INT) AS win,
  CAST(CASE WHEN t.teamId = gt.hometeamId THEN 1 ELSE 0 END AS INT) AS home,
  t.numMinutes, t.points, {_LINE_SQL}, t.plusMinusPoints
FROM gt JOIN player_box t ON t.gameId = gt.gameId JOIN players p ON p.personId = t.personId
"""

DATE_BOUNDS_SQL = f"""
WITH gt AS ({GAME_TEAMS_SQL})
SELECT min(gameDate) AS minDate, max(gameDate) AS maxDate FROM gt
"""

DATE_SLICES_SQL = f"""
WITH gt AS ({GAME_TEAMS_SQL}),
b AS (SELECT min(gameDate) AS lo, max(gameDate) AS hi FROM gt),
k AS (SELECT CAST(i AS INT) AS sliceIndex, hi - to_years(CAST(14 * (i + 1) AS INT)) AS sliceStart,
             hi - to_years(CAST(14 * i AS INT)) AS sliceEnd
      FROM b, range(0, 100) r(i) WHERE hi IS NOT NULL AND lo <= hi - to_years(CAST(14 * i AS INT)))
SELECT k.sliceIndex, k.sliceStart, k.sliceEnd, count(gt.gameId) AS rowCount
FROM k LEFT JOIN gt ON gt.gameDate > k.sliceStart AND gt.gameDate <= k.sliceEnd
GROUP BY k.sliceIndex, k.sliceStart, k.sliceEnd
"""

TABLE_PAGE_SQL = "SELECT * FROM players ORDER BY personId LIMIT 50 OFFSET 100"

TABLE_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS tableName, count(*) AS rowCount FROM {t}"
    for t in ["players", "player_info", "team_histories", "league_schedule", "arenas", "coaches"])
