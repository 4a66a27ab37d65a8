"""Data-quality checks over stored tables and parsed batches.

Every check is a set of joins and aggregates that returns the offending
rows (or counts), so it can gate a merge or feed a report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopframe.functions.cleaning import utc_day
from hoopframe.functions.seasons import season_of
from hoopframe.schemas import BOX_FIELDS, GAME_FACT_COLUMNS, names
from hoopframe.sources.pages import OK, OUTCOMES, classify_pages
from hoopframe.sources.tables import bounded_broadcast


def team_history_coverage(games: DataFrame, histories: DataFrame) -> DataFrame:
    """Game sides whose team has no name era, or several, in the game's
    year; the published views drop or repeat those games."""
    eras = bounded_broadcast(histories.select(
        F.col("teamId").alias("_tid"), "yearFounded", "yearActiveTill"))
    sides = F.array(F.struct(F.lit("home").alias("side"), F.col("hometeamId").alias("teamId")),
                    F.struct(F.lit("away").alias("side"), F.col("awayteamId").alias("teamId")))
    s = games.select("gameId", F.year("gameDate").alias("gameYear"), F.inline(sides))
    cond = (s["teamId"] == eras["_tid"]) & s["gameYear"].between(eras["yearFounded"], eras["yearActiveTill"])
    return (s.join(eras, cond, "left")
            .groupBy("gameId", "side", "teamId", "gameYear")
            .agg(F.count("_tid").alias("matches"))
            .filter(F.col("matches") != 1)
            .select("gameId", "side", "teamId", F.col("gameYear").cast("int"), "matches"))


TEAM_HISTORY_COVERAGE_SQL = """
WITH s AS (SELECT gameId, 'home' AS side, hometeamId AS teamId, CAST(year(gameDate) AS INT) AS gameYear FROM games
           UNION ALL SELECT gameId, 'away', awayteamId, CAST(year(gameDate) AS INT) FROM games)
SELECT s.gameId, s.side, s.teamId, s.gameYear, count(h.teamId) AS matches
FROM s LEFT JOIN team_histories h ON h.teamId = s.teamId AND s.gameYear BETWEEN h.yearFounded AND h.yearActiveTill
GROUP BY s.gameId, s.side, s.teamId, s.gameYear HAVING count(h.teamId) <> 1
"""


def franchise_era_gaps(histories: DataFrame, games: DataFrame) -> DataFrame:
    """Calendar years of each franchise's span covered by no name era, or by
    several; games in those years are dropped or repeated by the published
    views. The span runs from the first founding year to the last era end,
    an open (NULL) end counting as the year of the newest game, and never
    past that year. Only eras with both bounds cover a year."""
    last = games.agg(F.max(F.year("gameDate"))).first()[0]
    if last is None:
        return histories.sparkSession.createDataFrame([], "teamId bigint, year int, eras bigint")
    span = (histories.groupBy("teamId")
            .agg(F.min("yearFounded").alias("_lo"), F.max(F.coalesce("yearActiveTill", F.lit(1 << 30))).alias("_hi"))
            .withColumn("_hi", F.least("_hi", F.lit(last))).filter("_lo <= _hi")
            .select("teamId", F.explode(F.sequence("_lo", "_hi")).alias("year")))
    eras = bounded_broadcast(histories.filter(F.col("yearFounded").isNotNull() & F.col("yearActiveTill").isNotNull())
                             .select(F.col("teamId").alias("_tid"), "yearFounded", "yearActiveTill"))
    cond = (span["teamId"] == eras["_tid"]) & span["year"].between(eras["yearFounded"], eras["yearActiveTill"])
    return (span.join(eras, cond, "left").groupBy("teamId", "year").agg(F.count("_tid").alias("eras"))
            .filter(F.col("eras") != 1).select("teamId", F.col("year").cast("int"), "eras"))


FRANCHISE_ERA_GAPS_SQL = """
WITH last AS (SELECT max(year(gameDate)) AS y FROM games),
span AS (SELECT teamId, min(yearFounded) AS lo, max(coalesce(yearActiveTill, 1073741824)) AS hi
         FROM team_histories GROUP BY teamId),
years AS (SELECT teamId, unnest(range(lo, least(hi, (SELECT y FROM last)) + 1)) AS year FROM span)
SELECT y.teamId, CAST(y.year AS INT) AS year, count(h.teamId) AS eras
FROM years y LEFT JOIN team_histories h ON h.teamId = y.teamId AND h.yearActiveTill IS NOT NULL
  AND y.year BETWEEN h.yearFounded AND h.yearActiveTill
GROUP BY y.teamId, y.year HAVING count(h.teamId) <> 1
"""


def box_score_consistency(team_box: DataFrame, player_box: DataFrame) -> DataFrame:
    """Team lines whose points disagree with their players' points, or (for
    a regulation-length game) with their quarter points. Player lines are
    pre-aggregated per (game, team) before the join."""
    pp = player_box.groupBy("gameId", "teamId").agg(
        F.sum("points").alias("playerPoints"), F.count(F.lit(1)).alias("playerLines"))
    qsum = sum((F.col(f"q{i}Points").cast("bigint") for i in (2, 3, 4)), F.col("q1Points").cast("bigint"))
    t = team_box.select("gameId", "teamId", "points", "numMinutes", qsum.alias("quarterPoints")) \
        .join(pp, ["gameId", "teamId"], "left")
    bad = (F.col("playerPoints").isNull() | ~F.col("points").eqNullSafe(F.col("playerPoints"))
           | ((F.col("numMinutes") == 240) & F.col("quarterPoints").isNotNull()
              & ~F.col("quarterPoints").eqNullSafe(F.col("points"))))
    return t.filter(bad).select("gameId", "teamId", "points", "playerPoints",
                                F.coalesce("playerLines", F.lit(0)).alias("playerLines"), "quarterPoints")


BOX_SCORE_CONSISTENCY_SQL = """
WITH pp AS (SELECT gameId, teamId, CAST(sum(points) AS BIGINT) AS playerPoints, count(*) AS playerLines
            FROM player_box GROUP BY gameId, teamId),
t AS (SELECT t.gameId, t.teamId, t.points, t.numMinutes,
             CAST(t.q1Points AS BIGINT) + t.q2Points + t.q3Points + t.q4Points AS quarterPoints,
             pp.playerPoints, coalesce(pp.playerLines, 0) AS playerLines
      FROM team_box t LEFT JOIN pp ON pp.gameId = t.gameId AND pp.teamId = t.teamId)
SELECT gameId, teamId, points, playerPoints, playerLines, quarterPoints FROM t
WHERE playerPoints IS NULL OR points IS DISTINCT FROM playerPoints
   OR (numMinutes = 240 AND quarterPoints IS NOT NULL AND quarterPoints IS DISTINCT FROM points)
"""

# Counting rules for a player line, by name.
_COUNTS = ["fieldGoalsMade", "fieldGoalsAttempted", "threePointersMade", "threePointersAttempted",
           "freeThrowsMade", "freeThrowsAttempted", "reboundsTotal", "reboundsOffensive",
           "reboundsDefensive", "points"]


def _sanity_rules() -> dict[str, object]:
    def c(name):  # sums of large counts don't fit an int
        return F.col(name).cast("bigint")

    return {
        "fg_made_gt_att": c("fieldGoalsMade") > c("fieldGoalsAttempted"),
        "three_made_gt_att": c("threePointersMade") > c("threePointersAttempted"),
        "ft_made_gt_att": c("freeThrowsMade") > c("freeThrowsAttempted"),
        "three_gt_fg": c("threePointersMade") > c("fieldGoalsMade"),
        "rebound_sum": c("reboundsTotal") != c("reboundsOffensive") + c("reboundsDefensive"),
        "points_sum": c("points") != 2 * c("fieldGoalsMade") + c("threePointersMade") + c("freeThrowsMade"),
        "negative": F.greatest(*[F.coalesce((c(x) < 0), F.lit(False)) for x in _COUNTS]),
    }


def stat_sanity_violations(player_box: DataFrame) -> DataFrame:
    """One row per (player line, broken counting rule). A rule with a NULL
    operand is not checked."""
    broken = F.filter(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name))
                                for name, cond in _sanity_rules().items()]), lambda x: x.isNotNull())
    return player_box.select("personId", "gameId", F.explode(broken).alias("rule"))


STAT_SANITY_VIOLATIONS_SQL = """
SELECT personId, gameId, 'fg_made_gt_att' AS rule FROM player_box WHERE fieldGoalsMade > fieldGoalsAttempted
UNION ALL SELECT personId, gameId, 'three_made_gt_att' FROM player_box WHERE threePointersMade > threePointersAttempted
UNION ALL SELECT personId, gameId, 'ft_made_gt_att' FROM player_box WHERE freeThrowsMade > freeThrowsAttempted
UNION ALL SELECT personId, gameId, 'three_gt_fg' FROM player_box WHERE threePointersMade > fieldGoalsMade
UNION ALL SELECT personId, gameId, 'rebound_sum' FROM player_box WHERE reboundsTotal <> reboundsOffensive + reboundsDefensive
UNION ALL SELECT personId, gameId, 'points_sum' FROM player_box
  WHERE points <> 2 * fieldGoalsMade + threePointersMade + freeThrowsMade
UNION ALL SELECT personId, gameId, 'negative' FROM player_box
  WHERE fieldGoalsMade < 0 OR fieldGoalsAttempted < 0 OR threePointersMade < 0 OR threePointersAttempted < 0
     OR freeThrowsMade < 0 OR freeThrowsAttempted < 0 OR reboundsTotal < 0 OR reboundsOffensive < 0
     OR reboundsDefensive < 0 OR points < 0
"""

# Foreign-key style references between the stored tables, by name.
RELATIONS = [
    ("player_box.personId->players", "player_box", "personId", "players", "personId"),
    ("player_box.gameId->games", "player_box", "gameId", "games", "gameId"),
    ("team_box.gameId->games", "team_box", "gameId", "games", "gameId"),
    ("games.hometeamId->teams", "games", "hometeamId", "teams", "teamId"),
    ("games.awayteamId->teams", "games", "awayteamId", "teams", "teamId"),
    ("team_box.coachId->coaches", "team_box", "coachId", "coaches", "coachId"),
    ("games.arenaId->arenas", "games", "arenaId", "arenas", "arenaId"),
]


def orphan_references(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows pointing at ids missing from the referenced table, per relation;
    NULL ids are not orphans. Rows are counted per id before the join, so an
    id that very many rows share takes part as one row."""
    parts = []
    for name, left, lcol, right, rcol in RELATIONS:
        ids = tables[right].select(F.col(rcol).alias("_id")).distinct()
        per_id = (tables[left].select(F.col(lcol).alias("_id")).filter(F.col("_id").isNotNull())
                  .groupBy("_id").agg(F.count(F.lit(1)).alias("_n")).join(ids, "_id", "left_anti"))
        parts.append(per_id.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("orphanRows"),
                                F.count(F.lit(1)).alias("orphanIds"))
                     .select(F.lit(name).alias("relation"), "orphanRows", "orphanIds"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


ORPHAN_REFERENCES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS relation, count(*) AS orphanRows, count(DISTINCT l.{lcol}) AS orphanIds "
    f"FROM {left} l WHERE l.{lcol} IS NOT NULL AND l.{lcol} NOT IN (SELECT {rcol} FROM {right} WHERE {rcol} IS NOT NULL)"
    for name, left, lcol, right, rcol in RELATIONS)


def team_line_pairing(games: DataFrame, team_box: DataFrame) -> DataFrame:
    """Games without exactly one home and one away line matching their two
    teams, and lines of games that are not stored."""
    g = games.select("gameId", "hometeamId", "awayteamId", F.lit(True).alias("_in"))
    lines = (team_box.select("gameId", "teamId", "home").join(g, "gameId", "left")
             .groupBy("gameId")
             .agg(F.count(F.lit(1)).alias("lines"),
                  F.count_if(F.col("home") & (F.col("teamId") == F.col("hometeamId"))).alias("_h"),
                  F.count_if(~F.col("home") & (F.col("teamId") == F.col("awayteamId"))).alias("_a"),
                  F.max(F.coalesce("_in", F.lit(False))).alias("inGames"))
             .select("gameId", "lines", (F.col("_h") == 1).alias("homeOk"), (F.col("_a") == 1).alias("awayOk"),
                     "inGames"))
    bare = g.join(team_box.select("gameId"), "gameId", "left_anti").select(
        "gameId", F.lit(0).cast("bigint").alias("lines"), F.lit(False).alias("homeOk"),
        F.lit(False).alias("awayOk"), F.lit(True).alias("inGames"))
    both = lines.unionByName(bare)
    return both.filter((F.col("lines") != 2) | ~F.col("homeOk") | ~F.col("awayOk"))


TEAM_LINE_PAIRING_SQL = """
WITH ids AS (SELECT gameId FROM games UNION SELECT gameId FROM team_box),
agg AS (
  SELECT i.gameId, count(t.teamId) AS lines,
         count(*) FILTER (WHERE t.home AND t.teamId = g.hometeamId) = 1 AS homeOk,
         count(*) FILTER (WHERE NOT t.home AND t.teamId = g.awayteamId) = 1 AS awayOk,
         bool_or(g.gameId IS NOT NULL) AS inGames
  FROM ids i LEFT JOIN games g ON g.gameId = i.gameId LEFT JOIN team_box t ON t.gameId = i.gameId
  GROUP BY i.gameId)
SELECT gameId, lines, homeOk, awayOk, coalesce(inGames, false) AS inGames FROM agg
WHERE lines <> 2 OR NOT homeOk OR NOT awayOk
"""


def game_fact_drift(games: DataFrame, facts: DataFrame) -> DataFrame:
    """Stored games whose loaded columns differ from the newest page's facts
    (NULL against a value differs); the changed column names, sorted."""
    loaded = names(GAME_FACT_COLUMNS)[1:]
    f = facts.select("gameId", *[F.col(c).alias(f"_new_{c}") for c in loaded])
    j = games.select("gameId", *loaded).join(f, "gameId")
    changed = F.array_sort(F.filter(
        F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_new_{c}")), F.lit(c)) for c in loaded]),
        lambda x: x.isNotNull()))
    return j.select("gameId", changed.alias("changed")).filter(F.size("changed") > 0)


def box_score_drift(player_box: DataFrame, batch: DataFrame) -> DataFrame:
    """Per game in both the store and the batch: stored and new line counts
    and how many keys the batch would add, change or leave untouched.
    Identical repeated batch rows count once."""
    keys = ["personId", "gameId"]
    cols = ["teamId", *BOX_FIELDS]
    src = batch.select(*keys, *cols).distinct()
    src_games = src.select("gameId").distinct()
    stored = player_box.select(*keys, *cols).join(src_games, "gameId", "left_semi")
    s = stored.select(*keys, F.struct(*cols).alias("_old"))
    n = src.select(*keys, F.struct(*cols).alias("_new"))
    j = s.join(n, keys, "full_outer")
    per_key = (j.groupBy(*keys)
               .agg(F.max(F.col("_old").isNotNull()).alias("_s"),
                    F.count("_new").alias("_rows"),
                    F.max(F.col("_old").isNotNull() & F.col("_new").isNotNull()
                          & ~F.col("_old").eqNullSafe(F.col("_new"))).alias("_chg")))
    per_game = (per_key.groupBy("gameId")
                .agg(F.count_if("_s").alias("storedLines"), F.sum("_rows").alias("newLines"),
                     F.count_if(~F.col("_s") & (F.col("_rows") > 0)).alias("added"),
                     F.count_if(F.col("_s") & F.col("_chg")).alias("changed"),
                     F.count_if(F.col("_s") & (F.col("_rows") == 0)).alias("kept")))
    return per_game.filter((F.col("storedLines") > 0) & (F.col("newLines") > 0)).select(
        "gameId", "storedLines", F.col("newLines").cast("bigint"), "added", "changed", "kept")


def fetch_run_report(pages: DataFrame) -> DataFrame:
    """One row per nightly run (UTC calendar day of the fetch): pages landed,
    outcomes by kind, games touched and games left without a usable page.
    Pages are first reduced per (day, game), so no distinct is needed."""
    c = classify_pages(pages.select("fetchId", "gameId", "fetchedAt", "status", "html")) \
        .withColumn("runDate", utc_day("fetchedAt"))
    per_game = c.groupBy("runDate", "gameId").agg(
        F.count(F.lit(1)).alias("_pages"),
        *[F.count_if(F.col("outcome") == o).alias(f"_{o}") for o in OUTCOMES])
    label = {"ok": "ok", "bad_status": "badStatus", "no_script": "noScript", "bad_json": "badJson",
             "no_game": "noGame"}
    return per_game.groupBy("runDate").agg(
        F.sum("_pages").alias("pages"),
        *[F.sum(f"_{o}").alias(label[o]) for o in OUTCOMES],
        F.count(F.lit(1)).alias("games"),
        F.count_if(F.col(f"_{OK}") == 0).alias("gamesWithoutUsable"))


def _column_counts(name: str, table: DataFrame, games: DataFrame) -> DataFrame:
    ids = {"gameId", "teamId", "personId", "coachId"}
    columns = [c for c, kind in table.dtypes if kind in ("int", "double") and c not in ids]
    dated = games.filter("gameDate IS NOT NULL").select("gameId", season_of("gameDate").alias("season"))
    filled = {c: F.col(c).isNotNull() & ~F.isnan(c) for c in columns}
    counts = table.join(dated, "gameId").groupBy("season").agg(
        F.count("*").alias("rowCount"), *[F.count_if(filled[c]).alias(f"{c}_filled") for c in columns],
        *[F.count_if(filled[c] & (F.col(c) != 0)).alias(f"{c}_nonZero") for c in columns])
    rows = F.array(*[F.struct(F.lit(c).alias("columnName"), F.col(f"{c}_filled").alias("filled"),
                              F.col(f"{c}_nonZero").alias("nonZero")) for c in columns])
    return counts.select(F.lit(name).alias("tableName"), "season", "rowCount", F.inline(rows)).select(
        "tableName", "columnName", "season", "rowCount", "filled", "nonZero")


def stat_coverage_by_season(team_box: DataFrame, player_box: DataFrame, games: DataFrame) -> DataFrame:
    """How many values of each box figure are filled, and how many are not
    zero, per season: from which season on a figure was recorded.

    All columns are counted in one pass over a table and become rows after
    that. NaN counts as no value."""
    return _column_counts("team_box", team_box, games).unionAll(_column_counts("player_box", player_box, games))


def _coverage_sql(table: str) -> str:
    return f"""
SELECT '{table}' AS tableName, columnName, season, count(*) AS rowCount,
       count(*) FILTER (WHERE value IS NOT NULL AND NOT isnan(value)) AS filled,
       count(*) FILTER (WHERE value <> 0 AND NOT isnan(value)) AS nonZero
FROM (SELECT CAST(CASE WHEN month(gameDate) >= 7 THEN year(gameDate) ELSE year(gameDate) - 1 END AS INT) AS season,
             CAST(COLUMNS(t.* EXCLUDE (gameId, teamId, {'coachId, home, win' if table == 'team_box' else 'personId'})) AS DOUBLE)
      FROM {table} t JOIN games g ON g.gameId = t.gameId WHERE gameDate IS NOT NULL) x
UNPIVOT INCLUDE NULLS (value FOR columnName IN (COLUMNS(* EXCLUDE (season))))
GROUP BY columnName, season"""


STAT_COVERAGE_BY_SEASON_SQL = f"{_coverage_sql('team_box')} UNION ALL {_coverage_sql('player_box')}"
