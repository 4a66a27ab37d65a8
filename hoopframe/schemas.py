"""Column orders and types of the stored tables and published views."""

from __future__ import annotations

# The 20 box-score fields of a team or player line, in stored column order.
# Percentages are doubles, every other field is an int.
BOX_FIELDS = [
    "assists", "blocks", "fieldGoalsAttempted", "fieldGoalsMade", "fieldGoalsPercentage",
    "foulsPersonal", "freeThrowsAttempted", "freeThrowsMade", "freeThrowsPercentage",
    "numMinutes", "plusMinusPoints", "points", "reboundsDefensive", "reboundsOffensive",
    "reboundsTotal", "steals", "threePointersAttempted", "threePointersMade",
    "threePointersPercentage", "turnovers",
]
PERCENT_FIELDS = {"fieldGoalsPercentage", "freeThrowsPercentage", "threePointersPercentage"}

# The 17 box columns the published views list after the scores, in view order.
LINE_FIELDS = [
    "assists", "blocks", "steals", "fieldGoalsAttempted", "fieldGoalsMade",
    "fieldGoalsPercentage", "threePointersAttempted", "threePointersMade",
    "threePointersPercentage", "freeThrowsAttempted", "freeThrowsMade", "freeThrowsPercentage",
    "reboundsDefensive", "reboundsOffensive", "reboundsTotal", "foulsPersonal", "turnovers",
]

# The nine postgame chart figures of a team line.
CHART_FIELDS = [
    "benchPoints", "biggestLead", "biggestScoringRun", "leadChanges", "pointsFastBreak",
    "pointsFromTurnovers", "pointsInThePaint", "pointsSecondChance", "timesTied",
]

QUARTER_FIELDS = ["q1Points", "q2Points", "q3Points", "q4Points"]

PLAYERS_COLUMNS = [
    ("personId", "bigint"), ("firstName", "string"), ("lastName", "string"),
    ("birthDate", "date"), ("school", "string"), ("country", "string"), ("height", "int"),
    ("bodyWeight", "int"), ("guard", "boolean"), ("forward", "boolean"), ("center", "boolean"),
    ("draftYear", "int"), ("draftRound", "int"), ("draftNumber", "int"), ("dleague", "boolean"),
]

TEAMS_COLUMNS = [
    ("teamId", "bigint"), ("conference", "string"), ("division", "string"), ("isActive", "boolean"),
]

GAME_FACT_COLUMNS = [
    ("gameId", "bigint"), ("gameDate", "timestamp_ntz"), ("gameDuration", "decimal(6,3)"),
    ("hometeamId", "bigint"), ("awayteamId", "bigint"), ("homeScore", "int"),
    ("awayScore", "int"), ("winner", "bigint"), ("attendance", "int"),
]
GAMES_COLUMNS = GAME_FACT_COLUMNS + [
    ("arenaId", "bigint"), ("gameType", "string"), ("tournamentRound", "string"),
]


def _box_types() -> list[tuple[str, str]]:
    return [(f, "double" if f in PERCENT_FIELDS else "int") for f in BOX_FIELDS]


TEAM_LINE_COLUMNS = (
    [("teamId", "bigint"), ("gameId", "bigint"), ("home", "boolean"), ("win", "boolean")]
    + _box_types()
    + [(q, "int") for q in QUARTER_FIELDS]
    + [(c, "int") for c in CHART_FIELDS]
    + [("timeoutsRemaining", "int"), ("seasonWins", "int"), ("seasonLosses", "int")]
)
TEAM_BOX_COLUMNS = TEAM_LINE_COLUMNS + [("coachId", "bigint")]

PLAYER_BOX_COLUMNS = (
    [("personId", "bigint"), ("gameId", "bigint"), ("teamId", "bigint")] + _box_types()
)

# Stored text limits of the players table, in characters.
PLAYER_TEXT_LIMITS = {"firstName": 50, "lastName": 50, "country": 50, "school": 100}


def names(columns: list[tuple[str, str]]) -> list[str]:
    return [c for c, _ in columns]


def ddl(columns: list[tuple[str, str]]) -> str:
    """A Spark DDL schema string such as ``a bigint, b string``."""
    return ", ".join(f"{c} {t}" for c, t in columns)

# Landed page fetches, as the fetcher writes them.
GAME_PAGES_COLUMNS = [
    ("fetchId", "bigint"), ("gameId", "bigint"), ("attempt", "int"), ("status", "int"),
    ("fetchedAt", "timestamp"), ("url", "string"), ("html", "string"),
]
