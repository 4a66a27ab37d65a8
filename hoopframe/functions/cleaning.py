"""Cleaning rules for raw biography, box-score and game text.

Each function maps columns to a column so that it can be used in any
``select``. Only ``fold_accents`` leaves the JVM (Unicode decomposition has no
built-in Spark function); it runs as an Arrow-batched pandas UDF.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Empty or only white space, Unicode spaces (tab, no-break space) included.
_BLANK = r"(?U)^\s*$"


def blank_to_null(c: Column | str) -> Column:
    """Empty and all-white-space text becomes NULL; other text is kept as
    is, without trimming."""
    c = _col(c)
    return F.when(~c.rlike(_BLANK), c)


def _make_fold_udf():
    # Built on first use and defined locally, so the function travels to the
    # Python workers by value and they need no copy of this package.
    def fold(values: pd.Series) -> pd.Series:
        import unicodedata as ud

        def one(text: str) -> str:
            return "".join(ch for ch in ud.normalize("NFD", text) if not ud.combining(ch))

        return values.map(one, na_action="ignore")

    return F.pandas_udf(fold, StringType())


_FOLD_UDF = []


def _fold_udf(c: Column) -> Column:
    if not _FOLD_UDF:
        _FOLD_UDF.append(_make_fold_udf())
    return _FOLD_UDF[0](c)


def fold_accents(c: Column | str) -> Column:
    """Blank to NULL, then canonical decomposition with combining marks
    removed: ``Jokić`` -> ``Jokic``. Letters that are not composed with a
    mark (``ø``, ``Đ``, ``ß``) stay."""
    return _fold_udf(blank_to_null(c))


def draft_value(c: Column | str) -> Column:
    """``undrafted`` in any case becomes -1, other text its integer value."""
    b = blank_to_null(c)
    return F.when(F.lower(b) == "undrafted", F.lit(-1)).otherwise(b.try_cast("int")).cast("int")


def _height_parts(c: Column | str) -> tuple[Column, Column, Column, Column]:
    b = blank_to_null(c)
    parts = F.split(b, "-", -1)
    two = F.size(parts) == 2
    feet = F.when(two, F.get(parts, 0).try_cast("int"))
    inches = F.when(two, F.get(parts, 1).try_cast("int"))
    return b, b.contains("-"), feet, inches


def height_inches(c: Column | str) -> Column:
    """``feet-inches`` text to inches (``6-9`` -> 81); NULL otherwise."""
    _, _, feet, inches = _height_parts(c)
    return (feet * 12 + inches).cast("int")


def height_valid(c: Column | str) -> Column:
    """False when the text has a hyphen but is not ``F-I`` with both parts
    integers (``6-x``, ``6-``); such a biography is not used."""
    b, hyphen, feet, inches = _height_parts(c)
    return F.when(b.isNull() | ~hyphen, F.lit(True)).otherwise(feet.isNotNull() & inches.isNotNull())


def position_flags(c: Column | str) -> tuple[Column, Column, Column]:
    """guard, forward and center: whether the position text contains each word,
    ignoring case; all NULL for blank text."""
    low = F.lower(blank_to_null(c))
    return low.contains("guard"), low.contains("forward"), low.contains("center")


def yes_flag(c: Column | str) -> Column:
    """True only for exactly ``Y``; NULL gives false."""
    return _col(c).eqNullSafe(F.lit("Y"))


def clock_minutes(c: Column | str) -> Column:
    """Minutes of a team or game clock text: the integer before the colon of
    text with exactly one colon (``240:00`` -> 240), or the number between
    ``T`` and ``M`` of ISO text (``PT48.5M`` -> 48.5); anything else,
    ``PT30S`` included, is NULL."""
    c = _col(c)
    one_colon = F.size(F.split(c, ":", -1)) == 2
    clock = F.when(one_colon, F.split_part(c, F.lit(":"), F.lit(1)).try_cast("int"))
    iso = F.when(c.startswith("PT") & c.contains("M"),
                 F.regexp_extract(c, r"^PT(.*?)M", 1).try_cast("double"))
    return F.coalesce(clock.cast("double"), iso)


def team_minutes(c: Column | str) -> Column:
    """``clock_minutes`` without the fraction."""
    return clock_minutes(c).try_cast("int")


def game_duration(team_minutes_text: Column | str, duration_text: Column | str) -> Column:
    """Game length in minutes as ``decimal(6,3)``: the home team's minutes, or
    the game's duration when those are missing or empty. Team minutes of 120
    or more cover five players, so they are divided by 5."""
    m = _col(team_minutes_text)
    text = F.when(m.isNull() | (m == ""), _col(duration_text)).otherwise(m)
    mins = clock_minutes(text)
    return F.when(mins >= 120, mins / 5).otherwise(mins).try_cast("decimal(6,3)")


def player_minutes(c: Column | str) -> Column:
    """Whole minutes a player was on court: ``MM:SS`` (or ``MM:SS:..``) gives
    MM, bare digits give their value; seconds never round up. Empty, ISO and
    other text give NULL."""
    c = _col(c)
    clock = F.regexp_extract(c, r"^([0-9]+):[0-9]+(:.*)?$", 1)
    bare = F.when(c.rlike(r"^[0-9]+$"), c)
    return F.coalesce(F.when(clock != "", clock), bare).try_cast("int")


def zero_to_null(c: Column | str) -> Column:
    """Attendance of 0 means not recorded."""
    return F.nullif(_col(c), F.lit(0))


def game_id_number(c: Column | str) -> Column:
    """Zero-prefixed page id text (``0022400123``) to the stored number."""
    return _col(c).try_cast("bigint")


def game_id_text(c: Column | str) -> Column:
    """Stored number to the page id text, by a literal ``00`` prefix."""
    return F.concat(F.lit("00"), _col(c).cast("string"))


def winner_id(home_id: Column, away_id: Column, home_score: Column, away_score: Column) -> Column:
    """The home team when it scored more, else the away team (ties included)."""
    return F.when(home_score > away_score, home_id).otherwise(away_id)


def side_win(own_score: Column, other_score: Column) -> Column:
    """True when the side scored more, false when less, NULL on a tie."""
    return F.when(own_score > other_score, F.lit(True)).when(own_score < other_score, F.lit(False))


def utc_day(instant: Column | str) -> Column:
    """The UTC calendar date of an instant, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(instant)) / F.lit(86_400_000_000)).cast("int"))
