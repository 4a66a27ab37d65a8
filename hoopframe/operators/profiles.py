"""The player dimension: cleaning raw biographies and building one profile
per player seen in the box scores.

A biography is used only when the lookup holds exactly one row for the
player and its height is usable; otherwise names and position come from the
player's first roster entry and every other attribute is NULL. Lookup rows
are counted per id before the join, so duplicates can never fan it out.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopframe.functions.cleaning import (
    blank_to_null, draft_value, fold_accents, height_inches, height_valid, position_flags, yes_flag,
)
from hoopframe.schemas import PLAYER_TEXT_LIMITS, PLAYERS_COLUMNS, names

_INFO_COLUMNS = [
    "first_name", "last_name", "birthdate", "school", "country", "height", "weight", "position",
    "draft_year", "draft_round", "draft_number", "dleague_flag",
]


def _clean_bio(prefix: str = "") -> list[tuple[str, object]]:
    def c(n):
        return F.col(f"{prefix}{n}")

    guard, forward, center = position_flags(c("position"))
    return [
        ("firstName", fold_accents(c("first_name"))),
        ("lastName", fold_accents(c("last_name"))),
        ("birthDate", blank_to_null(c("birthdate")).try_cast("date")),
        ("school", blank_to_null(c("school"))),
        ("country", blank_to_null(c("country"))),
        ("height", height_inches(c("height"))),
        ("bodyWeight", blank_to_null(c("weight")).try_cast("int")),
        ("guard", guard), ("forward", forward), ("center", center),
        ("draftYear", draft_value(c("draft_year"))),
        ("draftRound", draft_value(c("draft_round"))),
        ("draftNumber", draft_value(c("draft_number"))),
        ("dleague", yes_flag(c("dleague_flag"))),
    ]


def clean_player_info(info: DataFrame) -> DataFrame:
    """Every raw biography row cleaned as a matched profile would be, plus
    ``heightValid`` (false for hyphenated heights that are not F-I)."""
    cols = [col.alias(name) for name, col in _clean_bio()]
    return info.select(F.col("person_id"), *cols, height_valid("height").alias("heightValid"))


def usable_biographies(info: DataFrame) -> DataFrame:
    """One row per ``person_id``: ``rows`` (lookup rows for it), ``usable``
    (exactly one row with a usable height) and that row in ``bio``."""
    row = F.struct(*[F.col(c) for c in _INFO_COLUMNS])
    return (info.groupBy("person_id")
            .agg(F.count(F.lit(1)).alias("rows"), F.any_value(row).alias("bio"))
            .withColumn("usable", (F.col("rows") == 1) & height_valid(F.col("bio.height"))))


def player_profiles(first_seen: DataFrame, info: DataFrame) -> DataFrame:
    """One cleaned biography per player seen in the documents.

    ``first_seen`` is the output of ``flatten.first_seen_players``."""
    bios = usable_biographies(info).filter("usable").select(F.col("person_id").alias("personId"), "bio")
    j = first_seen.join(bios, "personId", "left")
    matched = F.col("bio").isNotNull()
    bio = dict(_clean_bio("bio."))
    fallback_guard, fallback_forward, fallback_center = position_flags("position")
    fallback = {
        "firstName": fold_accents("firstName"), "lastName": fold_accents("familyName"),
        "guard": fallback_guard, "forward": fallback_forward, "center": fallback_center,
    }
    cols = []
    for name, typ in PLAYERS_COLUMNS[1:]:
        other = fallback.get(name, F.lit(None).cast(typ))
        cols.append(F.when(matched, bio[name]).otherwise(other).alias(name))
    return j.select("personId", *cols)


def player_match_split(first_seen: DataFrame, info: DataFrame) -> DataFrame:
    """Whether each seen player's profile came from the lookup."""
    usable = usable_biographies(info).filter("usable").select(F.col("person_id").alias("personId"),
                                                              F.lit(True).alias("_u"))
    return first_seen.select("personId").join(usable, "personId", "left") \
        .select("personId", F.coalesce("_u", F.lit(False)).alias("matched"))


def duplicate_biographies(info: DataFrame) -> DataFrame:
    """Player ids with two or more lookup rows, and whether they conflict.
    Distinct rows are counted by grouping on every column (NULLs equal)."""
    per_row = info.groupBy(*info.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (per_row.groupBy("person_id")
            .agg(F.sum("_n").alias("rowCount"), F.count(F.lit(1)).alias("distinctRows"))
            .filter(F.col("rowCount") >= 2)
            .withColumn("conflicting", F.col("distinctRows") > 1))


def profile_length_rejects(profiles: DataFrame) -> DataFrame:
    """Profile text longer than the stored column allows, one row per
    (player, column); such players are kept out of the players merge."""
    checks = F.array(*[
        F.struct(F.lit(c).alias("column"), F.char_length(c).alias("length"), F.lit(n).alias("_limit"))
        for c, n in PLAYER_TEXT_LIMITS.items()])
    return (profiles.select("personId", F.inline(checks))
            .filter(F.col("length") > F.col("_limit"))
            .select("personId", "column", F.col("length").cast("int")))


def mergeable_profiles(profiles: DataFrame) -> DataFrame:
    """Profiles without length rejects, ready for the players merge."""
    fits = [F.coalesce(F.char_length(c) <= n, F.lit(True)) for c, n in PLAYER_TEXT_LIMITS.items()]
    return profiles.filter(reduce(Column.__and__, fits)).select(names(PLAYERS_COLUMNS))


DUPLICATE_BIOGRAPHIES_SQL = """
WITH d AS (SELECT person_id, count(*) AS n FROM (SELECT DISTINCT * FROM player_info) GROUP BY person_id)
SELECT i.person_id, count(*) AS rowCount, any_value(d.n) AS distinctRows, any_value(d.n) > 1 AS conflicting
FROM player_info i JOIN d USING (person_id) GROUP BY i.person_id HAVING count(*) >= 2
"""
