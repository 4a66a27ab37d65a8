"""Names that are equal or nearly so."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopframe.functions.cleaning import fold_accents
from hoopframe.session import reliable_checkpoint

#: Single-character edits between two names at most.
MAX_EDITS = 2


def name_form(first: Column | str, last: Column | str) -> Column:
    """Both parts without accents, in lower case, with single spaces."""
    joined = F.concat_ws(" ", F.coalesce(fold_accents(first), F.lit("")), F.coalesce(fold_accents(last), F.lit("")))
    return F.trim(F.regexp_replace(F.lower(joined), r"(?U)\s+", " "))


def _pieces(form: str, edits: int) -> Column:
    """The ``edits`` + 1 pieces of a name, with its length and their places."""
    n, parts = F.length(form), edits + 1
    cut = [F.floor(n * i / parts).cast("int") for i in range(parts + 1)]
    return F.array(*[F.struct(n.alias("length"), F.lit(i).alias("place"), F.substring(F.col(form), cut[i] + 1, cut[i + 1] - cut[i]).alias("piece"))
                     for i in range(parts)])


def _probes(form: str, edits: int) -> Column:
    """Where a name could have a piece of another that is near: for each length
    in reach, the text at each piece's place, moved by up to ``edits``."""
    n, parts = F.length(form), edits + 1

    def at(length: Column, place: int, shift: int) -> Column:
        start, end = (F.floor(length * i / parts).cast("int") for i in (place, place + 1))
        inside = (start + shift >= 0) & (end + shift <= n)
        return F.when(inside, F.struct(length.alias("length"), F.lit(place).alias("place"),
                                       F.substring(F.col(form), start + shift + 1, end - start).alias("piece")))

    found = F.array(*[at(n + more, place, shift) for more in range(-edits, edits + 1) for place in range(parts)
                      for shift in range(-edits, edits + 1)])
    return F.array_distinct(F.array_compact(found))


def near_names(left: DataFrame, right: DataFrame, edits: int = MAX_EDITS) -> DataFrame:
    """All pairs of the names in ``left`` and ``right`` (one column ``form``,
    distinct, not empty) within ``edits`` edits: ``left``, ``right``, ``distance``.

    A name cut into ``edits`` + 1 pieces keeps one of them whole in every name
    that is near, so pairs meet by piece and place, and no near pair is missed.
    Only these pairs are compared in full."""
    pieces = right.select(F.col("form").alias("right"), F.inline(_pieces("form", edits)))
    probes = left.select(F.col("form").alias("left"), F.inline(_probes("form", edits)))
    pairs = probes.join(pieces, ["length", "place", "piece"]).select("left", "right").distinct()
    return pairs.withColumn("distance", F.levenshtein("left", "right", edits)).filter("distance >= 0")


def biography_name_matches(first_seen: DataFrame, info: DataFrame) -> DataFrame:
    """Biographies that may belong to players whose id the lookup doesn't have,
    because the names are the same up to two edits.

    ``first_seen`` is the output of ``flatten.first_seen_players``. Each name is
    compared once, however many players or biographies have it."""
    players = reliable_checkpoint(
        first_seen.join(info.select(F.col("person_id").alias("personId")), "personId", "left_anti")
        .select("personId", name_form("firstName", "familyName").alias("form")).filter("form <> ''"), "player-names")
    candidates = reliable_checkpoint(
        info.select(F.col("person_id").alias("candidateId"), name_form("first_name", "last_name").alias("form"))
        .filter("form <> ''").distinct(), "biography-names")
    near = near_names(players.select("form").distinct(), candidates.select("form").distinct())
    return (
        near.join(players.withColumnRenamed("form", "left"), "left").join(candidates.withColumnRenamed("form", "right"), "right")
        .groupBy("personId", "candidateId").agg(F.min("distance").alias("distance")))
