"""How box scores change between the final pages of a game."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopframe.functions.json_fields import jint
from hoopframe.operators import flatten as FL
from hoopframe.operators.sequences import fetch_hour, with_previous
from hoopframe.schemas import BOX_FIELDS, PERCENT_FIELDS
from hoopframe.session import reliable_checkpoint
from hoopframe.sources.pages import OK, parsed_pages

#: ``gameStatus`` of a game that is over.
FINAL = 3
FIGURES = [f for f in BOX_FIELDS if f not in PERCENT_FIELDS and f != "numMinutes"]


def final_pages(parsed: DataFrame) -> DataFrame:
    """The usable ones of ``parsed_pages`` that show a game after its end."""
    return parsed.filter((F.col("outcome") == OK) & (jint("doc", "$.gameStatus") == FINAL))


def player_figures(pages: DataFrame) -> DataFrame:
    """One row per page and player with statistics: ``gameId, fetchId,
    fetchedAt, personId, figures``. A page that lists a player several times
    with different figures says nothing about that player."""
    entry = F.col("entry")
    figures = F.struct(*[FL.stats_text(entry, "$.statistics")[f].try_cast("double").try_cast("int").alias(f) for f in FIGURES])
    listed = pages.select("gameId", "fetchId", "fetchedAt", F.explode(FL.players_of("doc")).alias("entry"))
    known = listed.filter(F.try_variant_get(entry, "$.statistics", "map<string,variant>").isNotNull()).select(
        "gameId", "fetchId", "fetchedAt", FL.person_id(entry).alias("personId"), figures.alias("figures"))
    return (
        known.filter("personId IS NOT NULL").groupBy("gameId", "fetchId", "fetchedAt", "personId")
        .agg(F.min("figures").alias("figures"), F.max("figures").alias("_other"))
        .filter(F.col("figures").eqNullSafe(F.col("_other"))).drop("_other"))


def stat_corrections(pages: DataFrame) -> DataFrame:
    """Every player figure that differs from the one on the game's latest
    earlier final page with that player, and how long after the game's first
    final page it came."""
    final = final_pages(parsed_pages(pages))
    lines = reliable_checkpoint(player_figures(final), "player-figures")
    seen = with_previous(lines, ["gameId", "personId"], ["fetchedAt", "fetchId"], fetch_hour(), F.col("figures"), "old")
    changes = F.filter(
        F.array(*[F.struct(F.lit(f).alias("stat"), F.col(f"old.{f}").alias("oldValue"), F.col(f"figures.{f}").alias("newValue"))
                  for f in FIGURES]),
        lambda c: ~c.oldValue.eqNullSafe(c.newValue))
    changed = seen.filter("old IS NOT NULL").select("gameId", "fetchId", "fetchedAt", "personId", F.inline(changes))
    first = final.groupBy("gameId").agg(F.min("fetchedAt").alias("first"))
    hours = (F.unix_micros("fetchedAt") - F.unix_micros("first")) / 3_600_000_000
    return changed.join(first, "gameId").select(
        "gameId", "fetchId", "personId", "stat", "oldValue", "newValue", hours.alias("hoursSinceFirst"))
