"""Who starts, who plays with whom, and how players are linked by teams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopframe.functions.cleaning import player_minutes
from hoopframe.functions.json_fields import jdouble, jint
from hoopframe.functions.seasons import season_of
from hoopframe.operators import flatten as FL
from hoopframe.operators.corrections import FINAL
from hoopframe.session import new_output_dir, reliable_checkpoint

#: Players count as a lineup after this many games together.
LEAST_GAMES = 10
LARGEST_GROUP = 5


def player_starts(docs: DataFrame) -> DataFrame:
    """Per player and season: games started, games off the bench, and the mean
    points of either kind, from the newest page of every finished game.

    A player who is listed several times in a game with different figures is
    left out of that game."""
    finished = docs.filter(jint("doc", "$.gameStatus") == FINAL).select(
        "gameId", season_of(FL.game_time(F.col("doc"))).alias("season"), F.explode(FL.players_of("doc")).alias("entry"))
    entry = F.col("entry")
    stats = finished.filter("season IS NOT NULL").select(
        "gameId", "season", FL.person_id(entry).alias("personId"),
        F.coalesce(jdouble(entry, "$.starter") == 1, F.lit(False)).alias("started"),
        FL.stats_text(entry, "$.statistics").alias("_stats"))
    line = F.struct("started", F.col("_stats.points").try_cast("double").try_cast("int").alias("points"),
                    player_minutes(F.col("_stats.minutes")).alias("minutes"))
    games = (
        stats.filter("personId IS NOT NULL").select("gameId", "season", "personId", line.alias("line"))
        .groupBy("gameId", "season", "personId").agg(F.min("line").alias("line"), F.max("line").alias("other"))
        .filter(F.col("line").eqNullSafe(F.col("other"))).select("personId", "season", "line.*")
        .filter("started OR minutes > 0"))
    return games.groupBy("personId", "season").agg(
        F.count_if("started").alias("starts"), F.count_if(~F.col("started")).alias("benchGames"),
        F.avg(F.when(F.col("started"), F.col("points"))).alias("pointsPerStart"),
        F.avg(F.when(~F.col("started"), F.col("points"))).alias("pointsPerBenchGame"))


def _often_together(seen: DataFrame) -> DataFrame:
    """Groups in ``seen`` (``players, gameId, teamId``) with enough games."""
    return reliable_checkpoint(
        seen.groupBy("players").agg(F.count_distinct("gameId").alias("games")).filter(F.col("games") >= LEAST_GAMES), "lineups")


def frequent_lineups(player_box: DataFrame) -> DataFrame:
    """Every group of two to five players who were together in at least
    ``LEAST_GAMES`` games, with the number of those games.

    Groups grow by one player at a time. Only groups that are frequent
    themselves grow, as no larger group has more games than its parts, and two
    of them join only if they differ in their last player."""
    sides = ["gameId", "teamId"]
    seen = player_box.filter("numMinutes > 0 AND teamId IS NOT NULL").select(
        *sides, F.array("personId").alias("players")).distinct()
    found = []
    often = _often_together(seen)
    for size in range(2, LARGEST_GROUP + 1):
        kept = reliable_checkpoint(
            seen.join(often.select("players"), "players", "left_semi").select(
                *sides, F.slice("players", 1, size - 2).alias("first"), F.element_at("players", -1).alias("last")), "together")
        pairs = kept.join(kept.withColumnRenamed("last", "next"), [*sides, "first"]).filter(F.col("last") < F.col("next"))
        seen = pairs.select(*sides, F.concat("first", F.array("last", "next")).alias("players"))
        often = _often_together(seen)
        found.append(often)
    every = found[0]
    for more in found[1:]:
        every = every.unionByName(more)
    return every


def teammate_distance(player_box: DataFrame, games: DataFrame) -> DataFrame:
    """How many teammate links lead from the player with the most games to
    every other player; NULL where no chain of links does. Teammates played for
    the same team in the same season.

    The search spreads from players to their teams and on to those teams'
    players, so teammates never form pairs. Each pass writes the players that it
    reaches to a partition of its own, and the search ends when there are none.
    Distances within a team differ by one at most, so no team is visited more
    than twice."""
    spark = player_box.sparkSession
    dated = games.filter("gameDate IS NOT NULL").select("gameId", season_of("gameDate").alias("season"))
    rows = player_box.filter("teamId IS NOT NULL").select("personId", "gameId", "teamId").join(dated, "gameId")
    members = reliable_checkpoint(
        rows.groupBy("personId", "teamId", "season").agg(F.count("*").alias("rows")), "team-members")
    players = members.groupBy("personId").agg(F.sum("rows").alias("rows"))
    newest = players.orderBy(F.desc("rows"), "personId").limit(1).select("personId")

    out, distance = new_output_dir(spark, "teammates"), 0
    while True:
        written = f"{out}/distance={distance}"
        newest.write.parquet(written)
        newest = spark.read.schema("personId bigint").parquet(written)
        reached = spark.read.schema("personId bigint, distance int").parquet(out)
        if newest.isEmpty():
            break
        teams = members.join(newest, "personId", "left_semi").select("teamId", "season").distinct()
        newest = (members.join(teams, ["teamId", "season"], "left_semi").select("personId").distinct()
                  .join(reached, "personId", "left_anti"))
        distance += 1
    return players.select("personId").join(reached, "personId", "left")
