"""Flattening game documents into game, team-line and player-line batches.

Input is the frame of ``sources.pages.latest_usable_docs``: one row per game
with its document as a VARIANT in ``doc``. Every function here is a narrow
projection or an explode of that frame; none of them shuffles, except
``distinct_teams`` and ``first_seen_players``, whose keys are tiny.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopframe.functions.cleaning import (
    game_duration, player_minutes, side_win, team_minutes, winner_id, zero_to_null,
)
from hoopframe.functions.json_fields import jarray, jint, jlong, jtext
from hoopframe.schemas import (
    BOX_FIELDS, CHART_FIELDS, GAME_FACT_COLUMNS, PERCENT_FIELDS, PLAYER_BOX_COLUMNS,
    TEAM_LINE_COLUMNS, names,
)

SIDES = {"home": "homeTeam", "away": "awayTeam"}


def _game_id(doc: Column) -> Column:
    # Page ids carry a zero prefix ("0022600002"); the number drops it.
    return jlong(doc, "$.gameId")


def game_time(doc: Column) -> Column:
    """The start of a document's game, as Eastern wall-clock time."""
    # gameEt is Eastern wall-clock time; a trailing Z is not a zone here.
    t = F.regexp_replace(jtext(doc, "$.gameEt"), r"[Zz]$", "")
    return t.try_cast("timestamp_ntz")


def fact_columns(d: Column) -> list[Column]:
    """The game-fact columns read from a document column ``d``."""
    home_id, away_id = jlong(d, "$.homeTeam.teamId"), jlong(d, "$.awayTeam.teamId")
    home_score, away_score = jint(d, "$.homeTeam.score"), jint(d, "$.awayTeam.score")
    return [
        _game_id(d).alias("gameId"),
        game_time(d).alias("gameDate"),
        game_duration(jtext(d, "$.homeTeam.statistics.minutes"), jtext(d, "$.duration")).alias("gameDuration"),
        home_id.alias("hometeamId"), away_id.alias("awayteamId"),
        home_score.alias("homeScore"), away_score.alias("awayScore"),
        winner_id(home_id, away_id, home_score, away_score).alias("winner"),
        zero_to_null(jint(d, "$.attendance")).alias("attendance"),
    ]


def _with_facts(docs: DataFrame) -> DataFrame:
    return docs.select("fetchId", *fact_columns(F.col("doc")))


_REQUIRED_FACTS = ["gameId", "hometeamId", "awayteamId", "homeScore", "awayScore"]


def facts_complete() -> Column:
    """True for a fact row that has an id, both team ids and both scores."""
    ok = F.lit(True)
    for c in _REQUIRED_FACTS:
        ok = ok & F.col(c).isNotNull()
    return ok


def game_facts(docs: DataFrame) -> DataFrame:
    """One row per game: id, Eastern start time, duration in minutes, team
    ids, scores, winner (the away team on a tie) and attendance (0 becomes
    NULL). Games lacking an id, a team id or a score go to
    ``game_fact_rejects``."""
    return _with_facts(docs).filter(facts_complete()).select(names(GAME_FACT_COLUMNS))


def game_fact_rejects(docs: DataFrame) -> DataFrame:
    """Games whose document lacks a required field, with the missing ones."""
    f = _with_facts(docs)
    missing = F.filter(
        F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in _REQUIRED_FACTS]),
        lambda x: x.isNotNull())
    return f.select("fetchId", "gameId", missing.alias("missing")).filter(F.size("missing") > 0)


# The statistics object read in one pass as text fields, converted after.
_STAT_TEXT = "struct<" + ", ".join(
    f"{f}: string" for f in [*[b for b in BOX_FIELDS if b != "numMinutes"], "minutes"]) + ">"


def stats_text(v: Column, path: str) -> Column:
    """The statistics object at ``path`` as a struct of text fields (one
    traversal of the document instead of one per field); NULL fields when
    the object or a key is missing."""
    return F.try_variant_get(v, path, _STAT_TEXT)


def _box(st: Column, minutes_rule) -> list[Column]:
    """Box columns from a ``stats_text`` struct: integers truncated toward
    zero, percentages as doubles, minutes by ``minutes_rule``."""
    out = []
    for f in BOX_FIELDS:
        if f == "numMinutes":
            out.append(minutes_rule(st["minutes"]).alias(f))
        elif f in PERCENT_FIELDS:
            out.append(st[f].try_cast("double").alias(f))
        else:
            out.append(st[f].try_cast("double").try_cast("int").alias(f))
    return out


def _quarter(periods: Column, n: int) -> Column:
    # The last entry for period n wins; overtime periods are ignored.
    hits = F.filter(periods, lambda p: jint(p, "$.period") == n)
    return jint(F.try_element_at(hits, F.lit(-1)), "$.score")


def team_box_scores(docs: DataFrame) -> DataFrame:
    """Two team lines per game, home then away: box score (team minutes are
    not divided by five), quarter points, postgame chart figures, timeouts
    and season record. Games without an id or a side's team id are left out."""
    docs = docs.select("doc", *[stats_text(F.col("doc"), f"$.{key}.statistics").alias(f"_st_{side}")
                                for side, key in SIDES.items()])
    d = F.col("doc")
    sides = []
    for side, key in SIDES.items():
        other = SIDES["away" if side == "home" else "home"]
        own_score, other_score = jint(d, f"$.{key}.score"), jint(d, f"$.{other}.score")
        periods = jarray(d, f"$.{key}.periods")
        sides.append(F.struct(
            jlong(d, f"$.{key}.teamId").alias("teamId"),
            _game_id(d).alias("gameId"),
            F.lit(side == "home").alias("home"),
            side_win(own_score, other_score).alias("win"),
            *_box(F.col(f"_st_{side}"), team_minutes),
            *[_quarter(periods, n).alias(f"q{n}Points") for n in range(1, 5)],
            *[jint(d, f"$.postgameCharts.{key}.statistics.{c}").alias(c) for c in CHART_FIELDS],
            jint(d, f"$.{key}.timeoutsRemaining").alias("timeoutsRemaining"),
            jint(d, f"$.{key}.teamWins").alias("seasonWins"),
            jint(d, f"$.{key}.teamLosses").alias("seasonLosses"),
        ))
    return (docs.select(F.inline(F.array(*sides)))
            .filter(F.col("gameId").isNotNull() & F.col("teamId").isNotNull())
            .select(names(TEAM_LINE_COLUMNS)))


def roster_entries(docs: DataFrame) -> DataFrame:
    """Every player entry of both sides, in roster order, duplicates kept:
    ``gameId, side, rosterIndex, teamId, entry`` (the entry as VARIANT)."""
    d = F.col("doc")
    sides = F.array(*[
        F.struct(F.lit(side).alias("side"), jlong(d, f"$.{key}.teamId").alias("teamId"),
                 jarray(d, f"$.{key}.players").alias("players"))
        for side, key in SIDES.items()])
    return (docs.select(_game_id(d).alias("gameId"), F.inline(sides))
            .select("gameId", "side", "teamId", F.posexplode("players").alias("rosterIndex", "entry")))


def _person_id(entry: Column) -> tuple[Column, Column]:
    """The person id as text, and as a number when it is a JSON integer or
    text of digits. ``7.0`` and ``1e3`` are neither."""
    raw = jtext(entry, "$.personId")
    kind = F.schema_of_variant(F.try_variant_get(entry, "$.personId", "variant"))
    valid = (kind == "BIGINT") | kind.startswith("STRING") & raw.rlike(r"^[0-9]+$")
    return raw, F.when(valid, raw.try_cast("bigint"))


def person_id(entry: Column) -> Column:
    """A roster entry's person id; NULL if the entry can't be loaded."""
    return _person_id(entry)[1]


def players_of(doc: Column | str) -> Column:
    """The roster entries of both sides of a document in one array."""
    return F.concat(*[F.coalesce(jarray(doc, f"$.{key}.players"), F.array().cast("array<variant>"))
                      for key in SIDES.values()])


def roster_union(docs: DataFrame) -> DataFrame:
    """One row per roster entry of both sides (union all, order kept), with
    the person id as a number when it is an integer or digit text."""
    e = F.col("entry")
    _, pid = _person_id(e)
    return roster_entries(docs).select(
        "gameId", "side", F.col("rosterIndex").cast("int").alias("rosterIndex"),
        pid.alias("personId"),
        jtext(e, "$.firstName").alias("firstName"), jtext(e, "$.familyName").alias("familyName"),
        jtext(e, "$.position").alias("position"))


def player_box_scores(docs: DataFrame) -> DataFrame:
    """One line per listed player with a usable person id: the side's team id
    and the player's box score. A player without statistics keeps NULLs.
    Minutes are whole minutes of ``MM:SS`` or bare ``MM`` text."""
    e = F.col("entry")
    _, pid = _person_id(e)
    return (roster_entries(docs)
            .select(pid.alias("personId"), "gameId", "teamId", stats_text(e, "$.statistics").alias("_st"))
            .select("personId", "gameId", "teamId", *_box(F.col("_st"), player_minutes))
            .filter(F.col("personId").isNotNull())
            .select(names(PLAYER_BOX_COLUMNS)))


def player_rejects(docs: DataFrame) -> DataFrame:
    """Roster entries whose person id is missing, null or not an integer;
    the rest of the game still loads."""
    e = F.col("entry")
    raw, pid = _person_id(e)
    return (roster_entries(docs)
            .select("gameId", "side", F.col("rosterIndex").cast("int").alias("rosterIndex"),
                    raw.alias("rawPersonId"), pid.alias("_pid"))
            .filter(F.col("_pid").isNull())
            .select("gameId", "side", "rosterIndex", "rawPersonId", F.lit("bad_person_id").alias("reason")))


def player_rejects_by_game(docs: DataFrame) -> DataFrame:
    """Per game document: roster entries on both sides and how many of them
    cannot be loaded for a bad person id, to watch page quality night by
    night. Games whose entries all load are listed with zero rejects."""
    _, pid = _person_id(F.col("entry"))
    entries = roster_entries(docs).select("gameId", pid.isNull().alias("_bad"))
    return entries.groupBy("gameId").agg(
        F.count(F.lit(1)).alias("entries"), F.count_if("_bad").alias("rejected"))


def null_key_rejects(docs: DataFrame) -> DataFrame:
    """Rows of the games, team and player batches that lack part of their key
    and so are kept out of the merges: per page and table, their number and
    the missing parts. Other rows of the same page are merged."""
    d = F.col("doc")
    game = F.when(_game_id(d).isNull(), F.lit("gameId"))
    sides = [F.struct(F.lit("team_box").alias("tableName"), F.array(
        game, F.when(jlong(d, f"$.{key}.teamId").isNull(), F.lit("teamId"))).alias("missing")) for key in SIDES.values()]
    whole = docs.select("fetchId", "gameId", F.inline(F.array(
        F.struct(F.lit("games").alias("tableName"), F.array(game).alias("missing")), *sides)))
    entries = docs.select("fetchId", "gameId", game.alias("_game"), F.explode(players_of(d)).alias("entry")).select(
        "fetchId", "gameId", F.lit("player_box").alias("tableName"),
        F.array("_game", F.when(_person_id(F.col("entry"))[1].isNull(), F.lit("personId"))).alias("missing"))
    lacking = whole.unionByName(entries).withColumn("missing", F.array_compact("missing")).filter(F.size("missing") > 0)
    return lacking.groupBy("fetchId", "tableName", "gameId").agg(
        F.count(F.lit(1)).alias("rejectedRows"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("missing")))).alias("missingKeys"))


def distinct_teams(docs: DataFrame) -> DataFrame:
    """Distinct team ids seen on either side of the documents."""
    d = F.col("doc")
    ids = F.array(jlong(d, "$.homeTeam.teamId"), jlong(d, "$.awayTeam.teamId"))
    return (docs.select(F.explode(ids).alias("teamId"))
            .filter(F.col("teamId").isNotNull()).distinct())


def first_seen_players(roster: DataFrame) -> DataFrame:
    """Each player's first roster row: by game id, home before away, then
    roster position. That row drives the player's profile.

    Written as a min over a struct whose fields are the sort keys, so the
    pick is a hash aggregate with map-side combine rather than a window
    sort over every appearance of a player."""
    first = F.min(F.struct(
        "gameId", (F.col("side") != "home").alias("_away"), "rosterIndex",
        "side", "firstName", "familyName", "position"))
    return (roster.filter(F.col("personId").isNotNull())
            .groupBy("personId").agg(first.alias("f"))
            .select("personId", "f.gameId", "f.side", "f.rosterIndex",
                    "f.firstName", "f.familyName", "f.position"))


