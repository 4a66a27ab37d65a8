"""Whole merged tables against a merge in plain Python of the stored rows and
the batches, which have brute-force tests of their own."""

from __future__ import annotations

from collections import defaultdict

import pytest

from hoopframe import jobs
from hoopframe.plans import refresh
from tests.test_pages_brute_force import _sorted

MERGES = {
    "games": (refresh.upsert_games, jobs.game_facts, ["gameId"], ["arenaId", "gameType", "tournamentRound"]),
    "team_box": (refresh.upsert_team_stats, jobs.team_box_scores, ["teamId", "gameId"], ["coachId"]),
    "player_box": (refresh.upsert_player_stats, jobs.player_box_scores, ["personId", "gameId"], []),
    "players": (refresh.upsert_players, jobs.player_profiles, ["personId"], []),
}


def _by_key(frame, columns, keys):
    found = defaultdict(list)
    for r in frame.collect():
        row = r.asDict()
        found[tuple(row[k] for k in keys)].append({c: row.get(c) for c in columns})
    return found


@pytest.mark.parametrize("table", MERGES)
def test_upserts(spark, sf001, table):
    merge, batch_of, keys, keep = MERGES[table]
    merged = merge(spark, sf001)
    stored = _by_key(spark.read.parquet(f"{sf001}/{table}.parquet"), merged.columns, keys)
    batch = _by_key(batch_of(spark, sf001), merged.columns, keys)
    if table == "players":
        for r in jobs.profile_length_rejects(spark, sf001).collect():
            batch.pop((r.personId,), None)
    for key, rows in batch.items():
        if None not in key and all(r == rows[0] for r in rows):
            before = stored[key] or [dict.fromkeys(keep)]
            stored[key] = [rows[0] | {c: before[0][c] for c in keep}]
    want = [tuple(r.values()) for rows in stored.values() for r in rows]
    assert _sorted(map(tuple, merged.collect())) == _sorted(want)


def test_new_teams(spark, sf001):
    merged = refresh.insert_new_teams(spark, sf001)
    stored = [tuple(r[c] for c in merged.columns) for r in spark.read.parquet(f"{sf001}/teams.parquet").collect()]
    at = merged.columns.index("teamId")
    known = {r[at] for r in stored}
    new = {r.teamId for r in jobs.distinct_teams(spark, sf001).collect()} - known
    want = stored + [tuple(i if c == "teamId" else None for c in merged.columns) for i in new]
    assert _sorted(map(tuple, merged.collect())) == _sorted(want)
