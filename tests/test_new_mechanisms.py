"""Ratings, corrections, name matches and alarms against plain computations."""

from __future__ import annotations

import datetime as dt
import json
import random

import numpy as np
import pandas as pd
import pytest

from hoopframe.operators import corrections, names, strength
from hoopframe.streaming import alarms

PAGES = "fetchId long, gameId long, attempt int, status int, fetchedAt timestamp, url string, html string"
START = dt.datetime(2027, 1, 8, 3, tzinfo=dt.timezone.utc)


def page(fetch_id, game_id, minutes, game, status=200):
    body = json.dumps({"props": {"pageProps": {"game": game}}})
    return (fetch_id, game_id, 1, status, START + dt.timedelta(minutes=minutes), "", f'<script type="application/json">{body}</script>')


# ---- ratings: two separate groups, a chain, and teams that met often

def test_ratings_equal_a_direct_solution(spark):
    rng = random.Random(4)
    pairs = [(a, b) for a in range(12) for b in range(12) if a != b and rng.random() < 0.3]
    pairs += [(20 + i, 21 + i) for i in range(9)] + [(40, 41)] * 5
    rows = [(i, dt.datetime(2020, 11, 1 + i % 28), a, b, rng.randint(80, 120), rng.randint(80, 120)) for i, (a, b) in enumerate(pairs)]
    rows += [(900, dt.datetime(2021, 1, 1), 3, 3, 90, 80), (901, None, 1, 2, 90, 80), (902, dt.datetime(2021, 1, 1), 1, 2, None, 80)]
    games = spark.createDataFrame(
        rows, "gameId long, gameDate timestamp_ntz, hometeamId long, awayteamId long, homeScore int, awayScore int")
    got = {r.teamId: r for r in strength.schedule_adjusted_ratings(games).collect()}
    teams = sorted({t for p in pairs for t in p})
    at = {t: i for i, t in enumerate(teams)}
    matrix, margin = np.zeros((len(teams), len(teams))), np.zeros(len(teams))
    for _, _, a, b, x, y in rows[:len(pairs)]:
        for own, other, diff in ((a, b, x - y), (b, a, y - x)):
            matrix[at[own], at[own]] += 1
            matrix[at[own], at[other]] -= 1
            margin[at[own]] += diff
    want = np.linalg.pinv(matrix) @ margin
    assert set(got) == set(teams)
    for t in teams:
        assert got[t].rating == pytest.approx(want[at[t]], abs=0.005)
        assert got[t].avgMargin + got[t].scheduleStrength == pytest.approx(got[t].rating)
    assert strength.schedule_adjusted_ratings(games.filter("false")).collect() == []


# ---- corrections

def lines(**points):
    return [{"personId": int(p[1:]), "statistics": {"points": v, "minutes": "10:00"}} for p, v in points.items()]


def test_corrections_compare_with_the_latest_page_that_has_the_player(spark):
    def final(home, away=(), status=3):
        return {"gameStatus": status, "homeTeam": {"players": home}, "awayTeam": {"players": list(away)}}

    pages = spark.createDataFrame([
        page(1, 7, 0, final(lines(p1=10, p2=5))), page(2, 7, 30, final(lines(p1=11), lines(p3=1), status="3")),
        page(3, 7, 20, final(lines(p1=99), status=2)), page(4, 7, 200, final(lines(p1=11, p2=6))),
        page(5, 7, 300, final(lines(p1=12) + lines(p1=13))), page(6, 7, 400, final(lines(p1=12) + [{"personId": 2, "statistics": None}])),
        page(7, 8, 500, final(lines(p1=0))), page(8, 7, 1, final(lines(p1=50)), status=500),
        page(9, 7, 500, final([{"personId": 1, "statistics": {}}])),
    ], PAGES)
    got = sorted(tuple(r) for r in corrections.stat_corrections(pages).collect())
    assert got == [(7, 2, 1, "points", 10, 11, 0.5), (7, 4, 2, "points", 5, 6, pytest.approx(200 / 60)),
                   (7, 6, 1, "points", 11, 12, pytest.approx(400 / 60)), (7, 9, 1, "points", 12, None, pytest.approx(500 / 60))]


# ---- names

def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_all_near_names_are_found(spark):
    rng = random.Random(9)
    made = {"".join(rng.choices("ab č", k=rng.randint(1, 9))) for _ in range(250)} | {"a", "ab", "abcabcabcabc", "abcabcabcab"}
    left, right = sorted(made)[::2], sorted(made)[1::2] + ["a", "abcabcabcabcx"]
    frame = lambda forms: spark.createDataFrame([(f,) for f in forms], "form string").distinct()
    got = {(r.left, r.right): r.distance for r in names.near_names(frame(left), frame(right)).collect()}
    assert got == {(a, b): d for a in left for b in right if (d := edits(a, b)) <= 2} and len(got) > 300


def test_biographies_by_name(spark):
    seen = spark.createDataFrame([(1, "Nikola", "Jokić"), (2, "Ann", "Lee"), (3, " ", None), (4, "Bo", "Li")],
                                 "personId long, firstName string, familyName string")
    info = spark.createDataFrame([(4, "Ann", "Lee"), (5, "NIKOLA", " Jokic"), (5, "Nikolas", "Jokic"), (6, "Anne", "Leed"),
                                  (7, None, None), (8, "Zoe", "Lee")], "person_id long, first_name string, last_name string")
    got = sorted(tuple(r) for r in names.biography_name_matches(seen, info).collect())
    assert got == [(1, 5, 0), (2, 4, 0), (2, 6, 2)]


# ---- alarms, with files that arrive in another order than their pages were fetched

def landed(spark, path, name, rows, schema):
    frame = spark.createDataFrame(rows, schema).toPandas()
    if "fetchedAt" in frame:
        frame["fetchedAt"] = pd.to_datetime(frame["fetchedAt"]).dt.tz_localize("UTC")
    frame.astype({"attempt": "int32", "status": "int32"} if "status" in frame else {}).to_parquet(
        path / f"{name}.parquet", coerce_timestamps="us")


GAME = {"gameStatus": 3, "homeTeam": {"score": 1}, "awayTeam": {"score": 2}}


def test_overdue_games_over_restarts(spark, tmp_path):
    day = 24 * 60
    tables, out = tmp_path / "in", str(tmp_path / "out")
    tables.mkdir()
    schedule = [(1, dt.datetime(2027, 1, 7, 19)), (2, dt.datetime(2027, 1, 7, 19)), (2, dt.datetime(2027, 1, 7, 19)),
                (3, dt.datetime(2027, 1, 7, 19)), (3, dt.datetime(2027, 1, 9, 19)), (4, None)]
    landed(spark, tables, "league_schedule", schedule, "gameId long, gameDateTimeEst timestamp_ntz")
    landed(spark, tables, "game_pages-1", [page(1, 1, 0, GAME), page(2, 9, 3 * day, GAME, status=404)], PAGES)
    overdue = lambda: sorted((r.gameId, r.scheduledDate.day, r.deadline.day) for r in alarms.overdue_games(spark, str(tables), out).collect())
    assert overdue() == [(2, 7, 10), (3, 7, 10)]
    # A page that was in time lands late; one fetched before the second slot is none for it.
    landed(spark, tables, "game_pages-2", [page(3, 2, day, GAME), page(4, 3, 4 * day, GAME, status=500), page(5, 9, 5 * day, {})], PAGES)
    assert overdue() == [(3, 7, 10), (3, 9, 12)]
    assert overdue() == [(3, 7, 10), (3, 9, 12)]


def test_lead_changes_and_silence(spark, tmp_path):
    def live(fetch_id, minutes, home, away, status=2, game=5):
        return page(fetch_id, game, minutes, {"gameStatus": status, "homeTeam": {"score": home}, "awayTeam": {"score": away}})

    tables, out = tmp_path / "in", str(tmp_path / "out")
    tables.mkdir()
    landed(spark, tables, "game_pages-1", [live(1, 0, 0, 0), live(2, 10, 2, 0), live(5, 100, 9, 8)], PAGES)
    alerts = lambda: sorted((r.fetchId, r.alert) for r in alarms.lead_change_alerts(spark, str(tables), out).collect())
    assert alerts() == [(2, "silent")]
    landed(spark, tables, "game_pages-2", [live(3, 20, 2, 2), live(4, 25, 2, 5), live(6, 110, None, 8), live(7, 140, 9, 8, 3, game=6)], PAGES)
    assert alerts() == [(4, "lead_change"), (4, "silent"), (5, "lead_change"), (6, "silent")]
