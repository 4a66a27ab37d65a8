"""Starts, lineups, teammate links and forecasts against plain computations."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from hoopframe import jobs
from hoopframe.operators import forecasts, lineups, strength
from hoopframe.sources.pages import latest_usable_docs
from tests.test_new_mechanisms import PAGES, page


def test_starts_and_bench_games(spark):
    def entry(person, starter, points, minutes):
        return {"personId": person, "starter": starter, "statistics": {"points": points, "minutes": minutes}}

    def game(home, away=(), status=3, date="2026-11-02T19:00:00Z"):
        return {"gameStatus": status, "gameEt": date, "homeTeam": {"players": home}, "awayTeam": {"players": list(away)}}

    pages = spark.createDataFrame([
        page(1, 1, 0, game([entry(1, "1", 10, "30:00"), entry(2, "0", 4, "12:00")], [entry(3, 1, None, "")])),
        page(2, 2, 0, game([entry(1, 0, 20, "30:00"), entry(2, 0, 9, "00:00")], [entry("x", 1, 5, "9:00")])),
        page(3, 3, 0, game([entry(1, 1, 13, "30:00"), entry(1, 1, 13, "30:00"), entry(2, 1, 7, "1:00"), entry(2, 1, 8, "1:00")], status="3")),
        page(4, 4, 0, game([entry(1, 1, 99, "30:00")])), page(5, 4, 9, game([entry(1, 1, 99, "30:00")], status=2)),
        page(6, 5, 0, game([entry(1, 1, 99, "30:00")], date=None)),
        page(7, 6, 0, game([entry(1, None, 3, "5:00")], date="2026-06-30T19:00:00Z")),
    ], PAGES)
    got = sorted(tuple(r) for r in lineups.player_starts(latest_usable_docs(pages)).collect())
    assert got == [(1, 2025, 0, 1, None, 3.0), (1, 2026, 2, 1, 11.5, 20.0), (2, 2026, 0, 1, None, 4.0), (3, 2026, 1, 0, None, None)]


def lineups_by_counting(rows):
    sides, games = defaultdict(set), defaultdict(set)
    for person, game, team, minutes in rows:
        if team is not None and (minutes or 0) > 0:
            sides[game, team].add(person)
    for (game, _), people in sides.items():
        for size in range(2, 6):
            for group in combinations(sorted(people), size):
                games[group].add(game)
    return {group: len(at) for group, at in games.items() if len(at) >= 10}


def test_lineups_equal_a_full_count(spark):
    rng = random.Random(3)
    rows = [(p, g, g % 2 if p < 9 else 2, rng.choice([None, 0, 5, 5, 5, 5, 5, 5])) for g in range(40) for p in range(12)]
    rows += [(p, g, 7, 5) for g in range(9) for p in (1, 2)]  # both also play for a second team in one game
    rows += [(50, g, None, 5) for g in range(20)] + rows[:30]
    box = spark.createDataFrame(rows, "personId long, gameId long, teamId long, numMinutes int")
    want = lineups_by_counting(rows)
    got = lineups.frequent_lineups(box).collect()
    assert {tuple(r.players): r.games for r in got} == want and len(got) == len(want)
    assert {len(g) for g in want} == {2, 3, 4, 5}


@pytest.mark.parametrize("where", ["sf0001", "odd_dir"])
def test_lineups_of_stored_games(spark, request, where):
    tables = request.getfixturevalue(where)
    rows = [tuple(r) for r in spark.read.parquet(f"{tables}/player_box.parquet").select("personId", "gameId", "teamId", "numMinutes").collect()]
    assert {tuple(r.players): r.games for r in jobs.frequent_lineups(spark, tables).collect()} == lineups_by_counting(rows)


def test_teammate_links_equal_a_plain_search(spark):
    rng = random.Random(8)
    games = [(g, dt.datetime(2000 + g, 11, 1)) for g in range(30)] + [(99, None)]
    rows = [(p, p + i, 1) for p in range(14) for i in (0, 1)]  # a chain: each player meets only the next one
    rows += [(100 + p, rng.randrange(30), 2 + rng.randrange(8)) for p in range(40) for _ in range(2)]
    rows += [(0, 0, 1)] * 4 + [(200, 3, None), (201, 99, 1), (0, 5, 3)]
    got = lineups.teammate_distance(spark.createDataFrame(rows, "personId long, gameId long, teamId long"),
                                    spark.createDataFrame(games, "gameId long, gameDate timestamp_ntz")).collect()
    teams, people = defaultdict(set), defaultdict(set)
    for person, game, team in rows:
        if team is not None and game != 99:
            teams[game, team].add(person)
            people[person].add((game, team))
    want, edge = {0: 0}, [0]
    while edge:
        near = {q for p in edge for t in people[p] for q in teams[t]} - set(want)
        want.update({q: want[edge[0]] + 1 for q in near})
        edge = sorted(near)
    assert {r.personId: r.distance for r in got} == {p: want.get(p) for p in people} and len(got) == len(people)
    assert max(want.values()) >= 10 and len(want) < len(people)


def log_loss(label, chance):
    return -np.mean(np.where(label, np.log(chance), np.log(1 - chance)))


def test_forecasts_beat_plain_ones_and_know_no_results(spark):
    rng = random.Random(1)
    skill = [rng.gauss(0, 6) for _ in range(12)]
    rows = []
    for season in range(16):
        for day in range(60):
            for home, away in zip(*[iter(rng.sample(range(12), 12))] * 2):
                margin = round(rng.gauss(skill[home] - skill[away] + 3, 11)) or 1
                rows.append((len(rows), dt.datetime(2000 + season, 10, 1) + dt.timedelta(days=2 * day), home, away, 100 + margin, 100))
    schema = "gameId long, gameDate timestamp_ntz, hometeamId long, awayteamId long, homeScore int, awayScore int"
    games = spark.createDataFrame(rows, schema)
    got = {r.gameId: r for r in forecasts.game_forecasts(games).collect()}
    examples = strength.pregame_features(games).toPandas()
    known, scored = examples[examples.season < 2006], examples[examples.season >= 2006]
    assert set(got) == set(scored.gameId) and {r.season for r in got.values()} == set(range(2006, 2016))
    chance = np.array([got[g].homeWinProbability for g in scored.gameId])
    won = scored.homeWin.astype(bool).to_numpy()
    assert log_loss(won, chance) < log_loss(won, known.homeWin.astype(bool).mean()) - 0.02

    # The last day's results change no forecast.
    last = max(r[1] for r in rows)
    other = [(*r[:4], 1, 200) if r[1] == last else r for r in rows]
    again = {r.gameId: r.homeWinProbability for r in forecasts.game_forecasts(spark.createDataFrame(other, schema)).collect()}
    assert all(math.isclose(again[g], got[g].homeWinProbability, abs_tol=1e-9) for g in got)
    few = games.filter("gameDate < '2005-07-01'")
    assert forecasts.game_forecasts(few).collect() == []
    one_sided = forecasts.game_forecasts(games.withColumn("homeScore", games.awayScore - 1)).collect()
    assert all(0 < r.homeWinProbability < 1 for r in one_sided) and len(one_sided) == len(got)


def test_projection_equals_all_possible_endings(spark):
    first = 22600000
    games = spark.createDataFrame(
        [(first + i, h, a, x, y) for i, (h, a, x, y) in enumerate([(1, 2, 9, 5), (3, 1, 5, 9), (2, 3, 7, 7), (4, 5, 8, 3), (2, 2, 8, 3)])]
        + [(first - 1, 1, 9, 5, 4), (first + 20, 1, 2, None, None)],
        "gameId long, hometeamId long, awayteamId long, homeScore int, awayScore int")
    left = [(1, 2), (2, 3), (3, 1), (4, 5), (5, 1), (2, 4), (6, 3)]
    schedule = [(first + 20 + i, h, a) for i, (h, a) in enumerate(left)]
    schedule += [schedule[2], (first, 1, 2), (first + 50, 1, 2), (first + 50, 2, 1), (first + 51, 1, None), (first + 52, 3, 3), (first + 100000, 7, 8)]
    teams = {1: "East", 2: "East", 3: "East", 4: None, 5: "West"}
    got = {r.teamId: r for r in forecasts.season_projection(
        games, spark.createDataFrame(schedule, "gameId long, hometeamId long, awayteamId long"),
        spark.createDataFrame(list(teams.items()), "teamId long, conference string")).collect()}
    wins, losses = Counter({1: 2, 4: 1}), Counter({2: 1, 3: 1, 5: 1})
    strength = {t: (wins[t] + 1) / (wins[t] + losses[t] + 2) for t in range(1, 7)}
    chance = [strength[h] * (1 - strength[a]) / (strength[h] * (1 - strength[a]) + strength[a] * (1 - strength[h])) for h, a in left]
    expected, places = Counter(), Counter()
    for ending in range(2 ** len(left)):
        total, p = Counter(wins), 1.0
        for i, (h, a) in enumerate(left):
            won = ending >> i & 1
            total[h if won else a] += 1
            p *= chance[i] if won else 1 - chance[i]
        for group in ((1, 2, 3), (4, 6), (5,)):
            best = [t for t in group if total[t] == max(total[x] for x in group)]
            for t in best:
                places[t] += p / len(best)
        for t in range(1, 7):
            expected[t] += p * total[t]
    assert set(got) == set(range(1, 7))
    for t, r in got.items():
        assert (r.wins, r.losses, r.remaining, r.conference) == (wins[t], losses[t], sum(t in g for g in left), teams.get(t))
        assert r.expectedWins == pytest.approx(expected[t]) and r.firstPlaceChance == pytest.approx(places[t], abs=0.01)
    none = forecasts.season_projection(games.limit(0), spark.createDataFrame([], "gameId long, hometeamId long, awayteamId long"),
                                       spark.createDataFrame(list(teams.items()), "teamId long, conference string"))
    assert none.collect() == []
