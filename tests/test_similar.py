"""Similar seasons against a comparison of all pairs."""

from __future__ import annotations

import datetime as dt
import random
import time
from itertools import count

import numpy as np
import pytest

from hoopframe import jobs
from hoopframe.operators import similar


def check(profiles, got):
    """``got`` must hold the true nearest distances, one row per rank."""
    rows = {}
    for r in got:
        rows.setdefault((r.personId, r.season), []).append(r)
    at = {(p.personId, p.season): i for i, p in enumerate(profiles)}
    vectors, persons = np.array([p.vector for p in profiles]), np.array([p.personId for p in profiles])
    for (person, season), i in at.items():
        distance = np.sqrt(((vectors - vectors[i]) ** 2).sum(axis=1))
        want = np.sort(distance[persons != person])[:10]
        mine = sorted(rows.pop((person, season), []), key=lambda r: r.rank)
        assert [r.rank for r in mine] == list(range(1, len(want) + 1))
        assert [r.distance for r in mine] == pytest.approx(list(want), abs=1e-9)
        assert len({(r.similarPersonId, r.similarSeason) for r in mine}) == len(mine)
        for r in mine:
            assert r.similarPersonId != person
            assert r.distance == pytest.approx(distance[at[r.similarPersonId, r.similarSeason]], abs=1e-9)
    assert not rows


def test_nearest_seasons_are_exact(spark, monkeypatch):
    monkeypatch.setattr(similar, "BOX_SIZE", 40)
    rng = random.Random(6)
    games = [(g, dt.datetime(2000 + g, 11, 1)) for g in range(14)]
    rows = [(p, g, 20, *[rng.randint(0, 30 if p % 3 else 4) for _ in range(5)], 7) for p in range(60) for g in range(rng.randint(1, 14))]
    rows += [(100 + p, g, 20, 0, 0, 0, 0, 0, 7) for p in range(14) for g in range(13)]  # many equal profiles
    rows += [(200, 1, 20, None, 1, 1, 1, 1, 7), (201, 1, 0, 1, 1, 1, 1, 1, 7)]
    box = spark.createDataFrame(rows, "personId long, gameId long, numMinutes int, " + ", ".join(f"{f} int" for f in similar.FIGURES))
    days = spark.createDataFrame(games, "gameId long, gameDate timestamp_ntz")
    check(similar.season_profiles(box, days).collect(), similar.similar_player_seasons(box, days).collect())
    few = box.filter("personId IN (1, 2) AND gameId = 0")
    assert len(similar.similar_player_seasons(few, days).collect()) == 2
    assert similar.similar_player_seasons(few.filter("false"), days).collect() == []


def test_only_boxes_in_reach_are_visited():
    rng = np.random.default_rng(2)
    points, numbers = rng.integers(0, 40, (3000, 6)).astype(float), count()
    tree = similar.box_tree(np.unique(points, axis=0), 50, numbers)
    own, boxes = similar.own_boxes(tree, points), next(numbers)
    assert set(own) == set(range(boxes))
    reach = rng.uniform(0, 12, 200)
    visited = set(zip(*(x.tolist() for x in similar.boxes_within(tree, points[:200], reach))))
    apart = np.sqrt(((points[:200, None] - points) ** 2).sum(axis=2))
    assert visited >= {(i, own[j]) for i, j in zip(*np.nonzero(apart <= reach[:, None]))}
    assert len(visited) < 200 * boxes / 3
    assert all(len(x) == 0 for x in similar.boxes_within(tree, points[:0], reach[:0]))


def test_thousands_of_seasons_take_seconds(spark):
    """Each box is searched for all its visitors at once, in a task of its own;
    one visitor after another took minutes."""
    rng = random.Random(7)
    days = spark.createDataFrame([(g, dt.datetime(2000 + g, 11, 1)) for g in range(16)], "gameId long, gameDate timestamp_ntz")
    box = spark.createDataFrame(
        [(p, g, 20, *[rng.randint(0, 40) for _ in range(6)]) for p in range(750) for g in range(16)],
        "personId long, gameId long, numMinutes int, " + ", ".join(f"{f} int" for f in similar.FIGURES))
    start = time.monotonic()
    assert similar.similar_player_seasons(box, days).count() == 750 * 16 * 10
    assert time.monotonic() - start < 25


@pytest.mark.parametrize("where", ["sf001", "odd_dir"])
def test_similar_seasons_of_stored_games(spark, request, where):
    tables = request.getfixturevalue(where)
    read = lambda name: spark.read.parquet(f"{tables}/{name}.parquet")
    check(similar.season_profiles(read("player_box"), read("games")).collect(), jobs.similar_player_seasons(spark, tables).collect())
