"""Rosters, the player dimension and page bookkeeping against plain-Python
versions, on the regular tables and the odd-row tables."""

from __future__ import annotations

import datetime as dt
import re
import unicodedata
from collections import Counter, defaultdict

import pytest

from hoopframe import jobs
from tests.test_pages_brute_force import _classify, _get, _long, _pages, _person, _sorted, _game_id
from tests.oracle import rows


@pytest.fixture(params=["sf001", "odd_dir"])
def where(request):
    return request.getfixturevalue(request.param)


def _latest(pages):
    best = {}
    for p in pages:
        outcome, game = _classify(p["status"], p["html"])
        if outcome == "ok":
            key = (p["fetchedAt"], p["fetchId"])
            if p["gameId"] not in best or key > best[p["gameId"]][0]:
                best[p["gameId"]] = (key, game, p)
    return best


def _roster(pages):
    out = []
    for _, doc, _ in _latest(pages).values():
        gid = _game_id(doc)
        for side, key in (("home", "homeTeam"), ("away", "awayTeam")):
            players = _get(doc, key, "players")
            for i, e in enumerate(players if isinstance(players, list) else []):
                e = e if isinstance(e, dict) else {}
                txt = [e.get(k) if isinstance(e.get(k), str) or e.get(k) is None else str(e.get(k))
                       for k in ("firstName", "familyName", "position")]
                out.append((gid, side, i, _person(e)[1], *txt))
    return out


def test_latest_usable_pages(spark, where):
    pages = _pages(spark, where)
    total = Counter(p["gameId"] for p in pages)
    usable = Counter(p["gameId"] for p in pages if _classify(p["status"], p["html"])[0] == "ok")
    want = [(g, p["fetchId"], p["fetchedAt"], usable[g], total[g]) for g, (_, _, p) in _latest(pages).items()]
    assert rows(jobs.latest_usable_pages(spark, where).toPandas()) == _sorted(want)


def test_fetch_run_report(spark, where):
    per_day = defaultdict(list)
    for p in _pages(spark, where):
        day = p["fetchedAt"].astimezone(dt.timezone.utc).date()
        per_day[day].append((p["gameId"], _classify(p["status"], p["html"])[0]))
    want = []
    for day, items in per_day.items():
        c = Counter(o for _, o in items)
        games = {g for g, _ in items}
        ok_games = {g for g, o in items if o == "ok"}
        want.append((day, len(items), c["ok"], c["bad_status"], c["no_script"], c["bad_json"], c["no_game"],
                     len(games), len(games - ok_games)))
    assert rows(jobs.fetch_run_report(spark, where).toPandas()) == _sorted(want)


def test_pending_games(spark, where):
    sched = spark.read.parquet(f"{where}/league_schedule.parquet").collect()
    lo, hi = dt.date(2027, 1, 6), dt.date(2027, 1, 8)
    wanted = {r["gameId"] for r in sched if r["gameDateTimeEst"] and lo <= r["gameDateTimeEst"].date() <= hi}
    found = {p["gameId"] for p in _pages(spark, where) if _classify(p["status"], p["html"])[0] == "ok"}
    assert sorted(r[0] for r in jobs.pending_games(spark, where).collect()) == sorted(wanted - found)


def test_roster_teams_and_first_seen(spark, where):
    pages = _pages(spark, where)
    roster = _roster(pages)
    assert rows(jobs.roster_union(spark, where).toPandas()) == _sorted(roster)
    teams = set()
    for _, doc, _ in _latest(pages).values():
        for key in ("homeTeam", "awayTeam"):
            t = _long(_get(doc, key, "teamId"))
            if t is not None:
                teams.add(t)
    assert sorted(r[0] for r in jobs.distinct_teams(spark, where).collect()) == sorted(teams)
    first = {}
    for r in sorted((r for r in roster if r[3] is not None), key=lambda r: (r[0], r[1] != "home", r[2])):
        first.setdefault(r[3], (r[3], r[0], r[1], r[2], r[4], r[5], r[6]))
    assert rows(jobs.first_seen_players(spark, where).toPandas()) == _sorted(first.values())


def _blank(v):
    return None if v is None or re.fullmatch(r"\s*", v) else v


def _fold(v):
    v = _blank(v)
    return None if v is None else "".join(c for c in unicodedata.normalize("NFD", v) if not unicodedata.combining(c))


def _int(v):
    v = _blank(v)
    return int(v.strip()) if v is not None and re.fullmatch(r"\s*[+-]?[0-9]+\s*", v) else None


def _draft(v):
    b = _blank(v)
    return -1 if b is not None and b.lower() == "undrafted" else _int(b)


def _height(v):
    b = _blank(v)
    if b is None or "-" not in b:
        return None, True
    parts = b.split("-")
    if len(parts) != 2 or _int(parts[0]) is None or _int(parts[1]) is None:
        return None, False
    return _int(parts[0]) * 12 + _int(parts[1]), True


def _date(v):
    b = _blank(v)
    m = re.fullmatch(r"\s*([0-9]{4})-([0-9]{2})-([0-9]{2})([T ].*)?\s*", b or "")
    if not m:
        return None
    try:
        return dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
    except ValueError:
        return None


def _flags(v):
    b = _blank(v)
    return (None, None, None) if b is None else tuple(w in b.lower() for w in ("guard", "forward", "center"))


def _clean(r):
    h, ok = _height(r["height"])
    return (_fold(r["first_name"]), _fold(r["last_name"]), _date(r["birthdate"]), _blank(r["school"]),
            _blank(r["country"]), h, _int(r["weight"]), *_flags(r["position"]), _draft(r["draft_year"]),
            _draft(r["draft_round"]), _draft(r["draft_number"]), r["dleague_flag"] == "Y"), ok


def test_clean_player_info(spark, where):
    info = [r.asDict() for r in spark.read.parquet(f"{where}/player_info.parquet").collect()]
    want = [(r["person_id"], *_clean(r)[0], _clean(r)[1]) for r in info]
    assert rows(jobs.clean_player_info(spark, where).toPandas()) == _sorted(want)


def test_player_profiles_split_and_length_rejects(spark, where):
    info = defaultdict(list)
    for r in spark.read.parquet(f"{where}/player_info.parquet").collect():
        info[r["person_id"]].append(r.asDict())
    first = {}
    for r in sorted((r for r in _roster(_pages(spark, where)) if r[3] is not None),
                    key=lambda r: (r[0], r[1] != "home", r[2])):
        first.setdefault(r[3], r)
    profiles, split, long_ = [], [], []
    for pid, (_, _, _, _, fn, ln, pos) in first.items():
        rows_ = info.get(pid, [])
        cleaned = _clean(rows_[0]) if len(rows_) == 1 else None
        matched = cleaned is not None and cleaned[1]
        split.append((pid, matched))
        if matched:
            p = (pid, *cleaned[0])
        else:
            p = (pid, _fold(fn), _fold(ln), None, None, None, None, None, *_flags(pos), None, None, None, None)
        profiles.append(p)
        for col, idx, limit in (("firstName", 1, 50), ("lastName", 2, 50), ("country", 5, 50), ("school", 4, 100)):
            if p[idx] is not None and len(p[idx]) > limit:
                long_.append((pid, col, len(p[idx])))
    assert rows(jobs.player_profiles(spark, where).toPandas()) == _sorted(profiles)
    assert rows(jobs.player_match_split(spark, where).toPandas()) == _sorted(split)
    assert rows(jobs.profile_length_rejects(spark, where).toPandas()) == _sorted(long_)
