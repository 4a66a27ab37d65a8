"""Page classification and flattening against a plain-Python version built
from the standard library's HTML parser and JSON decoder, one page at a
time, on the regular tables and the odd-row tables."""

from __future__ import annotations

import json
import math
import re
from decimal import Decimal
from html.parser import HTMLParser

import pytest

from hoopframe import jobs
from hoopframe.schemas import BOX_FIELDS, CHART_FIELDS, PERCENT_FIELDS
from tests.oracle import rows


class _FirstJsonScript(HTMLParser):
    """Collects the text of the first <script type="application/json">."""

    def __init__(self):
        super().__init__(convert_charrefs=False)
        self.inside = False
        self.body = None
        self.done = False

    def handle_starttag(self, tag, attrs):
        if self.done or tag != "script" or self.inside:
            return
        if dict(attrs).get("type") == "application/json":
            self.inside, self.body = True, ""

    def handle_endtag(self, tag):
        if self.inside and tag == "script":
            self.inside, self.done = False, True

    def handle_data(self, data):
        if self.inside:
            self.body += data


def _script(html):
    p = _FirstJsonScript()
    p.feed(html)
    p.close()
    return p.body


def _reject_constants(_):
    raise ValueError("not JSON")


def _classify(status, html):
    if status != 200:
        return "bad_status", None
    body = _script(html) if html is not None else None
    if body is None:
        return "no_script", None
    try:
        doc = json.loads(body.strip(), parse_constant=_reject_constants)
    except ValueError:
        return "bad_json", None
    game = doc.get("props") if isinstance(doc, dict) else None
    game = game.get("pageProps") if isinstance(game, dict) else None
    game = game.get("game") if isinstance(game, dict) else None
    if not isinstance(game, dict) or not game:
        return "no_game", None
    return "ok", game


def _get(d, *path):
    for k in path:
        if not isinstance(d, dict):
            return None
        d = d.get(k)
    return d


def _num(v):
    if isinstance(v, bool) or v is None or isinstance(v, (dict, list)):
        return None
    try:
        x = float(v)
    except ValueError:
        return None
    return x if math.isfinite(x) else None


def _int(v):
    x = _num(v)
    if x is None or not (-2**31 <= int(x) < 2**31):
        return None
    return int(x)


def _long(v):
    if isinstance(v, str) and re.fullmatch(r"\s*[+-]?[0-9]+\s*", v):
        return int(v)
    x = _num(v)
    return None if x is None else int(x)


def _team_minutes(t):
    x = _clock_minutes(t)
    return None if x is None else int(x)


def _clock_minutes(t):
    if not isinstance(t, str):
        return None
    parts = t.split(":")
    if len(parts) == 2:
        try:
            return int(parts[0].strip())
        except ValueError:
            return None
    if t.startswith("PT") and "M" in t:
        x = _num(t[2:t.index("M")])
        return None if x is None else Decimal(str(x))
    return None


def _player_minutes(t):
    if not isinstance(t, str):
        return None
    m = re.fullmatch(r"([0-9]+):[0-9]+(:.*)?", t, re.S)
    if m:
        return int(m.group(1))
    return int(t) if re.fullmatch(r"[0-9]+", t) else None


def _text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"))


def _latest_docs(pages):
    best = {}
    for p in pages:
        outcome, game = _classify(p["status"], p["html"])
        if outcome != "ok":
            continue
        key = (p["fetchedAt"], p["fetchId"])
        if p["gameId"] not in best or key > best[p["gameId"]][0]:
            best[p["gameId"]] = (key, game)
    return [g for _, g in best.values()]


def _pages(spark, d):
    return [r.asDict() for r in spark.read.parquet(f"{d}/game_pages.parquet").collect()]


def _game_id(doc):
    g = doc.get("gameId")
    return _long(g) if isinstance(g, str) else None


def _box(stats, minutes):
    out = []
    for f in BOX_FIELDS:
        v = _get(stats, f) if isinstance(stats, dict) else None
        if f == "numMinutes":
            out.append(minutes)
        elif f in PERCENT_FIELDS:
            out.append(_num(v))
        else:
            out.append(_int(v))
    return out


@pytest.fixture(params=["sf001", "odd_dir"])
def where(request):
    return request.getfixturevalue(request.param)


def test_page_outcomes(spark, where):
    want = sorted((p["fetchId"], p["gameId"], _classify(p["status"], p["html"])[0]) for p in _pages(spark, where))
    got = sorted(tuple(r) for r in jobs.page_outcomes(spark, where).collect())
    assert got == want


def test_game_facts(spark, where):
    want = []
    for doc in _latest_docs(_pages(spark, where)):
        gid = _game_id(doc)
        h, a = _long(_get(doc, "homeTeam", "teamId")), _long(_get(doc, "awayTeam", "teamId"))
        hs, as_ = _int(_get(doc, "homeTeam", "score")), _int(_get(doc, "awayTeam", "score"))
        if None in (gid, h, a, hs, as_):
            continue
        m = _get(doc, "homeTeam", "statistics", "minutes")
        mins = _clock_minutes(doc.get("duration") if m is None or m == "" else m)
        dur = None if mins is None else (Decimal(mins) / 5 if mins >= 120 else Decimal(mins))
        et = doc.get("gameEt")
        et = re.sub(r"[Zz]$", "", et) if isinstance(et, str) else None
        att = _int(doc.get("attendance"))
        want.append((gid, et, dur, h, a, hs, as_, h if hs > as_ else a, None if att == 0 else att))
    got = jobs.game_facts(spark, where).toPandas()
    got["gameDate"] = got["gameDate"].map(lambda t: None if t is None or t != t else t.strftime("%Y-%m-%dT%H:%M:%S"))
    norm = [(g, None if e is None else e.replace(" ", "T")[:19], *rest) for g, e, *rest in want]
    assert rows(got) == sorted([tuple(_n(x) for x in r) for r in norm],
                               key=lambda r: tuple((x is None, str(x)) for x in r))


def _n(x):
    from tests.oracle import _norm
    return _norm(x)


def _sorted(rs):
    return sorted([tuple(_n(x) for x in r) for r in rs], key=lambda r: tuple((x is None, str(x)) for x in r))


def test_team_box_scores(spark, where):
    want = []
    for doc in _latest_docs(_pages(spark, where)):
        gid = _game_id(doc)
        for side, key, other in (("home", "homeTeam", "awayTeam"), ("away", "awayTeam", "homeTeam")):
            tid = _long(_get(doc, key, "teamId"))
            if gid is None or tid is None:
                continue
            own, opp = _int(_get(doc, key, "score")), _int(_get(doc, other, "score"))
            win = None if own is None or opp is None or own == opp else own > opp
            stats = _get(doc, key, "statistics")
            periods = _get(doc, key, "periods")
            quarters = []
            for n in range(1, 5):
                hits = [p for p in periods if isinstance(p, dict) and _int(p.get("period")) == n] \
                    if isinstance(periods, list) else []
                quarters.append(_int(hits[-1].get("score")) if hits else None)
            charts = [_int(_get(doc, "postgameCharts", key, "statistics", c)) for c in CHART_FIELDS]
            want.append((tid, gid, side == "home", win,
                         *_box(stats, _team_minutes(_get(stats, "minutes"))), *quarters, *charts,
                         _int(_get(doc, key, "timeoutsRemaining")), _int(_get(doc, key, "teamWins")),
                         _int(_get(doc, key, "teamLosses"))))
    assert rows(jobs.team_box_scores(spark, where).toPandas()) == _sorted(want)


def _person(entry):
    raw = entry.get("personId") if isinstance(entry, dict) else None
    if isinstance(raw, str):
        return _text(raw), (int(raw) if re.fullmatch(r"[0-9]+", raw) else None)
    if isinstance(raw, int) and not isinstance(raw, bool):
        return _text(raw), raw
    return _text(raw), None


def test_player_lines_and_rejects(spark, where):
    lines, rejects = [], []
    for doc in _latest_docs(_pages(spark, where)):
        gid = _game_id(doc)
        for side, key in (("home", "homeTeam"), ("away", "awayTeam")):
            tid = _long(_get(doc, key, "teamId"))
            players = _get(doc, key, "players")
            for i, e in enumerate(players if isinstance(players, list) else []):
                raw, pid = _person(e)
                if pid is None:
                    rejects.append((gid, side, i, raw, "bad_person_id"))
                    continue
                stats = e.get("statistics") if isinstance(e, dict) else None
                lines.append((pid, gid, tid, *_box(stats, _player_minutes(_get(stats, "minutes")))))
    assert rows(jobs.player_box_scores(spark, where).toPandas()) == _sorted(lines)
    assert rows(jobs.player_rejects(spark, where).toPandas()) == _sorted(rejects)


def test_live_game_timeline(spark, where):
    polls = {}
    for p in _pages(spark, where):
        outcome, doc = _classify(p["status"], p["html"])
        if outcome == "ok":
            polls.setdefault(p["gameId"], []).append(
                (p["fetchedAt"], p["fetchId"], _int(doc.get("gameStatus")), _int(doc.get("period")),
                 _int(_get(doc, "homeTeam", "score")), _int(_get(doc, "awayTeam", "score"))))
    want = []
    for gid, ps in polls.items():
        prev = None
        for t, fid, st, per, hs, as_ in sorted(ps, key=lambda x: (x[0], x[1])):
            dh = None if prev is None or hs is None or prev[0] is None else hs - prev[0]
            da = None if prev is None or as_ is None or prev[1] is None else as_ - prev[1]
            want.append((gid, fid, t, st, per, hs, as_, dh, da))
            prev = (hs, as_)
    assert rows(jobs.live_game_timeline(spark, where).toPandas()) == _sorted(want)


def test_player_rejects_by_game(spark, where):
    want = []
    for doc in _latest_docs(_pages(spark, where)):
        entries = bad = 0
        for key in ("homeTeam", "awayTeam"):
            players = _get(doc, key, "players")
            for e in players if isinstance(players, list) else []:
                entries += 1
                bad += _person(e)[1] is None
        if entries:
            want.append((_game_id(doc), entries, bad))
    assert rows(jobs.player_rejects_by_game(spark, where).toPandas()) == _sorted(want)
