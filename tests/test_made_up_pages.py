"""Landed pages with unusual scripts, ids and keys. All pages are made up for
the tests."""

import datetime as dt
import json

import pytest

from hoopframe import jobs
from hoopframe.operators import flatten as FL
from hoopframe.operators import quality as Q
from hoopframe.operators import schedule as S
from hoopframe.plans import publish, refresh
from hoopframe.session import new_output_dir
from hoopframe.sources import pages as P
from hoopframe.sources.csv_export import read_csv

PAGES = "fetchId long, gameId long, attempt int, status int, fetchedAt timestamp, url string, html string"
GAME = {"gameId": "0022600001", "homeTeam": {"teamId": 1, "score": 3, "players": []},
        "awayTeam": {"teamId": 2, "score": 2, "players": []}}


def script(text):
    return f'<html><script type="application/json">{text}</script></html>'


def document(game):
    return json.dumps({"props": {"pageProps": {"game": game}}})


def pages_of(spark, *bodies):
    rows = [(i, 100 + i, 1, 200, dt.datetime(2027, 1, 8, 5), "", b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, PAGES)


@pytest.mark.parametrize(("html", "outcome"), [
    (script(document(GAME)), "ok"),
    (script(document(GAME) + " trailing junk"), "bad_json"),
    (script(document(GAME) + ", 1"), "bad_json"),
    (script(document(GAME) + "] ["), "bad_json"),
    (script(""), "bad_json"),
    (script('{"a": 1, "a": 2, ' + document(GAME)[1:]), "ok"),
    ("<!-- " + script("{}") + " -->" + script(document(GAME)), "ok"),
    ("<script>let a = '<!--';</script>" + script(document(GAME)) + "<script>'-->'</script>", "ok"),
    ("<!-- " + script(document(GAME)) + " -->", "no_script"),
])
def test_outcome_of_a_page(spark, html, outcome):
    assert [r.outcome for r in P.page_outcomes(pages_of(spark, html)).collect()] == [outcome]


def test_newest_page_is_picked_without_sorting_documents(spark, sf001):
    plan = jobs.latest_usable_pages(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_person_ids_and_text_in_scripts(spark):
    ids = [7, "8", "007", 7.0, None, "x", "-1", 10 ** 20, True]
    raw = document(GAME | {"homeTeam": GAME["homeTeam"] | {"players": [
        {"personId": i, "firstName": "A <!-- x --> B"} for i in ids]}}).replace('"007"', "1e3")
    docs = P.latest_usable_docs(pages_of(spark, script(raw)))
    got = FL.roster_union(docs).orderBy("rosterIndex").collect()
    assert [r.personId for r in got] == [7, 8] + [None] * 7
    assert {r.firstName for r in got} == {"A <!-- x --> B"}
    assert FL.player_rejects(docs).count() == 7


@pytest.mark.parametrize(("minutes", "duration"), [("PT48.5M", "48.500"), ("PT240.5M", "48.100"), ("240:00", "48.000")])
def test_fractional_game_duration(spark, minutes, duration):
    game = GAME | {"homeTeam": GAME["homeTeam"] | {"statistics": {"minutes": minutes}}}
    facts = FL.game_facts(P.latest_usable_docs(pages_of(spark, script(document(game)))))
    assert [str(r.gameDuration) for r in facts.collect()] == [duration]


def test_rows_without_a_key_are_reported_and_never_merged(spark, sf001, tmp_path):
    players = [{"personId": 990001}, {"personId": "x"}]
    nameless = {k: v for k, v in GAME.items() if k != "gameId"} | {
        "homeTeam": GAME["homeTeam"] | {"players": players}}
    pages = pages_of(spark, script(document(nameless)), script(document(GAME | {"awayTeam": {"score": 1}})))
    docs = P.latest_usable_docs(pages)
    got = {(r.fetchId, r.tableName): (r.gameId, r.rejectedRows, r.missingKeys) for r in FL.null_key_rejects(docs).collect()}
    assert got == {
        (0, "games"): (100, 1, ["gameId"]), (0, "team_box"): (100, 2, ["gameId"]),
        (0, "player_box"): (100, 2, ["gameId", "personId"]), (1, "team_box"): (101, 1, ["teamId"])}

    info = spark.read.parquet(f"{sf001}/player_info.parquet")
    tables = refresh._stored(spark, sf001)
    first, second = str(tmp_path / "first"), str(tmp_path / "second")
    refresh.refresh(spark, pages, info, tables, first)
    again = refresh.refresh(spark, pages, info, refresh._stored(spark, first), second)
    assert {r.tableName: r.inserted for r in again.collect()} == dict.fromkeys(tables, 0)
    for name in tables:
        assert spark.read.parquet(f"{first}/{name}.parquet").count() == spark.read.parquet(f"{second}/{name}.parquet").count()


def test_retry_list_of_a_night(spark):
    night = dt.datetime(2027, 1, 9, 6)
    good, bad = script(document(GAME)), "<html></html>"
    pages = spark.createDataFrame([
        (1, 1, 1, 200, night, "", good), (2, 2, 1, 503, night, "", None), (3, 2, 2, 200, night.replace(hour=7), "", bad),
        (4, 3, 3, 429, night, "", None), (5, 4, 1, 200, night - dt.timedelta(days=1), "", good)], PAGES)
    played = dt.datetime(2027, 1, 7, 19)
    games = [(i, played) for i in (1, 2, 2, 3, 4, 5)] + [(6, None), (7, played - dt.timedelta(days=3))]
    schedule = spark.createDataFrame(games, "gameId long, gameDateTimeEst timestamp_ntz")
    got = {(r.runDate.day, r.gameId): tuple(r)[2:] for r in S.page_retry_list(schedule, pages).collect()}
    assert {k: v for k, v in got.items() if k[0] == 9} == {
        (9, 2): ("002", 2, "no_script", 200, True), (9, 3): ("003", 3, "bad_status", 429, False),
        (9, 4): ("004", 0, None, None, True), (9, 5): ("005", 0, None, None, True)}
    assert sorted(g for d, g in got if d == 8) == [1, 2, 3, 5]


def test_dump_keeps_line_breaks_in_one_row(spark, monkeypatch):
    made = spark.createDataFrame([(1, "a\nb\r\nc"), (2, "d'e")], "id long, name string")
    monkeypatch.setattr(publish, "read_table", lambda *_: made)
    monkeypatch.setattr(publish, "DUMP_TABLES", ["players"])
    lines = [r.line for r in publish.sql_insert_dump(spark, "").collect()]
    assert len(lines) == 2 and sum("a\nb\r\nc" in x for x in lines) == 1


def test_export_keeps_microseconds(spark, tmp_path):
    made = spark.createDataFrame(
        [(1, dt.datetime(2027, 1, 8, 19, 0, 0, 123456)), (2, dt.datetime(2027, 1, 8, 19))], "id long, at timestamp_ntz")
    publish.write_csv(made, str(tmp_path / "out"))
    assert sorted(read_csv(spark, str(tmp_path / "out"), made.schema).collect()) == sorted(made.collect())


def test_an_unreadable_table_stops_only_the_views(spark, sf001, monkeypatch):
    def read(spark, data_dir, name, original=publish.read_table):
        if name == "team_histories":
            raise OSError("unreadable")
        return original(spark, data_dir, name)

    monkeypatch.setattr(publish, "read_table", read)
    counts = {r.exportName: r.rowCount for r in publish.publish_exports(spark, sf001, new_output_dir(spark, "e")).collect()}
    failed = {"Games", "TeamStatistics", "PlayerStatistics", "TeamHistories"}
    assert {name for name, n in counts.items() if n is None} == failed


def test_large_counts_and_teams_of_the_future(spark, sf001):
    box = spark.read.parquet(f"{sf001}/player_box.parquet").limit(1).selectExpr("* EXCEPT (fieldGoalsMade)", "2000000000 AS fieldGoalsMade")
    assert "points_sum" in {r.rule for r in Q.stat_sanity_violations(box).collect()}
    eras = spark.createDataFrame([(1, 2030, None)], "teamId long, yearFounded int, yearActiveTill int")
    assert Q.franchise_era_gaps(eras, spark.read.parquet(f"{sf001}/games.parquet")).count() == 0


def test_game_ids_as_decimal_text(spark):
    docs = P.latest_usable_docs(pages_of(spark, script(document(GAME | {"gameId": "22600002.0"}))))
    assert [r.gameId for r in FL.game_facts(docs).collect()] == [22600002]
    assert FL.null_key_rejects(docs).collect() == []


def test_runs_are_utc_dates_in_any_time_zone(spark):
    pages = pages_of(spark, script("{}"))
    schedule = spark.createDataFrame([(100, dt.datetime(2027, 1, 7, 19))], "gameId long, gameDateTimeEst timestamp_ntz")
    runs = {}
    for zone in ("UTC", "America/Los_Angeles", "Asia/Tokyo"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            runs[zone] = [str(r.runDate) for r in S.page_retry_list(schedule, pages).collect()]
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert runs["UTC"] and len({*map(tuple, runs.values())}) == 1


def test_lost_games_by_stage(spark):
    """Pages 100 to 102 are a game, a broken script and another game."""
    pages = pages_of(spark, script(document(GAME)), script("{"), script(document(GAME)))
    day = lambda n: dt.datetime(2027, 1, n, 19)
    schedule = spark.createDataFrame(
        [(100, day(7)), (100, day(7)), (101, day(5)), (102, day(7)), (103, day(6)), (104, None), (105, day(6)), (105, day(9))],
        "gameId long, gameDateTimeEst timestamp_ntz")
    games = spark.createDataFrame([(102,)], "gameId long")
    got = S.season_load_gaps(schedule, pages, games, dt.date(2027, 1, 9)).collect()
    assert sorted((r.gameId, r.pages, r.stage) for r in got) == [
        (100, 1, "not_loaded"), (101, 1, "no_usable_page"), (103, 0, "not_fetched")]
