"""The CSV, SQL-insert and recency-layout sinks: what is written reads
back unchanged and in order."""

from __future__ import annotations

import csv
import glob
import os
import tempfile

import pyarrow.parquet as pq

from hoopframe import jobs
from hoopframe.plans import publish
from hoopframe.sources.csv_export import read_csv, write_csv
from hoopframe.sources.tables import read_table
from tests.oracle import rows


def _fresh() -> str:
    return tempfile.mkdtemp(prefix="sink-", dir=os.environ.get("TMPDIR", "/tmp"))


def _parts(path: str, ext: str) -> list[str]:
    return sorted(glob.glob(f"{path}/part-*{ext}"))


def test_csv_keeps_awkward_text(spark):
    # Made-up names with separators, quotes, line breaks and edge spaces.
    data = [(1, 'Shaq "Diesel" O\'Neal', " lead and trail "), (2, "a,b", "line\nbreak"), (3, None, ""),
            (4, "tab\there", "x")]
    df = spark.createDataFrame(data, "id int, name string, note string")
    out = f"{_fresh()}/t"
    assert write_csv(df.coalesce(1), out) == 4
    got = sorted(tuple(r) for r in read_csv(spark, out, df.schema).collect())
    assert got == sorted(data)
    with open(_parts(out, ".csv")[0], newline="") as f:
        reader = csv.reader(f)
        assert next(reader) == ["id", "name", "note"]
        assert [r[1] for r in reader] == [n if n is not None else "" for _, n, _ in data]


def test_csv_of_an_empty_table_writes_nothing(spark):
    out = f"{_fresh()}/empty"
    assert write_csv(spark.createDataFrame([], "id int"), out) == 0
    assert not os.path.exists(out)


def test_publish_reads_back_and_is_newest_first(spark, sf001):
    out = _fresh()
    counts = {r["exportName"]: r["rowCount"] for r in publish.publish_exports(spark, sf001, out).collect()}
    views = {"Games": jobs.detailed_games, "TeamStatistics": jobs.detailed_team_stats,
             "PlayerStatistics": jobs.detailed_player_stats}
    for name, job in views.items():
        want = job(spark, sf001)
        got = read_csv(spark, f"{out}/{name}", want.schema)
        assert counts[name] == want.count()
        assert rows(got.toPandas()) == rows(want.toPandas()), name
        keys = []
        for part in _parts(f"{out}/{name}", ".csv"):
            with open(part, newline="") as f:
                r = csv.DictReader(f)
                keys += [(row["gameDate"], int(row["gameId"])) for row in r]
        assert keys == sorted(keys, reverse=True), name
    for name, table in publish.PLAIN_EXPORTS:
        src = read_table(spark, sf001, table)
        assert counts[name] == src.count()
        assert rows(read_csv(spark, f"{out}/{name}", src.schema).toPandas()) == rows(src.toPandas()), name


def test_sql_dump_has_one_line_per_row(spark, odd_dir):
    out = _fresh()
    lines = publish.sql_insert_dump(spark, odd_dir, out)
    per_table = {r["tableName"]: r["count"] for r in lines.groupBy("tableName").count().collect()}
    for table in publish.DUMP_TABLES:
        n = read_table(spark, odd_dir, table).count()
        assert per_table.get(table, 0) == n, table
        written = spark.read.text(f"{out}/{table}.sql")
        assert written.count() == n
        assert written.filter(~written.value.startswith(f"INSERT INTO [dbo].[{table}] VALUES (")).count() == 0


def test_recency_layout_reads_back_newest_first_per_year(spark, odd_dir):
    out = _fresh()
    summary = publish.games_recency_layout(spark, odd_dir, out).collect()
    src = read_table(spark, odd_dir, "games")
    back = spark.read.parquet(f"{out}/games").drop("gameYear")
    assert rows(back.select(src.columns).toPandas()) == rows(src.toPandas())
    assert sum(r["rowCount"] for r in summary) == src.count()
    for folder in glob.glob(f"{out}/games/gameYear=*"):
        keys = []
        for part in _parts(folder, ".parquet"):
            t = pq.ParquetFile(part).read(columns=["gameDate", "gameId"]).to_pylist()
            keys += [(r["gameDate"], r["gameId"]) for r in t]
        assert keys == sorted(keys, key=lambda k: (k[0], k[1]), reverse=True), folder
