"""A dump restores to the rows that it was made from."""

from __future__ import annotations

import glob

import pytest

from hoopframe.plans import publish
from hoopframe.sources.sql_restore import read_inserts
from hoopframe.sources.tables import read_table

ROW = "INSERT INTO [dbo].[t] VALUES ("


def test_awkward_values_come_back(spark, tmp_path):
    # Made-up texts that look like parts of a dump.
    texts = ["", "NULL", None, "'", "''", "a, b);", " edge ", "line\nbreak\r\n", "é é", f"{ROW}1, 'x');\n{ROW}2, 'y');",
             f"it's {ROW}", f"{ROW}{ROW}", f"'{ROW}'{ROW}''", "x" * 20000 + "'" * 20001, ROW, "last"]
    rows = [(i, t, v) for i, (t, v) in enumerate(zip(texts * 5, [0.5, None, float("nan"), -1e-9, 1e20, float("inf")] * 20))]
    frame = spark.createDataFrame(rows, "id long, text string, value double").coalesce(2)
    publish.insert_lines(frame, "t").write.text(f"{tmp_path}/t.sql")
    for split in ("128m", "4k"):  # small splits cut statements, and even what separates them
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
        try:
            back = read_inserts(spark, f"{tmp_path}/t.sql", "t", frame.schema)
            assert tuple(publish.restore_differences(frame, back).first()) == (len(rows), 0, 0)
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_differences_count_repeated_rows(spark):
    one, two = (spark.createDataFrame([(v, None) for v in values], "a int, b string") for values in ([1, 1, 1, 2], [1, 3, 3, 2]))
    assert tuple(publish.restore_differences(one, two).first()) == (4, 2, 2)
    assert tuple(publish.restore_differences(one.limit(0), two.limit(0)).first()) == (0, 0, 0)


@pytest.mark.parametrize("where", ["sf0001", "odd_dir"])
def test_stored_tables_restore(spark, request, where, tmp_path):
    tables, out = request.getfixturevalue(where), str(tmp_path / "dump")
    got = {r.tableName: r for r in publish.restore_sql_dump(spark, tables, out).collect()}
    assert list(got) == publish.DUMP_TABLES
    for name, r in got.items():
        assert tuple(r)[1:] == (read_table(spark, tables, name).count(), 0, 0), name


def test_a_changed_value_shows(spark, sf0001, tmp_path):
    out = str(tmp_path / "dump")
    publish.sql_insert_dump(spark, sf0001, out)
    path = next(p for p in glob.glob(f"{out}/arenas.sql/part-*") if open(p).read())
    text = open(path).read()
    for check in glob.glob(f"{out}/arenas.sql/.part-*.crc"):
        open(check, "wb").close()
    with open(path, "w") as f:
        f.write(text.replace("VALUES (", "VALUES (9", 1))
    got = {r.tableName: tuple(r)[2:] for r in publish.check_dump(spark, sf0001, out).collect()}
    assert got.pop("arenas") == (1, 1) and set(got.values()) == {(0, 0)}
