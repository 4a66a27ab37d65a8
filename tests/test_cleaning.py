"""Cleaning rules and SQL literals on small hand-made values, odd ones
included."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hoopframe.functions import cleaning as C
from hoopframe.functions.literals import insert_statement, sql_literal


# All names and values below are made up for the tests: accent, spacing,
# sentinel and malformed cases of the cleaning rules.


def _one_col(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_blank_to_null(spark):
    got = _one_col(spark, ["", "   ", "\t", " ", " a ", None, "x"], C.blank_to_null)
    assert got == [None, None, None, None, " a ", None, "x"]


def test_fold_accents(spark):
    got = _one_col(spark, ["Jokić", "Porziņģis", "Đoković", "Søren", "Straße", "  ", None], C.fold_accents)
    assert got == ["Jokic", "Porzingis", "Đokovic", "Søren", "Straße", None, None]


def test_draft_value(spark):
    assert _one_col(spark, ["Undrafted", "UNDRAFTED", "undrafted", "2003", "", None, "x"], C.draft_value) == \
        [-1, -1, -1, 2003, None, None, None]


def test_height(spark):
    vals = ["6-9", "7-0", "81", "", "6-x", "6-", None]
    assert _one_col(spark, vals, C.height_inches) == [81, 84, None, None, None, None, None]
    assert _one_col(spark, vals, C.height_valid) == [True, True, True, True, False, False, True]


def test_position_flags(spark):
    df = spark.createDataFrame([("Guard-Forward",), ("CENTER",), ("G",), ("",), ("F-C",)], "p string")
    got = [tuple(r) for r in df.select(*C.position_flags("p")).collect()]
    assert got == [(True, True, False), (False, False, True), (False, False, False),
                   (None, None, None), (False, False, False)]


def test_yes_flag(spark):
    assert _one_col(spark, ["Y", "y", "N", None, " Y"], C.yes_flag) == [True, False, False, False, False]


def test_team_minutes(spark):
    vals = ["240:00", "PT240M00.00S", "34:59", "240", "1:02:03", "PT1H30M", "", "PT30S", None]
    assert _one_col(spark, vals, C.team_minutes) == [240, 240, 34, None, None, None, None, None, None]


def test_game_duration(spark):
    df = spark.createDataFrame([("240:00", None), ("265:00", None), ("120:00", None), ("119:00", None),
                                ("", "2:15"), (None, "2:15"), ("junk", "2:15")], "m string, d string")
    got = [r[0] for r in df.select(C.game_duration("m", "d")).collect()]
    assert got == [Decimal("48.000"), Decimal("53.000"), Decimal("24.000"), Decimal("119.000"),
                   Decimal("2.000"), Decimal("2.000"), None]


def test_player_minutes(spark):
    vals = ["34:30", "34:5", "34", "1:02:03", "34:", "PT34M30.00S", "", "34:59", None]
    assert _one_col(spark, vals, C.player_minutes) == [34, 34, 34, 1, None, None, None, 34, None]


def test_ids_attendance_and_outcome(spark):
    assert _one_col(spark, [0, 18000, None], C.zero_to_null, "int") == [None, 18000, None]
    assert _one_col(spark, ["0022400123"], C.game_id_number) == [22400123]
    assert _one_col(spark, [22400123], C.game_id_text, "bigint") == ["0022400123"]
    df = spark.createDataFrame([(1, 2, 101, 99), (1, 2, 100, 100), (1, 2, 90, 95)], "h long, a long, hs int, as_ int")
    got = [tuple(r) for r in df.select(C.winner_id(F.col("h"), F.col("a"), F.col("hs"), F.col("as_")),
                                       C.side_win(F.col("hs"), F.col("as_")),
                                       C.side_win(F.col("as_"), F.col("hs"))).collect()]
    assert got == [(1, True, False), (2, None, None), (2, False, True)]


@pytest.mark.parametrize("value, dtype, want", [
    ("O'Neal", T.StringType(), "'O''Neal'"),
    (None, T.StringType(), "NULL"),
    (7, T.IntegerType(), "7"),
    (-12, T.LongType(), "-12"),
    (Decimal("48.000"), T.DecimalType(6, 3), "'48.000'"),
    (True, T.BooleanType(), "1"),
    (False, T.BooleanType(), "0"),
    (0.5, T.DoubleType(), "0.5"),
    (1.0, T.DoubleType(), "1.0"),
    (1e-7, T.DoubleType(), "0.0000001"),
    (1.5e20, T.DoubleType(), "150000000000000000000.0"),
    (dt.date(2027, 1, 9), T.DateType(), "'2027-01-09'"),
    (dt.datetime(2027, 1, 9, 19, 30), T.TimestampNTZType(), "'2027-01-09 19:30:00'"),
    (dt.datetime(2027, 1, 9, 19, 30, 0, 250), T.TimestampNTZType(), "'2027-01-09 19:30:00.000250'"),
    ("Ünïcödé  ", T.StringType(), "'Ünïcödé  '"),
])
def test_sql_literal(spark, value, dtype, want):
    df = spark.createDataFrame([(value,)], T.StructType([T.StructField("v", dtype)]))
    assert df.select(sql_literal(F.col("v"), dtype)).first()[0] == want


def test_insert_statement(spark):
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType()),
                           T.StructField("ok", T.BooleanType())])
    df = spark.createDataFrame([(1, "a'b", None)], schema)
    assert df.select(insert_statement("players", schema)).first()[0] == \
        "INSERT INTO [dbo].[players] VALUES (1, 'a''b', NULL);"
