"""Rendering values as T-SQL literals for INSERT statements.

NULL is ``NULL``; integers are bare digits; doubles are bare decimal text
without an exponent (``0.5``, ``1.0``); booleans are ``1`` or ``0``;
everything else is quoted with ``'`` and inner quotes doubled: text as
stored, decimals with their scale, dates ``YYYY-MM-DD`` and timestamps
``YYYY-MM-DD HH:MM:SS`` plus ``.ffffff`` only when there are microseconds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _plain_decimal(text: Column) -> Column:
    # Spark prints large and tiny doubles as d.dddE±n; move the point instead.
    mant = F.split_part(text, F.lit("E"), F.lit(1))
    exp = F.split_part(text, F.lit("E"), F.lit(2)).try_cast("int")
    neg = mant.startswith("-")
    digits = F.regexp_replace(mant, r"[-.]", "")
    point = F.length(F.regexp_replace(F.split_part(mant, F.lit("."), F.lit(1)), "-", "")) + exp
    n = F.length(digits)
    body = (F.when(point <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits))
            .when(point >= n, F.concat(digits, F.repeat(F.lit("0"), point - n), F.lit(".0")))
            .otherwise(F.concat(F.substring(digits, 1, point), F.lit("."), F.substring(digits, point + 1, 1 << 30))))
    body = F.regexp_replace(body, r"(\.[0-9]*?[0-9])0+$", "$1")
    return F.concat(F.when(neg, F.lit("-")).otherwise(F.lit("")), body)


def _double(c: Column) -> Column:
    text = c.cast("string")
    return F.when(text.contains("E"), _plain_decimal(text)).otherwise(text)


def _quoted(text: Column) -> Column:
    return F.concat(F.lit("'"), F.replace(text, F.lit("'"), F.lit("''")), F.lit("'"))


def _timestamp(c: Column) -> Column:
    base = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    micros = F.date_format(c, "SSSSSS")
    return F.when(micros == "000000", base).otherwise(F.concat(base, F.lit("."), micros))


def sql_literal(c: Column, dtype: T.DataType) -> Column:
    """The literal text of ``c`` for a column of type ``dtype``."""
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        text = c.cast("string")
    elif isinstance(dtype, (T.DoubleType, T.FloatType)):
        text = _double(c.cast("double"))
    elif isinstance(dtype, T.BooleanType):
        text = F.when(c, F.lit("1")).otherwise(F.lit("0"))
    elif isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        text = _quoted(_timestamp(c))
    elif isinstance(dtype, T.DateType):
        text = _quoted(F.date_format(c, "yyyy-MM-dd"))
    else:
        text = _quoted(c.cast("string"))
    return F.when(c.isNull(), F.lit("NULL")).otherwise(text)


def insert_prefix(table: str, schema_name: str = "dbo") -> str:
    """What every statement that fills ``table`` begins with."""
    return f"INSERT INTO [{schema_name}].[{table}] VALUES ("


def insert_statement(table: str, schema: T.StructType, schema_name: str = "dbo") -> Column:
    """``INSERT INTO [schema].[table] VALUES (...);`` for each row."""
    values = [sql_literal(F.col(f.name), f.dataType) for f in schema.fields]
    return F.concat(F.lit(insert_prefix(table, schema_name)), F.concat_ws(", ", *values), F.lit(");"))
