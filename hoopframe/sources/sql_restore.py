"""Reading a dump of INSERT statements back into a typed table."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hoopframe.functions.literals import insert_prefix
from hoopframe.session import reliable_checkpoint

# A literal: quoted text with its quotes doubled, or a bare number or NULL.
_LITERAL = re.compile(r"'((?:[^']++|'')*+)'|([^\s,;()']+)")


def statement_bodies(spark: SparkSession, path: str, table: str) -> DataFrame:
    """``body``: what follows the opening bracket of each statement in the files
    under ``path``.

    Files are cut wherever a statement seems to begin. Text may hold whole
    statements, so a piece only begins one if the quotes before it in its file
    are even. Quotes are counted per file block, and just one number of each
    block goes on to the next. Pieces of one statement are put together again;
    most statements are one piece and don't move."""
    mark = insert_prefix(table)
    pieces = reliable_checkpoint(
        spark.read.option("lineSep", mark).text(path).select(
            "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("n"),
            (F.length("value") - F.length(F.replace("value", F.lit("'"), F.lit("")))).alias("quotes")), f"{table}-pieces")
    blocks = pieces.groupBy("file", "block").agg(F.sum("quotes").alias("all"))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("file", "block", F.coalesce(F.sum("all").over(earlier), F.lit(0)).alias("handed"))
    before = Window.partitionBy("file", "block").orderBy("n").rowsBetween(Window.unboundedPreceding, -1)
    narrow = pieces.select("file", "block", "n", "quotes").withColumn(
        "before", F.coalesce(F.sum("quotes").over(before), F.lit(0))).join(blocks, ["file", "block"])
    begins = (F.col("before") + F.col("handed")) % 2 == 0
    broken = narrow.select("file", "block", "n", begins.alias("begins"), (F.col("quotes") % 2 == 0).alias("even")).filter("NOT (begins AND even)")
    # A broken statement begins with an odd piece and ends with the next odd one.
    order = Window.partitionBy("file").orderBy("block", "n")
    parts = broken.withColumn("statement", F.sum(F.col("begins").cast("int")).over(order))
    whole = pieces.join(broken, ["file", "block", "n"], "left_anti").filter("value <> ''").select(F.col("value").alias("body"))
    joined = pieces.join(parts, ["file", "block", "n"]).groupBy("file", "statement").agg(
        F.sort_array(F.collect_list(F.struct("block", "n", "value"))).alias("parts"))
    return whole.unionByName(joined.select(F.array_join("parts.value", mark).alias("body")))


def _value(literal: re.Match) -> str | None:
    quoted, bare = literal.groups()
    if quoted is not None:
        return quoted.replace("''", "'")
    return None if bare == "NULL" else bare


def _literals(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The values of each statement as text, NULL as None."""
    for batch in batches:
        yield pd.DataFrame({"v": [[_value(m) for m in _LITERAL.finditer(body)] for body in batch["body"]]})


def read_inserts(spark: SparkSession, path: str, table: str, schema: T.StructType) -> DataFrame:
    """The table that the statements under ``path`` hold, with the names and
    types of ``schema`` and every value from the files."""
    values = statement_bodies(spark, path, table).mapInPandas(_literals, "v array<string>")
    return values.select(*[F.get("v", F.lit(i)).try_cast(f.dataType).alias(f.name) for i, f in enumerate(schema.fields)])
