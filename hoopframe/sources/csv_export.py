"""CSV sinks for the public downloads.

Spark's CSV writer trims white space and escapes quotes with a backslash by
default; here values are written as they are, quotes are doubled and text
holding commas, quotes or line breaks is quoted, so a standard CSV reader
gets the stored values back. NULL is an empty field; empty text is ``""``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from hoopframe.session import materialize

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]XXX",
}


def write_csv(df: DataFrame, path: str, order: list | None = None) -> int:
    """Writes ``df`` as a folder of CSV part files with one header each and
    returns the number of data rows written. An empty frame writes nothing
    and returns 0.

    With ``order`` the frame is first written once as a Parquet stage (its
    joins run once and its row count comes from the stage's footers), then
    range-partitioned and sorted into the CSV parts, so reading the parts in
    name order gives the global order. Without ``order`` the rows are
    counted from the source and written as they are."""
    if order:
        stage, n = materialize(df, "csv-stage")
        if n:
            stage.orderBy(*order).write.options(**CSV_OPTIONS).csv(path)
        return n
    n = df.count()
    if n:
        df.write.options(**CSV_OPTIONS).csv(path)
    return n


def read_csv(spark, path: str, schema) -> DataFrame:
    """Reads an export back with the source schema. An unquoted empty field
    is NULL and a quoted one (``""``) is empty text: the reader maps the
    former to a marker no field holds and that marker to NULL."""
    return (spark.read.options(**CSV_OPTIONS).option("multiLine", "true")
            .option("nullValue", "\u0000").option("emptyValue", "")
            .schema(schema).csv(path))
