"""Reading tables from a relational database over JDBC.

Stored tables often live in a database first. A plain JDBC read pulls the
whole table through one connection in one task; here a numeric key splits
the read into ranges that executors fetch in parallel, each over its own
connection. ``land_tables`` copies such tables into the one-Parquet-dataset
per table layout the other jobs read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_jdbc_table(spark: SparkSession, url: str, table: str, key: str | None = None,
                    partitions: int = 8, fetch_size: int = 10_000,
                    options: dict[str, str] | None = None) -> DataFrame:
    """All rows of ``table``. With a numeric ``key`` the read is split into
    ``partitions`` key ranges between the key's current minimum and maximum
    (rows outside, and NULL keys, land in the first or last range, so none
    is lost). ``options`` carries driver, user and password settings."""
    opts = {"url": url, "fetchsize": str(fetch_size), **(options or {})}

    def reader():
        r = spark.read.format("jdbc")
        for k, v in opts.items():
            r = r.option(k, v)
        return r

    if key is not None and partitions > 1:
        bounds = reader().option("query", f"SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}").load()
        lo, hi = bounds.select(F.col(bounds.columns[0]), F.col(bounds.columns[1])).first()
        if lo is not None and hi is not None and hi > lo:
            return (reader().option("dbtable", table).option("partitionColumn", key)
                    .option("lowerBound", str(lo)).option("upperBound", str(hi))
                    .option("numPartitions", str(partitions)).load())
    return reader().option("dbtable", table).load()


def land_tables(spark: SparkSession, url: str, tables: dict[str, tuple[str, str | None]], out_dir: str,
                partitions: int = 8, options: dict[str, str] | None = None) -> DataFrame:
    """Copies database tables to ``out_dir/<name>.parquet``. ``tables`` maps
    each target name to ``(database table, numeric split key or None)``.
    Returns ``tableName, rowCount`` read from the written files."""
    report = []
    for name, (table, key) in tables.items():
        path = f"{out_dir.rstrip('/')}/{name}.parquet"
        read_jdbc_table(spark, url, table, key, partitions, options=options).write.parquet(path)
        report.append((name, spark.read.parquet(path).count()))
    return spark.createDataFrame(report, "tableName string, rowCount bigint")
