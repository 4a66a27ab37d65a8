"""Session settings and the shared work folder for written tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app: str = "hoopframe",
                  shuffle_partitions: int = 8, checkpoint_dir: str | None = None) -> SparkSession:
    """A session with the settings the jobs are tuned for.

    AQE re-plans joins and coalesces small shuffle partitions at run time and
    splits skewed join partitions; the session time zone is UTC so that fetch
    instants fall on UTC calendar days. Streaming state lives in RocksDB, so
    per-game state does not have to fit in executor heap. ``checkpoint_dir``
    is the shared work folder where the installation doesn't set one.
    """
    builder = SparkSession.builder
    if checkpoint_dir:
        builder = builder.config(CHECKPOINT_CONF, checkpoint_dir)
    spark = (
        builder.master(master).appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables: the session's
    ``spark.checkpoint.dir``, a static setting given when the session starts.
    On a cluster it must name storage that every executor can reach."""
    conf = spark.conf.get(CHECKPOINT_CONF, None)
    if not conf:
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder before running jobs")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(conf)
    return conf.rstrip("/")


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A folder, unique to this run, under the shared work folder."""
    return f"{work_dir(spark)}/{job}-{uuid.uuid4().hex[:12]}"


def reliable_checkpoint(df: DataFrame, name: str = "stage") -> DataFrame:
    """Writes ``df`` once as Parquet under the shared work folder and returns
    the written table.

    This cuts the lineage like a checkpoint, so a lost executor never forces
    the upstream parse or joins to rerun. Unlike an RDD checkpoint it computes
    the frame only once, stores it columnar and compressed, and later reads
    prune columns and push filters into the scan."""
    path = new_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, name: str = "stage") -> tuple[DataFrame, int]:
    """``reliable_checkpoint`` with the row count, which is read back from the
    written files' footers."""
    written = reliable_checkpoint(df, name)
    return written, written.count()


def run_concurrently(tasks: dict, max_workers: int = 4) -> dict:
    """Runs independent Spark jobs from a few driver threads and returns
    each task's result by name.

    Small jobs (a report, one export) leave most executors idle while the
    driver plans and commits them; submitting several at once lets the
    scheduler fill those slots. A task's exception is raised when its
    result is collected, after all tasks have finished."""
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
    return {name: f.result() for name, f in futures.items()}
