"""Session helpers shared by the jobs."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "shroud") -> SparkSession:
    """A session configured the way the jobs expect: UTC, AQE on, no UI."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        # Redaction is CPU-bound per row: keep post-shuffle partitions small
        # enough that every core gets text to work on.
        .config("spark.sql.adaptive.coalescePartitions.minPartitionSize", "64k")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


DAY_MICROS = 86_400_000_000


def utc_day(ts) -> "Column":
    """Calendar day (DATE) of a timestamp in UTC, whatever the session time zone."""
    from pyspark.sql import functions as F

    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(DAY_MICROS)).cast("int"))


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables, as a URI or path.

    Read from ``spark.checkpoint.dir``, else from the context's checkpoint
    folder; the session must name one, because a machine-local folder would
    not survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    return root.rstrip("/")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a fresh shared folder and read it back.

    Cuts the lineage: a lost executor costs a reread, not a recomputation.
    """
    return written(df, f"{shared_root(df.sparkSession)}/{name}-{uuid.uuid4().hex[:12]}")


def written(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new folder and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder as a plain path, for sinks that use Python's file API."""
    root = shared_root(spark)
    return root.removeprefix("file://").removeprefix("file:") if root.startswith("file:") else root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def spread(df):
    """Give CPU-heavy per-row work at least one partition per core.

    A small input stored as one row group scans as a single task; then it is
    worth one shuffle to use every core.  Inputs that already have as many
    splits as the cluster has cores (any large table) are returned as they are.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)
