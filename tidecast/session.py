"""Session helpers: a tuned local session for tests and benchmarks, and the
shared folder for checkpoints and job state."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, shuffle_partitions: int = 8,
                  app_name: str = "tidecast") -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    On a cluster the master and resources come from spark-submit; this helper
    only fixes the SQL settings the jobs rely on (UTC session zone, AQE).
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
    )
    if master:
        builder = builder.master(master)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _local_fallback(spark: SparkSession) -> str:
    """A scratch folder for local sessions (tests, one-machine runs) whose
    checkpoint folder is unset. On a cluster a machine-local folder would be
    lost with its executor, so there the setting is required."""
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    base = tempfile.mkdtemp(prefix="tidecast-state-")
    spark.conf.set("spark.checkpoint.dir", base)
    return base


def state_dir(spark: SparkSession, name: str) -> str:
    """A folder for job state (stream checkpoints, lineage cuts) under the
    cluster's shared checkpoint folder.

    The folder comes from ``spark.checkpoint.dir``. Only when the session has
    none (local runs and tests) a fresh scratch folder is made and registered,
    so that every later call in the session shares it.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        base = _local_fallback(spark)
        spark.sparkContext.setCheckpointDir(base)
    path = os.path.join(base, name) if "://" not in base else base.rstrip("/") + "/" + name
    return path


def landed(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet into a new folder under the session's state
    folder and read it back: later steps read only the columns they need."""
    path = state_dir(df.sparkSession, f"landed/{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has a reliable folder to write to."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    base = spark.conf.get("spark.checkpoint.dir", None) or _local_fallback(spark)
    sc.setCheckpointDir(base)
    return sc.getCheckpointDir()


def materialize(df):
    """Compute ``df`` once and cut its lineage with a reliable checkpoint in
    the session's checkpoint folder: later uses read the saved result, and a
    lost executor does not force the whole plan (e.g. a model fit) to rerun."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def fit_partitions(spark: SparkSession) -> int:
    """Partitions for grouped model fits: enough tasks to keep every core busy
    even though each group is small in bytes (adaptive execution sizes
    partitions by bytes, which undercounts per-group Python work)."""
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(spark.sparkContext.defaultParallelism * 4, shuffle)
