"""Jobs over per-epoch training logs: which logged epochs set a new best
validation error, and each run's best checkpoint once restarts have
overwritten repeated epochs.

A run's log is ordered by the time each row was logged; exact repeats of a row
count once. All work is windows and aggregates partitioned by ``run_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidecast.sources.tables import read_table


def log_order() -> list:
    """Log order within a run: time logged, then epoch, then validation error
    (nulls last), then training loss, which makes it total."""
    return ["logged_at", "epoch", F.col("val_error").asc_nulls_last(), "train_loss"]


def best_flags(log: DataFrame) -> DataFrame:
    """``best_so_far``: least validation error up to the row; ``is_best``: the
    row's error is strictly below every earlier one (ties are no gain)."""
    w = Window.partitionBy("run_id").orderBy(*log_order())
    before = F.min("val_error").over(w.rowsBetween(Window.unboundedPreceding, -1))
    upto = F.min("val_error").over(w.rowsBetween(Window.unboundedPreceding, 0))
    ve = F.col("val_error")
    return log.select(
        "run_id", "epoch", "logged_at", "train_loss", "val_error",
        (ve.isNotNull() & (before.isNull() | (ve < before))).alias("is_best"),
        upto.alias("best_so_far"))


def training_log_best_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each logged epoch flagged when it sets a strict new best validation error."""
    return best_flags(read_table(spark, tables_dir, "epoch_logs").dropDuplicates())


def effective_epochs(log: DataFrame) -> DataFrame:
    """One row per run and epoch: the latest logged row (ties: smallest
    validation error, nulls last), with how many distinct rows the epoch had."""
    w = Window.partitionBy("run_id", "epoch").orderBy(
        F.col("logged_at").desc(), F.col("val_error").asc_nulls_last(), "train_loss")
    g = Window.partitionBy("run_id", "epoch")
    return (log.withColumns({"_rn": F.row_number().over(w),
                             "versions": F.count(F.lit(1)).over(g)})
            .filter("_rn = 1").drop("_rn"))


def best_checkpoint(log: DataFrame) -> DataFrame:
    """Per run: distinct epochs, the epoch of least effective validation error
    (ties to the smaller epoch), that error, and whether a restart happened."""
    eff = effective_epochs(log.dropDuplicates())
    best = F.min(F.when(F.col("val_error").isNotNull(), F.struct("val_error", "epoch")))
    agg = eff.groupBy("run_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("epochs"),
        best.alias("b"),
        F.max(F.col("versions") > 1).alias("restarted"))
    return agg.select("run_id", "epochs", F.col("b.epoch").cast("int").alias("best_epoch"),
                      F.col("b.val_error").alias("best_val_error"), "restarted")


def epoch_best_checkpoint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each run's best epoch after restarts overwrote repeated epochs."""
    return best_checkpoint(read_table(spark, tables_dir, "epoch_logs"))


def append_log(log: DataFrame, path: str) -> None:
    """Append new epochs to a log table without rewriting earlier files."""
    log.write.mode("append").partitionBy("run_id").parquet(path)


# ------------------------------------------------------ reference SQL (DuckDB)

TRAINING_LOG_BEST_FLAGS_SQL = """
WITH l AS (SELECT DISTINCT * FROM epoch_logs),
o AS (
  SELECT *,
    min(val_error) OVER (PARTITION BY run_id
      ORDER BY logged_at, epoch, val_error NULLS LAST, train_loss
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before,
    min(val_error) OVER (PARTITION BY run_id
      ORDER BY logged_at, epoch, val_error NULLS LAST, train_loss
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS best_so_far
  FROM l
)
SELECT run_id, epoch, logged_at, train_loss, val_error,
  (val_error IS NOT NULL AND (before IS NULL OR val_error < before)) AS is_best, best_so_far
FROM o"""

EPOCH_BEST_CHECKPOINT_SQL = """
WITH l AS (SELECT DISTINCT * FROM epoch_logs),
e AS (
  SELECT *, count(*) OVER (PARTITION BY run_id, epoch) AS versions FROM l
  QUALIFY row_number() OVER (PARTITION BY run_id, epoch
                             ORDER BY logged_at DESC, val_error NULLS LAST, train_loss) = 1
),
b AS (
  SELECT run_id, epoch, val_error FROM e WHERE val_error IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY val_error, epoch) = 1
)
SELECT e.run_id, count(*)::BIGINT AS epochs, any_value(b.epoch)::INT AS best_epoch,
  any_value(b.val_error) AS best_val_error, max(versions > 1) AS restarted
FROM e LEFT JOIN b ON e.run_id = b.run_id GROUP BY e.run_id"""
