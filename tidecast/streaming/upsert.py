"""Idempotent upserts from Structured Streaming micro-batches into Parquet
tables, without a transactional table format.

Two sinks:

* :func:`replace_keys_sink` -- for streaming aggregates in ``update`` mode,
  whose batches carry the complete new value of every changed key: the
  changed keys' partitions are replaced (dynamic partition overwrite).
* :class:`BucketUpsert` -- for results that must be recomputed from all rows
  of a key (latest fetch wins, restarts overwrite epochs, an upload becomes
  rejected). Each batch's raw rows land under ``(bucket, batch_id)``; then the
  result of every touched hash bucket is recomputed from its landed rows and
  the bucket's partition of the result table is replaced. A replayed batch
  after a restart overwrites the same landing folder, so nothing is counted
  twice; keys never leave their bucket, so untouched buckets stay valid.

Both are deterministic functions of the rows seen so far, so a restart from
the stream checkpoint converges to the same table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKET = "_bucket"
BATCH = "_batch"
PLACEHOLDER = "_placeholder"


def _dynamic_overwrite(df: DataFrame, path: str, partitions: Sequence[str]) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partitions).parquet(path))


def replace_keys_sink(path: str, partition: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch sink replacing the partitions of the keys in each batch."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        _dynamic_overwrite(batch, path, [partition])
    return sink


def bucket_of(cols: Sequence[str], buckets: int):
    return F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.lit(buckets)).cast("int")


class BucketUpsert:
    """foreachBatch sink that recomputes touched hash buckets from landed rows.

    ``recompute`` maps all landed raw rows of some buckets (with the columns
    ``_bucket`` and ``_batch``, the number of the batch that brought a row) to
    result rows; it must keep ``_bucket``.
    """

    def __init__(self, landing: str, table: str, keys: Sequence[str], buckets: int,
                 recompute: Callable[[DataFrame], DataFrame]):
        self.landing, self.table, self.keys = landing, table, list(keys)
        self.buckets, self.recompute = buckets, recompute

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.withColumns({BUCKET: bucket_of(self.keys, self.buckets),
                                  BATCH: F.lit(int(batch_id))})
        _dynamic_overwrite(rows, self.landing, [BUCKET, BATCH])
        # at most `buckets` small integers reach the driver
        touched = sorted({r[0] for r in rows.select(BUCKET).distinct().collect()})
        if not touched:
            return
        landed = spark.read.parquet(self.landing).filter(F.col(BUCKET).isin(touched))
        result = self.recompute(landed).withColumn(PLACEHOLDER, F.lit(False))
        marks = spark.createDataFrame([(b,) for b in touched], f"{BUCKET} int").withColumn(
            PLACEHOLDER, F.lit(True))
        out = result.unionByName(marks, allowMissingColumns=True)
        _dynamic_overwrite(out, self.table, [BUCKET])

    def read(self, spark: SparkSession) -> DataFrame:
        """The current result table (placeholders and bucket column removed)."""
        return (spark.read.parquet(self.table).filter(~F.col(PLACEHOLDER))
                .drop(PLACEHOLDER, BUCKET))
