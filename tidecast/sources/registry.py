"""A registry of fitted models and scalers as a Parquet table.

Fits are appended, never rewritten, partitioned by ``family`` and
``experiment`` so loads prune to the family asked for. Each fit row holds the
series key, the input list and the parameters as JSON, stamped with a
version; loading takes the latest version per series, so a refit wins over
the fits before it without deleting them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def save_fit(fits: DataFrame, root: str, family: str, key: str, params: Sequence[str],
             inputs: Sequence[str] = (), experiment: str = "default") -> None:
    """Append one row per series: ``key``, ``inputs``, ``params`` as JSON."""
    out = fits.select(
        F.col(key).cast("string").alias("series"),
        F.array(*[F.lit(c) for c in inputs]).cast("array<string>").alias("inputs"),
        F.to_json(F.struct(*params)).alias("params"),
        F.current_timestamp().alias("fitted_at"),
        F.unix_micros(F.current_timestamp()).alias("version"),
        F.lit(family).alias("family"), F.lit(experiment).alias("experiment"),
    )
    out.write.mode("append").partitionBy("family", "experiment").parquet(root)
