"""Chronological splits of each series, by row position.

Split points are computed in double precision and floored, per series, from
``count(*)`` over the series window; no data leaves the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def order_series(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                 position: str = "position", size: str = "n") -> DataFrame:
    """Number the rows of each series 1..n in ``order`` and add the series size."""
    w = Window.partitionBy(*keys).orderBy(*order)
    g = Window.partitionBy(*keys)
    return df.withColumns({
        position: F.row_number().over(w).cast("bigint"),
        size: F.count(F.lit(1)).over(g).cast("bigint"),
    })


def floor_share(n: str | Column, ratio: float) -> Column:
    n = F.col(n) if isinstance(n, str) else n
    return F.floor(n.cast("double") * F.lit(float(ratio))).cast("bigint")


def time_split(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
               ratio: float = 0.8, label: str = "in_test") -> DataFrame:
    """Flag the rows after the first ``floor(n * ratio)`` of each series as test."""
    out = order_series(df, keys, order, "_ts_pos", "_ts_n")
    return out.withColumn(label, F.col("_ts_pos") > floor_share("_ts_n", ratio)).drop(
        "_ts_pos", "_ts_n")


def train_val_test_labels(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                          ratio: float = 0.8, fit_ratio: float = 0.8) -> DataFrame:
    """Label rows ``train``, ``validation`` or ``test``: the first
    ``floor(n * ratio)`` rows are history, whose first ``floor(n_train *
    fit_ratio)`` rows fit and the rest validate."""
    out = order_series(df, keys, order)
    n_train = floor_share("n", ratio)
    n_fit = F.floor(n_train.cast("double") * F.lit(float(fit_ratio))).cast("bigint")
    return out.withColumn(
        "split",
        F.when(F.col("position") <= n_fit, F.lit("train"))
        .when(F.col("position") <= n_train, F.lit("validation"))
        .otherwise(F.lit("test")),
    )
