"""Backtest scoring: error metrics and movement accuracies per series.

Movements are taken *within the scored rows* (the holdout), ordered in time:

* ``sign``   -- sign of the change from the previous scored row, 0 on the first;
  the rule compares the actual's and the prediction's signs.
* ``up``     -- "strictly rose" flags, false on the first scored row.
* ``stored`` -- the series' own ``movement`` column against the sign of the
  prediction's change, the prediction before the first scored row taken as 0.

All metrics are one grouped aggregate per series (partial aggregation on the
map side), after a window pass that shares the series partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidecast.functions.numeric import MACHINE_EPSILON, sign_int


def add_movements(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                  y: str = "actual", p: str = "prediction",
                  movement: str | None = None) -> DataFrame:
    """Add ``actual_move``, ``predicted_move`` (sign rule), ``actual_up``,
    ``predicted_up`` (up rule) and, given ``movement``, ``stored_move``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    prev_y = F.lag(F.col(y), 1).over(w)
    prev_p = F.lag(F.col(p), 1).over(w)
    cols = {
        "actual_move": F.coalesce(sign_int(F.col(y) - prev_y), F.lit(0)),
        "predicted_move": F.coalesce(sign_int(F.col(p) - prev_p), F.lit(0)),
        "actual_up": F.coalesce(F.col(y) > prev_y, F.lit(False)),
        "predicted_up": F.coalesce(F.col(p) > prev_p, F.lit(False)),
    }
    if movement is not None:
        cols["stored_move"] = sign_int(F.col(p) - F.coalesce(prev_p, F.lit(0.0)))
    return df.withColumns(cols)


def _pct_equal(a: str, b: str) -> Column:
    return (100.0 * F.avg((F.col(a) == F.col(b)).cast("double"))).cast("double")


def backtest_metrics(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                     y: str = "actual", p: str = "prediction",
                     movement: str | None = None,
                     metrics: Sequence[str] = ("mse", "rmse", "mae", "mape",
                                               "acc_sign", "acc_up"),
                     count_col: str = "test_rows") -> DataFrame:
    """Score the rows of ``df`` (already restricted to the scored rows) per series.

    Available metrics: ``mse``, ``rmse``, ``mae``, ``mape`` (a fraction; a zero
    actual divides by machine epsilon), ``acc_sign``, ``acc_up`` and
    ``acc_stored`` (needs ``movement``). Accuracies are percentages.
    """
    scored = add_movements(df, keys, order, y=y, p=p, movement=movement)
    err = F.col(y) - F.col(p)
    available = {
        "mse": F.avg(err * err),
        "rmse": F.sqrt(F.avg(err * err)),
        "mae": F.avg(F.abs(err)),
        "mape": F.avg(F.abs(err) / F.greatest(F.abs(F.col(y)), F.lit(MACHINE_EPSILON))),
        "acc_sign": _pct_equal("actual_move", "predicted_move"),
        "acc_up": _pct_equal("actual_up", "predicted_up"),
        "acc_stored": _pct_equal(movement or "movement", "stored_move") if movement else None,
    }
    aggs = [F.count(F.lit(1)).cast("bigint").alias(count_col)]
    for m in metrics:
        expr = available.get(m)
        if expr is None:
            raise ValueError(f"metric {m!r} needs a movement column or is unknown")
        aggs.append(expr.cast("double").alias(m))
    return scored.groupBy(*keys).agg(*aggs)
