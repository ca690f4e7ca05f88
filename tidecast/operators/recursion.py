"""Recursive multi-step forecasting, one state row per series.

A window cannot read its own output, so each series is first reduced to a
seed row (its last date, last ``k`` targets newest first, and the change
state of its last row). The horizon is then folded inside that row with
``aggregate(sequence(1, horizon), ...)``: every step builds the model inputs
from history and earlier predictions, evaluates the predictor (any Column
expression of the inputs) and appends one struct; ``inline`` turns the
structs into rows. There is one Spark stage per forecast, not one job per
day, and no Python in the loop.

Two ways of building a step's inputs are offered:

* ``aligned`` (default) -- the extended series is history followed by the
  earlier predictions; ``lag_k`` is its k-th value from the end, and the
  change inputs are recomputed from ``lag_1`` and ``lag_2`` as in training.
* ``legacy`` -- history never shifts: ``lag_k`` is the prediction of step
  ``i-k+1`` when ``k <= i`` and otherwise the k-th last history value; the
  first step copies the last row's own previous-value state, the second uses
  0 change and the last row's movement, later steps compare the two previous
  predictions and use 0 movement.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pandas as pd

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidecast.functions.dates import calendar_columns

Predictor = Callable[[Mapping[str, Column]], Column]
LAG_NAMES = [f"lag_{k}" for k in range(1, 8)]


def latest_observations(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                        y: str = "sales", k: int = 7, day: str = "date",
                        carry: Sequence[str] = ()) -> DataFrame:
    """One row per series: ``last_date``, ``recent`` (the last ``k`` targets,
    newest first) and the ``carry`` columns of the last row.

    The newest ``k`` rows are picked with a descending ``row_number() <= k``,
    which Spark plans as a group limit applied before the shuffle too, so a
    series of any size sends at most ``k`` rows per task across the network.
    """
    desc = [(F.col(c) if isinstance(c, str) else c).desc() for c in order] \
        if all(isinstance(c, str) for c in order) else None
    if desc is None:
        raise ValueError("latest_observations needs column names as the order")
    w = Window.partitionBy(*keys).orderBy(*desc)
    top = df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") <= k)
    rows = F.sort_array(F.collect_list(F.struct(
        F.col("_rank"), F.col(y).cast("double").alias("y"), F.col(day).alias("d"),
        *[F.col(c).alias(f"c{i}") for i, c in enumerate(carry)])))
    agg = top.groupBy(*keys).agg(rows.alias("_rows"))
    first = F.col("_rows")[0]
    return agg.select(*keys, first["d"].alias("last_date"),
                      F.transform("_rows", lambda e: e["y"]).alias("recent"),
                      *[first[f"c{i}"].alias(c) for i, c in enumerate(carry)])


def mean_of_lags(inputs: Mapping[str, Column]) -> Column:
    """The fixed predictor: mean of ``lag_1`` .. ``lag_7``."""
    total = inputs["lag_1"]
    for name in LAG_NAMES[1:]:
        total = total + inputs[name]
    return total / 7.0


def _pct(a: Column, b: Column) -> Column:
    return F.when(b == 0, F.lit(0.0)).otherwise((a / b - 1.0) * 100.0)


def recursive_forecast(seed: DataFrame, keys: Sequence[str], predictor: Predictor,
                       horizon: int | Column = 14, step_days: int = 1,
                       state: str = "aligned", extra: Mapping[str, Column] | None = None,
                       keep: Sequence[str] = ()) -> DataFrame:
    """Forecast every series of ``seed`` ``horizon`` steps ahead.

    ``seed`` holds ``keys``, ``last_date`` and ``recent`` (see
    :func:`latest_observations`); ``legacy`` also needs ``prev_sales``,
    ``prev_pct_change``, ``prev_movement`` and ``movement`` of the last row.
    ``extra`` adds inputs per step (e.g. known future signals or zeros), given
    as Columns of the seed row; a value that is a function of the step's date
    Column is called with it. ``horizon`` may be a Column (per-series
    horizons); a horizon below 1 gives no rows.

    Returns ``keys``, ``step``, ``date``, the step's inputs and ``prediction``.
    """
    if state not in ("aligned", "legacy"):
        raise ValueError(f"unknown state {state!r}")
    extra = dict(extra or {})
    h = horizon if isinstance(horizon, Column) else F.lit(int(horizon))
    steps = F.when(h >= 1, F.sequence(F.lit(1), h)).otherwise(
        F.array().cast("array<int>"))
    recent = F.col("recent")

    def inputs_at(step: Column, pred_at) -> dict[str, Column]:
        """Model inputs of ``step``; ``pred_at(j)`` is step j's prediction."""
        i = step - 1
        if state == "aligned":
            lags = {f"lag_{k}": F.coalesce(
                F.when(F.lit(k) <= i, pred_at(i - k + 1))
                .otherwise(F.try_element_at(recent, F.lit(k) - i)), F.lit(0.0))
                for k in range(1, 8)}
            prev_sales = lags["lag_1"]
            prev_pct = _pct(lags["lag_1"], lags["lag_2"])
            prev_mv = F.signum(lags["lag_1"] - lags["lag_2"]).cast("int")
        else:
            lags = {f"lag_{k}": F.when(F.lit(k) <= i, pred_at(i - k + 1))
                    .otherwise(F.coalesce(F.try_element_at(recent, F.lit(k)), F.lit(0.0)))
                    for k in range(1, 8)}
            p1, p2 = pred_at(i), pred_at(i - 1)
            prev_sales = F.when(i == 0, F.col("prev_sales")).otherwise(p1)
            prev_pct = (F.when(i == 0, F.col("prev_pct_change"))
                        .when(i == 1, F.lit(0.0)).otherwise(_pct(p1, p2)))
            prev_mv = (F.when(i == 0, F.col("prev_movement"))
                       .when(i == 1, F.col("movement")).otherwise(F.lit(0))).cast("int")
        date = F.date_add(F.col("last_date"), step * step_days)
        inputs: dict[str, Column] = dict(lags)
        inputs.update({"prev_sales": prev_sales.cast("double"),
                       "prev_pct_change": prev_pct.cast("double"),
                       "prev_movement": prev_mv, "date": date, "step": step})
        inputs.update(calendar_columns(date))
        for name, value in extra.items():
            inputs[name] = value(date) if callable(value) else value
        return inputs

    def merge(acc: Column, step: Column) -> Column:
        # acc.last: the last seven predictions, newest first; acc.all: every
        # prediction so far, oldest first (doubles only, appended per step)
        last = acc["last"]
        i = step - 1
        pred = predictor(inputs_at(step, lambda j: F.try_element_at(last, i - j + 1)))
        pred = pred.cast("double")
        return F.struct(F.slice(F.concat(F.array(pred), last), 1, 7).alias("last"),
                        F.concat(acc["all"], F.array(pred)).alias("all"))

    zero = F.struct(F.array().cast("array<double>").alias("last"),
                    F.array().cast("array<double>").alias("all"))
    folded = seed.select("*", F.aggregate(steps, zero, merge)["all"].alias("_all"))

    def row(step: Column) -> Column:
        inputs = inputs_at(step, lambda j: F.try_element_at(F.col("_all"), j))
        return F.struct(step.alias("step"), inputs["date"].alias("date"),
                        *[inputs[n].alias(n) for n in LAG_NAMES],
                        inputs["prev_sales"].alias("prev_sales"),
                        inputs["prev_pct_change"].alias("prev_pct_change"),
                        inputs["prev_movement"].alias("prev_movement"),
                        F.element_at(F.col("_all"), step).alias("prediction"))

    rows = F.transform(F.sequence(F.lit(1), F.size("_all")), row)
    rows = F.when(F.size("_all") > 0, rows)
    # inline_outer: the optimizer infers no filter from an outer generator, so
    # the fold is evaluated once per series instead of being copied into a
    # size() > 0 predicate; the null row of an empty horizon is dropped after.
    return folded.select(*keys, *keep, F.inline_outer(rows)).filter(
        F.col("step").isNotNull())


def recursive_forecast_np(recent: Sequence[float], last_date: pd.Timestamp, horizon: int,
                          predict: Callable[[np.ndarray], float], step_days: int = 1,
                          extra: Sequence[float] = (0.0, 0.0)) -> list[dict]:
    """The aligned recursion for one series in NumPy, for predictors that are
    cheap to evaluate on a vector but costly as a Column (large tree
    ensembles). Inputs per step, in model order: lag_1..lag_7, prev_sales,
    prev_pct_change, prev_movement, the calendar parts of the step's date,
    then ``extra``. Used inside grouped tasks, one series per call."""
    hist = list(recent)
    rows = []
    for step in range(1, horizon + 1):
        lags = [hist[k] if k < len(hist) else 0.0 for k in range(7)]
        l1, l2 = lags[0], lags[1]
        pct = 0.0 if l2 == 0 else (l1 / l2 - 1.0) * 100.0
        day = last_date + pd.Timedelta(days=step * step_days)
        x = np.array(lags + [l1, pct, float(np.sign(l1 - l2)), float(day.weekday()),
                             float(day.quarter), float(day.month), float(day.year),
                             float(day.dayofyear), *extra], dtype=float)
        pred = float(predict(x))
        rows.append({"step": step, "date": day.date(), "prediction": pred})
        hist.insert(0, pred)
    return rows


def recursive_forecast_batch(recent: Sequence[Sequence[float]], last_date: pd.Series,
                             horizon: int, predict: Callable[[np.ndarray], np.ndarray],
                             step_days: int = 1, extra: Sequence[float] = (0.0, 0.0),
                             days: np.ndarray | None = None):
    """The aligned recursion for many series at once (one row each): per step,
    the inputs of every series form one matrix (same layout as
    :func:`recursive_forecast_np`) and ``predict`` maps it to one prediction
    per series. ``days`` (series by step, days since 1970) gives the steps' dates
    where they aren't evenly spaced. Yields ``(step, dates, predictions)`` per step."""
    n = len(recent)
    hist = np.zeros((n, 7))
    for i, r in enumerate(recent):
        vals = list(r)[:7]
        hist[i, :len(vals)] = vals
    dates = pd.to_datetime(pd.Series(last_date).reset_index(drop=True))
    extra_cols = [np.full(n, float(e)) for e in extra]
    for step in range(1, horizon + 1):
        l1, l2 = hist[:, 0], hist[:, 1]
        with np.errstate(divide="ignore", invalid="ignore"):
            pct = np.where(l2 == 0, 0.0, (l1 / np.where(l2 == 0, 1.0, l2) - 1.0) * 100.0)
        day = (dates + pd.Timedelta(days=step * step_days) if days is None
               else pd.Series(pd.to_datetime(days[:, step - 1], unit="D")))
        cal = [day.dt.weekday, day.dt.quarter, day.dt.month, day.dt.year, day.dt.dayofyear]
        x = np.column_stack([hist, l1, pct, np.sign(l1 - l2),
                             *[c.to_numpy(dtype=float) for c in cal], *extra_cols])
        pred = np.asarray(predict(x), dtype=float)
        yield step, day.dt.date, pred
        hist = np.column_stack([pred, hist[:, :6]])
