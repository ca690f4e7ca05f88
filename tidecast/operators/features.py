"""Series features: lags, previous values, percentage change, movement and
calendar parts, computed per series with windows that count rows, not days.

All windows of one call share ``partitionBy(*keys).orderBy(*order)``, so Spark
plans a single hash exchange on the series keys for the whole feature set.

Two change-column variants exist:

* ``prep``   -- preparation jobs: the first row's movement and change are 0; a
  change from 0 to a non-zero value is +-inf; nulls are compared as missing.
* ``upload`` -- feature tables for models: the previous value is taken as 0
  before comparing (so the first movement is the sign of the value), a change
  from 0 is 0, and every remaining null number becomes 0 at the end.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidecast.functions.dates import calendar_columns
from tidecast.functions.numeric import finite_or_null, sign_int

INF = float("inf")


def series_window(keys: Sequence[str], order: Sequence[str | Column]):
    return Window.partitionBy(*keys).orderBy(*order)


def lag_features(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                 y: str = "sales", lags: int = 7, prefix: str = "lag_",
                 fill: float | None = None) -> DataFrame:
    """Add ``lag_1`` .. ``lag_n``: the target 1..n rows earlier in the series.
    Rows without such an earlier row get ``fill`` (null by default)."""
    w = series_window(keys, order)
    cols = {}
    for k in range(1, lags + 1):
        c = F.lag(F.col(y), k).over(w)
        cols[f"{prefix}{k}"] = F.coalesce(c, F.lit(fill)) if fill is not None else c
    return df.withColumns(cols)


def calendar_features(df: DataFrame, day: str = "date") -> DataFrame:
    """Add day of week (Monday 0), quarter, month, year and day of year."""
    return df.withColumns(calendar_columns(day))


def change_columns(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                   y: str = "sales", variant: str = "prep") -> DataFrame:
    """Add ``prev_sales``, ``pct_change``, ``prev_pct_change``, ``movement`` and
    ``prev_movement`` for the series ordered by ``order``.

    ``pct_change`` compares values carried forward over nulls, so a null target
    does not break the chain of changes; ``movement`` compares raw values.
    """
    if variant not in ("prep", "upload"):
        raise ValueError(f"unknown variant {variant!r}")
    w = series_window(keys, order)
    yc = F.col(y)
    prev_y = F.lag(yc, 1).over(w)
    carried = F.last(yc, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    out = df.withColumns({"_tc_prev_y": prev_y, "_tc_f": carried})
    out = out.withColumn("_tc_f_prev", F.lag("_tc_f", 1).over(w))
    f, f_prev = F.col("_tc_f"), F.col("_tc_f_prev")
    p = F.col("_tc_prev_y")
    if variant == "prep":
        ratio = F.when(f_prev != 0, (f / f_prev - 1.0) * 100.0)
        pct = (
            F.when(f.isNull() | f_prev.isNull(), F.lit(0.0))
            .when((f_prev == 0) & (f == 0), F.lit(0.0))
            .when(f_prev == 0, F.when(f > 0, F.lit(INF)).otherwise(F.lit(-INF)))
            .otherwise(ratio)
        )
        movement = F.coalesce(sign_int(yc - p), F.lit(0))
        prev_sales = F.coalesce(p, F.lit(0.0))
    else:
        ratio = F.when(f_prev != 0, (f / f_prev - 1.0) * 100.0)
        pct = F.coalesce(finite_or_null(ratio), F.lit(0.0))
        movement = F.when(yc.isNull(), F.lit(0)).otherwise(
            sign_int(yc - F.coalesce(p, F.lit(0.0))))
        prev_sales = p
    out = out.withColumns({
        "prev_sales": prev_sales.cast("double"),
        "pct_change": pct.cast("double"),
        "movement": movement.cast("int"),
    })
    out = out.withColumns({
        "prev_pct_change": F.lag("pct_change", 1, 0.0).over(w).cast("double"),
        "prev_movement": F.lag("movement", 1, 0).over(w).cast("int"),
    })
    return out.drop("_tc_prev_y", "_tc_f", "_tc_f_prev")


def build_features(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                   y: str = "sales", day: str = "date", lags: int = 7,
                   zero_fill_cols: Sequence[str] | None = None) -> DataFrame:
    """The model-ready feature table (upload variant): lags 1..n, change
    columns, calendar parts, and finally every null or non-finite number in
    ``zero_fill_cols`` (default: target, lags and change columns) set to 0."""
    out = lag_features(df, keys, order, y=y, lags=lags)
    out = change_columns(out, keys, order, y=y, variant="upload")
    out = calendar_features(out, day)
    fill = list(zero_fill_cols) if zero_fill_cols is not None else (
        [y] + [f"lag_{k}" for k in range(1, lags + 1)] + ["prev_sales", "pct_change",
                                                          "prev_pct_change"])
    return out.withColumns({
        c: F.coalesce(finite_or_null(F.col(c)), F.lit(0.0)).cast("double") for c in fill
    })
