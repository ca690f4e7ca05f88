"""General series operators: naming a raw table as a series, choosing model
inputs, imputing and dropping unscorable rows, and the joins that put
predictions, actuals and outside regressors beside a series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidecast.functions.numeric import finite_or_null, sign_int, zero_fill

NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
           T.DecimalType, T.BooleanType)


def as_series(df: DataFrame, date: str | None = None, target: str = "sales_data_current",
              keys: Sequence[str] = ()) -> DataFrame:
    """Name a raw table as a series: ``date`` (the given column, else the first
    column that is neither a key nor the target) and ``sales`` (the target,
    required). Other columns are kept unchanged."""
    if target not in df.columns:
        raise ValueError(f"the series needs a target column {target!r}")
    if date is None:
        candidates = [c for c in df.columns if c not in (*keys, target)]
        if not candidates:
            raise ValueError("the series needs a date column")
        date = candidates[0]
    rest = [c for c in df.columns if c not in (*keys, date, target)]
    return df.select(*keys, F.col(date).alias("date"),
                     F.col(target).cast("double").alias("sales"), *rest)


def select_features(df: DataFrame, exclude: Sequence[str] = ("date", "sales", "movement",
                                                             "pct_change"),
                    keys: Sequence[str] = ()) -> list[str]:
    """Model inputs: every numeric or boolean column except the excluded ones
    (the target and the columns that contain it) and the keys; booleans are
    used as 0/1. Text columns are never inputs."""
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, NUMERIC) and f.name not in (*exclude, *keys)]


def numeric_inputs(df: DataFrame, inputs: Sequence[str]) -> DataFrame:
    """Cast the chosen inputs to double (booleans to 0/1)."""
    return df.withColumns({c: F.col(c).cast("int").cast("double")
                           if isinstance(df.schema[c].dataType, T.BooleanType)
                           else F.col(c).cast("double") for c in inputs})


def mean_impute(df: DataFrame, cols: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    """Missing and infinite values become the series' mean of its finite values."""
    g = Window.partitionBy(*keys)
    return df.withColumns({c: F.coalesce(finite_or_null(F.col(c)),
                                         F.avg(finite_or_null(F.col(c))).over(g))
                           for c in cols})


def zero_filled(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Missing and infinite values become 0."""
    return df.withColumns({c: zero_fill(c) for c in cols})


def drop_unscored(df: DataFrame, cols: Sequence[str] = ("actual", "prediction")) -> DataFrame:
    """Drop rows whose actual or prediction is missing or not finite."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & finite_or_null(F.col(c)).isNotNull()
    return df.filter(cond)


def attach_predictions(history: DataFrame, scored: DataFrame, keys: Sequence[str],
                       date: str = "date") -> DataFrame:
    """Holdout predictions beside the whole history; other rows get null."""
    return history.join(scored.select(*keys, date, "prediction"), [*keys, date], "left")


def restrict_to_dates(forecast: DataFrame, holdout: DataFrame, keys: Sequence[str],
                      date: str = "date") -> DataFrame:
    """Forecast rows whose date is one of the holdout's dates."""
    return forecast.join(holdout.select(*keys, date).distinct(), [*keys, date], "left_semi")


def lookup_movement(holdout: DataFrame, forecast: DataFrame, keys: Sequence[str],
                    date: str = "date") -> DataFrame:
    """The predicted movement of each holdout date (0 where none)."""
    moves = forecast.select(*keys, date, F.col("predicted_move").alias("_pm"))
    return holdout.join(moves, [*keys, date], "left").withColumn(
        "predicted_move", F.coalesce(F.col("_pm"), F.lit(0))).drop("_pm")


def add_regressors(series: DataFrame, side: DataFrame, on: Sequence[str],
                   fill: Sequence[str] | None = None) -> DataFrame:
    """Outside data as model inputs: a left join on a key that must be unique
    in ``side`` (a repeated key fails the job), then missing numbers as 0."""
    checked = fail_on_repeated_keys(side, on, "regressor table repeats a join key")
    out = series.join(checked, list(on), "left")
    cols = fill if fill is not None else [c for c in select_features(side) if c not in on]
    return zero_filled(out, cols)


def fail_on_repeated_keys(df: DataFrame, keys: Sequence[str], message: str) -> DataFrame:
    """``df`` unchanged, but the job fails if two rows share ``keys``. The
    check is a filter predicate, so the optimizer cannot prune it away."""
    counted = df.withColumn("_key_rows", F.count(F.lit(1)).over(Window.partitionBy(*keys)))
    check = F.when(F.col("_key_rows") > 1, F.raise_error(F.lit(message))).otherwise(F.lit(True))
    return counted.filter(check).drop("_key_rows")


def distinct_series(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The distinct series keys."""
    return df.select(*keys).distinct()


def date_span(df: DataFrame, keys: Sequence[str] = (), date: str = "date") -> DataFrame:
    """First and last date per series."""
    return df.groupBy(*keys).agg(F.min(date).alias("first_date"),
                                 F.max(date).alias("last_date"))


def predicted_movement(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                       p: str = "prediction") -> DataFrame:
    """The previous prediction (0 on the first row) and the three-way move to it."""
    w = Window.partitionBy(*keys).orderBy(*order)
    prev = F.lag(F.col(p), 1, 0.0).over(w)
    return df.withColumns({"prev_prediction": prev,
                           "predicted_move": sign_int(F.col(p) - prev)})


def date_spine(spans: DataFrame, keys: Sequence[str], start: str = "start",
               end: str = "end", out: str = "date") -> DataFrame:
    """Every day from ``start`` to ``end`` inclusive, per span. A span whose
    start is after its end gives no day (``sequence`` would count down)."""
    valid = spans.filter(F.col(start) <= F.col(end))
    return valid.select(*keys, F.explode(F.sequence(F.col(start), F.col(end))).alias(out))
