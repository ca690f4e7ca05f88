"""Models over whole panels: one pooled boosted-tree model for every store
department (or every product), and seasonal models per store and for the
marketplace as a whole.

Pooled models are fitted once on all series' training rows with targets and
lags divided by each series' mean absolute sales; each series' forecast then
recurses on its own predictions with the shared model compiled into a Column.
Seasonal fits run one series per ``applyInPandas`` group and return
parameters; forecasts evaluate them over each series' future rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidecast.functions.dates import calendar_columns
from tidecast.models.pooled import fit_pooled, pooled_column, predict_pooled
from tidecast.models.seasonal import (
    PARAMS_SCHEMA,
    fit_from_record,
    fit_seasonal,
    params_record,
)
from tidecast.operators.features import change_columns, lag_features
from tidecast.operators.metrics import backtest_metrics
from tidecast.operators.recursion import latest_observations, recursive_forecast
from tidecast.operators.splits import floor_share, order_series
from tidecast.plans import retail
from tidecast.session import fit_partitions, materialize
from tidecast.sources.sinks import write_by_key

LAGS = [f"lag_{k}" for k in range(1, 8)]
STORE_KEYS = ["store", "dept"]
STORE_INPUTS = (LAGS + ["prev_pct_change", "prev_movement", "month", "year", "dayofyear",
                        "quarter", "is_holiday"] + retail.SIGNALS)
PRODUCT_INPUTS = LAGS + ["prev_pct_change", "prev_movement", "dayofweek", "quarter", "month",
                         "year", "dayofyear"]
EPOCH = "1970-01-01"


def _scaled(df: DataFrame, scale: str) -> DataFrame:
    """Target and lags divided by the series scale, as model columns."""
    return df.withColumns({"y_scaled": F.col("sales") / F.col(scale),
                           **{f"{c}_s": F.col(c) / F.col(scale) for c in LAGS}})


def _model_names(inputs):
    return [f"{c}_s" if c in LAGS else c for c in inputs]


def _series_scale(values, window) -> "F.Column":
    m = F.avg(F.abs(values)).over(window)
    return F.when(m.isNull() | (m == 0), F.lit(1.0)).otherwise(m)


def store_panel_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    feats = retail.dept_feature_table(spark, tables_dir)
    return order_series(feats, STORE_KEYS, retail.PANEL_ORDER).withColumn(
        "in_test", F.col("position") > floor_share("n", 0.8))


def _scaled_store_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Panel rows scaled by each series' training weeks."""
    g = Window.partitionBy(*STORE_KEYS)
    return _scaled(store_panel_rows(spark, tables_dir).withColumn("scale", _series_scale(
        F.when(~F.col("in_test"), F.col("sales")), g)), "scale")


def pooled_panel_feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The inputs of the pooled store-department model, ranked by importance."""
    rows = _scaled_store_rows(spark, tables_dir)
    model = fit_pooled(rows.filter(~F.col("in_test")), _model_names(STORE_INPUTS), "y_scaled")
    found = zip(STORE_INPUTS, model.featureImportances.toArray().tolist())
    ranked = sorted(found, key=lambda r: (-r[1], r[0]))
    return spark.createDataFrame([(*r, i) for i, r in enumerate(ranked, 1)],
                                 "feature string, importance double, rank int")


def boosted_store_panel_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One pooled boosted-tree model over every store department (scaled per
    series), scored on each series' last 20% of weeks."""
    rows = _scaled_store_rows(spark, tables_dir)
    names = _model_names(STORE_INPUTS)
    model = fit_pooled(rows.filter(~F.col("in_test")), names, "y_scaled")
    test = predict_pooled(model, rows.filter("in_test"), names, "p_scaled")
    test = test.select(*STORE_KEYS, "date", "sales", "is_holiday",
                       F.col("sales").alias("actual"),
                       (F.col("p_scaled") * F.col("scale")).alias("prediction"))
    return backtest_metrics(test, STORE_KEYS, ["date", "sales", "is_holiday"],
                            metrics=("rmse", "acc_sign"))


def _future_signal_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    fut = retail.store_future_regressors(spark, tables_dir)
    entry = F.struct("date", F.struct(*retail.SIGNALS, "is_holiday").alias("v"))
    return fut.groupBy("store").agg(F.map_from_entries(F.collect_list(entry)).alias("future"))


def boosted_store_panel_forecast(spark: SparkSession, tables_dir: str,
                                 horizon: int = 8) -> DataFrame:
    """Next eight weeks of every store department from the pooled model refitted
    on all rows, with the stores' known future signals (0 where absent)."""
    rows = store_panel_rows(spark, tables_dir)
    g = Window.partitionBy(*STORE_KEYS)
    rows = _scaled(rows.withColumn("scale", _series_scale(F.col("sales"), g)), "scale")
    names = _model_names(STORE_INPUTS)
    model = fit_pooled(rows, names, "y_scaled")
    seeds = latest_observations(rows, STORE_KEYS, retail.PANEL_ORDER, carry=["scale"])
    seeds = seeds.join(_future_signal_map(spark, tables_dir), "store", "left")

    def signal(name):
        return lambda d: F.coalesce(F.element_at(F.col("future"), d)[name].cast("double"),
                                    F.lit(0.0))

    extra = {c: signal(c) for c in retail.SIGNALS + ["is_holiday"]}

    def predictor(inputs):
        scaled = dict(inputs)
        for c in LAGS:
            scaled[f"{c}_s"] = inputs[c] / F.col("scale")
        return pooled_column(model, scaled, names) * F.col("scale")

    fc = recursive_forecast(seeds, STORE_KEYS, predictor, horizon, step_days=7, extra=extra)
    return fc.select("store", "dept", "step", "date", "prediction")


def run_boosted_store_panel_forecast(spark: SparkSession, tables_dir: str,
                                     out_path: str) -> None:
    write_by_key(boosted_store_panel_forecast(spark, tables_dir), out_path, ["store"],
                 ["dept", "step"], fmt="parquet")


def product_panel_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    panel = retail.product_daily_sales_panel(spark, tables_dir).select(
        "stock_code", "date", "sales")
    keys = ["stock_code"]
    out = lag_features(panel, keys, ["date"], fill=0.0)
    out = change_columns(out, keys, ["date"], variant="upload")
    out = out.withColumns(calendar_columns("date"))
    return order_series(out, keys, ["date"])


def product_boosted_demand_forecast(spark: SparkSession, tables_dir: str,
                                    horizon: int = 14) -> DataFrame:
    """Next fourteen days for every stock code from one pooled boosted-tree
    model fitted on all codes' first 80% of days (sales scaled per code)."""
    rows = product_panel_rows(spark, tables_dir)
    g = Window.partitionBy("stock_code")
    rows = _scaled(rows.withColumn("scale", _series_scale(F.col("sales"), g)), "scale")
    names = _model_names(PRODUCT_INPUTS)
    model = fit_pooled(rows.filter(F.col("position") <= floor_share("n", 0.8)), names,
                       "y_scaled")
    seeds = latest_observations(rows, ["stock_code"], ["date"], carry=["scale"])
    return product_forecast_frame(seeds, model, names, horizon)


def product_forecast_frame(seeds: DataFrame, model, names, horizon: int = 14) -> DataFrame:
    """Recursive forecast of every product with the shared model. The model
    is small and the same for all series, so each task folds the horizon for
    all its series at once: one NumPy evaluation of the trees per step for
    the whole batch (no grouping, no shuffle)."""
    from tidecast.models.pooled import predict_arrays, tree_arrays
    from tidecast.operators.recursion import recursive_forecast_batch
    trees = tree_arrays(model)
    # model inputs from the recursion's layout: lags scaled, then the change
    # and calendar columns (the recursion's prev_sales, index 7, is not used)
    pick = [8, 9, 10, 11, 12, 13, 14]
    assert names == [f"{c}_s" for c in LAGS] + PRODUCT_INPUTS[7:]

    def run(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            scale = pdf["scale"].to_numpy(dtype=float)

            def predict(x):
                features = np.column_stack([x[:, :7] / scale[:, None], x[:, pick]])
                return predict_arrays(trees, features) * scale

            for step, dates, pred in recursive_forecast_batch(
                    list(pdf["recent"]), pdf["last_date"], horizon, predict, extra=()):
                yield pd.DataFrame({"stock_code": pdf["stock_code"].to_numpy(), "step": step,
                                    "date": dates.to_numpy(), "prediction": pred})

    return seeds.mapInPandas(run, "stock_code string, step int, date date, prediction double")


def product_forecast_columns(seeds: DataFrame, model, names, horizon: int = 14) -> DataFrame:
    """The same forecast with the trees compiled to a Column inside the Spark
    recursion fold (JVM-side, slower for many series)."""
    def predictor(inputs):
        scaled = dict(inputs)
        for c in LAGS:
            scaled[f"{c}_s"] = inputs[c] / F.col("scale")
        return pooled_column(model, scaled, names) * F.col("scale")

    fc = recursive_forecast(seeds, ["stock_code"], predictor, horizon)
    return fc.select("stock_code", "step", "date", "prediction")


# --------------------------------------------------------- seasonal per store

STORE_REGRESSORS = ["is_holiday"] + retail.SIGNALS
FIT_SCHEMA = f"key string, params {PARAMS_SCHEMA}"


def _fit_series_group(regressors):
    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("day_number")
        x = pdf[regressors].to_numpy(dtype=float) if regressors else None
        f = fit_seasonal(pdf["day_number"].to_numpy(dtype=float),
                         pdf["y"].to_numpy(dtype=float), x)
        return pd.DataFrame([{"key": str(pdf["key"].iloc[0]), "params": params_record(f)}])
    return fit


def seasonal_series_fits(series: DataFrame, regressors=()) -> DataFrame:
    """Fit the seasonal model per ``key`` on ``(key, date, y, regressors...)``."""
    frame = series.select(F.col("key").cast("string").alias("key"),
                          F.datediff("date", F.lit(EPOCH)).cast("double").alias("day_number"),
                          F.col("y").cast("double").alias("y"),
                          *[F.col(c).cast("double").alias(c) for c in regressors])
    frame = frame.repartition(fit_partitions(frame.sparkSession), "key")
    return materialize(frame.groupBy("key").applyInPandas(_fit_series_group(list(regressors)),
                                                          FIT_SCHEMA))


def _forecast_series_group(regressors):
    def forecast(pdf: pd.DataFrame) -> pd.DataFrame:
        fit = fit_from_record(pdf["params"].iloc[0])
        day = pdf["day_number"].to_numpy(dtype=float)
        x = pdf[regressors].to_numpy(dtype=float) if regressors else None
        pred, half = fit.predict(day, x), fit.half_width(day, x)
        return pdf[["key", "step", "date"]].assign(prediction=pred, lower=pred - half,
                                                   upper=pred + half)
    return forecast


def seasonal_series_forecast(future: DataFrame, fits: DataFrame, regressors=()) -> DataFrame:
    """Predictions and 95% bounds for the rows ``(key, step, date, regressors...)``."""
    rows = future.select(F.col("key").cast("string").alias("key"),
                         F.col("step").cast("int").alias("step"), "date",
                         F.datediff("date", F.lit(EPOCH)).alias("day_number"),
                         *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c)
                           for c in regressors]).join(fits, "key")
    return rows.groupBy("key").applyInPandas(
        _forecast_series_group(list(regressors)),
        "key string, step int, date date, prediction double, lower double, upper double")


def seasonal_store_regressor_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each store's weekly total from a seasonal model with outside regressors,
    over the future weeks whose signals are already known."""
    totals = retail.store_total_weekly_sales(spark, tables_dir).select("store", "date",
                                                                       "sales")
    sig = retail.unique_store_signals(spark, tables_dir)
    hist = totals.join(sig, ["store", "date"], "left").select(
        F.col("store").alias("key"), "date", F.col("sales").alias("y"),
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in STORE_REGRESSORS])
    fits = seasonal_series_fits(hist, STORE_REGRESSORS)
    fut = retail.store_future_regressors(spark, tables_dir)
    out = seasonal_series_forecast(fut.withColumnRenamed("store", "key"), fits, STORE_REGRESSORS)
    return out.select(F.col("key").cast("bigint").alias("store"), "step", "date", "prediction",
                      "lower", "upper")


def marketplace_seasonal_forecast(spark: SparkSession, tables_dir: str,
                                  horizon: int = 28) -> DataFrame:
    """The marketplace's daily revenue for the next 28 days with a 95% interval."""
    daily = retail.marketplace_true_daily_revenue(spark, tables_dir)
    fits = seasonal_series_fits(daily.select(F.lit("all").alias("key"), "date",
                                             F.col("revenue").alias("y")))
    last = daily.agg(F.max("date").alias("last"))
    steps = last.select(F.lit("all").alias("key"), "last",
                        F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    out = seasonal_series_forecast(
        steps.withColumn("date", F.date_add("last", F.col("step"))), fits)
    return out.select("step", "date", "prediction", "lower", "upper")
