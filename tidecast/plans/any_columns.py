"""A sales model per series on whatever numeric columns the data brings.

The caller names the series key and the target. Every other numeric or boolean
column is a model input beside the lags, changes and calendar parts derived
from the target; text columns never are.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidecast.models.gbm import fit_boosted, importance
from tidecast.operators.features import build_features
from tidecast.operators.metrics import backtest_metrics
from tidecast.operators.series import as_series, numeric_inputs, select_features, zero_filled
from tidecast.plans.upload_models import (
    BOOSTED_DEPTH,
    BOOSTED_MAX_TREES,
    BOOSTED_PATIENCE,
    BOOSTED_RATE,
)
from tidecast.plans.weather_sales import WEATHER, weather_sales_join
from tidecast.session import fit_partitions, materialize, state_dir
from tidecast.sources.registry import save_fit

PARAMS = ["base", "feature", "threshold", "leaf"]


def _fit_group(key: str, inputs: list[str]):
    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["date", "sales"])
        n_history = int(np.floor(len(pdf) * 0.8))
        n_train = int(np.floor(n_history * 0.8))
        if not 0 < n_train < n_history < len(pdf):
            return pd.DataFrame(columns=[key, *PARAMS, "importance", "test"])
        x, y = pdf[inputs].to_numpy(dtype=float), pdf["sales"].to_numpy(dtype=float)
        trees = fit_boosted(x[:n_train], y[:n_train], x[n_train:n_history], y[n_train:n_history],
                            learning_rate=BOOSTED_RATE, max_trees=BOOSTED_MAX_TREES,
                            patience=BOOSTED_PATIENCE, depth=BOOSTED_DEPTH)
        test = zip(pdf["date"].iloc[n_history:], y[n_history:], trees.predict(x[n_history:]))
        return pd.DataFrame([{
            key: pdf[key].iloc[0], "base": trees.base, "feature": trees.feature.ravel().tolist(),
            "threshold": trees.threshold.ravel().tolist(), "leaf": trees.leaf.ravel().tolist(),
            "importance": importance(trees).tolist(),
            "test": [{"date": d, "actual": a, "prediction": p} for d, a, p in test],
        }])
    return fit


def fit_any_columns(table: DataFrame, key: str, target: str) -> tuple[DataFrame, list[str]]:
    """Boosted trees per series of ``table``, and the names of their inputs.

    The date is the column ``date``, else the first one that is neither key nor
    target; a table without the target is rejected. Missing inputs count as 0.
    A column named like a derived input is replaced by it. Series too short for
    training, validation and test rows get no fit.
    """
    series = as_series(table, "date" if "date" in table.columns else None, target, [key])
    features = build_features(series, [key], ["date", "sales"])
    inputs = sorted(select_features(features, keys=[key]))
    rows = zero_filled(numeric_inputs(features, inputs), inputs).select(
        key, "date", "sales", *inputs)
    schema = T.StructType([rows.schema[key]] + T.StructType.fromDDL(
        "base double, feature array<int>, threshold array<double>, leaf array<double>, "
        "importance array<double>, "
        "test array<struct<date:date,actual:double,prediction:double>>").fields)
    rows = rows.repartition(fit_partitions(rows.sparkSession), key)
    return materialize(rows.groupBy(key).applyInPandas(_fit_group(key, inputs), schema)), inputs


def any_columns_evaluation(fits: DataFrame, key: str, inputs: list[str]) -> DataFrame:
    """Each series' holdout scores, its inputs and the most important of them."""
    scored = fits.select(key, F.inline("test"))
    metrics = backtest_metrics(scored, [key], ["date", "actual"], metrics=("rmse", "acc_sign"))
    names = F.array(*[F.lit(c) for c in inputs])
    # inputs are in name order, so the first largest importance settles ties
    top = F.element_at(names, F.array_position(
        "importance", F.array_max("importance")).cast("int"))
    return metrics.join(fits.select(key, names.alias("inputs"), top.alias("top_input")), key
                        ).select(key, "test_rows", "inputs", "rmse", "acc_sign", "top_input")


def any_columns_fit_evaluate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily country sales with weather, modelled without naming the weather
    columns; the fits are kept in the registry ``fits`` of the shared folder."""
    table = weather_sales_join(spark, tables_dir).select(
        "date", "country", F.col("sales").alias("sales_data_current"), *WEATHER)
    fits, inputs = fit_any_columns(table, "country", "sales_data_current")
    save_fit(fits, state_dir(spark, "fits"), "any_columns", "country", PARAMS, inputs)
    return any_columns_evaluation(fits, "country", inputs)
