"""Learned models per accepted upload: boosted trees, the seasonal model and
their stacked blend, with holdout scores and recursive forecasts.

Fitting is one pass over whole uploads, many in parallel; everything around it -- features, splits,
metrics, alignment, blending and the recursive forecast -- is Spark. Fitted
parameters come back as array columns, so forecasts evaluate the models as
Column expressions inside the recursion fold, JVM-side.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidecast.models.gbm import boosted_column, fit_boosted_series, importance, predict_one
from tidecast.models.seasonal import (
    PARAMS_SCHEMA,
    fit_from_record,
    fit_seasonal,
    params_record,
)
from tidecast.operators.metrics import backtest_metrics
from tidecast.operators.recursion import (
    latest_observations,
    recursive_forecast,
    recursive_forecast_np,
)
from tidecast.operators.splits import floor_share
from tidecast.operators.stacking import (
    align_predictions,
    blend_weights,
    fit_and_blend,
    union_predictions,
)
from tidecast.plans import uploads as U
from tidecast.session import fit_partitions, landed, materialize
from tidecast.sources.sinks import export_csv

INPUTS = U.MODEL_INPUTS
EPOCH = "1970-01-01"
BOOSTED_DEPTH = 3
BOOSTED_RATE = 0.01
# Cap on boosting rounds; with patience 100 most fits stop well before it.
BOOSTED_MAX_TREES = 1000
BOOSTED_PATIENCE = 100


def labelled_features(features: DataFrame) -> DataFrame:
    """Feature rows with ``split`` (train / validation / test), ``in_test``
    (last 20%), the upload's split sizes and the day number."""
    g = Window.partitionBy(*U.KEYS)
    out = U._positioned(features)
    n_train = floor_share("n", 0.8)
    n_fit = F.floor(n_train.cast("double") * 0.8)
    out = out.withColumns({
        "split": F.when(F.col("position") <= n_fit, F.lit("train"))
        .when(F.col("position") <= n_train, F.lit("validation")).otherwise(F.lit("test")),
        "in_test": F.col("position") > n_train,
        "day_number": F.datediff(F.col("date"), F.lit(EPOCH)),
    })
    counts = {s: F.count(F.when(F.col("split") == s, 1)).over(g)
              for s in ("train", "validation", "test")}
    return out.withColumn("all_splits", (counts["train"] > 0) & (counts["validation"] > 0)
                          & (counts["test"] > 0))


def _model_frame(features: DataFrame) -> DataFrame:
    cols = ["upload_id", "row_no", "date", "day_number", "sales", "split", "in_test",
            "all_splits"] + INPUTS
    return labelled_features(features).select(
        *[F.col(c).cast("double") if c in INPUTS else F.col(c) for c in cols])


# ------------------------------------------------------------ boosted trees

BOOSTED_SCHEMA = (
    "upload_id string, rounds int, trees int, base double, feature array<int>, "
    "threshold array<double>, leaf array<double>, importance array<double>, "
    "test_row_no array<bigint>, test_pred array<double>"
)


#: Rows that a task gathers, at least, before it fits the uploads that are complete.
FIT_ROWS = 20_000


def whole_uploads(batches: Iterator[pd.DataFrame]) -> Iterator[list[pd.DataFrame]]:
    """Rows that come upload by upload, as lists of whole uploads, each in time order."""
    def split(rows: pd.DataFrame) -> list[pd.DataFrame]:
        return [rows.sort_values(["date", "row_no"]).reset_index(drop=True)
                for _, rows in rows.groupby("upload_id", sort=False, dropna=False)]

    held: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        held.append(batch)
        last = batch["upload_id"].iloc[-1]
        if sum(map(len, held)) >= FIT_ROWS and held[0]["upload_id"].iloc[0] != last:
            rows = pd.concat(held, ignore_index=True)
            unfinished = (rows["upload_id"] == last).to_numpy()
            held = [rows[unfinished]]
            yield split(rows[~unfinished])
    if held:
        yield split(pd.concat(held, ignore_index=True))


def fit_uploads(frame: DataFrame, fit: Callable[[list[pd.DataFrame]], pd.DataFrame],
                schema: str) -> DataFrame:
    """One row per upload from ``fit``, which gets several whole uploads at a time: most are
    short, and a task fits them faster side by side."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return map(fit, whole_uploads(batches))

    placed = frame.where("upload_id is not null").repartition(fit_partitions(frame.sparkSession), "upload_id")
    return materialize(placed.sortWithinPartitions("upload_id").mapInPandas(run, schema))


def _fit_boosted_uploads(uploads: list[pd.DataFrame]) -> pd.DataFrame:
    series, tests = [], []
    for pdf in uploads:
        x = pdf[INPUTS].to_numpy(dtype=float)
        y = pdf["sales"].to_numpy(dtype=float)
        split = pdf["split"].to_numpy()
        tr, va, te = split == "train", split == "validation", split == "test"
        series.append((x[tr], y[tr], x[va], y[va]))
        tests.append((pdf["row_no"].to_numpy()[te], x[te]))
    fits = fit_boosted_series(series, learning_rate=BOOSTED_RATE, max_trees=BOOSTED_MAX_TREES,
                              patience=BOOSTED_PATIENCE, depth=BOOSTED_DEPTH)
    return pd.DataFrame([{
        "upload_id": pdf["upload_id"].iloc[0], "rounds": fit.rounds_run, "trees": fit.trees,
        "base": fit.base, "feature": fit.feature.ravel().tolist(),
        "threshold": fit.threshold.ravel().tolist(), "leaf": fit.leaf.ravel().tolist(),
        "importance": importance(fit).tolist(),
        "test_row_no": row_no.tolist(), "test_pred": fit.predict(x).tolist(),
    } for pdf, fit, (row_no, x) in zip(uploads, fits, tests)])


def boosted_fits(features: DataFrame) -> DataFrame:
    """One fitted tree ensemble per upload that has rows in all three splits."""
    return fit_uploads(_model_frame(features).filter("all_splits"), _fit_boosted_uploads, BOOSTED_SCHEMA)


def _test_predictions(fits: DataFrame, features: DataFrame, pred_col: str = "test_pred",
                      extra=()) -> DataFrame:
    """Explode a fit's test predictions and join them to their feature rows."""
    ex = fits.select("upload_id", F.explode(F.arrays_zip(
        F.col("test_row_no").alias("row_no"), F.col(pred_col).alias("prediction"),
        *[F.col(e) for e in extra])).alias("z"))
    preds = ex.select("upload_id", "z.*")
    return features.select("upload_id", "row_no", "date", "movement",
                           F.col("sales").alias("actual")).join(preds,
                                                                ["upload_id", "row_no"])


def boosted_evaluation(features: DataFrame, fits: DataFrame) -> DataFrame:
    scored = _test_predictions(fits, features)
    m = backtest_metrics(scored, U.KEYS, U.ORDER, metrics=("rmse", "acc_sign"))
    return m.join(fits.select("upload_id", "trees"), "upload_id").select(
        "upload_id", "test_rows", "trees", "rmse", "acc_sign")


def boosted_fit_evaluate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Boosted trees per upload (train rows, early stopping on validation rows),
    scored on the holdout: rounds kept, RMSE and sign accuracy."""
    feats = landed(U.positioned_feature_table(spark, tables_dir), "features")
    return boosted_evaluation(feats, boosted_fits(feats))


def boosted_feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each upload's model inputs ranked by the trees' total split gain."""
    fits = boosted_fits(U.positioned_feature_table(spark, tables_dir))
    names = F.array(*[F.lit(c) for c in INPUTS])
    long = fits.select("upload_id", F.explode(F.arrays_zip(
        names.alias("feature"), F.col("importance").alias("importance"))).alias("z"))
    long = long.select("upload_id", "z.feature", "z.importance")
    w = Window.partitionBy("upload_id").orderBy(F.col("importance").desc(), "feature")
    return long.withColumn("rank", F.row_number().over(w).cast("int"))


def _input_array(inputs) -> "F.Column":
    return F.array(*[inputs[c].cast("double") for c in INPUTS])


def _zero_signals() -> dict:
    return {"temperature": F.lit(0.0), "promo": F.lit(0.0)}


FORECAST_SCHEMA = "upload_id string, step int, date date, prediction double"


def _boosted_forecast_group(horizon: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        r = pdf.iloc[0]
        n_int, n_leaf = 2 ** BOOSTED_DEPTH - 1, 2 ** BOOSTED_DEPTH
        feature = np.asarray(r["feature"], dtype=np.int64).reshape(-1, n_int)
        threshold = np.asarray(r["threshold"], dtype=float).reshape(-1, n_int)
        leaf = np.asarray(r["leaf"], dtype=float).reshape(-1, n_leaf)

        def predict(x):
            return predict_one(feature, threshold, leaf, float(r["base"]), BOOSTED_DEPTH,
                               BOOSTED_RATE, x)

        rows = recursive_forecast_np(list(r["recent"]), pd.Timestamp(r["last_date"]), horizon,
                                     predict)
        return pd.DataFrame([{"upload_id": r["upload_id"], **row} for row in rows])
    return run


def boosted_forecast_frame(features: DataFrame, fits: DataFrame,
                           horizon: int = 14) -> DataFrame:
    """Recursive forecast with each upload's trees. The horizon is folded in
    one grouped task per upload, all trees evaluated at once per step with
    NumPy (the same step inputs as :func:`recursive_forecast`, aligned state,
    with temperature and promo as 0)."""
    seeds = latest_observations(features, U.KEYS, U.ORDER).join(
        fits.select("upload_id", "base", "feature", "threshold", "leaf"), "upload_id")
    seeds = seeds.repartition(fit_partitions(seeds.sparkSession), "upload_id")
    return seeds.groupBy("upload_id").applyInPandas(_boosted_forecast_group(horizon),
                                                    FORECAST_SCHEMA)


def boosted_forecast_columns(features: DataFrame, fits: DataFrame,
                             horizon: int = 14) -> DataFrame:
    """The same forecast evaluated JVM-side: the trees as a Column expression
    inside the Spark recursion fold."""
    seeds = latest_observations(features, U.KEYS, U.ORDER).join(
        fits.select("upload_id", "base", "feature", "threshold", "leaf"), "upload_id")

    def predictor(inputs):
        return boosted_column(_input_array(inputs), F.col("feature"), F.col("threshold"),
                              F.col("leaf"), F.col("base"), BOOSTED_DEPTH, BOOSTED_RATE)

    fc = recursive_forecast(seeds, U.KEYS, predictor, horizon, extra=_zero_signals())
    return fc.select("upload_id", "step", "date", "prediction")


def boosted_forecast(spark: SparkSession, tables_dir: str, horizon: int = 14) -> DataFrame:
    """Each upload's next days from its fitted trees, each prediction fed back."""
    feats = landed(U.positioned_feature_table(spark, tables_dir), "features")
    return boosted_forecast_frame(feats, boosted_fits(feats), horizon)


def run_boosted_forecast(spark: SparkSession, tables_dir: str, out_path: str) -> None:
    export_csv(boosted_forecast(spark, tables_dir), out_path, ["upload_id", "step"])


# ------------------------------------------------------------ seasonal model

SEASONAL_SCHEMA = (
    f"upload_id string, params {PARAMS_SCHEMA}, test_row_no array<bigint>, "
    "test_pred array<double>, test_lower array<double>, test_upper array<double>"
)


def _fit_seasonal_group(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values(["date", "row_no"])
    days = pdf["day_number"].to_numpy(dtype=float)
    x = pdf[INPUTS].to_numpy(dtype=float)
    y = pdf["sales"].to_numpy(dtype=float)
    te = pdf["in_test"].to_numpy(dtype=bool)
    fit = fit_seasonal(days[~te], y[~te], x[~te])
    pred, half = fit.predict(days[te], x[te]), fit.half_width(days[te], x[te])
    return pd.DataFrame([{
        "upload_id": pdf["upload_id"].iloc[0], "params": params_record(fit),
        "test_row_no": pdf["row_no"].to_numpy()[te].tolist(), "test_pred": pred.tolist(),
        "test_lower": (pred - half).tolist(), "test_upper": (pred + half).tolist(),
    }])


def seasonal_fits(features: DataFrame) -> DataFrame:
    """One seasonal model per upload, fitted on its first 80% of rows."""
    frame = _model_frame(features)
    frame = frame.withColumn("_has_train", F.max((~F.col("in_test")).cast("int")).over(
        Window.partitionBy("upload_id")) > 0).filter("_has_train").drop("_has_train")
    frame = frame.repartition(fit_partitions(frame.sparkSession), "upload_id")
    return materialize(frame.groupBy("upload_id").applyInPandas(_fit_seasonal_group,
                                                                SEASONAL_SCHEMA))


def seasonal_evaluation(features: DataFrame, fits: DataFrame) -> DataFrame:
    scored = _test_predictions(fits, features, extra=("test_lower", "test_upper"))
    inside = ((F.col("actual") >= F.col("test_lower"))
              & (F.col("actual") <= F.col("test_upper"))).cast("double")
    m = backtest_metrics(scored, U.KEYS, U.ORDER, metrics=("mae", "rmse", "mape", "acc_sign"))
    cov = scored.groupBy("upload_id").agg(F.avg(inside).alias("coverage"))
    return m.join(cov, "upload_id").select("upload_id", "test_rows", "mae", "rmse", "mape",
                                           "acc_sign", "coverage")


def seasonal_fit_evaluate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seasonal model per upload on its first 80% of rows, scored on the rest
    with error metrics, sign accuracy and 95% interval coverage."""
    feats = landed(U.positioned_feature_table(spark, tables_dir), "features")
    return seasonal_evaluation(feats, seasonal_fits(feats))


SEASONAL_FORECAST_SCHEMA = FORECAST_SCHEMA + ", lower double, upper double"


def _seasonal_forecast_group(horizon: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        r = pdf.iloc[0]
        fit = fit_from_record(r["params"])
        last = pd.Timestamp(r["last_date"])
        last_number = (last - pd.Timestamp(EPOCH)).days
        halves = []

        def predict(x):
            day = np.array([last_number + len(halves) + 1.0])
            halves.append(float(fit.half_width(day, x[None, :])[0]))
            return fit.predict(day, x[None, :])[0]

        rows = recursive_forecast_np(list(r["recent"]), last, horizon, predict)
        return pd.DataFrame([{"upload_id": r["upload_id"], **row,
                              "lower": row["prediction"] - half,
                              "upper": row["prediction"] + half}
                             for row, half in zip(rows, halves)])
    return run


def seasonal_forecast_frame(features: DataFrame, fits: DataFrame,
                            horizon: int = 14) -> DataFrame:
    """Recursive forecast with each upload's seasonal fit and its 95% bounds,
    temperature and promo taken as 0."""
    seeds = latest_observations(features, U.KEYS, U.ORDER).join(
        fits.select("upload_id", "params"), "upload_id")
    seeds = seeds.repartition(fit_partitions(seeds.sparkSession), "upload_id")
    return seeds.groupBy("upload_id").applyInPandas(_seasonal_forecast_group(horizon),
                                                    SEASONAL_FORECAST_SCHEMA)


def seasonal_forecast(spark: SparkSession, tables_dir: str, horizon: int = 14) -> DataFrame:
    """Each upload's next days from its seasonal model, recursively, with 95% bounds."""
    feats = landed(U.positioned_feature_table(spark, tables_dir), "features")
    return seasonal_forecast_frame(feats, seasonal_fits(feats), horizon)


def run_seasonal_forecast(spark: SparkSession, tables_dir: str, out_path: str) -> None:
    export_csv(seasonal_forecast(spark, tables_dir), out_path, ["upload_id", "step"])


# ------------------------------------------------------------ stacked blend


def _family_predictions(features: DataFrame, fits: DataFrame) -> DataFrame:
    return _test_predictions(fits, features).select("upload_id", "date", "row_no",
                                                    "prediction", "actual")


def stacked_blend(features: DataFrame, boosted: DataFrame, seasonal: DataFrame) -> DataFrame:
    """Holdout predictions of both families aligned by date beside the actual,
    the blend fitted on the first 80% of complete rows, and scored rows."""
    b = _family_predictions(features, boosted)
    s = _family_predictions(features, seasonal)
    long = union_predictions({"boosted": [b], "seasonal": [s]})
    # several test rows on one date: the first in file order speaks for the date
    aligned = align_predictions(long, U.KEYS, ["boosted", "seasonal"], tie=["row_no"])
    first = Window.partitionBy("upload_id", "date").orderBy("row_no")
    actuals = (b.select("upload_id", "date", "row_no", "actual")
               .withColumn("_rn", F.row_number().over(first)).filter("_rn = 1"))
    aligned = aligned.join(actuals.select("upload_id", "date", "actual"),
                           ["upload_id", "date"], "left")
    return fit_and_blend(aligned, U.KEYS, "boosted", "seasonal")


def stacked_evaluation(blended: DataFrame) -> DataFrame:
    weights = blend_weights(blended, U.KEYS, "boosted", "seasonal")
    test = blended.filter(~F.col("in_fit")).withColumn("prediction", F.col("blend"))
    m = backtest_metrics(test, U.KEYS, ["date"], metrics=("rmse", "acc_sign"))
    return weights.join(m, "upload_id", "left").select(
        "upload_id", "fit_rows", F.coalesce("test_rows", F.lit(0)).cast("bigint")
        .alias("test_rows"), "intercept", "w_boosted", "w_seasonal", "rmse", "acc_sign")


def stacked_ensemble_evaluate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares blend of the boosted and seasonal holdout predictions per
    upload on their first 80%, scored on the rest."""
    feats = materialize(U.positioned_feature_table(spark, tables_dir))
    return stacked_evaluation(stacked_blend(feats, boosted_fits(feats), seasonal_fits(feats)))


def blended_forecast(boosted: DataFrame, seasonal: DataFrame, weights: DataFrame) -> DataFrame:
    """Both families' forecasts side by side and their blend with each upload's weights."""
    out = boosted.withColumnRenamed("prediction", "boosted").join(
        seasonal.select("upload_id", "step", F.col("prediction").alias("seasonal")),
        ["upload_id", "step"]).join(weights, "upload_id")
    blend = (F.col("intercept") + F.col("w_boosted") * F.col("boosted")
             + F.col("w_seasonal") * F.col("seasonal"))
    return out.select("upload_id", "step", "date", "boosted", "seasonal", blend.alias("blend"))


def stacked_ensemble_forecast(spark: SparkSession, tables_dir: str,
                              horizon: int = 14) -> DataFrame:
    """Both families' forecasts aligned by step and blended with the upload's
    stacking weights; the blend is never fed back into either model."""
    feats = materialize(U.positioned_feature_table(spark, tables_dir))
    boosted = boosted_fits(feats)
    seasonal = seasonal_fits(feats)
    weights = blend_weights(stacked_blend(feats, boosted, seasonal), U.KEYS, "boosted",
                            "seasonal")
    return blended_forecast(boosted_forecast_frame(feats, boosted, horizon),
                            seasonal_forecast_frame(feats, seasonal, horizon), weights)


def run_stacked_ensemble_forecast(spark: SparkSession, tables_dir: str, out_path: str) -> None:
    """Write the blended forecast as headered CSV, apart from the base forecasts."""
    fc = stacked_ensemble_forecast(spark, tables_dir)
    export_csv(fc.select("upload_id", "step", "date", "blend"), out_path, ["upload_id", "step"])


# ------------------------------------------------------------ fit registry

BOOSTED_PARAMS_SCHEMA = ("base double, feature array<int>, threshold array<double>, "
                         "leaf array<double>")
SCALER_PARAMS_SCHEMA = "mean array<double>, scale array<double>, train_rows bigint"


def scaler_arrays(features: DataFrame) -> DataFrame:
    """Each upload's training scaler as arrays in model-input order."""
    long = U.scaler_fit(features)
    pos = F.array_position(F.array(*[F.lit(c) for c in INPUTS]), F.col("feature"))
    agg = long.groupBy("upload_id").agg(
        F.sort_array(F.collect_list(F.struct(pos.alias("i"), "mean", "scale"))).alias("s"),
        F.first("train_rows").alias("train_rows"))
    return agg.select("upload_id", F.col("s.mean").alias("mean"),
                      F.col("s.scale").alias("scale"), "train_rows")


SCORED_SCHEMA = "upload_id string, date date, row_no bigint, actual double, prediction double"


def _score_loaded_trees(pdf: pd.DataFrame, loaded: pd.DataFrame) -> pd.DataFrame:
    """Score one upload's rows with its loaded trees, all rows at once."""
    from tidecast.models.gbm import BoostedFit
    if not len(loaded):
        return pdf.iloc[:0].assign(prediction=0.0)[["upload_id", "date", "row_no", "actual", "prediction"]]
    r = loaded.iloc[0]
    n_int, n_leaf = 2 ** BOOSTED_DEPTH - 1, 2 ** BOOSTED_DEPTH
    fit = BoostedFit(BOOSTED_DEPTH, BOOSTED_RATE, float(r["base"]),
                     np.asarray(r["feature"], dtype=np.int64).reshape(-1, n_int),
                     np.asarray(r["threshold"], dtype=float).reshape(-1, n_int),
                     np.asarray(r["leaf"], dtype=float).reshape(-1, n_leaf),
                     np.zeros(len(INPUTS)), 0)
    pred = fit.predict(pdf[INPUTS].to_numpy(dtype=float))
    return pd.DataFrame({"upload_id": pdf["upload_id"], "date": pdf["date"],
                         "row_no": pdf["row_no"], "actual": pdf["actual"],
                         "prediction": pred})


def score_loaded(test: DataFrame, loaded: DataFrame) -> DataFrame:
    """Predictions for the rows of ``test`` from their upload's loaded trees. An upload's
    trees are sent to its rows once, not once for each row."""
    parts = fit_partitions(test.sparkSession)
    fits = loaded.select(F.col("upload_id").alias("fit_id"), "base", "feature", "threshold", "leaf")
    return test.repartition(parts, "upload_id").groupBy("upload_id").cogroup(
        fits.repartition(parts, "fit_id").groupBy("fit_id")).applyInPandas(_score_loaded_trees, SCORED_SCHEMA)


def model_fit_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save every upload's boosted trees and input scaler in a fit registry,
    load the latest boosted fit per upload back, and score the holdout with
    the loaded trees: the round trip a later scoring job relies on."""
    from tidecast.session import state_dir
    from tidecast.sources.registry import load_fit, save_fit
    import uuid

    feats = materialize(U.positioned_feature_table(spark, tables_dir))
    root = state_dir(spark, f"model_fit_registry/{uuid.uuid4().hex}")
    save_fit(boosted_fits(feats), root, "boosted", "upload_id",
             ["base", "feature", "threshold", "leaf"], INPUTS)
    save_fit(scaler_arrays(feats), root, "scaler", "upload_id",
             ["mean", "scale", "train_rows"], INPUTS)
    loaded = load_fit(spark, root, "boosted", BOOSTED_PARAMS_SCHEMA).withColumnRenamed(
        "series", "upload_id")
    test = labelled_features(feats).filter("in_test").select(
        "upload_id", "date", "row_no", F.col("sales").alias("actual"),
        *[F.col(c).cast("double").alias(c) for c in INPUTS])
    m = backtest_metrics(score_loaded(test, loaded), U.KEYS, U.ORDER, metrics=("rmse",))
    info = loaded.select("upload_id", "family", "experiment", "fitted_at",
                         (F.size("leaf") / 2 ** BOOSTED_DEPTH).cast("int").alias("trees"))
    return info.join(m, "upload_id")
