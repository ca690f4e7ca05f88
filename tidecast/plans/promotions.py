"""What a promotion would bring: each upload's next days with and without one."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.operators.recursion import latest_observations, recursive_forecast_batch
from tidecast.plans import uploads as U
from tidecast.plans.forecast_intervals import boosted_model
from tidecast.plans.upload_models import boosted_fits, labelled_features
from tidecast.session import fit_partitions, landed

PROMO = U.MODEL_INPUTS.index("promo")


def promotion_history(features: DataFrame, raw: DataFrame) -> DataFrame:
    """Uploads whose train rows show days both with and without a promotion, with the mean
    ``temperature`` of those rows. A missing promotion flag counts as neither."""
    train = labelled_features(features).where("all_splits and split = 'train'").select(
        *U.KEYS, "row_no", "temperature")
    flags = raw.where("promo is not null").select(*U.KEYS, "row_no", F.col("promo").cast("boolean").alias("flag"))
    return train.join(flags, [*U.KEYS, "row_no"], "left").groupBy(*U.KEYS).agg(
        F.coalesce(F.avg("temperature"), F.lit(0.0)).alias("temperature"),
        F.bool_or("flag").alias("_with"), F.bool_or(~F.col("flag")).alias("_without")
    ).where("_with and _without").select(*U.KEYS, "temperature")


def _both_scenarios(horizon: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        r = pdf.iloc[0]
        model = boosted_model(r)

        def predict(x):
            x[:, PROMO] = (0.0, 1.0)
            return model(x)

        steps = recursive_forecast_batch([r["recent"]] * 2, pd.Series([r["last_date"]] * 2), horizon, predict,
                                         extra=(r["temperature"], 0.0))
        return pd.DataFrame([{"upload_id": r["upload_id"], "step": step, "date": dates.iloc[0],
                              "plain": found[0], "promoted": found[1]} for step, dates, found in steps])
    return run


def promotion_forecast(features: DataFrame, raw: DataFrame, horizon: int = 14) -> DataFrame:
    """Forecast the uploads of `promotion_history` twice with the same trees, each scenario
    feeding back its own predictions: ``plain``, ``promoted`` and their difference
    ``uplift``. Both take the mean temperature of the train rows."""
    chosen = landed(promotion_history(features, raw), "promotions")
    fits = boosted_fits(features.join(chosen, U.KEYS, "left_semi"))
    seeds = latest_observations(features, U.KEYS, U.ORDER).join(fits, U.KEYS).join(chosen, U.KEYS)
    found = seeds.repartition(fit_partitions(seeds.sparkSession), *U.KEYS).groupBy(*U.KEYS).applyInPandas(
        _both_scenarios(horizon), "upload_id string, step int, date date, plain double, promoted double")
    return found.withColumn("uplift", F.col("promoted") - F.col("plain"))


def promo_what_if_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each upload's next fourteen days without a promotion and with one on every day."""
    features = landed(U.positioned_feature_table(spark, tables_dir), "features")
    return promotion_forecast(features, U.read_uploads(spark, tables_dir))
