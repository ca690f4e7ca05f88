"""One model over all uploads together, whatever inputs each of them brings."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.models.pooled import fit_until_flat, sparse_inputs
from tidecast.operators.metrics import backtest_metrics
from tidecast.operators.splits import floor_share
from tidecast.plans.uploads import KEYS, LAGS, MODEL_INPUTS, ORDER, feature_table, naive_backtest, read_uploads
from tidecast.session import landed, state_dir

#: Trees at most; the rounds that may pass without a better one; and what each adds.
ROUNDS, PATIENCE, STEP = 150, 100, 0.01
#: Inputs that an upload may lack altogether.
OPTIONAL = ["temperature", "promo"]


def pooled_upload_rows(raw: DataFrame) -> DataFrame:
    """The feature rows of uploads that have rows in all three splits, with their
    ``split``, ``scale`` (mean absolute training sales, 1 if 0) and ``has_<input>``.

    What is known per upload comes from grouped sums, so no upload is gathered in a task.
    """
    rows = landed(feature_table(raw), "features")
    history = floor_share("n", 0.8)
    fitted = floor_share(history, 0.8)
    split = F.when(F.col("position") <= fitted, "train").when(
        F.col("position") <= history, "validation").otherwise("test")
    rows = rows.withColumn("split", split)
    size = F.avg(F.when(F.col("split") == "train", F.abs("sales")))
    scales = rows.groupBy(*KEYS).agg(
        F.when(size > 0, size).otherwise(1.0).alias("scale"), F.count_distinct("split").alias("splits")
    ).where("splits = 3").drop("splits")
    held = raw.groupBy(*KEYS).agg(*[(F.count(c) > 0).alias(f"has_{c}") for c in OPTIONAL])
    return rows.join(scales.join(held, KEYS), KEYS)


def upload_pooled_backtest(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Fit boosted trees on the training rows of all uploads, keep the round that predicts
    their validation rows best, and score each upload's test rows beside the
    previous-value predictor.

    Sales and lags are divided by the upload's scale, so large uploads don't drown small
    ones. ``out`` (by default a new folder for state) gets the model, its list of inputs
    and the log of every round's errors.
    """
    rows = pooled_upload_rows(read_uploads(spark, tables_dir))
    scaled = rows.withColumns({"label": F.col("sales") / F.col("scale"), "actual": F.col("sales"), **{
        c: F.col(c) / F.col("scale") for c in [*LAGS, "prev_sales"]}})
    ready, names = sparse_inputs(scaled, MODEL_INPUTS, {c: F.col(f"has_{c}") for c in OPTIONAL})
    ready = landed(ready.select(*KEYS, *ORDER, "split", "scale", "actual", "label", "features"), "pooled")
    model, log = fit_until_flat(ready.where("split = 'train'"), ready.where("split = 'validation'"),
                                "label", ROUNDS, PATIENCE, step_size=STEP)
    out = out or state_dir(spark, f"upload_pooled_backtest/{uuid.uuid4().hex}")
    model.save(f"{out}/model")
    spark.createDataFrame(list(enumerate(names)), "place int, input string").write.parquet(f"{out}/inputs")
    spark.createDataFrame(log, "round int, train_mse double, validation_mse double").write.parquet(f"{out}/rounds")

    test = model.setPredictionCol("scaled").transform(ready.where("split = 'test'"))
    scores = backtest_metrics(test.withColumn("prediction", F.col("scaled") * F.col("scale")),
                              KEYS, ORDER, metrics=("rmse", "acc_sign"))
    previous = naive_backtest(rows.select(*KEYS, *ORDER, "movement", "sales", "prev_sales", "position", "n"))
    return scores.join(previous.select(*KEYS, F.col("rmse").alias("previous_rmse")), KEYS).select(
        *KEYS, "test_rows", F.lit(len(model.treeWeights)).alias("rounds"), "rmse", "previous_rmse", "acc_sign")
