"""Pooled tree compilation and panel model jobs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tidecast.models.pooled import fit_pooled, pooled_column, predict_pooled
from tidecast.plans import panel_models as P


def test_compiled_trees_equal_mllib_transform(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(300, 3))
    y = np.where(x[:, 0] > 0, 5.0, -5.0) + x[:, 1] + 0.1 * rng.normal(size=300)
    df = spark.createDataFrame([tuple(map(float, r)) + (float(v),) for r, v in zip(x, y)],
                               "a DOUBLE, b DOUBLE, c DOUBLE, y DOUBLE")
    model = fit_pooled(df, ["a", "b", "c"], "y", max_iter=10, max_depth=3)
    scored = predict_pooled(model, df, ["a", "b", "c"], "p")
    col = pooled_column(model, {c: F.col(c) for c in "abc"}, ["a", "b", "c"])
    diff = scored.select(F.max(F.abs(F.col("p") - col)).alias("d")).first().d
    assert diff < 1e-9
    rmse = scored.select(F.sqrt(F.avg((F.col("p") - F.col("y")) ** 2))).first()[0]
    assert rmse < np.std(y) / 2


def test_panel_jobs_shapes(spark, small_dir):
    bt = P.boosted_store_panel_backtest(spark, small_dir).collect()
    assert bt and all(r.test_rows >= 1 for r in bt)
    fc = P.boosted_store_panel_forecast(spark, small_dir).collect()
    assert {r.step for r in fc} == set(range(1, 9))
    mk = P.marketplace_seasonal_forecast(spark, small_dir).collect()
    assert len(mk) == 28 and all(r.lower <= r.prediction <= r.upper for r in mk)
    st = P.seasonal_store_regressor_forecast(spark, small_dir).collect()
    assert all(r.lower <= r.prediction <= r.upper for r in st)
    pr = P.product_boosted_demand_forecast(spark, small_dir)
    per_code = pr.groupBy("stock_code").count().select(F.min("count"), F.max("count")).first()
    assert tuple(per_code) == (14, 14)


def test_product_forecast_batch_fold_equals_column_fold(spark, small_dir):
    from pyspark.sql import Window
    from tidecast.models.pooled import fit_pooled as fit
    from tidecast.operators.recursion import latest_observations
    from tidecast.operators.splits import floor_share
    rows = P.product_panel_rows(spark, small_dir)
    g = Window.partitionBy("stock_code")
    rows = P._scaled(rows.withColumn("scale", P._series_scale(F.col("sales"), g)), "scale")
    names = P._model_names(P.PRODUCT_INPUTS)
    model = fit(rows.filter(F.col("position") <= floor_share("n", 0.8)), names, "y_scaled",
                max_iter=5, max_depth=3)
    seeds = latest_observations(rows, ["stock_code"], ["date"], carry=["scale"])
    a = {(r.stock_code, r.step): r for r in P.product_forecast_frame(seeds, model, names)
         .collect()}
    b = {(r.stock_code, r.step): r for r in P.product_forecast_columns(seeds, model, names)
         .collect()}
    assert a.keys() == b.keys() and len(a) > 0
    for k in a:
        assert a[k].date == b[k].date
        assert abs(a[k].prediction - b[k].prediction) <= 1e-6 * max(1.0, abs(b[k].prediction))
