"""Forecasts with and without a promotion."""

from __future__ import annotations

import datetime as dt
import random

from tidecast.plans import uploads as U
from tidecast.plans.promotions import promo_what_if_forecast, promotion_forecast

SCHEMA = "upload_id string, row_no long, date string, sales_data_current double, temperature double, promo boolean, note string"


def test_uplift_follows_the_effect_of_promotions(spark):
    """Made-up sales: promotions raise them by half, do nothing, or never vary."""
    rng, rows = random.Random(4), []
    for key, effect in (("raised", 1.5), ("unrelated", 1.0), ("always", 1.5), ("unknown", 1.5)):
        for i in range(400):
            promo = {"always": True, "unknown": rng.choice([True, None])}.get(key, rng.random() < 0.4)
            sales = rng.gauss(200, 8) * (effect if promo else 1.0)
            rows.append((key, i, str(dt.date(2023, 1, 1) + dt.timedelta(i)), sales, 10.0, promo, None))
    raw = spark.createDataFrame(rows, SCHEMA)
    found = promotion_forecast(U.feature_table(raw), raw).toPandas()
    assert set(found["upload_id"]) == {"raised", "unrelated"} and len(found) == 28
    assert min(found["date"]) == dt.date(2023, 1, 1) + dt.timedelta(400)
    sums = found.groupby("upload_id")[["plain", "promoted", "uplift"]].sum()
    assert sums["promoted"]["raised"] > 1.3 * sums["plain"]["raised"]
    assert abs(sums["uplift"]["unrelated"]) < 0.05 * sums["plain"]["unrelated"]


def test_whole_table(spark, small_dir):
    found = promo_what_if_forecast(spark, small_dir).toPandas()
    assert not found.duplicated(["upload_id", "step"]).any()
    assert (found.groupby("upload_id")["step"].max() == 14).all()
