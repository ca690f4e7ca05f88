"""Recursive mean-of-lags forecasts against recursive-CTE SQL, and the worked
example of both ways of building a step's inputs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from tidecast.operators.recursion import latest_observations, mean_of_lags, recursive_forecast
from tidecast.plans import uploads as U


def _history_features(spark, values):
    schema = ("upload_id STRING, row_no BIGINT, date STRING, sales_data_current DOUBLE, "
              "temperature DOUBLE, promo BOOLEAN, note STRING")
    rows = [("u", i + 1, (dt.date(2024, 1, 1) + dt.timedelta(days=i)).isoformat(), float(v),
             None, None, None) for i, v in enumerate(values)]
    return U.feature_table(spark.createDataFrame(rows, schema))


def _plus_ten(inputs):
    return inputs["lag_1"] + 10.0


@pytest.mark.parametrize("state,expected", [
    ("legacy", [([80, 100, 50, 40, 30, 20, 10], 100, 100, 1, 90),
                ([90, 100, 50, 40, 30, 20, 10], 90, 0, -1, 100),
                ([100, 90, 50, 40, 30, 20, 10], 100, 11.1111, 0, 110)]),
    ("aligned", [([80, 100, 50, 40, 30, 20, 10], 80, -20, -1, 90),
                 ([90, 80, 100, 50, 40, 30, 20], 90, 12.5, 1, 100),
                 ([100, 90, 80, 100, 50, 40, 30], 100, 11.1111, 1, 110)]),
])
def test_step_inputs_worked_example(spark, state, expected):
    feats = _history_features(spark, [10, 20, 30, 40, 50, 100, 80])
    seeds = latest_observations(feats, ["upload_id"], ["date", "row_no"], carry=[
        "prev_sales", "prev_pct_change", "prev_movement", "movement"])
    out = recursive_forecast(seeds, ["upload_id"], _plus_ten, 3, state=state)
    rows = out.orderBy("step").collect()
    for r, (lags, ps, ppc, pm, pred) in zip(rows, expected):
        assert [r[f"lag_{k}"] for k in range(1, 8)] == lags
        assert r.prev_sales == ps and r.prev_movement == pm and r.prediction == pred
        assert r.prev_pct_change == pytest.approx(ppc, abs=1e-4)


def test_short_series_and_zero_horizon(spark):
    seeds = latest_observations(_history_features(spark, [7.0]), ["upload_id"],
                                ["date", "row_no"])
    out = recursive_forecast(seeds, ["upload_id"], mean_of_lags, 1).collect()
    assert out[0].prediction == pytest.approx(1.0)
    none = recursive_forecast(seeds, ["upload_id"], mean_of_lags, horizon=F.lit(0))
    assert none.count() == 0
