"""Sales joined with weather, and models that take any numeric columns."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from oracle import assert_matches, duck

from tidecast.plans import panel_models, weather_sales
from tidecast.plans.any_columns import any_columns_evaluation, fit_any_columns


@pytest.mark.parametrize("folder", ["small_dir", "sf_dir", "odd_dir"])
@pytest.mark.parametrize("job, sql", [
    (weather_sales.weather_sales_join, weather_sales.WEATHER_SALES_JOIN_SQL),
    (weather_sales.store_weather_regressors, weather_sales.STORE_WEATHER_REGRESSORS_SQL)])
def test_sales_beside_weather(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert_matches(job(spark, tables), duck(tables), sql)


def test_weather_counts_only_where_it_drives_sales(spark):
    # made-up weeks: store 1 sells by temperature, store 2 has constant weather
    rows = []
    for i in range(120):
        heat = 10.0 + 8.0 * math.sin(i * i)
        day = dt.date(2020, 1, 3) + dt.timedelta(days=7 * i)
        rows.append((1, day, 100.0 + 4.0 * heat, heat))
        rows.append((2, day, 50.0 + i % 5, 12.3))
    weekly = spark.createDataFrame(rows, "store bigint, date date, sales double, temperature double")
    weekly = weekly.selectExpr("*", *[f"0D as {m}" for m in weather_sales.WEATHER[1:]])
    found = {r.store: r for r in weather_sales.weather_effect(weekly).collect()}
    assert found[1].gain > 0.5 and found[1].test_rows == 24
    assert found[2].rmse_plain == found[2].rmse_weather


def test_a_planted_column_becomes_the_top_input(spark):
    rows = [(dt.date(2023, 1, 1) + dt.timedelta(days=i), f"s{k}", 100.0 * ((i * 7 + k) % 11),
             (i * 7 + k) % 11, i % 2 == 0, "text") for k in range(2) for i in range(150)]
    rows.append((dt.date(2023, 1, 1), "short", 1.0, 1, None, None))
    table = spark.createDataFrame(rows, "day date, shop string, takings double, visitors int, "
                                        "open boolean, remark string")
    fits, inputs = fit_any_columns(table, "shop", "takings")
    assert len(inputs) == 17 and {"visitors", "open"} <= set(inputs) and "remark" not in inputs
    found = any_columns_evaluation(fits, "shop", inputs).collect()
    assert {(r.shop, r.test_rows, r.top_input) for r in found} == {
        ("s0", 30, "visitors"), ("s1", 30, "visitors")}
    with pytest.raises(ValueError):
        fit_any_columns(table, "shop", "absent")


def test_pooled_importance_ranks_every_input(spark, small_dir):
    rows = panel_models.pooled_panel_feature_importance(spark, small_dir).collect()
    assert [r["rank"] for r in rows] == list(range(1, 24))
    assert [(-r.importance, r.feature) for r in rows] == sorted(
        (-r.importance, r.feature) for r in rows)
    assert sum(r.importance for r in rows) == pytest.approx(1.0)
