"""Forecasts that add up, against a plain projection, and their base forecasts."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from tidecast.plans.store_hierarchy import hierarchy_forecast, store_hierarchy_forecast

SCHEMA = "store long, dept long, date date, weekly_sales double, is_holiday boolean"


def test_values_are_the_nearest_that_add_up(spark, odd_dir, scratch):
    rows = store_hierarchy_forecast(spark, odd_dir, f"{scratch}/out").toPandas()
    assert not rows.duplicated(["level", "store", "dept", "step"]).any()
    assert sorted(rows["step"].unique()) == list(range(1, 9))
    for _, week in rows.groupby("step"):
        dept = week[week["level"] == "department"].reset_index(drop=True)
        stores = sorted(dept["store"].unique())
        sums = np.vstack([np.eye(len(dept)), *[(dept["store"] == s).to_numpy(float)[None] for s in stores],
                          np.ones((1, len(dept)))])
        order = [dept, *[week[(week["level"] == "store") & (week["store"] == s)] for s in stores],
                 week[week["level"] == "chain"]]
        base, found = (np.concatenate([part[c].to_numpy() for part in order]) for c in ("base", "prediction"))
        nearest = sums @ np.linalg.lstsq(sums, base, rcond=None)[0]
        assert np.allclose(found, nearest, rtol=1e-9, atol=1e-5)


def test_base_follows_the_season(spark):
    """Made-up sales with a yearly wave; one department stops early, one has no sales."""
    def sales(week: int, dept: int) -> float:
        return 100.0 * dept * (2 + math.sin(2 * math.pi * week * 7 / 365.25))

    start = dt.date(2020, 1, 3)
    rows = [(store, dept, start + dt.timedelta(7 * week), sales(week, dept), False)
            for store in (1, 2) for dept in (1, 2) for week in range(150 if dept == 1 else 120)]
    rows.append((2, 3, start, None, None))
    found = {(r.level, r.store, r.dept, r.step): r for r in
             hierarchy_forecast(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(found) == 8 * (5 + 2 + 1)
    assert found["department", 1, 1, 8].date == start + dt.timedelta(7 * 157)
    for dept in (1, 2):
        assert found["department", 1, dept, 8].base == pytest.approx(sales(157, dept), rel=0.08)
    assert found["department", 2, 3, 1].base == 0.0


def test_an_empty_table_has_no_forecasts(spark):
    assert hierarchy_forecast(spark.createDataFrame([], SCHEMA)).count() == 0
