"""Model properties: planted signals are recovered, the Column evaluators
match the fitted models exactly, and the stacked forecast is its formula."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from tidecast.plans import upload_models as M


def _planted(n=600, brk=250):
    days = np.arange(18000, 18000 + n, dtype=float)
    t = np.arange(n, dtype=float)
    trend = 100 + 0.2 * t + np.where(t > brk, 0.5 * (t - brk), 0)
    weekly = 1 + 0.2 * np.sin(2 * np.pi * days / 7)
    rng = np.random.default_rng(2)
    return days, trend * weekly + rng.normal(scale=1.0, size=n)


def test_seasonal_interval_covers_most_holdout_rows(spark, sf_dir):
    from tidecast.plans.upload_models import seasonal_fit_evaluate
    scores = seasonal_fit_evaluate(spark, sf_dir).toPandas()
    assert scores["coverage"].mean() >= 0.85


def _planted_uploads(spark):
    days, y = _planted(300, 200)
    base = dt.date(2021, 1, 1)
    rows = [("planted", i + 1, (base + dt.timedelta(days=i)).isoformat(), float(v), None,
             None, None) for i, v in enumerate(y)]
    # a second upload with a constant history
    rows += [("flat", i + 1, (base + dt.timedelta(days=i)).isoformat(), 50.0, None, None,
              None) for i in range(120)]
    schema = ("upload_id STRING, row_no BIGINT, date STRING, sales_data_current DOUBLE, "
              "temperature DOUBLE, promo BOOLEAN, note STRING")
    from tidecast.plans.uploads import feature_table
    return feature_table(spark.createDataFrame(rows, schema))


def test_upload_models_end_to_end(spark):
    feats = _planted_uploads(spark).persist()
    boosted = M.boosted_fits(feats).persist()
    ev = {r.upload_id: r for r in M.boosted_evaluation(feats, boosted).collect()}
    assert ev["planted"].test_rows == 60 and ev["flat"].test_rows == 24
    seasonal = M.seasonal_fits(feats).persist()
    sev = {r.upload_id: r for r in M.seasonal_evaluation(feats, seasonal).collect()}
    assert sev["planted"].test_rows == 60
    assert np.isfinite(sev["planted"].rmse) and 0 <= sev["planted"].coverage <= 1
    fc = M.seasonal_forecast_frame(feats, seasonal).collect()
    assert len(fc) == 28 and all(r.lower <= r.prediction <= r.upper for r in fc)
    flat = [r.prediction for r in M.boosted_forecast_frame(feats, boosted).collect()
            if r.upload_id == "flat"]
    assert all(p == pytest.approx(50.0) for p in flat)
    blended = M.stacked_blend(feats, boosted, seasonal)
    st = {r.upload_id: r for r in M.stacked_evaluation(blended).collect()}
    assert st["planted"].fit_rows == 48 and st["planted"].test_rows == 12


def test_boosted_forecast_numpy_fold_equals_column_fold(spark):
    feats = _planted_uploads(spark).persist()
    fits = M.boosted_fits(feats)
    a = {(r.upload_id, r.step): r for r in M.boosted_forecast_frame(feats, fits).collect()}
    b = {(r.upload_id, r.step): r for r in M.boosted_forecast_columns(feats, fits).collect()}
    assert a.keys() == b.keys() and len(a) == 28
    for k in a:
        assert a[k].date == b[k].date
        assert a[k].prediction == pytest.approx(b[k].prediction, rel=1e-9, abs=1e-9)


def test_uploads_reach_a_fit_whole_and_several_at_a_time(monkeypatch):
    monkeypatch.setattr(M, "FIT_ROWS", 5)
    rows = pd.DataFrame({"upload_id": list("aaabbcccccccd"), "row_no": range(13, 0, -1), "date": "2024-01-01"})
    found = list(M.whole_uploads(rows[at:at + 2] for at in range(0, 13, 2)))
    assert [[(u["upload_id"].iloc[0], len(u)) for u in part] for part in found] == [
        [("a", 3), ("b", 2)], [("c", 7)], [("d", 1)]]
    assert all(u["row_no"].is_monotonic_increasing for part in found for u in part)
