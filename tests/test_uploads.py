"""Upload jobs against their reference SQL, plus worked examples of the
change columns, metrics and splits on small hand-built series."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_matches, duck
from tidecast.operators.features import change_columns
from tidecast.operators.metrics import backtest_metrics
from tidecast.plans import uploads as U

CASES = [
    ("upload_validation_report", U.UPLOAD_VALIDATION_REPORT_SQL, ["upload_id"]),
    ("upload_feature_table", U.UPLOAD_FEATURE_TABLE_SQL, ["upload_id", "row_no"]),
    ("upload_naive_backtest", U.UPLOAD_NAIVE_BACKTEST_SQL, ["upload_id"]),
    ("upload_backtest_report", U.UPLOAD_BACKTEST_REPORT_SQL, ["upload_id", "row_no"]),
    ("upload_first_per_date", U.UPLOAD_FIRST_PER_DATE_SQL, ["upload_id", "date"]),
    ("upload_split_labels", U.UPLOAD_SPLIT_LABELS_SQL, ["upload_id", "row_no"]),
    ("forecast_seed_state", U.FORECAST_SEED_STATE_SQL, ["upload_id"]),
    ("forecast_calendar", U.FORECAST_CALENDAR_SQL, ["upload_id", "step"]),
    ("feature_scaler_fit", U.FEATURE_SCALER_FIT_SQL, ["upload_id", "feature"]),
    ("backtest_metric_text", U.BACKTEST_METRIC_TEXT_SQL, ["upload_id"]),
    ("upload_standardized_features", U.UPLOAD_STANDARDIZED_FEATURES_SQL,
     ["upload_id", "row_no"]),
    ("upload_sequence_samples", U.UPLOAD_SEQUENCE_SAMPLES_SQL, ["upload_id", "row_no"]),
]


@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_upload_jobs_match_sql(spark, request, which, name, sql, key):
    tables = request.getfixturevalue(which)
    assert_matches(getattr(U, name)(spark, tables), duck(tables), sql, key=key)


def _upload(spark, rows):
    schema = ("upload_id STRING, row_no BIGINT, date STRING, sales_data_current DOUBLE, "
              "temperature DOUBLE, promo BOOLEAN, note STRING")
    return spark.createDataFrame(rows, schema)


def test_change_columns_both_variants(spark):
    ys = [10.0, 20.0, 20.0, 0.0, 0.0, 5.0, None, 15.0]
    rows = [("s", dt.date(2024, 1, 1) + dt.timedelta(days=i), y) for i, y in enumerate(ys)]
    df = spark.createDataFrame(rows, "k STRING, date DATE, sales DOUBLE")
    prep = change_columns(df, ["k"], ["date"], variant="prep").orderBy("date").collect()
    inf = float("inf")
    assert [r.pct_change for r in prep] == [0, 100, 0, -100, 0, inf, 0, 200]
    assert [r.prev_pct_change for r in prep] == [0, 0, 100, 0, -100, 0, inf, 0]
    assert [r.movement for r in prep] == [0, 1, 0, -1, 0, 1, 0, 0]
    assert [r.prev_movement for r in prep] == [0, 0, 1, 0, -1, 0, 1, 0]
    assert [r.prev_sales for r in prep] == [0, 10, 20, 20, 0, 0, 5, 0]

    up = _upload(spark, [("u", i + 1, f"2024-01-0{i + 1}", y, None, None, None)
                         for i, y in enumerate(ys)])
    feats = U.feature_table(up).orderBy("row_no").collect()
    assert [r.sales for r in feats] == [10, 20, 20, 0, 0, 5, 0, 15]
    assert [r.prev_sales for r in feats] == [0, 10, 20, 20, 0, 0, 5, 0]
    assert [r.pct_change for r in feats] == [0, 100, 0, -100, 0, 0, 0, 200]
    assert [r.prev_pct_change for r in feats] == [0, 0, 100, 0, -100, 0, 0, 0]
    assert [r.movement for r in feats] == [1, 1, 0, -1, 0, 1, 0, 1]
    assert [r.prev_movement for r in feats] == [0, 1, 1, 0, -1, 0, 1, 0]
    assert [r.dayofweek for r in feats] == [0, 1, 2, 3, 4, 5, 6, 0]


def test_metrics_worked_example(spark):
    ys, ps, mv = [10, 12, 12, 9, 11], [11, 13, 12, 12, 10], [-1, 1, 0, -1, 1]
    rows = [("s", i, float(y), float(p), m) for i, (y, p, m) in enumerate(zip(ys, ps, mv))]
    df = spark.createDataFrame(rows, "k STRING, t INT, actual DOUBLE, prediction DOUBLE, "
                                     "movement INT")
    m = backtest_metrics(df, ["k"], ["t"], movement="movement",
                         metrics=("mse", "rmse", "mae", "mape", "acc_sign", "acc_up",
                                  "acc_stored")).collect()[0]
    assert m.test_rows == 5
    assert m.mse == pytest.approx(2.4)
    assert m.rmse == pytest.approx(1.549193, abs=1e-6)
    assert m.mae == pytest.approx(1.2)
    assert m.mape == pytest.approx(0.121515, abs=1e-6)
    assert (m.acc_sign, m.acc_up, m.acc_stored) == (40.0, 80.0, 20.0)


def test_rejected_upload_gives_no_rows_and_report_counts(spark):
    # made-up uploads for the test; "bad" holds deliberately broken date texts
    rows = [("good", 1, "2024-01-01", 1.0, None, True, None),
            ("good", 2, "2024-01-01 10:00:00", 2.0, None, None, None),
            ("good", 3, "2024-01-03T23:30:00+02:00", None, None, False, None),
            ("bad", 1, "2024-02-30", 1.0, None, None, None),
            ("bad", 2, " 2024-03-01", 1.0, None, None, None),
            ("bad", 3, "", 1.0, None, None, None)]
    raw = _upload(spark, rows)
    feats = U.feature_table(raw)
    assert {r.upload_id for r in feats.collect()} == {"good"}
    rep = {r.upload_id: r for r in U.validation_report(raw).collect()}
    assert rep["good"].accepted and rep["good"].repeated_dates == 1
    assert rep["good"].null_targets == 1 and rep["good"].last_date == dt.date(2024, 1, 3)
    assert not rep["bad"].accepted and rep["bad"].bad_dates == 3
    assert rep["bad"].first_date is None


def test_split_sizes(spark):
    rows = [("u", i, (dt.date(2020, 1, 1) + dt.timedelta(days=i)).isoformat(), 1.0, None,
             None, None) for i in range(1000)]
    raw = _upload(spark, rows)
    counts = {r.split: r["count"] for r in
              U.split_labels(U.accepted_rows(raw)).groupBy("split").count().collect()}
    assert counts == {"train": 640, "validation": 160, "test": 200}
    seq = U.sequence_samples(U.feature_table(raw))
    counts = {r.sample_set: r["count"] for r in seq.groupBy("sample_set").count().collect()}
    assert counts == {"train": 582, "validation": 194, "test": 176}
    four = _upload(spark, [("u", i, f"2020-01-0{i}", 1.0, None, None, None)
                           for i in range(1, 5)])
    labels = [r.split for r in U.split_labels(U.accepted_rows(four)).orderBy("row_no")
              .collect()]
    assert labels == ["train", "train", "validation", "test"]


def test_sequence_window_content(spark):
    rows = [("u", i, (dt.date(2021, 3, 1) + dt.timedelta(days=i)).isoformat(), float(i),
             None, None, None) for i in range(40)]
    seq = U.sequence_samples(U.feature_table(_upload(spark, rows)))
    first = seq.orderBy("row_no").first()
    assert first.row_no == 24 and len(first.window) == 24
    assert first.window[0] == [0.0, 1.0, 3.0, 2021.0, 60.0]
    assert first.target == 24.0


def test_metric_text_rounding(spark):
    from tidecast.functions.numeric import fixed_text
    df = spark.createDataFrame([(0.125,), (1234.5,), (-2.005,), (float("nan"),), (None,)],
                               "x DOUBLE")
    out = [r[0] for r in df.select(fixed_text("x", 2, "%")).collect()]
    assert out == ["0.13%", "1234.50%", "-2.01%", None, None]


def test_scaled_training_inputs_are_standard(spark, sf_dir):
    z = U.upload_standardized_features(spark, sf_dir)
    feats = U.with_test_flag(U.upload_feature_table(spark, sf_dir)).select(
        "upload_id", "row_no", "in_test")
    train = z.join(feats, ["upload_id", "row_no"]).filter(~F.col("in_test"))
    stats = train.groupBy("upload_id").agg(F.avg("lag_1").alias("m"),
                                           F.stddev_pop("lag_1").alias("s")).collect()
    for r in stats:
        assert abs(r.m) < 1e-9 and (abs(r.s - 1) < 1e-9 or abs(r.s) < 1e-9)
