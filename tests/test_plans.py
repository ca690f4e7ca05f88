"""Physical plans and invariants: keyed jobs shuffle on their series key only,
never gather a series set into one partition, stay in the JVM, read only
the columns they use, and give the same rows for any partition count."""

from __future__ import annotations

import re

import pytest

from tidecast.plans import retail, upload_models, uploads


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [uploads.upload_feature_table, uploads.upload_naive_backtest,
                                 uploads.feature_scaler_fit])
def test_upload_jobs_shuffle_on_upload_or_its_chunks_and_stay_in_jvm(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    hashes = {re.sub(r"#\d+L?|, \d+$", "", keys)
              for keys in re.findall(r"Exchange hashpartitioning\(([^)]*)", plan)}
    # uploads, their row counts by day and block, and their chunks
    assert hashes == {"upload_id", "upload_id, date, _block", "upload_id, _chunk"}
    assert "SinglePartition" not in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_panel_features_shuffle_on_series_keys(spark, small_dir):
    plan = _plan(retail.product_daily_sales_panel(spark, small_dir))
    assert "SinglePartition" not in plan and "PythonUDF" not in plan
    assert re.search(r"hashpartitioning\(stock_code#\d+, \d+\)", plan)


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = _plan(retail.invoice_daily_sales(spark, small_dir))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert "description" not in schema and "customer_id" not in schema


def test_results_do_not_depend_on_partition_count(spark, small_dir):
    def rows():
        return sorted(map(tuple, uploads.upload_feature_table(spark, small_dir).collect()),
                      key=str)
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        a = rows()
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        b = rows()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert a == b


def test_results_do_not_depend_on_session_time_zone(spark, small_dir):
    from tidecast.plans import weather

    def rows():
        daily = sorted(map(tuple, retail.invoice_daily_sales(spark, small_dir).collect()))
        orders = sorted(map(tuple, retail.order_payment_rows(spark, small_dir).collect()),
                        key=str)
        hours = sorted(map(tuple, weather.weather_hourly_rows(spark, small_dir)
                           .select("hour").collect()), key=str)
        return daily, orders, hours
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        a = rows()
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        b = rows()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert a == b


def _features_of(spark, rows):
    schema = ("upload_id STRING, row_no BIGINT, date STRING, sales_data_current DOUBLE, "
              "temperature DOUBLE, promo BOOLEAN, note STRING")
    feats = uploads.feature_table(spark.createDataFrame(rows, schema))
    return {(r.upload_id, r.row_no): r for r in feats.collect()}


def test_series_do_not_affect_each_other_and_inputs_are_causal(spark):
    import datetime as dt
    base = [("a", i + 1, (dt.date(2024, 3, 1) + dt.timedelta(days=i)).isoformat(),
             float(10 + (i * 7) % 5), None, None, None) for i in range(20)]
    other = [("b", i + 1, (dt.date(2024, 3, 1) + dt.timedelta(days=i)).isoformat(),
              float(i), None, None, None) for i in range(20)]
    changed_other = [(u, n, d, y * 3 + 1, t, p, note) for u, n, d, y, t, p, note in other]
    a1 = {k: v for k, v in _features_of(spark, base + other).items() if k[0] == "a"}
    a2 = {k: v for k, v in _features_of(spark, base + changed_other).items() if k[0] == "a"}
    assert a1 == a2
    # change the target of row 12: inputs of rows 1..12 stay the same
    moved = [(u, n, d, (99.0 if n == 12 else y), t, p, note) for u, n, d, y, t, p, note in base]
    f1, f2 = _features_of(spark, base), _features_of(spark, moved)
    inputs = uploads.MODEL_INPUTS
    for n in range(1, 13):
        assert [f1[("a", n)][c] for c in inputs] == [f2[("a", n)][c] for c in inputs]
    assert any(f1[("a", 13)][c] != f2[("a", 13)][c] for c in inputs)


@pytest.mark.parametrize("query", [
    upload_models.boosted_fit_evaluate, upload_models.boosted_forecast,
    upload_models.seasonal_fit_evaluate, upload_models.seasonal_forecast])
def test_features_are_computed_once(spark, small_dir, query):
    """What follows the fits reads the saved feature table and not the uploads again."""
    assert not [f for f in query(spark, small_dir).inputFiles() if "sales_uploads" in f]
