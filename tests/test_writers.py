"""What the jobs leave on disk: partitions replaced per key, ordered CSV,
one folder per store, append-only logs, latest fit wins."""

from __future__ import annotations

import datetime as dt
import glob
import os
import pathlib

import pytest
from pyspark.sql import functions as F

from tidecast.plans import retail, training_logs, uploads, weather

SCHEMA = ("upload_id STRING, row_no BIGINT, date STRING, sales_data_current DOUBLE, "
          "temperature DOUBLE, promo BOOLEAN, note STRING")


def _write_uploads(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMA).write.mode("overwrite").parquet(
        f"{folder}/sales_uploads.parquet")


def test_feature_table_replaced_per_upload_and_rejection_removes(spark, tmp_path):
    src1, src2, out = tmp_path / "a", tmp_path / "b", str(tmp_path / "features")
    _write_uploads(spark, src1, [("u1", 1, "2024-01-01", 1.0, None, None, None),
                                 ("u1", 2, "2024-01-02", 2.0, None, None, None),
                                 ("u2", 1, "2024-01-01", 5.0, None, None, None)])
    uploads.run_upload_feature_table(spark, str(src1), out)
    uploads.run_upload_feature_table(spark, str(src1), out)
    first = uploads.load_feature_table(spark, out)
    assert first.count() == 3
    # u1 comes again with a made-up bad date: its rows go; u2 is untouched
    _write_uploads(spark, src2, [("u1", 1, "2024-01-01", 1.0, None, None, None),
                                 ("u1", 2, "2024-13-02", 2.0, None, None, None)])
    uploads.run_upload_feature_table(spark, str(src2), out)
    after = uploads.load_feature_table(spark, out)
    assert sorted(r.upload_id for r in after.collect()) == ["u2"]


def test_backtest_report_result_ids(spark, small_dir, tmp_path):
    out = str(tmp_path / "reports")
    uploads.run_upload_backtest_report(spark, small_dir, out, "a")
    uploads.run_upload_backtest_report(spark, small_dir, out, "b")
    uploads.run_upload_backtest_report(spark, small_dir, out, "a")
    counts = {r.result_id: r["count"] for r in
              spark.read.parquet(out).groupBy("result_id").count().collect()}
    n = uploads.upload_backtest_report(spark, small_dir).count()
    assert counts == {"a": n, "b": n}


def test_daily_csv_in_date_order(spark, small_dir, tmp_path):
    out = str(tmp_path / "daily")
    retail.run_invoice_daily_sales(spark, small_dir, out)
    files = sorted(glob.glob(f"{out}/part-*.csv"))
    dates = []
    for f in files:
        with open(f, encoding="utf-8") as fh:
            lines = fh.read().splitlines()
        assert lines[0].startswith("date,sales")
        dates += [ln.split(",")[0] for ln in lines[1:]]
    assert dates == sorted(dates) and len(dates) == len(set(dates)) > 0


def test_one_folder_per_store(spark, small_dir, tmp_path):
    out = str(tmp_path / "stores")
    retail.run_store_weekly_change_features(spark, small_dir, out)
    folders = {os.path.basename(p) for p in glob.glob(f"{out}/store=*")}
    stores = {f"store={r.store}" for r in
              retail.store_weekly_change_features(spark, small_dir).select("store")
              .distinct().collect()}
    assert folders == stores


def test_log_append_keeps_earlier_files(spark, tmp_path):
    path = str(tmp_path / "log")
    schema = "run_id STRING, epoch INT, train_loss DOUBLE, val_error DOUBLE, logged_at TIMESTAMP_NTZ"
    t = dt.datetime(2024, 1, 1)
    training_logs.append_log(spark.createDataFrame([("r", 1, 1.0, 2.0, t)], schema), path)
    training_logs.append_log(spark.createDataFrame([("r", 2, 0.5, 1.0, t)], schema), path)
    assert spark.read.parquet(path).count() == 2


def test_resume_list_starts_at_next_date(spark, small_dir):
    plan = {r.request_id: r for r in weather.weather_fetch_resume_plan(spark, small_dir)
            .collect()}
    todo = weather.weather_fetch_list(spark, small_dir).groupBy("request_id").agg(
        F.min("date").alias("first"), F.count(F.lit(1)).alias("n")).collect()
    for r in todo:
        assert r.first == plan[r.request_id].next_date and r.n == plan[r.request_id].days_left


def test_encodings_are_told_apart_line_by_line(spark, scratch):
    from tidecast.sources.encoding import read_csv_any_encoding
    folder = pathlib.Path(scratch) / "raw files+more"
    folder.mkdir()
    (folder / "new one.csv").write_text("name\nplain\nCafé\n", encoding="utf-8")
    (folder / "old+one.csv").write_text("name\nplain\nÎle\n", encoding="latin-1")
    found = read_csv_any_encoding(spark, str(folder), "name string").collect()
    assert sorted((r.encoding, r.name) for r in found) == [
        ("ISO-8859-1", "plain"), ("ISO-8859-1", "Île"), ("UTF-8", "Café"), ("UTF-8", "plain")]
