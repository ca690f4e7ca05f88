"""Streams fed in several files with a stop and restart in between must end
equal to the batch jobs over all rows."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from tests.oracle import _close
from tidecast.plans import training_logs, uploads, weather
from tidecast.plans.retail import invoice_daily_sales
from tidecast.streaming import jobs as J


def _split_into_files(src_table: str, dest: str, parts: int, shuffle_seed: int = 3):
    table = pq.read_table(src_table)
    order = list(range(table.num_rows))
    import random
    random.Random(shuffle_seed).shuffle(order)
    table = table.take(order)
    os.makedirs(dest, exist_ok=True)
    step = -(-table.num_rows // parts)
    files = []
    for k in range(parts):
        path = os.path.join(dest, f"part-{k:03d}.parquet")
        files.append((path, table.slice(k * step, step)))
    return files


def _feed(files, upto):
    for path, chunk in files[:upto]:
        if not os.path.exists(path):
            pq.write_table(chunk, path)


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def _assert_same(a, b):
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert all(_close(u, v) for u, v in zip(x, y)), (x, y)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_invoice_stream_equals_batch(spark, request, tmp_path, which):
    tables = request.getfixturevalue(which)
    src = str(tmp_path / "src")
    files = _split_into_files(f"{tables}/invoice_lines.parquet", src, 4)
    table, cp = str(tmp_path / "table"), str(tmp_path / "cp")
    _feed(files, 2)
    J.start_invoice_daily_stream(J.read_stream(spark, src, "invoice_lines", 1), table,
                                 cp).awaitTermination()
    _feed(files, 4)
    J.start_invoice_daily_stream(J.read_stream(spark, src, "invoice_lines", 1), table,
                                 cp).awaitTermination()
    got = _rows(J.read_invoice_daily(spark, table), ["date", "sales"])
    want = _rows(invoice_daily_sales(spark, tables), ["date", "sales"])
    _assert_same(got, want)


def _bucket_stream(spark, tmp_path, tables, name, sink_factory, parts=3):
    src = str(tmp_path / "src")
    files = _split_into_files(f"{tables}/{name}.parquet", src, parts)
    run = str(tmp_path / "run")
    sink = sink_factory(run)
    for upto in (1, parts):
        _feed(files, upto)
        (J.read_stream(spark, src, name, 1).writeStream
         .option("checkpointLocation", f"{run}/checkpoint").foreachBatch(sink)
         .trigger(availableNow=True).start().awaitTermination())
    return sink.read(spark)


def test_weather_stream_equals_batch(spark, tmp_path, small_dir):
    got = _bucket_stream(spark, tmp_path, small_dir, "weather_payloads", J.weather_upsert)
    from tidecast.sources.tables import read_table
    daily = weather.daily_weather(weather.latest_payloads(
        read_table(spark, small_dir, "weather_payloads")))
    want = daily.filter("has_data and hours > 0").select(*J.WEATHER_COLUMNS)
    cols = J.WEATHER_COLUMNS
    _assert_same(_rows(got, cols), _rows(want, cols))


def test_epoch_stream_equals_batch(spark, tmp_path, small_dir):
    got = _bucket_stream(spark, tmp_path, small_dir, "epoch_logs", J.epoch_upsert)
    want = training_logs.epoch_best_checkpoint(spark, small_dir)
    cols = ["run_id", "epochs", "best_epoch", "best_val_error", "restarted"]
    _assert_same(_rows(got, cols), _rows(want, cols))


def test_upload_stream_equals_batch(spark, tmp_path, small_dir):
    got = _bucket_stream(spark, tmp_path, small_dir, "sales_uploads", J.upload_upsert)
    want = uploads.upload_feature_table(spark, small_dir).select(*J.STREAM_FEATURES)
    _assert_same(_rows(got, J.STREAM_FEATURES), _rows(want, J.STREAM_FEATURES))


def test_rows_uploaded_again_replace_the_earlier_ones(spark, tmp_path):
    sink = J.upload_upsert(str(tmp_path))
    schema = ("upload_id STRING, row_no BIGINT, date STRING, sales_data_current DOUBLE, "
              "temperature DOUBLE, promo BOOLEAN, note STRING")
    for batch, sales in enumerate([9.0, 2.0, 6.0]):
        rows = [("u", 2, "2024-01-02", sales, None, None, None)]
        if batch == 0:
            rows.append(("u", 1, "2024-01-01", 5.0, None, None, None))
        sink(spark.createDataFrame(rows, schema), batch)
        assert {r.row_no: r.sales for r in sink.read(spark).collect()} == {1: 5.0, 2: sales}


def test_registered_stream_jobs_run(spark, small_dir):
    assert J.invoice_stream_daily_sales(spark, small_dir).count() > 0
    assert J.epoch_log_stream_best(spark, small_dir).count() > 0


@pytest.mark.parametrize("name", sorted(J.REFERENCE_SQL))
def test_stream_jobs_match_sql(spark, sf_dir, name):
    from tests.oracle import assert_matches, duck
    assert_matches(getattr(J, name)(spark, sf_dir), duck(sf_dir), J.REFERENCE_SQL[name])
