"""The chunked feature plan for very large uploads gives the same rows as the
plain per-upload windows, whatever the chunk size."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tidecast.operators.hot_series import with_chunks
from tidecast.plans import uploads as U

COLS = U.FEATURE_COLUMNS + ["position", "n"]


def _rows(df):
    return sorted((tuple(r[c] for c in COLS) for r in df.collect()), key=str)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("chunk_rows", [1, 3, 50])
def test_chunked_features_equal_plain(spark, request, which, chunk_rows):
    raw = U.read_uploads(spark, request.getfixturevalue(which))
    plain = U.features_from_rows(U.accepted_rows(raw)).select(*COLS)
    chunked = U.features_from_rows(U.accepted_rows(raw, hot=True), chunk_rows).select(*COLS)
    a, b = _rows(plain), _rows(chunked)
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert _same(x, y), (x, y)


def _same(x, y):
    from tests.oracle import _close
    return all(_close(u, v) for u, v in zip(x, y))


def test_chunked_plan_shuffles_rows_on_chunks(spark, small_dir):
    raw = U.read_uploads(spark, small_dir)
    plan = U.features_from_rows(U.accepted_rows(raw, hot=True), 10)._jdf.queryExecution() \
        .executedPlan().toString()
    assert "hashpartitioning(upload_id" in plan and "_chunk" in plan


def test_a_large_upload_has_many_chunks_and_an_ordinary_one_has_one(spark):
    # made-up uploads: one holds 90% of all rows, two rows a day
    days = [f"2024-{m:02d}-{d:02d}" for m in range(1, 10) for d in range(1, 21)]
    rows = [("large", i + 1, days[i // 2], float(i % 11)) for i in range(360)]
    rows += [(f"small{i % 2}", i + 1, days[i], float(i)) for i in range(40)]
    raw = spark.createDataFrame(
        rows, "upload_id STRING, row_no BIGINT, date STRING, sales_data_current DOUBLE").selectExpr(
        "*", "CAST(NULL AS DOUBLE) AS temperature", "true AS promo", "'' AS note")
    accepted = U.accepted_rows(raw, hot=True)
    old = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    try:  # tiny partitions would be read as one
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        found = with_chunks(accepted, U.KEYS, "date", "row_no", 50).withColumn(
            "task", F.spark_partition_id()).groupBy("upload_id").agg(
            F.count_distinct("_chunk").alias("chunks"), F.count_distinct("task").alias("tasks"))
        got = {r.upload_id: r for r in found.collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", old)
    assert got["large"].chunks == 8 and got["large"].tasks > 2
    assert got["small0"].chunks == got["small1"].chunks == 1
    plain = _rows(U.features_from_rows(U.accepted_rows(raw)))
    chunked = _rows(U.features_from_rows(accepted, 50))
    assert len(plain) == len(chunked) == 400
    assert all(map(_same, plain, chunked))


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("chunk_rows", [1, 7, 50])
def test_chunked_sequence_windows_equal_plain(spark, request, which, chunk_rows):
    feats = U.feature_table(U.read_uploads(spark, request.getfixturevalue(which)))
    cols = ["upload_id", "row_no", "date", "sample_set", "window", "target"]
    plain = _rows_of(U.sequence_samples(feats), cols)
    chunked = _rows_of(U.sequence_samples(feats, chunk_rows=chunk_rows), cols)
    assert plain == chunked and len(plain) > 0


def _rows_of(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=str)


def test_the_windows_of_small_tables_use_every_core(spark, small_dir):
    features = U.positioned_feature_table(spark, small_dir)
    assert features.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
