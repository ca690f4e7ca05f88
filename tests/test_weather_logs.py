"""Weather and training-log jobs against their reference SQL, and worked
examples of the daily weather rules."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from tests.oracle import assert_matches, duck
from tidecast.plans import training_logs as T
from tidecast.plans import weather as W

CASES = [
    (W, "weather_hourly_rows", W.WEATHER_HOURLY_ROWS_SQL, None),
    (W, "request_geocoding", W.REQUEST_GEOCODING_SQL, ["request_id"]),
    (W, "city_daily_weather", W.CITY_DAILY_WEATHER_SQL, ["request_id", "date"]),
    (W, "weather_fetch_resume_plan", W.WEATHER_FETCH_RESUME_PLAN_SQL, ["request_id"]),
    (W, "weather_fetch_list", W.WEATHER_FETCH_LIST_SQL, ["request_id", "date"]),
    (T, "training_log_best_flags", T.TRAINING_LOG_BEST_FLAGS_SQL, None),
    (T, "epoch_best_checkpoint", T.EPOCH_BEST_CHECKPOINT_SQL, ["run_id"]),
]


@pytest.mark.parametrize("mod,name,sql,key", CASES, ids=[c[1] for c in CASES])
@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_jobs_match_sql(spark, request, which, mod, name, sql, key):
    tables = request.getfixturevalue(which)
    assert_matches(getattr(mod, name)(spark, tables), duck(tables), sql, key=key)


def _write_weather(spark, d, payloads):
    """Made-up cities, requests and weather responses for the tests."""
    spark.createDataFrame(
        [(1, "Alpha", "Alpha", 10.0, 20.0, "X", 100, 1),
         (2, "Alpha", "Alpha", 30.0, 40.0, "X", 50, 2)],
        "city_id BIGINT, city STRING, city_ascii STRING, lat DOUBLE, lng DOUBLE, "
        "country STRING, population BIGINT, city_rank INT").write.parquet(
        f"{d}/cities.parquet")
    spark.createDataFrame(
        [(7, "Alpha", "2024-01-01", "2024-01-04", dt.datetime(2024, 2, 1)),
         (8, "alpha ", "2024-01-01", "2024-01-02", dt.datetime(2024, 2, 1))],
        "request_id BIGINT, city_ascii STRING, start_date STRING, end_date STRING, "
        "requested_at TIMESTAMP_NTZ").write.parquet(f"{d}/weather_requests.parquet")
    spark.createDataFrame(payloads, "lat DOUBLE, lng DOUBLE, date DATE, "
                                    "fetched_at TIMESTAMP_NTZ, payload STRING").write.parquet(
        f"{d}/weather_payloads.parquet")


def test_daily_weather_rules(spark, tmp_path):
    day1 = json.dumps({"data": [
        {"date": "2024-01-01T00:00:00", "temperature": 10, "wind": {"angle": 350},
         "precipitation": {"total": 1}},
        {"date": "2024-01-01T01:00:00", "temperature": None, "wind": {"angle": 10},
         "precipitation": {"total": 3}}]})
    t = dt.datetime(2024, 1, 10)
    payloads = [
        (10.0, 20.0, dt.date(2024, 1, 1), t, day1),
        (10.0, 20.0, dt.date(2024, 1, 2), t, json.dumps({"error": "rate limit"})),
        (10.0, 20.0, dt.date(2024, 1, 3), t, day1),
    ]
    _write_weather(spark, tmp_path, payloads)
    rows = W.city_daily_weather(spark, str(tmp_path)).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.request_id, r.temperature, r.wind_angle, r.precipitation) == (7, 5.0, 180.0, 2.0)
    assert r.wind_speed == 0.0
    plan = {p.request_id: p for p in W.weather_fetch_resume_plan(spark, str(tmp_path)).collect()}
    assert plan[7].next_date == dt.date(2024, 1, 2)
    assert (plan[7].days_done, plan[7].days_left) == (1, 3)
    assert plan[8].lat is None and (plan[8].days_done, plan[8].days_left) == (0, 0)
    geo = {g.request_id: g for g in W.request_geocoding(spark, str(tmp_path)).collect()}
    assert geo[7].city_id == 1 and geo[8].city_id is None


def test_refetch_latest_wins_and_empty_day_skipped(spark, tmp_path):
    good = json.dumps({"data": [{"temperature": 4}]})
    t1, t2 = dt.datetime(2024, 1, 10), dt.datetime(2024, 1, 11)
    payloads = [
        (10.0, 20.0, dt.date(2024, 1, 1), t1, json.dumps({"error": "x"})),
        (10.0, 20.0, dt.date(2024, 1, 1), t2, good),
        (10.0, 20.0, dt.date(2024, 1, 2), t1, json.dumps({"data": []})),
        (10.0, 20.0, dt.date(2024, 1, 3), t1, good),
        (10.0, 20.0, dt.date(2024, 1, 4), t1, good),
    ]
    _write_weather(spark, tmp_path, payloads)
    days = sorted(r.date.day for r in W.city_daily_weather(spark, str(tmp_path)).collect())
    assert days == [1, 3, 4]


def test_best_flags_tie_is_not_a_gain(spark):
    t0 = dt.datetime(2024, 1, 1)
    rows = [("r", e, 1.0, v, t0 + dt.timedelta(minutes=e))
            for e, v in [(1, None), (2, 3.0), (3, 3.0), (4, 2.5), (5, None)]]
    log = spark.createDataFrame(rows, "run_id STRING, epoch INT, train_loss DOUBLE, "
                                      "val_error DOUBLE, logged_at TIMESTAMP_NTZ")
    out = T.best_flags(log).orderBy("epoch").collect()
    assert [r.is_best for r in out] == [False, True, False, True, False]
    assert [r.best_so_far for r in out] == [None, 3.0, 3.0, 2.5, 2.5]
