"""General series operators on small hand-built tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tidecast.operators import series as S


def test_as_series_and_select_features(spark):
    df = spark.createDataFrame([("2024-01-01", 1.0, 3.5, True, "x")],
                               "day STRING, sales_data_current DOUBLE, temp DOUBLE, "
                               "promo BOOLEAN, note STRING")
    s = S.as_series(df)
    assert s.columns[:2] == ["date", "sales"]
    assert S.select_features(s) == ["temp", "promo"]
    assert S.numeric_inputs(s, ["promo"]).first().promo == 1.0
    with pytest.raises(ValueError):
        S.as_series(df.drop("sales_data_current"))


def test_impute_drop_and_joins(spark):
    df = spark.createDataFrame([("a", 1, 1.0), ("a", 2, None), ("a", 3, float("inf")),
                                ("a", 4, 3.0)], "k STRING, t INT, x DOUBLE")
    imp = [r.x for r in S.mean_impute(df, ["x"], ["k"]).orderBy("t").collect()]
    assert imp == [1.0, 2.0, 2.0, 3.0]
    scored = df.withColumnsRenamed({"x": "actual"}).withColumn("prediction", F.lit(1.0))
    assert S.drop_unscored(scored).count() == 2
    side = spark.createDataFrame([(1, 5.0), (2, None)], "t INT, signal DOUBLE")
    reg = {r.t: r.signal for r in S.add_regressors(df, side, ["t"]).collect()}
    assert reg == {1: 5.0, 2: 0.0, 3: 0.0, 4: 0.0}
    dup = spark.createDataFrame([(1, 5.0), (1, 6.0)], "t INT, signal DOUBLE")
    with pytest.raises(Exception):
        S.add_regressors(df, dup, ["t"]).collect()
    pm = S.predicted_movement(scored.withColumn("prediction", F.col("t") % 2), ["k"], ["t"])
    assert [r.predicted_move for r in pm.orderBy("t").collect()] == [1, -1, 1, -1]


def test_date_spine_and_span(spark):
    import datetime as dt
    spans = spark.createDataFrame([("a", dt.date(2024, 2, 27), dt.date(2024, 3, 1)),
                                   ("b", dt.date(2024, 3, 5), dt.date(2024, 3, 1))],
                                  "k STRING, start DATE, end DATE")
    days = S.date_spine(spans, ["k"]).collect()
    assert [r.date.day for r in days] == [27, 28, 29, 1] and {r.k for r in days} == {"a"}
    span = S.date_span(S.date_spine(spans, ["k"]), ["k"]).first()
    assert (span.first_date, span.last_date) == (dt.date(2024, 2, 27), dt.date(2024, 3, 1))
