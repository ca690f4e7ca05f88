"""Stacking jobs on stand-in base models: the store-department series'
previous-week value (``lag1``) and the value seven weeks back (``lag7``) act
as two model families, so alignment, blending and scoring can be run and
checked on the weekly store tables without fitted models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidecast.operators.metrics import backtest_metrics
from tidecast.operators.stacking import blend_weights, fit_and_blend
from tidecast.plans.retail import store_weekly_rows

KEYS = ["store", "dept"]


def aligned_stand_in_bases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both stand-in families and the actual per series and date. The two
    families are columns of the same ordered rows, so they are aligned by one
    projection (one scan, one shuffle) rather than by a union and a pivot."""
    sw = store_weekly_rows(spark, tables_dir).withColumn(
        "actual", F.coalesce(F.col("weekly_sales"), F.lit(0.0)))
    order = ["date", "actual", "is_holiday"]
    w = Window.partitionBy(*KEYS).orderBy(*order)
    rows = sw.withColumns({"lag1": F.lag("actual", 1).over(w),
                           "lag7": F.lag("actual", 7).over(w),
                           "_rn": F.row_number().over(
                               Window.partitionBy(*KEYS, "date").orderBy(*order[1:]))})
    first = rows.filter((F.col("_rn") == 1)
                        & (F.col("lag1").isNotNull() | F.col("lag7").isNotNull()))
    return first.select(*KEYS, "date", "lag1", "lag7", "actual")


def base_prediction_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two stand-in families' predictions per store department and week,
    beside the actual, one row per week where some family predicts."""
    return aligned_stand_in_bases(spark, tables_dir)


def _blended(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fit_and_blend(aligned_stand_in_bases(spark, tables_dir), KEYS, "lag1", "lag7")


def stacking_weights_naive_bases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares blend weights per store department over the first 80% of
    complete rows (minimum-norm when not unique)."""
    return blend_weights(_blended(spark, tables_dir), KEYS, "lag1", "lag7")


def stacking_evaluate_naive_bases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fitted blend scored on each series' complete rows after its fit rows."""
    test = _blended(spark, tables_dir).filter(~F.col("in_fit") & (F.col("fit_rows") > 0))
    return backtest_metrics(test.withColumn("prediction", F.col("blend")), KEYS, ["date"],
                            metrics=("rmse", "acc_sign"))


# ------------------------------------------------------ reference SQL (DuckDB)

_ALIGNED_SQL = """
sw AS (
  SELECT DISTINCT store, dept, strptime(date, '%d/%m/%Y')::DATE AS date, weekly_sales,
         is_holiday
  FROM store_weekly
),
r AS (
  SELECT store, dept, date, is_holiday, coalesce(weekly_sales, 0) AS actual FROM sw
),
l AS (
  SELECT *, lag(actual, 1) OVER w AS lag1, lag(actual, 7) OVER w AS lag7,
    row_number() OVER (PARTITION BY store, dept, date ORDER BY actual, is_holiday) AS rn
  FROM r WINDOW w AS (PARTITION BY store, dept ORDER BY date, actual, is_holiday)
),
aligned AS (
  SELECT store, dept, date, lag1, lag7, actual FROM l
  WHERE rn = 1 AND (lag1 IS NOT NULL OR lag7 IS NOT NULL)
)"""

BASE_PREDICTION_ALIGNMENT_SQL = "WITH " + _ALIGNED_SQL + "\nSELECT * FROM aligned"

_FIT_SQL = _ALIGNED_SQL + """,
c AS (
  SELECT *, row_number() OVER (PARTITION BY store, dept ORDER BY date) AS pos,
         count(*) OVER (PARTITION BY store, dept) AS m
  FROM aligned WHERE lag1 IS NOT NULL AND lag7 IS NOT NULL AND actual IS NOT NULL
),
mom AS (
  SELECT store, dept, count(*) AS fit_rows, var_pop(lag1) AS saa, var_pop(lag7) AS sbb,
    covar_pop(lag1, lag7) AS sab, covar_pop(lag1, actual) AS ca,
    covar_pop(lag7, actual) AS cb, avg(lag1) AS ma, avg(lag7) AS mb, avg(actual) AS my
  FROM c WHERE pos <= floor(m * 0.8) GROUP BY store, dept
),
sol AS (
  SELECT *, saa * sbb - sab * sab AS det, saa + sbb AS tr,
    CASE WHEN saa > 0 THEN saa ELSE sab END AS va,
    CASE WHEN saa > 0 THEN sab ELSE sbb END AS vb
  FROM mom
),
w AS (
  SELECT store, dept, fit_rows, ma, mb, my,
    CASE WHEN det > 1e-10 * greatest(saa * sbb, 1e-300) THEN (ca * sbb - cb * sab) / det
         WHEN tr > 0 AND sqrt(va * va + vb * vb) > 0
           THEN ((va * ca + vb * cb) / sqrt(va * va + vb * vb) / tr) * va
                / sqrt(va * va + vb * vb)
         ELSE 0.0 END AS w_lag1,
    CASE WHEN det > 1e-10 * greatest(saa * sbb, 1e-300) THEN (cb * saa - ca * sab) / det
         WHEN tr > 0 AND sqrt(va * va + vb * vb) > 0
           THEN ((va * ca + vb * cb) / sqrt(va * va + vb * vb) / tr) * vb
                / sqrt(va * va + vb * vb)
         ELSE 0.0 END AS w_lag7
  FROM sol
),
weights AS (
  SELECT store, dept, fit_rows::BIGINT AS fit_rows, my - w_lag1 * ma - w_lag7 * mb
    AS intercept, w_lag1, w_lag7
  FROM w
)"""

STACKING_WEIGHTS_NAIVE_BASES_SQL = "WITH " + _FIT_SQL + "\nSELECT * FROM weights"

STACKING_EVALUATE_NAIVE_BASES_SQL = "WITH " + _FIT_SQL + """,
t AS (
  SELECT c.store, c.dept, c.date, c.actual,
    w.intercept + w.w_lag1 * c.lag1 + w.w_lag7 * c.lag7 AS blend
  FROM c JOIN weights w ON c.store = w.store AND c.dept = w.dept
  WHERE c.pos > w.fit_rows
),
mv AS (
  SELECT *, lag(actual) OVER x AS pa, lag(blend) OVER x AS pb FROM t
  WINDOW x AS (PARTITION BY store, dept ORDER BY date)
)
SELECT store, dept, count(*)::BIGINT AS test_rows,
  sqrt(avg((actual - blend) * (actual - blend))) AS rmse,
  100.0 * avg(CASE WHEN coalesce(sign(actual - pa), 0) = coalesce(sign(blend - pb), 0)
                   THEN 1.0 ELSE 0.0 END) AS acc_sign
FROM mv GROUP BY store, dept"""
