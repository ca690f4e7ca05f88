"""Sales beside the weather of the place they were made in, and whether that
weather helps to predict them.

Hourly readings are summed per city and day before anything joins them, so
the joins see one row per city and day however many readings there are. Weekly
weather is the sum of seven such days, found by equality on the day rather
than by a range.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.models.seasonal import fit_seasonal
from tidecast.plans import retail
from tidecast.plans.weather import MEASURES
from tidecast.session import fit_partitions
from tidecast.sources.tables import read_table

WEATHER = list(MEASURES)
EPOCH = "1970-01-01"


def daily_weather_sums(history: DataFrame) -> DataFrame:
    """Per city and day the number of readings and each measure's sum, a missing
    value counting as 0 and exactly repeated readings once."""
    once = history.dropDuplicates().withColumn("day", F.to_date("observed_at"))
    return once.groupBy("city_id", "day").agg(
        F.count(F.lit(1)).alias("readings"),
        *[F.sum(F.coalesce(F.col(m), F.lit(0.0))).alias(m) for m in WEATHER])


def _with_means(sales: DataFrame, sums: DataFrame, on: list[str]) -> DataFrame:
    """Sales with the mean weather of their city; without readings all zeros."""
    means = sums.select(*on, "readings", *[(F.col(m) / F.col("readings")).alias(m)
                                           for m in WEATHER])
    return sales.join(means, on, "left").fillna(0, ["readings"]).fillna(0.0, WEATHER)


def _city_of(places: DataFrame, key: str) -> DataFrame:
    """One city per place; should a place be listed twice, the smallest id."""
    return places.groupBy(key).agg(F.min("city_id").alias("city_id"))


def weather_sales_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each country's daily invoice sales beside that day's mean weather in its
    shop's city, as regressors for a sales model."""
    sales = retail.daily_sales(read_table(spark, tables_dir, "invoice_lines"), ["country"])
    cities = _city_of(read_table(spark, tables_dir, "country_cities"), "country")
    history = read_table(spark, tables_dir, "weather_history").join(
        cities.select("city_id"), "city_id", "left_semi")
    out = _with_means(sales.join(cities, "country", "left"),
                      daily_weather_sums(history).withColumnRenamed("day", "date"),
                      ["city_id", "date"])
    return out.select("country", "date", "sales", "city_id", "readings", *WEATHER)


def store_weather_regressors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each store's total weekly sales beside the mean weather of its city over
    the seven days that end on the week's date."""
    weekly = retail.store_weekly_rows(spark, tables_dir).groupBy("store", "date").agg(
        F.coalesce(F.sum(F.col("weekly_sales").cast(retail.MONEY)), F.lit(0))
        .cast("double").alias("sales"))
    cities = _city_of(read_table(spark, tables_dir, "store_cities"), "store")
    sales = weekly.join(cities, "store", "left")
    history = read_table(spark, tables_dir, "weather_history").join(
        cities.select("city_id"), "city_id", "left_semi")
    days = sales.select("city_id", "date").distinct().withColumn(
        "day", F.explode(F.sequence(F.date_sub("date", 6), F.col("date"))))
    weeks = days.join(daily_weather_sums(history), ["city_id", "day"]).groupBy(
        "city_id", "date").agg(*[F.sum(c).alias(c) for c in ["readings", *WEATHER]])
    return _with_means(sales, weeks, ["city_id", "date"]).select(
        "store", "date", "sales", "city_id", "readings", *WEATHER)


def _compare_fits(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("day_number")
    n_fit = int(np.floor(len(pdf) * 0.8))
    day, y = pdf["day_number"].to_numpy(dtype=float), pdf["sales"].to_numpy(dtype=float)
    x = pdf[WEATHER].to_numpy(dtype=float)
    # weather that never changed can explain nothing
    x = x[:, np.ptp(x[:n_fit], axis=0) > 0] if n_fit else x

    def rmse(inputs):
        fit = fit_seasonal(day[:n_fit], y[:n_fit], None if inputs is None else inputs[:n_fit])
        predicted = fit.predict(day[n_fit:], None if inputs is None else inputs[n_fit:])
        return float(np.sqrt(np.mean((predicted - y[n_fit:]) ** 2)))

    if not 0 < n_fit < len(pdf):
        return pd.DataFrame(columns=["store", "test_rows", "rmse_plain", "rmse_weather"])
    plain = rmse(None)
    return pd.DataFrame([{"store": pdf["store"].iloc[0], "test_rows": len(pdf) - n_fit,
                          "rmse_plain": plain,
                          "rmse_weather": rmse(x) if x.shape[1] else plain}])


def weather_effect(weekly: DataFrame) -> DataFrame:
    """Holdout error of each store's seasonal model without and with weather, on
    the rows of :func:`store_weather_regressors`."""
    frame = weekly.where("date is not null and store is not null").select(
        "store", "sales", *WEATHER, F.datediff("date", F.lit(EPOCH)).alias("day_number"))
    frame = frame.repartition(fit_partitions(frame.sparkSession), "store")
    scored = frame.groupBy("store").applyInPandas(
        _compare_fits, "store bigint, test_rows bigint, rmse_plain double, rmse_weather double")
    return scored.withColumn("gain", F.when(
        F.col("rmse_plain") > 0, 1.0 - F.col("rmse_weather") / F.col("rmse_plain")))


def store_weather_effect_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the weather of a store's city improves its weekly sales predictions."""
    return weather_effect(store_weather_regressors(spark, tables_dir))


# ------------------------------------------------------ reference SQL (DuckDB)

_MEANS = ", ".join(f"coalesce(avg(coalesce(h.{m}, 0)) FILTER (WHERE h.city_id IS NOT NULL), 0)"
                   f" AS {m}" for m in WEATHER)

WEATHER_SALES_JOIN_SQL = f"""
WITH sales AS (
  SELECT country, strptime(invoice_date, '%m/%d/%Y %H:%M')::DATE AS date,
         coalesce(sum(quantity * unit_price::DECIMAL(18, 2)), 0)::DOUBLE AS sales
  FROM invoice_lines GROUP BY ALL
),
history AS (SELECT DISTINCT * FROM weather_history)
SELECT s.country, s.date, s.sales, c.city_id, count(h.city_id) AS readings, {_MEANS}
FROM sales s
LEFT JOIN (SELECT country, min(city_id) AS city_id FROM country_cities GROUP BY country) c
  ON s.country = c.country
LEFT JOIN history h ON h.city_id = c.city_id AND h.observed_at::DATE = s.date
GROUP BY s.country, s.date, s.sales, c.city_id"""

STORE_WEATHER_REGRESSORS_SQL = f"""
WITH sales AS (
  SELECT store, strptime(date, '%d/%m/%Y')::DATE AS date,
         coalesce(sum(weekly_sales::DECIMAL(18, 2)), 0)::DOUBLE AS sales
  FROM (SELECT DISTINCT * FROM store_weekly) GROUP BY ALL
),
history AS (SELECT DISTINCT * FROM weather_history)
SELECT s.store, s.date, s.sales, c.city_id, count(h.city_id) AS readings, {_MEANS}
FROM sales s
LEFT JOIN (SELECT store, min(city_id) AS city_id FROM store_cities GROUP BY store) c
  ON s.store = c.store
LEFT JOIN history h ON h.city_id = c.city_id
  AND h.observed_at::DATE BETWEEN s.date - 6 AND s.date
GROUP BY s.store, s.date, s.sales, c.city_id"""
