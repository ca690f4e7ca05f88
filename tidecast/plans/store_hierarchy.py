"""Weekly forecasts of departments, stores and the whole chain that add up."""

from __future__ import annotations

import datetime as dt
import math
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.operators.adding_up import add_up
from tidecast.operators.blending import blended, fit_blend
from tidecast.plans.retail import store_weekly_rows
from tidecast.session import landed, state_dir
from tidecast.sources.sinks import write_by_key

SERIES = ["level", "store", "dept"]
#: Yearly waves of the seasonal curve, and how strongly its weights are held back.
WAVES, RIDGE = 4, 1.0


def season(last: dt.date) -> dict[str, Column]:
    """Model inputs of a row's ``date``: the trend in years since ``last`` and yearly waves."""
    years = F.datediff("date", F.lit(last)) / 365.25
    waves = {f"{name}_{k}": wave(years * (2 * math.pi * k)) for k in range(1, WAVES + 1)
             for name, wave in (("sin", F.sin), ("cos", F.cos))}
    return {"trend": years, **waves}


def level_sales(weekly: DataFrame) -> DataFrame:
    """Sales per series and date at all three levels; a department's rows of one date are
    summed, as they are in its store. Null sales add nothing."""
    dept = weekly.groupBy("store", "dept", "date").agg(F.sum("weekly_sales").alias("sales"))
    store = dept.groupBy("store", "date").agg(F.sum("sales").alias("sales"))
    chain = store.groupBy("date").agg(F.sum("sales").alias("sales"))
    return (dept.withColumn("level", F.lit("department"))
            .unionByName(store.withColumn("level", F.lit("store")), allowMissingColumns=True)
            .unionByName(chain.withColumn("level", F.lit("chain")), allowMissingColumns=True)
            .select(*SERIES, "date", "sales"))


def base_forecasts(sales: DataFrame, last: dt.date, horizon: int) -> DataFrame:
    """Each series' next weeks after ``last`` from a trend and seasonal curve fitted to its
    own history. The fits are grouped sums, so no series is gathered in one task. A series
    without any sales value gets 0."""
    inputs = season(last)
    seen = sales.groupBy(*SERIES).agg(F.count("sales").alias("weeks"))
    fits = fit_blend(sales.withColumns(inputs), SERIES, list(inputs), "sales", RIDGE)
    empty = seen.where("weeks = 0").select(*SERIES)
    steps = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step")
    ahead = fits.unionByName(empty, allowMissingColumns=True).select("*", steps).withColumn(
        "date", F.date_add(F.lit(last), F.col("step") * 7)).withColumns(inputs)
    return ahead.select(*SERIES, "step", "date", F.coalesce(blended(list(inputs)), F.lit(0.0)).alias("base"))


def hierarchy_forecast(weekly: DataFrame, horizon: int = 8) -> DataFrame:
    """Base forecasts of every series and the nearest values to them that add up."""
    last = weekly.agg(F.max("date")).first()[0]
    if last is None:
        last, weekly = dt.date(1970, 1, 1), weekly.limit(0)
    base = landed(base_forecasts(level_sales(weekly), last, horizon), "base")
    levels = [base.where(F.col("level") == name) for name in ("department", "store", "chain")]
    dept, store, chain = add_up(*levels, group="store", at=["step", "date"])
    return dept.unionByName(store).unionByName(chain)


def store_hierarchy_forecast(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """The next eight weeks of every department, store and the chain, written with one
    folder per level to ``out_path`` (by default a new folder for state)."""
    out = out_path or state_dir(spark, f"store_hierarchy_forecast/{uuid.uuid4().hex}")
    found = hierarchy_forecast(store_weekly_rows(spark, tables_dir))
    write_by_key(found, out, ["level"], ["store", "dept", "step"], fmt="parquet")
    return spark.read.schema(found.schema).parquet(out).select(*found.columns)
