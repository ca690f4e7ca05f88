"""Forecasts of parts, groups and the whole that add up.

Separate forecasts of departments, stores and the chain rarely agree. Of all values
that do add up, those nearest to the forecasts (least sum of squared differences) are
an orthogonal projection. For two levels of sums it has a closed form that needs only
one sum per group and one over the groups, never a matrix over all series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def add_up(parts: DataFrame, groups: DataFrame, whole: DataFrame, group: str,
           at: Sequence[str], base: str = "base") -> tuple[DataFrame, DataFrame, DataFrame]:
    """The three tables with ``prediction`` added, the values nearest to ``base`` that add up.

    ``parts`` has one row per part and ``at`` (the steps of a forecast) and names its
    ``group``; ``groups`` has one row per group and ``at``, ``whole`` one per ``at``, of
    which there are few. Every group has parts.
    """
    sums = parts.groupBy(group, *at).agg(F.sum(base).alias("_parts"), F.count("*").alias("_n"))
    # what a group would come to if the whole were free, and how far it gives way to it
    free = groups.join(sums, [group, *at]).withColumns({
        "_free": (F.col("_parts") + F.col("_n") * F.col(base)) / (1 + F.col("_n")),
        "_gives": F.col("_n") / (1 + F.col("_n"))})
    total = free.groupBy(*at).agg(F.sum("_free").alias("_free"), F.sum("_gives").alias("_gives"))
    top = whole.join(total, [*at]).withColumn(
        "prediction", (F.col("_free") + F.col(base) * F.col("_gives")) / (1 + F.col("_gives")))
    moved = F.broadcast(top.select(*at, (F.col("prediction") - F.col(base)).alias("_top")))
    middle = free.join(moved, [*at]).withColumn("prediction", F.col("_free") - F.col("_gives") * F.col("_top"))
    shift = middle.select(group, *at, (F.col("prediction") - F.col(base) + F.col("_top")).alias("_shift"))
    bottom = parts.join(shift, [group, *at]).withColumn("prediction", F.col(base) - F.col("_shift"))
    return (bottom.select(*parts.columns, "prediction"), middle.select(*groups.columns, "prediction"),
            top.select(*whole.columns, "prediction"))
