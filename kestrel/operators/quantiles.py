"""Exact medians and other quantiles of groups of any size."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.session import StepTables


def group_medians(df: DataFrame, group: str, value: str, name: str, **places: Callable[[Column], Column]) -> DataFrame:
    """``group``, the median ``name`` of the column ``value`` and a column for each of ``places``.

    The median of an even number of values is the mean of the two in the middle.  Each of ``places``
    turns the number of a group's values into the place, from 1, of the value to return.  NULL values
    don't count; a group without others has no row.  ``group`` must not be NULL; a struct that
    holds NULLs is allowed.

    Equal values are counted first.  The different ones are sorted in ranges over the whole table, so a
    large group is shared by several tasks."""
    steps = StepTables(df.sparkSession, "quantiles")
    counted = df.where(F.col(value).isNotNull()).groupBy(F.col(group).alias("_group"), F.col(value).alias("_value")).agg(F.count(F.lit(1)).alias("_n"))
    ranges = steps.write(counted.repartitionByRange("_group", "_value").withColumn("_range", F.spark_partition_id()))
    whole = Window.partitionBy("_group")
    earlier = whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = ranges.groupBy("_group", "_range").agg(F.sum("_n").alias("_rows"))
    sizes = sizes.select("_group", "_range", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"), F.sum("_rows").over(whole).alias("_all"))
    running = F.sum("_n").over(Window.partitionBy("_group", "_range").orderBy("_value"))
    placed = ranges.withColumn("_running", running).join(sizes, ["_group", "_range"]).withColumn("_last", F.col("_before") + F.col("_running"))

    def at(place: Column) -> Column:
        return F.max(F.when((place <= F.col("_last")) & (place > F.col("_last") - F.col("_n")), F.col("_value")))

    total = F.col("_all")
    low, high = at(F.floor((total + 1) / 2)), at(F.floor(total / 2) + 1)
    median = low.cast("double") / 2 + high.cast("double") / 2
    return placed.groupBy(F.col("_group").alias(group)).agg(median.alias(name), *[at(place(total)).alias(c) for c, place in places.items()])
