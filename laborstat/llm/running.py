"""Running totals within groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_total(rows: DataFrame, group: str, order: str, value: Column, name: str) -> DataFrame:
    """Adds `name`: the sum of `value` over the rows of `group` that come before the row.

    `order` is a 64-bit hash. Its top 12 bits deal each group into 4096 ranges;
    the totals of the ranges are summed first, and only the rows of one range
    are then sorted together, so a group with a third of all rows is still
    spread over thousands of tasks. `group` must not be null.
    """
    ranged = rows.withColumn("_range", F.shiftright(order, 52)).withColumn("_value", value)
    ranges = ranged.groupBy(group, "_range").agg(F.sum("_value").alias("_total"))
    earlier = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select(group, "_range", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy(group, "_range").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        ranged.join(ranges, [group, "_range"])
        .withColumn(name, F.col("_before") + F.coalesce(F.sum("_value").over(within), F.lit(0)))
        .drop("_range", "_value", "_before")
    )
