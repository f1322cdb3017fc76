"""Three-sigma outlier detection and trimming.

Bounds are global: the mean and the sample standard deviation of the
non-null values, mean +- k * stddev. They come from one aggregate that is used
as a scalar subquery, so the rows are filtered against two numbers without a
cross join and without passing through the driver. A trim therefore reads its
input twice: once for the moments, once to filter.

Tails and trim are strict: a value exactly on a bound is in neither tail and
is not kept. NULL values drop out. With fewer than two values the deviation
is NULL, so nothing is kept and both tails are empty.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laborstat.constants import OUTLIER_K


def _moments(c: str) -> list[Column]:
    return [
        F.count(F.col(c)).alias(f"{c}__n"),
        F.avg(F.col(c)).cast("double").alias(f"{c}__mean"),
        F.stddev_samp(F.col(c)).alias(f"{c}__sd"),
    ]


def bounds_columns(df: DataFrame, cols: Sequence[str], k: float = OUTLIER_K) -> dict[str, tuple[Column, Column]]:
    """Lower and upper bounds of each column as scalar-subquery Columns.

    All bounds come from one aggregate over `df`, evaluated once.
    """
    aggs = []
    for c in cols:
        aggs.extend(_moments(c))
    stats = df.agg(*aggs)
    fields = []
    for c in cols:
        m, s = F.col(f"{c}__mean"), F.col(f"{c}__sd")
        fields.append((m - F.lit(k) * s).alias(f"{c}__lower"))
        fields.append((m + F.lit(k) * s).alias(f"{c}__upper"))
    scalar = stats.select(F.struct(*fields).alias("b")).scalar()
    return {c: (scalar.getField(f"{c}__lower"), scalar.getField(f"{c}__upper")) for c in cols}


def sigma_bounds(df: DataFrame, cols: Sequence[str], k: float = OUTLIER_K) -> DataFrame:
    """One row per column: n, mean, sample stddev and mean -+ k * stddev."""
    aggs = []
    for c in cols:
        aggs.extend(_moments(c))
    stats = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("measure"),
            F.col(f"{c}__n").alias("n"),
            F.col(f"{c}__mean").alias("mean"),
            F.col(f"{c}__sd").alias("stddev"),
            (F.col(f"{c}__mean") - F.lit(k) * F.col(f"{c}__sd")).alias("lower"),
            (F.col(f"{c}__mean") + F.lit(k) * F.col(f"{c}__sd")).alias("upper"),
        )
        for c in cols
    ]
    return stats.select(F.inline(F.array(*rows)))


def sigma_trim(df: DataFrame, c: str, k: float = OUTLIER_K) -> DataFrame:
    """Rows whose value lies strictly inside mean +- k * stddev (applied once)."""
    lower, upper = bounds_columns(df, [c], k)[c]
    return df.where((F.col(c) > lower) & (F.col(c) < upper))


def sigma_outliers(df: DataFrame, c: str, k: float = OUTLIER_K, side: str = "both") -> DataFrame:
    """Rows strictly beyond a bound, with `side` set to 'low' or 'high'.

    `side` chooses 'low', 'high' or 'both' tails.
    """
    lower, upper = bounds_columns(df, [c], k)[c]
    v = F.col(c)
    label = F.when(v < lower, F.lit("low")).when(v > upper, F.lit("high"))
    out = df.withColumn("side", label)
    if side == "both":
        return out.where(F.col("side").isNotNull())
    return out.where(F.col("side") == F.lit(side))


SEGMENTS = ("all", "low", "high", "kept")


def trim_report(df: DataFrame, cols: Sequence[str], k: float = OUTLIER_K) -> DataFrame:
    """Profile of four segments per column: all values, low tail, high tail, kept.

    One row per (measure, segment) with n, mean, sample stddev, min and max
    as doubles; an empty segment has n = 0 and NULL statistics. The bounds of
    all columns come from one aggregate and the segments from a second one.
    """
    bounds = bounds_columns(df, cols, k)
    aggs = []
    rows = []
    for c in cols:
        v = F.col(c).cast("double")
        lower, upper = bounds[c]
        segment_values = {
            "all": v,
            "low": F.when(v < lower, v),
            "high": F.when(v > upper, v),
            "kept": F.when((v > lower) & (v < upper), v),
        }
        for seg, sv in segment_values.items():
            p = f"{c}__{seg}"
            aggs.extend(
                [
                    F.count(sv).alias(f"{p}__n"),
                    F.avg(sv).alias(f"{p}__mean"),
                    F.stddev_samp(sv).alias(f"{p}__sd"),
                    F.min(sv).alias(f"{p}__min"),
                    F.max(sv).alias(f"{p}__max"),
                ]
            )
            rows.append(
                F.struct(
                    F.lit(c).alias("measure"),
                    F.lit(seg).alias("segment"),
                    F.col(f"{p}__n").alias("n"),
                    F.col(f"{p}__mean").alias("mean"),
                    F.col(f"{p}__sd").alias("stddev"),
                    F.col(f"{p}__min").alias("min"),
                    F.col(f"{p}__max").alias("max"),
                )
            )
    return df.agg(*aggs).select(F.inline(F.array(*rows)))
