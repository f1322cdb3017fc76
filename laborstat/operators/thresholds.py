"""Comparing a measure with thresholds that depend on the row's keys.

Thresholds are a small mapping (a year, or a year and a canton, to a cost),
written into the plan as a CASE expression: no join and no broadcast. Rows
whose keys have no threshold are left out. Thresholds are decimals, so an
integer income is compared exactly (716 is not above 716.14).
"""

from __future__ import annotations

from typing import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laborstat.functions import keyed_constant, percent_half_up


def threshold_split(
    df: DataFrame,
    measure: str,
    thresholds: Mapping,
    on: Sequence[str],
    group: Sequence[str] | None = None,
    flag_name: str = "above",
) -> DataFrame:
    """Per group, rows above the threshold (true), not above (false), unknown (NULL).

    "Above" is strict: a value equal to the threshold is false. A NULL
    measure gives a NULL flag, never false. `on` are the key columns the
    thresholds are keyed by; `group` are the output grouping columns
    (default `on`). One row per (group, flag) that occurs, with n.
    """
    group = list(on) if group is None else list(group)
    limit = keyed_constant(on, thresholds)
    flagged = df.where(limit.isNotNull()).select(
        *group, (F.col(measure) > limit).alias(flag_name)
    )
    return flagged.groupBy(*group, flag_name).agg(F.count(F.lit(1)).alias("n"))


def threshold_rate(
    df: DataFrame,
    measure: str,
    thresholds: Mapping,
    on: Sequence[str],
    group: Sequence[str] = (),
    digits: int = 2,
) -> DataFrame:
    """Per group, all rows (n_rows), rows at or above the threshold (n), and pct.

    "At or above" is inclusive; a NULL measure never counts in n but stays in
    n_rows. pct = n * 100 / n_rows rounded half up. Numerator and denominator
    come from the same aggregate.
    """
    limit = keyed_constant(on, thresholds)
    return (
        df.where(limit.isNotNull())
        .groupBy(*group)
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(F.col(measure) >= limit).alias("n"),
        )
        .withColumn("pct", percent_half_up(F.col("n"), F.col("n_rows"), digits))
    )
