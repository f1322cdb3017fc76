"""Distributions and outliers of income, age and survey weight over raw responses."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laborstat.constants import (
    AGE_CUTOFFS,
    AGE_HISTOGRAM,
    INCOME_HISTOGRAM,
    OUTLIER_K,
    WEIGHT_EQUAL_CHECK,
    WEIGHT_OVER_CHECK,
)
from laborstat.operators import extreme_values_of, histogram, sigma_bounds, sigma_outliers, trim_report
from laborstat.operators.profiling import APPROX_ACCURACY, QUARTILES

MEASURES = ("ingreso_laboral", "edad", "factor_expansion")


def _histogram_sql(col: str, lo: int, hi: int, bins: int, closed: str) -> str:
    width = (hi - lo) // bins
    parts = []
    for b in range(1, bins + 1):
        blo, bhi = lo + (b - 1) * width, lo + b * width
        if closed == "both" or b == bins:
            cond = f"{col} BETWEEN {blo} AND {bhi}"
        else:
            cond = f"{col} >= {blo} AND {col} < {bhi}"
        parts.append(
            f"SELECT {b} AS bin, {blo} AS lo, {bhi} AS hi, count(*) FILTER (WHERE {cond}) AS n FROM survey_responses"
        )
    return "\nUNION ALL\n".join(parts)


def income_histogram(raw: DataFrame, spec: tuple = INCOME_HISTOGRAM) -> DataFrame:
    """Equal-width income bins, closed at both ends (inner edges count twice)."""
    lo, hi, bins = spec
    return histogram(raw, "ingreso_laboral", lo, hi, bins, closed="both")


INCOME_HISTOGRAM_SQL = _histogram_sql("ingreso_laboral", *INCOME_HISTOGRAM, "both")


def income_histogram_disjoint(raw: DataFrame, spec: tuple = INCOME_HISTOGRAM) -> DataFrame:
    """Equal-width income bins closed on the left, the last closed on both ends."""
    lo, hi, bins = spec
    return histogram(raw, "ingreso_laboral", lo, hi, bins, closed="left")


INCOME_HISTOGRAM_DISJOINT_SQL = _histogram_sql("ingreso_laboral", *INCOME_HISTOGRAM, "left")


def age_histogram(raw: DataFrame, spec: tuple = AGE_HISTOGRAM) -> DataFrame:
    """Equal-width age bins, closed at both ends (inner edges count twice)."""
    lo, hi, bins = spec
    return histogram(raw, "edad", lo, hi, bins, closed="both")


AGE_HISTOGRAM_SQL = _histogram_sql("edad", *AGE_HISTOGRAM, "both")


def age_histogram_disjoint(raw: DataFrame, spec: tuple = AGE_HISTOGRAM) -> DataFrame:
    """Equal-width age bins closed on the left, the last closed on both ends."""
    lo, hi, bins = spec
    return histogram(raw, "edad", lo, hi, bins, closed="left")


AGE_HISTOGRAM_DISJOINT_SQL = _histogram_sql("edad", *AGE_HISTOGRAM, "left")


def sigma_bounds_report(raw: DataFrame, measures: Sequence[str] = MEASURES, k: float = OUTLIER_K) -> DataFrame:
    """n, mean, sample stddev and three-sigma bounds of each measure, from one aggregate."""
    return sigma_bounds(raw, measures, k)


SIGMA_BOUNDS_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS measure, count({c}) AS n, avg({c}) AS mean, stddev_samp({c}) AS stddev,
  avg({c}) - 3 * stddev_samp({c}) AS lower, avg({c}) + 3 * stddev_samp({c}) AS upper FROM survey_responses"""
    for c in MEASURES
)


def income_outlier_rows(raw: DataFrame, k: float = OUTLIER_K) -> DataFrame:
    """Raw rows whose income is strictly beyond a three-sigma bound, marked low or high."""
    return sigma_outliers(raw, "ingreso_laboral", k)


INCOME_OUTLIER_ROWS_SQL = """
WITH b AS (SELECT avg(ingreso_laboral) - 3 * stddev_samp(ingreso_laboral) AS lo,
                  avg(ingreso_laboral) + 3 * stddev_samp(ingreso_laboral) AS hi FROM survey_responses)
SELECT r.*, CASE WHEN r.ingreso_laboral < b.lo THEN 'low' ELSE 'high' END AS side
FROM survey_responses r, b WHERE r.ingreso_laboral < b.lo OR r.ingreso_laboral > b.hi"""


def outlier_study(raw: DataFrame, measures: Sequence[str] = MEASURES, k: float = OUTLIER_K) -> DataFrame:
    """For each measure: profile of all values, each tail and the kept values.

    Two scans in all: one aggregate for the bounds of every measure, one for
    the twelve segment profiles.
    """
    return trim_report(raw, measures, k)


def _outlier_study_sql() -> str:
    parts = []
    for c in MEASURES:
        b = f"(SELECT avg({c}) AS m, stddev_samp({c}) AS s FROM survey_responses)"
        for seg, cond in (
            ("all", "TRUE"),
            ("low", f"{c} < m - 3 * s"),
            ("high", f"{c} > m + 3 * s"),
            ("kept", f"{c} > m - 3 * s AND {c} < m + 3 * s"),
        ):
            v = f"CAST({c} AS DOUBLE)"
            parts.append(
                f"""SELECT '{c}' AS measure, '{seg}' AS segment, count({v}) FILTER (WHERE {cond}) AS n,
  avg({v}) FILTER (WHERE {cond}) AS mean, stddev_samp({v}) FILTER (WHERE {cond}) AS stddev,
  min({v}) FILTER (WHERE {cond}) AS min, max({v}) FILTER (WHERE {cond}) AS max
FROM survey_responses, {b} b"""
            )
    return "\nUNION ALL\n".join(parts)


OUTLIER_STUDY_SQL = _outlier_study_sql()


def distribution_spot_checks(
    raw: DataFrame,
    k: int = 20,
    age_cutoffs: Sequence[int] = AGE_CUTOFFS,
    weight_equal: float = WEIGHT_EQUAL_CHECK,
    weight_over: float = WEIGHT_OVER_CHECK,
) -> DataFrame:
    """(check, value, n) rows: smallest ages and weights with counts, and cut-off counts.

    The cut-off counts come from one aggregate and always appear, with n = 0
    when nothing matches.
    """
    names = {"edad": "smallest_age", "factor_expansion": "smallest_weight"}
    smallest = extreme_values_of(raw, list(names), k, largest=False, value_type="double").select(
        F.create_map(*[F.lit(x) for kv in names.items() for x in kv])[F.col("column_name")].alias("check"),
        "value",
        "n",
    )
    checks = [("age_over", float(a), F.col("edad") > F.lit(a)) for a in age_cutoffs]
    checks.append(("weight_equal", float(weight_equal), F.col("factor_expansion") == F.lit(weight_equal)))
    checks.append(("weight_over", float(weight_over), F.col("factor_expansion") > F.lit(weight_over)))
    counts = raw.agg(*[F.count_if(cond).alias(f"__c{i}") for i, (_, _, cond) in enumerate(checks)]).select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(name).alias("check"),
                        F.lit(value).cast("double").alias("value"),
                        F.col(f"__c{i}").alias("n"),
                    )
                    for i, (name, value, _) in enumerate(checks)
                ]
            )
        )
    )
    return smallest.unionByName(counts)


DISTRIBUTION_SPOT_CHECKS_SQL = """
SELECT * FROM (SELECT 'smallest_age' AS "check", CAST(edad AS DOUBLE) AS value, count(*) AS n
  FROM survey_responses WHERE edad IS NOT NULL GROUP BY edad ORDER BY edad LIMIT 20)
UNION ALL
SELECT * FROM (SELECT 'smallest_weight', factor_expansion, count(*) FROM survey_responses
  WHERE factor_expansion IS NOT NULL GROUP BY factor_expansion ORDER BY factor_expansion LIMIT 20)
UNION ALL SELECT 'age_over', 84, count(*) FILTER (WHERE edad > 84) FROM survey_responses
UNION ALL SELECT 'age_over', 87, count(*) FILTER (WHERE edad > 87) FROM survey_responses
UNION ALL SELECT 'weight_equal', 4401.96321641217, count(*) FILTER (WHERE factor_expansion = 4401.96321641217) FROM survey_responses
UNION ALL SELECT 'weight_over', 969.870099662421, count(*) FILTER (WHERE factor_expansion > 969.870099662421) FROM survey_responses"""


def income_quartiles_by_province(raw: DataFrame) -> DataFrame:
    """Approximate income quartiles per province code (NULL a value).

    A quantile sketch per province: memory per group is bounded by the
    sketch's accuracy, not by the group's rows, so a province holding a
    third of the table costs the same as any other.
    """
    inc = F.col("ingreso_laboral")
    qs = F.percentile_approx(inc, list(QUARTILES), APPROX_ACCURACY)
    return (
        raw.groupBy("provincia")
        .agg(F.count(inc).alias("n"), qs.alias("__q"))
        .select(
            "provincia",
            "n",
            *[F.col("__q")[i].cast("int").alias(f"q{int(p * 100)}") for i, p in enumerate(QUARTILES)],
        )
    )
