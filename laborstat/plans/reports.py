"""End-to-end reports: each runs a whole study, publishes every result set as
a session view, and returns the results together in one long table.

The long table has one row per reported number: `result` names the result
set, `grp` and `item` locate the number within it (as text), `value` is the
number. Publishing views stores nothing; the returned table is lazy, and one
action computes every result set in one job.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from laborstat.constants import AGE_HISTOGRAM, INCOME_HISTOGRAM, OCCUPATION_CODES, OUTLIER_K, YEARS
from laborstat.operators import histograms
from laborstat.plans import crosstabs, distributions, final_report, frequencies, income, quality
from laborstat.plans.inputs import decode_survey
from laborstat.sources.catalog import load_province_catalog
from laborstat.sources.delimited import read_canton_codes, read_province_codes, read_survey_tsv
from laborstat.sources.tables import written_table

LONG_COLUMNS = ("result", "grp", "item", "value")


def _text(c: str | Column | None) -> Column:
    if c is None:
        return F.lit(None).cast("string")
    return (F.col(c) if isinstance(c, str) else c).cast("string")


def long_rows(df: DataFrame, result: str, grp: str | Column | None, item: str | Column | None, value: str) -> DataFrame:
    """One long row per row of `df`: (result, grp, item, value)."""
    return df.select(
        F.lit(result).alias("result"), _text(grp).alias("grp"), _text(item).alias("item"),
        F.col(value).cast("double").alias("value"),
    )


def long_matrix(df: DataFrame, result: str, row: str, cells: Sequence[str] | None = None) -> DataFrame:
    """A matrix as long rows: grp is the row key, item the cell column, NULL cells left out."""
    cells = list(cells or [c for c in df.columns if c != row])
    out = df.select(F.col(row).cast("string").alias(row), *[F.col(c).cast("double").alias(c) for c in cells])
    return (
        out.unpivot([row], cells, "item", "value")
        .where(F.col("value").isNotNull())
        .select(F.lit(result).alias("result"), F.col(row).alias("grp"), "item", "value")
    )


def long_stats(df: DataFrame, result: str, grp: str, stats: Sequence[str]) -> DataFrame:
    """Statistics columns of a profile as long rows: grp the profiled column, item the statistic."""
    return long_matrix(df.select(grp, *stats), result, grp, stats)


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _published(results: dict[str, DataFrame], prefix: str) -> dict[str, DataFrame]:
    for name, df in results.items():
        df.createOrReplaceTempView(f"{prefix}{name}")
    return results


def frequencies_report(raw: DataFrame, prefix: str = "") -> DataFrame:
    """Profile of every column, occupation frequencies, age and industry
    rankings, and the top occupations per province and per city.
    """
    r = _published(
        {
            "column_profile": quality.describe_all_columns(raw),
            "occupation_counts": frequencies.occupation_counts(raw),
            "selected_occupation_share": frequencies.selected_occupation_share(raw),
            "most_common_ages": frequencies.most_common_ages(raw),
            "occupation_year_series": frequencies.occupation_year_series(raw),
            "top_industries_by_occupation": frequencies.top_industries_by_occupation(raw),
            "occupation_ranking_at_key_ages": frequencies.occupation_ranking_at_key_ages(raw),
            "senior_industries": frequencies.senior_industries(raw),
            "top_occupations_by_province": frequencies.top_occupations_by_province(raw),
            "top_occupations_by_city": frequencies.top_occupations_by_city(raw),
        },
        prefix,
    )
    return _union(
        [
            long_stats(r["column_profile"], "column_profile", "column_name", ["n", "mean", "stddev", "min_num", "max_num"]),
            long_rows(r["occupation_counts"], "occupation_counts", None, "ocupacion", "n"),
            long_rows(r["selected_occupation_share"], "selected_occupation_share", None, "ocupacion", "pct"),
            long_rows(r["most_common_ages"], "most_common_ages", "rank", "edad", "n"),
            long_rows(r["occupation_year_series"], "occupation_year_series", "ocupacion", "anio", "n"),
            long_rows(r["top_industries_by_occupation"], "top_industries_by_occupation", "ocupacion", "rama_actividad", "n"),
            long_rows(r["occupation_ranking_at_key_ages"], "occupation_ranking_at_key_ages", "edad", "ocupacion", "n"),
            long_rows(r["senior_industries"], "senior_industries", None, "rama_actividad", "n"),
            long_rows(r["top_occupations_by_province"], "top_occupations_by_province", "provincia", "ocupacion", "n"),
            long_rows(r["top_occupations_by_city"], "top_occupations_by_city", "canton", "ocupacion", "n"),
        ]
    )


def outlier_report(raw: DataFrame, prefix: str = "") -> DataFrame:
    """Histograms of income and age, three-sigma bounds, and the profile of
    all values, tails and kept values of income, age and weight.

    Both histograms come from one scan, and the three-sigma bounds are read
    off the study's 'all' segments in the same branch as the study.
    """
    (lo_i, hi_i, bins_i), (lo_a, hi_a, bins_a) = INCOME_HISTOGRAM, AGE_HISTOGRAM
    both = histograms(
        raw, [("ingreso_laboral", lo_i, hi_i, bins_i, "both"), ("edad", lo_a, hi_a, bins_a, "both")]
    )
    k = F.lit(float(OUTLIER_K))
    is_all = F.col("segment") == "all"
    study = distributions.outlier_study(raw).select(
        "*",
        F.when(is_all, F.col("mean") - k * F.col("stddev")).alias("lower"),
        F.when(is_all, F.col("mean") + k * F.col("stddev")).alias("upper"),
    )
    bounds = study.where(is_all).select("measure", "n", "mean", "stddev", "lower", "upper")
    r = _published(
        {
            "income_histogram": both.where(F.col("histogram") == "ingreso_laboral").drop("histogram"),
            "age_histogram": both.where(F.col("histogram") == "edad").drop("histogram"),
            "sigma_bounds": bounds,
            "outlier_study": study.drop("lower", "upper"),
            "spot_checks": distributions.distribution_spot_checks(raw),
        },
        prefix,
    )
    segments = study.withColumn("grp", F.concat_ws("/", "measure", "segment"))
    return _union(
        [
            long_rows(r["income_histogram"], "income_histogram", "bin", F.concat_ws("-", "lo", "hi"), "n"),
            long_rows(r["age_histogram"], "age_histogram", "bin", F.concat_ws("-", "lo", "hi"), "n"),
            long_stats(
                segments.drop("measure", "segment"),
                "outlier_study",
                "grp",
                ["n", "mean", "stddev", "min", "max", "lower", "upper"],
            ),
            long_rows(r["spot_checks"], "spot_checks", "check", "value", "n"),
        ]
    )


def income_report(raw: DataFrame, prefix: str = "") -> DataFrame:
    """Earthquake provinces' income shares, 2019 threshold rates, and mean
    income and income shares per occupation and scope.

    Three scans: the earthquake shares, one aggregate for both 2019 rates,
    and one scoped aggregate for both per-scope results.
    """
    rates = income.threshold_rates_2019(raw)
    scoped = income.scope_income_summary(raw)
    r = _published(
        {
            "earthquake_income_share": income.earthquake_income_share(raw),
            "threshold_rates_2019": rates,
            "basket_rate_2019": rates.where(F.col("threshold") == "basket").drop("threshold"),
            "minimum_wage_rate_2019": rates.where(F.col("threshold") == "minimum_wage").drop("threshold"),
            "scope_income": scoped,
            "mean_income_by_scope": scoped.select("scope", "ocupacion", "mean_income"),
            "income_share_by_scope": scoped.select("scope", "ocupacion", "income", "pct"),
        },
        prefix,
    )
    quake = r["earthquake_income_share"].withColumn("grp", F.concat_ws("/", "provincia", "anio"))
    scope_rows = r["scope_income"].withColumn("grp", F.concat_ws("/", "scope", F.coalesce("ocupacion", F.lit("null"))))
    return _union(
        [
            long_stats(quake.drop("provincia", "anio"), "earthquake_income_share", "grp", ["income", "pct"]),
            long_stats(r["threshold_rates_2019"], "threshold_rates_2019", "threshold", ["n_rows", "n", "pct"]),
            long_stats(
                scope_rows.drop("scope", "ocupacion"), "scope_income", "grp", ["mean_income", "income", "pct"]
            ),
        ]
    )


def crosstab_report(raw: DataFrame, prefix: str = "") -> DataFrame:
    """Pivots by city, key age, province and year, each published as a
    session view and read back with SQL.

    The three province pivots (income by year, income by occupation, mean
    income) are columns of one aggregate, published once; their own views
    select from it. Three scans in all.
    """
    spark = raw.sparkSession
    province = crosstabs.publish(crosstabs.province_income_summary(raw), f"{prefix}province_income", "provincia")
    year_cols = ", ".join(["provincia", *[f"y{y}" for y in YEARS], "y_null"])
    occ_cols = ", ".join(["provincia", *[f"occ_{c}" for c in OCCUPATION_CODES], "occ_null"])
    for view, cols in (
        ("income_by_province_year", year_cols),
        ("income_by_province_occupation", occ_cols),
        ("mean_income_by_province", "provincia, mean_income"),
    ):
        spark.sql(
            f"CREATE OR REPLACE TEMP VIEW `{prefix}{view}` AS SELECT {cols} FROM `{prefix}province_income`"
        )
    parts = {
        "occupation_by_city": (crosstabs.occupation_by_city(raw, view=f"{prefix}occupation_by_city"), "ocupacion"),
        "occupation_by_key_age": (crosstabs.occupation_by_key_age(raw, view=f"{prefix}occupation_by_key_age"), "ocupacion"),
        "province_income": (province, "provincia"),
    }
    return _union([long_matrix(df, name, row) for name, (df, row) in parts.items()])


FINAL_RESULT_SETS = (
    "occupation_share",
    "occupation_by_year",
    "missing_occupation_by_year",
    "income_share_by_occupation",
    "occupation_by_province",
    "mean_income_matrix_trimmed",
    "income_by_province_year_trimmed",
    "basket_split_by_year",
    "basket_split_by_city",
    "minimum_wage_split_by_year",
)
# The survey columns that these result sets use.
FINAL_COLUMNS = ("anio", "provincia", "canton", "grupo_ocupacion", "ingreso_laboral")


def final_report_results(raw: DataFrame, decoded: DataFrame) -> dict[str, DataFrame]:
    """The ten result sets of the final report, by name."""
    return {
        "occupation_share": final_report.occupation_share(decoded),
        "occupation_by_year": final_report.occupation_by_year(decoded),
        "missing_occupation_by_year": final_report.missing_occupation_by_year(raw),
        "income_share_by_occupation": final_report.income_share_by_occupation(raw),
        "occupation_by_province": final_report.occupation_by_province(decoded),
        "mean_income_matrix_trimmed": final_report.mean_income_matrix_trimmed(decoded),
        "income_by_province_year_trimmed": final_report.income_by_province_year_trimmed(decoded),
        "basket_split_by_year": final_report.basket_split_by_year(decoded),
        "basket_split_by_city": final_report.basket_split_by_city(raw),
        "minimum_wage_split_by_year": final_report.minimum_wage_split_by_year(raw),
    }


def final_notebook_report(
    spark: SparkSession,
    survey_path: str,
    provinces_path: str,
    cantons_path: str,
    catalog_table: str = "provincia_catalog",
    prefix: str = "",
) -> DataFrame:
    """The final report from its delivered files, end to end.

    Reads the tab-delimited survey and the two ISO-8859-1 code lists with
    declared schemas, recreates and fills the province catalog table,
    decodes, publishes the ten result sets as session views and returns the
    flagship matrix: mean income by province and occupation without income
    outliers. The survey's text is parsed once: the columns that the result
    sets use are stored as a table, which all of them read.
    """
    raw = written_table(read_survey_tsv(spark, survey_path).select(*FINAL_COLUMNS), "final-report-survey")
    provinces = read_province_codes(spark, provinces_path)
    cantons = read_canton_codes(spark, cantons_path)
    load_province_catalog(spark, provinces, catalog_table)
    decoded = decode_survey(raw, provinces, cantons)
    results = _published(final_report_results(raw, decoded), prefix)
    return results["mean_income_matrix_trimmed"]
