"""Ready-to-run jobs: each reads the survey tables from a data folder and
returns the result of one analysis as a lazy DataFrame.

Every job takes `(spark, data_dir)`, where `data_dir` holds the Parquet tables
`survey_responses`, `survey_extract_lines`, `province_codes` and
`canton_codes`.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from laborstat.plans import (
    crosstabs,
    cube,
    distributions,
    earnings,
    final_report,
    frequencies,
    income,
    ingest,
    inputs,
    labour,
    quality,
    release,
    reports,
    validation,
)
from laborstat.sources import tables
from laborstat.sources.catalog import load_province_catalog


def raw_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.survey_responses(spark, data_dir)


def decoded_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.decode_survey(
        tables.survey_responses(spark, data_dir),
        tables.province_codes(spark, data_dir),
        tables.canton_codes(spark, data_dir),
    )


# Decoding and code quality


def decode_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    return decoded_responses(spark, data_dir)


def unmatched_geo_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.unmatched_geo_codes(
        tables.survey_responses(spark, data_dir),
        tables.province_codes(spark, data_dir),
        tables.canton_codes(spark, data_dir),
    )


# Final report


def occupation_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return final_report.occupation_share(decoded_responses(spark, data_dir))


def occupation_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return final_report.occupation_by_year(decoded_responses(spark, data_dir))


def missing_occupation_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return final_report.missing_occupation_by_year(raw_responses(spark, data_dir))


def earners_without_occupation(spark: SparkSession, data_dir: str) -> DataFrame:
    return final_report.earners_without_occupation(decoded_responses(spark, data_dir))


def income_share_by_occupation(spark: SparkSession, data_dir: str) -> DataFrame:
    return final_report.income_share_by_occupation(raw_responses(spark, data_dir))


def occupation_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    return final_report.occupation_by_province(decoded_responses(spark, data_dir))


def mean_income_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return final_report.mean_income_matrix(decoded_responses(spark, data_dir))


def mean_income_matrix_trimmed(spark: SparkSession, data_dir: str) -> DataFrame:
    return final_report.mean_income_matrix_trimmed(decoded_responses(spark, data_dir))


def income_by_province_year_trimmed(spark: SparkSession, data_dir: str) -> DataFrame:
    return final_report.income_by_province_year_trimmed(decoded_responses(spark, data_dir))


def mean_income_by_occupation_year_trimmed(spark: SparkSession, data_dir: str) -> DataFrame:
    return final_report.mean_income_by_occupation_year_trimmed(decoded_responses(spark, data_dir))


def basket_split_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return final_report.basket_split_by_year(decoded_responses(spark, data_dir))


def basket_split_by_province_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return final_report.basket_split_by_province_year(decoded_responses(spark, data_dir))


def basket_split_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return final_report.basket_split_by_city(raw_responses(spark, data_dir))


def minimum_wage_split_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return final_report.minimum_wage_split_by_year(raw_responses(spark, data_dir))


def income_age_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return final_report.income_age_profile(decoded_responses(spark, data_dir))


def highest_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return final_report.highest_values(decoded_responses(spark, data_dir))


def trimmed_mean_income(spark: SparkSession, data_dir: str) -> DataFrame:
    return final_report.trimmed_mean_income(decoded_responses(spark, data_dir))


def trimmed_age_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return final_report.trimmed_age_profile(decoded_responses(spark, data_dir))


# Frequencies and rankings


def occupation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return frequencies.occupation_counts(raw_responses(spark, data_dir))


def selected_occupation_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return frequencies.selected_occupation_share(raw_responses(spark, data_dir))


def most_common_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    return frequencies.most_common_ages(raw_responses(spark, data_dir))


def occupation_year_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return frequencies.occupation_year_series(raw_responses(spark, data_dir))


def top_industries_by_occupation(spark: SparkSession, data_dir: str) -> DataFrame:
    return frequencies.top_industries_by_occupation(raw_responses(spark, data_dir))


def occupation_ranking_at_key_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    return frequencies.occupation_ranking_at_key_ages(raw_responses(spark, data_dir))


def senior_industries(spark: SparkSession, data_dir: str) -> DataFrame:
    return frequencies.senior_industries(raw_responses(spark, data_dir))


def province_occupation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return frequencies.province_occupation_counts(raw_responses(spark, data_dir))


def top_occupations_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    return frequencies.top_occupations_by_province(raw_responses(spark, data_dir))


def top_occupations_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return frequencies.top_occupations_by_city(raw_responses(spark, data_dir))


def top_industries_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    return frequencies.top_industries_by_province(raw_responses(spark, data_dir))


def occupation_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return frequencies.occupation_share_by_year(raw_responses(spark, data_dir))


# Distributions and outliers


def income_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return distributions.income_histogram(raw_responses(spark, data_dir))


def income_histogram_disjoint(spark: SparkSession, data_dir: str) -> DataFrame:
    return distributions.income_histogram_disjoint(raw_responses(spark, data_dir))


def age_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return distributions.age_histogram(raw_responses(spark, data_dir))


def age_histogram_disjoint(spark: SparkSession, data_dir: str) -> DataFrame:
    return distributions.age_histogram_disjoint(raw_responses(spark, data_dir))


def sigma_bounds_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return distributions.sigma_bounds_report(raw_responses(spark, data_dir))


def income_outlier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return distributions.income_outlier_rows(raw_responses(spark, data_dir))


def outlier_study(spark: SparkSession, data_dir: str) -> DataFrame:
    return distributions.outlier_study(raw_responses(spark, data_dir))


def distribution_spot_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return distributions.distribution_spot_checks(raw_responses(spark, data_dir))


def income_quartiles_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    return distributions.income_quartiles_by_province(raw_responses(spark, data_dir))


# Income


def earthquake_income_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return income.earthquake_income_share(raw_responses(spark, data_dir))


def basket_rate_2019(spark: SparkSession, data_dir: str) -> DataFrame:
    return income.basket_rate_2019(raw_responses(spark, data_dir))


def minimum_wage_rate_2019(spark: SparkSession, data_dir: str) -> DataFrame:
    return income.minimum_wage_rate_2019(raw_responses(spark, data_dir))


def minimum_wage_rate_by_province_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return income.minimum_wage_rate_by_province_year(raw_responses(spark, data_dir))


def mean_income_by_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    return income.mean_income_by_scope(raw_responses(spark, data_dir))


def income_share_by_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    return income.income_share_by_scope(raw_responses(spark, data_dir))


# Crosstabs published as views


def occupation_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return crosstabs.occupation_by_city(raw_responses(spark, data_dir))


def occupation_by_key_age(spark: SparkSession, data_dir: str) -> DataFrame:
    return crosstabs.occupation_by_key_age(raw_responses(spark, data_dir))


def income_by_province_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return crosstabs.income_by_province_year(raw_responses(spark, data_dir))


def mean_income_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    return crosstabs.mean_income_by_province(raw_responses(spark, data_dir))


def income_by_province_occupation(spark: SparkSession, data_dir: str) -> DataFrame:
    return crosstabs.income_by_province_occupation(raw_responses(spark, data_dir))


def trimmed_age_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return crosstabs.trimmed_age_share(raw_responses(spark, data_dir))


# Whole-table quality


def describe_all_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.describe_all_columns(raw_responses(spark, data_dir))


def summary_all_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.summary_all_columns(raw_responses(spark, data_dir))


def missing_values_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.missing_values_by_year(raw_responses(spark, data_dir))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.preview_rows(raw_responses(spark, data_dir))


# Catalog table and extract lines


def province_catalog_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_province_catalog(spark, tables.province_codes(spark, data_dir))


def quarantine_extract_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the bad record lines to a quarantine table and returns it."""
    path = tables.new_run_folder(spark, "quarantine")
    ingest.quarantine_extract_lines(tables.extract_lines(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


# End-to-end reports


def milestone_frequencies_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.frequencies_report(raw_responses(spark, data_dir), prefix="frequencies_")


def milestone_outlier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.outlier_report(raw_responses(spark, data_dir), prefix="outliers_")


def milestone_income_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.income_report(raw_responses(spark, data_dir), prefix="income_")


def milestone_crosstab_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.crosstab_report(raw_responses(spark, data_dir), prefix="crosstab_")


# Further survey reports


def weighted_occupation_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return final_report.weighted_occupation_share(decoded_responses(spark, data_dir))


def canton_occupation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return final_report.canton_occupation_matrix(decoded_responses(spark, data_dir))


def unemployment_rate_by_province_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return labour.unemployment_rate_by_province_year(decoded_responses(spark, data_dir))


def income_by_gender_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return labour.income_by_gender_year(raw_responses(spark, data_dir))


def income_by_education(spark: SparkSession, data_dir: str) -> DataFrame:
    return labour.income_by_education(raw_responses(spark, data_dir))


def informality_rate_by_province_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return labour.informality_rate_by_province_year(decoded_responses(spark, data_dir))


def income_outlier_rows_decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    return final_report.income_outlier_rows_decoded(decoded_responses(spark, data_dir))


def survey_statistics_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    return cube.survey_statistics_cube(raw_responses(spark, data_dir))


def labour_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return labour.labour_status_transitions(raw_responses(spark, data_dir))


def income_inequality_by_province_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return income.income_inequality_by_province_year(raw_responses(spark, data_dir))


def earnings_equation(spark: SparkSession, data_dir: str) -> DataFrame:
    return earnings.earnings_equation(raw_responses(spark, data_dir))


def occupation_industry_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return crosstabs.occupation_industry_matrix(raw_responses(spark, data_dir))


def income_change_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    return income.income_change_significance(raw_responses(spark, data_dir))


def survey_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.survey_validation_report(raw_responses(spark, data_dir))


# Releases


def clean_survey_release(spark: SparkSession, data_dir: str) -> DataFrame:
    return release.clean_survey_release(raw_responses(spark, data_dir))


def public_use_microdata(spark: SparkSession, data_dir: str) -> DataFrame:
    """The released rows; how many were withheld goes to the log."""
    released, withheld = release.public_use_microdata(raw_responses(spark, data_dir))
    logging.getLogger(__name__).info("public file: %d rows withheld", withheld)
    return released
