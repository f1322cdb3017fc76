"""Whole-table descriptions, missing values and a bounded preview of raw responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laborstat.operators import describe_columns, null_counts_by, summary_columns
from laborstat.schema import NUMERIC_COLUMNS, STRING_COLUMNS, SURVEY_COLUMN_NAMES


def describe_all_columns(raw: DataFrame) -> DataFrame:
    """Non-null count, mean, sample stddev, min and max of every column, typed."""
    return describe_columns(raw, SURVEY_COLUMN_NAMES)


def _describe_sql() -> str:
    parts = []
    for c in SURVEY_COLUMN_NAMES:
        if c in STRING_COLUMNS:
            parts.append(
                f"""SELECT '{c}' AS column_name, count({c}) AS n, NULL::DOUBLE AS mean, NULL::DOUBLE AS stddev,
  NULL::DOUBLE AS min_num, NULL::DOUBLE AS max_num, min({c} COLLATE "binary") AS min_text,
  max({c} COLLATE "binary") AS max_text FROM survey_responses"""
            )
        else:
            parts.append(
                f"""SELECT '{c}' AS column_name, count({c}) AS n, CAST(avg({c}) AS DOUBLE) AS mean,
  stddev_samp(CAST({c} - (SELECT min({c}) FROM survey_responses) AS DOUBLE)) AS stddev, CAST(min({c}) AS DOUBLE) AS min_num,
  CAST(max({c}) AS DOUBLE) AS max_num, NULL AS min_text, NULL AS max_text FROM survey_responses"""
            )
    return "\nUNION ALL\n".join(parts)


DESCRIBE_ALL_COLUMNS_SQL = _describe_sql()


def summary_all_columns(raw: DataFrame) -> DataFrame:
    """Count, mean, stddev, exact extremes and approximate quartiles of numeric columns."""
    return summary_columns(raw, NUMERIC_COLUMNS)


def missing_values_by_year(raw: DataFrame) -> DataFrame:
    """Per year (NULL a year) and column: rows of the year and NULLs in the column."""
    return null_counts_by(raw, "anio", SURVEY_COLUMN_NAMES)


MISSING_VALUES_BY_YEAR_SQL = "\nUNION ALL\n".join(
    f"SELECT anio, '{c}' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE {c} IS NULL) AS n_null "
    f"FROM survey_responses GROUP BY anio"
    for c in SURVEY_COLUMN_NAMES
)


def preview_rows(raw: DataFrame, k: int = 20) -> DataFrame:
    """The first k rows ordered by every column ascending, NULLs last.

    A top-k: each partition keeps its k first rows and only those are merged.
    """
    return raw.orderBy(*[F.asc_nulls_last(c) for c in raw.columns]).limit(k)


PREVIEW_ROWS_SQL = (
    "SELECT * FROM survey_responses ORDER BY "
    + ", ".join(f"{c} ASC NULLS LAST" for c in SURVEY_COLUMN_NAMES)
    + " LIMIT 20"
)
