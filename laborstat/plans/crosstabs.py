"""Crosstabs of raw responses published as session views and read back with SQL.

Publishing a result as a temporary view stores no data: the SQL that reads
it back is planned together with the view's own plan, so filters and column
choices still reach the Parquet scan.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laborstat.constants import CITY_CANTONS, KEY_AGES, OCCUPATION_CODES, OUTLIER_K, YEARS
from laborstat.functions import ascii_label, distinct_labels
from laborstat.operators import crosstab, share_of_population, sigma_trim
from laborstat.operators.tabulate import crosstab_cells
from laborstat.plans.inputs import OCCUPATION, occupation
from laborstat.sources.tables import written_table

INCOME = "ingreso_laboral"
OCCUPATION_VALUES: list = [*OCCUPATION_CODES, None]
YEAR_VALUES: list = [*YEARS, None]


def publish(df: DataFrame, view: str, order_by: str = "") -> DataFrame:
    """Registers `df` as a session view and returns it read back through SQL."""
    df.createOrReplaceTempView(view)
    order = f" ORDER BY {order_by}" if order_by else ""
    return df.sparkSession.sql(f"SELECT * FROM `{view}`{order}")


def occupation_by_city(raw: DataFrame, cantons: Sequence[int] = CITY_CANTONS, view: str | None = None) -> DataFrame:
    """Occupation by city canton count matrix, read back ordered by occupation descending."""
    m = crosstab(
        raw.where(F.col("canton").isin(*cantons)),
        occupation().alias(OCCUPATION),
        "canton",
        "count",
        values=sorted(cantons),
        prefix="canton_",
    )
    return publish(m, view or "occupation_by_city", f"{OCCUPATION} DESC")


OCCUPATION_BY_CITY_SQL = """
SELECT substr(grupo_ocupacion, 1, 2) AS ocupacion,
  nullif(count(*) FILTER (WHERE canton = 101), 0) AS canton_101,
  nullif(count(*) FILTER (WHERE canton = 901), 0) AS canton_901,
  nullif(count(*) FILTER (WHERE canton = 1101), 0) AS canton_1101
FROM survey_responses WHERE canton IN (101, 901, 1101) GROUP BY 1 ORDER BY 1 DESC"""


def occupation_by_key_age(raw: DataFrame, ages: Sequence[int] = KEY_AGES, view: str | None = None) -> DataFrame:
    """Occupation by key age count matrix, read back ordered by occupation."""
    m = crosstab(
        raw.where(F.col("edad").isin(*ages)),
        occupation().alias(OCCUPATION),
        "edad",
        "count",
        values=list(ages),
        prefix="age_",
    )
    return publish(m, view or "occupation_by_key_age", OCCUPATION)


OCCUPATION_BY_KEY_AGE_SQL = """
SELECT substr(grupo_ocupacion, 1, 2) AS ocupacion,
  nullif(count(*) FILTER (WHERE edad = 25), 0) AS age_25,
  nullif(count(*) FILTER (WHERE edad = 30), 0) AS age_30,
  nullif(count(*) FILTER (WHERE edad = 35), 0) AS age_35
FROM survey_responses WHERE edad IN (25, 30, 35) GROUP BY 1 ORDER BY 1"""


def income_by_province_year(raw: DataFrame, view: str | None = None) -> DataFrame:
    """Income sum by province code and year, outliers kept, read back by province."""
    m = crosstab(raw, "provincia", "anio", "sum", measure=INCOME, values=YEAR_VALUES, prefix="y")
    return publish(m, view or "income_by_province_year", "provincia")


INCOME_BY_PROVINCE_YEAR_SQL = """
SELECT provincia,
  CAST(sum(ingreso_laboral) FILTER (WHERE anio = 2015) AS BIGINT) AS y2015,
  CAST(sum(ingreso_laboral) FILTER (WHERE anio = 2016) AS BIGINT) AS y2016,
  CAST(sum(ingreso_laboral) FILTER (WHERE anio = 2017) AS BIGINT) AS y2017,
  CAST(sum(ingreso_laboral) FILTER (WHERE anio = 2018) AS BIGINT) AS y2018,
  CAST(sum(ingreso_laboral) FILTER (WHERE anio = 2019) AS BIGINT) AS y2019,
  CAST(sum(ingreso_laboral) FILTER (WHERE anio IS NULL) AS BIGINT) AS y_null
FROM survey_responses GROUP BY provincia ORDER BY provincia"""


def mean_income_by_province(raw: DataFrame, view: str | None = None) -> DataFrame:
    """Mean income per province code (NULL a value), read back by province."""
    m = raw.groupBy("provincia").agg(F.avg(INCOME).alias("mean_income"))
    return publish(m, view or "mean_income_by_province", "provincia")


MEAN_INCOME_BY_PROVINCE_SQL = """
SELECT provincia, avg(ingreso_laboral) AS mean_income FROM survey_responses GROUP BY provincia ORDER BY provincia"""


def income_by_province_occupation(raw: DataFrame, view: str | None = None) -> DataFrame:
    """Income sum by province code and occupation, read back by province."""
    m = crosstab(raw, "provincia", occupation(), "sum", measure=INCOME, values=OCCUPATION_VALUES, prefix="occ_")
    return publish(m, view or "income_by_province_occupation", "provincia")


INCOME_BY_PROVINCE_OCCUPATION_SQL = (
    "SELECT provincia,\n  "
    + ",\n  ".join(
        [
            f"CAST(sum(ingreso_laboral) FILTER (WHERE substr(grupo_ocupacion, 1, 2) = '{c}') AS BIGINT) AS occ_{c}"
            for c in OCCUPATION_CODES
        ]
        + ["CAST(sum(ingreso_laboral) FILTER (WHERE grupo_ocupacion IS NULL) AS BIGINT) AS occ_null"]
    )
    + "\nFROM survey_responses GROUP BY provincia ORDER BY provincia"
)


def trimmed_age_share(raw: DataFrame, k: float = OUTLIER_K) -> DataFrame:
    """After trimming age outliers: rows with an occupation per age, as a
    percentage of all age-trimmed rows, rounded half up; largest first."""
    return share_of_population(
        sigma_trim(raw, "edad", k), ["edad"], where=F.col("grupo_ocupacion").isNotNull()
    ).orderBy(F.desc("pct"), "edad")


TRIMMED_AGE_SHARE_SQL = """
WITH b AS (SELECT avg(edad) - 3 * stddev_samp(edad) AS lo, avg(edad) + 3 * stddev_samp(edad) AS hi
           FROM survey_responses),
t AS (SELECT r.* FROM survey_responses r, b WHERE r.edad > b.lo AND r.edad < b.hi),
c AS (SELECT edad, count(*) FILTER (WHERE grupo_ocupacion IS NOT NULL) AS n FROM t GROUP BY edad)
SELECT edad, n, ((n * 20000 + (SELECT count(*) FROM t)) // (2 * (SELECT count(*) FROM t))) / 100.0 AS pct
FROM c WHERE n > 0 ORDER BY pct DESC"""


def province_income_summary(raw: DataFrame) -> DataFrame:
    """Per province code (NULL a value), in one grouped aggregate: income sums
    by year (y2015..y2019, y_null), income sums by occupation (occ_01..occ_10,
    occ_null) and the mean income. The three province crosstabs side by side."""
    return raw.groupBy("provincia").agg(
        *crosstab_cells("anio", "sum", INCOME, YEAR_VALUES, "y"),
        *crosstab_cells(occupation(), "sum", INCOME, OCCUPATION_VALUES, "occ_"),
        F.avg(INCOME).alias("mean_income"),
    )


def occupation_industry_matrix(raw: DataFrame) -> DataFrame:
    """Writes the count matrix of occupation by industry and reads it back, one row per filled cell.

    The industries are those found in the data. Column names are in plain ASCII
    and differ even when case is ignored; column_name tells which column holds an
    industry. The responses are counted once; the driver reads the industries from
    the counts, since a table's columns must be known when it is planned.
    """
    industry = "rama_actividad"
    counts = written_table(
        raw.groupBy(occupation().alias(OCCUPATION), industry).agg(F.count(F.lit(1)).alias("n")), "industry-counts"
    )
    found = sorted((r[0] for r in counts.select(industry).distinct().collect()), key=lambda v: (v is None, v))
    names = distinct_labels([ascii_label("rama_", v) for v in found])
    cells = crosstab_cells(industry, "sum", "n", found, names=names)
    matrix = written_table(counts.groupBy(OCCUPATION).agg(*cells or [F.lit(None).alias("rama_null")]), "industry-matrix")
    columns = [
        F.struct(F.lit(value).cast("string").alias(industry), F.lit(name).alias("column_name"), F.col(name).alias("n"))
        for value, name in zip(found, names)
    ]
    if not columns:
        return counts.select(OCCUPATION, industry, F.lit("").alias("column_name"), "n")
    return matrix.select(OCCUPATION, F.inline(F.array(*columns))).where("n > 0")


# The filled cells of the matrix without the names of their columns.
OCCUPATION_INDUSTRY_CELLS_SQL = """
SELECT left(grupo_ocupacion, 2) AS ocupacion, rama_actividad, count(*) AS n FROM survey_responses GROUP BY ALL"""
