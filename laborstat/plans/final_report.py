"""Analyses of the final survey report.

Each function takes the input named in its docstring: `raw` survey responses
or `decoded` responses (codes replaced by names, unmatched rows dropped).
Percentages are unweighted except in `weighted_occupation_share`, which
applies the survey weight to estimate population shares. Beside each
analysis, a `*_SQL` constant states the same result in plain SQL over the
tables `survey_responses`, `province_codes` and `canton_codes`; the tests
compare the two.
"""

from __future__ import annotations

from typing import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from laborstat.constants import (
    BASKET_BY_YEAR,
    CITY_BASKET_2019,
    MINIMUM_WAGE_BY_YEAR,
    OCCUPATION_CODES,
    OUTLIER_K,
    YEARS,
)
from laborstat.operators import (
    crosstab,
    extreme_values_of,
    profile,
    share_of_population,
    share_of_total,
    sigma_outliers,
    sigma_trim,
    threshold_split,
)
from laborstat.plans.inputs import OCCUPATION, occupation

OCCUPATION_VALUES: list = [*OCCUPATION_CODES, None]
YEAR_VALUES: list = [*YEARS, None]
INCOME = "ingreso_laboral"

# Decoded responses in SQL: distinct code-list rows, inner joins, names stripped.
DECODED_SQL = """
WITH prov AS (SELECT DISTINCT idprov, provincias FROM province_codes),
cant AS (SELECT DISTINCT idcanton, cantones FROM canton_codes),
decoded AS (
  SELECT r.id, r.anio, r.mes, trim(p.provincias) AS provincias, trim(c.cantones) AS cantones,
         r.area, r.genero, r.edad, r.estado_civil, r.nivel_de_instruccion, r.etnia,
         r.ingreso_laboral, r.condicion_actividad, r.sectorizacion, r.grupo_ocupacion,
         r.rama_actividad, r.factor_expansion
  FROM survey_responses r
  JOIN prov p ON r.provincia = p.idprov
  JOIN cant c ON r.canton = c.idcanton
)"""

# Decoded rows with income strictly inside mean +- 3 sample deviations.
TRIMMED_SQL = (
    DECODED_SQL
    + """,
income_bounds AS (
  SELECT avg(ingreso_laboral) - 3 * stddev_samp(ingreso_laboral) AS lo,
         avg(ingreso_laboral) + 3 * stddev_samp(ingreso_laboral) AS hi
  FROM decoded
),
trimmed AS (
  SELECT d.* FROM decoded d, income_bounds b
  WHERE d.ingreso_laboral > b.lo AND d.ingreso_laboral < b.hi
)"""
)


def _occupation_cells_sql(agg: str, measure: str = "1") -> str:
    cells = []
    for code in OCCUPATION_CODES:
        if agg == "count":
            cells.append(f"nullif(count(*) FILTER (WHERE substr(grupo_ocupacion, 1, 2) = '{code}'), 0) AS occ_{code}")
        else:
            cells.append(f"{agg}({measure}) FILTER (WHERE substr(grupo_ocupacion, 1, 2) = '{code}') AS occ_{code}")
    if agg == "count":
        cells.append("nullif(count(*) FILTER (WHERE grupo_ocupacion IS NULL), 0) AS occ_null")
    else:
        cells.append(f"{agg}({measure}) FILTER (WHERE grupo_ocupacion IS NULL) AS occ_null")
    return ",\n  ".join(cells)


def occupation_share(decoded: DataFrame) -> DataFrame:
    """Decoded rows per occupation and their percentage of all decoded rows.

    The denominator includes rows without occupation, so the shares total
    under 100 when occupations are missing. Rounded half up to 2 places,
    largest first.
    """
    return share_of_population(
        decoded, [occupation().alias(OCCUPATION)], where=F.col("grupo_ocupacion").isNotNull()
    ).orderBy(F.desc("n"), F.asc_nulls_last(OCCUPATION))


OCCUPATION_SHARE_SQL = (
    DECODED_SQL
    + """
SELECT substr(grupo_ocupacion, 1, 2) AS ocupacion, count(*) AS n,
       ((count(*) * 20000 + (SELECT count(*) FROM decoded)) // (2 * (SELECT count(*) FROM decoded))) / 100.0 AS pct
FROM decoded WHERE grupo_ocupacion IS NOT NULL
GROUP BY 1 ORDER BY n DESC"""
)


def occupation_by_year(decoded: DataFrame) -> DataFrame:
    """Year by occupation count matrix; empty cells are NULL."""
    return crosstab(
        decoded, "anio", occupation(), "count", values=OCCUPATION_VALUES, prefix="occ_"
    ).orderBy("anio")


OCCUPATION_BY_YEAR_SQL = (
    DECODED_SQL
    + f"""
SELECT anio,
  {_occupation_cells_sql("count")}
FROM decoded GROUP BY anio ORDER BY anio"""
)


def missing_occupation_by_year(raw: DataFrame) -> DataFrame:
    """Rows without occupation per year and each year's share of all such rows."""
    return share_of_total(
        raw.where(F.col("grupo_ocupacion").isNull()), ["anio"], digits=2
    ).orderBy("anio")


MISSING_OCCUPATION_BY_YEAR_SQL = """
WITH m AS (SELECT anio, count(*) AS n FROM survey_responses WHERE grupo_ocupacion IS NULL GROUP BY anio)
SELECT anio, n, ((n * 20000 + (SELECT sum(n) FROM m)) // (2 * (SELECT sum(n) FROM m))) / 100.0 AS pct
FROM m ORDER BY anio"""


def earners_without_occupation(decoded: DataFrame) -> DataFrame:
    """Decoded rows per year with positive income but no occupation group."""
    return (
        decoded.where(F.col("grupo_ocupacion").isNull() & (F.col(INCOME) > 0))
        .groupBy("anio")
        .agg(F.count(F.lit(1)).alias("n"))
    )


EARNERS_WITHOUT_OCCUPATION_SQL = (
    DECODED_SQL
    + """
SELECT anio, count(*) AS n FROM decoded
WHERE grupo_ocupacion IS NULL AND ingreso_laboral > 0 GROUP BY anio"""
)


def income_share_by_occupation(raw: DataFrame) -> DataFrame:
    """Income sum per occupation and its unrounded share of all occupations' income.

    Rows without occupation are left out of both numerator and denominator.
    """
    return share_of_total(
        raw.where(F.col("grupo_ocupacion").isNotNull()),
        [occupation().alias(OCCUPATION)],
        measure=INCOME,
        value_name="income",
    ).orderBy(F.desc_nulls_last("pct"))


INCOME_SHARE_BY_OCCUPATION_SQL = """
WITH g AS (
  SELECT substr(grupo_ocupacion, 1, 2) AS ocupacion, CAST(sum(ingreso_laboral) AS BIGINT) AS income
  FROM survey_responses WHERE grupo_ocupacion IS NOT NULL GROUP BY 1
)
SELECT ocupacion, income, income * 100 / nullif((SELECT sum(income) FROM g), 0) AS pct
FROM g ORDER BY pct DESC"""


def occupation_by_province(decoded: DataFrame) -> DataFrame:
    """Province name by occupation count matrix; empty cells are NULL."""
    return crosstab(
        decoded, "provincias", occupation(), "count", values=OCCUPATION_VALUES, prefix="occ_"
    ).orderBy("provincias")


OCCUPATION_BY_PROVINCE_SQL = (
    DECODED_SQL
    + f"""
SELECT provincias,
  {_occupation_cells_sql("count")}
FROM decoded GROUP BY provincias ORDER BY provincias"""
)


def mean_income_matrix(decoded: DataFrame) -> DataFrame:
    """Mean income by province name and occupation, outliers kept."""
    return crosstab(
        decoded, "provincias", occupation(), "avg", measure=INCOME, values=OCCUPATION_VALUES, prefix="occ_"
    ).orderBy("provincias")


MEAN_INCOME_MATRIX_SQL = (
    DECODED_SQL
    + f"""
SELECT provincias,
  {_occupation_cells_sql("avg", "ingreso_laboral")}
FROM decoded GROUP BY provincias ORDER BY provincias"""
)


def trim_income(decoded: DataFrame, k: float = OUTLIER_K) -> DataFrame:
    """Rows whose income lies strictly within mean +- k sample deviations."""
    return sigma_trim(decoded, INCOME, k)


def mean_income_matrix_trimmed(decoded: DataFrame, k: float = OUTLIER_K) -> DataFrame:
    """Mean income by province name and occupation after trimming income outliers.

    The flagship report: bounds over all decoded rows, then one grouped
    aggregate of conditional means.
    """
    return crosstab(
        trim_income(decoded, k),
        "provincias",
        occupation(),
        "avg",
        measure=INCOME,
        values=OCCUPATION_VALUES,
        prefix="occ_",
    ).orderBy("provincias")


MEAN_INCOME_MATRIX_TRIMMED_SQL = (
    TRIMMED_SQL
    + f"""
SELECT provincias,
  {_occupation_cells_sql("avg", "ingreso_laboral")}
FROM trimmed GROUP BY provincias ORDER BY provincias"""
)


def income_by_province_year_trimmed(decoded: DataFrame, k: float = OUTLIER_K) -> DataFrame:
    """Income sum by province name and year after trimming income outliers."""
    return crosstab(
        trim_income(decoded, k), "provincias", "anio", "sum", measure=INCOME, values=YEAR_VALUES, prefix="y"
    ).orderBy("provincias")


INCOME_BY_PROVINCE_YEAR_TRIMMED_SQL = (
    TRIMMED_SQL
    + """
SELECT provincias,
  CAST(sum(ingreso_laboral) FILTER (WHERE anio = 2015) AS BIGINT) AS y2015,
  CAST(sum(ingreso_laboral) FILTER (WHERE anio = 2016) AS BIGINT) AS y2016,
  CAST(sum(ingreso_laboral) FILTER (WHERE anio = 2017) AS BIGINT) AS y2017,
  CAST(sum(ingreso_laboral) FILTER (WHERE anio = 2018) AS BIGINT) AS y2018,
  CAST(sum(ingreso_laboral) FILTER (WHERE anio = 2019) AS BIGINT) AS y2019,
  CAST(sum(ingreso_laboral) FILTER (WHERE anio IS NULL) AS BIGINT) AS y_null
FROM trimmed GROUP BY provincias ORDER BY provincias"""
)


def mean_income_by_occupation_year_trimmed(decoded: DataFrame, k: float = OUTLIER_K) -> DataFrame:
    """Rows and mean income per (occupation, year) after trimming income outliers globally."""
    return (
        trim_income(decoded, k)
        .groupBy(occupation().alias(OCCUPATION), "anio")
        .agg(F.count(F.lit(1)).alias("n"), F.avg(INCOME).alias("mean_income"))
    )


MEAN_INCOME_BY_OCCUPATION_YEAR_TRIMMED_SQL = (
    TRIMMED_SQL
    + """
SELECT substr(grupo_ocupacion, 1, 2) AS ocupacion, anio, count(*) AS n, avg(ingreso_laboral) AS mean_income
FROM trimmed GROUP BY 1, 2"""
)


def _basket_split_sql(source_sql: str, source: str, keys: str, where: str, thresholds: str, on: str) -> str:
    return (
        source_sql
        + f""",
t({on}, threshold) AS (VALUES {thresholds})
SELECT {keys}, ingreso_laboral > t.threshold AS above, count(*) AS n
FROM {source} s JOIN t USING ({on}) {where}
GROUP BY ALL"""
    )


def _values_sql(table: Mapping) -> str:
    return ", ".join(f"({k}, CAST({v} AS DECIMAL(7,2)))" for k, v in table.items())


def basket_split_by_year(decoded: DataFrame, basket: Mapping = BASKET_BY_YEAR) -> DataFrame:
    """Per year, decoded rows with income above / not above / unknown against the basket.

    Strict comparison; a NULL income is its own group, never false.
    """
    return threshold_split(decoded, INCOME, basket, on=["anio"])


BASKET_SPLIT_BY_YEAR_SQL = _basket_split_sql(
    DECODED_SQL, "decoded", "anio", "", _values_sql(BASKET_BY_YEAR), "anio"
)


def basket_split_by_province_year(decoded: DataFrame, basket: Mapping = BASKET_BY_YEAR) -> DataFrame:
    """Per province name and year, rows above / not above / unknown against the basket."""
    return threshold_split(decoded, INCOME, basket, on=["anio"], group=["provincias", "anio"])


BASKET_SPLIT_BY_PROVINCE_YEAR_SQL = _basket_split_sql(
    DECODED_SQL, "decoded", "provincias, anio", "", _values_sql(BASKET_BY_YEAR), "anio"
)


def basket_split_by_city(raw: DataFrame, year: int = 2019, basket: Mapping = CITY_BASKET_2019) -> DataFrame:
    """For one year, per city canton, rows above / not above / unknown against its own basket."""
    return threshold_split(raw.where(F.col("anio") == year), INCOME, basket, on=["canton"])


BASKET_SPLIT_BY_CITY_SQL = _basket_split_sql(
    "WITH r AS (SELECT * FROM survey_responses)",
    "r",
    "canton",
    "WHERE anio = 2019",
    _values_sql(CITY_BASKET_2019),
    "canton",
)


def minimum_wage_split_by_year(raw: DataFrame, wage: Mapping = MINIMUM_WAGE_BY_YEAR) -> DataFrame:
    """Per year, raw rows with income above / not above / unknown against the minimum wage."""
    return threshold_split(raw, INCOME, wage, on=["anio"])


MINIMUM_WAGE_SPLIT_BY_YEAR_SQL = _basket_split_sql(
    "WITH r AS (SELECT * FROM survey_responses)", "r", "anio", "", _values_sql(MINIMUM_WAGE_BY_YEAR), "anio"
)


def income_age_profile(decoded: DataFrame) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max of income and age."""
    return profile(decoded, [INCOME, "edad"], exact=True, value_type="int")


def _profile_sql(source: str, col: str, label: str | None) -> str:
    name = f"'{label}' AS column_name, " if label else ""
    return f"""SELECT {name}count({col}) AS n, avg({col}) AS mean, stddev_samp({col}) AS stddev,
  min({col}) AS min, CAST(quantile_disc({col}, 0.25) AS INT) AS q25,
  CAST(quantile_disc({col}, 0.5) AS INT) AS q50, CAST(quantile_disc({col}, 0.75) AS INT) AS q75,
  max({col}) AS max FROM {source}"""


INCOME_AGE_PROFILE_SQL = (
    DECODED_SQL
    + "\n"
    + _profile_sql("decoded", "ingreso_laboral", "ingreso_laboral")
    + "\nUNION ALL\n"
    + _profile_sql("decoded", "edad", "edad")
)


def highest_values(decoded: DataFrame, cols: Sequence[str] = (INCOME, "edad"), k: int = 5) -> DataFrame:
    """The k largest distinct values of each column with how often each occurs (one scan)."""
    return extreme_values_of(decoded, cols, k, largest=True, value_type="int")


HIGHEST_VALUES_SQL = (
    DECODED_SQL
    + """
SELECT * FROM (SELECT 'ingreso_laboral' AS column_name, ingreso_laboral AS value, count(*) AS n
  FROM decoded WHERE ingreso_laboral IS NOT NULL GROUP BY 2 ORDER BY 2 DESC LIMIT 5)
UNION ALL
SELECT * FROM (SELECT 'edad', edad, count(*) FROM decoded WHERE edad IS NOT NULL GROUP BY 2 ORDER BY 2 DESC LIMIT 5)"""
)


def trimmed_mean_income(decoded: DataFrame, k: float = OUTLIER_K) -> DataFrame:
    """Row count and mean income after trimming income outliers."""
    return trim_income(decoded, k).agg(
        F.count(F.lit(1)).alias("n"), F.avg(INCOME).alias("mean_income")
    )


TRIMMED_MEAN_INCOME_SQL = TRIMMED_SQL + "\nSELECT count(*) AS n, avg(ingreso_laboral) AS mean_income FROM trimmed"


def trimmed_age_profile(decoded: DataFrame, k: float = OUTLIER_K) -> DataFrame:
    """Profile of age after trimming age outliers (bounds of age, applied once)."""
    return profile(sigma_trim(decoded, "edad", k), ["edad"], exact=True, value_type="int").drop("column_name")


TRIMMED_AGE_PROFILE_SQL = (
    DECODED_SQL
    + """,
b AS (SELECT avg(edad) - 3 * stddev_samp(edad) AS lo, avg(edad) + 3 * stddev_samp(edad) AS hi FROM decoded),
t AS (SELECT d.edad FROM decoded d, b WHERE d.edad > b.lo AND d.edad < b.hi)
"""
    + _profile_sql("t", "edad", None)
)


def weighted_occupation_share(decoded: DataFrame, weight: str = "factor_expansion") -> DataFrame:
    """Population estimate per occupation: rows, summed survey weight and its
    unrounded share of the weight of all decoded rows (NULL occupation in the
    denominator, as in the unweighted share); largest first.

    A NULL weight counts as no weight.
    """
    grouped = decoded.groupBy(occupation().alias(OCCUPATION)).agg(
        F.count(F.lit(1)).alias("n"), F.sum(weight).alias("weighted_n")
    )
    # A window over the dozen aggregated occupation rows.
    total = F.sum("weighted_n").over(Window.partitionBy())
    return (
        grouped.withColumn("pct", F.try_divide(F.col("weighted_n") * F.lit(100), total))
        .where(F.col(OCCUPATION).isNotNull())
        .orderBy(F.desc_nulls_last("weighted_n"))
    )


WEIGHTED_OCCUPATION_SHARE_SQL = (
    DECODED_SQL
    + """
SELECT substr(grupo_ocupacion, 1, 2) AS ocupacion, count(*) AS n, sum(factor_expansion) AS weighted_n,
       sum(factor_expansion) * 100 / nullif((SELECT sum(factor_expansion) FROM decoded), 0) AS pct
FROM decoded WHERE grupo_ocupacion IS NOT NULL GROUP BY 1 ORDER BY weighted_n DESC"""
)


def canton_occupation_matrix(decoded: DataFrame) -> DataFrame:
    """Canton name by occupation count matrix; empty cells are NULL."""
    return crosstab(
        decoded, "cantones", occupation(), "count", values=OCCUPATION_VALUES, prefix="occ_"
    ).orderBy("cantones")


CANTON_OCCUPATION_MATRIX_SQL = (
    DECODED_SQL
    + f"""
SELECT cantones,
  {_occupation_cells_sql("count")}
FROM decoded GROUP BY cantones ORDER BY cantones"""
)


def income_outlier_rows_decoded(decoded: DataFrame, k: float = OUTLIER_K) -> DataFrame:
    """Decoded rows whose income is strictly beyond the three-sigma bounds of
    decoded rows (the rows the trimmed reports leave out), marked low or high."""
    return sigma_outliers(decoded, INCOME, k)


INCOME_OUTLIER_ROWS_DECODED_SQL = (
    DECODED_SQL
    + """,
b AS (SELECT avg(ingreso_laboral) - 3 * stddev_samp(ingreso_laboral) AS lo,
             avg(ingreso_laboral) + 3 * stddev_samp(ingreso_laboral) AS hi FROM decoded)
SELECT d.*, CASE WHEN d.ingreso_laboral < b.lo THEN 'low' ELSE 'high' END AS side
FROM decoded d, b WHERE d.ingreso_laboral < b.lo OR d.ingreso_laboral > b.hi"""
)
