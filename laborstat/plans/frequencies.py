"""Frequency tables and rankings over raw survey responses.

Rankings count first and rank afterwards, so every ranking window sees one
row per (group, item) and never the responses themselves. Ties are broken by
the item in ascending code-point order with NULL last.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from laborstat.constants import CITY_CANTONS, KEY_AGES, OCCUPATION_CODES, SENIOR_AGE
from laborstat.functions import percent
from laborstat.operators import share_of_total, top_k_per_group, value_counts
from laborstat.plans.inputs import OCCUPATION, occupation

_OCCUPATION_EXPR = "substr(grupo_ocupacion, 1, 2)"


def _top_k_sql(source: str, group: str, item: str, k: int, item_alias: str, where: str = "") -> str:
    return f"""
WITH c AS (SELECT {group}, {item} AS {item_alias}, count(*) AS n FROM {source} {where} GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY {group} ORDER BY n DESC, {item_alias} ASC NULLS LAST) AS rank FROM c)
SELECT {group}, CAST(rank AS INT) AS rank, {item_alias}, n FROM r WHERE rank <= {k}"""


def occupation_counts(raw: DataFrame) -> DataFrame:
    """Rows per occupation code, NULL included; largest first."""
    return value_counts(raw, [occupation().alias(OCCUPATION)])


OCCUPATION_COUNTS_SQL = f"""
SELECT {_OCCUPATION_EXPR} AS ocupacion, count(*) AS n FROM survey_responses GROUP BY 1
ORDER BY n DESC, ocupacion ASC NULLS LAST"""


def selected_occupation_share(
    raw: DataFrame, codes: Sequence[str] = ("09", "10")
) -> DataFrame:
    """Rows of each chosen code and their unrounded share of rows with an occupation.

    One aggregate: numerators and the denominator come from the same scan.
    """
    code = occupation()
    with_occ = raw.where(F.col("grupo_ocupacion").isNotNull())
    ones = F.lit(1).cast("long")
    aggs = [F.coalesce(F.sum(ones), F.lit(0).cast("long")).alias("__rows")] + [
        F.coalesce(F.sum(F.when(code == F.lit(c), ones)), F.lit(0).cast("long")).alias(f"__n{c}") for c in codes
    ]
    rows = [
        F.struct(
            F.lit(c).alias(OCCUPATION),
            F.col(f"__n{c}").alias("n"),
            percent(F.col(f"__n{c}"), F.col("__rows")).alias("pct"),
        )
        for c in codes
    ]
    return with_occ.agg(*aggs).select(F.inline(F.array(*rows)))


SELECTED_OCCUPATION_SHARE_SQL = f"""
WITH o AS (SELECT {_OCCUPATION_EXPR} AS ocupacion FROM survey_responses WHERE grupo_ocupacion IS NOT NULL),
codes(ocupacion) AS (VALUES ('09'), ('10'))
SELECT c.ocupacion, count(o.ocupacion) AS n,
       count(o.ocupacion) * 100 / nullif((SELECT count(*) FROM o), 0) AS pct
FROM codes c LEFT JOIN o ON o.ocupacion = c.ocupacion GROUP BY c.ocupacion"""


def most_common_ages(raw: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent ages among rows with an occupation, with rank 1..k.

    Ties by age ascending, NULL last. Spark keeps the k best rows per
    partition (top-k without a full sort); the rank window sees k rows.
    """
    top = value_counts(raw.where(F.col("grupo_ocupacion").isNotNull()), ["edad"], k=k)
    w = Window.orderBy(F.desc("n"), F.asc_nulls_last("edad"))
    return top.withColumn("rank", F.row_number().over(w))


MOST_COMMON_AGES_SQL = """
WITH c AS (SELECT edad, count(*) AS n FROM survey_responses WHERE grupo_ocupacion IS NOT NULL GROUP BY edad)
SELECT edad, n, CAST(row_number() OVER (ORDER BY n DESC, edad ASC NULLS LAST) AS INT) AS rank
FROM c ORDER BY rank LIMIT 10"""


def occupation_year_series(
    raw: DataFrame, codes: Sequence[str] = OCCUPATION_CODES
) -> DataFrame:
    """Rows per (occupation, year) for the given codes, latest year first."""
    code = occupation()
    return (
        raw.where(code.isin(*codes))
        .groupBy(code.alias(OCCUPATION), "anio")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(OCCUPATION, F.desc("anio"))
    )


OCCUPATION_YEAR_SERIES_SQL = f"""
SELECT {_OCCUPATION_EXPR} AS ocupacion, anio, count(*) AS n FROM survey_responses
WHERE {_OCCUPATION_EXPR} IN ('01','02','03','04','05','06','07','08','09','10')
GROUP BY 1, 2 ORDER BY 1, 2 DESC"""


def top_industries_by_occupation(
    raw: DataFrame, codes: Sequence[str] = ("09", "05", "07"), k: int = 3
) -> DataFrame:
    """The k most frequent industries (NULL one item) within each chosen occupation."""
    code = occupation()
    return top_k_per_group(
        raw.where(code.isin(*codes)).withColumn(OCCUPATION, code),
        [OCCUPATION],
        "rama_actividad",
        k,
    )


TOP_INDUSTRIES_BY_OCCUPATION_SQL = _top_k_sql(
    f"(SELECT {_OCCUPATION_EXPR} AS ocupacion, rama_actividad FROM survey_responses) s",
    "ocupacion",
    "rama_actividad",
    3,
    "rama_actividad",
    "WHERE ocupacion IN ('09', '05', '07')",
)


def occupation_ranking_at_key_ages(
    raw: DataFrame, ages: Sequence[int] = KEY_AGES
) -> DataFrame:
    """Rows per (age, occupation) at the key ages, largest first within each age."""
    return (
        raw.where(F.col("edad").isin(*ages))
        .groupBy("edad", occupation().alias(OCCUPATION))
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy("edad", F.desc("n"), F.asc_nulls_last(OCCUPATION))
    )


OCCUPATION_RANKING_AT_KEY_AGES_SQL = f"""
SELECT edad, {_OCCUPATION_EXPR} AS ocupacion, count(*) AS n FROM survey_responses
WHERE edad IN (25, 30, 35) GROUP BY 1, 2 ORDER BY edad, n DESC"""


def senior_industries(raw: DataFrame, age: int = SENIOR_AGE) -> DataFrame:
    """Industry frequency table among rows aged `age` or over, largest first."""
    return value_counts(raw.where(F.col("edad") >= age), ["rama_actividad"])


SENIOR_INDUSTRIES_SQL = """
SELECT rama_actividad, count(*) AS n FROM survey_responses WHERE edad >= 65
GROUP BY 1 ORDER BY n DESC, rama_actividad ASC NULLS LAST"""


def province_occupation_counts(raw: DataFrame) -> DataFrame:
    """Long-form rows per (province code, occupation), by province then count."""
    return (
        raw.groupBy("provincia", occupation().alias(OCCUPATION))
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy("provincia", F.desc("n"), F.asc_nulls_last(OCCUPATION))
    )


PROVINCE_OCCUPATION_COUNTS_SQL = f"""
SELECT provincia, {_OCCUPATION_EXPR} AS ocupacion, count(*) AS n FROM survey_responses
GROUP BY 1, 2 ORDER BY provincia, n DESC"""


def top_occupations_by_province(
    raw: DataFrame, first: int = 1, last: int = 24, k: int = 3
) -> DataFrame:
    """The k most frequent occupations (NULL an item) in each province code first..last."""
    return top_k_per_group(
        raw.where(F.col("provincia").between(first, last)), ["provincia"], occupation(), k, OCCUPATION
    )


TOP_OCCUPATIONS_BY_PROVINCE_SQL = _top_k_sql(
    "survey_responses", "provincia", _OCCUPATION_EXPR, 3, "ocupacion", "WHERE provincia BETWEEN 1 AND 24"
)


def top_occupations_by_city(
    raw: DataFrame, cantons: Sequence[int] = CITY_CANTONS, k: int = 3
) -> DataFrame:
    """The k most frequent occupations (NULL an item) in each city canton."""
    return top_k_per_group(
        raw.where(F.col("canton").isin(*cantons)), ["canton"], occupation(), k, OCCUPATION
    )


TOP_OCCUPATIONS_BY_CITY_SQL = _top_k_sql(
    "survey_responses", "canton", _OCCUPATION_EXPR, 3, "ocupacion", "WHERE canton IN (101, 1101, 901)"
)


def top_industries_by_province(raw: DataFrame, k: int = 3) -> DataFrame:
    """The k most frequent industries among rows with an industry, per province code."""
    return top_k_per_group(raw.where(F.col("rama_actividad").isNotNull()), ["provincia"], "rama_actividad", k)


TOP_INDUSTRIES_BY_PROVINCE_SQL = _top_k_sql(
    "survey_responses", "provincia", "rama_actividad", 3, "rama_actividad", "WHERE rama_actividad IS NOT NULL"
)


def occupation_share_by_year(raw: DataFrame) -> DataFrame:
    """Each occupation's unrounded share of the year's rows with an occupation."""
    return share_of_total(
        raw.where(F.col("grupo_ocupacion").isNotNull()),
        ["anio", occupation().alias(OCCUPATION)],
        within=["anio"],
    )


OCCUPATION_SHARE_BY_YEAR_SQL = f"""
WITH c AS (SELECT anio, {_OCCUPATION_EXPR} AS ocupacion, count(*) AS n FROM survey_responses
           WHERE grupo_ocupacion IS NOT NULL GROUP BY 1, 2)
SELECT anio, ocupacion, n, n * 100 / sum(n) OVER (PARTITION BY anio) AS pct FROM c"""
