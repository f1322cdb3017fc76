"""Labour-market indicators: unemployment and informality rates, income by
gender and by education, moves between employment statuses.

Activity codes are the number before " - " in condicion_actividad; codes 7
(open) and 8 (hidden) are unemployment. Sector code 2 is the informal sector. Each indicator is one grouped
aggregate whose numerators and denominators come from the same scan.
"""

from __future__ import annotations

from typing import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from laborstat.constants import MINIMUM_WAGE_BY_YEAR
from laborstat.functions import keyed_constant, percent, percent_half_up
from laborstat.operators.profiling import discrete_percentile

UNEMPLOYED_CODES: tuple[str, ...] = ("7", "8")
INCOME = "ingreso_laboral"
WEIGHT = "factor_expansion"


def activity_code(c: str = "condicion_actividad") -> F.Column:
    """The activity code: the text before the first " - "."""
    return F.substring_index(F.col(c), " - ", 1)


def unemployment_rate_by_province_year(
    decoded: DataFrame, unemployed: Sequence[str] = UNEMPLOYED_CODES
) -> DataFrame:
    """Per province name and year: active rows, unemployed rows, the rate rounded
    half up to 2 places, and the rate weighted by the survey weight (unrounded).

    Active rows are those with a known activity status. A NULL weight counts
    as no weight.
    """
    active = F.col("condicion_actividad").isNotNull()
    jobless = activity_code().isin(*unemployed)
    weight = F.coalesce(F.col(WEIGHT), F.lit(0.0))
    return (
        decoded.where(active)
        .groupBy("provincias", "anio")
        .agg(
            F.count(F.lit(1)).alias("n_active"),
            F.count_if(jobless).alias("n_unemployed"),
            F.sum(weight).alias("__w_active"),
            F.sum(F.when(jobless, weight).otherwise(F.lit(0.0))).alias("__w_unemployed"),
        )
        .select(
            "provincias",
            "anio",
            "n_active",
            "n_unemployed",
            percent_half_up(F.col("n_unemployed"), F.col("n_active")).alias("rate"),
            percent(F.col("__w_unemployed"), F.nullif(F.col("__w_active"), F.lit(0.0))).alias("weighted_rate"),
        )
    )


UNEMPLOYMENT_RATE_BY_PROVINCE_YEAR_SQL = """
WITH prov AS (SELECT DISTINCT idprov, provincias FROM province_codes),
cant AS (SELECT DISTINCT idcanton, cantones FROM canton_codes),
d AS (
  SELECT trim(p.provincias) AS provincias, r.anio, r.condicion_actividad,
         coalesce(r.factor_expansion, 0.0) AS w,
         split_part(r.condicion_actividad, ' - ', 1) IN ('7', '8') AS jobless
  FROM survey_responses r JOIN prov p ON r.provincia = p.idprov JOIN cant c ON r.canton = c.idcanton
  WHERE r.condicion_actividad IS NOT NULL
)
SELECT provincias, anio, count(*) AS n_active, count(*) FILTER (WHERE jobless) AS n_unemployed,
       ((count(*) FILTER (WHERE jobless) * 20000 + count(*)) // (2 * count(*))) / 100.0 AS rate,
       sum(CASE WHEN jobless THEN w ELSE 0.0 END) * 100 / nullif(sum(w), 0.0) AS weighted_rate
FROM d GROUP BY provincias, anio"""


def income_by_gender_year(raw: DataFrame) -> DataFrame:
    """Per year and gender: earners (non-null income), mean and exact median income.

    The median is the smallest income with at least half of the group's
    incomes at or below it; its state is a count per distinct income.
    """
    inc = F.col(INCOME)
    return (
        raw.where(inc.isNotNull())
        .groupBy("anio", "genero")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg(inc).alias("mean_income"),
            discrete_percentile(INCOME, 0.5).cast("int").alias("median_income"),
        )
    )


INCOME_BY_GENDER_YEAR_SQL = """
SELECT anio, genero, count(*) AS n, avg(ingreso_laboral) AS mean_income,
       CAST(quantile_disc(ingreso_laboral, 0.5) AS INT) AS median_income
FROM survey_responses WHERE ingreso_laboral IS NOT NULL GROUP BY anio, genero"""


def income_by_education(raw: DataFrame, wage: Mapping = MINIMUM_WAGE_BY_YEAR) -> DataFrame:
    """Per education level (two-digit code, NULL a level): earners in the wage
    years, their mean income, how many earn at least their year's minimum
    wage, and that share rounded half up to 2 places."""
    limit = keyed_constant(["anio"], wage)
    inc = F.col(INCOME)
    return (
        raw.where(inc.isNotNull() & limit.isNotNull())
        .groupBy(F.substring("nivel_de_instruccion", 1, 2).alias("nivel"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg(inc).alias("mean_income"),
            F.count_if(inc >= limit).alias("n_at_least_wage"),
        )
        .withColumn("pct_at_least_wage", percent_half_up(F.col("n_at_least_wage"), F.col("n")))
    )


INCOME_BY_EDUCATION_SQL = (
    "WITH w(anio, wage) AS (VALUES "
    + ", ".join(f"({y}, {v})" for y, v in MINIMUM_WAGE_BY_YEAR.items())
    + """)
SELECT substr(nivel_de_instruccion, 1, 2) AS nivel, count(*) AS n, avg(ingreso_laboral) AS mean_income,
       count(*) FILTER (WHERE ingreso_laboral >= wage) AS n_at_least_wage,
       ((count(*) FILTER (WHERE ingreso_laboral >= wage) * 20000 + count(*)) // (2 * count(*))) / 100.0
         AS pct_at_least_wage
FROM survey_responses JOIN w USING (anio) WHERE ingreso_laboral IS NOT NULL GROUP BY 1"""
)


INFORMAL_SECTOR_CODE = "2"
UNCLASSIFIED_SECTOR_CODE = "4"


def informality_rate_by_province_year(decoded: DataFrame, informal: str = INFORMAL_SECTOR_CODE) -> DataFrame:
    """Per province name and year: employed rows with a known sector (neither
    NULL nor code 4, unclassified), those in the informal sector (code 2), and
    the share rounded half up."""
    sector = F.substring_index(F.col("sectorizacion"), " - ", 1)
    return (
        decoded.where(sector != UNCLASSIFIED_SECTOR_CODE)
        .groupBy("provincias", "anio")
        .agg(F.count(F.lit(1)).alias("n_employed"), F.count_if(sector == F.lit(informal)).alias("n_informal"))
        .withColumn("rate", percent_half_up(F.col("n_informal"), F.col("n_employed")))
    )


INFORMALITY_RATE_BY_PROVINCE_YEAR_SQL = """
WITH prov AS (SELECT DISTINCT idprov, provincias FROM province_codes),
cant AS (SELECT DISTINCT idcanton, cantones FROM canton_codes),
d AS (
  SELECT trim(p.provincias) AS provincias, r.anio, split_part(r.sectorizacion, ' - ', 1) = '2' AS informal
  FROM survey_responses r JOIN prov p ON r.provincia = p.idprov JOIN cant c ON r.canton = c.idcanton
  WHERE split_part(r.sectorizacion, ' - ', 1) <> '4'
)
SELECT provincias, anio, count(*) AS n_employed, count(*) FILTER (WHERE informal) AS n_informal,
       ((count(*) FILTER (WHERE informal) * 20000 + count(*)) // (2 * count(*))) / 100.0 AS rate
FROM d GROUP BY provincias, anio"""


def labour_status_transitions(responses: DataFrame) -> DataFrame:
    """How many persons move from one employment status to another between consecutive quarters.

    A person has a status in a quarter when any of their rows says so. n counts
    the distinct persons with from_status in the quarter and to_status in the
    next; pct is their share of the persons with from_status that answered in
    both quarters. Rows without id, year, status or a month from 1 to 12 are
    left out.

    The responses are reduced to a set of statuses per person and quarter; the
    next quarter is then looked up among a person's few quarters.
    """
    quarters = (
        responses.where("id is not null and anio is not null and condicion_actividad is not null and mes between 1 and 12")
        .select(
            "id",
            (F.col("anio").cast("long") * 4 + F.floor((F.col("mes") - 1) / 3)).alias("at"),
            F.substring("condicion_actividad", 1, 1).alias("status"),
        )
        .groupBy("id", "at")
        .agg(F.collect_set("status").alias("statuses"))
    )
    person = Window.partitionBy("id").orderBy("at")
    followed = (
        quarters.withColumn("next_at", F.lead("at").over(person))
        .withColumn("next", F.lead("statuses").over(person))
        .where(F.col("next_at") == F.col("at") + 1)
    )
    # The extra NULL counts each person once, whatever their number of later statuses.
    moves = (
        followed.select("at", "next", F.explode("statuses").alias("from_status"))
        .select("at", "from_status", F.explode(F.array_append("next", F.lit(None).cast("string"))).alias("to_status"))
        .groupBy("at", "from_status", "to_status")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    everyone = F.max(F.when(F.col("to_status").isNull(), F.col("n"))).over(Window.partitionBy("at", "from_status"))
    return (
        moves.withColumn("pct", percent(F.col("n"), everyone))
        .where("to_status is not null")
        .select(
            F.floor(F.col("at") / 4).cast("int").alias("anio"),
            (F.pmod("at", F.lit(4)) + 1).cast("int").alias("quarter"),
            "from_status",
            "to_status",
            "n",
            "pct",
        )
    )


LABOUR_STATUS_TRANSITIONS_SQL = """
WITH s AS (
  SELECT DISTINCT id, anio * 4 + (mes - 1) // 3 AS q, left(condicion_actividad, 1) AS status FROM survey_responses
  WHERE id IS NOT NULL AND anio IS NOT NULL AND condicion_actividad IS NOT NULL AND mes BETWEEN 1 AND 12
),
moved AS (
  SELECT a.q, a.status AS from_status, b.status AS to_status, count(DISTINCT a.id) AS n
  FROM s a JOIN s b ON a.id = b.id AND b.q = a.q + 1 GROUP BY ALL
),
followed AS (
  SELECT a.q, a.status AS from_status, count(DISTINCT a.id) AS persons
  FROM s a JOIN s b ON a.id = b.id AND b.q = a.q + 1 GROUP BY ALL
)
SELECT CAST(m.q // 4 AS INTEGER) AS anio, CAST(m.q % 4 + 1 AS INTEGER) AS quarter, from_status, to_status, n,
       n * 100 / persons AS pct
FROM moved m JOIN followed f USING (q, from_status)"""
