"""Income studies: regional shares, threshold rates and per-scope statistics."""

from __future__ import annotations

from decimal import Decimal
from typing import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laborstat.constants import (
    BASKET_BY_YEAR,
    EARTHQUAKE_PROVINCES,
    GEO_SCOPES,
    INCOME_NOT_REPORTED,
    MINIMUM_WAGE_BY_YEAR,
    WAGE_THRESHOLD_2019,
)
from laborstat.functions import percent, percent_half_up
from laborstat.operators import aggregate_by_scope, share_of_total, threshold_rate
from laborstat.operators.tabulate import scope_tags
from laborstat.plans.inputs import OCCUPATION, occupation
from laborstat.sources.tables import written_table

INCOME = "ingreso_laboral"


def geo_scopes(scopes: Sequence[tuple] = GEO_SCOPES, national: str = "national") -> dict[str, Column]:
    """Named row sets: the whole table, provinces, and cantons within their province."""
    out: dict[str, Column] = {national: F.lit(True)}
    for name, prov, canton in scopes:
        cond = F.col("provincia") == F.lit(prov)
        if canton is not None:
            cond = cond & (F.col("canton") == F.lit(canton))
        out[name] = cond
    return out


def _scopes_sql() -> str:
    parts = ["SELECT 'national' AS scope, * FROM survey_responses"]
    for name, prov, canton in GEO_SCOPES:
        cond = f"provincia = {prov}" + (f" AND canton = {canton}" if canton is not None else "")
        parts.append(f"SELECT '{name}', * FROM survey_responses WHERE {cond}")
    return "WITH s AS (" + "\nUNION ALL\n".join(parts) + ")"


def earthquake_income_share(raw: DataFrame, provinces: Sequence[int] = EARTHQUAKE_PROVINCES) -> DataFrame:
    """Per province and year: income and its share of the province's income over all years.

    Rounded half up to 2 places; unweighted.
    """
    return share_of_total(
        raw.where(F.col("provincia").isin(*provinces)),
        ["provincia", "anio"],
        measure=INCOME,
        within=["provincia"],
        digits=2,
        value_name="income",
    )


EARTHQUAKE_INCOME_SHARE_SQL = """
WITH g AS (SELECT provincia, anio, CAST(sum(ingreso_laboral) AS BIGINT) AS income FROM survey_responses
           WHERE provincia IN (8, 17, 13, 10, 4) GROUP BY 1, 2),
t AS (SELECT *, sum(income) OVER (PARTITION BY provincia) AS total FROM g)
SELECT provincia, anio, income,
       CASE WHEN total <> 0 THEN ((income * 20000 + total) // (2 * total)) / 100.0 END AS pct FROM t"""


def _rate_2019(raw: DataFrame, threshold) -> DataFrame:
    return threshold_rate(raw.where(F.col("anio") == 2019), INCOME, {2019: threshold}, on=["anio"])


def basket_rate_2019(raw: DataFrame, basket=BASKET_BY_YEAR[2019]) -> DataFrame:
    """2019 rows, those with income at or above the basket, and their percentage."""
    return _rate_2019(raw, basket)


def _rate_sql(threshold) -> str:
    return f"""
SELECT count(*) AS n_rows, count(*) FILTER (WHERE ingreso_laboral >= {threshold}) AS n,
  CASE WHEN count(*) > 0 THEN ((count(*) FILTER (WHERE ingreso_laboral >= {threshold}) * 20000 + count(*))
       // (2 * count(*))) / 100.0 END AS pct
FROM survey_responses WHERE anio = 2019"""


BASKET_RATE_2019_SQL = _rate_sql(BASKET_BY_YEAR[2019])


def minimum_wage_rate_2019(raw: DataFrame, threshold=WAGE_THRESHOLD_2019) -> DataFrame:
    """2019 rows, those with income at or above the wage threshold, and their percentage."""
    return _rate_2019(raw, threshold)


MINIMUM_WAGE_RATE_2019_SQL = _rate_sql(WAGE_THRESHOLD_2019)


def minimum_wage_rate_by_province_year(raw: DataFrame, wage: Mapping = MINIMUM_WAGE_BY_YEAR) -> DataFrame:
    """Per province code and year: rows, rows earning at least the wage, percentage."""
    return threshold_rate(raw, INCOME, wage, on=["anio"], group=["provincia", "anio"])


MINIMUM_WAGE_RATE_BY_PROVINCE_YEAR_SQL = (
    "WITH w(anio, wage) AS (VALUES "
    + ", ".join(f"({y}, {v})" for y, v in MINIMUM_WAGE_BY_YEAR.items())
    + """)
SELECT provincia, anio, count(*) AS n_rows, count(*) FILTER (WHERE ingreso_laboral >= wage) AS n,
  ((count(*) FILTER (WHERE ingreso_laboral >= wage) * 20000 + count(*)) // (2 * count(*))) / 100.0 AS pct
FROM survey_responses JOIN w USING (anio) GROUP BY provincia, anio"""
)


def mean_income_by_scope(raw: DataFrame, scopes: Mapping[str, Column] | None = None) -> DataFrame:
    """Mean income per occupation (NULL a group) nationally and in each scope."""
    return aggregate_by_scope(
        raw,
        scopes or geo_scopes(),
        [occupation().alias(OCCUPATION)],
        [F.avg(INCOME).alias("mean_income")],
    ).orderBy("scope", F.desc_nulls_last("mean_income"))


MEAN_INCOME_BY_SCOPE_SQL = (
    _scopes_sql()
    + """
SELECT scope, substr(grupo_ocupacion, 1, 2) AS ocupacion, avg(ingreso_laboral) AS mean_income
FROM s GROUP BY 1, 2 ORDER BY scope, mean_income DESC"""
)


def income_share_by_scope(raw: DataFrame, scopes: Mapping[str, Column] | None = None) -> DataFrame:
    """Income and unrounded share per occupation (NULL kept) within each scope."""
    return share_of_total(
        scope_tags(raw, scopes or geo_scopes()),
        ["scope", occupation().alias(OCCUPATION)],
        measure=INCOME,
        within=["scope"],
        value_name="income",
    )


INCOME_SHARE_BY_SCOPE_SQL = (
    _scopes_sql()
    + """,
g AS (SELECT scope, substr(grupo_ocupacion, 1, 2) AS ocupacion, CAST(sum(ingreso_laboral) AS BIGINT) AS income
      FROM s GROUP BY 1, 2)
SELECT scope, ocupacion, income, income * 100 / nullif(sum(income) OVER (PARTITION BY scope), 0) AS pct FROM g"""
)


def scope_income_summary(raw: DataFrame, scopes: Mapping[str, Column] | None = None) -> DataFrame:
    """Mean income, income total and unrounded share per occupation (NULL kept)
    in each scope, from one aggregate: the two per-scope results side by side."""
    grouped = aggregate_by_scope(
        raw,
        scopes or geo_scopes(),
        [occupation().alias(OCCUPATION)],
        [F.avg(INCOME).alias("mean_income"), F.sum(INCOME).alias("income")],
    )
    return grouped.withColumn("pct", percent(F.col("income"), F.sum("income").over(Window.partitionBy("scope"))))


def threshold_rates_2019(raw: DataFrame, thresholds: Mapping[str, object] | None = None) -> DataFrame:
    """For the 2019 rows, per named threshold: all rows, rows with income at or
    above it, and their percentage rounded half up; one aggregate for all."""
    thresholds = thresholds or {"basket": BASKET_BY_YEAR[2019], "minimum_wage": WAGE_THRESHOLD_2019}
    inc = F.col(INCOME)
    names = list(thresholds)
    counted = raw.where(F.col("anio") == 2019).agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count_if(inc >= F.lit(Decimal(str(v)))).alias(f"__n{i}") for i, v in enumerate(thresholds.values())],
    )
    rows = [
        F.struct(
            F.lit(name).alias("threshold"),
            F.col("n_rows").alias("n_rows"),
            F.col(f"__n{i}").alias("n"),
            percent_half_up(F.col(f"__n{i}"), F.col("n_rows")).alias("pct"),
        )
        for i, name in enumerate(names)
    ]
    return counted.select(F.inline(F.array(*rows)))


def income_inequality_by_province_year(raw: DataFrame, not_reported: int = INCOME_NOT_REPORTED) -> DataFrame:
    """Gini coefficient of labour income per province and year, NULL where there is no income.

    NULL, negative and not reported incomes are left out; zeros count.

    Equal incomes are counted first, so the running totals see one row per
    distinct whole amount, however many persons earn it. An income x held c
    times, above m lower incomes that sum to s, adds c * (x * m - s) to the sum
    of all differences, which is kept exact in decimals.
    """
    income = F.when((F.col(INCOME) >= 0) & (F.col(INCOME) != not_reported), F.col(INCOME))
    amounts = raw.groupBy("provincia", "anio", income.alias("x")).agg(F.count(F.lit(1)).alias("rows"))
    amounts = amounts.withColumn("c", F.when(F.col("x").isNull(), 0).otherwise(F.col("rows")))
    lower = Window.partitionBy("provincia", "anio").orderBy("x").rowsBetween(Window.unboundedPreceding, -1)
    wide = "decimal(19,0)"
    more = F.col("x") * F.coalesce(F.sum("c").over(lower), F.lit(0)) - F.coalesce(
        F.sum(F.col("c") * F.col("x")).over(lower), F.lit(0)
    )
    return (
        amounts.withColumn("more", more)
        .groupBy("provincia", "anio")
        .agg(
            F.sum("c").alias("n"),
            F.sum(F.col("c") * F.col("x")).alias("total"),
            F.sum(F.col("c").cast(wide) * F.col("more").cast(wide)).alias("differences"),
        )
        .select(
            "provincia",
            "anio",
            "n",
            F.try_divide(
                F.col("differences").cast("double"), F.col("n").cast("double") * F.col("total").cast("double")
            ).alias("gini"),
        )
    )


INCOME_INEQUALITY_BY_PROVINCE_YEAR_SQL = """
WITH x AS (
  SELECT provincia, anio, CASE WHEN ingreso_laboral >= 0 AND ingreso_laboral <> 999999 THEN ingreso_laboral END AS x
  FROM survey_responses
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY provincia, anio ORDER BY x NULLS LAST) AS i,
         count(x) OVER (PARTITION BY provincia, anio) AS n
  FROM x
)
SELECT provincia, anio, count(x) AS n,
       sum((2 * i - n - 1) * x)::DOUBLE / nullif(count(x)::DOUBLE * sum(x)::DOUBLE, 0) AS gini
FROM ranked GROUP BY provincia, anio"""


def income_change_significance(responses: DataFrame, z: float = 1.96) -> DataFrame:
    """Whether a province's weighted mean income changed from one year to the next by more than sampling error.

    The standard error comes from each person's influence on the difference of the
    two means, so that persons who answered in both years are not taken for two.
    A row without id is a person of its own. `significant` tells whether the change
    exceeds `z` standard errors. A pair of years needs two persons in either.

    Rows are reduced to one per province, person and year. The means of provinces and
    years, a small table, are joined to these; a window sees one person's years only.
    """
    weight, income = F.col("factor_expansion"), F.col("ingreso_laboral")
    place = ["provincia", "anio"]
    persons = (
        responses.where((weight > 0) & income.isNotNull() & (income != INCOME_NOT_REPORTED) & F.col("anio").isNotNull())
        .withColumn("row", F.when(F.col("id").isNull(), F.monotonically_increasing_id()))
        .groupBy(*place, "id", "row")
        .agg(F.sum(weight).alias("w"), F.sum(weight * income).alias("wy"))
    )
    persons = written_table(persons, "earners-by-year")
    means = persons.groupBy(*place).agg(
        F.count(F.lit(1)).alias("persons"), F.sum("w").alias("total"), (F.sum("wy") / F.sum("w")).alias("mean")
    )
    own = means.select(F.col("provincia").alias("p"), F.col("anio").alias("a"), "total", "mean")
    person = Window.partitionBy("provincia", "id", "row").orderBy("anio")
    before, after = F.lag("anio").over(person), F.lead("anio").over(person)
    influence = (
        persons.join(own, F.col("provincia").eqNullSafe(F.col("p")) & (F.col("anio") == F.col("a")))
        .withColumn("e", (F.col("wy") - F.col("mean") * F.col("w")) / F.col("total"))
        .withColumn("earlier", F.when(before == F.col("anio") - 1, F.lag("e").over(person)).otherwise(0.0))
        .withColumn("stays", F.coalesce(after == F.col("anio") + 1, F.lit(False)))
        .groupBy(*place)
        .agg(
            F.count(F.lit(1)).alias("persons"),
            F.first("mean").alias("mean_after"),
            F.sum(F.pow(F.col("e") - F.col("earlier"), 2)).alias("here"),
            F.sum(F.when(F.col("stays"), 0.0).otherwise(F.col("e") * F.col("e"))).alias("gone"),
        )
    )
    years = Window.partitionBy("provincia").orderBy("anio")
    return (
        influence.withColumn("last", F.lag(F.struct("anio", "persons", "mean_after", "gone")).over(years))
        .where("last.anio = anio - 1 and persons >= 2 and last.persons >= 2")
        .withColumn("mean_before", F.col("last.mean_after"))
        .withColumn("change", F.col("mean_after") - F.col("mean_before"))
        .withColumn("std_error", F.sqrt(F.col("here") + F.col("last.gone")))
        .select(*place, "mean_before", "mean_after", "change", "std_error",
                (F.abs("change") > z * F.col("std_error")).alias("significant"))
    )


INCOME_CHANGE_SIGNIFICANCE_SQL = """
WITH r AS (
  SELECT coalesce(provincia, -1) AS p, anio, coalesce(CAST(id AS VARCHAR), 'row ' || row_number() OVER ()) AS person,
         factor_expansion AS w, ingreso_laboral AS y
  FROM survey_responses WHERE anio IS NOT NULL AND factor_expansion > 0 AND ingreso_laboral <> 999999
),
m AS (SELECT p, anio, count(DISTINCT person) AS persons, sum(w) AS total, sum(w * y) / sum(w) AS mean FROM r GROUP BY ALL),
pairs AS (
  SELECT a.p, a.anio, b.mean AS mean_before, a.mean AS mean_after, a.total AS total_after, b.total AS total_before
  FROM m a JOIN m b ON a.p = b.p AND b.anio = a.anio - 1 WHERE a.persons >= 2 AND b.persons >= 2
),
e AS (
  SELECT q.p, q.anio, person, sum(CASE WHEN r.anio = q.anio THEN w * (y - mean_after) / total_after
                                       ELSE -w * (y - mean_before) / total_before END) AS e
  FROM pairs q JOIN r ON r.p = q.p AND r.anio IN (q.anio, q.anio - 1) GROUP BY ALL
),
s AS (SELECT p, anio, sqrt(sum(e * e)) AS std_error FROM e GROUP BY ALL)
SELECT nullif(p, -1) AS provincia, anio, mean_before, mean_after, mean_after - mean_before AS change, std_error,
       abs(mean_after - mean_before) > 1.96 * std_error AS significant
FROM pairs JOIN s USING (p, anio)"""
