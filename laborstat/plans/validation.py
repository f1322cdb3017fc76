"""Checks of the survey for records that contradict themselves, each other or the person's earlier answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from laborstat.schema import SURVEY_COLUMN_NAMES
from laborstat.sources.tables import written_table

# Rules that a record breaks by itself.
OWN_RULES: dict[str, str] = {
    "period": "anio not between 2015 and 2019 or mes not between 1 and 12",
    "age": "edad not between 15 and 99",
    "canton": "canton div 100 <> provincia",
    "unemployed_income": "substring(condicion_actividad, 1, 1) in ('7', '8') and ingreso_laboral > 0",
}
# Rules that take other records to break.
SHARED_RULES: dict[str, str] = {
    "repeated": "copies > 1",
    "conflicting": "versions > 1",
    "gender_changed": "genders and genero is not null",
    "age_fell": "edad < age_before",
}
RULES = OWN_RULES | SHARED_RULES
_ROUND = ["id", "anio", "mes"]


def rule_breaches(responses: DataFrame) -> DataFrame:
    """The records that break a rule: `rule`, the 17 columns and `copies`, the number of rows that hold the record.

    A comparison with NULL breaks no rule, except that NULL equals NULL where
    whole records are compared.

    What a rule needs of other records is first gathered per person and round from
    the few columns concerned. Only the rounds under suspicion are joined to the whole
    records, and only records that may break a rule are compared in full. Rows without
    an id stay out of that join, so they never meet in a single task.
    """
    known = responses.where("id is not null")
    rounds = known.groupBy(*_ROUND).agg(
        F.count(F.lit(1)).alias("answers"),
        F.min("edad").alias("youngest"),
        F.max("edad").alias("oldest"),
        F.min("genero").alias("one"),
        F.max("genero").alias("other"),
    )
    person = Window.partitionBy("id")
    earlier = person.orderBy("anio", "mes").rowsBetween(Window.unboundedPreceding, -1)
    dated = F.col("anio").isNotNull() & F.col("mes").isNotNull()
    suspects = rounds.select(
        *[F.col(c).alias(f"of_{c}") for c in _ROUND],
        "answers",
        "youngest",
        F.when(dated, F.max(F.when(dated, F.col("oldest"))).over(earlier)).alias("age_before"),
        (F.min("one").over(person) != F.max("other").over(person)).alias("genders"),
    ).where("answers > 1 or youngest < age_before or genders")
    same_round = F.expr(" and ".join(f"{c} <=> of_{c}" for c in _ROUND))
    found = ["answers", "age_before", "genders"]
    without_id = responses.where("id is null").select(*SURVEY_COLUMN_NAMES, F.lit(2).alias("answers"))
    compared = (
        known.join(suspects, same_round, "left")
        .select(*SURVEY_COLUMN_NAMES, *found)
        .unionByName(without_id, allowMissingColumns=True)
        .where(" or ".join(f"({rule})" for rule in (*OWN_RULES.values(), "answers > 1", "edad < age_before", "genders")))
    )
    records = written_table(
        compared.groupBy(*SURVEY_COLUMN_NAMES, "age_before", "genders").agg(F.count(F.lit(1)).alias("copies")),
        "survey-records",
    )
    versions = records.groupBy(*_ROUND).agg(F.count(F.lit(1)).alias("versions")).where("versions > 1")
    broken = [F.when(F.expr(condition), F.lit(rule)) for rule, condition in RULES.items()]
    return records.join(versions, _ROUND, "left").select(
        F.explode(F.array_compact(F.array(*broken))).alias("rule"), *SURVEY_COLUMN_NAMES, "copies"
    )


def survey_validation_report(responses: DataFrame) -> DataFrame:
    """How many rows break each rule (0 where none does). The records that break one are written as a table."""
    breaches = written_table(rule_breaches(responses), "rule-breaches")
    every = responses.sparkSession.range(1).select(
        F.explode(F.array(*map(F.lit, RULES))).alias("rule"), F.lit(0).cast("long").alias("copies")
    )
    return breaches.select("rule", "copies").unionByName(every).groupBy("rule").agg(F.sum("copies").alias("n"))


SURVEY_VALIDATION_REPORT_SQL = f"""
WITH r AS (SELECT *, row_number() OVER () AS row_no FROM survey_responses),
c AS (SELECT {", ".join(SURVEY_COLUMN_NAMES)}, count(*) AS copies FROM r GROUP BY ALL),
v AS (SELECT id, anio, mes, count(*) AS versions FROM c GROUP BY ALL)
SELECT 'repeated' AS rule, coalesce(sum(copies), 0) AS n FROM c WHERE copies > 1
UNION ALL SELECT 'conflicting', count(*) FROM r JOIN v USING (id, anio, mes) WHERE versions > 1
UNION ALL SELECT 'period', count(*) FROM r WHERE anio < 2015 OR anio > 2019 OR mes < 1 OR mes > 12
UNION ALL SELECT 'age', count(*) FROM r WHERE edad < 15 OR edad > 99
UNION ALL SELECT 'canton', count(*) FROM r WHERE canton // 100 <> provincia
UNION ALL SELECT 'unemployed_income', count(*) FROM r WHERE condicion_actividad SIMILAR TO '[78].*' AND ingreso_laboral > 0
UNION ALL SELECT 'gender_changed', count(DISTINCT a.row_no) FROM r a JOIN r b ON a.id = b.id AND a.genero <> b.genero
UNION ALL SELECT 'age_fell', count(DISTINCT a.row_no) FROM r a JOIN r b
  ON a.id = b.id AND (b.anio < a.anio OR (b.anio = a.anio AND b.mes < a.mes)) AND b.edad > a.edad
  WHERE a.mes IS NOT NULL AND b.mes IS NOT NULL"""
