"""One statistics table for every year, province, canton and occupation, subtotals included."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laborstat.functions import occupation_code
from laborstat.sources.tables import written_table

DIMENSIONS = ("anio", "provincia", "canton", "ocupacion")


def groupings(dimensions: tuple[str, ...] = DIMENSIONS) -> list[tuple[str, ...]]:
    """Every subset of the dimensions, but no canton without its province."""
    subsets = [s for k in range(len(dimensions) + 1) for s in combinations(dimensions, k)]
    return [s for s in subsets if "canton" not in s or "provincia" in s]


def statistics_by_grouping(responses: DataFrame) -> DataFrame:
    """Responses, distinct persons and labour income of every grouping.

    grouped_by names the columns of a row's grouping, so that a subtotal (column
    not named) differs from a group of missing values (column named, value NULL).

    Responses and income are summed per finest group before these few sums go into
    every grouping. Persons are dealt by id once; the finest groups of one person are
    collected and reduced to the distinct groups of each grouping, one person at a
    time, and only counts per group travel further.
    """
    rows = responses.select(
        "id", "anio", "provincia", "canton", occupation_code().alias("ocupacion"), "ingreso_laboral"
    )
    types = dict(rows.dtypes)

    def level(kept: tuple[str, ...], finest: Column) -> Column:
        values = [(finest[d] if d in kept else F.lit(None).cast(types[d])).alias(d) for d in DIMENSIONS]
        return F.struct(F.lit(",".join(kept)).alias("grouped_by"), *values)

    def person_levels(kept: tuple[str, ...]) -> Column:
        return F.array_distinct(F.transform("finest", lambda group: level(kept, group)))

    finest = F.struct(*DIMENSIONS)
    none = F.lit(0).cast("long")
    sums = (
        rows.groupBy(*DIMENSIONS)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("ingreso_laboral").alias("income"),
            F.count("ingreso_laboral").alias("earners"),
        )
        .select(F.explode(F.array(*[level(kept, finest) for kept in groupings()])).alias("level"), none.alias("persons"), "n", "income", "earners")
    )
    persons = (
        rows.where("id is not null")
        .select("id", *DIMENSIONS)
        .distinct()
        .repartition("id")
        .groupBy("id")
        .agg(F.collect_list(finest).alias("finest"))
        .select(F.explode(F.flatten(F.array(*map(person_levels, groupings())))).alias("level"))
        .groupBy("level")
        .agg(F.count(F.lit(1)).alias("persons"))
        .select("level", "persons", none.alias("n"), F.lit(None).cast("long").alias("income"), none.alias("earners"))
    )
    return (
        sums.unionByName(persons)
        .select("level.*", "persons", "n", "income", "earners")
        .groupBy("grouped_by", *DIMENSIONS)
        .agg(*[F.sum(c).alias(c) for c in ("n", "persons", "income", "earners")])
        .select(
            "grouped_by", *DIMENSIONS, "n", "persons", "income", F.try_divide("income", "earners").alias("mean_income")
        )
    )


def survey_statistics_cube(responses: DataFrame) -> DataFrame:
    """The statistics of every grouping as a written table."""
    return written_table(statistics_by_grouping(responses), "statistics-cube")


SURVEY_STATISTICS_CUBE_SQL = """
SELECT concat_ws(',', CASE WHEN grouping(anio) = 0 THEN 'anio' END, CASE WHEN grouping(provincia) = 0 THEN 'provincia' END,
                 CASE WHEN grouping(canton) = 0 THEN 'canton' END, CASE WHEN grouping(ocupacion) = 0 THEN 'ocupacion' END)
         AS grouped_by,
       anio, provincia, canton, ocupacion, count(*) AS n, count(DISTINCT id) AS persons,
       sum(ingreso_laboral) AS income, avg(ingreso_laboral) AS mean_income
FROM (SELECT *, left(grupo_ocupacion, 2) AS ocupacion FROM survey_responses)
GROUP BY GROUPING SETS (
  (), (anio), (provincia), (ocupacion), (anio, provincia), (anio, ocupacion), (provincia, canton), (provincia, ocupacion),
  (anio, provincia, canton), (anio, provincia, ocupacion), (provincia, canton, ocupacion), (anio, provincia, canton, ocupacion))"""
