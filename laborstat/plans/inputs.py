"""The derived inputs of the analyses: decoded responses and the occupation code."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from laborstat.functions import occupation_code
from laborstat.operators import CodeList, decode_codes, unmatched_codes

OCCUPATION = "ocupacion"


def geo_code_lists(provinces: DataFrame, cantons: DataFrame) -> list[CodeList]:
    """Province and canton code lists, matched case-insensitively by column name."""
    return [
        CodeList("provincia", provinces, provinces.columns[0], provinces.columns[1], "provincias", "province", small=True),
        CodeList("canton", cantons, cantons.columns[0], cantons.columns[1], "cantones", "canton", small=True),
    ]


def decode_survey(responses: DataFrame, provinces: DataFrame, cantons: DataFrame) -> DataFrame:
    """Survey rows with province and canton codes replaced by their names.

    Rows with a NULL or unlisted code are dropped; a repeated code-list line
    counts once. Nothing checks that the canton belongs to the province.
    """
    return decode_codes(responses, geo_code_lists(provinces, cantons))


def unmatched_geo_codes(responses: DataFrame, provinces: DataFrame, cantons: DataFrame) -> DataFrame:
    """(provincia, canton) pairs lost by decoding, with reason and row count."""
    return unmatched_codes(responses, geo_code_lists(provinces, cantons)).select(
        "provincia", "canton", "reason", "n"
    )


def occupation() -> Column:
    """The two-character occupation code of grupo_ocupacion."""
    return occupation_code("grupo_ocupacion")


# Decoded responses in SQL.
DECODE_SURVEY_SQL = """
WITH prov AS (SELECT DISTINCT idprov, provincias FROM province_codes),
cant AS (SELECT DISTINCT idcanton, cantones FROM canton_codes)
SELECT r.id, r.anio, r.mes, trim(p.provincias) AS provincias, trim(c.cantones) AS cantones,
       r.area, r.genero, r.edad, r.estado_civil, r.nivel_de_instruccion, r.etnia,
       r.ingreso_laboral, r.condicion_actividad, r.sectorizacion, r.grupo_ocupacion,
       r.rama_actividad, r.factor_expansion
FROM survey_responses r
JOIN prov p ON r.provincia = p.idprov
JOIN cant c ON r.canton = c.idcanton"""

# Code pairs whose rows a decode drops, with the failing list.
UNMATCHED_GEO_CODES_SQL = """
WITH f AS (
  SELECT provincia, canton,
         provincia IS NULL OR provincia NOT IN (SELECT idprov FROM province_codes WHERE idprov IS NOT NULL) AS bad_p,
         canton IS NULL OR canton NOT IN (SELECT idcanton FROM canton_codes WHERE idcanton IS NOT NULL) AS bad_c
  FROM survey_responses
)
SELECT provincia, canton,
       CASE WHEN bad_p AND bad_c THEN 'both' WHEN bad_p THEN 'province' ELSE 'canton' END AS reason,
       count(*) AS n
FROM f WHERE bad_p OR bad_c GROUP BY ALL"""
