"""Readers of the survey's delimited files with declared schemas.

The survey arrives as tab-delimited text with a header line and no quoting;
the code lists as comma-delimited ISO-8859-1 text with a header. Schemas are
always declared, never inferred, and Spark's permissive mode keeps a row
whose field does not parse, with that field NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from laborstat.schema import CANTON_LOOKUP_DDL, PROVINCE_LOOKUP_DDL, SURVEY_DDL, SURVEY_SCHEMA
from laborstat.sources.extract import DOUBLE_PATTERN, ID_PATTERN

STRICT = {"id": ID_PATTERN, "factor_expansion": DOUBLE_PATTERN}
# What the CSV reader takes for an empty line: nothing above the blank.
BLANK_LINE = r"^[\x00-\x20]+\z"


def read_survey_tsv(spark: SparkSession, path: str, schema: StructType | str = SURVEY_SCHEMA) -> DataFrame:
    """Tab-delimited survey files (a file or a folder) with one header line each.

    Every line that is not empty gives a row. Files in subfolders are read too
    (folder names are not columns). Quoting is off, so a double quote is an
    ordinary character. An empty field is NULL; missing trailing fields are NULL
    and extra fields are ignored; a field that does not parse as its type is NULL.
    The CSV reader rounds fractional ids and takes NaN or a padded number for a
    weight, so these two are read as text and must match their patterns; and it
    skips lines that hold only blanks or tabs, so those are read as text lines.
    """
    declared = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    as_text = StructType([StructField(f.name, StringType() if f.name in STRICT else f.dataType) for f in declared])
    options = {"sep": "\t", "quote": "", "mode": "PERMISSIVE"}
    files = spark.read.option("recursiveFileLookup", True)
    records = files.schema(as_text).options(header=True, encoding="UTF-8", **options).csv(path)
    blank = files.schema("line STRING").text(path).where(F.col("line").rlike(BLANK_LINE))
    blank = blank.select(F.from_csv("line", as_text.toDDL(), options).alias("record")).select("record.*")
    return records.unionByName(blank).select(
        *[
            F.when(F.col(f.name).rlike(STRICT[f.name]), F.col(f.name).try_cast(f.dataType)).alias(f.name)
            if f.name in STRICT
            else F.col(f.name)
            for f in declared
        ]
    )


def read_survey_tsv_ddl(spark: SparkSession, path: str, ddl: str = SURVEY_DDL) -> DataFrame:
    """The same read with the schema given as a DDL string."""
    return read_survey_tsv(spark, path, ddl)


def read_code_list(spark: SparkSession, path: str, ddl: str, encoding: str = "ISO-8859-1") -> DataFrame:
    """A comma-delimited code list with a header, in the given character set.

    Values come back exactly as stored, trailing blanks included.
    """
    return spark.read.schema(ddl).option("header", True).option("encoding", encoding).csv(path)


def read_province_codes(spark: SparkSession, path: str) -> DataFrame:
    return read_code_list(spark, path, PROVINCE_LOOKUP_DDL)


def read_canton_codes(spark: SparkSession, path: str) -> DataFrame:
    return read_code_list(spark, path, CANTON_LOOKUP_DDL)


def read_code_lists(spark: SparkSession, provinces_path: str, cantons_path: str) -> DataFrame:
    """Both code lists as (kind, code, name) rows, kind 'province' or 'canton'."""
    provinces = read_province_codes(spark, provinces_path)
    cantons = read_canton_codes(spark, cantons_path)
    return provinces.select(
        F.lit("province").alias("kind"), F.col("idProv").alias("code"), F.col("ProvinciaS").alias("name")
    ).unionByName(
        cantons.select(F.lit("canton").alias("kind"), F.col("idCanton").alias("code"), F.col("Cantones").alias("name"))
    )


# Both code lists as (kind, code, name) rows, in SQL over the stored lists.
CODE_LISTS_SQL = """
SELECT 'province' AS kind, idprov AS code, provincias AS name FROM province_codes
UNION ALL
SELECT 'canton', idcanton, cantones FROM canton_codes"""
