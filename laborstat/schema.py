"""Declared schemas of the survey table, its code lists and its extract lines.

The survey is read with a fixed schema and never inferred: every column is
nullable, the person id is a 26-digit decimal and time is two integers
(year and month of the survey round).
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 17 survey columns in file order, with their Spark SQL types.
SURVEY_COLUMNS: list[tuple[str, str]] = [
    ("id", "decimal(26,0)"),
    ("anio", "int"),
    ("mes", "int"),
    ("provincia", "int"),
    ("canton", "int"),
    ("area", "string"),
    ("genero", "string"),
    ("edad", "int"),
    ("estado_civil", "string"),
    ("nivel_de_instruccion", "string"),
    ("etnia", "string"),
    ("ingreso_laboral", "int"),
    ("condicion_actividad", "string"),
    ("sectorizacion", "string"),
    ("grupo_ocupacion", "string"),
    ("rama_actividad", "string"),
    ("factor_expansion", "double"),
]

SURVEY_COLUMN_NAMES: list[str] = [name for name, _ in SURVEY_COLUMNS]
NUMERIC_COLUMNS: list[str] = [n for n, t in SURVEY_COLUMNS if t != "string"]
STRING_COLUMNS: list[str] = [n for n, t in SURVEY_COLUMNS if t == "string"]
INTEGER_COLUMNS: list[str] = [n for n, t in SURVEY_COLUMNS if t == "int"]

_SPARK_TYPES = {
    "decimal(26,0)": T.DecimalType(26, 0),
    "int": T.IntegerType(),
    "string": T.StringType(),
    "double": T.DoubleType(),
}

SURVEY_SCHEMA = T.StructType(
    [T.StructField(name, _SPARK_TYPES[typ], True) for name, typ in SURVEY_COLUMNS]
)

# The same schema as a DDL string.
SURVEY_DDL = ", ".join(f"{name} {typ.upper()}" for name, typ in SURVEY_COLUMNS)

# A DDL variant that declares the id as a 32-bit integer; ids beyond the
# INT range then read as NULL while the row is kept.
SURVEY_DDL_INT_ID = SURVEY_DDL.replace("id DECIMAL(26,0)", "id INT", 1)

# Header line of a delivered extract file: the column names joined by tabs.
EXTRACT_HEADER = "\t".join(SURVEY_COLUMN_NAMES)

# Declared schemas of the two code-list files (names resolve case-insensitively).
PROVINCE_LOOKUP_DDL = "idProv INT, ProvinciaS STRING"
CANTON_LOOKUP_DDL = "idCanton INT, Cantones STRING"

EXTRACT_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), False),
        T.StructField("line_no", T.LongType(), False),
        T.StructField("received_at", T.TimestampType(), False),
        T.StructField("line", T.StringType(), False),
    ]
)
