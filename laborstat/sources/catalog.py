"""The province catalog table: a two-character code and a name of at most 30 characters.

Spark enforces the VARCHAR length on insert but not NOT NULL on a Parquet
table, so invalid rows are rejected before the insert. The table is external:
each recreation points it at a fresh folder, so dropping it never deletes
files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laborstat.functions import strip_blanks
from laborstat.sources.tables import new_run_folder

CATALOG_DDL = "codprov CHAR(2) NOT NULL, provincia VARCHAR(30) NOT NULL"
NAME_LIMIT = 30


def recreate_table(spark: SparkSession, table: str, ddl: str, location: str) -> None:
    """Drops `table` if it exists and creates it empty with `ddl` at `location`."""
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(f"CREATE TABLE {table} ({ddl}) USING parquet LOCATION '{location}'")


def valid_catalog_rows(provinces: DataFrame) -> DataFrame:
    """Distinct (codprov, provincia) rows that satisfy the catalog's constraints.

    The code is written with two digits ('01'); the name is stripped. Rows
    with a NULL code or name, a code outside 1-99 or a name longer than 30
    characters are rejected.
    """
    code, name = F.col(provinces.columns[0]), strip_blanks(provinces.columns[1])
    ok = (
        code.isNotNull()
        & code.between(1, 99)
        & name.isNotNull()
        & (F.char_length(name) <= NAME_LIMIT)
    )
    return provinces.where(ok).select(
        F.lpad(code.cast("string"), 2, "0").alias("codprov"), name.alias("provincia")
    ).distinct()


def load_province_catalog(
    spark: SparkSession, provinces: DataFrame, table: str = "provincia_catalog", location: str | None = None
) -> DataFrame:
    """Recreates the catalog table, inserts the valid provinces in one write, returns the table."""
    location = location or new_run_folder(spark, f"table-{table}")
    recreate_table(spark, table, CATALOG_DDL, location)
    valid_catalog_rows(provinces).write.insertInto(table)
    return spark.table(table).select(
        F.col("codprov").cast("string").alias("codprov"), F.col("provincia").cast("string").alias("provincia")
    )


# The catalog's rows after a load, in SQL over the province code list.
PROVINCE_CATALOG_TABLE_SQL = """
SELECT DISTINCT lpad(CAST(idprov AS VARCHAR), 2, '0') AS codprov, trim(provincias) AS provincia
FROM province_codes
WHERE idprov BETWEEN 1 AND 99 AND provincias IS NOT NULL AND length(trim(provincias)) <= 30"""
