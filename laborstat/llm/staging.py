"""Tables written once to the shared folder and read back.

A written table cuts the lineage: if an executor is lost, later steps read
the files again instead of repeating the work that led to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from laborstat.sources.tables import new_run_folder


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """`df` written as Parquet below the session's shared folder and read back."""
    spark = df.sparkSession
    folder = new_run_folder(spark, purpose)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)
