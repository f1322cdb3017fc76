"""Loading the survey tables and the shared work folder.

Tables are Parquet files named after the table inside one data folder. Reads
are lazy, so filters and column choices of the analyses reach the Parquet
scan (pushed filters, pruned read schema).
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

SURVEY_RESPONSES = "survey_responses"
SURVEY_EXTRACT_LINES = "survey_extract_lines"
PROVINCE_CODES = "province_codes"
CANTON_CODES = "canton_codes"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def survey_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SURVEY_RESPONSES)


def extract_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SURVEY_EXTRACT_LINES)


def province_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PROVINCE_CODES)


def canton_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CANTON_CODES)


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named by the session.

    Jobs that write files (staged text files, tables, stream checkpoints)
    place them below this folder so that every executor can reach them and
    they survive the loss of an executor. A session that names none gets a
    temporary folder if it runs on this machine alone; a cluster must name one.
    """
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder:
            spark.sparkContext.setCheckpointDir(folder)
            folder = spark.sparkContext.getCheckpointDir()
    if not folder and re.fullmatch(r"local(\[[^]]*\])?", spark.sparkContext.master):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="laborstat-shared-"))
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir)"
        )
    return folder.rstrip("/")


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder below the shared folder for one run."""
    return f"{shared_folder(spark)}/laborstat/{purpose}-{uuid.uuid4().hex[:12]}"


def written_table(df: DataFrame, purpose: str) -> DataFrame:
    """`df` written as a Parquet table to a fresh run folder and read back."""
    spark = df.sparkSession
    folder = new_run_folder(spark, purpose)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


@contextmanager
def _setting(spark: SparkSession, name: str, value: object) -> Iterator[None]:
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def unsorted_writes(spark: SparkSession, open_files: int = 200) -> AbstractContextManager[None]:
    """Lets tasks that write a partitioned table keep a file open per partition, up to `open_files`.

    Otherwise Spark sorts each task's rows first, which spills a copy of them when the task is large.
    """
    return _setting(spark, "spark.sql.maxConcurrentOutputFileWriters", open_files)


def small_partitions(spark: SparkSession, size: str = "8m") -> AbstractContextManager[None]:
    """Gives each task at most about `size` of shuffled data.

    For aggregates of narrow rows: they are small in a shuffle but take ten times the room in memory.
    """
    return _setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", size)
