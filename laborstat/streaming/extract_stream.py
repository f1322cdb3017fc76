"""Structured Streaming jobs over extract lines as they land.

Extract lines land as Parquet files (file_name, line_no, received_at, line)
in a landing folder, in arrival order. Both jobs keep their progress in a
checkpoint folder, so a stopped job restarted with the same checkpoint
continues where it stopped: no line is lost and none is counted twice.
Nothing is dropped for arriving late: no watermark discards old rounds.

`ingest_extract_stream` appends typed records to a Parquet table through
the file sink, which commits each micro-batch exactly once.

`period_count_stream` keeps, per survey round (anio, mes), the number of
distinct ids seen. Its state is the set of (id, anio, mes) keys seen so far,
partitioned by key across the state store; on a large cluster use the
RocksDB state store provider so this state lives on disk. Each micro-batch
appends the rounds whose counts changed, tagged with the batch id, so the
table only grows; `read_period_counts` gives the latest count per round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from laborstat.schema import EXTRACT_LINES_SCHEMA, SURVEY_COLUMN_NAMES
from laborstat.sources.extract import parse_extract_lines

STREAM_RECORD_COLUMNS = ["file_name", "line_no", *SURVEY_COLUMN_NAMES]


def landed_lines(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of extract lines from the Parquet files of `landing_dir`, oldest first."""
    reader = spark.readStream.schema(EXTRACT_LINES_SCHEMA).option("latestFirst", False)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def stream_records(lines: DataFrame) -> DataFrame:
    """Typed records of a line stream, with the source file name and line number."""
    return parse_extract_lines(lines).select(*STREAM_RECORD_COLUMNS)


def ingest_extract_stream(
    spark: SparkSession,
    landing_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Starts appending typed records of landed lines to the Parquet table `table_dir`.

    With `available_now` the query processes what has landed and stops;
    otherwise it keeps running. Restart with the same `checkpoint_dir`.
    """
    records = stream_records(landed_lines(spark, landing_dir, max_files_per_trigger))
    writer = (
        records.writeStream.format("parquet")
        .option("path", table_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def period_counts(lines: DataFrame) -> DataFrame:
    """Distinct ids per round among records with a full (id, anio, mes) key.

    Works on a batch or a stream of lines; a record re-sent in a later file
    or in a re-delivered file counts once.
    """
    records = parse_extract_lines(lines).where(
        F.col("id").isNotNull() & F.col("anio").isNotNull() & F.col("mes").isNotNull()
    )
    return (
        records.select("id", "anio", "mes")
        .dropDuplicates(["id", "anio", "mes"])
        .groupBy("anio", "mes")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def _changes_writer(table_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # Update mode hands over the rounds whose counts changed. A batch
        # replayed after a failure appends the same rows with the same batch
        # id, which the reader treats as one.
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(table_dir)

    return write


def read_period_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """The latest distinct-id count of every round in a period-count table."""
    changes = spark.read.parquet(table_dir)
    return changes.groupBy("anio", "mes").agg(F.max_by("n", "batch_id").alias("n"))


def period_count_stream(
    spark: SparkSession,
    landing_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Starts keeping the per-round distinct id counts in the Parquet table `table_dir`.

    Read the counts with `read_period_counts`.
    """
    counts = period_counts(landed_lines(spark, landing_dir, max_files_per_trigger))
    writer = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(_changes_writer(table_dir))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
