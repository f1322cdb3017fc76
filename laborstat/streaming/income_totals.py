"""Labour income per province and year, kept current while corrections arrive.

The stream's state is a table of response versions inside its checkpoint folder: when
a version arrived, its province and its income. A later version takes the earlier
one back (minus one response, minus its income) and adds itself, so a correction that
moves a person to another province leaves nothing behind. Each micro-batch
appends its changes per province and year to a table, tagged with the batch id;
`read_income_totals` sums them. That table grows with the number of batches, not
with the responses.

No record is dropped for arriving late, so the state has an entry for each response
and batch that delivered it. It lies on disk and is joined, never held in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from laborstat.plans.ingest import ARRIVAL, KEY, LATEST_RECORDS_CTE, mergeable_records
from laborstat.streaming.extract_stream import landed_lines


def latest_versions(lines: DataFrame) -> DataFrame:
    """The latest version of every response in `lines`: its key and when it arrived, its province and its income."""
    version = F.struct(*ARRIVAL, "provincia", F.col("ingreso_laboral").alias("income"))
    return mergeable_records(lines).groupBy(*KEY).agg(F.max(version).alias("version"))


def income_changes(versions: DataFrame, batch_id: int) -> DataFrame:
    """Changes to the totals that one batch of `versions` makes to those before it, per province and year."""
    arrived = versions.where(F.col("batch_id") == batch_id)
    known = versions.where(F.col("batch_id") < batch_id).join(arrived.select(*KEY), list(KEY), "left_semi")
    is_known = F.col("batch_id") < batch_id
    replaced = (
        known.unionByName(arrived)
        .groupBy(*KEY)
        .agg(F.max(F.when(is_known, F.col("version"))).alias("old"), F.max("version").alias("new"))
        .where("not old <=> new")
    )
    signed = F.array(F.struct(F.lit(-1).alias("sign"), F.col("old").alias("v")), F.struct(F.lit(1).alias("sign"), F.col("new").alias("v")))
    changes = replaced.select("anio", F.inline(signed)).where("v is not null")
    return changes.groupBy("v.provincia", "anio").agg(
        F.sum("sign").alias("n"),
        F.sum(F.col("sign") * F.col("v.income").cast("long")).alias("income"),
        F.sum(F.when(F.col("v.income").isNotNull(), F.col("sign")).otherwise(0)).alias("earners"),
    )


def income_total_stream(
    spark: SparkSession,
    landing_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Starts appending the changes of landed lines to the Parquet table `table_dir`.

    Restart with the same `checkpoint_dir`. Read the totals with `read_income_totals`.
    """
    state_dir = f"{checkpoint_dir}/versions"

    def write(batch: DataFrame, batch_id: int) -> None:
        # A batch that a restart runs again appends the same versions once more,
        # which changes no maximum.
        batch_number = F.lit(batch_id).cast("long").alias("batch_id")
        latest = latest_versions(batch).select("*", batch_number)
        latest.write.mode("append").parquet(state_dir)
        versions = batch.sparkSession.read.schema(latest.schema).parquet(state_dir)
        income_changes(versions, batch_id).select("*", batch_number).write.mode("append").parquet(table_dir)

    lines = landed_lines(spark, landing_dir, max_files_per_trigger)
    writer = lines.writeStream.option("checkpointLocation", f"{checkpoint_dir}/progress").foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_income_totals(spark: SparkSession, table_dir: str) -> DataFrame:
    """Current responses and their labour income per province and year.

    A batch that a restart ran again has its rows twice; they count once.
    """
    changes = spark.read.parquet(table_dir).dropDuplicates(["batch_id", "provincia", "anio"])
    totals = changes.groupBy("provincia", "anio").agg(
        F.sum("n").alias("n"), F.sum("income").alias("income"), F.sum("earners").alias("earners")
    )
    return totals.where("n > 0").select("provincia", "anio", "n", F.when(F.col("earners") > 0, F.col("income")).alias("income"))


# Totals over the latest clean record of each response.
CURRENT_INCOME_TOTALS_SQL = (
    LATEST_RECORDS_CTE
    + """
SELECT provincia, anio, count(*) AS n, sum(ingreso_laboral) AS income FROM win GROUP BY ALL"""
)
