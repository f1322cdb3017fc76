"""Mixing sources to target weights along a training curriculum.

Every source has a weight in each phase of the training. The integral of that
schedule sets the source's share of the mix; running totals of words tell how
much of its source each document uses up; and inverting the integral at that
point gives the moment of the training at which the document is read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laborstat.llm.running import running_total

# Equal phases of the training; the means of the rows are 3, 1 and 2.
CURRICULUM = ((4.0, 3.0, 2.0), (1.0, 1.0, 1.0), (1.0, 2.0, 3.0))


def word_count(text: str) -> Column:
    """Runs of characters other than ASCII blanks; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(
    sources: DataFrame, curriculum: Sequence[Sequence[float]], volume: float, max_repeats: float
) -> DataFrame:
    """Adds number, schedule and target to a table of source and source_size (one row per source).

    The schedules go to the sources in code point order, null last, and repeat.
    The targets sum to `volume` times all sizes in proportion to the schedules'
    means, but none exceeds `max_repeats` times its source's size: what lies
    above goes to the others by weight. Sources are filled in the order in which
    they would reach that cap, so one pass over them finds the level. All sources meet
    in one task, which suits thousands of them, not one for each web host.
    """
    schedules = F.array(*[F.array(*[F.lit(float(w)) for w in s]) for s in curriculum])
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    rows = (
        sources.withColumn("number", F.row_number().over(by_name) - 1)
        .withColumn("schedule", F.element_at(schedules, (F.col("number") % len(curriculum) + 1).cast("int")))
        .withColumn("_weight", F.aggregate("schedule", F.lit(0.0), lambda a, w: a + w) / F.size("schedule"))
        .withColumn("_cap", F.col("source_size") * F.lit(float(max_repeats)))
    )
    fill = Window.orderBy(F.col("_cap") / F.col("_weight"), "number")
    earlier = fill.rowsBetween(Window.unboundedPreceding, -1)
    onwards = fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    every = Window.partitionBy()
    left = F.sum("source_size").over(every) * F.lit(float(volume)) - F.coalesce(F.sum("_cap").over(earlier), F.lit(0.0))
    return (
        rows.withColumn("_level", left / F.sum("_weight").over(onwards))
        .withColumn("_full", F.col("_cap") <= F.col("_level") * F.col("_weight"))
        .withColumn("_level", F.max(F.when(~F.col("_full"), F.col("_level"))).over(every))
        .withColumn("target", F.when(F.col("_full"), F.col("_cap")).otherwise(F.col("_level") * F.col("_weight")))
        .select("source", "number", "source_size", "schedule", "target")
    )


def training_moment(share: Column, schedule: Column, phases: int) -> Column:
    """The moment (0 to 1) at which a source has given `share` of its words."""
    total = F.aggregate(schedule, F.lit(0.0), lambda a, w: a + w)
    moment, before = F.lit(1.0), F.lit(0.0)
    steps = []
    for phase in range(phases):
        weight = schedule[phase] / total
        steps.append((share <= before + weight, (F.lit(float(phase)) + (share - before) / weight) / phases))
        before = before + weight
    for reached, value in reversed(steps):
        moment = F.when(reached, value).otherwise(moment)
    return moment


def mix_sources(
    docs: DataFrame,
    size: Column,
    row_hash: Column,
    curriculum: Sequence[Sequence[float]] = CURRICULUM,
    volume: float = 1.5,
    max_repeats: float = 2.0,
    name: str = "mix",
) -> DataFrame:
    """Adds to every row of `docs` a struct `name` with what the mix takes of it.

    Within a source, documents follow the order of `row_hash` (a 64-bit hash that
    depends on the row alone, so that reruns agree). The mix reads this sequence
    again and again until the source's target is reached; the last document may
    be taken in part. Fields: size, source_size and target of its source (words),
    taken (words, repeats counted), copies (times it is read, a part of half or
    more counts), positions (moment of each reading, 0 to 1). Null texts and
    sources without words have size 0 and nothing taken. Rows that agree in all
    columns are separate documents. A null source is a source of its own.
    """
    phases = len(curriculum[0])
    if any(len(s) != phases or min(s) <= 0 for s in curriculum):
        raise ValueError("schedules need the same number of phases and positive weights")
    sized = docs.withColumn("_size", size).withColumn("_hash", row_hash)
    totals = sized.groupBy("source").agg(F.sum("_size").alias("source_size"))
    targets = source_targets(totals, curriculum, volume, max_repeats).select(
        F.col("source").alias("_name"), F.struct("number", "source_size", "schedule", "target").alias("_source")
    )
    joined = sized.join(targets, F.col("source").eqNullSafe(F.col("_name"))).withColumn("_number", F.col("_source.number"))
    before = running_total(joined, "_number", "_hash", F.col("_size"), "_used")
    words, all_words = F.col("_size"), F.col("_source.source_size")
    wanted = F.round("_source.target").cast("long")
    rounds = int(-(-max_repeats // 1)) + 1
    readings = F.transform(
        F.sequence(F.lit(0), F.lit(rounds - 1)),
        lambda r: F.struct(
            F.greatest(F.lit(0).cast("long"), F.least(words, wanted - r * all_words - F.col("_used"))).alias("taken"),
            (r * all_words + F.col("_used")).alias("start"),
        ),
    )
    used = F.filter("_readings", lambda x: x["taken"] > 0)
    return (
        before.withColumn("_readings", readings)
        .withColumn("_readings", used)
        .withColumn(
            name,
            F.struct(
                words.alias("size"),
                all_words.alias("source_size"),
                F.col("_source.target").alias("target"),
                F.aggregate("_readings", F.lit(0).cast("long"), lambda a, x: a + x["taken"]).alias("taken"),
                F.size(F.filter("_readings", lambda x: x["taken"] * 2 >= words)).alias("copies"),
                F.transform(
                    "_readings",
                    lambda x: training_moment(
                        (x["start"] + x["taken"] / 2) / F.col("_source.target"), F.col("_source.schedule"), phases
                    ),
                ).alias("positions"),
            ),
        )
        .drop("_size", "_hash", "_name", "_source", "_number", "_used", "_readings")
    )


def in_training_order(mixed: DataFrame, name: str = "mix") -> DataFrame:
    """The documents that the mix reads, sorted across all tasks by the moment of their first reading.

    Documents that it leaves out come last, by doc_id, so that many of them still spread over the tasks.
    """
    return mixed.orderBy(F.get(F.col(name)["positions"], F.lit(0)).asc_nulls_last(), "doc_id")


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The rows of `docs`, unchanged, once for each time the mix reads them (options: see `mix_sources`).

    They are sorted across all tasks by the moment of the training at which they are
    read. A reading of less than half a document is left out.
    """
    # The documents travel in one column, so that none of theirs can clash with helpers.
    packed = docs.select(F.struct(*docs.columns).alias("doc"), "source")
    row_hash = F.xxhash64("doc.doc_id", "doc.text")
    mixed = mix_sources(packed, word_count("doc.text"), row_hash, **options).where("mix.copies > 0")
    readings = mixed.select("doc", F.explode(F.slice("mix.positions", 1, F.col("mix.copies"))).alias("moment"))
    return readings.orderBy("moment", F.xxhash64("doc.doc_id")).select("doc.*")
