"""Releases of the survey for others to use: one cleaned, one without identifying details."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laborstat.constants import INCOME_NOT_REPORTED
from laborstat.plans.ingest import KEY, read_response_table, split_by_key, write_response_table
from laborstat.schema import STRING_COLUMNS, SURVEY_COLUMN_NAMES
from laborstat.sources.tables import new_run_folder, small_partitions, written_table

# The characters with the Unicode property White_Space.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000" + "".join(map(chr, range(0x2000, 0x200B)))


def clean_label(text: str) -> str | None:
    """The text in Unicode NFC without white space around it; None if nothing is left."""
    return unicodedata.normalize("NFC", text).strip(WHITE_SPACE) or None


def _clean_labels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        labels = batch.column(0).to_pylist()
        yield pa.RecordBatch.from_pydict({"label": labels, "clean": pa.array(map(clean_label, labels), pa.string())})


def clean_labels(rows: DataFrame, columns: list[str]) -> DataFrame:
    """`rows` with the text of the named columns cleaned (see `clean_label`).

    Spark has no function for Unicode normalisation, so Python sees each distinct
    label once. The few that change are looked up again by joins.
    """
    labels = rows.select(F.explode(F.array(*columns)).alias("label")).where("label is not null").distinct()
    changed = labels.mapInArrow(_clean_labels, "label string, clean string").where("not label <=> clean")
    changed = written_table(changed, "labels")
    for c in columns:
        own = changed.select(F.col("label").alias(c), F.struct("clean").alias("__found"))
        text = F.when(F.col("__found").isNull(), F.col(c)).otherwise(F.col("__found.clean"))
        rows = rows.join(own, c, "left").withColumn(c, text).drop("__found")
    return rows


def clean_survey_release(responses: DataFrame) -> DataFrame:
    """The cleaned survey, stored by round: labels unified, unreported incomes NULL, repeated records once.

    Records that are equal in all 17 columns after cleaning count as repeated, NULL
    being equal to NULL. Cleaning a release again returns it unchanged.
    """
    rows = responses.select(*SURVEY_COLUMN_NAMES)
    # Repeated records share their key, which cleaning leaves as it is. So only rows whose key
    # occurs again, or is incomplete, are held in memory to be compared.
    with small_partitions(responses.sparkSession):
        repeated = written_table(rows.groupBy(*KEY).count().where("count > 1").select(*KEY), "repeated-keys")
    income = F.nullif(F.col("ingreso_laboral"), F.lit(INCOME_NOT_REPORTED))
    clean = clean_labels(split_by_key(rows, repeated), STRING_COLUMNS).withColumn("ingreso_laboral", income)
    may_repeat = F.col("listed") | F.col("id").isNull() | F.col("anio").isNull() | F.col("mes").isNull()
    once = clean.where(~may_repeat).select(*SURVEY_COLUMN_NAMES)
    compared = clean.where(may_repeat).select(*SURVEY_COLUMN_NAMES).distinct()
    folder = new_run_folder(responses.sparkSession, "release")
    # Moved once more, so that a round's records end up in few files.
    write_response_table(once.unionByName(compared).hint("rebalance", "anio", "mes"), folder)
    return read_response_table(responses.sparkSession, folder)


_CLEAN_SPACE = "chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' ' || chr(133) || chr(160)"

CLEAN_SURVEY_RELEASE_SQL = (
    "SELECT DISTINCT "
    + ", ".join(
        f"nullif(trim(nfc_normalize({c}), {_CLEAN_SPACE}), '') AS {c}"
        if c in STRING_COLUMNS
        else "nullif(ingreso_laboral, 999999) AS ingreso_laboral"
        if c == "ingreso_laboral"
        else c
        for c in SURVEY_COLUMN_NAMES
    )
    + " FROM survey_responses"
)


# What may tell who a person is, from the detail removed last to the one removed first.
IDENTIFYING = ["anio", "genero", "provincia", "edad_desde", "nivel_de_instruccion", "etnia", "canton"]
_ANSWERS = ["ingreso_laboral", "condicion_actividad", "sectorizacion", "grupo_ocupacion", "rama_actividad", "factor_expansion"]


def public_use_microdata(responses: DataFrame, persons: int = 5) -> tuple[DataFrame, int]:
    """The person-level file for the public, written as a table, and the number of rows withheld from it.

    Ids are left out and ages given in tens. A row keeps as many identifying details
    as at least `persons` persons share: those who share all seven are released
    first, the rest lose one more detail each round, down to two. Whoever is left then
    is withheld. NULL counts as a value; rows without id count for no person.

    All rows with the same seven details share their fate, so the rounds work on
    distinct persons per combination, fewer each time, and the rows are read once more
    at the end.
    """
    rows = responses.withColumn("edad_desde", (F.floor(F.col("edad") / 10) * 10).cast("int"))
    rest = written_table(rows.select(F.struct(*IDENTIFYING).alias("details"), "id").distinct(), "persons-by-details")
    levels = None
    for kept in range(len(IDENTIFYING), 1, -1):
        shared = F.struct(*[F.col(f"details.{c}") for c in IDENTIFYING[:kept]])
        enough = rest.groupBy(shared.alias("shared")).agg(F.count_distinct("id").alias("n")).where(F.col("n") >= persons)
        marked = written_table(rest.join(enough, shared == F.col("shared"), "left").select("details", "id", "n"), "round")
        level = marked.where("n is not null").select("details", F.lit(kept).alias("kept")).distinct()
        levels = level if levels is None else levels.unionByName(level)
        rest = marked.where("n is null").select("details", "id")
    found = rows.withColumn("own", F.struct(*IDENTIFYING)).join(levels, F.col("own") == F.col("details"))
    details = [F.when(F.col("kept") > i, F.col(f"own.{c}")).alias(c) for i, c in enumerate(IDENTIFYING)]
    released = written_table(found.select(*details, *_ANSWERS), "public-release")
    return released, responses.count() - released.count()


def _public_use_sql() -> str:
    parts = ["WITH r7 AS (SELECT *, edad // 10 * 10 AS edad_desde FROM survey_responses)"]
    released = []
    for kept in range(7, 1, -1):
        names = IDENTIFYING[:kept]
        same = " AND ".join(f"g.{c} IS NOT DISTINCT FROM r.{c}" for c in names)
        parts.append(f"g{kept} AS (SELECT {', '.join(names)} FROM r{kept} GROUP BY ALL HAVING count(DISTINCT id) >= 5)")
        parts.append(f"r{kept - 1} AS (SELECT * FROM r{kept} r WHERE NOT EXISTS (SELECT 1 FROM g{kept} g WHERE {same}))")
        shown = [f"r.{c}" if c in names else f"NULL AS {c}" for c in IDENTIFYING]
        released.append(f"SELECT {', '.join(shown + _ANSWERS)} FROM r{kept} r JOIN g{kept} g ON {same}")
    return ",\n".join(parts) + "\n" + "\nUNION ALL ".join(released)


PUBLIC_USE_MICRODATA_SQL = _public_use_sql()
