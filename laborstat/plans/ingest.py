"""Ingesting delivered extract files: typed parse, quarantine and merge into the responses.

Extract lines carry corrections: a record whose (id, anio, mes) already
exists replaces the stored row, and the latest delivery wins. The response
table is stored as Parquet partitioned by round (anio, mes), so a merge reads
and rewrites only the rounds its records touch.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from laborstat.schema import SURVEY_COLUMN_NAMES, SURVEY_COLUMNS, SURVEY_DDL_INT_ID, SURVEY_SCHEMA
from laborstat.sources.delimited import read_survey_tsv, read_survey_tsv_ddl
from laborstat.sources.extract import parse_extract_lines
from laborstat.sources.tables import unsorted_writes, written_table

KEY = ("id", "anio", "mes")
PARTITION = ("anio", "mes")
ARRIVAL = ("received_at", "file_name", "line_no")


def typed_extract_records(lines: DataFrame) -> DataFrame:
    """The 17 typed survey columns of every record line, bad fields NULL."""
    return parse_extract_lines(lines).select(*SURVEY_COLUMN_NAMES)


def quarantine_extract_lines(lines: DataFrame) -> DataFrame:
    """Record lines with the wrong number of fields or an unparsable field, with the reason."""
    parsed = parse_extract_lines(lines.withColumn("__line", F.col("line")), keep=("file_name", "line_no", "received_at", "__line"))
    return parsed.where(F.col("quality") != "good").select(
        "file_name", "line_no", "received_at", F.col("__line").alias("line"), F.col("quality").alias("reason")
    )


_DOUBLE_RE = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _typed_field_sql(i: int, name: str, typ: str, id_type: str) -> str:
    f = f"f[{i + 1}]"
    if typ == "string":
        return f"nullif({f}, '') AS {name}"
    if typ == "double":
        return f"CASE WHEN regexp_full_match({f}, '{_DOUBLE_RE}') THEN TRY_CAST({f} AS DOUBLE) END AS {name}"
    if name == "id" and id_type == "decimal":
        return f"CASE WHEN regexp_full_match({f}, '-?[0-9]{{1,26}}') THEN TRY_CAST({f} AS DECIMAL(26,0)) END AS {name}"
    return f"CASE WHEN regexp_full_match({f}, '-?[0-9]+') THEN TRY_CAST({f} AS INTEGER) END AS {name}"


def _parsed_lines_sql(id_type: str = "decimal") -> str:
    """Record lines split on tab, typed, with the line's quality, as a CTE named `parsed`."""
    header = " || chr(9) || ".join(f"'{n}'" for n in SURVEY_COLUMN_NAMES)
    fields = ",\n    ".join(_typed_field_sql(i, n, t, id_type) for i, (n, t) in enumerate(SURVEY_COLUMNS))
    return f"""
WITH l AS (
  SELECT *, string_split(line, chr(9)) AS f FROM survey_extract_lines
  WHERE line <> '' AND line <> {header}
),
parsed AS (
  SELECT file_name, line_no, received_at, line,
    {fields},
    CASE WHEN len(f) <> 17 THEN 'field_count'
         WHEN (f[1] <> '' AND NOT regexp_full_match(f[1], '-?[0-9]{{1,26}}'))
           OR list_bool_or([x <> '' AND (TRY_CAST(x AS INTEGER) IS NULL OR NOT regexp_full_match(x, '-?[0-9]+'))
                            FOR x IN [f[2], f[3], f[4], f[5], f[8], f[12]]])
           OR (f[17] <> '' AND NOT regexp_full_match(f[17], '{_DOUBLE_RE}'))
         THEN 'bad_value' ELSE 'good' END AS quality
  FROM l
)"""


_SURVEY_LIST = ", ".join(SURVEY_COLUMN_NAMES)

QUARANTINE_EXTRACT_LINES_SQL = (
    _parsed_lines_sql()
    + "\nSELECT file_name, line_no, received_at, line, quality AS reason FROM parsed WHERE quality <> 'good'"
)

# Typed records of every record line, as the delivered-file reader returns them.
EXTRACT_RECORDS_SQL = _parsed_lines_sql() + f"\nSELECT {_SURVEY_LIST} FROM parsed"

# The same with the id read as a 32-bit integer.
EXTRACT_RECORDS_INT_ID_SQL = _parsed_lines_sql("int") + f"\nSELECT {_SURVEY_LIST} FROM parsed"

# Typed records with their source file and line.
EXTRACT_RECORDS_WITH_SOURCE_SQL = _parsed_lines_sql() + f"\nSELECT file_name, line_no, {_SURVEY_LIST} FROM parsed"

# Distinct ids per round among records with a full key.
PERIOD_COUNTS_SQL = (
    _parsed_lines_sql()
    + """
SELECT anio, mes, count(DISTINCT id) AS n FROM parsed
WHERE id IS NOT NULL AND anio IS NOT NULL AND mes IS NOT NULL GROUP BY anio, mes"""
)

# The latest clean record of each key, as a CTE named `win`.
LATEST_RECORDS_CTE = (
    _parsed_lines_sql()
    + """,
win AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id, anio, mes
                                 ORDER BY received_at DESC, file_name DESC, line_no DESC) AS rn
    FROM parsed WHERE quality = 'good' AND id IS NOT NULL AND anio IS NOT NULL AND mes IS NOT NULL
  ) WHERE rn = 1
)"""
)

# Responses after merging the latest clean record of each key.
MERGED_RESPONSES_SQL = (
    LATEST_RECORDS_CTE
    + f"""
SELECT {_SURVEY_LIST} FROM survey_responses r
WHERE NOT EXISTS (SELECT 1 FROM win w WHERE w.id = r.id AND w.anio = r.anio AND w.mes = r.mes)
UNION ALL
SELECT {_SURVEY_LIST} FROM win"""
)


def latest_records(records: DataFrame) -> DataFrame:
    """One winning record per (id, anio, mes): latest received_at, then file_name, then line_no.

    An aggregate rather than a window: the maximum of (arrival order,
    record) is combined map-side, so a key sent many times costs no more
    than any other. (file_name, line_no) is unique, so the order has no ties.
    """
    payload = [F.col(c) for c in SURVEY_COLUMN_NAMES if c not in KEY]
    latest = F.max(F.struct(*[F.col(c) for c in ARRIVAL], *payload)).alias("__rec")
    return records.groupBy(*KEY).agg(latest).select(
        *[F.col(c) if c in KEY else F.col(f"__rec.{c}").alias(c) for c in SURVEY_COLUMN_NAMES]
    )


def mergeable_records(lines: DataFrame) -> DataFrame:
    """Clean records (17 fields, every field parses) with a full (id, anio, mes) key."""
    parsed = parse_extract_lines(lines)
    ok = F.col("quality") == "good"
    for k in KEY:
        ok = ok & F.col(k).isNotNull()
    return parsed.where(ok)


def write_response_table(df: DataFrame, path: str) -> None:
    """Stores responses as Parquet partitioned by round (anio, mes).

    Each task writes its own rows, one file per round, so no response is moved.
    """
    with unsorted_writes(df.sparkSession):
        df.select(*SURVEY_COLUMN_NAMES).write.mode("error").partitionBy(*PARTITION).parquet(path)


def read_response_table(spark: SparkSession, path: str) -> DataFrame:
    """The stored responses in survey column order."""
    return spark.read.schema(SURVEY_SCHEMA).parquet(path).select(*SURVEY_COLUMN_NAMES)


def records_by_round(records: DataFrame) -> dict[tuple[int, int], int]:
    """How many records each round (anio, mes) has.

    The rounds are the partitions of the response table, so there are few.
    """
    return {(year, month): n for year, month, n in records.groupBy(*PARTITION).count().collect()}


def in_rounds(records: DataFrame | Iterable[tuple[int, int]]) -> Column:
    """A filter for the rounds (anio, mes) that occur in `records`, as plain values.

    Where the rounds are known already, they can be given instead of the records.
    """
    rounds = records_by_round(records) if isinstance(records, DataFrame) else records
    months: dict[int, list[int]] = {}
    for year, month in rounds:
        months.setdefault(year, []).append(month)
    found = F.lit(False)
    for year in sorted(months):
        found = found | ((F.col("anio") == year) & F.col("mes").isin(sorted(months[year])))
    return found


def merge_extract_into_responses(spark: SparkSession, table_path: str, lines: DataFrame) -> DataFrame:
    """Merges the latest clean extract record of each key into the stored responses.

    Rows of a key with a winning record are replaced by that one record; new
    keys are added; every other row stays, repeats and NULL keys included.
    Running it again with the same lines finds nothing to change and writes no response.
    """
    winners = written_table(latest_records(mergeable_records(lines)), "winners")
    replace_responses(spark, table_path, winners)
    return read_response_table(spark, table_path)


def replace_responses(spark: SparkSession, table_path: str, winners: DataFrame) -> DataFrame:
    """Puts one stored record per key in the place of all stored responses with that key; returns what changed.

    The result has the 17 columns of each record removed (`change` -1) or added (1).
    Only the rounds with a change are rewritten (dynamic partition overwrite). Spark
    puts the new files in place after the last task, so the overwrite can read the
    rounds that it replaces. Responses without a new record go from file to file;
    only those that may have one are shuffled, once, and kept in the shared folder.
    """
    stored = read_response_table(spark, table_path)
    counts = records_by_round(winners)
    split = split_by_key(stored.where(in_rounds(counts)), winners, sum(counts.values()))
    compared = written_table(compared_responses(split.where("listed").drop("listed"), winners), "compared")
    changes = compared.where("change <> 0")
    changed_rounds = records_by_round(changes)
    if changed_rounds:
        settled = compared.where("change >= 0").drop("change")
        with unsorted_writes(spark):
            (
                split.where("not listed")
                .drop("listed")
                .unionByName(settled)
                .where(in_rounds(changed_rounds))
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy(*PARTITION)
                .parquet(table_path)
            )
    return changes


def split_by_key(responses: DataFrame, winners: DataFrame, n_winners: int | None = None) -> DataFrame:
    """The responses with `listed`: false only if no winner has their key.

    Each winner's key sets one bit of a table of at most 32 MB, at least 16 bits per
    key up to 16 million keys. The table is broadcast, so no response is moved. Some
    keys share a bit with a winner's: `listed` responses still have to be compared.
    The table is stored, so that using the result again does not read the winners again.
    They are counted if `n_winners` is not given.
    """
    n_winners = winners.count() if n_winners is None else n_winners
    words = 2 ** min(22, max(6, (n_winners // 4).bit_length()))
    bit = f"pmod(xxhash64({', '.join(KEY)}), {words * 64}L)"
    pages = (
        winners.sparkSession.range(words)
        .selectExpr("id AS word", "0L AS bits")
        .unionByName(winners.selectExpr(f"{bit} div 64 AS word", f"shiftleft(1L, int({bit} % 64)) AS bits"))
        .groupBy("word")
        .agg(F.bit_or("bits").alias("bits"))
        .groupBy(F.expr("word div 64").alias("page"))
        .agg(F.expr("sort_array(collect_list(struct(word, bits))).bits").alias("words"))
    )
    pages = written_table(pages, "key-bits")
    full_key = " AND ".join(f"{k} IS NOT NULL" for k in KEY)
    is_set = f"getbit(words[int({bit} div 64 % 64)], int({bit} % 64)) = 1"
    return responses.join(F.broadcast(pages), F.expr(f"page = {bit} div 4096"), "left").select(
        *SURVEY_COLUMN_NAMES, F.expr(f"{full_key} AND {is_set}").alias("listed")
    )


def compared_responses(responses: DataFrame, winners: DataFrame) -> DataFrame:
    """The responses and the winners with `change`: -1 replaced by a winner, 0 stays, 1 added.

    A key whose only response equals its winner stays. The rows are grouped by key
    first, so that the compared records are built after the shuffle and not moved twice.
    """
    both = responses.select(*SURVEY_COLUMN_NAMES, F.lit(False).alias("new")).unionByName(
        winners.select(*SURVEY_COLUMN_NAMES, F.lit(True).alias("new"))
    )
    both = both.repartition(*KEY)
    of_key = Window.partitionBy(*KEY)
    record = F.struct(*[c for c in SURVEY_COLUMN_NAMES if c not in KEY])
    replaced = F.max("new").over(of_key)
    equal = (F.count(F.lit(1)).over(of_key) == 2) & (F.min(record).over(of_key) == F.max(record).over(of_key))
    return (
        both.select("*", replaced.alias("replaced"), (replaced & equal).alias("same"))
        .where("NOT (new AND same)")
        .select(*SURVEY_COLUMN_NAMES, F.expr("CASE WHEN new THEN 1 WHEN replaced AND NOT same THEN -1 ELSE 0 END AS change"))
    )


def revise_responses(spark: SparkSession, table_path: str, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Takes delivered lines into the stored responses; returns the report and the quarantined lines.

    The report has, per province and year, the number of responses and their
    labour income before and after. The stored table is counted once, before the
    update; what comes after follows from the changed records alone. Running
    again with the same lines finds no changed record and writes no response.
    """
    parsed = parse_extract_lines(lines.withColumn("__line", F.col("line")), keep=(*ARRIVAL, "__line"))
    # The text of clean lines is not needed again, so it is not stored.
    parsed = written_table(parsed.withColumn("__line", F.expr("CASE WHEN quality <> 'good' THEN __line END")), "parsed-lines")
    quarantined = written_table(
        parsed.where("quality <> 'good'").select(*ARRIVAL, F.col("__line").alias("line"), F.col("quality").alias("reason")),
        "quarantine",
    )
    has_key = "id is not null and anio is not null and mes is not null"
    winners = written_table(latest_records(parsed.where("quality = 'good'").where(has_key)), "winners")
    stored = read_response_table(spark, table_path)

    def totals(rows: DataFrame, weight: str) -> DataFrame:
        income = F.col("ingreso_laboral").cast("long")
        return rows.groupBy("provincia", "anio").agg(
            F.sum(F.expr(weight)).alias("n"),
            F.sum(income * F.expr(weight)).alias("income"),
            F.sum(F.when(income.isNotNull(), F.expr(weight)).otherwise(0)).alias("earners"),
        )

    before = written_table(totals(stored, "1L"), "totals-before")
    moved = totals(replace_responses(spark, table_path, winners), "change")
    none = F.lit(0).cast("long")
    either = before.select("*", F.lit("before").alias("part")).unionByName(moved.select("*", F.lit("moved").alias("part")))
    of_before = F.col("part") == "before"
    report = (
        either.groupBy("provincia", "anio")
        .agg(
            F.sum(F.when(of_before, F.col("n")).otherwise(none)).alias("n_before"),
            F.sum("n").alias("n_after"),
            F.sum(F.when(of_before, F.col("income"))).alias("income_before"),
            F.sum("income").alias("income_after"),
            F.sum("earners").alias("earners"),
        )
        .withColumn("income_after", F.when(F.col("earners") > 0, F.col("income_after")))
        .drop("earners")
    )
    return report, quarantined


# Responses and labour income per province and year before and after the merge.
DELIVERY_REVISION_REPORT_SQL = f"""
WITH before AS (
  SELECT provincia, anio, count(*) AS n, sum(ingreso_laboral) AS income FROM survey_responses GROUP BY ALL
),
after AS (
  SELECT provincia, anio, count(*) AS n, sum(ingreso_laboral) AS income FROM ({MERGED_RESPONSES_SQL}) GROUP BY ALL
)
SELECT coalesce(b.provincia, a.provincia) AS provincia, coalesce(b.anio, a.anio) AS anio, coalesce(b.n, 0) AS n_before,
       coalesce(a.n, 0) AS n_after, b.income AS income_before, a.income AS income_after
FROM before b FULL JOIN after a ON a.provincia IS NOT DISTINCT FROM b.provincia AND a.anio IS NOT DISTINCT FROM b.anio"""


def ingest_survey_files(spark: SparkSession, tsv_path: str, table_path: str, id_type: str = "decimal") -> DataFrame:
    """Reads delivered tab-delimited files with the declared schema and stores the typed records.

    Returns the stored table. `id_type="int"` uses the DDL schema that
    declares the id as INT.
    """
    if id_type == "int":
        records = read_survey_tsv_ddl(spark, tsv_path, SURVEY_DDL_INT_ID)
    else:
        records = read_survey_tsv(spark, tsv_path)
    records.write.mode("error").parquet(table_path)
    return spark.read.parquet(table_path)
