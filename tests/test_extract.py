"""Delivered files, extract lines, merge and streams, checked against independent readings."""

import os

from pyspark.sql import functions as F

from laborstat.plans import ingest
from laborstat.schema import EXTRACT_HEADER, SURVEY_COLUMN_NAMES, SURVEY_DDL_INT_ID
from laborstat.sources import tables
from laborstat.sources.delimited import read_province_codes, read_survey_tsv, read_survey_tsv_ddl
from laborstat.sources.extract import is_record_line, parse_extract_lines
from laborstat.streaming import ingest_extract_stream, period_count_stream, period_counts, read_period_counts
from oracle import assert_same_rows, rows_of


def _write_delivered_files(lines, folder):
    records = lines.where(is_record_line(F.col("line"))).select("file_name", "line_no", "line")
    headers = lines.select("file_name").distinct().select(
        "file_name", F.lit(0).cast("long").alias("line_no"), F.lit(EXTRACT_HEADER).alias("line")
    )
    (
        records.unionByName(headers)
        .repartition("file_name")
        .sortWithinPartitions("file_name", "line_no")
        .select("file_name", "line")
        .write.partitionBy("file_name")
        .text(folder)
    )


def _same(a, b):
    assert sorted(map(repr, rows_of(a.toPandas()))) == sorted(map(repr, rows_of(b.toPandas())))


def test_file_reader_and_line_parser_agree(spark, sf001, tmp_path):
    lines = tables.extract_lines(spark, sf001)
    _write_delivered_files(lines, str(tmp_path / "files"))
    from_files = read_survey_tsv(spark, str(tmp_path / "files"))
    from_lines = parse_extract_lines(lines).select(*SURVEY_COLUMN_NAMES)
    assert from_files.columns == SURVEY_COLUMN_NAMES
    _same(from_files, from_lines)
    assert_same_rows(from_files, ingest.EXTRACT_RECORDS_SQL, sf001)


def test_int_id_reader_nulls_long_ids(spark, sf001, tmp_path):
    lines = tables.extract_lines(spark, sf001)
    _write_delivered_files(lines, str(tmp_path / "files"))
    got = read_survey_tsv_ddl(spark, str(tmp_path / "files"), SURVEY_DDL_INT_ID)
    assert dict(got.dtypes)["id"] == "int"
    assert_same_rows(got, ingest.EXTRACT_RECORDS_INT_ID_SQL, sf001)


def test_bad_fields_are_null_and_rows_stay(spark, tmp_path):
    # Made-up file for the test: one clean record and one with a fractional age and an oversized income.
    path = tmp_path / "bad.tsv"
    good = ["7", "2019", "3", "1", "101", "u", "g", "30", "m", "n", "e", "400", "c", "s", "01 - x", "r", "2.5"]
    bad = list(good)
    bad[7] = "1.5"
    bad[11] = "9" * 26
    path.write_text(EXTRACT_HEADER + "\n" + "\t".join(good) + "\n" + "\t".join(bad) + "\n")
    rows = read_survey_tsv(spark, str(path)).orderBy(F.col("edad").asc_nulls_last()).collect()
    assert len(rows) == 2
    assert rows[0]["edad"] == 30 and rows[0]["ingreso_laboral"] == 400
    assert rows[1]["edad"] is None and rows[1]["ingreso_laboral"] is None and rows[1]["anio"] == 2019


def test_latin1_code_list(spark, tmp_path):
    path = tmp_path / "provinces.csv"
    path.write_bytes("idProv,ProvinciaS\n03,Cañar\n01,Azuay \n".encode("iso-8859-1"))
    rows = sorted(tuple(r) for r in read_province_codes(spark, str(path)).collect())
    assert rows == [(1, "Azuay "), (3, "Cañar")]


def test_quarantine_reasons(spark):
    header = EXTRACT_HEADER
    fields = ["7", "2019", "3", "1", "101", "u", "g", "30", "m", "n", "e", "400", "c", "s", "01 - x", "r", "2.5"]
    # Made-up lines for the test: one clean, one short, one with a fractional age, one header, one empty.
    rows = [
        ("f", 1, header),
        ("f", 2, "\t".join(fields)),
        ("f", 3, "\t".join(fields[:16])),
        ("f", 4, "\t".join(fields[:7] + ["1.5"] + fields[8:])),
        ("f", 5, ""),
    ]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string").withColumn(
        "received_at", F.current_timestamp()
    )
    got = {r["line_no"]: r["reason"] for r in ingest.quarantine_extract_lines(lines).collect()}
    assert got == {3: "field_count", 4: "bad_value"}


def test_merge_replaces_adds_and_repeats_without_change(spark, sf0001, tmp_path):
    table = str(tmp_path / "responses")
    ingest.write_response_table(tables.survey_responses(spark, sf0001), table)
    lines = tables.extract_lines(spark, sf0001)
    first = ingest.merge_extract_into_responses(spark, table, lines)
    assert_same_rows(first, ingest.MERGED_RESPONSES_SQL, sf0001)
    before = sorted(map(repr, rows_of(first.toPandas())))
    again = ingest.merge_extract_into_responses(spark, table, lines)
    assert sorted(map(repr, rows_of(again.toPandas()))) == before


def _land(lines, landing, parts):
    files = [r["file_name"] for r in lines.select("file_name", "received_at").distinct().orderBy("received_at", "file_name").collect()]
    size = -(-len(files) // parts)
    for i in range(parts):
        chunk = files[i * size:(i + 1) * size]
        if chunk:
            yield lines.where(F.col("file_name").isin(chunk))


def test_stream_ingest_survives_restarts(spark, sf0001, tmp_path):
    lines = tables.extract_lines(spark, sf0001)
    landing, table, ckpt = str(tmp_path / "landing"), str(tmp_path / "table"), str(tmp_path / "ckpt")
    for part in _land(lines, landing, 3):
        part.write.mode("append").parquet(landing)
        ingest_extract_stream(spark, landing, table, ckpt).awaitTermination()
    ingest_extract_stream(spark, landing, table, ckpt).awaitTermination()
    got = spark.read.parquet(table)
    assert got.groupBy("file_name", "line_no").count().where("count > 1").count() == 0
    assert_same_rows(got, ingest.EXTRACT_RECORDS_WITH_SOURCE_SQL, sf0001)


def test_stream_period_counts_survive_restarts(spark, sf0001, tmp_path):
    lines = tables.extract_lines(spark, sf0001)
    landing, table, ckpt = str(tmp_path / "landing"), str(tmp_path / "table"), str(tmp_path / "ckpt")
    for part in _land(lines, landing, 2):
        part.write.mode("append").parquet(landing)
        period_count_stream(spark, landing, table, ckpt).awaitTermination()
    period_count_stream(spark, landing, table, ckpt).awaitTermination()
    got = read_period_counts(spark, table)
    assert_same_rows(got, ingest.PERIOD_COUNTS_SQL, sf0001)
    _same(got, period_counts(lines))


def test_data_dir_has_the_tables():
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    for name in ("survey_responses", "survey_extract_lines", "province_codes", "canton_codes"):
        assert os.path.exists(os.path.join(data_dir, f"{name}.parquet"))


def test_line_parser_rejects_loose_numbers(spark):
    fields = ["7", "2019", "3", "1", "101", "u", "g", "30", "m", "n", "e", "400", "c", "s", "01 - x", "r", "2.5"]
    # Made-up lines for the test: a fractional id and weights the CSV parser alone would accept.
    variants = {2: ["1.5"] + fields[1:], 3: fields[:16] + ["NaN"], 4: fields[:16] + [" 2.5"], 5: fields}
    rows = [("f", n, "\t".join(v)) for n, v in variants.items()]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    got = {r["line_no"]: (r["quality"], r["id"], r["factor_expansion"]) for r in parse_extract_lines(lines).collect()}
    assert got[2][0] == "bad_value" and got[2][1] is None
    assert got[3][0] == "bad_value" and got[3][2] is None
    assert got[4][0] == "bad_value" and got[4][2] is None
    assert got[5] == ("good", 7, 2.5)


def test_catalog_rejects_invalid_rows_before_insert(spark, tmp_path):
    from laborstat.sources.catalog import load_province_catalog

    # Made-up code list with invalid rows: NULL name, code out of range, long name, repeat.
    rows = [(1, "Azuay "), (1, "Azuay "), (2, None), (0, "Cero"), (100, "Cien"), (3, "X" * 31), (None, "Nada"), (9, "Gran Llanura")]
    provinces = spark.createDataFrame(rows, "idprov int, provincias string")
    out = load_province_catalog(spark, provinces, "test_catalog", str(tmp_path / "catalog"))
    assert sorted(tuple(r) for r in out.collect()) == [("01", "Azuay"), ("09", "Gran Llanura")]
    again = load_province_catalog(spark, provinces, "test_catalog", str(tmp_path / "catalog2"))
    assert again.count() == 2
