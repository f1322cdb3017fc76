"""Corrections to stored and streamed responses. The records are made up for these tests."""

import datetime
import os

from laborstat.plans import ingest
from laborstat.schema import EXTRACT_HEADER, EXTRACT_LINES_SCHEMA, SURVEY_COLUMN_NAMES, SURVEY_COLUMNS
from laborstat.sources import tables
from laborstat.streaming import income_changes, income_total_stream, latest_versions, read_income_totals


def line(id, provincia="1", income="", anio="2019", mes="3"):
    values = {"id": id, "anio": anio, "mes": mes, "provincia": provincia, "ingreso_laboral": income}
    return "\t".join(values.get(c, "") for c in SURVEY_COLUMN_NAMES)


def delivered(spark, lines, day, name=None):
    at = datetime.datetime(2020, 1, day)
    return spark.createDataFrame([(name or f"f{day}", i + 1, at, text) for i, text in enumerate(lines)], EXTRACT_LINES_SCHEMA)


def totals(spark, table):
    return {(r.provincia, r.anio): (r.n, r.income) for r in read_income_totals(spark, table).collect()}


def test_streamed_correction_takes_its_earlier_version_back(spark, tmp_path):
    landing, table, checkpoint = (str(tmp_path / n) for n in ("landing", "table", "checkpoint"))

    def arrive(*args):
        delivered(spark, *args).coalesce(1).write.mode("append").parquet(landing)
        income_total_stream(spark, landing, table, checkpoint).awaitTermination()
        return totals(spark, table)

    assert arrive([EXTRACT_HEADER, "", line("7", "1", "100"), line("8", "2"), line("9", "x", "5")], 5) == {
        (1, 2019): (1, 100),
        (2, 2019): (1, None),
    }
    # Person 7 moves to province 2, twice in one file; the later line counts.
    assert arrive([line("7", "1", "50"), line("7", "2", "30")], 6) == {(2, 2019): (2, 30)}
    # A version older than the current one, and the same file under another name.
    assert arrive([line("7", "3", "1")], 1) == {(2, 2019): (2, 30)}
    assert arrive([line("7", "1", "50"), line("7", "2", "30")], 6, "g6") == {(2, 2019): (2, 30)}
    assert arrive([line("7", "", ""), line("7", "", "", anio="2018")], 7) == {
        (2, 2019): (1, None),
        (None, 2019): (1, None),
        (None, 2018): (1, None),
    }


def test_a_batch_written_twice_counts_once(spark, tmp_path):
    table = str(tmp_path / "table")
    for _ in range(2):
        spark.sql("select 1 provincia, 2019 anio, 2L n, 9L income, 1L earners, 0L batch_id").write.mode("append").parquet(table)
    assert totals(spark, table) == {(1, 2019): (2, 9)}


def test_revision_reports_what_changed_and_a_second_run_changes_nothing(spark, tmp_path):
    table = str(tmp_path / "table")
    stored = [line("7", "1", "100"), line("7", "1", "100"), line("8", "1", "5"), line("9", "2", "1", "2018")]
    ingest.write_response_table(ingest.typed_extract_records(delivered(spark, stored, 1)), table)
    lines = delivered(spark, [line("7", "3", ""), line("8", "1", "5"), line("", "1", "5"), "no record", line("6", "2", "4")], 2)

    report, quarantined = ingest.revise_responses(spark, table, lines)
    assert {tuple(r) for r in report.collect()} == {
        (1, 2019, 3, 1, 205, 5),
        (2, 2018, 1, 1, 1, 1),
        (2, 2019, 0, 1, None, 4),
        (3, 2019, 0, 1, None, None),
    }
    assert [(r.line_no, r.line, r.reason) for r in quarantined.collect()] == [(4, "no record", "field_count")]

    def files():
        return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(table) for f in names}

    before = files()
    again, _ = ingest.revise_responses(spark, table, lines)
    assert all(r.n_before == r.n_after and r.income_before == r.income_after for r in again.collect())
    assert files() == before


def test_revision_stores_the_text_of_bad_lines_only(spark, tmp_path):
    table = str(tmp_path / "table")
    ingest.write_response_table(ingest.typed_extract_records(delivered(spark, [line("7")], 1)), table)
    _, quarantined = ingest.revise_responses(spark, table, delivered(spark, [line("8"), "no record"], 2))
    assert [r.line for r in quarantined.collect()] == ["no record"]
    parsed = spark.read.parquet(f"{tables.shared_folder(spark)}/laborstat/parsed-lines-*")
    assert parsed.where("quality = 'good'").count() > 0 and parsed.where("quality = 'good' AND __line IS NOT NULL").isEmpty()


def test_merge_keeps_other_rows_and_a_second_merge_writes_nothing(spark, tmp_path):
    table = str(tmp_path / "table")
    stored = [line("7", "1", "1"), line("7", "1", "1"), line("8", "2", "2"), line("9", "3"), line("9", "3"), line("", "4"), line("", "4")]
    ingest.write_response_table(ingest.typed_extract_records(delivered(spark, stored, 1)), table)
    lines = delivered(spark, [line("7", "1", "1"), line("8", "2", "2"), line("5", "6", "6", mes="4")], 2)

    def merged():
        rows = ingest.merge_extract_into_responses(spark, table, lines).collect()
        files = {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(table) for f in names}
        return sorted((int(r.id or 0), r.mes, r.provincia, r.ingreso_laboral) for r in rows), files

    rows, files = merged()
    assert [r[:3] for r in rows] == [(0, 3, 4), (0, 3, 4), (5, 4, 6), (7, 3, 1), (8, 3, 2), (9, 3, 3), (9, 3, 3)]
    assert merged() == (rows, files)


def test_responses_without_a_new_record_are_not_shuffled(spark, capsys):
    empty = ", ".join(f"cast(null as {t}) {c}" for c, t in SURVEY_COLUMNS[3:])
    key = "cast(nullif(id, 0) as decimal(26,0)) id, 2019 anio, 3 mes"
    responses = spark.sql(f"select {key}, {empty} from range(20000)")
    winners = responses.where("id % 20 = 1")
    split = ingest.split_by_key(responses, winners)
    assert split.count() == 20000
    listed = {r.id for r in split.where("listed").select("id").collect()}
    assert {r.id for r in winners.select("id").collect()} <= listed and None not in listed
    assert len(listed) < 4000
    split.explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "hashpartitioning(id" not in plan


def test_new_records_are_read_once_for_all_uses_of_a_split(spark, capsys):
    empty = ", ".join(f"cast(null as {t}) {c}" for c, t in SURVEY_COLUMNS[3:])
    responses = spark.sql(f"select cast(id as decimal(26,0)) id, 2019 anio, 3 mes, {empty} from range(100)")
    split = ingest.split_by_key(responses, responses.where("id < 10"))
    split.explain()
    assert "Aggregate" not in capsys.readouterr().out
    assert split.where("listed and id < 10").count() == 10 and split.count() == 100


def test_merge_without_a_clean_record_keeps_the_table(spark, tmp_path):
    table = str(tmp_path / "table")
    ingest.write_response_table(ingest.typed_extract_records(delivered(spark, [line("7", "1"), line("", "2")], 1)), table)
    merged = ingest.merge_extract_into_responses(spark, table, delivered(spark, ["no record", line("", "3")], 2))
    assert sorted((int(r.id or 0), r.provincia) for r in merged.collect()) == [(0, 2), (7, 1)]


def test_revised_table_equals_merged_table(spark, sf0001, tmp_path):
    lines = tables.extract_lines(spark, sf0001)
    for name in ("revised", "merged"):
        ingest.write_response_table(tables.survey_responses(spark, sf0001), str(tmp_path / name))
    ingest.revise_responses(spark, str(tmp_path / "revised"), lines)
    merged = ingest.merge_extract_into_responses(spark, str(tmp_path / "merged"), lines)
    revised = ingest.read_response_table(spark, str(tmp_path / "revised"))
    assert revised.exceptAll(merged).isEmpty() and merged.exceptAll(revised).isEmpty()


def test_a_batch_of_versions_is_compared_with_the_stored_ones_without_python(spark, capsys):
    first = latest_versions(delivered(spark, [line("7", "1", "100"), line("8", "1", "5")], 5)).selectExpr("*", "0L batch_id")
    second = latest_versions(delivered(spark, [line("7", "2", "30"), line("9", "1", "")], 6)).selectExpr("*", "1L batch_id")
    changes = income_changes(first.unionByName(second), 1)
    assert {tuple(r) for r in changes.collect()} == {(1, 2019, 0, -100, -1), (2, 2019, 1, 30, 1)}
    changes.explain()
    plan = capsys.readouterr().out
    assert "Aggregate" in plan and "Pandas" not in plan and "Python" not in plan
