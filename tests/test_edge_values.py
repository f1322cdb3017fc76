"""Hand-made inputs with hand-written results. All rows are made up for these tests."""

import glob

from pyspark.sql import functions as F

from laborstat.functions import percent_half_up, strip_blanks
from laborstat.operators import crosstab, extreme_values, histogram
from laborstat.plans import income, ingest, labour
from laborstat.schema import EXTRACT_HEADER, SURVEY_SCHEMA
from laborstat.sources.delimited import read_survey_tsv
from laborstat.sources.extract import parse_extract_lines


def line(id_="1", weight="2.5", anio="2019", mes="3"):
    return "\t".join([id_, anio, mes, *[""] * 13, weight])


def test_reader_keeps_every_line_and_refuses_bad_numbers(spark, tmp_path):
    bad = ["1.5", "1E3"], ["NaN", "2.5d", " 2.5"]
    lines = [EXTRACT_HEADER, line(), "\t" * 5, "   ", *[line(id_=i) for i in bad[0]], *[line(weight=w) for w in bad[1]]]
    (tmp_path / "survey.tsv").write_text("\n".join(lines) + "\n\n")
    rows = read_survey_tsv(spark, str(tmp_path)).collect()
    weights = [r.factor_expansion for r in rows if r.anio and r.id]
    assert len(rows) == len(lines) - 1
    assert len(weights) == 4 and [w for w in weights if w is not None] == [2.5]
    assert [r.factor_expansion for r in rows if r.anio and r.id is None] == [2.5, 2.5]
    assert sum(r.anio is None for r in rows) == 2


def test_carriage_return_after_the_weight_is_a_bad_value(spark):
    df = spark.createDataFrame([(line(),), (line() + "\r",)], "line string")
    assert [r.quality for r in parse_extract_lines(df).collect()] == ["good", "bad_value"]


def test_negative_percentages_round_away_from_zero(spark):
    df = spark.createDataFrame([(-1, 8), (-1, 3), (-2, 3), (1, 8), (1, -8), (0, 5), (1, 0)], "a int, b int")
    got = [r[0] for r in df.select(percent_half_up("a", "b")).collect()]
    assert got == [-12.5, -33.33, -66.67, 12.5, -12.5, 0.0, None]


def test_earthquake_share_of_negative_income(spark):
    rows = [(8, 2016, -1), (8, 2017, 9)]
    df = spark.createDataFrame(rows, "provincia int, anio int, ingreso_laboral int")
    assert {r.pct for r in income.earthquake_income_share(df).collect() if r.income == -1} == {-12.5}


def test_unclassified_sector_is_not_employed_in_a_known_one(spark):
    sectors = ["1 - Formal", "2 - Informal", "4 - Sin clasificar", None]
    df = spark.createDataFrame([("Azuay", 2019, s) for s in sectors], "provincias string, anio int, sectorizacion string")
    row = labour.informality_rate_by_province_year(df).first()
    assert (row.n_employed, row.n_informal, row.rate) == (2, 1, 50.0)


def test_large_whole_numbers_stay_exact_beside_nulls(spark):
    df = spark.createDataFrame([(2**60 + 1,), (2**60 + 3,), (None,)], "v long")
    assert [tuple(r) for r in extreme_values(df, "v", 5).collect()] == [(2**60 + 3, 1), (2**60 + 1, 1)]


def test_fractional_values_fall_into_the_bins_that_show_them(spark):
    df = spark.createDataFrame([(0.3,)], "v double")
    for closed in ("both", "left"):
        hits = [(r.lo, r.hi) for r in histogram(df, "v", 0, 1, 10, closed).collect() if r.n]
        assert hits and all(lo <= 0.3 <= hi for lo, hi in hits)


def test_crosstab_finds_its_values_and_names_them_safely(spark):
    df = spark.createDataFrame([("x", "a.b"), ("x", None), ("y", "c")], "r string, c string")
    found = crosstab(df, "r", "c", prefix="c_")
    assert found.columns == ["r", "c_a_b", "c_c", "c_null"]
    assert sorted(map(tuple, found.collect())) == [("x", 1, None, 1), ("y", None, 1, None)]


def test_no_break_spaces_are_stripped(spark):
    assert spark.range(1).select(strip_blanks(F.lit(" Quito "))).first()[0] == "Quito"


def test_merge_reads_only_the_rounds_it_touches(spark, tmp_path):
    rounds = [(2018, 3), (2018, 6), (2019, 3)]
    base = spark.createDataFrame(rounds, "anio int, mes int")
    empty = [F.lit(None).cast(f.dataType).alias(f.name) for f in SURVEY_SCHEMA if f.name not in ("anio", "mes")]
    path = str(tmp_path / "table")
    ingest.write_response_table(base.select("*", *empty), path)
    records = spark.createDataFrame([(2018, 6)], "anio int, mes int")
    read = ingest.read_response_table(spark, path).where(ingest.in_rounds(records))
    assert read.count() == 1
    assert all("anio=2018/mes=6" in f for f in (r[0] for r in read.select(F.input_file_name()).collect()))
    plan = read._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(anio" in plan or "PartitionFilters: [(anio" in plan
    assert len(glob.glob(f"{path}/anio=*/mes=*")) == 3
