"""End-to-end reports: every result set is published and present in the long table."""

import os

import pytest

from laborstat import queries
from laborstat.plans import reports


@pytest.mark.parametrize(
    "job,results",
    [
        ("milestone_frequencies_report", {"column_profile", "occupation_counts", "top_occupations_by_city"}),
        ("milestone_outlier_report", {"income_histogram", "age_histogram", "spot_checks", "outlier_study"}),
        ("milestone_income_report", {"earthquake_income_share", "threshold_rates_2019", "scope_income"}),
        ("milestone_crosstab_report", {"occupation_by_city", "occupation_by_key_age", "province_income"}),
    ],
)
def test_report_holds_its_result_sets(spark, sf001, job, results):
    out = getattr(queries, job)(spark, sf001)
    assert out.columns == list(reports.LONG_COLUMNS)
    present = {r["result"] for r in out.select("result").distinct().collect()}
    assert results <= present


def test_report_numbers_match_the_single_analyses(spark, sf001):
    out = queries.milestone_outlier_report(spark, sf001)
    bins = {r["grp"]: r["value"] for r in out.where("result = 'age_histogram'").collect()}
    single = {str(r["bin"]): float(r["n"]) for r in queries.age_histogram(spark, sf001).collect()}
    assert bins == single


def test_reports_publish_views(spark, sf001):
    from oracle import rows_of

    queries.milestone_income_report(spark, sf001)
    assert spark.table("income_basket_rate_2019").count() == 1
    for view, job in (
        ("income_basket_rate_2019", queries.basket_rate_2019),
        ("income_minimum_wage_rate_2019", queries.minimum_wage_rate_2019),
        ("income_mean_income_by_scope", queries.mean_income_by_scope),
        ("income_income_share_by_scope", queries.income_share_by_scope),
    ):
        a = sorted(map(repr, rows_of(spark.table(view).toPandas())))
        b = sorted(map(repr, rows_of(job(spark, sf001).toPandas())))
        assert a == b, view


def test_frequency_report_numbers(spark):
    from pyspark.sql import functions as F

    from laborstat.schema import SURVEY_SCHEMA

    # made-up responses: two of occupation 01 aged 30, one of 09 aged 70, one without an occupation
    rows = spark.createDataFrame(
        [("01 - a", 30, 1), ("01 - a", 30, 1), ("09 - b", 70, 2), (None, 30, 1)],
        "grupo_ocupacion string, edad int, provincia int",
    )
    others = [F.lit(None).cast(f.dataType).alias(f.name) for f in SURVEY_SCHEMA if f.name not in rows.columns]
    found = reports.frequencies_report(rows.select("*", *others).select(SURVEY_SCHEMA.names)).collect()
    numbers = {(r["result"], r["grp"], r["item"]): r["value"] for r in found}
    assert numbers["occupation_counts", None, "01"] == 2 and numbers["occupation_counts", None, None] == 1
    assert round(numbers["selected_occupation_share", None, "09"], 2) == 33.33
    assert numbers["most_common_ages", "1", "30"] == 2
    assert numbers["top_occupations_by_province", "2", "09"] == 1


def test_crosstab_report_views_equal_single_pivots(spark, sf001):
    from oracle import rows_of

    queries.milestone_crosstab_report(spark, sf001)
    for view, job in (
        ("crosstab_income_by_province_year", queries.income_by_province_year),
        ("crosstab_income_by_province_occupation", queries.income_by_province_occupation),
        ("crosstab_mean_income_by_province", queries.mean_income_by_province),
        ("crosstab_occupation_by_city", queries.occupation_by_city),
    ):
        a = sorted(map(repr, rows_of(spark.sql(f"SELECT * FROM {view}").toPandas())))
        b = sorted(map(repr, rows_of(job(spark, sf001).toPandas())))
        assert a == b, view


def test_outlier_report_bounds_view_equals_the_bounds_report(spark, sf001):
    queries.milestone_outlier_report(spark, sf001)
    got = {r["measure"]: r for r in spark.table("outliers_sigma_bounds").collect()}
    want = {r["measure"]: r for r in queries.sigma_bounds_report(spark, sf001).collect()}
    assert got.keys() == want.keys()
    for m in want:
        for col in ("n", "mean", "stddev", "lower", "upper"):
            assert abs(got[m][col] - want[m][col]) <= 1e-9 * max(1.0, abs(want[m][col])), (m, col)


def test_final_report_parses_the_survey_text_once(spark, tmp_path):
    from laborstat.schema import SURVEY_COLUMN_NAMES

    def line(**values):
        return "\t".join(values.get(c, "") for c in SURVEY_COLUMN_NAMES)

    # Made-up responses: one comes twice, some lack a province, an income or everything, one has a bad income.
    first = line(id="7", anio="2019", provincia="1", canton="101", ingreso_laboral="100", grupo_ocupacion="01 - a")
    second = line(id="8", anio="2019", provincia="1", canton="101", ingreso_laboral="400")
    bad = line(anio="2018", provincia="1", canton="101", ingreso_laboral="x", grupo_ocupacion="01 - a")
    unknown = line(id="9", anio="2019", canton="101", ingreso_laboral="5")
    lines = ["\t".join(SURVEY_COLUMN_NAMES), first, first, second, bad, unknown, "", line()]
    for name, text in {"survey": lines, "provinces": ["idProv,ProvinciaS", "1,Azuay "], "cantons": ["idCanton,Cantones", "101,Cuenca"]}.items():
        (tmp_path / name).write_text("\n".join(text) + "\n", encoding="ISO-8859-1")
    paths = [str(tmp_path / name) for name in ("survey", "provinces", "cantons")]
    report = reports.final_notebook_report(spark, *paths, catalog_table="provinces_of_once", prefix="once_")
    os.remove(paths[0])

    assert [(r.provincias, r.occ_01, r.occ_02, r.occ_null) for r in report.collect()] == [("Azuay", 100.0, None, 400.0)]
    found = {name: sorted(map(tuple, spark.table(f"once_{name}").collect()), key=repr) for name in reports.FINAL_RESULT_SETS}
    assert found["occupation_share"] == [("01", 3, 75.0)]
    assert found["missing_occupation_by_year"] == [(2019, 2, 66.67), (None, 1, 33.33)]
    assert all(found[name] for name in reports.FINAL_RESULT_SETS if name != "basket_split_by_city")
