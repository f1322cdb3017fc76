"""Validation rules, significance of income changes and the public file on small made-up responses."""

from decimal import Decimal

import pytest

from laborstat import queries
from laborstat.plans.income import INCOME_CHANGE_SIGNIFICANCE_SQL, income_change_significance
from laborstat.plans.release import IDENTIFYING, PUBLIC_USE_MICRODATA_SQL, public_use_microdata
from laborstat.plans import validation
from laborstat.plans.validation import RULES, SURVEY_VALIDATION_REPORT_SQL, rule_breaches, survey_validation_report
from laborstat.schema import SURVEY_COLUMN_NAMES, SURVEY_SCHEMA
from oracle import assert_same_rows


@pytest.fixture
def responses(spark):
    def make(rows):
        full = [[Decimal(r["id"]) if c == "id" and r.get("id") is not None else r.get(c) for c in SURVEY_COLUMN_NAMES] for r in rows]
        return spark.createDataFrame(full, SURVEY_SCHEMA)

    return make


def person(id, anio=2019, mes=3, **more):
    return {"id": id, "anio": anio, "mes": mes, **more}


@pytest.mark.parametrize(
    "job,sql",
    [
        ("survey_validation_report", SURVEY_VALIDATION_REPORT_SQL),
        ("income_change_significance", INCOME_CHANGE_SIGNIFICANCE_SQL),
        ("public_use_microdata", PUBLIC_USE_MICRODATA_SQL),
    ],
)
def test_small_tables_match_sql(spark, sf0001, job, sql):
    assert_same_rows(getattr(queries, job)(spark, sf0001), sql, sf0001)


def test_each_rule_counts_its_rows(responses):
    rows = [
        person(1, 2018, 3, edad=40, genero="1 - a"),
        person(1, 2018, 3, edad=40, genero="1 - a"),
        person(1, 2019, 3, edad=39, genero="2 - b"),
        person(1, 2019, 6, edad=None, genero=None),
        person(2, 2014, None, edad=14, provincia=1, canton=201),
        person(3, 2019, 13, condicion_actividad="7 - x", ingreso_laboral=1),
        person(3, 2019, 13, condicion_actividad="7 - x", ingreso_laboral=None),
        person(None, edad=50),
        person(None, edad=50),
        person(None, edad=30),
    ]
    counts = dict(map(tuple, survey_validation_report(responses(rows)).collect()))
    assert counts == {
        "repeated": 4, "conflicting": 2, "period": 3, "age": 1, "canton": 1, "unemployed_income": 1,
        "gender_changed": 3, "age_fell": 1,
    }


def test_records_that_break_no_rule_are_not_stored_for_comparison(responses, monkeypatch):
    stored = {}

    def keep(df, purpose):
        stored[purpose] = df
        return df

    monkeypatch.setattr(validation, "written_table", keep)
    rows = [person(i, edad=30 + i) for i in range(20)] + [person(1, 2018, edad=90)]
    assert [(r.rule, r.id) for r in rule_breaches(responses(rows)).collect()] == [("age_fell", 1)]
    assert stored["survey-records"].count() == 1


def test_no_responses(responses):
    none = responses([])
    assert dict(map(tuple, survey_validation_report(none).collect())) == dict.fromkeys(RULES, 0)
    assert income_change_significance(none).isEmpty()
    released, withheld = public_use_microdata(none)
    assert released.isEmpty() and withheld == 0


def test_persons_who_earn_the_same_more_each_year_leave_no_doubt(responses):
    def earner(id, anio, income, weight=2.0):
        return person(id, anio, provincia=None, ingreso_laboral=income, factor_expansion=weight)

    rows = [earner(i, year, 100 * i + year) for i in range(1, 4) for year in (2017, 2018)]
    rows += [earner(1, 2019, 50), earner(None, 2020, 10), earner(None, 2020, 30), earner(5, 2021, 999999)]
    (row,) = income_change_significance(responses(rows)).collect()
    assert row[:2] == (None, 2018) and row.change == pytest.approx(1) and row.std_error < 1e-9 and row.significant


def test_public_file_hides_what_fewer_than_five_share(responses):
    same = {"genero": "1 - a", "provincia": 1, "edad": 34, "nivel_de_instruccion": "05", "etnia": None}
    rows = [person(i, canton=101, **same) for i in range(5)] + [person(i, canton=102, **same) for i in range(10, 14)]
    rows += [person(14, canton=103, **same), person(14, 2018, canton=103, **same), person(None, 2018, canton=103, **same)]
    released, withheld = public_use_microdata(responses(rows))
    seen = sorted((r[: len(IDENTIFYING)] for r in released.collect()), key=repr)
    shown = (2019, "1 - a", 1, 30, "05", None)
    assert seen == [(*shown, 101)] * 5 + [(*shown, None)] * 5 and withheld == 2
