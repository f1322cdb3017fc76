"""Statistics, inequality, transitions, earnings and releases on small made-up responses."""

import unicodedata
from decimal import Decimal

import numpy as np
import pytest

from laborstat.functions import ascii_label, distinct_labels
from laborstat.operators import crosstab
from laborstat.plans import release
from laborstat.plans.crosstabs import OCCUPATION_INDUSTRY_CELLS_SQL, occupation_industry_matrix
from laborstat.plans.cube import groupings, statistics_by_grouping, survey_statistics_cube
from laborstat.plans.earnings import earnings_equation
from laborstat.plans.income import income_inequality_by_province_year
from laborstat.plans.labour import labour_status_transitions
from laborstat.plans.release import clean_survey_release
from laborstat.queries import raw_responses
from laborstat.schema import SURVEY_COLUMN_NAMES, SURVEY_SCHEMA
from laborstat.sources.tables import small_partitions
from oracle import run_sql


@pytest.fixture
def responses(spark):
    def make(rows):
        full = [[Decimal(r["id"]) if c == "id" and r.get("id") is not None else r.get(c) for c in SURVEY_COLUMN_NAMES] for r in rows]
        return spark.createDataFrame(full, SURVEY_SCHEMA)

    return make


def person(id, anio=2019, mes=3, **more):
    return {"id": id, "anio": anio, "mes": mes, **more}


def test_cube_counts_persons_once_and_tells_missing_from_subtotal(responses):
    rows = [
        person(1, provincia=1, canton=101, grupo_ocupacion="01 - a", ingreso_laboral=10),
        person(1, mes=6, provincia=1, canton=102, grupo_ocupacion="01 - a", ingreso_laboral=20),
        person(2, provincia=None, canton=101),
        person(None, provincia=1, canton=101, grupo_ocupacion="01 - a"),
        person(None, provincia=1, canton=101, grupo_ocupacion="01 - a"),
    ]
    out = {(r.grouped_by, r.anio, r.provincia, r.canton, r.ocupacion): r[5:] for r in survey_statistics_cube(responses(rows)).collect()}
    assert {key[0] for key in out} == {",".join(g) for g in groupings()} and len(groupings()) == 12
    assert out["", None, None, None, None] == (5, 2, 30, 15.0)
    assert out["provincia", None, 1, None, None] == (4, 1, 30, 15.0)
    assert out["provincia", None, None, None, None] == (1, 1, None, None)
    assert out["provincia,canton", None, 1, 101, None] == (3, 1, 10, 10.0)
    assert out["anio,provincia,canton,ocupacion", 2019, None, 101, None] == (1, 1, None, None)


def test_cube_multiplies_no_rows_before_persons_are_gathered(responses, capsys):
    statistics_by_grouping(responses([])).explain()
    persons = capsys.readouterr().out.split("Union")[-1].split("collect_list")
    assert len(persons) > 1 and "explode" in persons[0] and not any("explode" in part for part in persons[1:])


def test_cube_groupings_add_up_to_the_total(spark, sf0001):
    out = survey_statistics_cube(raw_responses(spark, sf0001)).groupBy("grouped_by").sum("n", "income").collect()
    assert len({r[1:] for r in out}) == 1


def test_cube_and_matrix_of_no_responses_are_empty(responses):
    assert survey_statistics_cube(responses([])).isEmpty()
    assert occupation_industry_matrix(responses([])).isEmpty()
    assert clean_survey_release(responses([])).isEmpty()


def test_transitions_follow_a_person_over_the_turn_of_the_year(responses):
    full, none = "1 - Empleo pleno", "7 - Desempleo abierto"
    rows = [
        person(1, 2018, 11, condicion_actividad=full),
        person(1, 2019, 2, condicion_actividad=none),
        person(2, 2018, 12, condicion_actividad=full),
        person(2, 2018, 12, condicion_actividad=full),
        person(2, 2019, 1, condicion_actividad=full),
        person(2, 2019, 3, condicion_actividad=none),
        person(3, 2018, 12, condicion_actividad=full),
        person(3, 2019, 6, condicion_actividad=full),
        person(4, 2018, 12, condicion_actividad=None),
        person(None, 2018, 12, condicion_actividad=full),
        person(None, 2019, 1, condicion_actividad=full),
        person(5, 2018, 13, condicion_actividad=full),
    ]
    expected = [(2018, 4, "1", "1", 1, 50.0), (2018, 4, "1", "7", 2, 100.0)]
    assert sorted(map(tuple, labour_status_transitions(responses(rows)).collect())) == expected
    assert sorted(map(tuple, labour_status_transitions(responses(rows[::-1] + rows)).collect())) == expected


def gini_of(values):
    return sum(abs(x - y) for x in values for y in values) / (2 * len(values) * sum(values))


def test_gini_agrees_with_all_pairs(responses):
    incomes = [0, 5, 5, 17, 300, 999998]
    rows = [person(1, provincia=1, ingreso_laboral=v) for v in [*incomes, None, -3, 999999]]
    rows += [person(1, provincia=2, ingreso_laboral=7)] * 3
    rows += [person(1, provincia=None, ingreso_laboral=0), person(1, provincia=3)]

    def run(rows):
        return {r.provincia: (r.n, r.gini) for r in income_inequality_by_province_year(responses(rows)).collect()}

    out = run(rows)
    assert out[1] == (6, pytest.approx(gini_of(incomes)))
    assert out[2] == (3, 0.0) and out[None] == (1, None) and out[3] == (0, None)
    assert run(rows * 3)[1][1] == pytest.approx(out[1][1])


def test_earnings_equation_agrees_with_a_dense_solver(responses):
    rng = np.random.default_rng(3)
    rows = [
        person(
            i,
            edad=int(rng.integers(15, 99)),
            nivel_de_instruccion=f"{rng.integers(1, 4):02d} - x",
            genero=f"{rng.integers(1, 3)} - x",
            grupo_ocupacion=f"{rng.integers(3, 6):02d} - x",
            ingreso_laboral=int(rng.integers(1, 5000)),
        )
        for i in range(300)
    ]
    left_out = [person(1, edad=20, genero="3 - x", ingreso_laboral=5), {**rows[0], "ingreso_laboral": 999999}, {**rows[1], "ingreso_laboral": 0}]
    out = {r.term: r for r in earnings_equation(responses(rows + left_out)).collect()}

    y = np.log([r["ingreso_laboral"] for r in rows])
    age = np.array([r["edad"] for r in rows], float)
    columns = {"intercept": age**0, "edad": age, "edad_squared": age**2}
    for group, column, codes in (("education", "nivel_de_instruccion", ["02", "03"]), ("gender", "genero", ["2"]), ("occupation", "grupo_ocupacion", ["04", "05"])):
        columns |= {f"{group}_{c}": np.array([r[column].startswith(c) for r in rows], float) for c in codes}
    x = np.stack(list(columns.values()), axis=1)
    beta, rss, _, _ = np.linalg.lstsq(x, y, rcond=None)
    errors = np.sqrt(np.diag(np.linalg.inv(x.T @ x)) * rss[0] / (len(y) - x.shape[1]))
    assert set(out) == set(columns)
    for name, b, e in zip(columns, beta, errors):
        assert out[name].coefficient == pytest.approx(b, rel=1e-7, abs=1e-10)
        assert out[name].std_error == pytest.approx(e, rel=1e-7)
        assert out[name].n == 300

    doubled = {r.term: r for r in earnings_equation(responses([{**r, "ingreso_laboral": 2 * r["ingreso_laboral"]} for r in rows])).collect()}
    for name in columns:
        more = np.log(2) if name == "intercept" else 0
        assert doubled[name].coefficient == pytest.approx(out[name].coefficient + more, abs=1e-10)


def test_earnings_equation_without_an_answer_has_null_values(responses):
    alike = person(1, edad=30, nivel_de_instruccion="01", genero="1", grupo_ocupacion="01", ingreso_laboral=5)
    for rows in ([], [alike, alike]):
        out = earnings_equation(responses(rows)).collect()
        assert [tuple(r)[1:] for r in out] == [(None, None, len(rows))] * 3


def test_release_unifies_text_and_drops_repeats(spark, responses):
    composed, decomposed = "F. Construcción", unicodedata.normalize("NFD", "F. Construcción")
    rows = [
        person(1, rama_actividad=composed, area="  1 - Urbana ", ingreso_laboral=999999, edad=99),
        person(1, rama_actividad=decomposed + " ", area="1 - Urbana", edad=99),
        person(1, rama_actividad=composed, area="1 - Urbana", edad=98),
        person(2, anio=None, mes=None, area=" \t", genero="\x1f"),
    ]
    out = clean_survey_release(responses(rows))
    found = {(r.id, r.edad): r for r in out.collect()}
    assert out.columns == SURVEY_COLUMN_NAMES and len(found) == out.count() == 3
    assert found[1, 99].rama_actividad == composed and found[1, 99].area == "1 - Urbana"
    assert found[1, 99].ingreso_laboral is None
    assert found[2, None].area is None and found[2, None].genero == "\x1f" and found[2, None].anio is None
    again = clean_survey_release(out)
    assert sorted(map(repr, again.collect())) == sorted(map(repr, out.collect()))


def test_release_keeps_one_of_equal_records_with_missing_keys(responses):
    rows = [person(1)] * 2 + [person(1, edad=5)] + [person(None, edad=7)] * 3 + [person(None, edad=8), {}, {}]
    rows += [person(3, anio=None), person(3, anio=None), person(3, mes=None), person(4)]
    out = [(r.id, r.anio, r.mes, r.edad) for r in clean_survey_release(responses(rows)).collect()]
    assert sorted(out, key=repr) == sorted(
        [
            (1, 2019, 3, None), (1, 2019, 3, 5), (None, 2019, 3, 7), (None, 2019, 3, 8), (None, None, None, None),
            (3, None, 3, None), (3, 2019, None, None), (4, 2019, 3, None),
        ],
        key=repr,
    )


def test_release_holds_only_records_with_a_repeated_key(responses, monkeypatch, capsys):
    written = []
    store = release.write_response_table
    monkeypatch.setattr(release, "write_response_table", lambda df, path: (written.append(df), store(df, path)))
    clean_survey_release(responses([person(1), person(1), person(2)]))
    capsys.readouterr()
    written[0].explain()
    plan = capsys.readouterr().out.splitlines()
    union = next((i for i, text in enumerate(plan) if text.endswith("- Union")), None)
    assert union is not None
    branch = plan[union].index("Union")
    with_unique_key = [text for text in plan[union + 1 :] if text[branch : branch + 1] == ":"]
    assert with_unique_key and not any("Aggregate" in text for text in with_unique_key)


def test_small_partitions_hold_for_one_step_only(spark):
    name = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(name)
    with pytest.raises(ValueError), small_partitions(spark, "3m"):
        assert spark.conf.get(name) == "3m"
        raise ValueError
    assert spark.conf.get(name) == before


def test_matrix_names_differ_and_lead_back(responses, spark, sf0001):
    industries = ["A. b", "a b", "a_b", "A.B ", "ñandú", "", "?", "null", None]
    rows = [person(1, grupo_ocupacion="01 - x", rama_actividad=v) for v in industries] * 2
    out = occupation_industry_matrix(responses(rows)).collect()
    assert {(r.rama_actividad, r.n) for r in out} == {(v, 2) for v in industries}
    names = {r.column_name.lower() for r in out}
    assert len(names) == len(industries)
    assert all(n.startswith("rama_") and n.isascii() and n.replace("_", "").isalnum() for n in names)

    cells = occupation_industry_matrix(raw_responses(spark, sf0001)).drop("column_name").collect()
    assert sorted(map(repr, map(tuple, cells))) == sorted(map(repr, run_sql(OCCUPATION_INDUSTRY_CELLS_SQL, sf0001).astype(object).where(lambda d: d.notna(), None).itertuples(index=False, name=None)))


def test_labels_that_would_repeat_are_numbered(spark):
    assert distinct_labels(["a", "A", "a_2", "a"]) == ["a", "A_2", "a_2_2", "a_3"]
    assert ascii_label("x_", "Ñu 1") == "x_nu_1"
    df = spark.createDataFrame([(1, "a.b"), (1, "a_b"), (1, None)], "k int, v string")
    assert crosstab(df, "k", "v", prefix="v_").columns == ["k", "v_a_b", "v_a_b_2", "v_null"]
