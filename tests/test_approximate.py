"""Approximate quartiles against exact ranks, and plan properties of the flagship report."""

import contextlib
import io
import math
import re

import duckdb
import pytest

from laborstat import queries
from laborstat.schema import NUMERIC_COLUMNS


def _ranks_ok(values, q, p, tolerance=0.01):
    """q is present and its rank range overlaps ceil(p * n) +- tolerance * n."""
    values = sorted(values)
    n = len(values)
    if n == 0:
        return q is None
    target = math.ceil(p * n)
    lo = sum(1 for v in values if v < q) + 1
    hi = sum(1 for v in values if v <= q)
    return hi >= lo and lo <= target + tolerance * n and hi >= target - tolerance * n


def _column(data_dir, col, where=""):
    path = f"{data_dir}/survey_responses.parquet"
    return [r[0] for r in duckdb.sql(f"SELECT {col} FROM '{path}' WHERE {col} IS NOT NULL {where}").fetchall()]


def test_summary_quartiles_within_rank_tolerance(spark, sf001):
    out = {r["column_name"]: r for r in queries.summary_all_columns(spark, sf001).collect()}
    assert sorted(out) == sorted(NUMERIC_COLUMNS)
    for col in NUMERIC_COLUMNS:
        values = [float(v) for v in _column(sf001, col)]
        row = out[col]
        assert row["n"] == len(values)
        assert row["min"] == min(values) and row["max"] == max(values)
        for p, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            assert row[name] in set(values)
            assert _ranks_ok(values, row[name], p), (col, name)


def test_province_quartiles_within_rank_tolerance(spark, sf001):
    rows = queries.income_quartiles_by_province(spark, sf001).collect()
    for row in rows:
        prov = row["provincia"]
        where = "AND provincia IS NULL" if prov is None else f"AND provincia = {prov}"
        values = _column(sf001, "ingreso_laboral", where)
        assert row["n"] == len(values)
        for p, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            assert _ranks_ok(values, row[name], p), (prov, name)


def _plan(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()


@pytest.fixture()
def flagship_plan(spark, sf001):
    return _plan(queries.mean_income_matrix_trimmed(spark, sf001))


def test_flagship_plan_has_no_python_and_broadcasts_lookups(flagship_plan):
    assert "PythonUDF" not in flagship_plan and "BatchEvalPython" not in flagship_plan
    assert "BroadcastHashJoin" in flagship_plan or "BroadcastExchange" in flagship_plan
    assert "CartesianProduct" not in flagship_plan and "BroadcastNestedLoopJoin" not in flagship_plan


def test_flagship_prunes_columns_and_pushes_filters(flagship_plan):
    assert "ReadSchema: struct<provincia:int,canton:int,ingreso_laboral:int,grupo_ocupacion:string>" in flagship_plan
    assert "PushedFilters: [IsNotNull(ingreso_laboral)" in flagship_plan


def test_ranking_is_limited_per_group(spark, sf001):
    assert "WindowGroupLimit" in _plan(queries.top_occupations_by_province(spark, sf001))


def _fact_scans(df) -> int:
    """Scans of survey_responses in the final (executed) adaptive plans."""
    df.collect()
    lines = _plan(df).splitlines()
    final_ids, in_final = set(), False
    for line in lines:
        if "== Final Plan ==" in line:
            in_final = True
        elif "== Initial Plan ==" in line:
            in_final = False
        elif in_final and (m := re.search(r"Scan parquet\s+\((\d+)\)", line)):
            final_ids.add(m.group(1))
    count, current = 0, None
    for line in lines:
        if m := re.match(r"\((\d+)\) Scan parquet", line):
            current = m.group(1)
        elif line.startswith("Location:") and current in final_ids and "survey_responses" in line:
            count += 1
    return count


@pytest.mark.parametrize(
    "job,scans",
    [
        ("occupation_share", 1),
        ("occupation_by_province", 1),
        ("age_histogram", 1),
        ("top_occupations_by_province", 1),
        ("mean_income_matrix_trimmed", 2),
        ("outlier_study", 2),
    ],
)
def test_fact_table_scans(spark, sf001, job, scans):
    assert _fact_scans(getattr(queries, job)(spark, sf001)) == scans
