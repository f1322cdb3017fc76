"""Each analysis over the sf0.01 tables against the same result stated in SQL."""

import os

import pytest

from laborstat import queries
from laborstat.plans import crosstabs, distributions, final_report, frequencies, income, ingest, inputs, labour, quality, release, validation
from laborstat.sources import catalog
from oracle import assert_same_rows

MODULES = (crosstabs, distributions, final_report, frequencies, income, ingest, labour, quality, release, validation)
HELPERS = {"DECODED_SQL", "TRIMMED_SQL"}


def _pairs():
    pairs = {}
    for module in MODULES:
        for name in dir(module):
            if name.endswith("_SQL") and name not in HELPERS:
                job = name[:-4].lower()
                if hasattr(queries, job):
                    pairs[job] = getattr(module, name)
    pairs["decode_survey"] = inputs.DECODE_SURVEY_SQL
    pairs["unmatched_geo_codes"] = inputs.UNMATCHED_GEO_CODES_SQL
    pairs["province_catalog_table"] = catalog.PROVINCE_CATALOG_TABLE_SQL
    return pairs


PAIRS = _pairs()


def test_every_sql_has_a_job():
    assert len(PAIRS) >= 55


@pytest.mark.parametrize("job", sorted(PAIRS))
def test_job_matches_sql(spark, sf001, job):
    assert_same_rows(getattr(queries, job)(spark, sf001), PAIRS[job], sf001)


@pytest.mark.parametrize(
    "job,order",
    [
        ("occupation_share", [("n", True)]),
        ("occupation_counts", [("n", True)]),
        ("senior_industries", [("n", True)]),
        ("mean_income_matrix_trimmed", [("provincias", False)]),
        ("occupation_by_year", [("anio", False)]),
        ("occupation_by_city", [("ocupacion", True)]),
        ("trimmed_age_share", [("pct", True)]),
        ("income_share_by_occupation", [("pct", True)]),
    ],
)
def test_result_order(spark, sf001, job, order):
    rows = getattr(queries, job)(spark, sf001).collect()
    col, desc = order[0]
    keys = [r[col] for r in rows if r[col] is not None]
    assert keys == sorted(keys, reverse=desc)


def test_flagship_shape(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    out = queries.mean_income_matrix_trimmed(spark, data_dir)
    assert out.columns == ["provincias", *[f"occ_{c:02d}" for c in range(1, 11)], "occ_null"]
    assert out.count() > 0


@pytest.mark.parametrize("name", ["mean_income_matrix_trimmed", "occupation_share", "basket_split_by_year"])
def test_repartitioned_input_gives_the_same_result(spark, sf001, name):
    from laborstat.plans.inputs import decode_survey
    from laborstat.sources import tables
    from oracle import rows_of

    def run(raw):
        decoded = decode_survey(raw, tables.province_codes(spark, sf001), tables.canton_codes(spark, sf001))
        return sorted(map(repr, rows_of(getattr(final_report, name)(decoded).toPandas())))

    raw = tables.survey_responses(spark, sf001)
    assert run(raw) == run(raw.repartition(13, "canton"))


def test_unrounded_shares_total_100(spark, sf001):
    rows = queries.income_share_by_occupation(spark, sf001).collect()
    assert abs(sum(r["pct"] for r in rows if r["pct"] is not None) - 100.0) < 1e-9
    by_year = queries.occupation_share_by_year(spark, sf001).collect()
    totals = {}
    for r in by_year:
        totals[r["anio"]] = totals.get(r["anio"], 0.0) + r["pct"]
    assert all(abs(t - 100.0) < 1e-9 for t in totals.values())


def test_threshold_groups_total_the_year_rows(spark, sf001):
    from laborstat.sources import tables

    split = queries.minimum_wage_split_by_year(spark, sf001).collect()
    per_year = {}
    for r in split:
        per_year[r["anio"]] = per_year.get(r["anio"], 0) + r["n"]
    raw = tables.survey_responses(spark, sf001)
    counts = {r["anio"]: r["count"] for r in raw.where("anio between 2015 and 2019").groupBy("anio").count().collect()}
    assert per_year == counts
