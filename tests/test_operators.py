"""Operators on small hand-checked inputs, including the awkward rows."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from laborstat.functions import percent_half_up
from laborstat.operators import (
    CodeList,
    crosstab,
    decode_codes,
    extreme_values,
    histogram,
    profile,
    share_of_population,
    share_of_total,
    sigma_bounds,
    sigma_outliers,
    sigma_trim,
    threshold_rate,
    threshold_split,
    top_k_per_group,
    trim_report,
    unmatched_codes,
)


def values(df, col):
    return sorted((r[col] for r in df.collect()), key=lambda v: (v is None, v))


def test_both_tails_and_kept_rows(spark):
    df = spark.createDataFrame([(0,)] * 30 + [(-100,), (100,), (None,)], "x int")
    assert values(sigma_outliers(df, "x", side="low"), "x") == [-100]
    assert values(sigma_outliers(df, "x", side="high"), "x") == [100]
    assert sigma_trim(df, "x").count() == 30


def test_value_on_a_bound_is_in_no_segment(spark):
    df = spark.createDataFrame([(-1,), (0,), (1,)], "x int")
    b = sigma_bounds(df, ["x"], k=1).collect()[0]
    assert (b["lower"], b["upper"]) == (-1.0, 1.0)
    assert values(sigma_trim(df, "x", k=1), "x") == [0]
    assert sigma_outliers(df, "x", k=1).count() == 0


@pytest.mark.parametrize("rows", [[(5,), (5,), (5,)], [(5,)], []])
def test_no_spread_keeps_nothing(spark, rows):
    df = spark.createDataFrame(rows, "x int")
    assert sigma_trim(df, "x").count() == 0
    assert sigma_outliers(df, "x").count() == 0
    report = {r["segment"]: r for r in trim_report(df, ["x"]).collect()}
    assert report["all"]["n"] == len(rows)
    assert report["low"]["n"] == report["high"]["n"] == report["kept"]["n"] == 0
    assert report["kept"]["mean"] is None


def test_histogram_edges(spark):
    df = spark.createDataFrame([(15,), (29,), (43,), (99,), (None,)], "edad int")
    both = [r["n"] for r in histogram(df, "edad", 15, 99, 6, closed="both").collect()]
    left = [r["n"] for r in histogram(df, "edad", 15, 99, 6, closed="left").collect()]
    assert both == [2, 2, 1, 0, 0, 1]
    assert left == [1, 1, 1, 0, 0, 1]
    edges = [(r["lo"], r["hi"]) for r in histogram(df, "edad", 15, 99, 6).collect()]
    assert edges[0] == (15, 29) and edges[-1] == (85, 99)


def test_histogram_of_doubles_and_out_of_range(spark):
    df = spark.createDataFrame([(0.0,), (0.5,), (1.0,), (-0.1,), (1.1,)], "v double")
    assert [r["n"] for r in histogram(df, "v", 0, 1, 2, closed="left").collect()] == [1, 2]
    assert [r["n"] for r in histogram(df, "v", 0, 1, 2, closed="both").collect()] == [2, 2]


def test_threshold_split_is_strict_and_keeps_null(spark):
    df = spark.createDataFrame([(2019, 393), (2019, 394), (2019, 395), (2019, None)], "anio int, income int")
    got = {r["above"]: r["n"] for r in threshold_split(df, "income", {2019: 394}, on=["anio"]).collect()}
    assert got == {True: 1, False: 2, None: 1}


def test_threshold_rate_is_inclusive(spark):
    df = spark.createDataFrame([(2019, 393), (2019, 394), (2019, 395), (2019, None)], "anio int, income int")
    r = threshold_rate(df, "income", {2019: 394}, on=["anio"]).collect()[0]
    assert (r["n_rows"], r["n"], r["pct"]) == (4, 2, 50.0)


def test_decimal_threshold_compares_exactly(spark):
    df = spark.createDataFrame([(2019, 716), (2019, 717)], "anio int, income int")
    got = {r["above"]: r["n"] for r in threshold_split(df, "income", {2019: Decimal("716.14")}, on=["anio"]).collect()}
    assert got == {True: 1, False: 1}


def test_denominators(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "g string")
    pop = {r["g"]: r["pct"] for r in share_of_population(df, ["g"], F.col("g").isNotNull()).collect()}
    assert pop == {"a": 50.0, "b": 25.0}
    tot = {r["g"]: r["pct"] for r in share_of_total(df.where("g is not null"), ["g"], digits=2).collect()}
    assert tot == {"a": 66.67, "b": 33.33}


def test_zero_total_gives_null_share(spark):
    df = spark.createDataFrame([("a", 0), ("b", 0)], "g string, x int")
    assert [r["pct"] for r in share_of_total(df, ["g"], measure="x").collect()] == [None, None]
    assert [r["pct"] for r in share_of_total(df, ["g"], measure="x", digits=2).collect()] == [None, None]


def test_percent_half_up_is_exact(spark):
    rows = [(1, 8), (1, 3), (2, 3), (1, 400), (3, 800), (1, 0), (None, 5)]
    df = spark.createDataFrame(rows, "n long, d long")
    got = [r["p"] for r in df.select(percent_half_up("n", "d").alias("p")).collect()]
    assert got == [12.5, 33.33, 66.67, 0.25, 0.38, None, None]


def test_sparse_pivot_keeps_null_column_and_cells(spark):
    df = spark.createDataFrame([(1, "a. b"), (1, None), (2, "c")], "r int, c string")
    m = crosstab(df, "r", "c", "count", values=[None, "a. b", "c"], prefix="c_").orderBy("r").collect()
    assert [tuple(x) for x in m] == [(1, 1, 1, None), (2, None, None, 1)]


def test_pivot_discovers_values_without_a_list(spark):
    df = spark.createDataFrame([(1, "x"), (1, "y"), (2, "x")], "r int, c string")
    m = crosstab(df, "r", "c", "count").orderBy("r").collect()
    assert [tuple(x) for x in m] == [(1, 1, 1), (2, 1, None)]


def test_top_k_ties_by_item_with_null_last(spark):
    df = spark.createDataFrame([(1, "c"), (1, None), (1, "b"), (1, "a")], "g int, item string")
    got = [(r["rank"], r["item"]) for r in top_k_per_group(df, ["g"], "item", 3).orderBy("rank").collect()]
    assert got == [(1, "a"), (2, "b"), (3, "c")]


def test_top_k_counts_before_ranking(spark):
    df = spark.createDataFrame([(1, "x")] * 5 + [(1, "y")] * 2 + [(2, "y")], "g int, item string")
    got = sorted((r["g"], r["rank"], r["item"], r["n"]) for r in top_k_per_group(df, ["g"], "item", 1).collect())
    assert got == [(1, 1, "x", 5), (2, 1, "y", 1)]


def test_unmatched_codes_are_dropped_by_decode(spark):
    data = spark.createDataFrame([(1, 101), (25, 2501), (None, 101)], "provincia int, canton int")
    provinces = spark.createDataFrame([(1, "Azuay "), (1, "Azuay ")], "idprov int, provincias string")
    cantons = spark.createDataFrame([(101, "Cuenca")], "idcanton int, cantones string")
    lists = [
        CodeList("provincia", provinces, "idprov", "provincias", "provincias", "province"),
        CodeList("canton", cantons, "idcanton", "cantones", "cantones", "canton"),
    ]
    decoded = decode_codes(data, lists).collect()
    assert [tuple(r) for r in decoded] == [("Azuay", "Cuenca")]
    failed = sorted(
        (tuple(r) for r in unmatched_codes(data, lists).collect()), key=lambda t: (t[0] is None, t[0] or 0)
    )
    assert failed == [(25, 2501, "both", 1), (None, 101, "province", 1)]


def test_extreme_values_with_repeats_across_partitions(spark):
    rows = [(v,) for v in [5, 5, 3, 9, 9, 9, 1, None, 7, 7]]
    df = spark.createDataFrame(rows, "v int").repartition(4)
    got = [(r["value"], r["n"]) for r in extreme_values(df, "v", 3, largest=True).collect()]
    assert got == [(9, 3), (7, 2), (5, 2)]
    got = [(r["value"], r["n"]) for r in extreme_values(df, "v", 2, largest=False).collect()]
    assert got == [(1, 1), (3, 1)]


def test_profile_exact_quartiles_follow_the_definition(spark):
    df = spark.createDataFrame([(v,) for v in range(1, 8)] + [(None,)], "v int")
    r = profile(df, ["v"], exact=True, value_type="int").collect()[0]
    # smallest v with at least p * n values <= v, n = 7
    assert (r["n"], r["q25"], r["q50"], r["q75"], r["min"], r["max"]) == (7, 2, 4, 6, 1, 7)


def test_profile_of_empty_column_is_null(spark):
    df = spark.createDataFrame([(None,)], "v int")
    r = profile(df, ["v"], exact=True).collect()[0]
    assert r["n"] == 0 and r["mean"] is None and r["q50"] is None and r["stddev"] is None


def test_repartitioning_changes_no_result(spark):
    df = spark.createDataFrame([(i % 7, i % 3 if i % 5 else None) for i in range(200)], "g int, x int")
    a = sorted(tuple(r) for r in crosstab(df, "g", "x", "count", values=[0, 1, 2, None]).collect())
    b = sorted(tuple(r) for r in crosstab(df.repartition(7), "g", "x", "count", values=[0, 1, 2, None]).collect())
    assert a == b


def test_profile_of_chosen_statistics(spark):
    df = spark.createDataFrame([(1,), (2,), (6,)], "v int")
    r = profile(df, ["v"], stats=["mean"]).collect()[0]
    assert r.asDict() == {"column_name": "v", "mean": 3.0}
    with pytest.raises(ValueError):
        profile(df, ["v"], stats=["median"])


@pytest.mark.parametrize("many_groups", [False, True])
def test_share_totals_agree_for_both_total_strategies(spark, many_groups):
    rows = [(i % 37, i % 5) for i in range(500)]
    df = spark.createDataFrame(rows, "g int, x int")
    got = {r["g"]: r["pct"] for r in share_of_total(df, ["g"], measure="x", many_groups=many_groups).collect()}
    total = sum(x for _, x in rows)
    want = {g: sum(x for gg, x in rows if gg == g) * 100 / total for g in range(37)}
    assert got.keys() == want.keys()
    assert all(abs(got[g] - want[g]) < 1e-9 for g in want)
    pop = share_of_population(df, ["g"], F.col("x") > 2, many_groups=many_groups).collect()
    assert sum(r["n"] for r in pop) == sum(1 for _, x in rows if x > 2)


def test_histograms_of_several_columns_equal_single_ones(spark):
    from laborstat.operators import histograms

    df = spark.createDataFrame([(i % 97, (i * 7) % 50 + 0.5) for i in range(300)] + [(None, None)], "a int, b double")
    both = histograms(df, [("a", 0, 90, 6, "both"), ("b", 0, 50, 5, "left")])
    for name, single in (("a", histogram(df, "a", 0, 90, 6, "both")), ("b", histogram(df, "b", 0, 50, 5, "left"))):
        got = [tuple(r)[1:] for r in both.where(F.col("histogram") == name).orderBy("bin").collect()]
        assert got == [tuple(r) for r in single.collect()]
