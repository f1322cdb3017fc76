"""Tree search against the scores of all vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from laborstat.llm.metric_tree import Tree, build_tree, highest_products, one_vector_each
from laborstat.llm.whole_numbers import whole_numbers


def best_of(ids, x, i, k):
    scores = sorted((-int(x[j] @ x[i]), ids[j]) for j in range(len(ids)) if ids[j] != ids[i])
    return [(ids[i], r + 1, j, -s) for r, (s, j) in enumerate(scores[:k])]


@pytest.mark.parametrize("kind", ["spread", "grouped", "equal"])
def test_tree_finds_the_best_and_passes_over_most(kind):
    rng = np.random.default_rng(5)
    x = rng.integers(-50, 50, (3000, 8))
    if kind == "grouped":
        x = rng.integers(-900, 900, (40, 8))[rng.integers(0, 40, 3000)] + x // 10
    if kind == "equal":
        x[:2500] = x[0]
    tree = Tree(build_tree(np.arange(3000), x))
    for i in range(0, 3000, 300):
        found = sorted(tree.search(x[i], 10, i, None), reverse=True)
        assert [(i, r + 1, -j, s) for r, (s, j) in enumerate(found)] == best_of(np.arange(3000), x, i, 10)
    if kind == "grouped":
        assert tree.computed < 10 * 3000 / 3


def test_search_of_many_trees_agrees_with_all_scores(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(700, 6)) * rng.uniform(0.1, 3, (700, 1))
    x[100:350] = x[7]  # a third of the rows are copies
    x[350:400] = 0
    rows = [(i, v, i) for i, v in enumerate(x.tolist())]
    odd = [(1000, None, 1), (1100, [], 1), (1200, [1.0, None] * 3, 1), (1300, [float("nan")] * 6, 1), (1400, [1e300] * 6, 1)]
    odd += [(1500, [1.0, 2.0], 1), (None, [1.0] * 6, 1), (1501, [3.0, 2.0], 1), (3, rows[3][1], 1)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, tree int")
    out = highest_products(one_vector_each(whole_numbers(df, 1024)), F.col("id") % 50 == 0, k=10, tree_rows=60, query_rows=5)
    got = sorted(map(tuple, out.collect()))
    whole, ids = np.floor(x * 1024).astype(np.int64), np.arange(700)
    expected = [row for i in range(0, 700, 50) for row in best_of(ids, whole, i, 10)]
    assert got == sorted([*expected, (1500, 1, 1501, 1024 * 1024 * 7)])


def test_no_vectors_have_no_products(spark):
    df = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert highest_products(one_vector_each(whole_numbers(df, 1024)), F.col("id") >= 0).isEmpty()
