"""Exact search for the highest inner products with metric trees.

The vectors of a tree get one more component that makes them all equally long;
the highest inner product is then the smallest Euclidean distance. A tree is
stored in pages. An entry of an inner page names a page below it, a central
vector and a radius that covers all vectors there; every entry also has its
distance to the centre of its own page. The triangle inequality turns these
stored distances into limits, so that most entries are passed over without
computing their own distance. Pages are read in the order of their limits.

Every tree holds a bounded number of vectors. A query is first answered by the
tree that its own vector would go to; what it finds there is its limit in all others.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laborstat.llm.groups import map_groups
from laborstat.llm.staging import staged

PAGE_ENTRIES = 64
TREE_ROWS = 4096
CENTRES = 256
QUERY_ROWS = 1024


class Entries(NamedTuple):
    """The entries of a tree in page order: page p holds those from starts[p] to starts[p + 1]."""

    starts: np.ndarray
    vectors: np.ndarray
    ids: np.ndarray  # of stored vectors
    below: np.ndarray  # the page below an entry, -1 for a stored vector
    radius: np.ndarray
    to_centre: np.ndarray


def _distances(x: np.ndarray, rest: np.ndarray, i: int) -> np.ndarray:
    """Distances of all rows from row i, `rest` being the component that makes them equally long."""
    apart = (x - x[i]).astype(np.float64)
    return np.sqrt(np.einsum("ij,ij->i", apart, apart) + (rest - rest[i]) ** 2)


def build_tree(ids: np.ndarray, x: np.ndarray) -> dict[str, np.ndarray]:
    """The entries of a tree over whole-number vectors `x`, as columns; page 0 is the root."""
    norms = np.einsum("ij,ij->i", x, x).astype(np.float64)
    rest = np.sqrt(norms.max() - norms)
    out: list[tuple[int, int, int, int, float, float]] = []  # page, slot of the vector, id, below, radius, to_centre
    pages, todo = 1, [(0, np.arange(len(ids)), 0)]
    while todo:
        page, rows, centre = todo.pop()
        own = _distances(x[rows], rest[rows], int(np.flatnonzero(rows == centre)[0])) if page else np.zeros(len(rows))
        if len(rows) <= PAGE_ENTRIES:
            out += [(page, r, ids[r], -1, 0.0, d) for r, d in zip(rows, own)]
            continue
        below = min(PAGE_ENTRIES, len(rows) // PAGE_ENTRIES + 1)
        chosen = np.arange(below) * len(rows) // below
        away = np.stack([_distances(x[rows], rest[rows], i) for i in chosen])
        nearest = away.argmin(axis=0)
        if (nearest == nearest[0]).all():  # equal centres
            nearest = np.arange(len(rows)) * below // len(rows)
            chosen = np.searchsorted(nearest, np.arange(below))
            away = np.stack([_distances(x[rows], rest[rows], i) for i in chosen])
        for k, c in enumerate(chosen):
            inside = np.flatnonzero(nearest == k)
            if not len(inside):
                continue
            out.append((page, rows[c], 0, pages, away[k][inside].max(), own[c]))
            todo.append((pages, rows[inside], rows[c]))
            pages += 1
    page, slot, key, below, radius, to_centre = map(np.array, zip(*out))
    return {"page": page, "vector": x[slot], "id": key, "below": below, "radius": radius, "to_centre": to_centre}


class Tree:
    def __init__(self, columns: dict[str, np.ndarray]):
        order = np.argsort(columns["page"], kind="stable")
        c = {name: values[order] for name, values in columns.items()}
        starts = np.searchsorted(c["page"], np.arange(int(c["page"][-1]) + 2))
        self.entries = Entries(starts, c["vector"], c["id"], c["below"], c["radius"], c["to_centre"])
        norms = np.einsum("ij,ij->i", c["vector"], c["vector"])
        self.longest = float(norms.max())
        self.computed = 0

    def search(self, query: np.ndarray, k: int, own: int | None, least: int | None) -> list[tuple[int, int]]:
        """The k best (score, -id) of the vectors other than `own` with a score of at least `least`, if given."""
        t, best = self.entries, []
        length = float(query @ query) + self.longest
        slack = 0.5 + 1e-9 * length

        def wanted(distance):  # could a vector at this distance be among the best?
            return (length - distance * distance) / 2 + slack >= floor

        floor = -np.inf if least is None else least
        pages = [(0.0, 0, None)]
        while pages:
            limit, page, centre = heapq.heappop(pages)
            if not wanted(limit):
                break
            at = np.arange(t.starts[page], t.starts[page + 1])
            if centre is not None:
                at = at[wanted(np.maximum(np.abs(centre - t.to_centre[at]) - t.radius[at], 0))]
            scores = t.vectors[at] @ query
            self.computed += len(at)
            stored = t.below[at] < 0
            for score, i in zip(scores[stored].tolist(), t.ids[at[stored]].tolist()):
                if score >= floor and i != own:
                    (heapq.heappush if len(best) < k else heapq.heappushpop)(best, (score, -i))
                    if len(best) == k:
                        floor = max(floor, best[0][0])
            inner = at[~stored]
            away = np.sqrt(np.maximum(length - 2.0 * scores[~stored], 0))
            for near, i, d in zip(np.maximum(away - t.radius[inner], 0).tolist(), inner.tolist(), away.tolist()):
                if wanted(near):
                    heapq.heappush(pages, (near, int(t.below[i]), d))
        return best


_ENTRIES = "tree long, page int, id long, below int, radius double, to_centre double, vector array<long>"
_FOUND = "query_id long, vec_id long, score long"


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)


def _lists(x: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.arange(0, x.size + 1, x.shape[1], dtype=np.int32), x.ravel())


def _build(table: pa.Table) -> pa.Table:
    entries = build_tree(table["id"].to_numpy(), _matrix(table["vector"]))
    tree = np.full(len(entries["page"]), table["tree"][0].as_py())
    small = {name: entries[name].astype(np.int32) for name in ("page", "below")}
    columns = {"tree": tree, **entries, **small, "vector": _lists(entries["vector"])}
    return pa.table(columns).select([field.split()[0] for field in _ENTRIES.split(", ")])


def _search(k: int, at_home: bool):
    """Answers the queries of a group from its trees: each from its own tree, or from all others."""

    def work(table: pa.Table) -> pa.Table | None:
        is_query = table["page"].is_null().to_numpy()
        asked, stored = table.filter(pa.array(is_query)), table.filter(pa.array(~is_query))
        queries = list(zip(*(asked[c].to_pylist() for c in ("id", "tree", "least")), map(np.array, asked["vector"].to_pylist())))
        found = []
        for here in pc.unique(stored["tree"]).to_pylist():
            own = stored.filter(pc.equal(stored["tree"], here))
            columns = {c: own[c].to_numpy() for c in ("page", "id", "below", "radius", "to_centre")}
            tree = Tree({**columns, "vector": _matrix(own["vector"])})
            for i, home, least, query in queries:
                if (home == here) == at_home and len(query) == tree.entries.vectors.shape[1]:
                    found += [(i, -other, score) for score, other in tree.search(query, k, i, least)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(pa.array, zip(*found))))) if found else None

    return work


def one_vector_each(vectors: DataFrame) -> DataFrame:
    """Of the rows that share an id, the one with the smallest vector; rows without an id are left out."""
    return vectors.where("id is not null").groupBy("id").agg(F.min("vector").alias("vector"))


def _nearest_centres(rows: DataFrame, centres: int) -> DataFrame:
    """Adds `near`: which of a sample of `centres` vectors is nearest."""
    sample = rows.orderBy(F.xxhash64("id")).limit(centres).select("vector").collect()
    by_size: dict[int, list] = {}
    for row in sample:
        by_size.setdefault(len(row.vector), []).append(row.vector)
    shared = rows.sparkSession.sparkContext.broadcast({n: np.array(v, np.float64) for n, v in by_size.items()})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(1)
            sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
            near = np.zeros(len(lists), np.int64)
            for n, centre in shared.value.items():
                at = np.flatnonzero(sizes == n)
                x = lists.take(pa.array(at)).flatten().to_numpy(zero_copy_only=False).reshape(len(at), n)
                near[at] = (x @ centre.T - np.einsum("ij,ij->i", centre, centre) / 2).argmax(axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(near)], ["id", "vector", "near"])

    return rows.mapInArrow(run, "id long, vector array<long>, near long").withColumn("size", F.size("vector"))


def highest_products(
    vectors: DataFrame, is_query: Column, k: int = 10, tree_rows: int = TREE_ROWS, query_rows: int = QUERY_ROWS
) -> DataFrame:
    """The k vectors with the highest inner product with each query: query_id, rank (from 1), vec_id, score.

    `vectors` has one `vector` of whole numbers per `id` (see `one_vector_each`), and
    `is_query` tells from the id which of them are queries. All are searched, but a
    query does not find itself. Equal scores go to the smaller id; vectors of
    different lengths are not compared. A query with fewer than k others gets all of
    them; no vectors give an empty table.

    Vectors go to trees of about `tree_rows` by the nearest of at most 256 sampled
    centres, which affects speed but not results. Equal vectors score alike, so of
    each only the k + 1 smallest ids are stored. Queries meet the trees in blocks of
    about `query_rows`.
    """
    vectors = staged(vectors, "whole-vectors")
    n_trees = vectors.count() // tree_rows + 1
    near = staged(_nearest_centres(vectors, min(n_trees, CENTRES)), "near-vectors")
    same = Window.partitionBy(F.xxhash64("vector"), "vector").orderBy("id")
    stored = near.withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= k + 1).drop("copy")
    parts = staged(stored.groupBy("near", "size").agg(F.ceil(F.count(F.lit(1)) / tree_rows).alias("parts")), "tree-parts")

    def dealt(rows: DataFrame) -> DataFrame:
        part = F.pmod(F.xxhash64(F.lit("part"), "id"), F.col("parts"))
        return rows.join(parts, ["near", "size"]).select("id", "vector", F.xxhash64("near", "size", part).alias("tree"))

    trees = staged(map_groups(dealt(stored).withColumn("of", F.col("tree")), ["of"], _build, _ENTRIES), "trees")
    asked = staged(dealt(near.where(is_query)), "queries")
    groups = int(parts.agg(F.coalesce(F.sum("parts"), F.lit(1))).first()[0])
    blocks = asked.count() // query_rows + 1

    def met(queries: DataFrame, at_home: bool) -> DataFrame:
        own = F.array(F.pmod(F.xxhash64("tree"), F.lit(groups)))
        every = F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))
        block = F.pmod(F.xxhash64("id"), F.lit(blocks))
        each = F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))
        queries = queries.withColumn("block", block).withColumn("group", F.explode(own if at_home else every))
        pages = trees.withColumn("group", F.element_at(own, 1)).withColumn("block", F.explode(each))
        both = pages.unionByName(queries, allowMissingColumns=True)
        return staged(map_groups(both, ["group", "block"], _search(k, at_home), _FOUND), "products")

    first = met(asked.withColumn("least", F.lit(None).cast("long")), True)
    least = first.groupBy(F.col("query_id").alias("id")).agg(F.when(F.count("score") == k, F.min("score")).alias("least"))
    found = first.union(met(asked.join(least, "id", "left"), False))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
