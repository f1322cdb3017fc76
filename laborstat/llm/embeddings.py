"""Near-duplicate vectors by int8 products with exact error bounds.

Vectors of one label are compared tile by tile. Each tile multiplies 8-bit
codes; the rounding error of every vector bounds how far such a product can be
from the true cosine, and only pairs that may reach the threshold are computed
again in double precision. No pair leaves its tile: a tile returns counts and
the few links that connect its vectors.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laborstat.llm.components import link_classes
from laborstat.llm.groups import link_summary, map_groups, sides, tiles
from laborstat.llm.staging import staged

BLOCK_ROWS = 2048
_PAIRS_AT_ONCE = 100_000


def quantise(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Codes (int8), scale, norm of the decoded vector, and norm of the rounding error of each unit vector."""
    scale = np.abs(unit).max(axis=1, keepdims=True) / 127
    codes = np.rint(unit / scale).astype(np.int8)
    decoded = codes * scale
    return codes, scale[:, 0], np.linalg.norm(decoded, axis=1), np.linalg.norm(unit - decoded, axis=1)


def close_pairs(left: np.ndarray, right: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Indexes of the pairs of unit vectors (double precision) with a product of at least `threshold`.

    For codes x, y with errors d, e: |xy - x'y'| <= |x'| |e| + |d| |y|, and |y| = 1.
    """
    codes_l, scale_l, norm_l, error_l = quantise(left)
    codes_r, scale_r, _, error_r = quantise(right)
    found_l, found_r = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    wide_r = codes_r.astype(np.float32).T  # sums of int8 products are whole numbers that a float holds exactly
    for start in range(0, len(left), 256):
        part = slice(start, start + 256)
        near = (codes_l[part].astype(np.float32) @ wide_r) * scale_l[part, None] * scale_r
        bound = norm_l[part, None] * error_r + error_l[part, None]
        a, b = np.nonzero(near + bound >= threshold - 1e-5)
        a += start
        for first in range(0, len(a), _PAIRS_AT_ONCE):
            i, j = a[first : first + _PAIRS_AT_ONCE], b[first : first + _PAIRS_AT_ONCE]
            close = np.einsum("ij,ij->i", left[i], right[j]) >= threshold
            found_l.append(i[close])
            found_r.append(j[close])
    return np.concatenate(found_l), np.concatenate(found_r)


def _compare(threshold: float):
    def work(table: pa.Table) -> pa.Table:
        ids, copies = table["node"].to_numpy(), table["copies"].to_numpy()
        flat = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        vectors = flat.reshape(len(ids), -1).astype(np.float64)
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        one, two = sides(table["side"].to_numpy())
        a, b = close_pairs(vectors[one], vectors[two], threshold)
        a, b = one[a], two[b]
        if one is two:
            a, b = a[a < b], b[a < b]
        return link_summary(ids, copies, a, b)

    return work


def near_vectors(
    vectors: DataFrame,
    ident: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    threshold: float = 0.98,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """One row per row of `vectors`: its id, n_links, component_id and kept.

    Two rows link when their labels are equal and not null and the cosine of their
    vectors is at least `threshold`. component_id is the smallest id that links
    reach, kept tells whether it is the row's own. Rows without a label, and vectors
    that are null, empty, zero, or hold a null or non-finite number link with
    nothing. Equal vectors of a label are compared once and counted as often as
    they occur, repeated rows included. Vectors of different lengths never link.
    """
    value = F.transform(F.col(vector), lambda x: x.cast("double"))
    usable = F.col(label).isNotNull() & F.coalesce(
        F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists(value, lambda x: x != 0),
        F.lit(False),
    )
    # -0.0 and 0.0 are the same number but hash differently: adding 0.0 makes them one.
    same = F.transform(value, lambda x: x + F.lit(0.0))
    node = F.when(usable, F.xxhash64(F.col(label), F.size(vector), same))
    rows = vectors.select(
        F.col(ident).alias("id"), F.col(label).alias("of_label"), F.col(vector).alias("vector"), node.alias("node")
    )
    distinct = staged(
        rows.where("node is not null")
        .groupBy("node")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("id").alias("first_id"),
            F.first(F.xxhash64("of_label", F.size("vector"))).alias("of"),
            F.first("vector").alias("vector"),
        ),
        "vectors",
    )
    dealt = tiles(distinct.select("node", "copies", "of", "vector"), "of", "node", block_rows)
    links = staged(
        map_groups(dealt.drop("of"), ["tile"], _compare(threshold), "a long, b long, linked long"), "vector-links"
    )
    classes = link_classes(distinct, links)
    component = F.coalesce("class_id", "id")
    return rows.drop("vector", "of_label").join(classes, "node", "left").select(
        F.col("id").alias(ident),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.cast("long").alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"),
    )
