"""Near-duplicate documents: an n-gram Jaccard join with a MinHash LSH forest.

Each tree of the forest sorts the documents by a sequence of min-hashes, so that
documents with a common prefix lie together. The join starts with long prefixes,
which few unlike documents share, and shortens them until the links found so far
say that hardly any is missing. Texts that the forest brings together are then
compared by their exact sets of n-grams: all of a connected group at once where most
of them look alike, and pair by pair in a large group whose members rarely do.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laborstat.llm.components import components, link_classes
from laborstat.llm.groups import link_summary, map_groups, sides, tiles
from laborstat.llm.staging import staged

NGRAM_WORDS = 5
THRESHOLD = 0.8
TREES, DEPTH = 20, 6
TARGET_RECALL = 0.999
# Estimates from 120 min-hashes stay within this of the true similarity, but for one pair in tens of thousands.
_SLACK = 0.15
_BLOCK = 512  # sets of n-grams that a task compares with as many others
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class _WordHashes(dict):
    def __missing__(self, word: str) -> int:
        if len(self) >= 250_000:
            self.clear()
        found = self[word] = xxhash.xxh3_64_intdigest(word.encode("utf-8", "surrogatepass"))
        return found


_HASHES = _WordHashes()  # kept by a worker from task to task


def ngrams(text: str, n: int = NGRAM_WORDS) -> np.ndarray:
    """The distinct n-grams of words (runs of non-blanks) as sorted 64-bit hashes.

    A text of fewer words is one n-gram of all its words; a text without words has none.
    """
    words = text.split()
    codes = np.fromiter(map(_HASHES.__getitem__, words), np.uint64, len(words))
    width = min(n, len(codes))
    if not width:
        return codes
    grams = codes[: len(codes) - width + 1]
    for i in range(1, width):
        grams = (grams ^ (grams >> np.uint64(31))) * _MULTIPLIER + codes[i : len(codes) - width + 1 + i]
    return np.unique((grams ^ (grams >> np.uint64(32))) * _MULTIPLIER)


def minhashes(grams: np.ndarray, factors: np.ndarray) -> bytes:
    """One 16-bit min-hash for each odd factor."""
    least = np.full(len(factors), np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(grams), 2048):
        np.minimum(least, (grams[start : start + 2048, None] * factors).min(axis=0), out=least)
    # The smallest products differ in their low bits only: mix before cutting.
    mixed = (least ^ (least >> np.uint64(29))) * _MULTIPLIER
    return (mixed >> np.uint64(48)).astype("<u2").tobytes()


def _sketches(docs: DataFrame) -> DataFrame:
    """doc_id, text_key, node (hash of the set of n-grams) and signature of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors = np.random.default_rng(1).integers(0, 1 << 63, TREES * DEPTH, np.uint64) * np.uint64(2) + np.uint64(1)
        for batch in batches:
            sets = [ngrams(t.as_py() or "") for t in batch.column(2)]
            nodes = np.array([xxhash.xxh3_64_intdigest(s.tobytes()) for s in sets], np.uint64).view(np.int64)
            signatures = pa.array([minhashes(s, factors) for s in sets], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(nodes), signatures], names)

    names = ["doc_id", "text_key", "node", "signature"]
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), _text_key(), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, text_key long, node long, signature binary"
    )


def _text_key():
    return F.xxhash64(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias("text_key")


def _chance(similarity: np.ndarray, depth: int) -> np.ndarray:
    """The chance that some tree gives a pair of this similarity a common prefix."""
    return 1 - (1 - similarity**depth) ** TREES


def _lookalikes(table: pa.Table, threshold: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The rows a[i] and b[i] of a tile whose signatures look alike, and how much; each pair once."""
    signatures = np.frombuffer(b"".join(table["signature"].to_pylist()), "<u2").reshape(len(table), -1)
    one, two = sides(table["side"].to_numpy())
    a, b, alike = [one[:0]], [one[:0]], [np.empty(0)]
    for i in one:
        others = two[two > i] if one is two else two
        same = (signatures[others] == signatures[i]).mean(axis=1)
        near = same >= threshold - _SLACK
        a.append(np.full(near.sum(), i))
        b.append(others[near])
        alike.append(same[near])
    return np.concatenate(a), np.concatenate(b), np.concatenate(alike)


def _alike(threshold: float, depth: int):
    def work(table: pa.Table) -> pa.Table | None:
        ids = table["node"].to_numpy()
        a, b, alike = _lookalikes(table, threshold)
        links = link_summary(ids, np.ones(len(ids)), a, b)
        expected = np.bincount(a, 1 / _chance(np.maximum(alike, threshold), depth), len(ids))
        return links.append_column("expected", pa.array(expected[np.isin(ids, links["a"].to_numpy())]))

    return work


def _branches(nodes: DataFrame, depth: int) -> DataFrame:
    """The nodes below each branch of the forest at this depth, in tiles."""
    prefix = F.expr(f"substring(signature, tree * {2 * DEPTH} + 1, {2 * depth})")
    leaves = (
        nodes.select("node", "signature", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree"))
        .select("node", F.xxhash64("tree", prefix).alias("branch"))
    )
    # Trees often bring the same documents together: such a set is compared once.
    branches = (
        leaves.groupBy("branch")
        .agg(F.count(F.lit(1)).alias("n"), F.min("node").alias("low"), F.max("node").alias("high"),
             F.bit_xor(F.xxhash64("node")).alias("all"))
        .where("n > 1")
        .groupBy("n", "low", "high", "all")
        .agg(F.min("branch").alias("branch"))
        .select("branch")
    )
    members = leaves.join(branches, "branch").join(nodes.select("node", "signature"), "node")
    return tiles(members, "branch", "node", 1024).drop("branch")


def _candidates(nodes: DataFrame, threshold: float, target_recall: float) -> tuple[DataFrame, int]:
    """Links between nodes whose signatures look alike, from prefixes as short as the target needs, and their depth."""
    for depth in range(DEPTH, 0, -1):
        links = map_groups(
            _branches(nodes, depth), ["tile"], _alike(threshold, depth), "a long, b long, linked long, expected double"
        )
        links = staged(links, "lookalikes")
        found, expected = links.agg(F.sum("linked") / 2, F.sum("expected")).first()
        # Where nothing is found, the search ends once it would have found links at the threshold itself.
        if found >= target_recall * expected if found else _chance(threshold, depth) >= target_recall:
            break
    return links, depth


def candidate_pairs(nodes: DataFrame, threshold: float, depth: int) -> DataFrame:
    """The pairs a < b of `nodes` (node, signature) with a common prefix whose signatures look alike."""

    def work(table: pa.Table) -> pa.Table | None:
        a, b, _ = _lookalikes(table, threshold)
        pairs = np.sort(table["node"].to_numpy()[np.stack([a, b])], axis=0)
        return pa.table({"a": pairs[0], "b": pairs[1]})

    return map_groups(_branches(nodes, depth), ["tile"], work, "a long, b long").distinct()


def _loose_groups(candidates: DataFrame, groups: DataFrame) -> DataFrame:
    """Roots of the groups whose candidate pairs hold fewer sets than the tiles of all their members would."""
    linked = candidates.groupBy(F.col("a").alias("node")).agg(F.sum("linked").alias("linked"))
    sizes = groups.join(linked, "node").groupBy("root").agg(F.count(F.lit(1)).alias("n"), F.sum("linked").alias("sets"))
    return sizes.where((F.col("n") > _BLOCK) & (F.col("sets") < F.col("n") * F.col("n") / _BLOCK)).select("root")


def _pair_links(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Links among `pairs` by the exact similarity of their `sets` (node, copies, grams as an array)."""
    one, two = (sets.select(*[F.col(c).alias(f"{c}_{s}") for c in ("node", "copies", "grams")]) for s in "ab")
    both = pairs.join(one, F.col("a") == F.col("node_a")).join(two, F.col("b") == F.col("node_b"))
    common = F.size(F.array_intersect("grams_a", "grams_b"))
    union = F.size("grams_a") + F.size("grams_b") - common
    ways = [F.struct(F.col(a).alias("a"), F.col(b).alias("b"), F.col(f"copies_{b}").alias("linked")) for a, b in ("ab", "ba")]
    return both.where(common >= (threshold - 1e-6) * union).select(F.inline(F.array(*ways)))


def _overlap(threshold: float):
    def work(table: pa.Table) -> pa.Table | None:
        ids, copies = table["node"].to_numpy(), table["copies"].to_numpy()
        sets = [np.frombuffer(s, np.int64) for s in table["grams"].to_pylist()]
        sizes = np.array([len(s) for s in sets])
        row = np.repeat(np.arange(len(ids)), sizes)
        _, column, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        shared = uses[column] > 1
        row, column = row[shared], np.unique(column[shared], return_inverse=True)[1]
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        one, two = sides(table["side"].to_numpy())
        common = np.zeros((len(one), len(two)), np.float32)
        width = 4096
        for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
            low, high = np.searchsorted(column, [start, start + width])
            has = np.zeros((len(ids), width), np.float32)
            has[row[low:high], column[low:high] - start] = 1
            common += has[one] @ has[two].T
        union = sizes[one][:, None] + sizes[two] - common
        a, b = np.nonzero(common >= threshold * union - 1e-6 * union)
        a, b = one[a], two[b]
        if one is two:
            a, b = a[a < b], b[a < b]
        return link_summary(ids, copies, a, b)

    return work


def _with_ngrams(docs: DataFrame, wanted: DataFrame, kind: str = "binary") -> DataFrame:
    """`wanted` (text_key, node, copies, root) with the exact n-grams of each node's text, as binary or array<long>."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = (ngrams(t.as_py()).view(np.int64) for t in batch.column(3))
            if kind == "binary":
                grams = pa.array([s.tobytes() for s in sets], pa.binary())
            else:
                grams = pa.array(list(sets), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], grams], ["node", "copies", "root", "grams"])

    texts = docs.select(F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), _text_key())
    found = texts.join(wanted, "text_key").select("node", "copies", "root", "text")
    return found.mapInArrow(run, f"node long, copies long, root long, grams {kind}").dropDuplicates(["node"])


def document_classes(
    docs: DataFrame, threshold: float = THRESHOLD, target_recall: float = TARGET_RECALL
) -> tuple[DataFrame, DataFrame]:
    """Sketches of all rows of `docs` (doc_id, text) and the class of every distinct set of n-grams."""
    rows = staged(_sketches(docs), "sketches")
    nodes = staged(
        rows.groupBy("node").agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("doc_id").alias("first_id"),
            F.min("text_key").alias("text_key"),
            F.first("signature").alias("signature"),
        ),
        "texts",
    )
    candidates, depth = _candidates(nodes, threshold, target_recall)
    groups = components(candidates)
    wanted = groups.join(nodes.select("node", "copies", "text_key"), "node")
    loose = staged(_loose_groups(candidates, groups), "loose-groups")
    some_loose = not loose.isEmpty()
    dense = wanted.join(loose, "root", "left_anti") if some_loose else wanted
    dealt = tiles(_with_ngrams(docs, dense), "root", "node", _BLOCK).drop("root")
    links = map_groups(dealt, ["tile"], _overlap(threshold), "a long, b long, linked long")
    if some_loose:
        apart = wanted.join(loose, "root", "left_semi")
        pairs = candidate_pairs(nodes.join(apart, "node", "left_semi"), threshold, depth)
        sets = staged(_with_ngrams(docs, apart, "array<long>"), "ngram-sets")
        links = links.unionByName(_pair_links(pairs, sets, threshold))
    return rows, link_classes(nodes, staged(links, "document-links"))


def near_documents(docs: DataFrame, threshold: float = THRESHOLD, target_recall: float = TARGET_RECALL) -> DataFrame:
    """One row per row of `docs`: doc_id, class_id and n_links.

    Two documents link when the Jaccard similarity of their sets of five-word n-grams
    is at least `threshold`; n_links counts the other documents linked directly,
    exact copies included. class_id is the smallest doc_id that links reach. Texts
    of fewer than five words are alike if all words agree; texts without words
    (null, empty, blanks) are copies of each other. Rows without a doc_id take part;
    class_id is null only where no row of the class has one.
    """
    rows, classes = document_classes(docs, threshold, target_recall)
    return rows.select("doc_id", "node").join(classes, "node").select("doc_id", "class_id", "n_links")


def one_of_each_class(docs: DataFrame, threshold: float = THRESHOLD, target_recall: float = TARGET_RECALL) -> DataFrame:
    """`docs` with one row of each class, unchanged: that of the smallest doc_id (null ids last)."""
    rows, classes = document_classes(docs, threshold, target_recall)
    class_key = F.coalesce(F.col("class_id"), F.col("node"))
    first = F.min(F.struct(F.col("doc_id").isNull(), F.col("doc_id"), F.col("text_key"))).alias("first")
    # Copies first, then classes: a class of many copies is small by the time its rows meet.
    firsts = rows.groupBy("node").agg(first).join(classes, "node")
    keep = firsts.groupBy(F.col("class_id").isNull(), class_key).agg(F.min("first").alias("first"))
    keep = staged(keep.select("first.doc_id", "first.text_key"), "kept")
    # The documents travel in one column, so that none of theirs can clash with helpers.
    keyed = docs.select(F.struct(*docs.columns).alias("doc"), F.col("doc_id").alias("id"), _text_key().alias("text"))
    kept = keyed.join(keep, (F.col("text") == F.col("text_key")) & F.col("id").eqNullSafe(keep["doc_id"]))
    return kept.dropDuplicates(["text", "id"]).select("doc.*")
