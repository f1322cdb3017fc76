"""Work on groups of rows that need each other, in tasks of bounded size.

`tiles` deals every group into blocks and gives each pair of blocks a tile of
its own, so that a group of any size is compared in full while no task holds
more than two blocks. `map_groups` hands whole groups (or tiles) to a Python
function, many small ones from each Arrow batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def tiles(rows: DataFrame, group: str, ident: str, block_rows: int) -> DataFrame:
    """Rows repeated once for each tile they belong to.

    A group of n rows has ceil(n / block_rows) blocks; `ident` decides the block
    of a row. Adds `tile` (long: names the group and pair of blocks), and `side`:
    0 for a tile of one block with itself, else 1 or 2 for the two blocks.
    """
    sizes = rows.groupBy(group).agg(F.ceil(F.count(F.lit(1)) / block_rows).cast("int").alias("_blocks"))
    dealt = (
        rows.join(sizes, group)
        .withColumn("_own", F.pmod(F.xxhash64(F.lit("block"), F.col(ident)), F.col("_blocks")))
        .withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_blocks").cast("long") - 1)))
    )
    first, second = F.least("_own", "_other"), F.greatest("_own", "_other")
    side = F.when(F.col("_own") == F.col("_other"), 0).when(F.col("_own") < F.col("_other"), 1).otherwise(2)
    return (
        dealt.withColumn("tile", F.struct(F.col(group).alias("of"), first.alias("a"), second.alias("b")))
        .withColumn("side", side.cast("int"))
        .drop("_blocks", "_own", "_other")
    )


def map_groups(
    rows: DataFrame, keys: list[str], work: Callable[[pa.Table], pa.Table | None], schema: str
) -> DataFrame:
    """Applies `work` to the rows of each distinct combination of `keys`.

    `work` gets a table with a column `_key` beside the others. Only the group
    being read is held in memory, so groups must be bounded (see `tiles`).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        held_key = None
        for batch in batches:
            if not batch.num_rows:
                continue
            keys_here = batch.column("_key").to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero(keys_here[1:] != keys_here[:-1]) + 1
            table = pa.Table.from_batches([batch])
            for start, end in zip([0, *cuts], [*cuts, batch.num_rows]):
                if held and keys_here[start] != held_key:
                    yield from _batches(work(pa.concat_tables(held)))
                    held = []
                held_key = keys_here[start]
                held.append(table.slice(start, end - start))
        if held:
            yield from _batches(work(pa.concat_tables(held)))

    keyed = rows.withColumn("_key", F.xxhash64(*keys)).drop(*keys)
    return keyed.repartition("_key").sortWithinPartitions("_key").mapInArrow(run, schema)


def _batches(table: pa.Table | None) -> Iterator[pa.RecordBatch]:
    if table is not None and table.num_rows:
        yield from table.combine_chunks().to_batches()


def link_summary(ids: np.ndarray, copies: np.ndarray, a: np.ndarray, b: np.ndarray) -> pa.Table:
    """A tile's links (indexes a[i], b[i]; each pair once) as one row per linked node.

    a: the node; b: the node that stands for all that its links reach within the
    tile; linked: how many rows it links with here, given the `copies` of each node.
    """
    linked = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
    root, some = spanning_links(len(ids), a, b), linked > 0
    return pa.table({"a": ids[some], "b": ids[root][some], "linked": linked[some].astype(np.int64)})


def sides(side: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rows to compare with each other in a tile: two blocks, or one with itself."""
    if side[0] == 0:
        every = np.arange(len(side))
        return every, every
    return np.flatnonzero(side == 1), np.flatnonzero(side == 2)


def spanning_links(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of `n` items the smallest item that the links (left[i], right[i]) reach."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[left], root[right])
        new = root.copy()
        np.minimum.at(new, left, low)
        np.minimum.at(new, right, low)
        new = new[new]
        if np.array_equal(new, root):
            return root
        root = new
