"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laborstat.llm.staging import staged


def components(links: DataFrame) -> DataFrame:
    """The component of every node of `links` (columns a, b: long).

    Returns node and root, the smallest node that links reach from it. Every
    pass gives each node the smallest label among its neighbours and then the
    label of that label, so long chains shrink by half. Labels are written to
    the shared folder after each pass; the driver sees only the number of
    changes. An empty table gives an empty table.
    """
    both = staged(
        links.select("a", "b").union(links.select(F.col("b"), F.col("a"))).where("a <> b").distinct(), "links"
    )
    labels = staged(both.groupBy(F.col("a").alias("node")).agg(F.least("a", F.min("b")).alias("root")), "labels")
    while True:
        near = both.join(labels, both.b == labels.node).groupBy(F.col("a").alias("node")).agg(F.min("root").alias("near"))
        lower = labels.join(near, "node").select("node", F.col("root").alias("old"), F.least("root", "near").alias("up"))
        further = labels.select(F.col("node").alias("up"), F.col("root").alias("far"))
        moved = lower.join(further, "up", "left").select(
            "node", "old", F.least("up", F.coalesce("far", "up")).alias("root")
        )
        moved = staged(moved, "labels")
        labels = moved.select("node", "root")
        if moved.where("root <> old").isEmpty():
            return labels


def link_classes(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """What the links between distinct contents mean for their copies.

    `nodes` has one row per distinct content: node, copies (how many rows hold it)
    and first_id (the smallest of their ids). `links` has a, b and linked: pairs of
    nodes that suffice to connect every component, and in linked a part of the
    number of rows that a links with. Returns node, n_links (the other rows that a
    row of this content links with, its own copies included) and class_id (the
    smallest id in the component).
    """
    counted = links.groupBy(F.col("a").alias("node")).agg(F.sum("linked").alias("linked"))
    found = nodes.select("node", "copies", "first_id").join(counted, "node", "left")
    found = found.join(components(links), "node", "left").withColumn("root", F.coalesce("root", "node"))
    found = staged(found, "classes")
    smallest = found.groupBy("root").agg(F.min("first_id").alias("class_id"))
    n_links = F.coalesce("linked", F.lit(0)) + F.col("copies") - 1
    return found.join(smallest, "root").select("node", n_links.cast("long").alias("n_links"), "class_id")
