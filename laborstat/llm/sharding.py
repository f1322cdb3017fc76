"""Sharding by a hierarchical weighted hash tree.

A key descends from regions to racks to shards. At each level every child
draws a number from the hash of key and child, scaled by the child's weight,
and the smallest draw wins. A child's draws do not depend on its siblings, so
a changed weight moves keys only into or out of that child's subtree.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# region -> rack -> shard -> weight
Tree = Mapping[str, Mapping[str, Mapping[int, float]]]


def even_tree(shards: int, per_rack: int = 4, racks_per_region: int = 2) -> Tree:
    """Shards 0 to `shards` - 1 of weight 1, dealt into racks and regions."""
    tree: dict[str, dict[str, dict[int, float]]] = {}
    for shard in range(shards):
        rack = shard // per_rack
        region = f"region-{rack // racks_per_region}"
        tree.setdefault(region, {}).setdefault(f"rack-{rack}", {})[shard] = 1.0
    return tree


def with_region(tree: Tree, region: str, racks: Mapping[str, Mapping[int, float]]) -> Tree:
    """The tree with one more region. Keys move only from the old regions into the new one."""
    if region in tree:
        raise ValueError(f"{region} exists")
    return {**tree, region: racks}


def _draw(key: Column, place: str, weight: float) -> Column:
    """An exponential variable of rate `weight`: the smallest of several picks each in proportion to its weight."""
    uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(place)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    return -F.log(uniform) / F.lit(float(weight))


def _winner(key: Column, places: Mapping[str, float]) -> Column:
    names = sorted(place for place, weight in places.items() if weight > 0)
    if len(names) == 1:
        return F.lit(names[0])
    draws = [F.struct(_draw(key, place, places[place]).alias("draw"), F.lit(place).alias("place")) for place in names]
    return F.least(*draws)["place"]


def shard_of(key: Column, tree: Tree) -> Column:
    """The shard (int) of `key`, decided by the key and the tree alone. A null key is a key like any other.

    Children of weight 0 get nothing. An empty tree is an error.
    """
    weights = {
        region: {rack: sum(shards.values()) for rack, shards in racks.items()} for region, racks in tree.items()
    }
    regions = {region: sum(racks.values()) for region, racks in weights.items()}
    if not sum(regions.values()):
        raise ValueError("the tree has no shard with a weight")
    region = _winner(key, regions)
    found = F.lit(None).cast("int")
    for r in sorted(tree):
        if not regions[r]:
            continue
        rack = _winner(key, {f"{r}/{k}": w for k, w in weights[r].items()})
        inside = F.lit(None).cast("int")
        for k in sorted(tree[r]):
            if weights[r][k]:
                shard = _winner(key, {f"{r}/{k}/{s}": w for s, w in tree[r][k].items()})
                inside = F.when(rack == f"{r}/{k}", F.element_at(F.split(shard, "/"), -1).cast("int")).otherwise(inside)
        found = F.when(region == r, inside).otherwise(found)
    return found
