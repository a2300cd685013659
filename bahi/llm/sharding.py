"""Sharding by a hierarchical weighted hash tree.

A document descends region, rack and shard. At each level every child draws
``-ln(u) / weight`` with ``u`` hashed from the document's key and the child's path, and the
smallest draw wins, so a child is chosen in proportion to its weight. A draw depends on
nothing but the key, the path and that child's weight: when a weight changes, rows move
only into or out of that child, and the choices inside all other subtrees stand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bahi.session import checkpointed

# region -> rack -> shard -> weight; a rack or region weighs as much as its shards together.
Tree = dict[str, dict[str, dict[int, float]]]

_UNIT = float(1 << 52)


def balanced_tree(shards: int, per_rack: int = 2, racks_per_region: int = 2) -> Tree:
    """A tree of equally weighted shards, filled rack by rack and region by region."""
    tree: Tree = {}
    for shard in range(shards):
        rack = shard // per_rack
        region = tree.setdefault(f"region{rack // racks_per_region}", {})
        region.setdefault(f"rack{rack}", {})[shard] = 1.0
    return tree


def add_shard(tree: Tree, shard: int, weight: float = 1.0) -> Tree:
    """The tree with one more shard in a region of its own, which takes rows only into itself.

    A shard put into an existing region would raise that region's weight as well, and some of
    the rows drawn in would settle on the region's older shards.
    """
    return {**tree, f"region+{shard}": {f"rack+{shard}": {shard: weight}}}


def _winner(key: Column, path: str, weights: dict) -> Column:
    """The child (by its position) with the smallest weighted hash draw."""
    draws = []
    for position, (name, weight) in enumerate(weights.items()):
        bits = F.xxhash64(key, F.lit(f"{path}/{name}")).bitwiseAND(F.lit((1 << 52) - 1))
        draws.append(F.struct((-F.log((bits + F.lit(0.5)) / F.lit(_UNIT)) / F.lit(float(weight))).alias("draw"),
                              F.lit(position).alias("child")))
    if len(draws) == 1:
        return F.lit(0)
    return F.array_min(F.array(*draws)).getField("child")


def _choice(parent: Column, options: list[Column]) -> Column:
    """The option at the position that ``parent`` holds; the others are not evaluated."""
    out = options[-1]
    for position in range(len(options) - 2, -1, -1):
        out = F.when(parent == position, options[position]).otherwise(out)
    return out


def place(df: DataFrame, key: str, tree: Tree, name: str = "shard") -> DataFrame:
    """Add ``name``: the shard that ``key`` reaches in ``tree``. A null key is a key like others."""
    regions = [(region, racks) for region, racks in tree.items()]
    weights = {region: sum(sum(s.values()) for s in racks.values()) for region, racks in regions}
    k = F.col(key)
    region_at, rack_at = f"__{name}_region", f"__{name}_rack"
    out = df.withColumn(region_at, _winner(k, "", weights))
    # Racks are numbered through, so one column names region and rack together.
    racks, options = [], []
    for region, children in regions:
        first = len(racks)
        racks += [(f"/{region}/{rack}", shards) for rack, shards in children.items()]
        inner = _winner(k, f"/{region}", {rack: sum(s.values()) for rack, s in children.items()})
        options.append(inner + F.lit(first))
    out = out.withColumn(rack_at, _choice(F.col(region_at), options))
    leaves = [F.element_at(F.array(*[F.lit(s) for s in shards]), _winner(k, path, shards) + 1)
              for path, shards in racks]
    return out.withColumn(name, _choice(F.col(rack_at), leaves)).drop(region_at, rack_at)


def number_in_shards(df: DataFrame, shard: str, key: str, name: str = "slot", cells: int = 1024) -> DataFrame:
    """Add ``name``: positions 0, 1, 2, ... without gaps inside each shard.

    A shard may hold a large part of all rows, so it is numbered in ``cells`` parts by the hash
    of the key, shifted by the row counts of the parts before. The counts have at most
    shards x cells rows, which bounds what is broadcast. Repeated keys get different positions.
    """
    cell = F.pmod(F.xxhash64(key), F.lit(cells)).cast("int")
    celled = df.withColumn("__cell", cell)
    counts = celled.groupBy(shard, "__cell").agg(F.count(F.lit(1)).alias("__rows"))
    before = Window.partitionBy(shard).orderBy("__cell").rowsBetween(Window.unboundedPreceding, -1)
    offsets = checkpointed(counts.select(
        shard, "__cell", F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__offset")))
    inside = Window.partitionBy(shard, "__cell").orderBy(*[F.col(c) for c in dict.fromkeys([key, *df.columns])])
    numbered = celled.withColumn("__row", F.row_number().over(inside))
    return (numbered.join(F.broadcast(offsets), [shard, "__cell"])
            .withColumn(name, F.col("__offset") + F.col("__row") - 1)
            .select(*df.columns, name))
