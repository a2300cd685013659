"""Connected components by contraction, with the edges spread over the cluster at every step."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bahi.session import checkpointed


def _roots(parent: DataFrame) -> DataFrame:
    """Follow each ``node``'s ``up`` to the top by doubling the steps; ``up`` never exceeds ``node``."""
    while True:
        above = parent.select(F.col("node").alias("up"), F.col("up").alias("top"))
        jumped = checkpointed(parent.join(above, "up", "left").select(
            "node", F.coalesce("top", "up").alias("up"), (F.col("top") < F.col("up")).alias("moved")))
        parent = jumped.select("node", "up")
        if jumped.where("moved").isEmpty():
            return parent


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it reaches, for every node of the edges ``a``, ``b``.

    Each round joins every node to its smallest neighbour, follows these joins to their end and
    keeps the edges between what remains apart. No neighbour list is ever gathered.
    """
    found = None
    edges = checkpointed(edges.select("a", "b").where("a <> b").distinct())
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        parent = checkpointed(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("up"))
                              .select("node", F.least("node", "up").alias("up")))
        roots = _roots(parent)
        first, second = roots.toDF("a", "root_a"), roots.toDF("b", "root_b")
        edges = checkpointed(edges.join(first, "a").join(second, "b").where("root_a <> root_b")
                             .select(F.col("root_a").alias("a"), F.col("root_b").alias("b")).distinct())
        if found is None:
            found = roots.toDF("node", "component")
        else:
            later = roots.toDF("component", "lower")
            found = checkpointed(found.join(later, "component", "left")
                                 .select("node", F.coalesce("lower", "component").alias("component")))
    if found is None:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return found
