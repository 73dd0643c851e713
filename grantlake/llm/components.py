"""Connected components of a graph given as an edge table.

Each round every node hooks onto the smallest of itself and its neighbours
under a pseudo-random order, and the graph is contracted along those hooks.
The random order keeps hook chains short, so long paths need a number of
rounds in proportion to the logarithm of their length.  Hooks are resolved
from the last round back to the first.  No node's neighbours are ever
gathered in one place: every step is a join or a ``min`` that combines before
its shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlake.llm.common import checkpointed


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node that has an edge to another node.

    ``component`` is the smallest node of the component.  Nodes may be of any
    type that can be ordered; edges with a missing end, loops and repeated
    edges are allowed and ignored.
    """
    e = edges.select(F.col(a).alias("a"), F.col(b).alias("b")).filter(F.col("a") != F.col("b"))
    e = checkpointed(e.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    empty = e.select(F.col("a").alias("node"), F.col("a").alias("hook")).limit(0)
    hooks: list[DataFrame] = []
    while not e.isEmpty():
        both = e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b")))
        order = lambda c: F.struct(F.xxhash64(c, F.lit(len(hooks))).alias("h"), F.col(c).alias("n"))
        hook = checkpointed(
            both.groupBy("a").agg(F.min(order("b")).alias("m"))
            .select(F.col("a").alias("node"), F.least(order("a"), "m").getField("n").alias("hook"))
        )
        hooks.append(hook)
        ends = e.join(hook.select(F.col("node").alias("a"), F.col("hook").alias("x")), "a").join(
            hook.select(F.col("node").alias("b"), F.col("hook").alias("y")), "b"
        )
        e = checkpointed(
            ends.filter("x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()
        )

    def resolve(later: DataFrame | None, hook: DataFrame) -> DataFrame:
        if later is None:
            return hook.select("node", F.col("hook").alias("root"))
        up = later.select(F.col("node").alias("hook"), F.col("root"))
        return checkpointed(hook.join(up, "hook", "left").select("node", F.coalesce("root", "hook").alias("root")))

    roots = reduce(resolve, reversed(hooks), None)
    if roots is None:
        return empty.withColumnRenamed("hook", "component")
    smallest = roots.groupBy("root").agg(F.min("node").alias("component"))
    return roots.join(smallest, "root").select("node", "component")
