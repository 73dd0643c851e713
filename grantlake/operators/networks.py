"""Communities of inventors who mostly patent with each other.

Every inventor starts alone.  In each round the inventors look at the groups
of their co-inventors and join the one with which they share the most patents
beyond what chance would give; a random half moves at a time, so neighbours
do not swap places for ever.  When few still move, each group becomes one
node and the rounds start again on this smaller graph, until nothing changes.
All of it is joins and sums that combine before their shuffle: no inventor's
co-inventors, however many, are gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlake.session import written

ROUNDS = 8
LEVELS = 10
STILL_MOVING = 0.02


def shared_patents(patent_inventor: DataFrame) -> DataFrame:
    """(a, b, w): the distinct patents that each pair of inventors has together, a < b."""
    teams = patent_inventor.groupBy("patent_id").agg(F.sort_array(F.collect_set("inventor_id")).alias("team"))
    first = teams.filter(F.size("team") > 1).select("team", F.posexplode("team").alias("i", "a"))
    pairs = first.select("a", F.explode(F.slice("team", F.col("i") + 2, F.size("team"))).alias("b"))
    return pairs.groupBy("a", "b").agg(F.count(F.lit(1)).cast("double").alias("w"))


def _moved(both: DataFrame, labels: DataFrame, total: float, turn: int) -> DataFrame:
    """(node, degree, label, moved) after one round."""
    weights = labels.groupBy("label").agg(F.sum("degree").alias("label_degree"))
    near = (
        both.filter("a <> b").join(labels.select(F.col("node").alias("b"), "label"), "b")
        .groupBy(F.col("a").alias("node"), "label").agg(F.sum("w").alias("w"))
    )
    stay = labels.select("node", "label", F.lit(0.0).alias("w"))
    own = labels.select("node", "degree", F.col("label").alias("own"))
    options = near.unionByName(stay).groupBy("node", "label").agg(F.sum("w").alias("w")).join(own, "node").join(weights, "label")
    here = F.col("label") == F.col("own")
    others = F.col("label_degree") - F.when(here, F.col("degree")).otherwise(0.0)
    gain = F.round(F.col("w") - F.col("degree") * others / F.lit(2 * total), 9)
    best = options.groupBy("node", "degree", "own").agg(F.max(F.struct(gain.alias("gain"), here.alias("here"), F.col("label").alias("label"))).alias("best"))
    turns = F.pmod(F.xxhash64("node", F.lit(turn)), F.lit(2)) == 0
    label = F.when(turns, F.col("best.label")).otherwise(F.col("own"))
    return best.select("node", "degree", label.alias("label"), (label != F.col("own")).alias("moved"))


def inventor_communities(patent_inventor: DataFrame) -> DataFrame:
    """(inventor_id, community) for every inventor who shares a patent with another.

    A community is named by its smallest inventor id; people whom no chain of
    shared patents connects are never in one.
    """
    edges = written(shared_patents(patent_inventor))
    total = edges.agg(F.sum("w")).first()[0]
    members = edges.select(F.explode(F.array("a", "b")).alias("inventor_id")).distinct().select(
        "inventor_id", F.xxhash64("inventor_id").alias("node")
    )
    if total is None:
        return members.select("inventor_id", F.col("inventor_id").alias("community"))
    number = lambda c: F.xxhash64(c).alias(c)
    both = edges.select(number("a"), number("b"), "w")
    both = written(both.unionByName(both.select(F.col("b").alias("a"), F.col("a").alias("b"), "w")))
    for level in range(LEVELS):
        # A loop stands for the links inside a group, counted from both ends.
        labels = written(both.groupBy(F.col("a").alias("node")).agg(F.sum("w").alias("degree")).withColumn("label", F.col("node")))
        nodes, any_moved = labels.count(), False
        for turn in range(ROUNDS):
            after = written(_moved(both, labels, total, level * ROUNDS + turn))
            moved = after.filter("moved").count()
            labels, any_moved = after.drop("moved"), any_moved or moved > 0
            if moved <= STILL_MOVING * nodes and turn:
                break
        if not any_moved:
            break
        renamed = labels.select("node", "label")
        members = written(members.join(renamed, "node").select("inventor_id", F.col("label").alias("node")))
        both = written(
            both.join(renamed.select(F.col("node").alias("a"), F.col("label").alias("x")), "a")
            .join(renamed.select(F.col("node").alias("b"), F.col("label").alias("y")), "b")
            .groupBy(F.col("x").alias("a"), F.col("y").alias("b")).agg(F.sum("w").alias("w"))
        )
    names = members.groupBy("node").agg(F.min("inventor_id").alias("community"))
    return members.join(names, "node").select("inventor_id", "community")
