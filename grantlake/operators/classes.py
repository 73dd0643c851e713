"""Technology classes that patents combine."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlake.functions.rows import literal_rows


def frequent_class_sets(patent_cpc: DataFrame, min_patents: int = 3) -> DataFrame:
    """(classes, size, patent_count, lift) of each set of two or more classes on ``min_patents`` patents.

    A class is the first three characters of a subclass.  ``classes`` joins
    them with '|' in order; lift compares how often they occur together with
    how often they would if they were independent.  The sets come from a
    frequent-pattern tree, which Spark grows apart for each group of classes.
    """
    baskets = (
        patent_cpc.filter(F.col("subclass") != "").groupBy("patent_id")
        .agg(F.collect_set(F.substring("subclass", 1, 3)).alias("items"))
    ).select("items").persist()
    try:
        n = baskets.count()
        if n < min_patents:
            return literal_rows(patent_cpc.sparkSession, [], "classes string, size int, patent_count bigint, lift double")
        # The support is a share that is rounded up to patents, so half a patent less is safe.
        sets = FPGrowth(itemsCol="items", minSupport=(min_patents - 0.5) / n).fit(baskets).freqItemsets
        sets = sets.checkpoint()
    finally:
        baskets.unpersist()
    alone = sets.filter(F.size("items") == 1).select(F.col("items")[0].alias("class"), (F.col("freq") / n).alias("usual"))
    joined = sets.filter(F.size("items") > 1).select(
        F.array_join(F.sort_array("items"), "|").alias("classes"), F.size("items").alias("size"), "freq", F.explode("items").alias("class")
    )
    return joined.join(alone, "class").groupBy("classes", "size", F.col("freq").alias("patent_count")).agg(
        (F.col("patent_count") / n / F.product("usual")).alias("lift")
    )
