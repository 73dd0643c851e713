"""Grouping patents into themes by the wording of their texts."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grantlake.functions.rows import literal_rows
from grantlake.session import ensure_checkpoint_dir


def patent_themes(weights: DataFrame, k: int = 20, restarts: int = 5, seed: int = 42) -> DataFrame:
    """(patent_id, theme): at most ``k`` groups of patents with similar term weights.

    ``weights`` holds (patent_id, term, tfidf) over a bounded vocabulary.
    k-means runs ``restarts`` times from different starts and the tightest
    grouping is kept.  With ``k`` different descriptions or fewer, each is a
    theme of its own.  Empty when ``weights`` is empty.
    """
    spark = weights.sparkSession
    ensure_checkpoint_dir(spark)
    terms = [r.term for r in weights.select("term").distinct().orderBy("term").collect()]  # the vocabulary
    if not terms:
        return literal_rows(spark, [], "patent_id string, theme int")
    by_term = F.map_from_entries(F.collect_list(F.struct("term", F.round("tfidf", 9))))
    point = F.transform(F.array(*map(F.lit, terms)), lambda t: F.coalesce(F.col("by_term")[t], F.lit(0.0)))
    points = weights.groupBy("patent_id").agg(by_term.alias("by_term")).select("patent_id", point.alias("point"))
    points = points.select("*", F.xxhash64("point").alias("description")).checkpoint()

    different = [r.description for r in points.select("description").distinct().limit(k + 1).collect()]
    if len(different) <= k:
        numbered = literal_rows(spark, list(zip(different, range(1, k + 1))), "description bigint, theme int")
        return points.join(F.broadcast(numbered), "description").select("patent_id", "theme")

    vectors = points.select("patent_id", array_to_vector("point").alias("features"))
    models = [KMeans(k=k, seed=seed + i, maxIter=50).fit(vectors) for i in range(restarts)]
    best = min(models, key=lambda m: (m.summary.clusterSizes.count(0), m.summary.trainingCost))
    return best.transform(vectors).select("patent_id", (F.col("prediction") + 1).alias("theme"))


def theme_terms(themes: DataFrame, weights: DataFrame, k: int = 10) -> DataFrame:
    """(theme, position, term, mean_tfidf): the ``k`` terms of highest mean weight in each theme."""
    sizes = themes.groupBy("theme").agg(F.count(F.lit(1)).alias("size"))
    sums = weights.join(themes, "patent_id").groupBy("theme", "term").agg(F.sum("tfidf").alias("total"))
    means = sums.join(sizes, "theme").select("theme", "term", (F.col("total") / F.col("size")).alias("mean_tfidf"))
    order = Window.partitionBy("theme").orderBy(F.round("mean_tfidf", 9).desc(), "term")  # at most the vocabulary
    ranked = means.select("theme", F.row_number().over(order).alias("position"), "term", "mean_tfidf")
    return ranked.filter(F.col("position") <= k)
