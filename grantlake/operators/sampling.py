"""Exact, reproducible stratified sampling.

Each row gets a hash-derived random key; a stratum keeps the ``quota`` rows
with the smallest keys, which is a uniform draw without replacement.  To
find them without sorting a whole stratum in one task, keys are grouped
into ``buckets`` ranges: a small histogram of (stratum, bucket) counts says
which buckets lie wholly inside the quota, and only the one boundary bucket
per stratum is ranked row by row.  A stratum holding a third of all rows is
therefore still processed by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grantlake.functions.random import hash64


def stratified_sample(
    df: DataFrame,
    stratum: str = "year",
    key: str = "patent_id",
    cap: int = 100_000,
    seed: int = 42,
    bucket_bits: int = 12,
) -> DataFrame:
    """Cap ``df`` at ``cap`` rows by an equal random quota per stratum.

    If ``df`` has at most ``cap`` rows it is returned whole.  Otherwise,
    with Y strata, quota = max(1, cap div Y) and each stratum keeps
    min(its size, quota) rows; unused quota is not passed on.  ``key`` must
    identify rows; another ``seed`` gives another draw.
    """
    cols = df.columns
    h = hash64(seed, "stratified-sample", key)
    keyed = df.select("*", h.alias("_h"), F.shiftrightunsigned(h, 64 - bucket_bits).alias("_b"))
    total = df.select(F.count(F.lit(1))).scalar()
    strata = df.select(F.count_distinct(F.col(stratum))).scalar()
    quota = F.greatest(F.lit(1).cast("long"), F.floor(F.lit(cap) / strata).cast("long"))

    hist = keyed.groupBy(stratum, "_b").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(stratum).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    hist = hist.select(
        F.col(stratum).alias("_s"), F.col("_b").alias("_hb"), "_n",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"),
    )
    # The histogram has at most strata x 2**bucket_bits rows; adaptive
    # execution broadcasts it when its measured size allows.
    joined = keyed.join(hist, keyed[stratum].eqNullSafe(hist["_s"]) & (keyed["_b"] == hist["_hb"]))
    inside = joined.filter(F.col("_before") + F.col("_n") <= quota)
    edge = joined.filter((F.col("_before") < quota) & (F.col("_before") + F.col("_n") > quota))
    rank = F.row_number().over(Window.partitionBy("_s", "_hb").orderBy("_h", key))
    edge = edge.select("*", rank.alias("_r")).filter(F.col("_r") <= quota - F.col("_before"))
    sampled = inside.select(*cols).unionByName(edge.select(*cols))
    return df.filter(total <= F.lit(cap)).unionByName(sampled.filter(total > F.lit(cap)))
