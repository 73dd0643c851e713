"""Exact global row numbers without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one
task.  Here the rows are sorted once with a range-partitioned global sort
(its sampled bounds split even a key that holds a third of the rows), each
sorted slice numbers its own rows, and a slice's offset is the total size
of the slices before it.  The numbered rows are checkpointed first, so the
slice numbering is fixed before slice sizes are counted, and a lost
executor cannot renumber them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LOW_BITS = (1 << 33) - 1  # monotonically_increasing_id keeps the in-slice position here


def global_row_number(df: DataFrame, order: list[Column], name: str = "row_number") -> DataFrame:
    """``df`` plus ``name``: the 1-based position of each row under ``order``.

    ``order`` must be a total order (end it with a unique key) for the
    numbers to be deterministic.  Requires a checkpoint directory, read
    from the session (``spark.checkpoint.dir``).
    """
    from grantlake.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(df.sparkSession)
    cols = df.columns
    numbered = df.orderBy(*order).select(*cols, F.monotonically_increasing_id().alias("_mid"))
    numbered = numbered.checkpoint(eager=True)
    numbered = numbered.select(
        *cols, F.shiftright("_mid", 33).alias("_slice"), F.col("_mid").bitwiseAND(_LOW_BITS).alias("_pos")
    )
    sizes = numbered.groupBy("_slice").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    # One row per slice: bounded by the number of partitions, so it is broadcast.
    offsets = sizes.select("_slice", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    return numbered.join(F.broadcast(offsets), "_slice").select(
        *cols, (F.col("_offset") + F.col("_pos") + 1).cast("long").alias(name)
    )
