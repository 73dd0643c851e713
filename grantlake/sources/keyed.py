"""Keyed tables for incremental jobs: logs of per-batch minima, and
published result tables.

A :class:`KeyedLog` holds one row per key as the per-key minimum (or
maximum) over everything ever appended.  Appends cost work in proportion to
the rows appended; a repeated append of the same batch rewrites its own
folder, and since ``min`` is idempotent and order-free, replays and
reordering never change the result.  A :class:`KeyedTable` is a result
replaced whole, version by version, through a commit record.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from grantlake.functions.rows import literal_rows
from grantlake.operators.cleaning import keep_smallest
from grantlake.sources.paths import delete_own_dir, path_exists
from grantlake.sources.store import WarehouseStore, new_build_id


class KeyedTable:
    """A stored result table, replaced whole, version by version."""

    def __init__(self, spark: SparkSession, root: str, name: str, schema: str):
        self.spark = spark
        self.name = name
        self.schema = schema
        self.store = WarehouseStore(spark, posixpath.join(root, name))

    def current(self) -> DataFrame:
        build = self.store.current_build()
        if build is None:
            return literal_rows(self.spark, [], self.schema)
        return self.store.read_table(self.name, build, schema=literal_rows(self.spark, [], self.schema).schema)

    def publish(self, df: DataFrame, note: str) -> None:
        build = new_build_id()
        written = self.store.write_table(build, self.name, df)
        self.store.commit(build, {self.name: written.count()}, {"run": note})


class KeyedLog:
    """A keyed table kept as a log of per-batch minima.

    Each micro-batch appends only its own rows, reduced to one row per key
    (``batch=<id>`` folder, rewritten whole if the batch is replayed), so a
    batch costs work in proportion to its size.  The current table is the
    per-key minimum over a base version and every logged batch.

    :meth:`compact` folds logged batches into a new base version.  Folding a
    batch twice changes nothing, so nothing has to be remembered about which
    batches a base holds: a late, retried or half-visible batch counts as soon
    as its files are there.  Folders of batches that this object appended
    itself are removed one compaction after they were folded, when readers of
    the version before are done.
    """

    def __init__(self, spark: SparkSession, root: str, name: str, schema: str, keys: list[str], order: list[str],
                 largest: bool = False):
        self.spark = spark
        self.schema = literal_rows(spark, [], schema).schema
        self.keys, self.order, self.largest = keys, order, largest
        self.path = posixpath.join(root, name)
        self.bases = WarehouseStore(spark, posixpath.join(self.path, "base"))
        self._appended: set[int] = set()
        self._folded: set[int] = set()

    def _log(self) -> str:
        return posixpath.join(self.path, "log")

    def _batch(self, batch_id: int) -> str:
        return posixpath.join(self._log(), f"batch={batch_id:012d}")

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Add one batch's rows (reduced per key); replaying a batch rewrites its folder."""
        minima = keep_smallest(rows.select(*self.schema.fieldNames()), self.keys, self.order, self.largest)
        self._folded.discard(batch_id)
        minima.write.mode("overwrite").parquet(self._batch(batch_id))
        self._appended.add(batch_id)

    def current(self, batches: list[int] | None = None) -> DataFrame:
        """The table: per key, the kept row over the base and the logged batches.

        ``batches`` restricts the logged batches to those numbers (for
        example, the committed ones); the base only ever holds batches that
        were allowed when it was written.
        """
        parts = []
        build = self.bases.current_build()
        if build is not None:
            parts.append(self.bases.read_table("base", build, schema=self.schema))
        if path_exists(self._log()):
            schema = StructType([*self.schema.fields, StructField("batch", LongType())])
            log = self.spark.read.schema(schema).parquet(self._log())
            if batches is not None:
                log = log.filter(F.col("batch").isin(list(batches)))
            parts.append(log.select(*self.schema.fieldNames()))
        if not parts:
            return literal_rows(self.spark, [], self.schema)
        merged = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
        return keep_smallest(merged, self.keys, self.order, self.largest)

    def compact(self, batches: list[int] | None = None) -> None:
        """Fold the logged batches (all, or only ``batches``) into a new base version."""
        if batches == [] or not path_exists(self._log()):
            return
        complete = self._appended if batches is None else self._appended & set(batches)
        complete = set(complete)  # what is appended from here on may be missing in the new base
        build = new_build_id()
        written = self.bases.write_table(build, "base", self.current(batches))
        self.bases.commit(build, {"base": written.count()})
        for batch_id in self._folded:
            delete_own_dir(self._batch(batch_id))
        self._appended -= self._folded
        self._folded = complete - self._folded
