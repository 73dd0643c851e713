"""Versioned warehouse storage with an all-at-once switch.

Every build writes a complete set of tables into its own folder,
``<root>/builds/<build_id>/<table>/``, and only then appends one small
commit record to ``<root>/_commits``.  Readers always open the tables of
the newest committed build, so

* a build stopped at any point leaves no visible partial table (its folder
  has no commit record and is never read);
* readers keep seeing the complete previous build until the new one is
  committed, and then see all seven new tables together;
* rerunning after a stop simply writes a fresh build.

Build ids start with a UTC timestamp, so the newest commit sorts last.
Earlier builds are kept for readers that still hold them; removing them is
left to the operator's retention policy.
"""

from __future__ import annotations

import datetime
import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlake.functions.rows import literal_rows
from grantlake.sources.paths import delete_own_dir

COMMIT_SCHEMA = "build_id string, kind string, table_name string, row_count bigint, note string"


def new_build_id() -> str:
    now = datetime.datetime.now(datetime.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"{now}-{uuid.uuid4().hex[:8]}"


class WarehouseStore:
    """Committed warehouse builds under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # ---- paths --------------------------------------------------------------
    @property
    def commits_path(self) -> str:
        return posixpath.join(self.root, "_commits")

    def build_path(self, build_id: str) -> str:
        return posixpath.join(self.root, "builds", build_id)

    def table_path(self, build_id: str, table: str) -> str:
        return posixpath.join(self.build_path(build_id), table)

    # ---- commit log -----------------------------------------------------------
    def commits(self) -> DataFrame:
        """All commit records (empty when nothing has been committed)."""
        try:
            return self.spark.read.schema(COMMIT_SCHEMA).json(self.commits_path)
        except Exception as e:  # no commit log yet
            if "PATH_NOT_FOUND" in str(e) or "does not exist" in str(e):
                return literal_rows(self.spark, [], COMMIT_SCHEMA)
            raise

    def current_build(self) -> str | None:
        """Id of the newest committed build, or None."""
        row = self.commits().filter(F.col("kind") == "table").agg(F.max("build_id").alias("b")).first()
        return row.b if row else None

    def commit(self, build_id: str, counts: dict[str, int], notes: dict[str, str] | None = None) -> None:
        """Publish a build: one append of its records, atomic per job commit."""
        rows = [(build_id, "table", t, int(n), None) for t, n in counts.items()]
        rows += [(build_id, "note", k, None, v) for k, v in (notes or {}).items()]
        literal_rows(self.spark, rows, COMMIT_SCHEMA).coalesce(1).write.mode("append").json(self.commits_path)

    def notes(self) -> DataFrame:
        """(build_id, table_name=key, note=value) records of committed builds."""
        return self.commits().filter(F.col("kind") == "note")

    # ---- tables ---------------------------------------------------------------
    def write_table(self, build_id: str, table: str, df: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Write one table of an uncommitted build and return it read back."""
        path = self.table_path(build_id, table)
        w = df.write.mode("overwrite")
        if partition_by:
            w = w.partitionBy(partition_by)
        w.parquet(path)
        return self.read_table(table, build_id, schema=df.schema)

    def read_table(self, table: str, build_id: str | None = None, schema=None) -> DataFrame:
        """Read a table; with ``schema`` an empty table reads back empty."""
        build_id = build_id or self.current_build()
        if build_id is None:
            raise FileNotFoundError(f"no committed warehouse under {self.root}")
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        df = reader.parquet(self.table_path(build_id, table))
        return df if schema is None else df.select(*schema.fieldNames())

    def counts(self, build_id: str | None = None) -> DataFrame:
        """(table_name, row_count) of a committed build (default: the newest)."""
        build_id = build_id or self.current_build()
        return self.commits().filter((F.col("kind") == "table") & (F.col("build_id") == build_id)).select(
            "table_name", "row_count"
        )

    def discard(self, build_id: str) -> None:
        """Delete the folder of a build this process wrote and never committed."""
        delete_own_dir(self.build_path(build_id))
