"""Streaming jobs: grant ingest, inventor links, yearly and section trends."""

from __future__ import annotations

import posixpath
import threading
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlake.functions.rows import literal_rows
from grantlake.operators import bursts
from grantlake.operators import cleaning as C
from grantlake.operators import queries as Q
from grantlake.schemas import CPC_CANDIDATES, MENTION_CANDIDATES, PATENT_CANDIDATES, RAW_SCHEMAS
from grantlake.sources.keyed import KeyedLog, KeyedTable
from grantlake.sources.paths import path_exists
from grantlake.warehouse import Warehouse

REJECTIONS = "patent_id string, patent_date string, patent_title string, reason string"

def links_from(pairs: DataFrame, patents: DataFrame) -> DataFrame:
    """inventor_links from stored pair minima and stored patents."""
    return pairs.join(patents.select("patent_id"), "patent_id", "left_semi").select(
        "patent_id", "inventor_id", "location_id"
    )


def cpc_from(cpc_best: DataFrame, patents: DataFrame) -> DataFrame:
    """clean_cpc from stored (patent, subclass) minima and stored patents."""
    return C.valid_sections(cpc_best.join(patents.select("patent_id"), "patent_id", "left_semi"))


class GrantStreams:
    """The stored state shared by the streaming jobs under one root folder.

    Keyed logs: ``patents`` (per patent id), ``mention_pairs`` (per patent
    and inventor), ``company_links`` (per patent and company) and
    ``cpc_best`` (per patent and subclass).  Result tables (inventor links,
    yearly counts, section trend, company surges, displaced grant rows) are
    republished from the logs after each run of available files.  A continuous stream
    republishes them after every batch, or with ``publish_seconds`` at most
    that often; :meth:`stop` then publishes what is left.
    """

    def __init__(self, spark: SparkSession, root: str, checkpoint_root: str,
                 derived: tuple[str, ...] = ("links", "per_year", "trend", "surges", "duplicates"), publish_seconds: float = 0):
        self.spark = spark
        self.derived = set(derived)
        self.publish_seconds = publish_seconds
        self._published = float("-inf")
        self._publishing = threading.RLock()
        self.continuous = False
        self.root = root
        self.checkpoints = checkpoint_root
        self.patents = KeyedLog(spark, root, "patents", PATENT_CANDIDATES, ["patent_id"], C.PATENT_ORDER)
        self.pairs = KeyedLog(spark, root, "mention_pairs", MENTION_CANDIDATES, ["patent_id", "inventor_id"], C.MENTION_ORDER)
        self.owners = KeyedLog(spark, root, "company_links", "patent_id string, company_id string", ["patent_id", "company_id"], [])
        self.cpc = KeyedLog(spark, root, "cpc_best", CPC_CANDIDATES, ["patent_id", "subclass"], C.CPC_ORDER)
        self.links = KeyedTable(spark, root, "inventor_links", "patent_id string, inventor_id string, location_id string")
        self.per_year = KeyedTable(spark, root, "patents_per_year", "year int, patent_count bigint")
        self.trend = KeyedTable(
            spark, root, "cpc_section_trend", "year int, section_code string, description string, patent_count bigint"
        )
        self.surges = KeyedTable(
            spark, root, "grant_surges", "company_id string, week_start date, patent_count bigint, usual double"
        )
        self.quarantine = posixpath.join(root, "grant_quarantine")
        self.accepted = posixpath.join(root, "grants_accepted")
        self.duplicates = KeyedTable(spark, root, "grant_duplicates", REJECTIONS)

    # ---- results, recomputed from the keyed logs --------------------------------
    def publish(self, note: str) -> None:
        """Compact the logs and republish the result tables."""
        with self._publishing:  # the streams of one process share the logs
            self._publish(note)
            self._published = time.monotonic()

    def _publish(self, note: str) -> None:
        for log in (self.patents, self.pairs, self.owners, self.cpc):
            log.compact()
        patents = self.patents.current()
        if "links" in self.derived:
            self.links.publish(links_from(self.pairs.current(), patents), note)
        if "per_year" in self.derived:
            self.per_year.publish(Q.patents_per_year(_only_patents(patents)), note)
        if "trend" in self.derived:
            w = _only_patents(patents, patent_cpc=cpc_from(self.cpc.current(), patents))
            self.trend.publish(Q.cpc_section_trend(w), note)
        if "surges" in self.derived:
            self.surges.publish(bursts.grant_surges(patents, self.owners.current()), note)
        if "duplicates" in self.derived and path_exists(self.accepted):
            # Which row of a patent is displaced can change with every later row.
            arrived = self.spark.read.schema(C.ACCEPTED_SCHEMA).parquet(self.accepted)
            total = arrived.groupBy(*[c for c in arrived.columns if c not in ("n", "batch")]).agg(F.sum("n").alias("n"))
            self.duplicates.publish(C.duplicate_grants(total), note)

    def rejections(self) -> DataFrame:
        """Every grant row read so far that the patents table does not hold, with the reason."""
        early = self.spark.read.schema(REJECTIONS).parquet(self.quarantine) if path_exists(self.quarantine) else literal_rows(self.spark, [], REJECTIONS)
        return early.select("patent_id", "patent_date", "patent_title", "reason").unionByName(self.duplicates.current())

    # ---- per-source batch handlers: work in proportion to the batch ---------------
    def _grant_batch(self, batch: DataFrame, batch_id: int) -> None:
        folder = f"batch={batch_id:012d}"  # rewritten whole if the batch is replayed
        C.early_rejections(batch).write.mode("overwrite").parquet(posixpath.join(self.quarantine, folder))
        accepted = posixpath.join(self.accepted, folder)
        C.accepted_grants(batch).write.mode("overwrite").parquet(accepted)
        rows = self.spark.read.schema(C.ACCEPTED_SCHEMA).parquet(accepted)
        self.patents.append(rows.withColumn("year", F.year("filing_date")), batch_id)
        self._maybe_publish(batch_id)

    def _mention_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.pairs.append(C.mention_candidates(batch), batch_id)
        self._maybe_publish(batch_id)

    def _assignee_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.owners.append(C.company_link_candidates(batch), batch_id)
        self._maybe_publish(batch_id)

    def _cpc_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.cpc.append(C.cpc_candidates(batch), batch_id)
        self._maybe_publish(batch_id)

    def _maybe_publish(self, batch_id: int) -> None:
        if self.continuous and time.monotonic() - self._published >= self.publish_seconds:
            self.publish(f"batch:{batch_id}")

    def stop(self, *queries) -> None:
        """Stop running streams and publish everything they have read."""
        for query in queries:
            query.stop()
        self.publish("stopped")

    # ---- running ------------------------------------------------------------------
    def start(self, table: str, source_dir: str, files_per_batch: int | None = None, available_now: bool = True):
        """Start the stream of one raw table (``grants``, ``inventor_mentions``, ``assignee_mentions`` or ``cpc_current``)."""
        handlers: dict[str, Callable] = {
            "grants": self._grant_batch,
            "inventor_mentions": self._mention_batch,
            "assignee_mentions": self._assignee_batch,
            "cpc_current": self._cpc_batch,
        }
        self.continuous = not available_now
        reader = self.spark.readStream.schema(RAW_SCHEMAS[table])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        stream = reader.parquet(source_dir)
        writer = stream.writeStream.foreachBatch(handlers[table]).option(
            "checkpointLocation", posixpath.join(self.checkpoints, table)
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
        return writer.start()

    def run_available(self, sources: dict[str, str], files_per_batch: int | None = None) -> None:
        """Process every file now in the source folders, then republish results."""
        for table, source_dir in sources.items():
            q = self.start(table, source_dir, files_per_batch)
            q.awaitTermination()
            if q.exception() is not None:
                raise q.exception()
        self.publish("available-now")


def _only_patents(patents: DataFrame, patent_cpc: DataFrame | None = None) -> Warehouse:
    spark = patents.sparkSession
    empty = literal_rows(spark, [], "patent_id string")
    return Warehouse(
        patents=patents, inventors=empty, companies=empty, patent_inventor=empty, patent_company=empty,
        cpc_sections=C.cpc_sections(spark),
        patent_cpc=patent_cpc if patent_cpc is not None else literal_rows(spark, [], "patent_id string, section_code string, subclass string"),
    )


# --------------------------------------------------------------------------
# Entry points: run the streams over what has arrived and return the result
# --------------------------------------------------------------------------

def stream_grant_ingest(spark, grants_dir: str, root: str, checkpoint_root: str, files_per_batch: int | None = None) -> DataFrame:
    """Upsert arriving grant files into the patents table; returns the table.

    Rows that the table does not hold are quarantined with their reason, see
    :meth:`GrantStreams.rejections`.
    """
    s = GrantStreams(spark, root, checkpoint_root, derived=("duplicates",))
    s.run_available({"grants": grants_dir}, files_per_batch)
    return s.patents.current().select("patent_id", "title", "abstract", "filing_date", "year")


def stream_grant_rejections(spark, grants_dir: str, root: str, checkpoint_root: str, files_per_batch: int | None = None) -> DataFrame:
    """Keep the quarantine of grant rows current as grant files arrive; returns it."""
    s = GrantStreams(spark, root, checkpoint_root, derived=("duplicates",))
    s.run_available({"grants": grants_dir}, files_per_batch)
    return s.rejections()


def stream_inventor_links(spark, grants_dir: str, mentions_dir: str, root: str, checkpoint_root: str,
                          files_per_batch: int | None = None) -> DataFrame:
    """Maintain inventor links as grant and mention files arrive, in either order."""
    s = GrantStreams(spark, root, checkpoint_root, derived=("links",))
    s.run_available({"inventor_mentions": mentions_dir, "grants": grants_dir}, files_per_batch)
    return s.links.current()


def stream_patents_per_year(spark, grants_dir: str, root: str, checkpoint_root: str,
                            files_per_batch: int | None = None) -> DataFrame:
    """Keep per-year patent counts current as grant files arrive."""
    s = GrantStreams(spark, root, checkpoint_root, derived=("per_year",))
    s.run_available({"grants": grants_dir}, files_per_batch)
    return s.per_year.current().orderBy("year")


def stream_cpc_section_trend(spark, grants_dir: str, cpc_dir: str, root: str, checkpoint_root: str,
                             files_per_batch: int | None = None) -> DataFrame:
    """Keep per-year, per-section counts current as grant and class files arrive."""
    s = GrantStreams(spark, root, checkpoint_root, derived=("trend",))
    s.run_available({"cpc_current": cpc_dir, "grants": grants_dir}, files_per_batch)
    return s.trend.current().orderBy("year", F.desc("patent_count"), "section_code")


def stream_grant_surges(spark, grants_dir: str, assignees_dir: str, root: str, checkpoint_root: str,
                        files_per_batch: int | None = None) -> DataFrame:
    """Report weeks with unusually many patents of a company as grant and assignee files arrive.

    No row is too late: a grant that arrives or is corrected later changes
    the counts of its week, and can also end a surge.
    """
    s = GrantStreams(spark, root, checkpoint_root, derived=("surges",))
    s.run_available({"assignee_mentions": assignees_dir, "grants": grants_dir}, files_per_batch)
    return s.surges.current()
