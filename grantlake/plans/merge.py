"""Merging new raw deliveries into the warehouse, incrementally.

Every raw table is kept as a keyed log of per-key reductions: the
smallest candidate row per patent, per (patent, inventor) mention pair,
per (patent, subclass) classification, per inventor name and per
organisation, the greatest country per location, and the distinct
(patent, company) links.  These reductions are exactly what the cleaning
keeps, and they fold: the reduction of earlier rows and new rows together
is the reduction of the two reductions.  A delivery therefore only appends
its own reduced rows (work in proportion to the delivery), and the
warehouse is rebuilt from the small reduced logs, never from the raw
history.  The result equals a full build over every row received:
corrected patents replace earlier ones, mentions that came before their
grant link up, entities and countries follow their inputs, nothing doubles.

Delivery bookkeeping goes through the warehouse commit log:

* a delivery first claims a sequence number; its reduced rows go to
  ``batch=<seq>`` folders of each log (rewritten whole on a retry);
* the new build is published with a commit naming the delivery, so a
  delivery is applied at most once;
* reads only use sequence numbers of committed deliveries (plus the one
  being merged), so rows of an abandoned, uncommitted delivery never leak
  into a build;
* after each merge the logs are folded into base versions (compaction), so
  a merge reads the reduced state plus the deliveries after it.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlake.operators import cleaning as C
from grantlake.plans.warehouse import _publish, consistent, run_parallel, stored, with_stored_entities
from grantlake.schemas import CPC_CANDIDATES, MENTION_CANDIDATES, PATENT_CANDIDATES
from grantlake.sources.keyed import KeyedLog
from grantlake.sources.store import WarehouseStore, new_build_id
from grantlake.warehouse import Warehouse



class RawLogs:
    """Reduced, foldable forms of the seven raw tables."""

    def __init__(self, spark: SparkSession, root: str):
        base = posixpath.join(root, "logs")
        self.spark = spark
        self.patents = KeyedLog(spark, base, "patents", PATENT_CANDIDATES, ["patent_id"], C.PATENT_ORDER)
        self.pairs = KeyedLog(spark, base, "mention_pairs", MENTION_CANDIDATES, ["patent_id", "inventor_id"], C.MENTION_ORDER)
        self.locations = KeyedLog(spark, base, "locations", "location_id string, country string",
                                  ["location_id"], ["country"], largest=True)
        self.names = KeyedLog(spark, base, "inventor_names", "inventor_id string, name string", ["inventor_id"], ["name"])
        self.company_links = KeyedLog(spark, base, "company_links", "patent_id string, company_id string",
                                      ["patent_id", "company_id"], [])
        self.organisations = KeyedLog(spark, base, "organisations", "assignee_id string, name string",
                                      ["assignee_id"], ["name"])
        self.cpc = KeyedLog(spark, base, "cpc_best", CPC_CANDIDATES, ["patent_id", "subclass"], C.CPC_ORDER)

    def logs(self) -> list[KeyedLog]:
        return [self.patents, self.pairs, self.locations, self.names, self.company_links, self.organisations, self.cpc]

    def append(self, rows: dict[str, DataFrame], seq: int) -> None:
        """Fold one delivery's raw rows into the logs under ``seq``."""
        folds = {
            "grants": (self.patents, C.patent_candidates),
            "inventor_mentions": (self.pairs, C.mention_candidates),
            "locations": (self.locations, C.location_candidates),
            "inventor_names": (self.names, C.inventor_name_candidates),
            "assignee_mentions": (self.company_links, C.company_link_candidates),
            "assignee_names": (self.organisations, C.organisation_candidates),
            "cpc_current": (self.cpc, C.cpc_candidates),
        }
        for table, df in rows.items():
            log, candidates = folds[table]
            log.append(candidates(df), seq)

    def warehouse(self, seqs: list[int], patents: DataFrame | None = None) -> Warehouse:
        """The warehouse over the deliveries ``seqs``; all but the people and companies is lazy."""
        if patents is None:
            patents = self.patents.current(seqs)
        pids = patents.select("patent_id")
        links = self.pairs.current(seqs).join(pids, "patent_id", "left_semi").select(
            "patent_id", "inventor_id", "location_id"
        )
        linked = links.select("inventor_id").distinct()
        named = self.names.current(seqs).join(linked, "inventor_id", "left_semi")
        modal = C.inventor_modal_country(C.link_countries(links, stored(self.locations.current(seqs))))
        cmp_links = self.company_links.current(seqs).join(pids, "patent_id", "left_semi")
        owners = cmp_links.select(F.col("company_id").alias("assignee_id")).distinct()
        organisations = self.organisations.current(seqs).join(owners, "assignee_id", "left_semi")
        cpc = C.valid_sections(self.cpc.current(seqs).join(pids, "patent_id", "left_semi"))
        return consistent(with_stored_entities(Warehouse(
            patents=patents,
            inventors=C.inventors_from(named, modal),
            companies=C.companies_from(organisations),
            patent_inventor=links.select("patent_id", "inventor_id"),
            patent_company=cmp_links,
            cpc_sections=C.cpc_sections(self.spark),
            patent_cpc=cpc,
        )))


def _deliveries(store: WarehouseStore) -> tuple[dict[str, int], dict[str, int]]:
    """(claimed, committed): delivery id -> sequence number."""
    notes = [(r.build_id, r.table_name, r.note) for r in store.notes().collect()]  # one row per delivery step
    claimed: dict[str, int] = {}
    committed: dict[str, int] = {}
    for build, key, value in notes:
        if key == "claim":
            seq, delivery = value.split(":", 1)
            claimed[delivery] = int(seq)
    by_build: dict[str, dict[str, str]] = {}
    for build, key, value in notes:
        by_build.setdefault(build, {})[key] = value
    for values in by_build.values():
        if "delivery" in values and "seq" in values:
            committed[values["delivery"]] = int(values["seq"])
    return claimed, committed


def merge_delivery(spark: SparkSession, root: str, delivery_id: str, rows: dict[str, DataFrame]) -> DataFrame:
    """Merge one delivery (raw rows of any of the seven tables) into the warehouse.

    Returns (table_name, row_count) of the warehouse after the merge; a
    delivery already merged changes nothing.
    """
    store = WarehouseStore(spark, root)
    claimed, committed = _deliveries(store)
    if delivery_id in committed:
        return store.counts()
    seq = claimed.get(delivery_id)
    if seq is None:
        seq = max(claimed.values(), default=-1) + 1
        store.commit(f"claim-{seq:012d}", {}, {"claim": f"{seq}:{delivery_id}"})
    logs = RawLogs(spark, root)
    logs.append(rows, seq)
    seqs = sorted(set(committed.values()) | {seq})

    build = new_build_id()
    try:
        patents = store.write_table(build, "patents", logs.patents.current(seqs), partition_by="year")
        w = logs.warehouse(seqs, patents)
        written = Warehouse(**{
            name: (patents if name == "patents" else store.write_table(build, name, df))
            for name, df in w.tables().items()
        })
    except BaseException:
        store.discard(build)
        raise
    counts = _publish(spark, store, build, written, notes={"delivery": delivery_id, "seq": str(seq)})
    # Fold the committed deliveries into base versions, so later merges read
    # the reduced state plus only the deliveries that follow.
    run_parallel({str(i): (lambda log=log: log.compact(seqs)) for i, log in enumerate(logs.logs())})
    return counts
