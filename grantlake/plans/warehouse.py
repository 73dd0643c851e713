"""From raw extracts to the warehouse tables.

:func:`candidate_tables` gives the cleaned tables before links to dropped
entities are removed (what the integrity checks inspect);
:func:`warehouse_from_raw` gives the final, consistent warehouse in which
every link points at a kept patent, inventor, company and section.  Both are
lazy: nothing runs until an action or a write.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlake.functions.rows import literal_rows
from grantlake.operators import cleaning as C
from grantlake.session import ensure_checkpoint_dir
from grantlake.warehouse import Warehouse

REQUIRED_RAW = ("grants", "inventor_mentions", "inventor_names", "assignee_mentions", "assignee_names", "locations")


def _need(raw: dict[str, DataFrame]) -> None:
    missing = [t for t in REQUIRED_RAW if t not in raw]
    if missing:
        raise FileNotFoundError(f"raw tables missing: {', '.join(missing)}")


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once into the shared checkpoint folder.

    Adaptive execution splits the rows of a hot key, such as a hub location
    or a prolific inventor, only if the other side of the join is a plain
    table, not one that is still being aggregated.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def candidate_tables(
    spark: SparkSession, raw: dict[str, DataFrame], lo: int = C.YEAR_LO, hi: int = C.YEAR_HI,
    patents: DataFrame | None = None,
) -> Warehouse:
    """Cleaned tables, before links to dropped entities are removed."""
    _need(raw)
    if patents is None:
        patents = C.clean_patents(raw["grants"], lo, hi)
    inv_links = C.inventor_links(raw["inventor_mentions"], patents)
    locations = stored(C.clean_locations(raw["locations"]))
    inventors = C.clean_inventors(raw["inventor_names"], inv_links, locations)
    cmp_links = C.company_links(raw["assignee_mentions"], patents)
    companies = C.clean_companies(raw["assignee_names"], cmp_links)
    return Warehouse(
        patents=patents,
        inventors=inventors,
        companies=companies,
        patent_inventor=inv_links.select("patent_id", "inventor_id"),
        patent_company=cmp_links,
        cpc_sections=C.cpc_sections(spark),
        patent_cpc=C.clean_cpc(raw.get("cpc_current"), patents, spark),
    )


def consistent(w: Warehouse) -> Warehouse:
    """Drop links whose inventor or company was not kept."""
    pi = w.patent_inventor.join(w.inventors.select("inventor_id"), "inventor_id", "left_semi")
    pc = w.patent_company.join(w.companies.select("company_id"), "company_id", "left_semi")
    return Warehouse(
        patents=w.patents,
        inventors=w.inventors,
        companies=w.companies,
        patent_inventor=pi.select("patent_id", "inventor_id"),
        patent_company=pc.select("patent_id", "company_id"),
        cpc_sections=w.cpc_sections,
        patent_cpc=w.patent_cpc,
    )


def warehouse_from_raw(
    spark: SparkSession, raw: dict[str, DataFrame], lo: int = C.YEAR_LO, hi: int = C.YEAR_HI
) -> Warehouse:
    """The final warehouse straight from the raw tables; all but the people and companies is lazy."""
    return consistent(with_stored_entities(candidate_tables(spark, raw, lo, hi)))


def with_stored_entities(w: Warehouse) -> Warehouse:
    """``w`` with its inventors and companies stored, for joining links to them."""
    return replace(w, inventors=stored(w.inventors), companies=stored(w.companies))


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: table_name, row_count (a union of one-row counts)."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --------------------------------------------------------------------------
# Writing the warehouse
# --------------------------------------------------------------------------

def _publish(
    spark: SparkSession, store, build_id: str, w: Warehouse, notes: dict[str, str] | None = None
) -> DataFrame:
    """Validate an uncommitted build's tables, then commit them together.

    On any violation the build's folder is removed and nothing becomes
    visible.  Returns (table_name, row_count) of the committed build.
    """
    from grantlake.operators.checks import IntegrityError, violations_summary

    # The checks and the row counts are independent jobs; run them side by side.
    out = run_parallel({
        "violations": lambda: violations_summary(w),
        "counts": lambda: {r.table_name: r.row_count for r in table_counts(w.tables()).collect()},
    })
    found = {k: v for k, v in out["violations"].items() if v}
    if found:
        store.discard(build_id)
        raise IntegrityError(f"warehouse violates its constraints: {found}")
    counts = out["counts"]
    store.commit(build_id, counts, notes)
    w.register()
    return literal_rows(spark, list(counts.items()), "table_name string, row_count bigint")


def run_parallel(steps: dict[str, Callable[[], Any]]) -> dict[str, Any]:
    """Run independent driver-side steps (each submits its own Spark jobs) at once.

    Spark schedules jobs from several threads side by side, so independent
    table writes share the executors instead of queueing; the first error
    is raised after all steps have finished.
    """
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=max(1, len(steps))) as pool:
        futures = {name: pool.submit(fn) for name, fn in steps.items()}
    return {name: f.result() for name, f in futures.items()}


def _require_names(entity: str, kept: DataFrame, referenced: DataFrame) -> None:
    """Stop a build whose name table lists none of the linked ids.

    A wrong or stale name table does that, and so do mentions that link nothing.
    """
    from grantlake.operators.checks import IntegrityError

    if kept.isEmpty() and referenced.isEmpty():
        raise IntegrityError(f"the {entity} names match none of the linked ids")


def _build_tables(
    spark: SparkSession, raw: dict[str, DataFrame], save: Callable[..., DataFrame], lo: int, hi: int
) -> Warehouse:
    """Clean the raw tables into the warehouse, saving each table as it is made.

    ``save(name, df, partition_by)`` stores a table and returns it read back,
    so dependants start from stored data rather than from a growing
    lineage (and a lost executor only redoes the current step).  After the
    patents, the inventor, company and classification branches are
    independent and are saved concurrently.
    """
    patents = save("patents", C.clean_patents(raw["grants"], lo, hi), "year")

    def inventor_branch():
        links = save("stage_inventor_links", C.inventor_links(raw["inventor_mentions"], patents), None)
        locations = save("stage_locations", C.clean_locations(raw["locations"]), None)
        inventors = save("inventors", C.clean_inventors(raw["inventor_names"], links, locations), None)
        _require_names("inventor", inventors, C.referenced_inventors(raw["inventor_names"], links))
        pi = links.select("patent_id", "inventor_id").join(inventors.select("inventor_id"), "inventor_id", "left_semi")
        return inventors, save("patent_inventor", pi.select("patent_id", "inventor_id"), None)

    def company_branch():
        cmp_links = save("stage_company_links", C.company_links(raw["assignee_mentions"], patents), None)
        companies = save("companies", C.clean_companies(raw["assignee_names"], cmp_links), None)
        _require_names("company", companies, C.referenced_companies(raw["assignee_names"], cmp_links))
        pc = cmp_links.join(companies.select("company_id"), "company_id", "left_semi")
        return companies, save("patent_company", pc.select("patent_id", "company_id"), None)

    def class_branch():
        sections = save("cpc_sections", C.cpc_sections(spark).coalesce(1), None)
        return sections, save("patent_cpc", C.clean_cpc(raw.get("cpc_current"), patents, spark), None)

    out = run_parallel({"inventors": inventor_branch, "companies": company_branch, "classes": class_branch})
    return Warehouse(
        patents=patents,
        inventors=out["inventors"][0],
        companies=out["companies"][0],
        patent_inventor=out["inventors"][1],
        patent_company=out["companies"][1],
        cpc_sections=out["classes"][0],
        patent_cpc=out["classes"][1],
    )


def write_warehouse(
    spark: SparkSession, raw: dict[str, DataFrame], root: str,
    lo: int = C.YEAR_LO, hi: int = C.YEAR_HI, notes: dict[str, str] | None = None,
) -> DataFrame:
    """Clean the raw tables, validate and publish a complete warehouse build.

    Each table is written into the new build's folder as it is made (see
    :func:`_build_tables`); nothing is visible until the commit, and a
    failed or invalid build is removed.  Returns (table_name, row_count).
    """
    from grantlake.sources.store import WarehouseStore, new_build_id

    _need(raw)
    store = WarehouseStore(spark, root)
    build = new_build_id()
    try:
        stored = _build_tables(
            spark, raw, lambda name, df, part: store.write_table(build, name, df, partition_by=part), lo, hi
        )
    except BaseException:
        store.discard(build)
        raise
    return _publish(spark, store, build, stored, notes)


def checkpointed_warehouse(
    spark: SparkSession, raw: dict[str, DataFrame], lo: int = C.YEAR_LO, hi: int = C.YEAR_HI
) -> Warehouse:
    """The warehouse with every table checkpointed, for running many queries once.

    Checkpoints go to the session's shared checkpoint folder; nothing is
    published.
    """
    from grantlake.session import ensure_checkpoint_dir

    _need(raw)
    ensure_checkpoint_dir(spark)
    return _build_tables(spark, raw, lambda name, df, part: df.checkpoint(eager=True), lo, hi)


def stored_warehouse(spark: SparkSession, root: str, build_id: str | None = None) -> Warehouse:
    """The newest committed warehouse under ``root`` (or a given build)."""
    from grantlake.schemas import WAREHOUSE_SCHEMAS
    from grantlake.sources.store import WarehouseStore

    store = WarehouseStore(spark, root)
    build_id = build_id or store.current_build()
    if build_id is None:
        raise FileNotFoundError(f"no committed warehouse under {root}")
    # A committed build passed the key checks, so its link pairs are unique.
    return Warehouse(
        **{t: store.read_table(t, build_id, schema=WAREHOUSE_SCHEMAS[t]) for t in WAREHOUSE_SCHEMAS},
        unique_links=True,
    )


def load_warehouse(spark: SparkSession, clean_dir: str, root: str) -> DataFrame:
    """Load clean delimited tables (as written by ``write_clean_tables``).

    Each table is read with its declared schema; a missing one becomes an
    empty table of that schema, with a warning unless it is the
    classification table.  The tables are validated and published as one
    build; (table_name, row_count) is returned.
    """
    import posixpath
    import warnings

    from grantlake.schemas import CLEAN_TABLES, WAREHOUSE_SCHEMAS
    from grantlake.sources.paths import path_exists
    from grantlake.sources.sinks import read_clean_table
    from grantlake.sources.store import WarehouseStore, new_build_id

    tables: dict[str, DataFrame] = {}
    for name in CLEAN_TABLES:
        path = posixpath.join(clean_dir, name)
        if path_exists(path):
            tables[name] = read_clean_table(spark, path, WAREHOUSE_SCHEMAS[name])
        else:
            if name != "patent_cpc":
                warnings.warn(f"clean table {name} is missing; loading it empty")
            tables[name] = literal_rows(spark, [], WAREHOUSE_SCHEMAS[name])
    # NULL and '' read back alike from delimited text; these columns hold ''.
    tables["inventors"] = tables["inventors"].withColumn("country", F.coalesce("country", F.lit("")))
    tables["patents"] = tables["patents"].withColumns(
        {c: F.coalesce(c, F.lit("")) for c in ("title", "abstract")}
    )
    tables["cpc_sections"] = C.cpc_sections(spark)
    store = WarehouseStore(spark, root)
    build = new_build_id()
    try:
        stored = run_parallel({
            name: (lambda name=name: store.write_table(
                build, name, tables[name], partition_by="year" if name == "patents" else None
            ))
            for name in WAREHOUSE_SCHEMAS
        })
    except BaseException:
        store.discard(build)
        raise
    return _publish(spark, store, build, Warehouse(**stored))


def write_synthetic_warehouse(
    spark: SparkSession, raw: dict[str, DataFrame], root: str,
    cap: int | None = 100_000, n_inventors: int = 5000, n_companies: int = 800, seed: int = 42,
    lo: int = C.YEAR_LO, hi: int = C.YEAR_HI,
    real_inventors: bool = False, real_companies: bool = False, use_cpc: bool = True,
) -> DataFrame:
    """Publish a warehouse of real (optionally sampled) patents with real or
    generated inventors and companies, chosen independently.

    The default is the standard stand-in build: patents capped by a yearly
    stratified sample, generated inventors, companies and skewed links, real
    classifications.  With ``real_inventors`` / ``real_companies`` the
    cleaned entities and links of the raw tables are used instead (for the
    kept patents); ``use_cpc=False`` leaves the classification table empty.
    Returns row counts.
    """
    from grantlake.operators import generate as G
    from grantlake.operators.sampling import stratified_sample
    from grantlake.sources.store import WarehouseStore, new_build_id

    store = WarehouseStore(spark, root)
    build = new_build_id()
    try:
        patents = C.clean_patents(raw["grants"], lo, hi)
        if cap is not None:
            patents = stratified_sample(patents, "year", "patent_id", cap=cap, seed=seed)
        patents = store.write_table(build, "patents", patents, partition_by="year")
        def inventor_branch():
            if real_inventors:
                links = store.write_table(build, "stage_inventor_links", C.inventor_links(raw["inventor_mentions"], patents))
                locations = store.write_table(build, "stage_locations", C.clean_locations(raw["locations"]))
                inventors = store.write_table(build, "inventors", C.clean_inventors(raw["inventor_names"], links, locations))
                _require_names("inventor", inventors, C.referenced_inventors(raw["inventor_names"], links))
                pi = links.join(inventors.select("inventor_id"), "inventor_id", "left_semi")
            else:
                inventors = store.write_table(
                    build, "inventors", G.generate_inventors(spark, raw["locations"], n=n_inventors, seed=seed)
                )
                pi = G.generate_inventor_links(patents, inventors, seed=seed + 2)
            return inventors, store.write_table(build, "patent_inventor", pi.select("patent_id", "inventor_id"))

        def company_branch():
            if real_companies:
                cl = store.write_table(build, "stage_company_links", C.company_links(raw["assignee_mentions"], patents))
                companies = store.write_table(build, "companies", C.clean_companies(raw["assignee_names"], cl))
                _require_names("company", companies, C.referenced_companies(raw["assignee_names"], cl))
                pc = cl.join(companies.select("company_id"), "company_id", "left_semi")
            else:
                companies = store.write_table(build, "companies", G.generate_companies(spark, n=n_companies, seed=seed + 1))
                pc = G.generate_company_links(patents, companies, seed=seed + 2)
            return companies, store.write_table(build, "patent_company", pc.select("patent_id", "company_id"))

        def class_branch():
            cpc = C.clean_cpc(raw.get("cpc_current") if use_cpc else None, patents, spark)
            sections = store.write_table(build, "cpc_sections", C.cpc_sections(spark).coalesce(1))
            return sections, store.write_table(build, "patent_cpc", cpc)

        out = run_parallel({"inventors": inventor_branch, "companies": company_branch, "classes": class_branch})
        stored = Warehouse(
            patents=patents,
            inventors=out["inventors"][0],
            companies=out["companies"][0],
            patent_inventor=out["inventors"][1],
            patent_company=out["companies"][1],
            cpc_sections=out["classes"][0],
            patent_cpc=out["classes"][1],
        )
    except BaseException:
        store.discard(build)
        raise
    return _publish(spark, store, build, stored)
