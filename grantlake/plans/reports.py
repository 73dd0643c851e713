"""Report runs: the nine named queries, their report files and the summary."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlake.functions.rows import literal_rows
from grantlake.operators import queries as Q
from grantlake.operators import text as X
from grantlake.operators import views as V
from grantlake.sources.sinks import export_csv_reports, json_report, write_json_report
from grantlake.sources.store import WarehouseStore, new_build_id
from grantlake.warehouse import Warehouse

# The nine named queries, in report order.
NAMED_QUERIES = (
    "top_inventors",
    "top_companies",
    "top_countries",
    "patents_per_year",
    "patent_detail",
    "company_yearly_average",
    "inventor_rank_by_country",
    "cpc_section_counts",
    "cpc_section_trend",
)


def named_results(w: Warehouse) -> dict[str, DataFrame]:
    """The nine named query plans (lazy)."""
    return {name: getattr(Q, name)(w) for name in NAMED_QUERIES}


def run_reports(spark: SparkSession, w: Warehouse, out_dir: str, generated_at: str | None = None) -> DataFrame:
    """Run each named query once, publish the six report files and the summary.

    Each result is computed once and checkpointed (all are bounded: top-k
    lists, per-year or per-section rows), then the report files and the
    summary are built from the checkpointed results.  Returns
    (query_name, row_count).
    """
    from grantlake.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(spark)
    from grantlake.plans.warehouse import run_parallel

    plans = named_results(w)
    results = run_parallel({name: (lambda df=df: df.checkpoint(eager=True)) for name, df in plans.items()})
    counts = [(name, df.count()) for name, df in results.items()]
    export_csv_reports(results, out_dir)
    share = V.country_share_of(results["top_countries"])
    total = w.patents.agg(F.count(F.lit(1)).alias("n"))
    report = json_report(
        spark, total, results["top_inventors"], results["top_companies"], share,
        results["patents_per_year"], generated_at,
    )
    write_json_report(report, posixpath.join(out_dir, "report.json"))
    return literal_rows(spark, counts, "query_name string, row_count bigint")


def dashboard_series(w: Warehouse, n: int = 10) -> DataFrame:
    """Every headline total and chart series as (chart, item, label, value)."""
    _, _, weights, n_docs = X.tfidf(X.text_corpus(w.patents))
    totals = V.warehouse_totals(w).unpivot(
        [], ["patents", "inventors", "companies", "links_pi", "cpc_links"], "item", "value"
    )
    year_section = F.concat_ws(" ", "year", "section_code")
    none = F.lit(None)
    charts = {
        "totals": (totals, "item", none, "value"),
        "trend": (Q.patents_per_year(w), "year", none, "patent_count"),
        "top_inventors": (Q.top_inventors(w, n), "inventor_id", "inventor", "patent_count"),
        "top_companies": (Q.top_companies(w, n), "company_id", "company", "patent_count"),
        "top_countries": (Q.top_countries(w, n), "country", none, "patent_count"),
        "map": (V.country_iso3(w), "country", "iso3", "patent_count"),
        "cpc_sections": (Q.cpc_section_counts(w), "section_code", "description", "patent_count"),
        "cpc_trend": (Q.cpc_section_trend(w), year_section, "description", "patent_count"),
        "terms": (X.corpus_top_terms(weights, n_docs), "term", none, "mean_tfidf"),
    }
    out = None
    for chart, (df, item, label, value) in charts.items():
        item, label, value = (F.col(c) if isinstance(c, str) else c for c in (item, label, value))
        rows = df.select(
            F.lit(chart).alias("chart"), item.cast("string").alias("item"),
            label.cast("string").alias("label"), value.cast("double").alias("value"),
        )
        out = rows if out is None else out.unionByName(rows)
    return out


def publish_dashboard(spark: SparkSession, w: Warehouse, root: str, n: int = 10) -> DataFrame:
    """Store the dashboard's series as one table under ``root`` and return it.

    Readers see the earlier table until the new one is complete; a failed
    run leaves the earlier one in place.
    """
    store = WarehouseStore(spark, root)
    build = new_build_id()
    try:
        table = store.write_table(build, "dashboard", dashboard_series(w, n))
        store.commit(build, {"dashboard": table.count()})
    except BaseException:
        store.discard(build)
        raise
    return table
