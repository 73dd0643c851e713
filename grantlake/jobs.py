"""Runnable jobs: each takes a session and the folder of raw tables.

These are the entry points a scheduler (or ``python -m grantlake``) calls.
Each reads the raw extracts, builds what it needs lazily and returns a
DataFrame; jobs that write say so in their docstring.
"""

from __future__ import annotations

import posixpath
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlake.operators import bursts, careers, classes, cube, names, networks, periods
from grantlake.operators import checks as K
from grantlake.operators import generate as G
from grantlake.operators import cleaning as C
from grantlake.operators import queries as Q
from grantlake.operators import text as X
from grantlake.operators import themes as T
from grantlake.operators import views as V
from grantlake.operators.sampling import stratified_sample
from grantlake.plans import reports as R
from grantlake.plans import warehouse as W
from grantlake.plans.warehouse import candidate_tables, warehouse_from_raw
from grantlake.schemas import CLEAN_TABLES
from grantlake.session import warehouse_root
from grantlake.sources import sinks as S
from grantlake.sources.columns import resolved_columns
from grantlake.sources.raw import raw_file_summary, read_raw_tables
from grantlake.sources.sinks import export_csv_reports as export_reports_to
from grantlake.sources.sinks import write_clean_tables as write_clean_tables_to
from grantlake.sources.store import WarehouseStore, new_build_id
from grantlake.warehouse import Warehouse


def _raw(spark: SparkSession, raw_dir: str) -> dict[str, DataFrame]:
    return read_raw_tables(spark, raw_dir)


def _wh(spark: SparkSession, raw_dir: str) -> Warehouse:
    return warehouse_from_raw(spark, _raw(spark, raw_dir))


def _countable(spark: SparkSession, raw_dir: str) -> Warehouse:
    """The cleaned tables for queries that count links per entity.

    Links to entities that were not kept go when the counts are joined to
    the entities, so the links themselves, of which one inventor can hold a
    tenth, are never shuffled whole by entity.
    """
    return replace(candidate_tables(spark, _raw(spark, raw_dir)), unique_links=True)


def _joinable(spark: SparkSession, raw_dir: str) -> Warehouse:
    """The cleaned tables for queries that join every link to its inventor or company."""
    return W.with_stored_entities(_countable(spark, raw_dir))


# ---- the nine named queries ------------------------------------------------

def top_inventors(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Ten inventors with the most distinct patents."""
    return Q.top_inventors(_countable(spark, raw_dir))


def top_companies(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Ten companies owning the most distinct patents."""
    return Q.top_companies(_countable(spark, raw_dir))


def top_countries(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Fifteen inventor countries with the most distinct patents."""
    return Q.top_countries(_joinable(spark, raw_dir))


def patents_per_year(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Granted patents per year."""
    return Q.patents_per_year(_countable(spark, raw_dir))


def patent_detail(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Newest 50 patent x inventor x company rows, unlinked patents kept."""
    return Q.patent_detail(_wh(spark, raw_dir))


def company_yearly_average(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Ten companies with the highest mean patents per active year."""
    return Q.company_yearly_average(_countable(spark, raw_dir))


def inventor_rank_by_country(spark: SparkSession, raw_dir: str) -> DataFrame:
    """First 50 rows of the per-country inventor ranking."""
    return Q.inventor_rank_by_country(_countable(spark, raw_dir))


def inventor_rank_full(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The whole per-country and global inventor ranking."""
    return Q.inventor_rank_full(_countable(spark, raw_dir))


def cpc_section_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Distinct patents per classification section."""
    return Q.cpc_section_counts(_countable(spark, raw_dir))


def cpc_section_trend(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Distinct patents per grant year and classification section."""
    return Q.cpc_section_trend(_countable(spark, raw_dir))


# ---- cleaning steps ----------------------------------------------------------

def _written(spark: SparkSession, raw_dir: str, name: str, df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` as a Parquet table of this run and return it read back."""
    path = _run_dir(spark, raw_dir, posixpath.join("tables", name))
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(partition_by)
    w.parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def clean_patents(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One typed row per patent granted 2020-2024 (written as the patents table)."""
    return _written(spark, raw_dir, "patents", C.clean_patents(_raw(spark, raw_dir)["grants"]), "year")


def parse_grant_dates(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every raw grant row with its leniently parsed date and year."""
    return C.parse_grant_dates(_raw(spark, raw_dir)["grants"])


def filter_year_window(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw grant rows whose parsed year is in 2020-2024."""
    return C.filter_year_window(_raw(spark, raw_dir)["grants"])


def grant_rejections(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw grant rows the patent cleaning drops, with the reason (written as a quarantine table)."""
    return _written(spark, raw_dir, "grant_quarantine", C.grant_rejections(_raw(spark, raw_dir)["grants"]))


def clean_locations(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One upper-case country per location key."""
    return C.clean_locations(_raw(spark, raw_dir)["locations"])


def inventor_links(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Kept patents linked to their inventors, with a location."""
    raw = _raw(spark, raw_dir)
    return C.inventor_links(raw["inventor_mentions"], C.clean_patents(raw["grants"]))


def link_countries(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every inventor link with its location's country."""
    raw = _raw(spark, raw_dir)
    links = C.inventor_links(raw["inventor_mentions"], C.clean_patents(raw["grants"]))
    return C.link_countries(links, W.stored(C.clean_locations(raw["locations"])))


def inventor_modal_country(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each linked inventor's most frequent country."""
    return C.inventor_modal_country(link_countries(spark, raw_dir))


def referenced_inventors(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw inventor name rows that kept links refer to."""
    raw = _raw(spark, raw_dir)
    links = C.inventor_links(raw["inventor_mentions"], C.clean_patents(raw["grants"]))
    return C.referenced_inventors(raw["inventor_names"], links)


def clean_inventors(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One named inventor per linked inventor, with the modal country (written as the inventors table)."""
    return _written(spark, raw_dir, "inventors", candidate_tables(spark, _raw(spark, raw_dir)).inventors)


def company_links(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Kept patents linked to their assignees."""
    return candidate_tables(spark, _raw(spark, raw_dir)).patent_company


def referenced_companies(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw assignee rows that kept links refer to."""
    raw = _raw(spark, raw_dir)
    links = C.company_links(raw["assignee_mentions"], C.clean_patents(raw["grants"]))
    return C.referenced_companies(raw["assignee_names"], links)


def clean_companies(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One named company per linked organisation (written as the companies table)."""
    return _written(spark, raw_dir, "companies", candidate_tables(spark, _raw(spark, raw_dir)).companies)


def clean_cpc(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Classification sections of kept patents, one row per subclass (written as the patent_cpc table)."""
    return _written(spark, raw_dir, "patent_cpc", candidate_tables(spark, _raw(spark, raw_dir)).patent_cpc)


# ---- derived views ----------------------------------------------------------


def country_share(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Top fifteen countries with their share of that list's patents."""
    return V.country_share(_joinable(spark, raw_dir))


def cpc_section_share(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each section's fraction of all section counts."""
    return V.cpc_section_share(_countable(spark, raw_dir))


def warehouse_totals(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Table sizes and the span of grant years."""
    return V.warehouse_totals(_wh(spark, raw_dir))


def filter_domains(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Years and countries offered as filters."""
    return V.filter_domains(_countable(spark, raw_dir))


def country_iso3(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Inventor countries with patent counts and ISO alpha-3 codes, for maps."""
    return V.country_iso3(_joinable(spark, raw_dir))


def recent_patents(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The 500 most recently granted patents by year."""
    return V.recent_patents(_countable(spark, raw_dir))


def trend_in_range(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Yearly counts for 2021-2023."""
    return V.trend_in_range(_countable(spark, raw_dir))


def ranking_for_country(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The US part of the per-country inventor ranking."""
    return V.ranking_for_country(_countable(spark, raw_dir))


def leaderboard_top_n(spark: SparkSession, raw_dir: str) -> DataFrame:
    """First five inventors of the leaderboard."""
    return V.leaderboard_top_n(_countable(spark, raw_dir))


def company_leaderboard_top_n(spark: SparkSession, raw_dir: str) -> DataFrame:
    """First ten companies of the leaderboard, fewest patents first."""
    return V.company_leaderboard_top_n(_countable(spark, raw_dir))


def country_leaderboard_top_n(spark: SparkSession, raw_dir: str) -> DataFrame:
    """First ten countries of the leaderboard, fewest patents first."""
    return V.country_leaderboard_top_n(_joinable(spark, raw_dir))


def cpc_subclass_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Distinct patents per grant year and CPC subclass."""
    return Q.cpc_subclass_counts(_countable(spark, raw_dir))


def country_collaboration(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Patents that inventors from two countries made together, for every pair."""
    return Q.country_collaboration(_joinable(spark, raw_dir))


def company_technology_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every company's technology sections, with its specialisation and rank in each."""
    return Q.company_technology_profile(_countable(spark, raw_dir))


def check_names_match(spark: SparkSession, raw_dir: str) -> DataFrame:
    """How many linked inventors and companies the name tables know; fails if one knows none."""
    raw = _raw(spark, raw_dir)
    patents = C.clean_patents(raw["grants"])
    return K.check_names_match(
        C.inventor_links(raw["inventor_mentions"], patents), raw["inventor_names"],
        C.company_links(raw["assignee_mentions"], patents), raw["assignee_names"],
    )


def approx_country_patent_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Estimated distinct patents per inventor country."""
    return V.approx_country_patent_counts(_joinable(spark, raw_dir))


def approx_company_patent_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Estimated distinct patents per company."""
    return V.approx_company_patent_counts(_countable(spark, raw_dir))


# ---- people, companies and technologies over time ----------------------------

def patent_cube(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Patents, inventors and companies for every combination of year, section and country."""
    return cube.patent_cube(W.checkpointed_warehouse(spark, _raw(spark, raw_dir)))


def inventor_communities(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Inventors grouped into communities that mostly patent with each other."""
    return networks.inventor_communities(_wh(spark, raw_dir).patent_inventor)


def inventor_moves(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every inventor's successive countries and companies."""
    w = W.checkpointed_warehouse(spark, _raw(spark, raw_dir))
    return careers.inventor_moves(w, link_countries(spark, raw_dir))


def company_inventors_by_period(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Estimated distinct inventors of each company in every range of years.

    Writes a summary per company and year and answers from these alone.
    """
    w = W.checkpointed_warehouse(spark, _raw(spark, raw_dir))
    summaries = _written(spark, raw_dir, "company_inventors", periods.yearly_inventor_summaries(w))
    return periods.company_inventors_by_period(summaries, w.patents.select("year").distinct())


def company_name_matches(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Companies under several ids whose names are nearly the same."""
    return names.company_name_matches(candidate_tables(spark, _raw(spark, raw_dir)).companies)


def recover_lost_links(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Inventors and companies of mentions without an id, found by their printed names."""
    raw = _raw(spark, raw_dir)
    return names.recover_lost_links(raw["inventor_mentions"], raw["assignee_mentions"], C.clean_patents(raw["grants"]))


def frequent_class_sets(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Technology classes that at least three patents combine."""
    raw = _raw(spark, raw_dir)
    return classes.frequent_class_sets(C.clean_cpc(raw.get("cpc_current"), C.clean_patents(raw["grants"]), spark))


def emerging_terms(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Terms that patents used far more often in some years than over the whole time."""
    corpus = X.text_corpus(_patents(spark, raw_dir))
    return bursts.emerging_terms(X.tokenize_terms(corpus), corpus)


def grant_surges(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Weeks in which a company was granted unusually many patents."""
    raw = _raw(spark, raw_dir)
    patents = C.clean_patents(raw["grants"])
    return bursts.grant_surges(patents, C.company_links(raw["assignee_mentions"], patents))


# ---- text analytics ----------------------------------------------------------

def _patents(spark: SparkSession, raw_dir: str) -> DataFrame:
    return C.clean_patents(_raw(spark, raw_dir)["grants"])


def text_corpus(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every patent with usable text, with its combined text."""
    return X.text_corpus(_patents(spark, raw_dir))


def tokenize_terms(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Indexable term counts per patent text."""
    return X.tokenize_terms(X.text_corpus(_patents(spark, raw_dir)))


def term_vocabulary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The 120-term vocabulary with document frequencies and idf."""
    corpus = X.text_corpus(_patents(spark, raw_dir))
    return X.term_vocabulary(X.tokenize_terms(corpus), X.corpus_size(corpus))


def _weights(spark: SparkSession, raw_dir: str):
    corpus = X.text_corpus(_patents(spark, raw_dir))
    _, _, weights, n = X.tfidf(corpus)
    return corpus, n, weights


def tfidf_weights(spark: SparkSession, raw_dir: str) -> DataFrame:
    """TF-IDF weight of every vocabulary term in every patent text."""
    return _weights(spark, raw_dir)[2]


def corpus_top_terms(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Twenty terms with the highest mean weight over the corpus."""
    _, n, w = _weights(spark, raw_dir)
    return X.corpus_top_terms(w, n)


def document_top_terms(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each patent's twenty strongest terms, with a readable label."""
    corpus, _, w = _weights(spark, raw_dir)
    return X.document_top_terms(w, corpus)


def patent_top_terms(spark: SparkSession, raw_dir: str, patent_id: str | None = None, k: int = 20) -> DataFrame:
    """The strongest terms of one patent, by default the first by id."""
    corpus, _, w = _weights(spark, raw_dir)
    return X.patent_top_terms(w, corpus, patent_id, k)


def similar_patents(spark: SparkSession, raw_dir: str, patent_id: str | None = None) -> DataFrame:
    """The twenty patents closest in wording to one patent, by default the first by id."""
    return X.similar_patents(X.text_corpus(_patents(spark, raw_dir)), patent_id)


def patent_themes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """All patents grouped into twenty themes by wording (each theme's top terms are written as a table)."""
    weights = _weights(spark, raw_dir)[2]
    themes = T.patent_themes(weights)
    _written(spark, raw_dir, "theme_terms", T.theme_terms(themes, weights))
    return themes


def tfidf_explorer(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Top terms of the first 150 usable patents by id."""
    return X.tfidf_explorer(_patents(spark, raw_dir))


# ---- checks, storage and reports ---------------------------------------------

def _candidates(spark: SparkSession, raw_dir: str) -> Warehouse:
    return candidate_tables(spark, _raw(spark, raw_dir))


def check_primary_keys(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Repeated primary keys in the cleaned (candidate) tables."""
    return K.check_primary_keys(_candidates(spark, raw_dir))


def check_not_null(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Missing required values in the cleaned (candidate) tables."""
    return K.check_not_null(_candidates(spark, raw_dir))


def check_foreign_keys(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Link values of the cleaned (candidate) tables with no parent row."""
    return K.check_foreign_keys(_candidates(spark, raw_dir))


def read_raw_files(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Row and column counts of the raw tables as read."""
    return raw_file_summary(_raw(spark, raw_dir))


def resolve_columns(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Which raw column plays each role the cleaning needs."""
    return resolved_columns(spark, _raw(spark, raw_dir))


def build_warehouse(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Clean, validate and publish the warehouse (writes a new build).

    Tables go under ``spark.sql.warehouse.dir``; returns their row counts.
    """
    return W.write_warehouse(spark, _raw(spark, raw_dir), warehouse_root(spark, raw_dir))


def refresh_warehouse(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rebuild the warehouse from the current raw tables; safe to stop and rerun.

    Each run publishes a complete build at once; an interrupted run is
    never visible.  Returns the row counts as stored after the run.
    """
    root = warehouse_root(spark, raw_dir)
    W.write_warehouse(spark, _raw(spark, raw_dir), root)
    return WarehouseStore(spark, root).counts()


def _run_dir(spark: SparkSession, raw_dir: str, kind: str) -> str:
    return posixpath.join(warehouse_root(spark, raw_dir), kind, new_build_id())


def write_clean_tables(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Write the six cleaned tables as delimited text for a later load."""
    w = W.checkpointed_warehouse(spark, _raw(spark, raw_dir))
    tables = {name: df for name, df in w.tables().items() if name in CLEAN_TABLES}
    return write_clean_tables_to(tables, _run_dir(spark, raw_dir, "clean"))


def load_warehouse(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Write the cleaned tables as text, then load, validate and publish them."""
    w = W.checkpointed_warehouse(spark, _raw(spark, raw_dir))
    clean_dir = _run_dir(spark, raw_dir, "clean")
    write_clean_tables_to({n: df for n, df in w.tables().items() if n in CLEAN_TABLES}, clean_dir)
    return W.load_warehouse(spark, clean_dir, warehouse_root(spark, raw_dir))


def export_csv_reports(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Write the six report files; returns their data row counts."""
    results = R.named_results(W.checkpointed_warehouse(spark, _raw(spark, raw_dir)))
    return export_reports_to(results, _run_dir(spark, raw_dir, "reports"))


def json_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The one-row summary document (also written as JSON)."""
    w = W.checkpointed_warehouse(spark, _raw(spark, raw_dir))
    report = S.json_report(
        spark,
        w.patents.agg(F.count(F.lit(1)).alias("n")),
        Q.top_inventors(w), Q.top_companies(w), V.country_share(w), Q.patents_per_year(w),
    )
    S.write_json_report(report, posixpath.join(_run_dir(spark, raw_dir, "reports"), "report.json"))
    return report


def run_reports(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Run the nine named queries once; write report files and the summary."""
    return R.run_reports(spark, W.checkpointed_warehouse(spark, _raw(spark, raw_dir)), _run_dir(spark, raw_dir, "reports"))


def publish_dashboard(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Publish every dashboard total and chart series as one stored table."""
    w = W.checkpointed_warehouse(spark, _raw(spark, raw_dir))
    return R.publish_dashboard(spark, w, posixpath.join(warehouse_root(spark, raw_dir), "dashboard"))


def full_batch_run(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw tables to a published warehouse, then every report, in one run.

    Stops at the first failing step.  Returns (step, name, row_count).
    """
    root = warehouse_root(spark, raw_dir)
    loaded = W.write_warehouse(spark, _raw(spark, raw_dir), root)
    stored = W.stored_warehouse(spark, root)
    reported = R.run_reports(spark, stored, _run_dir(spark, raw_dir, "reports"))
    return loaded.select(F.lit("load").alias("step"), F.col("table_name").alias("name"), "row_count").unionByName(
        reported.select(F.lit("report").alias("step"), F.col("query_name").alias("name"), "row_count")
    )


# ---- sampling and generated data ---------------------------------------------

def stratified_sample_patents(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Clean patents capped at 100,000 by an equal random quota per year."""
    return stratified_sample(_patents(spark, raw_dir), "year", "patent_id", cap=100_000, seed=42)


def generate_inventors(spark: SparkSession, raw_dir: str) -> DataFrame:
    """5,000 stand-in inventors with countries following the location rows."""
    return G.generate_inventors(spark, _raw(spark, raw_dir)["locations"], n=5000, seed=42)


def generate_companies(spark: SparkSession, raw_dir: str) -> DataFrame:
    """800 stand-in companies with unique names."""
    return G.generate_companies(spark, n=800, seed=43)


def generate_inventor_links(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Skewed links from every clean patent to 1-3 stand-in inventors."""
    inventors = G.generate_inventors(spark, _raw(spark, raw_dir)["locations"], n=5000, seed=42)
    return G.generate_inventor_links(_patents(spark, raw_dir), inventors)


def generate_company_links(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Skewed links from clean patents to 0-2 stand-in companies."""
    companies = G.generate_companies(spark, n=800, seed=43)
    return G.generate_company_links(_patents(spark, raw_dir), companies)


def build_synthetic_warehouse(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Publish the default warehouse: sampled real patents and classes,
    stand-in inventors, companies and links.  Returns row counts."""
    root = posixpath.join(warehouse_root(spark, raw_dir), "synthetic")
    return W.write_synthetic_warehouse(spark, _raw(spark, raw_dir), root)
