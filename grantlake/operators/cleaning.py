"""Cleaning: raw extracts to warehouse rows.

Each function takes raw string DataFrames (any column names the resolution
rules accept) and returns a typed, trimmed, deduplicated DataFrame.

Deduplication never relies on file order.  "Keep the first row" becomes
"keep the smallest row" under an explicit ordering, computed with a
``groupBy`` whose partial aggregation runs before the shuffle, so a key that
holds a large share of the rows is collapsed map-side instead of landing in
one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlake.functions.rows import literal_rows
from grantlake.functions.text import (
    as_long,
    blank_to_empty,
    is_filled,
    parse_grant_date,
    strip_ws,
    title_case,
)
from grantlake.sources.columns import canonical, resolve

# Default grant-year window, inclusive.
# Copies of a repeated grant row that one task writes out at a time.
COPIES = 100_000
YEAR_LO = 2020
YEAR_HI = 2024

# Valid classification sections.
CPC_SECTION_CODES = ("A", "B", "C", "D", "E", "F", "G", "H", "Y")

# The nine CPC sections and their official titles.
CPC_SECTION_ROWS = (
    ("A", "Human Necessities"),
    ("B", "Performing Operations; Transporting"),
    ("C", "Chemistry; Metallurgy"),
    ("D", "Textiles; Paper"),
    ("E", "Fixed Constructions"),
    ("F", "Mechanical Engineering; Lighting; Heating; Weapons; Blasting"),
    ("G", "Physics"),
    ("H", "Electricity"),
    ("Y", "General Tagging of New Technologies"),
)


def cpc_sections(spark: SparkSession) -> DataFrame:
    """The fixed nine-row section lookup (safe to broadcast)."""
    return literal_rows(spark, list(CPC_SECTION_ROWS), "section_code string, description string")


# --------------------------------------------------------------------------
# Grants
# --------------------------------------------------------------------------

def parse_grant_dates(grants: DataFrame) -> DataFrame:
    """Every grants row with its raw id and date, plus filing_date and year."""
    d = parse_grant_date(F.col("patent_date"))
    return grants.select("patent_id", "patent_date", d.alias("filing_date"), F.year(d).alias("year"))


def filter_year_window(grants: DataFrame, lo: int = YEAR_LO, hi: int = YEAR_HI) -> DataFrame:
    """Raw grant rows whose parsed year lies in ``[lo, hi]``, plus the parsed date.

    A NULL date has a NULL year and is dropped by the range test.
    """
    d = parse_grant_date(F.col("patent_date"))
    out = grants.withColumns({"filing_date": d, "year": F.year(d)})
    return out.filter(F.col("year").between(lo, hi))


def keep_smallest(df: DataFrame, keys: list[str], order: list[str], largest: bool = False) -> DataFrame:
    """One row per key: the smallest (or largest) row under ``order``.

    A ``groupBy`` with ``min``/``max`` of a struct: partial aggregation runs
    before the shuffle, so a key repeated millions of times costs one row
    per task.  ``min`` is also idempotent and order-free, which lets
    incremental jobs fold new rows into stored results.
    """
    if not order:
        return df.select(*keys).distinct()
    pick = (F.max if largest else F.min)(F.struct(*order)).alias("_k")
    return df.groupBy(*keys).agg(pick).select(*keys, *[F.col(f"_k.{c}").alias(c) for c in order])


# Orderings that decide which row of a key is kept.
PATENT_ORDER = ["title", "abstract", "filing_date", "year"]
MENTION_ORDER = ["seq_missing", "seq", "loc_missing", "location_id"]
CPC_ORDER = ["seq_missing", "seq", "section"]


def patent_candidates(grants: DataFrame, lo: int = YEAR_LO, hi: int = YEAR_HI) -> DataFrame:
    """Typed, trimmed grant rows that pass the date, window and id tests."""
    g = canonical(grants, "grants")
    d = parse_grant_date(F.col("date"))
    out = g.select(
        strip_ws("patent_id").alias("patent_id"),
        blank_to_empty("title").alias("title"),
        blank_to_empty("abstract").alias("abstract"),
        d.alias("filing_date"),
        F.year(d).alias("year"),
    )
    return out.filter(F.col("year").between(lo, hi) & is_filled("patent_id"))


def clean_patents(grants: DataFrame, lo: int = YEAR_LO, hi: int = YEAR_HI) -> DataFrame:
    """One typed row per patent granted in ``[lo, hi]``.

    Ids and text are stripped of outer whitespace (NULL text becomes '');
    among rows of one id the smallest ``(title, abstract, filing_date)``
    wins, so exact repeats collapse and the choice is independent of file
    order.  The output is hash-partitioned by ``patent_id``, which later
    joins and per-patent aggregations reuse.
    """
    out = keep_smallest(patent_candidates(grants, lo, hi), ["patent_id"], PATENT_ORDER)
    return out.withColumn("year", F.col("year").cast("int"))


def _reject_reason(date: F.Column, pid: F.Column, lo: int, hi: int) -> F.Column:
    return (
        F.when(date.isNull(), "bad_date")
        .when(~F.year(date).between(lo, hi), "out_of_window")
        .when(~is_filled(pid), "blank_id")
    )


def early_rejections(grants: DataFrame, lo: int = YEAR_LO, hi: int = YEAR_HI) -> DataFrame:
    """Grant rows rejected on their own values (bad date, out of window, blank id)."""
    g = canonical(grants, "grants")
    reason = _reject_reason(parse_grant_date(F.col("date")), strip_ws("patent_id"), lo, hi)
    return g.select(
        "patent_id", F.col("date").alias("patent_date"), F.col("title").alias("patent_title"), reason.alias("reason")
    ).filter(F.col("reason").isNotNull())


RAW_GRANT = ["raw_id", "raw_date", "raw_title"]
ACCEPTED_SCHEMA = (
    "patent_id string, title string, abstract string, filing_date date, "
    "raw_id string, raw_date string, raw_title string, n bigint"
)


def accepted_grants(grants: DataFrame, lo: int = YEAR_LO, hi: int = YEAR_HI) -> DataFrame:
    """Grant rows that are not rejected on their own values, cleaned and as given.

    Equal rows are one row with their number ``n``, so a patent repeated
    millions of times costs one row per task.
    """
    g = canonical(grants, "grants")
    d = parse_grant_date(F.col("date"))
    pid = strip_ws("patent_id")
    rows = g.filter(_reject_reason(d, pid, lo, hi).isNull()).select(
        pid.alias("patent_id"),
        blank_to_empty("title").alias("title"),
        blank_to_empty("abstract").alias("abstract"),
        d.alias("filing_date"),
        F.col("patent_id").alias("raw_id"),
        F.col("date").alias("raw_date"),
        F.col("title").alias("raw_title"),
    )
    return rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("n"))


def duplicate_grants(accepted: DataFrame) -> DataFrame:
    """The rows counted in ``accepted`` that another row of the same patent displaces.

    The kept row of a patent is the smallest one, with the raw values as the
    final tie-break.  Numbers are expanded back to rows at the end.
    """
    order = F.struct("title", "abstract", "filing_date", *RAW_GRANT)
    kept = accepted.groupBy("patent_id").agg(F.min(order).alias("kept"))
    marked = accepted.join(kept, "patent_id").withColumn(
        "dups", F.col("n") - F.when(order.eqNullSafe(F.col("kept")), 1).otherwise(0)
    )
    dups = marked.filter(F.col("dups") > 0).select(
        F.col("raw_id").alias("patent_id"),
        F.col("raw_date").alias("patent_date"),
        F.col("raw_title").alias("patent_title"),
        F.lit("duplicate").alias("reason"),
        "dups", F.explode(F.sequence(F.lit(0), F.col("dups") - 1, F.lit(COPIES))).alias("done"),
    )
    # One row per block of copies, dealt out before the blocks are expanded.
    return dups.repartition("patent_id", "done").select(
        "patent_id", "patent_date", "patent_title", "reason",
        F.explode(F.sequence(F.lit(1), F.least(F.col("dups") - F.col("done"), F.lit(COPIES)))).alias("_copy"),
    ).drop("_copy")


def grant_rejections(grants: DataFrame, lo: int = YEAR_LO, hi: int = YEAR_HI) -> DataFrame:
    """Every raw grant row that :func:`clean_patents` does not keep, with why.

    Reasons, first that applies: ``bad_date``, ``out_of_window``,
    ``blank_id``, ``duplicate``.  Of n identical rows one is kept and the
    others are duplicates.
    """
    return early_rejections(grants, lo, hi).unionByName(duplicate_grants(accepted_grants(grants, lo, hi)))


# --------------------------------------------------------------------------
# Locations and inventors
# --------------------------------------------------------------------------

def location_candidates(locations: DataFrame) -> DataFrame:
    """(location_id, country) rows with a usable, upper-cased country code."""
    loc = canonical(locations, "locations")
    if "location_id" not in resolve("locations", locations.columns):
        loc = loc.withColumn("location_id", F.monotonically_increasing_id().cast("string"))
    c = F.upper(strip_ws("country"))
    return loc.select("location_id", c.alias("country")).filter(is_filled("country"))


def clean_locations(locations: DataFrame) -> DataFrame:
    """One upper-case country code per location key.

    Codes are not validated.  When a key carries several countries the
    greatest in code-point order wins.  Without an id column the row
    position stands in for it.
    """
    return keep_smallest(location_candidates(locations), ["location_id"], ["country"], largest=True)


def mention_candidates(mentions: DataFrame) -> DataFrame:
    """Inventor mentions with an inventor, as (pair, ordering) rows."""
    m = canonical(mentions, "inventor_mentions").filter(F.col("inventor_id").isNotNull())
    seq = as_long("sequence")
    return m.select(
        "patent_id", "inventor_id", seq.isNull().alias("seq_missing"), seq.alias("seq"),
        F.col("location_id").isNull().alias("loc_missing"), "location_id",
    )


def inventor_links(mentions: DataFrame, patents: DataFrame) -> DataFrame:
    """One row per (patent, inventor) of kept patents, with a location.

    Mentions match kept patents on the exact id.  The location comes from
    the pair's mention with the smallest sequence number, then the smallest
    non-NULL location id.
    """
    m = mention_candidates(mentions).join(patents.select("patent_id"), "patent_id", "left_semi")
    return keep_smallest(m, ["patent_id", "inventor_id"], MENTION_ORDER).select(
        "patent_id", "inventor_id", "location_id"
    )


def link_countries(links: DataFrame, locations: DataFrame) -> DataFrame:
    """Each inventor link with the country of its location (NULL if unknown).

    ``locations`` is the output of :func:`clean_locations` (one row per
    key), so the left join keeps every link exactly once.  Hub locations
    shared by many links are skewed keys; the lookup side is unique per key,
    so adaptive execution either broadcasts it (when its measured size is
    small) or splits the skewed partitions.
    """
    return links.join(locations, "location_id", "left").select("patent_id", "inventor_id", "country")


def inventor_modal_country(link_country: DataFrame) -> DataFrame:
    """Most frequent non-NULL country per inventor; ties go to the smallest code."""
    counts = (
        link_country.filter(F.col("country").isNotNull())
        .groupBy("inventor_id", "country")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    best = F.min(F.struct((-F.col("n")).alias("neg"), F.col("country").alias("country"))).alias("b")
    return counts.groupBy("inventor_id").agg(best).select("inventor_id", "b.country")


def referenced_inventors(names: DataFrame, links: DataFrame) -> DataFrame:
    """Raw inventor name rows (with repeats) that some kept link refers to."""
    ids = links.select("inventor_id").distinct()
    return names.join(ids, "inventor_id", "left_semi")


def inventor_name_candidates(names: DataFrame) -> DataFrame:
    """(inventor_id, name): title-cased, stripped ``first + ' ' + last``, non-empty."""
    n = canonical(names, "inventor_names")
    full = F.concat(F.coalesce("first", F.lit("")), F.lit(" "), F.coalesce("last", F.lit("")))
    return n.select("inventor_id", title_case(strip_ws(full)).alias("name")).filter(is_filled("name"))


def inventors_from(names: DataFrame, modal: DataFrame) -> DataFrame:
    """Named inventors (smallest name per id) with their modal country, '' if none."""
    one = keep_smallest(names, ["inventor_id"], ["name"])
    return one.join(modal, "inventor_id", "left").select(
        "inventor_id", "name", F.coalesce("country", F.lit("")).alias("country")
    )


def clean_inventors(names: DataFrame, links: DataFrame, locations: DataFrame) -> DataFrame:
    """One named row per linked inventor, with their modal country ('' if none).

    name = title-cased, stripped ``first + ' ' + last``; empty names are
    dropped and a repeated id keeps its smallest name.
    """
    named = inventor_name_candidates(referenced_inventors(names, links))
    return inventors_from(named, inventor_modal_country(link_countries(links, locations)))


# --------------------------------------------------------------------------
# Assignees
# --------------------------------------------------------------------------

def company_link_candidates(mentions: DataFrame) -> DataFrame:
    """(patent_id, company_id) of assignee mentions with an assignee."""
    m = canonical(mentions, "assignee_mentions").filter(F.col("assignee_id").isNotNull())
    return m.select("patent_id", F.col("assignee_id").alias("company_id"))


def company_links(mentions: DataFrame, patents: DataFrame) -> DataFrame:
    """One row per (patent, assignee) of kept patents; assignee id becomes company_id."""
    m = company_link_candidates(mentions).join(patents.select("patent_id"), "patent_id", "left_semi")
    return m.distinct()


def referenced_companies(names: DataFrame, links: DataFrame) -> DataFrame:
    """Raw assignee rows (with repeats) that some kept link refers to."""
    ids = links.select(F.col("company_id").alias("assignee_id")).distinct()
    return names.join(ids, "assignee_id", "left_semi")


def organisation_candidates(names: DataFrame) -> DataFrame:
    """(assignee_id, name) rows with a raw organisation name (individuals have none)."""
    return canonical(names, "assignee_names").filter(F.col("name").isNotNull()).select("assignee_id", "name")


def companies_from(organisations: DataFrame) -> DataFrame:
    """Per id the smallest raw name, then stripped; empty names dropped."""
    one = keep_smallest(organisations, ["assignee_id"], ["name"])
    return one.select(
        F.col("assignee_id").alias("company_id"), strip_ws("name").alias("name")
    ).filter(is_filled("name"))


def clean_companies(names: DataFrame, links: DataFrame) -> DataFrame:
    """One named row per linked organisation.

    Per id the smallest raw organisation name is kept and only then
    stripped, so a blank value can hide a good one; empty results and
    individuals (NULL organisation) are dropped.
    """
    return companies_from(organisation_candidates(referenced_companies(names, links)))


# --------------------------------------------------------------------------
# Classification
# --------------------------------------------------------------------------

def cpc_candidates(cpc: DataFrame) -> DataFrame:
    """Classification rows with a section, as (patent, subclass, ordering) rows."""
    c = canonical(cpc, "cpc_current").filter(F.col("section").isNotNull())
    seq = as_long("sequence")
    return c.select("patent_id", "subclass", seq.isNull().alias("seq_missing"), seq.alias("seq"), "section")


def valid_sections(kept: DataFrame) -> DataFrame:
    """Upper-case, stripped section codes of the kept rows; invalid codes dropped."""
    code = F.upper(strip_ws("section"))
    return kept.select("patent_id", code.alias("section_code"), "subclass").filter(
        F.col("section_code").isin(*CPC_SECTION_CODES)
    )


def clean_cpc(cpc: DataFrame | None, patents: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """One row per (patent, subclass) of kept patents, with a valid section.

    The row with the smallest sequence wins per pair (NULL subclasses count
    as equal) *before* the section is validated, so a bad first row hides a
    valid later one.  No classification input gives an empty table.
    """
    if cpc is None:
        spark = spark or patents.sparkSession
        return literal_rows(spark, [], "patent_id string, section_code string, subclass string")
    c = cpc_candidates(cpc).join(patents.select("patent_id"), "patent_id", "left_semi")
    return valid_sections(keep_smallest(c, ["patent_id", "subclass"], CPC_ORDER))
