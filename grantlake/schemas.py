"""Declared schemas of the raw extracts and of the seven warehouse tables."""

from __future__ import annotations

from pyspark.sql import types as T


def _strings(*names: str) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType(), True) for n in names])


# Raw bulk extracts: every column a nullable string, exactly as delivered.
RAW_SCHEMAS: dict[str, T.StructType] = {
    "grants": _strings(
        "patent_id", "patent_type", "patent_date", "patent_title",
        "patent_abstract", "num_claims", "withdrawn",
    ),
    "inventor_mentions": _strings(
        "patent_id", "inventor_sequence", "inventor_id",
        "raw_inventor_name_first", "raw_inventor_name_last", "location_id",
    ),
    "inventor_names": _strings(
        "inventor_id", "disambig_inventor_name_first",
        "disambig_inventor_name_last", "gender_code",
    ),
    "assignee_mentions": _strings(
        "patent_id", "assignee_sequence", "assignee_id",
        "raw_assignee_organization", "location_id",
    ),
    "assignee_names": _strings(
        "assignee_id", "disambig_assignee_organization",
        "disambig_assignee_individual_name_first",
        "disambig_assignee_individual_name_last", "assignee_type",
    ),
    "locations": _strings(
        "location_id", "disambig_city", "disambig_state", "disambig_country",
        "latitude", "longitude",
    ),
    "cpc_current": _strings(
        "patent_id", "cpc_sequence", "cpc_section", "cpc_class",
        "cpc_subclass", "cpc_group", "cpc_type",
    ),
}

RAW_TABLES = tuple(RAW_SCHEMAS)

PATENTS = T.StructType([
    T.StructField("patent_id", T.StringType(), True),
    T.StructField("title", T.StringType(), True),
    T.StructField("abstract", T.StringType(), True),
    T.StructField("filing_date", T.DateType(), True),
    T.StructField("year", T.IntegerType(), True),
])
INVENTORS = _strings("inventor_id", "name", "country")
COMPANIES = _strings("company_id", "name")
PATENT_INVENTOR = _strings("patent_id", "inventor_id")
PATENT_COMPANY = _strings("patent_id", "company_id")
CPC_SECTIONS = _strings("section_code", "description")
PATENT_CPC = _strings("patent_id", "section_code", "subclass")

# The seven warehouse tables, in load order (parents before links).
WAREHOUSE_SCHEMAS: dict[str, T.StructType] = {
    "patents": PATENTS,
    "inventors": INVENTORS,
    "companies": COMPANIES,
    "patent_inventor": PATENT_INVENTOR,
    "patent_company": PATENT_COMPANY,
    "cpc_sections": CPC_SECTIONS,
    "patent_cpc": PATENT_CPC,
}
WAREHOUSE_TABLES = tuple(WAREHOUSE_SCHEMAS)

# Primary keys, NOT NULL columns and foreign keys of the warehouse.
PRIMARY_KEYS: dict[str, tuple[str, ...]] = {
    "patents": ("patent_id",),
    "inventors": ("inventor_id",),
    "companies": ("company_id",),
    "patent_inventor": ("patent_id", "inventor_id"),
    "patent_company": ("patent_id", "company_id"),
    "cpc_sections": ("section_code",),
    "patent_cpc": ("patent_id", "subclass"),
}
REQUIRED_COLUMNS: tuple[tuple[str, str], ...] = (
    ("inventors", "name"),
    ("companies", "name"),
    ("patent_inventor", "patent_id"),
    ("patent_inventor", "inventor_id"),
    ("patent_company", "patent_id"),
    ("patent_company", "company_id"),
    ("cpc_sections", "description"),
    ("patent_cpc", "patent_id"),
    ("patent_cpc", "section_code"),
)
# (child table, child column, parent table, parent column)
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("patent_inventor", "patent_id", "patents", "patent_id"),
    ("patent_inventor", "inventor_id", "inventors", "inventor_id"),
    ("patent_company", "patent_id", "patents", "patent_id"),
    ("patent_company", "company_id", "companies", "company_id"),
    ("patent_cpc", "patent_id", "patents", "patent_id"),
    ("patent_cpc", "section_code", "cpc_sections", "section_code"),
)

# Clean tables handed from the cleaning step to the load step (all but the
# fixed section lookup).
CLEAN_TABLES = ("patents", "inventors", "companies", "patent_inventor", "patent_company", "patent_cpc")

# Reduced, foldable forms of raw tables kept by incremental jobs: the rows
# the cleaning compares per key (see ``operators.cleaning.keep_smallest``).
PATENT_CANDIDATES = "patent_id string, title string, abstract string, filing_date date, year int"
MENTION_CANDIDATES = (
    "patent_id string, inventor_id string, seq_missing boolean, seq bigint, loc_missing boolean, location_id string"
)
CPC_CANDIDATES = "patent_id string, subclass string, seq_missing boolean, seq bigint, section string"
