"""Column resolution that tolerates schema drift in the raw extracts.

Bulk extracts rename and reorder columns between releases.  Each cleaning
step needs a fixed set of roles (``patent_id``, ``title``, ``section`` ...);
these rules find, by name, which raw column plays each role.  Resolution
only looks at ``df.columns``, so it costs nothing at run time.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlake.functions.rows import literal_rows


class MissingColumnError(ValueError):
    """A required role has no matching column."""


@dataclass(frozen=True)
class Rule:
    role: str
    kind: str  # "exact", "any_ci", "contains_ci" or "endswith_ci"
    names: tuple[str, ...]
    optional: bool = False
    reported: bool = True  # False for helper roles kept out of the role report

    def match(self, columns: list[str]) -> str | None:
        if self.kind == "exact":
            return next((c for c in self.names if c in columns), None)
        lowered = [(c, c.lower()) for c in columns]
        if self.kind == "any_ci":
            for want in self.names:
                hit = next((c for c, lc in lowered if lc == want.lower()), None)
                if hit is not None:
                    return hit
            return None
        if self.kind == "contains_ci":
            return next((c for c, lc in lowered if self.names[0] in lc), None)
        if self.kind == "endswith_ci":
            return next((c for c, lc in lowered if lc.endswith(self.names[0])), None)
        raise ValueError(self.kind)


# Roles needed from each raw table, with the name rule for each.
RULES: dict[str, tuple[Rule, ...]] = {
    "grants": (
        Rule("patent_id", "exact", ("patent_id",)),
        Rule("title", "exact", ("patent_title",)),
        Rule("date", "exact", ("patent_date",)),
        Rule("abstract", "exact", ("patent_abstract",), optional=True),
    ),
    "inventor_mentions": (
        Rule("patent_id", "exact", ("patent_id",)),
        Rule("inventor_id", "exact", ("inventor_id",)),
        Rule("location_id", "exact", ("location_id",)),
        Rule("sequence", "exact", ("inventor_sequence",), optional=True, reported=False),
    ),
    "inventor_names": (
        Rule("inventor_id", "exact", ("inventor_id",)),
        Rule("first", "exact", ("disambig_inventor_name_first",), optional=True),
        Rule("last", "exact", ("disambig_inventor_name_last",), optional=True),
    ),
    "assignee_mentions": (
        Rule("patent_id", "exact", ("patent_id",)),
        Rule("assignee_id", "exact", ("assignee_id",)),
    ),
    "assignee_names": (
        Rule("assignee_id", "exact", ("assignee_id",)),
        Rule("name", "contains_ci", ("organization",)),
    ),
    "locations": (
        Rule("location_id", "any_ci", ("location_id",), optional=True),
        Rule("country", "any_ci", ("disambig_country", "country")),
    ),
    "cpc_current": (
        Rule("patent_id", "exact", ("patent_id",)),
        Rule("section", "endswith_ci", ("section",)),
        Rule("subclass", "endswith_ci", ("subclass",)),
        Rule("sequence", "exact", ("cpc_sequence",), optional=True, reported=False),
    ),
}


def resolve(table: str, columns: list[str]) -> dict[str, str]:
    """Map each role of ``table`` to the raw column that plays it.

    Optional roles without a match are left out; a missing required role
    raises :class:`MissingColumnError`.
    """
    found: dict[str, str] = {}
    for rule in RULES[table]:
        hit = rule.match(list(columns))
        if hit is None:
            if not rule.optional:
                raise MissingColumnError(f"{table}: no column for role {rule.role!r}")
            continue
        found[rule.role] = hit
    return found


def canonical(df: DataFrame, table: str) -> DataFrame:
    """Project ``df`` onto its roles; a missing optional role becomes NULL."""
    found = resolve(table, df.columns)
    cols: list[Column] = []
    for rule in RULES[table]:
        src = found.get(rule.role)
        cols.append((F.col(f"`{src}`") if src else F.lit(None).cast("string")).alias(rule.role))
    return df.select(*cols)


def resolved_columns(spark: SparkSession, raw: dict[str, DataFrame]) -> DataFrame:
    """One row per (table_name, role, source_column) found in the raw tables."""
    rows = []
    for table in RULES:
        if table not in raw:
            continue
        found = resolve(table, raw[table].columns)
        for rule in RULES[table]:
            if rule.reported and rule.role in found:
                rows.append((table, rule.role, found[rule.role]))
    return literal_rows(spark, rows, "table_name string, role string, source_column string")
