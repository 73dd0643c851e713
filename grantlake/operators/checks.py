"""Integrity checks of the warehouse: keys, required values, references.

Each check returns its violations as rows (empty when the tables are
sound), so a load can fail before anything is published.  Repeated values
are found with partially aggregated ``groupBy`` counts and orphans with a
``left_anti`` join of *distinct* child values, so a value repeated
millions of times is collapsed before the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlake.functions.rows import literal_rows

from grantlake.schemas import FOREIGN_KEYS, PRIMARY_KEYS, REQUIRED_COLUMNS
from grantlake.warehouse import Warehouse


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def check_primary_keys(w: Warehouse) -> DataFrame:
    """(table_name, key_value, n) for every key value held by more than one row.

    Key values containing a NULL are never reported.
    """
    tables = w.tables()
    parts = []
    for table, keys in PRIMARY_KEYS.items():
        df = tables[table]
        filled = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
        rep = df.filter(filled).groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
        parts.append(rep.select(
            F.lit(table).alias("table_name"), F.concat_ws("|", *keys).alias("key_value"), "n"
        ))
    return _union(parts)


def check_not_null(w: Warehouse) -> DataFrame:
    """(table_name, column_name, n): rows whose required value is NULL or ''."""
    tables = w.tables()
    parts = []
    for table, column in REQUIRED_COLUMNS:
        c = F.col(column)
        parts.append(tables[table].agg(
            F.count_if(c.isNull() | (c.cast("string") == "")).alias("n")
        ).select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "n"))
    return _union(parts)


def check_foreign_keys(w: Warehouse) -> DataFrame:
    """(table_name, column_name, value) for each non-NULL value with no equal parent key."""
    tables = w.tables()
    parts = []
    for child, column, parent, key in FOREIGN_KEYS:
        values = tables[child].select(F.col(column).alias("value")).filter(F.col("value").isNotNull()).distinct()
        keys = tables[parent].select(F.col(key).alias("value"))
        orphans = values.join(keys, "value", "left_anti")
        parts.append(orphans.select(
            F.lit(child).alias("table_name"), F.lit(column).alias("column_name"), "value"
        ))
    return _union(parts)


class IntegrityError(RuntimeError):
    """The warehouse tables break a key, required-value or reference rule."""


def violations_summary(w: Warehouse) -> dict[str, int]:
    """Violation counts per check, computed together in one job (three rows back)."""
    parts = [
        check_primary_keys(w).agg(F.count(F.lit(1)).alias("n")).select(F.lit("primary_keys").alias("check"), "n"),
        check_not_null(w).agg(F.count_if(F.col("n") > 0).alias("n")).select(F.lit("not_null").alias("check"), "n"),
        check_foreign_keys(w).agg(F.count(F.lit(1)).alias("n")).select(F.lit("foreign_keys").alias("check"), "n"),
    ]
    return {r.check: r.n for r in _union(parts).collect()}


def validate(w: Warehouse) -> None:
    """Raise :class:`IntegrityError` when any check finds a violation."""
    found = {k: v for k, v in violations_summary(w).items() if v}
    if found:
        raise IntegrityError(f"warehouse violates its constraints: {found}")


def check_names_match(
    inventor_links: DataFrame, inventor_names: DataFrame, company_links: DataFrame, assignee_names: DataFrame,
) -> DataFrame:
    """(entity, linked_ids, matched_ids): how many linked ids the name tables list.

    Raises :class:`IntegrityError` if a name table lists none of them, as a
    wrong or stale one does.
    """
    rows = []
    for entity, links, names in (
        ("inventor", inventor_links.select(F.col("inventor_id").alias("id")), inventor_names.select(F.col("inventor_id").alias("id"))),
        ("company", company_links.select(F.col("company_id").alias("id")), assignee_names.select(F.col("assignee_id").alias("id"))),
    ):
        listed = names.distinct().withColumn("listed", F.lit(1))
        found = links.distinct().join(listed, "id", "left").agg(F.count(F.lit(1)), F.count("listed")).first()
        if not found[1]:
            raise IntegrityError(f"the {entity} names match none of {found[0]} linked ids")
        rows.append((entity, found[0], found[1]))
    return literal_rows(inventor_links.sparkSession, rows, "entity string, linked_ids bigint, matched_ids bigint")
