"""Counts for every combination of year, technology section and inventor country."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantlake.functions.text import is_filled
from grantlake.warehouse import Warehouse

CELL = ["year", "section_code", "country"]


def _or_any(values: Column, kind: str) -> Column:
    """The values and NULL, which stands for a dimension left out."""
    return F.array_append(F.array_distinct(F.coalesce(values, F.array().cast(f"array<{kind}>"))), F.lit(None).cast(kind))


def patent_cube(w: Warehouse) -> DataFrame:
    """Distinct patents, inventors and companies per year, section and country.

    There is a row for each combination that has a patent, and for those of
    any two, one or none of the dimensions, where the others are NULL.  A
    patent is in the cells of all its sections and of all countries of its
    inventors; with a country, only that country's inventors count.

    Each patent's cells are listed once; distinct counts then shuffle on
    (cell, entity), so neither a large cell nor a prolific inventor meets in
    one task.
    """
    sections = w.patent_cpc.groupBy("patent_id").agg(F.collect_set("section_code").alias("sections"))
    people = w.inventors.select("inventor_id", F.when(is_filled("country"), F.col("country")).alias("country"))
    inventors = w.patent_inventor.join(people, "inventor_id")
    countries = inventors.groupBy("patent_id").agg(F.collect_set("country").alias("countries"))
    patents = w.patents.select("patent_id", "year").join(sections, "patent_id", "left").select(
        "patent_id",
        _or_any(F.array_compact(F.array("year")), "int").alias("years"),
        _or_any(F.col("sections"), "string").alias("sections"),
    )

    def counted(rows: DataFrame, entity: str, countries: Column, name: str) -> DataFrame:
        cells = rows.select(entity, F.explode("years").alias("year"), "sections", countries.alias("countries"))
        cells = cells.select(entity, "year", F.explode("sections").alias("section_code"), "countries")
        cells = cells.select(entity, "year", "section_code", F.explode("countries").alias("country"))
        return cells.groupBy(*CELL).agg(F.countDistinct(entity).alias("n")).select(*CELL, F.lit(name).alias("what"), "n")

    with_countries = patents.join(countries, "patent_id", "left")
    every = _or_any(F.col("countries"), "string")
    own = _or_any(F.array_compact(F.array("country")), "string")
    counts = (
        counted(with_countries, "patent_id", every, "patents")
        .unionByName(counted(patents.join(inventors, "patent_id"), "inventor_id", own, "inventors"))
        .unionByName(counted(with_countries.join(w.patent_company, "patent_id"), "company_id", every, "companies"))
    )
    totals = [F.coalesce(F.sum(F.when(F.col("what") == k, F.col("n"))), F.lit(0)).alias(k) for k in ("patents", "inventors", "companies")]
    return counts.groupBy(*CELL).agg(*totals)
