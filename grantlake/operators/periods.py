"""Distinct inventors of companies over any range of years, from stored summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlake.warehouse import Warehouse

# Sketches of 2 ** 14 registers: the standard error of an estimate is 0.8%.
REGISTERS_LOG2 = 14


def yearly_inventor_summaries(w: Warehouse) -> DataFrame:
    """(company_id, company, year, inventors): a sketch of each company's inventors in each year.

    Sketches merge, so the table answers any period without the links; it
    has a row per company and year however many links there are.
    """
    dated = w.patents.filter(F.col("year").isNotNull()).select("patent_id", "year")
    names = w.companies.select("company_id", F.col("name").alias("company"))
    sketches = (
        w.patent_company.join(dated, "patent_id").join(w.patent_inventor, "patent_id")
        .groupBy("company_id", "year").agg(F.hll_sketch_agg("inventor_id", REGISTERS_LOG2).alias("inventors"))
    )
    return sketches.join(names, "company_id").select("company_id", "company", "year", "inventors")


def company_inventors_by_period(summaries: DataFrame, years: DataFrame) -> DataFrame:
    """Estimated distinct inventors of each company in each period between two of ``years``.

    Periods in which a company has no inventor have no row.
    """
    years = years.select("year").distinct()
    periods = years.select(F.col("year").alias("from_year")).join(years.select(F.col("year").alias("to_year")), F.col("from_year") <= F.col("to_year"))
    # Calendar years: a few hundred periods at most.
    inside = F.broadcast(periods.join(years, F.col("year").between(F.col("from_year"), F.col("to_year"))))
    return summaries.join(inside, "year").groupBy("company_id", "company", "from_year", "to_year").agg(
        F.hll_sketch_estimate(F.hll_union_agg("inventors")).cast("double").alias("approx_inventors")
    )
