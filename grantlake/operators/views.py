"""Views derived from the named queries: shares, totals, filters, maps.

These mostly reshape small, already-limited results (a top-15 list, nine
sections), so windows without a partition here only ever see a bounded
number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grantlake.functions.iso import iso_3166_codes
from grantlake.functions.text import is_filled
from grantlake.operators import queries as Q
from grantlake.warehouse import Warehouse


def country_share(w: Warehouse, limit: int = 15) -> DataFrame:
    """Top countries with each one's share of the counts in that top list.

    share = count / sum of the returned rows' counts, to 4 decimals with
    exact halves to the even digit; 0.0 when the sum is 0.
    """
    return country_share_of(Q.top_countries(w, limit))


def country_share_of(top: DataFrame) -> DataFrame:
    """Shares within an already limited (country, patent_count) list."""
    total = F.sum("patent_count").over(Window.partitionBy())  # a bounded top list
    share = F.when(total == 0, F.lit(0.0)).otherwise(F.bround(F.col("patent_count") / total, 4))
    return top.select("country", "patent_count", share.cast("double").alias("share")).orderBy(
        F.desc("patent_count"), "country"
    )


def cpc_section_share(w: Warehouse) -> DataFrame:
    """Section counts with their sum (a patent in two sections counts twice) and share."""
    counts = Q.cpc_section_counts(w)
    total = F.sum("patent_count").over(Window.partitionBy())  # at most nine sections
    return counts.select(
        "section_code", "description", "patent_count",
        total.cast("long").alias("total"),
        (F.col("patent_count") / total).cast("double").alias("share"),
    ).orderBy(F.desc("patent_count"), "section_code")


def warehouse_totals(w: Warehouse) -> DataFrame:
    """One row: the six table sizes and the span of grant years."""
    names = {
        "patents": w.patents, "inventors": w.inventors, "companies": w.companies,
        "links_pi": w.patent_inventor, "links_pc": w.patent_company, "cpc_links": w.patent_cpc,
    }
    parts = None
    for key, df in names.items():
        one = df.agg(F.count(F.lit(1)).alias("n")).select(
            F.lit(key).alias("k"), "n", F.lit(None).cast("int").alias("lo"), F.lit(None).cast("int").alias("hi")
        )
        parts = one if parts is None else parts.unionByName(one)
    years = w.patents.agg(F.min("year").alias("lo"), F.max("year").alias("hi")).select(
        F.lit("years").alias("k"), F.lit(None).cast("long").alias("n"), "lo", "hi"
    )
    parts = parts.unionByName(years)
    cols = [F.max(F.when(F.col("k") == key, F.col("n"))).alias(key) for key in names]
    return parts.agg(*cols, F.max("lo").alias("min_year"), F.max("hi").alias("max_year"))


def filter_domains(w: Warehouse, rank_limit: int = 50) -> DataFrame:
    """Filter choices: every year with patents, and the countries of the first ranking rows."""
    years = Q.patents_per_year(w).select(F.lit("year").alias("dimension"), F.col("year").cast("string").alias("value"))
    countries = Q.inventor_rank_by_country(w, rank_limit).select(
        F.lit("country").alias("dimension"), F.col("country").alias("value")
    )
    return years.unionByName(countries).distinct().orderBy("dimension", "value")


def country_iso3(w: Warehouse) -> DataFrame:
    """Every inventor country with its patent count and ISO alpha-3 code (NULL if not assigned)."""
    counts = Q.country_patent_counts(w)
    iso = F.broadcast(iso_3166_codes(w.patents.sparkSession))  # ~250 rows
    out = counts.join(iso, F.upper(counts["country"]) == iso["alpha_2"], "left")
    return out.select("country", F.col("alpha_3").alias("iso3"), "patent_count").orderBy(
        F.desc("patent_count"), "country"
    )


def recent_patents(w: Warehouse, limit: int | None = 500) -> DataFrame:
    """Patents by year, newest first, then by id (the exact date is ignored)."""
    out = w.patents.select("patent_id", "title", "year", "filing_date").orderBy(
        F.col("year").desc_nulls_last(), F.col("patent_id").asc_nulls_first()
    )
    return out if limit is None else out.limit(limit)


def trend_in_range(w: Warehouse, lo: int = 2021, hi: int = 2023) -> DataFrame:
    """Yearly counts restricted to ``[lo, hi]``."""
    return Q.patents_per_year(w).filter(F.col("year").between(lo, hi)).orderBy("year")


def ranking_for_country(w: Warehouse, country: str = "US", limit: int = 50) -> DataFrame:
    """The rows of the (limited) per-country ranking for one country, or all of them."""
    out = Q.inventor_rank_by_country(w, limit)
    if country != "all":
        out = out.filter(F.col("country") == country)
    return out.orderBy("country", "country_rank", "global_row")


def _first_n(board: DataFrame, ties: list[str], n: int, ascending: bool) -> DataFrame:
    """The first ``n`` rows of a leaderboard with their ``position``, optionally re-sorted by count ascending."""
    if n not in (5, 10, 15, 20):
        raise ValueError("n must be one of 5, 10, 15, 20")
    order = Window.orderBy(F.desc("patent_count"), *ties)  # a leaderboard has 15 rows at most
    first = board.select(F.row_number().over(order).alias("position"), "*").filter(F.col("position") <= n)
    return first.orderBy("patent_count", "position") if ascending else first.orderBy("position")


def leaderboard_top_n(w: Warehouse, n: int = 5, ascending: bool = False, board_limit: int = 10) -> DataFrame:
    """First ``n`` inventors of the leaderboard; ties keep its order."""
    return _first_n(Q.top_inventors(w, board_limit), ["inventor", "inventor_id"], n, ascending)


def company_leaderboard_top_n(w: Warehouse, n: int = 10, ascending: bool = True) -> DataFrame:
    """First ``n`` companies of the leaderboard, in ascending order for bar charts by default."""
    return _first_n(Q.top_companies(w), ["company", "company_id"], n, ascending)


def country_leaderboard_top_n(w: Warehouse, n: int = 10, ascending: bool = True) -> DataFrame:
    """First ``n`` countries of the leaderboard, in ascending order for bar charts by default."""
    return _first_n(Q.top_countries(w), ["country"], n, ascending)


def approx_country_patent_counts(w: Warehouse, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct patents per inventor country (HyperLogLog++).

    One shuffle of fixed-size sketches per country instead of a shuffle of
    every (country, patent) pair; with ``rsd=0.01`` the relative standard
    error is 1%, so estimates stay well inside 5%.
    """
    inv = w.inventors.filter(is_filled("country")).select("inventor_id", "country")
    pairs = w.patent_inventor.join(inv, "inventor_id")
    return pairs.groupBy("country").agg(
        F.approx_count_distinct("patent_id", rsd).cast("double").alias("approx_patent_count")
    )


def approx_company_patent_counts(w: Warehouse) -> DataFrame:
    """Distinct patents per company, grouped by id.

    Links hold each pair once, so counting them is exact and cheaper than a
    sketch per company.
    """
    return Q.company_patent_counts(w).select(
        "company_id", "company", F.col("patent_count").cast("double").alias("approx_patent_count")
    )
