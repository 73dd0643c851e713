"""The nine named warehouse queries.

Links are aggregated *before* they are joined to entity tables wherever the
grouping key allows it, so the big link table is reduced by a partial
(map-side) aggregation and the join that follows is one row per key on both
sides.  Distinct counts are exact: ``countDistinct`` is planned as a
shuffle on (group, patent) followed by a partial count, so even a group
holding a third of all links is split across tasks.  Every tie in a sort is
broken by an id, so results are deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from grantlake.functions.text import is_filled
from grantlake.operators.ordering import global_row_number
from grantlake.warehouse import Warehouse


def _limit(df: DataFrame, limit: int | None) -> DataFrame:
    return df if limit is None else df.limit(limit)


def _patents_per_entity(w: Warehouse) -> F.Column:
    """Distinct patents of one entity's links: a row count when pairs are unique."""
    return F.count(F.lit(1)) if w.unique_links else F.countDistinct("patent_id")


def inventor_patent_counts(w: Warehouse) -> DataFrame:
    """Distinct patents per inventor id, for inventors in the inventors table."""
    counts = w.patent_inventor.groupBy("inventor_id").agg(_patents_per_entity(w).alias("patent_count"))
    return counts.join(w.inventors, "inventor_id").select(
        "inventor_id", F.col("name").alias("inventor"), "country", "patent_count"
    )


def top_inventors(w: Warehouse, limit: int | None = 10) -> DataFrame:
    """Inventors by distinct patents: count desc, name, id."""
    out = inventor_patent_counts(w).orderBy(F.desc("patent_count"), "inventor", "inventor_id")
    return _limit(out, limit)


def company_patent_counts(w: Warehouse) -> DataFrame:
    counts = w.patent_company.groupBy("company_id").agg(_patents_per_entity(w).alias("patent_count"))
    return counts.join(w.companies, "company_id").select(
        "company_id", F.col("name").alias("company"), "patent_count"
    )


def top_companies(w: Warehouse, limit: int | None = 10) -> DataFrame:
    """Companies by distinct patents: count desc, name, id (grouped by id)."""
    out = company_patent_counts(w).orderBy(F.desc("patent_count"), "company", "company_id")
    return _limit(out, limit)


def country_patent_counts(w: Warehouse) -> DataFrame:
    """Distinct patents per non-blank inventor country (a patent counts once per country)."""
    inv = w.inventors.filter(is_filled("country")).select("inventor_id", "country")
    pairs = w.patent_inventor.join(inv, "inventor_id").select("country", "patent_id")
    return pairs.groupBy("country").agg(F.countDistinct("patent_id").alias("patent_count"))


def top_countries(w: Warehouse, limit: int | None = 15) -> DataFrame:
    out = country_patent_counts(w).orderBy(F.desc("patent_count"), "country")
    return _limit(out, limit)


def patents_per_year(w: Warehouse) -> DataFrame:
    """Rows per non-NULL year, ascending; empty years are absent."""
    return (
        w.patents.filter(F.col("year").isNotNull())
        .groupBy("year").agg(F.count(F.lit(1)).alias("patent_count"))
        .orderBy("year")
    )


def patent_detail(w: Warehouse, limit: int | None = 50) -> DataFrame:
    """Patents with every linked inventor and company, newest first.

    One row per (patent, inventor link, company link); unlinked patents keep
    NULLs.  Every patent yields at least one row and the sort leads with
    patent columns, so the first ``limit`` rows come from the first
    ``limit`` patents: those are chosen first (a top-k, bounded by
    ``limit``), and only their links are joined.
    """
    p = w.patents.select("patent_id", "title", "year")
    order_p = [F.col("year").desc_nulls_last(), F.col("patent_id").asc_nulls_first()]
    if limit is not None:
        p = F.broadcast(p.orderBy(*order_p).limit(limit))
    inv = w.patent_inventor.join(p.select("patent_id"), "patent_id", "left_semi").join(
        w.inventors.select("inventor_id", F.col("name").alias("inventor"), "country"), "inventor_id", "left"
    )
    cmp = w.patent_company.join(p.select("patent_id"), "patent_id", "left_semi").join(
        w.companies.select("company_id", F.col("name").alias("company")), "company_id", "left"
    )
    out = p.join(inv, "patent_id", "left").join(cmp, "patent_id", "left")
    out = out.orderBy(
        *order_p, F.col("inventor_id").asc_nulls_first(), F.col("company_id").asc_nulls_first()
    )
    out = _limit(out, limit)
    return out.select("patent_id", "title", "year", "inventor", "country", "company")


def _half_up_2dp(total: F.Column, years: F.Column) -> F.Column:
    """total / years rounded to 2 decimals, halves away from zero, in exact integers."""
    return (F.floor((F.lit(200) * total + years) / (F.lit(2) * years)) / F.lit(100.0)).cast("double")


def company_yearly_average(w: Warehouse, limit: int | None = 10) -> DataFrame:
    """Companies by mean distinct patents per active (non-empty) year."""
    dated = w.patents.filter(F.col("year").isNotNull()).select("patent_id", "year")
    per_year = (
        w.patent_company.join(dated, "patent_id")
        .groupBy("company_id", "year").agg(_patents_per_entity(w).alias("n"))
    )
    stats = per_year.groupBy("company_id").agg(
        F.count(F.lit(1)).alias("years_active"), F.sum("n").alias("total_patents")
    )
    out = stats.join(w.companies, "company_id").select(
        "company_id",
        F.col("name").alias("company"),
        "years_active",
        "total_patents",
        _half_up_2dp(F.col("total_patents"), F.col("years_active")).alias("avg_patents_per_year"),
    )
    out = out.orderBy(F.desc("avg_patents_per_year"), F.desc("total_patents"), "company_id")
    return _limit(out, limit)


def _ranked_base(w: Warehouse) -> tuple[DataFrame, DataFrame]:
    """(inventors with a country and their counts, the (country, count) histogram with ranks).

    country_rank = 1 + inventors of the country with a higher count and
    country_dense_rank = 1 + distinct higher counts in the country, both
    read off the histogram, which is small (bounded by the distinct counts
    per country), so no window ever holds all inventors of one country.
    The histogram also carries ``_before``: the inventors ahead of the
    (count, country) group in the global order (count desc, country).
    """
    inv = w.inventors.filter(is_filled("country"))
    counts = w.patent_inventor.groupBy("inventor_id").agg(_patents_per_entity(w).alias("patent_count"))
    base = counts.join(inv, "inventor_id").select(
        "inventor_id", "country", F.col("name").alias("inventor"), "patent_count"
    )
    hist = base.groupBy("country", "patent_count").agg(F.count(F.lit(1)).alias("n"))
    by_country = Window.partitionBy("country").orderBy(F.desc("patent_count"))
    above = by_country.rowsBetween(Window.unboundedPreceding, -1)
    globally = Window.orderBy(F.desc("patent_count"), "country").rowsBetween(Window.unboundedPreceding, -1)
    ranks = hist.select(
        "country", "patent_count",
        (F.coalesce(F.sum("n").over(above), F.lit(0)) + 1).cast("long").alias("country_rank"),
        F.row_number().over(by_country).cast("long").alias("country_dense_rank"),
        F.coalesce(F.sum("n").over(globally), F.lit(0)).alias("_before"),
    )
    return base, ranks


def inventor_rank_full(w: Warehouse) -> DataFrame:
    """Every inventor with a country, ranked within the country and globally.

    country_rank = 1 + inventors of the country with a higher count;
    country_dense_rank = 1 + distinct higher counts in the country;
    global_row = position over all by (count desc, country, inventor_id).

    Ranks come from the small (country, count) histogram.  global_row comes
    from :func:`global_row_number`, a range-partitioned global sort, so a
    (count, country) group holding a third of all inventors is still spread
    over many tasks.  This materialises the numbered inventors (a
    checkpoint) when called.
    """
    base, ranks = _ranked_base(w)
    rowed = global_row_number(
        base, [F.desc("patent_count"), F.col("country"), F.col("inventor_id")], "global_row"
    )
    return rowed.join(ranks.drop("_before"), ["country", "patent_count"]).select(
        "inventor_id", "country", "inventor", "patent_count", "country_rank", "country_dense_rank",
        F.col("global_row").cast("long"),
    )


def inventor_rank_by_country(w: Warehouse, limit: int | None = 50) -> DataFrame:
    """The ranking ordered by country, rank, id; first ``limit`` rows overall.

    With a limit, the first rows are a distributed top-k and their global
    row numbers need no global sort: a selected inventor's position is the
    number of inventors ahead of its (count, country) group (from the
    histogram) plus its place among the *selected* members of that group,
    because every group member with a smaller id sorts before it and is
    therefore selected too.
    """
    if limit is None:
        out = inventor_rank_full(w).orderBy("country", "country_rank", "inventor_id")
        return out.select("country", "inventor", "patent_count", "country_rank", "country_dense_rank", "global_row")
    base, ranks = _ranked_base(w)
    top = base.join(ranks, ["country", "patent_count"]).orderBy("country", "country_rank", "inventor_id").limit(limit)
    within = Window.partitionBy("country", "patent_count").orderBy("inventor_id")  # at most `limit` rows
    out = top.select(
        "country", "inventor", "patent_count", "country_rank", "country_dense_rank", "inventor_id",
        (F.col("_before") + F.row_number().over(within)).cast("long").alias("global_row"),
    )
    return out.orderBy("country", "country_rank", "inventor_id").select(
        "country", "inventor", "patent_count", "country_rank", "country_dense_rank", "global_row"
    )


def cpc_section_counts(w: Warehouse) -> DataFrame:
    """Distinct patents per section (sections without patents are absent)."""
    counts = w.patent_cpc.groupBy("section_code").agg(F.countDistinct("patent_id").alias("patent_count"))
    out = counts.join(F.broadcast(w.cpc_sections), "section_code")
    return out.select("section_code", "description", "patent_count").orderBy(
        F.desc("patent_count"), "section_code"
    )


def cpc_section_trend(w: Warehouse) -> DataFrame:
    """Distinct patents per (non-NULL year, section)."""
    dated = w.patents.filter(F.col("year").isNotNull()).select("patent_id", "year")
    counts = (
        w.patent_cpc.join(dated, "patent_id")
        .groupBy("year", "section_code").agg(F.countDistinct("patent_id").alias("patent_count"))
    )
    out = counts.join(F.broadcast(w.cpc_sections), "section_code")
    return out.select("year", "section_code", "description", "patent_count").orderBy(
        "year", F.desc("patent_count"), "section_code"
    )


def cpc_subclass_counts(w: Warehouse) -> DataFrame:
    """Distinct patents per non-NULL year and filled CPC subclass, all of them."""
    coded = w.patent_cpc.filter(F.col("subclass") != "").select("patent_id", "subclass")
    dated = w.patents.filter(F.col("year").isNotNull()).select("patent_id", "year")
    counts = dated.join(coded, "patent_id").groupBy("year", "subclass").agg(F.countDistinct("patent_id").alias("patent_count"))
    return counts.orderBy("year", F.desc("patent_count"), "subclass")


def country_collaboration(w: Warehouse) -> DataFrame:
    """Distinct patents shared by each pair of inventor countries, the smaller code first.

    A patent's countries are gathered once each (there are about 250 at
    most), so a pair counts a patent once however many inventors it has.
    """
    inv = w.inventors.filter(is_filled("country")).select("inventor_id", "country")
    countries = w.patent_inventor.join(inv, "inventor_id").groupBy("patent_id").agg(
        F.sort_array(F.collect_set("country")).alias("countries")
    )
    first = countries.filter(F.size("countries") > 1).select("countries", F.posexplode("countries").alias("i", "country_a"))
    later = F.slice("countries", F.col("i") + 2, F.size("countries"))
    pairs = first.select("country_a", F.explode(later).alias("country_b"))
    return pairs.groupBy("country_a", "country_b").agg(F.count(F.lit(1)).alias("patent_count"))


def company_technology_profile(w: Warehouse) -> DataFrame:
    """Each company's patents per section, with its share, specialisation and rank there.

    Only classified patents count.  share is taken over the company's
    classified patents; specialisation divides it by the section's share of
    all classified patents; section_rank is 1 + the companies with more
    patents in the section.  Ranks are read off the small (section, count)
    histogram, so no window holds all companies of a section.
    """
    any_section = F.lit("")
    sections = w.patent_cpc.groupBy("patent_id").agg(F.collect_set("section_code").alias("sections"))
    usual = sections.select(F.explode("sections").alias("section_code")).groupBy("section_code").agg(
        (F.count(F.lit(1)) / sections.select(F.count(F.lit(1))).scalar()).alias("usual_share")
    )
    links = w.patent_company if w.unique_links else w.patent_company.distinct()
    counts = (
        links.join(sections, "patent_id")
        .select("company_id", F.explode(F.array_append("sections", any_section)).alias("section_code"))
        .groupBy("company_id", "section_code").agg(F.count(F.lit(1)).alias("patent_count"))
    )
    total = F.max(F.when(F.col("section_code") == any_section, F.col("patent_count")))
    own = Window.partitionBy("company_id")  # a row per section and one for all of them
    held = (
        counts.select("*", (F.col("patent_count") / total.over(own)).alias("share"))
        .filter(F.col("section_code") != any_section)
        .join(w.companies.select("company_id", F.col("name").alias("company")), "company_id")
    )
    above = Window.partitionBy("section_code").orderBy(F.desc("patent_count")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = held.groupBy("section_code", "patent_count").agg(F.count(F.lit(1)).alias("n")).select(
        "section_code", "patent_count", (F.coalesce(F.sum("n").over(above), F.lit(0)) + 1).alias("section_rank")
    )
    return held.join(ranks, ["section_code", "patent_count"]).join(F.broadcast(usual), "section_code").select(
        "company_id", "company", "section_code", "patent_count", "share",
        (F.col("share") / F.col("usual_share")).alias("specialisation"), "section_rank",
    )
