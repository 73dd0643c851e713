"""Terms and companies that stand out in some years or weeks."""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grantlake.functions.rows import literal_rows

PERIOD = "struct<first_year:int,last_year:int,patent_count:bigint,strength:double>"
CHOICE = f"struct<score:double,fewer:int,periods:array<{PERIOD}>>"
BURSTS = "term string, first_year int, last_year int, patent_count bigint, strength double"


def emerging_terms(tokens: DataFrame, corpus: DataFrame) -> DataFrame:
    """Periods in which patents used a term far more often than over the whole time.

    A year gains if the term was about twice as frequent as usual, and each
    period costs the logarithm of the number of years.  Per term the periods
    with the greatest gain are found by going through the years once, keeping
    the best choice that ends outside and inside a period.  ``tokens`` has a
    row per patent and term, ``corpus`` the year of each patent.
    """
    # One row per calendar year.
    sizes = corpus.filter(F.col("year").isNotNull()).groupBy("year").count().orderBy("year").collect()
    if not sizes:
        return literal_rows(corpus.sparkSession, [], BURSTS)
    counts = tokens.join(corpus.select("patent_id", "year"), "patent_id").groupBy("term").agg(
        *[F.count_if(F.col("year") == r.year).alias(f"d{r.year}") for r in sizes]
    )
    found = sum((F.col(f"d{r.year}") for r in sizes), F.lit(0))
    p = found / F.lit(sum(r["count"] for r in sizes))
    usual = F.log((1 - 2 * F.col("p")) / (1 - F.col("p")))

    def year(r) -> Column:
        d = F.col(f"d{r.year}")
        gain = d * F.lit(log(2)) + (F.lit(r["count"]) - d) * usual
        return F.struct(F.lit(r.year).alias("year"), d.alias("d"), gain.alias("gain"))

    cost = F.lit(log(len(sizes)))
    nothing = F.struct(F.lit(0.0), F.lit(0), F.array()).cast(CHOICE)
    impossible = F.struct(F.lit(float("-inf")), F.lit(0), F.array()).cast(CHOICE)

    def then(state: Column, y: Column) -> Column:
        outside, inside = state["outside"], state["inside"]
        new = F.struct(y["year"], y["year"], y["d"], y["gain"]).cast(PERIOD)
        begin = F.struct(outside["score"] + y["gain"] - cost, outside["fewer"] - 1, F.array_append(outside["periods"], new)).cast(CHOICE)
        last = F.try_element_at(inside["periods"], F.lit(-1))
        longer = F.struct(last["first_year"], y["year"], last["patent_count"] + y["d"], last["strength"] + y["gain"]).cast(PERIOD)
        earlier = F.slice(inside["periods"], 1, F.greatest(F.size(inside["periods"]) - 1, F.lit(0)))
        go_on = F.struct(inside["score"] + y["gain"], inside["fewer"] - 1, F.array_append(earlier, longer)).cast(CHOICE)
        return F.struct(F.greatest(outside, inside).alias("outside"), F.greatest(begin, go_on).alias("inside"))

    start = F.struct(nothing.alias("outside"), impossible.alias("inside"))
    best = F.aggregate("years", start, then, lambda s: F.greatest(s["outside"], s["inside"]))
    return (
        counts.withColumn("p", p).filter("p < 0.5")
        .select("term", F.array(*[year(r) for r in sizes]).alias("years"))
        .select("term", F.inline(best["periods"]))
    )


def grant_surges(patents: DataFrame, company_links: DataFrame, least: int = 3, times: int = 3, weeks: int = 8) -> DataFrame:
    """Weeks in which a company got at least ``least`` patents and ``times`` its usual number.

    ``usual`` is its mean per week over the ``weeks`` before.  Weeks start on
    Monday; the first ``weeks`` of all have nothing to compare with and no rows.
    """
    monday = F.to_date(F.date_trunc("week", "filing_date"))
    dated = patents.filter(F.col("filing_date").isNotNull()).select("patent_id", monday.alias("week_start"))
    counts = company_links.distinct().join(dated, "patent_id").groupBy("company_id", "week_start").agg(F.count(F.lit(1)).alias("patent_count"))
    day = F.unix_date("week_start")
    before = Window.partitionBy("company_id").orderBy(day).rangeBetween(-7 * weeks, -1)  # a row per week at most
    usual = F.coalesce(F.sum("patent_count").over(before), F.lit(0)) / F.lit(weeks)
    first = dated.select(F.min("week_start")).scalar()
    return counts.withColumn("usual", usual.cast("double")).filter(
        (F.col("patent_count") >= least) & (F.col("patent_count") >= times * F.col("usual"))
        & (F.col("week_start") >= F.date_add(first, 7 * weeks))
    ).select("company_id", "week_start", "patent_count", "usual")
