"""Stand-in inventors, companies and links, generated as distributed jobs.

When real inventor or assignee data is not used, the warehouse is filled
with generated entities and skewed links so that every query has realistic
input: a few prolific inventors and large companies, a long tail, and
countries that follow the location data.  All draws are hash-seeded per
row (see :mod:`grantlake.functions.random`), so output does not depend on
partitioning.  Distributions are matched, not any particular sequence.

Weighted draws ("pick an item with probability proportional to its
weight") are an interval lookup: item i owns ``[lo_i, hi_i)`` of the
cumulative weight line and a draw ``x`` picks the interval holding it.
That lookup is a range join, which Spark would run as a nested loop, so
the line is cut into equal buckets, each interval is listed under every
bucket it touches, and draws equi-join on their bucket before the exact
``lo <= x < hi`` test.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grantlake.functions.random import uniform, uniform_int
from grantlake.functions.text import is_filled, strip_ws
from grantlake.operators.ordering import global_row_number
from grantlake.sources.columns import canonical

# Name pools for generated inventors (first names and last names, uniform draws).
FIRST_NAMES = (
    "Ada", "Ahmed", "Aiko", "Alejandro", "Amara", "Anders", "Ana", "Arjun", "Beatrix", "Bilal",
    "Camille", "Chen", "Dara", "Diego", "Elif", "Emeka", "Erik", "Farah", "Gustavo", "Hana",
    "Ines", "Ivo", "Jasper", "Jun", "Kavya", "Kofi", "Lars", "Leila", "Mateus", "Mei",
    "Nadia", "Noah", "Olga", "Omar", "Priya", "Rafael", "Sakura", "Sven", "Tomas", "Yara",
)
LAST_NAMES = (
    "Abara", "Bergstrom", "Castillo", "Dubois", "Eriksen", "Fujimoto", "Gallo", "Hakimi", "Ivanova", "Jensen",
    "Kaur", "Lindqvist", "Moreau", "Nakagawa", "Okafor", "Petrov", "Quintero", "Rahman", "Sato", "Takahashi",
    "Ueda", "Varga", "Weber", "Xu", "Yilmaz", "Zhou", "Almeida", "Brennan", "Costa", "Dimitrov",
    "Esposito", "Fischer", "Gupta", "Haddad", "Iqbal", "Kowalczyk", "Larsen", "Mendes", "Novak", "Ortiz",
)
# Base organisation names, suffixes and leading tags for generated companies.
COMPANY_BASES = (
    "Arclight Systems", "Bluefin Devices", "Cobalt Photonics", "Driftwood Materials", "Emberline Energy",
    "Fernhill Robotics", "Granite Semiconductor", "Halcyon Medical", "Ironbark Motors", "Juniper Networks Lab",
    "Kestrel Aerospace", "Lumen Optics", "Meridian Chemicals", "Northgate Instruments", "Orchid Biosciences",
    "Pinecrest Software", "Quarry Tools", "Redwood Batteries", "Silverline Telecom", "Tidewater Pumps",
    "Umbra Displays", "Vantage Sensors", "Westbrook Foods", "Yellowstone Polymers", "Zephyr Turbines",
)
COMPANY_SUFFIXES = (
    "Manufacturing", "Engineering", "Enterprises", "Instruments", "Laboratories", "Dynamics", "Products",
    "Solutions", "Ventures", "Company", "Brothers", "International", "Cooperative", "Foundry", "Workshops",
)
COMPANY_TAGS = ("Northern", "Coastal", "Summit", "Golden", "United", "Prairie", "Harbour", "Evergreen")

DEFAULT_BUCKETS = 4096


def _array(values: tuple[str, ...]) -> Column:
    return F.array(*[F.lit(v) for v in values])


def _pick(values: tuple[str, ...], index: Column) -> Column:
    return F.element_at(_array(values), (index + 1).cast("int"))


# --------------------------------------------------------------------------
# Weighted draws
# --------------------------------------------------------------------------

def weighted_pick(
    draws: DataFrame, u: str, items: DataFrame, item: str, lo: str, hi: str, total: Column,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Attach to every draw the item whose interval ``[lo, hi)`` holds ``u * total``.

    ``items`` tile ``[0, total)``; ``u`` is uniform on [0, 1).  Every draw
    gets exactly one item.  The interval table is exploded over the
    ``buckets`` equal slices of the line it touches (at most items +
    buckets rows) and joined on the slice.
    """
    width = total / F.lit(float(buckets))
    last = F.lit(buckets - 1)

    def slice_of(x: Column) -> Column:
        return F.least(F.floor(x / width).cast("long"), last)

    spans = items.select(
        F.col(item).alias("_item"), F.col(lo).alias("_lo"), F.col(hi).alias("_hi"),
        F.explode(F.sequence(slice_of(F.col(lo)), slice_of(F.col(hi)))).alias("_slice"),
    )
    d = draws.select("*", (F.col(u) * total).alias("_x"))
    d = d.select("*", slice_of(F.col("_x")).alias("_slice"))
    hit = (F.col("_lo") <= F.col("_x")) & ((F.col("_x") < F.col("_hi")) | (F.col("_hi") >= total))
    out = d.join(spans, "_slice").filter(hit)
    return out.drop("_slice", "_x", "_lo", "_hi").withColumnRenamed("_item", item)


def positional_weights(items: DataFrame, key: str, exponent: float, block: int = 1024) -> tuple[DataFrame, Column]:
    """Cumulative weights ``r ** -exponent`` by 1-based position r in ``key`` order.

    Returns (key, lo, hi) intervals and the total weight (a scalar
    subquery).  Running sums are taken within blocks of ``block``
    positions and offset by the sums of earlier blocks, so no window sees
    more than ``block`` rows (or one row per block).
    """
    ranked = global_row_number(items.select(key), [F.col(key)], "_r")
    weighted = ranked.select(key, "_r", F.pow(F.col("_r").cast("double"), F.lit(-exponent)).alias("_w"))
    weighted = weighted.withColumn("_blk", F.floor((F.col("_r") - 1) / block))
    sums = weighted.groupBy("_blk").agg(F.sum("_w").alias("_bw"))
    offsets = sums.select(
        "_blk",
        F.coalesce(F.sum("_bw").over(Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)).alias("_off"),
    )
    within = Window.partitionBy("_blk").orderBy("_r").rowsBetween(Window.unboundedPreceding, 0)
    cum = weighted.join(offsets, "_blk").select(
        key, (F.col("_off") + F.sum("_w").over(within)).alias("hi"), "_w"
    ).select(key, (F.col("hi") - F.col("_w")).alias("lo"), "hi")
    total = sums.select(F.sum("_bw")).scalar()
    return cum, total


# --------------------------------------------------------------------------
# Entities
# --------------------------------------------------------------------------

def location_country_rows(locations: DataFrame) -> DataFrame:
    """Per usable country (stripped, upper-cased, non-empty): its number of location rows."""
    loc = canonical(locations, "locations")
    c = F.upper(strip_ws("country"))
    return loc.select(c.alias("country")).filter(is_filled("country")).groupBy("country").agg(
        F.count(F.lit(1)).alias("rows")
    )


def generate_inventors(spark: SparkSession, locations: DataFrame, n: int = 5000, seed: int = 42) -> DataFrame:
    """``n`` stand-in inventors ``INV0000000``... with countries drawn from location rows.

    Each usable location row is one unit of weight, so a country's chance
    is its share of those rows; with no usable row every inventor is 'US'.
    """
    ids = spark.range(n).select(
        F.format_string("INV%07d", F.col("id")).alias("inventor_id"),
        F.concat(
            _pick(FIRST_NAMES, uniform_int(seed, "first-name", len(FIRST_NAMES), "id")),
            F.lit(" "),
            _pick(LAST_NAMES, uniform_int(seed, "last-name", len(LAST_NAMES), "id")),
        ).alias("name"),
        uniform(seed, "country", "id").alias("_u"),
    )
    countries = location_country_rows(locations)
    # One row per distinct country value: a small histogram.
    order = Window.orderBy("country").rowsBetween(Window.unboundedPreceding, 0)
    spans = countries.select("country", (F.sum("rows").over(order) - F.col("rows")).cast("double").alias("lo"),
                             F.sum("rows").over(order).cast("double").alias("hi"))
    total = countries.select(F.sum("rows").cast("double")).scalar()
    picked = weighted_pick(ids, "_u", spans, "country", "lo", "hi", total)
    fallback = ids.filter(F.coalesce(total, F.lit(0.0)) <= 0).select("inventor_id", "name", F.lit("US").alias("country"))
    return picked.select("inventor_id", "name", "country").unionByName(fallback)


def _company_name(seed: int, d: Column) -> Column:
    whole = uniform(seed, "whole-name", d) < 0.35
    base = _pick(COMPANY_BASES, uniform_int(seed, "base", len(COMPANY_BASES), d))
    stem = F.split(_pick(COMPANY_BASES, uniform_int(seed, "stem", len(COMPANY_BASES), d)), " ")[0]
    short = F.concat(stem, F.lit(" "), _pick(COMPANY_SUFFIXES, uniform_int(seed, "suffix", len(COMPANY_SUFFIXES), d)))
    tagged = F.when(
        uniform(seed, "tagged", d) < 0.3,
        F.concat(_pick(COMPANY_TAGS, uniform_int(seed, "tag", len(COMPANY_TAGS), d)), short),
    ).otherwise(short)
    return F.when(whole, base).otherwise(tagged)


def generate_companies(spark: SparkSession, n: int = 800, seed: int = 43, oversample: int = 4) -> DataFrame:
    """``n`` stand-in companies ``CMP000000``... with unique names.

    35% of draws are a whole base name; the rest are a base name's first
    word plus a suffix, 30% of those with a leading tag.  Names are kept in
    order of first draw; if the finite name space runs out, further names
    get a numeric suffix, so any ``n`` terminates.
    """
    draws = spark.range(n * oversample).select(F.col("id").alias("d"), _company_name(seed, F.col("id")).alias("name"))
    first = draws.groupBy("name").agg(F.min("d").alias("d"))  # bounded by the name space
    ranked = first.select("name", F.row_number().over(Window.orderBy("d")).alias("r"))
    unique = ranked.select(F.max("r")).scalar()
    extra = spark.range(n).select(
        F.concat(_company_name(seed, F.col("id")), F.lit(" "), (F.col("id") + 1).cast("string")).alias("name"),
        (F.coalesce(unique, F.lit(0)) + F.col("id") + 1).alias("r"),
    )
    named = ranked.unionByName(extra).filter(F.col("r") <= n)
    return named.select(F.format_string("CMP%06d", F.col("r") - 1).alias("company_id"), "name")


# --------------------------------------------------------------------------
# Links
# --------------------------------------------------------------------------

def _draw_links(draw_counts: DataFrame, entities: DataFrame, key: str, exponent: float, seed: int, salt: str) -> DataFrame:
    spans, total = positional_weights(entities, key, exponent)
    draws = draw_counts.filter(F.col("_k") > 0).select(
        "patent_id", F.explode(F.sequence(F.lit(1), F.col("_k"))).alias("_j")
    )
    draws = draws.select("patent_id", uniform(seed, salt, "patent_id", "_j").alias("_u"))
    return weighted_pick(draws, "_u", spans, key, "lo", "hi", total).select("patent_id", key).distinct()


def generate_inventor_links(patents: DataFrame, inventors: DataFrame, seed: int = 44) -> DataFrame:
    """1 to 3 inventors per patent (uniform), drawn with weight ``r ** -0.8``; pairs unique."""
    k = patents.select("patent_id", (uniform_int(seed, "inventor-count", 3, "patent_id") + 1).alias("_k"))
    return _draw_links(k, inventors, "inventor_id", 0.8, seed, "inventor-pick")


def generate_company_links(patents: DataFrame, companies: DataFrame, seed: int = 44) -> DataFrame:
    """0 to 2 companies per patent, drawn with weight ``r ** -0.7``; pairs unique.

    k is uniform on 0..2 and a 0 becomes 1 with probability 0.8, so
    P(0, 1, 2) = 1/15, 9/15, 5/15.
    """
    k0 = uniform_int(seed, "company-count", 3, "patent_id")
    forced = uniform(seed, "company-force", "patent_id") < 0.8
    k = patents.select("patent_id", F.when((k0 == 0) & forced, 1).otherwise(k0).alias("_k"))
    return _draw_links(k, companies, "company_id", 0.7, seed, "company-pick")
