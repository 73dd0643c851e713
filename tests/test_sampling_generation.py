"""Sampling quotas against a brute-force ranking; generated data against its distributions."""

import math

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from grantlake.functions.random import hash64
from grantlake.operators import generate as G
from grantlake.operators.sampling import stratified_sample


def _strata(spark, sizes):
    rows = [(f"p{y}-{i}", y) for y, n in sizes.items() for i in range(n)]
    return spark.createDataFrame(rows, "patent_id string, year int")


@pytest.mark.parametrize("cap,expected", [(9, {1: 3, 2: 3, 3: 1}), (21, {1: 10, 2: 10, 3: 1}), (2, {1: 1, 2: 1, 3: 1})])
def test_quotas(spark, cap, expected):
    df = _strata(spark, {1: 10, 2: 10, 3: 1})
    got = {r.year: r.n for r in stratified_sample(df, cap=cap, bucket_bits=2).groupBy("year").agg(F.count("*").alias("n")).collect()}
    assert got == expected


def test_matches_brute_force_and_ignores_partitioning(spark):
    df = _strata(spark, {2020: 700, 2021: 90, 2022: 1500, 2023: 5})
    h = hash64(7, "stratified-sample", "patent_id")
    brute = df.select("*", F.row_number().over(Window.partitionBy("year").orderBy(F.shiftrightunsigned(h, 12), h, "patent_id")).alias("r"))
    want = {r.patent_id for r in brute.filter(F.col("r") <= 1000 // 4).collect()}
    for parts in (1, 7):
        got = {r.patent_id for r in stratified_sample(df.repartition(parts), cap=1000, seed=7, bucket_bits=4).collect()}
        assert got == want
    other = {r.patent_id for r in stratified_sample(df, cap=1000, seed=8, bucket_bits=4).collect()}
    assert other != want and len(other) == len(want)


def test_weighted_pick_gives_exactly_one_item(spark):
    items = spark.createDataFrame([("a", 0.0, 1.0), ("b", 1.0, 1.5), ("c", 1.5, 4.0)], "item string, lo double, hi double")
    draws = spark.range(2000).select("id", (F.col("id") / 2000.0).alias("u"))
    out = G.weighted_pick(draws, "u", items, "item", "lo", "hi", F.lit(4.0), buckets=3)
    assert out.count() == 2000 and out.select("id").distinct().count() == 2000
    counts = {r.item: r.n for r in out.groupBy("item").agg(F.count("*").alias("n")).collect()}
    assert counts == {"a": 500, "b": 250, "c": 1250}


@pytest.fixture(scope="module")
def patents(spark):
    return spark.range(6000).select(F.format_string("P%06d", "id").alias("patent_id"))


def test_inventor_links(spark, patents):
    inventors = spark.range(50).select(F.format_string("INV%07d", "id").alias("inventor_id"))
    links = G.generate_inventor_links(patents, inventors, seed=5)
    per = links.groupBy("patent_id").agg(F.count("*").alias("k"))
    assert per.count() == 6000
    assert per.agg(F.min("k"), F.max("k")).first() == (1, 3)
    assert links.distinct().count() == links.count()
    w = [r ** -0.8 for r in range(1, 51)]
    w1 = w[0] / sum(w)
    p = 1 - sum((1 - w1) ** k for k in (1, 2, 3)) / 3
    frac = links.filter(F.col("inventor_id") == "INV0000000").count() / 6000
    assert abs(frac - p) < 4 * math.sqrt(p * (1 - p) / 6000)


def test_company_links(spark, patents):
    companies = spark.range(30).select(F.format_string("CMP%06d", "id").alias("company_id"), F.lit("x").alias("name"))
    links = G.generate_company_links(patents, companies, seed=5)
    per = {r.k: r.n for r in links.groupBy("patent_id").agg(F.count("*").alias("k")).groupBy("k").agg(F.count("*").alias("n")).collect()}
    zero = (6000 - sum(per.values())) / 6000
    assert abs(zero - 1 / 15) < 4 * math.sqrt((1 / 15) * (14 / 15) / 6000)
    assert set(per) <= {1, 2}


def test_generated_inventors_follow_location_rows(spark):
    rows = [(f"l{i}", "US" if i % 4 else " de ") for i in range(400)] + [("x", ""), ("y", None)]
    loc = spark.createDataFrame(rows, "location_id string, disambig_country string")
    inv = G.generate_inventors(spark, loc, n=4000, seed=3)
    assert inv.count() == 4000 and inv.select("inventor_id").distinct().count() == 4000
    de = inv.filter(F.col("country") == "DE").count() / 4000
    assert abs(de - 0.25) < 4 * math.sqrt(0.25 * 0.75 / 4000)
    assert inv.agg(F.min("inventor_id"), F.max("inventor_id")).first() == ("INV0000000", "INV0003999")


def test_generated_inventors_default_to_us(spark):
    loc = spark.createDataFrame([("x", " ")], "location_id string, disambig_country string")
    assert {r.country for r in G.generate_inventors(spark, loc, n=10).collect()} == {"US"}


def test_generated_companies_unique_even_past_the_name_space(spark):
    c = G.generate_companies(spark, n=5000, seed=1, oversample=1)
    assert c.count() == 5000 and c.select("name").distinct().count() == 5000
    assert c.agg(F.min("company_id"), F.max("company_id")).first() == ("CMP000000", "CMP004999")


def test_warehouse_options_mix_real_and_generated(spark, scratch):
    import os

    from grantlake.plans.warehouse import stored_warehouse, write_synthetic_warehouse
    from grantlake.sources.raw import read_raw_tables

    raw = read_raw_tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    root = os.path.join(scratch, "wh")
    counts = {r.table_name: r.row_count for r in write_synthetic_warehouse(
        spark, raw, root, cap=60, n_inventors=40, n_companies=12, real_companies=True, use_cpc=False
    ).collect()}
    assert counts["inventors"] == 40 and counts["patent_cpc"] == 0
    assert counts["patents"] <= 60 and counts["patents"] >= 5
    w = stored_warehouse(spark, root)
    assert w.companies.filter(F.col("company_id").startswith("CMP")).count() == 0
    assert counts["patents"] <= counts["patent_inventor"] <= 3 * counts["patents"]
