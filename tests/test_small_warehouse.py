"""Hand-worked results on a seven-table warehouse small enough to check by eye.

It covers ties, a NULL year, a NULL country, unlinked rows and a patent in
two countries and two sections.
"""

import datetime
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from grantlake.operators import cleaning as C
from grantlake.operators import queries as Q
from grantlake.operators import views as V
from grantlake.plans import reports as R
from grantlake.sources.store import WarehouseStore
from grantlake.warehouse import Warehouse


@pytest.fixture(scope="module")
def wh(spark):
    def d(y):
        return None if y is None else datetime.date(y, 1, 7)

    years = {"p1": 2020, "p2": 2020, "p3": 2021, "p4": 2022, "p5": None}
    patents = spark.createDataFrame(
        [(p, f"Title {p}", "", d(y), y) for p, y in years.items()],
        "patent_id string, title string, abstract string, filing_date date, year int",
    )
    inventors = spark.createDataFrame(
        [("i1", "Ann", "US"), ("i2", "Bo", "US"), ("i3", "Cy", "DE"), ("i4", "Di", None), ("i5", "Ed", "US"), ("i6", "Flo", "FR")],
        "inventor_id string, name string, country string",
    )
    companies = spark.createDataFrame([("c1", "Acme"), ("c2", "Bolt")], "company_id string, name string")
    pi = spark.createDataFrame(
        [("p1", "i1"), ("p1", "i2"), ("p1", "i3"), ("p2", "i1"), ("p2", "i2"), ("p3", "i3"), ("p3", "i4"), ("p3", "i5")],
        "patent_id string, inventor_id string",
    )
    pc = spark.createDataFrame(
        [("p1", "c1"), ("p1", "c2"), ("p2", "c1"), ("p4", "c1"), ("p5", "c2")], "patent_id string, company_id string"
    )
    cpc = spark.createDataFrame(
        [("p1", "H", "H01L"), ("p1", "H", "H02S"), ("p1", "Y", "Y02E"), ("p3", "H", "H01M"), ("p5", "F", "F16H")],
        "patent_id string, section_code string, subclass string",
    )
    return Warehouse(patents, inventors, companies, pi, pc, C.cpc_sections(spark), cpc)


def test_top_inventors(wh):
    rows = [(r.inventor, r.patent_count) for r in Q.top_inventors(wh).collect()]
    assert rows == [("Ann", 2), ("Bo", 2), ("Cy", 2), ("Di", 1), ("Ed", 1)]


def test_top_companies(wh):
    assert [(r.company, r.patent_count) for r in Q.top_companies(wh).collect()] == [("Acme", 3), ("Bolt", 2)]


def test_top_countries_and_share(wh):
    rows = [tuple(r) for r in V.country_share(wh).collect()]
    assert rows == [("US", 3, 0.6), ("DE", 2, 0.4)]


def test_patents_per_year(wh):
    assert [tuple(r) for r in Q.patents_per_year(wh).collect()] == [(2020, 2), (2021, 1), (2022, 1)]


def test_patent_detail_fan_out(wh):
    rows = Q.patent_detail(wh).collect()
    assert len(rows) == 13
    assert [r.patent_id for r in rows] == ["p4"] + ["p3"] * 3 + ["p1"] * 6 + ["p2"] * 2 + ["p5"]
    assert rows[-1].inventor is None and rows[-1].company == "Bolt"


def test_company_yearly_average(wh):
    rows = [(r.company, r.years_active, r.total_patents, r.avg_patents_per_year) for r in Q.company_yearly_average(wh).collect()]
    assert rows == [("Acme", 2, 3, 1.5), ("Bolt", 1, 1, 1.0)]


def test_inventor_rank_by_country(wh):
    rows = [tuple(r) for r in Q.inventor_rank_by_country(wh).collect()]
    assert rows == [
        ("DE", "Cy", 2, 1, 1, 1),
        ("US", "Ann", 2, 1, 1, 2),
        ("US", "Bo", 2, 1, 1, 3),
        ("US", "Ed", 1, 3, 2, 4),
    ]


def test_cpc_section_counts_and_share(wh):
    rows = [(r.section_code, r.patent_count, r.share) for r in V.cpc_section_share(wh).collect()]
    assert rows == [("H", 2, 0.5), ("F", 1, 0.25), ("Y", 1, 0.25)]


def test_cpc_section_trend(wh):
    rows = [(r.year, r.section_code, r.patent_count) for r in Q.cpc_section_trend(wh).collect()]
    assert rows == [(2020, "H", 1), (2020, "Y", 1), (2021, "H", 1)]


def test_warehouse_totals(wh):
    assert tuple(V.warehouse_totals(wh).collect()[0]) == (5, 6, 2, 8, 5, 5, 2020, 2022)


def test_leaderboard_ascending_keeps_board_order_on_ties(wh):
    rows = [(r.position, r.inventor) for r in V.leaderboard_top_n(wh, 5, ascending=True).collect()]
    assert rows == [(4, "Di"), (5, "Ed"), (1, "Ann"), (2, "Bo"), (3, "Cy")]


def test_ranking_for_country(wh):
    assert [r.inventor for r in V.ranking_for_country(wh, "US").collect()] == ["Ann", "Bo", "Ed"]
    assert V.ranking_for_country(wh, "all").count() == 4


def test_half_up_average(spark):
    # 41 patents over 40 active years rounds half away from zero to 1.03
    from pyspark.sql import functions as F

    from grantlake.operators.queries import _half_up_2dp

    row = spark.range(1).select(_half_up_2dp(F.lit(41), F.lit(40)).alias("v")).collect()[0]
    assert row.v == 1.03


def test_share_rounds_half_to_even(spark):
    pi = spark.createDataFrame([(f"p{i}", "a" if i == 0 else "b") for i in range(32)], "patent_id string, inventor_id string")
    inv = spark.createDataFrame([("a", "A", "AA"), ("b", "B", "BB")], "inventor_id string, name string, country string")
    e = spark.createDataFrame([], "x string")
    w = Warehouse(e, inv, e, pi, e, e, e)
    shares = {r.country: r.share for r in V.country_share(w).collect()}
    assert shares["AA"] == 0.0312


def test_patent_detail_without_limit_and_full_rankings(wh):
    assert Q.patent_detail(wh, limit=None).count() == 13
    assert Q.patent_detail(wh, limit=3).count() == 3
    assert Q.inventor_rank_by_country(wh, limit=None).count() == 4
    assert [r.inventor for r in V.recent_patents(wh, limit=None).select(F.col("patent_id").alias("inventor")).collect()] == ["p4", "p3", "p1", "p2", "p5"]


def test_country_collaboration_counts_a_patent_once_per_pair(wh):
    assert sorted(tuple(r) for r in Q.country_collaboration(wh).collect()) == [("DE", "US", 2)]


def test_company_technology_profile(wh):
    rows = {(r.company, r.section_code): r for r in Q.company_technology_profile(wh).collect()}
    assert set(rows) == {("Acme", "H"), ("Acme", "Y"), ("Bolt", "H"), ("Bolt", "Y"), ("Bolt", "F")}
    acme, bolt = rows["Acme", "H"], rows["Bolt", "F"]
    assert (acme.patent_count, acme.share, acme.specialisation, acme.section_rank) == (1, 1.0, 1.5, 1)
    assert (bolt.patent_count, bolt.share, bolt.specialisation, bolt.section_rank) == (1, 0.5, 1.5, 1)


def test_dashboard_is_replaced_whole_and_survives_a_failed_run(wh, spark, scratch):
    rows = {(r.chart, r.item): (r.label, r.value) for r in R.publish_dashboard(spark, wh, scratch).collect()}
    assert rows["totals", "links_pi"] == (None, 8.0)
    assert rows["trend", "2020"] == (None, 2.0)
    assert rows["top_companies", "c1"] == ("Acme", 3.0)
    assert rows["map", "DE"] == ("DEU", 2.0)
    assert rows["cpc_trend", "2020 Y"] == ("General Tagging of New Technologies", 1.0)
    store = WarehouseStore(spark, scratch)
    first = store.current_build()
    broken = replace(wh, companies=wh.companies.withColumn("name", F.raise_error(F.lit("stopped")).cast("string")))
    with pytest.raises(Exception, match="stopped"):
        R.publish_dashboard(spark, broken, scratch)
    assert store.current_build() == first
    R.publish_dashboard(spark, replace(wh, patent_cpc=wh.patent_cpc.limit(0)), scratch)
    charts = {r.chart: r.n for r in store.read_table("dashboard").groupBy("chart").agg(F.count("*").alias("n")).collect()}
    assert store.current_build() != first and not {"cpc_sections", "cpc_trend"} & set(charts)
