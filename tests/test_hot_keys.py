"""Links of a hub location and of a prolific inventor are spread over several tasks."""

import pytest

from grantlake.operators import cleaning as C
from grantlake.operators import queries as Q
from grantlake.plans import warehouse as W
from grantlake.schemas import RAW_SCHEMAS, RAW_TABLES

SMALL = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.fixture
def small_partitions(spark):
    before = {k: spark.conf.get(k, None) for k in SMALL}
    for k, v in SMALL.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


@pytest.fixture
def raw(spark):
    """Made-up raw tables: half of all mentions name one inventor at one place."""
    n = 20_000
    hot = "CASE WHEN id % 2 = 0 THEN 'hot' ELSE concat('i', id) END"
    made = {
        "grants": spark.range(n).selectExpr("concat('p', id) patent_id", "'2021-01-05' patent_date", "'t' patent_title", "'' patent_abstract"),
        "inventor_mentions": spark.range(0, n, 1, 8).selectExpr(
            "concat('p', id) patent_id", "'0' inventor_sequence", f"{hot} inventor_id", f"replace({hot}, 'i', 'l') location_id"),
        "inventor_names": spark.range(n).selectExpr(f"{hot} inventor_id", "'A' disambig_inventor_name_first", "'B' disambig_inventor_name_last"),
        "locations": spark.range(n).selectExpr(f"replace({hot}, 'i', 'l') location_id", "IF(id % 3 = 0, 'DE', 'US') disambig_country"),
    }
    return {t: made.get(t, spark.createDataFrame([], RAW_SCHEMAS[t])) for t in RAW_TABLES}


def split_joins(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().count("SortMergeJoin(skew=true)")


def test_hub_location_is_split(spark, small_partitions, raw):
    links = W.stored(C.inventor_links(raw["inventor_mentions"], C.clean_patents(raw["grants"])))
    countries = C.link_countries(links, W.stored(C.clean_locations(raw["locations"])))
    assert split_joins(countries) == 1


def test_prolific_inventor_is_split(spark, small_partitions, raw):
    w = W.with_stored_entities(W.candidate_tables(spark, raw))
    assert split_joins(Q.country_patent_counts(w)) >= 1
    assert {r.country: r.patent_count for r in Q.country_patent_counts(w).collect()}.keys() == {"DE", "US"}
    assert split_joins(W.consistent(w).patent_inventor) >= 1
