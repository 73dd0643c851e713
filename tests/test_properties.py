"""Property tests: invariants of the cleaning on generated dirty rows, and
plans that keep all work on the JVM."""

import contextlib
import io

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from grantlake import jobs
from grantlake.operators import cleaning as C
from grantlake.schemas import RAW_SCHEMAS
from tests.conftest import raw_dir

ids = st.sampled_from(["1", " 1", "1 ", "2", "\t2", "", "  ", None, "D0123456", "RE012345"])
dates = st.sampled_from(["2021-01-05", "2021-1-5", "2020-02-30", "2019-12-31", "2024-12-31", "2025-01-01",
                         "2022/03/08", "20230411", "", None, "n/a", "2021"])
titles = st.sampled_from(["Gear", " gear ", "GEAR", "Gear (corrected)", "", None, "Widget\n"])
rows = st.lists(st.tuples(ids, dates, titles, st.sampled_from(["x", None, "\tabstract\r\n"])), min_size=1, max_size=25)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows)
def test_kept_plus_rejected_is_every_row(spark, data):
    full = [(p, "utility", d, t, a, "1", "0") for p, d, t, a in data]
    g = spark.createDataFrame(full, RAW_SCHEMAS["grants"])
    kept = C.clean_patents(g)
    rejected = C.grant_rejections(g)
    n_kept = kept.count()
    assert n_kept + rejected.count() == len(full)
    assert kept.select("patent_id").distinct().count() == n_kept
    again = sorted(map(tuple, C.clean_patents(g.repartition(3)).collect()))
    assert again == sorted(map(tuple, kept.collect()))


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_query_plans_run_no_python(spark):
    d = raw_dir("sf0.001")
    for name in ("top_inventors", "top_countries", "patent_detail", "company_yearly_average", "cpc_section_trend",
                 "clean_inventors", "grant_rejections", "tokenize_terms", "document_top_terms", "country_iso3",
                 "stratified_sample_patents", "generate_inventor_links", "check_foreign_keys"):
        plan = _plan(getattr(jobs, name)(spark, d))
        assert not any(node in plan for node in PYTHON_NODES), name


def test_scans_read_only_needed_columns(spark):
    # the kept row of a patent decides its year, so title and abstract are read; nothing else is
    plan = _plan(jobs.patents_per_year(spark, raw_dir("sf0.001")))
    assert "ReadSchema: struct<patent_id:string,patent_date:string,patent_title:string,patent_abstract:string>" in plan
    plan = _plan(jobs.top_companies(spark, raw_dir("sf0.001")))
    assert "patent_type" not in plan and "raw_assignee_organization" not in plan


counts = st.lists(st.tuples(st.sampled_from(["US", "DE", "JP", "", None]), st.integers(1, 4)), min_size=1, max_size=40)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(counts)
def test_rankings_match_plain_windows(spark, data):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from grantlake.operators import queries as Q
    from grantlake.warehouse import Warehouse

    inv = spark.createDataFrame([(f"i{k:03d}", f"N{k}", c) for k, (c, _) in enumerate(data)],
                                "inventor_id string, name string, country string")
    links = spark.createDataFrame([(f"p{j}", f"i{k:03d}") for k, (_, n) in enumerate(data) for j in range(n)],
                                  "patent_id string, inventor_id string")
    e = spark.createDataFrame([], "x string")
    w = Warehouse(e, inv, e, links, e, e, e)
    got = sorted(map(tuple, Q.inventor_rank_full(w).collect()))
    base = links.groupBy("inventor_id").agg(F.countDistinct("patent_id").alias("patent_count")).join(inv, "inventor_id")
    base = base.filter(F.col("country").isNotNull() & (F.col("country") != ""))
    by_country = Window.partitionBy("country").orderBy(F.desc("patent_count"))
    want = base.select(
        "inventor_id", "country", F.col("name").alias("inventor"), "patent_count",
        F.rank().over(by_country).cast("long"), F.dense_rank().over(by_country).cast("long"),
        F.row_number().over(Window.orderBy(F.desc("patent_count"), "country", "inventor_id")).cast("long"),
    )
    assert got == sorted(map(tuple, want.collect()))

    first = [tuple(r) for r in Q.inventor_rank_by_country(w, limit=7).collect()]
    ordered = sorted(got, key=lambda r: (r[1], r[4], r[0]))[:7]
    assert first == [(r[1], r[2], r[3], r[4], r[5], r[6]) for r in ordered]


names = st.lists(st.sampled_from(list("abcXYZéÉñÑøÅçÇ'-. \t") + ["van ", "MC", "o'"]), max_size=12).map("".join)


@settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(names, min_size=1, max_size=10))
def test_title_case_matches_python_title(spark, values):
    from grantlake.functions.text import strip_ws, title_case

    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(title_case(strip_ws("s"))).collect()]
    assert got == [v.strip().title() for v in values]


texts = st.lists(
    st.sampled_from(list("abzAZ019-_ .,()\t\n") + ["é", "ü", "ß", "α", "Ω", "日", "²", "́", " ", "Wi-Fi", "end-", "5g"]),
    max_size=40,
).map("".join)


@settings(max_examples=40, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(texts, min_size=1, max_size=8))
def test_terms_match_python_unicode_regex(spark, values):
    import re

    from grantlake.functions.text import extract_terms

    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [list(r[0]) for r in df.select(extract_terms("s")).collect()]
    want = [re.findall(r"(?u)\b[a-z][a-z0-9\-]{2,}\b", v.lower()) for v in values]
    assert got == want


dates_text = st.one_of(
    st.none(),
    st.builds(lambda y, m, d, sep: f"{y}{sep}{m}{sep}{d}", st.integers(1990, 2030).map(str),
              st.integers(0, 13).map(lambda m: str(m).zfill(2) if m % 2 else str(m)),
              st.integers(0, 32).map(str), st.sampled_from(["-", "/", ""])),
    st.sampled_from(["", "2021", " 2021-03-04", "2021-03-04 ", "n/a", "2021-3-4"]),
)


@settings(max_examples=40, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(dates_text, min_size=1, max_size=10))
def test_grant_dates_match_a_python_parse(spark, values):
    import datetime
    import re

    from grantlake.functions.text import parse_grant_date

    def reference(v):
        if v is None or not re.fullmatch(r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", v):
            return None
        y, m, d = (int(x) for x in v.split("-"))
        try:
            return datetime.date(y, m, d)
        except ValueError:
            return None

    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(parse_grant_date("s")).collect()]
    assert got == [reference(v) for v in values]
