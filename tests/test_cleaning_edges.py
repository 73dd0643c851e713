import pytest
"""Edge cases of the cleaning expressions and steps."""

import datetime

from pyspark.sql import functions as F

from grantlake.functions.text import extract_terms, parse_grant_date, patent_label, strip_ws, title_case
from grantlake.operators import cleaning as C


def test_grant_date_parse(spark):
    vals = ["2021-3-4", "2020-02-30", "2021", "", None, "2022/03/08", "20230411", " 2021-03-04", "2021-03-04"]
    df = spark.createDataFrame([(v,) for v in vals], "d string")
    got = [r[0] for r in df.select(parse_grant_date("d")).collect()]
    assert got == [datetime.date(2021, 3, 4), None, None, None, None, None, None, None, datetime.date(2021, 3, 4)]


def test_title_case_and_strip(spark):
    df = spark.createDataFrame([("o'brien jean-luc",), (" McDONALD\t",), ("　van der berg\r\n",)], "s string")
    got = [r[0] for r in df.select(title_case(strip_ws("s"))).collect()]
    assert got == ["O'Brien Jean-Luc", "Mcdonald", "Van Der Berg"]


def test_terms_follow_unicode_word_boundaries(spark):
    df = spark.createDataFrame([("Wi-Fi 5g résumé über-cool foo_bar end- a-b",)], "s string")
    assert df.select(extract_terms("s")).collect()[0][0] == ["wi-fi", "cool", "end", "a-b"]


def test_label_cuts_long_titles(spark):
    t = "x" * 70
    df = spark.createDataFrame([("p1", t), ("p2", " a\nb ")], "id string, t string")
    got = [r[0] for r in df.select(patent_label("id", "t")).collect()]
    assert got == ["p1  |  " + "x" * 68 + "…", "p2  |  a b"]


def test_clean_patents_ids_and_repeats(spark):
    rows = [
        (" 007 ", "2021-01-05", "B", None),
        ("007", "2021-01-05", "A", "x"),
        (" ", "2021-01-05", "C", None),
        (None, "2021-01-05", "D", None),
        ("D0123456", "2019-12-31", "E", None),
        ("D0123456", "2024-12-31", "F ", None),
    ]
    g = spark.createDataFrame(rows, "patent_id string, patent_date string, patent_title string, patent_abstract string")
    got = sorted(tuple(r) for r in C.clean_patents(g).collect())
    assert got == [
        ("007", "A", "x", datetime.date(2021, 1, 5), 2021),
        ("D0123456", "F", "", datetime.date(2024, 12, 31), 2024),
    ]
    rej = sorted((r.patent_id or "<null>", r.reason) for r in C.grant_rejections(g).collect())
    assert rej == [(" ", "blank_id"), (" 007 ", "duplicate"), ("<null>", "blank_id"), ("D0123456", "out_of_window")]


def test_identical_rows_keep_one(spark):
    g = spark.createDataFrame([("1", "2021-01-05", "T", None)] * 3, "patent_id string, patent_date string, patent_title string, patent_abstract string")
    assert C.clean_patents(g).count() == 1
    assert [r.reason for r in C.grant_rejections(g).collect()] == ["duplicate", "duplicate"]


def test_clean_locations(spark):
    loc = spark.createDataFrame(
        [("a", " us "), ("b", "NA"), ("c", " "), ("d", None), ("e", "de"), ("e", "fr")],
        "location_id string, disambig_country string",
    )
    got = sorted(tuple(r) for r in C.clean_locations(loc).collect())
    assert got == [("a", "US"), ("b", "NA"), ("e", "FR")]


def test_modal_country_ties_go_to_smallest(spark):
    lc = spark.createDataFrame(
        [("p1", "i1", "US"), ("p2", "i1", "US"), ("p3", "i1", "DE"), ("p1", "i2", "US"), ("p2", "i2", "DE"), ("p1", "i3", None)],
        "patent_id string, inventor_id string, country string",
    )
    got = sorted(tuple(r) for r in C.inventor_modal_country(lc).collect())
    assert got == [("i1", "US"), ("i2", "DE")]


def test_clean_cpc_dedupes_before_validating(spark):
    patents = spark.createDataFrame([("p1",)], "patent_id string")
    cpc = spark.createDataFrame(
        [("p1", "0", " h ", "H04L"), ("p1", "1", "H", "H04L"), ("p1", "2", "Z", "G06F"), ("p1", "3", "G", "G06F")],
        "patent_id string, cpc_sequence string, cpc_section string, cpc_subclass string",
    )
    got = [tuple(r) for r in C.clean_cpc(cpc, patents).collect()]
    assert got == [("p1", "H", "H04L")]


def test_clean_cpc_without_input_is_empty_with_schema(spark):
    patents = spark.createDataFrame([("p1",)], "patent_id string")
    out = C.clean_cpc(None, patents, spark)
    assert out.count() == 0 and out.columns == ["patent_id", "section_code", "subclass"]


def test_company_blank_value_hides_good_one(spark):
    links = spark.createDataFrame([("p1", "a1"), ("p1", "a2"), ("p2", "a3")], "patent_id string, company_id string")
    names = spark.createDataFrame(
        [("a1", "   "), ("a1", "Acme"), ("a2", None), ("a3", " Bolt GmbH ")],
        "assignee_id string, disambig_assignee_organization string",
    )
    got = sorted(tuple(r) for r in C.clean_companies(names, links).collect())
    assert got == [("a3", "Bolt GmbH")]


def test_location_ids_are_found_in_any_case(spark):
    loc = spark.createDataFrame([("a", "us")], "LOCATION_ID string, Country string")
    assert [tuple(r) for r in C.clean_locations(loc).collect()] == [("a", "US")]


def test_over_long_rows_are_told_by_their_number_of_fields(spark, scratch):
    from grantlake.sources.raw import scan_tsv

    with open(f"{scratch}/t.tsv", "w") as f:
        f.write('a\tb\tc\n1\t2\t3\n4\t5\n6\t""\t\n9\t9\t9\t\n8\t8\t8\t\tX\n"x\ty"\t"q""\t"\n7\t7\t7\t7\n')
    rows = lambda **how: {tuple(r) for r in scan_tsv(spark, f"{scratch}/t.tsv", **how).collect()}
    want = {("1", "2", "3"), ("4", "5", None), ("6", "", None), ("x\ty", 'q"\t', None)}
    assert rows() == want
    assert rows(keep_long_rows=True) == want | {(x, x, x) for x in "987"}


def test_names_that_match_no_link_stop_the_job(spark):
    from grantlake.operators.checks import IntegrityError, check_names_match

    ids = lambda name, *values: spark.createDataFrame([(v,) for v in values], f"{name} string")
    good = check_names_match(ids("inventor_id", "i", "i", "j"), ids("inventor_id", "i", "i"), ids("company_id", "c"), ids("assignee_id", "c"))
    assert [tuple(r) for r in good.collect()] == [("inventor", 2, 1), ("company", 1, 1)]
    with pytest.raises(IntegrityError, match="company"):
        check_names_match(ids("inventor_id", "i"), ids("inventor_id", "i"), ids("company_id", "c"), ids("assignee_id", "x"))
