"""Integrity checks find planted violations; stored tables round-trip and swap whole."""

import json
import os
import zipfile

import pytest
from pyspark.sql import functions as F

from grantlake.operators import checks as K
from grantlake.operators import cleaning as C
from grantlake.operators import views as V
from grantlake.plans import warehouse as W
from grantlake.schemas import WAREHOUSE_SCHEMAS
from grantlake.sources import raw as R
from grantlake.sources import sinks as S
from grantlake.sources.columns import MissingColumnError, canonical, resolve
from grantlake.sources.store import WarehouseStore
from grantlake.warehouse import Warehouse


def _wh(spark, **over):
    base = {
        "patents": spark.createDataFrame([("p1", "T", "", None, 2021), ("p2", "U", "", None, 2022)], WAREHOUSE_SCHEMAS["patents"]),
        "inventors": spark.createDataFrame([("i1", "Ann", "US"), ("i2", "Bo", "")], WAREHOUSE_SCHEMAS["inventors"]),
        "companies": spark.createDataFrame([("c1", "Acme")], WAREHOUSE_SCHEMAS["companies"]),
        "patent_inventor": spark.createDataFrame([("p1", "i1"), ("p2", "i2")], WAREHOUSE_SCHEMAS["patent_inventor"]),
        "patent_company": spark.createDataFrame([("p1", "c1")], WAREHOUSE_SCHEMAS["patent_company"]),
        "cpc_sections": C.cpc_sections(spark),
        "patent_cpc": spark.createDataFrame([("p1", "H", "H01L")], WAREHOUSE_SCHEMAS["patent_cpc"]),
    }
    base.update({k: spark.createDataFrame(v, WAREHOUSE_SCHEMAS[k]) for k, v in over.items()})
    return Warehouse(**base)


def test_sound_warehouse_has_no_violations(spark):
    w = _wh(spark)
    assert K.check_primary_keys(w).count() == 0
    assert K.check_foreign_keys(w).count() == 0
    assert K.check_not_null(w).filter(F.col("n") > 0).count() == 0
    assert K.check_not_null(w).count() == 9


def test_planted_violations_are_found(spark):
    w = _wh(
        spark,
        inventors=[("i1", "Ann", "US"), ("i1", "Ann B", "US"), ("i2", None, ""), (None, "X", "")],
        patent_inventor=[("p1", "i1"), ("p2", "i2"), ("p9", "i3")],
    )
    pk = [tuple(r) for r in K.check_primary_keys(w).collect()]
    assert pk == [("inventors", "i1", 2)]
    nn = {(r.table_name, r.column_name): r.n for r in K.check_not_null(w).collect()}
    assert nn[("inventors", "name")] == 1
    fk = sorted(tuple(r) for r in K.check_foreign_keys(w).collect())
    assert fk == [("patent_inventor", "inventor_id", "i3"), ("patent_inventor", "patent_id", "p9")]
    with pytest.raises(K.IntegrityError):
        K.validate(w)


def test_clean_tables_round_trip_through_delimited_text(spark, scratch):
    # made-up values exercising quotes, tabs, newlines, commas, padding and non-ASCII text
    tricky = ["x \"q\" y", "tab\there", "line\r\nbreak", "a,b", "  padded  ", "naïve café 日本", ""]
    inv = spark.createDataFrame([(f"i{k}", v, "US") for k, v in enumerate(tricky)], WAREHOUSE_SCHEMAS["inventors"])
    counts = S.write_clean_tables({"inventors": inv}, scratch)
    assert [tuple(r) for r in counts.collect()] == [("inventors", len(tricky))]
    none = S.write_clean_tables({"inventors": inv.filter("false")}, os.path.join(scratch, "none"))
    assert [tuple(r) for r in none.collect()] == [("inventors", 0)]
    back = S.read_clean_table(spark, os.path.join(scratch, "inventors"), WAREHOUSE_SCHEMAS["inventors"])
    got = {r.inventor_id: (r.name or "") for r in back.collect()}
    assert got == {f"i{k}": v for k, v in enumerate(tricky)}


def test_store_swaps_builds_whole_and_refuses_bad_ones(spark, scratch):
    root = os.path.join(scratch, "wh")
    store = WarehouseStore(spark, root)
    assert store.current_build() is None
    good = _wh(spark)
    b1 = "20270101T000000000000Z-aaaa"
    stored = {t: store.write_table(b1, t, df) for t, df in good.tables().items()}
    W._publish(spark, store, b1, Warehouse(**stored))
    assert store.current_build() == b1
    bad = _wh(spark, patent_company=[("p1", "c1"), ("p1", "c9")])
    b2 = "20270102T000000000000Z-bbbb"
    stored = {t: store.write_table(b2, t, df) for t, df in bad.tables().items()}
    with pytest.raises(K.IntegrityError):
        W._publish(spark, store, b2, Warehouse(**stored))
    assert store.current_build() == b1
    assert not os.path.exists(store.build_path(b2))
    w = W.stored_warehouse(spark, root)
    assert w.patent_company.count() == 1


def test_load_warehouse_from_clean_files(spark, scratch):
    w = _wh(spark)
    clean = os.path.join(scratch, "clean")
    S.write_clean_tables({n: df for n, df in w.tables().items() if n != "cpc_sections" and n != "patent_cpc"}, clean)
    counts = {r.table_name: r.row_count for r in W.load_warehouse(spark, clean, os.path.join(scratch, "wh")).collect()}
    assert counts == {"patents": 2, "inventors": 2, "companies": 1, "patent_inventor": 2, "patent_company": 1, "cpc_sections": 9, "patent_cpc": 0}
    stored = W.stored_warehouse(spark, os.path.join(scratch, "wh"))
    assert {r.inventor_id: r.country for r in stored.inventors.collect()} == {"i1": "US", "i2": ""}


def test_reports_and_summary(spark, scratch):
    from grantlake.plans.reports import run_reports

    w = _wh(spark)
    counts = {r.query_name: r.row_count for r in run_reports(spark, w, scratch, generated_at="2027-01-10T09:15:00+00:00").collect()}
    assert counts["top_inventors"] == 2 and counts["cpc_section_counts"] == 1
    files = sorted(os.listdir(scratch))
    assert "top_inventors.csv" in files and "country_trends.csv" in files and "report.json" in files
    part = [f for f in os.listdir(os.path.join(scratch, "report.json")) if f.startswith("part-")][0]
    doc = json.loads(open(os.path.join(scratch, "report.json", part)).read())
    assert doc["generated_at"] == "2027-01-10T09:15:00+00:00"
    assert doc["total_patents"] == 2
    assert doc["top_countries"] == [{"country": "US", "patents": 1, "share": 1.0}]
    assert [e["year"] for e in doc["patents_per_year"]] == [2021, 2022]


def test_summary_of_missing_results_has_empty_lists(spark):
    total = spark.range(1).select(F.lit(0).alias("n"))
    row = S.json_report(spark, total, None, None, None, None, generated_at="x").collect()[0]
    assert row.top_inventors == [] and row.patents_per_year == []


def test_column_resolution_tolerates_drift(spark):
    df = spark.createDataFrame([("1", "NL", "x")], "LOCATION_ID string, Country string, disambig_city string")
    assert resolve("locations", df.columns) == {"location_id": "LOCATION_ID", "country": "Country"}
    names = spark.createDataFrame([("a", "n", "Org Name X")], "assignee_id string, assignee_type string, raw_Organization_name string")
    assert resolve("assignee_names", names.columns)["name"] == "raw_Organization_name"
    with pytest.raises(MissingColumnError):
        resolve("grants", ["id", "patent_title", "patent_date"])
    out = canonical(spark.createDataFrame([("1", "T", "2021-01-05")], "patent_id string, patent_title string, patent_date string"), "grants")
    assert out.columns == ["patent_id", "title", "date", "abstract"] and out.first().abstract is None


def test_zipped_tsv_reader(spark, scratch):
    good = os.path.join(scratch, "good.zip")
    with zipfile.ZipFile(good, "w") as z:
        z.writestr("notes.txt", "not data\n")
        z.writestr("DATA.TSV", 'a\tb\tc\n1\t"x ""q"" y"\t3\nshort\n1\t2\t3\t4\n')
    staged = R.stage_zipped_tsv(spark, {"t": good}, os.path.join(scratch, "stage"))
    rows = [tuple(r) for r in R.scan_tsv(spark, staged["t"]).collect()]
    assert rows == [("1", 'x "q" y', "3"), ("short", None, None)]
    kept = [tuple(r) for r in R.scan_tsv(spark, staged["t"], keep_long_rows=True).collect()]
    assert ("1", "2", "3") in kept
    bad = os.path.join(scratch, "bad.zip")
    with zipfile.ZipFile(bad, "w") as z:
        z.writestr("notes.txt", "no table here\n")
    with pytest.raises(Exception, match="no .tsv member"):
        R.stage_zipped_tsv(spark, {"t": bad}, os.path.join(scratch, "stage2"))


def test_approximate_counts_stay_within_five_percent(spark):
    pi = spark.range(20000).select(F.concat(F.lit("p"), F.col("id").cast("string")).alias("patent_id"),
                                   F.when(F.col("id") % 3 == 0, "a").otherwise("b").alias("inventor_id"))
    inv = spark.createDataFrame([("a", "A", "US"), ("b", "B", "DE")], WAREHOUSE_SCHEMAS["inventors"])
    e = spark.createDataFrame([], "x string")
    w = Warehouse(e, inv, e, pi, e, e, e)
    est = {r.country: r.approx_patent_count for r in V.approx_country_patent_counts(w).collect()}
    exact = {"US": 6667, "DE": 13333}
    assert all(abs(est[c] - exact[c]) <= 0.05 * exact[c] for c in exact)


def test_failed_rebuild_leaves_previous_build_readable(spark, scratch):
    from grantlake.sources.raw import read_raw_tables
    from tests.conftest import raw_dir

    raw = read_raw_tables(spark, raw_dir("sf0.001"))
    root = os.path.join(scratch, "wh")
    first = {r.table_name: r.row_count for r in W.write_warehouse(spark, raw, root).collect()}
    before = WarehouseStore(spark, root).current_build()
    broken = dict(raw)
    # a step that fails while the new build is being written
    broken["inventor_names"] = raw["inventor_names"].withColumn(
        "inventor_id", F.when(F.col("inventor_id").isNotNull(), F.raise_error(F.lit("stopped"))).cast("string")
    )
    with pytest.raises(Exception):
        W.write_warehouse(spark, broken, root)
    stale = {**raw, "assignee_names": raw["assignee_names"].withColumn("assignee_id", F.concat(F.lit("old-"), "assignee_id"))}
    with pytest.raises(K.IntegrityError, match="company names match none"):
        W.write_warehouse(spark, stale, root)
    store = WarehouseStore(spark, root)
    assert store.current_build() == before
    assert sorted(os.listdir(os.path.join(root, "builds"))) == [before]
    again = {r.table_name: r.row_count for r in W.write_warehouse(spark, raw, root).collect()}
    assert again == first and store.current_build() != before


def test_queries_on_a_stored_build_equal_the_lazy_ones(spark, scratch):
    from grantlake.operators import queries as Q
    from grantlake.plans.reports import NAMED_QUERIES
    from grantlake.sources.raw import read_raw_tables
    from tests.conftest import raw_dir

    raw = read_raw_tables(spark, raw_dir("sf0.01"))
    root = os.path.join(scratch, "wh")
    W.write_warehouse(spark, raw, root)
    stored, lazy = W.stored_warehouse(spark, root), W.warehouse_from_raw(spark, raw)
    assert stored.unique_links and not lazy.unique_links
    for name in NAMED_QUERIES + ("inventor_rank_full",):
        a = [tuple(r) for r in getattr(Q, name)(stored).collect()]
        b = [tuple(r) for r in getattr(Q, name)(lazy).collect()]
        assert (a == b) if name != "inventor_rank_full" else (sorted(a) == sorted(b)), name


def test_zipped_tsv_keeps_values_untouched(spark, scratch):
    # made-up rows: quoted tabs, line breaks, padding, empty strings, missing values and leading zeros
    rows = [
        ("007", "  padded  ", 'say "hi"'), ("D0123456", "tab\there", "line\r\nbreak"),
        ("", "", "x"), (None, "", None), ("1", None, ""),
    ]
    paths = []
    for k, part in enumerate((rows[:2], rows[2:])):  # one table in two archives
        paths.append(os.path.join(scratch, f"t-{k}.zip"))
        with zipfile.ZipFile(paths[-1], "w") as z:
            z.writestr("t.tsv", "id\ttitle\tnote\n" + "".join(
                "\t".join("" if v is None else '"' + v.replace('"', '""') + '"' for v in r) + "\n" for r in part
            ))
    staged = R.stage_zipped_tsv(spark, {"t": paths}, os.path.join(scratch, "stage"))
    got = [tuple(r) for r in R.scan_tsv(spark, staged["t"]).collect()]
    assert sorted(got, key=repr) == sorted(rows, key=repr)


def test_archives_are_matched_to_tables():
    found = R.archives_in(["/in/g_patent-1.tsv.zip", "/in/g_patent-2.tsv.zip", "/in/locations.zip", "/in/notes.zip"])
    assert found == {"grants": ["/in/g_patent-1.tsv.zip", "/in/g_patent-2.tsv.zip"], "locations": ["/in/locations.zip"]}
