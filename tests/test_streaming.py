"""Streaming jobs end equal to the batch cleaning, whatever arrives when."""

import os

from grantlake.operators import cleaning as C
from grantlake.schemas import RAW_SCHEMAS
from grantlake.streaming import ingest

GRANT_COLS = RAW_SCHEMAS["grants"].fieldNames()
MENTION_COLS = RAW_SCHEMAS["inventor_mentions"].fieldNames()


def _grant(pid, date, title, abstract="a"):
    return (pid, "utility", date, title, abstract, "1", "0")


def _write(spark, rows, schema, path):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(path)


def test_streams_match_batch_cleaning(spark, scratch):
    grants_dir, mentions_dir = os.path.join(scratch, "g"), os.path.join(scratch, "m")
    root, ckpt = os.path.join(scratch, "state"), os.path.join(scratch, "ckpt")
    first = [_grant("1", "2021-01-05", "Zeta"), _grant("2", "2022-02-01", "Beta"), _grant("3", "2019-01-01", "Old")]
    second = [
        _grant("1", "2021-01-05", "Alpha (corrected)"),  # smaller title replaces the first row
        _grant(" 4 ", "2023-3-7", "New"),
        _grant("2", "2024-02-30", "Bad date"),
    ]
    # a mention of patent 4 arrives before its grant
    m1 = [("4", "0", "i1", "A", "B", "L1"), ("1", "1", "i2", "C", "D", None), ("1", "0", "i2", "C", "D", "L9")]
    m2 = [("2", "0", "i3", "E", "F", "L2"), ("3", "0", "i4", "G", "H", "L3")]
    _write(spark, first, RAW_SCHEMAS["grants"], grants_dir)
    _write(spark, m1, RAW_SCHEMAS["inventor_mentions"], mentions_dir)
    ingest.stream_inventor_links(spark, grants_dir, mentions_dir, root, ckpt, 1)
    _write(spark, second, RAW_SCHEMAS["grants"], grants_dir)
    _write(spark, m2, RAW_SCHEMAS["inventor_mentions"], mentions_dir)
    links = ingest.stream_inventor_links(spark, grants_dir, mentions_dir, root, ckpt, 1)
    patents = ingest.GrantStreams(spark, root, ckpt).patents.current()

    all_grants = spark.createDataFrame(first + second, RAW_SCHEMAS["grants"])
    all_mentions = spark.createDataFrame(m1 + m2, RAW_SCHEMAS["inventor_mentions"])
    want_patents = C.clean_patents(all_grants)
    want_links = C.inventor_links(all_mentions, want_patents)
    assert sorted(map(tuple, patents.collect())) == sorted(map(tuple, want_patents.collect()))
    assert sorted(map(tuple, links.collect())) == sorted(map(tuple, want_links.collect()))
    assert {r.patent_id for r in links.collect()} == {"1", "2", "4"}

    # rerunning with nothing new changes nothing
    again = ingest.stream_inventor_links(spark, grants_dir, mentions_dir, root, ckpt, 1)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, links.collect()))
    q = spark.read.parquet(os.path.join(root, "grant_quarantine"))
    assert sorted(r.reason for r in q.collect()) == ["bad_date", "out_of_window"]


def test_displaced_rows_are_quarantined_whenever_they_arrive(spark, scratch):
    grants_dir = os.path.join(scratch, "g")
    root, ckpt = os.path.join(scratch, "state"), os.path.join(scratch, "ckpt")
    zeta, alpha = _grant("1", "2021-01-05", "Zeta"), _grant(" 1", "2021-01-05", "Alpha")
    deliveries = [
        [zeta, zeta, _grant("2", "2022-02-01", "Beta"), _grant(None, "2022-02-01", "No id")],
        [alpha, _grant("3", "2019-01-01", "Old"), _grant("2", "2022-02-01", "Beta")],
        [zeta, alpha, _grant("4", "soon", None)],
    ]
    seen = []
    for rows in deliveries:
        _write(spark, rows, RAW_SCHEMAS["grants"], grants_dir)
        seen += rows
        got = ingest.stream_grant_rejections(spark, grants_dir, root, ckpt, 1)
        want = C.grant_rejections(spark.createDataFrame(seen, RAW_SCHEMAS["grants"]))
        assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
    reasons = [r.reason for r in got.collect()]
    assert sorted(reasons) == ["bad_date", "blank_id"] + ["duplicate"] * 5 + ["out_of_window"]
    patents = ingest.GrantStreams(spark, root, ckpt).patents.current()
    assert len(seen) == len(reasons) + patents.count()


def test_yearly_counts_follow_corrections(spark, scratch):
    grants_dir = os.path.join(scratch, "g")
    root, ckpt = os.path.join(scratch, "state"), os.path.join(scratch, "ckpt")
    _write(spark, [_grant("1", "2021-01-05", "Zeta"), _grant("2", "2021-06-01", "B")], RAW_SCHEMAS["grants"], grants_dir)
    ingest.stream_patents_per_year(spark, grants_dir, root, ckpt)
    # a correction with a smaller title moves patent 1 to 2022
    _write(spark, [_grant("1", "2022-01-04", "Alpha")], RAW_SCHEMAS["grants"], grants_dir)
    got = [tuple(r) for r in ingest.stream_patents_per_year(spark, grants_dir, root, ckpt).collect()]
    assert got == [(2021, 1), (2022, 1)]


def test_continuous_stream_can_stop_and_restart(spark, scratch):
    grants_dir = os.path.join(scratch, "g")
    root, ckpt = os.path.join(scratch, "state"), os.path.join(scratch, "ckpt")
    _write(spark, [_grant("1", "2021-01-05", "Zeta"), _grant("2", "2021-06-01", "B")], RAW_SCHEMAS["grants"], grants_dir)
    s = ingest.GrantStreams(spark, root, ckpt, derived=("per_year",))
    q = s.start("grants", grants_dir, files_per_batch=1, available_now=False)
    q.processAllAvailable()
    q.stop()
    # more files arrive while the stream is stopped; the restarted stream picks up only those
    _write(spark, [_grant("1", "2022-01-04", "Alpha"), _grant("3", "2023-02-07", "C")], RAW_SCHEMAS["grants"], grants_dir)
    q = s.start("grants", grants_dir, files_per_batch=1, available_now=False)
    q.processAllAvailable()
    q.stop()
    s.publish("manual")
    got = [tuple(r) for r in s.per_year.current().orderBy("year").collect()]
    assert got == [(2021, 1), (2022, 1), (2023, 1)]
