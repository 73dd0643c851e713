"""Merging deliveries equals one full build over every row received."""

import os

from grantlake.plans.merge import RawLogs, merge_delivery
from grantlake.plans.warehouse import stored_warehouse, warehouse_from_raw
from grantlake.schemas import RAW_SCHEMAS


def _df(spark, table, rows):
    return spark.createDataFrame(rows, RAW_SCHEMAS[table])


def _first(spark):
    return {
        "grants": _df(spark, "grants", [("1", "utility", "2021-01-05", "Zeta", "a", "1", "0"),
                                        ("2", "utility", "2022-02-01", "Beta", "b", "1", "0")]),
        "inventor_mentions": _df(spark, "inventor_mentions", [("1", "0", "i1", "a", "b", "L1"), ("3", "0", "i2", "c", "d", "L2")]),
        "inventor_names": _df(spark, "inventor_names", [("i1", "ann", "lee", "F"), ("i2", "bo", "kim", "M")]),
        "assignee_mentions": _df(spark, "assignee_mentions", [("1", "0", "a1", "Acme", "L1"), ("2", "0", "a2", None, "L2")]),
        "assignee_names": _df(spark, "assignee_names", [("a1", "Acme Corp", None, None, "2"), ("a2", None, "Jo", "Doe", "4")]),
        "locations": _df(spark, "locations", [("L1", "X", None, "us", "0", "0"), ("L2", "Y", None, "de", "0", "0")]),
        "cpc_current": _df(spark, "cpc_current", [("1", "0", "H", "H04", "H04L", "H04L9/40", "inventional")]),
    }


def _second(spark):
    return {
        # a correction of patent 1 and the grant of patent 3, whose mention came earlier
        "grants": _df(spark, "grants", [("1", "utility", "2023-03-07", "Alpha", "a", "1", "0"),
                                        ("3", "utility", "2024-05-07", "Gamma", "c", "1", "0")]),
        "locations": _df(spark, "locations", [("L1", "X", None, "zz", "0", "0")]),
        "cpc_current": _df(spark, "cpc_current", [("3", "0", " g ", "G06", "G06F", "G06F1/00", "inventional")]),
    }


def _rows(w):
    return {name: sorted(map(tuple, df.collect())) for name, df in w.tables().items()}


def test_merges_equal_a_full_build(spark, scratch):
    root = os.path.join(scratch, "wh")
    first, second = _first(spark), _second(spark)
    merge_delivery(spark, root, "d1", first)
    # an abandoned delivery: rows folded but never committed must not leak into later builds
    RawLogs(spark, root).append({"grants": _df(spark, "grants", [("9", "utility", "2021-01-05", "Ghost", "", "1", "0")])}, 1)
    from grantlake.sources.store import WarehouseStore

    WarehouseStore(spark, root).commit("claim-000000000001", {}, {"claim": "1:abandoned"})
    merge_delivery(spark, root, "d2", second)
    after = _rows(stored_warehouse(spark, root))
    merge_delivery(spark, root, "d2", second)
    assert _rows(stored_warehouse(spark, root)) == after

    union = {t: first[t].unionByName(second[t]) if t in second else first[t] for t in first}
    want = _rows(warehouse_from_raw(spark, union))
    assert after == want
    assert [r[0] for r in after["patents"]] == ["1", "2", "3"]
    assert ("3", "i2") in after["patent_inventor"]


def test_merges_after_compaction_keep_abandoned_rows_out(spark, scratch):
    root = os.path.join(scratch, "wh")
    first, second = _first(spark), _second(spark)
    merge_delivery(spark, root, "d1", first)  # compacts the logs to base versions
    RawLogs(spark, root).append({"grants": _df(spark, "grants", [("9", "utility", "2021-01-05", "Ghost", "", "1", "0")])}, 1)
    from grantlake.sources.store import WarehouseStore

    WarehouseStore(spark, root).commit("claim-000000000001", {}, {"claim": "1:abandoned"})
    merge_delivery(spark, root, "d2", second)
    third = {"grants": _df(spark, "grants", [("4", "utility", "2022-08-02", "Delta", "d", "1", "0")])}
    merge_delivery(spark, root, "d3", third)
    union = {t: first[t].unionByName(second[t]) if t in second else first[t] for t in first}
    union["grants"] = union["grants"].unionByName(third["grants"])
    assert _rows(stored_warehouse(spark, root)) == _rows(warehouse_from_raw(spark, union))


def test_a_stopped_delivery_retried_after_a_later_one_is_not_lost(spark, scratch):
    root = os.path.join(scratch, "wh")
    first, second = _first(spark), _second(spark)
    merge_delivery(spark, root, "d1", first)
    from grantlake.sources.store import WarehouseStore

    late = {"grants": _df(spark, "grants", [("5", "utility", "2022-08-02", "Late", "d", "1", "0")])}
    WarehouseStore(spark, root).commit("claim-000000000001", {}, {"claim": "1:late"})  # it stopped here
    merge_delivery(spark, root, "d2", second)
    merge_delivery(spark, root, "late", late)
    union = {t: first[t].unionByName(second[t]) if t in second else first[t] for t in first}
    union["grants"] = union["grants"].unionByName(late["grants"])
    assert _rows(stored_warehouse(spark, root)) == _rows(warehouse_from_raw(spark, union))


def test_files_that_appear_after_compaction_count(spark, scratch):
    from grantlake.sources.keyed import KeyedLog

    log = lambda: KeyedLog(spark, scratch, "t", "k string, v string", ["k"], ["v"])
    row = lambda k, v: spark.createDataFrame([(k, v)], "k string, v string")
    a, other = log(), log()
    a.append(row("x", "2"), 0)
    other.append(row("y", "1"), 1)
    a.compact()
    row("z", "1").write.mode("append").parquet(other._batch(1))  # the rest of a batch that was half in place
    assert sorted(map(tuple, a.current().collect())) == [("x", "2"), ("y", "1"), ("z", "1")]
    a.append(row("x", "1"), 2)
    a.compact()
    a.compact()
    left = sorted(os.listdir(os.path.join(scratch, "t", "log")))
    assert [n for n in left if n.startswith("batch=")] == ["batch=000000000001"]  # only its own folders go
    assert sorted(map(tuple, log().current().collect())) == [("x", "1"), ("y", "1"), ("z", "1")]


def test_paths_follow_the_default_file_system(spark, scratch):
    from grantlake.sources.paths import path_exists, qualified

    conf = spark.conf
    assert qualified(scratch) == "file://" + scratch and path_exists(scratch) and not path_exists(scratch + "/none")
    conf.set("fs.defaultFS", "viewfs://store/")
    conf.set("fs.viewfs.mounttable.store.link./data", "file://" + scratch)
    try:
        assert qualified("/data/raw") == "viewfs://store/data/raw"
        assert path_exists("/data") and not path_exists("/data/none")
    finally:
        conf.unset("fs.defaultFS")
