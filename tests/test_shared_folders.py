"""Jobs that write tables need no warehouse setting on a cluster."""

import os

import pytest

from grantlake import jobs
from grantlake.schemas import RAW_SCHEMAS
from grantlake.session import shared_root, warehouse_root

WRITING_JOBS = [
    "build_synthetic_warehouse",
    "clean_companies",
    "build_warehouse",
    "clean_cpc",
    "clean_inventors",
    "clean_patents",
    "company_inventors_by_period",
    "full_batch_run",
    "export_csv_reports",
    "grant_rejections",
    "json_report",
    "load_warehouse",
    "publish_dashboard",
    "patent_themes",
    "refresh_warehouse",
    "write_clean_tables",
    "run_reports",
]


@pytest.fixture(scope="module")
def raw_tables(spark, tmp_path_factory):
    """Thirty made-up grants with an inventor, an organisation and a class each; one is too old."""
    folder = str(tmp_path_factory.mktemp("raw"))
    words = ["solar", "battery", "panel", "rotor", "laser", "valve"]
    n = range(30)
    rows = {
        "grants": [{"patent_id": str(i), "patent_type": "utility", "patent_date": f"{2020 + i % 5 if i else 2001}-03-04", "withdrawn": "0",
                    "patent_title": f"{words[i % 6]} {words[i % 5]} device", "patent_abstract": f"a {words[i % 4]}"} for i in n],
        "inventor_mentions": [{"patent_id": str(i), "inventor_sequence": "0", "inventor_id": f"i{i % 7}", "location_id": f"l{i % 3}"} for i in n],
        "inventor_names": [{"inventor_id": f"i{i}", "disambig_inventor_name_first": "Ada", "disambig_inventor_name_last": f"B{i}"} for i in range(7)],
        "assignee_mentions": [{"patent_id": str(i), "assignee_sequence": "0", "assignee_id": f"c{i % 4}"} for i in n],
        "assignee_names": [{"assignee_id": f"c{i}", "disambig_assignee_organization": f"Works {i}", "assignee_type": "2"} for i in range(4)],
        "locations": [{"location_id": f"l{i}", "disambig_country": c} for i, c in enumerate(["US", "DE", "JP"])],
        "cpc_current": [{"patent_id": str(i), "cpc_sequence": "0", "cpc_section": "ABH"[i % 3], "cpc_subclass": "A01B"} for i in n],
    }
    for table, schema in RAW_SCHEMAS.items():
        made = [tuple(r.get(c) for c in schema.fieldNames()) for r in rows[table]]
        spark.createDataFrame(made, schema).coalesce(1).write.parquet(os.path.join(folder, f"{table}.parquet"))
    return folder


@pytest.mark.parametrize("name", WRITING_JOBS)
def test_tables_go_to_the_shared_folder_without_a_warehouse_setting(spark, raw_tables, monkeypatch, name):
    beside_program = spark.conf.get("spark.sql.warehouse.dir").removeprefix("file:")
    monkeypatch.chdir(os.path.dirname(beside_program))
    monkeypatch.setattr(spark.sparkContext, "master", "spark://cluster:7077")
    before = set(_folders(beside_program))
    assert getattr(jobs, name)(spark, raw_tables).count() > 0
    assert set(_folders(beside_program)) == before
    assert any("/wh-" in f for f in _folders(shared_root(spark).removeprefix("file:")))


def test_a_later_change_of_the_working_directory_changes_nothing(spark, monkeypatch, tmp_path):
    beside_program = spark.conf.get("spark.sql.warehouse.dir").removeprefix("file:")
    system = spark._jvm.System
    started_in = system.setProperty("user.dir", os.path.dirname(beside_program))
    try:
        monkeypatch.chdir(tmp_path)
        monkeypatch.setattr(spark.sparkContext, "master", "spark://cluster:7077")
        assert warehouse_root(spark, "/data/raw").startswith(shared_root(spark))
    finally:
        system.setProperty("user.dir", started_in)


def _folders(top: str) -> list[str]:
    return [d for d, _, _ in os.walk(top)]
