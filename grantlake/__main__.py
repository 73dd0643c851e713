"""Command line: ``python -m grantlake <command> --raw DIR [--out DIR]``.

Commands
  build     clean the raw tables and publish a validated warehouse build
  synthetic publish the default warehouse with generated entities and links
  report    run the named queries on the newest build; write reports
  batch     build, then report (stops at the first failure)
  query     print one query's result (any job of ``grantlake.jobs``)
  ingest    stage zipped TSV deliveries (--archives DIR) as raw Parquet tables under --raw
"""

from __future__ import annotations

import argparse
import posixpath

from grantlake import jobs
from grantlake.plans import reports, warehouse
from grantlake.session import get_session
from grantlake.sources.raw import read_raw_tables


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(prog="grantlake", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    p.add_argument("command", choices=["build", "synthetic", "report", "batch", "query", "ingest"])
    p.add_argument("--archives", help="folder of zipped TSV deliveries, for ingest")
    p.add_argument("--staging", help="shared staging folder for ingest (default: <raw>/_staging)")
    p.add_argument("--raw", required=True, help="folder of the raw tables (<name>.parquet)")
    p.add_argument("--out", help="warehouse folder (default: under spark.sql.warehouse.dir)")
    p.add_argument("--reports", help="folder for report files (default: <out>/reports)")
    p.add_argument("--name", help="query name for the query command")
    p.add_argument("--master", help="Spark master, e.g. local[8]")
    a = p.parse_args(argv)

    spark = get_session(master=a.master)
    from grantlake.session import warehouse_root

    out = a.out or warehouse_root(spark, a.raw)
    report_dir = a.reports or posixpath.join(out, "reports")
    if a.command in ("build", "batch"):
        warehouse.write_warehouse(spark, read_raw_tables(spark, a.raw), out).show(truncate=False)
    if a.command == "synthetic":
        warehouse.write_synthetic_warehouse(spark, read_raw_tables(spark, a.raw), out).show(truncate=False)
    if a.command in ("report", "batch"):
        reports.run_reports(spark, warehouse.stored_warehouse(spark, out), report_dir).show(truncate=False)
    if a.command == "ingest":
        from grantlake.sources.paths import matching
        from grantlake.sources.raw import archives_in, ingest_zipped_tsv

        archives = archives_in(matching(posixpath.join(a.archives, "*.zip")))
        staged = ingest_zipped_tsv(spark, archives, a.staging or posixpath.join(a.raw, "_staging"), a.raw)
        for name, df in staged.items():
            print(name, len(df.columns), "columns")
        return
    if a.command == "query":
        getattr(jobs, a.name)(spark, a.raw).show(50, truncate=False)


if __name__ == "__main__":
    main()
