"""Readers for the seven raw bulk extracts.

Two physical forms are supported:

* columnar staging (Parquet), one dataset per table, the form every job
  reads after the first ingest;
* the original delivery: one or more zip archives per table, each holding a
  tab-separated file with a header.  Zip members cannot be split, so each is
  streamed once by an executor task into a shared staging folder, scanned
  there with Spark's own CSV reader and converted to Parquet.

Every raw column is read as a nullable string with values untouched: no
trimming, no type inference, '' distinct from NULL, leading zeros kept.
"""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from grantlake.functions.rows import literal_rows
from grantlake.schemas import RAW_SCHEMAS, RAW_TABLES
from grantlake.sources.paths import path_exists, qualified


def as_strings(df: DataFrame) -> DataFrame:
    """Cast every column to string, keeping names and values."""
    return df.select(*[F.col(f"`{c}`").cast("string").alias(c) for c in df.columns])


def read_raw_table(spark: SparkSession, raw_dir: str, name: str) -> DataFrame:
    """Read one staged raw table (``<raw_dir>/<name>.parquet``) as strings."""
    return as_strings(spark.read.parquet(posixpath.join(raw_dir, f"{name}.parquet")))


def read_raw_tables(spark: SparkSession, raw_dir: str, names=RAW_TABLES) -> dict[str, DataFrame]:
    """Read the staged raw tables that exist under ``raw_dir``.

    A table without a dataset is left out; the cleaning treats a missing
    classification table as empty and fails on any other missing table.
    """
    out: dict[str, DataFrame] = {}
    for name in names:
        path = posixpath.join(raw_dir, f"{name}.parquet")
        if path_exists(path):
            out[name] = read_raw_table(spark, raw_dir, name)
    return out


def raw_file_summary(raw: dict[str, DataFrame]) -> DataFrame:
    """One row per raw table: table_name, row_count and column_count."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"),
            "row_count",
            F.lit(len(df.columns)).cast("int").alias("column_count"),
        )
        for name, df in raw.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --------------------------------------------------------------------------
# Zipped TSV deliveries
# --------------------------------------------------------------------------

def _stage_members(staging_dir: str):
    """Build the task function that streams each archive's first TSV member.

    The function is self-contained (it refers to no module-level name of
    this package), so executors can run it without the package installed.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import posixpath as pp
        import zipfile as zf_mod

        import pandas as pd_mod
        from pyarrow import fs as pafs

        dst_fs, dst_root = pafs.FileSystem.from_uri(staging_dir)
        for pdf in batches:
            staged = []
            for table, part, src in zip(pdf["table_name"], pdf["part"], pdf["path"]):
                src_fs, src_path = pafs.FileSystem.from_uri(src)
                dst_dir = pp.join(dst_root, table)
                dst_fs.create_dir(dst_dir, recursive=True)
                dst_path = pp.join(dst_dir, f"part-{part}.tsv")
                with src_fs.open_input_file(src_path) as raw, zf_mod.ZipFile(raw) as zf:
                    members = [i for i in zf.infolist() if not i.is_dir() and i.filename.lower().endswith(".tsv")]
                    if not members:
                        raise FileNotFoundError(f"no .tsv member in {src}")
                    with zf.open(members[0]) as inp, dst_fs.open_output_stream(dst_path) as out:
                        while True:
                            chunk = inp.read(8 << 20)
                            if not chunk:
                                break
                            out.write(chunk)
                staged.append(dst_path)
            yield pd_mod.DataFrame({"table_name": list(pdf["table_name"]), "staged": staged})

    return run


def stage_zipped_tsv(
    spark: SparkSession, archives: dict[str, str | Sequence[str]], staging_dir: str
) -> dict[str, str]:
    """Stream each archive's first ``.tsv`` member into ``staging_dir``.

    A table may come in several archives with the same header.  One executor
    task per archive does the copy (zip members are not splittable); returns
    the staged TSV folder of each table.
    """
    staging_dir = qualified(staging_dir)
    rows = [
        (name, part, qualified(path))
        for name, paths in archives.items()
        for part, path in enumerate([paths] if isinstance(paths, str) else paths)
    ]
    paths = literal_rows(spark, rows, "table_name string, part int, path string")
    paths = paths.repartition(max(1, len(rows)), "path")
    staged = paths.mapInPandas(
        _stage_members(staging_dir), "table_name string, staged string"
    ).collect()  # one short row per archive
    return {r.table_name: posixpath.dirname(r.staged) for r in staged}


# What stands for an empty unquoted field while parsing; no text file holds this character.
NO_VALUE = "\x00"


def scan_tsv(spark: SparkSession, path: str, keep_long_rows: bool = False, multi_line: bool = True) -> DataFrame:
    """Scan tab-separated files with a header, every column a string.

    An empty field is NULL, a quoted empty one (``""``) an empty string.
    Short rows are padded with NULL.  Over-long rows are skipped unless
    ``keep_long_rows``, in which case their extra fields are dropped.
    Quotes are doubled inside quoted values (``"x ""q"" y"``).  With
    ``multi_line`` quoted values may hold line breaks; such a scan reads
    each file in one task, which is why raw files are staged to Parquet
    once and never scanned again.
    """
    opts = dict(
        sep="\t", header=True, quote='"', escape='"', mode="PERMISSIVE", multiLine=multi_line,
        ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, nullValue=NO_VALUE, emptyValue="",
    )
    header = spark.read.options(**opts).csv(path).columns
    odd = "__odd_row__"
    while odd in header:
        odd += "_"
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in [*header, odd]])
    df = spark.read.options(**opts, columnNameOfCorruptRecord=odd, columnPruning=False).schema(schema).csv(path)
    if not keep_long_rows:
        # Rows with too few or too many fields come with their own text; count its separators outside quotes.
        bare = F.regexp_replace(odd, r'(?<=^|\t)"(?:[^"]|"")*"(?=\t|\s*$)', "")
        fields = F.length(bare) - F.length(F.replace(bare, F.lit("\t"), F.lit(""))) + 1
        df = df.filter(F.col(odd).isNull() | (fields <= len(header)))
    return df.drop(odd)


def ingest_zipped_tsv(
    spark: SparkSession, archives: dict[str, str | Sequence[str]], staging_dir: str, raw_dir: str
) -> dict[str, DataFrame]:
    """Stage zipped TSV deliveries once as Parquet under ``raw_dir``.

    ``archives`` maps raw table names to one or more archive paths.  Over-long rows are
    kept only in the grant file.  Returns the staged tables, read back.
    """
    run = uuid.uuid4().hex[:12]
    staged = stage_zipped_tsv(spark, archives, posixpath.join(staging_dir, f"tsv-{run}"))
    for name, folder in staged.items():
        df = scan_tsv(spark, folder, keep_long_rows=(name == "grants"))
        df.write.mode("overwrite").parquet(posixpath.join(raw_dir, f"{name}.parquet"))
    return read_raw_tables(spark, raw_dir, names=tuple(staged))


# Bulk-file names of the public grant data releases, and the raw table each holds.
BULK_FILE_TABLES = {
    "g_patent": "grants",
    "g_inventor_not_disambiguated": "inventor_mentions",
    "g_inventor_disambiguated": "inventor_names",
    "g_assignee_not_disambiguated": "assignee_mentions",
    "g_assignee_disambiguated": "assignee_names",
    "g_location_disambiguated": "locations",
    "g_cpc_current": "cpc_current",
}


def archives_in(folder_listing: list[str]) -> dict[str, list[str]]:
    """Archive paths of each raw table.

    Files are named ``<bulk name>.tsv.zip`` or ``<table>.zip``; those of a table
    that comes in several archives end in a number, as in ``g_patent-2.tsv.zip``.
    """
    out: dict[str, list[str]] = {}
    for path in folder_listing:
        stem = re.sub(r"-\d+$", "", posixpath.basename(path).split(".")[0].lower())
        table = BULK_FILE_TABLES.get(stem, stem if stem in RAW_SCHEMAS else None)
        if table is not None:
            out.setdefault(table, []).append(path)
    return out
