"""Writers: clean tables and reports as delimited text, the summary as JSON.

Delimited output quotes every value and doubles embedded quotes, keeps
leading and trailing spaces and allows newlines inside values, so reading
a file back with :func:`read_clean_table` returns the same strings.  Spark
writes each output as a folder of part files, each with a header.
"""

from __future__ import annotations

import datetime
import posixpath

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from grantlake.functions.rows import literal_rows

# Options that make delimited text round-trip exactly.
CSV_WRITE = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "quoteAll": "true",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}
CSV_READ = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "mode": "FAILFAST",
    "encoding": "UTF-8",
}


def write_delimited(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``df`` as header-bearing, fully quoted CSV under ``path``.

    ``single_file`` gathers the rows into one part file in their current
    order; use it only for results of bounded size (reports).
    """
    if single_file:
        df = df.coalesce(1)
    df.write.mode("overwrite").options(**CSV_WRITE).csv(path)


def read_clean_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a table written by :func:`write_delimited` with its declared schema."""
    return spark.read.options(**CSV_READ).schema(schema).csv(path)


def write_clean_tables(tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write each table to ``<out_dir>/<name>`` and return (table_name, row_count).

    Rows are counted while they are written.
    """
    spark = next(iter(tables.values())).sparkSession
    counts = []
    for name, df in tables.items():
        written = Observation()
        write_delimited(df.observe(written, F.count(F.lit(1)).alias("n")), posixpath.join(out_dir, name))
        counts.append((name, written.get["n"]))
    return literal_rows(spark, counts, "table_name string, row_count bigint")


# Report files: file name, the query whose result it holds.
REPORT_FILES = (
    ("top_inventors.csv", "top_inventors"),
    ("top_companies.csv", "top_companies"),
    ("top_countries.csv", "top_countries"),
    ("country_trends.csv", "patents_per_year"),
    ("companies_avg_per_year.csv", "company_yearly_average"),
    ("inventor_rank_by_country.csv", "inventor_rank_by_country"),
)


def export_csv_reports(results: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write the six report files that have a result; (file_name, row_count).

    Each result is bounded (a top-k or one row per year), so it is written
    as a single part file, rows in query order.
    """
    spark = next(iter(results.values())).sparkSession
    counts = []
    for file_name, query in REPORT_FILES:
        if query not in results:
            continue
        path = posixpath.join(out_dir, file_name)
        write_delimited(results[query], path, single_file=True)
        counts.append((file_name, spark.read.options(**CSV_READ).csv(path).count()))
    return literal_rows(spark, counts, "file_name string, row_count bigint")


def utc_now_iso() -> str:
    """Current UTC time as ISO text to the second, with offset."""
    return datetime.datetime.now(datetime.timezone.utc).isoformat(timespec="seconds")


def _ordered_list(df: DataFrame | None, fields: list, order: list, element: T.StructType) -> F.Column:
    """A scalar subquery giving ``df``'s rows, in ``order``, as an array of structs.

    Only used on bounded results (leaderboards, years).
    """
    empty = F.array().cast(T.ArrayType(element))
    if df is None:
        return empty
    keyed = df.select(F.struct(*order, F.struct(*fields).alias("v")).alias("e"))
    arr = keyed.agg(F.sort_array(F.collect_list("e")).alias("a"))
    values = arr.select(F.coalesce(F.transform("a", lambda e: e["v"]), empty).cast(T.ArrayType(element)))
    return values.scalar()


INVENTOR_ENTRY = T.StructType([
    T.StructField("name", T.StringType()), T.StructField("country", T.StringType()), T.StructField("patents", T.LongType()),
])
COMPANY_ENTRY = T.StructType([T.StructField("name", T.StringType()), T.StructField("patents", T.LongType())])
COUNTRY_ENTRY = T.StructType([
    T.StructField("country", T.StringType()), T.StructField("patents", T.LongType()), T.StructField("share", T.DoubleType()),
])
YEAR_ENTRY = T.StructType([T.StructField("year", T.IntegerType()), T.StructField("patents", T.LongType())])


def json_report(
    spark: SparkSession,
    total_patents: DataFrame,
    top_inventors: DataFrame | None,
    top_companies: DataFrame | None,
    country_share: DataFrame | None,
    patents_per_year: DataFrame | None,
    generated_at: str | None = None,
) -> DataFrame:
    """The one-row summary document.

    ``total_patents`` is a one-row frame with column ``n``.  A missing
    result gives an empty list.  Lists keep their query order (the row's
    position is carried through the aggregation and sorted on).
    """
    def positioned(df, order):
        if df is None:
            return None
        from pyspark.sql import Window

        return df.select("*", F.row_number().over(Window.orderBy(*order)).alias("_pos"))

    inv = positioned(top_inventors, [F.desc("patent_count"), "inventor", "inventor_id"])
    cmp = positioned(top_companies, [F.desc("patent_count"), "company", "company_id"])
    ctry = positioned(country_share, [F.desc("patent_count"), "country"])
    return spark.range(1).select(
        F.lit(generated_at or utc_now_iso()).alias("generated_at"),
        total_patents.select(F.col("n").cast("long")).scalar().alias("total_patents"),
        _ordered_list(inv, [F.col("inventor").alias("name"), "country", F.col("patent_count").alias("patents")], ["_pos"], INVENTOR_ENTRY).alias("top_inventors"),
        _ordered_list(cmp, [F.col("company").alias("name"), F.col("patent_count").alias("patents")], ["_pos"], COMPANY_ENTRY).alias("top_companies"),
        _ordered_list(ctry, ["country", F.col("patent_count").alias("patents"), "share"], ["_pos"], COUNTRY_ENTRY).alias("top_countries"),
        _ordered_list(patents_per_year, ["year", F.col("patent_count").alias("patents")], ["year"], YEAR_ENTRY).alias("patents_per_year"),
    )


def write_json_report(report: DataFrame, path: str) -> None:
    """Write the summary row as one JSON document (a single part file)."""
    report.coalesce(1).write.mode("overwrite").json(path)
