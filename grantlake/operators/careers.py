"""Where and for whom inventors worked over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grantlake.session import ensure_checkpoint_dir
from grantlake.warehouse import Warehouse

OF = ["inventor_id", "kind"]


def inventor_moves(w: Warehouse, link_countries: DataFrame) -> DataFrame:
    """The successive countries and companies of every inventor, one row per stay.

    A stay is a run of an inventor's patents, by grant date and id, with one
    value; patents without a value are skipped.  For the kind ``company`` a
    patent counts if it has exactly one.  ``link_countries`` gives the
    country of each (patent, inventor) pair.
    """
    dated = w.patents.select("patent_id", "filing_date")
    people = w.patent_inventor.select("patent_id", "inventor_id").distinct()
    countries = people.join(link_countries.filter(F.col("country").isNotNull()), ["patent_id", "inventor_id"]).select(
        "patent_id", "inventor_id", F.lit("country").alias("kind"), F.col("country").alias("value")
    )
    owners = w.patent_company.distinct().groupBy("patent_id").agg(F.min("company_id").alias("value"), F.count(F.lit(1)).alias("n"))
    companies = people.join(owners.filter("n = 1"), "patent_id").select(
        "patent_id", "inventor_id", F.lit("company").alias("kind"), "value"
    )
    return stays(countries.unionByName(companies).join(dated, "patent_id"))


def stays(rows: DataFrame) -> DataFrame:
    """Runs of equal ``value`` per inventor and kind, numbered by date, then patent.

    Rows are sorted over all tasks, so a prolific inventor is spread over
    several.  Runs are found within each task's slice; only the first and
    last value of an inventor's slices are then compared, to join runs that
    go on in the next one.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    order = ["filing_date", "patent_id"]
    sliced = rows.repartitionByRange(*OF, *order).withColumn("slice", F.spark_partition_id()).checkpoint()
    by_date = Window.partitionBy(*OF, "slice").orderBy(*order)
    changed = (~F.lag("value").over(by_date).eqNullSafe(F.col("value"))).cast("long")
    runs = (
        sliced.withColumn("changed", changed)
        .withColumn("run", F.sum("changed").over(by_date.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(*OF, "slice", "run")
        .agg(F.min("value").alias("value"), F.min("filing_date").alias("first_date"), F.max("filing_date").alias("last_date"),
             F.count(F.lit(1)).alias("patent_count"))
    )
    ends = runs.groupBy(*OF, "slice").agg(
        F.max("run").alias("n"), F.min_by("value", "run").alias("first"), F.max_by("value", "run").alias("last")
    )
    by_slice = Window.partitionBy(*OF).orderBy("slice")
    goes_on = F.coalesce(F.lag("last").over(by_slice) == F.col("first"), F.lit(False)).cast("long")
    before = F.coalesce(F.sum(F.col("n") - F.col("goes_on")).over(by_slice.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shift = ends.withColumn("goes_on", goes_on).select(*OF, "slice", (before - F.col("goes_on")).alias("shift"))
    return runs.join(shift, [*OF, "slice"]).groupBy(*OF, (F.col("run") + F.col("shift")).alias("stay")).agg(
        F.min("value").alias("value"), F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date"),
        F.sum("patent_count").alias("patent_count"),
    )
