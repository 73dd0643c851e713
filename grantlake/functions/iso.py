"""ISO 3166-1 country codes, for pairing alpha-2 codes with alpha-3 codes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from grantlake.functions.rows import literal_rows


def iso_3166_codes(spark: SparkSession) -> DataFrame:
    """(alpha_2, alpha_3) for every assigned ISO 3166-1 code (about 250), as Spark's Java runtime has them."""
    locale = spark._jvm.java.util.Locale
    rows = [(code, locale("", code).getISO3Country()) for code in locale.getISOCountries()]
    return literal_rows(spark, rows, "alpha_2 string, alpha_3 string")
