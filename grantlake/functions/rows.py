"""Small literal tables built on the JVM side.

``spark.createDataFrame(list)`` ships rows through a Python worker; for the
handful of rows of a lookup table or a job summary, an ``inline`` of
literal structs gives the same DataFrame without one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _schema(spark: SparkSession, schema: str | T.StructType) -> T.StructType:
    if isinstance(schema, T.StructType):
        return schema
    return spark.createDataFrame([], schema).schema


def literal_rows(spark: SparkSession, rows: list[tuple], schema: str | T.StructType) -> DataFrame:
    """A DataFrame of ``rows`` (tuples in schema order) with ``schema``."""
    st = _schema(spark, schema)
    if not rows:
        return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in st.fields])
    structs = [
        F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(r, st.fields)]) for r in rows
    ]
    return spark.range(1).select(F.inline(F.array(*structs)))


def empty(spark: SparkSession, schema: str | T.StructType) -> DataFrame:
    return literal_rows(spark, [], schema)
