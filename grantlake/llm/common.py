"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantlake.session import ensure_checkpoint_dir, shared_root

# ASCII white space: what separates words.
SPACE = r"[\x20\x09-\x0D]+"


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """``df`` written as Parquet to the shared checkpoint folder and read back.

    For large intermediate tables, which take far less room there than as a
    checkpoint; they stay until the folder is cleaned.
    """
    spark = df.sparkSession
    path = posixpath.join(shared_root(spark), "corpus", uuid.uuid4().hex)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def text_key(text: Column) -> Column:
    """A 64-bit name of a text; with the id it tells rows apart that share an id."""
    return F.xxhash64(F.coalesce(text, F.lit("")), text.isNull())


def identified(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, text_key, text) of each row, free of any other column."""
    return docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        text_key(F.col(text_col)).alias("text_key"),
        F.col(text_col).cast("string").alias("text"),
    )


def same_document(left: str, right: str) -> Column:
    """Join condition on (doc_id, text_key) that also holds for missing ids."""
    return F.col(f"{left}.doc_id").eqNullSafe(F.col(f"{right}.doc_id")) & (
        F.col(f"{left}.text_key") == F.col(f"{right}.text_key")
    )


def small_batches(batches: Iterator[pa.RecordBatch], text: str = "text", most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``most`` bytes of text (one row at least)."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        start = total = 0
        for i, n in enumerate(sizes):
            if total and total + n > most:
                yield batch.slice(start, i - start)
                start, total = i, 0
            total += int(n)
        if start < batch.num_rows:
            yield batch.slice(start)


def broadcast_if_small(df: DataFrame, most_rows: int) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``most_rows`` rows, else as it is.

    For narrow rows only: the row count bounds the size.
    """
    return F.broadcast(df) if df.limit(most_rows + 1).count() <= most_rows else df
