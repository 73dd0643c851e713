"""Corpus preparation from raw documents to training sequences.

``STAGES`` lists the steps in order.  Each takes (spark, docs, folder), where
``docs`` is what the step before kept, and returns a DataFrame; all but the
last return the columns of the ``documents`` table.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlake.llm import decontaminate, language_id, line_dedup, queries, simhash
from grantlake.session import shared_root


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language cannot be told: those without letters or without a likely language."""
    return language_id.with_known_language(docs, queries.language_network(docs))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut lines that an earlier overlapping document has; drop documents left without words."""
    found = line_dedup.remove_repeated_lines(docs)
    left = found.filter((F.col("n_removed") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    size = F.when(F.col("n_removed") == 0, F.col("row.n_chars")).otherwise(F.length("text"))
    changed = {"text": F.col("text"), "n_chars": size.cast(docs.schema["n_chars"].dataType)}
    return left.select(*[changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    return simhash.first_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that quote or paraphrase a benchmark item."""
    return decontaminate.clean_documents(docs, queries.table(spark, folder, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise what is left and lay it out in sequences of 2048 tokens."""
    return queries.packed(docs)


STAGES = [
    ("language_id", identify_language),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table; each is written and read again before the next."""
    docs = queries.table(spark, folder, "documents")
    root = posixpath.join(shared_root(spark), "corpus", uuid.uuid4().hex)
    for name, stage in STAGES:
        path = posixpath.join(root, name)
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
