"""Corpus queries over stored tables: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlake.llm import decontaminate, embedding_dedup, fill_in_middle, filter_audit, language_id, license_scan, line_dedup, packing, quality, simhash, substring_dedup, suffix_dedup, url_filter


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One stored table of a folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-copy group of every document."""
    found = simhash.near_duplicates(table(spark, folder, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


URL_RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's url is allowed, by rule or by its aliases."""
    return url_filter.filter_urls(table(spark, folder, "pages"), URL_RULES)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text counts and the quality verdict of every document, trusting those labelled good."""
    trusted = table(spark, folder, "labels").filter("quality = 1").select("doc_id")
    return quality.judge(table(spark, folder, "documents"), trusted)


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The licenses that each document names."""
    return license_scan.scan_licenses(table(spark, folder, "documents"))


def _held_out() -> Column:
    """Every fifth document, by a checksum of its id, is kept out of training."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0


def language_network(docs: DataFrame) -> language_id.Network:
    """The language network trained on the labelled documents that are not held out."""
    return language_id.train(language_id.training_sample(docs.filter(~_held_out())))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document."""
    docs = table(spark, folder, "documents")
    found = language_id.identify(docs, language_network(docs))
    return found.select("doc_id", _held_out().alias("held_out"), "lang_pred", "score")


def packed_sequences(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Every document's pieces and their places in sequences of 2048 tokens.

    ``tokenizer`` defaults to the byte-level vocabulary in ``TOKENIZER_DIR``.
    """
    return packed(table(spark, folder, "documents"), tokenizer)


def packed(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Pieces of ``docs`` with a checksum of their token ids and their places in sequences."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = packing.tokenize(docs, path)
    return packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that quotes or paraphrases a benchmark item, with the passage."""
    found = decontaminate.contaminated(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.drop("text_key")


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that an earlier overlapping document has."""
    found = line_dedup.remove_repeated_lines(table(spark, folder, "documents"))
    return found.select("row.doc_id", "n_lines", "n_removed", "text")


def _total(spans: str) -> Column:
    return F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s.end - s.start)


def repeated_strings_removed(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is left without byte strings that occur twice in the corpus."""
    found = suffix_dedup.remove_repeated_strings(table(spark, folder, "documents"))
    return found.select(
        "doc_id", "n_bytes", _total("spans").alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def earlier_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is left without passages that earlier documents have."""
    found = substring_dedup.remove_earlier_passages(table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", _total("factors").alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """How many vectors each one is linked to, its group, and whether the group keeps it."""
    found = embedding_dedup.near_vectors(table(spark, folder, "embeddings"))
    return found.select(
        F.col("id").alias("vec_id"), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept")
    )


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five text filters removes from each source, for every order of the filters."""
    return filter_audit.audit(table(spark, folder, "documents"), table(spark, folder, "labels"))


def fill_in_middle_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Checksums of every document reordered for filling in its middle, and of the text restored from that."""
    made = fill_in_middle.transform(table(spark, folder, "documents"))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", digest(F.col("output")).alias("output_sha256"),
        digest(fill_in_middle.restored(F.col("output"), F.col("form"))).alias("restored_sha256"),
    )
