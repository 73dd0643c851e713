"""SimHash near-duplicate detection through a byte-position inverted index.

A text's fingerprint has 64 bits: bit *i* is set if more than half of the
text's word shingles have bit *i* set in their hash.  Texts are near copies
if their fingerprints differ in at most ``max_distance`` bits, so at least
``8 - max_distance`` of the eight bytes agree position by position.

The eight positions fall into ``max_distance + 2`` runs, of which at least two
agree in full, so the inverted index has a posting list for the bytes of each
two runs.  Pairs within a list share only those bytes for certain: all their
positional bytes are tallied, pairs below the guaranteed minimum go, and the
rest are verified bit by bit.  Only distinct fingerprints are indexed, so
copies cost nothing.  Long lists (groups of thousands of slightly different
copies) are neither gathered nor expanded into pairs: their members are linked
through the fingerprints one bit away, which connects exactly those within two
bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantlake.llm.common import checkpointed, identified, same_document, small_batches, text_key
from grantlake.llm.components import connected_components

SEED = 42
LONG_LIST = 64


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The 64-bit SimHash of a text (0 for one without words)."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined, n = b" ".join(words), min(shingle_words, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[:-1]))[: len(words) - n + 1].tolist()
    digest = xxhash.xxh64_intdigest
    total, shingles = np.zeros(64, np.int64), len(starts)
    stops = (ends[n - 1:] - 1).tolist()
    for at in range(0, shingles, 1 << 16):
        part = [digest(joined[a:b], SEED) for a, b in zip(starts[at:at + (1 << 16)], stops[at:at + (1 << 16)])]
        bits = np.unpackbits(np.array(part, ">u8").view(np.uint8).reshape(-1, 8), axis=1)
        total += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * total > shingles).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, text_key, bits) for every row; ``bits`` is the fingerprint as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            prints = np.array([fingerprint(t, shingle_words) for t in batch.column("text").to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), pa.array(prints.view(np.int64))], ["doc_id", "text_key", "bits"]
            )

    return identified(docs).mapInArrow(run, "doc_id long, text_key long, bits long")


def _shared_bytes(x: Column, y: Column) -> Column:
    """How many of the eight byte positions of two fingerprints agree."""
    diff = x.bitwiseXOR(y)
    equal = [F.when(diff.bitwiseAND(F.lit(0xFF << (8 * i) if i < 7 else -(1 << 56))) == 0, 1).otherwise(0) for i in range(8)]
    return sum(equal[1:], equal[0])


def near_links(prints: DataFrame, max_distance: int = 2, long_list: int = LONG_LIST) -> DataFrame:
    """Edges (a, b) that connect distinct fingerprints (column ``bits``) within
    ``max_distance`` (0 to 2) bits.

    Short posting lists give each verified pair; long ones give edges from
    each member to the smallest fingerprint that shares a one-bit neighbour
    with it, which joins the same fingerprints into components.
    """
    if not 0 <= max_distance <= 2:
        raise ValueError("max_distance must be 0, 1 or 2")
    least = 8 - max_distance
    cuts = [8 * i // (max_distance + 2) for i in range(max_distance + 3)]
    runs = [sum(0xFF << (8 * i) for i in range(*ends)) for ends in zip(cuts, cuts[1:])]
    masks = [x | y for x, y in combinations(runs, 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    postings = prints.select("bits", F.posexplode(F.array(*[F.col("bits").bitwiseAND(F.lit(m)) for m in signed])).alias("place", "value"))
    # Stored, so that a list holding very many fingerprints can be split in the join.
    lists = checkpointed(postings.groupBy("place", "value").agg(F.count(F.lit(1)).alias("n")).filter("n > 1"))
    members = checkpointed(postings.join(lists, ["place", "value"]))
    near = lambda x: lambda y: (y > x) & (_shared_bytes(x, y) >= least) & (F.bit_count(x.bitwiseXOR(y)) <= max_distance)
    pairs = (
        members.filter(F.col("n") <= long_list).groupBy("place", "value").agg(F.collect_list("bits").alias("members"))
        .select(F.explode("members").alias("a"), "members")
        .select("a", F.explode(F.filter("members", near(F.col("a")))).alias("b"))
    )
    crowded = members.filter(F.col("n") > long_list).select("bits").distinct()
    flips = [F.lit(1 << i if i < 63 else -(1 << 63)) for i in range(64)]
    if max_distance == 2:
        around = F.array(F.col("bits"), *[F.col("bits").bitwiseXOR(f) for f in flips])
        hubs = crowded.select("bits", F.explode(around).alias("hub"))
        first = hubs.groupBy("hub").agg(F.min("bits").alias("a"), F.max("bits").alias("z")).filter("a < z")
        through = hubs.join(first, "hub").filter("bits > a").select("a", F.col("bits").alias("b"))
    else:
        around = F.array(*[F.col("bits").bitwiseXOR(f) for f in flips])
        through = crowded.select(F.col("bits").alias("a"), F.explode(around).alias("b")).join(
            crowded.select(F.col("bits").alias("b")), "b", "left_semi"
        ).select("a", "b")
    return pairs.unionByName(through).distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """(doc_id, text_key, bits, component, component_id) for every row of ``docs``.

    ``component`` names the group by one of its fingerprints;
    ``component_id`` is the smallest ``doc_id`` that can be reached over links
    of at most ``max_distance`` differing bits, itself included.  A missing or
    empty text has fingerprint zero and is linked like any other.  Repeated
    rows stay repeated; rows without an id take the component of the others
    with their fingerprint (NULL if there is none).  An empty table gives an
    empty result; other columns are ignored.
    """
    rows = checkpointed(fingerprints(docs, shingle_words))
    distinct = rows.groupBy("bits").agg(F.min("doc_id").alias("first"))
    groups = connected_components(near_links(distinct, max_distance))
    named = distinct.join(groups.withColumnRenamed("node", "bits"), "bits", "left").select(
        "bits", "first", F.coalesce("component", "bits").alias("component")
    )
    named = checkpointed(named)
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    return rows.join(named.join(smallest, "component").select("bits", "component", "component_id"), "bits").select(
        "doc_id", "text_key", "bits", "component", "component_id"
    )


def first_of_each_group(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """One row of ``docs``, with all its columns, of each group of near copies.

    It is the one with the smallest ``doc_id``, then the smallest hash of its
    text.  Rows without an id come last.
    """
    found = checkpointed(near_duplicates(docs, shingle_words, max_distance))
    order = F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "text_key")
    first = found.groupBy("component").agg(F.min(order).alias("first")).select("first.doc_id", "first.text_key")
    repeated = found.groupBy("doc_id", "text_key").count().filter("count > 1")
    rows = docs.select(F.struct("*").alias("row")).select(
        "row", F.col("row.doc_id").cast("long").alias("doc_id"), text_key(F.col("row.text").cast("string")).alias("text_key")
    )
    kept = rows.alias("a").join(first.alias("b"), same_document("a", "b"), "left_semi")
    if not repeated.isEmpty():
        twice = kept.alias("a").join(repeated.alias("b"), same_document("a", "b"), "left_semi").dropDuplicates(["doc_id", "text_key"])
        kept = kept.alias("a").join(repeated.alias("b"), same_document("a", "b"), "left_anti").unionByName(twice)
    return kept.select("row.*")
