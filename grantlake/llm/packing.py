"""Packing tokenised documents into training sequences of fixed capacity.

Pieces above a third of the capacity are large: at most two share a sequence,
and each is matched greedily with the largest partner that still fits.  The
smaller ones then fill the remaining gaps, longest first, each into the
tightest gap that holds it.

How full a sequence gets depends on lengths alone, so the matching runs on the
histogram of lengths (at most ``capacity`` numbers, whatever the corpus) and
yields runs of equal sequences.  Spark numbers the pieces of each length and
looks up their places in those runs.
"""

from __future__ import annotations

import json
import re
from array import array
from collections import defaultdict
from collections.abc import Iterator, Mapping
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grantlake.llm.common import checkpointed, small_batches

CAPACITY = 2048
END = 0
GROUP = 20_000  # pieces numbered by one task at a time

# How the vocabulary's pre-tokenizer splits text.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class Encoder:
    """Byte-level BPE ids of texts as little-endian 32-bit numbers.

    The vocabulary file's own encoder is used for texts that hold one of its
    special tokens; all others go through a faster one with the same merges.
    """

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        self.whole = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            vocabulary = json.load(f)["model"]["vocab"]
        special = {t.content for t in self.whole.get_added_tokens_decoder().values()}
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in shown]
        byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
        ranks = {bytes(byte_of[c] for c in token): i for token, i in vocabulary.items() if token not in special}
        self.encode = tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.special = re.compile("|".join(map(re.escape, special)) or r"(?!)")

    def ids(self, text: str) -> bytes:
        if self.special.search(text):
            return array("I", self.whole.encode(text, add_special_tokens=False).ids).tobytes()
        return array("I", self.encode(text)).tobytes()


@lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    return Encoder(path)


def tokenize(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """(doc_id, piece, start, length, ids) of every row of ``docs`` (doc_id, text).

    A document is its token ids followed by id 0.  Longer ones are cut into
    pieces of ``capacity`` tokens, of which the first may be shorter.  ``ids``
    is binary, four little-endian bytes a token.  A missing text is empty and
    gives one piece of one token.  ``tokenizer`` is a file that every
    executor can open.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        for batch in small_batches(batches):
            rows = []
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = encode.ids(text or "") + END.to_bytes(4, "little")
                n = len(ids) // 4
                cuts = [0, *range((n - 1) % capacity + 1, n + 1, capacity)]
                rows += [(doc, k, a, b - a, ids[4 * a:4 * b]) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["doc_id", "piece", "start", "length", "ids"]
            )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, piece int, start long, length long, ids binary")


class Run(NamedTuple):
    """``count`` pieces of one length, ``each`` of them side by side in every sequence."""

    length: int
    first: int
    count: int
    sequence: int
    each: int
    offset: int


def plan(histogram: Mapping[int, int], capacity: int = CAPACITY) -> list[Run]:
    """Where the pieces of each length go."""
    left = {n: c for n, c in histogram.items() if c}
    if left and not 0 < min(left) <= max(left) <= capacity:
        raise ValueError("lengths must lie between 1 and the capacity")
    placed: dict[int, int] = defaultdict(int)
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free tokens -> (first sequence, sequences)
    runs: list[Run] = []
    opened = 0

    def put(length: int, count: int, sequence: int, each: int, free: int) -> None:
        runs.append(Run(length, placed[length], count, sequence, each, capacity - free))
        placed[length] += count
        left[length] -= count

    def open_sequences(count: int) -> int:
        nonlocal opened
        opened += count
        return opened - count

    large = sorted((n for n in left if 3 * n > capacity), reverse=True)
    for n in large:
        while left[n]:
            fits = (p for p in large if p <= capacity - n and left[p] >= 1 + (p == n))
            partner = next(fits, None)
            count = left[n] if partner is None else left[n] // 2 if partner == n else min(left[n], left[partner])
            at, free = open_sequences(count), capacity - n
            put(n, count, at, 1, capacity)
            if partner is not None:
                put(partner, count, at, 1, free)
                free -= partner
            gaps[free].append((at, count))
    for n in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        while left[n]:
            free = next((g for g in range(n, capacity) if gaps.get(g)), capacity)
            each = free // n
            at, sequences = gaps[free].pop() if free < capacity else (-1, -(-left[n] // each))
            if at < 0:
                at = open_sequences(sequences)
            whole = min(sequences, left[n] // each)
            if whole:
                put(n, whole * each, at, each, free)
                gaps[free - each * n].append((at, whole))
            if whole < sequences:
                rest = left[n]
                if rest:
                    put(n, rest, at + whole, rest, free)
                    gaps[free - rest * n].append((at + whole, 1))
                    whole += 1
                if whole < sequences:
                    gaps[free].append((at + whole, sequences - whole))
    return runs


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` (doc_id, piece, length and any others) with ``sequence_id`` and ``offset``.

    The pieces of a sequence stand side by side from offset 0.  Repeated rows
    are packed as often as they occur; no rows give no sequences.
    """
    pieces = checkpointed(pieces)
    histogram = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most `capacity` rows
    parts = -(-sum(histogram.values()) // GROUP) or 1
    names = pieces.columns
    numbered = pieces.select(
        F.struct("*").alias("row"), "length", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(parts)).alias("part")
    )
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = numbered.groupBy("length", "part").count().select(
        "length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before")
    )
    within = Window.partitionBy("length", "part").orderBy("row")
    ranked = numbered.withColumn("rank", F.row_number().over(within) - 1).join(offsets, ["length", "part"]).select(
        "row", "length", (F.col("rank") + F.col("before")).alias("rank")
    )
    runs = pieces.sparkSession.createDataFrame(
        plan(histogram, capacity), "length long, first long, count long, sequence long, each long, offset long"
    )
    place = F.col("rank") - F.col("first")
    found = ranked.join(F.broadcast(runs), "length").filter(place.between(0, F.col("count") - 1))  # a few runs per length
    return found.select(
        *[F.col("row")[n].alias(n) for n in names],
        (F.col("sequence") + F.floor(place / F.col("each"))).cast("long").alias("sequence_id"),
        (F.col("offset") + place % F.col("each") * F.col("length")).cast("long").alias("offset"),
    )
