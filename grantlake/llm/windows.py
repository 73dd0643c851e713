"""Finding repeated windows of fixed length in a corpus, without listing them all.

A window is a run of ``window`` units (bytes or words) of one text.  Of the
shorter strings inside each window the one with the smallest name is its
anchor.  Anchors depend on content alone, so equal windows have equal anchors
at equal places.  Neighbouring windows mostly share their anchor; together
they form a block, and only blocks travel through Spark:

1. blocks whose anchor string occurs once in the corpus hold no repeated
   window and are dropped;
2. blocks that are equal as a whole hold the same windows;
3. where different blocks share an anchor string, one block of each kind is
   taken apart and its windows are compared one by one.

Names are 64-bit fingerprints, compared together with the name of the anchor.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grantlake.llm.common import broadcast_if_small, same_document, small_batches, stored

PLACE = np.uint64((1 << 24) - 1)
SLICE = 1 << 23
MOST_BROADCAST = 4_000_000  # rows of one or two numbers
CROWDED = 20_000  # blocks with one anchor whose equal windows one task may compare
PARTS = 8  # tasks that share the windows of an anchor


class Scheme(NamedTuple):
    """``names`` gives the names of all anchor strings and of all windows of a text, by start."""

    window: int
    anchor: int
    names: Callable[[str | None], tuple[np.ndarray, np.ndarray]]


def combine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Names of the strings made of one named string and another."""
    x = a * np.uint64(0x9E3779B97F4A7C15) + b
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(29)
    return x


def names_by_doubling(units: np.ndarray, *lengths: int) -> list[np.ndarray]:
    """Names of all substrings of the given lengths, each made of two names of half the length or more."""
    out, size, names = [], 1, units
    for length in lengths:
        while 2 * size <= length:
            names = combine(names[:-size], names[size:]) if len(names) > size else names[:0]
            size *= 2
        rest = length - size
        out.append(names if not rest else combine(names[:-rest], names[rest:]) if len(names) > rest else names[:0])
    return out


def _smallest_within(values: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def blocks(anchors: np.ndarray, windows: np.ndarray, scheme: Scheme) -> tuple[np.ndarray, ...]:
    """(anchor name, block name, first window, last window) of every block of a text."""
    parts = []
    for base in range(0, len(windows), SLICE):
        own = windows[base:base + SLICE]
        near = anchors[base:base + len(own) + scheme.window - scheme.anchor]
        at = _smallest_within((near & ~PLACE) | np.arange(len(near), dtype=np.uint64), scheme.window - scheme.anchor + 1)
        at = (at & PLACE).astype(np.int64)
        cuts = np.flatnonzero(at[1:] != at[:-1]) + 1
        low, high = np.concatenate(([0], cuts)), np.concatenate((cuts, [len(own)])) - 1
        shape = ((high - low) << 24 | (at[low] - low)).astype(np.uint64)
        parts.append((near[at[low]].view(np.int64), combine(combine(own[low], own[high]), shape).view(np.int64), low + base, high + base))
    return tuple(map(np.concatenate, zip(*parts))) if parts else (np.zeros(0, np.int64),) * 4


def _block_rows(docs: DataFrame, scheme: Scheme) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = [blocks(*scheme.names(t), scheme) for t in batch.column("text").to_pylist()]
            owner = np.repeat(np.arange(len(found)), [len(f[0]) for f in found])
            columns = [np.concatenate(c) for c in zip(*found)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(owner)), batch.column("text_key").take(pa.array(owner)), *map(pa.array, columns)],
                ["doc_id", "text_key", "anchor", "block", "low", "high"],
            )

    return docs.mapInArrow(run, "doc_id long, text_key long, anchor long, block long, low long, high long")


def _window_rows(blocks_of: DataFrame, scheme: Scheme) -> DataFrame:
    """The windows of chosen blocks, from rows with an ``owner``, a text and its ``chosen`` blocks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            rows = []
            for owner, text, chosen in zip(*(batch.column(c).to_pylist() for c in ("owner", "text", "chosen"))):
                names = scheme.names(text)[1].view(np.int64)
                for c in chosen:
                    n = c["high"] - c["low"] + 1
                    rows.append((np.full(n, owner), np.full(n, c["anchor"]), np.full(n, c["block"]), np.arange(n), names[c["low"]:c["high"] + 1]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*rows)] if rows else [pa.array([], pa.int64())] * 5,
                ["owner", "anchor", "block", "step", "window"],
            )

    return blocks_of.mapInArrow(run, "owner long, anchor long, block long, step long, window long")


def _order(doc_id: str = "doc_id") -> Column:
    """Ids in order, missing ones last."""
    return F.coalesce(F.col(doc_id), F.lit((1 << 63) - 1))


def _runs_of(steps: str) -> Column:
    """(low, high) of each run of successive numbers in an ascending array."""
    beside = lambda x, other: F.coalesce(F.abs(x - other) == 1, F.lit(False))
    lows = F.filter(steps, lambda x, i: ~beside(x, F.get(steps, i - 1)))
    highs = F.filter(steps, lambda x, i: ~beside(x, F.get(steps, i + 1)))
    return F.zip_with(lows, highs, lambda low, high: F.struct(low.alias("low"), high.alias("high")))


def _shared_windows(docs: DataFrame, kinds: DataFrame, scheme: Scheme, earlier_only: bool, crowded: bool) -> DataFrame:
    """(anchor, block, step) of the windows of these kinds of block that are repeated in another kind.

    Equal windows meet in one task, unless their anchor is ``crowded``: then
    they are counted first, which combines before the shuffle, and looked up.
    An anchor's windows go to ``PARTS`` tasks, not to all: neighbours that
    travel together have all but the window's name in common and compress well.
    """
    chosen = stored(kinds.select("first.*", "anchor", "block").groupBy("doc_id", "text_key").agg(
        F.collect_list(F.struct("anchor", "block", "low", "high")).alias("chosen")  # at most the text's own blocks
    ))
    some = only_documents(docs, chosen)
    texts = some.alias("a").join(chosen.alias("b"), same_document("a", "b")).select(_order("a.doc_id").alias("owner"), "text", "chosen")
    apart = _window_rows(texts, scheme)
    repeated = "first < owner" if earlier_only else "n > 1"
    if not crowded:
        apart = apart.withColumn("part", F.pmod("window", F.lit(PARTS))).repartition("anchor", "part")
        equal = Window.partitionBy("window", "anchor", "part")
        seen = F.min("owner").over(equal).alias("first") if earlier_only else F.count(F.lit(1)).over(equal).alias("n")
        return apart.select("*", seen).filter(repeated).select("anchor", "block", "step")
    apart = stored(apart)
    seen = F.min("owner").alias("first") if earlier_only else F.count(F.lit(1)).alias("n")
    counts = apart.groupBy("anchor", "window").agg(seen, F.max("owner").alias("last"))
    counts = stored(counts.filter("first < last" if earlier_only else repeated).drop("last"))
    return apart.join(counts, ["anchor", "window"]).filter(repeated).select("anchor", "block", "step")


def repeated_windows(docs: DataFrame, scheme: Scheme, earlier_only: bool = False) -> DataFrame:
    """(doc_id, text_key, runs) of the texts with repeated windows; ``runs`` are (low, high) starts of windows.

    A window counts as repeated if it also starts anywhere else, or, with
    ``earlier_only``, if it starts in a document with a smaller id.  ``docs``
    has doc_id, text_key and text.
    """
    rows = _block_rows(docs, scheme)
    totals = rows.groupBy("anchor").agg(*(
        [F.min(_order()).alias("first"), F.max(_order()).alias("last")] if earlier_only else [F.count(F.lit(1)).alias("n")]
    ))
    shared = stored(totals.filter("first < last" if earlier_only else "n > 1").select("anchor"))
    found = stored(rows.join(broadcast_if_small(shared, MOST_BROADCAST), "anchor"))
    kinds = stored(found.groupBy("anchor", "block").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct(_order().alias("owner"), "doc_id", "text_key", "low", "high")).alias("first")
    ))
    mixed = kinds.join(kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds")).filter("kinds > 1"), "anchor")
    single = _shared_windows(docs, mixed.filter(F.col("kinds") <= CROWDED), scheme, earlier_only, crowded=False)
    crowded = mixed.filter(F.col("kinds") > CROWDED)
    if not crowded.isEmpty():
        single = single.unionByName(_shared_windows(docs, crowded, scheme, earlier_only, crowded=True))
    steps = single.groupBy("anchor", "block").agg(F.sort_array(F.collect_set("step")).alias("steps"))  # at most a block's windows
    steps = steps.select("anchor", "block", _runs_of("steps").alias("steps"))
    known = stored(kinds.select("anchor", "block", "n", F.col("first.owner").alias("from")).join(steps, ["anchor", "block"], "left"))
    whole = (_order() > F.col("from")) if earlier_only else (F.col("n") > 1)
    own = F.transform("steps", lambda s: F.struct((F.col("low") + s.low).alias("low"), (F.col("low") + s.high).alias("high")))
    runs = F.when(whole, F.array(F.struct("low", "high"))).otherwise(own)
    return (
        found.join(known, ["anchor", "block"]).select("doc_id", "text_key", runs.alias("runs")).filter("runs IS NOT NULL")
        .groupBy("doc_id", "text_key").agg(F.flatten(F.collect_list("runs")).alias("runs"))
    )


def only_documents(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """``docs`` without most texts that are not in ``chosen``, if the chosen ids are few enough to send around.

    Saves shuffling texts that a later join drops anyway; it never drops a chosen one.
    """
    ids = chosen.select(F.coalesce("doc_id", F.lit(-1)).alias("id")).distinct()
    if ids.limit(MOST_BROADCAST + 1).count() > MOST_BROADCAST:
        return docs
    return docs.join(F.broadcast(ids), F.coalesce(docs["doc_id"], F.lit(-1)) == ids["id"], "left_semi")


def with_runs(docs: DataFrame, found: DataFrame) -> DataFrame:
    """(doc_id, text, runs) of every row of ``docs``; ``runs`` is NULL for texts not in ``found``."""
    found = stored(found)
    ids = found.select(F.coalesce("doc_id", F.lit(-1)).alias("id")).distinct()
    join = lambda rows: rows.alias("a").join(found.alias("b"), same_document("a", "b"), "left").select("a.doc_id", "a.text", "b.runs")
    if ids.limit(MOST_BROADCAST + 1).count() > MOST_BROADCAST:
        return join(docs)
    untouched = docs.join(F.broadcast(ids), F.coalesce(docs["doc_id"], F.lit(-1)) == ids["id"], "left_anti")
    none = untouched.select("doc_id", "text", F.lit(None).cast(found.schema["runs"].dataType).alias("runs"))
    return none.unionByName(join(only_documents(docs, found)))


def covered(runs: list[dict] | None, window: int, units: int) -> np.ndarray:
    """Which of a text's units lie in one of the windows."""
    edges = np.zeros(units + 1, np.int64)
    if runs:
        np.add.at(edges, [r["low"] for r in runs], 1)
        np.add.at(edges, [r["high"] + window for r in runs], -1)
    return np.cumsum(edges[:-1]) > 0


def spans(mask: np.ndarray) -> list[tuple[int, int]]:
    """(start, end) of the runs of True."""
    edges = np.flatnonzero(np.diff(np.concatenate(([0], mask.view(np.int8), [0]))))
    return list(zip(edges[::2].tolist(), edges[1::2].tolist()))
