"""How the filters of a cleaning chain interact, for every order in which they can run.

Every document is tested by all filters at once.  Documents are then only
counted by which filters they fail, so a part of the corpus becomes a tensor
with one axis of length two (pass, fail) per filter.  What each step of each
order keeps, removes or finds already removed is a contraction of that tensor:
along each axis it takes the passes, the failures or both.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlake.llm.common import small_batches, stored

# Filters by position: a document's ``failed`` has bit i set if it fails FILTERS[i].
FILTERS = "ABCDE"
SYMBOLS = b"#$%&*|"
NO_ID = (1 << 63) - 1

PASS, FAIL, ALL = (1, 0), (0, 1), (1, 1)


def _failed(text: bytes) -> int:
    """Bits of the filters A to D that a text fails."""
    words = text.split()
    letters = len(text) - len(text.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    chars = len(text.decode()) if not text.isascii() else len(text)
    return (
        (len(words) < 50)
        | (100 * len(set(words)) < 65 * len(words)) << 1
        | (100 * letters > 5 * chars) << 2
        | (len(text.translate(None, SYMBOLS)) < len(text)) << 3
    )


def failed_filters(docs: DataFrame) -> DataFrame:
    """(doc_id, part, failed) for every row of ``docs`` (doc_id, text, source).

    A: fewer than 50 words; B: under 65 distinct words in 100; C: over 5
    capitals (A-Z) in 100 characters; D: holds one of ``#$%&*|``; E: the same
    text as a document with a smaller id.  ``part`` is the source.  Missing
    texts and sources are empty; a row without an id comes after all others.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            texts = [t.as_py() for t in batch.column("text").cast(pa.binary())]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"), batch.column("part"), pa.array([_failed(t) for t in texts], pa.int32()),
                    pa.array([hashlib.sha256(t).digest() for t in texts], pa.binary()),
                ],
                ["doc_id", "part", "failed", "digest"],
            )

    texts = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"),
        F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )
    judged = stored(texts.mapInArrow(run, "doc_id long, part string, failed int, digest binary"))
    # Keyed by text and id, so many copies of one text are spread over the tasks.
    first = judged.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    last = len(FILTERS) - 1
    return judged.join(first, ["digest", "doc_id"], "left").select(
        "doc_id", "part", F.when(F.col("first"), F.col("failed")).otherwise(F.col("failed") + (1 << last)).alias("failed")
    )


def _selectors(filters: str) -> tuple[list[tuple[str, int]], dict[str, np.ndarray]]:
    """Every (order, step) and, per question, what each takes along the axis of each filter."""
    steps = [("".join(order), step) for order in permutations(filters) for step in range(1, len(filters) + 1)]
    asked: dict[str, list[list[tuple[int, int]]]] = {"kept": [], "removed": [], "failing": [], "unique_fails": []}
    for order, step in steps:
        own, earlier = order[step - 1], order[:step - 1]
        asked["kept"].append([PASS if f in earlier or f == own else ALL for f in filters])
        asked["removed"].append([FAIL if f == own else PASS if f in earlier else ALL for f in filters])
        asked["failing"].append([FAIL if f == own else ALL for f in filters])
        asked["unique_fails"].append([FAIL if f == own else PASS for f in filters])
    return steps, {k: np.array(v, np.int64) for k, v in asked.items()}


def contract(cells: np.ndarray, takes: np.ndarray) -> np.ndarray:
    """Sums of ``cells`` (parts, then an axis of 2 per filter) that each row of ``takes`` selects."""
    axes = range(1, cells.ndim)
    row = cells.ndim
    operands = [x for axis in axes for x in (takes[:, axis - 1], [row, axis])]
    return np.einsum(cells, [0, *axes], *operands, [0, row], optimize=True)


COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def interactions(judged: DataFrame, filters: str = FILTERS) -> DataFrame:
    """One row per part, order of the filters and step, with :data:`COUNTS`.

    ``judged`` has a row per document: ``part``, ``failed`` (bit i for
    filter i) and the flags ``good`` and ``toxic``.  Everything is counted
    within the part: documents kept after the step, removed by it, failing
    its filter but removed earlier (redundant), failing no other filter
    (unique_fails), good and toxic ones removed by it, and ``shapley``, the
    filter's removals summed over all orders.  A part's counts hold at most
    ``2 ** len(filters)`` cells; no documents give no rows.
    """
    width = 1 << len(filters)
    count = F.count(F.lit(1))
    cells = judged.groupBy("part", "failed").agg(
        F.array(count, F.count_if("good"), F.count_if("toxic")).alias("counts")
    )
    parts = cells.groupBy("part").agg(F.map_from_entries(F.collect_list(F.struct("failed", "counts"))).alias("cells"))
    zeros = F.array(*[F.lit(0).cast("long")] * 3)
    full = F.flatten(F.transform(F.sequence(F.lit(0), F.lit(width - 1)), lambda i: F.coalesce(F.try_element_at("cells", i), zeros)))
    steps, takes = _selectors(filters)
    orders, numbers = pa.array([o for o, _ in steps]), pa.array([s for _, s in steps], pa.int32())
    own = np.array([filters.index(o[s - 1]) for o, s in steps])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                some = batch.slice(at, 64)
                counts = pc.list_flatten(some.column("counts")).to_numpy(zero_copy_only=False).reshape(-1, width, 3)
                # Bit i is filter i, so the last axis of the reshaped tensor is the first filter.
                shape = (len(counts), *[2] * len(filters))
                everyone, good, toxic = [
                    counts[:, :, k].reshape(shape).transpose(0, *range(len(filters), 0, -1)) for k in range(3)
                ]
                found = {k: contract(everyone, t) for k, t in takes.items()}
                found["redundant"] = found.pop("failing") - found["removed"]
                found["good_lost"], found["toxic_lost"] = contract(good, takes["removed"]), contract(toxic, takes["removed"])
                by_filter = np.stack([found["removed"][:, own == f].sum(1) for f in range(len(filters))], 1)
                found["shapley"] = by_filter[:, own]
                parts = some.column("part").take(pa.array(np.repeat(np.arange(len(counts)), len(steps))))
                repeat = pa.array(np.tile(np.arange(len(steps)), len(counts)))
                yield pa.RecordBatch.from_arrays(
                    [parts, orders.take(repeat), numbers.take(repeat), *[pa.array(found[c].ravel()) for c in COUNTS]],
                    ["part", "filter_order", "step", *COUNTS],
                )

    schema = "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in COUNTS)
    return parts.select("part", full.alias("counts")).mapInArrow(run, schema)


def audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """:func:`interactions` of the filters of :func:`failed_filters` over ``docs``.

    ``labels`` (doc_id, quality, toxic) marks good (quality 1) and toxic
    (toxic 1) documents; a repeated label counts if any of its rows has the
    mark, unlabelled documents have neither.
    """
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.bool_or(F.col("quality") == 1).alias("good"), F.bool_or(F.col("toxic") == 1).alias("toxic")
    )
    return interactions(failed_filters(docs).join(marks, "doc_id", "left"))
