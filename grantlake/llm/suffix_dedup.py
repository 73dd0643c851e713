"""Removing byte strings that occur more than once in a corpus.

This is prefix doubling over the corpus's suffixes: a place's rank for length
2n is the pair of ranks for length n at the place and n further on, and places
whose rank is unique drop out.  Ranks are content fingerprints, so ranks of
places in one text need no exchange; Spark groups places by rank at half
of the threshold, drops the unique ones, and groups the pairs that reach the
threshold.  Which places stand for their neighbours is explained in
:mod:`grantlake.llm.windows`.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from grantlake.llm.common import identified, small_batches
from grantlake.llm.windows import Scheme, combine, covered, names_by_doubling, repeated_windows, spans, with_runs

LENGTH = 200
BYTE_NAMES = combine(np.arange(256, dtype=np.uint64) + np.uint64(1), np.uint64(17) * np.ones(256, np.uint64))


def byte_scheme(length: int = LENGTH) -> Scheme:
    anchor = max(1, length // 2)

    def names(text: str | None) -> tuple[np.ndarray, np.ndarray]:
        units = BYTE_NAMES[np.frombuffer((text or "").encode(), np.uint8)]
        return tuple(names_by_doubling(units, anchor, length))

    return Scheme(length, anchor, names)


def remove_repeated_strings(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Every row of ``docs`` without the bytes that any repeated string of ``length`` bytes covers.

    Columns: doc_id, n_bytes, spans (start and end of each removed run) and
    kept (the remaining bytes, joined).  A string is repeated if it also
    starts anywhere else, in the same text or another; overlaps count, and
    strings are judged on the texts as given.  Texts that occur twice lose all
    their bytes if they are long enough, repeated rows too.  A missing text is
    empty.  An empty table gives an empty result.
    """
    rows = identified(docs)
    found = repeated_windows(rows, byte_scheme(length))
    joined = with_runs(rows, found)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            out = []
            for text, runs in zip(batch.column("text").to_pylist(), batch.column("runs").to_pylist()):
                data = (text or "").encode()
                removed = spans(covered(runs, length, len(data))) if runs else []
                ends = [0, *(x for span in removed for x in span), len(data)]
                kept = b"".join(data[a:b] for a, b in zip(ends[::2], ends[1::2]))
                out.append((len(data), [{"start": a, "end": b} for a, b in removed], kept))
            span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            columns = [pa.array(c, t) for c, t in zip(zip(*out), [pa.int64(), span, pa.binary()])]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_bytes", "spans", "kept"])

    return joined.mapInArrow(run, "doc_id long, n_bytes long, spans array<struct<start:long,end:long>>, kept binary")
