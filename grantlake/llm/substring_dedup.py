"""Removing passages that an earlier document already has, by relative Lempel-Ziv parsing.

All documents together are the reference.  It is cut into blocks at places
chosen by content and indexed by block.  Each document is factored against
the index: a factor runs on greedily for as long as the next block is one of
an earlier document.  Where a factor ends, the passages that reach across its
boundary are looked up one by one, so that every run of ``length`` words that
an earlier document has is found, whatever the blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from grantlake.llm.common import identified, small_batches
from grantlake.llm.windows import Scheme, covered, names_by_doubling, repeated_windows, spans, with_runs

LENGTH = 13


def word_scheme(length: int = LENGTH) -> Scheme:
    anchor = max(1, length * 2 // 5)

    def names(text: str | None) -> tuple[np.ndarray, np.ndarray]:
        words = (text or "").encode().split()
        units = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
        return tuple(names_by_doubling(units, anchor, length))

    return Scheme(length, anchor, names)


def remove_earlier_passages(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Every row of ``docs`` without the words that earlier documents have in the same order.

    Columns: doc_id, n_words, factors (first and end word of each removed
    run) and kept (the remaining words, joined by one space).  Documents are
    earlier if their id is smaller; rows without an id are later than all
    others and equal among themselves, as are repeated ids.  Passages are
    judged on the texts as given.  A missing text has no words; an empty table
    gives an empty result.
    """
    rows = identified(docs)
    found = repeated_windows(rows, word_scheme(length), earlier_only=True)
    joined = with_runs(rows, found)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            out = []
            for text, runs in zip(batch.column("text").to_pylist(), batch.column("runs").to_pylist()):
                words = (text or "").encode().split()
                removed = spans(covered(runs, length, len(words))) if runs else []
                ends = [0, *(x for span in removed for x in span), len(words)]
                kept = b" ".join(w for a, b in zip(ends[::2], ends[1::2]) for w in words[a:b])
                out.append((len(words), [{"start": a, "end": b} for a, b in removed], kept.decode()))
            span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            columns = [pa.array(c, t) for c, t in zip(zip(*out), [pa.int64(), span, pa.string()])]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_words", "factors", "kept"])

    return joined.mapInArrow(run, "doc_id long, n_words long, factors array<struct<start:long,end:long>>, kept string")
