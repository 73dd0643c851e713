"""Finding training documents that quote or paraphrase benchmark items.

Seeds are pairs of successive words of an item; in a document one word may
stand between the two.  A passage that aligns with an item well enough shares
a number of pairs with it that follows from the item's length
(:func:`least_shared`).  So

1. every document gives the pairs that may occur in an item, filtered by a
   bitmap of fixed size;
2. each item keeps its rarest pairs, leaving out no more of its most frequent
   ones than half of what a copy must share, and these seeds join documents to items;
3. where enough pairs stand close together, the passage is aligned with the
   item by Smith-Waterman.  Its score alone decides, however many documents
   hold the passage.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grantlake.llm.common import broadcast_if_small, checkpointed, identified, same_document, small_batches, stored, text_key
from grantlake.llm.license_scan import WORD_BYTES
from grantlake.llm.windows import only_documents

MIN_SCORE = 0.5
MATCH, MISMATCH, GAP = 2, -1, -1
FILTER_BITS = 26  # the bitmap of pairs takes 8 MB for a benchmark of any size
MOST_BROADCAST = 2_000_000  # rows of four numbers


def words_of(text: str | None) -> list[bytes]:
    """Lower-case words of letters, digits and non-ASCII characters."""
    return (text or "").encode().translate(WORD_BYTES).split()


def codes_of(text: str | None) -> np.ndarray:
    """A number for each word."""
    words = words_of(text)
    return np.fromiter(map(crc32, words), np.uint64, len(words))


def item_pairs(codes: np.ndarray) -> np.ndarray:
    """The pairs of successive words of an item; a single word is a pair by itself."""
    first = codes << np.uint64(32)
    return first if len(codes) == 1 else first[:-1] | codes[1:]


def document_pairs(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(pair, place) of single words, successive words and words with one between them."""
    first, places = codes << np.uint64(32), np.arange(len(codes))
    return np.concatenate((first, first[:-1] | codes[1:], first[:-2] | codes[2:])), np.concatenate((places, places[:-1], places[:-2]))


def least_shared(n_words: int, min_score: float) -> int:
    """How many of an item's pairs a passage shares at least if it aligns with ``min_score``.

    A changed or missing word takes a match and a penalty from the score and
    breaks two pairs; no other edit breaks as many for its cost.  Items of
    three words or fewer need one whole pair.
    """
    changed = int(MATCH * n_words * (1 - min_score) / (MATCH - MISMATCH) + 1e-9)
    return max(1, n_words - 1 - 2 * changed)


def align(item: np.ndarray, passage: np.ndarray) -> tuple[float, int]:
    """Best local alignment score as a share of a full match, and the passage word it ends at."""
    best, end = 0, 0
    above = np.zeros(len(passage) + 1, np.int64)
    steps = -GAP * np.arange(len(passage) + 1)
    for word in item:
        row = np.zeros_like(above)
        row[1:] = np.maximum(above[:-1] + np.where(passage == word, MATCH, MISMATCH), above[1:] + GAP)
        # A gap along the passage costs the same per word, so one running maximum covers all of them.
        above = np.maximum(np.maximum.accumulate(np.maximum(row, 0) + steps) - steps, 0)
        if (top := int(above.max())) > best:
            best, end = top, int(above.argmax())
    return best / (MATCH * len(item)), end


def passages(places: np.ndarray, least: int, span: int) -> list[tuple[int, int]]:
    """(first, end) of the stretches where ``least`` of the sorted ``places`` lie within ``span`` words."""
    if len(places) < least:
        return []
    starts = places[:len(places) - least + 1]
    starts = starts[places[least - 1:] - starts < span]
    if not len(starts):
        return []
    cuts = np.flatnonzero(np.diff(starts) > span)
    return list(zip(starts[np.concatenate(([0], cuts + 1))].tolist(), (starts[np.concatenate((cuts, [-1]))] + span).tolist()))


def search(text: str | None, items: list[tuple[int, str]], min_score: float = MIN_SCORE) -> list[tuple[int, float, int, int]]:
    """(item_id, score, first word, end word) of the best passage for each item that the text quotes."""
    codes = codes_of(text)
    pairs, places = document_pairs(codes)
    order = np.argsort(pairs, kind="stable")
    pairs, places = pairs[order], places[order]
    found = []
    for item_id, quoted in items:
        item = codes_of(quoted)
        own = np.unique(item_pairs(item))
        ends = zip(np.searchsorted(pairs, own, "left"), np.searchsorted(pairs, own, "right"))
        at = np.unique(np.concatenate([places[a:b] for a, b in ends]))
        span = int(len(item) * (1 + MATCH * (1 - min_score) / -GAP)) + 1
        best = (0.0, 0, 0)
        for start, stop in passages(at, least_shared(len(item), min_score), span):
            low = max(0, start - span)
            score, end = align(item, codes[low:stop + span])
            best = max(best, (score, max(low, low + end - len(item)), low + end))
        if best[0] >= min_score:
            found.append((item_id, *best))
    return found


def _bit(pairs: np.ndarray) -> np.ndarray:
    return (pairs * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - FILTER_BITS)


def _item_seeds(items: DataFrame, min_score: float) -> DataFrame:
    """(item, least, seed, times, bit) of each different pair of each item."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            for item, text in zip(batch.column("item").to_pylist(), batch.column("text").to_pylist()):
                codes = codes_of(text)
                if len(codes):
                    seeds, times = np.unique(item_pairs(codes), return_counts=True)
                    same = lambda x: np.full(len(seeds), x, np.int64)
                    columns = [same(item), same(least_shared(len(codes), min_score)), seeds.view(np.int64), times, _bit(seeds).astype(np.int64)]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["item", "least", "seed", "times", "bit"])

    return items.mapInArrow(run, "item long, least long, seed long, times long, bit long")


def _document_seeds(rows: DataFrame, seeds: DataFrame) -> DataFrame:
    """(doc_id, text_key, seed) of the pairs of each document that pass the bitmap of ``seeds``: all that are seeds, few others."""
    slices = seeds.groupBy(F.bitmap_bucket_number(F.col("bit") + 1).alias("k")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(F.col("bit") + 1)).alias("bits"))
    known = np.zeros(1 << FILTER_BITS - 3, np.uint8)
    for k, bits in slices.collect():  # 2048 slices of 4 KB at most
        known[(k - 1) * len(bits):k * len(bits)] = np.frombuffer(bits, np.uint8)
    bitmap = rows.sparkSession.sparkContext.broadcast(known)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = []
            for text in batch.column("text").to_pylist():
                pairs, _ = document_pairs(codes_of(text))
                bit = _bit(pairs)
                found.append(np.unique(pairs[bitmap.value[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1 == 1]))
            owner = pa.array(np.repeat(np.arange(len(found)), [len(f) for f in found]))
            columns = [batch.column("doc_id").take(owner), batch.column("text_key").take(owner), pa.array(np.concatenate(found).view(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_key", "seed"])

    return rows.mapInArrow(run, "doc_id long, text_key long, seed long")


FOUND = "doc_id long, text_key long, item_id long, score double, first_word long, end_word long"


def contaminated(docs: DataFrame, benchmark: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Each pair of a document and a benchmark item that it quotes.

    Columns: doc_id, text_key (a hash of the text), item_id, score (share of
    a full match, ``min_score`` at least), first_word, end_word (the passage,
    counted in words).  Missing and empty texts on either side match nothing;
    repeated rows give one result; empty tables give none.
    """
    rows = identified(docs)
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")).filter("text IS NOT NULL").distinct()
    items = checkpointed(items.withColumn("item", F.xxhash64("item_id", "text")))
    seeds = checkpointed(_item_seeds(items, min_score))
    held = stored(_document_seeds(rows, seeds))
    holders = held.groupBy("seed").agg(F.count(F.lit(1)).alias("holders"))
    counted = seeds.join(holders, "seed")
    # Most frequent first; one item's pairs at a time.
    frequent = F.sum("times").over(Window.partitionBy("item").orderBy(F.desc("holders"), "seed"))
    spare = F.col("least") - F.greatest(F.floor(F.col("least") / 2), F.lit(1))
    rare = checkpointed(counted.select("item", "seed", "times", (F.col("least") - spare).alias("needed"), (frequent > spare).alias("rare")).filter("rare").drop("rare"))
    pairs = held.join(broadcast_if_small(rare, MOST_BROADCAST), "seed").groupBy("doc_id", "text_key", "item").agg(
        F.sum("times").alias("shared"), F.any_value("needed").alias("needed")
    ).filter("shared >= needed")
    quoted = stored(pairs.join(items.withColumnRenamed("text", "quoted"), "item").groupBy("doc_id", "text_key").agg(
        F.collect_list(F.struct("item_id", "quoted")).alias("items")  # the items that one text may quote
    ))
    texts = only_documents(rows, quoted).alias("a").join(quoted.alias("b"), same_document("a", "b")).select("a.doc_id", "a.text_key", "text", "items")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            out = [
                (doc, key, *hit)
                for doc, key, text, chosen in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text_key", "text", "items")))
                for hit in search(text, [(c["item_id"], c["quoted"]) for c in chosen], min_score)
            ]
            names = [f.split()[0] for f in FOUND.split(", ")]
            kinds = [pa.int64()] * 3 + [pa.float64()] + [pa.int64()] * 2
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out) if out else [[]] * 6, kinds)], names)

    return checkpointed(texts.mapInArrow(run, FOUND).distinct())


def clean_documents(docs: DataFrame, benchmark: DataFrame, **how) -> DataFrame:
    """The rows of ``docs``, all columns, that quote no benchmark item."""
    bad = contaminated(docs, benchmark, **how).select("doc_id", "text_key").distinct()
    rows = docs.select(F.struct("*").alias("row")).select(
        "row", F.col("row.doc_id").cast("long").alias("doc_id"), text_key(F.col("row.text")).alias("text_key")
    )
    return rows.alias("a").join(bad.alias("b"), same_document("a", "b"), "left_anti").select("row.*")

