"""Removing passages of lines that an earlier document already has.

A document whose whole text an earlier one has loses all its lines.  The
others are paired with earlier documents they overlap: a rare line pairs all
documents that hold it, a frequent one pairs each with the first that holds
it, and so does each pair of successive lines, so that a document meets the
first one with the same passage; pairs grow as the lines do.  Each pair is aligned on all lines of both
documents as in a patience diff: lines that occur once on both sides, in the
longest order common to both, are anchors; what lies between them is aligned
in the same way, and by longest common subsequence where no line is unique.
The aligned lines are deleted from the later document.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantlake.llm.common import checkpointed, same_document, text_key

RARE = 20
TABLE_BITS = 1 << 28  # 32 MB


def lines_of(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def patience(matches: list[tuple[int, int]]) -> set[int]:
    """Places in the later document of the longest run of matches in an order common to both.

    ``matches`` holds (place, place in the earlier document) of lines that
    occur once in each.
    """
    unique = sorted(matches)
    tails: list[int] = []
    ends: list[int] = []
    back: list[int] = []
    for i, (_, b) in enumerate(unique):
        k = bisect_left(tails, b)
        back.append(ends[k - 1] if k else -1)
        tails[k:k + 1], ends[k:k + 1] = [b], [i]
    found, at = set(), ends[-1] if ends else -1
    while at >= 0:
        found.add(unique[at][0])
        at = back[at]
    return found


def _growth(ours: list[int], theirs: list[int]) -> Iterator[int]:
    """The table of longest common subsequences, one integer for each line of ``ours``.

    A zero bit says that the subsequence grows by one at that place of ``theirs``.
    """
    places: dict[int, int] = defaultdict(int)
    for j, line in enumerate(theirs):
        places[line] |= 1 << j
    row = full = (1 << len(theirs)) - 1
    for line in ours:
        same = row & places.get(line, 0)
        row = ((row + same) | (row - same)) & full
        yield row


def _lengths(ours: list[int], theirs: list[int]) -> list[int]:
    """Length of the longest common subsequence of ``ours`` and each beginning of ``theirs``."""
    last = 0
    for last in _growth(ours, theirs):
        pass
    bits = f"{last:0{len(theirs)}b}"[::-1]
    return list(accumulate((bit == "0" for bit in bits), initial=0))


def common_subsequence(ours: list[int], theirs: list[int], most_bits: int = TABLE_BITS) -> list[int]:
    """Places in ``ours`` of a longest common subsequence.

    Where the table would take more than ``most_bits`` bits, ``ours`` is
    halved and ``theirs`` cut where the two halves have most in common.
    """
    found: list[int] = []
    parts = [(0, len(ours), 0, len(theirs))]
    while parts:
        a, a_end, b, b_end = parts.pop()
        if a == a_end or b == b_end:
            continue
        if a_end - a > 1 and (a_end - a) * (b_end - b) > most_bits:
            half = (a + a_end) // 2
            before = _lengths(ours[a:half], theirs[b:b_end])
            after = _lengths(ours[half:a_end][::-1], theirs[b:b_end][::-1])[::-1]
            cut = b + max(range(len(before)), key=lambda j: before[j] + after[j])
            parts += [(a, half, b, cut), (half, a_end, cut, b_end)]
            continue
        rows = [(1 << (b_end - b)) - 1, *_growth(ours[a:a_end], theirs[b:b_end])]
        i, j = a_end - a, b_end - b
        while i and j:
            if rows[i] >> (j - 1) & 1:
                j -= 1
                continue
            i -= 1
            if rows[i] >> (j - 1) & 1:
                found.append(a + i)
                j -= 1
    return found


def aligned(ours: list[int], theirs: list[int]) -> list[int]:
    """Places in ``ours`` of the lines aligned with ``theirs``, ascending."""
    common = set(ours) & set(theirs)
    kept = [i for i, line in enumerate(ours) if line in common]
    ours, theirs = [ours[i] for i in kept], [line for line in theirs if line in common]
    found: list[int] = []
    parts = [(0, len(ours), 0, len(theirs))]
    while parts:
        a, a_end, b, b_end = parts.pop()
        while a < a_end and b < b_end and ours[a] == theirs[b]:
            found.append(a)
            a, b = a + 1, b + 1
        while a < a_end and b < b_end and ours[a_end - 1] == theirs[b_end - 1]:
            a_end, b_end = a_end - 1, b_end - 1
            found.append(a_end)
        if a == a_end or b == b_end:
            continue
        n, m = Counter(ours[a:a_end]), Counter(theirs[b:b_end])
        there = {theirs[j]: j for j in range(b, b_end)}
        unique = {i: there[ours[i]] for i in range(a, a_end) if n[ours[i]] == 1 == m[ours[i]]}
        if not unique:
            found += [a + i for i in common_subsequence(ours[a:a_end], theirs[b:b_end])]
            continue
        for i in sorted(patience(list(unique.items()))):
            found.append(i)
            parts.append((a, i, b, unique[i]))
            a, b = i + 1, unique[i] + 1
        parts.append((a, a_end, b, b_end))
    return sorted(kept[i] for i in found)


def _pairs(linked: DataFrame, shared: DataFrame, rare: int) -> DataFrame:
    """(text_key, partner) of each text and the earlier ones to align it with.

    ``linked`` has a row for each line that several texts hold, ``shared`` all of these lines of a text in order.
    """
    holders = linked.filter("new")
    few = holders.filter(F.col("n") <= rare).groupBy("line").agg(F.sort_array(F.collect_list("doc")).alias("docs"))
    few = few.select("docs", F.posexplode("docs").alias("i", "doc")).select(
        F.col("doc.text_key").alias("text_key"), F.explode(F.slice("docs", F.lit(1), F.col("i"))).alias("partner")
    ).select("text_key", F.col("partner.text_key").alias("partner"))
    many = holders.filter(F.col("n") > rare).select(F.col("doc.text_key").alias("text_key"), F.col("first.text_key").alias("partner"))
    after = F.transform("lines", lambda line, i: F.xxhash64(line, F.get("lines", i + 1)))
    doc = F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "text_key")
    twos = shared.filter(F.size("lines") > 1).select(
        "text_key", doc.alias("doc"), F.explode(F.array_distinct(F.slice(after, F.lit(1), F.size("lines") - 1))).alias("two")
    )
    # Stored, so that a passage held by very many documents can be split in the join.
    first = checkpointed(twos.groupBy("two").agg(F.min("doc").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1").select("two", "first"))
    passages = twos.join(first, "two").select("text_key", F.col("first.text_key").alias("partner"))
    return few.unionByName(many).unionByName(passages).filter("text_key != partner").distinct()


def repeated_lines(docs: DataFrame, rare: int = RARE) -> DataFrame:
    """(doc_id, text_key, removed) of the documents that lose lines; ``removed`` holds their places from 0."""
    text = F.col("text").cast("string")
    lines = F.transform(lines_of(text), lambda x, i: F.when(
        x.rlike(r"[^\x20\x09-\x0D]"), F.struct(F.xxhash64(x).alias("line"), i.alias("place"))
    ))
    rows = checkpointed(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_key(text).alias("text_key"),
        F.array_sort(F.filter(lines, lambda x: x.isNotNull())).alias("lines"),
    ).filter(F.size("lines") > 0))
    # Rows without an id come last, so a known document is never cut in favour of them.
    where = F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "text_key")
    # Stored, so that a text or line held by very many documents can be split in the joins.
    texts = checkpointed(rows.groupBy("text_key").agg(F.min(where).alias("doc"), F.count(F.lit(1)).alias("n"), F.any_value("lines").alias("lines")))
    copies = rows.join(texts.filter("n > 1").select("text_key", "doc"), "text_key").filter(
        ~F.col("doc.doc_id").eqNullSafe(F.col("doc_id"))
    ).select("doc_id", "text_key", F.col("lines.place").alias("removed"))

    new = lambda x, i: F.coalesce(F.get("lines", i - 1).line != x.line, F.lit(True))
    held = texts.select("doc", F.inline(F.transform("lines", lambda x, i: F.struct(x.line.alias("line"), x.place.alias("place"), new(x, i).alias("new")))))
    first = checkpointed(held.groupBy("line").agg(F.count_if("new").alias("n"), F.min("doc").alias("first")).filter("n > 1"))
    linked = checkpointed(held.join(first, "line"))
    shared = linked.groupBy("doc").agg(F.sort_array(F.collect_list(F.struct("place", "line"))).alias("lines"))  # at most the text's own lines
    shared = checkpointed(shared.select("doc.doc_id", "doc.text_key", F.col("lines.place").alias("places"), F.col("lines.line").alias("lines")))
    pairs = _pairs(linked, shared, rare).join(shared, "text_key").join(
        shared.select(F.col("text_key").alias("partner"), F.col("lines").alias("theirs")), "partner"
    ).select("doc_id", "text_key", "places", "lines", "theirs")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed = []
            for row in zip(*(batch.column(c) for c in ("places", "lines", "theirs"))):  # one pair at a time in memory
                places, ours, theirs = (x.as_py() for x in row)
                removed.append([places[i] for i in aligned(ours, theirs)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), pa.array(removed, pa.list_(pa.int32()))],
                ["doc_id", "text_key", "removed"],
            )

    found = pairs.mapInArrow(run, "doc_id long, text_key long, removed array<int>")
    found = found.select("doc_id", "text_key", F.explode("removed").alias("place")).groupBy("doc_id", "text_key")
    return found.agg(F.collect_set("place").alias("removed")).unionByName(copies.distinct())


def remove_repeated_lines(docs: DataFrame, rare: int = RARE) -> DataFrame:
    """``docs`` as struct ``row``, with the remaining ``text``, ``n_lines`` and ``n_removed``.

    A missing text stays missing and an empty one empty; both have no lines to
    lose.  Of rows with the same text the one with the smallest id keeps its
    lines; exact repeats of that very row (same id and text) keep theirs too.
    Rows without an id count as later than all others.
    """
    removed = repeated_lines(docs, rare).select("doc_id", "text_key", "removed")
    rows = docs.select(F.struct("*").alias("row")).select(
        "row", F.col("row.doc_id").cast("long").alias("doc_id"), text_key(F.col("row.text").cast("string")).alias("text_key")
    )
    joined = rows.alias("a").join(removed.alias("b"), same_document("a", "b"), "left").select("row", "removed")
    lines = lines_of(F.col("row.text"))
    left = F.array_join(F.filter(lines, lambda x, i: ~F.array_contains("removed", i)), "\n")
    return joined.select(
        "row", F.when(F.col("removed").isNull(), F.col("row.text")).otherwise(left).alias("text"),
        F.when(F.col("row.text").isNull(), 0).otherwise(F.size(lines)).alias("n_lines"),
        F.coalesce(F.size("removed"), F.lit(0)).alias("n_removed"),
    )
