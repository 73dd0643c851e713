"""Quality rules: text counts, and likeness to trusted text.

Every document's words and word pairs are hashed into buckets.  Bucket counts
over the whole corpus and over the trusted documents give two multinomial
distributions; a document's score is its log-likelihood ratio between them
per n-gram.  The threshold follows from the trusted documents: three standard
deviations below their mean score, each scored as if its own n-grams had not
been counted, as any other document is.  A few assumed documents with a usual
spread are added to them, which matter while there are few trusted ones.  All of it is built-in column
expressions: the counts combine before their shuffle, and only a few numbers
per bucket are gathered.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantlake.llm.common import SPACE, broadcast_if_small

BUCKETS = 32_768
DEVIATIONS = 3
# Documents added to the trusted ones for the threshold: they draw the mean score to 0 and the spread to a usual one.
ASSUMED = 3
ASSUMED_SPREAD = 0.033
WINDOW = 8
MOST_BROADCAST_IDS = 2_000_000


def words_of(text: Column) -> Column:
    """The words of a text (none for a missing one)."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def _with_hashes(docs: DataFrame, *keep: str) -> DataFrame:
    """doc_id, text, the columns to keep, and a hash for each word and each word pair, in order.

    The last word has no follower; its pair is the word alone.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), *keep)
    rows = rows.withColumn("hashes", F.transform(words_of(F.col("text")), lambda w: F.xxhash64(w)))
    return rows.withColumn("pairs", _joined_with("hashes", 1))


def _joined_with(name: str, ahead: int) -> Column:
    """Hashes of each element together with the one ``ahead`` of it."""
    return F.transform(name, lambda h, i: F.xxhash64(h, F.get(name, i + ahead)))


def _bucket(ngram: Column, buckets: int) -> Column:
    return F.pmod(ngram, F.lit(buckets)).cast("int")


def _trusted_ids(trusted: DataFrame) -> DataFrame:
    ids = trusted.select(F.col("doc_id").cast("long").alias("doc_id"), F.lit(1).alias("good")).filter("doc_id IS NOT NULL").distinct()
    return broadcast_if_small(ids, MOST_BROADCAST_IDS)


def bucket_weights(docs: DataFrame, ids: DataFrame, buckets: int = BUCKETS) -> tuple[list[float], list[float]]:
    """log(p_trusted / p_corpus) of every bucket, and the same with one trusted n-gram less in each.

    The trusted counts are smoothed towards the corpus, so that a small
    trusted set does not speak against what it happens not to contain.

    ``ids`` holds the ``doc_id`` of trusted documents, with ``good`` = 1.  With
    none of them in ``docs`` all weights are zero.
    """
    rows = _with_hashes(docs.select("doc_id", "text").join(ids, "doc_id", "left"), "good")
    counted = (
        rows.select(F.coalesce("good", F.lit(0)).alias("good"), F.explode_outer(F.concat("hashes", "pairs")).alias("ngram"))
        .filter("ngram IS NOT NULL").groupBy(_bucket(F.col("ngram"), buckets).alias("bucket")).agg(F.count(F.lit(1)).alias("n"), F.sum("good").alias("good"))
        .collect()  # one row per bucket
    )
    total, good = sum(r.n for r in counted) + buckets, sum(r.good for r in counted)
    if not good:
        return [0.0] * buckets, [0.0] * buckets
    weights = [math.log(buckets / (good + buckets))] * buckets
    without = list(weights)
    for r in counted:
        usual = (r.n + 1) / total
        for out, n in ((weights, r.good), (without, max(r.good - 1, 0))):
            out[r.bucket] = math.log((n + buckets * usual) / (good + buckets) / usual)
    return weights, without


def _score(ngrams: str, weights: list[float]) -> Column:
    """Mean weight of the n-grams, 0 without any."""
    values = F.split(F.lit(",".join(map(repr, weights))), ",").cast("array<double>")
    total = F.aggregate(ngrams, F.lit(0.0), lambda a, b: a + F.get(values, _bucket(b, len(weights))))
    return F.coalesce(F.try_divide(total, F.size(ngrams)), F.lit(0.0))


def trusted_threshold(docs: DataFrame, ids: DataFrame, without: list[float], min_words: int) -> float:
    """The score that trusted documents of ``min_words`` words or more hardly ever fall below."""
    rows = _with_hashes(docs.select("doc_id", "text").join(ids, "doc_id")).filter(F.size("hashes") >= min_words)
    score = rows.select(F.concat("hashes", "pairs").alias("ngrams")).select(_score("ngrams", without).alias("score"))
    found = score.agg(F.count("score").alias("n"), F.sum("score").alias("total"), F.sum(F.col("score") ** 2).alias("squares")).first()
    mean = (found.total or 0.0) / max(found.n, 1)
    squares = (found.squares or 0.0) - found.n * mean ** 2  # about their own mean
    n = found.n + ASSUMED
    return round(mean * found.n / n - DEVIATIONS * math.sqrt(max(squares, 0.0) / n + ASSUMED * ASSUMED_SPREAD ** 2 / n), 6)


def _repeated_places(ordered: str) -> Column:
    """Starts of the windows found twice or more, ascending, from (h, i) structs sorted by hash."""
    same = lambda x, at: F.coalesce(F.get(ordered, at).h == x.h, F.lit(False))
    twice = F.filter(ordered, lambda x, i: same(x, i + 1) | same(x, i - 1))
    return F.array_sort(F.transform(twice, lambda x: x.i))


def judge(
    docs: DataFrame, trusted: DataFrame, threshold: float | None = None, min_words: int = 20, max_repeated_percent: int = 30,
    buckets: int = BUCKETS,
) -> DataFrame:
    """Counts, score and verdict for every row of ``docs`` (doc_id, text).

    Columns: doc_id, n_words, word_chars (characters in words), n_symbols
    (``#*$%&|<>``), n_dup_lines (lines with a word that equal an earlier
    line), n_repeat_words (words in windows of eight found twice or more),
    base_failed (too few words or too many repeated ones), score, kept.

    ``trusted`` holds the ``doc_id`` of trusted documents (repeats and NULLs
    are ignored); without a ``threshold`` it follows from their scores.
    A missing text counts as empty: all counts zero, base_failed, not kept.
    Repeated rows are judged alike; an empty table gives an empty result.
    """
    ids = _trusted_ids(trusted)
    weights, without = bucket_weights(docs, ids, buckets)
    if threshold is None:
        threshold = trusted_threshold(docs, ids, without, min_words)
    length = lambda c: F.length(c).cast("long")
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    rows = (
        _with_hashes(docs)
        .withColumn("fours", _joined_with("pairs", 2))
        .withColumn("eights", _joined_with("fours", 4))
        .select(
            "doc_id", F.size("hashes").cast("long").alias("n_words"), lines.alias("lines"),
            length(F.translate("text", " \t\n\x0b\x0c\r", "")).alias("word_chars"),
            (length("text") - length(F.translate("text", "#*$%&|<>", ""))).alias("n_symbols"),
            F.slice("eights", 1, F.greatest(F.size("eights") - WINDOW + 1, F.lit(0))).alias("windows"),
            F.concat("hashes", "pairs").alias("ngrams"),
        )
        .withColumn("ordered", F.when(
            F.size(F.array_distinct("windows")) < F.size("windows"),
            F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
        ))
        .withColumn("places", _repeated_places("ordered"))
    )
    covered = F.aggregate(
        F.transform("places", lambda p, i: F.least(F.coalesce(F.get("places", i + 1) - p, F.lit(WINDOW)), F.lit(WINDOW))),
        F.lit(0), lambda a, x: a + x,
    )
    out = rows.select(
        "doc_id", "n_words", "word_chars", "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        _score("ngrams", weights).alias("score"),
    )
    # A generated row keeps filters on the result from being worked into the expressions above.
    out = out.select(F.inline(F.array(F.struct(*out.columns))))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words"))
    return out.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & (F.col("score") >= threshold))
