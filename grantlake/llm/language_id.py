"""Language identification with a byte convolutional network.

The network reads UTF-8 bytes.  Filters of several widths slide over a window
of fixed length, each filter keeps its largest response in the window (max
pooling), and a softmax layer turns those into language probabilities.  It is
trained in numpy on a bounded sample of labelled texts.  A text is cut into
windows from beginning to end, all of them are scored in batches, and their
log-probabilities are averaged by length.

A filter over one-hot bytes is a sum of table rows, one table per position,
so scoring looks up two bytes at a time in tables built once per worker.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantlake.llm.common import small_batches, text_key

WINDOW = 192
WIDTHS = (2, 3, 4)
FILTERS_PER_WIDTH = 12
SAMPLE_PER_LANGUAGE = 1500
UNKNOWN = "und"
LEAST_SCORE = 0.3  # among four languages a guess has 0.25; held-out texts of one word reach 0.38 and more


class Network(NamedTuple):
    """``filters``: position, byte, filter; ``dense`` and ``bias``: to the languages."""

    languages: tuple[str, ...]
    filters: np.ndarray
    offset: np.ndarray
    dense: np.ndarray
    bias: np.ndarray


def windows_of(text: bytes, size: int = WINDOW) -> np.ndarray:
    """The whole text as rows of ``size`` bytes, the last one padded with zeros."""
    rows = max(1, -(-len(text) // size))
    out = np.zeros((rows, size), np.uint8)
    out.reshape(-1)[: len(text)] = np.frombuffer(text, np.uint8)
    return out


def _pairs(net: Network) -> list[np.ndarray]:
    """Tables of filter responses to two bytes at a time."""
    f = net.filters
    return [(f[k][:, None, :] + f[k + 1][None, :, :]).reshape(65536, -1) for k in range(0, len(f), 2)]


def predict(net: Network, texts: Sequence[str | None], tables: list[np.ndarray] | None = None, block: int = 64) -> list[tuple[str, float]]:
    """(language, probability) of each text."""
    tables = tables or _pairs(net)
    encoded = [(t or "").encode() for t in texts]
    rows = [windows_of(t) for t in encoded]
    owner = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    rows = np.concatenate(rows)
    used = (rows != 0).sum(1).astype(np.float32)
    scores = np.empty((len(rows), len(net.languages)), np.float32)
    for at in range(0, len(rows), block):
        top = _responses(tables, rows[at:at + block]).max(1)
        scores[at:at + block] = _log_softmax(np.maximum(top + net.offset, 0) @ net.dense + net.bias)
    total = np.zeros((len(encoded), len(net.languages)))
    np.add.at(total, owner, scores * used[:, None])
    length = np.zeros(len(encoded))
    np.add.at(length, owner, used)
    mean = _log_softmax(total / np.maximum(length, 1)[:, None])
    best = mean.argmax(1)
    return [(net.languages[b], float(np.exp(m[b]))) for b, m in zip(best, mean)]


def _responses(tables: list[np.ndarray], rows: np.ndarray) -> np.ndarray:
    """Response of every filter at every place of every window."""
    wide = np.pad(rows, ((0, 0), (0, 2 * len(tables) - 1))).astype(np.int32)
    two = wide[:, :-1] * 256 + wide[:, 1:]
    n = rows.shape[1]
    out = tables[0].take(two[:, :n], axis=0)
    for k, table in enumerate(tables[1:], 1):
        out += table.take(two[:, 2 * k:2 * k + n], axis=0)
    return out


def _log_softmax(x: np.ndarray) -> np.ndarray:
    x = x - x.max(1, keepdims=True)
    return x - np.log(np.exp(x).sum(1, keepdims=True))


def train(samples: Sequence[tuple[str, str]], epochs: int = 6, batch: int = 128, rate: float = 0.01, seed: int = 7) -> Network:
    """A network fitted to (text, language) pairs; texts are cut into windows.

    Without pairs it knows no language.
    """
    languages = tuple(sorted({lang for _, lang in samples}))
    if not languages:
        none = np.zeros((0, 0), np.float32)
        return Network((), none, none, none, none)
    pieces = [(row, languages.index(lang)) for text, lang in samples for row in windows_of(text.encode())]
    rows, labels = np.stack([p for p, _ in pieces]), np.array([k for _, k in pieces])
    weight = (len(labels) / len(languages) / np.bincount(labels, minlength=len(languages)))[labels]
    rng = np.random.default_rng(seed)
    depth, n_filters = -(-max(WIDTHS) // 2) * 2, FILTERS_PER_WIDTH * len(WIDTHS)
    mask = np.zeros((depth, 1, n_filters), np.float32)
    for k, width in enumerate(WIDTHS):
        mask[:width, :, k * FILTERS_PER_WIDTH:(k + 1) * FILTERS_PER_WIDTH] = 1
    params = [
        (rng.normal(0, 0.3, (depth, 256, n_filters)) * mask).astype(np.float32), np.zeros(n_filters, np.float32),
        rng.normal(0, 0.1, (n_filters, len(languages))).astype(np.float32), np.zeros(len(languages), np.float32),
    ]
    means, squares, step = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params], 0
    for _ in range(epochs):
        for at in np.array_split(rng.permutation(len(rows)), -(-len(rows) // batch)):
            x, step = rows[at], step + 1
            response = _responses(_pairs(Network(languages, *params)), x)
            where = response.argmax(1)
            top = np.take_along_axis(response, where[:, None], 1)[:, 0] + params[1]
            pooled = np.maximum(top, 0)
            error = np.exp(_log_softmax(pooled @ params[2] + params[3]))
            error[np.arange(len(at)), labels[at]] -= 1
            error *= (weight[at] / len(at))[:, None].astype(np.float32)
            back = (error @ params[2].T) * (top > 0)
            filters = np.zeros_like(params[0])
            wide = np.pad(x, ((0, 0), (0, depth)))
            for k in range(depth):
                seen = np.take_along_axis(wide, where + k, 1)
                np.add.at(filters[k], (seen, np.arange(n_filters)[None, :]), back)
            grads = [filters * mask, back.sum(0), pooled.T @ error, error.sum(0)]
            for p, g, m, v in zip(params, grads, means, squares):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                p -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-6)
    return Network(languages, *params)


def training_sample(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE, most_chars: int = 4 * WINDOW) -> list[tuple[str, str]]:
    """About ``per_language`` (text piece, lang) pairs of each language, at most that many in all languages together.

    Rows are chosen by a hash of their id, so that the sample does not depend
    on the partitioning; of a long text a piece of ``most_chars`` characters
    from a place chosen by the same hash is taken.
    """
    rows = labelled.filter("lang IS NOT NULL AND text IS NOT NULL").filter(F.col("text").rlike(r"\p{L}"))
    sizes = rows.groupBy("lang").count()  # one row per language, as many as the network has outputs
    draw = F.pmod(F.xxhash64("doc_id", F.lit("draw")), F.lit(1 << 30)) / F.lit(1 << 30)
    place = (F.pmod(F.xxhash64("doc_id", F.lit("place")), F.greatest(F.length("text") - most_chars, F.lit(1))) + 1).cast("int")
    languages = sizes.count()
    chosen = (
        rows.join(F.broadcast(sizes), "lang").filter(draw < per_language / F.col("count"))
        .select("lang", F.substring("text", place, F.lit(most_chars)).alias("piece"), draw.alias("draw"), "doc_id")
        .orderBy("draw", "doc_id").limit(per_language * languages)
    )
    return [(r.piece, r.lang) for r in chosen.collect()]


def identify(docs: DataFrame, net: Network) -> DataFrame:
    """(doc_id, lang_pred, score) for every row of ``docs`` (doc_id, text).

    A text that is missing or has no letters is ``und`` with score 0, and so is
    every text if the network has learned no language.  Repeated
    rows stay, an empty table gives an empty result, other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = _pairs(net)
        for batch in small_batches(batches):
            known = batch.column("lettered").to_pylist()
            found = predict(net, batch.column("text").to_pylist(), tables)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"),
                pa.array([lang if k else UNKNOWN for (lang, _), k in zip(found, known)]),
                pa.array([p if k else 0.0 for (_, p), k in zip(found, known)], pa.float64()),
            ], ["doc_id", "lang_pred", "score"])

    text = F.col("text").cast("string")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), has_letters(text).alias("lettered"))
    if not net.languages:
        return rows.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    return rows.mapInArrow(run, "doc_id long, lang_pred string, score double")


def with_known_language(docs: DataFrame, net: Network, least: float = LEAST_SCORE) -> DataFrame:
    """The rows of ``docs``, all columns, whose language is known with at least that probability.

    The default rejects texts that point about equally to several languages.
    A network that has learned no language rejects only texts without letters.
    """
    if not net.languages:
        return docs.filter(has_letters(F.col("text").cast("string")))
    key = text_key(F.col("text").cast("string"))
    found = identify(docs.select(key.alias("doc_id"), "text"), net)
    lost = found.filter((F.col("lang_pred") == UNKNOWN) | (F.col("score") < least)).select(F.col("doc_id").alias("key")).distinct()
    rows = docs.select(F.struct("*").alias("row"), key.alias("key"))
    return rows.join(lost, "key", "left_anti").select("row.*")


def has_letters(text: Column) -> Column:
    """Whether a text has a letter of any script."""
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
