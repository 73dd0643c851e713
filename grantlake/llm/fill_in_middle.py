"""Fill-in-the-middle training texts: a text is cut in three and its parts are reordered.

Each text is cut at two boundaries between units (characters, words or
lines) drawn from a hash of its id, so a rerun gives the same cuts.  The
UTF-8 bytes of a batch of texts are sorted into character classes and kept in
a wavelet matrix: sums of its rank queries tell how many units and characters
lie in any stretch, and bisection on them finds the bytes where the cuts fall.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantlake.llm.common import identified, small_batches
from grantlake.llm.wavelet import WaveletMatrix

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

# Character classes of UTF-8 bytes.
INSIDE, SPACE, LINE_START, LINE_AND_WORD_START, WORD_START, WORD = range(6)
CHARACTER_STARTS = (SPACE, LINE_START, LINE_AND_WORD_START, WORD_START, WORD)
UNITS = {
    "character": CHARACTER_STARTS,
    "word": (WORD_START, LINE_AND_WORD_START),
    "line": (LINE_START, LINE_AND_WORD_START),
}


def character_classes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The class of each byte; ``starts`` are the places where texts begin."""
    space = (data == 32) | ((data >= 9) & (data <= 13))
    text_start = np.zeros(len(data), bool)
    text_start[starts[starts < len(data)]] = True
    line = text_start.copy()
    line[1:] |= data[:-1] == 10
    word = ~space
    word[1:] &= space[:-1] | text_start[1:]
    classes = np.where(space, SPACE, WORD).astype(np.uint8)
    classes[word] = WORD_START
    classes[line] = LINE_START
    classes[line & word] = LINE_AND_WORD_START
    classes[(data & 0xC0) == 0x80] = INSIDE
    return classes


def _cuts(batch: pa.RecordBatch, unit: str) -> dict[str, np.ndarray]:
    """Units and characters of each text, and where its two cuts fall in bytes and characters."""
    text = batch.column("text")
    offsets = np.frombuffer(text.buffers()[1], np.int32, len(text) + 1, text.offset * 4).astype(np.int64)
    data = np.frombuffer(text.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    first, last = offsets[:-1] - offsets[0], offsets[1:] - offsets[0]
    matrix = WaveletMatrix(character_classes(data, first[first < last]), 3)
    count = lambda symbols, a, b: matrix.ranks(symbols, b) - matrix.ranks(symbols, a)
    # White space before the first word belongs to the first unit.
    units = np.maximum(count(UNITS[unit], first, last), first < last)
    draws = [batch.column(c).to_numpy() % (units + 1) for c in ("draw_1", "draw_2")]
    out = {"n": units, "n_chars": count(CHARACTER_STARTS, first, last)}
    before = matrix.ranks(UNITS[unit], first)
    for name, k in (("prefix", np.minimum(*draws)), ("middle", np.maximum(*draws))):
        at = matrix.select(UNITS[unit], before + k, first, last)
        at = np.where(k == 0, first, np.where(k == units, last, at))
        out[f"{name}_end"] = at - first
        out[f"{name}_end_chars"] = count(CHARACTER_STARTS, first, at)
    return out


def _reordered(text: bytes, form: str, a: int, b: int) -> bytes:
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    p, s, m = PREFIX.encode(), SUFFIX.encode(), MIDDLE.encode()
    if form == "psm":
        return b"".join((p, prefix, s, suffix, m, middle))
    return b"".join((s, suffix, p, prefix, m, middle)) if form == "spm" else text


def transform(
    docs: DataFrame, unit: str = "character", seed: int = 1, plain_percent: int = 10, spm_percent: int = 20,
) -> DataFrame:
    """(doc_id, n, form, prefix_chars, middle_chars, output) for every row of ``docs``.

    ``unit`` is ``character``, ``word`` or ``line`` and ``n`` the number of
    them.  Draws come from the SHA-256 of ``<seed>:<doc_id>``.  ``form`` is
    ``plain`` (text unchanged) for ``plain_percent`` of the texts, for empty
    ones and for those that already hold one of the three marks; of the
    others ``spm_percent`` put the suffix first.  A missing text is empty, a
    missing id is drawn as an empty one, repeated rows stay repeated and get
    the same cuts; an empty table gives an empty result; other columns are
    ignored.
    """
    if unit not in UNITS:
        raise ValueError(f"unit must be one of {', '.join(UNITS)}")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draw = lambda i: F.conv(F.substring("digest", 8 * i + 1, 8), 16, 10).cast("long")
    text = F.coalesce("text", F.lit(""))
    marked = text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE)
    plain = (text == "") | marked | (draw(2) % 100 >= 100 - plain_percent)
    form = F.when(plain, "plain").when(draw(3) % 100 < spm_percent, "spm").otherwise("psm")
    rows = identified(docs).withColumn("digest", digest).select(
        "doc_id", text.alias("text"), form.alias("form"), draw(0).alias("draw_1"), draw(1).alias("draw_2")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            cut = _cuts(batch, unit)
            plain = np.array([f == "plain" for f in batch.column("form").to_pylist()], bool)
            ends = zip(batch.column("text").cast(pa.binary()), batch.column("form").to_pylist(), cut["prefix_end"], cut["middle_end"])
            output = [_reordered(t.as_py(), f, a, b) for t, f, a, b in ends]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"), pa.array(cut["n"]), batch.column("form"),
                    pa.array(cut["prefix_end_chars"], mask=plain),
                    pa.array(cut["middle_end_chars"] - cut["prefix_end_chars"], mask=plain),
                    pa.array(output, pa.binary()).cast(pa.string()),
                ],
                ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"],
            )

    return rows.mapInArrow(run, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def restored(output: Column, form: Column) -> Column:
    """The text that :func:`transform` was given.

    No reordered text holds a mark of its own, so the marks split it into its parts.
    """
    parts = F.split(output, "<[PSM]>", -1)
    order = {"psm": (1, 3, 2), "spm": (2, 3, 1)}
    put = {name: F.concat(*[F.get(parts, F.lit(i)) for i in places]) for name, places in order.items()}
    return F.when(form == "psm", put["psm"]).when(form == "spm", put["spm"]).otherwise(output)
