import hashlib
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from grantlake.llm import fill_in_middle
from grantlake.llm.wavelet import WaveletMatrix

SCHEMA = "doc_id long, text string, form string"
TEXTS = [
    None, "", "a", "é", "two words", " leading and trailing ", "line one\nline two\n\n  line four", "日本語 の テキスト\n𝄞 music",
    "has <S> inside", "<M", "a<", "S>b", "\n", "   ", "x" * 5000 + " " + "é" * 5000, "<p> lower case marks <P >",
]


def pieces(text, unit):
    """The units of a text, which together give it back."""
    if unit == "character":
        return list(text)
    starts = [m.start() for m in re.finditer({"word": r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D]", "line": r"(?s)(?<![^\n])."}[unit], text)]
    starts = [0, *starts[1:]] if text else []
    return [text[a:b] for a, b in zip(starts, [*starts[1:], len(text)])]


def by_hand(doc_id, text, unit):
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in (0, 8, 16, 24)]
    parts = pieces(text, unit)
    n = len(parts)
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    p, m, s = ("".join(x) for x in (parts[:a], parts[a:b], parts[b:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    if h[3] % 100 < 20:
        return n, "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return n, "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


@pytest.mark.parametrize("unit", ["character", "word", "line"])
def test_matches_definition_and_gives_the_text_back(spark, unit):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS * 8)] + [(None, "no id here", "x"), (3, "é", "x")]
    made = fill_in_middle.transform(spark.createDataFrame(rows, SCHEMA), unit)
    got = made.select("*", fill_in_middle.restored(made.output, made.form).alias("back")).collect()
    key = lambda r: (r[0] is None, r[0] or 0)
    want = sorted([(i, *by_hand(i, t, unit), t or "") for i, t, _ in rows], key=key)
    assert sorted([tuple(r) for r in got], key=key) == want
    assert {r.form for r in got} == {"plain", "psm", "spm"}


def test_empty_table_and_unknown_unit(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert fill_in_middle.transform(empty).count() == 0
    with pytest.raises(ValueError):
        fill_in_middle.transform(empty, "page")


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 7), max_size=300))
def test_wavelet_matrix_counts_and_finds_symbols(symbols):
    data = np.array(symbols, np.uint8)
    matrix = WaveletMatrix(data, 3)
    at = np.arange(len(data) + 1)
    for wanted in ((0,), (3,), (1, 7)):
        inside = np.isin(data, wanted)
        assert matrix.ranks(wanted, at).tolist() == [int(inside[:i].sum()) for i in at]
        places = np.flatnonzero(inside)
        k = np.arange(len(places) + 1)
        found = matrix.select(wanted, k, np.zeros_like(k), np.full_like(k, len(data)))
        assert found.tolist() == [*places.tolist(), len(data)]
