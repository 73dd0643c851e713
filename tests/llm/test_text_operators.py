"""Operators against plain Python versions on small made-up corpora."""

import os
import random
import re
from collections import Counter, defaultdict
from urllib.parse import urljoin

import pytest

from grantlake.llm import (
    decontaminate, language_id, license_scan, line_dedup, packing, quality, substring_dedup, suffix_dedup, url_filter, windows,
)

SPACE = r"[\x20\x09-\x0D]+"


def words_of(text):
    return [w for w in re.split(SPACE, text or "") if w]


@pytest.fixture(scope="module")
def corpus():
    """Random texts with copies, edited copies and passages in common, and odd ones."""
    rng = random.Random(11)
    vocabulary = ["the", "of", "and", "über", "naïve"] + [f"w{i}x" for i in range(400)]
    passage = " ".join(rng.choices(vocabulary, k=60))
    texts = [None, "", " \n ", "one", "a" * 900, "ab" * 450, "x\n" * 300, "the of " * 40]
    for _ in range(60):
        words = rng.choices(vocabulary, k=rng.choice([5, 30, 200, 500]))
        text = "".join(w + rng.choice([" ", " ", " ", "\n"]) for w in words)
        texts.append(text)
        if rng.random() < 0.3:
            texts.append(text)
        if rng.random() < 0.4:
            cut = rng.randrange(len(text))
            texts.append(text[:cut] + "!" + text[cut + 1:])
        if rng.random() < 0.4:
            texts.append(text[:100] + passage + text[100:300])
    order = list(range(len(texts)))
    rng.shuffle(order)
    return [(7 * i + 1, texts[k]) for i, k in enumerate(order)]


def frame(spark, rows):
    """The rows with extra columns whose names clash with internal ones."""
    return spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, runs string, text_key int")


@pytest.mark.parametrize("length", [200, 23])
def test_repeated_strings_match_brute_force(spark, corpus, length):
    data = {i: (t or "").encode() for i, t in corpus}
    starts = Counter(d[k:k + length] for d in data.values() for k in range(len(d) - length + 1))
    got = {r.doc_id: r for r in suffix_dedup.remove_repeated_strings(frame(spark, corpus), length).collect()}
    assert len(got) == len(corpus)
    for i, d in data.items():
        gone = {k + j for k in range(len(d) - length + 1) if starts[d[k:k + length]] > 1 for j in range(length)}
        assert bytes(got[i].kept) == bytes(b for k, b in enumerate(d) if k not in gone)
        assert sum(s.end - s.start for s in got[i].spans) == len(gone) and got[i].n_bytes == len(d)


@pytest.mark.parametrize("length", [13, 3])
def test_earlier_passages_match_brute_force(spark, corpus, length):
    words = {i: words_of(t) for i, t in corpus}
    first = {}
    for i in sorted(words):
        for k in range(len(words[i]) - length + 1):
            first.setdefault(tuple(words[i][k:k + length]), i)
    got = {r.doc_id: r for r in substring_dedup.remove_earlier_passages(frame(spark, corpus), length).collect()}
    assert len(got) == len(corpus)
    for i, w in words.items():
        gone = {k + j for k in range(len(w) - length + 1) if first[tuple(w[k:k + length])] < i for j in range(length)}
        assert got[i].kept == " ".join(x for k, x in enumerate(w) if k not in gone)
        assert got[i].n_words == len(w)


def test_crowded_anchors_give_the_same_result(spark, corpus, monkeypatch):
    removed = lambda: {r.doc_id: r.kept for r in substring_dedup.remove_earlier_passages(frame(spark, corpus)).collect()}
    strings = lambda: {r.doc_id: bytes(r.kept) for r in suffix_dedup.remove_repeated_strings(frame(spark, corpus)).collect()}
    usual = removed(), strings()
    monkeypatch.setattr(windows, "CROWDED", 2)
    assert (removed(), strings()) == usual


def test_repeated_rows_and_missing_ids(spark):
    text = " ".join(f"word{i}" for i in range(60))
    docs = spark.createDataFrame([(5, text), (5, text), (None, text), (None, None)], "doc_id long, text string")
    assert [len(r.kept) for r in suffix_dedup.remove_repeated_strings(docs).collect()] == [0] * 4
    left = sorted((r.doc_id or 0, len(r.kept) > 0) for r in substring_dedup.remove_earlier_passages(docs).collect())
    assert left == [(0, False), (0, False), (5, True), (5, True)]


def test_quality_counts_match_plain_version(spark, corpus):
    rows = corpus + [(9000, "a b c d e f g h i " * 5 + "#|<>"), (9001, "same line\nsame line\n \n \n")]
    got = {r.doc_id: r for r in quality.judge(frame(spark, rows), spark.createDataFrame([(1,), (8,), (8,), (None,)], "doc_id long")).collect()}
    for i, text in rows:
        text, w = text or "", words_of(text)
        windows = [tuple(w[k:k + 8]) for k in range(len(w) - 7)]
        times = Counter(windows)
        repeated = {k + j for k, x in enumerate(windows) if times[x] > 1 for j in range(8)}
        lines = [x for x in text.split("\n") if words_of(x)]
        want = (len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated))
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want, text[:80]
        assert r.base_failed == (len(w) < 20 or 100 * len(repeated) > 30 * len(w))
        assert r.kept == (not r.base_failed and r.score >= -0.1)


def test_quality_prefers_what_looks_like_trusted_text(spark):
    rng = random.Random(2)
    good, bad = [f"good{i}" for i in range(50)], [f"bad{i}" for i in range(50)]
    rows = [(i, " ".join(rng.choices(bad if i % 4 == 0 else good, k=80))) for i in range(80)]
    trusted = spark.createDataFrame([(i,) for i in range(1, 40) if i % 4], "doc_id long")
    got = {r.doc_id: r.kept for r in quality.judge(frame(spark, rows), trusted).collect()}
    assert got == {i: i % 4 != 0 for i, _ in rows}


def test_quality_drops_words_with_symbols_glued_on(spark):
    rng = random.Random(4)
    words = [f"word{i}" for i in range(30)]
    rows = []
    for i in range(200):
        text = rng.choices(words, k=400)
        if i % 2:  # junk made up for the test
            text = [w + rng.choice("#*|") if rng.random() < 0.12 else w for w in text]
        rows.append((i, " ".join(text)))
    trusted = spark.createDataFrame([(i,) for i in range(0, 120, 2)], "doc_id long")
    got = {r.doc_id: r.kept for r in quality.judge(frame(spark, rows), trusted).collect()}
    assert not any(got[i] for i in range(1, 200, 2))
    assert sum(got[i] for i in range(0, 200, 2)) >= 98


@pytest.mark.parametrize("n", [1, 9, 10, 100])
def test_quality_keeps_ordinary_text_with_few_or_many_trusted_documents(spark, n):
    rng = random.Random(n)
    words = [f"word{i}" for i in range(200)]
    rows = [(i, " ".join(rng.choices(words, k=200))) for i in range(120)] + [(500, "too short"), (501, None)]
    judged = quality.judge(frame(spark, rows), spark.createDataFrame([(i,) for i in range(n)], "doc_id long"))
    assert sum(r.doc_id < 120 for r in judged.filter("kept").collect()) >= 118  # a filter must not slow it down
    assert judged.filter("NOT kept AND doc_id >= 500").count() == 2


def test_license_places_and_labels(spark):
    texts = {
        1: "Under the MIT License. x under-the mit LICENSE", 2: None, 3: "", 4: "CC BY-NC, apache license; version 2!",
        5: "under the mit licenses", 6: "Permission is hereby granted, free of charge, to any person obtaining a copy",
        7: "Licensed under the GNU General Public License v3", 8: "é under the mit licenseé",
    }
    got = {r.doc_id: tuple(r)[1:] for r in license_scan.scan_licenses(frame(spark, texts.items())).collect()}
    assert got[1][:5] == (9, 2, 0, 5, "mit") and got[1][5] == "mit"
    assert got[2] == got[3] == (0, 0, None, None, "", "", 0.0)
    assert got[4][:5] == (7, 2, 0, 3, "apache-2,cc-by-nc")
    assert got[5][1:5] == (0, None, None, "") and got[8][1] == 0
    assert got[6][5] == "mit" and "gpl-3" in got[7][5].split(",")
    assert len(license_scan.signature_rules()) > 200


def test_contained_weaker_detections_are_suppressed():
    joined, _ = license_scan.normalised("licensed under the terms of the GNU Lesser General Public License version 3 and MIT license")
    assert {h.label for h in license_scan.detections(joined)} == {"lgpl-3", "mit"}


RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "bad.com/"), ("allow", "com/fr/"))


def test_keywords_and_suppression_match_all_rules_on_every_text():
    rng = random.Random(8)
    parts = [  # license notices made up for the test
        "licensed under the", "license", "license is", "spdx license identifier", "under the terms of", "mit", "expat", "gplv3",
        "gnu general public license version 2", "lgpl 2 1", "apache license version 2 0", "bsd 3 clause", "freebsd", "cc by nc sa 4 0",
        "creativecommons org licenses by nc sa 4 0", "creative commons attribution", "mozilla public license v 2 0", "isc", "ruby",
        "neither the name of the owner nor the names of its contributors may be used to endorse or promote products", "word", "the",
        "all rights reserved", "public domain", "php 3 01", "odc by", "zlib", "general public license 3", "expatriate", "mitten",
    ]
    for _ in range(300):
        joined, _ = license_scan.normalised(" ".join(rng.choices(parts, k=12)))
        hits = [
            license_scan.Hit(m.start(), m.end(), r.label, r.priority, r.score)
            for r in license_scan.signature_rules() for m in r.pattern.finditer(joined)
        ]
        kept = []
        for h in sorted(hits, key=lambda h: (-h.priority, h.start, -h.end, h.label)):
            if not any(k.start <= h.start and h.end <= k.end for k in kept):
                kept.append(h)
        assert sorted(license_scan.detections(joined)) == sorted(kept), joined


def test_url_rules_and_aliases(spark):
    link = '<link rel="canonical" href="{}">'
    pages = [
        (1, "http://A.Example.org/es/1?q#x", None), (2, "http://example.org/en", ""), (3, None, "x"), (4, "no scheme", "x"),
        (5, "https://bad.com", None), (6, "https://bad.com/", None), (7, "https://x.net/a", link.format("https://bad.com/b")),
        (8, "https://bad.com/b", None), (9, "https://y.net/a", '<meta http-equiv="refresh" content="0; url=https://x.net/a">'),
        (10, "https://z.net/1", link.format("http://w.org/1")), (11, "http://w.org/1", link.format("https://bad.com/z")),
        (12, "https://bad.com/z", None), (13, "https://notbad.com/", None), (14, "https://q.com?x=/fr/", None),
        (14, "https://q.com/fr/?x", None), (15, "https://z.net/1", None),
    ]
    got = url_filter.filter_urls(spark.createDataFrame(pages, "page_id long, url string, html string"), RULES)
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(pages)
    by = {r[0]: r[1:] for r in rows if r[0] != 14}
    assert by[1] == ("a.example.org", "/es/1", "example.org/es/", "block") and by[2][2:] == ("org/", "allow")
    assert by[3] == by[4] == ("", "", None, "allow")
    assert by[5][2:] == (None, "block") and by[6][2:] == ("bad.com/", "block")  # the same page without its slash
    assert by[7][2:] == by[9][2:] == (None, "block")
    assert by[10][2:] == by[15][2:] == (None, "allow") and by[12][2:] == ("bad.com/", "block")
    assert by[13][2:] == (None, "allow")
    assert {r[1:] for r in rows if r[0] == 14} == {("q.com", "", None, "allow"), ("q.com", "/fr/", "com/fr/", "allow")}


def test_url_aliases_match_a_plain_graph(spark):
    """Relative, uncrawled and query links spread decisions as in a union of sets over resolved urls."""
    rng = random.Random(3)
    hosts = ["a.net", "b.net", "bad.com", "q.org", "good.org"]
    rules = [("block", "bad.com/"), ("allow", "good.org/"), ("block", "q.org/x/")]
    where = lambda: f"{rng.choice(['', 'x/', 'x/y/'])}{rng.choice('pqrstuvw')}{rng.randrange(4)}{rng.choice(['', '', '?id=1', '?id=2&k=3'])}"
    pages = []
    for i in range(250):
        target = rng.choice([f"https://{rng.choice(hosts)}/{where()}", f"/{where()}", where(), f"../{where()}", f"./{where()}", "?id=2", "#top", "mailto:x", ""])
        link = f"<LINK href='{target.replace('&', '&amp;')}' rel=canonical>" if rng.random() < 0.4 else None
        pages.append((i, f"http://{rng.choice(hosts)}/{where()}", link, target))
    up = {}

    def root(x):
        while up.setdefault(x, x) != x:
            x = up[x]
        return x

    bare = lambda url: url.split("#")[0].split("://")[1]
    rule = lambda url: next((v for v, r in rules if bare(url).split("?")[0].startswith(r)), None)
    votes = defaultdict(set)
    linked = [(url, urljoin(url, target)) for _, url, link, target in pages if link]
    linked = [(a, b) for a, b in linked if "://" in b]
    for a, b in linked:
        up[root(bare(a))] = root(bare(b))
    for url in [p[1] for p in pages] + [b for _, b in linked]:
        votes[root(bare(url))].add(rule(url))
    want = {}
    for i, url, *_ in pages:
        found = votes[root(bare(url))]
        want[i] = rule(url) or ("block" if "block" in found and "allow" not in found else "allow")
    rows = spark.createDataFrame([p[:3] for p in pages], "page_id long, url string, html string")
    got = {r.page_id: (r.rule, r.verdict) for r in url_filter.filter_urls(rows, rules).collect()}
    assert {i: v for i, (_, v) in got.items()} == want
    assert sum(r is None and v == "block" for r, v in got.values()) > 5


@pytest.mark.parametrize("capacity", [10, 64, 2048])
def test_packing_is_gapless_and_tight(spark, capacity):
    rng = random.Random(capacity)
    rows = [(i, 0, min(capacity, int(rng.expovariate(4 / capacity)) + 1)) for i in range(3000)] + [(1, 0, capacity)] * 5
    out = packing.pack(spark.createDataFrame(rows, "doc_id long, piece int, length long"), capacity).collect()
    assert Counter((r.doc_id, r.length) for r in out) == Counter((i, n) for i, _, n in rows)
    sequences = defaultdict(list)
    for r in out:
        sequences[r.sequence_id].append((r.offset, r.length))
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= capacity
    assert len(sequences) <= 1.02 * sum(n for *_, n in rows) / capacity + 1


def test_token_ids_match_the_vocabulary(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    whole = Tokenizer.from_file(path)
    texts = [None, "", " ", "a  b", " a \n\n b ", "it's 日本 é\x1c \x1c", "<|endoftext|> end", "word " * 50]
    out = packing.tokenize(frame(spark, enumerate(texts)), path, 16).collect()
    for i, text in enumerate(texts):
        pieces = sorted((r.piece, r.start, r.length, bytes(r.ids)) for r in out if r.doc_id == i)
        ids = whole.encode(text or "", add_special_tokens=False).ids + [0]
        assert b"".join(p[3] for p in pieces) == b"".join(x.to_bytes(4, "little") for x in ids)
        assert [p[2] for p in pieces[1:]] == [16] * (len(pieces) - 1) and 0 < pieces[0][2] <= 16
        assert [p[1] for p in pieces] == [sum(p[2] for p in pieces[:k]) for k in range(len(pieces))]


def test_languages_are_told_apart(spark):
    rng = random.Random(5)
    make = lambda parts: " ".join("".join(rng.choices(parts, k=3)) for _ in range(40))
    parts = {"aa": ["ka", "lo", "mi"], "bb": ["schr", "ung", "ä"], "cc": ["да", "не", "ще"]}
    rows = [(i, make(parts[lang]), lang) for i, lang in enumerate(["aa", "bb", "cc"] * 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    net = language_id.train(language_id.training_sample(docs.filter("doc_id < 120"), 30))
    tests = docs.filter("doc_id >= 120").select("doc_id", "text").unionByName(
        spark.createDataFrame([(900, None), (901, ""), (902, "12 !?"), (903, make(parts["aa"]) * 300)], "doc_id long, text string")
    )
    got = {r.doc_id: (r.lang_pred, r.score) for r in language_id.identify(tests, net).collect()}
    assert got[900] == got[901] == got[902] == ("und", 0.0) and got[903][0] == "aa"
    assert sum(got[i][0] == lang for i, _, lang in rows if i >= 120) >= 58
    assert all(0 <= p <= 1 for _, p in got.values())
    assert {r.doc_id for r in language_id.with_known_language(tests, net).collect()} == {*range(120, 180), 903}


def test_nothing_to_learn_a_language_from(spark):
    docs = spark.createDataFrame([(1, "some text", None), (2, "12", None), (3, None, "en")], "doc_id long, text string, lang string")
    for table in (docs, docs.limit(0)):
        net = language_id.train(language_id.training_sample(table))
        got = sorted(tuple(r) for r in language_id.identify(table, net).collect())
        assert got == [(i, "und", 0.0) for i in (1, 2, 3)][:table.count()]
        assert [r.doc_id for r in language_id.with_known_language(table, net).collect()] == [1][:table.count()]


def test_benchmark_copies_and_edited_copies_are_found(spark):
    rng = random.Random(8)
    make = lambda n: [f"t{rng.randrange(5000)}" for _ in range(n)]
    item, other = make(40), make(30)
    edited = [w if k % 7 else "edited" for k, w in enumerate(item)]
    docs = {
        1: make(300), 2: make(100) + item + make(100), 3: make(50) + edited + make(500), 4: make(30) + item[:6] + make(30),
        5: [w.upper() + "," for w in other], 6: [], 7: edited[:25] + ["and", "so"] + edited[25:],
    }
    rows = [(i, " ".join(w)) for i, w in docs.items()] + [(8, None), (2, " ".join(docs[2]))]
    bench = spark.createDataFrame([(0, " ".join(item)), (1, " ".join(other)), (2, None), (3, ""), (0, " ".join(item))], "item_id long, text string")
    found = decontaminate.contaminated(frame(spark, rows), bench)
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(2, 0), (3, 0), (5, 1), (7, 0)]
    clean = decontaminate.clean_documents(frame(spark, rows), bench)
    assert clean.columns == ["doc_id", "text", "runs", "text_key"]
    assert sorted(r.doc_id for r in clean.collect()) == [1, 4, 6, 8]
    assert decontaminate.contaminated(frame(spark, rows), bench.limit(0)).count() == 0


def test_edited_copies_match_alignment_of_all_pairs(spark):
    """Every document that aligns with an item is found, whatever was changed, dropped or put in between."""
    rng = random.Random(5)
    common = ["the", "of", "and", "to"]
    make = lambda n: [rng.choice(common) if rng.random() < 0.4 else f"t{rng.randrange(3000)}" for _ in range(n)]
    items = {i: make(rng.choice([4, 15, 40, 59])) for i in range(12)} | {12: ["solitary"]}

    def edited(words, rate, kind):
        out = []
        for k, w in enumerate(words):
            hit = k % round(1 / rate) == 1 if kind == "regular" else rng.random() < rate
            change = kind if kind in ("drop", "insert") else rng.choice(["drop", "insert", "change"]) if kind == "mixed" else "change"
            out += [w] if not hit else [] if change == "drop" else [w, "new"] if change == "insert" else ["new"]
        return out

    docs = [make(300) for _ in range(30)] + [[], ["solitary"], ["the"] * 500]
    for item in items.values():
        for rate in (0.1, 0.25, 0.33, 0.5):
            docs += [make(rng.randrange(60)) + edited(item, rate, kind) + make(60) for kind in ("regular", "change", "drop", "insert", "mixed")]
    bench = spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()], "item_id long, text string")
    found = decontaminate.contaminated(frame(spark, [(i, " ".join(w)) for i, w in enumerate(docs)]), bench).collect()
    codes = [decontaminate.codes_of(" ".join(w)) for w in docs]
    want = {}
    for i, item in items.items():
        item = decontaminate.codes_of(" ".join(item))
        want |= {(d, i): s for d, text in enumerate(codes) if (s := decontaminate.align(item, text)[0]) >= decontaminate.MIN_SCORE}
    assert len(want) > 150
    assert {(r.doc_id, r.item_id): r.score for r in found} == want


def test_edited_copies_are_found_however_many_there_are(spark):
    item, other = [f"t{k}" for k in range(40)], [f"u{k}" for k in range(40)]
    edited = " ".join(w if k % 7 else "edited" for k, w in enumerate(item))
    half = " ".join(other[:21])
    rows = [(0, " ".join(item + other))]  # one whole quote, so that most n-grams of the items are rare
    rows += [(i, f"start{i} {edited} end{i}") for i in range(1, 151)] + [(i, f"{half} end{i}") for i in range(151, 301)]
    bench = spark.createDataFrame([(0, " ".join(item)), (1, " ".join(other))], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontaminate.contaminated(frame(spark, rows), bench).collect()}
    assert found == {(0, 0), (0, 1), *((i, int(i > 150)) for i in range(1, 301))}


def test_lines_of_earlier_documents_go(spark):
    lines = [f"line {k} of the text" for k in range(12)]
    rows = [
        (3, "\n".join(lines)), (1, "\n".join(["new start"] + lines[2:8] + ["new end"])), (5, "\n".join(lines)), (6, None),
        (7, ""), (8, "own line\nown line"), (9, "x\n" + lines[9] + "\ny"), (None, "own line"),
    ]
    got = {r.row.doc_id: (r.text, r.n_lines, r.n_removed) for r in line_dedup.remove_repeated_lines(frame(spark, rows)).collect()}
    assert got[1] == (rows[1][1], 8, 0)
    assert got[3] == ("\n".join(lines[:2] + lines[8:]), 12, 6)
    assert got[5][2] == 12 and got[5][0] == ""
    assert got[6] == (None, 0, 0) and got[7] == ("", 1, 0) and got[8][2] == 0
    assert got[9] == ("x\ny", 3, 1) and got[None][2] == 1


def test_copies_lose_all_lines_however_many_documents_hold_them(spark):
    often = [f"often {k}" for k in range(8)]
    rows = [
        (0, "\n".join(["head 0"] + often)),
        (1, "only two have this\nown line"),
        *((i, "\n".join([f"head {i}"] + often)) for i in range(2, 40)),
        (50, "\n".join(often + ["only two have this"])),
        (60, "a\nb"), (61, "b\nc\na"), (62, "c\nb\na\nd"), (63, "c\nb\na\nd"), (64, "c\nb\na\nd\ne"),
    ]
    left = {r.row.doc_id: r.text for r in line_dedup.remove_repeated_lines(frame(spark, rows)).collect()}
    assert left[0] == rows[0][1] and left[1] == rows[1][1]
    assert all(left[i] == f"head {i}" for i in range(2, 40))
    assert left[50] == "" and left[63] == "" and left[64] == "e"


def test_lines_repeated_inside_a_document_are_aligned(spark):
    rows = [
        (1, "a\nsep\nb\nsep\nc"), (2, "a\nsep\nb\nsep\nc"), (3, "a\nsep\nb\nsep\nc\nnew"),
        (4, "x\n" * 30), (5, "x\n" * 30), (6, "p\nq\n" * 3), (7, "q\np\n" * 3),
    ]
    left = {r.row.doc_id: r.text.split() for r in line_dedup.remove_repeated_lines(frame(spark, rows)).collect()}
    assert left[2] == [] and left[3] == ["new"] and left[5] == [] and len(left[7]) == 1
    assert len(line_dedup.aligned([1, 2, 1, 2, 3, 1], [2, 1, 2, 1, 1])) == 4


@pytest.mark.parametrize("holders", [20, 21, 60])
def test_lines_in_another_order_go_however_many_documents_hold_them(spark, holders):
    lines = [f"shared {k}" for k in range(10)]
    rows = [(0, "\n".join(lines[::-1]))] + [(i, "\n".join([f"head {i}", *lines, f"tail {i}"])) for i in range(1, holders)]
    got = {r.row.doc_id: r.n_removed for r in line_dedup.remove_repeated_lines(frame(spark, rows)).collect()}
    assert got == {0: 0, 1: 1} | {i: 10 for i in range(2, holders)}


@pytest.mark.parametrize("most_bits", [1, 40, 1 << 20])
def test_common_subsequences_are_longest_whatever_the_memory(most_bits):
    rng = random.Random(most_bits)
    for _ in range(200):
        ours, theirs = (rng.choices(range(rng.choice([1, 3, 9])), k=rng.randrange(25)) for _ in range(2))
        best = [[0] * (len(theirs) + 1) for _ in range(len(ours) + 1)]
        for i, x in enumerate(ours):
            for j, y in enumerate(theirs):
                best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
        places = sorted(line_dedup.common_subsequence(ours, theirs, most_bits))
        assert len(set(places)) == len(places) == best[-1][-1]
        rest = iter(theirs)
        assert all(ours[i] in rest for i in places)


def test_moved_lines_are_not_aligned():
    assert line_dedup.patience([(0, 5), (1, 6), (2, 0), (3, 7)]) == {0, 1, 3}
    assert line_dedup.patience([]) == set()


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    ids = none.select("doc_id")
    for out in (
        suffix_dedup.remove_repeated_strings(none), substring_dedup.remove_earlier_passages(none), quality.judge(none, ids),
        license_scan.scan_licenses(none), line_dedup.remove_repeated_lines(none),
        packing.pack(none.selectExpr("doc_id", "1 AS piece", "1L AS length")),
    ):
        assert out.count() == 0
