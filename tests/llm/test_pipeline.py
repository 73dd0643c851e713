"""The whole corpus preparation on small made-up tables."""

import os
import random

import corpus_pipeline
from grantlake.llm import language_id

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def _run(spark, folder, docs, items):
    rows = [(i, text, lang, "made up", len(text or "")) for i, text, lang in docs]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(os.path.join(folder, "documents.parquet"))
    spark.createDataFrame(items, "item_id long, text string").write.parquet(os.path.join(folder, "benchmark.parquet"))
    return corpus_pipeline.run(spark, folder)


def test_each_stage_removes_what_it_is_for(spark, scratch):
    rng = random.Random(4)
    english, german = "the of and with this that from have".split(), "der die und mit dies das von haben".split()
    text = lambda words, n=60: " ".join(rng.choice(words) if rng.random() < 0.5 else rng.choice(words)[:2] + f"x{rng.randrange(9999)}" for _ in range(n))
    clean = {i: (text(english if i % 2 else german), "en" if i % 2 else "de") for i in range(40)}
    item = text(english, 40)
    edited = " ".join("changed" if k % 5 == 0 else w for k, w in enumerate(item.split()))
    docs = [(i, *row) for i, row in clean.items()] + [
        (100, "12 34 !", "en"), (101, None, None), (102, "", "de"),  # no language
        (103, clean[1][0], "en"),  # all its lines are known
        (104, clean[2][0].upper(), None),  # the same words in other lines
        (105, f"{text(english, 20)} {edited} {text(english, 20)}", "en"),  # quotes the benchmark
        (106, f"{clean[3][0]}\n{text(german)}", "de"),  # keeps its second line
    ]
    out = _run(spark, scratch, docs, [(0, item), (1, None)]).collect()
    assert {r.doc_id for r in out} == {*clean, 106}
    ends = {}
    for r in sorted(out, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 2048


def test_no_documents(spark, scratch):
    assert _run(spark, scratch, [], []).count() == 0


def test_texts_without_a_likely_language_go(spark):
    samples = [("the cat and the dog " * 5, "en"), ("der hund und die katze " * 5, "de")] * 20
    net = language_id.train(samples, epochs=2)
    texts = ["the dog", "der hund", "zq", "the hund und the katze", "xyz the der", "1 2 3", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    scores = {r.doc_id: r.score for r in language_id.identify(docs, net).collect()}
    least = sorted(scores.values())[-3]
    kept = {r.doc_id for r in language_id.with_known_language(docs, net, least).collect()}
    assert kept == {i for i, score in scores.items() if score >= least}
    assert len(kept) < len([s for s in scores.values() if s > 0])
