import re
from collections import Counter
from itertools import permutations

from grantlake.llm import filter_audit

SCHEMA = "doc_id long, text string, source string, part string, failed int"


def fails(text, earlier):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return (
        len(words) < 50, 100 * len(set(words)) < 65 * len(words), 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
        bool(re.search(r"[#$%&*|]", text)), earlier,
    )


def by_running_every_order(rows, labels):
    """The same counts by applying the filters one after another."""
    good = {i for i, q, _ in labels if q == 1}
    toxic = {i for i, _, t in labels if t == 1}
    texts = [(i, t or "", s or "") for i, t, s in rows]
    judged = [(i, s, fails(t, any(u == t and j < i for j, u, _ in texts))) for i, t, s in texts]
    out = {}
    for part in {s for _, s, _ in judged}:
        own, total = [x for x in judged if x[1] == part], Counter()
        for order in permutations("ABCDE"):
            left, gone = own, []
            for step, name in enumerate(order, 1):
                bad = [x for x in left if x[2]["ABCDE".index(name)]]
                again = sum(x[2]["ABCDE".index(name)] for x in gone)
                left, gone = [x for x in left if x not in bad], gone + bad
                only = sum(x[2]["ABCDE".index(name)] and sum(x[2]) == 1 for x in own)
                total[name] += len(bad)
                out[part, "".join(order), step] = [
                    len(left), len(bad), again, only, sum(x[0] in good for x in bad), sum(x[0] in toxic for x in bad)
                ]
        for order in permutations("ABCDE"):
            for step, name in enumerate(order, 1):
                out[part, "".join(order), step].append(total[name])
    return out


def test_counts_match_running_every_order(spark):
    plain = " ".join(f"w{i}" for i in range(60))
    texts = [
        plain, plain, plain.upper(), plain + " 5%", "w " * 80, "W# " * 80, "short", "short", "", None, "é" * 30 + " # A", " \t\n",
        " ".join(f"É{i}" for i in range(60)), plain + " A&B", " ".join("abc"),
    ]
    rows = [(i, t, ("web", "book", None, "")[i % 4]) for i, t in enumerate(texts)]
    labels = [(0, 1, 0), (1, 0, 1), (2, 1, 1), (4, 1, None), (7, None, 1), (7, 1, 0), (99, 1, 1), (None, 1, 1)]
    docs = spark.createDataFrame([(*r, "x", 3) for r in rows], SCHEMA)
    got = filter_audit.audit(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    assert {(r.part, r.filter_order, r.step): [r[c] for c in filter_audit.COUNTS] for r in got} == by_running_every_order(rows, labels)
    assert len(got) == 3 * 120 * 5


def test_copies_missing_ids_and_repeated_rows(spark):
    rows = [(5, "same", "a"), (5, "same", "a"), (7, "same", "b"), (None, "same", "b"), (None, "other", "b")]
    got = filter_audit.failed_filters(spark.createDataFrame([(*r, "x", 3) for r in rows], SCHEMA)).collect()
    assert sorted((r.doc_id == filter_audit.NO_ID, r.part, r.failed) for r in got) == [
        (False, "a", 1), (False, "a", 1), (False, "b", 17), (True, "b", 1), (True, "b", 17)
    ]


def test_other_filters_and_an_empty_table(spark):
    judged = spark.createDataFrame([("p", 0, True, False), ("p", 3, None, True), ("p", 1, False, False)], "part string, failed int, good boolean, toxic boolean")
    got = {(r.filter_order, r.step): (r.kept, r.removed, r.redundant, r.unique_fails, r.shapley) for r in filter_audit.interactions(judged, "XY").collect()}
    assert got == {("XY", 1): (1, 2, 0, 1, 3), ("XY", 2): (1, 0, 1, 0, 1), ("YX", 1): (2, 1, 0, 0, 1), ("YX", 2): (1, 1, 1, 1, 3)}
    docs = spark.createDataFrame([], SCHEMA)
    assert filter_audit.audit(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0
