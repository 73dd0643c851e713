import math

import numpy as np
import pytest

from grantlake.llm import embedding_dedup

SCHEMA = "vec_id long, embedding array<float>, node string"


def table_of(spark, vectors):
    rows = [(i, None if v is None else [None if c is None else float(c) for c in v], "other") for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, SCHEMA)


def linked_by_hand(vectors, least=0.9):
    """Which rows link, comparing all with all."""
    x = np.array([[float(np.float32(c)) for c in v] for v in vectors])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    linked = x @ x.T >= least
    np.fill_diagonal(linked, False)
    return linked


def groups_by_hand(linked):
    out = list(range(len(linked)))
    for _ in out:
        out = [min([out[i], *(out[j] for j in np.flatnonzero(linked[i]))]) for i in range(len(out))]
    return out


def turned(rng, x, cosine):
    """A vector at a given cosine to the unit vector ``x``."""
    other = rng.standard_normal(len(x))
    other -= other @ x * x
    return cosine * x + math.sqrt(1 - cosine ** 2) * other / np.linalg.norm(other)


@pytest.mark.parametrize("slice_rows", [8192, 7])
def test_groups_and_counts_match_brute_force(spark, monkeypatch, slice_rows):
    monkeypatch.setattr(embedding_dedup, "SLICE", slice_rows)
    rng = np.random.default_rng(1)
    vectors = list(rng.standard_normal((60, 32)))
    base = vectors[0] / np.linalg.norm(vectors[0])
    vectors += [turned(rng, base, 0.99) for _ in range(40)] + [vectors[1]] * 5 + [3 * vectors[2]]
    linked = linked_by_hand(vectors)
    got = {r.id: (r.n_links, r.component_id) for r in embedding_dedup.near_vectors(table_of(spark, vectors)).collect()}
    assert got == dict(enumerate(zip(linked.sum(1).tolist(), groups_by_hand(linked))))


@pytest.mark.parametrize("shift", [0.0, 0.1])
def test_finds_nine_of_ten_links_at_the_limit(spark, shift):
    rng = np.random.default_rng(2)
    base = rng.standard_normal((600, 64)) + shift
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    vectors = [*base, *[turned(rng, x, 0.901) for x in base]]
    wanted = linked_by_hand(vectors).sum(1)
    found = {r.id: r.n_links for r in embedding_dedup.near_vectors(table_of(spark, vectors)).collect()}
    assert all(found[i] <= n for i, n in enumerate(wanted))
    assert sum(found.values()) >= 0.9 * wanted.sum()


def test_vectors_that_cannot_link(spark):
    odd = [None, [], [0, 0], [1, None], [1, float("nan")], [float("inf"), 1], [1, 1], [1, 1, 0], [2]]
    rows = [(i, v, "x") for i, v in enumerate(odd)] + [(None, [2.0, 0.0], "x"), (6, [1.0, 1.0], "x")]
    docs = spark.createDataFrame([(i, None if v is None else [None if c is None else float(c) for c in v], n) for i, v, n in rows], SCHEMA)
    got = sorted((-1 if r.id is None else r.id, r.n_links, r.component_id) for r in embedding_dedup.near_vectors(docs).collect())
    assert got == [(-1, 1, 8)] + [(i, 0, i) for i in range(6)] + [(6, 2, 6), (6, 2, 6), (7, 2, 6), (8, 1, 8)]


@pytest.mark.parametrize("vectors", [[], [None, None], [[0.0, 0.0]]])
def test_nothing_to_compare(spark, vectors):
    got = embedding_dedup.near_vectors(table_of(spark, vectors)).collect()
    assert sorted((r.id, r.n_links, r.component_id) for r in got) == [(i, 0, i) for i in range(len(vectors))]
