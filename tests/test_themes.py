"""Themes against the best of all groupings, and with few or no descriptions."""

import itertools

import numpy as np

from grantlake.operators import themes as T

SCHEMA = "patent_id string, term string, tfidf double"


def spread(points: np.ndarray, groups) -> float:
    groups = np.array(groups)
    return sum(((points[groups == g] - points[groups == g].mean(axis=0)) ** 2).sum() for g in set(groups.tolist()))


def test_spread_is_close_to_the_smallest_possible(spark):
    points = np.random.default_rng(3).random((9, 4))
    rows = [(f"p{i}", f"t{j}", float(points[i, j])) for i in range(9) for j in range(4)]
    got = {r.patent_id: r.theme for r in T.patent_themes(spark.createDataFrame(rows, SCHEMA), k=3).collect()}
    best = min(spread(points, g) for g in itertools.product(range(3), repeat=9) if len(set(g)) == 3)
    assert set(got.values()) == {1, 2, 3}
    assert spread(points, [got[f"p{i}"] for i in range(9)]) <= 1.05 * best


def test_few_descriptions_are_a_theme_each(spark):
    weights = spark.createDataFrame([("a", "x", 1.0), ("b", "y", 1.0), ("c", "x", 1.0)], SCHEMA)
    themes = T.patent_themes(weights)
    got = {r.patent_id: r.theme for r in themes.collect()}
    assert got["a"] == got["c"] != got["b"] and set(got.values()) == {1, 2}
    terms = {(r.theme, r.position, r.term, r.mean_tfidf) for r in T.theme_terms(themes, weights).collect()}
    assert terms == {(got["a"], 1, "x", 1.0), (got["b"], 1, "y", 1.0)}


def test_no_weights_give_no_themes(spark):
    assert T.patent_themes(spark.createDataFrame([], SCHEMA)).collect() == []
