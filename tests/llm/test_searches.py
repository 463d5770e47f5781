"""Vector searches against brute force, on vectors that the tests make."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from samplefunnel.llm import neighbours, top_k

SCHEMA = "vec_id long, embedding array<double>, size string, id int"


def table(spark, rows):
    return spark.createDataFrame([(i, v, "x", 0) for i, v in rows], SCHEMA)


def usable(rows, zero_counts):
    return [(i, v) for i, v in rows if i is not None and v and all(x is not None and math.isfinite(x) for x in v)
            and (zero_counts or any(v))]


def brute(rows, every, k, score, zero_counts):
    rows = usable(rows, zero_counts)
    out = []
    for q, a in rows:
        if q % every == 0:
            best = sorted((-score(a, b), i) for i, b in rows if i != q and len(a) == len(b))[:k]
            out += [(q, r + 1, i, -s) for r, (s, i) in enumerate(best)]
    return sorted(out)


@pytest.fixture(scope="module")
def odd_rows():
    random = np.random.default_rng(1)
    rows = [(i, v.tolist()) for i, v in enumerate(random.normal(size=(240, 8)))]
    rows += [(300 + i, rows[3][1]) for i in range(40)]  # one vector many times
    rows += [(400, None), (401, []), (402, [0.0] * 8), (403, [1.0, None] * 4), (404, [math.nan] * 8),
             (405, [math.inf] * 8), (None, rows[5][1]), (410, [1.0, 2.0]), (420, [3.0, -1.0])]
    return rows


def test_top_k_equals_brute_force(spark, odd_rows):
    whole = lambda a, b: sum(math.floor(256 * x) * math.floor(256 * y) for x, y in zip(a, b))
    got = top_k.top_k(table(spark, odd_rows), F.col("vec_id") % 10 == 0, k=5)
    assert sorted(map(tuple, got.collect())) == brute(odd_rows, 10, 5, whole, True)


def test_top_k_with_very_long_vectors(spark, odd_rows):
    rows = odd_rows + [(500, [400_000.0] * 8), (501, [-3e9, *map(float, range(7))]), (510, [2.0**50, 1.0, *[0.0] * 6]), (511, [2.0**50 + 1, *[0.0] * 7])]
    limit = 2**63 - 1
    whole = lambda a, b: max(-limit, min(limit, sum(math.floor(256 * x) * math.floor(256 * y) for x, y in zip(a, b))))
    got = top_k.top_k(table(spark, rows), F.col("vec_id") % 10 == 0, k=5)
    assert sorted(map(tuple, got.collect())) == brute(rows, 10, 5, whole, True)
    assert top_k.top_k(table(spark, [(0, [1e308]), (1, [1e308])]), F.col("vec_id") == 0).first()["score"] == limit


def test_top_k_across_blocks(spark, odd_rows, monkeypatch):
    from samplefunnel.llm import vectors
    monkeypatch.setattr(vectors, "VECTORS_AT_ONCE", 60)
    monkeypatch.setattr(vectors, "QUERIES_AT_ONCE", 10)
    test_top_k_equals_brute_force(spark, odd_rows)


def test_few_or_no_vectors(spark):
    assert top_k.top_k(table(spark, []), F.col("vec_id") % 2 == 0).count() == 0
    assert neighbours.nearest(table(spark, []), F.col("vec_id") % 2 == 0).count() == 0
    two = table(spark, [(0, [1.0, 0.5]), (1, [0.5, 1.0])])
    assert [tuple(r) for r in top_k.top_k(two, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 2 * 256 * 128)]
    assert [tuple(r) for r in neighbours.nearest(two, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 1.0)]


def test_neighbours_of_a_small_table_are_exact(spark, odd_rows):
    got = neighbours.nearest(table(spark, odd_rows), F.col("vec_id") % 10 == 0, k=20)
    want = brute(odd_rows, 10, 20, lambda a, b: float(np.dot(a, b)), False)
    got = sorted(map(tuple, got.collect()))
    assert [r[:2] for r in got] == [r[:2] for r in want]
    assert np.allclose([r[3] for r in got], [r[3] for r in want], atol=1e-12)


def test_recall_where_hashing_selects():
    """Random directions are the hardest case: neighbours are hardly nearer than the rest."""
    random = np.random.default_rng(2)
    vectors = random.normal(size=(8000, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True) * random.uniform(1, 1.2, (8000, 1))
    queries = vectors[:100]
    exact = queries @ vectors.T
    found = neighbours.candidate_scores(queries, vectors, 1.0, neighbours.Hashing())
    best = np.argsort(-exact, axis=1)[:, 1:21]
    seen = np.isfinite(found)
    assert np.take_along_axis(seen, best, axis=1).mean() >= 0.9
    assert seen.mean() < 0.75
    assert np.allclose(found[seen], exact[seen])
