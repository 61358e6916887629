import math
import random

import pytest

from reelrank.llm import vector_search
from reelrank.llm.vector_search import integer_vectors, top_k

SCHEMA = "vec_id long, embedding array<float>, vector string, pivot int"


def brute_force(rows, k, every):
    vectors = {i: [math.floor(256 * x) for x in v] for i, v in rows
               if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    return sorted((q, rank, i, -minus) for q in vectors if q % every == 0 for rank, (minus, i) in enumerate(sorted(
        (-sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in vectors.items()
        if i != q and len(v) == len(vectors[q]) > 0)[:k], 1))


@pytest.mark.parametrize("annulus", [8, 1024])
def test_matches_brute_force(spark, monkeypatch, annulus):
    monkeypatch.setattr(vector_search, "ANNULUS", annulus)
    rng = random.Random(3)
    centres = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(5)]
    rows = [(i, [c + rng.gauss(0, 0.1) for c in rng.choice(centres)]) for i in range(300)]
    rows = [(i, [float(f"{x:.3f}") // 0.125 * 0.125 for x in v]) for i, v in rows]  # exact as floats, with ties
    rows += [(i, [0.5] * 6) for i in range(300, 400)]
    rows += [(400, None), (410, [float("nan")] * 6), (420, [1.0, None] + [0.0] * 4), (430, [float("inf")] * 6), (440, [1.0, 2.0]),
             (450, []), (451, [2.0, 2.0])]
    table = spark.createDataFrame([(i, v, "clash", 1) for i, v in rows], SCHEMA)
    found = sorted(tuple(r) for r in top_k(integer_vectors(table), every=10).collect())
    assert found == brute_force(rows, 5, 10)


def test_few_and_no_rows(spark):
    table = spark.createDataFrame([(0, [1.0], "", 1), (7, [2.0], "", 1)], SCHEMA)
    assert [tuple(r) for r in top_k(integer_vectors(table)).collect()] == [(0, 1, 7, 256 * 512)]
    assert top_k(integer_vectors(table.limit(0))).collect() == []
