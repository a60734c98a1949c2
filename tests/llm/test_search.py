"""Highest inner products against a plain comparison of all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest

from labcdc.llm import search

SCHEMA = "vec_id long, embedding array<float>, id string, vector string"


def plain(rows, queries, k):
    def usable(v):
        return v is not None and all(c is not None and math.isfinite(c) for c in v)

    whole = [(i, [math.floor(c * 1024) for c in np.array(v, np.float32).astype(float)]) for i, v in rows if i is not None and usable(v)]
    asked = {}
    for i, v in whole:
        if i in queries:
            asked[i] = max(asked.get(i, v), v)
    out = set()
    for q, v in asked.items():
        scores = sorted((-sum(a * b for a, b in zip(v, w)), i) for i, w in whole if i != q)
        out |= {(q, r + 1, i, -s) for r, (s, i) in enumerate(scores[:k])}
    return out


def table(spark, rows):
    return spark.createDataFrame([(i, None if v is None else [None if c is None else float(c) for c in v], "x", "y") for i, v in rows], SCHEMA)


@pytest.mark.parametrize("sizes", [(1024, 256, 1 << 15), (8, 4, 100)])
def test_equals_all_pairs(spark, monkeypatch, sizes):
    for name, value in zip(("SAMPLE", "BLOCK", "RANGE"), sizes):
        monkeypatch.setattr(search, name, value)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 12))
    rows = [(i, centres[i % 6] * rng.uniform(.5, 1) + rng.normal(size=12) * .1) for i in range(700)]
    rows += [(700 + i, centres[2]) for i in range(300)]  # copies
    # Odd rows: repeated, without values, of other lengths, all zero, and with a huge component.
    rows += [rows[0], rows[20], (20, centres[1]), (None, centres[0]), (2000, None), (2020, [None] * 12), (2040, [math.nan] * 12),
             (2060, [math.inf] + [0] * 11), (2080, []), (2100, [1.5, -2.25]), (2120, np.zeros(12)), (2140, [2e6] * 12), (-20, -centres[0])]
    vectors = table(spark, rows)
    got = search.nearest(vectors, vectors.where("vec_id % 20 = 0")).collect()
    want = plain(rows, {i for i, _ in rows if i is not None and i % 20 == 0}, 10)
    assert sorted({tuple(r) for r in got} ^ want) == [] and len(got) == len(want)


def test_few_and_no_vectors(spark):
    vectors = table(spark, [(0, [1, 2]), (1, [3, 4]), (2, [-1, 0])])
    assert [tuple(r) for r in search.nearest(vectors, vectors.where("vec_id = 0")).orderBy("rank").collect()] == [
        (0, 1, 1, 11 << 20), (0, 2, 2, -1 << 20)]
    assert search.nearest(vectors, vectors.limit(0)).count() == 0
    none = search.nearest(vectors.limit(0), vectors)
    assert none.count() == 0 and none.columns == ["query", "rank", "id", "score"]
