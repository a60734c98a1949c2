"""Periodic runs against a plain search of every period, and the defined results for odd rows."""

from __future__ import annotations

import random

import numpy as np
import pytest

from labcdc.llm.periodic import collapse_runs, find_runs, run_digests


def plain_runs(x, shortest):
    found = {}
    for q in range(1, len(x) // 2 + 1):
        i = 0
        while i + q < len(x):
            start = i
            while i + q < len(x) and x[i] == x[i + q]:
                i += 1
            if i - start >= max(shortest - q, q):
                found.setdefault((start, i - start + q), q)
            i += 1
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def made_up_sequence(rng):
    size, letters = rng.randint(1, 300), rng.choice([1, 2, 3, 8])
    x = []
    while len(x) < size:
        part = [rng.randrange(letters) for _ in range(rng.randint(1, rng.choice([3, 10, 40])))]
        for _ in range(rng.randint(0, 2)):
            part = part * rng.randint(1, 4) + part[:rng.randrange(len(part) + 1)]
        x += part[:size]
    return x[:size]


@pytest.mark.parametrize("scanned", [8, 16, 48])
def test_runs_equal_a_plain_search(scanned):
    rng = random.Random(scanned)
    for _ in range(400):
        x, shortest = made_up_sequence(rng), rng.choice([2, 4, 12])
        assert [tuple(r) for r in find_runs(np.array(x), len(x), shortest, scanned).tolist()] == plain_runs(x, shortest)


def test_long_periods_and_texts_without_end_of_pairs():
    rng = random.Random(5)
    part = [rng.randrange(1000) for _ in range(7001)]
    assert find_runs(np.array(part * 3), 21003).tolist() == [[0, 21003, 7001]]
    assert find_runs(np.zeros(50_000, int), 50_000).tolist() == [[0, 50_000, 1]]


def test_texts_of_a_table(spark):
    # Made-up texts: equal neighbours, nulls, and runs that would join if texts were not kept apart.
    texts = ["x y " * 10, "x y " * 10, None, "", " \t\n", "one two three", "a b c d e f g " * 3 + "end", "x y " * 10, "é ü " * 8 + " "]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, runs long").coalesce(1)
    rows = {r["row"]["doc_id"]: r for r in collapse_runs(docs).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").replace("\t", " ").replace("\n", " ").split(" ")
        words = [w for w in words if w]
        ids = {w: k for k, w in enumerate(dict.fromkeys(words))}
        runs = plain_runs([ids[w] for w in words], 12)
        gone = {k for s, n, q in runs for k in range(s + q, s + n)}
        assert rows[i]["n_words"] == len(words) and rows[i]["row"]["runs"] == i
        assert [tuple(r) for r in rows[i]["runs"]] == runs
        assert rows[i]["kept"] == " ".join(w for k, w in enumerate(words) if k not in gone)
    report = {r["doc_id"]: r for r in run_digests(docs).collect()}
    assert (report[0]["start"], report[0]["length"], report[0]["period"], report[0]["exponent_milli"]) == (0, 20, 2, 10_000)
    assert report[2]["n_runs"] == 0 and report[2]["length"] is None and report[2]["runs_sha256"] is not None
    assert run_digests(docs.limit(0)).count() == 0
