"""Phrases against a plain count of all word groups."""

from __future__ import annotations

import collections
import random
import re

import pytest

from labcdc.llm import phrases


def plain(rows, top, least, share):
    counts, n = collections.defaultdict(collections.Counter), collections.Counter()
    for lang, text in rows:
        lang = lang or "und"
        low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", low):
            words = [w for w in re.split("[ \t]", piece) if w]
            n[lang] += len(words)
            for size in (1, 2, 3):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inner = {p[i:i + 2] for p, a in candidates.items() if len(p) == 3 for i in (0, 1) if 100 * a >= share * f[p[i:i + 2]]}
        found = []
        for p, a in candidates.items():
            if p not in inner:
                s, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                found.append((-s, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, l, r, n[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:top])]
    return sorted(out)


def made_up_rows(count):
    rng = random.Random(8)
    vocabulary = {lang: [f"{lang or 'x'}{i}" if i % 7 else f"Öl{i}É" for i in range(60)] for lang in ("en", "de", None, "und")}
    fixed = {lang: [[rng.choice(v) for _ in range(rng.choice([2, 3, 4, 6]))] for _ in range(25)] for lang, v in vocabulary.items()}
    rows = []
    for _ in range(count):
        lang, words = rng.choice(list(vocabulary)), []
        for _ in range(rng.randint(0, 60)):
            words += rng.choice(fixed[lang]) if rng.random() < .5 else [vocabulary[lang][min(int(rng.expovariate(.08)), 59)]]
        rows.append((lang, "".join(w.title() + rng.choice([" "] * 9 + ["\t ", ". ", ",", "\n", "\r\n", "! ?"]) for w in words)))
    return rows + [("en", None), (None, None), ("en", ""), ("en", " . "), ("fr", "Just one."), ("en", "a b c " * 4000)] + rows[:3]


@pytest.mark.parametrize("top, share", [(2000, 50), (20, 50), (5, 1)])
def test_equals_a_plain_count(spark, top, share):
    rows = made_up_rows(400)
    docs = spark.createDataFrame([(*r, 1, "w") for r in rows], "lang string, text string, n long, word string").repartition(5)
    got = phrases.best_phrases(docs, top=top, share=share).collect()
    assert sorted(map(tuple, got)) == plain(rows, top, 10, share)


def test_scores_of_huge_counts_are_exact(spark):
    a, l, r = 876_543_210_987, 912_345_678_901, 998_877_665_544
    row = spark.sql(f"select {phrases._score('a', 'l', 'r')} as s from values ({a}L, {l}L, {r}L) as t(a, l, r)").first()
    assert row["s"] == 1_000_000 * a * a // (l * r)


def test_no_rows(spark):
    assert phrases.best_phrases(spark.createDataFrame([], "lang string, text string")).count() == 0
