"""Stretches of a text that repeat themselves: the same words over and over at a fixed distance.

A run of period ``q`` is a longest stretch in which words ``q`` apart are
equal, with no smaller period.  Short periods are found by comparing every word
with the one ``q`` places on.  Longer ones are looked for scale by scale, each
covering periods from ``p`` up to ``2 * p``: the smallest hash of the word
groups in a window comes back one period later, so equal minima at such a
distance mark where a run may lie, and comparing the words around them gives
its ends.  Word groups that themselves lie in a run of a much shorter period
are left out of the minima, or a text like ``a a a ...`` would give pairs
without number.  Runs that have no other groups consist of two neighbouring
runs of that shorter period, and follow from their ends.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labcdc.llm.passages import rolling
from labcdc.llm.text import packed_row, use_small_batches

NONE = np.uint64((1 << 64) - 1)
RUN = "struct<start:long,length:long,period:long>"


def _first_difference(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading elements of ``a`` and ``b`` are equal, read in growing pieces."""
    n, at, step = min(len(a), len(b)), 0, 64
    while at < n:
        differs = a[at:min(at + step, n)] != b[at:min(at + step, n)]
        if differs.any():
            return at + int(differs.argmax())
        at, step = at + step, step * 2
    return n


def _widened(x: np.ndarray, start: int, end: int, q: int) -> tuple[int, int]:
    """The longest stretch around ``[start, end)`` whose words equal those ``q`` places on."""
    end += _first_difference(x[end:], x[end + q:])
    start -= _first_difference(x[:start][::-1], x[:start + q][::-1])
    return start, end


def _windowed(pick: np.ufunc, x: np.ndarray, width: int) -> np.ndarray:
    """``pick`` over every ``width`` neighbouring elements."""
    out, size = x, 1
    while size * 2 <= width:
        out = pick(out[:-size], out[size:])
        size *= 2
    return pick(out[:len(x) - width + 1], out[width - size:][:len(x) - width + 1])


def _runs_at(x: np.ndarray, q: int, shortest: int) -> np.ndarray:
    """Runs of period ``q`` (or a divisor of it) by comparing all words."""
    equal = np.flatnonzero(x[:-q] == x[q:])
    breaks = np.flatnonzero(np.diff(equal) != 1)
    first = np.concatenate([[0], breaks + 1])
    last = np.concatenate([breaks, [len(equal) - 1]])
    long = np.flatnonzero(last - first + 1 >= max(shortest - q, q)) if len(equal) else []
    start, end = equal[first[long]], equal[last[long]] + 1
    return np.stack([start, end - start + q, np.full(len(start), q)], 1)


def _smallest_periods(runs: np.ndarray) -> np.ndarray:
    """Sorted by start; of one stretch found under several periods only the smallest counts."""
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    again = np.all(runs[1:, :2] == runs[:-1, :2], axis=1)
    return runs[np.concatenate([[True], ~again])] if len(runs) else runs


def _seeds(x: np.ndarray, hashes: np.ndarray, known: np.ndarray, p: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and distances from ``p`` up to ``2 * p`` of equal window minima."""
    m = p // 4
    groups = rolling(hashes, m)
    inner = known[(known[:, 2] * 2 <= m) & (known[:, 1] >= m)]
    edges = np.zeros(len(groups) + 1, np.int64)
    np.add.at(edges, inner[:, 0], 1)
    np.add.at(edges, inner[:, 0] + inner[:, 1] - m + 1, -1)
    groups[np.cumsum(edges)[:-1] > 0] = NONE
    width = p - m + 1
    least = _windowed(np.minimum, groups, width)
    reach = np.concatenate([np.zeros(width - 1, np.uint64), least, np.zeros(width - 1, np.uint64)])
    at = np.flatnonzero((_windowed(np.maximum, reach, width) == groups) & (groups != NONE))
    at = at[np.lexsort((at, groups[at]))]
    places, distances, step = [at[:0]], [at[:0]], 1
    while step < len(at):  # equal groups lie over m / 2 apart, so this ends after at most 16 steps
        gap = np.where(groups[at[step:]] == groups[at[:-step]], at[step:] - at[:-step], 2 * p)
        if gap.min() >= 2 * p:
            break
        fits = (gap >= p) & (gap < 2 * p)
        places.append(at[:-step][fits])
        distances.append(gap[fits])
        step += 1
    return np.concatenate(places), np.concatenate(distances)


def _runs_over_joints(x: np.ndarray, hashes: np.ndarray, known: np.ndarray, p: int) -> list[tuple[int, int, int]]:
    """Runs of periods from ``p`` up to ``2 * p`` made of two touching runs of one much shorter period."""
    inner = known[(known[:, 2] * 8 <= p) & (known[:, 1] * 2 >= p)]
    inner = inner[np.lexsort((inner[:, 0], inner[:, 2]))]
    ends = inner[:, 0] + inner[:, 1]
    found = []
    for k in np.flatnonzero((inner[1:, 2] == inner[:-1, 2]) & (inner[1:, 0] <= ends[:-1])):
        d, s1, e1, s2, e2 = int(inner[k, 2]), int(inner[k, 0]), int(ends[k]), int(inner[k + 1, 0]), int(ends[k + 1])
        turn = np.flatnonzero(rolling(hashes[s2:s2 + 2 * d], d) == rolling(hashes[e1 - d:e1], d))
        if not len(turn):
            continue
        shift = s2 + int(turn[0]) - (e1 - d)
        for q in range(p + (shift - p) % d, 2 * p, d):
            start, end = max(s1, s2 - q), min(e1, e2 - q)
            if end - start >= q:
                start, end = _widened(x, start, end, q)
                found.append((start, end - start + q, q))
    return found


def find_runs(x: np.ndarray, longest: int, shortest: int = 12, scanned: int = 48) -> np.ndarray:
    """All runs of ``x`` as rows ``start, length, period``, by start and then period.

    A run has at least ``shortest`` elements and two periods.  ``longest`` is a
    bound on the length of any run; periods below ``scanned`` are compared directly.
    """
    least = min(shortest, scanned // 4)
    runs = [np.empty((0, 3), np.int64)]
    for q in range(1, min(scanned, longest // 2 + 1)):
        runs.append(_runs_at(x, q, least))
    known = _smallest_periods(np.concatenate(runs))
    hashes = (x.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    hashes ^= hashes >> np.uint64(29)
    p = scanned
    while 2 * p <= longest:
        found = _runs_over_joints(x, hashes, known, p)
        places, distances = _seeds(x, hashes, known, p)
        order = np.lexsort((places, distances))
        places, distances = places[order], distances[order]
        at = 0
        while at < len(places):
            i, q = int(places[at]), int(distances[at])
            start, end = _widened(x, i, i, q)
            if end - start >= q:
                found.append((start, end - start + q, q))
            # Other seeds of this distance in the same stretch lead to the same run.
            of_distance = np.searchsorted(distances, q, "right")
            at += max(1, int(np.searchsorted(places[at:of_distance], end)))
        known = _smallest_periods(np.concatenate([known, np.array(found, np.int64).reshape(-1, 3)]))
        p *= 2
    known = known[known[:, 1] >= shortest]
    return known[np.lexsort((known[:, 2], known[:, 0]))]


def _collapsed(texts: pa.Array, shortest: int) -> pa.Array:
    """Words, runs and remaining text of each text; all texts of a batch are searched as one sequence."""
    words = [(t.as_py() or "").encode().split() for t in texts]
    sizes = np.array([len(w) for w in words], np.int64)
    # Longest first, and an element of its own after each text, so that no run crosses from one to the next.
    order = np.argsort(-sizes, kind="stable")
    flat = np.array([w for k in order for w in words[k] + [None]], dtype=object)
    x, _ = pd.factorize(flat)
    stops = np.flatnonzero(x < 0)
    x[stops] = len(x) + np.arange(len(stops))
    runs, after, size = [], 0, 0
    # Texts of similar length are searched together.
    begin = 0
    starts = np.concatenate([[0], stops + 1])
    while begin < len(order) and sizes[order[begin]]:
        longest = int(sizes[order[begin]])
        end = int(np.searchsorted(-sizes[order], -(longest // 2), "left"))
        end = max(end, begin + 1)
        found = find_runs(x[starts[begin]:starts[end]], longest, shortest)
        found[:, 0] += starts[begin]
        runs.append(found)
        begin = end
    runs = np.concatenate(runs) if runs else np.empty((0, 3), np.int64)
    # A word goes if a run holds it after the run's first period.
    edges = np.zeros(len(x) + 1, np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(edges)[:-1] == 0
    text_of = np.searchsorted(starts, runs[:, 0], "right") - 1
    bounds = np.searchsorted(text_of, np.arange(len(order) + 1))
    found, left = [None] * len(words), [None] * len(words)
    for k, doc in enumerate(order):
        mine = runs[bounds[k]:bounds[k + 1]]
        found[doc] = [{"start": int(s - starts[k]), "length": int(n), "period": int(q)} for s, n, q in mine]
        stay = flat[starts[k]:stops[k]]
        left[doc] = b" ".join(stay[kept[starts[k]:stops[k]]] if len(mine) else stay).decode()
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
    return pa.StructArray.from_arrays([pa.array(sizes), pa.array(found, pa.list_(run)), pa.array(left, pa.string())],
                                      ["n_words", "runs", "kept"])


def collapse_runs(docs: DataFrame, text_col: str = "text", shortest: int = 12) -> DataFrame:
    """Each text with its runs, and without the words that only repeat a run's first period.

    Returns ``row`` (the input row, whatever its columns are called),
    ``n_words``, ``runs`` (start, length and period in words, by start, then
    period) and ``kept`` (the other words, joined by one space).  A run has at
    least ``shortest`` words.  Each row stands for itself: nothing is shuffled,
    repeated rows give equal results, an empty table an empty one, and a null
    or empty text has no words and no runs.  A text is searched whole, so the
    longest one must fit a task's memory about twenty times.
    """
    use_small_batches(docs.sparkSession)

    @F.arrow_udf(f"n_words long, runs array<{RUN}>, kept string")
    def collapse(texts: pa.Array) -> pa.Array:
        return _collapsed(texts, shortest)

    return docs.select(packed_row(docs).alias("row"), collapse(F.col(text_col).cast("string")).alias("found")).select("row", "found.*")


def longest_run(runs: Column) -> Column:
    """The longest run; of equally long ones the first, then the one of smallest period."""
    keys = F.transform(runs, lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period")))
    best = F.array_max(keys)
    return F.when(best.isNotNull(), F.struct((-best["start"]).alias("start"), best["length"].alias("length"), (-best["period"]).alias("period")))


def run_digests(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Per document: its number of runs, its longest run, and digests of all runs and of the collapsed text."""
    found = collapse_runs(docs).withColumn("longest", longest_run(F.col("runs")))
    lines = F.transform("runs", lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n")))
    return found.select(
        F.col(f"row.{id_col}").alias(id_col), F.size("runs").cast("long").alias("n_runs"), "longest.start", "longest.length", "longest.period",
        F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        F.sha2(F.encode(F.array_join(lines, ""), "utf-8"), 256).alias("runs_sha256"),
        F.sha2(F.encode("kept", "utf-8"), 256).alias("collapsed_sha256"))
