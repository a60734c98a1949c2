"""Removal of long passages that an earlier document already holds word for word.

A window is a run of ``window`` words.  Every window contains one of its own
document's non-overlapping blocks of half its length.  Blocks found in two
documents therefore mark all places where windows can repeat; only there are
whole windows hashed and compared.  Neighbouring repeated windows add up to the
longest repeated passage.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labcdc.llm import bitfilter
from labcdc.llm.text import LAST_ID, own_exchange, packed_row, use_small_batches
from labcdc.session import materialized

FILTER_BITS = 27  # 16 MB at any size of the corpus
FACTORS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)  # odd numbers, one for each half of a window's hash


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash of each word, unchanged."""
    words = (text or "").encode().split()
    return pd.util.hash_array(np.array(words, dtype=object), categorize=False) if words else np.empty(0, np.uint64)


def rolling(hashes: np.ndarray, length: int, factor: int = FACTORS[0]) -> np.ndarray:
    """The hash of every run of ``length`` words, put together from runs of doubling length."""
    if len(hashes) < length:
        return np.empty(0, np.uint64)
    run, size, out, done = hashes, 1, None, 0
    while True:
        if length & size:
            n = len(hashes) - done - size + 1
            out = run[:n] if out is None else out[:n] * np.uint64(pow(factor, size, 1 << 64)) + run[done:done + n]
            done += size
        if done == length:
            return out ^ (out >> np.uint64(31))
        run = run[:-size] * np.uint64(pow(factor, size, 1 << 64)) + run[size:]
        size *= 2


def _per_text(texts: DataFrame, columns: Callable[[int, int, np.ndarray], list[np.ndarray]], schema: str) -> DataFrame:
    """Rows that ``columns`` makes from the id, key and word hashes of each text."""
    names = [c.split()[0] for c in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, rows = [], 0
            for id_, doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                found.append(columns(id_, doc, word_hashes(text.as_py())))
                rows += len(found[-1][0])
                if rows > 200_000:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], names)
                    found, rows = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], names)

    return texts.select("id", "doc", "text").mapInArrow(run, schema)


def repeated_windows(texts: DataFrame, window: int = 50) -> DataFrame:
    """``doc`` and ``start`` of every window whose words also start in a text with a smaller ``id``."""
    block = window // 2
    spark = texts.sparkSession

    def reference(id_: int, doc: int, hashes: np.ndarray) -> list[np.ndarray]:
        return [rolling(hashes, block)[::block].view(np.int64)]

    known = spark.sparkContext.broadcast(bitfilter.build(_per_text(texts, reference, "block long"), "block", FILTER_BITS))

    def probes(id_: int, doc: int, hashes: np.ndarray) -> list[np.ndarray]:
        runs = rolling(hashes, block)
        at = np.flatnonzero(bitfilter.passes(known.value, runs))
        return [runs[at].view(np.int64), np.full(len(at), id_), at % block == 0]

    # Reference blocks and probes of all texts meet in one aggregate, which needs no pairs.
    shared = (_per_text(texts, probes, "block long, id long, reference boolean").groupBy("block")
              .agg(F.min("id").alias("first"), F.max("id").alias("last"), F.max("reference").alias("reference"))
              .where("reference and first < last").select("block"))
    hits = spark.sparkContext.broadcast(bitfilter.build(shared, "block", FILTER_BITS))

    def extended(id_: int, doc: int, hashes: np.ndarray) -> list[np.ndarray]:
        n = max(len(hashes) - window + 1, 0)
        hit = bitfilter.passes(hits.value, rolling(hashes, block)) if n else np.empty(0, bool)
        # A window is of interest if one of the blocks that start in its first half is shared.
        sums = np.concatenate([[0], np.cumsum(hit)])
        at = np.flatnonzero(sums[window - block + 1:][:n] > sums[:n]) if n else np.empty(0, np.int64)
        a, b = (rolling(hashes, window, f)[at] if n else np.empty(0, np.uint64) for f in FACTORS)
        # 96 bits tell all windows of a large corpus apart and are a quarter less to shuffle than 128.
        return [a.view(np.int64), (b >> np.uint64(32)).astype(np.uint32).view(np.int32), np.full(len(at), id_), np.full(len(at), doc), at.astype(np.int32)]

    windows = _per_text(texts, extended, "a long, b int, id long, doc long, start int")
    firsts = (windows.groupBy("a", "b").agg(F.min("id").alias("first"), F.max("id").alias("last"))
              .where("first < last").select("a", "b", "first"))
    return windows.join(own_exchange(firsts), ["a", "b"]).where("id > first").select("doc", "start")


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 50) -> DataFrame:
    """Each document without the words covered by a window that an earlier document also has.

    Windows are judged on the texts as given.  Returns ``row`` (the input row),
    ``n_words``, ``n_removed`` and ``kept`` (the other words, joined by one
    space).  Rows that share an id are one document; null ids are one document
    that comes last; a null text has no words.
    """
    use_small_batches(docs.sparkSession)
    id_ = F.coalesce(F.col(id_col).cast("long"), F.lit(LAST_ID))
    rows = docs.select(packed_row(docs).alias("row"), id_.alias("id"), F.xxhash64(id_, F.col(text_col)).alias("doc"),
                       F.col(text_col).alias("text"))
    starts = repeated_windows(rows.select("id", "doc", "text"), window).groupBy("doc").agg(F.collect_set("start").alias("starts"))
    starts = materialized(starts)
    known = docs.sparkSession.sparkContext.broadcast(bitfilter.build(starts, "doc", FILTER_BITS))

    @F.pandas_udf("boolean")
    def may_repeat(doc: pd.Series) -> pd.Series:
        return pd.Series(bitfilter.passes(known.value, doc.to_numpy(np.int64).view(np.uint64)))

    @F.pandas_udf("n_words long, n_removed long, kept string")
    def cut(texts: pd.Series, starts: pd.Series) -> pd.DataFrame:
        out = []
        for text, at in zip(texts, starts):
            words = (text or "").encode().split()
            if at is None:
                out.append((len(words), 0, b" ".join(words).decode()))
                continue
            edges = np.zeros(len(words) + 1, np.int64)
            edges[at] += 1
            edges[np.asarray(at) + window] -= 1
            kept = np.flatnonzero(np.cumsum(edges)[:-1] == 0)
            out.append((len(words), len(words) - len(kept), b" ".join([words[i] for i in kept]).decode()))
        return pd.DataFrame(out, columns=["n_words", "n_removed", "kept"])

    # Texts without a repeat, which are most, need no shuffle.
    alone = rows.where(~may_repeat("doc")).withColumn("starts", F.lit(None).cast("array<int>"))
    joined = rows.where(may_repeat("doc")).join(starts, "doc", "left")
    return alone.unionByName(joined).select("row", cut("text", "starts").alias("cut")).select("row", "cut.*")
