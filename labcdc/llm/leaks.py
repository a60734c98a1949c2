"""Benchmark items that leaked into training documents, with some words changed or not.

Fixed masks pick a few words out of each window and ignore the others.  A
document and an item that agree in a masked window meet in a join on its hash;
the words around the window then decide.  The masks find every overlap of
``OVERLAP`` words with at most ``CHANGED`` of them changed.  Shorter items, from
``SHORTEST`` words on, are found where a document holds them whole and unchanged.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labcdc.llm import bitfilter
from labcdc.llm.text import LAST_ID, own_exchange
from labcdc.session import materialized

OVERLAP, CHANGED = 15, 2
# Word positions that count in a window; the others are ignored.
MASKS = ((0, 1, 2, 4, 5, 7, 8, 9), (0, 1, 2, 4, 7, 10, 11, 12), (0, 1, 2, 3, 4, 5, 6, 7))
WHOLE = 2  # the mask without gaps, which finds short items
SHORTEST = len(MASKS[WHOLE])  # words of the shortest item that is searched
BEFORE = OVERLAP - min(len(m) for m in MASKS)  # words before a window at which an overlap around it may start
FILTER_BITS = 25  # the filter of benchmark hashes has 2^25 bits (4 MB) at any size of the benchmark
SENT = 1 << 20  # leaking documents (16 bytes each) that are sent to every executor; more are joined by a shuffle
SEED_SCHEMA = "id long, text_hash long, n_words int, pos int, seed long, around array<int>"


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash of each word, in lower case and without punctuation."""
    found = re.findall(r"\w+", (text or "").lower())
    return pd.util.hash_array(np.array(found, dtype=object), categorize=False) if found else np.empty(0, np.uint64)


def masked_hashes(hashes: np.ndarray, mask: tuple[int, ...], salt: int) -> np.ndarray:
    """The hash of every window of the text under one mask, by start position."""
    n = max(len(hashes) - mask[-1], 0)
    total = np.full(n, salt, np.uint64)
    for k, offset in enumerate(mask):
        total += hashes[offset:offset + n] * np.uint64(pow(0x9E3779B97F4A7C15, k + 1, 1 << 64))
    return total ^ (total >> np.uint64(32))


def seeds(texts: DataFrame, bits: np.ndarray | None = None) -> DataFrame:
    """A row for every masked window of ``texts`` (``id``, ``text_hash``, ``text``), with the words around it.

    With ``bits`` only windows that may be in the benchmark are returned.
    Without, the texts are the benchmark's, and a short one has its first window alone.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, marks = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            rows: list[tuple] = []
            for id_, mark, text in zip(ids, marks, batch.column(2)):
                hashes = word_hashes(text.as_py())
                short = len(hashes) < OVERLAP
                if len(hashes) < SHORTEST:
                    continue
                # Words short of either end count as unequal to anything: the two tables get different fillers.
                filler = np.full(OVERLAP, 0 if bits is None else 1, np.int32)
                padded = np.concatenate([filler[:BEFORE], (hashes >> np.uint64(33)).astype(np.int32) + 2 & 0x7FFFFFFF, filler])
                for k, mask in enumerate(MASKS):
                    if short and k != WHOLE:
                        continue
                    found = masked_hashes(hashes if bits is not None or not short else hashes[:SHORTEST], mask, k)
                    where = np.arange(len(found)) if bits is None else np.flatnonzero(bitfilter.passes(bits, found))
                    signed = found.view(np.int64)
                    rows += [(id_, mark, len(hashes), int(p), int(signed[p]), padded[p:p + BEFORE + OVERLAP]) for p in where]
                    if len(rows) > 20_000:
                        yield _batch(rows)
                        rows = []
            if rows:
                yield _batch(rows)

    return texts.select("id", "text_hash", "text").mapInArrow(run, SEED_SCHEMA)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int32())]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                      ["id", "text_hash", "n_words", "pos", "seed", "around"])


def _equal_words() -> Column:
    """The most equal words in any ``OVERLAP`` aligned ones around a window of a document and one of an item."""
    starts = F.sequence(F.lit(1), F.lit(BEFORE + 1))
    best = lambda equal: F.array_max(F.transform(starts, lambda s: F.aggregate(F.slice(equal, s, OVERLAP), F.lit(0), lambda x, y: x + y)))
    # The array around the comparison has it computed once for all starts.
    return F.transform(F.array(F.zip_with("around", "item_around", lambda a, b: F.when(a == b, 1).otherwise(0))), best)[0]


def _enough() -> Column:
    """How many equal words make a passage; null, so no match, for a short document and a long item."""
    return (F.when(F.col("item_words") < OVERLAP, F.col("item_words"))
            .when(F.col("n_words") >= OVERLAP, OVERLAP - CHANGED))


def _windows(docs: DataFrame, benchmark: DataFrame, id_col: str, text_col: str) -> tuple[DataFrame, DataFrame]:
    """Windows of documents that may be in the benchmark, and all windows of its items."""
    items = (benchmark.where(F.col("text").isNotNull()).groupBy("text")
             .agg(F.min(F.coalesce(F.col("item_id").cast("long"), F.lit(LAST_ID))).alias("id")).withColumn("text_hash", F.lit(0).cast("long")))
    known = materialized(seeds(items))
    bits = bitfilter.build(known, "seed", FILTER_BITS)
    probes = seeds(docs.select(*text_key(id_col, text_col), F.col(text_col).alias("text")), bits)
    return probes, known.select("seed", F.col("id").alias("item_id"), F.col("n_words").alias("item_words"), F.col("around").alias("item_around"))


def text_key(id_col: str, text_col: str) -> list[Column]:
    return [F.coalesce(F.col(id_col).cast("long"), F.lit(LAST_ID)).alias("id"), F.xxhash64(text_col).alias("text_hash")]


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pairs of a document and a benchmark item (``item_id``, ``text``) that it holds a passage of.

    A passage is ``OVERLAP`` aligned words of which at most ``CHANGED`` differ;
    case and punctuation do not count.  An item of ``SHORTEST`` to ``OVERLAP - 1``
    words must be there whole, without a change.  Still shorter items are never
    reported: such phrases occur by chance.  Items with the same
    text count as the one with the smallest id; null ids come last.

    Returns ``id``, ``text_hash`` (the document), ``item_id``, ``equal_words``
    (in its best passage) and ``position`` (first word of its first hit).
    """
    probes, known = _windows(docs, benchmark, id_col, text_col)
    hits = probes.join(own_exchange(known), "seed").withColumn("equal_words", _equal_words())
    return (hits.where(F.col("equal_words") >= _enough())
            .groupBy("id", "text_hash", "item_id").agg(F.max("equal_words").alias("equal_words"), F.min("pos").alias("position")))


def without_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents, same columns, that hold no passage of the benchmark.

    Which item a passage is from does not matter here.  Equal windows of many
    items count once, and a document's window is done with at its first match.
    """
    probes, known = _windows(docs, benchmark, id_col, text_col)
    patterns = known.select("seed", F.least("item_words", F.lit(OVERLAP)).alias("item_words"), "item_around").distinct()
    found = probes.join(own_exchange(patterns.withColumnRenamed("seed", "item_seed")),
                        (F.col("seed") == F.col("item_seed")) & (_equal_words() >= _enough()), "left_semi")
    leaked = materialized(found.select(F.col("id").alias("_id"), F.col("text_hash").alias("_hash")).distinct())
    if leaked.count() <= SENT:
        leaked = F.broadcast(leaked)  # the documents stay where they are
    id_, mark = (c for c in text_key(id_col, text_col))
    return docs.join(leaked, (id_ == leaked["_id"]) & (mark == leaked["_hash"]), "left_anti")
