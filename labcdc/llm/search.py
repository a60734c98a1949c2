"""Exact search for the vectors with the highest inner products.

Similar vectors are laid side by side and cut into blocks.  A block's largest
and smallest value in each component bound the score that any of its vectors
can reach.  Each query takes the blocks in the order of these bounds and stops
at the first that cannot improve its results.

The index is a table of ranges, each one row of many blocks.  A range is only
sent the queries that its bounds leave open, several hundred at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labcdc.session import new_run_dir

SAMPLE = 1024  # vectors that order all others, and give each query its first results to beat
BLOCK = 256  # vectors in a block
RANGE = 1 << 15  # vectors in a range, more once there are MOST_RANGES
MOST_RANGES = 4096  # bounds what the driver holds: two vectors for each range
QUERIES = 512  # queries that search a range together
LOWEST, LAST = -(1 << 63), (1 << 63) - 1


def whole_vectors(vectors: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """``id`` and ``vector``, the components multiplied by ``scale`` and rounded down."""
    x = F.col(vector_col)
    finite = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return vectors.where(F.col(id_col).isNotNull() & x.isNotNull() & finite).select(
        F.col(id_col).cast("long").alias("id"), F.transform(x, lambda c: F.floor(c.cast("double") * scale)).alias("vector"))


def _matrix(column: pa.Array) -> np.ndarray:
    """Lists of numbers as rows; shorter ones end in zeros."""
    sizes = column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(sizes), int(sizes.max(initial=0))), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def _stacked(parts: list[np.ndarray]) -> np.ndarray:
    width = max(p.shape[1] for p in parts)
    return np.concatenate([np.pad(p, ((0, 0), (0, width - p.shape[1]))) for p in parts])


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of the rows, exact; components that one side lacks count as zero."""
    width = min(a.shape[1], b.shape[1])
    a, b = a[:, :width], b[:, :width]
    if width * float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) < 2 ** 53:
        return (a.astype(float) @ b.T.astype(float)).astype(np.int64)
    return a @ b.T


def _bounds(asked: np.ndarray, top: np.ndarray, low: np.ndarray) -> np.ndarray:
    """The highest score each query could have with any vector between ``low`` and ``top``, or a little more."""
    width = min(asked.shape[1], top.shape[1])
    ends = [(pick(asked[:, :width], 0).astype(float), end[:, :width].astype(float)) for pick, end in ((np.maximum, top), (np.minimum, low))]
    sums = sum(a @ b.T for a, b in ends)
    if width * max(np.abs(a).max(initial=0) for a, _ in ends) * max(np.abs(b).max(initial=0) for _, b in ends) >= 2 ** 52:
        sums += 1e-12 * sum(np.abs(a) @ np.abs(b).T for a, b in ends)  # rounding must not lower a bound
    return np.minimum(sums, 2.0 ** 63 - 1024).astype(np.int64)


def _best(query: np.ndarray, score: np.ndarray, id_: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Which results are among the first ``k`` of their query, in order, and their ranks from 0."""
    order = np.lexsort((id_, -score, query))
    sorted_ = query[order]
    rank = np.arange(len(order)) - np.searchsorted(sorted_, sorted_)
    return order[rank < k], rank[rank < k]


class Search:
    """Results of a set of queries, and the score and id that further ones have to beat."""

    def __init__(self, ids: np.ndarray, asked: np.ndarray, k: int, least: np.ndarray | None = None, last: np.ndarray | None = None):
        self.ids, self.asked, self.k = ids, asked, k
        self.least = np.full(len(ids), LOWEST) if least is None else least.copy()
        self.last = np.full(len(ids), LAST) if last is None else last.copy()
        self.found = [np.empty(0, np.int64)] * 3  # query, score, id

    def open(self, bounds: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Whether vectors with these highest scores and smallest ids could still be results."""
        return (bounds > self.least) | ((bounds == self.least) & (first <= self.last))

    def add(self, who: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, ...]:
        """Those of the given vectors that improve the results of the queries ``who``."""
        scores = _products(self.asked[who], vectors)
        least, last = self.least[who, None], self.last[who, None]
        better = ((scores > least) | ((scores == least) & (ids <= last))) & (ids != self.ids[who, None])
        query, at = np.nonzero(better)
        return who[query], scores[query, at], ids[at]

    def merge(self, found: list[tuple[np.ndarray, ...]]) -> None:
        query, score, id_ = (np.concatenate(c) for c in zip(self.found, *found))
        keep, rank = _best(query, score, id_, self.k)
        self.found = [query[keep], score[keep], id_[keep]]
        full = rank == self.k - 1
        self.least[self.found[0][full]] = self.found[1][full]
        self.last[self.found[0][full]] = self.found[2][full]

    def through(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Search a range of vectors, each query its most promising blocks first."""
        starts = np.arange(0, len(ids), BLOCK)
        first = np.minimum.reduceat(ids, starts)
        bounds = _bounds(self.asked, np.maximum.reduceat(vectors, starts), np.minimum.reduceat(vectors, starts))
        order = np.lexsort((np.broadcast_to(first, bounds.shape), -bounds))
        alive = np.arange(len(self.ids))
        for step in range(len(starts)):
            block = order[:, step]
            alive = alive[self.open(bounds[np.arange(len(block)), block], first[block])[alive]]
            if not len(alive):
                break
            found = []
            for b in np.unique(block[alive]):
                rows = slice(starts[b], starts[b] + BLOCK)
                found.append(self.add(alive[block[alive] == b], ids[rows], vectors[rows]))
            self.merge(found)


def _chain(sample: np.ndarray) -> np.ndarray:
    """The sample in an order in which neighbours are alike."""
    left, order = np.arange(1, len(sample)), [0]
    while len(left):
        gap = ((sample[left] - sample[order[-1]]).astype(float) ** 2).sum(1)
        order.append(int(left[gap.argmin()]))
        left = np.delete(left, gap.argmin())
    return sample[order]


def _unpacked(raw: pa.Scalar, rows: int) -> np.ndarray:
    return np.frombuffer(raw.as_buffer(), np.int64).reshape(rows, -1)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding",
            scale: int = 1024) -> DataFrame:
    """For each query the ``k`` rows of ``vectors`` with the highest inner products.

    Returns ``query``, ``rank`` (from 1), ``id`` and ``score``; equal scores go
    by the smaller id, and a query with fewer than ``k`` others gets all.
    Components are multiplied by ``scale`` and rounded down first; scores are
    exact up to 63 bits.  Rows that carry the query's own id are not results.

    Rows without id or vector, or with a null or infinite component or one that
    is no number, take no part.  A repeated row of ``vectors`` can be a result
    as often as it occurs.  Of queries with the same id the one with the
    greatest vector counts.  Of vectors of different lengths the shorter counts
    as zero at the end.  Empty tables give an empty result.
    """
    spark = vectors.sparkSession
    rows = whole_vectors(vectors, id_col, vector_col, scale)
    asked = whole_vectors(queries, id_col, vector_col, scale).groupBy("id").agg(F.max("vector").alias("vector"))
    some = rows.orderBy(F.xxhash64("id"), "id", "vector").limit(SAMPLE).toArrow().combine_chunks()
    result = "query long, id long, score long"
    if not len(some):
        return spark.createDataFrame([], result).select("query", F.lit(1).alias("rank"), "id", "score")
    sample_ids, sample = some["id"].to_numpy(), _matrix(some["vector"].combine_chunks())
    centres = _chain(sample)

    @F.arrow_udf("int")
    def place(column: pa.Array) -> pa.Array:
        near = _products(_matrix(column), centres) - (centres.astype(float) ** 2).sum(1) / 2
        return pa.array(near.argmax(1).astype(np.int32))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(b["place"][0].as_py(), b["id"].to_numpy(), _matrix(b["vector"])) for b in batches if len(b)]
        if parts:
            ids, matrix = np.concatenate([p[1] for p in parts]), _stacked([p[2] for p in parts])
            yield pa.RecordBatch.from_pylist([{
                "range": f"{parts[0][0]}-{ids[0]}", "first": int(ids.min()), "ids": ids.tobytes(), "vectors": matrix.tobytes(),
                "top": matrix.max(0).tolist(), "low": matrix.min(0).tolist()}])

    count = min(MOST_RANGES, rows.count() // RANGE + 1)
    folder = new_run_dir(spark, "vectors")
    (rows.withColumn("place", place("vector")).repartitionByRange(count, "place", "id").sortWithinPartitions("place", "id")
     .mapInArrow(packed, "range string, first long, ids binary, vectors binary, top array<long>, low array<long>")
     .write.parquet(folder))
    ranges = spark.read.parquet(folder)
    known = ranges.select("range", "first", "top", "low").toArrow().combine_chunks()
    names, first = known["range"].to_pylist(), known["first"].to_numpy()
    top, low = (_matrix(known[c].combine_chunks()) for c in ("top", "low"))

    def addressed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), QUERIES):
                part = batch.slice(at, QUERIES)
                search = Search(part["id"].to_numpy(), _matrix(part["vector"]), k)
                search.merge([search.add(np.arange(len(part)), sample_ids, sample)])
                bounds = _bounds(search.asked, top, low)
                for r, name in enumerate(names):
                    who = np.flatnonzero(search.open(bounds[:, r], first[r]))
                    if len(who):
                        yield pa.RecordBatch.from_pylist([{
                            "range": name, "asking": search.ids[who].tobytes(), "asked": search.asked[who].tobytes(),
                            "least": search.least[who].tobytes(), "last": search.last[who].tobytes()}])

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in range(len(batch)):
                ids, asking, least, last = (np.frombuffer(batch[c][r].as_buffer(), np.int64) for c in ("ids", "asking", "least", "last"))
                search = Search(asking, _unpacked(batch["asked"][r], len(asking)), k, least, last)
                search.through(ids, _unpacked(batch["vectors"][r], len(ids)))
                query, score, id_ = search.found
                yield pa.RecordBatch.from_arrays([pa.array(asking[query]), pa.array(id_), pa.array(score)], ["query", "id", "score"])

    # Queries that are alike search the same ranges, so they travel together.
    open_ = (asked.withColumn("place", place("vector")).sortWithinPartitions("place").select("id", "vector")
             .mapInArrow(addressed, "range string, asking binary, asked binary, least binary, last binary"))
    found = open_.join(ranges.select("range", "ids", "vectors"), "range").mapInArrow(searched, result)
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query", "rank", "id", "score")
