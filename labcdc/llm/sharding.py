"""Shards of nearly equal size in bytes, with equal texts side by side."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labcdc.llm.text import LAST_ID
from labcdc.session import materialized

RANGES = 512  # key ranges, at least, that are summed and sorted apart
MOST_RANGES = 8192  # bounds what the driver holds: SAMPLES keys for each
RANGE_BYTES = 1 << 30  # text in a range, more once there are MOST_RANGES
SAMPLES = 32  # keys drawn for each range
SMALLEST = -(1 << 63)
Key = tuple[int, int, int]


def _sample(keys: DataFrame, total: int, wanted: int) -> list[Key]:
    """About ``wanted`` keys in order, drawn with a chance that follows the size of the row."""
    chance = F.col("size") * (wanted / max(total, 1))
    return sorted((r.text_hash, r.id, r.nth) for r in keys.where(F.rand(7) < chance).select("text_hash", "id", "nth").collect())


def _ranged(keys: DataFrame, bounds: list[Key]) -> DataFrame:
    known = np.array(bounds, np.int64).reshape(-1, 3).T

    @F.arrow_udf("int")
    def place(text_hash: pa.Array, id_: pa.Array, nth: pa.Array) -> pa.Array:
        # Bounds and keys are sorted together, a bound before a key equal to it; the bounds up to a key are its range.
        keys = [np.concatenate([b, k.to_numpy()]) for b, k in zip(known, (text_hash, id_, nth))]
        is_key = np.arange(len(keys[0])) >= known.shape[1]
        order = np.lexsort((is_key, *reversed(keys)))
        place = np.empty(len(order), np.int32)
        place[order] = np.cumsum(~is_key[order])
        return pa.array(place[known.shape[1]:])

    return keys.withColumn("range", place("text_hash", "id", "nth"))


def split_ranges(keys: DataFrame) -> tuple[list[Key], list[tuple[int, int, int]]]:
    """Boundaries of the key ranges, and the number, bytes and rows of each range that has rows.

    The first boundaries lie between texts.  A range over twice the mean size
    is divided again by samples of its own, then also between copies of a text.
    """
    total = keys.agg(F.sum("size")).first()[0] or 0
    ranges = min(max(RANGES, total // RANGE_BYTES), MOST_RANGES)
    drawn = _sample(keys, total, ranges * SAMPLES)
    bounds = sorted({(h, SMALLEST, SMALLEST) for h, _, _ in drawn[SAMPLES::SAMPLES]})
    while True:
        sums = sorted((r.range, r.bytes, r.rows) for r in _ranged(keys, bounds).groupBy("range").agg(
            F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows")).collect())
        over = [r for r, size, rows in sums if size > 2 * total / ranges and rows > 1]
        inner = _ranged(keys, bounds).where(F.col("range").isin(over)) if over else None
        more = set(_sample(inner, total, ranges * SAMPLES)[SAMPLES // 2::SAMPLES // 2]) - set(bounds) if over else set()
        if not more:
            return bounds, sums
        bounds = sorted(more.union(bounds))


def _small(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A table with one row for each range or shard, small enough to broadcast by construction."""
    return F.broadcast(spark.createDataFrame(rows, schema))


def assign_shards(docs: DataFrame, shards: int = 8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The shard and the place in it of every row.

    Rows are put in order of a hash of their text, so copies are neighbours,
    and the order is cut where the running size passes each shard's share.
    Copies stay together unless they weigh over a hundredth of a shard.

    Returns ``id``, ``size`` (bytes of the text in UTF-8 plus one), ``crc``
    (CRC-32 of the text), ``shard`` and ``slot`` (gapless from 0).  A null text
    is empty; null ids come last among copies; repeated rows all get a place.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    keys = materialized(docs.select(
        F.coalesce(F.col(id_col).cast("long"), F.lit(LAST_ID)).alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(F.encode(text, "utf-8")).alias("crc"), F.xxhash64(text).alias("text_hash"), F.monotonically_increasing_id().alias("nth")))
    bounds, sums = split_ranges(keys)
    before, bytes_, rows = [], 0, 0
    for number, size, count in sums:
        before.append((number, bytes_, rows))
        bytes_, rows = bytes_ + size, rows + count
    ordered = Window.partitionBy("range").orderBy("text_hash", "id", "nth")
    copies = Window.partitionBy("range", "text_hash")
    share = max(bytes_, 1) / shards
    placed = (_ranged(keys, bounds).join(_small(spark, before, "range int, bytes_before long, rows_before long"), "range")
              .withColumn("start", F.col("bytes_before") + F.sum("size").over(ordered) - F.col("size"))
              .withColumn("row", F.col("rows_before") + F.row_number().over(ordered) - 1)
              .withColumn("cut_at", F.when(F.sum("size").over(copies) <= share / 100, F.min("start").over(copies)).otherwise(F.col("start")))
              .select("id", "size", "crc", F.least(F.floor(F.col("cut_at") / share), F.lit(shards - 1)).cast("int").alias("shard"), "row"))
    placed = materialized(placed)
    first = [(r.shard, r.row) for r in placed.groupBy("shard").agg(F.min("row").alias("row")).collect()]
    return placed.join(_small(spark, first, "shard int, first_row long"), "shard").select(
        F.nullif("id", F.lit(LAST_ID)).alias("id"), "size", "crc", "shard", (F.col("row") - F.col("first_row")).alias("slot"))
