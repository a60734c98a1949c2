"""Removal of lines that repeat across documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labcdc.llm.text import LAST_ID, lower_ascii, own_exchange, packed_row, strip, unpacked


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def mark_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        min_chars: int = 10) -> DataFrame:
    """Each document with the lines that an earlier document already has taken out.

    Lines are compared stripped and with A-Z in lower case.  A line of at least
    ``min_chars`` characters found in two or more documents stays only in the
    document with the smallest id, there with all its repeats.

    Returns ``row`` (the input row), ``n_lines``, ``n_dropped`` and ``kept``
    (the other lines in their order).  A null or empty text is one empty line.
    Rows that share an id are one document; null ids are one document that
    comes last.
    """
    base = docs.select(packed_row(docs).alias("row"), F.coalesce(F.col(id_col).cast("long"), F.lit(LAST_ID)).alias("doc"),
                       F.col(text_col).alias("text"))
    base = base.withColumn("text_hash", F.xxhash64("text"))
    lines = base.select("doc", "text_hash", F.posexplode(_lines(F.col("text"))).alias("pos", "line"))
    key = lower_ascii(strip(F.col("line")))
    # Two differently seeded 64-bit hashes: a chance match among all lines of a large corpus stays out of reach.
    keyed = (lines.where(F.char_length(strip(F.col("line"))) >= min_chars)
             .select("doc", "text_hash", "pos", F.xxhash64(key).alias("a"), F.xxhash64(F.lit(1), key).alias("b")))
    shared = (keyed.groupBy("a", "b").agg(F.min("doc").alias("first"), F.max("doc").alias("last"))
              .where("first < last").select("a", "b", "first"))
    drops = (keyed.join(own_exchange(shared), ["a", "b"]).where("doc > first")
             .groupBy("doc", "text_hash").agg(F.collect_set("pos").alias("drops")))
    split = base.join(drops, ["doc", "text_hash"], "left").withColumn("lines", _lines(F.col("text")))
    n = F.size("lines")
    rest = F.array_except(F.sequence(F.lit(0), n - 1), F.col("drops"))
    kept = F.when(F.col("drops").isNull(), F.coalesce("text", F.lit(""))).otherwise(
        F.array_join(F.transform(rest, lambda i: F.get("lines", i)), "\n"))
    return split.select("row", n.cast("long").alias("n_lines"),
                        F.coalesce(F.size("drops"), F.lit(0)).cast("long").alias("n_dropped"), kept.alias("kept"))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        min_chars: int = 10) -> DataFrame:
    """The documents, same columns, without the lines that :func:`mark_repeated_lines` takes out."""
    marked = mark_repeated_lines(docs, id_col, text_col, min_chars)
    return unpacked(marked, "row", text_col, F.col("kept"))
