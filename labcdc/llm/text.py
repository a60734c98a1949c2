"""Column expressions and storage helpers shared by the corpus operators."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The white space that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = " \t\n\x0b\x0c\r"
# Stands in for a null id: one document after all others.
LAST_ID = (1 << 63) - 1


def words(text: Column) -> Column:
    """The words of a text, unchanged and in order; none for a null text."""
    spaced = F.translate(F.coalesce(text, F.lit("")), SPACES[1:], " " * (len(SPACES) - 1))
    return F.array_remove(F.split(spaced, " "), "")


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case, every other character unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def strip(text: Column) -> Column:
    """A text without the white space at both ends."""
    return F.trim(text, F.lit(SPACES))


def packed_row(df: DataFrame) -> Column:
    """All columns of a row as one struct, so that an operator's own columns cannot clash with them."""
    return F.struct(*[F.col(f"`{c}`") for c in df.columns])


def unpacked(df: DataFrame, row: str, text_col: str, text: Column) -> DataFrame:
    """The rows held in ``row``, with their text column replaced."""
    fields = df.schema[row].dataType.fieldNames()
    return df.select(*[(text if f == text_col else F.col(row)[f]).alias(f) for f in fields])


def use_small_batches(spark: SparkSession) -> None:
    """Let the session hand texts to Python in batches of at most 4 MB, however long they are.

    Each task holds a few copies of a batch, in the JVM and in Python.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(4 << 20))


def own_exchange(df: DataFrame) -> DataFrame:
    """The rows dealt out evenly, so that a join on their keys gets exchanges of its own.

    Adaptive execution splits a hot key only in a join that shuffles both
    sides; a side that comes straight from an aggregate on the same keys does not.
    """
    return df.hint("rebalance")
