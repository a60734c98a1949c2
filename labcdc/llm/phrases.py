"""Phrases of two and three words that occur together far more often than their parts would suggest.

A phrase of count ``a`` cut into parts of counts ``l`` and ``r`` scores
``a * a / (l * r)``, over its lowest cut.  Pairs of words are counted first.
No phrase that goes on from a pair can score more than the pair's count over
that of its first word, so pairs are continued best bound first: those that can
still reach a language's best phrases, and those needed to tell whether one of
these is only a part of a longer phrase.  The bound is lowered until the
phrases above it are enough.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labcdc.llm import bitfilter
from labcdc.llm.text import own_exchange, use_small_batches
from labcdc.session import materialized

SCALE = 1_000_000
FILTER_BITS = 27  # 16 MB at any size of the corpus
# A byte that UTF-8 never uses stands for the end of a piece.
END = b"\xff"
TO_PLAIN = bytes.maketrans(b".,;:!?\n\x0b\x0c\r", END * 10)
MIX = np.uint64(0x9E3779B97F4A7C15)


def _joined(*hashes: np.ndarray) -> np.ndarray:
    """One hash of several in a row, for the filters."""
    out = hashes[0]
    for h in hashes[1:]:
        out = (out ^ (out >> np.uint64(32))) * MIX + h
    return out ^ (out >> np.uint64(29))


class Words:
    """The words of some texts of one language: a number for each, and the hashes of the distinct ones."""

    def __init__(self, lang: str, texts: list[str]):
        raw = END.join(t.encode() for t in texts).lower().translate(TO_PLAIN).replace(END, b" " + END + b" ")
        codes, distinct = pd.factorize(np.array(raw.split() + [END], dtype=object))
        self.distinct = distinct
        salt = pd.util.hash_array(np.array([lang], dtype=object))[0]
        self.hashes = _joined(np.full(len(distinct), salt), pd.util.hash_array(distinct, categorize=False))
        self.end = int(codes[-1])
        self.codes = codes.astype(np.int64)


def _counts(docs: DataFrame, rows: Callable[[str, Words], list], schema: str) -> DataFrame:
    """Rows that ``rows`` makes from the words of each language in a batch of texts."""
    names = [c.split()[0] for c in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_lang: dict[str, list[str]] = {}
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                by_lang.setdefault(lang, []).append(text)
            for lang, texts in by_lang.items():
                out = pa.RecordBatch.from_arrays([pa.array(c) for c in rows(lang, Words(lang, texts))], names)
                for at in range(0, len(out), 100_000):
                    yield out.slice(at, 100_000)

    return docs.mapInArrow(run, schema)


def _together(codes: np.ndarray, at: np.ndarray, length: int) -> tuple[list[np.ndarray], np.ndarray]:
    """The different groups of ``length`` neighbouring words that start at ``at``, and how often each occurs."""
    distinct = int(codes.max()) + 1
    group = codes[at]
    before = []  # three numbers may not fit into 64 bits, so groups are numbered anew before each further word
    for k in range(1, length):
        known, group = np.unique(group, return_inverse=True)
        before.append(known)
        group = group * distinct + codes[at + k]
    group, counts = np.unique(group, return_counts=True)
    words = []
    for known in reversed(before):
        words.append(group % distinct)
        group = known[group // distinct]
    return [group, *reversed(words)], counts


def _signed(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64)


def count_words(docs: DataFrame) -> DataFrame:
    """``x`` (hash), ``lang``, ``word`` and its occurrences ``n``; a null word counts all of its language."""
    def rows(lang: str, words: Words) -> list:
        n = np.bincount(words.codes, minlength=len(words.distinct))
        n[words.end] = 0
        real = np.flatnonzero(n)
        text = pa.array(words.distinct[real], pa.binary()).cast(pa.string())
        return [np.append(_signed(words.hashes[real]), 0), pa.repeat(lang, len(real) + 1),
                pa.concat_arrays([text, pa.nulls(1, pa.string())]), np.append(n[real], n.sum())]

    return _counts(docs, rows, "x long, lang string, word string, n long").groupBy("x", "lang", "word").agg(F.sum("n").alias("n"))


def count_pairs(docs: DataFrame, frequent: Broadcast) -> DataFrame:
    """``x``, ``y`` and the count ``a`` of neighbouring words that are both in the filter ``frequent``."""
    def rows(lang: str, words: Words) -> list:
        fits = bitfilter.passes(frequent.value, words.hashes)
        fits[words.end] = False
        fits = fits[words.codes]
        groups, n = _together(words.codes, np.flatnonzero(fits[:-1] & fits[1:]), 2)
        return [*(_signed(words.hashes[g]) for g in groups), n]

    return _counts(docs, rows, "x long, y long, a long").groupBy("x", "y").agg(F.sum("a").alias("a"))


def count_triples(docs: DataFrame, frequent: Broadcast, growing: Broadcast) -> DataFrame:
    """``x``, ``y``, ``z`` and the count ``a`` of three words whose pairs are in ``frequent``, one of them in ``growing``."""
    def rows(lang: str, words: Words) -> list:
        pairs = _joined(words.hashes[words.codes[:-1]], words.hashes[words.codes[1:]])
        inner = (words.codes[:-1] != words.end) & (words.codes[1:] != words.end)
        known, grows = (inner & bitfilter.passes(f.value, pairs) for f in (frequent, growing))
        at = np.flatnonzero(known[:-1] & known[1:] & (grows[:-1] | grows[1:]))
        groups, n = _together(words.codes, at, 3)
        return [*(_signed(words.hashes[g]) for g in groups), n]

    return _counts(docs, rows, "x long, y long, z long, a long").groupBy("x", "y", "z").agg(F.sum("a").alias("a"))


def _pair_filter(pairs: DataFrame) -> np.ndarray:
    @F.arrow_udf("long")
    def joined(x: pa.Array, y: pa.Array) -> pa.Array:
        return pa.array(_signed(_joined(x.to_numpy().view(np.uint64), y.to_numpy().view(np.uint64))))

    return bitfilter.build(pairs.select(joined("x", "y").alias("pair")), "pair", FILTER_BITS)


def _score(a: str, l: str, r: str) -> str:
    """SQL of ``SCALE * a * a / (l * r)`` rounded down, exact for counts of up to 15 digits."""
    a, l, r = (f"cast({c} as decimal(15,0))" for c in (a, l, r))
    return f"(({a} * {a} * {SCALE}) div ({l} * {r}))"


def _scored_pairs(docs: DataFrame, words: DataFrame, least: int) -> DataFrame:
    """Pairs found ``least`` times or more, with the counts of both words, the score and the bound of what goes on from them."""
    frequent = docs.sparkSession.sparkContext.broadcast(bitfilter.build(words, "x", FILTER_BITS))
    pairs = count_pairs(docs, frequent).where(F.col("a") >= least)
    left, right = words.select("x", "lang", F.col("n").alias("l")), words.select(F.col("x").alias("y"), F.col("n").alias("r"))
    return (pairs.join(own_exchange(left), "x").join(own_exchange(right), "y")
            .withColumn("score", F.expr(_score("a", "l", "r"))).withColumn("bound", F.expr(f"{SCALE} * a div l")))


def _limits(pairs: DataFrame, enough: int) -> DataFrame:
    """Per language the score of its pair number ``enough``, or 0 if it has fewer."""
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score")))
    best = pairs.select("lang", "score", rank.alias("rank")).where(F.col("rank") <= enough)
    return best.groupBy("lang").agg(F.when(F.count("*") == enough, F.min("score")).otherwise(0).alias("limit"))


def _phrases_above(docs: DataFrame, pairs: DataFrame, limits: DataFrame, known: Broadcast, least: int, share: int) -> DataFrame:
    """Every phrase that scores its language's limit or more and is not mostly part of a longer one."""
    pairs = pairs.join(limits, "lang")
    growing = docs.sparkSession.sparkContext.broadcast(_pair_filter(pairs.where("bound >= limit")))
    triples = count_triples(docs, known, growing).where(F.col("a") >= least)
    start = pairs.select("x", "y", "lang", "limit", F.col("l").alias("f_x"), F.col("a").alias("f_xy"))
    rest = pairs.select(F.col("x").alias("y"), F.col("y").alias("z"), F.col("a").alias("f_yz"), F.col("r").alias("f_z"))
    triples = materialized(
        triples.join(start, ["x", "y"]).join(rest, ["y", "z"])
        .withColumn("first", F.expr(_score("a", "f_x", "f_yz"))).withColumn("second", F.expr(_score("a", "f_xy", "f_z")))
        .select("lang", "limit", "x", "y", "z", "a", F.least("first", "second").alias("score"),
                F.expr("if(first <= second, f_x, f_xy)").alias("l"), F.expr("if(first <= second, f_yz, f_z)").alias("r")))
    parts = triples.select("x", "y", "a").unionAll(triples.select("y", "z", "a"))
    longer = parts.groupBy("x", "y").agg(F.max("a").alias("longer"))
    whole = (pairs.where("score >= limit").join(longer, ["x", "y"], "left")
             .where(F.coalesce(100 * F.col("longer") < share * F.col("a"), F.lit(True))))
    columns = ["lang", "limit", "x", "y", "z", "a", "l", "r", "score"]
    return whole.withColumn("z", F.lit(None).cast("long")).select(columns).unionAll(triples.where("score >= limit").select(columns))


def best_phrases(docs: DataFrame, top: int = 2000, least: int = 10, share: int = 50, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Each language's ``top`` phrases of two or three words by score, then count, then text.

    Words are lower-cased (A-Z) and separated by spaces and tabs; phrases do not
    cross ``.,;:!?`` or line ends.  A phrase needs ``least`` occurrences, and is
    left out if a longer phrase around it has ``share`` percent of them.
    Returns ``lang``, ``rank``, ``phrase``, its count ``a``, the counts ``l``
    and ``r`` of its two parts, the language's word count ``n`` and ``score``
    (in millionths, rounded down).

    A null language is ``und``; null and empty texts have no words, repeated
    rows count as often as they occur, other columns are not looked at, and an
    empty table gives an empty result.  Texts are read one batch after another;
    a task must hold the longest text about twenty times.
    """
    spark = docs.sparkSession
    use_small_batches(spark)
    docs = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).alias("text")).where("text <> ''")
    counted = materialized(count_words(docs).where((F.col("n") >= least) | F.col("word").isNull()))
    words = counted.where(F.col("word").isNotNull())
    pairs = materialized(_scored_pairs(docs, words, least))
    known = spark.sparkContext.broadcast(_pair_filter(pairs))
    enough = 2 * top
    while True:
        limits = materialized(_limits(pairs, enough))
        found = materialized(_phrases_above(docs, pairs, limits, known, least, share))
        numbers = limits.join(found.groupBy("lang").agg(F.count("*").alias("found")), "lang", "left")
        if not numbers.where((F.col("limit") > 0) & (F.coalesce("found", F.lit(0)) < top)).head(1):
            break
        enough *= 4
    for c in "xyz":
        found = found.join(words.select(F.col("x").alias(c), F.col("word").alias(f"word_{c}")), c, "left")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    totals = counted.where(F.col("word").isNull()).select("lang", "n")
    return (found.withColumn("phrase", F.concat_ws(" ", "word_x", "word_y", "word_z")).withColumn("rank", rank).where(F.col("rank") <= top)
            .join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
