"""Quality rules whose cutoffs carry a guarantee on how many good documents they reject.

Everything is computed with DataFrame functions inside the JVM.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labcdc.llm.text import SPACES, packed_row, strip, words
from labcdc.session import materialized

SYMBOLS = "#*$%&|<>"
WINDOW = 5  # words in a repeated window

# Measures that a rule may cut on, each with the cutoffs tried, strictest first.
RULES: dict[str, tuple[str, tuple[float, ...]]] = {
    "symbol_share": ("n_symbols / greatest(word_chars, 1)", (0.005, 0.01, 0.02, 0.03, 0.05, 0.08, 0.12, 0.2)),
    "dup_line_share": ("n_dup_lines / greatest(n_lines, 1)", (0.05, 0.1, 0.15, 0.2, 0.3, 0.4, 0.5, 0.7)),
}
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")


def _without(text: Column, chars: str) -> Column:
    return F.char_length(F.translate(text, chars, ""))


def measured(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Each input row as ``row``, with the measures of its whole text and ``base_failed``.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_lines`` (lines with a word), ``n_dup_lines`` (those equal to an earlier
    one) and ``n_repeat_words`` (words inside five-word windows that occur
    twice or more).  All are zero for a null or empty text.  The base rule
    fails texts under 10 words or with over 20% repeated words.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    df = docs.select(packed_row(docs).alias("row"), F.col(text_col).alias("text"))
    df = df.select("row", "text", words(text).alias("words"),
                   F.filter(F.split(text, "\n"), lambda x: strip(x) != "").alias("lines"))
    ahead = [lambda i, k=k: F.get("words", i + k) for k in range(1, WINDOW)]
    hashes = F.transform("words", lambda w, i: F.xxhash64(w, *[f(i) for f in ahead]))
    full = F.greatest(F.size("words") - (WINDOW - 1), F.lit(0))
    df = df.select("row", F.size("words").alias("n_words"),
                   _without(text, SPACES).alias("word_chars"),
                   (F.char_length(text) - _without(text, SYMBOLS)).alias("n_symbols"),
                   F.size("lines").alias("n_lines"),
                   (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
                   F.slice(hashes, F.lit(1), full).alias("hashes"))
    # Only a text with some equal windows needs them in order of their hash.
    some = F.size(F.array_distinct("hashes")) < F.size("hashes")
    df = df.withColumn("sorted", F.when(some, F.sort_array(F.transform("hashes", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    twice = F.filter(F.transform("sorted", lambda x, i: F.when(
        (x["h"] == F.get("sorted", i - 1)["h"]) | (x["h"] == F.get("sorted", i + 1)["h"]), x["i"])), lambda i: i.isNotNull())
    covered = F.array_distinct(F.flatten(F.transform(twice, lambda i: F.sequence(i, i + WINDOW - 1))))
    df = df.withColumn("n_repeat_words", F.coalesce(F.size(covered), F.lit(0)))
    # A generator keeps later filters from being pushed down, which would compute the measures again.
    one = F.struct(*[F.col(m).cast("long").alias(m) for m in MEASURES])
    df = df.select("row", F.inline(F.array(one)))
    return df.withColumn("base_failed", (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")))


def _log_binomial_cdf(r: Column, n: Column, p: float) -> Column:
    """log P(X <= r) for X binomial(n, p), summed exactly term by term in logarithms."""
    odds = math.log(p / (1 - p))
    first = n * math.log1p(-p)
    start = F.struct(first.alias("term"), first.alias("total"))

    def add(acc: Column, k: Column) -> Column:
        term = acc["term"] + F.log((n - k + 1) / k) + odds
        top, low = F.greatest(acc["total"], term), F.least(acc["total"], term)
        return F.struct(term.alias("term"), (top + F.log1p(F.exp(low - top))).alias("total"))

    steps = F.when(r > 0, F.sequence(F.lit(1).cast("long"), r)).otherwise(F.array().cast("array<long>"))
    return F.aggregate(steps, start, add, lambda acc: acc["total"])


def certified_cutoffs(good: DataFrame, max_false_rejection: float = 0.01, error: float = 0.05) -> DataFrame:
    """One row, one map column ``cutoffs``: stratum -> rule -> strictest certified cutoff.

    ``good`` holds ``stratum`` and the measures of held-out documents labelled
    good.  A cutoff is certified when the exact binomial test rejects "this
    rule drops ``max_false_rejection`` or more of the good documents of the
    stratum".  A rule's cutoffs are tested from the loosest to the strictest up
    to the first failure, so only the numbers of rules and strata divide the
    error: with probability ``1 - error`` every certified cutoff keeps its promise.

    Strata with too few labels to certify any cutoff are tested together, and
    the promise holds for all their documents as a whole.  A stratum without
    labels has no cutoff and rejects nothing.
    """
    tests = [(rule, sql, cut) for rule, (sql, cuts) in RULES.items() for cut in cuts]
    counts = good.groupBy("stratum").agg(F.count(F.lit(1)).alias("n"), F.array(*[
        F.struct(F.lit(rule).alias("rule"), F.lit(cut).alias("cut"), F.count_if(F.expr(sql) > cut).alias("r"))
        for rule, sql, cut in tests]).alias("tests"))
    everything = Window.partitionBy(F.lit(0))  # one row per stratum
    level = lambda strata: math.log(error / len(RULES)) - F.log(strata)
    enough = F.col("n") * math.log1p(-max_false_rejection) <= level(F.count(F.lit(1)).over(everything))
    alone = counts.withColumn("own", F.when(enough, F.col("stratum")))  # null for those tested together
    tested = F.count("own").over(everything) + F.max(F.col("own").isNull().cast("int")).over(everything)
    each = (alone.withColumn("tested", tested).select("stratum", "own", "n", "tested", F.inline("tests"))
            .groupBy("own", "tested", "rule", "cut").agg(F.sum("n").alias("n"), F.sum("r").alias("r"), F.collect_list("stratum").alias("strata")))
    hopeless = F.col("r") >= max_false_rejection * F.col("n")
    passed = F.when(hopeless, False).otherwise(_log_binomial_cdf(F.col("r"), F.col("n"), max_false_rejection) <= level(F.col("tested")))
    # A stricter cutoff rejects at least as many documents, so none passes after a failure.
    best = each.where(passed).select(F.explode("strata").alias("stratum"), "rule", "cut").groupBy("stratum", "rule").agg(F.min("cut").alias("cut"))
    by_stratum = best.groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("rule", "cut"))).alias("rules"))
    return by_stratum.agg(F.map_from_entries(F.collect_list(F.struct("stratum", "rules"))).alias("cutoffs"))


def good_holdout(measures: DataFrame, labels: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Measures of the labelled good documents that pass the base rule.

    ``measures`` has ``id_col``.  A document with contradicting labels is not
    good; null ids and null labels are left out.
    """
    return measures.where(~F.col("base_failed")).join(labelled_good(labels, id_col), id_col, "left_semi")


def labelled_good(labels: DataFrame, id_col: str) -> DataFrame:
    """Ids, as ``id_col``, of the documents whose labels all say good."""
    return (labels.where(F.col("doc_id").isNotNull() & F.col("quality").isNotNull())
            .groupBy(F.col("doc_id").alias(id_col)).agg(F.min("quality").alias("quality")).where("quality = 1").select(id_col))


def verdict(measures: DataFrame, cutoffs: DataFrame) -> Column:
    """True for rows of ``measures`` (with ``stratum``) that pass the base rule and every certified cutoff."""
    own = F.element_at(cutoffs.scalar(), F.col("stratum"))
    over = [F.coalesce(F.expr(sql) > F.element_at(own, rule), F.lit(False)) for rule, (sql, _) in RULES.items()]
    rejected = over[0]
    for x in over[1:]:
        rejected = rejected | x
    return ~F.col("base_failed") & ~rejected


def stratum(column: Column) -> Column:
    """The stratum of a document; nulls form one of their own."""
    return F.coalesce(column.cast("string"), F.lit(""))


def keep_good(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
              stratum_col: str = "lang") -> DataFrame:
    """The documents, same columns, that pass the base rule and every cutoff certified for their stratum.

    Only documents labelled good are measured for the cutoffs, and then all to be judged.
    """
    good = docs.select(id_col, stratum_col, text_col).join(labelled_good(labels, id_col), id_col, "left_semi")
    holdout = measured(good, text_col).where(~F.col("base_failed")).select(stratum(F.col("row")[stratum_col]).alias("stratum"), *MEASURES)
    cutoffs = materialized(certified_cutoffs(holdout))
    rows = measured(docs, text_col).withColumn("stratum", stratum(F.col("row")[stratum_col]))
    return rows.where(verdict(rows, cutoffs)).select("row.*")
