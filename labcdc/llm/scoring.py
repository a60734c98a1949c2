"""Log-probabilities of documents under a word model and a recurrent model learnt from the corpus."""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labcdc.llm import gru
from labcdc.llm.text import lower_ascii, own_exchange, words
from labcdc.session import materialized, shuffles_removed

END = ""  # the end token; no word is empty
COVERED = 0.8  # share of the training tokens whose words have an entry each in the recurrent model
LEAST_MODELLED = 1022  # words that have one in any case
BLOCK = 4096  # weights that travel together
FREQUENT = 65_536  # words whose counts every task holds; the others' counts are joined
WARM_UP = 2_000  # documents, about, that the replicas' common start is learnt from
BYTES = 4 << 20  # text that is split into words, and scored in lanes, at once
LEARNT = 2_000_000  # words, as numbers, that are learnt from in lanes at once


def held_out(id_: Column, folds: int = 5, fold: int = 1) -> Column:
    """Whether a document is kept out of training, by the CRC-32 of its id as text; a null id counts as empty text."""
    return F.crc32(F.encode(F.coalesce(id_.cast("string"), F.lit("")), "utf-8")) % folds == fold


def word_counts(train: DataFrame) -> DataFrame:
    """How often each word, and the end token, occurs in ``text``."""
    tokens = F.concat(words(lower_ascii(F.col("text"))), F.array(F.lit(END)))
    return train.select(F.explode(tokens).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("c"))


class Block(NamedTuple):
    """Rows, their distinct words, and each word of their texts: the row it stands in and its place among the distinct ones."""

    rows: pa.RecordBatch
    distinct: pa.Array
    row: np.ndarray
    word: np.ndarray


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    """The rows with the words of their last column, about ``BYTES`` of text together."""
    for batch in batches:
        texts = pc.fill_null(batch.column(batch.num_columns - 1), "")
        size = pc.binary_length(texts).to_numpy().astype(np.int64)
        starts = np.flatnonzero(np.diff((np.cumsum(size) - size) // BYTES, prepend=-1))
        for at, end in zip(starts, [*starts[1:], batch.num_rows]):
            split = pc.ascii_split_whitespace(pc.ascii_lower(texts.slice(at, end - at)))
            found, row = split.flatten(), pc.list_parent_indices(split)
            there = pc.not_equal(found, "")  # white space at either end leaves empty words
            coded = found.filter(there).dictionary_encode()
            yield Block(batch.slice(at, end - at), coded.dictionary, row.filter(there).to_numpy(), coded.indices.to_numpy())


def _entries(index: "Entries", block: Block) -> list[np.ndarray]:
    """Each text as entries of the recurrent model."""
    entries = _indices(index, block.distinct.to_pylist())[block.word]
    return np.split(entries, np.searchsorted(block.row, np.arange(1, block.rows.num_rows)))


def _coded(batches: Iterator[pa.RecordBatch], index: "Entries") -> Iterator[list[np.ndarray]]:
    """Texts as entries of the recurrent model, ``LEARNT`` words together, so that lanes are long and even."""
    texts, tokens = [], 0
    for block in _blocks(batches):
        for text in _entries(index, block):
            texts.append(text)
            tokens += len(text) + 1
            if tokens >= LEARNT:
                yield texts
                texts, tokens = [], 0
    if texts:
        yield texts


class Entries(dict):
    """The recurrent model's entry of each word: its own, or one of the first ``groups``, which rarer words share."""

    def __init__(self, modelled: list[str], groups: int):
        super().__init__((w, groups + i) for i, w in enumerate(modelled))
        self.groups = groups

    def __reduce__(self) -> tuple:
        return Entries, (list(self), self.groups)

    def __missing__(self, word: str) -> int:
        return zlib.crc32(word.encode()) % self.groups


def modelled_words(counts: DataFrame) -> int:
    """How many of the most frequent words, those of equal count together, hold ``COVERED`` of all tokens."""
    by_count = counts.groupBy("c").agg(F.count(F.lit(1)).alias("k")).orderBy(F.desc("c")).collect()  # few: they add up to the tokens
    left, found = COVERED * sum(r.c * r.k for r in by_count), 0
    for r in by_count:
        if left <= 0:
            break
        left -= r.c * r.k
        found += r.k
    return max(found, LEAST_MODELLED)


def _indices(index: Entries, text: list[str]) -> np.ndarray:
    return np.fromiter(map(index.__getitem__, text), np.int32, len(text))


def _mean(blocks: pa.Table) -> pa.Table:
    """The mean of one block of weights over all replicas."""
    tokens = blocks["tokens"].to_numpy()
    total = sum(np.frombuffer(v.as_py(), np.float32) * n for v, n in zip(blocks["value"], tokens))
    return pa.table({"at": blocks["at"][:1], "value": pa.array([(total / tokens.sum()).astype(np.float32).tobytes()], pa.binary())})


def start_sample(train: DataFrame, n: int) -> DataFrame:
    """About ``WARM_UP`` of ``n`` documents in one partition; all tasks look for them."""
    return train.where(F.pmod(F.xxhash64("id", F.lit("start")), F.lit(max(n // WARM_UP, 1))) == 0).repartition(1)


def _averaged(train: DataFrame, index: Entries, classes: gru.Classes, start: gru.Weights) -> gru.Weights:
    """The mean of replicas trained from one start, one on each partition, weighted by their tokens."""
    shared = train.sparkSession.sparkContext.broadcast((index, classes, start))

    def replica(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own_index, own_classes, weights = shared.value
        trainer = gru.Trainer(weights, own_classes)
        for texts in _coded(batches, own_index):
            trainer.learn(texts, own_index[END])
        if trainer.tokens:
            values = gru.flat(trainer.weights)
            blocks = [values[at:at + BLOCK].tobytes() for at in range(0, len(values), BLOCK)]
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(blocks), dtype=np.int32)), pa.array(blocks, pa.binary()),
                                              pa.array(np.full(len(blocks), float(trainer.tokens)))], ["at", "value", "tokens"])

    with shuffles_removed(train.sparkSession):
        mean = (train.select("text").mapInArrow(replica, "at int, value binary, tokens double").groupBy("at")
                .applyInArrow(_mean, "at int, value binary").toArrow().sort_by("at"))
    if not mean.num_rows:
        return start
    values = np.frombuffer(b"".join(mean["value"].to_pylist()), np.float32)
    return gru.unflat(values, start)


def score(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probability of every whole document under both models.

    Words are in lower case (A-Z); each text ends with an end token.  The word
    model adds half a count to each word.  The recurrent model has an entry for
    each of the words that make up ``COVERED`` of the training tokens.  The rarer
    ones share entries, as many as the square root of their number, and are
    weighed by their counts within an entry.  It is trained on all documents not held out: a common start from a
    bounded sample, then a replica for each partition, averaged.

    Returns ``id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` and ``score``.  A null text has
    its end token alone; repeated rows are scored each.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), held_out(F.col(id_col)).alias("held_out"), F.col(text_col).alias("text"))
    train = rows.where("not held_out")
    counts = materialized(word_counts(train))
    all_tokens, distinct = counts.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count(F.lit(1))).first()
    n_modelled = modelled_words(counts)
    top = {r.word: r.c for r in counts.orderBy(F.desc("c"), "word").limit(max(FREQUENT, n_modelled + 1)).collect()}
    top |= {r.word: r.c for r in counts.where(F.col("word") == END).collect()}
    modelled = [END, *[w for w in top if w != END][:n_modelled]]
    index = Entries(modelled, math.isqrt(max(distinct - len(modelled), 0)) + 1)
    spread = math.log10(all_tokens + 0.5 * (distinct + 1))

    # Tokens and words of each shared entry: all that fall to it, less those with an entry of their own.
    tokens, kinds = np.zeros((2, index.groups))
    shared_entry = F.crc32(F.encode("word", "utf-8")) % index.groups
    for r in counts.groupBy(shared_entry.alias("at")).agg(F.sum("c").alias("c"), F.count(F.lit(1)).alias("k")).collect():
        tokens[r["at"]], kinds[r["at"]] = r.c, r.k
    for w in modelled:
        if w in top:
            at = index.__missing__(w)
            tokens[at] -= top[w]
            kinds[at] -= 1
    rare_spread = np.log10(tokens + 0.5 * (kinds + 1))
    frequencies = np.concatenate([tokens, [top.get(w, 0) for w in modelled]])
    classes = gru.cut_classes(frequencies)
    sample = start_sample(train, train.count())
    weights = _averaged(train, index, classes, _averaged(sample, index, classes, gru.new_weights(frequencies)))
    shared = docs.sparkSession.sparkContext.broadcast((index, top, classes, weights, rare_spread))
    schema = ("nth long, id long, held_out boolean, n_tokens long, n_known long, base double, rare double, model double, "
              "unknown map<string, long>")

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own_index, known, own_classes, w, spreads = shared.value
        logs = {word: math.log10(c + 0.5) for word, c in known.items()}
        names = ["n_tokens", "n_known", "base", "rare", "model", "unknown"]
        for block in _blocks(batches):
            n, row, texts = block.rows.num_rows, block.row, _entries(own_index, block)
            log = np.array([logs.get(x, math.nan) for x in block.distinct.to_pylist()], float)[block.word]
            seen = ~np.isnan(log)
            log[~seen] = 0
            entry = np.concatenate(texts)
            shares = entry < own_index.groups
            rare = log[shares] - spreads[entry[shares]]
            # Words outside the frequent ones, counted within each document.
            asked, times = np.unique(row[~seen] * np.int64(len(block.distinct)) + block.word[~seen], return_counts=True)
            of_row, word = np.divmod(asked, max(len(block.distinct), 1))
            unknown = pa.MapArray.from_arrays(pa.array(np.searchsorted(of_row, np.arange(n + 1)), pa.int32()),
                                              block.distinct.take(pa.array(word)).cast(pa.string()), pa.array(times, pa.int64()))
            model = gru.log_likelihood(w, own_classes, texts, own_index[END]) / math.log(10)
            values = [np.bincount(row, minlength=n) + 1, np.bincount(row[seen], minlength=n) + (END in known),
                      np.bincount(row, log, n) + logs.get(END, math.log10(0.5)), np.bincount(row[shares], rare, n).astype(float), model]
            heads = block.rows.select(["nth", "id", "held_out"])
            yield pa.RecordBatch.from_arrays([*heads.columns, *map(pa.array, values), unknown], [*heads.schema.names, *names])

    first = materialized(rows.select(F.monotonically_increasing_id().alias("nth"), "id", "held_out", "text").mapInArrow(scored, schema))
    # The counts of words outside the frequent ones, for all documents at once.
    asked = first.select("nth", F.explode("unknown").alias("word", "k"))
    less = (asked.join(own_exchange(counts), "word", "left").groupBy("nth").agg(
        F.sum(F.when(F.col("c") > 0, F.col("k")).otherwise(0)).alias("more_known"),
        F.sum(F.col("k") * F.log10(F.coalesce("c", F.lit(0)) + 0.5)).alias("more")))
    more = F.coalesce("more", F.lit(0.0))
    return first.join(less, "nth", "left").select(
        "id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(all_tokens).cast("long").alias("train_tokens"), (F.col("base") + more - F.col("n_tokens") * spread).alias("base_score"),
        (F.col("model") + F.col("rare") + more).alias("score"))
