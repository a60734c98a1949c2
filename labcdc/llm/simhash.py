"""Near-duplicate documents by the Hamming distance of their SimHash fingerprints.

The 64 bits are grouped into parts.  If two fingerprints differ in at most
``k`` bits, then for any thresholds that sum to ``k - parts + 1`` some part
differs in no more bits than its threshold allows.  A threshold of -1 leaves a
part out.  The parts and thresholds with the fewest expected comparisons are
chosen from statistics of all fingerprints; the links found are the same for
every choice.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labcdc.llm.graph import components
from labcdc.llm.text import LAST_ID, own_exchange, packed_row
from labcdc.session import materialized

BITS = 64
HASH_SEED = 42
CHUNK = 1 << 18  # shingles hashed at a time
BLOCK = 4096  # fingerprints of one bucket compared in one task
KEY_COST = 50  # cost of writing one key, in comparisons


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """SimHash of a text's word shingles as a signed 64-bit integer; zero without words.

    A bit is set if it is set in over half of the shingle hashes, repeats included.
    """
    import xxhash

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    counts = np.zeros(BITS, np.int64)
    for start in range(0, n, CHUNK):
        hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(words[i:i + shingle]), HASH_SEED)
                              for i in range(start, min(n, start + CHUNK))), np.uint64)
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view(np.int64)[0])


def with_fingerprint(docs: DataFrame, text_col: str = "text", shingle: int = 3) -> DataFrame:
    """``row`` (the input row) and its ``fingerprint``."""
    @F.pandas_udf("long")
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return docs.select(packed_row(docs).alias("row"), prints(F.col(text_col)).alias("fingerprint"))


def bit_statistics(prints: DataFrame) -> tuple[int, np.ndarray]:
    """The number of fingerprints, and for each pair of bits how many have both set."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BITS, BITS))
        for batch in batches:
            bits = np.unpackbits(batch.column(0).to_numpy().view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
            total += bits.T @ bits
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BITS * BITS)), pa.array(total.ravel())], ["pair", "n"])

    sums = prints.select("fingerprint").mapInArrow(count, "pair long, n double").groupBy("pair").agg(F.sum("n").alias("n")).collect()
    both = np.zeros(BITS * BITS)
    for r in sums:
        both[r.pair] = r.n
    return prints.count(), both.reshape(BITS, BITS)


def correlated_parts(n: int, both: np.ndarray, parts: int) -> list[list[int]]:
    """The bits in equal parts, each filled with the bits most correlated with those already in it."""
    p = both.diagonal() / max(n, 1)
    spread = np.sqrt(np.maximum(p * (1 - p), 1e-12))
    corr = np.abs(both / max(n, 1) - np.outer(p, p)) / np.outer(spread, spread)
    left, out = set(range(BITS)), []
    for k in range(parts):
        size = len(left) // (parts - k)
        part = [max(sorted(left), key=lambda b: corr[b, sorted(left)].sum())]
        left -= set(part)
        while len(part) < size:
            part.append(max(sorted(left), key=lambda b: corr[b, part].sum()))
            left.remove(part[-1])
        out.append(sorted(part))
    return out


def allocate(n: int, both: np.ndarray, distance: int, max_parts: int = 4) -> list[tuple[list[int], int]]:
    """Parts of the bits with their thresholds (0 or more), cheapest in expected keys and comparisons."""
    p = both.diagonal() / max(n, 1)
    same = 1 - 2 * p * (1 - p)  # chance that two fingerprints agree in a bit
    best = (math.inf, [])
    for m in range(1, min(max_parts, distance + 1) + 1):
        parts = correlated_parts(n, both, m)
        table = {0: (0.0, [])}  # thresholds spent + parts so far -> cheapest choice
        for part in parts:
            grown: dict[int, tuple[float, list]] = {}
            for spent, (cost, chosen) in table.items():
                for t in range(-1, distance + 1 - spent):
                    keys = n * sum(math.comb(len(part), i) for i in range(t + 1))
                    more = cost + KEY_COST * keys + keys * keys * float(np.prod(same[part])) / 2
                    if more < grown.get(spent + t + 1, (math.inf,))[0]:
                        grown[spent + t + 1] = (more, chosen + [(part, t)])
            table = grown
        best = min(best, table[distance + 1], key=lambda c: c[0])
    return [(part, t) for part, t in best[1] if t >= 0]


def _signed(x: int) -> int:
    return x - (1 << BITS) if x >> (BITS - 1) else x


def _keys(prints: DataFrame, plan: list[tuple[list[int], int]]) -> DataFrame:
    """A row for every part and every value of it within the part's threshold."""
    def probes(k: int, part: list[int], threshold: int) -> Column:
        mask = F.lit(_signed(sum(1 << b for b in part)))
        flips = [sum(1 << b for b in c) for t in range(threshold + 1) for c in itertools.combinations(part, t)]
        value = F.col("fingerprint").bitwiseAND(mask)
        return F.transform(F.array(*[F.lit(_signed(x)).cast("long") for x in flips]),
                           lambda x: F.struct(F.lit(k).alias("part"), value.bitwiseXOR(x).alias("key")))

    return prints.select("fingerprint", F.inline(F.concat(*[probes(k, *p) for k, p in enumerate(plan)])))


def _forest(a: np.ndarray, group: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join what is within ``distance`` inside each group, at most one for each row."""
    root = np.arange(len(a))
    here = np.arange(len(a) - 1)
    step = 1
    while len(here):
        here = here[here + step < len(a)]
        here = here[group[here] == group[here + step]]
        close = here[np.bitwise_count(a[here] ^ a[here + step]) <= distance]
        while len(close):
            while (up := root[root]).tobytes() != root.tobytes():
                root = up
            close = close[root[close] != root[close + step]]
            # Each root takes part once; links that lost out are looked at again.
            high, low = np.maximum(root[close], root[close + step]), np.minimum(root[close], root[close + step])
            root[high] = low
        step += 1
    while (up := root[root]).tobytes() != root.tobytes():
        root = up
    moved = np.flatnonzero(root != np.arange(len(a)))
    return a[moved], a[root[moved]]


def links(prints: DataFrame, distance: int = 3) -> DataFrame:
    """Edges (``a``, ``b``) that connect all distinct fingerprints within ``distance`` bits, directly or by way of others.

    Buckets are compared inside tasks, which return a spanning forest and not
    every pair.  A large bucket is dealt out as pairs of blocks to many tasks.
    """
    keys = _keys(prints, allocate(*bit_statistics(prints), distance))
    large = (keys.groupBy("part", "key").count().where(F.col("count") > BLOCK)
             .select("part", "key", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks")))
    block = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                        lambda i: F.struct(F.least(block, i).alias("i"), F.greatest(block, i).alias("j")))
    one = F.array(F.struct(F.lit(0).alias("i"), F.lit(0).alias("j")))
    dealt = (keys.join(own_exchange(large), ["part", "key"], "left")
             .select("part", "key", "fingerprint", F.inline(F.when(F.col("blocks").isNull(), one).otherwise(pairs)))
             .select(F.xxhash64("part", "key", "i", "j").alias("bucket"), "fingerprint"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest_b, rest_f = np.empty(0, np.int64), np.empty(0, np.uint64)

        def found(b: np.ndarray, f: np.ndarray) -> pa.RecordBatch:
            a, r = _forest(f, b, distance)
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(r.view(np.int64))], ["a", "b"])

        for batch in batches:
            b = np.concatenate([rest_b, batch.column(0).to_numpy()])
            f = np.concatenate([rest_f, batch.column(1).to_numpy().view(np.uint64)])
            if not len(b):
                continue
            cut = int(np.searchsorted(b, b[-1]))  # the last bucket may go on in the next batch
            yield found(b[:cut], f[:cut])
            rest_b, rest_f = b[cut:], f[cut:]
        yield found(rest_b, rest_f)

    return dealt.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(compare, "a long, b long")


def near_duplicates(prints: DataFrame, distance: int = 3) -> DataFrame:
    """Every distinct fingerprint of ``prints`` (``doc_id``, ``fingerprint``) with its group.

    Returns ``fingerprint``, ``group_id`` (smallest id in the group; null if
    all are null) and ``kept_print`` (fingerprint of the document with that
    id).  Documents are linked when their fingerprints differ in at most
    ``distance`` bits, and grouped with everything reachable over links.
    """
    distinct = materialized(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")))
    roots = components(links(distinct, distance))
    rooted = distinct.join(roots, distinct.fingerprint == roots.node, "left").select(
        "fingerprint", "doc_id", F.coalesce("root", "fingerprint").alias("root"))
    rooted = materialized(rooted)
    first = rooted.groupBy("root").agg(F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "fingerprint")).alias("first"))
    return rooted.select("fingerprint", "root").join(own_exchange(first), "root").select(
        "fingerprint", F.col("first.doc_id").alias("group_id"), F.col("first.fingerprint").alias("kept_print"))


def document_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                    distance: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` (smallest id of the near-duplicate group) of every row."""
    prints = materialized(with_fingerprint(docs.select(id_col, text_col), text_col, shingle)
                          .select(F.col("row")[id_col].cast("long").alias("doc_id"), "fingerprint"))
    groups = near_duplicates(prints, distance)
    return prints.join(own_exchange(groups), "fingerprint").select("doc_id", "fingerprint", F.col("group_id").alias("component_id"))


def keep_one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                           distance: int = 3) -> DataFrame:
    """The documents, same columns, with one of each near-duplicate group: the one with the smallest id.

    Null ids come last; of rows with equal id and fingerprint one stays.
    """
    rows = with_fingerprint(docs, text_col, shingle).withColumn("id", F.coalesce(F.col("row")[id_col].cast("long"), F.lit(LAST_ID)))
    prints = materialized(rows.select(F.col("id").alias("doc_id"), "fingerprint"))
    kept = near_duplicates(prints, distance).where("fingerprint = kept_print").select("fingerprint", F.col("group_id").alias("id"))
    # Joined on the id too, so that copies of one text are spread over tasks.
    return rows.join(kept, ["fingerprint", "id"], "left_semi").dropDuplicates(["fingerprint", "id"]).select("row.*")
