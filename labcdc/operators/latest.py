"""Latest row per key: the type 1 upsert behind every current-state table.

The winner is chosen by an aggregate, ``max_by(row, order)``, not by ranking
in a window.  The aggregate is planned with a map-side partial step, so each
input task forwards at most one row per key; a key that holds a large share
of all rows (a hot request) is reduced where it lies instead of being
shuffled to one task.  The whole winning row is kept, never a per-column
maximum.  ``order`` must be unique within a key for the result to be
deterministic; callers append tie-breakers such as ``(seq, pos)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   count_as: str | None = None) -> DataFrame:
    """One row per distinct ``keys`` (null is one key value): the row with the greatest ``order``.

    With ``count_as``, also count the rows of each key into that column.
    """
    rest = [c for c in df.columns if c not in keys]
    aggs = [F.max_by(F.struct(*rest), F.struct(*order)).alias("_latest")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(*keys).agg(*aggs)
    cols = [*keys, "_latest.*"] + ([count_as] if count_as else [])
    return out.select(*cols)
