"""Routing of messages to handlers by exact subject equality.

The routing table is configuration (a handful of rows).  It is read once and
compiled into an ordered ``CASE WHEN`` chain, so routing is a narrow
projection with no join and no shuffle.  Should a routing table ever exceed
``MAX_INLINE_ROUTES`` rows, routing falls back to an exact equi-join on the
subject against the table reduced to its first route per subject.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_INLINE_ROUTES = 1000


def route_rules(routes: DataFrame) -> list[tuple[str, str, str]] | None:
    """``(subject, route, payload_format)`` in priority order, or None when too many to inline."""
    rows = (routes.select("priority", "subject", "route", "payload_format")
            .orderBy("priority").limit(MAX_INLINE_ROUTES + 1).collect())
    if len(rows) > MAX_INLINE_ROUTES:
        return None
    return [(r["subject"], r["route"], r["payload_format"]) for r in rows]


def on_routes(df: DataFrame, routes: DataFrame, only: tuple[str, ...]) -> DataFrame:
    """The messages whose subject selects one of the routes ``only``, filtered at the scan."""
    rules = route_rules(routes)
    if rules is None:
        return assign_routes(df, routes).where(F.col("route").isin(*only)).select(*df.columns)
    first = {}
    for subject, route, _ in rules:
        first.setdefault(subject, route)
    return df.where(F.col("subject").isin([s for s, r in first.items() if r in only]))


def assign_routes(df: DataFrame, routes: DataFrame, subject_col: str = "subject") -> DataFrame:
    """Add ``route`` and ``payload_format``: the first route, by priority, whose subject equals exactly.

    Subjects compare as exact text (case, dots, spaces and Unicode count); no
    prefix or wildcard matching.  Both columns are null for unrouted subjects.
    """
    rules = route_rules(routes)
    if rules is None:
        first = (routes.groupBy(F.col("subject").alias("_route_subject"))
                 .agg(F.min_by(F.struct("route", "payload_format"), "priority").alias("_r")))
        return (df.join(first, df[subject_col] == first["_route_subject"], "left")
                .withColumn("route", F.col("_r.route"))
                .withColumn("payload_format", F.col("_r.payload_format"))
                .drop("_route_subject", "_r"))
    subj = F.col(subject_col)
    route = payload_format = None
    for subject, r, fmt in rules:
        cond = subj == F.lit(subject)
        route = F.when(cond, F.lit(r)) if route is None else route.when(cond, F.lit(r))
        payload_format = (F.when(cond, F.lit(fmt)) if payload_format is None
                          else payload_format.when(cond, F.lit(fmt)))
    if route is None:
        return df.withColumn("route", F.lit(None).cast("string")).withColumn(
            "payload_format", F.lit(None).cast("string"))
    return df.withColumn("route", route).withColumn("payload_format", payload_format)
