"""Message-level operators: one row per message, and broker subject filters.

A message is one distinct ``seq``.  Its deliveries (redeliveries and exact
copies) share subject and payload and differ only in ``received_at``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_messages(messages: DataFrame) -> DataFrame:
    """Collapse deliveries into one row per ``seq``.

    Output: ``seq, subject, payload, first_received_at, last_received_at,
    deliveries``.  Planned as one hash-partitioned aggregate with a map-side
    partial step, so a message delivered many times is collapsed inside each
    input task before anything is shuffled; a hot ``seq`` cannot pile its
    copies onto one task.
    """
    return messages.groupBy("seq").agg(
        F.any_value("subject").alias("subject"),
        F.any_value("payload").alias("payload"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
        F.count(F.lit(1)).alias("deliveries"),
    )


def subject_filter(subject: Column, pattern: str) -> Column:
    """Broker-style subject filter.

    Subjects are split into tokens at '.'.  A ``*`` token matches exactly one
    token, a final ``>`` matches one or more remaining tokens, any other token
    must be equal (case-sensitive).
    """
    tokens = pattern.split(".")
    if any(t == "" for t in tokens) or ">" in tokens[:-1]:
        raise ValueError(f"invalid subject filter: {pattern!r}")
    parts = F.split(subject, r"\.", -1)
    n = len(tokens)
    cond = (F.size(parts) >= n) if tokens[-1] == ">" else (F.size(parts) == n)
    for i, t in enumerate(tokens):
        tok = F.get(parts, i)
        if t == ">":
            cond = cond & (tok != "")
        elif t == "*":
            cond = cond & (tok != "")
        else:
            cond = cond & (tok == t)
    return F.coalesce(cond, F.lit(False))
