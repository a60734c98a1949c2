"""Versions of stored objects over time, and deliveries in stream order.

A scan in time order needs all events of an object in one place, and a hot
object can hold a large share of all events.  Timelines are therefore cut into
parts of about equal event counts at quantiles.  Each part is scanned by itself;
a summary with one row for each object and part carries the state between them.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labcdc.functions.text import NO_LIMIT

KEY = ["destination", "object_key"]
PARTS = 256
FIRST, LAST = Window.unboundedPreceding, Window.unboundedFollowing


def cut_points(values: DataFrame, column: str, parts: int = PARTS) -> list[float]:
    """At most ``parts - 1`` approximate quantiles of a numeric column."""
    return sorted(set(values.approxQuantile(column, [k / parts for k in range(1, parts)], 0.25 / parts)))


def with_part(df: DataFrame, column: str, cuts: list[float]) -> DataFrame:
    """Add ``part``: the interval between cut points that the value is in.  Equal values share a part."""
    if not cuts:
        return df.withColumn("part", F.lit(0.0))
    splits = [float("-inf"), *cuts, float("inf")]
    return Bucketizer(splits=splits, inputCol=column, outputCol="part").transform(df)


def _events(writes: DataFrame, requests: DataFrame, cuts: list[float], *kept: str) -> DataFrame:
    """Puts and requests as events: puts come first at an instant, then requests by ``request_id``.

    ``epoch`` counts the deletes before the event in its part.  Puts have the columns ``kept`` of their writes.
    """
    puts = writes.select(*KEY, F.unix_micros("received_at").alias("t"), "seq", "pos", *kept,
                         F.lit(None).cast("bigint").alias("request_id"), F.lit("put").alias("action"))
    asked = requests.select(*KEY, F.unix_micros("requested_at").alias("t"), "request_id", "action")
    before = Window.partitionBy(*KEY, "part").orderBy("t", "request_id").rowsBetween(FIRST, -1)
    deletes = F.count(F.when(F.col("action") == "delete", 1)).over(before)
    return with_part(puts.unionByName(asked, allowMissingColumns=True), "t", cuts).withColumn("epoch", deletes)


def _carried(events: DataFrame, put: Column) -> DataFrame:
    """For each object and part, ``carry``: the put that is current when the part begins."""
    ends = events.groupBy(*KEY, "part").agg(
        F.max(F.when(F.col("action") == "put", F.struct("epoch", put.alias("put")))).alias("top"),
        F.count(F.when(F.col("action") == "delete", 1)).alias("deletes"))
    in_order = Window.partitionBy(*KEY).orderBy("part")
    spans = ends.select(*KEY, "part", F.when(F.col("top.epoch") == F.col("deletes"), F.col("top.put")).alias("left"),
                        F.count(F.when(F.col("deletes") > 0, 1)).over(in_order).alias("span"))
    state = F.max("left").over(Window.partitionBy(*KEY, "span").orderBy("part"))
    return (spans.withColumn("state", state)
            .select(*KEY, "part", F.lag("state").over(in_order).alias("carry")))


def store_session(writes: DataFrame, requests: DataFrame, cuts: list[float]) -> DataFrame:
    """What each get and delete finds in a store that starts empty and takes ``writes`` as puts.

    A request finds the put with the highest ``(seq, pos)`` since the object's
    last delete.  Objects that nobody asks for are left out before any shuffle
    of their content.
    """
    wanted = writes.join(requests.select(*KEY).distinct(), KEY, "left_semi")
    events = _events(wanted, requests, cuts, "body")
    put = F.struct("seq", "pos", "body")
    so_far = Window.partitionBy(*KEY, "part", "epoch").orderBy("t", "request_id").rowsBetween(FIRST, 0)
    seen = (events.withColumn("top", F.max(F.when(F.col("action") == "put", put)).over(so_far))
            .where("action != 'put'").join(_carried(events, put), [*KEY, "part"], "left"))
    found = F.greatest("top", F.when(F.col("epoch") == 0, F.col("carry")))
    status = (F.when(F.col("found").isNull(), "missing").when(F.col("action") == "delete", "deleted")
              .otherwise("found"))
    return (seen.withColumn("found", found)
            .select("request_id", "action", *KEY, status.alias("status"), "found.seq", "found.pos", "found.body"))


def version_history(writes: DataFrame, requests: DataFrame, cuts: list[float], *kept: str) -> DataFrame:
    """Every write with the interval in which it was its object's current version, and its columns ``kept``.

    ``valid_to`` is null for a version that is still current, and equals
    ``valid_from`` for one that never was.  ``deleted`` tells that a delete
    ended it.  The writes are read and shuffled several times: pass stored rows
    and keep narrow columns.
    """
    events = _events(writes, requests.where("action = 'delete'"), cuts, *kept)
    is_put, is_delete = F.col("action") == "put", F.col("action") == "delete"
    carried = _carried(events, F.struct("seq", "pos", "part"))
    scan = events.join(carried, [*KEY, "part"], "left")

    # A version carried into a part ends there at the first delete or newer write.
    newer = is_put & (F.struct("seq", "pos") > F.struct("carry.seq", "carry.pos"))
    ended = (scan.where(F.col("carry").isNotNull()).groupBy(*KEY, "part").agg(
                 F.any_value("carry").alias("carry"), F.min(F.when(is_delete | newer, F.col("t"))).alias("later_end"),
                 F.min(F.when(is_delete, F.col("t"))).alias("later_delete"))
             .where("later_end IS NOT NULL")
             .select(*KEY, F.col("carry.part").alias("part"), F.col("carry.seq").alias("later_seq"),
                     F.col("carry.pos").alias("later_pos"), "later_end",
                     F.coalesce(F.col("later_end") == F.col("later_delete"), F.lit(False)).alias("later_deleted")))

    # What comes next is looked up from the latest event backwards: a frame that runs
    # to the end of its window is computed anew for every row.
    part = Window.partitionBy(*KEY, "part").orderBy(F.desc("t"), F.desc("request_id"))
    epoch = Window.partitionBy(*KEY, "part", "epoch")
    order = F.struct("seq", "pos")
    carry = F.when((F.col("epoch") == 0) & F.col("carry").isNotNull(), F.struct("carry.seq", "carry.pos"))
    own = (scan.withColumn("next_delete", F.min(F.when(is_delete, F.col("t"))).over(part.rowsBetween(FIRST, 0)))
           .withColumn("top", F.max(F.when(is_put, order)).over(epoch.orderBy("t").rangeBetween(FIRST, 0)))
           .withColumn("leads", is_put & (order == F.greatest("top", carry)))
           .withColumn("next_lead", F.min(F.when(F.col("leads"), F.col("t"))).over(epoch.orderBy(F.desc("t")).rangeBetween(FIRST, -1)))
           .where(is_put)
           .withColumn("end", F.when(F.col("leads"), F.least("next_lead", "next_delete")).otherwise(F.col("t"))))
    later = F.col("end").isNull() & (F.col("later_seq") == F.col("seq")) & (F.col("later_pos") == F.col("pos"))
    return own.join(ended, [*KEY, "part"], "left").select(
        *KEY, "seq", "pos", F.timestamp_micros("t").alias("valid_from"),
        F.timestamp_micros(F.when(later, F.col("later_end")).otherwise(F.col("end"))).alias("valid_to"),
        F.when(later, F.col("later_deleted"))
        .otherwise(F.coalesce(F.col("end") == F.col("next_delete"), F.lit(False))).alias("deleted"), *kept)


def field_changes(writes: DataFrame, cuts: list[float]) -> DataFrame:
    """Fields of each stored record that differ from the object's version before, by ``(seq, pos)``.

    The last version of a part is also put at the head of the object's next
    part, so that each version meets the one before it.
    """
    versions = with_part(writes.select("object_key", "seq", "pos", "body"), "seq", cuts)
    version = F.struct("seq", "pos", "body")
    lasts = versions.groupBy("object_key", "part").agg(F.max_by(version, F.struct("seq", "pos")).alias("v"))
    heads = lasts.select("object_key", F.lead("part").over(Window.partitionBy("object_key").orderBy("part")).alias("part"),
                         "v.*", F.lit(True).alias("head")).where("part IS NOT NULL")
    in_order = Window.partitionBy("object_key", "part").orderBy("seq", "pos")
    pairs = (versions.withColumn("head", F.lit(False)).unionByName(heads)
             .withColumn("previous", F.lag(version).over(in_order))
             .where("NOT head AND previous IS NOT NULL AND previous.body != body"))
    # As a map of strings, text fields are plain text and all others compact JSON.
    old, new = (F.from_json(F.col(c), "map<string,string>", {"maxStringLen": NO_LIMIT}) for c in ("previous.body", "body"))
    changes = F.expr("filter(transform(map_keys(new), k -> struct(k AS field, old[k] AS old_value, new[k] AS new_value)),"
                     " c -> NOT (c.old_value <=> c.new_value))")
    return (pairs.select("object_key", "seq", "pos", F.col("previous.seq").alias("previous_seq"),
                         F.col("previous.pos").alias("previous_pos"), old.alias("old"), new.alias("new"))
            .select("object_key", "seq", "pos", "previous_seq", "previous_pos", F.inline(changes)))


def late_deliveries(messages: DataFrame, cuts: list[float], seconds: int = 3600) -> DataFrame:
    """Messages first delivered ``seconds`` or more after the message before them in the stream.

    ``overtaken`` tells a message that was held up from one after a quiet
    stretch: a later message arrived before it.
    """
    firsts = with_part(messages.groupBy("seq").agg(F.any_value("subject").alias("subject"),
                                                   F.min("received_at").alias("first_received_at")), "seq", cuts)
    at = F.col("first_received_at")
    # One row for each part, so these windows without a key stay small.
    parts = firsts.groupBy("part").agg(F.max_by(at, "seq").alias("last"), F.min(at).alias("earliest"))
    in_order = Window.orderBy("part")
    around = parts.select("part", F.lag("last").over(in_order).alias("last_before"),
                          F.min("earliest").over(in_order.rowsBetween(1, LAST)).alias("earliest_after"))
    part = Window.partitionBy("part").orderBy("seq")
    scan = (firsts.withColumn("before", F.lag(at).over(part))
            .withColumn("after", F.min(at).over(part.rowsBetween(1, LAST))).join(around, "part"))
    delay = F.unix_micros(at) - F.unix_micros(F.coalesce("before", "last_before"))
    late = (scan.withColumn("delay", delay).where(F.col("delay") >= seconds * 1_000_000)
            .select(F.date_trunc("hour", at).alias("hour"), "seq", "subject", "first_received_at",
                    F.expr("delay div 1000000").alias("delay_seconds"),
                    F.coalesce(F.least("after", "earliest_after") < at, F.lit(False)).alias("overtaken")))
    return late.join(late.groupBy("hour").agg(F.count(F.lit(1)).alias("late_in_hour")), "hour")
