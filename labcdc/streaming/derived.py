"""Tables that follow the gateway's object log, each from its own saved position.

``handled``         sequence numbers of all messages handled, as intervals.
``objects``         the objects that exist: puts and deletes in time order.
``bronze_*``        one raw row for each request and sample write, appended.
``silver_*``        the latest raw row per key.

:func:`catch_up` takes in the batches committed since the last call, so it can
run after every batch, now and then, or in a job of its own; the tables equal
those of a single run over all input however the input was split.  A message is
dated by its earliest delivery.  If a later batch brings an earlier one, the
keys that the message wrote are built anew from the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labcdc.operators.entities import IDENTIFIERS_TYPE
from labcdc.operators.latest import latest_per_key
from labcdc.plans import gateway as G
from labcdc.streaming.keyed import KeyedTable
from labcdc.streaming.sinks import committed, mark_committed, new_attempt, read_batches, read_committed, write_batch

OBJECT_LOG = "object_log"
DELIVERIES = "deliveries"
REDATED = "redated"
LOG_SCHEMA = ("seq long, pos int, received_at timestamp, destination string, object_key string, body string, deleted boolean, "
              f"route string, entity_id string, identifiers {IDENTIFIERS_TYPE}")

OBJECT_KEY = ["destination", "object_key"]
RAW_KEYS = {"requests": ["IGO_REQUEST_ID"], "samples": ["IGO_REQUEST_ID", "IGO_PRIMARY_ID"]}
RAW_ROWS = {"requests": G.bronze_requests_from_writes, "samples": G.bronze_samples_from_writes}
BUCKETS = 64


# ---------------------------------------------------------------- handled messages

def _merged_intervals(rows: DataFrame) -> DataFrame:
    """Touching and overlapping intervals of a bucket as one."""
    bucket = Window.partitionBy(F.shiftright("first", 24)).orderBy("first", "last")
    before = F.max("last").over(bucket.rowsBetween(Window.unboundedPreceding, -1))
    starts = rows.select("first", "last", F.when(F.col("first") <= before + 1, 0).otherwise(1).alias("starts"))
    groups = starts.select("first", "last", F.sum("starts").over(bucket.rowsBetween(Window.unboundedPreceding, 0)).alias("group"))
    return (groups.groupBy(F.shiftright("first", 24).alias("bucket"), "group")
            .agg(F.min("first").alias("first"), F.max("last").alias("last")).select("first", "last"))


def handled(spark: SparkSession, root: str) -> KeyedTable:
    """Intervals of handled sequence numbers; a bucket covers 2^24 numbers, so none is large."""
    return KeyedTable(spark, f"{root}/_handled", "first long, last long", "shiftright(first, 24)", _merged_intervals)


def handled_among(table: KeyedTable, seqs: DataFrame) -> DataFrame:
    """Those of the given sequence numbers (``seq``) that the table holds."""
    asked = seqs.select(F.col("seq").alias("first"))
    known = table.near(asked)
    rows = known.select("first", "last", F.lit(None).cast("long").alias("seq")).unionByName(
        asked.select("first", F.lit(None).cast("long").alias("last"), F.col("first").alias("seq")))
    upto = Window.partitionBy(F.shiftright("first", 24)).orderBy("first", F.col("seq").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    return rows.select("seq", F.max("last").over(upto).alias("covered")).where("seq <= covered").select("seq")


# ---------------------------------------------------------------- objects that exist

def _standing(rows: DataFrame, *part: str) -> DataFrame:
    """Without puts that a delete removed or that can never be the current one, whatever is still to come.

    The current object is the put of highest ``(seq, pos)`` since the last
    delete, so of two puts the later one makes a lower one useless.  The number
    of writes moves to a row that stays.
    """
    group = Window.partitionBy(*OBJECT_KEY, *part)
    put = F.when(~F.col("deleted"), F.struct("seq", "pos"))
    order = (F.desc("received_at"), F.desc("deleted"), F.desc("seq"), F.desc("pos"))
    ordered = group.orderBy(*order)
    seen = rows.select("*", F.max(F.when(F.col("deleted"), F.col("received_at"))).over(group).alias("gone"),
                       F.max(put).over(ordered.rowsBetween(Window.unboundedPreceding, -1)).alias("higher"),
                       F.sum("writes").over(group).alias("all_writes"),
                       F.row_number().over(group.orderBy(F.desc("deleted"), *order)).alias("place"))
    stays = F.when(F.col("deleted"), F.col("place") == 1).otherwise(
        (F.col("gone").isNull() | (F.col("received_at") > F.col("gone"))) & (F.col("higher").isNull() | (put > F.col("higher"))))
    kept = seen.where(stays)
    # One row carries the count: the delete if there is one, else the latest put, which always stays.
    return kept.withColumn("writes", F.when(F.col("place") == 1, F.col("all_writes")).otherwise(0)).select(rows.columns)


def _merged_objects(rows: DataFrame) -> DataFrame:
    """Hour by hour first, so that a much written object is spread over tasks."""
    hourly = _standing(rows.withColumn("hour", F.date_trunc("hour", "received_at")), "hour").drop("hour")
    return _standing(hourly)


def objects(spark: SparkSession, root: str, buckets: int = BUCKETS) -> KeyedTable:
    return KeyedTable(spark, f"{root}/_objects",
                      "destination string, object_key string, seq long, pos int, received_at timestamp, body string, deleted boolean, route string, writes long",
                      f"pmod(xxhash64(destination, object_key), {buckets})", _merged_objects)


def _object_rows(log: DataFrame) -> DataFrame:
    return log.select(*OBJECT_KEY, "seq", "pos", "received_at", "body", "deleted", "route", F.when(F.col("deleted"), 0).otherwise(1).cast("long").alias("writes"))


def existing(rows: DataFrame) -> DataFrame:
    """The current object per key among stored rows: ``seq, pos, body, route`` and the number of its writes."""
    current = rows.groupBy(*OBJECT_KEY).agg(
        F.max_by(F.when(~F.col("deleted"), F.struct("seq", "pos", "body", "route")), F.when(~F.col("deleted"), F.struct("seq", "pos"))).alias("w"),
        F.sum("writes").alias("writes"))
    return current.where("w IS NOT NULL").select(*OBJECT_KEY, "w.seq", "w.pos", "writes", "w.body", "w.route")


def fetch(spark: SparkSession, root: str, keys: DataFrame) -> DataFrame:
    """The current objects with the given ``destination`` and ``object_key``; opens only files that can hold them."""
    return existing(objects(spark, root).near(keys).join(keys.select(*OBJECT_KEY).distinct(), OBJECT_KEY, "left_semi"))


# ---------------------------------------------------------------- request and sample tables

def silver(spark: SparkSession, root: str, kind: str, buckets: int = BUCKETS) -> KeyedTable:
    keys = RAW_KEYS[kind]
    columns = G.BRONZE_REQUEST_COLUMNS if kind == "requests" else G.BRONZE_SAMPLE_COLUMNS
    schema = ", ".join(f"{c} string" for c in columns) + ", seq long, pos int"
    return KeyedTable(spark, f"{root}/silver_{kind}", schema, f"pmod(xxhash64({', '.join(keys)}), {buckets})",
                      lambda rows: latest_per_key(rows, keys, ["INGEST_TIME", "seq", "pos"]))


def silver_table(spark: SparkSession, root: str, kind: str) -> DataFrame:
    """The latest raw row per request, or per request and sample."""
    table = silver(spark, root, kind).read()
    return table.drop("seq", "pos")


def bronze_table(spark: SparkSession, root: str, kind: str) -> DataFrame | None:
    """All raw request or sample rows, dated by the earliest delivery known."""
    rows = read_committed(spark, f"{root}/_bronze", f"bronze_{kind}", LOG_SCHEMA)
    return None if rows is None else RAW_ROWS[kind](dated(spark, root, rows)).drop("seq", "pos")


# ---------------------------------------------------------------- following the log

def dated(spark: SparkSession, root: str, rows: DataFrame) -> DataFrame:
    """``received_at`` of messages as their earliest delivery in any batch; deletes keep their own."""
    moved = redated(spark, root, -1)
    if moved is None:
        return rows
    moved = moved.groupBy(F.col("seq").alias("moved_seq")).agg(F.min("first_received_at").alias("earlier"))
    match = F.col("seq") == F.col("moved_seq")
    if "deleted" in rows.columns:
        match = match & ~F.col("deleted")
    return rows.join(moved, match, "left").select(
        *[F.least("received_at", "earlier").alias(c) if c == "received_at" else F.col(c) for c in rows.columns])


def redated(spark: SparkSession, root: str, after: int, upto: int | None = None) -> DataFrame | None:
    """Messages that batches after ``after`` dated earlier than the batch that handled them."""
    batches = {n: f for n, f in committed(spark, root, after, None if upto is None else upto + 1).items() if f.get("redated")}
    return read_batches(spark, root, REDATED, batches, "seq long, first_received_at timestamp")


def _follow(spark: SparkSession, root: str, table: KeyedTable, keys: list[str], rows_of, upto: int) -> None:
    """Bring a keyed table up to batch ``upto`` of the object log."""
    after = table.state()["position"]
    new = read_batches(spark, root, OBJECT_LOG, committed(spark, root, after, upto + 1), LOG_SCHEMA)
    if new is None:
        return
    moved = redated(spark, root, after, upto)
    if moved is None:
        table.update(rows_of(new), upto)
        return
    log = read_batches(spark, root, OBJECT_LOG, committed(spark, root, -1, upto + 1), LOG_SCHEMA)
    affected = rows_of(log.where("NOT deleted").join(moved.select("seq").distinct(), "seq", "left_semi")).select(*keys).distinct().persist()

    def of_affected(rows: DataFrame, how: str) -> DataFrame:
        return rows.join(affected, [rows[k].eqNullSafe(affected[k]) for k in keys], how)

    try:
        changes = of_affected(rows_of(new), "left_anti").unionByName(of_affected(rows_of(dated(spark, root, log)), "left_semi"))
        table.update(changes, upto, replaced=affected)
    finally:
        affected.unpersist()


def catch_up_handled(spark: SparkSession, root: str, upto: int) -> KeyedTable:
    table = handled(spark, root)
    new = read_batches(spark, root, DELIVERIES, committed(spark, root, table.state()["position"], upto + 1))
    if new is not None:
        table.update(new.select(F.col("seq").alias("first"), F.col("seq").alias("last")), upto)
    return table


def catch_up(spark: SparkSession, root: str) -> None:
    """Take every batch committed since the last call into the object, raw and latest-row tables."""
    done = committed(spark, root)
    if not done:
        return
    upto = max(done)
    _follow(spark, root, objects(spark, root), OBJECT_KEY, _object_rows, upto)
    taken = max(committed(spark, f"{root}/_bronze"), default=-1)
    new = read_batches(spark, root, OBJECT_LOG, {n: f for n, f in done.items() if n > taken}, LOG_SCHEMA)
    if new is not None:
        attempt = new_attempt()
        for kind in RAW_KEYS:
            rows = new.where((F.col("destination") == "igo") & F.col("object_key").endswith(f"_{kind[:-1]}.json") & ~F.col("deleted"))
            write_batch(rows.drop("batch_id"), f"{root}/_bronze", f"bronze_{kind}", upto, attempt)
        mark_committed(spark, f"{root}/_bronze", upto, attempt)
    for kind, keys in RAW_KEYS.items():
        rows_of = RAW_ROWS[kind]
        _follow(spark, root, silver(spark, root, kind), keys, lambda log, f=rows_of: f(log.where("NOT deleted")), upto)
