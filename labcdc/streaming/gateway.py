"""The gateway as a restartable Structured Streaming job.

Messages are read as a stream with the fixed envelope schema, delete requests
optionally as a second one.  Each micro-batch is handled by
:class:`GatewayBatch` inside ``foreachBatch``:

1. collapse deliveries per ``seq`` and drop messages an earlier batch already
   handled (a redelivery writes nothing).  Handled seqs are kept as intervals,
   so dense numbers take a few rows however many messages there were;
2. decode once and persist the decoded batch;
3. write the object log (puts, and deletes as tombstones), quarantine and
   audit, then the outbox, then the batch's commit marker with its totals.

The stream checkpoint commits a batch only after ``foreachBatch`` returns.
Every attempt writes to folders of its own and marks itself committed last;
readers take one committed attempt per batch (see :mod:`.sinks`).  So a stop
at any point followed by a restart loses nothing and duplicates nothing.
Deliveries may come in any order: readers date a message by the earliest over
all batches.  The tables of :mod:`.derived` follow the object log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from labcdc.functions.protobuf import BatchSchema
from labcdc.operators import audit as A
from labcdc.operators.decode import decode_messages
from labcdc.operators.entities import records_written
from labcdc.operators.messages import distinct_messages, subject_filter
from labcdc.operators.objects import export_paths, tombstones, write_object_files
from labcdc.operators.routing import assign_routes
from labcdc.plans import gateway as G
from labcdc.streaming import derived as D
from labcdc.streaming.derived import DELIVERIES, OBJECT_LOG, REDATED
from labcdc.streaming.sinks import batch_facts, committed, mark_committed, new_attempt, read_batches, read_committed, write_batch

QUARANTINE = "quarantine"
AUDIT = "audit"
OUTBOX = "outbox"

# A delete request beside the columns of a message, in a stream of both.
DELETE = "struct<request_id: long, action: string, destination: string, object_key: string, requested_at: timestamp>"


class GatewayBatch:
    """``foreachBatch`` handler writing all gateway tables below ``root``."""

    def __init__(self, routes: DataFrame, root: str, clinical_schema: BatchSchema | None = None, export_root: str | None = None):
        self.routes = routes
        self.root = root
        self.clinical_schema = clinical_schema
        self.export_root = export_root

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark, root = batch.sparkSession, self.root
        if committed(spark, root, batch_id - 1, batch_id + 1):
            return  # the job stopped between the marker and its own checkpoint
        attempt = new_attempt()
        deletes = None
        if "delete" in batch.columns:
            deletes = tombstones(batch.where("delete IS NOT NULL").select("delete.*"))
            batch = batch.where("delete IS NULL").drop("delete")
        arrived = distinct_messages(batch).persist()
        # Every delivery counts, including redeliveries of messages handled earlier.
        seen = Observation()
        write_batch(arrived.select("seq", "deliveries", "first_received_at")
                    .observe(seen, F.unix_micros(F.max("first_received_at")).alias("latest"), F.count(F.lit(1)).alias("messages")),
                    root, DELIVERIES, batch_id, attempt)
        facts = {"latest": seen.get["latest"], "redated": False}
        msgs = arrived
        earlier = D.catch_up_handled(spark, root, batch_id - 1)
        again = None
        if earlier.state()["buckets"]:
            again = D.handled_among(earlier, arrived).persist()
            msgs = arrived.join(again, "seq", "left_anti")
            facts |= self._note_earlier_deliveries(arrived.join(again, "seq", "left_semi"), earlier.state()["position"], batch_id, attempt, facts["latest"])
        decoded = decode_messages(assign_routes(msgs, self.routes), self.clinical_schema)
        decoded = decoded.persist()
        writes = None
        try:
            writes = G.object_writes(decoded).persist()
            log = writes.select(*G.WRITE_COLUMNS, F.lit(False).alias("deleted"), "route", "entity_id", "identifiers")
            if deletes is not None:
                log = log.unionByName(deletes, allowMissingColumns=True)
            write_batch(log, root, OBJECT_LOG, batch_id, attempt)
            write_batch(A.quarantine(decoded), root, QUARANTINE, batch_id, attempt)
            written = F.when(F.col("status") == "ok", records_written(F.col("route"))).otherwise(F.lit(0))
            totals = Observation()
            counts = [F.count_if(F.col("status") == s).alias(s) for s in ("ok", "ignored", "quarantined")]
            write_batch(A.audit(decoded, extra=(F.col("reason"), written.alias("records_written"))).observe(totals, *counts),
                        root, AUDIT, batch_id, attempt)
            write_batch(A.outbox(decoded), root, OUTBOX, batch_id, attempt)
            mark_committed(spark, root, batch_id, attempt, **facts, **totals.get)
            if self.export_root:
                # Files follow the commit: the current content of every object that this batch wrote.
                D.catch_up(spark, root)
                write_object_files(export_paths(D.fetch(spark, root, writes)), self.export_root)
        finally:
            decoded.unpersist()
            arrived.unpersist()
            if again is not None:
                again.unpersist()
            if writes is not None:
                writes.unpersist()

    def _note_earlier_deliveries(self, again: DataFrame, previous: int, batch_id: int, attempt: str, latest: int | None) -> dict:
        """Store redelivered messages whose delivery here is earlier than all before.

        Only deliveries older than the newest one handled so far can be, and
        only if there are any are earlier batches looked at.
        """
        spark, root = again.sparkSession, self.root
        newest = committed(spark, root, previous - 1, previous + 1)[previous]["latest"]
        facts = {"latest": max((t for t in (newest, latest) if t is not None), default=None)}
        old = again.where(F.unix_micros("first_received_at") < F.lit(newest)).select("seq", "first_received_at")
        if newest is None or not old.head(1):
            return facts
        before = committed(spark, root, before=batch_id)
        known = (read_batches(spark, root, DELIVERIES, before).join(old.select("seq"), "seq", "left_semi")
                 .groupBy("seq").agg(F.min("first_received_at").alias("known")))
        moved = old.join(known, "seq").where("first_received_at < known").select("seq", "first_received_at").persist()
        if moved.head(1):
            write_batch(moved, root, REDATED, batch_id, attempt)
            facts["redated"] = True
        moved.unpersist()
        return facts


def start(messages: DataFrame, routes: DataFrame, root: str, checkpoint: str,
          available_now: bool = True, processing_time: str | None = None,
          clinical_schema: BatchSchema | None = None, export_root: str | None = None,
          subjects: str | None = None, requests: DataFrame | None = None) -> StreamingQuery:
    """Start the gateway over a streaming DataFrame of deliveries.

    ``subjects`` is an optional broker subject filter (``*`` one token, a
    final ``>`` the rest), applied before anything is decoded; subjects it
    lets through but no route selects are audited as ignored.  With
    ``export_root``, every object a batch changes is also written as one
    named JSON file below it, after the batch's tables commit.  ``requests``
    is an optional stream of object requests, whose deletes join the object log.
    ``clinical_schema`` replaces the default schema of clinical batches; their
    objects then hold its fields (``entities.typed_clinical`` reads them).
    """
    if subjects:
        messages = messages.where(subject_filter(F.col("subject"), subjects))
    if requests is not None:
        deletes = requests.where(F.col("action") == "delete").select(
            F.struct("request_id", "action", "destination", "object_key", "requested_at").cast(DELETE).alias("delete"))
        messages = messages.unionByName(deletes, allowMissingColumns=True)
    handler = GatewayBatch(routes, root, clinical_schema, export_root=export_root)
    writer = (messages.writeStream.foreachBatch(handler)
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def table(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """A table of the gateway; ``received_at`` is the message's earliest delivery in any batch."""
    rows = read_committed(spark, root, name)
    return rows if rows is None or "received_at" not in rows.columns else D.dated(spark, root, rows)


def object_log(spark: SparkSession, root: str) -> DataFrame | None:
    return table(spark, root, OBJECT_LOG)


def current_objects(spark: SparkSession, root: str) -> DataFrame:
    """The objects that exist, with their number of writes: the latest put per key since its last delete."""
    D.catch_up(spark, root)
    return D.existing(D.objects(spark, root).read())


def batch_totals(spark: SparkSession, root: str) -> DataFrame:
    """Messages per batch and status, counted while the batch was written."""
    return batch_facts(spark, root, "ok long, ignored long, quarantined long")


def outcome_totals(spark: SparkSession, root: str) -> DataFrame | None:
    """Running totals per ``(route, status, reason)`` over every committed batch.

    ``deliveries`` sums the per-batch delivery counts of each message,
    redeliveries in later batches included, so the result equals the batch
    job over the same input however it was split.
    """
    audit = read_committed(spark, root, AUDIT)
    if audit is None:
        return None
    deliveries = (read_committed(spark, root, DELIVERIES).groupBy("seq")
                  .agg(F.sum("deliveries").alias("deliveries")))
    return (audit.join(deliveries, "seq", "left")
            .groupBy("route", "status", "reason")
            .agg(F.count(F.lit(1)).alias("messages"), F.sum("deliveries").cast("bigint").alias("deliveries"),
                 F.sum("records_written").cast("bigint").alias("records_written")))


def hourly_outcomes(spark: SparkSession, root: str) -> DataFrame | None:
    """Messages per UTC hour of first delivery, route and status, over every committed batch."""
    audit = table(spark, root, AUDIT)
    if audit is None:
        return None
    return (audit.groupBy(F.date_trunc("hour", F.col("received_at")).alias("hour"), "route", "status")
            .agg(F.count(F.lit(1)).alias("messages")))
