"""The gateway job as batch DataFrames over the message table.

``decoded`` is the shared core: one row per message with its route, outcome
and normalized records.  Every gateway output (object writes, quarantine,
audit, outbox, totals) is a projection or small aggregate of it, so a job
that needs several outputs should persist ``decoded`` once (the streaming
runner does, per micro-batch).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labcdc.functions.clock import ingest_time
from labcdc.operators.decode import ALL_ROUTES, decode_messages
from labcdc.operators.entities import writes_of
from labcdc.operators.landing import BRONZE_REQUEST_COLUMNS, BRONZE_SAMPLE_COLUMNS
from labcdc.operators.latest import latest_per_key
from labcdc.operators.messages import distinct_messages
from labcdc.operators.routing import assign_routes, on_routes
from labcdc.session import use_job_settings
from labcdc.sources import tables

WRITE_COLUMNS = ["seq", "pos", "received_at", "destination", "object_key", "body"]


def decode(messages: DataFrame, routes: DataFrame, *only: str) -> DataFrame:
    """Deduplicate deliveries, route by subject and decode: one row per message.

    With ``only``, messages of other routes are neither read past the scan nor decoded.
    """
    if only:
        messages = on_routes(messages, routes, only)
    return decode_messages(assign_routes(distinct_messages(messages), routes), only=only or ALL_ROUTES)


def decoded(spark: SparkSession, tables_dir: str, *only: str) -> DataFrame:
    use_job_settings(spark)
    return decode(tables.messages(spark, tables_dir), tables.subject_routes(spark, tables_dir), *only)


def object_writes(decoded_df: DataFrame) -> DataFrame:
    """Keyed object writes of all valid messages (the object log, without ``deleted``)."""
    return writes_of(decoded_df)


def object_log_rows(writes: DataFrame) -> DataFrame:
    """Writes as object-log rows: ``seq, pos, received_at, destination, object_key, body, deleted``."""
    return writes.select(*WRITE_COLUMNS, F.lit(False).alias("deleted"))


def current_objects(writes: DataFrame, kept: tuple[str, ...] = ("body", "route")) -> DataFrame:
    """Latest write per ``(destination, object_key)`` by ``(seq, pos)``, with its columns ``kept`` and the number of writes."""
    cur = latest_per_key(writes.select("destination", "object_key", "seq", "pos", *kept),
                         ["destination", "object_key"], ["seq", "pos"], count_as="writes")
    return cur


def _json(writes: DataFrame, name: str) -> list[Column]:
    """The body under ``name``; nothing for writes stored without bodies, whose table rows then lack that column."""
    return [F.col("body").alias(name)] if "body" in writes.columns else []


def bronze_samples_from_writes(writes: DataFrame) -> DataFrame:
    """One raw sample row per sample write; ingest time is the message's first delivery at UTC-5."""
    s = writes.where((F.col("destination") == "igo") & F.col("object_key").endswith("_sample.json"))
    return s.select("identifiers.*", *_json(writes, "SAMPLE_JSON"),
                    ingest_time(F.col("received_at")).alias("INGEST_TIME"), "seq", "pos")


def bronze_requests_from_writes(writes: DataFrame) -> DataFrame:
    """One raw request row per request write."""
    r = writes.where((F.col("destination") == "igo") & F.col("object_key").endswith("_request.json"))
    return r.select(F.col("entity_id").alias("IGO_REQUEST_ID"),
                    *_json(writes, "REQUEST_JSON"),
                    ingest_time(F.col("received_at")).alias("INGEST_TIME"), "seq", "pos")


def silver_samples_from_bronze(bronze: DataFrame) -> DataFrame:
    """Latest sample row per ``(IGO_REQUEST_ID, IGO_PRIMARY_ID)`` by ``(INGEST_TIME, seq, pos)``."""
    return latest_per_key(bronze, ["IGO_REQUEST_ID", "IGO_PRIMARY_ID"], ["INGEST_TIME", "seq", "pos"]) \
        .select(*[c for c in BRONZE_SAMPLE_COLUMNS if c in bronze.columns])


def silver_requests_from_bronze(bronze: DataFrame) -> DataFrame:
    """Latest request row per ``IGO_REQUEST_ID`` by ``(INGEST_TIME, seq, pos)``."""
    return latest_per_key(bronze, ["IGO_REQUEST_ID"], ["INGEST_TIME", "seq", "pos"]) \
        .select(*[c for c in BRONZE_REQUEST_COLUMNS if c in bronze.columns])
