"""Questions about requests, samples and patients, answered from stored objects and their versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labcdc.functions.names import IGO_DESTINATION, REQUEST_SUFFIX, SAMPLE_SUFFIX

KEY = ["destination", "object_key"]


def _records(objects: DataFrame, suffix: str, schema: str) -> DataFrame:
    """Stored records of one kind with the fields in ``schema``."""
    of_kind = objects.where((F.col("destination") == IGO_DESTINATION) & F.col("object_key").endswith(suffix))
    return of_kind.withColumn("record", F.from_json("body", schema))


def stale_silver_rows(requests: DataFrame, samples: DataFrame, existing: DataFrame) -> DataFrame:
    """Rows of the latest-row tables whose object was deleted, or whose sample names another request by now.

    ``existing`` holds the objects that exist, with the request that a sample
    names as ``current_request_id``.  A row that merely has an older version of
    its object is not stale.
    """
    rows = requests.select(F.lit("silver_requests").alias("table_name"), F.col("IGO_REQUEST_ID").alias("igo_request_id"),
                           F.lit(None).cast("string").alias("primary_id"), F.concat("IGO_REQUEST_ID", F.lit(REQUEST_SUFFIX)).alias("object_key"))
    rows = rows.unionByName(samples.select(
        F.lit("silver_samples").alias("table_name"), F.col("IGO_REQUEST_ID").alias("igo_request_id"),
        F.col("IGO_PRIMARY_ID").alias("primary_id"), F.concat("IGO_PRIMARY_ID", F.lit(SAMPLE_SUFFIX)).alias("object_key")))
    objects = existing.where(F.col("destination") == IGO_DESTINATION).select(
        "object_key", F.lit(True).alias("exists"), "current_request_id")
    moved = (F.col("table_name") == "silver_samples") & ~F.col("current_request_id").eqNullSafe(F.col("igo_request_id"))
    reason = F.when(F.col("exists").isNull(), "deleted").when(moved, "moved")
    return (rows.join(objects, "object_key", "left").withColumn("reason", reason).where("reason IS NOT NULL")
            .select("table_name", "igo_request_id", "primary_id", "reason", "current_request_id"))


def tumor_normal_pairs(current: DataFrame) -> DataFrame:
    """Every current tumor with the normals of its patient, else with the pooled normals of its request, else alone."""
    samples = _records(current, SAMPLE_SUFFIX, "primaryId string, cmoPatientId string, tumorOrNormal string, "
                                               "additionalProperties struct<igoRequestId: string>")
    fields = [F.col("record.primaryId").alias("id"), F.col("record.cmoPatientId").alias("patient")]
    tumors = samples.where("record.tumorOrNormal = 'Tumor'").select(*fields, F.col("record.additionalProperties.igoRequestId").alias("igo_request_id"))
    normals = samples.where("record.tumorOrNormal = 'Normal' AND record.cmoPatientId <> ''").select(F.col("record.primaryId").alias("normal"), "record.cmoPatientId")
    matched = tumors.join(normals, F.col("patient") == F.col("cmoPatientId")).select(
        F.col("id").alias("tumor_id"), "igo_request_id", F.lit("matched").alias("kind"), "normal")
    alone = tumors.join(normals, F.col("patient") == F.col("cmoPatientId"), "left_anti")
    pooled = _records(current, REQUEST_SUFFIX, "igoRequestId string, pooledNormals array<string>").select(
        F.col("record.igoRequestId").alias("request"),
        F.array_distinct(F.filter("record.pooledNormals", lambda p: p.isNotNull() & (p != ""))).alias("paths"))
    other = alone.join(pooled, F.col("igo_request_id") == F.col("request"), "left").select(
        F.col("id").alias("tumor_id"), "igo_request_id", F.explode_outer("paths").alias("normal"))
    kind = F.when(F.col("normal").isNull(), "none").otherwise("pooled")
    return matched.unionByName(other.withColumn("kind", kind))


def completion_states(writes: DataFrame) -> DataFrame:
    """Writes of requests and samples as narrow rows: ``igo_request_id`` is the request written or named, ``complete`` a sample's state."""
    is_sample = F.col("kind") == "sample"
    complete = F.from_json("body", "igoComplete boolean").getField("igoComplete")
    return writes.where(F.col("kind").isin("request", "sample")).select(
        *KEY, "seq", "pos", "received_at", F.when(is_sample, F.col("request_id")).otherwise(F.col("entity_id")).alias("igo_request_id"),
        F.when(is_sample, F.coalesce(complete, F.lit(False))).alias("complete"))


def request_turnaround(states: DataFrame, current: DataFrame) -> DataFrame:
    """Per current request, the time from its first write until all of its current samples were complete.

    ``states`` are those of :func:`completion_states`, ``current`` the latest of each object.
    A sample has been complete since the earliest write after its last
    incomplete one.  Both are found by aggregates on narrow rows, so a much
    written request or sample is reduced where its writes lie.
    """
    is_request = F.col("object_key").endswith(REQUEST_SUFFIX)
    opened = states.where(is_request).groupBy(*KEY).agg(F.min("received_at").alias("opened_at"))
    requests = current.where(is_request).join(opened, KEY).select("igo_request_id", "opened_at")
    samples = states.where(~is_request).select(*KEY, F.struct("seq", "pos").alias("at"), "received_at", "complete")
    last = samples.groupBy(*KEY).agg(F.max(F.when(~F.col("complete"), F.col("at"))).alias("incomplete"))
    since = (samples.join(last, KEY).where(F.col("incomplete").isNull() | (F.col("at") > F.col("incomplete")))
             .groupBy(*KEY).agg(F.min("received_at").alias("since")))
    totals = (current.where(~is_request).join(since, KEY, "left").groupBy(F.col("igo_request_id").alias("request"))
              .agg(F.count(F.lit(1)).alias("samples"), F.count("since").alias("complete"), F.max("since").alias("last")))
    found = requests.join(totals, F.col("igo_request_id") == F.col("request"), "left")
    completed = F.when(F.col("samples") == F.col("complete"), F.col("last"))
    return found.withColumn("completed_at", completed).select(
        "igo_request_id", "opened_at", F.coalesce("samples", F.lit(0)).alias("sample_count"), F.coalesce("complete", F.lit(0)).alias("complete_count"),
        "completed_at", F.expr("(unix_micros(completed_at) - unix_micros(opened_at)) div 1000000").alias("turnaround_seconds"))


def access_lists(writes: DataFrame) -> DataFrame:
    """Writes of requests as narrow rows, with ``igo_request_id`` and the list of ``emails`` entitled to the data."""
    return _records(writes, REQUEST_SUFFIX, "igoRequestId string, dataAccessEmails string").select(
        *KEY, "seq", "pos", "received_at", F.col("record.igoRequestId").alias("igo_request_id"), F.col("record.dataAccessEmails").alias("emails"))


def data_access_periods(versions: DataFrame) -> DataFrame:
    """Longest unbroken periods in which the current version of a request named an address.

    ``versions`` are those of :func:`labcdc.operators.timeline.version_history`
    for the writes of :func:`access_lists`; those never current do not count.
    """
    held = versions.where("valid_to IS NULL OR valid_to > valid_from")
    addresses = F.array_distinct(F.transform(F.split("emails", ","), lambda a: F.lower(F.trim(a, F.lit(" \t\r\n")))))
    rows = held.select(F.explode(addresses).alias("email"), "igo_request_id", "valid_from", "valid_to").where("email <> ''")
    person = Window.partitionBy("email", "igo_request_id").orderBy("valid_from")
    # Versions of one object do not overlap, so a period goes on exactly where the version before ends.
    begins = ~F.coalesce(F.lag("valid_to").over(person) == F.col("valid_from"), F.lit(False))
    periods = rows.withColumn("begins", begins.cast("int")).withColumn("period", F.sum("begins").over(person))
    return periods.groupBy("email", "igo_request_id", "period").agg(
        F.min("valid_from").alias("entitled_from"), F.max_by("valid_to", "valid_from").alias("entitled_to")).drop("period")


def requoted(messages: DataFrame) -> DataFrame:
    """Messages with their whole payload quoted as one JSON string; payloads that are no text are left out."""
    text = messages.where(F.is_valid_utf8(F.col("payload"))).withColumn("quoted", F.to_json(F.array(F.col("payload").cast("string"))))
    return text.withColumn("payload", F.expr("cast(substring(quoted, 2, length(quoted) - 2) AS binary)")).drop("quoted")


def with_currency(replayed: DataFrame, writes: DataFrame) -> DataFrame:
    """Replayed writes with ``is_current``: no write to the same object, replayed or not, comes after them."""
    order = F.struct("seq", "pos")
    newest = writes.select(*KEY, "seq", "pos").unionByName(replayed.select(*KEY, "seq", "pos")).groupBy(*KEY).agg(F.max(order).alias("newest"))
    return replayed.join(newest, KEY).withColumn("is_current", order == F.col("newest"))
