"""Splitting decoded messages into the keyed records the gateway stores.

* a new request stores its header (samples set to null, pos 0) and each
  embedded sample in list order (pos 1..n);
* a request update stores the last version of its history (pos 0), samples
  kept embedded;
* a sample update stores the last version of its history (pos 0);
* a clinical batch stores every element in batch order (pos 1..n).

Every record becomes one write ``(seq, pos, destination, object_key, body)``;
the body is compact JSON of the normalized record.  All of this is a narrow
``inline`` of an array built per message: no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labcdc.functions.names import (
    CLINICAL_DESTINATION, CLINICAL_SUFFIX, IGO_DESTINATION, REQUEST_SUFFIX, SAMPLE_SUFFIX, object_key,
)
from labcdc.functions.protobuf import BatchSchema, decode_records, record_type
from labcdc.functions.records import to_compact_json
from labcdc.functions.text import NO_LIMIT
from labcdc.operators.decode import NEW_REQUEST, UPDATE_REQUEST, UPDATE_SAMPLE, evaluate_once
from labcdc.schemas import CLINICAL_ROUTES, REQUEST_TYPE

_SAMPLES_TYPE = REQUEST_TYPE["samples"].dataType

# Columns of the sample tables and the record fields they hold; the request is named in a nested record.
SAMPLE_IDENTIFIERS = {"IGO_REQUEST_ID": None, "IGO_PRIMARY_ID": "primaryId", "IGO_SAMPLE_NAME": "sampleName",
                      "CMO_SAMPLE_NAME": "cmoSampleName", "CFDNA2DBARCODE": "cfDNA2dBarcode", "CMO_PATIENT_ID": "cmoPatientId"}
IDENTIFIERS_TYPE = "struct<" + ", ".join(f"{c}: string" for c in SAMPLE_IDENTIFIERS) + ">"


def request_header(request: Column) -> Column:
    """The request with its samples set to null; the field is kept."""
    return request.withField("samples", F.lit(None).cast(_SAMPLES_TYPE))


def _write(pos: Column, kind: str, entity_id: Column, destination: str, suffix: str, body: Column,
           request_id: Column, identifiers: Column | None = None) -> Column:
    return F.struct(
        pos.cast("int").alias("pos"),
        F.lit(kind).alias("kind"),
        entity_id.alias("entity_id"),
        F.lit(destination).alias("destination"),
        object_key(entity_id, suffix).alias("object_key"),
        body.alias("body"),
        request_id.alias("request_id"),
        (F.lit(None) if identifiers is None else identifiers).cast(IDENTIFIERS_TYPE).alias("identifiers"),
    )


def _sample_write(s: Column, pos: Column) -> Column:
    request_id = s.getField("additionalProperties").getField("igoRequestId")
    identifiers = F.struct(request_id, *[s.getField(f) for f in SAMPLE_IDENTIFIERS.values() if f])
    return _write(pos, "sample", s.getField("primaryId"), IGO_DESTINATION, SAMPLE_SUFFIX, to_compact_json(s), request_id, identifiers)


def writes_of(decoded: DataFrame) -> DataFrame:
    """One row per write of the valid messages in ``decoded``.

    Output: ``seq, pos, received_at, route, versions, kind, entity_id,
    destination, object_key, body, request_id, identifiers``; ``received_at``
    is the message's first delivery, ``versions`` the history length of an
    update, ``request_id`` the request a sample write names, ``identifiers``
    a sample's columns in the tables made from writes.
    """
    route = F.col("route")
    req = F.col("request_record")
    null_id = F.lit(None).cast("string")
    header = _write(F.lit(0), "request", req.getField("igoRequestId"), IGO_DESTINATION, REQUEST_SUFFIX,
                    to_compact_json(request_header(req)), null_id)
    new_request = F.concat(
        F.array(header),
        F.coalesce(F.transform(req.getField("samples"), lambda s, i: _sample_write(s, i + 1)),
                   F.slice(F.array(header), 1, 0)))
    update_request = F.array(
        _write(F.lit(0), "request", req.getField("igoRequestId"), IGO_DESTINATION, REQUEST_SUFFIX,
               to_compact_json(req), null_id))
    update_sample = F.array(_sample_write(F.col("sample_record"), F.lit(0)))
    own_body = "body" in decoded.schema["clinical_samples"].dataType.elementType.fieldNames()  # decoded under a caller's schema
    clinical = F.transform(
        F.col("clinical_samples"),
        lambda s, i: _write(i + 1, "clinical", s.getField("primaryId"), CLINICAL_DESTINATION, CLINICAL_SUFFIX,
                            s.getField("body") if own_body else to_compact_json(s), null_id))
    writes = (F.when(route == NEW_REQUEST, new_request)
              .when(route == UPDATE_REQUEST, update_request)
              .when(route == UPDATE_SAMPLE, update_sample)
              .when(route.isin(*CLINICAL_ROUTES), clinical))
    return (decoded.where(F.col("status") == "ok")
            .select("seq", F.col("first_received_at").alias("received_at"), "route", "versions",
                    F.inline(writes)))


def records_written(route: Column) -> Column:
    """Number of writes a valid message makes, from its decoded columns."""
    samples, batch = F.col("request_record.samples"), F.col("clinical_samples")
    return (F.when(route == NEW_REQUEST, 1 + F.when(samples.isNotNull(), F.size(samples)).otherwise(0))
            .when(route.isin(UPDATE_REQUEST, UPDATE_SAMPLE), F.lit(1))
            .when(route.isin(*CLINICAL_ROUTES), F.when(batch.isNotNull(), F.size(batch)).otherwise(0)))


def own_schema_batches(messages: DataFrame, schema: BatchSchema) -> DataFrame:
    """Clinical messages decoded under a caller's schema: adds ``reason`` (null when valid) and ``records``.

    Works on batches and streams alike; rows with a ``reason`` belong in quarantine.
    """
    decoded = evaluate_once(messages.select("*", decode_records(F.col("payload"), schema).alias("batch")))
    reason = (F.when(~F.col("batch.ok"), "bad_protobuf")
              .when(F.exists("batch.samples", lambda r: r.getField("primaryId") == ""), "empty_key"))
    return decoded.select(*messages.columns, reason.alias("reason"), F.col("batch.samples").alias("records"))


def own_schema_writes(batches: DataFrame) -> DataFrame:
    """One object write per record of the valid batches, in batch order."""
    return (batches.where("reason IS NULL").select("seq", F.posexplode("records").alias("p", "r"))
            .select("seq", (F.col("p") + 1).alias("pos"), object_key(F.col("r.primaryId"), CLINICAL_SUFFIX).alias("object_key"),
                    "r.body"))


def typed_clinical(writes: DataFrame, schema: BatchSchema) -> DataFrame:
    """Clinical rows of the object log or of current objects, with ``record``: the body as typed columns of ``schema``."""
    clinical = writes.where((F.col("destination") == CLINICAL_DESTINATION) & F.col("body").isNotNull())
    return clinical.withColumn("record", F.from_json("body", record_type(schema), {"maxStringLen": NO_LIMIT}))
