"""Build small table folders for tests.

All values produced here are made up for the tests: invented request and
sample IDs, names and payloads, including deliberately malformed ones.
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta

from labcdc.schemas import LANDING_FILE_SCHEMA, MESSAGE_SCHEMA, ROUTE_SCHEMA
from labcdc.sources.tables import INGEST_LEDGER_DDL, OBJECT_REQUEST_DDL

ROUTES = [(1, "new_request", "request.new", "quoted_json"),
          (2, "update_request", "request.update", "quoted_json"),
          (3, "update_sample", "sample.update", "quoted_json"),
          (4, "release_clinical", "clinical.release", "protobuf"),
          (5, "update_clinical", "clinical.update", "protobuf")]

T0 = datetime(2026, 3, 1, 12, 0, 0)
UUID = "6f1c2b3a-1111-4222-8333-444455556666"


def quoted(doc) -> bytes:
    """A double-encoded payload: the JSON text of ``doc`` as one JSON string literal."""
    text = doc if isinstance(doc, str) else json.dumps(doc)
    return json.dumps(text).encode("utf-8")


def sample(pid: str, request_id: str | None = "RQ-1", **extra) -> dict:
    s = {"smileSampleId": UUID, "primaryId": pid, "sampleName": f"N-{pid}"}
    if request_id is not None:
        s["additionalProperties"] = {"igoRequestId": request_id, "isCmoSample": "true"}
    s.update(extra)
    return s


def request(rid: str, samples=None, **extra) -> dict:
    r = {"smileRequestId": UUID, "igoRequestId": rid, "genePanel": "PANEL-X"}
    if samples is not None:
        r["samples"] = samples
    r.update(extra)
    return r


def clinical_batch(*samples: tuple[str, str]) -> bytes:
    from google.protobuf import descriptor_pb2, descriptor_pool, message_factory

    from labcdc.functions.protobuf import default_descriptor

    pool = descriptor_pool.DescriptorPool()
    pool.Add(descriptor_pb2.FileDescriptorProto.FromString(default_descriptor()))
    cls = message_factory.GetMessageClass(pool.FindMessageTypeByName("labcdc.clinical.Batch"))
    m = cls()
    for pid, name in samples:
        s = m.samples.add()
        s.primaryId, s.cmoSampleName = pid, name
    return m.SerializeToString()


def message(seq: int, subject: str, payload: bytes, minutes: float = 0.0):
    return (seq, T0 + timedelta(minutes=minutes), subject, payload)


def write_tables(spark, folder: str, messages=(), landing=(), ledger=(), object_requests=(), routes=ROUTES) -> str:
    """Write the given rows as Parquet tables named like the gateway's inputs; returns ``folder``."""
    spark.createDataFrame(list(messages), MESSAGE_SCHEMA).write.mode("overwrite").parquet(f"{folder}/messages.parquet")
    spark.createDataFrame(list(routes), ROUTE_SCHEMA).write.mode("overwrite").parquet(f"{folder}/subject_routes.parquet")
    spark.createDataFrame(list(landing), LANDING_FILE_SCHEMA).write.mode("overwrite").parquet(
        f"{folder}/landing_files.parquet")
    spark.createDataFrame(list(ledger), INGEST_LEDGER_DDL).write.mode("overwrite").parquet(
        f"{folder}/ingest_ledger.parquet")
    spark.createDataFrame(list(object_requests), OBJECT_REQUEST_DDL).write.mode("overwrite").parquet(
        f"{folder}/object_requests.parquet")
    return folder
