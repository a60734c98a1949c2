"""Hand-built messages and files covering each decoding, keying and ordering rule.

All IDs, names and payloads below are made up for the tests, including the
deliberately malformed ones.
"""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from labcdc.functions.uuids import canonical_uuid
from labcdc.plans import queries as Q

from .builders import (
    T0, UUID, clinical_batch, message, quoted, request, sample, write_tables,
)

MESSAGES = [
    # 1: bare JSON (not quoted)
    message(1, "request.new", json.dumps(request("RQ-BARE")).encode()),
    # 2: text after the closing quote
    message(2, "request.new", quoted(request("RQ-TRAIL")) + b" x"),
    # 3: escaped quotes, backslashes, tabs, newlines and non-ASCII survive; a quote in the ID
    message(3, "request.new", quoted(request('RQ-"Q\\uoé', [], genePanel='a"b\\c\td\ne ü'))),
    # 4: wrong type in an old version of a history
    message(4, "request.update", quoted([{"igoRequestId": "RQ-4", "isCmoRequest": "yes"}, request("RQ-4")])),
    # 5: an object where a history belongs
    message(5, "sample.update", quoted(sample("S-5"))),
    # 6: only the ID plus an undeclared field
    message(6, "sample.update", quoted([{"primaryId": "S-6", "labNotes": "x"}])),
    # 7: upper-case UUID is lower-cased
    message(7, "sample.update", quoted([sample("S-7", smileSampleId=UUID.upper())])),
    # 8: invalid UUID
    message(8, "sample.update", quoted([sample("S-8", smileSampleId="not-a-uuid")])),
    # 9: new request with no samples (absent list)
    message(9, "request.new", quoted(request("RQ-9"))),
    # 10: empty history
    message(10, "request.update", quoted([])),
    # 11: sample update without additionalProperties
    message(11, "sample.update", quoted([sample("S-11", request_id=None)])),
    # 12: request update with embedded samples: they stay embedded, no sample object
    message(12, "request.update", quoted([request("RQ-12", [sample("S-12A", "RQ-12")])])),
    # 13, 14: a sample that moves to another request
    message(13, "sample.update", quoted([sample("S-MOVE", "RQ-A")]), minutes=1),
    message(14, "sample.update", quoted([sample("S-MOVE", "RQ-B")]), minutes=2),
    # 15: empty entity ID
    message(15, "sample.update", quoted([sample("")])),
    # 16: one primaryId twice in a new request: the later element wins
    message(16, "request.new", quoted(request("RQ-16", [sample("S-DUP", "RQ-16", sampleName="first"),
                                                        sample("S-DUP", "RQ-16", sampleName="second")]))),
    # 17, 18: two versions of one sample in the same second: the higher seq wins
    message(17, "sample.update", quoted([sample("S-SEC", "RQ-1", sampleName="v17")]), minutes=3.001),
    message(18, "sample.update", quoted([sample("S-SEC", "RQ-1", sampleName="v18")]), minutes=3.002),
    # 19: truncated protobuf, 20: empty protobuf, 21: clinical batch with an empty and a repeated name
    message(19, "clinical.release", clinical_batch(("C-1", "N1"))[:-2]),
    message(20, "clinical.update", b""),
    message(21, "clinical.release", clinical_batch(("C-1", ""), ("C-2", "N2"), ("C-1", ""))),
    # 22: unrouted subject (case differs)
    message(22, "Request.New", quoted(request("RQ-22"))),
    # 23: redelivery of message 9, later
    message(9, "request.new", quoted(request("RQ-9")), minutes=90),
    # 24: whole double written as 50 and lane list
    message(24, "sample.update", quoted([sample("S-24", libraries=[{"libraryConcentrationNgul": 50, "runs": [
        {"flowCellLanes": [1, 2], "fastqs": ["a", None]}, None]}])])),
    # 25: lane list with a non-integer number
    message(25, "sample.update", quoted([sample("S-25", libraries=[{"runs": [{"flowCellLanes": [1.5]}]}])])),
    # 26: null element in a new request's samples becomes an all-zero sample, whose empty ID is rejected
    message(26, "request.new", quoted(request("RQ-26", [None]))),
    # 28, 29: sample S-LATE: seq 29 is published later, but seq 28 arrives an hour later and wins the upsert
    message(28, "sample.update", quoted([sample("S-LATE", "RQ-1", sampleName="old")]), minutes=70),
    message(29, "sample.update", quoted([sample("S-LATE", "RQ-1", sampleName="new")]), minutes=5),
    # 30: a document followed by another field, inside the quoting
    message(30, "request.new", quoted('{"igoRequestId":"RQ-30"},"k":1')),
    # 27: braced and urn forms are valid
    message(27, "sample.update", quoted([sample("S-27", smileSampleId="{" + UUID + "}",
                                                smilePatientId="URN:UUID:" + UUID.upper())])),
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("edge")), messages=MESSAGES)


@pytest.fixture(scope="module")
def audit(spark, tables):
    return {r.seq: r for r in Q.message_audit(spark, tables).collect()}


@pytest.fixture(scope="module")
def quarantine(spark, tables):
    return {r.seq: r.reason for r in Q.message_quarantine(spark, tables).collect()}


@pytest.fixture(scope="module")
def writes(spark, tables):
    return {(r.seq, r.pos): r for r in Q.gateway_ingest(spark, tables).collect()}


def test_quarantine_reasons(quarantine):
    assert quarantine == {1: "bad_quoting", 2: "bad_quoting", 4: "bad_json", 5: "bad_json", 8: "bad_uuid",
                          10: "empty_history", 15: "empty_key", 19: "bad_protobuf", 25: "bad_json",
                          26: "empty_key", 30: "bad_json"}


def test_statuses_add_up(audit):
    assert len(audit) == 29
    assert audit[22].status == "ignored" and audit[22].route is None
    assert sum(1 for r in audit.values() if r.status == "ok") == 17


def test_text_survives(writes):
    body = json.loads(writes[(3, 0)].body)
    assert body["igoRequestId"] == 'RQ-"Q\\uoé'
    assert body["genePanel"] == 'a"b\\c\td\ne ü'
    assert writes[(3, 0)].object_key == 'RQ-"Q\\uoé_request.json'


def test_zero_values_and_undeclared_fields(writes):
    rec = json.loads(writes[(6, 0)].body)
    assert "labNotes" not in rec
    assert rec["smileSampleId"] == "00000000-0000-0000-0000-000000000000"
    assert rec["cmoSampleIdFields"] == {"naToExtract": "", "sampleType": "", "normalizedPatientId": "", "recipe": ""}
    assert rec["additionalProperties"] is None and rec["libraries"] is None and rec["igoComplete"] is False
    assert len(rec) == 29


def test_uuid_forms(writes):
    assert json.loads(writes[(7, 0)].body)["smileSampleId"] == UUID
    rec = json.loads(writes[(27, 0)].body)
    assert rec["smileSampleId"] == UUID and rec["smilePatientId"] == UUID


def test_new_request_without_samples(writes, audit):
    header = json.loads(writes[(9, 0)].body)
    assert "samples" in header and header["samples"] is None
    assert audit[9].samples_written == 0
    assert [k for k in writes if k[0] == 9] == [(9, 0)]


def test_redelivery_keeps_first_arrival(audit):
    assert audit[9].received_at == T0


def test_update_keeps_embedded_samples(writes):
    assert [k for k in writes if k[0] == 12] == [(12, 0)]
    body = json.loads(writes[(12, 0)].body)
    assert [s["primaryId"] for s in body["samples"]] == ["S-12A"]


def test_sample_without_parent_link(writes):
    assert json.loads(writes[(11, 0)].body)["additionalProperties"] is None


def test_doubles_and_lanes(writes):
    lib = json.loads(writes[(24, 0)].body)["libraries"][0]
    assert lib["libraryConcentrationNgul"] == 50.0
    assert lib["runs"][0]["flowCellLanes"] == [1, 2] and lib["runs"][0]["fastqs"] == ["a", ""]
    assert lib["runs"][1] is None


def test_clinical_batches(spark, tables, audit, writes):
    assert audit[20].status == "ok" and audit[20].samples_written == 0 and audit[20].sample_names == ""
    assert audit[21].sample_names == ", N2, "
    assert [writes[(21, p)].object_key for p in (1, 2, 3)] == ["C-1_clinical.json", "C-2_clinical.json",
                                                                 "C-1_clinical.json"]
    cur = {r.primary_id: r for r in Q.clinical_current_samples(spark, tables).collect()}
    assert (cur["C-1"].seq, cur["C-1"].pos) == (21, 3)


def test_outbox_is_valid_json(spark, tables, audit):
    out = {r.seq: r for r in Q.notification_outbox(spark, tables).collect()}
    assert json.loads(out[3].body)["text"] == (
        "New IGO request written to Databricks S3 bucket:\n\tRequest Id: " + 'RQ-"Q\\uoé')
    assert json.loads(out[21].body)["text"].endswith("TEMPO Sample Names: , N2, ")
    assert set(out) == {s for s, r in audit.items() if r.status == "ok"}


def test_normalizing_twice_changes_nothing(spark, tables):
    from labcdc.functions.records import normalize, parse_object, to_compact_json
    from labcdc.schemas import SAMPLE

    recs = (Q.gateway_ingest(spark, tables).where(F.col("object_key").endswith("_sample.json"))
            .select(F.col("body").alias("record")))
    again = (recs.withColumn("_p", parse_object(F.col("record"), SAMPLE))
             .select("record", to_compact_json(normalize("_p.d", SAMPLE)).alias("again")))
    rows = again.collect()
    assert rows and all(r.record == r.again for r in rows)


def test_canonical_uuid_is_idempotent(spark):
    forms = [UUID, UUID.upper(), UUID.replace("-", ""), "{" + UUID + "}", "urn:uuid:" + UUID, "URN:UUID:" + UUID,
             "", " " + UUID, UUID[:-1], "{" + UUID, UUID.replace("-", "", 1)]
    df = spark.createDataFrame([(f,) for f in forms], "raw string")
    rows = df.select("raw", canonical_uuid(F.col("raw")).alias("c"),
                     canonical_uuid(canonical_uuid(F.col("raw"))).alias("cc")).collect()
    valid = {r.raw: r.c for r in rows}
    assert [valid[f] for f in forms[:6]] == [UUID] * 6
    assert all(valid[f] is None for f in forms[6:])
    assert all(r.c == r.cc for r in rows)


def test_decode_views(spark, tables):
    req = {r.seq: r for r in Q.decode_request(spark, tables).collect()}
    assert set(req) == {3, 9, 16, 26, 30}
    assert req[30].status == "bad_json"
    assert req[9].sample_count is None and req[3].sample_count == 0 and req[26].status == "ok"
    rhist = {r.seq: r for r in Q.decode_request_history(spark, tables).collect()}
    assert (rhist[4].status, rhist[4].versions, rhist[4].last_request_id) == ("bad_json", 2, None)
    assert (rhist[10].status, rhist[10].versions) == ("empty_history", 0)
    assert (rhist[12].status, rhist[12].versions, rhist[12].first_request_id) == ("ok", 1, "RQ-12")
    hist = {r.seq: r for r in Q.decode_sample_history(spark, tables).collect()}
    assert hist[5].status == "bad_json" and hist[8].status == "bad_uuid" and hist[11].last_request_id is None
    clin = {r.seq: r for r in Q.decode_clinical_batch(spark, tables).collect()}
    assert clin[19].status == "bad_protobuf" and clin[20].samples == []
