"""The Spark gateway agrees with the plain-Python model on real and odd tables."""

from __future__ import annotations

import json

import duckdb
import pytest

from labcdc.plans import queries as Q

from . import model

SETS = ["sf0.01", "odd"]


def _rows(data_dir, name):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    return con.execute(
        f"select seq, received_at::timestamp, subject, payload from '{data_dir}/{name}/messages.parquet'").fetchall()


@pytest.fixture(scope="module", params=SETS)
def case(request, spark, data_dir):
    writes, audit = model.run(_rows(data_dir, request.param))
    return request.param, writes, audit


def test_object_writes(spark, data_dir, case):
    name, writes, _ = case
    got = {(r.seq, r.pos): (r.destination, r.object_key, json.loads(r.body), r.received_at)
           for r in Q.gateway_ingest(spark, f"{data_dir}/{name}").collect()}
    assert set(got) == set(writes)
    for k, (dest, key, rec, ts) in writes.items():
        g = got[k]
        assert (g[0], g[1]) == (dest, key), k
        assert g[2] == rec, k
        assert g[3] == ts, k


def test_audit_and_quarantine(spark, data_dir, case):
    name, _, audit = case
    got = {r.seq: r for r in Q.message_audit(spark, f"{data_dir}/{name}").collect()}
    assert set(got) == set(audit)
    for seq, (route, status, reason, entity, count, names, ts) in audit.items():
        g = got[seq]
        assert (g.route, g.status, g.entity_id, g.samples_written, g.sample_names) == (
            route, status, entity, count, names), seq
        assert g.received_at == ts
    q = {r.seq: r.reason for r in Q.message_quarantine(spark, f"{data_dir}/{name}").collect()}
    assert q == {s: a[2] for s, a in audit.items() if a[1] == "quarantined"}


def test_outcomes_add_up(spark, data_dir, case):
    name, _, audit = case
    totals = Q.outcome_totals(spark, f"{data_dir}/{name}").collect()
    assert sum(r.messages for r in totals) == len(audit)


def test_silver_from_messages(spark, data_dir, case):
    name, writes, _ = case
    best = {}
    for (seq, pos), (dest, key, rec, ts) in writes.items():
        if dest != "igo" or not key.endswith("_sample.json"):
            continue
        ap = rec.get("additionalProperties")
        k = (ap["igoRequestId"] if ap else None, rec["primaryId"])
        order = (model.ingest_time(ts), seq, pos)
        if k not in best or order > best[k][0]:
            best[k] = (order, rec)
    got = Q.messages_to_silver_samples(spark, f"{data_dir}/{name}").collect()
    assert len(got) == len(best)
    for r in got:
        order, rec = best[(r.IGO_REQUEST_ID, r.IGO_PRIMARY_ID)]
        assert json.loads(r.SAMPLE_JSON) == rec
        assert r.INGEST_TIME == order[0]


def _decode_stored(content: bytes, key: str):
    """The model's reading of a stored object: its normalized record, or None when it does not decode."""
    try:
        doc = model.loads(content.decode("utf-8", errors="replace"))
    except (ValueError, model.Bad):
        return None
    if key.endswith("_clinical.json"):
        fields = model.CLINICAL_FIELDS
    else:
        fields = model.REQUEST if key.endswith("_request.json") else model.SAMPLE
    if not model.check(doc, fields) or not model.uuids_valid(doc, fields):
        return None
    return model.normalize(doc, fields)
