"""Per-message views and reports agree with the plain-Python model on real and odd tables."""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from datetime import datetime

import duckdb
import pytest

from labcdc.plans import queries as Q
from labcdc.schemas import REQUEST, SAMPLE

from . import model


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    rows = con.execute(f"select seq, received_at::timestamp, subject, payload "
                       f"from '{data_dir}/{request.param}/messages.parquet'").fetchall()
    return f"{data_dir}/{request.param}", model.messages(rows)


def _ok(msgs, *routes):
    return [m for m in msgs.values() if m["status"] == "ok" and m["route"] in routes]


def test_versions_and_samples(spark, case):
    d, msgs = case
    got = {r.seq: r for r in Q.latest_request_version(spark, d).collect()}
    exp = {m["seq"]: m["writes"][0][3] for m in _ok(msgs, "update_request")}
    assert set(got) == set(exp)
    for seq, rec in exp.items():
        assert json.loads(got[seq].version) == rec
        assert got[seq].embedded_samples == (None if rec["samples"] is None else len(rec["samples"]))
    got = {r.seq: r for r in Q.latest_sample_version(spark, d).collect()}
    exp = {m["seq"]: m["writes"][0][3] for m in _ok(msgs, "update_sample")}
    assert set(got) == set(exp)
    for seq, rec in exp.items():
        ap = rec["additionalProperties"]
        assert (got[seq].primary_id, got[seq].request_id) == (rec["primaryId"], ap["igoRequestId"] if ap else None)
    got = {(r.seq, r.pos): r for r in Q.explode_request_samples(spark, d).collect()}
    exp = {(m["seq"], pos): (rec, m["writes"][0][3]["igoRequestId"])
           for m in _ok(msgs, "new_request") for pos, _, _, rec in m["writes"] if pos > 0}
    assert set(got) == set(exp)
    for k, (rec, parent) in exp.items():
        assert json.loads(got[k].sample) == rec and got[k].parent_request_id == parent


def test_clinical_views(spark, case):
    d, msgs = case
    clin = [m for m in msgs.values() if m["route"] in model.CLINICAL]
    names = {r.seq: r.names for r in Q.clinical_name_list(spark, d).collect()}
    assert names == {m["seq"]: ", ".join(s["cmoSampleName"] for s in m["batch"]) for m in clin
                     if m["batch"] is not None}
    decoded = {r.seq: (r.status, r.samples) for r in Q.decode_clinical_batch(spark, d).collect()}
    for m in clin:
        status, samples = decoded[m["seq"]]
        assert status == ("ok" if m["batch"] is not None else "bad_protobuf")
        if m["batch"] is not None:
            assert [s.asDict() for s in samples] == m["batch"]
    written = {r.seq: (r.route, r.samples_written) for r in Q.samples_written(spark, d).collect()}
    exp = {m["seq"]: (m["route"], len(m["batch"]) if m["route"] in model.CLINICAL else len(m["writes"]) - 1)
           for m in _ok(msgs, "new_request", *model.CLINICAL)}
    assert written == exp


def test_totals_and_hours(spark, case):
    d, msgs = case
    exp = defaultdict(lambda: [0, 0, 0])
    hours = Counter()
    for m in msgs.values():
        k = (m["route"], m["status"], m["reason"])
        exp[k][0] += 1
        exp[k][1] += m["deliveries"]
        exp[k][2] += len(m["writes"])
        t = m["t"]
        hours[(datetime(t.year, t.month, t.day, t.hour), m["route"], m["status"])] += 1
    got = {(r.route, r.status, r.reason): [r.messages, r.deliveries, r.records_written]
           for r in Q.outcome_totals(spark, d).collect()}
    assert got == dict(exp)
    assert {(r.hour, r.route, r.status): r.messages for r in Q.hourly_outcomes(spark, d).collect()} == dict(hours)
