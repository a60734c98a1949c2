"""What each gateway job returns, and the analyses of stored objects, against plain Python over the model's writes."""

from __future__ import annotations

import collections
import json
import re

import duckdb
import pytest

from labcdc.plans import queries as Q

from . import model
from .builders import message, quoted, request, sample, write_tables

SETS = ["sf0.01", "odd"]


class Case:
    def __init__(self, folder: str):
        self.folder = folder
        con = duckdb.connect()
        con.execute("SET TimeZone='UTC'")
        self.rows = con.execute(f"select seq, received_at::timestamp, subject, payload from '{folder}/messages.parquet'").fetchall()
        self.requests = con.execute("select request_id, action, destination, object_key, requested_at::timestamp "
                                    f"from '{folder}/object_requests.parquet'").fetchall()
        self.files = con.execute(f"select path, modification_time::timestamp, content from '{folder}/landing_files.parquet'").fetchall()
        self.payload = {seq: payload for seq, _, _, payload in self.rows}
        self.writes, audit = model.run(self.rows)
        self.route = {seq: a[0] for seq, a in audit.items()}
        self.reason = {seq: a[2] for seq, a in audit.items()}
        self.current = {}
        for at in sorted(self.writes):
            self.current[self.writes[at][:2]] = (at, self.writes[at])

    def of(self, *routes: str) -> dict:
        return {at: w for at, w in self.writes.items() if self.route[at[0]] in routes}

    def versions(self, seq: int) -> int:
        return len(json.loads(model.unquote(self.payload[seq])))

    def history(self) -> dict:
        """Per object its versions as (from, to, record) in time order, without those never current."""
        events = [(w[3], 0, at, w[:2], w[2]) for at, w in self.writes.items()]
        events += [(t, 1, (i, 0), (dest, key), None) for i, action, dest, key, t in self.requests if action == "delete"]
        lives, held = collections.defaultdict(list), {}
        for time, _, at, key, record in sorted(events, key=lambda e: e[:3]):
            if record is not None and (key not in held or at > held[key]):
                if key in held:
                    lives[key][-1][1] = time
                lives[key].append([time, None, record])
                held[key] = at
            elif record is None and held.pop(key, None):
                lives[key][-1][1] = time
        return {k: [v for v in vs if v[0] != v[1]] for k, vs in lives.items()}


@pytest.fixture(scope="module", params=SETS)
def case(request, data_dir):
    return Case(f"{data_dir}/{request.param}")


def _bag(rows):
    return collections.Counter(map(repr, rows))


def _text(record) -> str:
    return json.dumps(record, sort_keys=True)


def _same_json(body: str) -> str:
    return _text(json.loads(body))


def test_writes_of_each_route(spark, case):
    d = case.folder
    got = Q.new_request_ingest(spark, d).collect()
    assert _bag((r.seq, r.pos, r.received_at, r.entity_id, r.object_key, _same_json(r.body)) for r in got) == _bag(
        (s, p, t, rec["primaryId" if p else "igoRequestId"], key, _text(rec)) for (s, p), (_, key, rec, t) in case.of("new_request").items())
    got = Q.request_update_ingest(spark, d).collect()
    assert _bag((r.seq, r.received_at, r.entity_id, r.object_key, r.versions, _same_json(r.body)) for r in got) == _bag(
        (s, t, rec["igoRequestId"], key, case.versions(s), _text(rec)) for (s, _), (_, key, rec, t) in case.of("update_request").items())
    got = Q.sample_update_ingest(spark, d).collect()
    assert _bag((r.seq, r.received_at, r.entity_id, r.request_id, r.object_key, r.versions, _same_json(r.body)) for r in got) == _bag(
        (s, t, rec["primaryId"], (rec["additionalProperties"] or {}).get("igoRequestId"), key, case.versions(s), _text(rec))
        for (s, _), (_, key, rec, t) in case.of("update_sample").items())
    got = Q.clinical_batch_ingest(spark, d).collect()
    assert _bag((r.seq, r.pos, r.received_at, r.route, r.primary_id, r.cmo_sample_name, r.object_key, _same_json(r.body)) for r in got) == _bag(
        (s, p, t, case.route[s], rec["primaryId"], rec["cmoSampleName"], key, _text(rec)) for (s, p), (_, key, rec, t) in case.of(*model.CLINICAL).items())


def test_object_log_rows_and_records(spark, case):
    d = case.folder
    for job, suffix in ((Q.put_requests, "_request.json"), (Q.put_samples, "_sample.json"), (Q.put_clinical, "_clinical.json")):
        assert _bag((r.seq, r.pos, r.received_at, r.destination, r.object_key, _same_json(r.body), r.deleted) for r in job(spark, d).collect()) == _bag(
            (*at, t, dest, key, _text(rec), False) for at, (dest, key, rec, t) in case.writes.items() if key.endswith(suffix))
    every = {at: rec for at, (_, _, rec, _) in case.writes.items()}
    got = Q.encode_json(spark, d).collect()
    assert _bag((r.seq, r.pos, _same_json(r.body)) for r in got) == _bag((*at, _text(rec)) for at, rec in every.items())
    for r in got:  # compact, in declared order
        assert not re.search(r'^\{\s|": |, "', re.sub(r'"(?:[^"\\]|\\.)*"', '""', r.body)) and list(json.loads(r.body)) == list(every[r.seq, r.pos])
    assert _bag((r.seq, r.pos, _same_json(r.record)) for r in Q.normalize_records(spark, d).collect()) == _bag(
        (*at, _text(rec)) for at, rec in every.items() if case.writes[at][0] == "igo")
    assert {(r.seq, r.pos): (r.route, r.primary_id, r.cmo_sample_name) for r in Q.explode_clinical_samples(spark, d).collect()
            if (r.seq, r.pos) in every} == {at: (case.route[at[0]], w[2]["primaryId"], w[2]["cmoSampleName"]) for at, w in case.of(*model.CLINICAL).items()}


def test_latest_requests_from_messages(spark, case):
    latest = {}
    for at, (_, key, rec, t) in case.writes.items():
        if key.endswith("_request.json"):
            latest[rec["igoRequestId"]] = max(latest.get(rec["igoRequestId"], ("",)), (model.ingest_time(t), at), key=lambda x: x)
    got = {r.IGO_REQUEST_ID: (r.INGEST_TIME, _same_json(r.REQUEST_JSON)) for r in Q.messages_to_silver_requests(spark, case.folder).collect()}
    assert got == {k: (time, _text(case.writes[at][2])) for k, (time, at) in latest.items()}


def test_whole_text_of_landing_files(spark, case):
    versions = {(p, t, c) for p, t, c in case.files if c and not re.match("[_.]", p.rsplit("/", 1)[-1])}
    assert _bag((r.path, r.modification_time, r.value) for r in Q.landing_wholetext_scan(spark, case.folder).collect()) == _bag(
        (p, t, c.decode("utf-8", "replace")) for p, t, c in versions)


def _request_of(sample):
    return (sample["additionalProperties"] or {}).get("igoRequestId")


def test_tumor_normal_pairs(spark, case):
    samples = [w[2] for (_, key), (_, w) in case.current.items() if key.endswith("_sample.json")]
    pooled = {w[2]["igoRequestId"]: w[2]["pooledNormals"] for (_, key), (_, w) in case.current.items() if key.endswith("_request.json")}
    normals = collections.defaultdict(list)
    for s in samples:
        if s["tumorOrNormal"] == "Normal" and s["cmoPatientId"]:
            normals[s["cmoPatientId"]].append(s["primaryId"])
    want = []
    for s in samples:
        if s["tumorOrNormal"] == "Tumor":
            found = [("matched", n) for n in normals[s["cmoPatientId"]]] or [("pooled", p) for p in sorted(set(pooled.get(_request_of(s)) or []) - {""})]
            want += [(s["primaryId"], _request_of(s), *f) for f in found or [("none", None)]]
    assert _bag(map(tuple, Q.tumor_normal_pairs(spark, case.folder).collect())) == _bag(want)


def test_request_turnaround(spark, case):
    by_key = collections.defaultdict(list)
    for at in sorted(case.writes):
        by_key[case.writes[at][:2]].append(case.writes[at])
    since = collections.defaultdict(list)
    for (_, key), ws in by_key.items():
        if key.endswith("_sample.json"):
            run = []
            for w in ws:
                run = [*run, w[3]] if w[2]["igoComplete"] else []
            since[_request_of(ws[-1][2])].append(min(run, default=None))
    want = []
    for (_, key), ws in by_key.items():
        if key.endswith("_request.json"):
            opened, found = min(w[3] for w in ws), since.get(ws[-1][2]["igoRequestId"], [])
            done = [t for t in found if t]
            last = max(done) if done and len(done) == len(found) else None
            seconds = None if last is None else int((last - opened).total_seconds())
            want.append((ws[-1][2]["igoRequestId"], opened, len(found), len(done), last, seconds))
    assert _bag(map(tuple, Q.request_turnaround(spark, case.folder).collect())) == _bag(want)


def test_stale_silver_rows_and_access_periods(spark, case):
    history = case.history()
    alive = {key: lives[-1][2] for (dest, key), lives in history.items() if dest == "igo" and lives and lives[-1][1] is None}
    silver = {("silver_requests", rec["igoRequestId"], None, key) for _, key, rec, _ in case.writes.values() if key.endswith("_request.json")}
    silver |= {("silver_samples", _request_of(rec), rec["primaryId"], key) for _, key, rec, _ in case.writes.values() if key.endswith("_sample.json")}
    want = []
    for table, request, primary, key in silver:
        if key not in alive:
            want.append((table, request, primary, "deleted", None))
        elif primary is not None and _request_of(alive[key]) != request:
            want.append((table, request, primary, "moved", _request_of(alive[key])))
    assert _bag(map(tuple, Q.stale_silver_rows(spark, case.folder).collect())) == _bag(want)

    want = []
    for (_, key), lives in history.items():
        if key.endswith("_request.json"):
            periods = collections.defaultdict(list)
            for begin, end, rec in lives:
                for email in {a.strip(" \t\r\n").lower() for a in rec["dataAccessEmails"].split(",")} - {""}:
                    if periods[email] and periods[email][-1][1] == begin:
                        periods[email][-1][1] = end
                    else:
                        periods[email].append([begin, end])
            want += [(email, lives[0][2]["igoRequestId"], *p) for email, ps in periods.items() for p in ps]
    assert _bag(map(tuple, Q.data_access_periods(spark, case.folder).collect())) == _bag(want)


def test_quarantine_replay(spark, case):
    def quoted(seq, payload):
        try:
            return json.dumps(payload.decode("utf-8")).encode() if case.reason[seq] == "bad_quoting" else payload
        except UnicodeDecodeError:
            return payload

    repaired, _ = model.run([(s, t, subject, quoted(s, p)) for s, t, subject, p in case.rows])
    newest = {}
    for at in sorted(repaired):
        newest[repaired[at][:2]] = at
    got = Q.quarantine_replay(spark, case.folder).collect()
    assert _bag((r.seq, r.pos, r.received_at, r.destination, r.object_key, _same_json(r.body), r.is_current) for r in got) == _bag(
        (*at, t, dest, key, _text(rec), newest[dest, key] == at) for at, (dest, key, rec, t) in repaired.items() if case.reason[at[0]] == "bad_quoting")


@pytest.mark.parametrize("job", [Q.stale_silver_rows, Q.request_turnaround, Q.data_access_periods])
def test_messages_are_decoded_once(spark, scratch, job):
    """Jobs that look at the writes several times read stored rows, not the messages again."""
    d = write_tables(spark, scratch, [message(1, "request.new", quoted(request("RQ-1", [sample("S-1")])))])
    assert "payload" not in job(spark, d)._jdf.queryExecution().optimizedPlan().toString()
