"""Timelines, catch-up and hand-over jobs agree with brute-force versions in plain Python."""

from __future__ import annotations

import json
from collections import defaultdict
from datetime import timedelta

import duckdb
import pytest

from labcdc.plans import queries as Q

from . import model


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_dir):
    d = f"{data_dir}/{request.param}"
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    msgs = model.messages(con.execute(
        f"select seq, received_at::timestamp, subject, payload from '{d}/messages.parquet'").fetchall())
    asked = con.execute(f"select request_id, action, destination, object_key, requested_at::timestamp "
                        f"from '{d}/object_requests.parquet'").fetchall()
    return d, msgs, asked


def _writes(msgs):
    return [("clinical" if dest == "clinical" else "igo", key, m["seq"], pos, m["t"], rec)
            for m in msgs.values() for pos, dest, key, rec in m["writes"]]


def _current(msgs):
    out = {}
    for dest, key, seq, pos, _, rec in _writes(msgs):
        if (dest, key) not in out or (seq, pos) > out[dest, key][0]:
            out[dest, key] = ((seq, pos), rec)
    return {k: rec for k, (_, rec) in out.items()}


def _rows(df, *key):
    rows = df.collect()
    out = {tuple(r[k] for k in key): r for r in rows}
    assert len(out) == len(rows)
    return out


def test_store_session(spark, case):
    d, msgs, asked = case
    events = [(t, 0, seq, pos, dest, key, rec, "put") for dest, key, seq, pos, t, rec in _writes(msgs)]
    events += [(t, 1, id_, 0, dest, key, None, action) for id_, action, dest, key, t in asked]
    store, exp = {}, {}
    for t, late, n, pos, dest, key, rec, action in sorted(events, key=lambda e: e[:4]):
        if action == "put":
            store[dest, key] = max(store.get((dest, key), (0, -1, None)), (n, pos, rec), key=lambda v: v[:2])
            continue
        found = store.pop((dest, key), None) if action == "delete" else store.get((dest, key))
        exp[n,] = (action, dest, key, "missing" if not found else "deleted" if action == "delete" else "found",
                   *(found or (None, None, None)))
    got = _rows(Q.object_store_session(spark, d), "request_id")
    assert {k: (r.action, r.destination, r.object_key, r.status, r.seq, r.pos, r.body and json.loads(r.body))
            for k, r in got.items()} == exp


def test_version_history(spark, case):
    d, msgs, asked = case
    puts, deletes, exp = defaultdict(list), defaultdict(set), {}
    for dest, key, seq, pos, t, rec in _writes(msgs):
        puts[dest, key].append((t, seq, pos, rec))
    for _, action, dest, key, t in asked:
        if action == "delete":
            deletes[dest, key].add(t)
    for k, versions in puts.items():
        instants = sorted({v[0] for v in versions} | deletes[k])
        current = {}
        for now in instants:
            last = max((t for t in deletes[k] if t <= now), default=None)
            current[now] = max(((s, p) for t, s, p, _ in versions if t <= now and (last is None or t > last)), default=None)
        for t, seq, pos, rec in versions:
            end = next((now for now in instants if now >= t and current[now] != (seq, pos)), None)
            exp[seq, pos] = (*k, t, end, end in deletes[k], rec)
    got = _rows(Q.object_version_history(spark, d), "seq", "pos")
    assert {k: (r.destination, r.object_key, r.valid_from, r.valid_to, r.deleted, json.loads(r.body))
            for k, r in got.items()} == exp


def test_record_change_log(spark, case):
    d, msgs, _ = case
    versions, exp = defaultdict(list), {}
    for dest, key, seq, pos, _, rec in _writes(msgs):
        if dest == "igo":
            versions[key].append((seq, pos, rec))
    for key, vs in versions.items():
        vs.sort(key=lambda v: v[:2])
        for (s0, p0, old), (s1, p1, new) in zip(vs, vs[1:]):
            exp.update({(s1, p1, f): (key, s0, p0, old[f], new[f]) for f in new if old[f] != new[f]})

    def parsed(text, like):
        return text if text is None or isinstance(like, str) else json.loads(text)

    got = _rows(Q.record_change_log(spark, d), "seq", "pos", "field")
    assert set(got) == set(exp)
    for k, (key, s0, p0, old, new) in exp.items():
        r = got[k]
        assert (r.object_key, r.previous_seq, r.previous_pos) == (key, s0, p0)
        assert (parsed(r.old_value, old), parsed(r.new_value, new)) == (old, new)


def test_late_deliveries(spark, case):
    d, msgs, _ = case
    order, exp, hours = sorted(msgs.values(), key=lambda m: m["seq"]), {}, defaultdict(int)
    earliest = None
    for before, m in reversed(list(zip([None, *order], order))):
        if before and m["t"] - before["t"] >= timedelta(hours=1):
            hour = m["t"].replace(minute=0, second=0, microsecond=0)
            exp[m["seq"],] = (hour, m["subject"], m["t"], (m["t"] - before["t"]) // timedelta(seconds=1),
                              earliest is not None and earliest < m["t"])
            hours[hour] += 1
        earliest = min(earliest or m["t"], m["t"])
    got = _rows(Q.late_deliveries(spark, d), "seq")
    assert {k: (r.hour, r.subject, r.first_received_at, r.delay_seconds, r.overtaken) for k, r in got.items()} == exp
    assert all(r.late_in_hour == hours[r.hour] for r in got.values())


def test_own_clinical_schema(spark, case):
    from google.protobuf import descriptor_pb2, descriptor_pool, message_factory

    d, msgs, _ = case
    schema = Q.specimen_schema()
    pool = descriptor_pool.DescriptorPool()
    pool.Add(descriptor_pb2.FileDescriptorProto.FromString(schema.descriptor))
    batch = message_factory.GetMessageClass(pool.FindMessageTypeByName(schema.message))
    con = duckdb.connect()
    exp = {}
    for seq, payload in con.execute(f"select seq, any_value(payload) from '{d}/messages.parquet' where subject in "
                                    "('clinical.release', 'clinical.update') group by seq").fetchall():
        try:
            found = batch.FromString(payload).specimens
        except Exception:
            continue
        if all(s.specimenId for s in found):
            exp.update({(seq, p): {"specimenId": s.specimenId, "label": s.label, "revision": s.revision}
                        for p, s in enumerate(found, 1)})
    got = _rows(Q.clinical_own_schema(spark, d), "seq", "pos")
    assert {k: json.loads(r.body) for k, r in got.items()} == exp
    assert all(r.object_key == exp[k]["specimenId"] + "_clinical.json" for k, r in got.items())


def test_fastq_manifest(spark, case):
    def of(value, kind):
        return value if type(value) is kind else None

    def listed(record, field):
        found = record.get(field) if isinstance(record, dict) else None
        return list(enumerate(found, 1)) if isinstance(found, list) else []

    exp = {}
    for row in Q.silver_samples(spark, case[0]).collect():
        try:
            record = json.loads(row.SAMPLE_JSON)
        except ValueError:
            continue
        for a, library in listed(record, "libraries"):
            for b, run in listed(library, "runs"):
                lanes = run and run.get("flowCellLanes")
                for c, file in listed(run, "fastqs"):
                    if isinstance(file, str):
                        exp[row.IGO_REQUEST_ID, row.IGO_PRIMARY_ID, a, b, c] = (
                            of(library.get("libraryIgoId"), str), *[of(run.get(f), str) for f in ("runId", "flowCellId", "runDate")],
                            [of(n, int) for n in lanes] if isinstance(lanes, list) else None, file)
    got = _rows(Q.fastq_manifest(spark, case[0]), "igo_request_id", "primary_id", "library_pos", "run_pos", "file_pos")
    assert {k: tuple(r[5:]) for k, r in got.items()} == exp


def test_catch_up_completes_the_stored_table(spark, case, scratch):
    """The table of the known versions with the changes applied equals the table of all versions."""
    from labcdc.operators import landing as L
    from labcdc.sources import tables

    d = case[0]
    keys = ["IGO_REQUEST_ID", "IGO_PRIMARY_ID"]
    ledger = tables.ingest_ledger(spark, d)
    known = tables.landing_files(spark, d).join(ledger.select("path", "modification_time", "length").distinct(),
                                               ["path", "modification_time", "length"], "left_semi")
    known.write.parquet(f"{scratch}/landing_files.parquet")
    stored = _rows(Q.silver_samples(spark, scratch), *keys)
    changes = _rows(Q.silver_catch_up(spark, d), *keys)
    assert {k for k, r in changes.items() if r.change == "update"} == set(changes) & set(stored)
    merged = {**{k: tuple(r) for k, r in stored.items()}, **{k: tuple(r)[1:] for k, r in changes.items()}}
    assert merged == {k: tuple(r) for k, r in _rows(Q.silver_samples(spark, d), *keys).items()}
    assert L.BRONZE_SAMPLE_COLUMNS == Q.silver_catch_up(spark, d).columns[1:]
