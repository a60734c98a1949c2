"""Landing-file tables and object-store jobs against brute-force Python versions."""

from __future__ import annotations

import json
from datetime import timedelta

import duckdb
import pytest
from labcdc.plans import queries as Q
from labcdc.sources import tables

ROOT = Q.LANDING_ROOT + "/"


def _load(tables_dir: str, name: str, cols: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    return con.execute(f"SELECT {cols} FROM '{tables_dir}/{name}.parquet'").fetchall()


def _files(d):
    return [(p, t, n, bytes(c)) for p, t, n, c in
            _load(d, "landing_files", "path, modification_time::timestamp, length, content")]


def _visible(files):
    out = {}
    for p, t, n, c in files:
        name = p.rsplit("/", 1)[-1]
        if p.startswith(ROOT) and c and not name.startswith(("_", ".")):
            out[(p, t, c)] = n
    return out


def _string_field(value: str, *path):
    try:
        doc = json.loads(value)
    except ValueError:
        return None
    for k in path:
        if not isinstance(doc, dict):
            return None
        doc = doc.get(k)
    return doc if isinstance(doc, str) else None


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_bronze_raw(spark, tables_dir):
    vis = _visible(_files(tables_dir))
    got = Q.bronze_raw(spark, tables_dir).collect()
    assert len(got) == len(vis)
    for r in got:
        assert r.datasource == Q.LANDING_ROOT
        assert r.inputFileName == r.fullFilePath.rsplit("/", 1)[-1]
        shifted = r.file_modification_time - timedelta(hours=5)
        assert r.ingestTime == shifted.strftime("%Y-%m-%d %H:%M:%S") and r.ingestDate == shifted.date()


def test_silver_samples_from_files(spark, tables_dir):
    best = {}
    for (p, t, c), _ in _visible(_files(tables_dir)).items():
        name = p.rsplit("/", 1)[-1]
        if not name.endswith("sample.json"):
            continue
        value = c.decode("utf-8", errors="replace")
        key = (_string_field(value, "additionalProperties", "igoRequestId"), _string_field(value, "primaryId"))
        ingest = (t - timedelta(hours=5)).strftime("%Y-%m-%d %H:%M:%S")
        order = (ingest, t, p, value)
        if key not in best or order > best[key]:
            best[key] = order
    got = {(r.IGO_REQUEST_ID, r.IGO_PRIMARY_ID): r for r in Q.silver_samples(spark, tables_dir).collect()}
    assert set(got) == set(best)
    for k, (ingest, _, _, value) in best.items():
        assert got[k].SAMPLE_JSON == value and got[k].INGEST_TIME == ingest


def test_rescan_finds_unseen_versions(spark, tables_dir):
    seen = {(p, t, n) for p, t, n in _load(tables_dir, "ingest_ledger", "path, modification_time::timestamp, length")}
    expected = {(p, t, n, c.decode("utf-8", errors="replace")) for p, t, n, c in _files(tables_dir)
                if (p, t, n) not in seen}
    got = Q.landing_overwrite_rescan(spark, tables_dir).collect()
    assert len(got) == len(expected)
    assert {(r.path, r.modification_time, r.length, r.value) for r in got} == expected


def _objects(files):
    objs = {}
    for p, t, _, c in files:
        rel = p[len(ROOT):] if p.startswith(ROOT) else None
        if rel is None or "/" not in rel:
            continue
        objs.setdefault((rel.split("/", 1)[0], p.rsplit("/", 1)[-1]), set()).add((t, c))
    return objs
