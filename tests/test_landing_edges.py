"""Hand-built landing files and object requests (all names and contents made up for the tests)."""

from __future__ import annotations

import json
from datetime import datetime

import pytest

from labcdc.plans import queries as Q

from .builders import UUID, message, quoted, sample, write_tables

ROOT = Q.LANDING_ROOT
T1, T2, T3 = datetime(2026, 2, 1, 10, 0, 0), datetime(2026, 3, 1, 10, 0, 0, 500000), datetime(2026, 4, 1, 4, 30)


def _f(path: str, t: datetime, content: bytes):
    return (path, t, len(content), content)


def _doc(**fields) -> bytes:
    return json.dumps(fields, separators=(",", ":")).encode()


LANDING = [
    # a request file overwritten in place: two versions
    _f(f"{ROOT}/igo/RQ-1_request.json", T1, _doc(igoRequestId="RQ-1", genePanel="old")),
    _f(f"{ROOT}/igo/RQ-1_request.json", T2, _doc(igoRequestId="RQ-1", genePanel="new")),
    # the same listing row twice
    _f(f"{ROOT}/igo/RQ-1_request.json", T2, _doc(igoRequestId="RQ-1", genePanel="new")),
    # two contents with the same path and time: the greater content wins
    _f(f"{ROOT}/igo/RQ-2_request.json", T1, _doc(igoRequestId="RQ-2", genePanel="a")),
    _f(f"{ROOT}/igo/RQ-2_request.json", T1, _doc(igoRequestId="RQ-2", genePanel="b")),
    # suffix without underscore counts as a sample; clinical files feed no parsed table
    _f(f"{ROOT}/igo/S-9_resample.json", T1, _doc(primaryId="S-9", cmoPatientId="P-9",
                                                  additionalProperties={"igoRequestId": "RQ-1"})),
    _f(f"{ROOT}/clinical/x_clinical.json", T1, _doc(primaryId="x", cmoSampleName="C")),
    # wrong key case, a byte-order mark, bytes that are not UTF-8
    _f(f"{ROOT}/igo/S-8_sample.json", T1, _doc(primaryId="S-8", cmoPatientID="wrong-case")),
    _f(f"{ROOT}/igo/S-7_sample.json", T1, b"\xef\xbb\xbf" + _doc(primaryId="S-7")),
    _f(f"{ROOT}/igo/S-6_sample.json", T1, b'{"primaryId":"S-6","sampleName":"caf\xe9"}'),
    # hidden, empty, and other names
    _f(f"{ROOT}/igo/_SUCCESS", T1, b"x"),
    _f(f"{ROOT}/igo/.S-5_sample.json.tmp", T1, _doc(primaryId="S-5")),
    _f(f"{ROOT}/igo/S-4_sample.json", T1, b""),
    _f(f"{ROOT}/igo/S-3_sample.json.bak", T1, _doc(primaryId="S-3")),
    _f(f"{ROOT}/igo/RQ-1_REQUEST.JSON", T3, _doc(igoRequestId="RQ-UPPER")),
    # a stored sample with a whole double written without a fraction
    _f(f"{ROOT}/igo/S-50_sample.json", T1, _doc(smileSampleId=UUID, primaryId="S-50", sampleName="N-S-50",
                                                 libraries=[{"libraryConcentrationNgul": 50}])),
]

REQUESTS = [
    (1, "delete", "igo", "RQ-1_request.json", T3),
    (2, "get", "igo", "RQ-1_request.json", T3),
    (3, "get", "igo", "RQ-1_request.json", datetime(2026, 2, 15)),
    (4, "get", "igo", "S-7_sample.json", T3),
    (5, "get", "igo", "s-9_RESAMPLE.json", T3),
]

MESSAGES = [
    message(100, "sample.update", quoted([sample("S-50", None, smileSampleId=UUID,
                                                 libraries=[{"libraryConcentrationNgul": 50.0}])])),
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("landing")), messages=MESSAGES, landing=LANDING,
                        object_requests=REQUESTS)


def test_raw_rows(spark, tables):
    raw = Q.bronze_raw(spark, tables).collect()
    names = sorted(r.inputFileName for r in raw)
    assert names.count("RQ-1_request.json") == 2 and names.count("RQ-2_request.json") == 2
    assert "_SUCCESS" not in names and ".S-5_sample.json.tmp" not in names and "S-4_sample.json" not in names
    assert {"x_clinical.json", "S-3_sample.json.bak", "RQ-1_REQUEST.JSON"} <= set(names)
    bad = next(r for r in raw if r.inputFileName == "S-6_sample.json")
    assert "caf�" in bad.value
    late = next(r for r in raw if r.inputFileName == "RQ-1_REQUEST.JSON")
    assert (late.ingestTime, str(late.ingestDate)) == ("2026-03-31 23:30:00", "2026-03-31")


def test_parsed_and_latest_tables(spark, tables):
    requests = {r.IGO_REQUEST_ID: r for r in Q.silver_requests(spark, tables).collect()}
    assert set(requests) == {"RQ-1", "RQ-2"}
    assert json.loads(requests["RQ-1"].REQUEST_JSON)["genePanel"] == "new"
    assert json.loads(requests["RQ-2"].REQUEST_JSON)["genePanel"] == "b"
    samples = {r.IGO_PRIMARY_ID: r for r in Q.bronze_samples(spark, tables).collect()}
    assert samples["S-9"].CMO_PATIENT_ID == "P-9" and samples["S-9"].IGO_REQUEST_ID == "RQ-1"
    assert samples["S-8"].CMO_PATIENT_ID is None
    assert None in samples and samples[None].SAMPLE_JSON.startswith("﻿")
    assert "S-3" not in samples and "x" not in samples
    kinds = {r.inputFileName: r.kind for r in Q.filter_by_suffix(spark, tables).collect()}
    assert kinds["S-9_resample.json"] == "sample" and kinds["x_clinical.json"] is None
    assert kinds["RQ-1_REQUEST.JSON"] is None
