"""Column functions and small operators on hand-built rows (all values made up for the tests)."""

from __future__ import annotations

import json
import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from labcdc.functions.clock import ingest_date, ingest_time
from labcdc.functions.text import unquote
from labcdc.operators import routing
from labcdc.operators.messages import subject_filter

from .builders import ROUTES


def test_subject_filter(spark):
    subjects = ["request.new", "request.update", "request.status", "request.new.retry", "Request.New",
                "request", "sample.update", "request.", "requests.new"]
    df = spark.createDataFrame([(s,) for s in subjects], "subject string")

    def passing(pattern):
        return {r.subject for r in df.where(subject_filter(F.col("subject"), pattern)).collect()}

    assert passing("request.>") == {"request.new", "request.update", "request.status", "request.new.retry"}
    assert passing("request.*") == {"request.new", "request.update", "request.status"}
    assert passing("*.update") == {"request.update", "sample.update"}
    assert passing("request.new") == {"request.new"}


def test_routing_matches_exactly_and_by_priority(spark, monkeypatch):
    routes = spark.createDataFrame(ROUTES + [(9, "shadow", "request.new", "quoted_json")],
                                   "priority int, route string, subject string, payload_format string")
    msgs = spark.createDataFrame([(1, "request.new"), (2, "Request.New"), (3, "request.new "), (4, "clinical.update")],
                                 "seq bigint, subject string")
    inline = {r.seq: r.route for r in routing.assign_routes(msgs, routes).collect()}
    assert inline == {1: "new_request", 2: None, 3: None, 4: "update_clinical"}
    # A routing table too large to inline is joined instead, with the same result.
    monkeypatch.setattr(routing, "MAX_INLINE_ROUTES", 2)
    joined = {r.seq: (r.route, r.payload_format) for r in routing.assign_routes(msgs, routes).collect()}
    assert joined == {1: ("new_request", "quoted_json"), 2: (None, None), 3: (None, None),
                      4: ("update_clinical", "protobuf")}


def test_unquote(spark):
    cases = [
        (json.dumps('{"a":"\\u00e9 \\ud83d\\ude00"}').encode(), '{"a":"\\u00e9 \\ud83d\\ude00"}'),
        (b'"caf\xc3\xa9 \\u00e9 \\/ \\t"', "café é / \t"),
        (b'"\\ud83d\\ude00"', "\U0001F600"),
        (b'{"a":1}', None),                 # bare JSON
        (b' "x"', None),                     # white space before
        (b'"x"\n', None),                    # white space after
        (b'"x" "y"', None),                  # two literals
        (b'"a\\qb"', None),                  # invalid escape
        (b'"a\tb"', None),                   # raw control character
        (b'"abc', None),                     # truncated
        (b'', None),                         # empty
        (b'"\xff"', None),                   # invalid UTF-8
        (b'"\\\\"', "\\"),                   # escaped backslash
        (b'"\\\\""', None),                  # escaped backslash, then a stray quote
        (b'"a\\\\"', "a\\"),                 # escaped backslash right before the closing quote
        (b'"\\""', '"'),                    # an escaped quote as the whole text
        (b'"abc\\"', None),                 # the closing quote is escaped
        (b'"\\\\\\"x"', '\\"x'),         # escaped backslash, escaped quote, x
        (b'"\\u00zz"', None),               # bad unicode escape
        (b'"\\u12"', None),                 # short unicode escape
        (b'"""', None),                     # a quote inside
        (b'""', ""),                        # empty text
        (b'"', None),                       # a lone quote
        (b'"a","b"', None),                 # two literals separated by a comma
    ]
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(cases)], "i int, payload binary")
    got = {r.i: r.t for r in df.select("i", unquote(F.col("payload")).alias("t")).collect()}
    assert got == {i: c[1] for i, c in enumerate(cases)}


def test_ingest_clock(spark):
    df = spark.createDataFrame([(datetime(2026, 7, 1, 4, 30, 0, 900000),), (datetime(2026, 3, 2, 3, 0),),
                                (datetime(2024, 7, 1, 4, 30),)], "ts timestamp")
    rows = df.select(ingest_time(F.col("ts")).alias("t"), ingest_date(F.col("ts")).alias("d")).collect()
    assert [r.t for r in rows] == ["2026-06-30 23:30:00", "2026-03-01 22:00:00", "2024-06-30 23:30:00"]
    assert [str(r.d) for r in rows] == ["2026-06-30", "2026-03-01", "2024-06-30"]


def test_landing_folder_read_directly(spark, scratch):
    from labcdc.operators import landing as L
    from labcdc.sources.landing import folder_versions

    # A made-up landing folder with a space in one name, a hidden file and a non-JSON file.
    root = f"{scratch}/landing"
    os.makedirs(f"{root}/igo")
    files = {"RQ 1_request.json": '{"igoRequestId":"RQ 1"}', "_SUCCESS": "", "notes.txt": "hello\n"}
    for name, text in files.items():
        with open(f"{root}/igo/{name}", "w", encoding="utf-8") as fh:
            fh.write(text)
    versions = folder_versions(spark, root)
    uri_root = versions.select("path").first()["path"].split("/igo/")[0]
    raw = L.bronze_raw(L.visible_versions(versions, uri_root), uri_root).collect()
    assert sorted(r.inputFileName for r in raw) == ["RQ 1_request.json", "notes.txt"]
    req = L.bronze_requests(L.bronze_raw(L.visible_versions(versions, uri_root), uri_root)).collect()
    assert [r.IGO_REQUEST_ID for r in req] == ["RQ 1"]
