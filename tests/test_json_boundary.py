"""What counts as one JSON document, and which parsers a query plans.

All IDs and payloads are made up for the tests, the malformed ones on purpose.
"""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from labcdc.functions.records import parse_object
from labcdc.functions.text import unquote
from labcdc.plans import queries as Q
from labcdc.schemas import REQUEST

from .builders import T0, message, quoted, request, sample, write_tables


def literal(text: str) -> bytes:
    return json.dumps(text).encode()


GOOD = json.dumps(request("RQ-G"))
HISTORY = json.dumps([sample("S-1")])
PAYLOADS = {
    1: ("request.new", literal(GOOD) + b',1]"', "bad_quoting"),
    2: ("request.new", literal(GOOD) + b',"b"]"', "bad_quoting"),
    3: ("request.new", literal(GOOD) + b']"', "bad_quoting"),
    4: ("request.new", literal(GOOD + "} junk"), "bad_json"),
    5: ("request.new", literal(GOOD + "] junk"), "bad_json"),
    6: ("request.new", literal(GOOD + ', "more": 1'), "bad_json"),
    7: ("sample.update", literal(HISTORY + "} junk"), "bad_json"),
    8: ("request.new", literal(GOOD + " \n"), None),
    10: ("request.new", quoted(request('RQ-\\"', [], genePanel="ends with a backslash \\")), None),
    11: ("request.new", b'"', "bad_quoting"),
    12: ("request.new", b'"\\"', "bad_quoting"),
}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    landing = [("/mnt/landing/gateway/igo/RQ-U_request.json", T0, 9, GOOD.encode()[:-1] + b',"genePanel":"\xff"}'),
               ("/mnt/landing/gateway/igo/RQ-T_request.json", T0, 9, GOOD.encode() + b"} junk"),
               ("/mnt/landing/gateway/igo/RQ-G_request.json", T0, 9, GOOD.encode())]
    asked = [(k, "get", "igo", f"RQ-{x}_request.json", T0) for k, x in enumerate("UTG")]
    return write_tables(spark, str(tmp_path_factory.mktemp("boundary")), messages=[message(k, s, p) for k, (s, p, _) in PAYLOADS.items()],
                        landing=landing, object_requests=asked)


def test_only_whole_documents_pass(spark, tables):
    reasons = {r.seq: r.reason for r in Q.message_quarantine(spark, tables).select("seq", "reason").collect()}
    assert reasons == {k: reason for k, (_, _, reason) in PAYLOADS.items() if reason}


def test_long_texts_decode_whole(spark):
    """Past 20 million characters, where the JSON reader stops unless told otherwise."""
    text = F.format_string('{"genePanel": "%s"}', F.repeat(F.lit("x"), 20_100_000))
    literal_ = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('\\"')), F.lit('"')).cast("binary")
    assert spark.range(1).select(F.char_length(unquote(literal_))).first()[0] == 20_100_017
    panel = F.try_variant_get(parse_object(text, REQUEST)["d"]["genePanel"], "$", "string")
    assert spark.range(1).select(F.char_length(panel)).first()[0] == 20_100_000


def test_landing_identifiers_need_a_whole_document(spark, tables):
    ids = {r.REQUEST_JSON.endswith("junk"): r.IGO_REQUEST_ID for r in Q.bronze_requests(spark, tables).collect()}
    assert ids == {True: None, False: "RQ-G"}


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_queries_read_and_decode_their_own_routes_only(spark, tables):
    header = plan(Q.request_header_job(spark, tables))
    names = plan(Q.clinical_name_list(spark, tables))
    assert "EqualTo(subject,request.new)" in header and "ArrowEval" not in header
    assert "In(subject" in names and "from_json" not in names
