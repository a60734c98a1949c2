"""Per-message decoding and validation for every handler route.

:func:`decode_messages` takes one row per message with its route and adds the
decoded payload, the quarantine reason (the first check that fails) and the
normalized records the handler stores.  Each route parses with its own schema
inside a ``CASE WHEN``, so a message is parsed once, by the schema of its own
route, entirely in the JVM; only clinical rows reach the protobuf UDF.

Checks, in order:

``bad_quoting``   JSON routes: payload is not exactly one JSON string literal in UTF-8
``bad_json``      content is not an object (new requests) or an array of
                  objects (updates), or a field has the wrong JSON type
``bad_protobuf``  clinical routes: payload is not a valid batch encoding
``bad_uuid``      a UUID field, at any depth or version, is in no valid form
``empty_history`` an update array is empty
``empty_key``     a record to be written has an empty igoRequestId or primaryId
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labcdc.functions.protobuf import DECODED_TYPE, BatchSchema, decode_clinical, decode_records
from labcdc.functions.records import (
    array_ok_sql, normalize_sql, object_ok_sql, parse_array, parse_object, single_value_sql, uuids_ok_sql,
)
from labcdc.functions.text import unquote
from labcdc.schemas import CLINICAL_ROUTES, REQUEST, SAMPLE

NEW_REQUEST = "new_request"
UPDATE_REQUEST = "update_request"
UPDATE_SAMPLE = "update_sample"
ALL_ROUTES = (NEW_REQUEST, UPDATE_REQUEST, UPDATE_SAMPLE, *CLINICAL_ROUTES)


def _raw_string(v: str) -> str:
    return f"coalesce(try_variant_get({v}, '$', 'string'), '')"


def parse_payloads(df: DataFrame, clinical_schema: BatchSchema | None = None,
                   only: tuple[str, ...] = ALL_ROUTES) -> DataFrame:
    """Add ``text`` (unquoted content) and the parsed payload columns of each route.

    ``req`` / ``req_hist`` / ``smp_hist`` are ``struct<d, _corrupt>`` from the
    strict parser, ``clin`` is ``struct<ok, samples>``; each is null on other routes.
    Parsers of routes outside ``only`` are left out of the plan.
    """
    def on(route: str) -> Column:
        return F.col("route") == route if route in only else F.lit(False)

    clinical = F.lit(None).cast(DECODED_TYPE)
    if set(only) & set(CLINICAL_ROUTES):
        payload = F.when(F.col("route").isin(*CLINICAL_ROUTES), F.col("payload"))
        clinical = decode_records(payload, clinical_schema) if clinical_schema else decode_clinical(payload)
    text = F.lit(None).cast("string")
    if set(only) - set(CLINICAL_ROUTES):
        text = F.when(F.col("payload_format") == "quoted_json", unquote(F.col("payload")))
    out = df.withColumn("text", text)
    return out.select(
        "*",
        F.when(on(NEW_REQUEST), parse_object(F.col("text"), REQUEST)).alias("req"),
        F.when(on(UPDATE_REQUEST), parse_array(F.col("text"), REQUEST)).alias("req_hist"),
        F.when(on(UPDATE_SAMPLE), parse_array(F.col("text"), SAMPLE)).alias("smp_hist"),
        clinical.alias("clin"),
    )


_IS_NEW = f"route = '{NEW_REQUEST}'"
_IS_UREQ = f"route = '{UPDATE_REQUEST}'"
_IS_USMP = f"route = '{UPDATE_SAMPLE}'"
_IS_CLIN = "route IN (" + ", ".join(f"'{r}'" for r in CLINICAL_ROUTES) + ")"


@lru_cache(maxsize=None)
def reason_sql() -> str:
    """SQL of the quarantine reason: the first check that fails, null when none does."""
    bad_json = (f"({_IS_NEW} AND NOT {object_ok_sql('req', REQUEST)})"
                f" OR ({_IS_UREQ} AND NOT {array_ok_sql('req_hist', REQUEST)})"
                f" OR ({_IS_USMP} AND NOT {array_ok_sql('smp_hist', SAMPLE)})"
                f" OR (route IN ('{NEW_REQUEST}', '{UPDATE_REQUEST}', '{UPDATE_SAMPLE}')"
                f" AND NOT {single_value_sql('text')})")
    bad_uuid = (f"({_IS_NEW} AND NOT ({uuids_ok_sql('req.d', REQUEST)}))"
                f" OR ({_IS_UREQ} AND NOT forall(req_hist.d, h -> {uuids_ok_sql('h', REQUEST)}))"
                f" OR ({_IS_USMP} AND NOT forall(smp_hist.d, h -> {uuids_ok_sql('h', SAMPLE)}))")
    empty_history = (f"({_IS_UREQ} AND size(req_hist.d) = 0) OR ({_IS_USMP} AND size(smp_hist.d) = 0)")
    empty_key = (
        f"({_IS_NEW} AND ({_raw_string('req.d.igoRequestId')} = ''"
        f" OR exists(req.d.samples, s -> {_raw_string('s.primaryId')} = '')))"
        f" OR ({_IS_UREQ} AND {_raw_string('try_element_at(req_hist.d, -1).igoRequestId')} = '')"
        f" OR ({_IS_USMP} AND {_raw_string('try_element_at(smp_hist.d, -1).primaryId')} = '')"
        f" OR ({_IS_CLIN} AND exists(clin.samples, s -> s.primaryId = ''))")
    return (
        "CASE WHEN route IS NULL THEN NULL"
        " WHEN payload_format = 'quoted_json' AND text IS NULL THEN 'bad_quoting'"
        f" WHEN {bad_json} THEN 'bad_json'"
        f" WHEN {_IS_CLIN} AND NOT coalesce(clin.ok, false) THEN 'bad_protobuf'"
        f" WHEN {bad_uuid} THEN 'bad_uuid'"
        f" WHEN {empty_history} THEN 'empty_history'"
        f" WHEN {empty_key} THEN 'empty_key' END")


@lru_cache(maxsize=None)
def records_sql() -> tuple[str, str]:
    """SQL of the normalized request and sample a valid message stores."""
    ok = "route IS NOT NULL AND reason IS NULL"
    request = (f"CASE WHEN {ok} AND {_IS_NEW} THEN {normalize_sql('req.d', REQUEST)}"
               f" WHEN {ok} AND {_IS_UREQ} THEN {normalize_sql('try_element_at(req_hist.d, -1)', REQUEST)} END")
    sample = f"CASE WHEN {ok} AND {_IS_USMP} THEN {normalize_sql('try_element_at(smp_hist.d, -1)', SAMPLE)} END"
    return request, sample


def decode_messages(df: DataFrame, clinical_schema: BatchSchema | None = None,
                    only: tuple[str, ...] = ALL_ROUTES) -> DataFrame:
    """Decode, validate and normalize one row per message.

    Input needs ``route``, ``payload_format`` and ``payload``.  Adds:

    * ``reason``: first failed check, or null;
    * ``status``: ``ignored`` (no route), ``quarantined`` or ``ok``;
    * ``versions``: history length for update routes (null unless the content is a JSON array);
    * ``request_record``: the normalized request to store (new requests, and
      the last version of request updates), only when ok;
    * ``sample_record``: the last version of a sample update, only when ok;
    * ``clinical_samples``: the decoded batch of clinical routes, only when ok;
      with a ``clinical_schema`` each element has its record as ``body``;
    * ``text``, ``req``, ``req_hist``, ``smp_hist``, ``clin``: intermediate decodes.
    """
    route = F.col("route")
    parsed = parse_payloads(df, clinical_schema, only)
    checked = parsed.withColumn("reason", F.expr(reason_sql()))
    request_sql, sample_sql = records_sql()
    ok = route.isNotNull() & F.col("reason").isNull()
    decoded = checked.select(
        "*",
        F.when(route.isNull(), F.lit("ignored"))
        .when(F.col("reason").isNotNull(), F.lit("quarantined"))
        .otherwise(F.lit("ok")).alias("status"),
        # Length of the history array, also when a version fails the type rules.
        F.when(route.isin(UPDATE_REQUEST, UPDATE_SAMPLE), F.json_array_length(F.col("text"))).alias("versions"),
        F.expr(request_sql).alias("request_record"),
        F.expr(sample_sql).alias("sample_record"),
        F.when(ok & route.isin(*CLINICAL_ROUTES), F.col("clin.samples")).alias("clinical_samples"),
    )
    return evaluate_once(decoded)


def evaluate_once(df: DataFrame) -> DataFrame:
    """Pass every row through a one-element ``inline`` so each column is computed once.

    Without it, a later filter such as ``status = 'ok'`` is pushed below the
    decode projection with the decode expressions copied into the condition,
    and every payload is parsed again for each reference.  Filters on
    generator output stay above the generator.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))
