"""Named jobs over a folder of input tables.

Each function takes a session and the folder holding the gateway's tables
(``messages``, ``subject_routes``, ``landing_files``, ``ingest_ledger``,
``object_requests``, one Parquet dataset each) and returns a DataFrame; none
collects data.  They are thin compositions of the operators, so each one
documents which operators a job uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labcdc.functions.clock import ingest_date, ingest_time
from labcdc.functions.protobuf import BatchSchema
from labcdc.functions.records import normalize, to_compact_json
from labcdc.functions.text import unquote
from labcdc.operators import analyses as AN
from labcdc.operators import audit as A
from labcdc.operators import landing as L
from labcdc.operators import timeline as TL
from labcdc.operators.decode import NEW_REQUEST, UPDATE_REQUEST, UPDATE_SAMPLE, decode_messages
from labcdc.operators.entities import own_schema_batches, own_schema_writes, request_header
from labcdc.operators.messages import distinct_messages
from labcdc.operators.routing import assign_routes, on_routes
from labcdc.plans import gateway as G
from labcdc.schemas import CLINICAL_ROUTES, REQUEST, SAMPLE
from labcdc.session import materialized, use_job_settings
from labcdc.sources import tables

# Folder the landing files are written to, as recorded in the raw table's
# ``datasource`` column and used to find each object's destination folder.
LANDING_ROOT = "/mnt/landing/gateway"
JSON_ROUTES = (NEW_REQUEST, UPDATE_REQUEST, UPDATE_SAMPLE)


def _messages(spark: SparkSession, d: str) -> DataFrame:
    use_job_settings(spark)
    return tables.messages(spark, d)


def _routed(spark: SparkSession, d: str) -> DataFrame:
    return assign_routes(distinct_messages(_messages(spark, d)), tables.subject_routes(spark, d))


def _decoded(spark: SparkSession, d: str, *only: str) -> DataFrame:
    return G.decoded(spark, d, *only)


def _writes(spark: SparkSession, d: str, *only: str) -> DataFrame:
    return G.object_writes(_decoded(spark, d, *only))


def _ok(spark: SparkSession, d: str, *routes: str) -> DataFrame:
    return _decoded(spark, d, *routes).where("status = 'ok'")


# ---------------------------------------------------------------- messages

def redelivery_dedup(spark: SparkSession, d: str) -> DataFrame:
    """One row per message with its delivery count and first and last arrival."""
    return distinct_messages(_messages(spark, d)).select(
        "seq", "subject", "payload", "first_received_at", "last_received_at", "deliveries")


def route_by_subject(spark: SparkSession, d: str) -> DataFrame:
    """Route each message by exact subject equality, first match by priority."""
    return _routed(spark, d).select("seq", "subject", "route", "payload_format")


def skip_unrouted(spark: SparkSession, d: str) -> DataFrame:
    """Messages no route selects; set aside, not errors."""
    return _routed(spark, d).where(F.col("route").isNull()).select("seq", "subject", "deliveries")


def unquote_payload(spark: SparkSession, d: str) -> DataFrame:
    """Outer JSON string quoting removed from quoted-JSON payloads."""
    r = _routed(spark, d).where(F.col("payload_format") == "quoted_json")
    text = unquote(F.col("payload"))
    return r.select("seq", "route", F.when(text.isNull(), "bad_quoting").otherwise("ok").alias("status"),
                    text.alias("text"))


def decode_request(spark: SparkSession, d: str) -> DataFrame:
    """New-request payloads decoded into typed requests with their samples."""
    dec = _decoded(spark, d, NEW_REQUEST).where("text IS NOT NULL")
    status = F.when(F.col("reason").isin("bad_json", "bad_uuid"), F.col("reason")).otherwise(F.lit("ok"))
    ok = status == "ok"
    rec = normalize("req.d", REQUEST)
    samples = F.col("req.d.samples")
    return dec.select(
        "seq", status.alias("status"),
        F.when(ok, rec.getField("igoRequestId")).alias("igo_request_id"),
        F.when(ok & samples.isNotNull(), F.size(samples)).cast("int").alias("sample_count"),
        F.when(ok, to_compact_json(rec)).alias("record"))


def _history_status() -> F.Column:
    return (F.when(F.col("reason").isin("bad_json", "bad_uuid", "empty_history"), F.col("reason"))
            .otherwise(F.lit("ok")))


def decode_request_history(spark: SparkSession, d: str) -> DataFrame:
    """Request-update payloads decoded into ordered arrays of versions."""
    dec = _decoded(spark, d, UPDATE_REQUEST).where("text IS NOT NULL")
    ok = _history_status() == "ok"
    h = F.col("req_hist.d")
    first = F.coalesce(F.try_variant_get(F.try_element_at(h, F.lit(1)).getField("igoRequestId"), "$", "string"),
                       F.lit(""))
    last = F.coalesce(F.try_variant_get(F.try_element_at(h, F.lit(-1)).getField("igoRequestId"), "$", "string"),
                      F.lit(""))
    return dec.select("seq", _history_status().alias("status"), F.col("versions").cast("int").alias("versions"),
                      F.when(ok, first).alias("first_request_id"), F.when(ok, last).alias("last_request_id"))


def decode_sample_history(spark: SparkSession, d: str) -> DataFrame:
    """Sample-update payloads decoded into ordered arrays of versions."""
    dec = _decoded(spark, d, UPDATE_SAMPLE).where("text IS NOT NULL")
    ok = _history_status() == "ok"
    last = F.try_element_at(F.col("smp_hist.d"), F.lit(-1))
    pid = F.coalesce(F.try_variant_get(last.getField("primaryId"), "$", "string"), F.lit(""))
    rid = F.try_variant_get(last.getField("additionalProperties").getField("igoRequestId"), "$", "string")
    rid = F.when(last.getField("additionalProperties").isNotNull(), F.coalesce(rid, F.lit("")))
    return dec.select("seq", _history_status().alias("status"), F.col("versions").cast("int").alias("versions"),
                      F.when(ok, pid).alias("last_primary_id"), F.when(ok, rid).alias("last_request_id"))


def decode_clinical_batch(spark: SparkSession, d: str) -> DataFrame:
    """Protobuf clinical batches decoded into ordered arrays of samples."""
    dec = _decoded(spark, d, *CLINICAL_ROUTES).where(F.col("payload_format") == "protobuf")
    ok = F.coalesce(F.col("clin.ok"), F.lit(False))
    return dec.select("seq", "route", F.when(ok, "ok").otherwise("bad_protobuf").alias("status"),
                      F.when(ok, F.col("clin.samples")).alias("samples"))


# ---------------------------------------------------------------- records and writes

def normalize_records(spark: SparkSession, d: str) -> DataFrame:
    """The normalized record of every JSON-route write."""
    w = _writes(spark, d).where(F.col("destination") == "igo")
    return w.select("seq", "pos", F.col("body").alias("record"))


def encode_json(spark: SparkSession, d: str) -> DataFrame:
    """Compact JSON of every record to be stored."""
    return _writes(spark, d).select("seq", "pos", "body")


def request_header_job(spark: SparkSession, d: str) -> DataFrame:
    """Each valid new request with its samples set to null."""
    dec = _ok(spark, d, NEW_REQUEST)
    return dec.select("seq", F.col("request_record.igoRequestId").alias("igo_request_id"),
                      to_compact_json(request_header(F.col("request_record"))).alias("header"))


def explode_request_samples(spark: SparkSession, d: str) -> DataFrame:
    """Each sample of each valid new request as its own row, in list order."""
    dec = _ok(spark, d, NEW_REQUEST)
    x = dec.select("seq", F.col("request_record.igoRequestId").alias("parent_request_id"),
                   F.posexplode("request_record.samples").alias("p", "s"))
    return x.select("seq", (F.col("p") + 1).cast("int").alias("pos"),
                    F.col("s.primaryId").alias("primary_id"),
                    F.col("s.additionalProperties.igoRequestId").alias("request_id"),
                    "parent_request_id", to_compact_json(F.col("s")).alias("sample"))


def latest_request_version(spark: SparkSession, d: str) -> DataFrame:
    """The stored (last) version of each valid request-update history."""
    dec = _ok(spark, d, UPDATE_REQUEST)
    samples = F.col("request_record.samples")
    return dec.select("seq", F.col("request_record.igoRequestId").alias("igo_request_id"),
                      F.when(samples.isNotNull(), F.size(samples)).cast("int").alias("embedded_samples"),
                      to_compact_json(F.col("request_record")).alias("version"))


def latest_sample_version(spark: SparkSession, d: str) -> DataFrame:
    """The stored (last) version of each valid sample-update history."""
    dec = _ok(spark, d, UPDATE_SAMPLE)
    return dec.select("seq", F.col("sample_record.primaryId").alias("primary_id"),
                      F.col("sample_record.additionalProperties.igoRequestId").alias("request_id"),
                      to_compact_json(F.col("sample_record")).alias("version"))


def _decodable_clinical(spark: SparkSession, d: str) -> DataFrame:
    return _decoded(spark, d, *CLINICAL_ROUTES).where("clin.ok")


def explode_clinical_samples(spark: SparkSession, d: str) -> DataFrame:
    """Every element of every decodable clinical batch, in batch order."""
    x = _decodable_clinical(spark, d).select("seq", "route", F.posexplode("clin.samples").alias("p", "s"))
    return x.select("seq", (F.col("p") + 1).cast("int").alias("pos"), "route",
                    F.col("s.primaryId").alias("primary_id"), F.col("s.cmoSampleName").alias("cmo_sample_name"))


def clinical_name_list(spark: SparkSession, d: str) -> DataFrame:
    """Sample names of each decodable clinical batch joined with ', '."""
    return _decodable_clinical(spark, d).select("seq", A.clinical_names(F.col("clin.samples")).alias("names"))


def object_key(spark: SparkSession, d: str) -> DataFrame:
    """Destination and object name of every write."""
    return _writes(spark, d).select("seq", "pos", "kind", "entity_id", "destination", "object_key")


def samples_written(spark: SparkSession, d: str) -> DataFrame:
    """Samples each valid new request or clinical batch writes."""
    dec = _ok(spark, d, NEW_REQUEST, *CLINICAL_ROUTES)
    return dec.select("seq", "route", A.samples_written(F.col("route")).cast("int").alias("samples_written"))


# ---------------------------------------------------------------- gateway outputs

def gateway_ingest(spark: SparkSession, d: str) -> DataFrame:
    """All keyed object writes of the gateway."""
    return _writes(spark, d).select(*G.WRITE_COLUMNS)


def new_request_ingest(spark: SparkSession, d: str) -> DataFrame:
    w = _writes(spark, d, NEW_REQUEST)
    return w.select("seq", "pos", "received_at", "entity_id", "object_key", "body")


def request_update_ingest(spark: SparkSession, d: str) -> DataFrame:
    w = _writes(spark, d, UPDATE_REQUEST)
    return w.select("seq", "received_at", "entity_id", "object_key", F.col("versions").cast("int"), "body")


def sample_update_ingest(spark: SparkSession, d: str) -> DataFrame:
    w = _writes(spark, d, UPDATE_SAMPLE)
    return w.select("seq", "received_at", "entity_id", "request_id", "object_key",
                    F.col("versions").cast("int"), "body")


def clinical_batch_ingest(spark: SparkSession, d: str) -> DataFrame:
    w = _writes(spark, d, *CLINICAL_ROUTES)
    return w.select("seq", "pos", "received_at", "route", F.col("entity_id").alias("primary_id"),
                    F.get_json_object("body", "$.cmoSampleName").alias("cmo_sample_name"), "object_key", "body")


def _put(spark: SparkSession, d: str, kind: str, *only: str) -> DataFrame:
    return G.object_log_rows(_writes(spark, d, *only).where(F.col("kind") == kind))


def put_requests(spark: SparkSession, d: str) -> DataFrame:
    return _put(spark, d, "request", NEW_REQUEST, UPDATE_REQUEST)


def put_samples(spark: SparkSession, d: str) -> DataFrame:
    return _put(spark, d, "sample", NEW_REQUEST, UPDATE_SAMPLE)


def put_clinical(spark: SparkSession, d: str) -> DataFrame:
    return _put(spark, d, "clinical", *CLINICAL_ROUTES)


def object_latest_state(spark: SparkSession, d: str) -> DataFrame:
    """Current content of every stored object: the last write per destination and key."""
    return G.current_objects(_writes(spark, d)).select(
        "destination", "object_key", "seq", "pos", "writes", "body")


def clinical_current_samples(spark: SparkSession, d: str) -> DataFrame:
    """Current clinical sample per primary ID with the route that last wrote it."""
    cur = G.current_objects(_writes(spark, d, *CLINICAL_ROUTES))
    return cur.select(F.get_json_object("body", "$.primaryId").alias("primary_id"),
                      F.get_json_object("body", "$.cmoSampleName").alias("cmo_sample_name"),
                      "route", "seq", "pos")


def message_quarantine(spark: SparkSession, d: str) -> DataFrame:
    return A.quarantine(_decoded(spark, d))


def message_audit(spark: SparkSession, d: str) -> DataFrame:
    return A.audit(_decoded(spark, d))


def notification_outbox(spark: SparkSession, d: str) -> DataFrame:
    return A.outbox(_decoded(spark, d))


def outcome_totals(spark: SparkSession, d: str) -> DataFrame:
    return A.outcome_totals(_decoded(spark, d))


def hourly_outcomes(spark: SparkSession, d: str) -> DataFrame:
    return A.hourly_outcomes(_decoded(spark, d))


def messages_to_silver_samples(spark: SparkSession, d: str) -> DataFrame:
    """Sample writes → raw sample rows → latest per (request, primary ID)."""
    return G.silver_samples_from_bronze(G.bronze_samples_from_writes(_writes(spark, d, NEW_REQUEST, UPDATE_SAMPLE)))


def messages_to_silver_requests(spark: SparkSession, d: str) -> DataFrame:
    """Request writes → raw request rows → latest per request ID."""
    return G.silver_requests_from_bronze(G.bronze_requests_from_writes(_writes(spark, d, NEW_REQUEST, UPDATE_REQUEST)))


def specimen_schema() -> BatchSchema:
    """A clinical schema of specimens with a revision number, as a laboratory might bring its own."""
    from google.protobuf import descriptor_pb2

    field = descriptor_pb2.FieldDescriptorProto
    file = descriptor_pb2.FileDescriptorProto(name="specimens.proto", package="specimens", syntax="proto3")
    file.message_type.add(name="SpecimenBatch").field.add(
        name="specimens", number=1, type=field.TYPE_MESSAGE, label=field.LABEL_REPEATED, type_name=".specimens.Specimen")
    specimen = file.message_type.add(name="Specimen")
    for name, number, kind in [("specimenId", 1, field.TYPE_STRING), ("label", 2, field.TYPE_STRING),
                               ("revision", 7, field.TYPE_INT64)]:
        specimen.field.add(name=name, number=number, type=kind, label=field.LABEL_OPTIONAL)
    return BatchSchema(file.SerializeToString(), "specimens.SpecimenBatch", "specimens", "specimenId")


def clinical_own_schema(spark: SparkSession, d: str, schema: BatchSchema | None = None) -> DataFrame:
    """Clinical objects decoded under the caller's own protobuf schema (default: ``specimen_schema``)."""
    clinical = distinct_messages(on_routes(_messages(spark, d), tables.subject_routes(spark, d), CLINICAL_ROUTES))
    return own_schema_writes(own_schema_batches(clinical, schema or specimen_schema()))


def late_deliveries(spark: SparkSession, d: str) -> DataFrame:
    """Messages delivered an hour or more after their predecessor in the stream."""
    messages = _messages(spark, d)
    return TL.late_deliveries(messages, TL.cut_points(messages, "seq")).select(
        "hour", "seq", "subject", "first_received_at", "delay_seconds", "overtaken", "late_in_hour")


def record_change_log(spark: SparkSession, d: str) -> DataFrame:
    """Changed fields from one version of each stored request and sample to the next."""
    writes = _writes(spark, d, NEW_REQUEST, UPDATE_REQUEST, UPDATE_SAMPLE)
    return TL.field_changes(writes, TL.cut_points(_messages(spark, d), "seq"))


def _arrival_cuts(spark: SparkSession, d: str) -> list[float]:
    return TL.cut_points(_messages(spark, d).select(F.unix_micros("received_at").alias("t")), "t")


def object_store_session(spark: SparkSession, d: str) -> DataFrame:
    """What gets and deletes find when they and the gateway's puts run in time order."""
    return TL.store_session(_writes(spark, d), tables.object_requests(spark, d), _arrival_cuts(spark, d))


def _history(spark: SparkSession, d: str, writes: DataFrame, *kept: str) -> DataFrame:
    return TL.version_history(writes, tables.object_requests(spark, d), _arrival_cuts(spark, d), *kept)


def object_version_history(spark: SparkSession, d: str) -> DataFrame:
    """Every written version with the interval in which it was current; bodies are joined last."""
    writes = _writes(spark, d)
    versions = _history(spark, d, materialized(writes.select(*TL.KEY, "seq", "pos", "received_at")))
    return versions.join(writes.select("seq", "pos", "body"), ["seq", "pos"]).select(*versions.columns, "body")


# ---------------------------------------------------------------- analyses
# Those that read the writes several times store what they need of them, so that messages are decoded once.

def stale_silver_rows(spark: SparkSession, d: str) -> DataFrame:
    """Rows of the latest-row tables whose object was deleted or whose sample moved to another request."""
    writes = _writes(spark, d, NEW_REQUEST, UPDATE_REQUEST, UPDATE_SAMPLE)
    writes = materialized(writes.withColumn("current_request_id", F.col("request_id")).drop("body"))
    existing = _history(spark, d, writes, "current_request_id").where("valid_to IS NULL")
    return AN.stale_silver_rows(G.silver_requests_from_bronze(G.bronze_requests_from_writes(writes)),
                                G.silver_samples_from_bronze(G.bronze_samples_from_writes(writes)), existing)


def tumor_normal_pairs(spark: SparkSession, d: str) -> DataFrame:
    """Current tumors with the normals to compare them with."""
    return AN.tumor_normal_pairs(G.current_objects(_writes(spark, d, NEW_REQUEST, UPDATE_REQUEST, UPDATE_SAMPLE)))


def request_turnaround(spark: SparkSession, d: str) -> DataFrame:
    """Time from a request's first message until all its samples were complete."""
    states = materialized(AN.completion_states(_writes(spark, d, NEW_REQUEST, UPDATE_REQUEST, UPDATE_SAMPLE)))
    return AN.request_turnaround(states, G.current_objects(states, ("igo_request_id",)))


def data_access_periods(spark: SparkSession, d: str) -> DataFrame:
    """From when to when each person was entitled to each request's data."""
    lists = materialized(AN.access_lists(_writes(spark, d, NEW_REQUEST, UPDATE_REQUEST)))
    return AN.data_access_periods(_history(spark, d, lists, "igo_request_id", "emails"))


def quarantine_replay(spark: SparkSession, d: str) -> DataFrame:
    """Writes of messages that came without their outer quotes, once these are put back."""
    decoded = _decoded(spark, d)
    unquoted = decoded.where("reason = 'bad_quoting'").select("seq", "subject", "payload", "first_received_at", "route", "payload_format")
    replayed = G.object_writes(decode_messages(AN.requoted(unquoted), only=JSON_ROUTES))
    return AN.with_currency(replayed, G.object_writes(decoded)).select(*G.WRITE_COLUMNS, "is_current")


# ---------------------------------------------------------------- landing files

def _landing(spark: SparkSession, d: str) -> DataFrame:
    use_job_settings(spark)
    return tables.landing_files(spark, d)


def landing_wholetext_scan(spark: SparkSession, d: str) -> DataFrame:
    return L.wholetext(L.visible_versions(_landing(spark, d)))


def file_lineage(spark: SparkSession, d: str) -> DataFrame:
    return L.file_lineage(L.visible_versions(_landing(spark, d)))


def filter_by_suffix(spark: SparkSession, d: str) -> DataFrame:
    v = L.visible_versions(_landing(spark, d))
    name = L.file_name(F.col("path"))
    return v.select("path", "modification_time", name.alias("inputFileName"), L.suffix_kind(name).alias("kind"))


def ingest_time_job(spark: SparkSession, d: str) -> DataFrame:
    v = _landing(spark, d).select("path", "modification_time").dropDuplicates()
    return v.select("path", "modification_time", ingest_time(F.col("modification_time")).alias("ingestTime"))


def ingest_date_job(spark: SparkSession, d: str) -> DataFrame:
    v = _landing(spark, d).select("path", "modification_time").dropDuplicates()
    return v.select("path", "modification_time", ingest_date(F.col("modification_time")).alias("ingestDate"))


def _bronze_raw(spark: SparkSession, d: str) -> DataFrame:
    return L.bronze_raw(L.visible_versions(_landing(spark, d), LANDING_ROOT), LANDING_ROOT)


def bronze_raw(spark: SparkSession, d: str) -> DataFrame:
    return _bronze_raw(spark, d).select(*L.BRONZE_RAW_COLUMNS)


def bronze_requests(spark: SparkSession, d: str) -> DataFrame:
    return L.bronze_requests(_bronze_raw(spark, d))


def bronze_samples(spark: SparkSession, d: str) -> DataFrame:
    return L.bronze_samples(_bronze_raw(spark, d))


def silver_requests(spark: SparkSession, d: str) -> DataFrame:
    return L.silver_requests(L.bronze_requests(_bronze_raw(spark, d), keep_lineage=True)) \
        .select(*L.BRONZE_REQUEST_COLUMNS)


def silver_samples(spark: SparkSession, d: str) -> DataFrame:
    return L.silver_samples(L.bronze_samples(_bronze_raw(spark, d), keep_lineage=True)) \
        .select(*L.BRONZE_SAMPLE_COLUMNS)


def landing_overwrite_rescan(spark: SparkSession, d: str) -> DataFrame:
    return L.unseen_versions(_landing(spark, d), tables.ingest_ledger(spark, d))


def fastq_manifest(spark: SparkSession, d: str) -> DataFrame:
    """Sequencing read files of the latest samples."""
    return L.fastq_manifest(silver_samples(spark, d))


def silver_catch_up(spark: SparkSession, d: str) -> DataFrame:
    """Rows of the latest-sample table that file versions missing from the ledger insert or update."""
    versions = L.with_ledger_state(L.visible_versions(_landing(spark, d), LANDING_ROOT), tables.ingest_ledger(spark, d))
    raw = L.bronze_raw(versions, LANDING_ROOT, extra=("known",))
    return L.silver_sample_changes(L.bronze_samples(raw, keep_lineage=True, extra=("known",)))


# ---------------------------------------------------------------- object store


# ---------------------------------------------------------------- SQL statements of some results
#
# DuckDB SQL over the same tables (registered as views under their names)
# that states what the jobs above return; the tests compare the two.

REDELIVERY_DEDUP_SQL = """
SELECT seq, any_value(subject) AS subject, any_value(payload) AS payload,
       timezone('UTC', min(received_at)) AS first_received_at,
       timezone('UTC', max(received_at)) AS last_received_at,
       count(*) AS deliveries
FROM messages GROUP BY seq
"""

ROUTE_BY_SUBJECT_SQL = """
WITH m AS (SELECT seq, any_value(subject) AS subject FROM messages GROUP BY seq),
     r AS (SELECT subject, arg_min(route, priority) AS route, arg_min(payload_format, priority) AS payload_format
           FROM subject_routes GROUP BY subject)
SELECT m.seq, m.subject, r.route, r.payload_format FROM m LEFT JOIN r ON m.subject = r.subject
"""

SKIP_UNROUTED_SQL = """
SELECT seq, any_value(subject) AS subject, count(*) AS deliveries
FROM messages WHERE subject NOT IN (SELECT subject FROM subject_routes)
GROUP BY seq
"""

INGEST_TIME_SQL = """
SELECT path, timezone('UTC', modification_time) AS modification_time,
       strftime(timezone('UTC', modification_time) - INTERVAL 5 HOUR, '%Y-%m-%d %H:%M:%S') AS ingestTime
FROM (SELECT DISTINCT path, modification_time FROM landing_files)
"""

INGEST_DATE_SQL = """
SELECT path, timezone('UTC', modification_time) AS modification_time,
       CAST(timezone('UTC', modification_time) - INTERVAL 5 HOUR AS DATE) AS ingestDate
FROM (SELECT DISTINCT path, modification_time FROM landing_files)
"""

_VISIBLE_VERSIONS_SQL = """
(SELECT path, modification_time, any_value(length) AS length, regexp_extract(path, '[^/]*$') AS name
 FROM landing_files
 WHERE octet_length(content) > 0
   AND NOT starts_with(regexp_extract(path, '[^/]*$'), '_')
   AND NOT starts_with(regexp_extract(path, '[^/]*$'), '.')
 GROUP BY path, modification_time, content)
"""

FILE_LINEAGE_SQL = f"""
SELECT path AS fullFilePath, name AS inputFileName, length AS file_size,
       timezone('UTC', modification_time) AS file_modification_time
FROM {_VISIBLE_VERSIONS_SQL}
"""

FILTER_BY_SUFFIX_SQL = f"""
SELECT path, timezone('UTC', modification_time) AS modification_time, name AS inputFileName,
       CASE WHEN ends_with(name, 'request.json') THEN 'request'
            WHEN ends_with(name, 'sample.json') THEN 'sample' END AS kind
FROM {_VISIBLE_VERSIONS_SQL}
"""

DELETE_OBJECTS_SQL = f"""
WITH v AS (
  SELECT DISTINCT split_part(substr(path, {len(LANDING_ROOT) + 2}), '/', 1) AS destination,
         regexp_extract(path, '[^/]*$') AS object_key, modification_time AS t, 0 AS is_delete, content, length
  FROM landing_files
  WHERE starts_with(path, '{LANDING_ROOT}/') AND contains(substr(path, {len(LANDING_ROOT) + 2}), '/')),
d AS (
  SELECT destination, object_key, requested_at AS t, 1 AS is_delete, NULL::BLOB AS content, NULL::BIGINT AS length
  FROM object_requests WHERE action = 'delete'),
e AS (SELECT * FROM v UNION ALL SELECT * FROM d),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY destination, object_key
                               ORDER BY t DESC, is_delete DESC, content DESC NULLS LAST) AS rn,
         max(1 - is_delete) OVER (PARTITION BY destination, object_key) AS has_version
  FROM e)
SELECT destination, object_key, timezone('UTC', t) AS modification_time, length
FROM ranked WHERE rn = 1 AND is_delete = 0 AND has_version = 1
"""

UNQUOTE_PAYLOAD_SQL = r"""
WITH m AS (SELECT seq, any_value(subject) AS subject, any_value(payload) AS payload FROM messages GROUP BY seq),
r AS (SELECT subject, arg_min(route, priority) AS route, arg_min(payload_format, priority) AS payload_format
      FROM subject_routes GROUP BY subject),
q AS (SELECT m.seq, r.route, TRY(decode(m.payload)) AS s FROM m JOIN r ON m.subject = r.subject
      WHERE r.payload_format = 'quoted_json'),
v AS (SELECT seq, route, s,
             s IS NOT NULL AND regexp_full_match(s, '"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*"', 's') AS ok
      FROM q)
SELECT seq, route, CASE WHEN ok THEN 'ok' ELSE 'bad_quoting' END AS status,
       CASE WHEN ok THEN json_extract_string(s, '$') END AS text
FROM v
"""

ORACLE_SQL = {
    "unquote_payload": UNQUOTE_PAYLOAD_SQL,
    "redelivery_dedup": REDELIVERY_DEDUP_SQL,
    "route_by_subject": ROUTE_BY_SUBJECT_SQL,
    "skip_unrouted": SKIP_UNROUTED_SQL,
    "ingest_time": INGEST_TIME_SQL,
    "ingest_date": INGEST_DATE_SQL,
    "file_lineage": FILE_LINEAGE_SQL,
    "filter_by_suffix": FILTER_BY_SUFFIX_SQL,
}
