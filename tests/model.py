"""A plain-Python model of the gateway's rules, used to check the Spark jobs.

It follows the rules one message at a time with the standard ``json`` and
``google.protobuf`` modules, sharing no code with the Spark implementation,
so agreement between the two is evidence that both read the rules the same
way.  Only usable on small inputs.
"""

from __future__ import annotations

import json
import re
from datetime import timedelta

from labcdc.functions.protobuf import default_descriptor
from labcdc.schemas import REQUEST, SAMPLE, ZERO_UUID, Field

_HEX = "[0-9a-fA-F]"
_HYPH = f"{_HEX}{{8}}-{_HEX}{{4}}-{_HEX}{{4}}-{_HEX}{{4}}-{_HEX}{{12}}"
_UUID = re.compile(rf"(?:{_HEX}{{32}}|{_HYPH}|\{{{_HYPH}\}}|[uU][rR][nN]:[uU][uU][iI][dD]:{_HYPH})")
_LITERAL = re.compile(r'"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*"', re.S)

ROUTES = {"request.new": "new_request", "request.update": "update_request", "sample.update": "update_sample",
          "clinical.release": "release_clinical", "clinical.update": "update_clinical"}
CLINICAL = ("release_clinical", "update_clinical")
# Clinical objects as stored: two strings.
CLINICAL_FIELDS = (Field("primaryId", "string"), Field("cmoSampleName", "string"))


class Bad(Exception):
    pass


def _no_constants(x):
    raise Bad("non-numeric constant")


def loads(text: str):
    return json.loads(text, parse_constant=_no_constants)


def unquote(payload: bytes):
    try:
        s = payload.decode("utf-8")
    except UnicodeDecodeError:
        return None
    if not _LITERAL.fullmatch(s):
        return None
    return json.loads(s)


def is_int(v) -> bool:
    return isinstance(v, int) and not isinstance(v, bool) and -(1 << 63) <= v < (1 << 63)


def check(obj, fields) -> bool:
    """Type rules: every declared field has the declared JSON kind or is null."""
    if not isinstance(obj, dict):
        return False
    for f in fields:
        v = obj.get(f.name)
        if v is None:
            continue
        k = f.kind
        if k in ("string", "uuid") and not isinstance(v, str):
            return False
        if k == "boolean" and not isinstance(v, bool):
            return False
        if k == "double" and (isinstance(v, bool) or not isinstance(v, (int, float))):
            return False
        if k == "longs" and not (isinstance(v, list) and all(e is None or is_int(e) for e in v)):
            return False
        if k == "strings" and not (isinstance(v, list) and all(e is None or isinstance(e, str) for e in v)):
            return False
        if k in ("struct", "optional_struct") and not check(v, f.of):
            return False
        if k in ("structs", "optional_structs") and not (
                isinstance(v, list) and all(e is None or check(e, f.of) for e in v)):
            return False
    return True


def uuids_valid(obj, fields) -> bool:
    if not isinstance(obj, dict):
        return True
    for f in fields:
        v = obj.get(f.name)
        if v is None:
            continue
        if f.kind == "uuid" and not _UUID.fullmatch(v):
            return False
        if f.kind in ("struct", "optional_struct") and not uuids_valid(v, f.of):
            return False
        if f.kind in ("structs", "optional_structs") and not all(e is None or uuids_valid(e, f.of) for e in v):
            return False
    return True


def canon_uuid(s: str) -> str:
    s = s.lower()
    if s.startswith("urn:uuid:"):
        s = s[9:]
    h = s.replace("{", "").replace("}", "").replace("-", "")
    return f"{h[:8]}-{h[8:12]}-{h[12:16]}-{h[16:20]}-{h[20:]}"


def normalize(obj, fields) -> dict:
    obj = obj or {}
    out = {}
    for f in fields:
        v = obj.get(f.name)
        k = f.kind
        if k == "string":
            out[f.name] = v if v is not None else ""
        elif k == "uuid":
            out[f.name] = canon_uuid(v) if v is not None else ZERO_UUID
        elif k == "boolean":
            out[f.name] = bool(v) if v is not None else False
        elif k == "double":
            out[f.name] = float(v) if v is not None else 0.0
        elif k == "longs":
            out[f.name] = None if v is None else [e if e is not None else 0 for e in v]
        elif k == "strings":
            out[f.name] = None if v is None else [e if e is not None else "" for e in v]
        elif k == "struct":
            out[f.name] = normalize(v, f.of)
        elif k == "optional_struct":
            out[f.name] = None if v is None else normalize(v, f.of)
        elif k == "structs":
            out[f.name] = None if v is None else [normalize(e, f.of) for e in v]
        else:
            out[f.name] = None if v is None else [None if e is None else normalize(e, f.of) for e in v]
    return out


_BATCH = None


def decode_clinical(payload: bytes):
    global _BATCH
    if _BATCH is None:
        from google.protobuf import descriptor_pb2, descriptor_pool, message_factory
        pool = descriptor_pool.DescriptorPool()
        pool.Add(descriptor_pb2.FileDescriptorProto.FromString(default_descriptor()))
        _BATCH = message_factory.GetMessageClass(pool.FindMessageTypeByName("labcdc.clinical.Batch"))
    m = _BATCH()
    try:
        m.ParseFromString(payload)
    except Exception:
        return None
    return [{"primaryId": s.primaryId, "cmoSampleName": s.cmoSampleName} for s in m.samples]


def process(subject: str, payload: bytes):
    """``(route, reason, writes, entity_id, samples_written, names)`` for one message."""
    route = ROUTES.get(subject)
    if route is None:
        return None, None, [], None, None, None
    if route in CLINICAL:
        batch = decode_clinical(payload)
        if batch is None:
            return route, "bad_protobuf", [], None, None, None
        if any(s["primaryId"] == "" for s in batch):
            return route, "empty_key", [], None, None, None
        writes = [(i + 1, "clinical", s["primaryId"] + "_clinical.json", s) for i, s in enumerate(batch)]
        return route, None, writes, None, len(batch), ", ".join(s["cmoSampleName"] for s in batch)
    text = unquote(payload)
    if text is None:
        return route, "bad_quoting", [], None, None, None
    try:
        doc = loads(text)
    except (ValueError, Bad):
        return route, "bad_json", [], None, None, None
    if route == "new_request":
        if not check(doc, REQUEST):
            return route, "bad_json", [], None, None, None
        if not uuids_valid(doc, REQUEST):
            return route, "bad_uuid", [], None, None, None
        rec = normalize(doc, REQUEST)
        samples = rec["samples"] or []
        if rec["igoRequestId"] == "" or any(s["primaryId"] == "" for s in samples):
            return route, "empty_key", [], None, None, None
        header = dict(rec, samples=None)
        writes = [(0, "igo", rec["igoRequestId"] + "_request.json", header)]
        writes += [(i + 1, "igo", s["primaryId"] + "_sample.json", s) for i, s in enumerate(samples)]
        return route, None, writes, rec["igoRequestId"], len(samples), None
    fields = REQUEST if route == "update_request" else SAMPLE
    if not (isinstance(doc, list) and all(check(e, fields) for e in doc)):
        return route, "bad_json", [], None, None, None
    if not all(uuids_valid(e, fields) for e in doc):
        return route, "bad_uuid", [], None, None, None
    if not doc:
        return route, "empty_history", [], None, None, None
    rec = normalize(doc[-1], fields)
    key = rec["igoRequestId"] if route == "update_request" else rec["primaryId"]
    if key == "":
        return route, "empty_key", [], None, None, None
    suffix = "_request.json" if route == "update_request" else "_sample.json"
    return route, None, [(0, "igo", key + suffix, rec)], key, None, None


def run(rows):
    """Model outputs for delivery rows ``(seq, received_at, subject, payload)``."""
    first = {}
    for seq, ts, subject, payload in rows:
        if seq not in first or ts < first[seq][0]:
            first[seq] = (ts, subject, bytes(payload))
    writes, audit = {}, {}
    for seq, (ts, subject, payload) in first.items():
        route, reason, ws, entity, count, names = process(subject, payload)
        status = "ignored" if route is None else ("quarantined" if reason else "ok")
        audit[seq] = (route, status, reason, entity, count, names, ts)
        for pos, dest, key, rec in ws:
            writes[(seq, pos)] = (dest if dest == "clinical" else "igo", key, rec, ts)
    return writes, audit


def ingest_time(ts) -> str:
    return (ts - timedelta(hours=5)).strftime("%Y-%m-%d %H:%M:%S")



def messages(rows) -> dict:
    """Per message: route, status, reason, parsed content and stored records, from delivery rows."""
    first, count = {}, {}
    for seq, ts, subject, payload in rows:
        count[seq] = count.get(seq, 0) + 1
        if seq not in first or ts < first[seq][0]:
            first[seq] = (ts, subject, bytes(payload))
    out = {}
    for seq, (ts, subject, payload) in first.items():
        route, reason, writes, entity, written, names = process(subject, payload)
        info = {"seq": seq, "t": ts, "subject": subject, "route": route, "reason": reason,
                "status": "ignored" if route is None else ("quarantined" if reason else "ok"),
                "writes": writes, "deliveries": count[seq], "text": None, "doc": None, "batch": None}
        if route in CLINICAL:
            info["batch"] = decode_clinical(payload)
        elif route is not None:
            info["text"] = unquote(payload)
            if info["text"] is not None:
                try:
                    info["doc"] = loads(info["text"])
                except (ValueError, Bad):
                    info["doc"] = None
        out[seq] = info
    return out


def undeclared(obj, fields, prefix=""):
    """Dotted paths of undeclared keys in ``obj`` at its schema position."""
    if not isinstance(obj, dict):
        return []
    names = {f.name for f in fields}
    found = [prefix + k for k in obj if k not in names]
    for f in fields:
        v = obj.get(f.name)
        if f.kind in ("struct", "optional_struct"):
            found += undeclared(v, f.of, f"{prefix}{f.name}.")
        elif f.kind in ("structs", "optional_structs") and isinstance(v, list):
            for e in v:
                found += undeclared(e, f.of, f"{prefix}{f.name}[].")
    return found


def uuid_strings(obj, fields):
    """String values of UUID fields at any depth."""
    if not isinstance(obj, dict):
        return []
    found = []
    for f in fields:
        v = obj.get(f.name)
        if f.kind == "uuid" and isinstance(v, str):
            found.append(v)
        elif f.kind in ("struct", "optional_struct"):
            found += uuid_strings(v, f.of)
        elif f.kind in ("structs", "optional_structs") and isinstance(v, list):
            for e in v:
                found += uuid_strings(e, f.of)
    return found
