"""Decoding of protobuf clinical batches.

Spark's own ``from_protobuf`` needs an extra package that is not always
installed, so batches are decoded with the standard ``google.protobuf``
runtime inside an Arrow-batched UDF.  The message classes are built once per
Python worker from a descriptor passed as bytes; no wire format is parsed by
hand.  The UDF carries all of its code, so executors need only
``google.protobuf``, not this package.  Only clinical rows carry a payload into the UDF: callers pass null for
every other row, which crosses to Python as an empty Arrow slot.

The default schema is a small stand-in: a batch has field 1 ``samples``,
repeated ``Sample``; a sample has field 1 ``primaryId`` and field 2
``cmoSampleName``, both strings.  Unknown fields are skipped.
"""

from __future__ import annotations

import base64
import json
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

PACKAGE = "labcdc.clinical"
BATCH_MESSAGE = f"{PACKAGE}.Batch"

DECODED_TYPE = T.StructType([
    T.StructField("ok", T.BooleanType()),
    T.StructField("samples", T.ArrayType(T.StructType([
        T.StructField("primaryId", T.StringType()),
        T.StructField("cmoSampleName", T.StringType()),
    ]))),
])

_ARROW_TYPE = pa.struct([
    pa.field("ok", pa.bool_()),
    pa.field("samples", pa.list_(pa.struct([
        pa.field("primaryId", pa.string()),
        pa.field("cmoSampleName", pa.string()),
    ]))),
])


def default_descriptor() -> bytes:
    """Serialized FileDescriptorProto of the clinical batch stand-in (proto3)."""
    from google.protobuf import descriptor_pb2

    fdp = descriptor_pb2.FileDescriptorProto(name="labcdc_clinical.proto", package=PACKAGE, syntax="proto3")
    fd = descriptor_pb2.FieldDescriptorProto
    sample = fdp.message_type.add(name="Sample")
    sample.field.add(name="primaryId", number=1, type=fd.TYPE_STRING, label=fd.LABEL_OPTIONAL, json_name="primaryId")
    sample.field.add(name="cmoSampleName", number=2, type=fd.TYPE_STRING, label=fd.LABEL_OPTIONAL,
                     json_name="cmoSampleName")
    batch = fdp.message_type.add(name="Batch")
    batch.field.add(name="samples", number=1, type=fd.TYPE_MESSAGE, label=fd.LABEL_REPEATED,
                    type_name=f".{PACKAGE}.Sample", json_name="samples")
    return fdp.SerializeToString()


def decode_clinical(payload: Column) -> Column:
    """``struct<ok, samples>`` for a protobuf batch column; null where ``payload`` is null."""
    desc, message = default_descriptor(), BATCH_MESSAGE
    arrow_type = _ARROW_TYPE
    cache = {}

    def batch_class():
        # Built once per Python worker from the descriptor bytes.
        if "cls" not in cache:
            from google.protobuf import descriptor_pb2, descriptor_pool, message_factory

            pool = descriptor_pool.DescriptorPool()
            pool.Add(descriptor_pb2.FileDescriptorProto.FromString(desc))
            cache["cls"] = message_factory.GetMessageClass(pool.FindMessageTypeByName(message))
        return cache["cls"]

    def decode_one(p):
        if p is None:
            return None
        msg = batch_class()()
        try:
            msg.ParseFromString(p)
        except Exception:
            return {"ok": False, "samples": None}
        return {"ok": True, "samples": [
            {"primaryId": s.primaryId, "cmoSampleName": s.cmoSampleName} for s in msg.samples]}

    @F.arrow_udf(DECODED_TYPE)
    def _decode(col: pa.Array) -> pa.Array:
        return pa.array([decode_one(p) for p in col.to_pylist()], type=arrow_type)

    # Marked nondeterministic so the optimizer evaluates it exactly once per row
    # instead of copying it into every filter that reads its result.
    return _decode.asNondeterministic()(payload)


@dataclass(frozen=True)
class BatchSchema:
    """A caller's protobuf schema of clinical batches.

    ``descriptor`` is a serialized FileDescriptorProto, ``message`` the full
    name of the batch message, ``records`` its repeated field of records,
    ``key`` the text field that identifies a record and ``name`` the one that
    notices and the audit show (default: the key).
    """

    descriptor: bytes
    message: str
    records: str
    key: str
    name: str | None = None


def record_type(schema: BatchSchema, depth: int = 4) -> T.StructType:
    """The Spark type of a record's ``body``, for ``from_json``.

    Maps have text keys, enums are numbers, bytes are Base64 text.  Where a
    message contains its own kind, the type goes ``depth`` messages deep.
    """
    from google.protobuf import descriptor_pb2, descriptor_pool
    from google.protobuf.descriptor import FieldDescriptor as FD

    pool = descriptor_pool.DescriptorPool()
    pool.Add(descriptor_pb2.FileDescriptorProto.FromString(schema.descriptor))
    scalars = {FD.CPPTYPE_INT32: T.IntegerType(), FD.CPPTYPE_ENUM: T.IntegerType(), FD.CPPTYPE_INT64: T.LongType(),
               FD.CPPTYPE_UINT32: T.LongType(), FD.CPPTYPE_UINT64: T.DecimalType(20, 0), FD.CPPTYPE_DOUBLE: T.DoubleType(),
               FD.CPPTYPE_FLOAT: T.DoubleType(), FD.CPPTYPE_BOOL: T.BooleanType(), FD.CPPTYPE_STRING: T.StringType()}

    def of(field, around: tuple) -> T.DataType | None:
        return scalars[field.cpp_type] if field.message_type is None else message(field.message_type, around)

    def message(kind, around: tuple) -> T.StructType | None:
        if around.count(kind.full_name) >= depth:
            return None
        fields = []
        for f in kind.fields:
            if f.message_type is not None and f.message_type.GetOptions().map_entry:
                value = of(f.message_type.fields_by_name["value"], (*around, kind.full_name))
                found = value and T.MapType(T.StringType(), value)
            else:
                found = of(f, (*around, kind.full_name))
                found = found and (T.ArrayType(found) if f.is_repeated else found)
            if found:
                fields.append(T.StructField(f.name, found))
        return T.StructType(fields)

    return message(pool.FindMessageTypeByName(schema.message).fields_by_name[schema.records].message_type, ())


def decode_records(payload: Column, schema: BatchSchema) -> Column:
    """``struct<ok, samples>`` of a batch in the caller's schema; null where ``payload`` is null.

    ``samples`` has the key and name of each record under the names of the
    default schema, and its ``body``: JSON with exactly the schema's fields, under their own names;
    see :func:`record_type` for its type in Spark.
    """
    descriptor, message, records, key, name = schema.descriptor, schema.message, schema.records, schema.key, schema.name or schema.key
    cache = {}

    def batch_class():
        if "cls" not in cache:
            from google.protobuf import descriptor_pb2, descriptor_pool, message_factory

            pool = descriptor_pool.DescriptorPool()
            pool.Add(descriptor_pb2.FileDescriptorProto.FromString(descriptor))
            cache["cls"] = message_factory.GetMessageClass(pool.FindMessageTypeByName(message))
        return cache["cls"]

    def scalar(value):
        return base64.b64encode(value).decode() if isinstance(value, bytes) else value

    def is_map(field):
        return field.message_type is not None and field.message_type.GetOptions().map_entry

    def plain(msg):
        out = {}
        for f in msg.DESCRIPTOR.fields:
            value = getattr(msg, f.name)
            one = plain if f.message_type else scalar
            if is_map(f):
                one = plain if f.message_type.fields_by_name["value"].message_type else scalar
                out[f.name] = {str(k).lower() if isinstance(k, bool) else str(k): one(v) for k, v in sorted(value.items())}
            elif f.is_repeated:
                out[f.name] = [one(v) for v in value]
            else:
                # A message or optional field that is not there is null, so a message may contain its own kind.
                out[f.name] = None if f.has_presence and not msg.HasField(f.name) else one(value)
        return out

    def decode_one(p):
        from google.protobuf.message import DecodeError

        try:
            batch = batch_class().FromString(p)
        except DecodeError:
            return {"ok": False, "samples": None}
        return {"ok": True, "samples": [
            {"primaryId": getattr(r, key), "cmoSampleName": getattr(r, name), "body": json.dumps(plain(r), ensure_ascii=False, separators=(",", ":"))}
            for r in getattr(batch, records)]}

    arrow_type = pa.struct([("ok", pa.bool_()),
                            ("samples", pa.list_(pa.struct([(c, pa.string()) for c in ("primaryId", "cmoSampleName", "body")])))])

    @F.arrow_udf("ok boolean, samples array<struct<primaryId string, cmoSampleName string, body string>>")
    def _decode(col: pa.Array) -> pa.Array:
        return pa.array([None if p is None else decode_one(p) for p in col.to_pylist()], type=arrow_type)

    return _decode.asNondeterministic()(payload)
