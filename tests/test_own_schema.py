"""Clinical batches in a caller's protobuf schema, with maps, lists, enums and messages that contain their own kind."""

from __future__ import annotations

import json

from google.protobuf import descriptor_pb2, descriptor_pool, message_factory
from pyspark.sql import functions as F

from labcdc.functions.protobuf import BatchSchema, record_type
from labcdc.operators.entities import own_schema_batches, own_schema_writes, typed_clinical
from labcdc.plans import queries as Q
from labcdc.schemas import CLINICAL_ROUTES
from labcdc.sources import tables
from labcdc.streaming import gateway as GS

FD = descriptor_pb2.FieldDescriptorProto


def made_up_schema() -> tuple[BatchSchema, type]:
    file = descriptor_pb2.FileDescriptorProto(name="tissues.proto", package="tissues", syntax="proto3")
    file.enum_type.add(name="Kind").value.extend([descriptor_pb2.EnumValueDescriptorProto(name=n, number=i) for i, n in enumerate(["SOLID", "BLOOD"])])
    file.message_type.add(name="Tissues").field.add(name="tissues", number=1, type=FD.TYPE_MESSAGE, label=FD.LABEL_REPEATED, type_name=".tissues.Tissue")
    tissue = file.message_type.add(name="Tissue")
    entry = tissue.nested_type.add(name="MarksEntry")
    entry.options.map_entry = True
    entry.field.add(name="key", number=1, type=FD.TYPE_STRING, label=FD.LABEL_OPTIONAL)
    entry.field.add(name="value", number=2, type=FD.TYPE_INT64, label=FD.LABEL_OPTIONAL)
    one, many = FD.LABEL_OPTIONAL, FD.LABEL_REPEATED
    for name, number, kind, label, of in [("code", 1, FD.TYPE_STRING, one, None), ("marks", 2, FD.TYPE_MESSAGE, many, ".tissues.Tissue.MarksEntry"),
                                          ("parent", 3, FD.TYPE_MESSAGE, one, ".tissues.Tissue"), ("kind", 4, FD.TYPE_ENUM, one, ".tissues.Kind"),
                                          ("sizes", 5, FD.TYPE_DOUBLE, many, None), ("raw", 6, FD.TYPE_BYTES, one, None)]:
        tissue.field.add(name=name, number=number, type=kind, label=label, type_name=of)
    pool = descriptor_pool.DescriptorPool()
    pool.Add(file)
    return (BatchSchema(file.SerializeToString(), "tissues.Tissues", "tissues", "code"),
            message_factory.GetMessageClass(pool.FindMessageTypeByName("tissues.Tissues")))


def test_maps_lists_and_nested_messages(spark):
    schema, Tissues = made_up_schema()
    whole = Tissues(tissues=[{"code": "a", "marks": {"k": 7, "j": -1}, "kind": 1, "sizes": [1.5, 2], "raw": b"\x00\xff",
                              "parent": {"code": "b", "parent": {"code": "c"}}}, {"code": "d"}])
    rows = [(1, whole.SerializeToString()), (2, b"\xff\xff"), (3, Tissues(tissues=[{}]).SerializeToString()), (4, b"")]
    batches = own_schema_batches(spark.createDataFrame(rows, "seq long, payload binary"), schema)
    assert {r.seq: r.reason for r in batches.collect()} == {1: None, 2: "bad_protobuf", 3: "empty_key", 4: None}
    writes = own_schema_writes(batches)
    first, second = writes.orderBy("pos").collect()
    empty = {"marks": {}, "parent": None, "kind": 0, "sizes": [], "raw": ""}
    assert json.loads(first.body) == {"code": "a", "marks": {"j": -1, "k": 7}, "kind": 1, "sizes": [1.5, 2.0], "raw": "AP8=",
                                      "parent": {**empty, "code": "b", "parent": {**empty, "code": "c"}}}
    assert json.loads(second.body) == {**empty, "code": "d"} and second.object_key == "d_clinical.json"
    typed = writes.select(F.from_json("body", record_type(schema)).alias("r"))
    assert typed.where("r.code = 'a'").selectExpr("r.marks['k']", "r.parent.parent.code", "r.sizes[0]", "r.kind").first() == (7, "c", 1.5, 1)
    assert typed.schema["r"].dataType["parent"].dataType["parent"].dataType["parent"].dataType.fieldNames() == ["code", "marks", "kind", "sizes", "raw"]


def test_stream_stores_records_in_own_schema(spark, data_dir, scratch):
    d = f"{data_dir}/sf0.01"
    routes, schema = tables.subject_routes(spark, d), Q.specimen_schema()
    clinical = (tables.messages(spark, d).join(routes.where(F.col("route").isin(*CLINICAL_ROUTES)).select("subject").distinct(), "subject", "left_semi")
                .select(*tables.messages(spark, d).columns))
    clinical.write.parquet(f"{scratch}/source")
    GS.start(spark.readStream.schema(clinical.schema).parquet(f"{scratch}/source"), routes, f"{scratch}/out", f"{scratch}/checkpoint",
             clinical_schema=schema).awaitTermination()
    log = GS.object_log(spark, f"{scratch}/out")
    stored = sorted(log.select("seq", "pos", "object_key", "body").collect())
    assert stored and stored == sorted(Q.clinical_own_schema(spark, d).collect())
    # Typed columns say the same as the stored text.
    for r in typed_clinical(log, schema).collect():
        assert json.loads(r.body) == r.record.asDict()
    rejected = own_schema_batches(clinical.dropDuplicates(["seq"]), schema).where("reason IS NOT NULL").select("seq", "reason")
    assert sorted(GS.table(spark, f"{scratch}/out", GS.QUARANTINE).select("seq", "reason").collect()) == sorted(rejected.collect())
    names = GS.table(spark, f"{scratch}/out", GS.AUDIT).where("status = 'ok'").select("seq", "sample_names").collect()
    ids = {}
    for seq, _, key, _ in stored:
        ids.setdefault(seq, []).append(key.removesuffix("_clinical.json"))
    assert {r.seq: r.sample_names for r in names if r.sample_names} == {k: ", ".join(v) for k, v in ids.items()}
