"""Tables that follow the gateway's stream equal a single run over all input, however it is split."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from labcdc.plans import gateway as G
from labcdc.plans import queries as Q
from labcdc.plans import streams as S
from labcdc.sources import tables
from labcdc.streaming import derived as D
from labcdc.streaming import gateway as GS


def _same(a, b):
    b = b.select(*a.columns)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _bronze(spark, d, kind):
    rows_of = D.RAW_ROWS[kind]
    return rows_of(G.object_writes(G.decoded(spark, d))).drop("seq", "pos")


@pytest.mark.parametrize("split", ["received_at", "hash"])
def test_tables_equal_one_run(spark, data_dir, scratch, split):
    d = f"{data_dir}/sf0.001"
    messages = tables.messages(spark, d)
    # Split by time, deliveries arrive in order; split by hash, the earliest delivery of a message may come last.
    part = {"received_at": F.month("received_at") % 4, "hash": F.pmod(F.xxhash64("received_at", "seq"), F.lit(3))}[split]
    handler = GS.GatewayBatch(tables.subject_routes(spark, d), f"{scratch}/out")
    ids = sorted(r[0] for r in messages.select(part).distinct().collect())
    for k, value in enumerate(ids):
        handler(messages.where(part == value), k)
        if k != 1:  # the tables may fall behind by any number of batches
            D.catch_up(spark, handler.root)
    for kind, batch in (("samples", Q.messages_to_silver_samples), ("requests", Q.messages_to_silver_requests)):
        _same(D.silver_table(spark, handler.root, kind), batch(spark, d))
        _same(D.bronze_table(spark, handler.root, kind), _bronze(spark, d, kind))
    current = GS.current_objects(spark, handler.root)
    _same(current.select("destination", "object_key", "seq", "pos", "writes", "body"), Q.object_latest_state(spark, d))
    # Another call has nothing to take.
    state = D.silver(spark, handler.root, "samples").state()
    D.catch_up(spark, handler.root)
    assert D.silver(spark, handler.root, "samples").state() == state


def test_deletes_join_the_object_log(spark, data_dir, scratch):
    d = f"{data_dir}/sf0.001"
    root, routes = f"{scratch}/out", tables.subject_routes(spark, d)
    requests = tables.object_requests(spark, d)
    requests.write.parquet(f"{scratch}/requests")
    stream = spark.readStream.schema(requests.schema).parquet(f"{scratch}/requests")
    GS.start(S.message_stream(spark, d), routes, root, f"{root}/_checkpoint", requests=stream).awaitTermination()
    existing = Q.object_version_history(spark, d).where("valid_to IS NULL").select("destination", "object_key", "seq", "pos")
    _same(GS.current_objects(spark, root).select(*existing.columns), existing)
    deletes = requests.where("action = 'delete'").select("destination", "object_key", F.col("requested_at").alias("received_at"))
    _same(GS.object_log(spark, root).where("deleted").select(*deletes.columns), deletes)
    # The latest-row tables keep the rows of deleted objects.
    _same(D.silver_table(spark, root, "samples"), Q.messages_to_silver_samples(spark, d))


LOG = "destination string, object_key string, seq long, pos int, received_at timestamp, body string, deleted boolean, route string, writes long"


def _event(spark, seq, time, deleted=False, key="a_sample.json"):
    return spark.sql(f"select 'igo' destination, '{key}' object_key, {seq}L seq, 0 pos, timestamp '2026-01-01 {time}' received_at, "
                     f"'body {seq}' body, {deleted} deleted, 'r' route, {0 if deleted else 1}L writes").to(spark.createDataFrame([], LOG).schema)


def test_put_get_delete(spark, scratch):
    store = D.objects(spark, scratch)
    key = _event(spark, 0, "00:00").select("destination", "object_key")

    def found():
        return [r["body"] for r in D.fetch(spark, scratch, key).collect()]

    assert found() == []
    store.update(_event(spark, 5, "10:00"), 0)
    assert found() == ["body 5"]
    store.update(_event(spark, 3, "12:00"), 1)  # an older message, received later
    assert found() == ["body 5"]
    store.update(_event(spark, 1, "11:00", deleted=True), 2)  # a delete between the two, seen last
    assert found() == ["body 3"]
    store.update(_event(spark, 9, "12:00", deleted=True), 3)  # at the same instant the delete comes last
    assert found() == []
    store.update(_event(spark, 2, "13:00"), 4)
    assert found() == ["body 2"]
    store.update(_event(spark, 7, "14:00"), 4)  # position 4 is taken already
    assert found() == ["body 2"]


def test_gets_open_few_files(spark, scratch):
    store = D.objects(spark, scratch)
    keys = spark.range(5000).select(F.lit("igo").alias("destination"), F.concat(F.lit("s"), "id", F.lit("_sample.json")).alias("object_key"))
    row = _event(spark, 1, "10:00").drop("destination", "object_key")
    store.update(keys.crossJoin(row).select(*[f.name for f in spark.createDataFrame([], LOG).schema]), 0)
    wanted = keys.limit(5)
    opened = D.objects(spark, scratch).near(wanted).inputFiles()
    assert len(opened) <= 5 < len(store.read().inputFiles()) / 4
    assert D.fetch(spark, scratch, wanted).count() == 5


def test_dense_numbers_stay_a_few_intervals(spark, scratch):
    table = D.handled(spark, scratch)
    for k in range(12):
        # Every batch of a hundred lacks its last number, which comes with the next.
        seqs = spark.range(100 * k, 100 * k + 99).unionAll(spark.range(100 * k - 1, 100 * k)).where("id > 0")
        table.update(seqs.select(F.col("id").alias("first"), F.col("id").alias("last")), k)
        assert table.read().count() == 1
    far = 5 << 24
    table.update(spark.createDataFrame([(far, far), (far + 2, far + 2), (far, far)], "first long, last long"), 12)
    asked = spark.createDataFrame([(s,) for s in (0, 1, 500, 1198, 1199, far - 1, far, far + 1, far + 2, far + 3)], "seq long")
    assert sorted(r.seq for r in D.handled_among(table, asked).collect()) == [1, 500, 1198, far, far + 2]
