"""Streaming runs equal batch runs under any split of the input, restarts and replays."""

from __future__ import annotations

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from labcdc.plans import queries as Q
from labcdc.plans import streams as S
from labcdc.schemas import LANDING_FILE_SCHEMA
from labcdc.sources import tables
from labcdc.streaming import gateway as GS
from labcdc.streaming import landing as LS
from labcdc.streaming.sinks import read_committed


def _split(spark, df, order: str, parts: int, folder: str) -> list[str]:
    """Write ``df`` as ``parts`` Parquet folders in ``order``; returns their paths."""
    ranked = df.withColumn("_r", F.ntile(parts).over(Window.orderBy(order)))
    paths = []
    for i in range(1, parts + 1):
        p = f"{folder}/part-{i:03d}"
        ranked.where(F.col("_r") == i).drop("_r").coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_replayed_batch_changes_nothing(spark, data_dir, scratch):
    d = f"{data_dir}/sf0.01"
    msgs = tables.messages(spark, d)
    handler = GS.GatewayBatch(tables.subject_routes(spark, d), f"{scratch}/out")
    first = msgs.where(F.col("received_at") < "2026-03-01")
    rest = msgs.where(F.col("received_at") >= "2026-03-01")
    handler(first, 0)
    handler(rest, 1)
    before = GS.object_log(spark, handler.root).collect()
    # The job stopped after batch 1 wrote its tables but before its commit: batch 1 runs again.
    handler(rest, 1)
    after = GS.object_log(spark, handler.root).collect()
    assert sorted(before) == sorted(after)
    audit = read_committed(spark, handler.root, GS.AUDIT)
    assert audit.count() == audit.select("seq").distinct().count() == msgs.select("seq").distinct().count()
    # Redelivering everything in a later batch writes nothing new, but its deliveries count.
    handler(msgs, 2)
    assert sorted(GS.object_log(spark, handler.root).collect()) == sorted(after)
    totals = {(r.route, r.status, r.reason): r for r in GS.outcome_totals(spark, handler.root).collect()}
    batch = {(r.route, r.status, r.reason): r for r in Q.outcome_totals(spark, d).collect()}
    assert set(totals) == set(batch)
    assert sum(r.deliveries for r in totals.values()) == 2 * sum(r.deliveries for r in batch.values())
    assert all(totals[k].messages == batch[k].messages for k in batch)


def test_landing_stream_equals_batch(spark, data_dir, scratch):
    d = f"{data_dir}/sf0.01"
    parts = _split(spark, tables.landing_files(spark, d), "modification_time", 3, f"{scratch}/parts")
    source = f"{scratch}/listing"
    layout = LS.LandingLayout(f"{scratch}/tables")
    for p in parts:
        spark.read.schema(LANDING_FILE_SCHEMA).parquet(p).write.mode("append").parquet(source)
        versions = spark.readStream.schema(LANDING_FILE_SCHEMA).parquet(source)
        LS.run_all(spark, versions, layout, Q.LANDING_ROOT)
    cols = LS.L.BRONZE_SAMPLE_COLUMNS
    _same(LS.silver_table(spark, layout, "silver_samples").select(*cols), Q.silver_samples(spark, d))
    _same(LS.silver_table(spark, layout, "silver_requests").select(*LS.L.BRONZE_REQUEST_COLUMNS),
          Q.silver_requests(spark, d))
    # Writing the keyed tables as snapshots changes nothing read from them.
    for name in ("silver_samples", "silver_requests"):
        assert LS.write_silver_table(spark, layout, name) is not None
    _same(LS.silver_table(spark, layout, "silver_samples").select(*cols), Q.silver_samples(spark, d))
    _same(LS.silver_table(spark, layout, "silver_requests").select(*LS.L.BRONZE_REQUEST_COLUMNS),
          Q.silver_requests(spark, d))
    raw = spark.read.parquet(layout.path("bronze_raw"))
    _same(raw.select(*LS.L.BRONZE_RAW_COLUMNS), Q.bronze_raw(spark, d))
    assert "ingestDate" in raw.columns


def test_message_stream_source_filter(spark, data_dir):
    d = f"{data_dir}/sf0.01"
    got = S.message_stream_source(spark, d)
    subjects = {r.subject for r in got.select("subject").distinct().collect()}
    assert subjects and all(s.startswith("request.") and s.count(".") >= 1 for s in subjects)
    assert "request.new.retry" in subjects or "request.new" in subjects
    n = tables.messages(spark, d).where(F.col("subject").startswith("request.")).count()
    assert got.count() == n


def test_gateway_stream_subject_filter(spark, data_dir, scratch):
    d = f"{data_dir}/sf0.01"
    root = f"{scratch}/out"
    GS.start(S.message_stream(spark, d), tables.subject_routes(spark, d), root, f"{root}/_checkpoint",
             subjects="request.>").awaitTermination()
    audit = GS.table(spark, root, GS.AUDIT)
    routes = {r.route for r in audit.select("route").distinct().collect()}
    assert routes <= {"new_request", "update_request", None}
    expected = Q.message_audit(spark, d).join(
        Q.route_by_subject(spark, d).where(F.col("subject").startswith("request.")).select("seq"), "seq")
    _same(audit.select(*expected.columns), expected)


def test_landing_versions_ingested_once(spark, data_dir, scratch):
    d = f"{data_dir}/sf0.01"
    source = f"{scratch}/listing"
    layout = LS.LandingLayout(f"{scratch}/tables")
    listing = tables.landing_files(spark, d)
    listing.write.parquet(source)
    LS.start_raw(spark.readStream.schema(LANDING_FILE_SCHEMA).parquet(source), layout, Q.LANDING_ROOT).awaitTermination()
    n = spark.read.parquet(layout.path("bronze_raw")).count()
    assert n == Q.bronze_raw(spark, d).count()
    # The folder is listed again: the same versions arrive in a new listing file and are not ingested twice.
    listing.write.mode("append").parquet(source)
    LS.start_raw(spark.readStream.schema(LANDING_FILE_SCHEMA).parquet(source), layout, Q.LANDING_ROOT).awaitTermination()
    assert spark.read.parquet(layout.path("bronze_raw")).count() == n


def test_earlier_delivery_in_a_later_batch_dates_the_message(spark, data_dir, scratch):
    d = f"{data_dir}/sf0.001"
    msgs = tables.messages(spark, d)
    middle = msgs.select(F.percentile_approx(F.unix_micros("received_at"), 0.5)).first()[0]
    early = F.unix_micros("received_at") <= middle
    again = msgs.withColumn("received_at", F.col("received_at") + F.expr("interval 200 days"))
    handler = GS.GatewayBatch(tables.subject_routes(spark, d), f"{scratch}/out")
    for k, batch in enumerate([again, msgs.where(~early), msgs.where(early)]):
        handler(batch, k)
    audit = Q.message_audit(spark, d)
    _same(GS.table(spark, handler.root, GS.AUDIT).select(*audit.columns), audit)
    _same(GS.hourly_outcomes(spark, handler.root), Q.hourly_outcomes(spark, d))
