"""Appended tables keep every row while their files are merged, for whole reads and for readers on their way."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from labcdc.plans import queries as Q
from labcdc.plans import streams as S
from labcdc.streaming import sinks


def test_raw_table_by_date(spark, data_dir):
    d = f"{data_dir}/sf0.001"
    found = {r.ingest_date: r for r in S.compact_raw_table(spark, d).collect()}
    assert {k: r.row_count for k, r in found.items()} == {
        r.ingestDate: r["count"] for r in Q.bronze_raw(spark, d).groupBy("ingestDate").count().collect()}
    assert all(r.rows_read == r.row_count and r.files_after == 1 <= r.files_before for r in found.values())
    assert sum(r.files_before for r in found.values()) > len(found)


def test_stopped_compaction_and_late_readers(spark, scratch, monkeypatch):
    def append(k):
        attempt = sinks.new_attempt()
        sinks.write_batch(spark.range(k * 10, k * 10 + 10).repartition(5), scratch, "t", k, attempt)
        sinks.mark_committed(spark, scratch, k, attempt)

    def ids(root):
        return sorted(r.id for r in sinks.read_committed(spark, root, "t").collect())

    append(0)
    sinks.follow(spark, scratch, "t", f"{scratch}/reader")
    append(1)
    with monkeypatch.context() as m:  # the files are written, but the job stops before they are published
        m.setattr(sinks, "publish", lambda *a: (_ for _ in ()).throw(InterruptedError))
        with pytest.raises(InterruptedError):
            sinks.compact(spark, scratch, "t")
    assert ids(scratch) == list(range(20))
    sinks.compact(spark, scratch, "t", "id")
    append(2)
    assert ids(scratch) == list(range(30))
    for _ in range(2):
        sinks.compact(spark, scratch, "t")
        sinks.follow(spark, scratch, "t", f"{scratch}/reader")
    assert ids(scratch) == ids(f"{scratch}/reader") == list(range(30))
    files = sinks.read_committed(spark, scratch, "t").select(F.input_file_name()).distinct().count()
    assert files == 1
