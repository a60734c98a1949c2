"""Landing tables follow the folder: new and overwritten files are taken once, and only they are read."""

from __future__ import annotations

import os

import pytest

from labcdc.operators import landing as L
from labcdc.plans import queries as Q
from labcdc.sources import landing as source
from labcdc.sources import tables
from labcdc.streaming import catchup as C


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_tables_after_an_earlier_run(spark, data_dir, scratch, size):
    d = f"{data_dir}/{size}"
    files, ledger = tables.landing_files(spark, d), tables.ingest_ledger(spark, d)
    old = files.join(ledger.select(*C.VERSION_KEY), C.VERSION_KEY, "left_semi")
    assert C.catch_up_from_table(spark, old, scratch, Q.LANDING_ROOT) > 0
    before = C.silver(spark, scratch, "samples").read().select(*L.BRONZE_SAMPLE_COLUMNS).collect()
    taken = C.catch_up_from_table(spark, files, scratch, Q.LANDING_ROOT)
    unseen = Q.landing_overwrite_rescan(spark, d).select(*C.VERSION_KEY).distinct()
    assert taken == unseen.count()
    samples = C.silver(spark, scratch, "samples").read().select(*L.BRONZE_SAMPLE_COLUMNS)
    _same(samples, Q.silver_samples(spark, d))
    _same(C.silver(spark, scratch, "requests").read().select(*L.BRONZE_REQUEST_COLUMNS), Q.silver_requests(spark, d))
    _same(C.appended(spark, scratch, "bronze_raw").select(*L.BRONZE_RAW_COLUMNS), Q.bronze_raw(spark, d))
    _same(C.appended(spark, scratch, "bronze_samples").select(*L.BRONZE_SAMPLE_COLUMNS), Q.bronze_samples(spark, d))
    # The reported changes, applied to the earlier rows, give the same table.
    changes = Q.silver_catch_up(spark, d).drop("change")
    keys = ["IGO_REQUEST_ID", "IGO_PRIMARY_ID"]
    earlier = spark.createDataFrame(before, samples.schema)
    kept = earlier.join(changes, [earlier[k].eqNullSafe(changes[k]) for k in keys], "left_anti")
    _same(kept.unionByName(changes), samples)
    # A second run finds nothing and changes nothing.
    state = C.silver(spark, scratch, "samples").state()
    assert C.catch_up_from_table(spark, files, scratch, Q.LANDING_ROOT) == 0
    assert C.silver(spark, scratch, "samples").state() == state


def test_a_run_that_stopped_half_way_is_completed(spark, data_dir, scratch, monkeypatch):
    d = f"{data_dir}/sf0.001"
    files = tables.landing_files(spark, d)

    def stop(*args, **kwargs):
        raise InterruptedError

    # The data is appended, then the job stops before the latest-row tables and the ledger.
    monkeypatch.setattr(C.KeyedTable, "update", stop)
    with pytest.raises(InterruptedError):
        C.catch_up_from_table(spark, files, scratch, Q.LANDING_ROOT)
    assert C.ledger(spark, scratch) is None
    monkeypatch.undo()
    assert C.catch_up_from_table(spark, files, scratch, Q.LANDING_ROOT) == 0
    _same(C.silver(spark, scratch, "samples").read().select(*L.BRONZE_SAMPLE_COLUMNS), Q.silver_samples(spark, d))
    _same(C.appended(spark, scratch, "bronze_raw").select(*L.BRONZE_RAW_COLUMNS), Q.bronze_raw(spark, d))


def test_only_new_files_of_a_folder_are_read(spark, scratch, monkeypatch):
    folder, root = f"{scratch}/landing", f"{scratch}/tables"
    os.makedirs(f"{folder}/igo")

    def put(name: str, cmo_name: str, time: int) -> None:
        # A sample made up for this test.
        with open(f"{folder}/igo/{name}_sample.json", "w") as f:
            f.write(f'{{"primaryId":"{name}","cmoSampleName":"{cmo_name}","additionalProperties":{{"igoRequestId":"R"}}}}')
        os.utime(f.name, (time, time))

    def silver() -> dict:
        return {r.IGO_PRIMARY_ID: r.CMO_SAMPLE_NAME for r in C.silver(spark, root, "samples").read().collect()}

    put("a", "old", 1_700_000_000)
    put("b c", "kept", 1_700_000_100)
    assert C.ingest_folder(spark, f"file:{folder}", root) == 2
    assert silver() == {"a": "old", "b c": "kept"}
    put("a", "new", 1_700_090_000)
    put("d", "late", 1_600_000_000)  # new, but older than all others
    os.chmod(f"{folder}/igo/b c_sample.json", 0)
    read = []
    monkeypatch.setattr(C, "read_files", lambda new: read.extend(new.collect()) or source.read_files(new))
    assert C.ingest_folder(spark, f"file:{folder}", root) == 2
    assert sorted(os.path.basename(r["path"]) for r in read) == ["a_sample.json", "d_sample.json"]
    assert C.ingest_folder(spark, f"file:{folder}", root) == 0
    assert silver() == {"a": "new", "b c": "kept", "d": "late"}
    assert C.appended(spark, root, "bronze_samples").count() == C.ledger(spark, root).count() == 4
