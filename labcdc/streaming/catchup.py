"""Landing tables brought up to date from a listing of the folder, overwritten files included.

A listing names file versions; a ledger holds those already taken.  A run reads
the content of the others only, appends their raw and parsed rows, updates the
buckets of the latest-row tables that these change, and enters the versions in
the ledger last.  A run that stopped half-way is completed by the next.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labcdc.operators import landing as L
from labcdc.operators.latest import latest_per_key
from labcdc.sources.landing import folder_versions, read_files
from labcdc.streaming import landing as LS
from labcdc.streaming.keyed import KeyedTable
from labcdc.streaming.sinks import committed, mark_committed, new_attempt, read_batches, read_committed, write_batch

VERSION_KEY = ["path", "modification_time", "length"]
PARSED = {"requests": (L.bronze_requests, LS.BRONZE_REQUESTS_STORED, LS.REQUEST_KEYS, LS.REQUEST_ORDER),
          "samples": (L.bronze_samples, LS.BRONZE_SAMPLES_STORED, LS.SAMPLE_KEYS, LS.SAMPLE_ORDER)}


def silver(spark: SparkSession, root: str, kind: str, buckets: int = 64) -> KeyedTable:
    """The latest parsed row per key of ``kind`` (``requests`` or ``samples``)."""
    _, schema, keys, order = PARSED[kind]
    return KeyedTable(spark, f"{root}/silver_{kind}", schema, f"pmod(xxhash64({', '.join(keys)}), {buckets})",
                      lambda rows: latest_per_key(rows, keys, order))


def appended(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """``bronze_raw``, ``bronze_requests`` or ``bronze_samples`` of all runs, or None before the first."""
    return read_committed(spark, f"{root}/runs", name)


def ledger(spark: SparkSession, root: str) -> DataFrame | None:
    """The file versions taken so far, with the time they were entered."""
    return read_committed(spark, f"{root}/ledger", "versions")


def _complete(spark: SparkSession, root: str) -> None:
    """Carry appended rows on to the latest-row tables, then their versions to the ledger."""
    runs = committed(spark, f"{root}/runs")
    for kind, (_, schema, _, _) in PARSED.items():
        table = silver(spark, root, kind)
        new = {n: f for n, f in runs.items() if n > table.state()["position"]}
        if new:
            table.update(read_batches(spark, f"{root}/runs", f"bronze_{kind}", new, schema).drop("batch_id"), max(new))
    entered = max(committed(spark, f"{root}/ledger"), default=-1)
    for n, facts in runs.items():
        if n > entered:
            attempt = new_attempt()
            taken = read_batches(spark, f"{root}/runs", "taken", {n: facts}).drop("batch_id")
            write_batch(taken.withColumn("ingested_at", F.current_timestamp()), f"{root}/ledger", "versions", n, attempt)
            mark_committed(spark, f"{root}/ledger", n, attempt)


def catch_up(spark: SparkSession, listing: DataFrame, root: str, landing_root: str, content: Callable[[DataFrame], DataFrame],
             earlier: DataFrame | None = None) -> int:
    """Take every listed version that no ledger holds into the tables below ``root``; returns their number.

    ``listing`` has ``path``, ``modification_time`` and ``length``;
    ``content`` adds the content of the versions it is given.  ``earlier`` is a
    ledger of runs that wrote elsewhere.  Repeated rows change nothing.
    """
    _complete(spark, root)
    new = listing.select(*VERSION_KEY).distinct()
    for known in (ledger(spark, root), earlier):
        if known is not None:
            new = new.join(known.select(*VERSION_KEY), VERSION_KEY, "left_anti")
    new = new.persist()
    count = new.count()
    if count:
        run, attempt = max(committed(spark, f"{root}/runs"), default=-1) + 1, new_attempt()
        opened = content(new).persist()
        raw = LS.raw_rows(opened, landing_root)
        write_batch(raw, f"{root}/runs", "bronze_raw", run, attempt)
        stored = spark.read.parquet(f"{root}/runs/bronze_raw/batch_id={run}/attempt={attempt}")
        for kind, (parse, _, _, _) in PARSED.items():
            write_batch(parse(stored, keep_lineage=True), f"{root}/runs", f"bronze_{kind}", run, attempt)
        # What was listed but could not be read is left for the next run.
        write_batch(opened.select(*VERSION_KEY).distinct(), f"{root}/runs", "taken", run, attempt)
        mark_committed(spark, f"{root}/runs", run, attempt)
        opened.unpersist()
        _complete(spark, root)
    new.unpersist()
    return count


def catch_up_from_table(spark: SparkSession, files: DataFrame, root: str, landing_root: str, earlier: DataFrame | None = None) -> int:
    """:func:`catch_up` from a table that lists file versions with their content."""
    return catch_up(spark, files, root, landing_root, lambda new: files.join(new, VERSION_KEY, "left_semi"), earlier)


def ingest_folder(spark: SparkSession, folder: str, root: str) -> int:
    """:func:`catch_up` from a real folder, written as Spark lists it (``file:/...``, ``s3a://...``).

    The listing reads no content; then exactly the new and overwritten files are opened.
    """
    return catch_up(spark, folder_versions(spark, folder), root, folder, read_files)
