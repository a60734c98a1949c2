"""Idempotent per-batch table writes for ``foreachBatch`` jobs, without deleting anything.

Every attempt at a micro-batch writes each of its outputs to a fresh folder
``<table>/batch_id=<n>/attempt=<id>/`` and, once all of them are complete,
publishes the marker file ``_batches/<n>.json``, which names the attempt.  The
first marker of a batch counts.  Readers open exactly the folders that markers
name, so the partial output of a failed attempt is never read, and no folder is
ever removed or overwritten.  Consumers that saved how far they have read ask
for the batches after that; the cost follows these, not the history.
"""

from __future__ import annotations

import json
import uuid
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MARKERS = "_batches"


def table_dir(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def new_attempt() -> str:
    """A fresh attempt id for one execution of one batch."""
    return "a" + uuid.uuid4().hex


def _located(spark: SparkSession, path: str) -> tuple[Any, Any]:
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()), where


def publish(spark: SparkSession, path: str, facts: dict) -> bool:
    """Write a small file that is either absent or whole; False if there already is one."""
    fs, target = _located(spark, path)
    if fs.exists(target):
        return False
    draft = _located(spark, f"{path}.{uuid.uuid4().hex}.tmp")[1]
    out = fs.create(draft)
    out.write(bytearray(json.dumps(facts).encode()))
    out.close()
    return fs.rename(draft, target)


def published(spark: SparkSession, path: str) -> dict | None:
    """The content of a file written by :func:`publish`, or None."""
    fs, where = _located(spark, path)
    if not fs.exists(where):
        return None
    stream = fs.open(where)
    try:
        return json.loads(spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def names(spark: SparkSession, folder: str) -> list[str]:
    """Names in a folder, in order; none if it does not exist."""
    fs, where = _located(spark, folder)
    return sorted(s.getPath().getName() for s in fs.listStatus(where)) if fs.exists(where) else []


def write_batch(df: DataFrame, root: str, name: str, batch_id: int, attempt: str,
                partition_by: list[str] | None = None) -> None:
    """Write this attempt's slice of table ``name`` into a folder of its own."""
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(f"{table_dir(root, name)}/batch_id={batch_id}/attempt={attempt}")


def mark_committed(spark: SparkSession, root: str, batch_id: int, attempt: str, **facts: Any) -> None:
    """Record that every output of this attempt is complete; written last.  ``facts`` about the batch are kept."""
    publish(spark, f"{table_dir(root, MARKERS)}/{batch_id}.json", {"attempt": attempt, **facts})


def committed(spark: SparkSession, root: str, after: int = -1, before: int | None = None) -> dict[int, dict]:
    """Facts of each committed batch after one batch id and before another."""
    folder = table_dir(root, MARKERS)
    if before is not None and before - after <= 100:
        ids = range(after + 1, before)
    else:
        ids = sorted(int(n.removesuffix(".json")) for n in names(spark, folder) if n.endswith(".json"))
        ids = [n for n in ids if n > after and (before is None or n < before)]
    found = {n: published(spark, f"{folder}/{n}.json") for n in ids}
    return {n: facts for n, facts in found.items() if facts}


def read_batches(spark: SparkSession, root: str, name: str, batches: dict[int, dict],
                 schema: T.StructType | str | None = None) -> DataFrame | None:
    """Rows that the given committed batches wrote to table ``name``, with their ``batch_id``; None without batches."""
    if not batches:
        return None
    path = table_dir(root, name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    folders = [f"{path}/batch_id={n}/attempt={facts['attempt']}" for n, facts in batches.items()]
    return reader.option("basePath", path).parquet(*folders).drop("attempt")


def read_committed(spark: SparkSession, root: str, name: str, schema: T.StructType | str | None = None,
                   before: int | None = None) -> DataFrame | None:
    """Rows of table ``name`` from all committed batches (with ``before``, of those below it), or None.

    Batches that :func:`compact` merged are read from its few files.
    """
    merged = _newest_merge(spark, root, name) if before is None and schema is None else None
    if merged is None:
        return read_batches(spark, root, name, committed(spark, root, before=before), schema)
    rows = spark.read.parquet(merged["folder"])
    later = read_batches(spark, root, name, committed(spark, root, after=merged["upto"]))
    return rows if later is None else rows.unionByName(later)


def _newest_merge(spark: SparkSession, root: str, name: str) -> dict | None:
    merges = [int(n.removesuffix(".json")) for n in names(spark, f"{root}/_merged/{name}") if n.endswith(".json")]
    return published(spark, f"{root}/_merged/{name}/{max(merges)}.json") if merges else None


def compact(spark: SparkSession, root: str, name: str, *by: str) -> None:
    """Merge the files of all batches committed so far into few, each with a range of the columns ``by``.

    Readers of the whole table use the merged files once they are complete.
    Readers that follow the table batch by batch still find each batch where it
    was, so they neither miss nor repeat a row, whenever they stopped.
    """
    upto = max(committed(spark, root), default=-1)
    merged = _newest_merge(spark, root, name)
    if upto < 0 or merged and merged["upto"] == upto:
        return
    rows = read_committed(spark, root, name)
    folder = f"{root}/merged-{name}-{upto}-{uuid.uuid4().hex[:12]}"
    (rows.repartitionByRange(*by) if by else rows.hint("rebalance")).write.parquet(folder)
    publish(spark, f"{root}/_merged/{name}/{upto}.json", {"upto": upto, "folder": folder})


def follow(spark: SparkSession, root: str, name: str, reader: str) -> None:
    """Append the rows committed to a table since the last call to the same table below ``reader``, each once."""
    new = committed(spark, root, max(committed(spark, reader), default=-1))
    if new:
        attempt = new_attempt()
        write_batch(read_batches(spark, root, name, new).drop("batch_id"), reader, name, max(new), attempt)
        mark_committed(spark, reader, max(new), attempt)


def batch_facts(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """``batch_id`` and the facts named in ``schema`` of every committed batch."""
    fields = T.StructType.fromDDL(schema)
    rows = [(n, *[facts.get(f) for f in fields.names]) for n, facts in committed(spark, root).items()]
    return spark.createDataFrame(rows, T.StructType([T.StructField("batch_id", T.LongType()), *fields]))
