"""Landing files to silver tables as a chain of streaming queries.

``raw``       landing file versions (a stream of ``path, modification_time,
              length, content`` rows: a listing feed, or the ``binaryFile``
              source renamed) → ``bronze_raw``: Parquet file sink, partitioned
              by ``ingestDate``, exactly once through the sink's own log.
              A version already ingested is dropped by streaming
              deduplication on ``(path, modification_time, content hash)``.
``requests``  ``bronze_raw`` read incrementally → ``bronze_requests``.
``samples``   ``bronze_raw`` read incrementally → ``bronze_samples``; its own
              checkpoint, so the two consumers progress independently.
``silver_*``  each bronze table read incrementally; every micro-batch writes
              its latest row per key as a change slice, and the silver table
              is the latest row per key over all slices: a type 1 upsert whose
              result does not depend on how the input was split.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from labcdc.operators import landing as L
from labcdc.operators.latest import latest_per_key
from labcdc.streaming.sinks import mark_committed, new_attempt, read_committed, write_batch

_S = T.StringType()
BRONZE_RAW_STORED = T.StructType([
    T.StructField("fullFilePath", _S),
    T.StructField("datasource", _S),
    T.StructField("inputFileName", _S),
    T.StructField("ingestTime", _S),
    T.StructField("value", _S),
    T.StructField("file_size", T.LongType()),
    T.StructField("file_modification_time", T.TimestampType()),
    T.StructField("fileMetadata", T.StructType([
        T.StructField("file_path", _S),
        T.StructField("file_name", _S),
        T.StructField("file_size", T.LongType()),
        T.StructField("file_block_start", T.LongType()),
        T.StructField("file_block_length", T.LongType()),
        T.StructField("file_modification_time", T.TimestampType()),
    ])),
    T.StructField("content_sha256", _S),
    T.StructField("ingestDate", T.DateType()),
])

_LINEAGE = [T.StructField("FILE_MODIFICATION_TIME", T.TimestampType()), T.StructField("FILE_PATH", _S)]
BRONZE_REQUESTS_STORED = T.StructType([T.StructField(c, _S) for c in L.BRONZE_REQUEST_COLUMNS] + _LINEAGE)
BRONZE_SAMPLES_STORED = T.StructType([T.StructField(c, _S) for c in L.BRONZE_SAMPLE_COLUMNS] + _LINEAGE)

REQUEST_KEYS = ["IGO_REQUEST_ID"]
SAMPLE_KEYS = ["IGO_REQUEST_ID", "IGO_PRIMARY_ID"]
REQUEST_ORDER = ["INGEST_TIME", "FILE_MODIFICATION_TIME", "FILE_PATH", "REQUEST_JSON"]
SAMPLE_ORDER = ["INGEST_TIME", "FILE_MODIFICATION_TIME", "FILE_PATH", "SAMPLE_JSON"]


@dataclass
class LandingLayout:
    """Folders of the landing flow's tables and checkpoints below one root."""
    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def checkpoint(self, name: str) -> str:
        return self.path(f"_checkpoints/{name}")


def raw_rows(versions: DataFrame, landing_root: str) -> DataFrame:
    """File versions → bronze_raw rows, each distinct version once (streaming or batch input)."""
    visible = versions.where(
        L.under_root(F.col("path"), landing_root)
        & ~L.is_hidden(L.file_name(F.col("path"))) & (F.length(F.col("content")) > 0))
    hashed = visible.withColumn("content_sha256", F.sha2(F.col("content"), 256))
    deduped = hashed.dropDuplicates(["path", "modification_time", "content_sha256"])
    return L.bronze_raw(deduped, landing_root, extra=(F.col("content_sha256"),))


def _file_sink(df: DataFrame, path: str, checkpoint: str, available_now: bool,
               partition_by: list[str] | None = None) -> StreamingQuery:
    w = df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    if partition_by:
        w = w.partitionBy(*partition_by)
    if available_now:
        w = w.trigger(availableNow=True)
    return w.start(path)


def start_raw(versions: DataFrame, layout: LandingLayout, landing_root: str,
              available_now: bool = True) -> StreamingQuery:
    """Stream landing versions into ``bronze_raw`` (append, partitioned by ``ingestDate``).

    Rows are range-partitioned by ``(ingestDate, fullFilePath)`` first, so
    each task writes a contiguous run of dates: a batch spanning many days
    (a backfill) makes about one file per date instead of one per date and
    task, and a heavy date is still split across tasks by path.
    """
    raw = raw_rows(versions, landing_root).repartitionByRange("ingestDate", "fullFilePath")
    return _file_sink(raw, layout.path("bronze_raw"), layout.checkpoint("bronze_raw"), available_now, ["ingestDate"])


def read_raw_stream(spark: SparkSession, layout: LandingLayout) -> DataFrame:
    """``bronze_raw`` as a stream; only files its sink committed are read."""
    return spark.readStream.schema(BRONZE_RAW_STORED).parquet(layout.path("bronze_raw"))


def start_bronze_requests(spark: SparkSession, layout: LandingLayout, available_now: bool = True) -> StreamingQuery:
    """Consumer 1 of ``bronze_raw``: request files → ``bronze_requests``."""
    return _file_sink(L.bronze_requests(read_raw_stream(spark, layout), keep_lineage=True),
                      layout.path("bronze_requests"), layout.checkpoint("bronze_requests"), available_now)


def start_bronze_samples(spark: SparkSession, layout: LandingLayout, available_now: bool = True) -> StreamingQuery:
    """Consumer 2 of ``bronze_raw``: sample files → ``bronze_samples``."""
    return _file_sink(L.bronze_samples(read_raw_stream(spark, layout), keep_lineage=True),
                      layout.path("bronze_samples"), layout.checkpoint("bronze_samples"), available_now)


class _Upsert:
    """``foreachBatch`` handler: write this batch's latest row per key as a change slice."""

    def __init__(self, root: str, name: str, keys: list[str], order: list[str]):
        self.root, self.name, self.keys, self.order = root, name, keys, order

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        attempt = new_attempt()
        write_batch(latest_per_key(batch, self.keys, self.order), self.root, self.name, batch_id, attempt)
        mark_committed(batch.sparkSession, self.root, batch_id, attempt)


def _start_silver(spark: SparkSession, layout: LandingLayout, source: str, schema: T.StructType,
                  name: str, keys: list[str], order: list[str], available_now: bool) -> StreamingQuery:
    stream = spark.readStream.schema(schema).parquet(layout.path(source))
    w = (stream.writeStream.foreachBatch(_Upsert(layout.path(name), "changes", keys, order))
         .option("checkpointLocation", layout.checkpoint(name)))
    if available_now:
        w = w.trigger(availableNow=True)
    return w.start()


def start_silver_requests(spark: SparkSession, layout: LandingLayout, available_now: bool = True) -> StreamingQuery:
    return _start_silver(spark, layout, "bronze_requests", BRONZE_REQUESTS_STORED, "silver_requests",
                         REQUEST_KEYS, REQUEST_ORDER, available_now)


def start_silver_samples(spark: SparkSession, layout: LandingLayout, available_now: bool = True) -> StreamingQuery:
    return _start_silver(spark, layout, "bronze_samples", BRONZE_SAMPLES_STORED, "silver_samples",
                         SAMPLE_KEYS, SAMPLE_ORDER, available_now)


def _keys(name: str) -> tuple[list[str], list[str]]:
    return (REQUEST_KEYS, REQUEST_ORDER) if name == "silver_requests" else (SAMPLE_KEYS, SAMPLE_ORDER)


def silver_table(spark: SparkSession, layout: LandingLayout, name: str) -> DataFrame | None:
    """The keyed table: its newest written snapshot merged with the change slices after it."""
    changes = read_committed(spark, layout.path(name), "changes")
    if changes is None:
        return None
    keys, order = _keys(name)
    snaps = read_committed(spark, layout.path(f"{name}/_snapshots"), "data")
    if snaps is not None:
        upto = snaps.agg(F.max("batch_id")).collect()[0][0]
        base = snaps.where(F.col("batch_id") == upto).drop("batch_id")
        changes = changes.where(F.col("batch_id") > upto)
        return latest_per_key(base.unionByName(changes.drop("batch_id")), keys, order)
    return latest_per_key(changes.drop("batch_id"), keys, order)


def write_silver_table(spark: SparkSession, layout: LandingLayout, name: str) -> int | None:
    """Write the keyed table as a snapshot covering every committed micro-batch so far.

    Written to a fresh folder and marked once complete; later reads start from
    it.  Returns the last batch id it covers.
    """
    changes = read_committed(spark, layout.path(name), "changes")
    if changes is None:
        return None
    upto = int(changes.agg(F.max("batch_id")).collect()[0][0])
    snap_root, attempt = layout.path(f"{name}/_snapshots"), new_attempt()
    write_batch(silver_table(spark, layout, name), snap_root, "data", upto, attempt)
    mark_committed(spark, snap_root, upto, attempt)
    return upto


def run_all(spark: SparkSession, versions: DataFrame, layout: LandingLayout, landing_root: str) -> None:
    """Run every stage once to completion (``availableNow``), in dependency order."""
    start_raw(versions, layout, landing_root).awaitTermination()
    for q in (start_bronze_requests(spark, layout), start_bronze_samples(spark, layout)):
        q.awaitTermination()
    for q in (start_silver_requests(spark, layout), start_silver_samples(spark, layout)):
        q.awaitTermination()
