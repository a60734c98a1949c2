"""Named streaming jobs over a folder of input tables.

Each function runs its Structured Streaming job to completion
(``availableNow``) with checkpoints in a fresh folder below the session's
shared checkpoint folder, then returns the resulting table as a batch
DataFrame.  The input tables are read as streams with fixed schemas.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labcdc.operators.messages import subject_filter
from labcdc.plans.queries import LANDING_ROOT, bronze_raw
from labcdc.schemas import LANDING_FILE_SCHEMA, MESSAGE_SCHEMA
from labcdc.session import new_run_dir, use_job_settings
from labcdc.sources import tables
from labcdc.streaming import gateway as GS
from labcdc.streaming import landing as LS
from labcdc.streaming import sinks

# Broker subject filter of the request consumer: every subject under 'request'.
REQUEST_SUBJECTS = "request.>"


def stream_path(tables_dir: str, name: str) -> str:
    """Source path of a table read as a stream.

    A table stored as a single Parquet file is matched through a glob that
    names exactly that file, since a streaming file source monitors folders.
    """
    return f"{tables_dir.rstrip('/')}/{name}.parque[t]"


def message_stream(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(tables_dir, "messages"))


def landing_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.readStream.schema(LANDING_FILE_SCHEMA).parquet(stream_path(tables_dir, "landing_files"))


def message_stream_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries whose subject matches the request filter, consumed as a checkpointed stream."""
    use_job_settings(spark)
    run = new_run_dir(spark, "message-stream")
    q = (message_stream(spark, tables_dir).where(subject_filter(F.col("subject"), REQUEST_SUBJECTS))
         .writeStream.format("parquet").option("checkpointLocation", f"{run}/_checkpoint")
         .trigger(availableNow=True).start(f"{run}/deliveries"))
    q.awaitTermination()
    return spark.read.schema(MESSAGE_SCHEMA).parquet(f"{run}/deliveries")


def run_gateway(spark: SparkSession, tables_dir: str, root: str, restarts: int = 1) -> None:
    """Run the gateway stream to completion, then restart it ``restarts`` times from its checkpoint."""
    routes = tables.subject_routes(spark, tables_dir)
    for _ in range(1 + restarts):
        GS.start(message_stream(spark, tables_dir), routes, root, f"{root}/_checkpoint").awaitTermination()


def commit_after_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Object writes of the restartable gateway stream (run, stopped, restarted)."""
    use_job_settings(spark)
    root = new_run_dir(spark, "gateway")
    run_gateway(spark, tables_dir, root)
    return GS.object_log(spark, root).select("seq", "pos", "destination", "object_key", "body")


def landing_to_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landing flow as streams: raw, parsed and latest-state tables; returns silver_samples."""
    use_job_settings(spark)
    layout = LS.LandingLayout(new_run_dir(spark, "landing"))
    LS.run_all(spark, landing_stream(spark, tables_dir), layout, LANDING_ROOT)
    for name in ("silver_requests", "silver_samples"):
        LS.write_silver_table(spark, layout, name)
    return LS.silver_table(spark, layout, "silver_samples").select(*LS.L.BRONZE_SAMPLE_COLUMNS)


def table_stream_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw table read by two independent incremental consumers; rows each consumer took, by ingest date."""
    use_job_settings(spark)
    layout = LS.LandingLayout(new_run_dir(spark, "raw-consumers"))
    LS.start_raw(landing_stream(spark, tables_dir), layout, LANDING_ROOT).awaitTermination()
    for q in (LS.start_bronze_requests(spark, layout), LS.start_bronze_samples(spark, layout)):
        q.awaitTermination()
    date = F.to_date(F.col("INGEST_TIME"))
    req = spark.read.parquet(layout.path("bronze_requests")).select(F.lit("requests").alias("consumer"),
                                                                     date.alias("ingest_date"))
    smp = spark.read.parquet(layout.path("bronze_samples")).select(F.lit("samples").alias("consumer"),
                                                                    date.alias("ingest_date"))
    return req.unionByName(smp).groupBy("consumer", "ingest_date").agg(F.count(F.lit(1)).alias("rows"))


def compact_raw_table(spark: SparkSession, tables_dir: str, batches: int = 8) -> DataFrame:
    """Files and rows per date of the raw table, appended in small batches and compacted, and what a reader of it got.

    The reader takes new rows after some of the batches, before and after compactions.
    """
    run = new_run_dir(spark, "raw-compaction")
    root, reader, name = f"{run}/table", f"{run}/reader", "bronze_raw"
    rows = bronze_raw(spark, tables_dir)
    part = F.pmod(F.xxhash64("fullFilePath", "file_modification_time", "value"), F.lit(batches))
    for k in range(batches):
        attempt = sinks.new_attempt()
        sinks.write_batch(rows.where(part == k), root, name, k, attempt)
        sinks.mark_committed(spark, root, k, attempt)
        if k % 3 == 1:
            sinks.compact(spark, root, name, "ingestDate")
        if k % 2:
            sinks.follow(spark, root, name, reader)
    sinks.compact(spark, root, name, "ingestDate")
    sinks.follow(spark, root, name, reader)

    def per_date(table: DataFrame, rows: str, files: str) -> DataFrame:
        return table.select(F.col("ingestDate").alias("ingest_date"), F.input_file_name().alias("file")).groupBy("ingest_date").agg(
            F.count(F.lit(1)).alias(rows), F.count_distinct("file").alias(files))

    appended = per_date(sinks.read_batches(spark, root, name, sinks.committed(spark, root)), "appended", "files_before")
    final = per_date(sinks.read_committed(spark, root, name), "row_count", "files_after")
    read = per_date(sinks.read_committed(spark, reader, name), "rows_read", "reader_files")
    return final.join(appended, "ingest_date", "left").join(read, "ingest_date", "left").select(
        "ingest_date", "row_count", F.coalesce("rows_read", F.lit(0)).alias("rows_read"), "files_before", "files_after")
