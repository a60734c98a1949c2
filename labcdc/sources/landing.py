"""Landing folders read directly, as file versions.

``binaryFile`` yields one row per file with its path, modification time,
length and content, the same shape as a listing table, so every landing job
runs on a real folder as well.  Paths carry the filesystem's scheme (for
example ``file:/...`` or ``s3a://...``); give the landing root in the same
form.  Spark's file listing already skips names starting with ``_`` or ``.``.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _versions(df: DataFrame) -> DataFrame:
    return df.select("path", F.col("modificationTime").alias("modification_time"), "length", "content")


def folder_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Every file below ``folder`` as ``path, modification_time, length, content`` (batch)."""
    return _versions(spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder))


def folder_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New files below ``folder`` as a stream of file versions.

    A streaming file source reads each path once; a file overwritten in place
    is picked up by :func:`labcdc.streaming.catchup.ingest_folder`.
    """
    reader = spark.readStream.format("binaryFile").option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return _versions(reader.load(folder))


def file_system(path: str):
    """The file system of a path as Spark writes it, and the path within it."""
    from pyarrow import fs

    scheme, _, rest = path.rpartition("://") if "://" in path else path.partition(":") if path.startswith("file:") else ("", "", path)
    if scheme in ("", "file"):
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    host, _, inner = rest.partition("/")
    system, base = fs.FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}://{host}/")
    return system, f"{base.rstrip('/')}/{inner}"


def read_files(versions: DataFrame) -> DataFrame:
    """The listed versions with their ``content``; opens exactly these files, in as many tasks as there are partitions.

    A file that was replaced or removed since it was listed is left out: its
    new version is in the next listing.
    """
    def opened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                system, path = file_system(row["path"])
                now = system.get_file_info(path)
                listed = row["modification_time"].astimezone(timezone.utc)
                if now.is_file and now.size == row["length"] and datetime.fromtimestamp(now.mtime_ns // 10**6 / 1000, timezone.utc) == listed:
                    with system.open_input_stream(path) as file:
                        row["content"] = file.read()
                    yield pa.RecordBatch.from_pylist([row], schema=batch.schema.append(pa.field("content", pa.binary())))

    names = versions.select("path", "modification_time", "length")
    return names.mapInArrow(opened, "path string, modification_time timestamp, length long, content binary")
