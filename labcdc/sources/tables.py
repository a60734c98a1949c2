"""Batch and streaming readers for the gateway's input tables.

Each table is one Parquet dataset named after the table inside a directory.
Schemas are fixed, never inferred, so a stream and a batch read of the same
data see the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from labcdc.schemas import LANDING_FILE_SCHEMA, MESSAGE_SCHEMA, ROUTE_SCHEMA

INGEST_LEDGER_DDL = "path string, modification_time timestamp, length bigint, ingested_at timestamp"
OBJECT_REQUEST_DDL = ("request_id bigint, action string, destination string, object_key string, "
                      "requested_at timestamp")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Broker deliveries: ``seq, received_at, subject, payload``."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(table_path(tables_dir, "messages"))


def subject_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(ROUTE_SCHEMA).parquet(table_path(tables_dir, "subject_routes"))


def landing_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed landing file versions: ``path, modification_time, length, content``."""
    return spark.read.schema(LANDING_FILE_SCHEMA).parquet(table_path(tables_dir, "landing_files"))


def ingest_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(INGEST_LEDGER_DDL).parquet(table_path(tables_dir, "ingest_ledger"))


def object_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(OBJECT_REQUEST_DDL).parquet(table_path(tables_dir, "object_requests"))
