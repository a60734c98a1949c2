"""Quarantine, audit, notification outbox and monitoring totals.

All are projections or small aggregates of the decoded messages (one row per
message), so they add no work on payloads beyond the decode they share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labcdc.operators.decode import NEW_REQUEST, UPDATE_REQUEST, UPDATE_SAMPLE
from labcdc.operators.entities import records_written
from labcdc.schemas import CLINICAL_ROUTES

# Notification templates: a heading, then a newline, a tab and the label of the
# identifiers that follow.  The wording matches the notices users already receive.
NEW_REQUEST_NOTICE = "New IGO request written to Databricks S3 bucket:\n\tRequest Id: "
UPDATED_REQUEST_NOTICE = "Updated IGO request written to Databricks S3 bucket:\n\tRequest Id: "
UPDATED_SAMPLE_NOTICE = "Updated IGO sample written to Databricks S3 bucket:\n\tSample Name: "
CLINICAL_NOTICE = "TEMPO samples written to Databricks S3 bucket:\n\tTEMPO Sample Names: "

NAME_SEPARATOR = ", "


def _size_or_zero(arr: Column) -> Column:
    return F.when(arr.isNotNull(), F.size(arr)).otherwise(F.lit(0))


def clinical_names(samples: Column) -> Column:
    """The batch's cmoSampleName values in order, joined with ', '; empty and repeated names kept."""
    return F.array_join(F.transform(samples, lambda s: s.getField("cmoSampleName")), NAME_SEPARATOR)


def stored_entity_id(route: Column) -> Column:
    return (F.when(route.isin(NEW_REQUEST, UPDATE_REQUEST), F.col("request_record.igoRequestId"))
            .when(route == UPDATE_SAMPLE, F.col("sample_record.primaryId")))


def samples_written(route: Column) -> Column:
    """Samples or clinical records a new request or batch writes; null for other routes."""
    return (F.when(route == NEW_REQUEST, _size_or_zero(F.col("request_record.samples")))
            .when(route.isin(*CLINICAL_ROUTES), _size_or_zero(F.col("clinical_samples"))))


def quarantine(decoded: DataFrame) -> DataFrame:
    """Dead-letter rows: ``seq, received_at, subject, reason, payload``."""
    return (decoded.where(F.col("status") == "quarantined")
            .select("seq", F.col("first_received_at").alias("received_at"), "subject", "reason", "payload"))


def audit(decoded: DataFrame, extra: tuple = ()) -> DataFrame:
    """One row per message: route, outcome, stored entity ID, samples written, clinical names.

    ``extra`` columns of ``decoded`` are appended.
    """
    route = F.col("route")
    ok = F.col("status") == "ok"
    return decoded.select(
        "seq",
        F.col("first_received_at").alias("received_at"),
        route,
        "status",
        F.when(ok, stored_entity_id(route)).alias("entity_id"),
        F.when(ok, samples_written(route)).cast("int").alias("samples_written"),
        F.when(ok & route.isin(*CLINICAL_ROUTES), clinical_names(F.col("clinical_samples"))).alias("sample_names"),
        *extra,
    )


def notice_text(route: Column) -> Column:
    return (F.when(route == NEW_REQUEST, F.concat(F.lit(NEW_REQUEST_NOTICE), F.col("request_record.igoRequestId")))
            .when(route == UPDATE_REQUEST,
                  F.concat(F.lit(UPDATED_REQUEST_NOTICE), F.col("request_record.igoRequestId")))
            .when(route == UPDATE_SAMPLE, F.concat(F.lit(UPDATED_SAMPLE_NOTICE), F.col("sample_record.primaryId")))
            .when(route.isin(*CLINICAL_ROUTES),
                  F.concat(F.lit(CLINICAL_NOTICE), clinical_names(F.col("clinical_samples")))))


def outbox(decoded: DataFrame) -> DataFrame:
    """One notice per fully written message: ``seq, route, text, body``; body is ``{"text": ...}``."""
    text = notice_text(F.col("route"))
    return (decoded.where(F.col("status") == "ok")
            .select("seq", "route", text.alias("text"),
                    F.to_json(F.struct(text.alias("text"))).alias("body")))


def outcome_totals(decoded: DataFrame) -> DataFrame:
    """Messages, deliveries and object writes per ``(route, status, reason)``."""
    route = F.col("route")
    written = F.when(F.col("status") == "ok", records_written(route)).otherwise(F.lit(0))
    return decoded.groupBy("route", "status", "reason").agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum("deliveries").alias("deliveries"),
        F.sum(written).cast("bigint").alias("records_written"),
    )


def hourly_outcomes(decoded: DataFrame) -> DataFrame:
    """Messages per UTC hour of first delivery, route and status."""
    return (decoded.groupBy(F.date_trunc("hour", F.col("first_received_at")).alias("hour"), "route", "status")
            .agg(F.count(F.lit(1)).alias("messages")))
