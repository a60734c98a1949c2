"""Ingest clock columns.

Ingest time is kept at a fixed UTC-5 offset all year (no daylight saving) and
formatted to the second with the fraction dropped.  The jobs run with the
session time zone set to UTC (see :func:`labcdc.session.use_job_settings`), so the
shift is plain timestamp arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INGEST_OFFSET = "-05:00"
INGEST_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def shifted(ts: Column) -> Column:
    return ts - F.expr("INTERVAL 5 HOURS")


def ingest_time(ts: Column) -> Column:
    """Instant at fixed UTC-5 as 'yyyy-MM-dd HH:mm:ss' text."""
    return F.date_format(shifted(ts), INGEST_TIME_FORMAT)


def ingest_date(ts: Column) -> Column:
    """Calendar date of the instant at fixed UTC-5."""
    return F.to_date(shifted(ts))
