"""UTC calendar buckets of epoch-second columns.

The day is computed from the integer seconds (``floor(seconds / 86400)`` days after
1970-01-01), so buckets are UTC whatever the session time zone is. NULL stays NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_day(epoch_seconds: Column) -> Column:
    """UTC calendar date of an epoch-seconds column, as a DATE."""
    days = F.floor(epoch_seconds / F.lit(86400)).cast("int")
    return F.date_from_unix_date(days)


def utc_month(epoch_seconds: Column) -> Column:
    """'yyyy-MM' text of the UTC month of an epoch-seconds column."""
    return F.date_format(utc_day(epoch_seconds), "yyyy-MM")
