"""Date arithmetic on timezone-naive UTC timestamps, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def week_start(timestamp: Column | str) -> Column:
    """Return the date of the Monday on or before a timestamp."""
    return F.trunc(F.to_date(timestamp), "week")


def slot_start(timestamp: Column | str, minutes: int = 60) -> Column:
    """Round a timestamp down to a multiple of ``minutes`` within its hour."""
    minute = F.minute(timestamp)
    midnight = F.to_date(timestamp).cast("timestamp_ntz")
    return midnight + F.make_dt_interval(
        hours=F.hour(timestamp), mins=minute - minute % minutes
    )


def epoch_minutes(timestamp: str) -> Column:
    """Convert a timestamp, given as a SQL expression, to whole minutes since the Unix epoch."""
    return F.expr(f"({timestamp} - TIMESTAMP_NTZ '1970-01-01') DIV INTERVAL 1 MINUTE")
