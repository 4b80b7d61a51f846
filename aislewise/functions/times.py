"""Arithmetic on `timestamp_ntz` columns that is independent of the session time zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rows for a hot key are sorted in time slices of this length. Two months span about 9,000 slices:
# enough parallelism for a large cluster, yet few enough to sort in a single task.
SLICE_MINUTES = 10


def to_calendar_date(time: str) -> Column:
    """Cast a timestamp column to a date."""
    return F.col(time).cast("date")


def time_slice(time: str) -> Column:
    """Return the index of a timestamp's time slice, counted from the Unix epoch."""
    epoch_hours = F.unix_date(to_calendar_date(time)).cast("long") * 24 + F.hour(time)
    return F.floor((epoch_hours * 60 + F.minute(time)) / SLICE_MINUTES)


def hour_start(time: str) -> Column:
    """Truncate a timestamp to the hour. `date_trunc` would apply the session time zone."""
    return to_calendar_date(time).cast("timestamp_ntz") + F.make_dt_interval(
        F.lit(0), F.hour(time)
    )


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a `timestamp_ntz` literal. `F.lit` alone would apply the system time zone."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")
