"""Timestamp parsing, shifting and display."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, functions as F

from heatwatch.functions._col import col_of

# ISO local time as staged: date, 'T' or one space, time, optional 1-6 digit fraction.
ISO_LOCAL_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"

# Display format of the last-sync time, such as "01 Apr 2024 · 11:03".
SYNC_FORMAT = "dd MMM yyyy · HH:mm"
NO_DATA_LABEL = "No data yet"

_EPOCH_NTZ = _dt.datetime(1970, 1, 1)


def parse_local_timestamp(c) -> Column:
    """ISO local-time text to TIMESTAMP_NTZ; text of any other form gives null."""
    text = col_of(c)
    return F.when(text.rlike(ISO_LOCAL_PATTERN), text.try_cast("timestamp_ntz"))



def local_timestamp(c, offset_hours: int = 7) -> Column:
    """Zone-less UTC time shifted to local time by a fixed offset in hours."""
    return col_of(c) + F.make_dt_interval(hours=F.lit(offset_hours))


def ntz_epoch_micros(c) -> Column:
    """Microseconds since the epoch of a zone-less UTC time, without the session zone."""
    epoch = F.lit(_EPOCH_NTZ.isoformat()).cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", epoch, col_of(c))


def local_hour(c) -> Column:
    """Whole hours from 1970 to the hour that a zone-less time lies in."""
    return F.floor(ntz_epoch_micros(c) / 3_600_000_000)


def local_hour_start(c) -> Column:
    """The zone-less time at which an hour numbered by ``local_hour`` begins."""
    return F.lit(_EPOCH_NTZ.isoformat()).cast("timestamp_ntz") + F.make_dt_interval(hours=col_of(c).cast("int"))


def format_last_sync(c) -> Column:
    """``01 Apr 2024 · 11:03``; null gives ``No data yet``."""
    return F.coalesce(F.date_format(col_of(c), SYNC_FORMAT), F.lit(NO_DATA_LABEL))
