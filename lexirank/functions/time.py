"""Time helpers that do not depend on the session time zone.

Timestamps are instants; days and hours are taken in UTC from the epoch
offset, so results are the same whatever ``spark.sql.session.timeZone`` is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def unix_date_utc(ts: Column) -> Column:
    """Days since 1970-01-01 of the UTC calendar day of ``ts``."""
    return F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int")


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(unix_date_utc(ts))


def hour_utc(ts: Column) -> Column:
    """The timestamp truncated to its UTC hour."""
    return F.timestamp_micros(
        F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_HOUR)) * F.lit(_MICROS_PER_HOUR)
    )
