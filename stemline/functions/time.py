"""UTC calendar units of timestamps, independent of the session time zone.

``to_date`` and ``date_trunc`` follow ``spark.sql.session.timeZone``; these
work on the instant itself (microseconds since the epoch), so a UTC day or
hour is the same whatever zone the session runs in.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY_US = 86_400_000_000
_HOUR_US = 3_600_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day(c: Column | str) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(c)) / F.lit(_DAY_US)).cast("int"))


def utc_hour(c: Column | str) -> Column:
    """The start of the UTC hour holding a timestamp."""
    return F.timestamp_micros(F.floor(F.unix_micros(_col(c)) / F.lit(_HOUR_US)) * F.lit(_HOUR_US))
