"""Arithmetic on timezone-naive (``timestamp_ntz``) timestamps.

``date_trunc``, ``timestamp_diff`` and ``unix_timestamp`` all convert through the session time zone,
which shifts wall-clock times that fall in a daylight-saving gap. Interval arithmetic avoids this.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    floor,
    hour,
    lit,
    make_dt_interval,
    regexp_extract,
    when,
)

from hazeline.config import LOCAL_UTC_OFFSET

_EPOCH = datetime(1970, 1, 1)
_SECOND = timedelta(seconds=1)
# Range of epoch seconds that stays within years 1 to 9999 at any UTC offset.
_EPOCH_SECONDS_RANGE = (
    (datetime(1, 1, 2) - _EPOCH) // _SECOND,
    (datetime(9999, 12, 31) - _EPOCH) // _SECOND,
)

# ISO 8601 extended format. Groups: wall-clock time, offset sign, offset hours, offset minutes.
_ISO_8601 = (
    r"\A(\d{4}-\d\d-\d\dT\d\d:\d\d(?::\d\d(?:\.\d+)?)?)"
    r"(?:Z|([+-])([01]\d|2[0-3])(?::?([0-5]\d))?)?\z"
)


def time_literal(ts: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal; ``F.lit`` interprets naive datetimes in the system zone."""
    return lit(ts.isoformat()).cast("timestamp_ntz")


def day_of(col_name: str) -> Column:
    """Cast the named timestamp column to a date."""
    return col(col_name).cast("date")


def hour_start(ts: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return ts.cast("date").cast("timestamp_ntz") + make_dt_interval(hours=hour(ts))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end``, rounded toward negative infinity."""
    elapsed = end - start
    truncated = elapsed.cast("long")
    return truncated - (elapsed < truncated.cast("interval second")).cast("long")


def periods_between(start: Column, end: Column, period: timedelta) -> Column:
    """Count the periods (minimum one second each) from ``start`` to ``end``, rounded down."""
    return floor(seconds_between(start, end) / max(period // _SECOND, 1))


def minutes_between(start: Column, end: Column) -> Column:
    """Return the minutes from ``start`` to ``end``, rounded down."""
    return periods_between(start, end, timedelta(minutes=1))


def time_bucket(ts: Column, bucket_width: timedelta) -> Column:
    """Return the index of the epoch-aligned time bucket containing ``ts``."""
    return periods_between(time_literal(_EPOCH), ts, bucket_width)


def to_local(utc_ts: Column, utc_offset: timedelta = LOCAL_UTC_OFFSET) -> Column:
    """Convert a UTC timestamp to local wall-clock time."""
    return utc_ts + lit(utc_offset)


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC timestamp, or null if outside the supported range."""
    in_range = seconds.between(*_EPOCH_SECONDS_RANGE)
    return when(in_range, time_literal(_EPOCH) + seconds.cast("interval second"))


def iso_wall_clock(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, ignoring its offset. Invalid input returns null."""
    return regexp_extract(text, _ISO_8601, 1).try_cast("timestamp_ntz")


def iso_utc(text: Column) -> Column:
    """Parse an ISO 8601 timestamp to UTC, or null if invalid. A missing offset means UTC."""
    sign, hours, minutes = (
        regexp_extract(text, _ISO_8601, group) for group in (2, 3, 4)
    )
    hours, minutes = (
        concat(sign, lit("0"), part).cast("int") for part in (hours, minutes)
    )
    offset = when(text.endswith("Z"), lit(timedelta(0))).otherwise(
        make_dt_interval(hours=hours, mins=minutes)
    )
    return iso_wall_clock(text) - offset
