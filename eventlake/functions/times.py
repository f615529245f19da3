"""Date and time arithmetic in UTC.

Spark's ``hour``, ``to_date`` and ``date_trunc`` depend on the session time zone. These expressions
use epoch seconds instead, so they return the same result in any session.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    dayofmonth,
    floor,
    lit,
    month,
    pmod,
    timestamp_seconds,
    trunc,
    unix_date,
    unix_seconds,
    when,
    year,
)
from pyspark.sql.types import TimestampType

MINUTE = 60
HOUR = 3_600
DAY = 86_400

# The only accepted event timestamp format: 2024-01-01T00:00:00Z.
_UTC_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\dZ\z"
)


def parse_utc(text: Column) -> Column:
    """Parse a ``YYYY-MM-DDTHH:MM:SSZ`` timestamp; return null for other formats or invalid dates."""
    return when(text.rlike(_UTC_TIMESTAMP_PATTERN), text.try_cast(TimestampType()))


def time_bucket_index(timestamp: Column | str, bucket_seconds: int) -> Column:
    """Return the index of the time bucket containing ``timestamp``, counted from the Unix epoch."""
    return floor(unix_seconds(timestamp) / bucket_seconds)


def time_bucket_start(timestamp: Column | str, bucket_seconds: int) -> Column:
    """Round ``timestamp`` down to the start of its time bucket."""
    return timestamp_seconds(
        time_bucket_index(timestamp, bucket_seconds) * bucket_seconds
    )


def hour_start(timestamp: Column | str) -> Column:
    """Truncate ``timestamp`` to the hour."""
    return time_bucket_start(timestamp, HOUR)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return date_from_unix_date(time_bucket_index(timestamp, DAY).cast("int"))


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before ``day``."""
    return trunc(day, "week")


def make_utc_timestamp(day: Column | str | date, hour: Column | int = 0) -> Column:
    """Build the timestamp for the start of ``hour`` on ``day`` in UTC."""
    epoch_days = unix_date(lit(day) if isinstance(day, date) else day)
    return timestamp_seconds(epoch_days.cast("bigint") * DAY + hour * HOUR)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return unix_seconds(end) - unix_seconds(start)


def date_parts(timestamp: Column | str) -> dict[str, Column]:
    """Extract ``year``, ``month`` and ``day`` from ``timestamp``."""
    day = utc_date(timestamp)
    return {"year": year(day), "month": month(day), "day": dayofmonth(day)}


def clock_parts(timestamp: Column | str) -> dict[str, Column]:
    """Extract ``hour``, ``minute`` and ``second`` from ``timestamp``."""
    return {
        "hour": pmod(time_bucket_index(timestamp, HOUR), lit(24)).cast("int"),
        "minute": pmod(time_bucket_index(timestamp, MINUTE), lit(60)).cast("int"),
        "second": pmod(unix_seconds(timestamp), lit(60)).cast("int"),
    }
