"""Date and timestamp helpers.

Every timestamp in the library is a ``timestamp_ntz`` interpreted as UTC. Nothing here depends on
the session time zone, so a job gives the same result wherever it runs.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    dayofweek,
    expr,
    extract,
    floor,
    lit,
    make_dt_interval,
    month,
    unix_micros,
)

EPOCH = datetime(1970, 1, 1)


def naive_utc(moment: datetime) -> datetime:
    """Convert ``moment`` to a naive UTC datetime. Naive inputs are assumed to be in UTC already."""
    return moment.astimezone(UTC).replace(tzinfo=None) if moment.tzinfo else moment


def utc_now() -> datetime:
    return naive_utc(datetime.now(UTC))


def at(moment: datetime) -> Column:
    """Return ``moment`` as a ``timestamp_ntz`` literal."""
    return lit(naive_utc(moment).isoformat(" ")).cast("timestamp_ntz")


def days_before(moment: datetime, days: int) -> Column:
    """Return a timestamp literal ``days`` 24-hour periods before ``moment``."""
    return at(naive_utc(moment) - timedelta(days=days))


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a ``timestamp``, such as a file or broker timestamp, to the equivalent UTC ``timestamp_ntz``."""
    return at(EPOCH) + unix_micros(timestamp) * expr("INTERVAL 1 MICROSECOND")


def epoch_seconds(time: Column) -> Column:
    """Return seconds since the Unix epoch as an exact decimal with microsecond precision."""
    return (time - at(EPOCH)).cast("decimal(18,6)")


def from_epoch(seconds: Column, whole_seconds: bool = False) -> Column:
    """Convert epoch seconds to a timestamp with microsecond precision, or floored if ``whole_seconds`` is set."""
    zero = lit(0)
    return at(EPOCH) + make_dt_interval(
        zero, zero, zero, floor(seconds) if whole_seconds else seconds
    )


def whole_second(time: Column) -> Column:
    """Truncate ``time`` to the second."""
    return from_epoch(epoch_seconds(time), whole_seconds=True)


def whole_days_between(start: Column, end: Column) -> Column:
    """Return the number of complete 24-hour periods from ``start`` to ``end``."""
    return extract(lit("DAY"), end - start).cast("int")


def calendar_features(date: Column) -> tuple[Column, Column]:
    """Return the day of week (1 = Sunday, 7 = Saturday) and the month number."""
    return dayofweek(date), month(date)
