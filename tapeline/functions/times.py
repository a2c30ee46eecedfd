"""UTC date and time arithmetic on epoch values, independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from tapeline.functions.columns import ColumnOrName, column, integer_divide

MINUTE, HOUR, DAY = 60, 3_600, 86_400
MICROS_PER_SECOND = 1_000_000

# Timestamps outside this range indicate a wrong time unit or corrupt data.
_EARLIEST_MS = int(datetime(1900, 1, 1, tzinfo=UTC).timestamp()) * 1000
_LATEST_MS = int(datetime(2300, 1, 1, tzinfo=UTC).timestamp()) * 1000 - 1


def to_valid_timestamp(epoch_ms: ColumnOrName) -> Column:
    """Convert epoch milliseconds to a timestamp; null outside the years 1900 to 2299."""
    return F.when(
        column(epoch_ms).between(_EARLIEST_MS, _LATEST_MS), F.timestamp_millis(epoch_ms)
    )


def period_start(timestamp: ColumnOrName, seconds: Column | int) -> Column:
    """Floor ``timestamp`` to the start of its epoch-aligned period, including before 1970."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(
        micros - F.pmod(micros, F.lit(seconds).cast("long") * MICROS_PER_SECOND)
    )


def period_index(timestamp: ColumnOrName, seconds: int) -> Column:
    """Return the index of the period containing ``timestamp``; period 0 starts at the epoch."""
    return integer_divide(F.unix_seconds(period_start(timestamp, seconds)), seconds)


def add_seconds(timestamp: ColumnOrName, seconds: Column | int) -> Column:
    """Add elapsed seconds to ``timestamp``."""
    return F.timestamp_micros(
        F.unix_micros(timestamp) + F.lit(seconds).cast("long") * MICROS_PER_SECOND
    )


def millis_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the whole milliseconds elapsed from ``start`` to a later ``end``."""
    return integer_divide(F.unix_micros(end) - F.unix_micros(start), 1000)


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of ``timestamp``."""
    return F.date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def utc_hour(timestamp: ColumnOrName) -> Column:
    """Return the UTC hour of ``timestamp``, 0 to 23."""
    return F.pmod(period_index(timestamp, HOUR), F.lit(24)).cast("int")


def utc_month(timestamp: ColumnOrName) -> Column:
    """Return the UTC month of ``timestamp`` as year * 100 + month."""
    date = utc_date(timestamp)
    return F.year(date) * 100 + F.month(date)


def date_hour_columns(timestamp: ColumnOrName) -> dict[str, Column]:
    """Return the ``date`` and ``hour`` columns used by the lake and the curated table."""
    return {"date": utc_date(timestamp), "hour": utc_hour(timestamp)}
