"""Epoch time arithmetic, independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# The shop's days run from midnight to midnight at UTC+8.
SHOP_UTC_OFFSET = 8 * HOUR

# Minimum and maximum epoch seconds that fit in a signed 64-bit integer.
EARLIEST, LATEST = -(2**63), 2**63 - 1

# Sentinels for positive and negative infinity, with headroom to add a duration without overflow.
DISTANT_FUTURE = 2**63 - 2**32
DISTANT_PAST = -DISTANT_FUTURE

# The length of the 400-year Gregorian calendar cycle, and the supported timestamp range in seconds from the epoch.
_DAYS_PER_400_YEARS = 146_097
_MAX_TIMESTAMP_SECONDS = 9 * 10**12


def floor_to(value: Column, step: int) -> Column:
    """Round ``value`` towards negative infinity to a multiple of ``step``; null on 64-bit overflow."""
    return F.try_subtract(value, F.pmod(value, F.lit(step)))


def floor_div(value: Column, step: int) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    return F.call_function("div", value, F.lit(step)) - (value % step < 0).cast("long")


def to_epoch_seconds(epoch_ms_col: str = "epoch_ms") -> Column:
    """Convert epoch milliseconds to epoch seconds, rounding down."""
    return floor_div(F.col(epoch_ms_col), 1000)


def next_second() -> Column:
    """Return ``epoch_s + 1``, capped at ``LATEST`` to avoid overflow."""
    return F.least("epoch_s", F.lit(LATEST - 1)) + 1


def period_end(size: int, time_col: str = "epoch_s", utc_offset: int = 0) -> Column:
    """Return the exclusive end of the ``size``-second period containing ``time_col``; null on 64-bit overflow."""
    return F.try_add(time_col, size - F.pmod(F.col(time_col) % size + utc_offset, size))


def local_day(
    time_col: Column | str = "epoch_s", utc_offset: int = SHOP_UTC_OFFSET
) -> Column:
    """Convert epoch seconds to a date in a time zone ``utc_offset`` seconds ahead of UTC; null if out of range."""
    seconds = F.col(time_col) if isinstance(time_col, str) else time_col
    return F.date_from_unix_date(
        floor_div(F.try_add(seconds, F.lit(utc_offset)), DAY).try_cast("int")
    )


def local_midnight(day: date, utc_offset: int = SHOP_UTC_OFFSET) -> int:
    """Return the epoch second at which a local day begins."""
    return (day - date(1970, 1, 1)).days * DAY - utc_offset


def parse_epoch_day(date_str: str) -> int:
    """Parse a Spark-formatted date into days since the epoch, supporting years outside Python's ``date`` range."""
    year, month, day = map(int, date_str.rsplit("-", 2))
    cycles, year = divmod(year - 2000, 400)
    return (
        date(2000 + year, month, day) - date(1970, 1, 1)
    ).days + cycles * _DAYS_PER_400_YEARS


def format_utc_timestamp(time_col: str) -> Column:
    """Format epoch seconds like ``2025-01-31 09:05:00.0``, or as a plain number if outside the timestamp range."""
    timestamp = F.timestamp_add(
        "SECOND", F.col(time_col), F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    )
    in_range = F.col(time_col).between(-_MAX_TIMESTAMP_SECONDS, _MAX_TIMESTAMP_SECONDS)
    return F.when(in_range, F.concat(timestamp.cast("string"), F.lit(".0"))).otherwise(
        F.col(time_col).cast("string")
    )
