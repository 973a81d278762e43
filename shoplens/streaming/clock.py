"""Spark watermark handling for event times in epoch seconds.

A watermark of ``t`` means that all events before second ``t`` have arrived. Results are keyed by plain integers; a
timestamp column only tells Spark when a row is *due*, which is when its state can be finalized and evicted.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.times import DAY, EARLIEST, LATEST

DUE_TIME_COLUMN = "_due"

# Spark initializes every watermark to 1970 and would drop earlier events as late. Timestamps are therefore shifted
# forward by 10,000 years, which preserves the month, day and time in progress reports.
_CLOCK_OFFSET_SECONDS = 3_652_425 * DAY

# Timestamps have a much smaller range than 64-bit epoch seconds, so due times are clamped to these bounds.
_FIRST_TICK = 1 - _CLOCK_OFFSET_SECONDS
_LAST_TICK = 2**41
_LONGEST_WAIT, _AFTER_ALL_WAITS = 2**42, 2**43


def clamp_event_time(column: str = "epoch_s") -> Column:
    """Return the event time used to advance the watermark, capped at the current time.

    An event more than a day in the future yields null and does not advance it. The event stays in state until it is due
    or the input ends, so one outlier timestamp cannot make all subsequent events late.
    """
    event_time = F.col(column)
    now = F.unix_seconds(F.current_timestamp())
    return F.when(event_time <= now + DAY, F.least(event_time, now))


def with_watermark(
    df: DataFrame,
    event_time: Column,
    is_end: Column,
    is_kept: Column,
    delay: int | None,
) -> DataFrame:
    """Add a watermark ``delay`` seconds behind ``event_time``. If ``delay`` is None, wait for the ``is_end`` row."""
    clamped_time = F.least(
        F.greatest(event_time, F.lit(_FIRST_TICK - 1)), F.lit(_LAST_TICK - 1)
    )
    timestamp = F.timestamp_seconds(
        F.when(is_end, _AFTER_ALL_WAITS).otherwise(clamped_time) + _CLOCK_OFFSET_SECONDS
    )
    delay_s = _LONGEST_WAIT if delay is None else min(delay, _LONGEST_WAIT)
    watermarked_df = df.withColumn(DUE_TIME_COLUMN, timestamp).withWatermark(
        DUE_TIME_COLUMN, f"{delay_s} seconds"
    )
    # Partition IDs are never negative. The check stops Spark from pushing this or any later filter below the watermark.
    return watermarked_df.where(is_kept | (F.spark_partition_id() < 0))


def with_due_time(df: DataFrame, due_time: Column) -> DataFrame:
    """Set each row's due time in a watermarked stream. Rows that arrive after the watermark reaches it are late."""
    timestamp = F.timestamp_seconds(
        F.greatest(F.least(due_time, F.lit(_LAST_TICK)), F.lit(_FIRST_TICK))
        + _CLOCK_OFFSET_SECONDS
    )
    return df.select(
        *df.drop(DUE_TIME_COLUMN).columns,
        timestamp.alias(DUE_TIME_COLUMN, metadata=df.schema[DUE_TIME_COLUMN].metadata),
    )


def never_late_due_time(df: DataFrame) -> Column:
    """Return a null placeholder for the due time, so that Spark passes even late rows to a state function."""
    return (
        F.lit(None)
        .cast("long")
        .alias(DUE_TIME_COLUMN, metadata=df.schema[DUE_TIME_COLUMN].metadata)
    )


def is_in_clock_range(epoch_s: Column) -> Column:
    return epoch_s.between(_FIRST_TICK, _LAST_TICK)


def watermark_to_epoch_seconds(watermark_ms: int) -> int:
    """Convert Spark's watermark to epoch seconds: ``EARLIEST`` until it first advances, ``LATEST`` at end of input."""
    epoch_s = watermark_ms // 1000 - _CLOCK_OFFSET_SECONDS
    return (
        EARLIEST
        if epoch_s < _FIRST_TICK
        else LATEST if epoch_s >= _LAST_TICK else epoch_s
    )


def to_timeout_ms(epoch_s: int) -> int:
    """Return the event-time timeout, in milliseconds, that fires when the watermark reaches ``epoch_s``."""
    return (
        min(max(epoch_s, _FIRST_TICK), _LAST_TICK) + _CLOCK_OFFSET_SECONDS
    ) * 1000 - 1
