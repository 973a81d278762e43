"""Sliding-window sums whose cost does not grow with window overlap.

A one-hour window with a five-second slide assigns each event to 720 windows. Instead of being replicated, each event
gets a *span*: ``first_end`` and ``last_end``, the end times of its first and last window. Totals are also spans, one
per run of consecutive windows in which a key's total is constant, and are only exploded in the final step.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.events import any_of
from shoplens.functions.times import EARLIEST, LATEST, floor_div, floor_to

SPAN_COLS = ("first_end", "last_end")

_WINDOW_SIZES_PER_BLOCK = 8


@dataclass(frozen=True)
class SlidingWindows:
    """Sliding windows ``[end - size, end)`` whose end times are multiples of ``slide``, in epoch seconds."""

    size: int
    slide: int

    def __post_init__(self) -> None:
        if not 0 < self.slide <= self.size or self.size % self.slide:
            raise ValueError("the window size must be a positive multiple of the slide")

    def end_after(self, time: Column) -> Column:
        """Return the first window end after ``time``, or null on 64-bit overflow."""
        return F.try_add(time, self.slide - F.pmod(time, self.slide))

    def end_by(self, time: Column) -> Column:
        """Return the last window end at or before ``time``."""
        return floor_to(time, self.slide)

    def span(self, time: Column) -> dict[str, Column]:
        """Return the end times of the first and last windows containing ``time``."""
        return {
            "first_end": self.end_after(time),
            "last_end": F.try_add(time, self.size - F.pmod(time, self.slide)),
        }

    def overflow(self, time: Column) -> Column:
        """Check whether the end of the last window containing ``time`` would overflow a 64-bit integer."""
        return time >= (LATEST - self.size) // self.slide * self.slide + self.slide


def with_span(events_df: DataFrame, windows: SlidingWindows) -> DataFrame:
    """Add the span of windows containing each event's ``epoch_s``, dropping events whose span overflows 64 bits."""
    event_time = F.col("epoch_s")
    return events_df.where(~windows.overflow(event_time)).withColumns(
        windows.span(event_time)
    )


def clip_spans(
    spans_df: DataFrame,
    windows: SlidingWindows,
    after: Column | None = None,
    by: Column | None = None,
) -> DataFrame:
    """Clip spans to the windows with ``after < end <= by``. Omitted or null bounds are ignored."""
    if after is not None:
        spans_df = spans_df.withColumn(
            "first_end", F.greatest("first_end", windows.end_after(after))
        )
    if by is not None:
        spans_df = spans_df.withColumn(
            "last_end", F.least("last_end", windows.end_by(by))
        )
    return spans_df.where(F.col("first_end") <= F.col("last_end"))


def cut_spans(spans_df: DataFrame, windows: SlidingWindows, length: int) -> DataFrame:
    """Cut spans at every multiple of ``length`` seconds, itself a multiple of the slide."""
    first_end = F.col("first_end")
    duration = F.col("last_end") - F.col("first_end")
    offsets = F.sequence(
        -F.pmod(first_end, length), duration, F.lit(length).cast("long")
    )
    segment_bounds = {
        "first_end": first_end + F.greatest("_offset", F.lit(0)),
        "last_end": first_end
        + F.least(duration, F.col("_offset") + (length - windows.slide)),
    }
    return (
        spans_df.withColumn("_offset", F.explode(offsets))
        .withColumns(segment_bounds)
        .drop("_offset")
    )


def merge_spans(
    spans_df: DataFrame, keys: Sequence[str], **measures: Column
) -> DataFrame:
    """Aggregate ``measures`` by key and span."""
    return spans_df.groupBy(*keys, *SPAN_COLS).agg(
        *(measure.alias(name) for name, measure in measures.items())
    )


def window_totals(
    spans_df: DataFrame,
    windows: SlidingWindows,
    keys: Sequence[str],
    **measures: Column
) -> DataFrame:
    """Sum integer ``measures`` (counts or sums) per key and window, returning non-overlapping spans.

    Each span emits a positive delta at its first window and a negative delta after its last, so totals are running
    sums of the deltas. Time is partitioned into blocks that are summed independently, so window size and slide bound
    each sorted partition, even with a hot key or no keys. Spans in which all measures are zero are dropped.
    """
    block_size = _WINDOW_SIZES_PER_BLOCK * windows.size
    segments_df = cut_spans(
        merge_spans(spans_df, keys, **measures), windows, block_size
    )
    is_span_start = F.col("_sign") > 0
    # Each delta applies after a window end. Before the earliest 64-bit window that end is null, so it sorts first.
    delta_time = F.when(
        is_span_start, F.try_subtract("first_end", F.lit(windows.slide))
    ).otherwise(F.col("last_end"))
    deltas_df = segments_df.withColumn("_sign", F.explode(F.lit([1, -1]))).select(
        *keys,
        floor_div(F.col("first_end"), block_size).alias("_block"),
        delta_time.alias("_after"),
        *((F.col(name) * F.col("_sign")).alias(name) for name in measures),
    )
    block_window = Window.partitionBy(*keys, "_block").orderBy("_after")
    cumulative_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    min_window_end = F.lit(EARLIEST + -EARLIEST % windows.slide)
    totals_df = deltas_df.select(
        *keys,
        F.nvl2(
            "_after", F.try_add("_after", F.lit(windows.slide)), min_window_end
        ).alias("first_end"),
        F.lead("_after").over(block_window).alias("last_end"),
        *(F.sum(name).over(cumulative_window).alias(name) for name in measures),
    )
    return totals_df.where(
        (F.col("first_end") <= F.col("last_end"))
        & any_of(F.col(name) != 0 for name in measures)
    )


def explode_spans(spans_df: DataFrame, windows: SlidingWindows) -> DataFrame:
    """Explode spans into one row per ``window_end``."""
    window_ends = F.sequence(*SPAN_COLS, F.lit(windows.slide).cast("long"))
    return spans_df.select(
        F.explode(window_ends).alias("window_end"), *spans_df.drop(*SPAN_COLS).columns
    )


def count_per_window(
    events_df: DataFrame, windows: SlidingWindows, keys: Sequence[str] = ()
) -> DataFrame:
    """Count events as ``cnt`` per ``window_end`` and key. Null keys form their own group."""
    return explode_spans(
        window_totals(with_span(events_df, windows), windows, keys, cnt=F.count("*")),
        windows,
    )
