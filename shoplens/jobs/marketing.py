"""Jobs that count marketing events for the shop's app."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shoplens.analytics.marketing import (
    CHANNEL_AND_BEHAVIOR,
    MARKETING_WINDOWS,
    label_as_total,
)
from shoplens.functions.events import is_promotion
from shoplens.functions.times import to_epoch_seconds
from shoplens.jobs.counting import append_counts, prepare_count_input
from shoplens.operators.windows import SlidingWindows
from shoplens.sources.feeds import MARKETING
from shoplens.sources.streams import Source, stream_feed
from shoplens.streaming.intake import validate_rows
from shoplens.streaming.job import Job, Mode


def marketing_by_channel(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    size: int = MARKETING_WINDOWS.size,
    slide: int = MARKETING_WINDOWS.slide,
    delay: int | None = None,
    mode: Mode = Mode.FINISH,
) -> Job:
    """Write the final count per window, channel and behaviour to ``counts``, excluding uninstalls."""
    job = Job(spark, [source], output, mode, size=size, slide=slide)
    windows = SlidingWindows(size, slide)
    keys = CHANNEL_AND_BEHAVIOR
    append_counts(
        job,
        _read_promotion_events(spark, source, windows, keys),
        windows,
        keys,
        job.delay(delay),
    )
    return job.run()


def marketing_totals(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    size: int = MARKETING_WINDOWS.size,
    slide: int = MARKETING_WINDOWS.slide,
    delay: int | None = None,
    mode: Mode = Mode.FINISH,
) -> Job:
    """Write the final count per window across all channels to ``counts``, excluding uninstalls."""
    job = Job(spark, [source], output, mode, size=size, slide=slide)
    windows = SlidingWindows(size, slide)
    append_counts(
        job,
        _read_promotion_events(spark, source, windows, ()),
        windows,
        (),
        job.delay(delay),
        label_as_total,
    )
    return job.run()


def _read_promotion_events(
    spark: SparkSession, source: Source, windows: SlidingWindows, keys: Sequence[str]
) -> DataFrame:
    events = validate_rows(stream_feed(spark, source, MARKETING), ["epoch_ms"]).where(
        is_promotion()
    )
    return prepare_count_input(events, windows, keys, to_epoch_seconds())
