"""Streaming jobs that compute page views, unique visitors and sessions."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.analytics.traffic import (
    PAGE_VIEWS,
    SESSION_GAP,
    UNIQUE_VISITORS,
    VISITOR_WINDOWS,
    as_metric,
    session_aggregates,
)
from shoplens.functions.events import is_view
from shoplens.functions.hashing import BITMAP_BITS, HASH_MULTIPLIER, visitor_bit_index
from shoplens.functions.times import HOUR, next_second, period_end
from shoplens.jobs.counting import append_counts, prepare_count_input
from shoplens.jobs.ingest import read_typed_stream
from shoplens.operators.sequences import with_session_start
from shoplens.operators.windows import SlidingWindows
from shoplens.sources.feeds import BEHAVIOR
from shoplens.sources.streams import Source
from shoplens.stateful.bitmaps import count_new_bits
from shoplens.streaming.aggregates import aggregate_closed_windows, sum_sliding_windows
from shoplens.streaming.clock import DUE_TIME_COLUMN, with_due_time, is_in_clock_range
from shoplens.streaming.intake import Intake, validate_rows
from shoplens.streaming.job import Job, MicroBatch, Mode, union_by_name


def page_views(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    size: int = HOUR,
    delay: int | None = None,
    mode: Mode = Mode.FINISH,
) -> Job:
    """Write the final page view count of each tumbling window to ``counts``."""
    job = Job(spark, [source], output, mode, size=size)
    windows = SlidingWindows(size, size)
    format_metric = partial(as_metric, metric=PAGE_VIEWS)
    append_counts(
        job,
        prepare_count_input(_read_views(job, source), windows, ()),
        windows,
        (),
        job.delay(delay),
        format_metric,
    )
    return job.run()


def unique_visitors(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    size: int = HOUR,
    delay: int | None = None,
    mode: Mode = Mode.FINISH,
) -> Job:
    """Write the exact unique visitor count of each tumbling window to ``counts``.

    State is one row per window and user, so no task has to hold a window's full set of users.
    """
    job = Job(spark, [source], output, mode, size=size)
    counts = _count_unique_visitors(
        job, source, SlidingWindows(size, size), job.delay(delay)
    ).withColumnRenamed("visitors", "cnt")
    job.append_results("counts", counts, partial(as_metric, metric=UNIQUE_VISITORS))
    return job.run()


def sliding_visitors(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    size: int = VISITOR_WINDOWS.size,
    slide: int = VISITOR_WINDOWS.slide,
    delay: int | None = None,
    mode: Mode = Mode.FINISH,
) -> Job:
    """Write the exact unique visitor count of each sliding window to ``counts``."""
    job = Job(spark, [source], output, mode, size=size, slide=slide)
    job.append_results(
        "counts",
        _count_unique_visitors(
            job, source, SlidingWindows(size, slide), job.delay(delay)
        ),
    )
    return job.run()


def bitmap_visitors(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    size: int = HOUR,
    bits: int = BITMAP_BITS,
    multiplier: int = HASH_MULTIPLIER,
    delay: int | None = None,
    mode: Mode = Mode.FINISH,
) -> Job:
    """Upsert a running visitor count per window into ``counts``, using a bitmap with one hashed bit per user.

    The bitmap is bucketed and kept in Spark state until its window closes. ``open_counts`` holds the windows that are
    still open. A count is written only when it increases, so replaying input is idempotent.
    """
    job = Job(
        spark, [source], output, mode, size=size, bits=bits, multiplier=multiplier
    )
    counts = job.upsert_table("counts", ["window_end"])
    open_counts = job.snapshot_table("open_counts")

    def upsert_counts(batch: MicroBatch) -> None:
        combined = union_by_name(
            batch.rows, open_counts.before(batch.batch_id, "window_end long, cnt long")
        )
        sums = F.sum(F.coalesce("gain", "cnt")).alias("cnt"), F.sum("gain").alias(
            "gain"
        )
        totals = combined.groupBy("window_end").agg(*sums)
        counts.write(
            batch.batch_id,
            as_metric(totals.where("gain > 0").drop("gain"), UNIQUE_VISITORS),
        )
        open_counts.write(
            batch.batch_id,
            totals.where(F.col("window_end") > batch.watermark).drop("gain"),
        )

    views = _read_views(job, source, "user_id").without_overflow(
        SlidingWindows(size, size).overflow(F.col("epoch_s"))
    )
    hashed = views.select(
        "user_id",
        "epoch_s",
        window_end=period_end(size),
        bit=visitor_bit_index(bits, multiplier),
    )
    increments = count_new_bits(
        job.watermarked(hashed.events_and_rejects, job.delay(delay)), job.buckets
    )
    job.each_result("counts", increments, upsert_counts, "update")
    return job.run(ends=False)


def user_sessions(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    gap: int = SESSION_GAP,
    delay: int | None = None,
    mode: Mode = Mode.FINISH,
) -> Job:
    """Write each user session to ``sessions`` once it closes, after more than ``gap`` seconds of inactivity."""
    job = Job(spark, [source], output, mode, gap=gap)
    events = validate_rows(
        read_typed_stream(job, source, BEHAVIOR), ["user_id", "epoch_s"]
    )
    delay = job.delay(delay)
    event_time = F.col("epoch_s")

    def finalize_sessions(closed_sessions: DataFrame) -> DataFrame:
        is_complete = F.col("second").isNull()
        return (
            closed_sessions.where(is_complete)
            .drop("second")
            .unionByName(_merge_into_sessions(closed_sessions.where(~is_complete), gap))
        )

    # The extra half second keeps events exactly one gap apart in the same session. Due times are clamped outside the
    # clock range and cannot separate sessions, so those events are aggregated per second and merged by epoch time.
    keys = "user_id", F.when(~is_in_clock_range(event_time), event_time).alias("second")
    activity = with_due_time(job.watermarked(events.events, delay), event_time).select(
        *keys, "behavior", event_time, DUE_TIME_COLUMN
    )
    by_session = activity.groupBy(
        "user_id", "second", F.session_window(DUE_TIME_COLUMN, f"{gap}.5 seconds")
    )
    sessions = by_session.agg(
        F.min(event_time).alias("start_s"), *session_aggregates()
    ).drop("session_window")
    job.append_results(
        "sessions",
        union_by_name(sessions, job.set_aside(events, delay, next_second())),
        finalize_sessions,
    )
    return job.run()


def _merge_into_sessions(per_second: DataFrame, gap: int) -> DataFrame:
    events = per_second.withColumnsRenamed({"second": "epoch_s", "start_s": "seq"})
    by_session = with_session_start(events, ["user_id"], gap).groupBy(
        "user_id", "start_s"
    )
    sums = (F.sum(name).alias(name) for name in ("actions", "views", "buys"))
    return by_session.agg(F.max("end_s").alias("end_s"), *sums)


def _count_unique_visitors(
    job: Job, source: Source, windows: SlidingWindows, delay: int | None
) -> DataFrame:
    """Count distinct users in two stages: aggregate by window and user, then count the rows when a window closes."""
    event_time = F.col("epoch_s")
    views = _read_views(job, source, "user_id").without_overflow(
        windows.overflow(event_time)
    )
    per_user = sum_sliding_windows(
        job.watermarked(views.events, delay),
        windows,
        ["user_id"],
        job.buckets,
        views=F.count("*"),
    )
    counts = aggregate_closed_windows(per_user, [], visitors=F.count("*"))
    return union_by_name(
        counts, job.set_aside(views, delay, windows.end_after(event_time))
    )


def _read_views(job: Job, source: Source, *keys: str) -> Intake:
    return validate_rows(
        read_typed_stream(job, source, BEHAVIOR), ["behavior", *keys, "epoch_s"]
    ).where(is_view())
