"""Jobs that alert on failed and suspicious logins."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.analytics import logins
from shoplens.analytics.logins import (
    BURST_SPAN,
    LOGIN_WATERMARK_DELAY,
    LOGIN_REQUIRED_COLUMNS,
    PAIR_MESSAGE,
    PAIR_SPAN,
    RUN_MESSAGE,
    SPRAYING_USER_THRESHOLD,
    SPRAYING_WINDOWS,
    TRIPLE_WITHIN,
)
from shoplens.functions.events import SUCCESS, has_ip_address
from shoplens.jobs.ingest import resolve_typed_source, read_typed_stream
from shoplens.operators.windows import SlidingWindows
from shoplens.sources.feeds import LOGIN_HISTORY, LOGINS, Feed
from shoplens.sources.streams import Source
from shoplens.stateful.logins import (
    detect_failure_bursts,
    detect_consecutive_failures,
    detect_new_ip_logins,
    summarize_logins_per_second,
    format_failure_warnings,
)
from shoplens.stateful.patterns import SLICE_SECONDS
from shoplens.streaming.aggregates import aggregate_closed_windows, sum_sliding_windows
from shoplens.streaming.intake import Intake, validate_rows
from shoplens.streaming.job import Job, Mode, union_by_name

# Each successful login rewrites its state bucket, so the bucket count scales with the history to keep buckets small.
_PAST_LOGINS_PER_BUCKET = 2048


def login_fail_pairs(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    span: int = PAIR_SPAN,
    slice_seconds: int = SLICE_SECONDS,
    delay: int | None = None,
    mode: Mode = Mode.FINISH,
) -> Job:
    """Write each pair of consecutive failed logins at most ``span`` seconds apart to ``warnings``."""
    job = Job(spark, [source], output, mode, span=span, slice_seconds=slice_seconds)
    failure_pairs = detect_consecutive_failures(
        read_valid_logins(job, source, delay), 2, span + 1, job.buckets, slice_seconds
    )
    job.append_results(
        "warnings",
        failure_pairs,
        lambda df: format_failure_warnings(df, 2, PAIR_MESSAGE.format(span=span)),
    )
    return job.run()


def login_fail_runs(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    times: int = 3,
    within: int = TRIPLE_WITHIN,
    slice_seconds: int = SLICE_SECONDS,
    delay: int | None = None,
    mode: Mode = Mode.FINISH,
) -> Job:
    """Write to ``warnings`` whenever ``times`` consecutive logins fail in less than ``within`` seconds."""
    job = Job(
        spark,
        [source],
        output,
        mode,
        times=times,
        within=within,
        slice_seconds=slice_seconds,
    )
    consecutive_failures = detect_consecutive_failures(
        read_valid_logins(job, source, delay), times, within, job.buckets, slice_seconds
    )
    job.append_results(
        "warnings",
        consecutive_failures,
        lambda df: format_failure_warnings(df, times, RUN_MESSAGE.format(times=times)),
    )
    return job.run()


def login_fail_bursts(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    span: int = BURST_SPAN,
    min_fails: int = 2,
    delay: int | None = None,
    mode: Mode = Mode.FINISH,
) -> Job:
    """Write each uninterrupted burst of failed logins to ``warnings`` once its deadline passes.

    Logins are keyed by user and second, buffered until the watermark passes, then aggregated per second. The state
    tracking a user's open burst therefore receives at most two rows per second, regardless of attack volume.
    """
    job = Job(spark, [source], output, mode, span=span, min_fails=min_fails)
    logins_per_second = job.relay(
        "seconds",
        summarize_logins_per_second(read_valid_logins(job, source, delay), job.buckets),
    )
    bursts = detect_failure_bursts(logins_per_second, span, min_fails, job.buckets)
    renamed_bursts = bursts.withColumnsRenamed(
        {"seq": "first_seq", "epoch_s": "first_fail_s"}
    )
    job.append_results(
        "warnings", renamed_bursts, lambda df: logins.build_burst_warnings(df, span)
    )
    return job.run()


def ip_spraying_alerts(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    size: int = SPRAYING_WINDOWS.size,
    slide: int = SPRAYING_WINDOWS.slide,
    min_users: int = SPRAYING_USER_THRESHOLD,
    delay: int | None = None,
    mode: Mode = Mode.FINISH,
) -> Job:
    """Write IP addresses with failed logins on at least ``min_users`` accounts within a window to ``alerts``."""
    job = Job(
        spark, [source], output, mode, size=size, slide=slide, min_users=min_users
    )
    windows = SlidingWindows(size, slide)
    delay = job.delay(delay, LOGIN_WATERMARK_DELAY)
    event_time = F.col("epoch_s")
    attempts = validate_rows(
        read_typed_stream(job, source, LOGINS),
        [*LOGIN_REQUIRED_COLUMNS, "ip"],
        empty_ip=has_ip_address(),
    )
    attempts = attempts.without_overflow(windows.overflow(event_time))
    events = job.watermarked(attempts.events, delay)
    account_totals = sum_sliding_windows(
        events, windows, ["ip", "user_id"], job.buckets, **logins.account_aggregates()
    )
    ip_totals = aggregate_closed_windows(
        account_totals, ["ip"], **logins.ip_aggregates()
    )
    alerts = ip_totals.where(F.col("failed_users") >= min_users)
    job.append_results(
        "alerts",
        union_by_name(
            alerts, job.set_aside(attempts, delay, windows.end_after(event_time))
        ),
    )
    return job.run()


def new_address_logins(
    spark: SparkSession,
    history: Source,
    source: Source,
    output: str,
    *,
    delay: int | None = None,
    mode: Mode = Mode.FINISH,
) -> Job:
    """Write each successful login from an IP address the account has never logged in from to ``warnings``.

    The first micro-batch bootstraps state from the full ``history``. Neither historical logins nor an account's first
    successful login raise a warning. Logins arriving after the watermark are still checked against the current state.
    """

    def read_successful_logins(login_source: Source, feed: Feed) -> Intake:
        attempts = validate_rows(
            read_typed_stream(job, login_source, feed),
            [*LOGIN_REQUIRED_COLUMNS, "ip"],
            empty_ip=has_ip_address(),
        )
        successes = attempts.where(F.col("login_state") == SUCCESS)
        return successes.select(
            "seq", "user_id", "ip", "epoch_s", _is_news=F.lit(feed is LOGINS)
        )

    job = Job(spark, [source], output, mode)
    history = resolve_typed_source(job, history.unpaced(), LOGIN_HISTORY, Mode.CATCH_UP)
    if not job.is_resumed:
        job.buckets = max(
            job.buckets,
            history.read(spark, LOGIN_HISTORY).count() // _PAST_LOGINS_PER_BUCKET,
        )
    new_logins = job.watermarked(
        read_successful_logins(source, LOGINS).events_and_rejects,
        job.delay(delay, LOGIN_WATERMARK_DELAY),
    )
    all_logins = union_by_name(
        new_logins, read_successful_logins(history, LOGIN_HISTORY).events
    )
    job.append_results("warnings", detect_new_ip_logins(all_logins, job.buckets))
    return job.run()


def read_valid_logins(
    job: Job, source: Source, delay: int | None, quarantine: str = "quarantine"
) -> DataFrame:
    """Return the watermarked login stream, with rows missing a user or event time marked for quarantine."""
    attempts = validate_rows(
        read_typed_stream(job, source, LOGINS), LOGIN_REQUIRED_COLUMNS, quarantine
    )
    projected = attempts.select(
        "seq", "user_id", "login_state", "epoch_s"
    ).events_and_rejects
    return job.watermarked(projected, job.delay(delay, LOGIN_WATERMARK_DELAY))
