"""Jobs that count ad clicks and detect click fraud."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens import storage
from shoplens.analytics.ads import (
    CAP_REQUIRED_COLUMNS,
    CLICK_WINDOWS,
    DAILY_CLICK_LIMIT,
    build_blacklist_warnings,
    get_blacklisted_users,
    flag_blacklisted_clicks,
)
from shoplens.functions.events import all_not_null
from shoplens.functions.times import SHOP_UTC_OFFSET, local_day
from shoplens.jobs.counting import append_counts, prepare_count_input
from shoplens.jobs.ingest import read_typed_stream
from shoplens.operators.windows import SlidingWindows
from shoplens.sources.feeds import AD_CLICKS
from shoplens.sources.streams import Source
from shoplens.stateful.clicks import (
    count_daily_clicks,
    get_first_clicks,
    rank_daily_clicks,
)
from shoplens.streaming.clock import clamp_event_time
from shoplens.streaming.intake import validate_rows
from shoplens.streaming.job import Job, MicroBatch, Mode, union_by_name

_BLACKLIST_SCHEMA = "user_id bigint, listed_ads bigint, local_day date"


def ad_clicks_by_province(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    size: int = CLICK_WINDOWS.size,
    slide: int = CLICK_WINDOWS.slide,
    limit: int = DAILY_CLICK_LIMIT,
    utc_offset: int = SHOP_UTC_OFFSET,
    delay: int | None = None,
    mode: Mode = Mode.FINISH,
) -> Job:
    """Write the final count of all clicks per window and province to ``counts``.

    A warning is written to ``blacklist`` whenever a user's clicks on one ad exceed ``limit`` in a local day.
    """
    job_params = dict(size=size, slide=slide, limit=limit, utc_offset=utc_offset)
    job = Job(spark, [source], output, mode, sized_by=source, **job_params)
    clicks = validate_rows(read_typed_stream(job, source, AD_CLICKS), ["epoch_s"])
    windows = SlidingWindows(size, slide)
    delay = job.delay(delay)
    append_counts(
        job,
        prepare_count_input(clicks, windows, ["province"]),
        windows,
        ["province"],
        delay,
    )
    eligible_clicks = job.watermarked(
        clicks.where(all_not_null(*CAP_REQUIRED_COLUMNS)).events, delay
    )
    _write_blacklist_warnings(
        job, eligible_clicks, limit, utc_offset, late="late_for_blacklist"
    )
    return job.run()


def click_blacklist(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    limit: int = DAILY_CLICK_LIMIT,
    utc_offset: int = SHOP_UTC_OFFSET,
    delay: int | None = None,
    mode: Mode = Mode.FINISH,
) -> Job:
    """Write a warning to ``blacklist`` whenever a user's clicks on one ad exceed ``limit`` in a local day."""
    job = Job(
        spark,
        [source],
        output,
        mode,
        sized_by=source,
        limit=limit,
        utc_offset=utc_offset,
    )
    _write_blacklist_warnings(
        job,
        _read_counted_clicks(job, source, limit + 1, utc_offset, job.delay(delay)),
        limit,
        utc_offset,
    )
    return job.run()


def capped_ad_clicks(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    limit: int = DAILY_CLICK_LIMIT,
    utc_offset: int = SHOP_UTC_OFFSET,
    delay: int | None = None,
    mode: Mode = Mode.FINISH,
) -> Job:
    """Write the first ``limit`` clicks per user, ad and local day to ``passed``.

    One query counts daily clicks, with one state row per user and ad. A second buffers only the clicks waiting for the
    watermark, so each micro-batch writes state only for its own clicks.
    """
    job = Job(
        spark,
        [source],
        output,
        mode,
        sized_by=source,
        limit=limit,
        utc_offset=utc_offset,
    )
    counted_clicks = _read_counted_clicks(
        job, source, limit, utc_offset, job.delay(delay)
    )
    job.append_results(
        "passed", rank_daily_clicks(counted_clicks, 1, limit, utc_offset, job.buckets)
    )
    return job.run()


def store_blacklist(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    limit: int = DAILY_CLICK_LIMIT,
    utc_offset: int = SHOP_UTC_OFFSET,
) -> DataFrame:
    """Write the daily user blacklist to ``output`` as a batch job. ``source`` must contain complete local days.

    The partition for each of those days is overwritten, even if it no longer has any blacklisted users.
    """
    clicks = source.read(spark, AD_CLICKS)
    days = set(
        clicks.agg(
            F.collect_set(local_day(utc_offset=utc_offset).cast("string"))
        ).first()[0]
    )
    storage.replace_partitions(
        get_blacklisted_users(clicks, limit, utc_offset),
        output,
        "local_day",
        days.__contains__,
    )
    return spark.read.schema(_BLACKLIST_SCHEMA).parquet(output)


def blocked_user_clicks(
    spark: SparkSession,
    source: Source,
    output: str,
    blacklist: str,
    *,
    utc_offset: int = SHOP_UTC_OFFSET,
    mode: Mode = Mode.FINISH,
) -> Job:
    """Write clicks from users blacklisted on the previous day to ``diverted`` and all others to ``passed``.

    The ``blacklist`` table from :func:`store_blacklist` is reloaded every micro-batch, so new days apply immediately.
    """
    job = Job(spark, [source], output, mode, utc_offset=utc_offset)
    diverted_table = job.append_table("diverted")
    passed_table = job.append_table("passed")

    def route_clicks(batch: MicroBatch) -> None:
        batch.cache(batch.rows)
        previous_day = F.unix_date(local_day(utc_offset=utc_offset)) - 1
        first_day, last_day = batch.rows.agg(
            F.min(previous_day), F.max(previous_day)
        ).first()
        blacklist_entries = batch.rows.sparkSession.read.schema(
            _BLACKLIST_SCHEMA
        ).parquet(blacklist)
        entries_in_range = blacklist_entries.where(
            F.unix_date("local_day").between(first_day, last_day)
        )
        flagged_clicks = batch.cache(
            flag_blacklisted_clicks(batch.rows, entries_in_range, utc_offset)
        )
        diverted_table.write(
            batch.batch_id, flagged_clicks.where(all_not_null("listed_ads"))
        )
        passed_table.write(
            batch.batch_id,
            flagged_clicks.where(~all_not_null("listed_ads")).drop("listed_ads"),
        )

    job.each_batch("screen", read_typed_stream(job, source, AD_CLICKS), route_clicks)
    return job.run(ends=False)


def _read_counted_clicks(
    job: Job, source: Source, count: int, utc_offset: int, delay: int | None
) -> DataFrame:
    clicks = validate_rows(
        read_typed_stream(job, source, AD_CLICKS), CAP_REQUIRED_COLUMNS
    )
    counts_and_clicks = union_by_name(
        count_daily_clicks(job.watermarked(clicks.events, delay), utc_offset),
        clicks.events_and_rejects,
    )
    job.append_results(
        "arrivals",
        counts_and_clicks,
        lambda df: get_first_clicks(df, count, utc_offset),
        output_mode="update",
    )
    counted_clicks = job.follow(
        "arrivals", f"{AD_CLICKS.schema}, _earlier long, latest_s long"
    )
    return job.watermarked(counted_clicks, delay, clamp_event_time("latest_s")).drop(
        "latest_s"
    )


def _write_blacklist_warnings(
    job: Job, clicks: DataFrame, limit: int, utc_offset: int, late: str = "late"
) -> None:
    over_limit_clicks = rank_daily_clicks(
        clicks.drop("province", "city"), limit + 1, limit + 1, utc_offset, job.buckets
    )
    job.append_results(
        "blacklist",
        over_limit_clicks,
        lambda df: build_blacklist_warnings(df, limit),
        late=late,
    )
