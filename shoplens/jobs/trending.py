"""Jobs that rank the most viewed items."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens import storage
from shoplens.analytics.trending import ITEM_WINDOWS, TOP_ITEMS, hot_items, rank_in_sql
from shoplens.functions.events import all_not_null, is_view
from shoplens.functions.times import (
    DAY,
    EARLIEST,
    LATEST,
    SHOP_UTC_OFFSET,
    parse_epoch_day,
    local_day,
    local_midnight,
)
from shoplens.jobs.counting import (
    prepare_count_input,
    select_top_n_candidates,
    merge_with_current_top_n,
)
from shoplens.jobs.ingest import MESSAGE_KEY, resolve_typed_source, read_typed_stream
from shoplens.operators.ranking import (
    diff_snapshots,
    build_ranking_reports,
    format_report_text,
)
from shoplens.operators.windows import SlidingWindows, clip_spans
from shoplens.sources.feeds import BEHAVIOR
from shoplens.sources.lines import parse_delimited
from shoplens.sources.streams import Source, stream_feed, stream_lines, stream_messages
from shoplens.stateful.panes import emit_updated_panes, emit_closed_window_events
from shoplens.streaming.aggregates import (
    rank_closed_windows,
    aggregate_closed_windows,
    sum_sliding_windows,
    with_first_window,
)
from shoplens.streaming.clock import DUE_TIME_COLUMN
from shoplens.streaming.intake import Intake, validate_rows
from shoplens.streaming.job import Job, MicroBatch, Mode, union_by_name

EVENTS_VIEW = "behavior"
COUNTS_VIEW = "item_window_counts"

_RANKING_SCHEMA = "window_end long, rank_no int, item_id long, cnt long"


def hot_items_from_files(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    size: int = ITEM_WINDOWS.size,
    slide: int = ITEM_WINDOWS.slide,
    n: int = TOP_ITEMS,
    delay: int | None = None,
    mode: Mode = Mode.FINISH,
) -> Job:
    """Rank items from raw behaviour lines, writing each window's final top N to ``rankings`` and text ``reports``.

    Malformed lines go to ``quarantine`` with their file name.
    """
    job = Job(spark, [source], output, mode, size=size, slide=slide, n=n)
    return _rank_lines(
        job,
        stream_lines(spark, source, BEHAVIOR.layout),
        SlidingWindows(size, slide),
        n,
        delay,
    )


def hot_items_from_topic(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    size: int = ITEM_WINDOWS.size,
    slide: int = ITEM_WINDOWS.slide,
    n: int = TOP_ITEMS,
    delay: int | None = None,
    mode: Mode = Mode.FINISH,
) -> Job:
    """Rank items from a topic of behaviour lines, deduplicating redelivered messages.

    Writes the same tables as :func:`hot_items_from_files`. Quarantined rows include their partition and offset.
    """
    job = Job(spark, [source], output, mode, size=size, slide=slide, n=n)
    lines = stream_messages(spark, source).select(
        *MESSAGE_KEY, F.col("payload").alias("line")
    )
    return _rank_lines(
        job,
        lines,
        SlidingWindows(size, slide),
        n,
        delay,
        redelivers=source.format != "kafka",
    )


def hot_items_sql(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    size: int = ITEM_WINDOWS.size,
    slide: int = ITEM_WINDOWS.slide,
    n: int = TOP_ITEMS,
    events_view: str = EVENTS_VIEW,
    counts_view: str = COUNTS_VIEW,
    delay: int | None = None,
    mode: Mode = Mode.FINISH,
) -> Job:
    """Register events and their window counts as streaming temp views, and write a changelog of the SQL ranking.

    The ``changelog`` also covers provisional rankings of open windows. Apply it in ``batch_id`` order, with
    retractions before additions (``is_add``). ``rankings`` holds the final ranking of each closed window, and
    ``board`` the current ranking of each open window.
    """
    job = Job(spark, [source], output, mode, size=size, slide=slide, n=n)
    windows = SlidingWindows(size, slide)
    delay = job.delay(delay)
    source = resolve_typed_source(job, source, BEHAVIOR)
    events = stream_feed(spark, source.unpaced(), BEHAVIOR)
    events.createOrReplaceTempView(events_view)
    watermarked_views = job.watermarked(
        _prepare_item_views(events, windows).events, delay
    )
    _count_views(watermarked_views, windows, job.buckets).drop(
        DUE_TIME_COLUMN
    ).createOrReplaceTempView(counts_view)

    changelog = job.append_table("changelog")
    rankings = job.append_table("rankings")
    leaderboard = job.snapshot_table("board")
    job.add_view("changelog", changelog.history)

    def write_batch(batch: MicroBatch) -> None:
        previous_top_n = leaderboard.before(batch.batch_id, _RANKING_SCHEMA)
        ranked = batch.cache(
            rank_in_sql(
                merge_with_current_top_n(
                    select_top_n_candidates(batch.rows, windows, "item_id", n),
                    previous_top_n,
                ),
                n,
            )
        )
        changes = diff_snapshots(previous_top_n, ranked)
        changelog.write(
            batch.batch_id,
            changes.repartition("window_end").sortWithinPartitions(*changes.columns),
        )
        is_closed = F.col("window_end") <= batch.watermark
        rankings.write(batch.batch_id, ranked.where(is_closed))
        leaderboard.write(batch.batch_id, ranked.where(~is_closed))

    job.each_result(
        "changelog",
        _read_view_count_updates(job, source, windows, delay),
        write_batch,
        "update",
    )
    return job.run()


def behavior_stream_sql(
    spark: SparkSession,
    source: Source,
    output: str,
    statement: str,
    *,
    size: int = ITEM_WINDOWS.size,
    slide: int = ITEM_WINDOWS.slide,
    counts_view: str = COUNTS_VIEW,
    delay: int | None = None,
    mode: Mode = Mode.FINISH,
) -> Job:
    """Run a SQL ``statement`` on item view counts as their windows close, and append its output to ``results``.

    The view has columns ``window_end``, ``item_id`` and ``cnt``. Each window appears exactly once and in full, so any
    statement that processes windows independently, such as a ranking or self-join, matches a run on the full input.
    """
    job = Job(
        spark, [source], output, mode, size=size, slide=slide, statement=statement
    )
    windows = SlidingWindows(size, slide)
    delay = job.delay(delay)
    views = _prepare_item_views(read_typed_stream(job, source, BEHAVIOR), windows)

    def run_statement(counts: DataFrame) -> DataFrame:
        # Each streaming query has its own session, so this temp view cannot collide with another job's.
        counts.createOrReplaceTempView(counts_view)
        return counts.sparkSession.sql(statement)

    side_output = job.set_aside(views, delay, windows.end_after(F.col("epoch_s")))
    final_counts = _count_views(
        job.watermarked(views.events, delay), windows, job.buckets
    )
    job.append_results(
        "results", union_by_name(final_counts, side_output), run_statement
    )
    return job.run()


def raw_event_sql(
    spark: SparkSession,
    source: Source,
    output: str,
    statement: str,
    *,
    size: int = ITEM_WINDOWS.size,
    slide: int = ITEM_WINDOWS.slide,
    events_view: str = EVENTS_VIEW,
    delay: int | None = None,
    mode: Mode = Mode.FINISH,
) -> Job:
    """Run a SQL ``statement`` on raw events as their sliding windows close, and append its output to ``results``.

    The view has all feed columns and contains each event of the closing windows once. The statement does its own
    filtering, grouping and windowing, and may use the ``:size`` and ``:slide`` parameters. It must return a
    ``window_end`` column, in epoch seconds or as a timestamp. Only rows for the closing windows are kept, so any
    statement that processes windows independently matches a run on the full input.
    """
    job = Job(
        spark, [source], output, mode, size=size, slide=slide, statement=statement
    )
    windows = SlidingWindows(size, slide)
    results = job.append_table("results")
    event_time = F.col("epoch_s")

    def run_statement(events: DataFrame) -> DataFrame:
        events.select(*BEHAVIOR.columns).createOrReplaceTempView(events_view)
        return events.sparkSession.sql(statement, args=dict(size=size, slide=slide))

    def write_batch(batch: MicroBatch) -> None:
        window_end = F.col("window_end").cast("long")
        final_results = run_statement(batch.rows).where(
            (window_end > batch.previous_watermark) & (window_end <= batch.watermark)
        )
        results.write(batch.batch_id, final_results)

    validated = validate_rows(
        read_typed_stream(job, source, BEHAVIOR), ["epoch_s"]
    ).without_overflow(windows.overflow(event_time))
    events = job.watermarked(
        validated.select(
            *BEHAVIOR.columns, **windows.span(event_time)
        ).events_and_rejects,
        job.delay(delay),
    )
    job.each_result(
        "results", emit_closed_window_events(events, slide, job.buckets), write_batch
    )
    return job.run()


def hot_items_live_board(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    size: int = ITEM_WINDOWS.size,
    slide: int = ITEM_WINDOWS.slide,
    n: int = TOP_ITEMS,
    mode: Mode = Mode.FINISH,
) -> Job:
    """Maintain provisional rankings in ``board`` for the windows containing ``as_of_s``, the latest view time."""
    job = Job(spark, [source], output, mode, size=size, slide=slide, n=n)
    windows = SlidingWindows(size, slide)
    leaderboard = job.snapshot_table("board")

    def refresh_leaderboard(batch: MicroBatch) -> None:
        previous_top_n = leaderboard.before(
            batch.batch_id, f"{_RANKING_SCHEMA}, as_of_s long"
        )
        max_event_time = (
            batch.rows.select("epoch_s")
            .union(previous_top_n.select("as_of_s"))
            .agg(F.max("epoch_s"))
        )
        as_of = F.lit(max_event_time.first()[0]).cast("long")
        counts = select_top_n_candidates(
            clip_spans(batch.rows, windows, after=as_of), windows, "item_id", n
        )
        ranked = rank_in_sql(
            merge_with_current_top_n(
                counts, previous_top_n.where(F.col("window_end") > as_of)
            ),
            n,
        )
        leaderboard.write(batch.batch_id, ranked.withColumn("as_of_s", as_of))

    job.each_result(
        "board",
        _read_view_count_updates(job, source, windows, 0),
        refresh_leaderboard,
        "update",
    )
    return job.run(ends=False)


def hot_items_backfill(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    first_day: date | None = None,
    last_day: date | None = None,
    size: int = ITEM_WINDOWS.size,
    slide: int = ITEM_WINDOWS.slide,
    n: int = TOP_ITEMS,
    utc_offset: int = SHOP_UTC_OFFSET,
) -> DataFrame:
    """Backfill the ranking history table at ``output`` in batch, for all days or for a date range.

    The table is partitioned by ``local_day``, the day of a window's last second. Only events in the selected days'
    windows are read, and other partitions are left unchanged. Returns the full table.
    """
    start = local_midnight(first_day, utc_offset) if first_day else EARLIEST
    end = local_midnight(last_day, utc_offset) + DAY if last_day else LATEST
    events = source.read(spark, BEHAVIOR).where(
        F.col("epoch_s").between(max(start - size, EARLIEST), end - 1)
    )
    ranked = hot_items(events, SlidingWindows(size, slide), n).where(
        F.col("window_end").between(start + 1, end)
    )
    ranked_with_day = storage.materialize(
        ranked.select(
            local_day(F.col("window_end") - 1, utc_offset).alias("local_day"), "*"
        )
    )

    def is_in_backfill_range(day: str) -> bool:
        return start <= parse_epoch_day(day) * DAY - utc_offset < end

    storage.replace_partitions(
        ranked_with_day, output, "local_day", also_if_empty=is_in_backfill_range
    )
    return (
        spark.read.schema(ranked_with_day.schema)
        .parquet(output)
        .select(*ranked_with_day.columns)
    )


def _prepare_item_views(events: DataFrame, windows: SlidingWindows) -> Intake:
    views = validate_rows(events, ["behavior", "item_id", "epoch_s"]).where(is_view())
    return views.without_overflow(windows.overflow(F.col("epoch_s")))


def _count_views(views: DataFrame, windows: SlidingWindows, buckets: int) -> DataFrame:
    return sum_sliding_windows(views, windows, ["item_id"], buckets, cnt=F.count("*"))


def _read_view_count_updates(
    job: Job, source: Source, windows: SlidingWindows, delay: int | None
) -> DataFrame:
    views = prepare_count_input(
        _prepare_item_views(read_typed_stream(job, source, BEHAVIOR), windows),
        windows,
        ["item_id"],
    )
    return emit_updated_panes(
        job.watermarked(views, delay), "item_id", windows.slide, job.buckets
    )


def _rank_lines(
    job: Job,
    lines: DataFrame,
    windows: SlidingWindows,
    n: int,
    delay: int | None,
    redelivers: bool = False,
) -> Job:
    rankings = job.append_table("rankings")
    reports = job.append_table("reports", "text")
    delay = job.delay(delay)
    event_time = F.col("epoch_s")
    dedup_key = MESSAGE_KEY if redelivers else []

    def write_batch(batch: MicroBatch) -> None:
        rankings.write(batch.batch_id, batch.rows)
        reports.write(
            batch.batch_id,
            format_report_text(build_ranking_reports(batch.rows, "item_id", "Item")),
        )

    source_columns = lines.drop("split_start").columns
    parsed = Intake(
        parse_delimited(lines, BEHAVIOR),
        all_not_null("reason"),
        F.col("reason"),
        source_columns,
    )
    views = (
        parsed.where(is_view())
        .without_overflow(windows.overflow(event_time))
        .select(*dedup_key, "item_id", "epoch_s")
    )
    events = job.watermarked(views.events, delay)
    if redelivers:
        # All deliveries of a message share an event time, so its dedup state can be evicted when its slide closes.
        events = aggregate_closed_windows(
            with_first_window(events, windows),
            [*dedup_key, "item_id"],
            epoch_s=F.min(event_time),
        )
    ranked = rank_closed_windows(
        _count_views(events, windows, job.buckets), "item_id", n
    )
    side_output = job.set_aside(
        views, delay, windows.end_after(event_time), once=redelivers
    )
    job.each_result("rankings", union_by_name(ranked, side_output), write_batch)
    return job.run()
