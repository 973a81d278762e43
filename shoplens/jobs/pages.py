"""Jobs that rank the most requested pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.analytics import pages
from shoplens.analytics.lateness import ALLOWED_LATENESS, REQUEST_WATERMARK_DELAY
from shoplens.analytics.pages import PAGE_WINDOWS, TOP_PAGES, format_page_reports
from shoplens.functions.events import all_not_null, is_page_request
from shoplens.functions.times import EARLIEST, to_epoch_seconds
from shoplens.jobs.counting import select_top_n_candidates, merge_with_current_top_n
from shoplens.jobs.ingest import (
    make_seq_assigner,
    get_rejected_lines,
    clear_valid_raw_lines,
)
from shoplens.operators.ranking import format_report_text, top_n
from shoplens.operators.timeline import with_max_event_time
from shoplens.operators.windows import (
    SPAN_COLS,
    SlidingWindows,
    clip_spans,
    merge_spans,
    with_span,
)
from shoplens.sources.feeds import WEB_REQUESTS
from shoplens.sources.lines import parse_access_log, filter_valid
from shoplens.sources.streams import Source, stream_lines
from shoplens.stateful.panes import emit_updated_panes, get_lateness_cutoff
from shoplens.storage import store
from shoplens.streaming.clock import clamp_event_time
from shoplens.streaming.job import Job, MicroBatch, Mode, union_by_name
from shoplens.streaming.tables import AppendTable

_COUNTED_SCHEMA = (
    "url string, first_end long, last_end long, cnt long, epoch_s long, latest_s long"
)
_RANKING_SCHEMA = "window_end long, rank_no int, url string, cnt long"


def hot_pages(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    size: int = PAGE_WINDOWS.size,
    slide: int = PAGE_WINDOWS.slide,
    n: int = TOP_PAGES,
    delay: int = REQUEST_WATERMARK_DELAY,
    lateness: int = ALLOWED_LATENESS,
    trust_future_times: bool = False,
    mode: Mode = Mode.FINISH,
) -> Job:
    """Rank pages from raw access-log lines.

    A window is written to ``rankings`` when the watermark reaches its end. Late requests update it for another
    ``lateness`` seconds, then its final report goes to ``reports``. Requests too late for all their windows go to
    ``too_late`` and malformed lines to ``quarantine``. Each line is checked against the watermark of the preceding
    lines, so results do not depend on micro-batch boundaries. A future-dated line cannot advance the watermark past
    the current time unless ``trust_future_times`` is set. ``board`` holds the rankings that may still change.
    """
    job = Job(
        spark, [source], output, mode, size=size, slide=slide, n=n, lateness=lateness
    )
    windows = SlidingWindows(size, slide)
    delay = job.delay(delay)
    counted_table = job.append_table("counted")
    rankings_table = job.upsert_table("rankings", ["window_end", "rank_no"])
    board_table = job.snapshot_table("board")
    reports_table = job.append_table("reports", "text")

    def update_rankings(batch: MicroBatch) -> None:
        current_top_n = board_table.before(batch.batch_id, _RANKING_SCHEMA)
        window_end = F.col("window_end")
        counts = merge_with_current_top_n(
            select_top_n_candidates(batch.rows, windows, "url", n), current_top_n
        )
        ranked = batch.cache(
            top_n(counts, [window_end], [F.desc("cnt"), "url"], n).select(
                *current_top_n.columns
            )
        )
        published = current_top_n.where(window_end <= batch.previous_watermark)
        rankings_table.write(
            batch.batch_id,
            ranked.where(window_end <= batch.watermark).join(
                published, ranked.columns, "anti"
            ),
        )
        is_final = window_end <= get_lateness_cutoff(batch.watermark, lateness)
        reports_table.write(
            batch.batch_id,
            format_report_text(format_page_reports(ranked.where(is_final))),
        )
        board_table.write(batch.batch_id, ranked.where(~is_final))

    _validate_and_count_requests(
        job, source, windows, delay, lateness, trust_future_times, counted_table
    )
    panes = job.follow("counted", _COUNTED_SCHEMA)
    panes = job.watermarked(
        panes, delay, F.col("latest_s"), is_kept=all_not_null("url")
    ).drop("latest_s")
    job.each_result(
        "rankings",
        emit_updated_panes(panes, "url", slide, job.buckets, lateness),
        update_rankings,
        "update",
    )
    return job.run()


def too_late_requests(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    size: int = PAGE_WINDOWS.size,
    slide: int = PAGE_WINDOWS.slide,
    delay: int = REQUEST_WATERMARK_DELAY,
    lateness: int = ALLOWED_LATENESS,
    trust_future_times: bool = False,
    mode: Mode = Mode.FINISH,
) -> Job:
    """Write the requests that :func:`hot_pages` would reject as late to ``too_late``, without computing rankings."""
    job = Job(spark, [source], output, mode, size=size, slide=slide, lateness=lateness)
    _validate_and_count_requests(
        job,
        source,
        SlidingWindows(size, slide),
        job.delay(delay),
        lateness,
        trust_future_times,
    )
    return job.run()


def hot_pages_report(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    size: int = PAGE_WINDOWS.size,
    slide: int = PAGE_WINDOWS.slide,
    n: int = TOP_PAGES,
) -> DataFrame:
    """Rank pages from stored requests as a batch job, writing reports to ``table`` and ``text`` in a new directory."""
    ranked = pages.rank_hot_pages(
        source.read(spark, WEB_REQUESTS), SlidingWindows(size, slide), n
    )
    reports = store(format_page_reports(ranked), f"{output}/table")
    format_report_text(reports).write.text(f"{output}/text")
    return reports


def _validate_and_count_requests(
    job: Job,
    source: Source,
    windows: SlidingWindows,
    delay: int,
    lateness: int,
    trust_future_times: bool,
    counted_table: AppendTable | None = None,
) -> None:
    """Route malformed and too-late requests to side outputs and write counts per URL and span to ``counted_table``.

    This is a separate query because a running maximum in arrival order cannot be computed upstream of a stateful
    operator. An extra row in ``counted_table`` propagates the micro-batch's maximum event time downstream.
    """
    too_late_table = job.append_table("too_late")
    quarantine_table = job.append_table("quarantine")
    assign_seq = make_seq_assigner(job)

    def process_batch(batch: MicroBatch) -> None:
        job.refuse_after_end(batch.watermark)
        batch.cache(batch.rows)
        lines = assign_seq(batch)
        quarantine_table.write(batch.batch_id, get_rejected_lines(lines))

        valid_requests = filter_valid(lines).select(
            "seq", "epoch_s", "clock_s", "ip", "page"
        )
        batch_watermark = F.lit(
            None if batch.watermark == EARLIEST else batch.watermark
        )
        row_watermark = F.greatest(F.col("latest_s") - delay, batch_watermark)
        page_requests = batch.cache(
            with_span(
                with_max_event_time(valid_requests, "clock_s", "latest_s").where(
                    all_not_null("page")
                ),
                windows,
            ).select(
                "seq",
                "epoch_s",
                "ip",
                F.col("page").alias("url"),
                row_watermark.alias("watermark_s"),
                *SPAN_COLS,
            )
        )
        lateness_cutoff = F.col("watermark_s") - lateness
        too_late_table.write(
            batch.batch_id,
            page_requests.where(F.col("last_end") <= lateness_cutoff).drop(*SPAN_COLS),
        )
        if counted_table:
            aggregates = dict(cnt=F.count("*"), epoch_s=F.max("epoch_s"))
            panes = merge_spans(
                clip_spans(page_requests, windows, after=lateness_cutoff),
                ["url"],
                **aggregates,
            )
            counted_table.write(
                batch.batch_id,
                union_by_name(
                    panes, valid_requests.agg(F.max("clock_s").alias("latest_s"))
                ),
            )

    lines = stream_lines(job.spark, source)
    parsed = clear_valid_raw_lines(parse_access_log(lines)).select(
        *lines.columns,
        "reason",
        "ip",
        F.when(is_page_request(), F.col("url")).alias("page"),
        F.when(~all_not_null("reason"), to_epoch_seconds()).alias("epoch_s"),
    )
    timestamped = parsed.withColumn(
        "clock_s", F.col("epoch_s") if trust_future_times else clamp_event_time()
    )
    job.each_batch(
        "requests", job.watermarked(timestamped, delay, F.col("clock_s")), process_batch
    )
