"""Replay stored requests to measure how late data affects the page ranking.

A request's watermark is the maximum event time of all earlier arrivals, minus ``delay``. A window is emitted when the
watermark reaches its end, and it accepts late requests for another ``lateness`` seconds.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.analytics.pages import PAGE_WINDOWS, TOP_PAGES, filter_page_requests
from shoplens.functions.times import MINUTE, to_epoch_seconds
from shoplens.operators.ranking import top_per_window
from shoplens.operators.timeline import (
    Timeline,
    running_row_number,
    with_max_event_time,
)
from shoplens.operators.windows import (
    SlidingWindows,
    clip_spans,
    explode_spans,
    window_totals,
    with_span,
)
from shoplens.storage import materialize

REQUEST_WATERMARK_DELAY = 1
ALLOWED_LATENESS = MINUTE


def classify_request_lateness(
    requests: DataFrame,
    windows: SlidingWindows = PAGE_WINDOWS,
    delay: int = REQUEST_WATERMARK_DELAY,
    lateness: int = ALLOWED_LATENESS,
) -> DataFrame:
    """Classify each page request as ``too_late`` (all its windows closed), ``late`` (some emitted) or ``on_time``."""
    status = (
        F.when(F.col("last_end") + lateness <= _watermark(), "too_late")
        .when(F.col("first_end") <= _watermark(), "late")
        .otherwise("on_time")
    )
    return _get_watermarked_requests(requests, windows, delay).select(
        "seq", "url", "epoch_ms", "watermark_ms", status.alias("status")
    )


def compute_late_count_updates(
    requests: DataFrame,
    windows: SlidingWindows = PAGE_WINDOWS,
    delay: int = REQUEST_WATERMARK_DELAY,
    lateness: int = ALLOWED_LATENESS,
) -> DataFrame:
    """Compute the updated count for each late request in each emitted window that still accepts it.

    Watermarks never decrease, so all of a window's on-time requests precede its late ones. An updated count is the
    initially emitted count plus the request's row number among the late requests.
    """
    watermarked = materialize(
        _get_watermarked_requests(requests, windows, delay).drop("epoch_ms")
    )
    on_time = clip_spans(watermarked, windows, after=_watermark())
    late = clip_spans(
        watermarked.dropna(subset="watermark_ms"),
        windows,
        after=_watermark() - lateness,
        by=_watermark(),
    )

    flagged = on_time.withColumn("is_late", F.lit(False)).unionByName(
        late.withColumn("is_late", F.lit(True))
    )
    totals = window_totals(
        flagged,
        windows,
        ["url"],
        published=F.count_if(~F.col("is_late")),
        late=F.count_if("is_late"),
    )
    updated_windows = explode_spans(totals.where(F.col("late") > 0), windows)

    updates = Timeline.of(
        explode_spans(late, windows), ["url", "window_end"], ["seq"]
    ).running(place=running_row_number())
    updated_count = F.col("published") + F.col("place")
    return updates.hot_keys.join(updates.rows, updated_windows).select(
        "seq", "window_end", "url", updated_count.alias("cnt")
    )


def find_hot_page_revisions(
    requests: DataFrame,
    windows: SlidingWindows = PAGE_WINDOWS,
    n: int = TOP_PAGES,
    delay: int = REQUEST_WATERMARK_DELAY,
    lateness: int = ALLOWED_LATENESS,
) -> DataFrame:
    """Find the ranks whose page or count differs between a window's initial and final rankings."""
    is_final = F.col("is_final")
    versioned_requests = _get_watermarked_requests(requests, windows, delay).withColumn(
        "is_final", F.explode(F.lit([False, True]))
    )
    accepted = clip_spans(
        versioned_requests,
        windows,
        after=_watermark() - F.when(is_final, lateness).otherwise(0),
    )
    totals = window_totals(accepted, windows, ["is_final", "url"], cnt=F.count("*"))
    entry = F.struct("url", "cnt")
    comparison = (
        top_per_window(totals, windows, "url", "cnt", n, groups=["is_final"])
        .groupBy("window_end", "rank_no")
        .agg(
            F.max(F.when(~is_final, entry)).alias("first"),
            F.max(F.when(is_final, entry)).alias("final"),
        )
    )
    return comparison.where(~F.col("first").eqNullSafe(F.col("final"))).select(
        "window_end",
        "rank_no",
        *(
            F.col(version)[name].alias(f"{version}_{name}")
            for version in ("first", "final")
            for name in ("url", "cnt")
        ),
    )


def _get_watermarked_requests(
    requests: DataFrame, windows: SlidingWindows, delay: int
) -> DataFrame:
    """Return page requests with their window span and ``watermark_ms``. Other requests also advance the watermark."""
    with_max_time = with_max_event_time(
        requests.select("seq", "epoch_ms", "http_method", "url"),
        "epoch_ms",
        "latest_ms",
    )
    watermark_ms = F.col("latest_ms") - delay * 1000
    spans = with_span(filter_page_requests(with_max_time), windows)
    return spans.select(
        "seq",
        "url",
        "epoch_ms",
        watermark_ms.alias("watermark_ms"),
        "first_end",
        "last_end",
    )


def _watermark() -> Column:
    return to_epoch_seconds("watermark_ms")
