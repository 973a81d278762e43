"""Page popularity and navigation analytics over web requests."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.events import all_not_null, is_page_request
from shoplens.functions.times import HOUR, MINUTE, period_end, to_epoch_seconds
from shoplens.operators.graphs import page_rank
from shoplens.operators.ranking import build_ranking_reports, top_per_window
from shoplens.operators.skew import salted_lookup_join
from shoplens.operators.timeline import Timeline
from shoplens.operators.windows import (
    SlidingWindows,
    count_per_window,
    window_totals,
    with_span,
)
from shoplens.storage import materialize

PAGE_WINDOWS = SlidingWindows(size=10 * MINUTE, slide=5)
TOP_PAGES = 3
MAX_TRANSITION_GAP = 30 * MINUTE

# The error of a frequent-items sketch with m counters is at most this constant times total / m.
_SKETCH_ERROR_FACTOR = 3.5


def filter_page_requests(requests: DataFrame) -> DataFrame:
    """Keep page requests with a non-null event time and add ``epoch_s``."""
    return requests.where(is_page_request() & all_not_null("epoch_ms")).withColumn(
        "epoch_s", to_epoch_seconds()
    )


def count_url_views(
    requests: DataFrame, windows: SlidingWindows = PAGE_WINDOWS
) -> DataFrame:
    """Count page requests per URL and window."""
    return count_per_window(filter_page_requests(requests), windows, ["url"])


def rank_hot_pages(
    requests: DataFrame, windows: SlidingWindows = PAGE_WINDOWS, n: int = TOP_PAGES
) -> DataFrame:
    """Return the ``n`` most requested pages per window, including all late-arriving requests."""
    totals = window_totals(
        with_span(filter_page_requests(requests), windows),
        windows,
        ["url"],
        cnt=F.count("*"),
    )
    return top_per_window(totals, windows, "url", "cnt", n)


def format_page_reports(ranked: DataFrame) -> DataFrame:
    return build_ranking_reports(ranked, "url", "URL")


def find_heavy_hitter_pages(
    requests: DataFrame, size: int = HOUR, min_share: float = 0.01
) -> DataFrame:
    """Find pages with at least ``min_share`` of a period's requests, using one fixed-size sketch per period.

    The error in ``est_cnt`` is at most 1/8 of that share, and the reporting threshold is 3/4 of it. As a result,
    there are no false negatives, and no page with less than half of ``min_share`` is reported.
    """
    top_k = math.ceil(2 / min_share)
    num_counters = math.ceil(8 * _SKETCH_ERROR_FACTOR / min_share)
    sketches = (
        filter_page_requests(requests)
        .groupBy(period_end(size).alias("window_end"))
        .agg(
            F.call_function(
                "approx_top_k", F.col("url"), F.lit(top_k), F.lit(num_counters)
            ).alias("leaders"),
            F.count("*").alias("total"),
        )
    )
    candidates = sketches.select(
        "window_end", F.inline("leaders").alias("url", "est_cnt"), "total"
    )
    return candidates.where(F.col("est_cnt") >= 0.75 * min_share * F.col("total"))


def count_page_transitions(
    requests: DataFrame, max_gap: int = MAX_TRANSITION_GAP
) -> DataFrame:
    """Count transitions between each IP's consecutive pages, excluding reloads and gaps over ``max_gap`` seconds."""
    visits = (
        filter_page_requests(requests)
        .where(all_not_null("ip"))
        .select("ip", "epoch_ms", "seq", "url")
    )
    with_previous = Timeline.of(visits, ["ip"], ["epoch_ms", "seq"]).nearby(
        lambda window: {
            "from_url": F.lag("url").over(window),
            "from_ms": F.lag("epoch_ms").over(window),
        },
        behind=1,
    )
    is_transition = (F.col("from_url") != F.col("url")) & (
        F.col("epoch_ms") - F.col("from_ms") <= max_gap * 1000
    )
    transitions = materialize(
        with_previous.rows.where(is_transition)
        .groupBy("from_url", F.col("url").alias("to_url"))
        .agg(F.count("*").alias("moves"))
    )
    exits = transitions.groupBy("from_url").agg(F.sum("moves").alias("exits"))
    exit_share = F.col("moves") / F.col("exits")
    return salted_lookup_join(transitions, exits, ["from_url"]).select(
        "from_url", "to_url", "moves", exit_share.alias("exit_share")
    )


def compute_page_rank(
    requests: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank over the transition graph from :func:`count_page_transitions`."""
    edges = (
        count_page_transitions(requests)
        .select("from_url", "to_url", "exit_share")
        .toDF("source", "target", "share")
    )
    return page_rank(edges, iterations, damping).withColumnRenamed("node", "url")
