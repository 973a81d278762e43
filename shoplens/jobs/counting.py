"""Shared helpers for jobs that compute windowed counts using a ring buffer of panes."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.operators.ranking import expand_top_n_candidates
from shoplens.operators.windows import SlidingWindows, explode_spans, window_totals
from shoplens.stateful.panes import emit_closed_window_panes
from shoplens.streaming.intake import Intake
from shoplens.streaming.job import Job


def prepare_count_input(
    events: Intake,
    windows: SlidingWindows,
    keys: Sequence[str],
    event_time: Column | None = None,
) -> DataFrame:
    """Project each event to its ``keys``, event time, window span and a ``cnt`` of 1, retaining rejected rows."""
    event_time = F.col("epoch_s") if event_time is None else event_time
    validated_events = events.without_overflow(windows.overflow(event_time))
    return validated_events.select(
        *keys, epoch_s=event_time, **windows.span(event_time), cnt=F.lit(1).cast("long")
    ).events_and_rejects


def append_counts(
    job: Job,
    events: DataFrame,
    windows: SlidingWindows,
    keys: Sequence[str],
    delay: int | None,
    add_labels: Callable[[DataFrame], DataFrame] = lambda counts: counts,
) -> None:
    """Count the events from :func:`prepare_count_input` and append to ``counts`` as each window closes."""

    def aggregate_panes(panes: DataFrame) -> DataFrame:
        if windows.size == windows.slide:
            return panes.groupBy(F.col("last_end").alias("window_end"), *keys).agg(
                F.sum("cnt").alias("cnt")
            )
        return explode_spans(
            window_totals(panes, windows, keys, cnt=F.sum("cnt")), windows
        )

    closed_window_panes = emit_closed_window_panes(
        job.watermarked(events, delay), keys, windows.slide, job.buckets
    )
    job.append_results(
        "counts", closed_window_panes, lambda panes: add_labels(aggregate_panes(panes))
    )


def select_top_n_candidates(
    updated_panes: DataFrame, windows: SlidingWindows, key: str, n: int
) -> DataFrame:
    """Return a micro-batch's updated counts, by ``window_end`` and ``key``, that could rank in the top ``n``."""
    totals = window_totals(updated_panes, windows, [key], cnt=F.sum("cnt"))
    return expand_top_n_candidates(totals, windows, [F.desc("cnt"), key], n)


def merge_with_current_top_n(counts: DataFrame, current_top_n: DataFrame) -> DataFrame:
    """Merge the updated ``counts`` with ``current_top_n``, keeping the highest count per window and key.

    Counts only increase, so a window's new top N is always contained in these two inputs.
    """
    candidates = counts.unionByName(current_top_n.select(*counts.columns))
    return candidates.groupBy(*counts.drop("cnt").columns).agg(
        F.max("cnt").alias("cnt")
    )
