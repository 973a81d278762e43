"""Streaming detection of suspicious login activity."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.analytics.logins import build_streak_warnings
from shoplens.functions.events import is_failure
from shoplens.operators.patterns import Pattern, Step
from shoplens.operators.timeline import EVENT_ORDER
from shoplens.stateful.keyed import StateUpdate, with_keyed_state
from shoplens.stateful.ordering import process_ordered_segments
from shoplens.stateful.patterns import SLICE_SECONDS, detect_pattern_matches
from shoplens.stateful.rows import (
    find_session_starts,
    watermark_has_passed,
    concat_and_sort,
    mark_key_starts,
    saturating_add,
    get_run_start_indices,
    replace_columns,
)


def detect_consecutive_failures(
    logins: DataFrame,
    num_failures: int,
    within_seconds: int,
    buckets: int,
    slice_seconds: int = SLICE_SECONDS,
) -> DataFrame:
    """Detect every run of ``num_failures`` consecutive failed logins by a user in less than ``within_seconds``."""
    steps = [
        Step(f"fail_{step_no}", is_failure(), directly=True)
        for step_no in range(1, num_failures + 1)
    ]
    return detect_pattern_matches(
        logins, ["user_id"], Pattern(steps, within_seconds), buckets, slice_seconds
    )


def format_failure_warnings(
    matches: DataFrame, num_failures: int, message: str
) -> DataFrame:
    """Format the output of :func:`detect_consecutive_failures` as warnings."""
    streak_bounds = {
        "first_s": F.col("epoch_s"),
        "epoch_s": F.col(f"fail_{num_failures}_s"),
        "seq": F.col(f"fail_{num_failures}_seq"),
    }
    return build_streak_warnings(matches.withColumns(streak_bounds), message)


def summarize_logins_per_second(logins: DataFrame, buckets: int) -> DataFrame:
    """Reduce logins to at most two rows per user and second, once the watermark has passed that second.

    One row is the last non-failed login, which resets any preceding failures and has zero ``fails``. The other is the
    first failure after it, with ``fails`` counting the failures from that row onward.
    """
    flagged = logins.withColumn("_failed", is_failure())
    return process_ordered_segments(
        flagged,
        "user_id",
        EVENT_ORDER,
        1,
        buckets,
        _aggregate_by_second,
        {"fails": "long"},
    )


def detect_failure_bursts(
    login_summaries: DataFrame, span: int, min_fails: int, buckets: int
) -> DataFrame:
    """Emit the first failure of each burst with at least ``min_fails`` failures and no other login within its ``span``.

    Expects the output of :func:`summarize_logins_per_second`.
    """
    update_fn = partial(_update_burst_state, span=span, min_fails=min_fails)
    return with_keyed_state(
        login_summaries, ["user_id"], buckets, update_fn, adds={"last_fail_s": "long"}
    )


def detect_new_ip_logins(sign_ins: DataFrame, buckets: int) -> DataFrame:
    """Emit a user's first sign-in from each IP except their first IP, with the prior IP count as ``known_ips``.

    Only rows flagged ``_is_news`` can be emitted; the rest are history and sort before them. Late sign-ins are
    evaluated against the state on arrival. The state holds one row per user and IP and never expires.
    """
    return with_keyed_state(
        sign_ins,
        ["user_id"],
        buckets,
        _update_known_ips,
        adds={"known_ips": "long"},
        combine=_deduplicate_by_user_ip,
    )


def _aggregate_by_second(logins: pa.Table, is_first: np.ndarray) -> pa.Table:
    is_failed = logins["_failed"].to_numpy()
    row_indices = np.arange(len(logins))
    end_indices = np.flatnonzero(np.roll(is_first, -1))
    last_run_starts = get_run_start_indices(is_first | ~is_failed)[end_indices]
    first_failure_indices = last_run_starts + ~is_failed[last_run_starts]
    failure_counts = np.zeros_like(row_indices)
    failure_counts[first_failure_indices[is_failed[end_indices]]] = (
        end_indices - first_failure_indices + 1
    )[is_failed[end_indices]]
    return replace_columns(logins, fails=failure_counts).filter(
        (failure_counts > 0) | np.isin(row_indices, last_run_starts)
    )


def _update_burst_state(
    kept: pa.Table, new: pa.Table, watermark: int, span: int, min_fails: int
) -> StateUpdate:
    rows = concat_and_sort([kept, new], "user_id", *EVENT_ORDER, "fails")
    event_times = rows["epoch_s"].to_numpy()
    failure_counts = rows["fails"].to_numpy()
    is_key_start = mark_key_starts(rows, ["user_id"])
    is_failed = failure_counts > 0
    is_session_start = find_session_starts(
        is_key_start | ~is_failed | ~np.roll(is_failed, 1), event_times, span
    )
    start_indices = np.flatnonzero(is_session_start)
    end_indices = np.flatnonzero(np.roll(is_session_start, -1))

    # A non-failed login forms its own session, which closes at the end of that second.
    deadlines = saturating_add(
        event_times[start_indices], span * is_failed[start_indices]
    )
    next_times = np.roll(event_times, -1)[end_indices]
    is_interrupted = ~np.roll(is_key_start, -1)[end_indices] & (next_times <= deadlines)
    finalize_at = saturating_add(np.where(is_interrupted, next_times, deadlines), 1)
    is_final = finalize_at <= watermark
    failure_totals = np.add.reduceat(failure_counts, start_indices)
    bursts = replace_columns(
        rows.take(start_indices),
        last_fail_s=event_times[end_indices],
        fails=failure_totals,
    )
    results = bursts.filter(
        is_final
        & is_failed[start_indices]
        & ~is_interrupted
        & (failure_totals >= min_fails)
    )
    return StateUpdate(
        results,
        rows.filter(np.repeat(~is_final, end_indices - start_indices + 1)),
        finalize_at[~is_final],
    )


def _deduplicate_by_user_ip(sign_ins: pa.Table) -> pa.Table:
    rows = concat_and_sort([sign_ins], "user_id", "ip", "_is_news", *EVENT_ORDER)
    return rows.filter(mark_key_starts(rows, ["user_id", "ip"]))


def _update_known_ips(kept: pa.Table, new: pa.Table, watermark: int) -> StateUpdate:
    rows = concat_and_sort(
        [_deduplicate_by_user_ip(pa.concat_tables([kept, new]))],
        "user_id",
        "_is_news",
        *EVENT_ORDER,
    )
    known_ip_counts = np.arange(len(rows)) - get_run_start_indices(
        mark_key_starts(rows, ["user_id"])
    )
    is_candidate = rows["_is_news"].to_numpy()
    finalize_at = saturating_add(rows["epoch_s"], 1)
    is_pending = is_candidate & (finalize_at > watermark)
    results = replace_columns(rows, known_ips=known_ip_counts).filter(
        is_candidate & ~is_pending & (known_ip_counts > 0)
    )
    return StateUpdate(
        results, replace_columns(rows, _is_news=is_pending), finalize_at[is_pending]
    )
