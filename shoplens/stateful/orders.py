"""Streaming tracking of order payments and payment timeouts."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.analytics.orders import resolve_create_outcomes
from shoplens.functions.events import is_create, is_pay
from shoplens.operators.patterns import Pattern, Step
from shoplens.stateful.keyed import StateUpdate, with_keyed_state
from shoplens.stateful.patterns import detect_pattern_matches
from shoplens.stateful.rows import (
    find_session_starts,
    watermark_has_passed,
    concat_and_sort,
    mark_key_starts,
    saturating_add,
    merged,
    get_run_start_indices,
    replace_columns,
)


def match_creates_to_payments(
    events: DataFrame, timeout: int, buckets: int
) -> DataFrame:
    """Emit each create event once the watermark passes the order's next payment, or when it times out."""
    pattern = Pattern([Step("create", is_create()), Step("pay", is_pay())], timeout)
    return detect_pattern_matches(
        events, ["order_id"], pattern, buckets, with_timeouts=True
    )


def format_payment_outcomes(creates: DataFrame, timeout: int) -> DataFrame:
    """Format the output of :func:`match_creates_to_payments` with each order's deadline and status."""
    return resolve_create_outcomes(
        creates.withColumn("next_s", F.col("pay_s")), timeout
    )


def finalize_order_versions(
    versions: DataFrame, timeout: int, buckets: int
) -> DataFrame:
    """Emit each order's latest version once the watermark passes its create and pay times, or its deadline if unpaid.

    Only pending orders are kept in state. ``is_new`` is true in the output unless the order has a previous outcome.
    """
    return with_keyed_state(
        versions, ["order_id"], buckets, partial(_update_order_state, timeout=timeout)
    )


def aggregate_order_sessions(
    order_times: DataFrame, length: int, buckets: int
) -> DataFrame:
    """Emit the earliest ``create_s`` and ``pay_s`` per order session of ``length`` seconds, starting at ``epoch_s``."""
    return with_keyed_state(
        order_times,
        ["order_id"],
        buckets,
        partial(_update_session_state, length=length),
        combine=merged,
    )


def _update_order_state(
    kept: pa.Table, new: pa.Table, watermark: int, timeout: int
) -> StateUpdate:
    orders = merged(
        pa.concat_tables([kept, new]),
        create_s="min",
        pay_s="min",
        epoch_s="max",
        is_new="max",
    )
    latest_s = pc.max_element_wise(orders["create_s"], orders["pay_s"])
    finalize_at = saturating_add(
        latest_s, np.where(orders["pay_s"].is_null().to_numpy(), timeout, 1)
    )
    is_pending = finalize_at > watermark
    return StateUpdate(
        orders.filter(~is_pending), orders.filter(is_pending), finalize_at[is_pending]
    )


def _update_session_state(
    kept: pa.Table, new: pa.Table, watermark: int, length: int
) -> StateUpdate:
    is_late = watermark_has_passed(new["epoch_s"], watermark)
    rows = concat_and_sort(
        [merged(pa.concat_tables([kept, new.filter(~is_late)]))], "order_id", "epoch_s"
    )
    event_times = rows["epoch_s"].to_numpy()
    session_start_s = event_times[
        get_run_start_indices(
            find_session_starts(
                mark_key_starts(rows, ["order_id"]), event_times, length - 1
            )
        )
    ]
    is_closed = saturating_add(session_start_s, length) <= watermark
    results = merged(
        replace_columns(rows, epoch_s=session_start_s).filter(is_closed),
        create_s="min",
        pay_s="min",
    )
    return StateUpdate(
        results,
        rows.filter(~is_closed),
        saturating_add(session_start_s[~is_closed], length),
        new.filter(is_late),
    )
