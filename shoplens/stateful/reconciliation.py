"""Streaming one-to-one reconciliation of payments and receipts.

Consecutive entries of a transaction that can each match their predecessor form a *chain*, which is paired off from its
start. A ledger segment therefore needs only one bit of prior state: whether its first entry matches the transaction's
pending entry. Only the first and last entries of a segment go through that state, and the matches of the interior
entries are derived from the bit.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.analytics.payments import MATCHED, UNMATCHED_PAY, UNMATCHED_RECEIPT
from shoplens.operators.timeline import EVENT_ORDER
from shoplens.stateful.keyed import StateUpdate, with_keyed_state
from shoplens.stateful.ordering import process_ordered_segments
from shoplens.stateful.rows import (
    watermark_has_passed,
    concat_and_sort,
    mark_key_starts,
    saturating_add,
    get_run_start_indices,
    replace_columns,
)

LEDGER_SLICE_SECONDS = 60

_ENTRY_ORDER = (*EVENT_ORDER, "is_receipt")
_SIDE_COLUMNS = dict(seq="long", epoch_s="long", order_id="long", channel="binary")


def link_ledger_entries(
    ledger: DataFrame, before: int, after: int, buckets: int, slice_seconds: int
) -> DataFrame:
    """Emit entries the watermark has passed, with ``next_*`` columns from the next entry in the same chain and segment.

    ``stretch_s`` is the segment's start time. ``place`` is the entry's index in the segment, and ``link`` is its index
    in the chain.
    """
    position_columns = dict(
        stretch_s="long", place="long", link="long", is_last="boolean"
    )
    added_columns = position_columns | {
        f"next_{name}": data_type for name, data_type in _SIDE_COLUMNS.items()
    }
    link_fn = partial(_link_entries, before=before, after=after)
    return process_ordered_segments(
        ledger, "tx_id", _ENTRY_ORDER, slice_seconds, buckets, link_fn, added_columns
    )


def match_boundary_entries(
    entries: DataFrame, before: int, after: int, buckets: int
) -> DataFrame:
    """Match the boundary entries from :func:`link_ledger_entries` against their transaction's pending entry.

    State holds at most one pending entry per transaction, which is evicted on timeout. Each entry is emitted once, with
    ``is_taken`` indicating whether it was matched to the previous entry.
    """
    update_fn = partial(_update_pending_entries, before=before, after=after)
    return with_keyed_state(
        entries.where(_is_boundary_entry()),
        ["tx_id"],
        buckets,
        update_fn,
        adds={"is_taken": "boolean"},
    )


def filter_interior_entries(entries: DataFrame) -> DataFrame:
    """Return the interior entries from :func:`link_ledger_entries`, which bypass the pending-entry state."""
    return entries.where(~_is_boundary_entry())


def format_reconciliation_rows(entries: DataFrame) -> DataFrame:
    """Format a micro-batch of resolved boundary and interior entries as ``status``, payment and receipt columns."""
    segment_keys = ["tx_id", "stretch_s"]
    is_receipt = F.col("is_receipt")
    shifts_df = entries.where("is_taken AND place = 0 AND NOT is_last").select(
        *segment_keys, F.lit(1).alias("shift")
    )
    interior_df = filter_interior_entries(entries).join(shifts_df, segment_keys, "left")
    is_pair_start = (
        F.col("link")
        + F.zeroifnull(F.when(F.col("link") == F.col("place"), F.col("shift")))
    ) % 2 == 0
    leading_df = entries.where(~F.col("is_taken")).unionByName(
        interior_df.where(is_pair_start).drop("shift")
    )

    def build_side_columns(
        prefix: str, detail_name: str, data_type: str, is_current_side: Column
    ) -> list[Column]:
        def select_field(column: str) -> Column:
            return F.when(is_current_side, F.col(column)).otherwise(
                F.col(f"next_{column}")
            )

        detail = F.coalesce(detail_name, F.col(f"next_{detail_name}").cast(data_type))
        return [
            detail.alias(detail_name),
            select_field("seq").alias(f"{prefix}_seq"),
            select_field("epoch_s").alias(f"{prefix}_s"),
        ]

    status = (
        F.when(F.isnotnull("next_epoch_s"), MATCHED)
        .when(is_receipt, UNMATCHED_RECEIPT)
        .otherwise(UNMATCHED_PAY)
    )
    payment_cols = build_side_columns("pay", "order_id", "long", ~is_receipt)
    receipt_cols = build_side_columns("receipt", "channel", "string", is_receipt)
    return leading_df.select(
        "tx_id", status.alias("status"), *payment_cols, *receipt_cols
    )


def _is_boundary_entry() -> Column:
    return (F.col("place") == 0) | F.col("is_last")


def _link_entries(
    entries: pa.Table, is_first: np.ndarray, before: int, after: int
) -> pa.Table:
    can_match = ~is_first & _can_match_previous(entries, before, after)
    row_indices = np.arange(len(entries))
    segment_starts = get_run_start_indices(is_first)
    return replace_columns(
        entries,
        stretch_s=entries["epoch_s"].take(segment_starts),
        place=row_indices - segment_starts,
        link=row_indices - get_run_start_indices(~can_match),
        is_last=np.roll(is_first, -1),
        **_get_next_entry_columns(entries, can_match),
    )


def _update_pending_entries(
    slots: pa.Table, new: pa.Table, watermark: int, before: int, after: int
) -> StateUpdate:
    boundaries = concat_and_sort([slots, new], "tx_id", *_ENTRY_ORDER)
    segment_index, chain_index, is_last = (
        boundaries[name].to_numpy() for name in ("place", "link", "is_last")
    )
    is_first = mark_key_starts(boundaries, ["tx_id"])
    can_match = (
        ~is_first
        & (segment_index == 0)
        & _can_match_previous(boundaries, before, after)
    )

    # A chain grows by one link on entering a segment, and by all of the segment's links if it spans the whole segment.
    continues_chain = can_match | (
        ~is_first & (segment_index > 0) & (chain_index == segment_index)
    )
    link_counts = chain_index + can_match
    cumulative_links = np.cumsum(link_counts)
    matches_previous = (
        cumulative_links
        - (cumulative_links - link_counts)[get_run_start_indices(~continues_chain)]
    ) % 2 == 1

    boundaries, deadlines = replace_columns(
        boundaries, is_taken=matches_previous
    ), _get_match_deadlines(boundaries, before, after)
    is_pending = (
        ~matches_previous
        & np.roll(is_first, -1)
        & ~watermark_has_passed(deadlines, watermark)
    )
    last_entries = replace_columns(
        boundaries, **_get_next_entry_columns(boundaries, can_match)
    ).filter(is_last & ~is_pending)
    return StateUpdate(
        results=pa.concat_tables([boundaries.filter(~is_last), last_entries]),
        kept=replace_columns(boundaries, link=np.zeros_like(chain_index)).filter(
            is_pending
        ),
        wake_at=saturating_add(deadlines[is_pending], 1),
    )


def _get_match_deadlines(entries: pa.Table, before: int, after: int) -> np.ndarray:
    return saturating_add(
        entries["epoch_s"].to_numpy(),
        np.where(entries["is_receipt"].to_numpy(), before, after),
    )


def _can_match_previous(entries: pa.Table, before: int, after: int) -> np.ndarray:
    """Return a mask of entries that are of the opposite type to the previous entry and within its match deadline."""
    is_receipt = entries["is_receipt"].to_numpy()
    previous_deadlines = np.roll(_get_match_deadlines(entries, before, after), 1)
    return (is_receipt != np.roll(is_receipt, 1)) & (
        entries["epoch_s"].to_numpy() <= previous_deadlines
    )


def _get_next_entry_columns(
    entries: pa.Table, can_match: np.ndarray
) -> dict[str, pa.ChunkedArray]:
    next_indices = pa.array(
        np.arange(1, len(entries) + 1), mask=~np.roll(can_match, -1)
    )
    return {f"next_{name}": entries[name].take(next_indices) for name in _SIDE_COLUMNS}
