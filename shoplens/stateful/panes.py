"""Pane-based sliding windows: the state holds one row per key and slide, regardless of how much the windows overlap.

Each row carries the span of windows it belongs to (see :mod:`shoplens.operators.windows`). The start of the span
advances as windows close, and a pane is evicted once its span is empty. Late events still count toward open windows.
"""

from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.times import EARLIEST, LATEST, floor_div
from shoplens.operators.windows import SPAN_COLS
from shoplens.stateful.keyed import StateUpdate, with_keyed_state
from shoplens.stateful.rows import saturating_add, merged, replace_columns

_SLIDES_PER_PERIOD = 72

_merge_per_second = partial(merged, cnt="sum")
_merge_per_pane = partial(merged, cnt="sum", epoch_s="max")


def emit_closed_window_panes(
    events: DataFrame, keys: Sequence[str], slide: int, buckets: int
) -> DataFrame:
    """Emit each pane's ``cnt``, with its span clipped to the windows that close in this batch.

    The pane acts as a salt, distributing a single key or a global count across all buckets.
    """
    update_fn = partial(_close_windows, slide=slide, merge=_merge_per_pane)
    return with_keyed_state(
        events, [*keys, "last_end"], buckets, update_fn, combine=_merge_per_second
    )


def emit_closed_window_events(events: DataFrame, slide: int, buckets: int) -> DataFrame:
    """Emit each event once per batch that closes any of its windows, storing only one copy in state.

    Slides are grouped into periods with their own buckets, so a backlog is deserialized one period at a time.
    """
    period = floor_div(F.col("last_end"), _SLIDES_PER_PERIOD * slide)
    return with_keyed_state(
        events,
        ["seq"],
        buckets,
        partial(_close_windows, slide=slide, merge=pa.table),
        period=period,
    )


def emit_updated_panes(
    events: DataFrame, key: str, slide: int, buckets: int, lateness: int = 0
) -> DataFrame:
    """Emit all of a key's panes in the windows affected by its new events. Use ``update`` output mode.

    A window accepts events until the watermark is ``lateness`` seconds past its end.
    """
    update_fn = partial(_update_pane_state, key=key, slide=slide, lateness=lateness)
    return with_keyed_state(
        events,
        [key],
        buckets,
        update_fn,
        combine=_merge_per_second,
        output_mode="update",
    )


def get_lateness_cutoff(watermark: int, lateness: int) -> int:
    """Return the cutoff time: windows that end at or before it no longer accept events."""
    return LATEST if watermark == LATEST else max(watermark - lateness, EARLIEST)


def _close_windows(
    kept: pa.Table,
    new: pa.Table,
    watermark: int,
    slide: int,
    merge: Callable[[pa.Table], pa.Table],
) -> StateUpdate:
    panes = merge(
        pa.concat_tables([kept, _clip_to_open_windows(new, watermark, slide)])
    )
    closing_panes = _clip_spans(
        panes, EARLIEST, max(watermark - watermark % slide, EARLIEST)
    )
    open_panes = _clip_to_open_windows(panes, watermark, slide)
    return StateUpdate(
        merge(closing_panes),
        open_panes,
        open_panes["first_end"].to_numpy(),
        _get_late_rows(new, watermark),
    )


def _update_pane_state(
    kept: pa.Table, new: pa.Table, watermark: int, key: str, slide: int, lateness: int
) -> StateUpdate:
    cutoff = get_lateness_cutoff(watermark, lateness)
    accepted_rows = _clip_to_open_windows(new, cutoff, slide)
    panes = _merge_per_pane(
        pa.concat_tables([_clip_to_open_windows(kept, cutoff, slide), accepted_rows])
    )
    affected_spans = merged(
        accepted_rows.select([key, *SPAN_COLS]), first_end="min", last_end="max"
    ).rename_columns([key, "from", "to"])
    affected_panes = panes.join(
        affected_spans, key, join_type="inner", use_threads=False
    )
    results = _clip_spans(
        affected_panes.select(panes.column_names),
        affected_panes["from"].to_numpy(),
        affected_panes["to"].to_numpy(),
    )
    return StateUpdate(
        results,
        panes,
        saturating_add(panes["last_end"], lateness),
        _get_late_rows(new, cutoff),
    )


def _get_late_rows(new: pa.Table, cutoff: int) -> pa.Table:
    return new.filter(new["first_end"].to_numpy() <= cutoff)


def _clip_to_open_windows(spans: pa.Table, cutoff: int, slide: int) -> pa.Table:
    first_open_end = cutoff - cutoff % slide + slide
    return (
        _clip_spans(spans, first_open_end, LATEST)
        if first_open_end <= LATEST
        else spans[:0]
    )


def _clip_spans(
    spans: pa.Table, first: int | np.ndarray, last: int | np.ndarray
) -> pa.Table:
    first_end = np.maximum(spans["first_end"], first)
    last_end = np.minimum(spans["last_end"], last)
    return replace_columns(spans, first_end=first_end, last_end=last_end).filter(
        first_end <= last_end
    )
