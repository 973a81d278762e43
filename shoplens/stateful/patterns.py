"""Streaming pattern matching over each key's event sequence.

Event time is split into slices, and each slice evaluates the candidate matches that start in it. Rows near the start of
a slice are replicated to the previous one, so slices are independent and a hot key can use one task per slice.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.times import HOUR, floor_div
from shoplens.operators.patterns import Pattern
from shoplens.operators.timeline import EVENT_ORDER
from shoplens.stateful.keyed import StateUpdate, with_keyed_state
from shoplens.stateful.rows import (
    watermark_has_passed,
    concat_and_sort,
    mark_key_starts,
    saturating_add,
    replace_columns,
)

SLICE_SECONDS = 6 * HOUR


def detect_pattern_matches(
    events: DataFrame,
    keys: Sequence[str],
    pattern: Pattern,
    buckets: int,
    slice_seconds: int = SLICE_SECONDS,
    with_timeouts: bool = False,
) -> DataFrame:
    """Emit the first event of each match, with the pattern's columns, once the watermark passes the end of the match.

    If ``with_timeouts`` is set, events that satisfy the first step but never complete a match are also emitted on
    timeout, with null pattern columns. Keys and event times must not be null. Late events are excluded from matching.
    """
    slice_length = max(slice_seconds, pattern.within)
    is_near_slice_start = F.pmod("epoch_s", slice_length) < pattern.within - 1
    is_primary_copy = F.explode(
        F.when(is_near_slice_start, F.lit([True, False])).otherwise(F.lit([True]))
    )
    step_conditions = {f"_fits_{step.name}": step.fits for step in pattern.steps}
    period = floor_div(F.col("epoch_s"), slice_length) - (~F.col("_is_undecided")).cast(
        "long"
    )

    steps = [(step.name, step.directly) for step in pattern.steps]
    update_fn = partial(
        _update_pattern_state,
        keys=list(keys),
        steps=steps,
        span=pattern.within - 1,
        with_timeouts=with_timeouts,
    )
    sliced = events.withColumns(step_conditions).withColumn(
        "_is_undecided", is_primary_copy
    )
    return with_keyed_state(
        sliced,
        keys,
        buckets,
        update_fn,
        adds=dict.fromkeys(pattern.columns, "long"),
        period=period,
    )


def _update_pattern_state(
    kept: pa.Table,
    new: pa.Table,
    watermark: int,
    keys: Sequence[str],
    steps: Sequence[tuple[str, bool]],
    span: int,
    with_timeouts: bool,
) -> StateUpdate:
    is_late = watermark_has_passed(new["epoch_s"], watermark)
    rows = concat_and_sort([kept, new.filter(~is_late)], *keys, *EVENT_ORDER)
    event_times = rows["epoch_s"].to_numpy()
    key_ids = np.cumsum(mark_key_starts(rows, keys))
    start_indices = np.flatnonzero(
        rows["_is_undecided"].to_numpy() & rows[f"_fits_{steps[0][0]}"].to_numpy()
    )
    deadlines = saturating_add(event_times[start_indices], span)

    step_indices, is_complete = [start_indices], np.ones(len(start_indices), bool)
    for name, must_be_adjacent in steps[1:]:
        matching_indices = np.append(
            np.flatnonzero(rows[f"_fits_{name}"].to_numpy()), len(rows)
        )
        next_indices = matching_indices[
            np.searchsorted(matching_indices, step_indices[-1], "right")
        ]
        is_complete &= (next_indices < len(rows)) & (
            (next_indices == step_indices[-1] + 1) | (not must_be_adjacent)
        )
        step_indices.append(np.minimum(next_indices, len(rows) - 1))
    is_complete &= (key_ids[step_indices[-1]] == key_ids[start_indices]) & (
        event_times[step_indices[-1]] <= deadlines
    )

    finalize_at = saturating_add(
        np.where(is_complete, event_times[step_indices[-1]], deadlines), 1
    )
    is_final = finalize_at <= watermark
    should_emit = is_final & (is_complete | with_timeouts)
    match_columns = {
        f"{name}_{suffix}": rows[column].take(
            pa.array(indices[should_emit], mask=~is_complete[should_emit])
        )
        for (name, _), indices in zip(steps, step_indices)
        for suffix, column in (("seq", "seq"), ("s", "epoch_s"))
    }
    is_pending = np.zeros(len(rows), bool)
    is_pending[start_indices[~is_final]] = True
    should_retain = saturating_add(event_times, span + 1) > watermark
    return StateUpdate(
        results=replace_columns(rows.take(start_indices[should_emit]), **match_columns),
        kept=replace_columns(rows, _is_undecided=is_pending).filter(should_retain),
        wake_at=np.append(
            finalize_at[~is_final],
            np.sort(saturating_add(event_times[should_retain], span + 1))[-1:],
        ),
        late=new.filter(is_late & new["_is_undecided"].to_numpy()),
    )
