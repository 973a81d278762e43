"""Per-key event ordering without shuffling all of a key's events to one task.

Some analyses evaluate each event against the previous one, so a single task must eventually scan a key's timeline.
Before that scan, the timeline is split into short slices, bucketed independently and buffered until the watermark
passes. The rows a slice flushes together form a *segment*: it is complete and sorted, so it can be reduced to the few
rows that the scan needs.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.times import floor_div
from shoplens.stateful.keyed import StateUpdate, with_keyed_state
from shoplens.stateful.rows import (
    watermark_has_passed,
    concat_and_sort,
    mark_key_starts,
    saturating_add,
)

# Takes the sorted rows of the flushed segments and a boolean mask marking the first row of each segment.
type Summary = Callable[[pa.Table, np.ndarray], pa.Table]


def process_ordered_segments(
    events: DataFrame,
    key: str,
    order: Sequence[str],
    slice_seconds: int,
    buckets: int,
    summarize: Summary,
    added_columns: Mapping[str, str],
) -> DataFrame:
    """Buffer ``events`` until the watermark passes their event time, then sort them and apply ``summarize``.

    A key's segments never share a second and are emitted in event-time order. Late events go to a side output.
    """
    if slice_seconds < 1:
        raise ValueError("a slice lasts at least one second")
    sliced = events.withColumn("_slice", floor_div(F.col("epoch_s"), slice_seconds))
    update_fn = partial(
        _flush_ready_events, key=key, order=list(order), summarize=summarize
    )
    return with_keyed_state(
        sliced, [key, "_slice"], buckets, update_fn, adds=added_columns
    )


def _flush_ready_events(
    kept: pa.Table,
    new: pa.Table,
    watermark: int,
    key: str,
    order: list[str],
    summarize: Summary,
) -> StateUpdate:
    is_late = watermark_has_passed(new["epoch_s"], watermark)
    is_ready = watermark_has_passed(kept["epoch_s"], watermark)
    ready_rows = concat_and_sort([kept.filter(is_ready)], key, *order)
    pending_rows = pa.concat_tables([kept.filter(~is_ready), new.filter(~is_late)])
    results = summarize(ready_rows, mark_key_starts(ready_rows, [key, "_slice"]))
    return StateUpdate(
        results,
        pending_rows,
        saturating_add(pending_rows["epoch_s"], 1),
        new.filter(is_late),
    )
