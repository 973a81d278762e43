"""Arrow and NumPy helpers shared by state functions to process the rows of one hash bucket."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shoplens.functions.times import LATEST


def saturating_add(
    times: pa.ChunkedArray | np.ndarray, seconds: int | np.ndarray
) -> np.ndarray:
    """Add ``seconds`` to ``times``, capping the result at ``LATEST`` to avoid overflow."""
    return np.minimum(times, LATEST - seconds) + seconds


def watermark_has_passed(
    times: pa.ChunkedArray | np.ndarray, watermark: int
) -> np.ndarray:
    """Return a mask of the ``times`` that the watermark has passed, meaning all their events have arrived."""
    return saturating_add(times, 1) <= watermark


def concat_and_sort(tables: Sequence[pa.Table], *columns: str) -> pa.Table:
    """Concatenate ``tables`` and sort by ``columns`` in ascending order, with nulls last."""
    return pa.concat_tables(tables).sort_by([(name, "ascending") for name in columns])


def mark_key_starts(rows: pa.Table, keys: Sequence[str]) -> np.ndarray:
    """Return a mask of the first row for each key. ``rows`` must be sorted and have no null keys."""
    is_first = np.arange(len(rows)) == 0
    for key in keys if len(rows) else ():
        is_first[1:] |= pc.not_equal(rows[key][1:], rows[key][:-1]).to_numpy()
    return is_first


def get_run_start_indices(is_first: np.ndarray) -> np.ndarray:
    """For each row, return the index of the nearest row at or before it where ``is_first`` is true."""
    return np.flatnonzero(is_first)[np.cumsum(is_first) - 1]


def find_session_starts(
    reset_mask: np.ndarray, times: np.ndarray, span: int
) -> np.ndarray:
    """Mark the sorted rows that start a session, which lasts ``span`` seconds unless ``reset_mask`` starts another."""
    is_start, session_end = reset_mask.copy(), None
    for index, (is_reset, time) in enumerate(zip(reset_mask.tolist(), times.tolist())):
        if is_reset or time > session_end:
            is_start[index], session_end = True, time + span
    return is_start


def replace_columns(
    rows: pa.Table, **columns: np.ndarray | pa.ChunkedArray
) -> pa.Table:
    return pa.table(
        [columns.get(name, rows[name]) for name in rows.column_names],
        schema=rows.schema,
    )


def merged(rows: pa.Table, **measures: str) -> pa.Table:
    """Aggregate each of the ``measures`` with ``sum``, ``min`` or ``max``, grouping by all other columns."""
    keys = [name for name in rows.column_names if name not in measures]
    aggregated = rows.group_by(keys, use_threads=False).aggregate(
        list(measures.items())
    )
    return aggregated.rename_columns([*keys, *measures]).select(rows.column_names)
