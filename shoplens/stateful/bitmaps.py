"""Streaming unique visitor counts, using one bitmap per window."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.times import DAY, floor_div
from shoplens.stateful.keyed import StateUpdate, with_keyed_state
from shoplens.stateful.rows import (
    concat_and_sort,
    mark_key_starts,
    merged,
    replace_columns,
)

_WORD_COLUMNS = ["window_end", "_word", "_bits"]


def count_new_bits(views: DataFrame, buckets: int) -> DataFrame:
    """Set each view's ``bit`` in the bitmap for its ``window_end`` and emit each bucket's new bit count as ``gain``.

    The bitmap's 64-bit words are hash-partitioned across buckets, and only nonzero words are stored. A day's open
    windows therefore use at most ``buckets`` state rows, bounded in size by their bitmaps. Use ``update`` output mode.
    """
    word_columns = {
        "_word": F.shiftright("bit", 6),
        "_bits": F.expr("shiftleft(1L, int(bit & 63))"),
    }
    day = floor_div(F.col("window_end"), DAY)
    options = dict(
        adds={"gain": "long"}, period=day, combine=merged, output_mode="update"
    )
    return with_keyed_state(
        views.withColumns(word_columns).drop("bit"),
        ["_word"],
        buckets,
        _update_bitmap_state,
        **options
    )


def _update_bitmap_state(kept: pa.Table, new: pa.Table, watermark: int) -> StateUpdate:
    kept, new_words = (
        rows.select(_WORD_COLUMNS).filter(rows["window_end"].to_numpy() > watermark)
        for rows in (kept, new)
    )
    rows = concat_and_sort([kept, new_words], "window_end", "_word")
    start_indices = np.flatnonzero(mark_key_starts(rows, ["window_end", "_word"]))
    words = replace_columns(
        rows.take(start_indices),
        _bits=np.bitwise_or.reduceat(rows["_bits"].to_numpy(), start_indices),
    )
    count_deltas = merged(
        pa.concat_tables([_count_set_bits(words, 1), _count_set_bits(kept, -1)]),
        gain="sum",
    )
    results = count_deltas.filter(count_deltas["gain"].to_numpy() > 0)
    late_rows = new.filter(new["window_end"].to_numpy() <= watermark)
    return StateUpdate(results, words, words["window_end"].to_numpy(), late_rows)


def _count_set_bits(words: pa.Table, sign: int) -> pa.Table:
    counts = np.bitwise_count(words["_bits"].to_numpy().view(np.uint64)).astype(
        np.int64
    )
    return pa.table({"window_end": words["window_end"], "gain": sign * counts})
