"""Stream-stream interval join of payments and receipts."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.analytics.payments import PAY_COLUMN_ALIASES, RECEIPT_COLUMN_ALIASES
from shoplens.functions.times import EARLIEST, LATEST, floor_div
from shoplens.session import add_package_to_worker_path
from shoplens.stateful.rows import concat_and_sort, mark_key_starts
from shoplens.streaming.clock import DUE_TIME_COLUMN, with_due_time, never_late_due_time

_INTERVALS_PER_SLICE = 8


def interval_join_receipts(
    payments: DataFrame, receipts: DataFrame, before: int, after: int
) -> DataFrame:
    """Join each payment to its transaction's receipts from ``before`` seconds earlier to ``after`` seconds later.

    A range condition alone would compare every pair of rows for a hot transaction in one task. Instead, each receipt
    is assigned to its time slice, and each payment to the one or, rarely, two slices its interval overlaps. Adding the
    slice to the join key reduces skew and determines when state can be evicted. Within a slice, rows are grouped by
    second before comparison to keep bursts cheap.
    """
    if min(before, after) < 0:
        raise ValueError("the bounds of the interval cannot be negative")
    slice_length = _INTERVALS_PER_SLICE * (before + after + 1)

    def prepare_join_side(
        df: DataFrame, aliases: dict[str, str], array_column: str, slice_id: Column
    ) -> DataFrame:
        sliced = _group_by_second(df, aliases, array_column).withColumn(
            "_slice", slice_id
        )
        slice_end = F.try_multiply(F.col("_slice") + 1, F.lit(slice_length))
        return with_due_time(
            sliced, F.coalesce(F.try_add(slice_end, F.lit(before)), F.lit(LATEST))
        )

    lower_bound = F.coalesce(F.try_subtract("pay_s", F.lit(before)), F.lit(EARLIEST))
    upper_bound = F.coalesce(F.try_add("pay_s", F.lit(after)), F.lit(LATEST))
    overlapping_slices = F.sequence(
        floor_div(lower_bound, slice_length), floor_div(upper_bound, slice_length)
    )
    receipt_s = F.col("receipt_s")
    joined = prepare_join_side(
        payments, PAY_COLUMN_ALIASES, "payments", F.explode(overlapping_slices)
    ).join(
        prepare_join_side(
            receipts,
            RECEIPT_COLUMN_ALIASES,
            "receipts",
            floor_div(receipt_s, slice_length),
        ),
        ["tx_id", "_slice", DUE_TIME_COLUMN],
    )
    matched = joined.where(receipt_s.between(lower_bound, upper_bound))
    pairs = (
        matched.select("*", F.inline("payments"))
        .drop("payments")
        .select("*", F.inline("receipts"))
    )
    return pairs.select(
        "tx_id", *PAY_COLUMN_ALIASES.values(), *RECEIPT_COLUMN_ALIASES.values()
    )


def _group_by_second(
    df: DataFrame, aliases: dict[str, str], array_column: str
) -> DataFrame:
    """Group each Arrow batch by transaction and second, collecting each group's rows into ``array_column``."""
    add_package_to_worker_path(df.sparkSession)
    keys = ["tx_id", aliases["epoch_s"]]
    renamed = df.select("tx_id", *aliases).withColumnsRenamed(aliases)
    value_columns = renamed.drop(*keys).columns

    def group_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            sorted_rows = concat_and_sort([pa.table(batch)], *keys)
            start_indices = np.flatnonzero(mark_key_starts(sorted_rows, keys))
            structs = (
                sorted_rows.select(value_columns).to_struct_array().combine_chunks()
            )
            list_array = pa.ListArray.from_arrays(
                np.append(start_indices, len(sorted_rows)).astype(np.int32), structs
            )
            yield from sorted_rows.select(keys).take(start_indices).append_column(
                array_column, list_array
            ).to_batches()

    schema = renamed.select(
        *keys, F.array(F.struct(*value_columns)).alias(array_column)
    ).schema.toNullable()
    return renamed.mapInArrow(group_batches, schema).select(
        "*", never_late_due_time(df)
    )
