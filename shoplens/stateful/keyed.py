"""Wrapper around ``applyInPandasWithState`` with event-time timeouts, for update functions on Arrow tables.

Calling Python costs about a millisecond per state row, so each state row holds a hash bucket of keys that the function
processes in one call. Spark stores the state, fires the timers and restores both after a failure.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from shoplens.session import add_package_to_worker_path
from shoplens.streaming.clock import (
    DUE_TIME_COLUMN,
    never_late_due_time,
    to_timeout_ms,
    watermark_to_epoch_seconds,
)
from shoplens.streaming.intake import LATE_OUTPUT_COLUMN, get_side_output_columns

_ROWS_PER_FRAME = 10_000
_COMPRESSION_MIN_ROWS = 1_000


class StateUpdate(NamedTuple):
    """Rows to emit, rows to keep in state, timeout timestamps in epoch seconds, and late input rows."""

    results: pa.Table
    kept: pa.Table
    wake_at: np.ndarray
    late: pa.Table | None = None


def with_keyed_state(
    events: DataFrame,
    keys: Sequence[Column | str],
    buckets: int,
    update_fn: Callable[[pa.Table, pa.Table, int], StateUpdate],
    *,
    adds: Mapping[str, str] | None = None,
    period: Column | None = None,
    combine: Callable[[pa.Table], pa.Table] | None = None,
    output_mode: str = "append",
) -> DataFrame:
    """Call ``update_fn(kept, new, watermark)`` whenever a bucket of a watermarked stream receives rows or times out.

    All tables have the columns of ``events`` plus those in ``adds``, with strings cast to binary. A bucket's state is
    removed once it is empty. Each ``period`` has its own buckets, and ``combine`` pre-aggregates before the shuffle.
    Rejected and late rows pass through as side outputs, so one read of the source serves all outputs.
    Columns prefixed with an underscore are internal and dropped from the output.
    """
    add_package_to_worker_path(events.sparkSession)
    side_output_columns = get_side_output_columns(events)
    input_types = dict(events.drop(DUE_TIME_COLUMN, *side_output_columns).dtypes)
    encoded = events.select(
        *(
            F.col(name).cast("binary") if dtype == "string" else name
            for name, dtype in input_types.items()
        ),
        F.coalesce(*map(F.to_json, side_output_columns), F.lit("")).alias("_reject"),
    )
    spark_schema = StructType(encoded.schema.fields[:-1])
    for name, dtype in (adds or {}).items():
        spark_schema.add(name, dtype)
    arrow_schema = pa.schema(
        field.with_nullable(True) for field in to_arrow_schema(spark_schema)
    )
    output_schema = (
        StructType(list(spark_schema))
        .add("_is_late", "boolean")
        .add("_reject", "string")
        .toNullable()
    )
    output_columns = pd.Index(output_schema.names)

    def combine_events(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_event = pc.equal(batch["_reject"], "")
            combined = combine(
                pa.table(batch.filter(is_event).drop_columns("_reject"))
            ).select(list(input_types))
            yield from combined.append_column(
                "_reject", pa.repeat("", len(combined))
            ).cast(batch.schema).to_batches()
            yield batch.filter(pc.invert(is_event))

    def update_bucket(
        _: tuple, frames: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        input_tables = [arrow_schema.empty_table()]
        side_outputs = []
        for frame in () if state.hasTimedOut else frames:
            rejects = frame["_reject"].to_numpy()
            input_tables.append(
                _pandas_to_arrow(frame, arrow_schema).filter(rejects == "")
            )
            side_outputs.append(
                pa.table({"_reject": pa.array(rejects[rejects != ""], pa.string())})
            )
        state_rows = unpack_state(state.get[0]) if state.exists else input_tables[0]
        update = update_fn(
            state_rows,
            pa.concat_tables(input_tables),
            watermark_to_epoch_seconds(state.getCurrentWatermarkMs()),
        )

        if len(update.kept):
            state.update((_serialize_state(update.kept),))
            if len(update.wake_at):
                state.setTimeoutTimestamp(to_timeout_ms(int(update.wake_at.min())))
        else:
            state.remove()
        if update.late is not None:
            side_outputs.append(
                update.late.append_column("_is_late", pa.repeat(True, len(update.late)))
            )
        for rows in (update.results, *side_outputs):
            yield from (
                _arrow_to_pandas(batch, output_columns)
                for batch in rows.to_batches(_ROWS_PER_FRAME)
                if len(batch)
            )

    if combine:
        encoded = encoded.mapInArrow(combine_events, encoded.schema.toNullable())
    # pandas casts integer columns containing nulls to float, so encode their nulls in a separate bitmask column.
    integer_columns = [
        name for name, dtype in input_types.items() if dtype.endswith("int")
    ]
    null_bitmask_sql = " + ".join(
        f"nvl2({name}, 0L, {1 << list(input_types).index(name)}L)"
        for name in integer_columns
    )
    grouped = encoded.select(
        F.pmod(F.xxhash64(*keys, "_reject"), buckets).alias("_bucket"),
        F.coalesce(*([] if period is None else [period]), F.lit(0))
        .cast("long")
        .alias("_period"),
        *(
            F.zeroifnull(name).alias(name) if name in integer_columns else name
            for name in encoded.columns
        ),
        F.expr(null_bitmask_sql).alias("_nulls"),
        never_late_due_time(events),
    ).groupBy("_bucket", "_period")
    timeout_conf = GroupStateTimeout.EventTimeTimeout
    rows = grouped.applyInPandasWithState(
        update_bucket, output_schema, "kept binary", output_mode, timeout_conf
    )

    decoded_columns = [
        F.expr(f"{name}::{dtype} AS {name}")
        for name, dtype in input_types.items()
        if not name.startswith("_")
    ]
    decoded_side_outputs = (
        F.from_json("_reject", events.schema[name].dataType).alias(name)
        for name in side_output_columns
    )
    return rows.select(
        *decoded_columns,
        *(adds or ()),
        F.when(F.col("_is_late"), F.struct(*decoded_columns)).alias(LATE_OUTPUT_COLUMN),
        *decoded_side_outputs,
    )


def unpack_state(kept: bytes) -> pa.Table:
    """Deserialize one state value, as returned by Spark's ``statestore`` source, into an Arrow table."""
    return pa.ipc.open_stream(
        kept, options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()


def _serialize_state(kept: pa.Table) -> bytes:
    """Serialize to Arrow IPC, compressing large values because a worker buffers its task's state until it emits rows."""
    sink = pa.BufferOutputStream()
    codec = "zstd" if len(kept) >= _COMPRESSION_MIN_ROWS else None
    options = pa.ipc.IpcWriteOptions(compression=codec, use_threads=False)
    with pa.ipc.new_stream(sink, kept.schema, options=options) as writer:
        writer.write_table(kept.combine_chunks())
    return sink.getvalue().to_pybytes()


def _pandas_to_arrow(frame: pd.DataFrame, schema: pa.Schema) -> pa.Table:
    null_bitmask = frame["_nulls"].to_numpy()
    columns = [
        (
            pa.array(frame[name].to_numpy(), dtype, null_bitmask >> index & 1 == 1)
            if name in frame
            else pa.nulls(len(null_bitmask), dtype)
        )
        for index, (name, dtype) in enumerate(zip(schema.names, schema.types))
    ]
    return pa.table(columns, schema=schema)


def _arrow_to_pandas(batch: pa.RecordBatch, column_names: pd.Index) -> pd.DataFrame:
    values = np.full((len(column_names), len(batch)), None)
    for name, column in zip(batch.column_names, batch.columns):
        values[column_names.get_loc(name)][np.asarray(column.is_valid())] = np.asarray(
            column.drop_null()
        )
    return pd.DataFrame(values.T, columns=column_names, dtype=object, copy=False)
