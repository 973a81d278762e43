"""Helpers for processing Arrow batches of text on executors with bounded memory."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shoplens.session import add_package_to_worker_path


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
    measured: str = "text",
    size: int = 2 << 20,
) -> DataFrame:
    """Apply ``func`` to slices of ``df`` with at most ``size`` bytes or items in column ``measured``, or one row."""
    add_package_to_worker_path(df.sparkSession)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length_func = (
                pc.list_value_length
                if pa.types.is_list(batch[measured].type)
                else pc.binary_length
            )
            offsets = lengths_to_offsets(
                length_func(batch[measured]).fill_null(0).to_numpy()
            )
            start = 0
            while start < len(batch):
                stop = max(
                    start + 1,
                    np.searchsorted(offsets, offsets[start] + size, "right") - 1,
                )
                yield from func(batch.slice(start, stop - start))
                start = stop
        release_memory()

    return df.mapInArrow(process_batches, schema)


def release_memory() -> None:
    """Release unused Arrow memory to the OS. Workers are reused across tasks and would otherwise stay at peak usage."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def stable_sort(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted keys and their original indices. Packing both in an int64, if they fit, is several times faster."""
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        order = np.argsort(keys, kind="stable")
        return keys[order], order
    packed = keys << index_bits | np.arange(len(keys))
    packed.sort()
    return packed >> index_bits, packed & (1 << index_bits) - 1


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return is_first


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and their offsets. Nulls are treated as empty strings."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array, inverting ``flatten_to_bytes``. Offsets are in bytes for any dtype of ``data``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def sliding_integer_view(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return a strided view with one integer starting at each byte offset of ``data``."""
    count = max(len(data) - np.dtype(dtype).itemsize + 1, 0)
    return np.ndarray(count, dtype, np.ascontiguousarray(data), strides=(1,))
