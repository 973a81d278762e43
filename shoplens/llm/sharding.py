"""Range-partition a corpus into shards of equal byte size using histogram sort (Kale and Krishnan, 1993).

Splitters are computed from keys and sizes only. Each pass builds an exact histogram of bytes by key prefix, and the
next pass refines only the bins that contain an unresolved splitter. The documents themselves are shuffled once.
"""

import json
import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.columns import unused_column_name, text_or_empty, with_duplicate_salt
from shoplens.operators.skew import get_shuffle_partitions
from shoplens.storage import WorkDirManager, new_scratch_path, store

RECORD_HEADER_BYTES = 8
_BITS_PER_PASS = 8
_COPY_BITS = 20


class Splitter(NamedTuple):
    """A partition boundary immediately before ``key``."""

    key: int
    bytes_below: int
    rows_below: int


_MIN_SPLITTER = Splitter(-(1 << 63), 0, 0)


def content_key(salt_col: str) -> Column:
    """Build a salted hash key that sorts duplicate texts together but lets them be split if they overflow a shard."""
    salt = F.xxhash64("doc_id", salt_col).bitwiseAND((1 << _COPY_BITS) - 1)
    return F.shiftleft(F.xxhash64(text_or_empty()), _COPY_BITS).bitwiseOR(salt)


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    key: Column | None = None,
    tolerance: float = 0.002,
) -> DataFrame:
    """Add ``size``, ``shard`` and a consecutive ``slot`` within the shard to every row, ordered by an integer ``key``.

    ``size`` is the text's UTF-8 length plus a record header. Each boundary deviates from its ideal position by at most
    ``tolerance`` of a shard's size, or else by half the bytes of the key at that position; rows with equal keys stay
    together and are ordered by id and text. A null key is treated as 0 and null text as empty. Duplicate rows each get
    a slot, and small inputs may leave some shards empty. A shard is sorted as several key ranges, so it need not fit in
    one task. A very long text is read whole by one task, and empty input produces no rows. Existing columns with the
    same names as the added ones are overwritten.
    """
    if num_shards < 1:
        raise ValueError("there must be a shard")
    spark = docs.sparkSession
    salt_col = unused_column_name(docs, "copy")
    if key is None:
        docs = with_duplicate_salt(docs, salt_col)
        key = content_key(salt_col)
    key = F.coalesce(key.cast("long"), F.lit(0))
    size = F.octet_length(text_or_empty()).cast("long") + RECORD_HEADER_BYTES
    ranges_per_shard = math.ceil(get_shuffle_partitions(spark) / num_shards)

    work_dirs = WorkDirManager(spark, new_scratch_path(spark, "sharding"))
    sizes = store(
        docs.select(key.alias("key"), size.alias("size")),
        sizes_path := work_dirs.fresh("sizes"),
    )
    range_starts = [
        _MIN_SPLITTER,
        *find_splitters(sizes, num_shards * ranges_per_shard, tolerance / num_shards),
    ]
    work_dirs.discard(sizes_path)

    sort_col = unused_column_name(docs, "order")
    partition_col = unused_column_name(docs, "key_range")
    keyed_docs = docs.withColumns(
        {
            sort_col: F.struct(key.alias("key"), "doc_id", F.xxhash64("text")),
            "size": size,
        }
    )
    keyed_docs = keyed_docs.withColumn(
        partition_col, _range_partition_id(F.col(sort_col)["key"], range_starts[1:])
    )
    slot_offsets = [
        start.rows_below - range_starts[i - i % ranges_per_shard].rows_below
        for i, start in enumerate(range_starts)
    ]
    row_number = F.row_number().over(
        Window.partitionBy(partition_col).orderBy(sort_col)
    )
    placement_cols = {
        "shard": F.floor(F.col(partition_col) / ranges_per_shard).cast("int"),
        "slot": _array_literal(slot_offsets)[F.col(partition_col)] + row_number - 1,
    }
    return (
        keyed_docs.repartitionById(len(range_starts), partition_col)
        .withColumns(placement_cols)
        .drop(sort_col, partition_col, salt_col)
    )


def write_shards(
    docs: DataFrame, path: str, num_shards: int, key: Column | None = None
) -> None:
    """Write the output of ``assign_shards`` to a new Parquet table partitioned by shard, each file sorted by slot."""
    assign_shards(docs, num_shards, key).sortWithinPartitions(
        "shard", "slot"
    ).write.partitionBy("shard").parquet(path)


def find_splitters(
    sizes: DataFrame, num_partitions: int, tolerance: float
) -> list[Splitter]:
    """Find the boundaries that split rows of ``key`` and ``size`` into ``num_partitions`` ranges of equal byte size.

    ``tolerance`` is the allowed error as a fraction of the total size. Each pass collects at most 256 bins per
    unresolved splitter to the driver, and there are at most eight passes.
    """
    shift = 64 - _BITS_PER_PASS
    prefixes, weights = _compute_prefix_histogram(sizes, shift)
    if not len(prefixes):
        return [_MIN_SPLITTER] * (num_partitions - 1)
    total_bytes = int(weights[:, 0].sum())
    offsets = np.cumsum(weights, axis=0) - weights
    targets = {total_bytes * i // num_partitions for i in range(1, num_partitions)}
    resolved = {}

    while targets:
        bins_to_refine = {}
        for target in targets:
            bin_index = np.searchsorted(offsets[:, 0], target, "right") - 1
            prefix = int(prefixes[bin_index])
            lower = Splitter(prefix << shift, *offsets[bin_index].tolist())
            upper = Splitter(
                prefix + 1 << shift, *(offsets[bin_index] + weights[bin_index]).tolist()
            )
            # The stopping condition depends on the bin, not the target, which keeps the splitters sorted.
            if (
                weights[bin_index, 0] <= 2 * tolerance * total_bytes
                or weights[bin_index, 1] == 1
                or shift == 0
            ):
                resolved[target] = (
                    lower
                    if target - lower.bytes_below <= upper.bytes_below - target
                    else upper
                )
            else:
                bins_to_refine[prefix] = offsets[bin_index]
        targets -= resolved.keys()
        if targets:
            rows_to_refine = sizes.where(
                F.shiftright("key", shift).isin(list(bins_to_refine))
            )
            shift -= _BITS_PER_PASS
            prefixes, weights = _compute_prefix_histogram(rows_to_refine, shift)
            offsets = np.cumsum(weights, axis=0) - weights
            parents, group_starts, parent_indices = np.unique(
                prefixes >> _BITS_PER_PASS, return_index=True, return_inverse=True
            )
            offsets += (
                np.array([bins_to_refine[parent] for parent in parents.tolist()])
                - offsets[group_starts]
            )[parent_indices]
    return [
        resolved[total_bytes * i // num_partitions] for i in range(1, num_partitions)
    ]


def _compute_prefix_histogram(
    sizes: DataFrame, shift: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct key prefixes and the byte and row counts for each."""
    bins = sizes.groupBy(F.shiftright("key", shift).alias("prefix")).agg(
        F.sum("size"), F.count("*")
    )
    prefixes, *weights = (
        column.to_numpy() for column in bins.toArrow().sort_by("prefix").columns
    )
    return prefixes, np.column_stack(weights)


def _range_partition_id(key: Column, splitters: Sequence[Splitter]) -> Column:
    """Return the partition id: the number of sorted ``splitters`` at or below ``key``, found by binary search."""
    bounds = _array_literal(
        [splitter.key for splitter in splitters if splitter.key < 1 << 63]
    )
    strides = _array_literal(
        [1 << power for power in reversed(range(len(splitters).bit_length()))]
    ).cast("array<int>")

    def advance(index: Column, stride: Column) -> Column:
        return F.when(
            F.get(bounds, index + stride - 1) <= key, index + stride
        ).otherwise(index)

    return F.aggregate(strides, F.lit(0), advance)


def _array_literal(values: list[int]) -> Column:
    """Build an array literal that is a single node in the query plan, regardless of its length."""
    return F.from_json(F.lit(json.dumps(values)), "array<long>")
