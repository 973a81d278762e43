"""Build per-shard Burrows-Wheeler transforms (BWTs) and merge them by interleave refinement.

The merge follows Holt and McMillan, "Merging of multi-string BWTs with applications" (2014), and tracks blocks of
equal prefixes as in Egidi and Manzini, "Lightweight BWT and LCP merging via the Gap algorithm" (2017).
Each shard is treated as one cyclic string, so no byte has to be reserved as a sentinel.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from shoplens.llm.batches import (
    lengths_to_offsets,
    run_start_mask,
    sliding_integer_view,
    stable_sort,
)

_SAMPLE_STEP = 64


@dataclass(frozen=True)
class ShardTransform:
    """The BWT of one shard, with an evenly sampled inverse suffix array for recovering text positions."""

    symbols: np.ndarray
    sampled_rows: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray) -> "ShardTransform":
        """Build the BWT of ``data`` after appending a terminator byte chosen to make all rotations distinct."""
        candidates = (
            data.tobytes() + terminator for terminator in (b"\0", b"\1", b"\2")
        )
        data = np.frombuffer(
            next(
                text for text in candidates if (text + text).find(text, 1) == len(text)
            ),
            np.uint8,
        )
        suffixes = build_suffix_array(data)
        rows = np.empty(len(data), np.int32)
        rows[suffixes] = np.arange(len(data))
        return cls(data[suffixes - 1], rows[::_SAMPLE_STEP])

    def previous_rows(self) -> np.ndarray:
        """Return the LF mapping: for each row, the row of the suffix that starts one byte earlier."""
        rows = np.empty(len(self.symbols), np.int64)
        rows[np.argsort(self.symbols, kind="stable")] = np.arange(len(rows))
        return rows


class Repeats(NamedTuple):
    """Suffix ``positions`` in the concatenated shards, in merged order, with interval start indices in ``starts``."""

    positions: np.ndarray
    starts: np.ndarray


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Build the suffix array of a cyclic string by prefix doubling, re-sorting only the tied suffixes."""
    size = len(data)
    rank_bits = len(data).bit_length()
    prefix_length = (63 - rank_bits) // 8
    prefixes = sliding_integer_view(
        np.concatenate([data, np.resize(data[:7], 7)]), ">u8"
    ) >> np.uint64(64 - 8 * prefix_length)
    suffixes = np.arange(size)
    rank = np.empty(size, np.int64)
    rows = np.arange(size)
    keys = prefixes.astype(np.int64)
    while len(rows):
        keys, order = stable_sort(keys)
        suffixes[rows] = active_suffixes = suffixes[rows[order]]
        is_first = run_start_mask(keys)
        rank[active_suffixes] = np.maximum.accumulate(rows * is_first)
        if prefix_length >= size:
            break
        tied = _non_singleton_indices(is_first)
        rows = rows[tied]
        active_suffixes = active_suffixes[tied]
        keys = (
            rank[active_suffixes] << rank_bits
            | rank[active_suffixes + (prefix_length - size)]
        )
        prefix_length *= 2
    return suffixes


def merge_repeats(shards: Sequence[ShardTransform], length: int) -> Repeats:
    """Partially merge the BWTs to find the intervals of suffixes with a common prefix of ``length`` bytes.

    The interleave lists the shards' rows in merged order and starts as their concatenation. Each pass stable-sorts
    it by the symbols preceding each row and follows the LF mapping past them, which orders it by a longer prefix.
    Rows stay in the same block only if they shared a block and have the same symbols. Singleton blocks are dropped
    from later passes. The merge needs neither suffix comparisons nor the original text.
    """
    shard_offsets = lengths_to_offsets([len(shard.symbols) for shard in shards])
    symbols = np.concatenate([shard.symbols for shard in shards])
    lf_mapping = np.concatenate(
        [shard.previous_rows() + offset for shard, offset in zip(shards, shard_offsets)]
    )

    interleave = np.arange(len(symbols))
    block_ids = np.zeros(len(symbols), np.int64)
    max_width = (63 - len(symbols).bit_length()) // 8
    for width, n_passes in (
        (max_width, length // max_width),
        (length % max_width, min(length % max_width, 1)),
    ):
        contexts, targets = _walk_backward(symbols, lf_mapping, width)
        for _ in range(n_passes):
            sorted_contexts, order = stable_sort(contexts[interleave])
            is_first = run_start_mask(sorted_contexts) | run_start_mask(
                block_ids[order]
            )
            tied = _non_singleton_indices(is_first)
            interleave = targets[interleave[order[tied]]]
            block_ids = np.cumsum(is_first[tied])
    return Repeats(
        _recover_suffix_positions(shards, shard_offsets, lf_mapping)[interleave],
        np.flatnonzero(run_start_mask(block_ids)),
    )


def _walk_backward(
    symbols: np.ndarray, lf_mapping: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``width`` symbols preceding each row, packed into an integer, and the row where they start."""
    contexts = np.zeros(len(symbols), np.int64)
    rows = np.arange(len(symbols))
    for step in range(width):
        contexts |= symbols[rows].astype(np.int64) << 8 * step
        rows = lf_mapping[rows]
    return contexts, rows


def _recover_suffix_positions(
    shards: Sequence[ShardTransform], shard_offsets: np.ndarray, lf_mapping: np.ndarray
) -> np.ndarray:
    """Recover the start position of each row's suffix by following the inverse LF mapping from the sampled rows."""
    inverse_lf = np.empty_like(lf_mapping)
    positions = np.empty_like(lf_mapping)
    inverse_lf[lf_mapping] = np.arange(len(lf_mapping))
    rows = np.concatenate(
        [shard.sampled_rows + offset for shard, offset in zip(shards, shard_offsets)]
    )
    sample_positions = np.concatenate(
        [
            np.arange(start, end, _SAMPLE_STEP)
            for start, end in zip(shard_offsets, shard_offsets[1:])
        ]
    )
    remaining = (
        np.repeat(shard_offsets[1:], [len(shard.sampled_rows) for shard in shards])
        - sample_positions
    )
    for step in range(_SAMPLE_STEP):
        in_bounds = remaining > step
        positions[rows[in_bounds]] = sample_positions[in_bounds] + step
        rows = inverse_lf[rows]
    return positions


def _non_singleton_indices(is_first: np.ndarray) -> np.ndarray:
    """Return the indices of all elements in runs longer than one."""
    return np.flatnonzero(~(is_first & np.roll(is_first, -1)))
