"""Partition a corpus into passages so that identical byte windows from different documents are co-located.

A window's anchor is its minimizer: the smallest hash among its substrings of about half its length. Identical windows
have identical anchors, so windows whose anchor occurs in only one document are pruned. Every other anchor derives its
partition key (``home``) from one of its occurrences. The anchors of a duplicated passage all select the same location,
so the passage is shuffled as one record. Hot anchors are partitioned by their own hash instead, which spreads large
groups of duplicates across partitions. This module only partitions windows; it does not match them.
"""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.batches import (
    flatten_to_bytes,
    map_slices,
    run_start_mask,
    sliding_integer_view,
    concat_ranges,
    stable_sort,
)
from shoplens.llm.bitmap import HashBitmap
from shoplens.llm.columns import DOC_KEY, DOC_KEY_FIELD

# A mark is a run of consecutive windows with the same anchor. Its tag initially holds the anchor's low 32 bits, and
# later the partition key.
_MARK_DTYPE = np.dtype(
    [
        ("tag", "<u4"),
        ("doc_id", "<i8"),
        ("version", "<u4"),
        ("start", "<u4"),
        ("windows", "<u4"),
        ("popular", "?"),
    ]
)
_PACKED_FIELDS = "group long, marks binary"
_MIX = np.uint64(0x9E3779B97F4A7C15)
_REMIX = np.uint64(0xC2B2AE3D27D4EB4F)

_GROUP_TEXT_BYTES = 8 << 20
_CHUNK_WINDOWS = 1 << 16
_PARTITION_SPAN_BITS = 11
_HOT_MARK_THRESHOLD = 128
_PERIODIC_WINDOWS = 128
_SAMPLE_STEP = 32
_POPULAR_SAMPLED_MARKS = 8
_GROUPS_PER_HOT_MARK = 1 << 12


class PassagePartitioner:
    """Partitions ``texts`` (``doc_key`` and ``text`` columns) into passages, using windows of ``length`` bytes.

    Marks are shuffled as packed binary batches, in groups that each represent a few megabytes of text.
    """

    def __init__(self, texts: DataFrame, length: int) -> None:
        self._texts = texts.withColumn("version", F.pmod(F.xxhash64(DOC_KEY), 1 << 32))
        self._length = length
        self._groups = math.ceil(
            (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 1)
            / _GROUP_TEXT_BYTES
        )

    def find_homes(self) -> DataFrame:
        """Return the marks of all anchors that may occur in multiple documents, tagged with their partition keys."""
        length = self._length
        n_groups = self._groups
        hot_anchors = self._popular_anchors()

        def bucket_marks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            anchors, marks = _build_marks(batch, length)
            marks["popular"] = hot_anchors.may_hold(anchors)
            yield _pack_marks(
                marks,
                np.where(marks["popular"], marks["version"], anchors >> 32) % n_groups,
            )

        def assign_partition_keys(packed_marks: pa.Table) -> pa.Table:
            marks = _assign_partitions(_unpack_marks(packed_marks))
            return pa.table(
                _pack_marks(marks, marks["version"].astype(np.int64) % n_groups)
            )

        return (
            map_slices(self._texts, bucket_marks, _PACKED_FIELDS)
            .groupBy("group")
            .applyInArrow(assign_partition_keys, _PACKED_FIELDS)
        )

    def cut_passages(self, assigned_marks: DataFrame) -> DataFrame:
        """Return ``doc_key``, ``start``, ``home`` and ``passage`` for each run of windows sharing a partition key."""
        length = self._length

        def extract_group_passages(texts: pa.Table, packed_marks: pa.Table) -> pa.Table:
            return _extract_passages(texts, _unpack_marks(packed_marks), length)

        grouped_texts = self._texts.withColumn(
            "group", F.col("version") % self._groups
        ).groupBy("group")
        schema = f"{DOC_KEY_FIELD}, start long, home long, passage binary"
        return grouped_texts.cogroup(assigned_marks.groupBy("group")).applyInArrow(
            extract_group_passages, schema
        )

    def _popular_anchors(self) -> HashBitmap:
        """Find hot anchors whose marks would overload a group. Sampling affects only load balancing, never matches."""
        length = self._length

        def sample_anchors(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            anchors, marks = _build_marks(batch, length)
            sample_keys = (marks["version"] + marks["start"]) * _MIX >> np.uint64(32)
            yield pa.record_batch({"anchor": anchors[sample_keys % _SAMPLE_STEP == 0]})

        sampled_anchors = map_slices(
            self._texts.sample(1 / _SAMPLE_STEP, seed=0), sample_anchors, "anchor long"
        )
        # Scale the threshold with the corpus size so that hot anchors do not saturate the bitmap.
        threshold = max(_POPULAR_SAMPLED_MARKS, self._groups // _GROUPS_PER_HOT_MARK)
        return HashBitmap(
            sampled_anchors.groupBy("anchor")
            .count()
            .where(F.col("count") >= threshold)
            .select("anchor")
        )


def _compute_window_anchors(data: np.ndarray, length: int) -> np.ndarray:
    """Return the anchor (minimizer hash) of each sliding window of ``data``."""
    word_size, gram_size = (8, length // 16 * 8) if length >= 16 else (1, length)
    words = sliding_integer_view(data, f"<u{word_size}") * _MIX
    words ^= words >> np.uint64(32)
    hashes = np.zeros(len(data) - gram_size + 1, np.uint64)
    for offset in range(0, gram_size, word_size):
        hashes += words[offset : offset + len(hashes)]
        hashes *= _REMIX
    n_candidates = length - gram_size + 1
    n_covered = 1
    while shift := min(n_covered, n_candidates - n_covered):
        hashes = np.minimum(hashes[:-shift], hashes[shift:])
        n_covered += shift
    return hashes


def _build_marks(batch: pa.RecordBatch, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the anchors and marks covering all windows in a batch. Each text must have at least ``length`` bytes."""
    data, offsets = flatten_to_bytes(batch["text"])
    ends = offsets[1:] - length + 1
    n_windows = len(data) - length + 1
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = is_boundary[ends] = True
    chunk_runs = []
    for chunk_start in range(0, n_windows, _CHUNK_WINDOWS):
        anchors = _compute_window_anchors(
            data[chunk_start : chunk_start + _CHUNK_WINDOWS + length - 1], length
        )
        starts = np.flatnonzero(
            run_start_mask(anchors)
            | is_boundary[chunk_start : chunk_start + len(anchors)]
        )
        chunk_runs.append((anchors[starts], chunk_start + starts))
    anchors, starts = map(np.concatenate, zip(*chunk_runs))
    window_counts = np.diff(starts, append=n_windows)
    rows = np.searchsorted(offsets, starts, "right") - 1
    in_bounds = starts < ends[rows]
    # Minimum hashes are biased towards low values, so rehash them.
    anchors = ((anchors ^ anchors >> np.uint64(32)) * _MIX)[in_bounds].view(np.int64)
    rows = rows[in_bounds]

    marks = np.zeros(len(rows), _MARK_DTYPE)
    marks["tag"], marks["start"], marks["windows"] = (
        anchors,
        starts[in_bounds] - offsets[rows],
        window_counts[in_bounds],
    )
    marks["doc_id"] = batch[DOC_KEY].field("doc_id").to_numpy()[rows]
    marks["version"] = batch["version"].to_numpy()[rows]
    return anchors, marks


def _assign_partitions(marks: np.ndarray) -> np.ndarray:
    """Keep the marks whose anchor is hot or occurs in multiple documents, tagged with their partition keys."""
    hot_marks = marks[marks["popular"]]
    marks = marks[~marks["popular"]]
    tags, order = stable_sort(marks["tag"].astype(np.int64))
    run_starts = np.flatnonzero(run_start_mask(tags))
    counts = np.diff(run_starts, append=len(tags))
    doc_ids = marks["doc_id"][order]
    is_shared = np.minimum.reduceat(doc_ids, run_starts) < np.maximum.reduceat(
        doc_ids, run_starts
    )
    locations = (
        marks["version"].astype(np.uint64) << np.uint64(32)
        | marks["start"] >> _PARTITION_SPAN_BITS
    )
    partition_keys = (
        np.minimum.reduceat(locations[order], run_starts) * _MIX >> np.uint64(32)
    ).astype(np.int64)

    shared_marks = marks.take(order[np.repeat(is_shared, counts)])
    shared_marks["tag"] = np.repeat(
        np.where(counts > _HOT_MARK_THRESHOLD, tags[run_starts], partition_keys)[
            is_shared
        ],
        counts[is_shared],
    )
    return np.concatenate([hot_marks, shared_marks])


def _extract_passages(texts: pa.Table, marks: np.ndarray, length: int) -> pa.Table:
    doc_keys = (
        texts[DOC_KEY]
        .combine_chunks()
        .cast(pa.struct(dict(doc_id=pa.int64(), text_hash=pa.int64())))
    )
    doc_lookup = pd.DataFrame(
        {"doc_id": doc_keys.field("doc_id"), "version": texts["version"]}
    ).drop_duplicates()
    marks = (
        pd.DataFrame(marks)
        .merge(doc_lookup.reset_index(names="row"))
        .sort_values(["row", "start"])
    )
    rows, partition_keys, starts, window_counts = (
        marks[name].to_numpy(np.int64) for name in ("row", "tag", "start", "windows")
    )

    cumulative_gaps = starts - (np.cumsum(window_counts) - window_counts)
    run_starts = np.flatnonzero(
        run_start_mask(rows)
        | run_start_mask(partition_keys)
        | run_start_mask(cumulative_gaps)
    )
    run_lengths = np.add.reduceat(window_counts, run_starts)

    # Only periodic text has long runs of one anchor. Splitting it into equal-sized pieces yields many duplicates of a
    # few distinct passages.
    strides = np.where(
        np.maximum.reduceat(window_counts, run_starts) > _PERIODIC_WINDOWS,
        _PERIODIC_WINDOWS,
        run_lengths,
    )
    n_pieces = -(-run_lengths // strides)
    run_starts, run_lengths, strides = (
        np.repeat(values, n_pieces) for values in (run_starts, run_lengths, strides)
    )
    piece_offsets = concat_ranges(np.zeros_like(n_pieces), n_pieces) * strides
    rows, starts, sizes = (
        rows[run_starts],
        starts[run_starts] + piece_offsets,
        np.minimum(strides, run_lengths - piece_offsets) + length - 1,
    )
    data, offsets = flatten_to_bytes(texts["text"].combine_chunks())
    text_bytes = data.tobytes()
    passages = [
        text_bytes[start : start + size]
        for start, size in zip((offsets[rows] + starts).tolist(), sizes.tolist())
    ]
    return pa.table(
        {
            DOC_KEY: doc_keys.take(rows),
            "start": starts,
            "home": partition_keys[run_starts],
            "passage": pa.array(passages, pa.binary()),
        }
    )


def _pack_marks(marks: np.ndarray, groups: np.ndarray) -> pa.RecordBatch:
    """Serialise marks into one row per group, transposed into byte planes for better compression."""
    groups, order = stable_sort(groups)
    group_starts = np.flatnonzero(run_start_mask(groups))
    records = marks.take(order).view(np.uint8).reshape(-1, _MARK_DTYPE.itemsize)
    blobs = [
        group_records.T.tobytes()
        for group_records in np.split(records, group_starts)[1:]
    ]
    return pa.record_batch(
        {"group": groups[group_starts], "marks": pa.array(blobs, pa.binary())}
    )


def _unpack_marks(packed_marks: pa.Table) -> np.ndarray:
    planes = [
        np.frombuffer(blob, np.uint8).reshape(_MARK_DTYPE.itemsize, -1)
        for blob in [b"", *packed_marks["marks"].to_pylist()]
    ]
    return np.frombuffer(np.hstack(planes).T.tobytes(), _MARK_DTYPE)
