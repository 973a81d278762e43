"""Deduplicate repeated word sequences, found by iteratively doubling the window length.

A window can repeat only if all the shorter windows inside it do. Each pass therefore keeps only the *segments* of text
in which every window of the current length repeats, and the next pass searches only those segments with windows twice
as long. Iteration stops when no segments remain, or at the target length, where every remaining window is checked.

The early passes compare short fingerprints, where a collision only retains a segment for one more pass. The final
pass compares 128-bit fingerprints.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    run_start_mask,
    concat_ranges,
    stable_sort,
)
from shoplens.llm.columns import (
    ASCII_WHITESPACE,
    DOC_KEY,
    DOC_KEY_FIELD,
    join_on_doc_key,
    doc_key,
    let,
    text_or_empty,
)
from shoplens.llm.text_blocks import (
    BLOCK_BYTES,
    BLOCK_SCHEMA,
    TextBlocks,
    Words,
    pack_block,
    sort_hashes,
)
from shoplens.storage import materialize

_SPAN_FIELDS = ("first_word", "n_words", "first_byte", "end_byte")
_SPANS_TYPE = f"array<struct<{', '.join(f'{name}: long' for name in _SPAN_FIELDS)}>>"

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_OCCURRENCE_DTYPE = np.dtype([("residue", "<u4"), ("twice", "?")])
_FIRST_OCCURRENCE_DTYPE = np.dtype(
    [("high", "<u8"), ("low", "<u8"), ("lacks_id", "?"), ("doc_id", "<i8")]
)


def remove_repeated_windows(
    docs: DataFrame,
    window: int = 20,
    initial_length: int = 5,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every word in a sequence of ``window`` words that also starts at an earlier position.

    Earlier means in a document with a smaller ``doc_id``, or at a smaller offset in the same text. Words are split on
    ASCII whitespace and matched exactly against the original input. Adds ``kept_text``, which preserves whitespace,
    and ``repeats``, the removed spans as ``first_word``, ``n_words``, ``first_byte`` and ``end_byte``, to every row.
    Existing columns with these two names are replaced, and all others pass through.

    A null text is treated as empty, and a text of fewer than ``window`` words is unchanged. A very long text is read
    whole, in its own block. Null ids sort last. Rows that share an id, including identical rows, are not deduplicated
    against each other. Empty input returns no rows. ``initial_length`` and ``block_bytes`` only affect performance.
    """
    if min(window, initial_length) < 1:
        raise ValueError("a window needs at least one word")
    segments = TextBlocks.of(
        docs.select(doc_key(), "text"), block_bytes, _build_initial_segments
    )
    length = initial_length
    while length < window and segments.total_bytes:
        build_request = partial(_RepeatedWindowFilter, length=length, shortest=window)
        candidates = segments.consult(
            build_request, _OCCURRENCE_DTYPE, _is_repeated, BLOCK_SCHEMA
        )
        segments = TextBlocks.from_packed(candidates, block_bytes)
        length = 2 * length

    schema = f"{DOC_KEY_FIELD}, repeats {_SPANS_TYPE}"
    spans = segments.consult(
        partial(_DuplicateSpanFinder, length=window),
        _FIRST_OCCURRENCE_DTYPE,
        _has_earlier_occurrence,
        schema,
    )
    with_spans = join_on_doc_key(docs, materialize(spans.distinct()))
    with_spans = with_spans.withColumn(
        "repeats", F.coalesce("repeats", F.array().cast(_SPANS_TYPE))
    )
    return with_spans.withColumn("kept_text", _remove_spans(F.col("repeats")))


def _build_initial_segments(docs: pa.RecordBatch) -> pa.RecordBatch:
    """Build one segment per document, sorted by id. Every later pass preserves this order."""
    docs = docs.take(pc.sort_indices(docs[DOC_KEY].field("doc_id")))
    zeros = np.zeros(len(docs), np.int64)
    positions = dict(document=np.arange(len(docs)), first_word=zeros, first_byte=zeros)
    return pa.record_batch({DOC_KEY: docs[DOC_KEY], **positions, "text": docs["text"]})


class _Windows:
    """Fixed-length windows over a block's segments. ``starts`` holds the block-wide index of each one's first word."""

    def __init__(self, segments: pa.RecordBatch, length: int) -> None:
        self.stretches, self.length = segments, length
        self.words = Words(segments["text"], ASCII_WHITESPACE.encode())
        last_word_rows = self.words.rows[length - 1 :]
        self.starts = np.flatnonzero(
            self.words.rows[: len(last_word_rows)] == last_word_rows
        )

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Hash each window by combining the hashes of its halves, which overlap unless its length is a power of two."""
        hashes, width = self.words.hashes(seed), 1
        while width < self.length:
            shift = min(width, self.length - width)
            left = hashes[:-shift]
            right = hashes[shift:]
            width = width + shift
            hashes = (left ^ left >> 32) * _HASH_MULTIPLIER + right
        return hashes[self.starts]

    def places(self, word_indices: np.ndarray) -> dict[str, pa.Array | np.ndarray]:
        """Map block-wide word indices to their documents and their word and byte offsets within them."""
        rows = self.words.rows[word_indices]
        document, first_word, first_byte = (
            self.stretches[name].to_numpy()[rows]
            for name in ("document", "first_word", "first_byte")
        )
        return {
            DOC_KEY: self.stretches[DOC_KEY].take(rows),
            "document": document,
            "first_word": first_word + word_indices - self.words.first_words[rows],
            "first_byte": first_byte
            + self.words.starts[word_indices]
            - self.words.text_starts[rows],
        }


class _RepeatedWindowFilter(_Windows):
    """Looks up which windows repeat, and keeps the contiguous runs of them that span at least ``shortest`` words."""

    def __init__(self, segments: pa.RecordBatch, length: int, shortest: int) -> None:
        super().__init__(segments, length)
        self.shortest = shortest
        hashes, self.order = sort_hashes(self.hashes())
        group_starts = np.flatnonzero(run_start_mask(hashes))
        self.fingerprints = hashes[group_starts]
        self.counts = np.diff(group_starts, append=len(hashes))
        self.records = np.rec.fromarrays(
            [self.fingerprints.astype(np.uint32), self.counts > 1], _OCCURRENCE_DTYPE
        )

    def conclude(self, is_repeated: np.ndarray) -> pa.RecordBatch:
        repeat_starts = self.starts[
            np.sort(self.order[np.repeat(is_repeated, self.counts)])
        ]
        is_run_start = run_start_mask(
            repeat_starts - np.arange(len(repeat_starts))
        ) | run_start_mask(self.words.rows[repeat_starts])
        first_words = repeat_starts[is_run_start]
        last_words = repeat_starts[np.roll(is_run_start, -1)] + (self.length - 1)
        is_long_enough = last_words - first_words + 1 >= self.shortest
        first_words = first_words[is_long_enough]
        last_words = last_words[is_long_enough]
        sizes = self.words.ends[last_words] - self.words.starts[first_words]
        texts = to_binary_array(
            self.words.data[concat_ranges(self.words.starts[first_words], sizes)],
            lengths_to_offsets(sizes),
        )
        return pack_block(pa.record_batch({**self.places(first_words), "text": texts}))


class _DuplicateSpanFinder(_Windows):
    """Records the block's smallest ``doc_id`` for each window, and merges all later occurrences into spans."""

    def __init__(self, segments: pa.RecordBatch, length: int) -> None:
        super().__init__(segments, length)
        high, low = self.hashes(0), self.hashes(1)
        order, is_first = _group_fingerprints(high, low)
        self.starts = self.starts[order]
        self.record_of = np.cumsum(is_first) - 1

        rows = self.words.rows[self.starts]
        ids = segments[DOC_KEY].field("doc_id")
        is_null_id = ids.is_null().to_numpy(zero_copy_only=False)[rows]
        doc_id = ids.fill_null(0).to_numpy()[rows]
        self.fingerprints = high[order[is_first]]
        low = low[order[is_first]]
        self.records = np.rec.fromarrays(
            [self.fingerprints, low, is_null_id[is_first], doc_id[is_first]],
            _FIRST_OCCURRENCE_DTYPE,
        )
        repeats_within_doc = ~is_first & ~run_start_mask(
            segments["document"].to_numpy()[rows]
        )
        self.is_later = repeats_within_doc | _has_smaller_id_in_group(
            is_first, is_null_id, doc_id
        )

    def conclude(self, occurs_earlier: np.ndarray) -> pa.RecordBatch:
        duplicate_starts = np.sort(
            self.starts[self.is_later | occurs_earlier[self.record_of]]
        )
        keys, document, first_word, first_byte = self.places(duplicate_starts).values()
        end_byte = (
            first_byte
            + self.words.ends[duplicate_starts + (self.length - 1)]
            - self.words.starts[duplicate_starts]
        )
        is_span_start = run_start_mask(document) | (
            np.diff(first_word, prepend=0) > self.length
        )
        is_span_end = np.roll(is_span_start, -1)
        n_words = first_word[is_span_end] + self.length - first_word[is_span_start]
        fields = [
            first_word[is_span_start],
            n_words,
            first_byte[is_span_start],
            end_byte[is_span_end],
        ]
        spans = pa.StructArray.from_arrays(fields, _SPAN_FIELDS)
        offsets = np.append(
            np.flatnonzero(run_start_mask(document[is_span_start])), len(spans)
        )
        repeats = pa.ListArray.from_arrays(offsets, spans)
        return pa.record_batch(
            {DOC_KEY: keys.filter(run_start_mask(document)), "repeats": repeats}
        )


def _is_repeated(sightings: np.ndarray) -> np.ndarray:
    short_hashes, order = stable_sort(sightings["residue"].astype(np.int64))
    matches_previous = ~run_start_mask(short_hashes)
    is_repeated = sightings["twice"].copy()
    is_repeated[order[matches_previous | np.roll(matches_previous, -1)]] = True
    return is_repeated


def _has_earlier_occurrence(claims: np.ndarray) -> np.ndarray:
    order, is_first = _group_fingerprints(claims["high"].copy(), claims["low"].copy())
    occurs_earlier = np.empty(len(claims), bool)
    occurs_earlier[order] = _has_smaller_id_in_group(
        is_first, claims["lacks_id"].copy()[order], claims["doc_id"].copy()[order]
    )
    return occurs_earlier


def _group_fingerprints(
    high: np.ndarray, low: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a stable sort order for 128-bit fingerprints and a mask of where each group starts in that order."""
    sorted_high, order = sort_hashes(high)
    is_first = run_start_mask(sorted_high)
    if (run_start_mask(low[order]) & ~is_first).any():
        order = np.lexsort((low, high))
        is_first |= run_start_mask(low[order])
    return order, is_first


def _has_smaller_id_in_group(
    is_first: np.ndarray, is_null_id: np.ndarray, doc_id: np.ndarray
) -> np.ndarray:
    """Return whether each id's group contains a smaller id. Null ids sort last."""
    group_starts = np.flatnonzero(is_first)
    ids = np.where(is_null_id, np.iinfo(np.int64).max, doc_id)
    sizes = np.diff(group_starts, append=len(ids))
    min_ids, all_null = (
        np.repeat(np.minimum.reduceat(field, group_starts), sizes)
        for field in (ids, is_null_id)
    )
    return (ids > min_ids) | (is_null_id & ~all_null)


def _remove_spans(spans: Column) -> Column:
    def concat_gaps(data: Column) -> Column:
        starts = F.array_prepend(spans["end_byte"], F.lit(0).cast("long"))
        ends = F.array_append(spans["first_byte"], F.octet_length(data).cast("long"))
        gaps = F.zip_with(
            starts,
            ends,
            lambda start, end: data.substr(start + 1, end - start).cast("string"),
        )
        return F.concat_ws("", gaps)

    return let(text_or_empty().cast("binary"), concat_gaps)
