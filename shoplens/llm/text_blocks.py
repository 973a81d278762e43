"""Corpus-wide n-gram lookups without one Spark row per n-gram.

Texts are stored in blocks of a few megabytes. Each block deduplicates its fingerprints, so even the most frequent
n-gram costs one record per block, and sends one packed request to each *bucket* (a range of fingerprints). The bucket
responds with one bit per record. A record's block and position in the request map back to all its occurrences.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.batches import (
    to_binary_array,
    flatten_to_bytes,
    map_slices,
    lengths_to_offsets,
    sliding_integer_view,
    concat_ranges,
    stable_sort,
)
from shoplens.storage import materialize

BLOCK_BYTES = 4 << 20
BLOCK_SCHEMA = "size long, content binary"

_RESPONSE_SCHEMA = "block long, bucket long, count long, verdicts binary"
_BLOCKS_PER_BUCKET = 2


class Words:
    """The words in a batch of texts, stored as byte ranges of one concatenated buffer.

    Each text is padded with line feeds, so ``separators`` must include the line feed.
    """

    def __init__(self, texts: pa.Array, separators: bytes) -> None:
        padded = pc.binary_join_element_wise(
            texts.cast(pa.binary()).fill_null(b""), b"", b"\n" * 8
        )
        self.data, self.text_starts = flatten_to_bytes(padded)
        boundaries = np.flatnonzero(
            np.diff(is_one_of(self.data, separators), prepend=True)
        )
        self.starts = boundaries[::2].copy()
        self.ends = boundaries[1::2].copy()
        self.first_words = np.searchsorted(self.starts, self.text_starts)
        self.rows = np.repeat(
            np.arange(len(texts), dtype=np.int32), np.diff(self.first_words)
        )

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Hash each word by summing its eight-byte chunks, each mixed with the number of bytes remaining."""
        chunks = sliding_integer_view(self.data, "<u8")
        salt = xxhash.xxh3_64_intdigest(b"", seed) | 1

        def hash_chunks(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            remaining = (ends - starts).view(np.uint64)
            return mix_hashes(
                (chunks[starts] << 64 - 8 * np.minimum(remaining, 8))
                + remaining * np.uint64(salt)
            )

        hashes = hash_chunks(self.starts, self.ends)
        long_words = np.flatnonzero(self.ends - self.starts > 8)
        n_extra_chunks = (self.ends[long_words] - self.starts[long_words] - 1) // 8
        starts = np.repeat(self.starts[long_words], n_extra_chunks) + 8 * concat_ranges(
            np.ones_like(n_extra_chunks), n_extra_chunks
        )
        hashes[long_words] += np.add.reduceat(
            hash_chunks(starts, np.repeat(self.ends[long_words], n_extra_chunks)),
            lengths_to_offsets(n_extra_chunks)[:-1],
        )
        return hashes

    def spellings(self) -> pa.DictionaryArray:
        """Return the words, dictionary-encoded with a vocabulary local to this batch."""
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]), len(self.data)
        )
        return (
            to_binary_array(self.data, boundaries)
            .take(np.arange(0, len(boundaries) - 1, 2))
            .dictionary_encode()
        )


def is_one_of(data: np.ndarray, byte_values: bytes) -> np.ndarray:
    return np.frombuffer(
        data.tobytes().translate(bytes(value in byte_values for value in range(256))),
        bool,
    )


def sort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the stably sorted hashes and their original indices. The leading bits alone order nearly all of them."""
    _, order = stable_sort((hashes >> len(hashes).bit_length() + 1).view(np.int64))
    hashes = hashes[order]
    if (hashes[1:] < hashes[:-1]).any():
        permutation = hashes.argsort(kind="stable")
        return hashes[permutation], order[permutation]
    return hashes, order


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which every input bit affects every output bit."""
    hashes = hashes ^ hashes >> 30
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    hashes ^= hashes >> 27
    hashes *= np.uint64(0x94D049BB133111EB)
    hashes ^= hashes >> 31
    return hashes


class LookupRequest(Protocol):
    """A block's lookup request: its distinct ``fingerprints`` in ascending order, each with an entry in ``records``."""

    fingerprints: np.ndarray
    records: np.ndarray

    def conclude(self, flags: np.ndarray) -> pa.RecordBatch:
        """Build the block's result from the lookup response, which has one flag per record."""


@dataclass(frozen=True)
class TextBlocks:
    """A materialized table of compressed blocks. Each lookup scans it twice and sees the same blocks both times."""

    stored: DataFrame
    total_bytes: int
    block_bytes: int

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        block_bytes: int = BLOCK_BYTES,
        preprocess: Callable[[pa.RecordBatch], pa.RecordBatch] = lambda block: block,
    ) -> "TextBlocks":
        """Store all columns of ``docs``. A block holds at most ``block_bytes`` of ``text``, or one oversized text."""
        packed = map_slices(
            docs,
            lambda block: [pack_block(preprocess(block))],
            BLOCK_SCHEMA,
            size=block_bytes,
        )
        return cls.from_packed(packed, block_bytes)

    @classmethod
    def from_packed(cls, packed: DataFrame, block_bytes: int) -> "TextBlocks":
        """Store the results of :func:`pack_block`."""
        stored = materialize(
            packed.where("size > 0").withColumn(
                "block", F.monotonically_increasing_id()
            )
        )
        return cls(stored, stored.agg(F.sum("size")).first()[0] or 0, block_bytes)

    def consult(
        self,
        build_request: Callable[[pa.RecordBatch], LookupRequest],
        record_dtype: np.dtype,
        predicate: Callable[[np.ndarray], np.ndarray],
        schema: str,
    ) -> DataFrame:
        """Evaluate ``predicate`` on the records of all blocks, grouped by bucket, and return each block's result."""
        n_buckets = max(
            1, math.ceil(self.total_bytes / (_BLOCKS_PER_BUCKET * self.block_bytes))
        )

        def emit_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block_id, content in zip(batch["block"], batch["content"]):
                    request = build_request(_unpack_block(content))
                    record_buckets = (request.fingerprints >> 32) * np.uint64(
                        n_buckets
                    ) >> 32
                    bucket_ids, counts = np.unique(
                        record_buckets.view(np.int64), return_counts=True
                    )
                    records = to_binary_array(
                        request.records.view(np.uint8),
                        lengths_to_offsets(counts) * record_dtype.itemsize,
                    )
                    yield pa.record_batch(
                        {
                            "block": pa.repeat(block_id, len(bucket_ids)),
                            "bucket": bucket_ids,
                            "records": records,
                        }
                    )

        def evaluate_bucket(requests: pa.Table) -> pa.Table:
            data, offsets = flatten_to_bytes(requests["records"].combine_chunks())
            counts = np.diff(offsets) // record_dtype.itemsize
            byte_offsets = lengths_to_offsets(-(-counts // 8))
            bits = np.zeros(8 * byte_offsets[-1], bool)
            bits[concat_ranges(8 * byte_offsets[:-1], counts)] = predicate(
                data.view(record_dtype)
            )
            bitmaps = to_binary_array(np.packbits(bits), byte_offsets)
            return pa.table(
                dict(
                    block=requests["block"],
                    bucket=requests["bucket"],
                    count=counts,
                    verdicts=bitmaps,
                )
            )

        def finalize_block(block: pa.Table, responses: pa.Table) -> pa.Table:
            responses = responses.sort_by("bucket")
            data, byte_offsets = flatten_to_bytes(
                responses["verdicts"].combine_chunks()
            )
            flags = np.unpackbits(data)[
                concat_ranges(8 * byte_offsets[:-1], responses["count"].to_numpy())
            ].view(bool)
            return pa.Table.from_batches(
                [build_request(_unpack_block(block["content"][0])).conclude(flags)]
            )

        blocks = self.stored.select("block", "content")
        requests = blocks.mapInArrow(
            emit_requests, "block long, bucket long, records binary"
        )
        responses = requests.groupBy("bucket").applyInArrow(
            evaluate_bucket, _RESPONSE_SCHEMA
        )
        return (
            blocks.groupBy("block")
            .cogroup(responses.groupBy("block"))
            .applyInArrow(finalize_block, schema)
        )


def pack_block(block: pa.RecordBatch) -> pa.RecordBatch:
    """Serialize a block into one row with the total ``size`` of its texts and its compressed ``content``."""
    content = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(content, block.schema, options=options) as writer:
        writer.write_batch(block)
    size = pc.sum(pc.binary_length(block["text"]), min_count=0).as_py()
    return pa.record_batch(
        {"size": [size], "content": [content.getvalue().to_pybytes()]}
    )


def _unpack_block(content: pa.BinaryScalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(
        content.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()
