"""Prediction by partial matching over bytes, with escape method C and exclusions (Moffat, 1990).

A gram is a byte and its context, packed into an integer with the predicted byte least significant. Dropping a gram's
most significant byte gives its parent in the tree, which has one less byte of context.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from shoplens.llm.batches import sliding_integer_view

MAX_ORDER = 6
_CHUNK_BYTES = 1 << 18


def _low_bytes_mask(count: int) -> int:
    return (1 << 8 * count) - 1


def iter_gram_chunks(
    data: np.ndarray, offsets: np.ndarray, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of grams, one gram per byte, along with the text offsets relative to each chunk.

    Context before the start of a text is padded with 0xFF, which never occurs in UTF-8.
    """
    byte_windows = sliding_integer_view(
        np.concatenate([np.zeros(7, np.uint8), data]), ">i8"
    )
    text_starts = offsets[:-1]
    lengths = np.diff(offsets)
    for chunk_start in range(0, len(data), _CHUNK_BYTES):
        grams = byte_windows[chunk_start : chunk_start + _CHUNK_BYTES].astype(np.int64)
        for context_length in range(order):
            positions = (
                text_starts[lengths > context_length] + context_length - chunk_start
            )
            grams[
                positions[(positions >= 0) & (positions < len(grams))]
            ] |= ~_low_bytes_mask(context_length + 1)
        yield grams & _low_bytes_mask(order + 1), np.clip(
            offsets - chunk_start, 0, len(grams)
        )


@dataclass(frozen=True)
class _Level:
    """Code lengths, in bits, of the observed grams and the escapes for all contexts of one length."""

    grams: np.ndarray
    gram_bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray


class ContextTree:
    """Static PPM model of one language, built from its gram counts at the highest ``order``."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray, order: int) -> None:
        self._levels: list[_Level] = []
        for length in range(1, order + 2):
            level_grams, gram_idx = np.unique(
                grams & _low_bytes_mask(length), return_inverse=True
            )
            gram_counts = np.bincount(gram_idx, counts)
            contexts, context_idx, n_symbols = np.unique(
                level_grams >> 8, return_inverse=True, return_counts=True
            )
            totals = np.bincount(context_idx, gram_counts) + n_symbols
            # An escape excludes the bytes seen in this context, so renormalize the shorter context's probabilities.
            excluded_mass = np.bincount(
                context_idx, np.exp2(-self.code_lengths(level_grams))
            )
            escape_bits = np.log2(
                totals / n_symbols * np.maximum(1 - excluded_mass, np.finfo(float).tiny)
            )
            self._levels.append(
                _Level(
                    level_grams,
                    np.log2(totals[context_idx] / gram_counts),
                    contexts,
                    escape_bits,
                )
            )

    def code_lengths(self, grams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each gram's last byte, escaping to shorter contexts until it is found."""
        bits = np.zeros(len(grams))
        pending = np.arange(len(grams))
        for length, level in reversed(list(enumerate(self._levels, 1))):
            truncated = grams[pending] & _low_bytes_mask(length)
            match_idx, has_gram = _search_sorted_keys(level.grams, truncated)
            bits[pending[has_gram]] += level.gram_bits[match_idx]
            pending = pending[~has_gram]
            match_idx, has_context = _search_sorted_keys(
                level.contexts, truncated[~has_gram] >> 8
            )
            bits[pending[has_context]] += level.escape_bits[match_idx]
        bits[pending] += 8
        return bits


def _search_sorted_keys(
    keys: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Look up ``queries`` in the sorted ``keys``. Return the matching key indices and a mask of the queries found."""
    indices = np.minimum(np.searchsorted(keys, queries), len(keys) - 1)
    is_found = keys[indices] == queries
    return indices[is_found], is_found
