"""Encode texts word by word with a cache, so that expensive encoding runs once per distinct word."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shoplens.llm.batches import to_binary_array, flatten_to_bytes, sliding_integer_view

_WORDS_PER_CALL = 2_000
_AFTER_LETTER, _AFTER_PRINTABLE = 1, 2


def _endings() -> np.ndarray:
    """Build a lookup table of byte pairs known to end in a letter (up to two bytes) or a printable ASCII character."""
    table = np.zeros((256, 256), np.uint8)
    table[:, 0x21:0x7F] = _AFTER_PRINTABLE
    for letter in filter(str.isalpha, map(chr, range(0x800))):
        *lead_bytes, last_byte = letter.encode()
        table[lead_bytes or slice(None), last_byte] |= _AFTER_LETTER
    return table.ravel()


class WordwiseEncoder:
    """Caches ``encode``, which returns each word's encoded values as bytes, and calls it only on cache misses.

    Texts are split between a letter and a non-alphanumeric ASCII character, and between a printable ASCII character
    and a space, but never before a character in ``inseparable``. These splits must not affect the output of ``encode``.
    The cache is cleared when it exceeds ``memory`` bytes.
    """

    def __init__(
        self,
        encode: Callable[[list[str]], Sequence[bytes]],
        dtype: str,
        inseparable: str = "",
        memory: int = 48 << 20,
    ) -> None:
        self._encode = encode
        self._dtype = np.dtype(dtype)
        self._memory = memory
        self._endings = _endings()
        self._cuts_before = np.array(
            [code < 0x80 and not chr(code).isalnum() for code in range(256)], np.uint8
        )
        self._cuts_before[ord(" ")] |= _AFTER_PRINTABLE
        self._cuts_before[list(inseparable.encode())] = 0
        self._words = self._codes = pa.array([], pa.binary())

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated encoded values of all ``texts`` and their offsets."""
        data, offsets = flatten_to_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[2:-1] = (
            self._endings[sliding_integer_view(data[:-1], ">u2")]
            & self._cuts_before[data[2:]]
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary_array(data, boundaries).dictionary_encode()
        encoded, word_offsets = flatten_to_bytes(
            self._codes_of(words.dictionary).take(words.indices)
        )
        return (
            encoded.view(self._dtype),
            word_offsets[np.searchsorted(boundaries, offsets)] // self._dtype.itemsize,
        )

    def _codes_of(self, distinct_words: pa.Array) -> pa.Array:
        if self._words.nbytes + self._codes.nbytes > self._memory:
            self._words = self._codes = pa.array([], pa.binary())
        # Build the hash table on the smaller side, the words in the current batch.
        batch_indices = (
            pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )

        uncached_words = distinct_words.filter(cache_indices < 0)
        codes = [self._codes]
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        for start in range(0, len(uncached_words), _WORDS_PER_CALL):
            chunk = uncached_words[start : start + _WORDS_PER_CALL].to_numpy(
                zero_copy_only=False
            )
            codes.append(
                pa.array(
                    self._encode([word.decode(errors="replace") for word in chunk]),
                    pa.binary(),
                )
            )
        self._words, self._codes = pa.concat_arrays(
            [self._words, uncached_words]
        ), pa.concat_arrays(codes)
        return self._codes.take(cache_indices)
