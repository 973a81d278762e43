"""Canonicalise text into templates with typed slots for numbers, names (including single capitals) and units.

A token is a 64-bit hash of its case-folded spelling, with its kind in the two lowest bits.
"""

import functools
import struct
import unicodedata
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import regex
import xxhash

from shoplens.llm.batches import lengths_to_offsets
from shoplens.llm.bitmap import HashBitmap
from shoplens.llm.word_cache import WordwiseEncoder

PLAIN, NUMBER, NAME, UNIT = range(4)
KIND_MASK = 3

_TOKEN = regex.compile(
    r"\p{N}+(?:[.,/]\p{N}+)*|[\p{Han}\p{Hiragana}\p{Katakana}]|[\p{L}\p{M}]+"
)
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_STARTS_PER_SEARCH = 1 << 15

# English numerals, common units of measure, and words that are capitalised only because they start a sentence.
_NUMERALS = frozenset(
    """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion
    dozen""".split()
)
_UNIT_NOUNS = """millimeter millimetre centimeter centimetre meter metre kilometer kilometre yard mile acre hectare
    milligram gram kilogram ton tonne ounce pound milliliter millilitre liter litre cup pint quart gallon
    second minute hour day week month year cent dollar euro rupee degree watt volt joule calorie""".split()
_UNITS = frozenset(
    [*_UNIT_NOUNS, *(f"{noun}s" for noun in _UNIT_NOUNS)]
    + "inch inches foot feet mm cm m km ft mg g kg oz lb lbs ml l sec min h hr mph kph usd eur yen yuan percent".split()
)
_SENTENCE_OPENERS = frozenset(
    """a after all an and are as at before but by calculate each every find for from he her his how i if in is it its
    of on she so suppose that the their then there these they this to we what when where which while who why with
    you""".split()
)


def _hash_token(spelling: str) -> int:
    casefolded = spelling.casefold()
    if spelling[0].isnumeric() or casefolded in _NUMERALS:
        kind = NUMBER
    elif len(spelling) == 1 and spelling.isupper():
        kind = NAME
    elif casefolded in _UNITS:
        kind = UNIT
    elif (
        spelling[0].isupper()
        and not spelling.isupper()
        and casefolded not in _SENTENCE_OPENERS
    ):
        kind = NAME
    else:
        kind = PLAIN
    return xxhash.xxh3_64_intdigest(casefolded.encode()) & ~KIND_MASK | kind


def get_ambiguous_label_tokens() -> list[int]:
    """Return the tokens for "A" and "I", which can be both a label and an ordinary word in the same text."""
    return (
        np.array([_hash_token("A"), _hash_token("I")], np.uint64)
        .view(np.int64)
        .tolist()
    )


def _encode(words: list[str]) -> list[bytes]:
    matches_per_word = (
        _TOKEN.findall(unicodedata.normalize("NFKC", word)) for word in words
    )
    return [
        struct.pack(f"<{len(matches)}Q", *map(_hash_token, matches))
        for matches in matches_per_word
    ]


@functools.cache
def _tokenizer() -> WordwiseEncoder:
    return WordwiseEncoder(_encode, "<u8")


class TemplateText:
    """The concatenated tokens of a batch of texts, and their ``template``, with slots replaced by placeholders."""

    def __init__(self, texts: pa.Array) -> None:
        self.tokens, self.offsets = _tokenizer()(texts)
        self.lengths = np.diff(self.offsets)
        self.kinds = (self.tokens & np.uint64(KIND_MASK)).astype(np.uint8)
        self.template = np.where(self.kinds == PLAIN, self.tokens, self.kinds)

    def windows(
        self, sizes: Sequence[int], hash_filter: HashBitmap | None = None
    ) -> Iterator[dict]:
        """Yield columns for the token windows of each size, first in literal form and then in template form.

        ``row`` and ``position`` locate a window's start, ``slots`` lists the tokens replaced by placeholders, and
        ``plain`` the positions of the rest. If ``hash_filter`` is given, only windows whose hash passes it are yielded.
        """
        variants = ((self.tokens ^ self.kinds, False), (self.template, True))
        for size in sizes:
            for symbols, has_slots in variants:
                hashes = _window_hashes(symbols, size)
                starts = (
                    np.arange(len(hashes))
                    if hash_filter is None
                    else np.flatnonzero(hash_filter.may_hold(hashes))
                )
                yield self._columns(
                    starts,
                    self.tokens[starts[:, None] + np.arange(size)],
                    hashes[starts],
                    has_slots,
                )

    def name_prefixes(self, size: int) -> np.ndarray:
        """Return the distinct hashes of all prefixes of the template windows that contain a name."""
        starts = np.arange(len(self.tokens) - size + 1)
        names_before = np.concatenate([[0], np.cumsum(self.kinds == NAME)])
        in_bounds = (
            starts + size
            <= self.offsets[np.searchsorted(self.offsets, starts, "right")]
        )
        starts = starts[
            in_bounds & (names_before[starts + size] > names_before[starts])
        ]
        states = [np.full(len(starts), size, np.uint64)]
        for step in range(size):
            states.append((states[-1] + self.template[starts + step]) * _MULTIPLIER)
        return np.unique(_finalize_hashes(np.concatenate(states[1:])))

    def guessed_windows(self, size: int, prefix_filter: HashBitmap) -> Iterator[dict]:
        """Yield columns like :meth:`windows`, for templates that treat up to half the tokens as uncapitalised names.

        Windows are extended token by token, trying each word as is and as a name, and pruned with ``prefix_filter``.
        """
        may_be_name = (self.kinds == PLAIN) | (self.kinds == UNIT)
        n_starts = len(self.tokens) - size + 1
        for chunk_start in range(0, n_starts, _STARTS_PER_SEARCH):
            starts = np.arange(
                chunk_start, min(chunk_start + _STARTS_PER_SEARCH, n_starts)
            )
            states = np.full(len(starts), size, np.uint64)
            guess_masks = np.zeros(len(starts), np.int64)
            for step in range(size):
                word_states = (states + self.template[starts + step]) * _MULTIPLIER
                name_states = (states + NAME) * _MULTIPLIER
                may_guess = may_be_name[starts + step] & (
                    np.bitwise_count(guess_masks) < size // 2
                )
                word_indices = np.flatnonzero(
                    prefix_filter.may_hold(_finalize_hashes(word_states))
                )
                name_indices = np.flatnonzero(
                    may_guess & prefix_filter.may_hold(_finalize_hashes(name_states))
                )
                starts = np.concatenate([starts[word_indices], starts[name_indices]])
                states = np.concatenate(
                    [word_states[word_indices], name_states[name_indices]]
                )
                guess_masks = np.concatenate(
                    [guess_masks[word_indices], guess_masks[name_indices] | 1 << step]
                )
            window_tokens = self.tokens[starts[:, None] + np.arange(size)]
            window_tokens = np.where(
                guess_masks[:, None] >> np.arange(size) & 1,
                window_tokens & ~np.uint64(KIND_MASK) | NAME,
                window_tokens,
            )
            if (
                is_valid := (guess_masks > 0)
                & (window_tokens & KIND_MASK == PLAIN).any(axis=1)
            ).any():
                yield self._columns(
                    starts[is_valid],
                    window_tokens[is_valid],
                    _finalize_hashes(states[is_valid]),
                    has_slots=True,
                )

    def _columns(
        self,
        starts: np.ndarray,
        window_tokens: np.ndarray,
        hashes: np.ndarray,
        has_slots: bool,
    ) -> dict:
        window_tokens, size = window_tokens.view(np.int64), window_tokens.shape[1]
        rows = np.searchsorted(self.offsets, starts, "right") - 1
        is_slot = (window_tokens & KIND_MASK != PLAIN) & has_slots
        n_slots = is_slot.sum(axis=1)
        is_valid = (starts + size <= self.offsets[rows + 1]) & (n_slots >= has_slots)
        positions = (starts - self.offsets[rows])[is_valid]
        plain_positions = (positions[:, None] + np.arange(size))[~is_slot[is_valid]]
        return {
            "row": rows[is_valid],
            "position": positions,
            "size": np.full(is_valid.sum(), size),
            "window_hash": hashes[is_valid],
            "slots": pa.ListArray.from_arrays(
                lengths_to_offsets(n_slots[is_valid]),
                window_tokens[is_slot & is_valid[:, None]],
            ),
            "plain": pa.ListArray.from_arrays(
                lengths_to_offsets(size - n_slots[is_valid]), plain_positions
            ),
        }


def _window_hashes(symbols: np.ndarray, size: int) -> np.ndarray:
    states = np.full(max(len(symbols) - size + 1, 0), size, np.uint64)
    for step in range(size):
        states += symbols[step : step + len(states)]
        states *= _MULTIPLIER
    return _finalize_hashes(states)


def _finalize_hashes(states: np.ndarray) -> np.ndarray:
    return (states ^ states >> np.uint64(32)).view(np.int64)
