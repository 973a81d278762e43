"""Collocation mining based on Rabin-Karp fingerprints of all n-grams.

The first shuffle carries only fingerprints and counts, in messages that map back to the source occurrences.
Phrase text is built only for frequent fingerprints. Each such occurrence is compared word by word with the first one in
its block, and counts are aggregated by phrase text, so a hash collision can add work but never changes a count.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.batches import (
    lengths_to_offsets,
    run_start_mask,
    concat_ranges,
    stable_sort,
)
from shoplens.llm.language import UNDETERMINED
from shoplens.llm.text_blocks import (
    BLOCK_BYTES,
    TextBlocks,
    Words,
    is_one_of,
    mix_hashes,
    sort_hashes,
)
from shoplens.operators.ranking import top_n
from shoplens.operators.skew import salted_lookup_join
from shoplens.storage import materialize

# Both sets delimit words, but a phrase never spans a character in BREAKS.
BREAKS = b".,;:!?\n\x0b\x0c\r"
WORD_BLANKS = b" \t"

_HASH_BASE = 0x9E3779B97F4A7C15
_WIDE_DECIMAL_TYPE = "decimal(30, 0)"


@dataclass(frozen=True)
class PhraseRule:
    """Thresholds for collocation mining.

    A candidate has 2 to ``longest`` words and occurs at least ``min_count`` times. It is dropped as a fragment if a
    longer candidate containing it accounts for at least ``fragment_percent`` percent of its occurrences. The top
    ``per_language`` candidates are kept for each language.
    """

    longest: int = 4
    min_count: int = 30
    fragment_percent: int = 80
    per_language: int = 2000


def mine_collocations(docs: DataFrame, rule: PhraseRule = PhraseRule()) -> DataFrame:
    """Rank each language's candidate phrases by their minimum Dice score, in millionths, over all split points.

    Returns ``lang``, ``rank``, ``phrase``, its ``count``, the ``left_count`` and ``right_count`` of its two parts at
    that split, the language's ``total_words`` and the ``score``. Ties between splits go to the earliest; ties between
    phrases are broken by descending count, then by UTF-8 bytes. See :func:`count_phrases` for counting rules and edge
    cases.
    """
    counts = materialize(count_phrases(docs, rule.longest, rule.min_count))
    candidates = counts.withColumn("words", F.split("phrase", " ")).where(
        F.size("words") > 1
    )
    non_fragments = candidates.join(
        _compute_max_superphrase_count(candidates, rule.longest),
        ["lang", "phrase"],
        "left",
    ).where(
        F.col("surrounding").isNull()
        | (
            F.col("surrounding").cast(_WIDE_DECIMAL_TYPE) * 100
            < F.col("count").cast(_WIDE_DECIMAL_TYPE) * rule.fragment_percent
        )
    )
    order_by = [F.desc("score"), F.desc("count"), "phrase"]
    top_phrases = top_n(
        _find_weakest_splits(materialize(non_fragments), counts),
        ["lang"],
        order_by,
        rule.per_language,
    )
    word_totals = counts.where(F.col("phrase") == "").select(
        "lang", F.col("count").alias("total_words")
    )
    rank = F.col("rank_no").cast("long").alias("rank")
    return top_phrases.join(word_totals, "lang").select(
        "lang",
        rank,
        "phrase",
        "count",
        "left_count",
        "right_count",
        "total_words",
        "score",
    )


def count_phrases(
    docs: DataFrame,
    longest: int,
    min_count: int,
    block_bytes: int = BLOCK_BYTES,
    fingerprint_bits: int = 64,
) -> DataFrame:
    """Return the exact ``count`` of each frequent ``phrase`` of up to ``longest`` words, per ``lang``.

    A phrase is frequent if it occurs at least ``min_count`` times. ASCII letters are lowercased, overlapping
    occurrences are all counted, and the empty phrase holds the language's total word count.
    A null language is treated as ``und`` and null text as empty. Duplicate rows are counted separately, and a very long
    text is read whole in its own block. Other columns are ignored, and empty input produces no rows.
    ``block_bytes`` and ``fingerprint_bits`` affect only performance.
    """
    if min(longest, min_count) < 1:
        raise ValueError("a phrase needs at least one word and one occurrence")
    lang = F.coalesce(F.col("lang").cast("string"), F.lit(UNDETERMINED)).alias("lang")
    record_dtype = np.dtype(
        [("residue", "<u4"), ("count", np.min_scalar_type(min_count))]
    )
    build_ngrams = partial(
        _Ngrams,
        longest=longest,
        min_count=min_count,
        tally=record_dtype,
        bits=fingerprint_bits,
    )
    partial_counts = TextBlocks.of(docs.select(lang, "text"), block_bytes).consult(
        build_ngrams,
        record_dtype,
        partial(_is_frequent, min_count=min_count),
        "lang string, phrase binary, count long",
    )
    counts = partial_counts.groupBy("lang", F.col("phrase").cast("string")).agg(
        F.sum("count").alias("count")
    )
    return counts.where(F.col("count") >= min_count)


class PolynomialPrefixHash:
    """Prefix sums of ``symbol * base ** position`` modulo 2 ** 64, for hashing any range in constant time."""

    def __init__(self, symbols: np.ndarray) -> None:
        self._prefixes = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(
            symbols * np.full(len(symbols), _HASH_BASE, np.uint64).cumprod(),
            out=self._prefixes[1:],
        )
        self._inverse_powers = np.full(
            len(symbols), pow(_HASH_BASE, -1, 2**64), np.uint64
        ).cumprod()

    def fingerprints(self, starts: np.ndarray, size: int) -> np.ndarray:
        return (
            self._prefixes[size:][starts] - self._prefixes[starts]
        ) * self._inverse_powers[starts]


class _Ngrams:
    """All n-grams in a block, stored as start word index and length, with ``order`` sorting them by fingerprint."""

    def __init__(
        self,
        block: pa.RecordBatch,
        longest: int,
        min_count: int,
        tally: np.dtype,
        bits: int,
    ) -> None:
        self.words = words = Words(pc.ascii_lower(block["text"]), BREAKS + WORD_BLANKS)
        languages = block["lang"].dictionary_encode()
        self.languages = languages.dictionary
        self.language_of = languages.indices.to_numpy()[words.rows]
        salts = np.fromiter(
            map(xxhash.xxh3_64_intdigest, self.languages.cast(pa.binary()).to_pylist()),
            np.uint64,
        )
        prefix_hash = PolynomialPrefixHash(
            mix_hashes(words.hashes() + salts[self.language_of])
        )

        words_before_break = np.searchsorted(
            words.starts, np.flatnonzero(is_one_of(words.data, BREAKS))
        )
        segment_ids = np.repeat(
            np.arange(len(words_before_break), dtype=np.int32),
            np.diff(words_before_break, prepend=0),
        )
        sizes = np.arange(1, longest + 1, dtype=np.min_scalar_type(longest))
        starts = [_find_ngram_starts(segment_ids, size) for size in sizes.tolist()]
        hashes = np.concatenate([*map(prefix_hash.fingerprints, starts, sizes)])
        hashes &= np.uint64(2**bits - 1)
        hashes, self.order = sort_hashes(hashes)
        self.starts = np.concatenate(starts)
        self.sizes = np.repeat(sizes, [*map(len, starts)])

        group_starts = np.flatnonzero(run_start_mask(hashes))
        self.fingerprints = hashes[group_starts]
        self.counts = np.diff(group_starts, append=len(hashes))
        self.records = np.rec.fromarrays(
            [self.fingerprints.astype(np.uint32), self.counts.clip(max=min_count)],
            tally,
        )

    def conclude(self, is_frequent: np.ndarray) -> pa.RecordBatch:
        frequent_indices = self.order[np.repeat(is_frequent, self.counts)]
        counts = self.counts[is_frequent]
        starts = self.starts[frequent_indices]
        sizes = self.sizes[frequent_indices]
        group_starts = lengths_to_offsets(counts)[:-1]
        encoded_words = self.words.spellings()
        collisions = self._mismatches(
            starts, sizes, counts, encoded_words.indices.to_numpy()
        )
        np.subtract.at(
            counts, np.searchsorted(group_starts, collisions, "right") - 1, 1
        )

        output_indices = np.concatenate([group_starts, collisions])
        starts = starts[output_indices]
        sizes = sizes[output_indices].astype(np.int64)
        phrase_words = encoded_words.take(
            concat_ranges(starts, sizes)
        ).dictionary_decode()
        n_languages = len(self.languages)
        phrases = pa.ListArray.from_arrays(
            lengths_to_offsets(np.pad(sizes, (0, n_languages))), phrase_words
        )
        word_totals = np.bincount(self.language_of, minlength=n_languages)
        return pa.record_batch(
            {
                "lang": self.languages.take(
                    np.concatenate([self.language_of[starts], np.arange(n_languages)])
                ),
                "phrase": pc.binary_join(phrases, b" "),
                "count": np.concatenate(
                    [counts, np.ones_like(collisions), word_totals]
                ),
            }
        )

    def _mismatches(
        self, starts: np.ndarray, sizes: np.ndarray, counts: np.ndarray, ids: np.ndarray
    ) -> np.ndarray:
        """Return the indices of n-grams whose length, language or words differ from the first in their group."""

        def differs_from_first(values: np.ndarray) -> np.ndarray:
            return values != np.repeat(values[lengths_to_offsets(counts)[:-1]], counts)

        is_mismatch = differs_from_first(sizes) | differs_from_first(
            self.language_of[starts]
        )
        for offset in range(sizes.max(initial=0)):
            is_mismatch |= differs_from_first(
                ids[offset:].take(starts, mode="clip")
            ) & (sizes > offset)
        return np.flatnonzero(is_mismatch)


def _find_ngram_starts(segment_ids: np.ndarray, size: int) -> np.ndarray:
    end_segment_ids = segment_ids[size - 1 :]
    return np.flatnonzero(
        segment_ids[: len(end_segment_ids)] == end_segment_ids
    ).astype(np.int32)


def _is_frequent(tallies: np.ndarray, min_count: int) -> np.ndarray:
    residues, order = stable_sort(tallies["residue"].astype(np.int64))
    group_starts = np.flatnonzero(run_start_mask(residues))
    is_frequent = (
        np.add.reduceat(tallies["count"][order], group_starts, dtype=np.int64)
        >= min_count
    )
    frequent_mask = np.empty(len(tallies), bool)
    frequent_mask[order] = np.repeat(
        is_frequent, np.diff(group_starts, append=len(tallies))
    )
    return frequent_mask


def _phrase_text(first: Column | int, size: Column | int) -> Column:
    return F.concat_ws(" ", F.slice("words", first + 1, size))


def _compute_max_superphrase_count(candidates: DataFrame, longest: int) -> DataFrame:
    subphrases = [
        F.when(
            (F.size("words") > size) & (F.size("words") >= start + size),
            _phrase_text(start, size),
        )
        for size in range(2, longest)
        for start in range(longest - size + 1)
    ]
    subphrase_col = F.explode(
        F.array_compact(F.array(*subphrases).cast("array<string>"))
    ).alias("phrase")
    superphrase_counts = candidates.select("lang", subphrase_col, "count")
    return superphrase_counts.groupBy("lang", "phrase").agg(
        F.max("count").alias("surrounding")
    )


def _find_weakest_splits(candidates: DataFrame, counts: DataFrame) -> DataFrame:
    """Find the split with the lowest Dice score for each candidate.

    Both parts of a frequent phrase are also frequent, so they are always in ``counts``. The join is salted because a
    common word can be part of many phrases.
    """
    split_pos = F.col("cut")
    parts = F.array(
        _phrase_text(0, split_pos), _phrase_text(split_pos, F.size("words"))
    )
    splits = candidates.withColumn(
        "cut", F.explode(F.sequence(F.lit(1), F.size("words") - 1))
    )
    split_parts = splits.select(
        "lang", "phrase", "count", "cut", F.posexplode(parts).alias("side", "part")
    )
    part_counts = salted_lookup_join(
        split_parts, counts.toDF("lang", "part", "part_count"), ["lang", "part"]
    )

    left, right = (
        F.max(F.when(F.col("side") == side, F.col("part_count"))) for side in (0, 1)
    )
    dice = F.call_function(
        "div",
        F.col("count").cast(_WIDE_DECIMAL_TYPE) * 2_000_000,
        left.cast(_WIDE_DECIMAL_TYPE) + right,
    )
    split_stats = F.struct(
        dice.alias("score"), "cut", left.alias("left_count"), right.alias("right_count")
    )
    scored = (
        part_counts.repartition("lang", "phrase")
        .groupBy("lang", "phrase", "count", "cut")
        .agg(split_stats.alias("at"))
    )
    weakest_splits = scored.groupBy("lang", "phrase", "count").agg(
        F.min("at").alias("at")
    )
    return weakest_splits.select(
        "lang", "phrase", "count", "at.left_count", "at.right_count", "at.score"
    )
