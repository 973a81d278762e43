"""Test phrase counts and collocations against a brute-force reference. All texts are synthetic."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from shoplens.llm import phrases, queries
from shoplens.llm.phrases import (
    PhraseRule,
    PolynomialPrefixHash,
    count_phrases,
    mine_collocations,
)
from tests.llm.corpus import (
    ascii_lower,
    assert_rows,
    make_documents_df,
    make_edge_case_rows,
    read_stored_rows,
    write_tables,
)


def reference_phrase_counts(rows, longest, min_count):
    counts = Counter()
    for _, text, lang in rows:
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", ascii_lower(text)):
            words = tuple(re.findall(r"[^\x20\x09]+", segment))
            for start in range(len(words)):
                for size in range(min(longest, len(words) - start) + 1):
                    counts[
                        "und" if lang is None else lang, words[start : start + size]
                    ] += 1
    return {key: count for key, count in counts.items() if count >= min_count}


def reference_collocations(rows, rule):
    counts = reference_phrase_counts(rows, rule.longest, rule.min_count)
    fragments = set()
    by_language = {}
    for (lang, words), count in counts.items():
        subphrases = {
            words[start:end]
            for start in range(len(words))
            for end in range(start + 2, len(words) + 1)
        } - {words}
        fragments |= {
            (lang, ngram)
            for ngram in subphrases
            if 100 * count >= rule.fragment_percent * counts[lang, ngram]
        }
    for (lang, words), count in counts.items():
        if len(words) > 1 and (lang, words) not in fragments:
            split_counts = [
                (counts[lang, words[:split]], counts[lang, words[split:]])
                for split in range(1, len(words))
            ]
            left, right = min(
                split_counts, key=lambda pair: 2_000_000 * count // sum(pair)
            )
            scored = (
                " ".join(words),
                count,
                left,
                right,
                counts[lang, ()],
                2_000_000 * count // (left + right),
            )
            by_language.setdefault(lang, []).append(scored)
    for lang, scored in by_language.items():
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        yield from (
            (lang, rank, *row)
            for rank, row in enumerate(scored[: rule.per_language], 1)
        )


def generate_multilingual_rows(seed):
    rng = random.Random(seed)
    terms = [
        "a",
        "B",
        "É",
        "é",
        "\U0001f600",
        "￮",
        "x\x00y",
        "new york",
        "New York City",
        "as well as it",
        "ha ha ha",
    ]
    separators = [" "] * 9 + ["\t", "  ", ". ", ",", "\r\n", "\x0b", "\x85"]
    texts = (
        "".join(
            rng.choice(terms) + rng.choice(separators)
            for _ in range(rng.randint(0, 60))
        )
        for _ in range(150)
    )
    return [
        (i % 90, text, rng.choice(["en", "en", "de", "und", "", None]))
        for i, text in enumerate(texts)
    ]


def test_equal_ngrams_have_equal_fingerprints_at_any_offset():
    word_ids = np.random.default_rng(1).integers(0, 3, 500)
    prefix_hash = PolynomialPrefixHash(
        np.array([2**63 + 11, 2**40 + 5, 977], np.uint64)[word_ids]
    )
    fingerprints = prefix_hash.fingerprints(np.arange(497), 4).tolist()
    ngrams = [tuple(word_ids[start : start + 4]) for start in range(497)]
    assert (
        len(set(zip(ngrams, fingerprints)))
        == len(set(ngrams))
        == len(set(fingerprints))
    )


@pytest.mark.parametrize(
    ("bits", "min_count"), [(64, 5), (7, 5), (0, 5), (64, 300), (64, 1)]
)
def test_counts_are_exact_despite_fingerprint_collisions(side_by_side, bits, min_count):
    def check(spark, bits, min_count):
        rows = generate_multilingual_rows(bits)
        counts_df = count_phrases(
            make_documents_df(spark, rows),
            4,
            min_count,
            block_bytes=1500,
            fingerprint_bits=bits,
        )
        expected = [
            (lang, " ".join(words), count)
            for (lang, words), count in reference_phrase_counts(
                rows, 4, min_count
            ).items()
        ]
        assert_rows(counts_df, "lang phrase count", expected)
        return len(expected)

    assert side_by_side(check) > 5


@pytest.mark.parametrize(
    "rule",
    [PhraseRule(4, 3, 80, 2000), PhraseRule(2, 2, 80, 7), PhraseRule(5, 4, 30, 40)],
)
def test_collocations_match_reference(side_by_side, rule):
    def check(spark, rule):
        rows = generate_multilingual_rows(rule.longest)
        columns = "lang rank phrase count left_count right_count total_words score"
        assert_rows(
            mine_collocations(make_documents_df(spark, rows), rule),
            columns,
            reference_collocations(rows, rule),
        )

    side_by_side(check)


def test_query_matches_reference_on_stored_and_edge_case_rows(
    spark, tiny_dir, tmp_path
):
    rows = [
        *read_stored_rows(tiny_dir, columns=("doc_id", "text", "lang")),
        *((*row, None) for row in make_edge_case_rows()),
    ]
    rows += [(None, "One Hot Pair", "en")] * 3000
    expected = list(reference_collocations(rows, PhraseRule()))
    assert_rows(
        queries.collocations(spark, write_tables(tmp_path, rows)),
        "lang rank phrase a l r n score",
        expected,
    )
    assert [row[2] for row in expected if "hot" in row[2].split()] == ["one hot pair"]


@pytest.mark.parametrize(
    ("alone", "expected"), [(10, {"a b c"}), (11, {"a b", "a b c"})]
)
def test_drops_fragment_at_exactly_80_percent(spark, alone, expected):
    docs = make_documents_df(
        spark, [(1, "a b c. " * 40 + "a b. " * alone + "d e. " * 29, "en")]
    )
    assert {row.phrase for row in mine_collocations(docs).collect()} == expected


def test_scoring_avoids_64_bit_overflow(spark, monkeypatch):
    large_count = 2**62 + 1
    counts = [
        ("en", "", 2**63 - 1),
        ("en", "a", large_count + 2),
        ("en", "b", large_count),
        ("en", "a b", large_count),
    ]
    counts_df = spark.createDataFrame(counts, "lang string, phrase string, count long")
    monkeypatch.setattr(phrases, "count_phrases", lambda *_: counts_df)
    assert_rows(
        mine_collocations(make_documents_df(spark, [])),
        "phrase score",
        [("a b", 999_999)],
    )


@pytest.mark.parametrize("rows", [[], [(1, None, None)], [(1, "...", "en")]])
def test_input_without_words_returns_no_phrases(spark, rows):
    assert mine_collocations(make_documents_df(spark, rows)).collect() == []
