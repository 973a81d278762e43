"""Test word-window deduplication against a brute-force reference. All texts are synthetic."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from shoplens.llm import queries
from shoplens.llm.text_blocks import TextBlocks, Words, sort_hashes
from shoplens.llm.window_dedup import remove_repeated_windows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    assert_rows,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    read_stored_rows,
    write_tables,
)

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def reference_window_dedup(rows, window_size):
    """Yield each row's ID, its words and the positions of the words to remove."""
    tokenized_docs = [
        (doc_id, (doc_id is None, doc_id or 0), WORD_PATTERN.findall(text or ""))
        for doc_id, text in rows
    ]
    min_rank_by_ngram = {}
    for _, rank, words in sorted(tokenized_docs, key=lambda doc: doc[1]):
        for start in range(len(words) - window_size + 1):
            min_rank_by_ngram.setdefault(
                tuple(words[start : start + window_size]), rank
            )
    for doc_id, rank, words in tokenized_docs:
        seen, removed = set(), set()
        for start in range(len(words) - window_size + 1):
            ngram = tuple(words[start : start + window_size])
            if ngram in seen or min_rank_by_ngram[ngram] < rank:
                removed.update(range(start, start + window_size))
            seen.add(ngram)
        yield doc_id, words, removed


def join_kept_words(words, removed):
    return " ".join(word for i, word in enumerate(words) if i not in removed)


def generate_overlapping_rows(seed):
    """Generate rows with unordered IDs and texts built from shared passages over a small vocabulary."""
    rng = random.Random(seed)
    passages = [rng.choices("a b c é".split(), k=rng.randint(1, 45)) for _ in range(25)]

    def build_text():
        words = [
            word
            for _ in range(rng.randint(0, 5))
            for word in rng.choice(passages)[rng.randint(0, 3) :]
        ]
        return "".join(word + rng.choice([" ", " ", "\n", " \t"]) for word in words)

    return [(rng.choice([None, 7, *range(-40, 40)]), build_text()) for _ in range(80)]


@pytest.mark.parametrize(
    ("window", "first_length"), [(20, 5), (13, 1), (1, 5), (8, 8), (33, 4)]
)
def test_spans_match_reference(side_by_side, window, first_length):
    def check(spark, window, first_length):
        rows = generate_overlapping_rows(window)
        expected = {
            row: (words, removed)
            for row, (_, words, removed) in zip(
                rows, reference_window_dedup(rows, window)
            )
        }
        result = remove_repeated_windows(
            make_documents_df(spark, rows), window, first_length, block_bytes=700
        ).collect()
        assert len(result) == len(rows) and any(row.repeats for row in result)
        for row in result:
            words, removed = expected[row.doc_id, row.text]
            positions = [
                i
                for span in row.repeats
                for i in range(span.first_word, span.first_word + span.n_words)
            ]
            assert positions == sorted(removed)
            assert " ".join(WORD_PATTERN.findall(row.kept_text)) == join_kept_words(
                words, removed
            )
            for first_word, n_words, first_byte, end_byte in row.repeats:
                assert {first_word - 1, first_word + n_words}.isdisjoint(removed)
                assert (
                    row.text.encode()[first_byte:end_byte].decode().split()
                    == words[first_word:][:n_words]
                )

    side_by_side(check)


def test_query_matches_reference_on_stored_and_edge_case_rows(
    spark, tiny_dir, tmp_path
):
    rows = [
        *read_stored_rows(tiny_dir),
        *make_edge_case_rows(),
        (9100, generate_text("long", 40_000)),
        (9101, "again " * 5000),
    ]
    expected = [
        (
            doc_id,
            len(words),
            len(removed),
            hashlib.sha256(join_kept_words(words, removed).encode()).hexdigest(),
        )
        for doc_id, words, removed in reference_window_dedup(rows, 20)
    ]
    result = queries.repeated_windows(spark, write_tables(tmp_path, rows))
    assert_rows(result, "doc_id n_words n_removed kept_sha256", expected)


def test_removes_20_word_overlap_but_keeps_19_word_overlap(spark):
    shared_text = generate_text("shared", 20)
    rows = [
        (1, f"first {shared_text}"),
        (2, f"A\n\n{shared_text}\tB"),
        (3, shared_text.partition(" ")[2] + " third"),
    ]
    result = remove_repeated_windows(make_documents_df(spark, rows))
    assert_rows(result, "doc_id kept_text", [rows[0], (2, "A\n\n\tB"), rows[2]])


def test_overwrites_output_columns_and_preserves_others(spark):
    docs = make_documents_df(spark, [(1, None)]).selectExpr(
        "*", "1 AS repeats", "2 AS kept_text", "3 AS `meta.url`"
    )
    (row,) = remove_repeated_windows(docs).collect()
    assert (row.repeats, row.kept_text, row["meta.url"]) == ([], "", 3)
    assert all(row[name] == "extra" for name in CONFLICTING_COLUMNS)


@pytest.mark.parametrize(("copies", "levels"), [(0, 2), (300, 3)])
def test_only_repeated_spans_reach_next_level(spark, monkeypatch, copies, levels):
    def spy_consult(blocks, *args):
        sizes.append(blocks.total_bytes)
        return original_consult(blocks, *args)

    original_consult = TextBlocks.consult
    sizes = []
    passage = generate_text("passage", 30)
    monkeypatch.setattr(TextBlocks, "consult", spy_consult)
    rows = [
        (i, f"{generate_text(i, 50)} x{i} {passage * (i < copies)} y{i}")
        for i in range(900)
    ]
    result = remove_repeated_windows(make_documents_df(spark, rows), block_bytes=20_000)
    assert sizes[1:] == [copies * len(passage.encode())] * (levels - 1)
    assert_rows(
        result.where("size(repeats) > 0"), "doc_id", [(i,) for i in range(1, copies)]
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_windows(make_documents_df(spark, [])).collect() == []


def test_words_differing_in_any_byte_or_length_have_distinct_hashes():
    words = {
        "a" * prefix_len + char + "a" * suffix_len
        for prefix_len in range(20)
        for suffix_len in range(20)
        for char in ("\0", "a", "b", "é")
    }
    hashes = (
        Words(pa.array([" ".join(words), None, "\t".join(words)]), b" \t\n")
        .hashes()
        .tolist()
    )
    assert hashes[: len(words)] == hashes[len(words) :] and len(set(hashes)) == len(
        words
    )


def test_sorts_hashes_with_identical_leading_bits():
    hashes = np.random.default_rng(0).integers(0, 50, 1000).astype(
        np.uint64
    ) + np.uint64(2**63)
    assert sort_hashes(hashes)[1].tolist() == hashes.argsort(kind="stable").tolist()
