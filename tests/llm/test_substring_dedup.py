import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shoplens.llm import passages, substring_dedup
from shoplens.llm.bwt import Repeats, ShardTransform, merge_repeats, build_suffix_array
from shoplens.llm.queries import repeated_substrings
from shoplens.llm.substring_dedup import remove_repeats
from tests.llm.corpus import (
    assert_rows,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    read_stored_rows,
    write_tables,
)

small_alphabet_bytes = st.lists(
    st.sampled_from([0, 1, 97, 255]), min_size=1, max_size=150
).map(bytes)


def reference_substring_dedup(rows, length):
    """Yield each row's ID, original bytes, removal mask and kept bytes, using an index of all byte windows."""
    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    min_doc_id_by_window = {}
    for doc_id, data in sorted(row for row in encoded_rows if row[0] is not None):
        for start in range(len(data) - length + 1):
            min_doc_id_by_window.setdefault(data[start : start + length], doc_id)
    for doc_id, data in encoded_rows:
        mask = bytearray(len(data))
        for start in range(len(data) - length + 1 if doc_id is not None else 0):
            if min_doc_id_by_window[data[start : start + length]] < doc_id:
                mask[start : start + length] = b"\1" * length
        yield doc_id, data, mask, bytes(
            byte for byte, removed in zip(data, mask) if not removed
        )


def assert_matches_reference(spark, rows, length, **options):
    result = remove_repeats(make_documents_df(spark, rows), length, **options)
    assert_rows(
        result,
        "doc_id kept_bytes",
        [
            (doc_id, kept_bytes)
            for doc_id, _, _, kept_bytes in reference_substring_dedup(rows, length)
        ],
    )


@settings(database=None, deadline=None)
@given(small_alphabet_bytes)
def test_suffixes_are_sorted(data):
    rotations = [
        data[start:] + data[:start]
        for start in build_suffix_array(np.frombuffer(data, np.uint8))
    ]
    assert rotations == sorted(
        data[start:] + data[:start] for start in range(len(data))
    )


@settings(database=None, deadline=None)
@given(st.lists(small_alphabet_bytes, min_size=1, max_size=4), st.integers(1, 16))
def test_merged_intervals_match_full_sort(texts, length):
    shards = [ShardTransform.of(np.frombuffer(text, np.uint8)) for text in texts]
    expected, shard_offset = defaultdict(set), 0
    for text, shard in zip(texts, shards):
        cyclic_text = text + bytes([shard.symbols[shard.sampled_rows[0]]])
        for start in range(len(cyclic_text)):
            expected[(cyclic_text * (length + 1))[start : start + length]].add(
                shard_offset + start
            )
        shard_offset += len(cyclic_text)
    repeats = merge_repeats(shards, length)
    intervals = [
        set(positions.tolist())
        for positions in np.split(repeats.positions, repeats.starts)[1:]
    ]
    assert intervals == [
        positions for _, positions in sorted(expected.items()) if len(positions) > 1
    ]


def test_query_matches_reference_on_stored_and_edge_case_rows(
    spark, tiny_dir, tmp_path
):
    shared_text = generate_text("shared", 30, "abcdefg")
    rows = [
        *read_stored_rows(tiny_dir),
        *make_edge_case_rows(),
        (1000, f"<{shared_text}>"),
        (1001, f"({shared_text[:49]})"),
        (1002, shared_text[:50]),
        (1003, shared_text[:25]),
        (1004, shared_text[25:50]),
        (1005, f"{shared_text[:50]}|{shared_text[60:110]}{shared_text[:50]}"),
        (None, shared_text),
        (1006, generate_text("itself", 20) * 3),
        (1007, "é" * 40 + "à"),
        (1008, "é" * 40 + "è"),
        (1009, generate_text("long", 40_000)[1000:200_000]),
        *(
            (1010 + i, f"{generate_text(i, i)} {'buy now! ' * 90 * i}{' ' * 177 * i}.")
            for i in range(1, 9)
        ),
    ]
    expected = [
        (
            doc_id,
            len(data),
            sum(mask),
            len(re.findall(b"\1+", mask)),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, data, mask, kept_bytes in reference_substring_dedup(rows, 50)
    ]
    result = repeated_substrings(spark, write_tables(tmp_path, rows))
    assert_rows(result, "doc_id n_bytes n_removed n_spans kept_sha256", expected)


@pytest.mark.parametrize("length", [9, 50])
def test_matches_reference_with_hot_anchors_and_oversized_partitions(
    spark, split_hot_keys, monkeypatch, length
):
    monkeypatch.setattr(passages, "_POPULAR_SAMPLED_MARKS", 1)
    rng = random.Random(length)
    shared_text = generate_text("common", 40)
    rows = [
        (
            rng.randrange(10**6),
            f"{generate_text(i, 6, 'ab')} {shared_text[: rng.choice([40, 300])]} {generate_text(-i, 6, 'ab')}",
        )
        for i in range(600)
    ]
    assert_matches_reference(spark, rows, length, merge_bytes=4000)


def test_exact_duplicates_are_detected_only_by_merge(spark, monkeypatch):
    rows = [
        *((i, generate_text("copied", 60)) for i in range(5)),
        (5, f"{generate_text(5, 9)} {generate_text('copied', 60)[20:200]}"),
    ]
    assert_matches_reference(spark, rows, 50)
    empty_repeats = Repeats(np.empty(0, np.int64), np.empty(0, np.int64))
    monkeypatch.setattr(
        substring_dedup, "merge_repeats", lambda shards, length: empty_repeats
    )
    unchanged_rows = [(doc_id, text.encode()) for doc_id, text in rows]
    assert_rows(
        remove_repeats(make_documents_df(spark, rows)),
        "doc_id kept_bytes",
        unchanged_rows,
    )


@pytest.mark.parametrize(
    "rows",
    [[], [(1, generate_text(1, 50)), (2, generate_text(2, 50))]],
    ids=["no rows", "no repeats"],
)
def test_input_without_duplicates_is_unchanged(spark, rows):
    assert_matches_reference(spark, rows, 50)
