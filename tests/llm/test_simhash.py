import random
import re

import numpy as np
import pytest
import xxhash

from shoplens.llm.queries import simhash_components
from shoplens.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tests.llm.corpus import (
    ascii_lower,
    assert_rows,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    read_stored_rows,
    write_tables,
)


def reference_simhash(text):
    words = re.findall(r"\S+", ascii_lower(text), re.ASCII)
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def reference_duplicate_groups(rows, max_distance):
    """Yield each row's ID, fingerprint and the minimum ID in its connected component by comparing all pairs."""
    fingerprints = [reference_simhash(text) for _, text in rows]
    components = {fingerprint: {fingerprint} for fingerprint in fingerprints}
    for left in list(components):
        for right in list(components):
            if (left ^ right).bit_count() <= max_distance and components[
                left
            ] is not components[right]:
                merged = components[left] | components[right]
                components.update(dict.fromkeys(merged, merged))
    for (doc_id, _), fingerprint in zip(rows, fingerprints):
        member_ids = [
            row[0]
            for row, other in zip(rows, fingerprints)
            if other in components[fingerprint] and row[0] is not None
        ]
        yield doc_id, f"{fingerprint:016x}", min(member_ids, default=None)


def make_near_duplicate_chains():
    """Yield rows that each differ from the previous one by one word, so components form long chains."""
    rng = random.Random(0)
    words = generate_text("drift", 400).split()
    for doc_id in rng.sample(range(5000, 6000), 150):
        words[rng.randrange(len(words))] = f"edit{doc_id}"
        yield doc_id, " ".join(words)


def test_query_matches_all_pairs_reference(spark, small_dir, tmp_path):
    rows = [
        *read_stored_rows(small_dir),
        *make_edge_case_rows(),
        *make_near_duplicate_chains(),
    ]
    result = simhash_components(spark, write_tables(tmp_path, rows))
    assert_rows(
        result, "doc_id fingerprint component_id", reference_duplicate_groups(rows, 3)
    )


@pytest.mark.parametrize("max_distance", [0, 1, 2, 4])
def test_finds_near_duplicates_across_small_blocks(spark, split_hot_keys, max_distance):
    words = generate_text("hub", 500).split()
    rows = [
        (i, " ".join([*words[:i], "edit", *words[i + 1 :]])) for i in range(0, 500, 3)
    ]
    expected = [
        (doc_id, component_id)
        for doc_id, _, component_id in reference_duplicate_groups(rows, max_distance)
    ]
    result = near_duplicate_groups(
        make_documents_df(spark, rows), max_distance=max_distance, block_size=3
    )
    assert_rows(result, "doc_id component_id", expected)


def test_keeps_one_row_per_duplicate_group(spark):
    text = generate_text(1, 3000)
    other_text = generate_text(2, 50)
    expected = [
        (3, text.upper().replace("É", "é")),
        (7, other_text),
        (None, generate_text(3, 50)),
        (8, None),
        (3, generate_text(4, 50)),
    ]
    docs = make_documents_df(
        spark,
        [
            *expected,
            (5, text),
            (None, text),
            (6, f"{text} more"),
            (7, other_text),
            (9, " "),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows(deduplicated_df, "doc_id text", expected)
