import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shoplens.llm.packing import (
    PackingLayout,
    assemble_sequences,
    balance_steps,
    fill_windows,
    pack_documents,
)
from shoplens.llm.queries import default_tokenizer_path, packed_pieces
from shoplens.llm.tokens import load_encoder, read_tokenizer_file
from shoplens.llm.word_cache import WordwiseEncoder
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    read_stored_rows,
    write_tables,
)

FRAGMENTS = [
    " ",
    " ",
    "\n",
    "\t",
    " ",
    " ",
    "a",
    "Word",
    "'s",
    "'",
    "7",
    ".",
    "é",
    "×",
    "🙂",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(default_tokenizer_path())


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_wordwise_encoding_matches_full_text_encoding(tokenizer, texts):
    ids, offsets = load_encoder(read_tokenizer_file(default_tokenizer_path()))(
        pa.array(texts)
    )
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == expected


def test_word_cache_resets_when_full():
    encoder = WordwiseEncoder(
        lambda words: [bytes([len(word)]) for word in words], "u1", memory=1
    )
    for _ in range(3):
        assert encoder(pa.array(["aa bb, a", None]))[0].tolist() == [2, 3, 1, 2]


@settings(database=None, deadline=None)
@given(st.lists(st.integers(1, 80), max_size=80))
def test_packs_each_token_once_into_full_windows_and_single_tier_steps(lengths):
    layout = PackingLayout(tiers=(4, 8, 32), ranks=2)
    windows = fill_windows(lengths, layout.tiers)
    pieces = [piece for window in windows for piece in window.pieces]
    packed_positions = sorted(
        (doc, start + offset)
        for length, doc, start in pieces
        for offset in range(length)
    )
    assert packed_positions == [
        (doc, offset) for doc, length in enumerate(lengths) for offset in range(length)
    ]
    padding = [
        window.tier - sum(piece.length for piece in window.pieces) for window in windows
    ]
    assert min(padding, default=0) >= 0 and np.count_nonzero(padding) <= 1

    token_counts = Counter()
    tiers_by_step = defaultdict(set)
    for step, rank, window in balance_steps(windows, layout):
        token_counts[step, rank] += window.tier
        tiers_by_step[step].add(window.tier)
    assert token_counts.total() == sum(window.tier for window in windows)
    assert all(count <= 32 for count in token_counts.values()) and all(
        len(tiers) == 1 for tiers in tiers_by_step.values()
    )


def test_fills_gaps_in_long_windows_from_shorter_tiers():
    windows = fill_windows([29, 3, 6, 2, 4], (4, 8, 32))
    assert [(tier, [piece.length for piece in pieces]) for tier, pieces in windows] == [
        (32, [29, 3]),
        (8, [6, 2]),
        (4, [4]),
    ]


def test_query_covers_each_document_with_minimal_padding(spark, tiny_dir, tokenizer):
    tokens_by_doc = {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        for doc_id, text in read_stored_rows(tiny_dir)
    }
    pieces = packed_pieces(spark, tiny_dir).collect()
    doc_lengths = Counter()
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        token_ids = np.array(
            tokens_by_doc[piece.doc_id][piece.start : piece.start + piece.length], "<u4"
        )
        assert (piece.start, piece.ids_crc32) == (
            doc_lengths[piece.doc_id],
            zlib.crc32(token_ids),
        )
        assert piece.doc_tokens == len(tokens_by_doc[piece.doc_id])
        doc_lengths[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert doc_lengths == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    assert (
        max(sequence_lengths.values()) == 1024
        and sum(size.bit_count() > 1 for size in sequence_lengths.values()) <= 1
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_packs_edge_cases_across_pools_regardless_of_partitioning(spark, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    layout = PackingLayout(pool_bytes=40_000)
    rows = [*make_edge_case_rows(), *((i, generate_text(i, i)) for i in range(100))]
    tokenizer = Tokenizer.from_file(path)
    pieces_df = pack_documents(make_documents_df(spark, rows), path, layout)
    actual_tokens = Counter(
        (piece.doc_id, position, token)
        for piece in pieces_df.collect()
        for position, token in enumerate(
            np.frombuffer(piece.ids, "<u4").tolist(), piece.start
        )
    )
    assert actual_tokens == Counter(
        (doc_id, position, token)
        for doc_id, text in rows
        for position, token in enumerate(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        )
    )
    sequences = sorted(assemble_sequences(pieces_df).collect())
    assert sum(len(sequence.ids) for sequence in sequences) == 4 * actual_tokens.total()
    repacked_df = pack_documents(
        make_documents_df(spark, rows[::-1]).repartition(3), path, layout
    )
    assert sorted(assemble_sequences(repacked_df).collect()) == sequences


def test_distributes_duplicate_rows_across_pools(spark):
    docs = make_documents_df(spark, [(None, generate_text("flood", 20))] * 3000)
    first_pieces_df = pack_documents(
        docs, default_tokenizer_path(), PackingLayout(pool_bytes=1 << 16)
    ).where("start = 0")
    pool_sizes = Counter(
        row.sequence_id >> 32 for row in first_pieces_df.select("sequence_id").collect()
    )
    assert (
        pool_sizes.total() == 3000
        and len(pool_sizes) >= 9
        and max(pool_sizes.values()) < 400
    )


def test_balances_attention_cost_across_ranks():
    layout = PackingLayout()
    costs_by_step = defaultdict(Counter)
    lengths = np.random.default_rng(0).lognormal(5.5, 1, 5000).astype(int) + 1
    for step, rank, window in balance_steps(
        fill_windows(lengths.tolist(), layout.tiers), layout
    ):
        costs_by_step[step][rank] += window.attention_cost
    synchronized_cost = sum(
        layout.ranks * max(rank_costs.values()) for rank_costs in costs_by_step.values()
    )
    assert synchronized_cost < 1.01 * sum(
        rank_costs.total() for rank_costs in costs_by_step.values()
    )


def reference_packing(lengths, tiers):
    """Start each window with the longest pending piece, then fill it using a linear best-fit search."""
    pending = [
        (min(tiers[-1], length - start), doc, start)
        for doc, length in enumerate(lengths)
        for start in range(0, length, tiers[-1])
    ]
    while pending:
        tier, pieces = min(tier for tier in tiers if tier >= max(pending)[0]), []
        while pending and (gap := tier - sum(piece[0] for piece in pieces)):
            length, doc, start = best_fit = max(
                (piece for piece in pending if piece[0] <= gap), default=min(pending)
            )
            pending.remove(best_fit)
            pieces.append((min(length, gap), doc, start))
            if length > gap:
                pending.append((length - gap, doc, start + gap))
        yield tier, pieces


@settings(database=None, deadline=None)
@given(st.lists(st.integers(1, 80), max_size=80))
def test_fill_windows_matches_reference(lengths):
    assert fill_windows(lengths, (4, 8, 32)) == list(
        reference_packing(lengths, (4, 8, 32))
    )


@pytest.mark.parametrize("district_pools", [8, 1024])
def test_merges_leftover_sequences_across_pools_into_steps(spark, district_pools):
    layout = PackingLayout(
        tiers=(32, 64, 128), ranks=4, pool_bytes=12_000, district_pools=district_pools
    )
    docs = make_documents_df(
        spark, [(i, generate_text(i, 1 + i % 7 * (i % 5))) for i in range(2000)]
    )
    sequences_by_step = defaultdict(list)
    pool_groups = set()
    for sequence in assemble_sequences(
        pack_documents(docs, default_tokenizer_path(), layout)
    ).collect():
        sequences_by_step[sequence.step_id].append(sequence)
        pool_groups.add((sequence.sequence_id >> 32) // district_pools)

    partial_steps = Counter()
    synchronized_cost = 0
    compute_cost = 0
    for sequences in sequences_by_step.values():
        (tier,), rank_tokens, rank_costs = (
            {sequence.tier for sequence in sequences},
            Counter(),
            Counter(),
        )
        for sequence in sequences:
            rank_tokens[sequence.rank] += tier
            rank_costs[sequence.rank] += sum(length**2 for length in sequence.lengths)
        assert set(rank_tokens) <= set(range(4)) and max(rank_tokens.values()) <= 128
        partial_steps[tier] += rank_tokens.total() < 4 * 128
        synchronized_cost = synchronized_cost + 4 * max(rank_costs.values())
        compute_cost = compute_cost + rank_costs.total()
    assert (
        max(partial_steps.values()) <= len(pool_groups)
        and synchronized_cost < 1.1 * compute_cost
    )
    assert any(
        len({sequence.sequence_id >> 32 for sequence in sequences}) > 1
        for sequences in sequences_by_step.values()
    )
