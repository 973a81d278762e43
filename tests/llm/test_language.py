import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shoplens.llm.batches import flatten_to_bytes
from shoplens.llm.context_tree import ContextTree, iter_gram_chunks
from shoplens.llm.language import (
    LanguageModel,
    count_grams,
    identify_language,
    filter_identified_docs,
)
from shoplens.llm.queries import language_predictions
from shoplens.storage import materialize
from tests.llm.corpus import (
    assert_rows,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    read_stored_rows,
    write_tables,
)


def reference_code_length(training_texts, text, order):
    """Return the PPM code length of ``text`` in bits, escaping to shorter contexts with symbol exclusion."""

    def iter_contexts(sample):
        padded = b"\xff" * order + sample.encode()
        for i in range(order, len(padded)):
            yield [padded[i - length : i] for length in range(order, -1, -1)], padded[i]

    context_counts, bits = defaultdict(Counter), 0.0
    for contexts, byte in (
        step for sample in training_texts for step in iter_contexts(sample)
    ):
        for context in contexts:
            context_counts[context][byte] += 1
    for contexts, byte in iter_contexts(text):
        excluded = set()
        for counts in (
            context_counts[context] for context in contexts if context in context_counts
        ):
            total_weight = len(counts) + sum(
                count for symbol, count in counts.items() if symbol not in excluded
            )
            bits += math.log2(total_weight / counts.get(byte, len(counts)))
            if byte in counts:
                break
            excluded |= counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@settings(database=None, deadline=None)
@given(
    st.lists(st.text("ab é", min_size=1), min_size=1, max_size=4),
    st.text("abc é"),
    st.integers(0, 6),
)
def test_code_lengths_match_reference_ppm(training_texts, text, order):
    def extract_grams(texts):
        chunks = [
            chunk
            for chunk, _ in iter_gram_chunks(*flatten_to_bytes(pa.array(texts)), order)
        ]
        return np.concatenate([np.zeros(0, np.int64), *chunks])

    tree = ContextTree(
        *np.unique(extract_grams(training_texts), return_counts=True), order
    )
    assert tree.code_lengths(extract_grams([text])).sum() == pytest.approx(
        reference_code_length(training_texts, text, order)
    )


def test_trained_model_matches_reference_on_full_texts(spark):
    training_texts = [generate_text(1, 300, "abcé"), generate_text(2, 300, "abcé")]
    model = LanguageModel(
        count_grams(
            make_documents_df(
                spark, [(i, text, "xx") for i, text in enumerate(training_texts)]
            ),
            3,
        )
    )
    texts = ["", generate_text(3, 40_000, "abcdé"), "b", "ba 漢"]
    expected = [reference_code_length(training_texts, text, 3) for text in texts]
    assert model.code_lengths(pa.array(texts))[:, 0] == pytest.approx(expected)


def test_identifies_held_out_documents_without_label_leakage(
    spark, small_dir, tmp_path
):
    ground_truth = {
        row[0]: row
        for row in read_stored_rows(small_dir, columns=["doc_id", "text", "lang"])
    }
    held_out_ids = {
        doc_id for doc_id in ground_truth if zlib.crc32(str(doc_id).encode()) % 3 == 1
    }
    rows = [
        (doc_id, text, "secret" if doc_id in held_out_ids else lang)
        for doc_id, text, lang in ground_truth.values()
    ]
    predictions = language_predictions(spark, write_tables(tmp_path, rows)).collect()
    assert {row.doc_id for row in predictions if row.held_out} == held_out_ids
    assert all(row.lang_pred != "secret" and 0 <= row.score <= 1 for row in predictions)
    assert sum(
        row.lang_pred == ground_truth[row.doc_id][2]
        for row in predictions
        if row.held_out
    ) > 0.97 * len(held_out_ids)


def test_handles_edge_case_rows_ties_and_rejections(spark):
    training_rows = [
        (1, generate_text(1, 500), "b"),
        (2, generate_text(1, 500), "a"),
        (3, generate_text(3, 500, "xyzwq"), "c"),
    ]
    model = LanguageModel(
        count_grams(
            make_documents_df(
                spark, [*training_rows, (4, "", "d"), (5, None, "e"), (6, "text", None)]
            )
        )
    )
    rows = [
        *make_edge_case_rows(),
        (1, "12 + 3 = 15"),
        (2, generate_text(4, 50, "xyzwq")),
        (3, generate_text(5, 50, "фывапр")),
    ]
    docs_df = make_documents_df(spark, rows)
    predictions = (
        identify_language(docs_df, model)
        .select("doc_id", "text", "language.*")
        .collect()
    )
    assert len(predictions) == len(rows)
    for row in predictions:
        assert (
            (row.lang_pred == "und")
            == (row.score == 0)
            == (not any(map(str.isalpha, row.text or "")))
        )
    assert {
        (row.lang_pred, row.score) for row in predictions if row.doc_id == 9006
    } == {("a", 0.5)}
    identified_df = filter_identified_docs(docs_df, model)
    assert identified_df.columns == docs_df.columns
    assert_rows(identified_df, "doc_id", [(2,)])


def test_sample_and_model_sizes_are_bounded_without_dropping_languages(spark):
    docs_df = make_documents_df(
        spark,
        [
            *((i, generate_text(i, 20), "many") for i in range(400)),
            (400, generate_text(0, 2000, "xy"), "one"),
        ],
    )
    totals = dict(
        count_grams(docs_df, sample_bytes=5000).groupBy("lang").sum("count").collect()
    )
    assert 2000 < totals["many"] < 10_000 and totals["one"] > 0
    with pytest.raises(ValueError, match="more than 100 grams"):
        LanguageModel(count_grams(docs_df), max_grams=100)


def test_model_with_over_a_million_grams_is_not_truncated(spark):
    text = "".join(
        random.Random(1).choices([chr(code) for code in range(1, 128)], k=1_600_000)
    )
    counts_df = materialize(
        count_grams(make_documents_df(spark, [(1, text, "xx")]), order=2)
    )
    assert counts_df.count() > 1_000_000
    expected = reference_code_length([text], text[:5000:2], 2)
    assert LanguageModel(counts_df).code_lengths(pa.array([text[:5000:2]]))[
        0, 0
    ] == pytest.approx(expected)


def test_language_is_undetermined_without_training_labels(spark):
    docs_df = make_documents_df(spark, [(1, "some text")])
    assert_rows(
        identify_language(docs_df, LanguageModel(count_grams(docs_df))),
        "language.*",
        [("und", 0.0, None)],
    )
