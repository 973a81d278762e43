import re
import time

import pytest

import corpus_pipeline
from shoplens.llm import queries
from shoplens.llm.language import count_grams, identify_language
from shoplens.llm.line_dedup import drop_common_lines
from shoplens.llm.quality import judge_quality
from shoplens.llm.sharding import assign_shards
from shoplens.llm.substring_dedup import remove_repeats
from shoplens.storage import materialize
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    write_tables,
)

DOCUMENT_QUERIES = [
    queries.license_scan,
    queries.benchmark_contamination,
    queries.line_dedup,
    queries.quality_verdicts,
    queries.language_predictions,
    queries.packed_pieces,
    queries.simhash_components,
    queries.document_shards,
    queries.repeated_substrings,
    queries.repeated_windows,
    corpus_pipeline.run,
]


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    question = generate_text("question", 30)
    rows = [
        *((i, f"{generate_text(i, 200)}\nread more articles", "xx") for i in range(20)),
        (20, "12345 67890", "xx"),
        (21, f"read more articles\n{generate_text(0, 200)}", "xx"),
        (22, f"{generate_text(22, 100)} {question}", "xx"),
        *make_edge_case_rows(),
    ]
    data_dir = write_tables(tmp_path, rows, [question])
    docs, stage_outputs = queries.read_table(spark, data_dir), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_dtypes, docs = docs.dtypes, materialize(stage(spark, docs, data_dir))
        assert docs.dtypes == input_dtypes
        stage_outputs.append(
            {
                row.doc_id: row.text
                for row in docs.where("doc_id BETWEEN 0 AND 99").collect()
            }
        )
    assert [set(range(23)) - set(texts) for texts in stage_outputs] == [
        {20},
        {20},
        {20, 21},
        {20, 21, 22},
    ]
    assert stage_outputs[-1] == {i: generate_text(i, 200) for i in range(20)}
    first_pieces_df = corpus_pipeline.run(spark, data_dir).where("start = 0")
    assert sorted(map(str, first_pieces_df.select("doc_id").collect())) == sorted(
        map(str, docs.select("doc_id").collect())
    )


@pytest.mark.parametrize("query", DOCUMENT_QUERIES)
def test_empty_corpus_returns_no_rows(side_by_side, tmp_path_factory, query):
    data_dir = write_tables(
        tmp_path_factory.mktemp("empty"), [], [generate_text("question", 30)]
    )
    assert side_by_side(lambda spark, query: query(spark, data_dir).collect()) == []


@pytest.fixture(scope="module")
def long_dir(tmp_path_factory):
    text = "\n".join(f"word{i} and more" for i in range(250_000))
    rows = [(1, text, "xx"), (2, generate_text(2, 50), "xx"), (3, None, None)]
    return write_tables(
        tmp_path_factory.mktemp("long"), rows, [generate_text("question", 30)]
    )


@pytest.mark.parametrize("query", DOCUMENT_QUERIES[:-1])
def test_large_document_avoids_quadratic_runtime(side_by_side, long_dir, query):
    def run_timed_query(spark, query):
        start = time.monotonic()
        return {
            row.doc_id for row in query(spark, long_dir).collect()
        }, time.monotonic() - start

    doc_ids, elapsed_seconds = side_by_side(run_timed_query)
    assert doc_ids == {1, 2, 3} and elapsed_seconds < 120


def test_relational_operator_plans_have_no_python_nodes(spark, tiny_dir):
    chat_digests_df = queries.compute_chat_digests(
        queries.read_table(spark, tiny_dir, "conversations")
    )
    for result in (
        queries.line_dedup(spark, tiny_dir),
        queries.document_shards(spark, tiny_dir),
        chat_digests_df,
    ):
        assert not re.search(
            "Python|Pandas|Arrow|RDD",
            result._jdf.queryExecution().executedPlan().toString(),
        )


def test_unlabelled_corpus_requires_stored_language_model(spark, tmp_path):
    docs = make_documents_df(spark, [(i, generate_text(i, 50)) for i in range(10)])
    with pytest.raises(ValueError, match="no language has been learned"):
        corpus_pipeline.filter_by_language(spark, docs, str(tmp_path))
    count_grams(
        make_documents_df(spark, [(1, generate_text("model", 2000), "xx")])
    ).write.parquet(f"{tmp_path}/language_model.parquet")
    assert corpus_pipeline.filter_by_language(spark, docs, str(tmp_path)).count() == 10


def test_preserves_columns_with_dots_or_backticks_in_names(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        [(i, generate_text(i, 50), "xx") for i in range(5)],
        [generate_text("question", 30)],
    )
    docs = input_df = queries.read_table(spark, data_dir).selectExpr(
        "*", "1 AS `meta.url`", "2 AS `back``tick`"
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir))
    assert docs.columns == input_df.columns and sorted(docs.collect()) == sorted(
        input_df.collect()
    )


@pytest.mark.parametrize(
    ("operator", "added"),
    [
        (drop_common_lines, "n_lines n_dropped"),
        (judge_quality, "quality"),
        (
            lambda docs: identify_language(docs, queries.train_language_model(docs)),
            "language",
        ),
        (lambda docs: assign_shards(docs, 2), "size shard slot"),
        (remove_repeats, "removed_spans kept_bytes"),
    ],
)
def test_operator_overwrites_only_its_output_columns(side_by_side, operator, added):
    def get_overwritten_columns(spark, operator, added):
        result = operator(make_documents_df(spark, [(1, "some text", "xx")]))
        assert len(set(result.columns)) == len(result.columns)
        return {
            name
            for name, value in result.select(CONFLICTING_COLUMNS)
            .first()
            .asDict()
            .items()
            if value != "extra"
        }

    assert side_by_side(get_overwritten_columns) == set(added.split())
