import hashlib
from collections import defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from shoplens.llm.line_dedup import LineIndex, drop_common_lines
from shoplens.llm.queries import line_dedup
from tests.llm.corpus import (
    ascii_lower,
    assert_rows,
    make_documents_df,
    make_edge_case_rows,
    read_stored_rows,
    write_tables,
)


def reference_line_dedup(rows, min_docs, min_chars=1):
    def normalize(line):
        return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [
            line
            for line in lines
            if len(normalize(line)) < min_chars
            or len(doc_ids_by_line[normalize(line)]) < min_docs
        ]
        yield doc_id, len(lines), len(lines) - len(kept_lines), "\n".join(kept_lines)


def test_query_matches_reference(spark, small_dir, tmp_path):
    variants = ["Sign UP", " sign up\r", "\tSIGN UP\x0b\x0c"]
    rows = [
        *read_stored_rows(small_dir),
        *make_edge_case_rows(),
        *((2000 + i, f"{variants[i % 3]}\n\nown {i}\nsign up\n \n") for i in range(9)),
        (None, "sign up"),
        *((2100 + i, "only nine\nonly nine") for i in range(9)),
        *((2200 + i, "É" if i % 2 else "é") for i in range(12)),
        *[(2300, "one document\n sign up")] * 12,
    ]
    expected = [
        (*row, hashlib.sha256(text.encode()).hexdigest())
        for *row, text in reference_line_dedup(rows, 10)
    ]
    assert_rows(
        line_dedup(spark, write_tables(tmp_path, rows)),
        "doc_id n_lines n_dropped kept_sha256",
        expected,
    )


def test_handles_hot_keys_and_short_lines(spark, split_hot_keys):
    rows = [(i, f"everywhere\n--\npair {i // 2}\ntriple {i // 3}") for i in range(200)]
    result = drop_common_lines(
        make_documents_df(spark, rows), min_docs=3, min_chars=3, batches=1
    )
    assert_rows(
        result, "doc_id n_lines n_dropped text", reference_line_dedup(rows, 3, 3)
    )


@pytest.mark.parametrize("rows", [[], [(None, "alone\n")]])
def test_handles_empty_batches(spark, rows):
    result = drop_common_lines(make_documents_df(spark, rows), batches=2)
    assert_rows(result, "doc_id n_lines n_dropped text", reference_line_dedup(rows, 10))


def test_index_supports_compaction_resume_and_idempotent_replay(spark, tmp_path):
    index_dir = str(tmp_path / "it's an index")
    rows = []
    index = LineIndex(spark, index_dir, min_docs=3, fan_in=2)
    for batch in range(3):
        rows.append((batch, f"footer\nown {batch}\n{'twice' if batch else 'once'}"))
        cleaned_df = index.push(batch, make_documents_df(spark, rows[-1:]))
        assert_rows(
            cleaned_df,
            "doc_id n_lines n_dropped text",
            list(reference_line_dedup(rows, 3))[-1:],
        )
    assert [len(level) for level in index.levels] == [1, 1]
    assert len(list(Path(index_dir, "runs").iterdir())) == 2

    resumed_index = LineIndex(spark, index_dir, min_docs=3, fan_in=2)
    assert_rows(
        resumed_index.push(2, make_documents_df(spark, rows[-1:])),
        "text",
        [("own 2\ntwice",)],
    )
    assert resumed_index.levels == index.levels
    assert not spark.catalog.listTables(pattern="line_run_*")
    with pytest.raises(ValueError, match="was built with"):
        LineIndex(spark, index_dir, min_docs=4)


def test_runs_are_sorted_and_skip_known_common_lines(spark, tmp_path):
    index = LineIndex(spark, str(tmp_path), min_docs=2)
    for batch in range(2):
        rows = [(100 * batch + i, f"footer\nline {batch} {i}") for i in range(100)]
        index.add(batch, index.hashed_lines(make_documents_df(spark, rows)))
    runs = [
        [
            pq.read_table(part_file)["line_hash"].to_pylist()
            for part_file in Path(run).glob("*.parquet")
        ]
        for run in index.levels[0]
    ]
    assert [sum(map(len, run)) for run in runs] == [101, 100]
    assert all(bucket == sorted(bucket) for run in runs for bucket in run)
