import re

import pytest

from shoplens.llm.license_templates import TEMPLATES, Template
from shoplens.llm.licenses import find_license_spans
from shoplens.llm.queries import license_scan
from tests.llm.corpus import (
    ascii_lower,
    assert_rows,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    read_stored_rows,
    write_tables,
)

PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


def reference_license_scan(doc_id, text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
    matches = [
        (start, label)
        for phrase, label in PHRASES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        doc_id,
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_finds_all_base_phrase_occurrences(spark, small_dir, tmp_path):
    rows = [
        *read_stored_rows(small_dir),
        *make_edge_case_rows(),
        (2000, "CC BY-NC cc_by_nc cc cc by by nc; under the under the MIT\nlicense"),
        (
            2001,
            "under the mit licenses, the mit license, apache license version 20, écc by nc",
        ),
        (2002, "cc by nc " * 3000),
        *[(None, "Apache License, Version 2.0")] * 2,
    ]
    result_df = license_scan(spark, write_tables(tmp_path, rows))
    assert_rows(
        result_df,
        "doc_id n_words n_base first_word last_word base_labels",
        [reference_license_scan(*row) for row in rows],
    )
    for row in result_df.collect():
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert row.score == (1.0 if row.labels else 0.0)


def test_detects_edited_notices_and_ignores_scrambled_ones(spark):
    words = next(
        template.words for template in TEMPLATES if template.name == "mit notice"
    )
    edited_notice = " ".join(
        [*words[:12], "now", "and", "forever", *words[12:30], *words[32:]]
    )
    rows = [
        (1, f"{generate_text(1, 7)} {edited_notice} {generate_text(2, 5)}"),
        (2, f"{edited_notice} {edited_notice}"),
        (3, " ".join(words[: len(words) // 2])),
        (
            4,
            " ".join(
                word
                for i in range(0, len(words), 8)
                for word in words[i + 4 : i + 8] + words[i : i + 4]
            ),
        ),
    ]
    span_length = len(words) + 1
    coverage = (len(words) - 2) / len(words)
    expected = [
        (doc_id, "mit", start, start + span_length, coverage)
        for doc_id, start in [(1, 7), (2, 0), (2, span_length)]
    ]
    assert_rows(
        find_license_spans(make_documents_df(spark, rows)),
        "doc_id label start_word end_word coverage",
        expected,
    )


def test_rejects_template_below_minimum_length(spark):
    with pytest.raises(ValueError, match="at least 3 words"):
        find_license_spans(
            make_documents_df(spark, []), [Template("short", "mit", "MIT license")]
        )
