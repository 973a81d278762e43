import random
import re
from collections import Counter

from shoplens.llm.quality import QualityRule, judge_quality
from shoplens.llm.queries import quality_verdicts
from tests.llm.corpus import (
    assert_rows,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    read_stored_rows,
    write_tables,
)


def reference_quality_metrics(doc_id, text):
    text = text or ""
    words = re.findall(r"\S+", text, re.ASCII)
    lines = [line for line in text.split("\n") if re.search(r"\S", line, re.ASCII)]
    windows = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    window_counts = Counter(windows)
    n_repeat_words = len(
        {
            start + offset
            for start, window in enumerate(windows)
            if window_counts[window] > 1
            for offset in range(8)
        }
    )
    n_symbols, base_failed = len(re.findall("[#*$%&|<>]", text)), len(
        words
    ) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_metrics_match_reference(spark, tiny_dir, tmp_path):
    rng = random.Random(0)
    random_rows = [
        (3000 + i, "".join(rng.choices(["a ", "a ", "b\n", " \n"], k=i)))
        for i in range(120)
    ]
    rows = [
        *read_stored_rows(tiny_dir),
        *make_edge_case_rows(),
        *random_rows,
        (4000, "spam " * 50_000),
    ]
    columns = (
        "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed"
    )
    assert_rows(
        quality_verdicts(spark, write_tables(tmp_path, rows)),
        columns,
        [reference_quality_metrics(*row) for row in rows],
    )


def test_verdicts_match_labels(spark, small_dir):
    labels = dict(read_stored_rows(small_dir, "labels", ["doc_id", "quality"]))
    verdicts = [
        row
        for row in quality_verdicts(spark, small_dir).collect()
        if row.doc_id in labels
    ]
    high_quality_kept = [
        row.kept for row in verdicts if labels[row.doc_id] and not row.base_failed
    ]
    low_quality_kept = [row.kept for row in verdicts if not labels[row.doc_id]]
    assert sum(high_quality_kept) > 0.99 * len(high_quality_kept) and sum(
        low_quality_kept
    ) < 0.05 * len(low_quality_kept)


def test_each_rule_rejects_only_its_target_case(spark):
    sentences = [
        f"{generate_text(i, 4)} of the {generate_text(-i - 1, 1)}" for i in range(12)
    ]
    text = " ".join(sentences)
    cases = {
        "": text,
        "n_words": sentences[0],
        "mean_word_length": f"{text} {'x' * 900}",
        "symbol_ratio": f"{text} x{'#' * 20}",
        "capital_ratio": text.upper(),
        "letterless_word_ratio": " ".join([text, *map(str, range(1000, 1050))]),
        "stop_word_ratio": generate_text(0, 60),
        "repeat_word_ratio": f"{text} {text}",
        "dup_line_ratio": "\nmenu\n".join([*sentences, "more"]),
        "bullet_line_ratio": "\n".join(f"• {sentence}" for sentence in sentences),
        "ellipsis_line_ratio": "... \n".join(sentences),
    }
    verdicts = (
        judge_quality(make_documents_df(spark, list(enumerate(cases.values()))))
        .orderBy("doc_id")
        .collect()
    )
    assert [(",".join(row.quality.failed), row.quality.kept) for row in verdicts] == [
        (name, not name) for name in cases
    ]


def test_bounds_are_inclusive_and_plan_is_single_projection(spark, tmp_path):
    write_tables(tmp_path, [(n_words, "word " * n_words) for n_words in range(6)])
    result = judge_quality(
        spark.read.parquet(f"{tmp_path}/documents.parquet"),
        [QualityRule("n_words", 2, 3, from_words=1)],
    )
    assert_rows(result.where("quality.kept"), "doc_id", [(0,), (2,), (3,)])
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Project") == 1 and not re.search(
        "Exchange|Generate|Python", plan
    )
