"""Document quality checks, defined as threshold rules and compiled into a single Spark expression."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.columns import (
    ASCII_WHITESPACE,
    split_on_whitespace,
    let,
    shingles,
    text_or_empty,
)

REPEAT_WINDOW = 8

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset("""the be to of and that have with a in is it for on was as
    der die das und ist nicht ein eine zu den von mit sich auf
    le la les de des et un une que qui du est dans pour
    el los las y en es por con para una del se no""".split())

# Maps each ratio to its (numerator, denominator) count fields.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "capital_ratio": ("n_capitals", "word_chars"),
    "letterless_word_ratio": ("n_letterless_words", "n_words"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}


@dataclass(frozen=True)
class QualityRule:
    """Inclusive bounds on a count or ratio, applied to texts with at least ``from_words`` words."""

    measure: str
    at_least: float | None = None
    at_most: float | None = None
    from_words: int = 0


# Based on Rae et al., "Scaling Language Models" (2021), appendix A, with thresholds relaxed for short texts.
QUALITY_RULES = (
    QualityRule("n_words", at_least=20),
    QualityRule("mean_word_length", at_least=3, at_most=10),
    QualityRule("symbol_ratio", at_most=0.1),
    QualityRule("capital_ratio", at_most=0.3),
    QualityRule("letterless_word_ratio", at_most=0.3),
    QualityRule("stop_word_ratio", at_least=0.03, from_words=50),
    QualityRule("repeat_word_ratio", at_most=0.3),
    QualityRule("dup_line_ratio", at_most=0.4),
    QualityRule("bullet_line_ratio", at_most=0.9),
    QualityRule("ellipsis_line_ratio", at_most=0.3),
)


def judge_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = QUALITY_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Add a ``quality`` struct with the text's ``counts``, the metric names of ``failed`` rules and a ``kept`` flag.

    Runs as a single projection with no shuffle or UDF. Null text has zero words, a ratio with a zero denominator is 0,
    and bounds are inclusive. Rows are evaluated independently, and an existing ``quality`` column is overwritten.
    A very long text is read whole by one task, and empty input produces no rows.
    """

    def evaluate_rules(counts: Column) -> Column:
        violations = F.array(
            *(F.when(_violates_rule(rule, counts), rule.measure) for rule in rules)
        ).cast("array<string>")
        failed = F.filter(violations, lambda metric: metric.isNotNull())
        return F.struct(
            counts.alias("counts"),
            failed.alias("failed"),
            (F.size(failed) == 0).alias("kept"),
        )

    return docs.withColumn(
        "quality",
        let(_compute_text_counts(text_or_empty(), stop_words), evaluate_rules),
    )


def _violates_rule(rule: QualityRule, counts: Column) -> Column:
    if rule.measure in RATIOS:
        numerator, denominator = RATIOS[rule.measure]
        value = counts[numerator] / F.greatest(counts[denominator], F.lit(1))
    else:
        value = counts[rule.measure]
    too_low = F.lit(False) if rule.at_least is None else value < rule.at_least
    too_high = F.lit(False) if rule.at_most is None else value > rule.at_most
    return (counts["n_words"] >= rule.from_words) & (too_low | too_high)


def _compute_text_counts(text: Column, stop_words: Collection[str]) -> Column:
    stop_word_variants = sorted(
        {
            variant
            for word in stop_words
            for variant in (word, word.capitalize(), word.upper())
        }
    )

    def build_counts(tokenized: Column) -> Column:
        words = tokenized["words"]
        lines = tokenized["lines"]
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_letterless_words": F.size(
                F.filter(words, lambda word: ~word.rlike(r"\p{L}"))
            ),
            "n_stop_words": F.size(
                F.filter(words, lambda word: word.isin(stop_word_variants))
            ),
            "n_repeat_words": let(
                shingles(words, REPEAT_WINDOW), _count_words_in_repeated_ngrams
            ),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_bullet_lines": F.size(
                F.filter(lines, lambda line: line.rlike(r"^\s*+[-*•‣◦]\s"))
            ),
            "n_ellipsis_lines": F.size(F.filter(lines, _ends_with_ellipsis)),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    non_blank_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
    return let(
        F.struct(
            split_on_whitespace(text).alias("words"), non_blank_lines.alias("lines")
        ),
        build_counts,
    )


def _ends_with_ellipsis(line: Column) -> Column:
    return let(
        F.rtrim(line, F.lit(ASCII_WHITESPACE)),
        lambda trimmed: trimmed.endswith("...") | trimmed.endswith("…"),
    )


def _count_words_in_repeated_ngrams(windows: Column) -> Column:
    """Count the words covered by n-grams that occur more than once.

    Sorting makes duplicate n-grams adjacent. Each occurrence adds only the words not covered by the previous one.
    """

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def has_duplicate(entry: Column, index: Column) -> Column:
            return entry["window"].isin(
                F.get(sorted_windows, index - 1)["window"],
                F.get(sorted_windows, index + 1)["window"],
            )

        return F.sort_array(F.filter(sorted_windows, has_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    indexed_windows = F.transform(
        windows,
        lambda window, start: F.struct(window.alias("window"), start.alias("start")),
    )
    has_repeats = F.size(F.array_distinct(windows)) < F.size(windows)
    return F.when(
        has_repeats,
        let(
            let(F.sort_array(indexed_windows), find_duplicate_starts),
            count_covered_words,
        ),
    ).otherwise(0)
