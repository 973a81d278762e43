"""Detect licence text in documents using diagonal voting.

A word n-gram at position ``p`` of a document and ``q`` of a template votes for the diagonal ``p - q``. An exact copy
puts all its votes on one diagonal, while an edited copy spreads them over a few neighbouring diagonals. Only votes are
shuffled, never the full texts.
"""

import math
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.batches import map_slices
from shoplens.llm.columns import (
    DOC_KEY,
    DOC_KEY_FIELD,
    ascii_lower,
    doc_key,
    text_or_empty,
)
from shoplens.llm.license_templates import TEMPLATES, WORD, Template

# Limits the size of the broadcast template index, which takes about 50 bytes per word.
MAX_TEMPLATE_WORDS = 1_000_000

_SPAN = pa.schema(
    dict(
        template=pa.string(),
        label=pa.string(),
        start_word=pa.int64(),
        end_word=pa.int64(),
        coverage=pa.float64(),
    )
)


def split_license_words(text: Column) -> Column:
    """Split text into the word array that span offsets refer to."""
    return F.regexp_extract_all(text, F.lit(WORD), 0)


def find_license_spans(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, ngram_size: int = 3
) -> DataFrame:
    """Return one row per template match in each document.

    The columns are ``doc_id``, ``doc_key``, ``template``, ``label``, ``start_word``, ``end_word`` (exclusive) and
    ``coverage``: the fraction of the template's words matched in order, in runs of at least ``ngram_size`` words.
    Null and empty texts have no spans, duplicate rows are reported once, and other columns are ignored.
    Each text is processed in full by a single task, regardless of length. Empty input returns no rows.
    """
    if not templates or min(len(template.words) for template in templates) < ngram_size:
        raise ValueError(f"templates of at least {ngram_size} words are needed")
    if sum(len(template.words) for template in templates) > MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"scan for at most {MAX_TEMPLATE_WORDS} template words at a time"
        )

    doc_words = docs.select(
        doc_key(), split_license_words(ascii_lower(text_or_empty())).alias("words")
    )
    grams = doc_words.select(
        DOC_KEY,
        F.posexplode(_word_ngrams("words", ngram_size)).alias("position", "gram"),
    )
    template_index = _build_template_index(docs.sparkSession, templates, ngram_size)
    diagonals = (
        grams.join(
            F.broadcast(template_index), F.xxhash64("gram") == F.col("gram_hash")
        )
        .withColumn("diagonal", F.col("position") - F.col("template_position"))
        .groupBy(DOC_KEY, "template", "drift", "min_votes", "diagonal")
        .agg(F.collect_set(F.struct("position", "gram")).alias("votes"))
    )

    def verify_bands(bands: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        row_indices, spans = [], []
        for row_index, (template_id, band) in enumerate(
            zip(bands["template"].to_pylist(), bands["diagonals"].to_pylist())
        ):
            for span in _verify_spans(templates[template_id], band):
                row_indices.append(row_index)
                spans.append(span)
        if spans:
            yield pa.RecordBatch.from_pylist(spans, _SPAN).add_column(
                0, DOC_KEY, bands[DOC_KEY].take(row_indices)
            )

    schema = f"{DOC_KEY_FIELD}, template string, label string, start_word long, end_word long, coverage double"
    return map_slices(
        _merge_diagonals_into_bands(diagonals), verify_bands, schema, "diagonals"
    ).select(f"{DOC_KEY}.doc_id", "*")


def _word_ngrams(words_col: str, ngram_size: int) -> Column:
    """Return all word n-grams as an array of structs. Avoids a lambda so that Spark can codegen it with the join."""
    n_grams = F.greatest(F.size(words_col) - (ngram_size - 1), F.lit(0))
    return F.arrays_zip(
        *(F.slice(words_col, offset + 1, n_grams) for offset in range(ngram_size))
    )


def _build_template_index(
    spark: SparkSession, templates: Sequence[Template], ngram_size: int
) -> DataFrame:
    """Build a lookup table of template n-gram hashes and their positions.

    A vote covers ``ngram_size`` words, so a band with fewer than ``min_votes`` votes cannot match.
    """
    table = pa.table(
        {
            "template": range(len(templates)),
            "words": [template.words for template in templates],
            "drift": [template.drift for template in templates],
            "min_votes": [
                math.ceil(template.needed_words / ngram_size) for template in templates
            ],
        }
    )
    hashes = F.transform(
        _word_ngrams("words", ngram_size), lambda gram: F.xxhash64(gram)
    )
    return spark.createDataFrame(table).select(
        "template",
        "drift",
        "min_votes",
        F.posexplode(hashes).alias("template_position", "gram_hash"),
    )


def _merge_diagonals_into_bands(diagonals: DataFrame) -> DataFrame:
    """Merge diagonals at most ``drift`` apart into bands, and keep the bands with at least ``min_votes`` votes."""
    window_spec = Window.partitionBy(DOC_KEY, "template").orderBy("diagonal")
    is_band_start = F.col("diagonal") - F.lag("diagonal").over(window_spec) > F.col(
        "drift"
    )
    return (
        diagonals.withColumn("is_apart", is_band_start)
        .withColumn("band", F.count_if("is_apart").over(window_spec))
        .groupBy(DOC_KEY, "template", "min_votes", "band")
        .agg(
            F.sum(F.size("votes")).alias("n_votes"),
            F.collect_list(F.struct("diagonal", "votes")).alias("diagonals"),
        )
        .where(F.col("n_votes") >= F.col("min_votes"))
        .select(DOC_KEY, "template", "diagonals")
    )


def _verify_spans(template: Template, band: list[dict]) -> Iterator[dict]:
    """Yield matching spans by aligning document words with the template, trying the most-voted diagonals first."""
    words_by_position = {
        vote["position"] + offset: word
        for diagonal in band
        for vote in diagonal["votes"]
        for offset, word in enumerate(vote["gram"].values())
    }
    for _, diagonal in sorted(
        (-len(entry["votes"]), entry["diagonal"]) for entry in band
    ):
        positions = range(
            diagonal - template.drift, diagonal + len(template.words) + template.drift
        )
        candidate_words = [words_by_position.get(position) for position in positions]
        if len(candidate_words) - candidate_words.count(None) < template.needed_words:
            continue
        *blocks, _ = SequenceMatcher(
            None, candidate_words, template.words, autojunk=False
        ).get_matching_blocks()
        n_matched = sum(block.size for block in blocks)
        if n_matched >= template.needed_words:
            start = positions[blocks[0].a]
            end = positions[blocks[-1].a] + blocks[-1].size
            for position in range(start, end):
                words_by_position.pop(position, None)
            coverage = n_matched / len(template.words)
            yield dict(
                template=template.name,
                label=template.label,
                start_word=start,
                end_word=end,
                coverage=coverage,
            )
