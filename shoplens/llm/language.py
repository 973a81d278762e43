"""Compression-based language identification: predict the language whose context tree gives the shortest code length."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.batches import flatten_to_bytes, map_slices
from shoplens.llm.columns import unused_column_name
from shoplens.llm.context_tree import MAX_ORDER, ContextTree, iter_gram_chunks
from shoplens.session import add_package_to_worker_path

UNDETERMINED = "und"
MAX_LANGUAGES = 1_000

# Code lengths are summed as fixed-point integers so that a text's score does not depend on its batch.
_UNITS_PER_BIT = 1 << 24
_PRECOMPUTED_CELLS = 1 << 21


def count_grams(
    labelled_docs: DataFrame, order: int = 4, sample_bytes: int = 4 << 20
) -> DataFrame:
    """Count byte n-grams per language from the ``text`` and ``lang`` columns.

    Returns ``lang``, ``order``, ``gram`` and ``count``. Save the result to reuse it as a model.
    Each language is trained on about ``sample_bytes`` of whole, deduplicated texts, sampled by hash.
    Rows with a null language or a null or empty text are ignored. No n-grams are pruned from the sample.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must be from 0 to {MAX_ORDER}")
    texts = labelled_docs.select(F.col("lang").cast("string"), "text").where(
        "lang IS NOT NULL AND text != ''"
    )
    sample_key = F.xxhash64("text") / 2.0**64 + 0.5
    lang_stats = (
        texts.groupBy("lang")
        .agg(F.sum(F.octet_length("text")), F.min(sample_key))
        .take(MAX_LANGUAGES + 1)
    )
    if len(lang_stats) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages")

    def lookup_by_lang(values: list[float]) -> Column:
        languages = F.lit([language for language, _, _ in lang_stats]).cast(
            "array<string>"
        )
        return F.map_from_arrays(languages, F.lit(values).cast("array<double>"))[
            F.col("lang")
        ]

    def count_batch_grams(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for language in batch["lang"].unique():
            for grams, _ in iter_gram_chunks(
                *flatten_to_bytes(
                    batch["text"].filter(pc.equal(batch["lang"], language))
                ),
                order,
            ):
                unique_grams, counts = np.unique(grams, return_counts=True)
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(language, len(unique_grams)),
                        "gram": unique_grams,
                        "count": counts,
                    }
                )

    sample = texts.where(
        sample_key
        <= lookup_by_lang(
            [max(sample_bytes / n_bytes, min_key) for _, n_bytes, min_key in lang_stats]
        )
    )
    return (
        map_slices(
            sample.distinct(), count_batch_grams, "lang string, gram long, count long"
        )
        .groupBy("lang", F.lit(order).alias("order"), "gram")
        .agg(F.sum("count").alias("count"))
    )


class LanguageModel:
    """Language classifier with one context tree per language, built from the output of ``count_grams``.

    The whole model is broadcast, so more than ``max_grams`` n-grams raises ``ValueError``. It is never truncated.
    """

    def __init__(self, gram_counts: DataFrame, max_grams: int = 8_000_000) -> None:
        counts = gram_counts.limit(max_grams + 1).toArrow().to_pandas()
        if len(counts) > max_grams:
            raise ValueError(
                f"the model has more than {max_grams} grams; learn from a smaller sample or allow more"
            )
        self.order = int(counts["order"].max()) if len(counts) else 0
        self.trees = {
            language: ContextTree(
                lang_counts["gram"].to_numpy(),
                lang_counts["count"].to_numpy(),
                self.order,
            )
            for language, lang_counts in counts.groupby("lang", sort=True)
        }
        top_grams = counts.nlargest(
            _PRECOMPUTED_CELLS // max(len(self.trees), 1), "count"
        )
        self._common = pd.Index(top_grams["gram"].unique())
        self._common_units = self._walk_trees(self._common.to_numpy())

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return code lengths in bits, with one row per text and one column per language."""
        totals = np.zeros((len(texts), len(self.trees)), np.int64)
        for grams, offsets in iter_gram_chunks(*flatten_to_bytes(texts), self.order):
            cache_indices = self._common.get_indexer(grams)
            units = self._common_units.take(cache_indices, axis=0)
            cache_misses = np.flatnonzero(cache_indices < 0)
            unique_grams, inverse = np.unique(grams[cache_misses], return_inverse=True)
            units[cache_misses] = self._walk_trees(unique_grams)[inverse]
            non_empty_rows = np.flatnonzero(np.diff(offsets))
            totals[non_empty_rows] += np.add.reduceat(units, offsets[non_empty_rows])
        return totals / _UNITS_PER_BIT

    def predict(self, texts: pa.Array) -> pa.StructArray:
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        bits_per_byte = np.full(len(texts), np.nan)
        if self.trees:
            has_letters = (
                pc.match_substring_regex(texts, r"\pL")
                .fill_null(False)
                .to_numpy(zero_copy_only=False)
            )
            bits = self.code_lengths(texts)[has_letters]
            min_bits = bits.min(axis=1)
            languages[has_letters] = np.array(list(self.trees), object)[
                bits.argmin(axis=1)
            ]
            scores[has_letters] = 1 / np.exp2(min_bits[:, None] - bits).sum(axis=1)
            bits_per_byte[has_letters] = (
                min_bits / pc.binary_length(texts).fill_null(0).to_numpy()[has_letters]
            )
        columns = [
            pa.array(languages, pa.string()),
            pa.array(scores),
            pa.array(bits_per_byte, from_pandas=True),
        ]
        return pa.StructArray.from_arrays(
            columns, ["lang_pred", "score", "bits_per_byte"]
        )

    def _walk_trees(self, grams: np.ndarray) -> np.ndarray:
        units = np.empty((len(grams), len(self.trees)), np.int64)
        for lang_index, tree in enumerate(self.trees.values()):
            units[:, lang_index] = np.rint(tree.code_lengths(grams) * _UNITS_PER_BIT)
        return units


def identify_language(
    docs: DataFrame, model: LanguageModel, output_col: str = "language"
) -> DataFrame:
    """Add a struct column with ``lang_pred``, its posterior probability ``score``, and ``bits_per_byte``.

    Only ``text`` is read, without truncation. Texts that are null or contain no letters get ``und`` with score 0, as
    do all texts if the model is empty. Ties go to the language that sorts first.
    Each text is processed in full by a single task, regardless of length. Empty input returns no rows. An existing
    column named ``output_col`` is overwritten.
    """
    add_package_to_worker_path(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double, bits_per_byte double")
    def predict(texts: pa.Array) -> pa.Array:
        return broadcast_model.value.predict(texts)

    # Marked nondeterministic only to stop Spark from re-evaluating the UDF for a filter on its result.
    return docs.withColumn(output_col, predict.asNondeterministic()("text"))


def filter_identified_docs(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.65,
    max_bits_per_byte: float = 8.0,
) -> DataFrame:
    """Keep rows confidently identified as one of the model's languages. Text that no tree compresses is dropped.

    An empty model would drop every row, so it raises ``ValueError`` if any text contains a letter.
    """
    if not model.trees and not docs.where(F.col("text").rlike(r"\pL")).isEmpty():
        raise ValueError(
            "no language has been learned; label some documents or use a stored model"
        )
    pred_col = unused_column_name(docs, "language")
    is_confident = (F.col(pred_col)["score"] >= min_score) & (
        F.col(pred_col)["bits_per_byte"] <= max_bits_per_byte
    )
    return identify_language(docs, model, pred_col).where(is_confident).drop(pred_col)
