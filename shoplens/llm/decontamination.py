"""Detect benchmark questions in documents, even when their numbers, names or units have been substituted.

Both sides are split into token windows, hashed both literally and as templates with typed placeholders (slots), and
joined on the hash. An alignment's template windows count only if together they match enough plain tokens and fill the
question's slots consistently. Lowercased names are guessed from their position in a template.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.batches import map_slices
from shoplens.llm.bitmap import HashBitmap
from shoplens.llm.canonical import (
    KIND_MASK,
    NAME,
    NUMBER,
    TemplateText,
    get_ambiguous_label_tokens,
)
from shoplens.llm.columns import (
    DOC_KEY,
    DOC_KEY_FIELD,
    join_on_doc_key,
    doc_key,
    unused_column_name,
)
from shoplens.operators.skew import HotKeys, salted_lookup_join
from shoplens.storage import materialize

_WINDOW_FIELDS = "position long, size long, window_hash long, slots array<long>"
_WINDOW_KEY = ["window_hash", "size"]
_COMMON_PHRASE_THRESHOLD = 8


@dataclass(frozen=True)
class ContaminationRule:
    """Thresholds for deciding whether a document contains a benchmark question.

    Matching windows of ``window`` tokens must cover ``min_tokens`` of the question's tokens or ``min_share`` of them.
    A shorter question forms a single window, and one with fewer than ``shortest_template`` tokens must match verbatim.
    ``min_consistency`` is the fraction of an alignment's names and units that must be conflict-free. Template
    alignments with fewer than ``min_plain_tokens`` non-slot tokens are too weak to count. Any word could be a
    lowercased name, so an alignment that relies on guessed names requires ``min_plain_to_guess`` non-slot tokens and
    a question at least one full window long.
    """

    window: int = 8
    min_tokens: int = 13
    min_share: float = 0.5
    shortest_template: int = 5
    min_consistency: float = 0.8
    min_plain_tokens: int = 3
    min_plain_to_guess: int = 8

    def __post_init__(self) -> None:
        if not 0 < self.window < 64:
            raise ValueError("a window must have 1 to 63 tokens")

    def is_met(self, matched_tokens: Column, n_tokens: Column) -> Column:
        return (matched_tokens >= self.min_tokens) | (
            matched_tokens / n_tokens >= self.min_share
        )


def find_benchmark_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return one row for each document and each ``benchmark`` question (``item_id``, ``text``) that it contains.

    Output columns are ``doc_id``, ``doc_key``, ``item_id``, ``matched_tokens``, ``coverage`` (fraction of the question
    matched) and ``changed_slots`` (number of substituted values). Matching ignores case and punctuation. Null and
    empty texts match nothing on either side, duplicate rows are reported once, and other columns are ignored.
    Each text is processed by a single task regardless of length, and empty input returns no rows.
    """
    items = materialize(_build_item_windows(benchmark, rule))
    windows = materialize(
        _build_document_windows(
            docs, items, _build_name_prefix_bitmap(benchmark, rule), rule
        )
    )
    matches = _add_slot_only_matches(_matches(windows, items, rule), windows, items)

    bindings = F.zip_with(
        "item_slots",
        "slots",
        lambda item, doc: F.struct(item.alias("item"), doc.alias("doc")),
    )
    alignments = (
        matches.withColumn("reading", F.explode(_alignment_variants()))
        .groupBy(DOC_KEY, "item", _diagonal(), "reading")
        .agg(
            _covered_tokens().alias("covered"),
            _array_union_agg(bindings).alias("bindings"),
            F.size(_array_union_agg(F.col("plain"))).alias("n_plain"),
        )
        .where(
            (F.col("reading") == "literal")
            | (F.col("n_plain") >= rule.min_plain_tokens)
        )
        .where(
            (F.col("reading") != "guess")
            | (F.col("n_plain") >= rule.min_plain_to_guess)
        )
    )
    changed = F.filter("bindings", lambda binding: binding["item"] != binding["doc"])
    return (
        alignments.where(
            _binding_consistency(F.col("bindings")) >= rule.min_consistency
        )
        .groupBy(DOC_KEY, "item")
        .agg(
            F.size(_array_union_agg(F.col("covered"))).alias("matched_tokens"),
            F.max(F.size(changed)).alias("changed_slots"),
        )
        .where(rule.is_met(F.col("matched_tokens"), F.col("item.n_tokens")))
        .withColumn("coverage", F.col("matched_tokens") / F.col("item.n_tokens"))
        .select(
            f"{DOC_KEY}.doc_id",
            DOC_KEY,
            "item.item_id",
            "matched_tokens",
            "coverage",
            "changed_slots",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Drop documents that contain a ``benchmark`` question, leaving the remaining rows unchanged."""
    count_col = unused_column_name(docs, "leaks")
    leak_counts = (
        find_benchmark_leaks(docs, benchmark, rule)
        .groupBy(DOC_KEY)
        .agg(F.count("*").alias(count_col))
    )
    # Materialize the counts so Spark knows their size and, if small, broadcasts them instead of shuffling the texts.
    return (
        join_on_doc_key(docs, materialize(leak_counts))
        .where(F.col(count_col).isNull())
        .drop(count_col)
    )


def _build_item_windows(benchmark: DataFrame, rule: ContaminationRule) -> DataFrame:
    def extract_windows(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        text = TemplateText(batch["text"])
        for windows in text.windows(range(1, rule.window + 1)):
            row_idx = windows.pop("row")
            yield pa.record_batch(
                {
                    "key": batch["key"].take(row_idx),
                    "n_tokens": text.lengths[row_idx],
                    **windows,
                }
            )

    items = benchmark.select(
        F.struct("item_id", F.xxhash64("text").alias("text_hash")).alias("key"), "text"
    ).distinct()
    schema = f"key {items.schema['key'].dataType.simpleString()}, n_tokens long, {_WINDOW_FIELDS}, plain array<long>"
    return (
        map_slices(items, extract_windows, schema)
        .where(F.col("size") == F.least("n_tokens", F.lit(rule.window)))
        .where((F.col("n_tokens") >= rule.shortest_template) | (F.size("slots") == 0))
        .withColumn("item", F.struct("key.item_id", "key.text_hash", "n_tokens"))
        .withColumnsRenamed({"position": "item_position", "slots": "item_slots"})
        .drop("key", "n_tokens")
    )


def _build_name_prefix_bitmap(
    benchmark: DataFrame, rule: ContaminationRule
) -> HashBitmap:
    def extract_prefixes(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            {"window_hash": TemplateText(batch["text"]).name_prefixes(rule.window)}
        )

    return HashBitmap(
        materialize(
            map_slices(benchmark.select("text"), extract_prefixes, "window_hash long")
        )
    )


def _build_document_windows(
    docs: DataFrame, items: DataFrame, prefixes: HashBitmap, rule: ContaminationRule
) -> DataFrame:
    """Return all document windows that may match ``items``. A bitmap filters out most others before the shuffle."""
    sizes = items.agg(F.collect_set("size")).first()[0]
    item_bitmap = HashBitmap(items.select("window_hash"))

    def extract_windows(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        text = TemplateText(batch["text"])
        candidates = {
            False: text.windows(sizes, item_bitmap),
            True: text.guessed_windows(rule.window, prefixes),
        }
        for is_guess, window_batches in candidates.items():
            for windows in window_batches:
                del windows["plain"]
                keys = batch[DOC_KEY].take(windows.pop("row"))
                yield pa.record_batch(
                    {
                        DOC_KEY: keys,
                        **windows,
                        "is_guess": pa.repeat(is_guess, len(keys)),
                    }
                )

    schema = f"{DOC_KEY_FIELD}, {_WINDOW_FIELDS}, is_guess boolean"
    return map_slices(
        docs.select(doc_key(), "text"), extract_windows, schema, size=6 << 20
    )


def _matches(
    windows: DataFrame, items: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Join document windows to the matching windows of candidate questions, excluding slot-only windows.

    A phrase common to many questions would fan out to all of them for every document that contains it. If a question's
    common phrases and slot-only windows cover too few tokens to count as a leak, any leak must also match another of
    its windows. Its common phrases are therefore joined only to documents with such a match, with no loss of recall.
    """
    slot_only = items.where(_is_slot_only())
    items = items.where(~_is_slot_only())
    common_phrases = (
        items.groupBy(*_WINDOW_KEY)
        .count()
        .where(F.col("count") >= _COMMON_PHRASE_THRESHOLD)
    )
    common_windows = salted_lookup_join(items, common_phrases, _WINDOW_KEY, "semi")
    meets_rule = rule.is_met(F.size(_covered_tokens()), F.col("item.n_tokens"))
    below_threshold = (
        common_windows.unionByName(slot_only)
        .groupBy("item")
        .agg(meets_rule.alias("suffices"))
        .where(~F.col("suffices"))
    )
    deferred = materialize(common_windows.join(below_threshold, "item", "semi"))
    if deferred.isEmpty():
        return salted_lookup_join(windows, items, _WINDOW_KEY)

    matches = materialize(
        salted_lookup_join(
            windows, items.join(deferred, ["item", *_WINDOW_KEY], "anti"), _WINDOW_KEY
        )
    )
    candidates = HotKeys.find(matches, ["item"]).join(
        matches.select(DOC_KEY, "item").distinct(), deferred
    )
    return matches.unionByName(candidates.join(windows, [DOC_KEY, *_WINDOW_KEY]))


def _add_slot_only_matches(
    matches: DataFrame, windows: DataFrame, items: DataFrame
) -> DataFrame:
    """Add matches for windows that consist only of slots.

    These would match any list of values at every offset. Since an alignment requires plain tokens, they are joined
    only on diagonals that already have a template match.
    """
    slot_only = items.where(_is_slot_only())
    if slot_only.isEmpty():
        return matches
    matches = materialize(matches)
    diagonals = (
        matches.where(F.size("slots") > 0)
        .select(DOC_KEY, "item", _diagonal())
        .distinct()
    )
    candidates = HotKeys.find(matches, ["item"]).join(diagonals, slot_only)
    candidates = candidates.withColumn(
        "position", F.col("item_position") + F.col("diagonal")
    ).drop("diagonal")
    return matches.unionByName(
        candidates.join(windows, [DOC_KEY, "position", *_WINDOW_KEY])
    )


def _alignment_variants() -> Column:
    """Return the alignment variants that a match contributes to on its diagonal.

    In addition to the full template, windows with at least half plain tokens are evaluated separately, so conflicts
    in a list of values cannot mask copied text around it. Likewise, a wrongly guessed name affects only ``guess``.
    """
    n_slots = F.size("slots")
    return (
        F.when(n_slots == 0, F.lit(["literal"]))
        .when(F.col("is_guess"), F.lit(["guess"]))
        .when(2 * n_slots <= F.col("size"), F.lit(["template", "guess", "wording"]))
        .otherwise(F.lit(["template", "guess"]))
    )


def _is_slot_only() -> Column:
    return F.size("plain") == 0


def _diagonal() -> Column:
    return (F.col("position") - F.col("item_position")).alias("diagonal")


def _covered_tokens() -> Column:
    return _array_union_agg(
        F.sequence("item_position", F.col("item_position") + F.col("size") - 1)
    )


def _array_union_agg(arrays: Column) -> Column:
    return F.array_distinct(F.flatten(F.collect_set(arrays)))


def _binding_consistency(bindings: Column) -> Column:
    """A name or unit of the question should become one value throughout, and different names should stay different.

    Numbers that are equal in the question may be so by chance, and so are free to part.
    """

    def is_constrained(binding: Column) -> Column:
        is_ambiguous = binding["item"].isin(get_ambiguous_label_tokens()) & (
            binding["item"] == binding["doc"]
        )
        return (binding["item"].bitwiseAND(KIND_MASK) != NUMBER) & ~is_ambiguous

    bindings = F.filter(bindings, is_constrained)
    name_bindings = F.filter(
        bindings, lambda binding: binding["item"].bitwiseAND(KIND_MASK) == NAME
    )
    n_one_to_many = F.size(bindings) - F.size(F.array_distinct(bindings["item"]))
    n_many_to_one = F.size(name_bindings) - F.size(
        F.array_distinct(name_bindings["doc"])
    )
    # Each conflict involves two bindings.
    return 1 - 2 * (n_one_to_many + n_many_to_one) / F.greatest(
        F.size(bindings), F.lit(1)
    )
