"""Exact substring deduplication across documents, by merging per-shard Burrows-Wheeler transforms.

A single merge of the whole corpus would shuffle all of it in every refinement pass. Passages are therefore first
partitioned into merge groups of bounded size, with equal windows always in the same group (see ``passages``). Each
shard of a group is transformed in its own task, only the transforms are shuffled, and merging them yields the
repeated intervals.

When a passage occurs in many documents, its earliest and latest copies go to different shards. The merge result for
the latest copy applies to all copies, so the cost of a passage does not depend on how often it occurs.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.batches import (
    flatten_to_bytes,
    lengths_to_offsets,
    run_start_mask,
    concat_ranges,
)
from shoplens.llm.bwt import Repeats, ShardTransform, merge_repeats
from shoplens.llm.columns import DOC_KEY, join_on_doc_key, doc_key, let, text_or_empty
from shoplens.llm.passages import PassagePartitioner
from shoplens.operators.skew import salted_lookup_join
from shoplens.session import session_settings
from shoplens.storage import WorkDirManager, new_scratch_path, store

_SHARDS_PER_MERGE = 4
_HOT_BUCKET_MERGES = 2
_DOC_ID_SENTINEL = np.iinfo(np.int64).max
_PASSAGE_ID_TYPE = "struct<high: long, low: long>"
_MEMBER_TYPE = (
    f"struct<name: {_PASSAGE_ID_TYPE}, size: int, doc_id: long, is_latest: boolean>"
)

# Once a phase's output is stored, its shuffle files are no longer needed, even if an executor is lost.
_PHASE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def remove_repeats(
    docs: DataFrame, length: int = 50, merge_bytes: int = 1 << 19
) -> DataFrame:
    """Remove every substring of ``length`` UTF-8 bytes that also occurs in a document with a smaller ``doc_id``.

    Adds ``removed_spans``, the maximal removed byte ranges as ``start`` and ``end``, and ``kept_bytes``, which is
    binary because a span boundary may fall inside a character. Matches never cross documents, may overlap, and are
    evaluated against the original input. A null text is treated as empty. Rows with equal ids are not deduplicated
    against each other, and rows with a null id are excluded from matching. ``merge_bytes`` is the target merge size.
    A very long text is read whole by one task, and empty input returns no rows. Existing columns with the same names
    as the added ones are replaced.
    """
    if length < 1:
        raise ValueError("length must be positive")
    spans = F.coalesce(
        "removed_spans", F.array().cast("array<struct<start: long, end: long>>")
    )
    with_spans = join_on_doc_key(docs, _find_repeated_spans(docs, length, merge_bytes))
    return with_spans.withColumns(
        {
            "removed_spans": spans,
            "kept_bytes": _remove_spans(text_or_empty().cast("binary"), spans),
        }
    )


def _find_repeated_spans(docs: DataFrame, length: int, merge_bytes: int) -> DataFrame:
    spark = docs.sparkSession
    work_dirs = WorkDirManager(spark, new_scratch_path(spark, "repeats"))
    phase_dirs = []

    def store_phase(df: DataFrame) -> DataFrame:
        phase_dirs.append(work_dirs.fresh("phase"))
        with session_settings(spark, _PHASE_SETTINGS):
            return store(df, phase_dirs[-1])

    eligible_docs = docs.where(
        F.col("doc_id").isNotNull() & (F.octet_length("text") >= length)
    )
    partitioner = PassagePartitioner(eligible_docs.select(doc_key(), "text"), length)
    passages = store_phase(
        partitioner.cut_passages(store_phase(partitioner.find_homes()))
    )
    work_dirs.discard(phase_dirs[0])
    passages = _split_hot_buckets(
        passages,
        store_phase(_find_hot_buckets(passages, _HOT_BUCKET_MERGES * merge_bytes)),
        length,
    )

    doc_id = F.col(f"{DOC_KEY}.doc_id")
    doc_id_bounds = F.min(doc_id).alias("first_doc"), F.max(doc_id).alias("last_doc")
    distinct_passages = store_phase(
        passages.groupBy("home", "passage").agg(*doc_id_bounds)
    )
    first_occurrences = store_phase(
        _find_first_occurrences(distinct_passages, length, merge_bytes)
    )

    start = F.col("start") + F.col("offset")
    repeats = (
        salted_lookup_join(
            passages.select(DOC_KEY, "start", _passage_id()),
            first_occurrences,
            ["name"],
        )
        .where(F.col("first_doc") < doc_id)
        .select(
            DOC_KEY,
            start.alias("start"),
            (start + F.col("windows") + length - 1).alias("end"),
        )
    )
    spans = store_phase(_merge_overlapping_spans(repeats))
    work_dirs.discard(*phase_dirs[:-1])
    return spans


def _passage_id() -> Column:
    return (
        F.struct(F.xxhash64("passage"), F.xxhash64("home", "passage"))
        .cast(_PASSAGE_ID_TYPE)
        .alias("name")
    )


def _find_hot_buckets(passages: DataFrame, max_bytes: int) -> DataFrame:
    sizes = passages.select(
        "home", F.xxhash64("passage"), F.octet_length("passage").alias("size")
    ).distinct()
    return (
        sizes.groupBy("home")
        .agg((F.sum("size") > max_bytes).alias("is_crowded"))
        .where("is_crowded")
    )


def _split_hot_buckets(
    passages: DataFrame, hot_buckets: DataFrame, length: int
) -> DataFrame:
    """Rehash passages in ``hot_buckets`` per window to reduce skew, e.g. from a common phrase in many contexts."""
    offsets = F.sequence(
        F.lit(0),
        F.when(F.col("is_crowded"), F.octet_length("passage") - length).otherwise(0),
    )
    window = F.substring("passage", F.col("offset") + 1, length)
    return (
        salted_lookup_join(passages, hot_buckets, ["home"], "left")
        .withColumn("offset", F.explode(offsets))
        .select(
            DOC_KEY,
            (F.col("start") + F.col("offset")).alias("start"),
            F.when(F.col("is_crowded"), F.xxhash64(window))
            .otherwise(F.col("home"))
            .alias("home"),
            F.when(F.col("is_crowded"), window)
            .otherwise(F.col("passage"))
            .alias("passage"),
        )
    )


def _find_first_occurrences(
    distinct_passages: DataFrame, length: int, merge_bytes: int
) -> DataFrame:
    """Return runs of ``windows`` that start at ``offset`` in passage ``name`` and first occur in ``first_doc``."""
    copies = distinct_passages.select(
        "*",
        F.posexplode(F.array_distinct(F.array("last_doc", "first_doc"))).alias(
            "copy", "doc"
        ),
    )
    n_merges = math.ceil(
        (copies.agg(F.sum(F.octet_length("passage"))).first()[0] or 1) / merge_bytes
    )
    member = F.struct(
        _passage_id(), F.octet_length("passage"), "doc", F.col("copy") == 0
    )
    sharded = copies.select(
        F.pmod("home", n_merges).alias("merge"),
        F.pmod(F.hash("passage").cast("long") + F.col("copy"), _SHARDS_PER_MERGE).alias(
            "shard"
        ),
        member.cast(_MEMBER_TYPE).alias("member"),
        "passage",
    )
    transforms = sharded.groupBy("merge", "shard").applyInArrow(
        _transform_shard,
        f"merge long, symbols binary, sampled_rows binary, members array<{_MEMBER_TYPE}>",
    )

    def merge_shards(shards: pa.Table) -> pa.Table:
        return _find_duplicate_windows(
            shards, merge_repeats(_deserialize_transforms(shards), length), length
        )

    return transforms.groupBy("merge").applyInArrow(
        merge_shards,
        f"name {_PASSAGE_ID_TYPE}, offset long, windows long, first_doc long",
    )


def _transform_shard(passages: pa.Table) -> pa.Table:
    data, _ = flatten_to_bytes(passages["passage"].combine_chunks())
    transform = ShardTransform.of(data)
    return pa.table(
        {
            "merge": passages["merge"][:1],
            "symbols": [transform.symbols.tobytes()],
            "sampled_rows": [transform.sampled_rows.tobytes()],
            "members": pa.ListArray.from_arrays(
                [0, len(passages)], passages["member"].combine_chunks()
            ),
        }
    )


def _deserialize_transforms(shards: pa.Table) -> list[ShardTransform]:
    return [
        ShardTransform(np.frombuffer(symbols, np.uint8), np.frombuffer(rows, np.int32))
        for symbols, rows in zip(
            shards["symbols"].to_pylist(), shards["sampled_rows"].to_pylist()
        )
    ]


def _find_duplicate_windows(
    shards: pa.Table, repeats: Repeats, length: int
) -> pa.Table:
    """Return the windows of each passage's latest copy that share one of the ``repeats`` with an earlier document."""
    # Passages are concatenated, and each shard ends with one sentinel byte.
    members_by_shard = shards["members"].combine_chunks()
    passage_ids, *fields = members_by_shard.flatten().flatten()
    sizes, doc_ids, is_latest = (
        column.to_numpy(zero_copy_only=False) for column in fields
    )
    starts = (
        lengths_to_offsets(sizes)[:-1]
        + members_by_shard.value_parent_indices().to_numpy()
    )
    window_starts = concat_ranges(starts, sizes - length + 1)
    window_to_passage = np.repeat(np.arange(len(sizes)), sizes - length + 1)

    first_doc_ids = np.full(sizes.sum() + len(shards), _DOC_ID_SENTINEL)
    first_doc_ids[window_starts] = doc_ids[window_to_passage]
    min_doc_ids = np.minimum.reduceat(first_doc_ids[repeats.positions], repeats.starts)
    first_doc_ids[repeats.positions] = np.repeat(
        min_doc_ids, np.diff(repeats.starts, append=len(repeats.positions))
    )

    run_starts = np.flatnonzero(
        run_start_mask(window_to_passage) | run_start_mask(first_doc_ids[window_starts])
    )
    run_passages = window_to_passage[run_starts]
    run_positions = window_starts[run_starts]
    columns = {
        "name": passage_ids.take(run_passages),
        "offset": run_positions - starts[run_passages],
        "windows": np.diff(run_starts, append=len(window_starts)),
        "first_doc": first_doc_ids[run_positions],
    }
    return pa.table(columns).filter(
        is_latest[run_passages] & (first_doc_ids[run_positions] < doc_ids[run_passages])
    )


def _merge_overlapping_spans(repeats: DataFrame) -> DataFrame:
    """Merge each document's overlapping and adjacent spans into ``removed_spans``."""
    window_spec = Window.partitionBy(DOC_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        repeats.withColumn("is_apart", F.col("start") > prev_max_end)
        .withColumn("run", F.count_if("is_apart").over(window_spec))
        .groupBy(DOC_KEY, "run")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy(DOC_KEY)
        .agg(F.sort_array(F.collect_list("span")).alias("removed_spans"))
    )


def _remove_spans(content: Column, spans: Column) -> Column:
    def extract_gaps(data: Column) -> Column:
        starts = F.array_prepend(spans["end"], F.lit(0).cast("long"))
        ends = F.array_append(spans["start"], F.octet_length(data).cast("long"))
        return F.zip_with(
            starts,
            ends,
            lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
        )

    # These casts preserve the raw bytes, even if they are not valid UTF-8.
    return F.concat_ws("", let(content, extract_gaps)).cast("binary")
