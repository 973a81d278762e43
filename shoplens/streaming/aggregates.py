"""Native Spark streaming aggregations, chained so that the query emits only finalized rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.events import any_of
from shoplens.operators.skew import get_shuffle_partitions
from shoplens.operators.windows import SlidingWindows
from shoplens.streaming.clock import DUE_TIME_COLUMN, with_due_time


def aggregate_closed_windows(
    rows: DataFrame, keys: Sequence[Column | str], **measures: Column
) -> DataFrame:
    """Aggregate a watermarked stream by ``window_end`` and ``keys``, emitting each group when its window closes.

    The result can be aggregated again; the downstream stage closes its windows in the same micro-batch.
    """
    grouped = with_due_time(rows, F.col("window_end")).groupBy(
        DUE_TIME_COLUMN, "window_end", *keys
    )
    return grouped.agg(*(measure.alias(name) for name, measure in measures.items()))


def with_first_window(events: DataFrame, windows: SlidingWindows) -> DataFrame:
    return events.withColumn("window_end", windows.end_after(F.col("epoch_s")))


def sum_sliding_windows(
    events: DataFrame,
    windows: SlidingWindows,
    keys: Sequence[str],
    buckets: int,
    **measures: Column,
) -> DataFrame:
    """Compute counts or integer sums per closed window and key, pre-aggregating slides before expanding to windows.

    Slide totals are shuffled and held in state as one row of arrays per hash bucket, since a state row per key and
    window would cost far more than the sums themselves. A resumed query must use the same number of ``buckets``.
    """
    slides_df = aggregate_closed_windows(
        with_first_window(events, windows), keys, **measures
    )
    if windows.size == windows.slide:
        return slides_df
    names = [*keys, *measures]
    bucket = F.pmod(F.xxhash64(*keys), buckets).alias("bucket")
    bucketed_df = aggregate_closed_windows(
        slides_df, [bucket], entries=F.sort_array(F.collect_list(F.struct(*names)))
    )
    packed_df = bucketed_df.withColumn(
        "entries", F.struct(*(F.col("entries")[name].alias(name) for name in names))
    )
    window_ends = F.sequence(
        "window_end",
        F.col("window_end") + (windows.size - windows.slide),
        F.lit(windows.slide),
    )
    exploded_df = packed_df.withColumn("window_end", F.explode(window_ends))
    closed_df = aggregate_closed_windows(
        exploded_df, ["bucket"], slides=F.collect_list("entries")
    )
    entries = F.arrays_zip(
        *(F.flatten(F.col("slides")[name]).alias(name) for name in names)
    )
    return closed_df.select(
        DUE_TIME_COLUMN, "window_end", F.inline(_sum_by_key(entries, keys, [*measures]))
    )


def rank_closed_windows(counts_df: DataFrame, key: str, n: int) -> DataFrame:
    """Return the top ``n`` per closed window by ``cnt``, then ``key``. Ranks within each hash bucket, then globally."""

    def take_top_n(entries: Column) -> Column:
        return F.slice(F.sort_array(entries), 1, n)

    entry = F.struct((-F.col("cnt")).alias("negated"), key)
    bucket = F.pmod(
        F.xxhash64(key), get_shuffle_partitions(counts_df.sparkSession)
    ).alias("bucket")
    bucket_top_df = aggregate_closed_windows(
        counts_df, [bucket], leaders=take_top_n(F.collect_list(entry))
    )
    global_top_df = aggregate_closed_windows(
        bucket_top_df, [], leaders=take_top_n(F.flatten(F.collect_list("leaders")))
    )
    ranked_df = global_top_df.select(
        "window_end", F.posexplode("leaders").alias("place", "entry")
    )
    rank_no = (F.col("place") + 1).alias("rank_no")
    cnt = (-F.col("entry.negated")).alias("cnt")
    return ranked_df.select("window_end", rank_no, f"entry.{key}", cnt)


def compute_running_totals(
    rows: DataFrame, keys: Sequence[str], *measures: Column
) -> DataFrame:
    """Aggregate by ``keys`` for the ``update`` output mode; ``is_new`` flags keys first seen in this micro-batch."""
    timestamped_df = rows.withColumn("_batch_time", F.current_timestamp())
    is_new = (F.min("_batch_time") == F.max("_batch_time")).alias("is_new")
    return timestamped_df.groupBy(*keys).agg(*measures, is_new).drop(DUE_TIME_COLUMN)


def deduplicate_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit each distinct key once, in the micro-batch where it first appears. Requires the ``update`` output mode.

    Unlike ``dropDuplicates``, an aggregation combines duplicates before the shuffle, so a hot key does not overload a
    single task.
    """
    return compute_running_totals(rows, keys).where("is_new").drop("is_new")


def _sum_by_key(
    entries: Column, keys: Sequence[str], measures: Sequence[str]
) -> Column:
    """Group a non-empty array of structs by ``keys`` and sum their ``measures``."""

    def aggregate_sorted(sorted_entries: Column) -> Column:
        def is_boundary(index: Column) -> Column:
            key_changed = any_of(
                ~sorted_entries[index][key].eqNullSafe(sorted_entries[index - 1][key])
                for key in keys
            )
            return F.when(
                (index == 0) | (index == F.size(sorted_entries)), True
            ).otherwise(key_changed)

        def aggregate_group(start: Column, stop: Column) -> Column:
            def sum_measure(name: str) -> Column:
                group = F.slice(sorted_entries, start + 1, stop - start)
                return F.aggregate(
                    group,
                    F.lit(0).cast("long"),
                    lambda acc, entry: acc + F.zeroifnull(entry[name]),
                )

            sums = (sum_measure(name).alias(name) for name in measures)
            return F.struct(
                *(sorted_entries[start][key].alias(key) for key in keys), *sums
            )

        def aggregate_groups(boundaries: Column) -> Column:
            return F.transform(
                F.slice(boundaries, 2, F.size(boundaries)),
                lambda stop, index: aggregate_group(boundaries[index], stop),
            )

        return _evaluate_once(
            F.filter(F.sequence(F.lit(0), F.size(sorted_entries)), is_boundary),
            aggregate_groups,
        )

    return _evaluate_once(F.sort_array(entries), aggregate_sorted)


def _evaluate_once(value: Column, fn: Callable[[Column], Column]) -> Column:
    """Return ``fn(value)`` without Spark re-evaluating ``value`` for every array element that references it."""
    return F.transform(F.array(value), fn)[0]
