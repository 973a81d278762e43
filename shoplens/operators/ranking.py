"""Top-N rankings, with text reports and changelogs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.times import format_utc_timestamp
from shoplens.operators.skew import get_shuffle_partitions
from shoplens.operators.windows import (
    SPAN_COLS,
    SlidingWindows,
    cut_spans,
    explode_spans,
)

_WINDOWS_PER_PRUNING_BLOCK = 12


def top_n(
    df: DataFrame, groups: Sequence[Column | str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with a 1-based ``rank_no``.

    Spark limits each group to ``n`` rows per task before the shuffle, so large groups cost no more than small
    ones. That optimization only applies up to a configured ``n``; above it, a salted first pass is used instead.
    """

    def rank_and_limit(
        candidates: DataFrame, *partition_cols: Column | str
    ) -> DataFrame:
        rank_no = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order)
        )
        return candidates.withColumn("rank_no", rank_no).where(F.col("rank_no") <= n)

    spark = df.sparkSession
    if n > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        df = rank_and_limit(
            df,
            *groups,
            F.pmod(F.hash(*df.columns), F.lit(get_shuffle_partitions(spark)))
        )
    return rank_and_limit(df, *groups)


def expand_top_n_candidates(
    totals: DataFrame,
    windows: SlidingWindows,
    order: Sequence[Column | str],
    n: int,
    groups: Sequence[str] = (),
) -> DataFrame:
    """Explode into individual windows only those ``totals`` that could rank in a window's top ``n``.

    ``totals`` are spans from :func:`shoplens.operators.windows.window_totals`. Spans covering identical windows are
    pruned first: a span outranked by ``n`` others is outranked in each of its windows. The number of rows left to
    explode then depends only on the time range, not on key cardinality.
    """
    block_spans = cut_spans(totals, windows, _WINDOWS_PER_PRUNING_BLOCK * windows.slide)
    return explode_spans(
        top_n(block_spans, [*groups, *SPAN_COLS], order, n).drop("rank_no"), windows
    )


def top_per_window(
    totals: DataFrame,
    windows: SlidingWindows,
    key: str,
    measure: str,
    n: int,
    groups: Sequence[str] = (),
) -> DataFrame:
    """Rank the keys in each window by ``measure`` descending, then by ``key``, and keep the top ``n``."""
    order = [F.desc(measure), key]
    ranked = top_n(
        expand_top_n_candidates(totals, windows, order, n, groups),
        [*groups, "window_end"],
        order,
        n,
    )
    return ranked.select("window_end", "rank_no", *totals.drop(*SPAN_COLS).columns)


def build_ranking_reports(ranked: DataFrame, key: str, label: str) -> DataFrame:
    """Build a text ``report`` per window: a heading, then a line like ``No 1: URL = /deals count = 12`` per rank."""
    line = F.format_string(
        "No %s: %s = %s count = %s", "rank_no", F.lit(label), key, "cnt"
    )
    lines = F.sort_array(F.collect_list(F.struct("rank_no", line.alias("line"))))[
        "line"
    ]
    heading = F.concat(F.lit("Window end: "), format_utc_timestamp("window_end"))
    return ranked.groupBy("window_end").agg(
        F.concat_ws("\n", heading, lines).alias("report")
    )


def format_report_text(reports: DataFrame) -> DataFrame:
    """Format reports for text output, sorted by window end and separated by blank lines."""
    return reports.orderBy("window_end").select(
        F.concat("report", F.lit("\n")).alias("value")
    )


def diff_snapshots(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Return the retractions and additions (``is_add``) that turn ``previous`` into ``current``."""
    return _consolidate_changes(
        previous.withColumn("_sign", F.lit(-1)).unionByName(
            current.withColumn("_sign", F.lit(1))
        )
    )


def build_ranking_changelog(ranked: DataFrame, slide: int) -> DataFrame:
    """Build the changelog between consecutive windows' rankings, ending with a retraction of the final ranking."""
    deltas = ranked.withColumn("_sign", F.explode(F.lit([1, -1])))
    effective_time = F.col("window_end") + F.when(F.col("_sign") < 0, slide).otherwise(
        0
    )
    return _consolidate_changes(deltas.withColumn("window_end", effective_time))


def apply_changes(changes: DataFrame) -> DataFrame:
    """Replay a changelog and return the resulting snapshot. Every retraction must follow its addition."""
    deltas = changes.withColumn("_sign", F.when(F.col("is_add"), 1).otherwise(-1)).drop(
        "is_add"
    )
    return _consolidate_changes(deltas).where("is_add").drop("is_add")


def _consolidate_changes(deltas: DataFrame) -> DataFrame:
    columns = deltas.drop("_sign").columns
    net_changes = deltas.groupBy(*columns).agg(F.sum("_sign").alias("_sign"))
    return net_changes.where(F.col("_sign") != 0).select(
        (F.col("_sign") > 0).alias("is_add"), *columns
    )
