"""Page view, unique visitor and session metrics over behaviour events."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.events import all_not_null, is_buy, is_view
from shoplens.functions.hashing import BITMAP_BITS, HASH_MULTIPLIER, visitor_bit_index
from shoplens.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    SHOP_UTC_OFFSET,
    local_day,
    period_end,
)
from shoplens.operators.ranking import top_n
from shoplens.operators.sequences import with_session_start
from shoplens.operators.timeline import EVENT_ORDER, Timeline, running_row_number
from shoplens.operators.windows import (
    SlidingWindows,
    explode_spans,
    window_totals,
    with_span,
)
from shoplens.storage import materialize

# Labels of the two hourly metrics.
PAGE_VIEWS, UNIQUE_VISITORS = "pv", "uv"

VISITOR_WINDOWS = SlidingWindows(size=HOUR, slide=5 * MINUTE)
VIEW_SHARDS = 10
SESSION_GAP = 30 * MINUTE
AUDITED_BITMAP_SIZES = (2**10, 2**16, 2**22, BITMAP_BITS)


def filter_visitor_views(events: DataFrame) -> DataFrame:
    return events.where(is_view() & all_not_null("user_id", "epoch_s"))


def as_metric(counts: DataFrame, metric: str) -> DataFrame:
    return counts.select(F.lit(metric).alias("metric"), "*")


def page_views(events: DataFrame, size: int = HOUR) -> DataFrame:
    """Count page views per period."""
    return _count_per_window(_get_windowed_views(events, size), PAGE_VIEWS)


def count_page_views_by_shard(
    events: DataFrame, size: int = HOUR, num_shards: int = VIEW_SHARDS
) -> DataFrame:
    """Count page views per period and shard. Sharding by a hash of the unique ``seq`` spreads the load evenly."""
    shard = F.pmod(F.hash("seq"), F.lit(num_shards)).alias("shard")
    return (
        _get_windowed_views(events, size)
        .groupBy("window_end", shard)
        .agg(F.count("*").alias("cnt"))
    )


def merge_partial_counts(partial_counts: DataFrame) -> DataFrame:
    """Sum the partial counts per window and report the largest one as a measure of shard skew."""
    totals = partial_counts.groupBy("window_end").agg(
        F.sum("cnt").alias("cnt"), F.max("cnt").alias("largest_partial")
    )
    return as_metric(totals, PAGE_VIEWS)


def unique_visitors(events: DataFrame, size: int = HOUR) -> DataFrame:
    """Return the exact number of distinct visitors per period."""
    return _count_per_window(_get_distinct_visitors(events, size), UNIQUE_VISITORS)


def bitmap_visitors(
    events: DataFrame,
    size: int = HOUR,
    bits: int = BITMAP_BITS,
    multiplier: int = HASH_MULTIPLIER,
) -> DataFrame:
    """Estimate distinct visitors per period from the set bits of a bitmap. Users whose hashes collide count once."""
    set_bits = (
        _get_distinct_visitors(events, size)
        .select("window_end", visitor_bit_index(bits, multiplier))
        .distinct()
    )
    return _count_per_window(set_bits, UNIQUE_VISITORS)


def compute_running_visitor_counts(
    events: DataFrame,
    size: int = HOUR,
    bits: int = BITMAP_BITS,
    multiplier: int = HASH_MULTIPLIER,
) -> DataFrame:
    """Return the views that set a new bit in their period's bitmap, with the running count of set bits as ``cnt``."""
    views = filter_visitor_views(events).select(
        period_end(size).alias("window_end"),
        *EVENT_ORDER,
        "user_id",
        visitor_bit_index(bits, multiplier).alias("bit_offset")
    )
    first_views = materialize(
        top_n(views, ["window_end", "bit_offset"], EVENT_ORDER, 1)
    )
    running_counts = (
        Timeline.of(first_views, ["window_end"]).running(cnt=running_row_number()).rows
    )
    return running_counts.select(
        "window_end", "cnt", "seq", "user_id", "epoch_s", "bit_offset"
    )


def audit_bitmap_sizes(
    events: DataFrame,
    bitmap_sizes: Sequence[int] = AUDITED_BITMAP_SIZES,
    size: int = HOUR,
    multiplier: int = HASH_MULTIPLIER,
) -> DataFrame:
    """Measure the relative visitor undercount per period for each of ``bitmap_sizes``."""
    audit = (
        _get_distinct_visitors(events, size)
        .withColumn("hash", visitor_bit_index(math.lcm(*bitmap_sizes), multiplier))
        .withColumn(
            "bitmap_bits", F.explode(F.lit(list(bitmap_sizes)).cast("array<long>"))
        )
        .groupBy("window_end", "bitmap_bits", F.col("hash") % F.col("bitmap_bits"))
        .count()
        .groupBy("window_end", "bitmap_bits")
        .agg(F.sum("count").alias("visitors"), F.count("*").alias("bits_set"))
    )
    return audit.withColumn(
        "undercount", (F.col("visitors") - F.col("bits_set")) / F.col("visitors")
    )


def sliding_visitors(
    events: DataFrame, windows: SlidingWindows = VISITOR_WINDOWS
) -> DataFrame:
    """Count exact distinct visitors per sliding window. A user's spans never overlap, so each user counts once."""
    user_spans = window_totals(
        with_span(filter_visitor_views(events), windows),
        windows,
        ["user_id"],
        stays=F.count("*"),
    )
    return explode_spans(
        window_totals(user_spans, windows, [], visitors=F.count("*")), windows
    )


def roll_up_traffic(events: DataFrame, utc_offset: int = SHOP_UTC_OFFSET) -> DataFrame:
    """Aggregate views, visitors, purchases and buyers by hour, by local day and overall."""
    per_user_and_hour = (
        events.where((is_view() | is_buy()) & all_not_null("epoch_s"))
        .groupBy("user_id", *hour_and_day_ends(utc_offset))
        .agg(F.count_if(is_view()).alias("views"), F.count_if(is_buy()).alias("buys"))
    )
    rollup = (
        explode_by_grain(per_user_and_hour)
        .groupBy("grain", "period_end", "user_id")
        .agg(F.sum("views").alias("views"), F.sum("buys").alias("buys"))
        .groupBy("grain", "period_end")
        .agg(
            F.sum("views").alias("views"),
            F.count_if(all_not_null("user_id") & (F.col("views") > 0)).alias(
                "visitors"
            ),
            F.sum("buys").alias("buys"),
            F.count_if(all_not_null("user_id") & (F.col("buys") > 0)).alias("buyers"),
        )
    )
    return rollup.withColumn("views_per_visitor", F.try_divide("views", "visitors"))


def hour_and_day_ends(utc_offset: int) -> list[Column]:
    return [
        period_end(HOUR).alias("hour_end"),
        period_end(DAY, utc_offset=utc_offset).alias("day_end"),
    ]


def explode_by_grain(hourly: DataFrame) -> DataFrame:
    """Explode rows with ``hour_end`` and ``day_end`` into one row per ``grain``, with that grain's ``period_end``."""
    period_ends = {
        "hour": F.col("hour_end"),
        "day": F.col("day_end"),
        "all": F.lit(None).cast("long"),
    }
    periods = (
        F.struct(F.lit(grain).alias("grain"), end.alias("period_end"))
        for grain, end in period_ends.items()
    )
    return hourly.select("*", F.inline(F.array(*periods)))


def get_visitor_days(events: DataFrame, utc_offset: int = SHOP_UTC_OFFSET) -> DataFrame:
    """Return one row per ``user_id`` and ``local_day`` with at least one view."""
    return (
        filter_visitor_views(events)
        .select("user_id", local_day(utc_offset=utc_offset).alias("local_day"))
        .distinct()
    )


def compute_visitor_retention(
    events: DataFrame, utc_offset: int = SHOP_UTC_OFFSET
) -> DataFrame:
    """Compute daily retention for cohorts of visitors grouped by the day of their first view."""
    cohort_counts = (
        get_visitor_days(events, utc_offset)
        .withColumn(
            "cohort_day", F.min("local_day").over(Window.partitionBy("user_id"))
        )
        .groupBy(
            "cohort_day", F.datediff("local_day", "cohort_day").alias("days_later")
        )
        .agg(F.count("*").alias("visitors"))
        .withColumn(
            "cohort_size", F.max("visitors").over(Window.partitionBy("cohort_day"))
        )
    )
    return cohort_counts.withColumn(
        "retention", F.col("visitors") / F.col("cohort_size")
    )


def user_sessions(events: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Sessionize each user's events. A session ends after more than ``gap`` seconds of inactivity."""
    activity = events.where(all_not_null("user_id", "epoch_s")).select(
        "user_id", *EVENT_ORDER, "behavior"
    )
    return (
        with_session_start(activity, ["user_id"], gap)
        .groupBy("user_id", "start_s")
        .agg(*session_aggregates())
    )


def session_aggregates() -> list[Column]:
    """Return the aggregate expressions that summarize a session."""
    return [
        F.max("epoch_s").alias("end_s"),
        F.count("*").alias("actions"),
        F.count_if(is_view()).alias("views"),
        F.count_if(is_buy()).alias("buys"),
    ]


def _get_windowed_views(events: DataFrame, size: int) -> DataFrame:
    return _with_window_end(events.where(is_view()), size)


def _get_distinct_visitors(events: DataFrame, size: int) -> DataFrame:
    return (
        _with_window_end(filter_visitor_views(events), size)
        .select("window_end", "user_id")
        .distinct()
    )


def _count_per_window(df: DataFrame, metric: str) -> DataFrame:
    return as_metric(df.groupBy("window_end").agg(F.count("*").alias("cnt")), metric)


def _with_window_end(events: DataFrame, size: int) -> DataFrame:
    return events.where(
        ~SlidingWindows(size, size).overflow(F.col("epoch_s"))
    ).withColumn("window_end", period_end(size))
