"""Data quality metrics for the feeds: out-of-order events, missing timestamps and duplicates."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators.timeline import with_max_event_time
from shoplens.storage import materialize

# Lag thresholds in milliseconds, keyed by the output column that counts the rows exceeding them.
_LAG_THRESHOLDS = {"out_of_order": 0, "over_3s": 3_000, "over_60s": 60_000}


def compute_feed_health(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row of metrics per non-empty feed, to help choose its streaming job's watermark delay.

    A row's lag is how far its event time trails the maximum event time seen before it. ``repeats`` counts rows that
    duplicate an earlier row in every column except ``seq``.
    """
    event_times = materialize(
        reduce(
            DataFrame.unionByName,
            (_select_event_times(name, df) for name, df in feeds.items()),
        )
    )
    lag = F.greatest(F.col("latest_ms") - F.col("epoch_ms"), F.lit(0))
    lag_stats = (
        with_max_event_time(event_times, "epoch_ms", "latest_ms", ["feed"])
        .groupBy("feed")
        .agg(
            F.count("*").alias("total_rows"),
            F.count_if(F.col("epoch_ms").isNull()).alias("untimed"),
            *(
                F.count_if(lag > threshold).alias(name)
                for name, threshold in _LAG_THRESHOLDS.items()
            ),
            F.max(lag).alias("max_lag_ms"),
        )
    )
    deduplicated = reduce(
        DataFrame.unionByName,
        (_deduplicate_feed(name, df) for name, df in feeds.items()),
    )
    duplicate_count = (F.col("total_rows") - F.col("count")).alias("repeats")
    return lag_stats.join(deduplicated.groupBy("feed").count(), "feed").select(
        "feed", "total_rows", "untimed", duplicate_count, *_LAG_THRESHOLDS, "max_lag_ms"
    )


def _select_event_times(feed_name: str, df: DataFrame) -> DataFrame:
    epoch_ms = (
        F.col("epoch_ms") if "epoch_ms" in df.columns else F.col("epoch_s") * 1000
    )
    return df.select(F.lit(feed_name).alias("feed"), "seq", epoch_ms.alias("epoch_ms"))


def _deduplicate_feed(feed_name: str, df: DataFrame) -> DataFrame:
    return df.drop("seq").distinct().select(F.lit(feed_name).alias("feed"))
