"""App promotion metrics computed from marketing events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.events import (
    CLICK,
    DOWNLOAD,
    INSTALL,
    UNINSTALL,
    all_not_null,
    is_promotion,
)
from shoplens.functions.times import HOUR, to_epoch_seconds
from shoplens.operators.sequences import compute_funnel_depth
from shoplens.operators.windows import SlidingWindows, count_per_window

MARKETING_WINDOWS = SlidingWindows(size=HOUR, slide=5)
CHANNEL_AND_BEHAVIOR = ("channel", "behavior")

# Placeholder for both channel and behaviour in the overall counts.
TOTAL = "total"


def filter_promotion_events(events: DataFrame) -> DataFrame:
    """Drop uninstalls and events without a timestamp, and convert the event time to ``epoch_s``."""
    promotion_events = events.where(is_promotion() & all_not_null("epoch_ms"))
    return promotion_events.select(
        *CHANNEL_AND_BEHAVIOR, to_epoch_seconds().alias("epoch_s")
    )


def channel_counts(
    events: DataFrame, windows: SlidingWindows = MARKETING_WINDOWS
) -> DataFrame:
    """Count promotion events per window, channel and behaviour."""
    return count_per_window(
        filter_promotion_events(events), windows, CHANNEL_AND_BEHAVIOR
    )


def total_counts(
    events: DataFrame, windows: SlidingWindows = MARKETING_WINDOWS
) -> DataFrame:
    """Count promotion events per window, with the same columns as :func:`channel_counts`."""
    return label_as_total(count_per_window(filter_promotion_events(events), windows))


def label_as_total(counts: DataFrame) -> DataFrame:
    return counts.select(
        "window_end",
        *(F.lit(TOTAL).alias(name) for name in CHANNEL_AND_BEHAVIOR),
        "cnt"
    )


def compute_channel_funnel(events: DataFrame) -> DataFrame:
    """Count users per channel at each stage of the ordered funnel: click, download, install, uninstall."""
    stages = {
        "clickers": CLICK,
        "downloaders": DOWNLOAD,
        "installers": INSTALL,
        "uninstallers": UNINSTALL,
    }
    depths = compute_funnel_depth(
        events.where(all_not_null("user_id", "epoch_ms")),
        ["channel", "user_id"],
        [F.col("behavior") == behavior for behavior in stages.values()],
        order=["epoch_ms", "seq"],
    )
    funnel = depths.groupBy("channel").agg(
        *(
            F.count_if(F.col("depth") >= depth).alias(stage)
            for depth, stage in enumerate(stages, start=1)
        )
    )
    return funnel.withColumn("install_rate", F.col("installers") / F.col("clickers"))
