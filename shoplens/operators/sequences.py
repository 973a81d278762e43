"""Streaks, as-of joins, funnels and sessions over each key's events, ordered by ``epoch_s`` and then ``seq``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from shoplens.functions.events import all_of, any_of
from shoplens.operators.timeline import EVENT_ORDER, Timeline, after, before


def streak_start(
    window_spec: WindowSpec, condition: Column, length: int, max_span: int
) -> Column:
    """Return the streak's start time if a row ends ``length`` consecutive matches within ``max_span`` seconds."""
    start = F.lag("epoch_s", length - 1).over(window_spec)
    all_match = condition & all_of(
        F.lag(condition, offset).over(window_spec) for offset in range(1, length)
    )
    return F.when(all_match & (F.try_subtract("epoch_s", start) <= max_span), start)


def find_streaks(
    events: DataFrame,
    keys: Sequence[str],
    condition: Column,
    length: int,
    max_span: int,
) -> DataFrame:
    """Return rows that end a streak (see :func:`streak_start`), with its start as ``first_s``. Streaks may overlap."""
    if length < 1:
        raise ValueError("a streak needs at least one event")
    timeline = Timeline.of(events.withColumn("_matches", condition), keys).nearby(
        lambda window_spec: {
            "first_s": streak_start(window_spec, F.col("_matches"), length, max_span)
        },
        behind=length - 1,
    )
    return timeline.rows.where(F.col("first_s").isNotNull()).drop("_matches")


def followed_by(
    events: DataFrame, keys: Sequence[str], first: Column, second: Column
) -> DataFrame:
    """Return rows matching ``first``, with ``next_s``: the time of the key's next row matching ``second``, or null."""
    timeline = Timeline.of(events.where(first | second), keys)
    return timeline.running(
        next_s=after(F.min, F.when(second, F.col("epoch_s")))
    ).rows.where(first)


def join_as_of(
    left: DataFrame, right: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Join each left row to its key's latest right row at or before its time, as struct ``output_col``, or null."""
    right_row = F.struct(*EVENT_ORDER, *right.drop(*keys, *EVENT_ORDER).columns)
    timeline = _union_into_timeline(left, right, keys, right_row).running(
        **{output_col: before(F.max, F.col("_mark"))}
    )
    return timeline.rows.where("_is_probe").select(*left.columns, output_col)


def with_nearest_times(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add each left row's nearest right timestamps by key: ``previous_s`` at or before it, ``next_s`` after it."""
    timeline = _union_into_timeline(left, right, keys, F.col("epoch_s")).running(
        previous_s=before(F.max, F.col("_mark")), next_s=after(F.min, F.col("_mark"))
    )
    return timeline.rows.where("_is_probe").select(
        *left.columns, "previous_s", "next_s"
    )


def nearest_time() -> Column:
    """Return whichever of ``previous_s`` and ``next_s`` is closer to the event time, preferring the earlier on a tie."""
    event_time = F.col("epoch_s")
    previous_s = F.col("previous_s")
    next_s = F.col("next_s")
    return F.when(next_s - event_time < event_time - previous_s, next_s).otherwise(
        F.coalesce(previous_s, next_s)
    )


def has_time_within(behind: int, ahead: int) -> Column:
    """Check whether ``previous_s`` is at most ``behind`` seconds earlier or ``next_s`` at most ``ahead`` seconds later."""
    event_time = F.col("epoch_s")
    return F.coalesce(
        (F.col("previous_s") >= event_time - behind)
        | (F.col("next_s") <= event_time + ahead),
        F.lit(False),
    )


def compute_funnel_depth(
    events: DataFrame,
    keys: Sequence[str],
    steps: Sequence[Column],
    order: Sequence[str] = EVENT_ORDER,
) -> DataFrame:
    """Return one row per key that entered a funnel of two or more ``steps``. Other events may occur between steps.

    ``depth`` is the number of steps completed in order. ``arrived`` indicates whether the last step followed the first,
    with or without the intermediate steps.
    """
    timeline = Timeline.of(events.where(any_of(steps)), keys, order)
    depth = F.when(steps[0], 1).otherwise(0)
    for step_index, step in enumerate(steps[1:], start=1):
        timeline = timeline.running(**{f"_depth_{step_index}": before(F.max, depth)})
        previous_depth = F.col(f"_depth_{step_index}")
        depth = F.when(step & (previous_depth == step_index), step_index + 1).otherwise(
            depth
        )
    converted = F.count_if(steps[-1] & (previous_depth > 0)) > 0
    depths = timeline.rows.groupBy(*keys).agg(
        F.max(depth).alias("depth"), converted.alias("arrived")
    )
    return depths.where(F.col("depth") > 0)


def with_session_start(events: DataFrame, keys: Sequence[str], gap: int) -> DataFrame:
    """Add ``start_s``, each event's session start time. A session ends after more than ``gap`` seconds of inactivity."""
    timeline = Timeline.of(events, keys).nearby(
        lambda window_spec: {
            "_idle": F.try_subtract("epoch_s", F.lag("epoch_s").over(window_spec))
        },
        behind=1,
    )
    is_new_session = F.col("_idle").isNull() | (F.col("_idle") > gap)
    with_previous_start = timeline.running(
        start_s=before(F.max, F.when(is_new_session, F.col("epoch_s")))
    ).rows
    return with_previous_start.withColumn(
        "start_s", F.when(is_new_session, F.col("epoch_s")).otherwise(F.col("start_s"))
    ).drop("_idle")


def _union_into_timeline(
    left: DataFrame, right: DataFrame, keys: Sequence[str], right_value: Column
) -> Timeline:
    """Union both inputs into one timeline to avoid a many-to-many join. Right rows sort first within a second."""
    tagged_right = right.select(
        *keys, *EVENT_ORDER, right_value.alias("_mark"), F.lit(False).alias("_is_probe")
    )
    combined = left.withColumn("_is_probe", F.lit(True)).unionByName(
        tagged_right, allowMissingColumns=True
    )
    return Timeline.of(combined, keys, ["epoch_s", "_is_probe", "seq"])
