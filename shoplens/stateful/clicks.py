"""Streaming enforcement of the daily ad click cap."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.times import DAY, LATEST, local_day, period_end
from shoplens.operators.ranking import top_n
from shoplens.operators.timeline import EVENT_ORDER
from shoplens.stateful.keyed import StateUpdate, with_keyed_state
from shoplens.stateful.rows import (
    watermark_has_passed,
    concat_and_sort,
    mark_key_starts,
    saturating_add,
    get_run_start_indices,
    replace_columns,
)
from shoplens.streaming.clock import DUE_TIME_COLUMN, with_due_time

_DAILY_COUNT_KEYS = ["user_id", "ad_id", "_day_end"]


def count_daily_clicks(clicks: DataFrame, utc_offset: int) -> DataFrame:
    """Count clicks per user, ad and day as ``arrived``, keeping one state row per key until the day ends."""
    by_day = with_due_time(
        clicks.withColumn("_day_end", _day_end(utc_offset)), F.col("_day_end")
    ).groupBy(DUE_TIME_COLUMN, *_DAILY_COUNT_KEYS)
    return by_day.agg(F.count("*").alias("arrived"), F.max("epoch_s").alias("latest_s"))


def get_first_clicks(batch: DataFrame, count: int, utc_offset: int) -> DataFrame:
    """Return each key's first ``count`` clicks from a batch of clicks unioned with :func:`count_daily_clicks` output.

    Adds ``_earlier``, the key's click count from previous batches, which is null if the day has ended.
    """
    clicks = batch.where(F.isnull("arrived")).withColumn(
        "_day_end", _day_end(utc_offset)
    )
    grouped = clicks.unionByName(batch.where(F.isnotnull("arrived"))).groupBy(
        _DAILY_COUNT_KEYS
    )
    prior_counts = grouped.agg(
        (F.max("arrived") - F.count("seq")).alias("_earlier"),
        F.max("latest_s").alias("latest_s"),
    )
    first_clicks = top_n(
        clicks.drop("arrived", "latest_s"), _DAILY_COUNT_KEYS, EVENT_ORDER, count
    )
    return first_clicks.join(prior_counts, _DAILY_COUNT_KEYS).drop(
        "rank_no", "_day_end"
    )


def rank_daily_clicks(
    clicks: DataFrame, first: int, last: int, utc_offset: int, buckets: int
) -> DataFrame:
    """Emit the clicks ranked ``first`` to ``last`` per user, ad and ``local_day`` as the watermark passes them.

    At most ``last`` clicks per key are buffered or shuffled at once, so hot keys stay cheap. Each key's latest ranked
    click also stays in state until the day ends, unless the input comes from :func:`get_first_clicks` and already
    carries a prior count. A late click is ranked after the others if its day is still open, and is reported as late
    unless it arrived together with ``last`` earlier clicks for the same key.
    """
    keeps_tallies = "_earlier" not in clicks.columns
    with_prior_counts = (
        clicks.withColumn("_earlier", F.lit(0)) if keeps_tallies else clicks
    )
    ranked = with_keyed_state(
        with_prior_counts.withColumn("_day_end", _day_end(utc_offset)),
        _DAILY_COUNT_KEYS,
        buckets,
        partial(
            _update_click_state, first=first, last=last, keeps_tallies=keeps_tallies
        ),
        adds={"click_no": "integer"},
        period=F.col("_day_end"),
        combine=partial(_take_earliest_clicks, count=last),
    )
    with_day = ranked.withColumn("local_day", local_day(utc_offset=utc_offset))
    return with_day.select(*with_day.drop("click_no").columns, "click_no")


def _day_end(utc_offset: int) -> Column:
    return F.coalesce(period_end(DAY, utc_offset=utc_offset), F.lit(LATEST))


def _take_earliest_clicks(clicks: pa.Table, count: int) -> pa.Table:
    rows = concat_and_sort([clicks], *_DAILY_COUNT_KEYS, *EVENT_ORDER)
    return rows.filter(
        np.arange(len(rows))
        - get_run_start_indices(mark_key_starts(rows, _DAILY_COUNT_KEYS))
        < count
    )


def _update_click_state(
    kept: pa.Table,
    new: pa.Table,
    watermark: int,
    first: int,
    last: int,
    keeps_tallies: bool,
) -> StateUpdate:
    day_is_open = (new["_day_end"].to_numpy() > watermark) & new[
        "_earlier"
    ].is_valid().to_numpy()
    rows = concat_and_sort(
        [kept, new.filter(day_is_open)], *_DAILY_COUNT_KEYS, "click_no", *EVENT_ORDER
    )
    is_key_start = mark_key_starts(rows, _DAILY_COUNT_KEYS)
    stored_ranks = rows["click_no"].fill_null(0).to_numpy()
    prior_counts = np.minimum.reduceat(
        rows["_earlier"].to_numpy(), np.flatnonzero(is_key_start)
    )
    start_ranks = np.where(
        stored_ranks[is_key_start] > 0, stored_ranks[is_key_start], prior_counts + 1
    )
    ranks = np.minimum(
        start_ranks[np.cumsum(is_key_start) - 1]
        + np.arange(len(rows))
        - get_run_start_indices(is_key_start),
        last + 1,
    )
    is_ranked = (ranks <= last) & watermark_has_passed(rows["epoch_s"], watermark)
    is_pending = (ranks <= last) & ~is_ranked

    day_ends = rows["_day_end"].to_numpy()
    follows_counter_row = (
        is_key_start | ~is_ranked if keeps_tallies else is_pending & ~is_key_start
    )
    is_counter_row = (
        is_ranked & np.roll(follows_counter_row, -1) & (day_ends > watermark)
    )
    rows = replace_columns(rows, click_no=pa.array(ranks, pa.int32(), mask=~is_ranked))
    return StateUpdate(
        results=rows.filter(is_ranked & (stored_ranks == 0) & (ranks >= first)),
        kept=rows.filter(is_counter_row | is_pending),
        wake_at=np.append(
            saturating_add(rows["epoch_s"], 1)[is_pending], day_ends[is_counter_row]
        ),
        late=new.filter(watermark_has_passed(new["epoch_s"], watermark) | ~day_is_open),
    )
