"""Payment status and timeout detection from order events."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.events import all_not_null, is_create, is_pay
from shoplens.functions.times import LATEST, MINUTE, SHOP_UTC_OFFSET, local_day
from shoplens.operators.episodes import with_episode_start
from shoplens.operators.sequences import followed_by
from shoplens.operators.windows import (
    SlidingWindows,
    clip_spans,
    explode_spans,
    window_totals,
)

PAY_TIMEOUT = 15 * MINUTE
GRACE_PERIOD = MINUTE

# Order status values.
PAID = "paid"
PAID_LATE = "paid_late"
PAID_WITHOUT_CREATE = "paid_without_create"
TIMEOUT = "timeout"

ORDER_REQUIRED_COLUMNS = ("order_id", "epoch_s")

_DELAY_QUANTILES = {"p50_s": 0.5, "p90_s": 0.9, "p99_s": 0.99}


def filter_create_and_pay_events(orders: DataFrame) -> DataFrame:
    return orders.where(
        all_not_null(*ORDER_REQUIRED_COLUMNS) & (is_create() | is_pay())
    )


def event_time_columns() -> dict[str, Column]:
    """Return expressions that map the event time to ``create_s`` or ``pay_s`` by event type."""
    return {
        "create_s": F.when(is_create(), F.col("epoch_s")),
        "pay_s": F.when(is_pay(), F.col("epoch_s")),
    }


def earliest_time_aggregates() -> list[Column]:
    """Return aggregate expressions for the earliest creation and payment times."""
    return [
        F.min(event_time).alias(name)
        for name, event_time in event_time_columns().items()
    ]


def get_order_times(orders: DataFrame) -> DataFrame:
    """Return each order's earliest ``create_s`` and ``pay_s``, null where the event is missing."""
    return (
        filter_create_and_pay_events(orders)
        .groupBy("order_id")
        .agg(*earliest_time_aggregates())
    )


def outcome(timeout: int) -> Column:
    """Derive ``status`` from ``create_s`` and ``pay_s``. A payment before the create event counts as on time."""
    return (
        F.when(F.col("pay_s").isNull(), TIMEOUT)
        .when(F.col("create_s").isNull(), PAID_WITHOUT_CREATE)
        .when(F.col("pay_s") >= F.try_add("create_s", F.lit(timeout)), PAID_LATE)
        .otherwise(PAID)
    ).alias("status")


def order_status(orders: DataFrame, timeout: int = PAY_TIMEOUT) -> DataFrame:
    """Return one status per order, regardless of the time between its events."""
    return get_order_times(orders).select("*", outcome(timeout))


def detect_pay_timeouts(orders: DataFrame, timeout: int = PAY_TIMEOUT) -> DataFrame:
    """Label each create event ``paid`` if the order's next payment is before the deadline, otherwise ``timeout``."""
    events = filter_create_and_pay_events(orders).where(~deadline_overflows(timeout))
    return resolve_create_outcomes(
        followed_by(events, ["order_id"], is_create(), is_pay()), timeout
    )


def deadline_overflows(timeout: int) -> Column:
    return is_create() & (F.col("epoch_s") > LATEST - timeout)


def resolve_create_outcomes(create_events: DataFrame, timeout: int) -> DataFrame:
    """Derive the status of each create event from ``next_s``, the time of the order's next payment."""
    deadline = F.col("epoch_s") + timeout
    paid_on_time = F.col("next_s") < deadline
    return create_events.select(
        "order_id",
        F.col("seq").alias("create_seq"),
        F.col("epoch_s").alias("create_s"),
        deadline.alias("deadline_s"),
        F.when(paid_on_time, PAID).otherwise(TIMEOUT).alias("status"),
        F.when(paid_on_time, F.col("next_s")).alias("pay_s"),
    )


def status_with_grace(
    orders: DataFrame, timeout: int = PAY_TIMEOUT, grace: int = GRACE_PERIOD
) -> DataFrame:
    """Return final statuses that are never revised. An order closes ``timeout + grace`` seconds after its first
    event, and later events start a new episode.
    """
    episodes = with_episode_start(
        aggregate_orders_by_second(orders), ["order_id"], timeout + grace, events=orders
    )
    return resolve_episode_outcomes(episodes, timeout)


def aggregate_orders_by_second(orders: DataFrame) -> DataFrame:
    """Aggregate events per order and second. ``create_s`` and ``pay_s`` are null if that event type is absent."""
    return (
        filter_create_and_pay_events(orders)
        .groupBy(*ORDER_REQUIRED_COLUMNS)
        .agg(*earliest_time_aggregates())
    )


def merged_time_aggregates() -> list[Column]:
    """Return aggregate expressions that merge partial results of :func:`earliest_time_aggregates`."""
    return [F.min("create_s").alias("create_s"), F.min("pay_s").alias("pay_s")]


def resolve_episode_outcomes(orders_by_second: DataFrame, timeout: int) -> DataFrame:
    """Return one status per order and episode, from :func:`aggregate_orders_by_second` rows with ``opened_s`` added."""
    return (
        orders_by_second.groupBy("order_id", "opened_s")
        .agg(*merged_time_aggregates())
        .select("*", outcome(timeout))
    )


def compute_open_order_backlog(
    orders: DataFrame, timeout: int = PAY_TIMEOUT
) -> DataFrame:
    """Count the orders awaiting payment at each minute boundary, and how many of them will time out."""
    windows = SlidingWindows(size=math.ceil(timeout / MINUTE) * MINUTE, slide=MINUTE)
    wait_end = F.least("pay_s", F.col("create_s") + timeout)
    wait_spans = (
        order_status(orders, timeout)
        .where(all_not_null("create_s"))
        .withColumns(
            {
                "first_end": windows.end_after(F.col("create_s") - 1),
                "last_end": windows.end_by(wait_end - 1),
            }
        )
    )
    totals = window_totals(
        clip_spans(wait_spans, windows),
        windows,
        [],
        waiting=F.count("*"),
        will_time_out=F.count_if(F.col("status") != PAID),
    )
    return explode_spans(totals, windows).withColumnRenamed("window_end", "minute_s")


def estimate_pay_delay_percentiles(
    orders: DataFrame, utc_offset: int = SHOP_UTC_OFFSET
) -> DataFrame:
    """Estimate percentiles of the seconds from creation to payment, by creation day. Rank error is below 0.01%."""
    quantiles = F.percentile_approx(
        F.col("pay_s") - F.col("create_s"), list(_DELAY_QUANTILES.values()), 10_000
    )
    daily_stats = (
        get_order_times(orders)
        .where(all_not_null("create_s", "pay_s"))
        .groupBy(local_day("create_s", utc_offset).alias("local_day"))
        .agg(F.count("*").alias("paid_orders"), quantiles.alias("quantiles"))
    )
    quantile_columns = (
        F.col("quantiles")[index].alias(name)
        for index, name in enumerate(_DELAY_QUANTILES)
    )
    return daily_stats.select("local_day", "paid_orders", *quantile_columns)
