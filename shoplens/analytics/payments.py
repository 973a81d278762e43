"""Reconciliation of payments against payment provider receipts.

A payment is any order event with a transaction id. Its receipt is expected within the match interval, from ``before``
seconds before the payment to ``after`` seconds after it, inclusive.
"""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from shoplens.analytics.orders import (
    PAID,
    PAY_TIMEOUT,
    filter_create_and_pay_events,
    order_status,
)
from shoplens.functions.events import all_not_null, has_transaction, is_pay
from shoplens.functions.times import HOUR, period_end
from shoplens.operators import timeline
from shoplens.operators.sequences import (
    has_time_within,
    nearest_time,
    with_nearest_times,
)
from shoplens.operators.skew import join_many_to_many
from shoplens.operators.timeline import EVENT_ORDER, Timeline

RECEIPT_BEFORE = 3
RECEIPT_AFTER = 5

# Reconciliation statuses.
MATCHED = "matched"
UNMATCHED_PAY = "unmatched_pay"
UNMATCHED_RECEIPT = "unmatched_receipt"

PAY_COLUMN_ALIASES = {"order_id": "order_id", "seq": "pay_seq", "epoch_s": "pay_s"}
RECEIPT_COLUMN_ALIASES = {
    "channel": "channel",
    "seq": "receipt_seq",
    "epoch_s": "receipt_s",
}


def extract_payments(orders: DataFrame) -> DataFrame:
    return orders.where(has_transaction() & all_not_null("epoch_s")).select(
        "tx_id", "order_id", *EVENT_ORDER
    )


def filter_valid_receipts(receipts: DataFrame) -> DataFrame:
    return receipts.where(has_transaction() & all_not_null("epoch_s")).select(
        "tx_id", "channel", *EVENT_ORDER
    )


def match_payments(
    orders: DataFrame,
    receipts: DataFrame,
    before: int = RECEIPT_BEFORE,
    after: int = RECEIPT_AFTER,
) -> DataFrame:
    """Join each payment to every receipt for the same transaction within its match interval.

    Payments are exploded to one row per second of the interval, so the range join becomes an equi-join that produces
    only matching pairs. Skewed (transaction, second) join keys are salted.
    """
    seconds = F.explode(F.sequence(F.col("pay_s") - before, F.col("pay_s") + after))
    exploded_payments = (
        extract_payments(orders)
        .withColumnsRenamed(PAY_COLUMN_ALIASES)
        .withColumn("receipt_s", seconds)
    )
    valid_receipts = filter_valid_receipts(receipts).withColumnsRenamed(
        RECEIPT_COLUMN_ALIASES
    )
    pairs = join_many_to_many(exploded_payments, valid_receipts, ["tx_id", "receipt_s"])
    return pairs.select(
        "tx_id", *PAY_COLUMN_ALIASES.values(), *RECEIPT_COLUMN_ALIASES.values()
    )


def build_ledger(orders: DataFrame, receipts: DataFrame) -> DataFrame:
    """Union payments and receipts into one ledger, with ``is_receipt`` marking the entry type."""
    payment_entries = extract_payments(orders).withColumn("is_receipt", F.lit(False))
    receipt_entries = filter_valid_receipts(receipts).withColumn(
        "is_receipt", F.lit(True)
    )
    return payment_entries.unionByName(receipt_entries, allowMissingColumns=True)


def match_ledger_entries(entries: DataFrame, before: int, after: int) -> Timeline:
    """Match the entries from :func:`build_ledger` one-to-one within each transaction.

    An entry matches its immediate predecessor if that entry is unmatched, of the opposite type and not yet expired.
    Consecutive match candidates form chains of alternating types, which are paired from the start. Entries of the
    same type as the chain's first entry therefore open a pair, and the others close one.

    Adds ``next_entry``, ``takes_next`` (whether the next entry is a match candidate) and ``chain_start``.
    """
    entry = F.struct("is_receipt", *EVENT_ORDER, "order_id", "channel")

    def can_pair(earlier: Column, later: Column) -> Column:
        within_deadline = later["epoch_s"] <= match_deadline(
            earlier["is_receipt"], earlier["epoch_s"], before, after
        )
        return F.coalesce(
            (earlier["is_receipt"] != later["is_receipt"]) & within_deadline,
            F.lit(False),
        )

    def build_lag_lead_columns(window: WindowSpec) -> dict[str, Column]:
        previous_entry = F.lag(entry).over(window)
        next_entry = F.lead(entry).over(window)
        return {
            "starts_chain": ~can_pair(previous_entry, entry),
            "next_entry": next_entry,
            "takes_next": can_pair(entry, next_entry),
        }

    linked = Timeline.of(entries, ["tx_id"], [*EVENT_ORDER, "is_receipt"]).nearby(
        build_lag_lead_columns, behind=1, ahead=1
    )
    chain_start = F.when(F.col("starts_chain"), F.struct(*linked.order))
    return linked.running(chain_start=timeline.cumulative(F.max, chain_start))


def match_deadline(
    is_receipt: Column, event_time: Column, before: int, after: int
) -> Column:
    """Return the last epoch second at which a later entry can match this one."""
    return event_time + F.when(is_receipt, before).otherwise(after)


def closes_pair() -> Column:
    """Check whether a row from :func:`match_ledger_entries` is the later entry of a matched pair."""
    return F.col("is_receipt") != F.col("chain_start.is_receipt")


def build_reconciliation_rows(paired: DataFrame) -> DataFrame:
    """Return one row per matched pair and per unmatched entry from :func:`match_ledger_entries`."""
    is_receipt = F.col("is_receipt")
    is_matched = F.col("takes_next")

    def build_side_columns(
        is_current_side: Column, aliases: dict[str, str]
    ) -> list[Column]:
        return [
            F.when(is_current_side, F.col(name))
            .when(is_matched, F.col("next_entry")[name])
            .alias(alias)
            for name, alias in aliases.items()
        ]

    status = (
        F.when(is_matched, MATCHED)
        .when(is_receipt, UNMATCHED_RECEIPT)
        .otherwise(UNMATCHED_PAY)
    )
    return paired.where(~closes_pair()).select(
        "tx_id",
        status.alias("status"),
        *build_side_columns(~is_receipt, PAY_COLUMN_ALIASES),
        *build_side_columns(is_receipt, RECEIPT_COLUMN_ALIASES)
    )


def reconcile(
    orders: DataFrame,
    receipts: DataFrame,
    before: int = RECEIPT_BEFORE,
    after: int = RECEIPT_AFTER,
) -> DataFrame:
    """Match payments and receipts one-to-one. Each appears exactly once, either in a pair or unmatched."""
    return build_reconciliation_rows(
        match_ledger_entries(build_ledger(orders, receipts), before, after).rows
    )


def unmatched_payments(
    orders: DataFrame,
    receipts: DataFrame,
    before: int = RECEIPT_BEFORE,
    after: int = RECEIPT_AFTER,
) -> DataFrame:
    """Return payments with no receipt in their match interval. ``gap_s`` is the offset to the nearest receipt."""
    payments = with_nearest_times(
        extract_payments(orders), filter_valid_receipts(receipts), ["tx_id"]
    )
    gap = nearest_time() - F.col("epoch_s")
    reason = (
        F.when(gap.isNull(), "no_receipt")
        .when(gap < 0, "receipt_early")
        .otherwise("receipt_late")
    )
    return payments.where(~has_time_within(before, after)).select(
        F.col("seq").alias("pay_seq"),
        "order_id",
        "tx_id",
        F.col("epoch_s").alias("pay_s"),
        gap.alias("gap_s"),
        reason.alias("reason"),
    )


def unmatched_receipts(
    orders: DataFrame,
    receipts: DataFrame,
    before: int = RECEIPT_BEFORE,
    after: int = RECEIPT_AFTER,
) -> DataFrame:
    """Return the receipts that :func:`reconcile` leaves unmatched.

    ``reason`` is ``no_payment`` for an unknown transaction, ``surplus`` if a payment was in range but matched another
    receipt, and ``out_of_time`` otherwise.
    """
    pay_time = F.when(~F.col("is_receipt"), F.col("epoch_s"))
    paired = match_ledger_entries(
        build_ledger(orders, receipts), before, after
    ).with_hot_rows_stored()
    entries = paired.running(
        previous_s=timeline.before(F.max, pay_time),
        next_s=timeline.after(F.min, pay_time),
    )
    reason = (
        F.when(nearest_time().isNull(), "no_payment")
        .when(has_time_within(behind=after, ahead=before), "surplus")
        .otherwise("out_of_time")
    )
    return entries.rows.where(
        F.col("is_receipt") & ~closes_pair() & ~F.col("takes_next")
    ).select(
        F.col("seq").alias("receipt_seq"),
        "tx_id",
        "channel",
        F.col("epoch_s").alias("receipt_s"),
        reason.alias("reason"),
    )


def compute_order_settlement(
    orders: DataFrame,
    receipts: DataFrame,
    timeout: int = PAY_TIMEOUT,
    before: int = RECEIPT_BEFORE,
    after: int = RECEIPT_AFTER,
) -> DataFrame:
    """Flag each order as ``settled`` if it was paid on time by exactly one transaction, confirmed by a receipt."""
    payments = extract_payments(filter_create_and_pay_events(orders).where(is_pay()))
    tx_counts = (
        with_nearest_times(payments, filter_valid_receipts(receipts), ["tx_id"])
        .groupBy("order_id", "tx_id")
        .agg(F.bool_or(has_time_within(before, after)).alias("confirmed"))
        .groupBy("order_id")
        .agg(
            F.count("*").alias("tx_count"),
            F.count_if("confirmed").alias("confirmed_count"),
        )
    )
    is_settled = (
        (F.col("status") == PAID)
        & (F.col("tx_count") == 1)
        & (F.col("confirmed_count") == 1)
    )
    joined = order_status(orders, timeout).join(tx_counts, "order_id", "left")
    return joined.fillna(0, ["tx_count", "confirmed_count"]).withColumn(
        "settled", is_settled
    )


def compute_receipt_lag_by_channel(
    orders: DataFrame,
    receipts: DataFrame,
    size: int = HOUR,
    before: int = RECEIPT_BEFORE,
    after: int = RECEIPT_AFTER,
) -> DataFrame:
    """Aggregate the lag between each receipt and its nearest payment, per period and payment channel."""
    lag = F.col("epoch_s") - nearest_time()
    return (
        with_nearest_times(
            filter_valid_receipts(receipts), extract_payments(orders), ["tx_id"]
        )
        .groupBy(period_end(size).alias("window_end"), "channel")
        .agg(
            F.count("*").alias("receipts"),
            F.count_if(lag.between(-before, after)).alias("timely"),
            F.count_if(lag.isNull()).alias("orphans"),
            F.avg(lag).alias("mean_lag_s"),
            F.max(lag).alias("max_lag_s"),
        )
    )
