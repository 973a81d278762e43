"""Tests for state retention in the stream-stream join of payments and receipts. All events are synthetic."""

from shoplens.functions.times import DAY
from shoplens.jobs import payments
from shoplens.plans import orders_sql
from shoplens.sources.feeds import ORDERS, RECEIPTS
from shoplens.streaming.job import Mode
from tests.support import assert_matches_sql
from tests.test_jobs import JobHarness


def test_join_limits_state_duplication_and_matches_across_time_buckets_and_restarts(
    spark, tmp_path
):
    times = range(-150, 150)
    harness = JobHarness(
        spark, tmp_path, payments.payment_receipt_join, ORDERS, RECEIPTS, delay=DAY
    )
    harness.inboxes[1].send(*(("tx", "card", time) for time in times))
    harness.send(*((time, "pay", "tx", time) for time in times))
    state_row_counts = [
        harness.state(spark, "pairs", joinSide=side).count()
        for side in ("left", "right")
    ]
    assert max(state_row_counts) <= 1.2 * len(times)

    harness.inboxes[1].send(
        *(
            ("tx", channel, time)
            for time in times[::7]
            for channel in (None, "card", "card")
        )
    )
    job = harness.send(
        *(
            (order_id, "pay", "tx", time)
            for time in times[::5]
            for order_id in (None, 1)
        ),
        mode=Mode.FINISH
    )
    assert assert_matches_sql(
        job.table("pairs"), tmp_path, orders_sql.PAYMENT_RECEIPT_PAIRS
    ) > 9 * len(times)
