"""Test that streaming results are independent of micro-batch boundaries.

Dense events are split into small batches so that the watermark often falls mid-pattern or on tied timestamps.
"""

import random
from functools import reduce

import pytest
from pyspark.sql import DataFrame

from shoplens.jobs import ads, logins, orders, payments, traffic, trending
from shoplens.plans import ads_sql, orders_sql, security_sql, traffic_sql, trending_sql
from shoplens.sources.feeds import AD_CLICKS, BEHAVIOR, LOGINS, ORDERS, RECEIPTS
from shoplens.sources.streams import Source
from tests.support import FeedDirectory, assert_matches_sql

NUM_FILES = 5
NUM_TICKS = 40
MAX_DELAY_TICKS = 2
LOCAL_MIDNIGHT = 57_600

# Per feed: the number of rows to generate and the candidate values for every field except event time.
FEED_SPECS = {
    BEHAVIOR.table: (120, [range(8), range(7), [1], ["pv", "pv", "buy"]]),
    AD_CLICKS.table: (700, [[1, 1, 2], [1], ["north"], ["town"]]),
    LOGINS.table: (400, [range(8), ["10.0.0.1"], ["fail"] * 6 + ["success"]]),
    ORDERS.table: (250, [range(15), ["create", "create", "pay"], "abcdefghijkl"]),
    RECEIPTS.table: (200, ["abcdefghijkl", ["card"]]),
}

# Each case is (job, input feeds, seconds per tick, output tables, reference SQL).
CASES = [
    (trending.hot_items_sql, [BEHAVIOR], 300, "rankings", trending_sql.HOT_ITEMS),
    (traffic.sliding_visitors, [BEHAVIOR], 300, "counts", traffic_sql.SLIDING_VISITORS),
    (ads.ad_clicks_by_province, [AD_CLICKS], 150, "counts", ads_sql.CLICKS_BY_PROVINCE),
    (traffic.bitmap_visitors, [BEHAVIOR], 1800, "counts", traffic_sql.BITMAP_VISITORS),
    (traffic.user_sessions, [BEHAVIOR], 900, "sessions", traffic_sql.USER_SESSIONS),
    (ads.capped_ad_clicks, [AD_CLICKS], 1, "passed", ads_sql.CAPPED_CLICKS),
    (logins.login_fail_pairs, [LOGINS], 1, "warnings", security_sql.FAIL_PAIRS),
    (logins.login_fail_runs, [LOGINS], 1, "warnings", security_sql.FAIL_TRIPLES),
    (logins.login_fail_bursts, [LOGINS], 1, "warnings", security_sql.FAIL_BURSTS),
    (
        orders.order_pay_timeouts,
        [ORDERS],
        300,
        "paid+timeouts",
        orders_sql.PAY_TIMEOUTS,
    ),
    (
        orders.order_status_with_grace,
        [ORDERS],
        320,
        "outcomes",
        orders_sql.STATUS_WITH_GRACE,
    ),
    (
        payments.payment_receipt_join,
        [ORDERS, RECEIPTS],
        1,
        "pairs",
        orders_sql.PAYMENT_RECEIPT_PAIRS,
    ),
    (
        payments.payment_reconciliation,
        [ORDERS, RECEIPTS],
        1,
        "matched+unmatched_payments+unmatched_receipts",
        orders_sql.RECONCILIATION,
    ),
]


def make_random_source(rng, data_dir, feed, tick_seconds):
    num_rows, field_choices = FEED_SPECS[feed.table]
    ticks = sorted(rng.choices(range(-NUM_TICKS // 2, NUM_TICKS // 2), k=num_rows))
    rows = [
        (
            *map(rng.choice, field_choices),
            LOCAL_MIDNIGHT + (tick - rng.randint(0, MAX_DELAY_TICKS)) * tick_seconds,
        )
        for tick in ticks
    ]
    feed_dir = FeedDirectory(data_dir, feed)
    for file_index in range(NUM_FILES):
        feed_dir.send(
            *rows[
                file_index
                * num_rows
                // NUM_FILES : (file_index + 1)
                * num_rows
                // NUM_FILES
            ]
        )
    return Source(feed_dir.source.path, options={"maxFilesPerTrigger": "1"})


@pytest.mark.parametrize("seed", [1])
@pytest.mark.parametrize("case", CASES, ids=lambda case: case[0].__name__)
def test_results_are_independent_of_batch_boundaries(
    side_by_side, tmp_path, case, seed
):
    def check(spark, case, seed):
        start_job, feeds, tick_seconds, tables, sql = case
        rng = random.Random(seed)
        data_dir = tmp_path / f"{start_job.__name__}-{seed}"
        sources = [
            make_random_source(rng, data_dir, feed, tick_seconds) for feed in feeds
        ]
        job = start_job(
            spark, *sources, str(data_dir / "out"), delay=MAX_DELAY_TICKS * tick_seconds
        )
        assert (
            assert_matches_sql(
                reduce(DataFrame.unionByName, map(job.table, tables.split("+"))),
                data_dir,
                sql,
            )
            > 0
        )

    side_by_side(check)
