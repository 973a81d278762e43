"""Tests for hand-computed boundary cases and the batch versions of the streaming jobs."""

from collections import Counter

import pytest

from shoplens.analytics import (
    ads,
    lateness,
    logins,
    marketing,
    orders,
    pages,
    payments,
    traffic,
    trending,
)
from shoplens.operators.skew import MIN_HOT_ROWS_CONF
from shoplens.plans import (
    ads_sql,
    marketing_sql,
    orders_sql,
    security_sql,
    traffic_sql,
    trending_sql,
)
from shoplens.sources.feeds import (
    AD_CLICKS,
    BEHAVIOR,
    LOGINS,
    MARKETING,
    ORDERS,
    RECEIPTS,
    WEB_REQUESTS,
)
from tests import brute_force
from tests.support import assert_matches_sql, events, read_table_rows, values


@pytest.mark.parametrize(
    ("analysis", "feeds", "sql"),
    [
        (trending.hot_items_in_sql, [BEHAVIOR], trending_sql.HOT_ITEMS),
        (traffic.page_views, [BEHAVIOR], traffic_sql.PAGE_VIEWS),
        (traffic.unique_visitors, [BEHAVIOR], traffic_sql.UNIQUE_VISITORS),
        (traffic.bitmap_visitors, [BEHAVIOR], traffic_sql.BITMAP_VISITORS),
        (traffic.sliding_visitors, [BEHAVIOR], traffic_sql.SLIDING_VISITORS),
        (traffic.user_sessions, [BEHAVIOR], traffic_sql.USER_SESSIONS),
        (marketing.channel_counts, [MARKETING], marketing_sql.CHANNEL_COUNTS),
        (marketing.total_counts, [MARKETING], marketing_sql.TOTAL_COUNTS),
        (ads.clicks_by_province, [AD_CLICKS], ads_sql.CLICKS_BY_PROVINCE),
        (logins.spraying_alerts, [LOGINS], security_sql.SPRAYING_ALERTS),
        (orders.order_status, [ORDERS], orders_sql.ORDER_STATUS),
        (orders.status_with_grace, [ORDERS], orders_sql.STATUS_WITH_GRACE),
        (payments.match_payments, [ORDERS, RECEIPTS], orders_sql.PAYMENT_RECEIPT_PAIRS),
        (payments.reconcile, [ORDERS, RECEIPTS], orders_sql.RECONCILIATION),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_batch_results_match_reference_sql(side_by_side, odd_dir, analysis, feeds, sql):
    def check(spark, analysis, feeds, sql):
        spark.conf.set(MIN_HOT_ROWS_CONF, "1")
        assert (
            assert_matches_sql(
                analysis(*(feed.read(spark, odd_dir) for feed in feeds)), odd_dir, sql
            )
            > 0
        )

    side_by_side(check)


def make_views_df(spark, *views):
    return events(
        spark, BEHAVIOR, [(user, item, 1, "pv", time) for user, item, time in views]
    )


def make_requests_df(spark, *requests):
    return events(
        spark,
        WEB_REQUESTS,
        [("10.0.0.1", "-", time * 1000, "GET", url) for url, time in requests],
    )


def make_logins_df(spark, *attempts):
    """Create login events for one user. Each attempt is a ``(state, time)`` pair, or just a time for a failed login."""
    state_time_pairs = (
        attempt if isinstance(attempt, tuple) else ("fail", attempt)
        for attempt in attempts
    )
    return events(
        spark,
        LOGINS,
        [(1, "10.0.0.1", state, time) for state, time in state_time_pairs],
    )


def order(spark, *order_events):
    return events(
        spark,
        ORDERS,
        [(1, event_type, "tx", time) for event_type, time in order_events],
    )


def make_receipts_df(spark, *times):
    return events(spark, RECEIPTS, [("tx", "card", time) for time in times])


def test_window_end_is_exclusive(spark):
    counts_df = traffic.page_views(
        make_views_df(spark, (1, 1, 0), (1, 1, 3599), (1, 1, 3600))
    )
    assert values(counts_df) == [("pv", 3600, 2), ("pv", 7200, 1)]


def test_repeat_views_increase_view_counts_but_not_visitor_counts(spark):
    views_df = make_views_df(
        spark, *((user, 100 + user, time) for time in (0, 100) for user in range(10))
    )
    assert values(trending.count_item_views(views_df), "cnt") == [2] * 120
    assert values(trending.hot_items(views_df), "item_id") == sorted(
        [100, 101, 102, 103, 104] * 12
    )
    assert values(traffic.page_views(views_df)) == [("pv", 3600, 20)]
    assert (
        values(traffic.unique_visitors(views_df))
        == values(traffic.bitmap_visitors(views_df))
        == [("uv", 3600, 10)]
    )
    assert values(traffic.compute_running_visitor_counts(views_df), "cnt") == list(
        range(1, 11)
    )


def test_url_views_are_counted_per_sliding_window(spark):
    counts_df = pages.count_url_views(
        make_requests_df(spark, *zip(["/a", "/b"] * 3, range(3, 9)))
    )
    expected = {5: 1, **dict.fromkeys(range(10, 605, 5), 3), 605: 2}
    assert values(counts_df) == [
        (end, url, cnt) for end, cnt in expected.items() for url in ("/a", "/b")
    ]


def test_ranking_breaks_ties_by_lowest_id(spark):
    ranked_df = trending.hot_items(
        make_views_df(spark, *((1, item, 0) for item in (7, 7, 3, 3, 5, 5, 5))), n=2
    )
    assert values(ranked_df) == [
        (end, *entry)
        for end in range(300, 3601, 300)
        for entry in [(1, 5, 3), (2, 3, 2)]
    ]


def test_bitmap_hash_collision_counts_as_one_visitor(spark):
    colliding_df = make_views_df(spark, (13, 1, 0), (26, 1, 1))
    assert values(traffic.unique_visitors(colliding_df), "cnt") == [2]
    assert values(traffic.bitmap_visitors(colliding_df, bits=64), "cnt") == [1]
    assert values(
        traffic.compute_running_visitor_counts(colliding_df, bits=64),
        "user_id",
        "bit_offset",
    ) == [(13, 32)]


def test_static_asset_filter_requires_exact_suffix(spark):
    page_urls = ["/a.CSS", "/a.css\n", "/a.css?v=1", "/a.jpg", "/a.json"]
    urls = ["/a.css", "/b.js", "/c.png", "/x.ico", *page_urls]
    assert (
        values(
            pages.filter_page_requests(
                make_requests_df(spark, *((url, 0) for url in urls))
            ),
            "url",
        )
        == page_urls
    )


def test_marketing_event_is_counted_in_720_windows(spark):
    events_df = events(
        spark,
        MARKETING,
        [(1, behavior, "store", 0) for behavior in ("UNINSTALL", "uninstall", None)],
    )
    assert values(marketing.total_counts(events_df)) == [
        (end, "total", "total", 2) for end in range(5, 3601, 5)
    ]


@pytest.mark.parametrize(
    ("earlier_arrival", "status"),
    [(5, "on_time"), (6, "late"), (660, "late"), (661, "too_late")],
)
def test_lateness_bounds(spark, earlier_arrival, status):
    classified_df = lateness.classify_request_lateness(
        make_requests_df(spark, ("/style.css", earlier_arrival), ("/", 0))
    )
    assert values(classified_df, "status") == [status]


@pytest.mark.parametrize(
    ("clicks", "warnings"), [(100, []), (101, [101]), (105, [101])]
)
def test_exceeding_click_cap_emits_one_warning(spark, clicks, warnings):
    clicks_df = events(spark, AD_CLICKS, [(1, 1, "north", "town", 0)] * clicks)
    assert values(ads.cap_clicks(clicks_df), "seq") == list(range(1, 101))
    assert values(ads.click_blacklist(clicks_df), "seq") == warnings


def test_click_cap_resets_at_local_midnight(spark):
    clicks_df = events(
        spark,
        AD_CLICKS,
        [(1, 1, "north", "town", time) for time in (57_598, 57_599, 57_600)],
    )
    assert values(ads.cap_clicks(clicks_df, limit=1), "epoch_s") == [57_598, 57_600]
    assert values(ads.cap_clicks(clicks_df, limit=1, utc_offset=0), "epoch_s") == [
        57_598
    ]


@pytest.mark.parametrize(
    ("detector", "times", "expected"),
    [
        (logins.fail_pairs, [0, 2, 5], [(0, 2)]),
        (logins.fail_pairs, [10, 1], []),
        (logins.fail_pairs, [0, (None, 1), 1], []),
        (logins.fail_pairs, [5, 6, ("success", 6), 7, 8], [(5, 6), (7, 8)]),
        (logins.fail_runs, [0, 1, 2, 3], [(0, 2), (1, 3)]),
        (logins.fail_runs, [0, 1, 5], []),
        (logins.fail_runs, [5, ("success", 6), 6, 7, 8], [(6, 8)]),
        (logins.fail_bursts, [0, 1, 2, 3, 4], [(0, 2), (3, 4)]),
        (logins.fail_bursts, [5, 6, ("success", 6), 7, 8], [(7, 8)]),
        (logins.fail_bursts, [0, 1, ("success", 3)], [(0, 1)]),
        (logins.strict_fail_pairs, [10, 7, 8], [(8, 10)]),
    ],
)
def test_failed_login_patterns(spark, detector, times, expected):
    assert (
        values(detector(make_logins_df(spark, *times)), "first_fail_s", "last_fail_s")
        == expected
    )


@pytest.mark.parametrize(("success_s", "suspects"), [(110, [(4, 0)]), (111, [])])
def test_takeover_requires_success_within_one_minute_of_rapid_failure_run(
    spark, success_s, suspects
):
    suspects_df = logins.find_takeover_suspects(
        make_logins_df(spark, 0, 1, 4, 50, ("success", success_s))
    )
    assert values(suspects_df, "fails", "first_fail_s") == suspects


@pytest.mark.parametrize(
    ("history", "per_create", "overall", "with_grace"),
    [
        ([("create", 0), ("pay", 899)], ["paid"], "paid", ["paid"]),
        ([("create", 0), ("pay", 900)], ["timeout"], "paid_late", ["paid_late"]),
        (
            [("create", 0), ("pay", 960)],
            ["timeout"],
            "paid_late",
            ["paid_without_create", "timeout"],
        ),
        ([("pay", 0)], [], "paid_without_create", ["paid_without_create"]),
        ([("pay", 0), ("create", 1)], ["timeout"], "paid", ["paid"]),
        (
            [("create", 0), ("create", 1), ("modify", 2), ("pay", 3)],
            ["paid", "paid"],
            "paid",
            ["paid"],
        ),
    ],
)
def test_order_outcomes(spark, history, per_create, overall, with_grace):
    orders_df = order(spark, *history)
    assert values(orders.detect_pay_timeouts(orders_df), "status") == per_create
    assert values(orders.order_status(orders_df), "status") == [overall]
    assert values(orders.status_with_grace(orders_df), "status") == with_grace


def test_interval_join_matches_all_receipts_in_range_and_reconciliation_matches_one(
    spark,
):
    payments_df = order(spark, ("pay", 10))
    receipts_df = make_receipts_df(spark, 6, 7, 15, 16)
    assert values(payments.match_payments(payments_df, receipts_df), "receipt_s") == [
        7,
        15,
    ]
    reconciled_df = payments.reconcile(payments_df, receipts_df)
    assert values(reconciled_df, "receipt_s", "pay_s") == [
        (6, None),
        (7, 10),
        (15, None),
        (16, None),
    ]
    unmatched_df = payments.unmatched_receipts(payments_df, receipts_df)
    assert values(unmatched_df, "receipt_s", "reason") == [
        (6, "out_of_time"),
        (15, "surplus"),
        (16, "out_of_time"),
    ]


def test_second_payment_replaces_pending_payment(spark):
    reconciled_df = payments.reconcile(
        order(spark, ("pay", 0), ("pay", 1)), make_receipts_df(spark, 2)
    )
    assert values(reconciled_df, "pay_s", "status") == [
        (0, "unmatched_pay"),
        (1, "matched"),
    ]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_attack_clusters_match_reference_connected_components(
    spark, request, split_hot_keys, folder
):
    data_dir = request.getfixturevalue(folder)
    attempts = read_table_rows(data_dir, LOGINS, "user_id")
    edges = [
        (login.user_id, login.ip)
        for login in attempts
        if login.login_state == "fail" and login.ip
    ]
    expected = []
    for nodes in brute_force.components(edges):
        users = [node for node in nodes if isinstance(node, int)]
        expected += [
            (user, min(users), len(users), len(nodes) - len(users)) for user in users
        ]
    assert values(logins.find_attack_clusters(LOGINS.read(spark, data_dir))) == sorted(
        expected
    )


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_click_ring_users_match_reference_bipartite_core(
    spark, request, split_hot_keys, folder
):
    data_dir = request.getfixturevalue(folder)
    counts = Counter(
        (click.user_id, click.ad_id)
        for click in read_table_rows(data_dir, AD_CLICKS, "user_id", "ad_id")
    )
    edges = [(*edge, clicks) for edge, clicks in counts.items() if clicks >= 3]
    clicks_by_user = brute_force.group_by_key(
        (user, clicks)
        for user, _, clicks in brute_force.find_bipartite_core(edges, 3, 3)
    )
    expected = sorted(
        (user, len(clicks), sum(clicks)) for user, clicks in clicks_by_user.items()
    )
    assert expected
    assert (
        values(ads.find_click_ring_users(AD_CLICKS.read(spark, data_dir))) == expected
    )
