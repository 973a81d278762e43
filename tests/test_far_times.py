"""Times in the wrong unit are events like any other, and no late event vanishes."""

import pytest

from shoplens.functions.times import EARLIEST, HOUR, LATEST
from shoplens.jobs import ads, ingest, pages, payments, traffic
from shoplens.plans.catalog import discover_queries
from shoplens.sources.feeds import (
    ACCESS_LINES,
    AD_CLICKS,
    BEHAVIOR,
    BEHAVIOR_TOPIC,
    FEED_LINES,
    LOGINS,
    ORDERS,
    RECEIPTS,
    TYPED_FEEDS,
)
from tests import odd_feeds
from tests.support import add_sequence_numbers, values, write_rows
from tests.test_jobs import JobHarness, failure, make_access_log_row, view

SECONDS, MILLISECONDS, MICROSECONDS, NANOSECONDS = (
    1_741_000_000 * 1000**power for power in range(4)
)

QUERIES = """
    behavior_dedup hot_items hot_items_in_sql hot_items_from_files hot_items_from_topic hot_items_sql
    hot_items_live_board behavior_stream_sql page_views_hourly unique_visitors_hourly bitmap_visitors_hourly
    sliding_unique_visitors user_sessions marketing_by_channel marketing_totals ad_clicks_by_province
    click_blacklist_live capped_ad_clicks login_fail_pairs login_fail_triples login_fail_bursts_live
    ip_spraying_alerts alert_feed order_pay_timeouts order_status order_status_with_grace payment_reconciliation
    payment_receipt_join raw_event_sql event_pattern_matches new_address_logins
""".split()


def payment(time):
    return 1, "pay", "tx", time


@pytest.fixture(scope="module")
def far_dir(tmp_path_factory):
    """The awkward feeds, with made-up copies of their events far in the future and the past."""
    folder = tmp_path_factory.mktemp("far")
    shifts = (
        0,
        MILLISECONDS,
        -MILLISECONDS,
        50 * MILLISECONDS,
        MICROSECONDS,
        -NANOSECONDS,
    )
    lines = [f"1,2,3,pv,{shift}" for shift in shifts]
    for feed, rows in odd_feeds.all_feeds():
        if feed in TYPED_FEEDS and [*feed.columns][-1].startswith("epoch"):
            # Clicks are reported with their date, which SQL cannot state for the last two.
            own_shifts = shifts[:4] if feed is AD_CLICKS else shifts
            timed = [row for row in rows if row[-1] is not None]
            rows = add_sequence_numbers(
                (*row[1:-1], row[-1] + shift) for shift in own_shifts for row in timed
            )
        elif feed is FEED_LINES:
            rows = [
                *rows,
                *add_sequence_numbers(
                    (("behavior", "far.csv", line) for line in lines), 10**6
                ),
            ]
        elif feed is BEHAVIOR_TOPIC:
            rows = [
                *rows,
                *add_sequence_numbers(((0, rows[0][2], line) for line in lines), 10**6),
            ]
        write_rows(feed.path(str(folder)), feed, rows)
    return str(folder)


@pytest.mark.parametrize(
    ("start", "feeds", "event"),
    [
        (traffic.page_views, [BEHAVIOR], view),
        (traffic.unique_visitors, [BEHAVIOR], view),
        (traffic.bitmap_visitors, [BEHAVIOR], view),
        (traffic.user_sessions, [BEHAVIOR], view),
        (ingest.deduplicate_behavior, [BEHAVIOR], view),
        (
            ads.ad_clicks_by_province,
            [AD_CLICKS],
            lambda time: (1, 1, "north", "town", time),
        ),
        (payments.payment_receipt_join, [ORDERS, RECEIPTS], payment),
    ],
)
def test_every_event_far_behind_the_watermark_is_listed_as_late(
    side_by_side, tmp_path, start, feeds, event
):
    def late_times(spark, start, feeds, event):
        deployment = JobHarness(
            spark, tmp_path / start.__name__, start, *feeds, delay=0
        )
        for receipts in deployment.inboxes[1:]:
            receipts.send(("tx", "card", SECONDS))
        deployment.send(event(SECONDS))
        return values(deployment.send(*map(event, range(100))).table("late"), "epoch_s")

    assert side_by_side(late_times) == list(range(100))


def test_a_stray_future_line_makes_no_request_too_late(spark, tmp_path):
    ranking = JobHarness(
        spark, tmp_path, pages.hot_pages, ACCESS_LINES, size=10, slide=10
    )
    ranking.send(
        (make_access_log_row(1, "/stray")[0].replace("1970", "9970"),),
        make_access_log_row(2, "/a"),
    )
    job = ranking.send(make_access_log_row(3, "/a"), mode="finish")
    assert values(job.table("rankings"), "url", "cnt") == [("/a", 2), ("/stray", 1)]
    assert job.table("too_late").isEmpty()


LAST_HOUR = LATEST // HOUR * HOUR - HOUR
BOUNDARY_TIMES = [EARLIEST, EARLIEST + 1, LAST_HOUR, LATEST - 1, LATEST]
FIRST_WINDOW_END = EARLIEST - EARLIEST % 300 + 300
EXPECTED_SLIDING_COUNTS = [
    (end + 300 * k, cnt)
    for end, cnt in ((FIRST_WINDOW_END, 2), (LAST_HOUR + 300, 1))
    for k in range(12)
]


@pytest.fixture(scope="module")
def edge_dir(tmp_path_factory):
    """Made-up events at both ends of 64-bit time, and one whose last window just fits."""
    folder = tmp_path_factory.mktemp("edge")
    fields = (
        view(0)[:-1],
        failure(0)[:-1],
        (1, "pay", "tx"),
        ("tx", "card"),
        (1, 1, "north", "town"),
    )
    for feed, own in zip((BEHAVIOR, LOGINS, ORDERS, RECEIPTS, AD_CLICKS), fields):
        write_rows(
            feed.path(str(folder)),
            feed,
            add_sequence_numbers((*own, time) for time in BOUNDARY_TIMES),
        )
    return str(folder)


@pytest.mark.parametrize(
    ("name", "columns", "expected"),
    [
        ("behavior_dedup", "epoch_s", BOUNDARY_TIMES),
        ("capped_ad_clicks", "epoch_s", BOUNDARY_TIMES),
        ("user_sessions", "start_s", [EARLIEST, LAST_HOUR, LATEST - 1]),
        ("login_fail_pairs", "last_fail_s", [EARLIEST + 1, LATEST]),
        ("login_fail_bursts_live", "last_fail_s", [EARLIEST + 1, LATEST]),
        ("order_status_with_grace", "opened_s", [EARLIEST, LAST_HOUR, LATEST - 1]),
        (
            "payment_reconciliation",
            "pay_s receipt_s",
            list(zip(BOUNDARY_TIMES, BOUNDARY_TIMES)),
        ),
        ("payment_receipt_join", "pay_seq", [1, 1, 2, 2, 3, 4, 4, 5, 5]),
        ("page_views_hourly", "cnt", [1, 2]),
        (
            "sliding_unique_visitors",
            "window_end",
            [end for end, _ in EXPECTED_SLIDING_COUNTS],
        ),
        *(
            (name, "window_end cnt", EXPECTED_SLIDING_COUNTS)
            for name in ("hot_items", "hot_items_in_sql", "hot_items_sql")
        ),
        ("ad_clicks_by_province", "window_end cnt", EXPECTED_SLIDING_COUNTS),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_only_an_event_whose_own_window_overflows_is_left_out(
    side_by_side, edge_dir, name, columns, expected
):
    def result(spark, name, columns, expected):
        return values(discover_queries()[name](spark, edge_dir), *columns.split())

    assert side_by_side(result) == expected
