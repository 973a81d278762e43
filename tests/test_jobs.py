"""Tests for streaming jobs: output timing, handling of late and invalid records, and failure recovery."""

import time
from datetime import date
from unittest.mock import Mock

import pytest

from shoplens import storage
from shoplens.functions.times import DAY, HOUR
from shoplens.jobs import (
    ads,
    ingest,
    logins,
    marketing,
    orders,
    pages,
    payments,
    summaries,
    traffic,
    trending,
)
from shoplens.plans import (
    ingest_sql,
    orders_sql,
    security_sql,
    traffic_sql,
    trending_sql,
)
from shoplens.session import session_settings
from shoplens.sources.feeds import (
    ACCESS_LINES,
    AD_CLICKS,
    BEHAVIOR,
    LOGINS,
    MARKETING,
    ORDERS,
    RECEIPTS,
)
from shoplens.sources.streams import Source
from shoplens.stateful.keyed import unpack_state
from shoplens.streaming.job import TRIGGER_INTERVAL, Mode
from shoplens.streaming.tables import AppendTable
from tests import odd_feeds
from tests.support import FeedDirectory, assert_matches_sql, values


class JobHarness:
    """Run a streaming job with one input directory per feed, restarting it on every run."""

    def __init__(self, spark, folder, job_fn, *feeds, **settings):
        self.inboxes = [FeedDirectory(folder, feed) for feed in feeds]
        self.output = folder / "out"
        sources = [feed_dir.source for feed_dir in self.inboxes]
        self.run = lambda mode=Mode.CATCH_UP: job_fn(
            spark, *sources, str(self.output), mode=mode, **settings
        )

    def send(self, *rows, mode=Mode.CATCH_UP):
        self.inboxes[0].send(*rows)
        return self.run(mode)

    def state(self, spark, query_name, **options):
        """Read the query's state store as a DataFrame."""
        return spark.read.load(
            str(self.output / "_checkpoints" / query_name), "statestore", **options
        )

    def kept(self, spark, query_name, column):
        """Return the sorted values of ``column`` from the query's deserialized group state."""
        serialized_states = values(
            self.state(spark, query_name), "value.groupState.kept"
        )
        return sorted(
            value
            for bucket_state in serialized_states
            for value in unpack_state(bucket_state)[column].to_pylist()
        )


def view(time, user=1, item=1):
    return user, item, 1, "pv", time


def failure(time, user=1):
    return user, "10.0.0.1", "fail", time


def make_access_log_row(epoch_s, url):
    return (
        f"10.0.0.1 - - 01/01/1970:00:{epoch_s // 60:02}:{epoch_s % 60:02} +0000 GET {url}",
    )


def test_window_is_emitted_after_watermark_passes(spark, tmp_path):
    harness = JobHarness(spark, tmp_path, traffic.page_views, BEHAVIOR)
    job = harness.send(
        view(10),
        view(20),
        view(None),
        (1, 1, 1, None, 30),
        view(2**63 - 1),
        view(HOUR + 1),
    )
    assert values(job.table("counts")) == [("pv", HOUR, 2)]
    assert values(job.table("quarantine"), "reason") == [
        "missing_behavior",
        "missing_epoch_s",
        "time_overflow",
    ]

    job = harness.send(view(15), view(HOUR + 1), mode=Mode.FINISH)
    assert values(job.table("counts")) == [("pv", HOUR, 2), ("pv", 2 * HOUR, 2)]
    assert values(job.table("late"), "epoch_s") == [15]

    assert harness.run(Mode.FINISH).table("counts").count() == 2
    with pytest.raises(ValueError, match="has finished"):
        harness.send(view(9 * HOUR), mode=Mode.FINISH)


def test_late_event_is_counted_in_open_windows_and_reported(spark, tmp_path):
    harness = JobHarness(
        spark, tmp_path, marketing.marketing_totals, MARKETING, size=15, slide=5
    )
    job = harness.send((1, "CLICK", "store", 1_000), (1, "CLICK", "store", 10_000))
    assert values(job.table("counts"), "window_end", "cnt") == [(5, 1), (10, 1)]
    job = harness.send((1, "CLICK", "store", 2_000), mode=Mode.FINISH)
    assert values(job.table("counts"), "window_end", "cnt") == [
        (5, 1),
        (10, 1),
        (15, 3),
        (20, 1),
        (25, 1),
    ]
    assert values(job.table("late"), "epoch_s") == [2]


def test_out_of_order_success_within_watermark_delay_breaks_failure_pair(
    spark, tmp_path
):
    harness = JobHarness(spark, tmp_path, logins.login_fail_pairs, LOGINS)
    assert (
        harness.send(failure(10), failure(12), failure(12, user=2))
        .table("warnings")
        .isEmpty()
    )
    job = harness.send(
        (1, "10.0.0.1", "success", 11),
        failure(8),
        failure(13, user=2),
        failure(100, user=3),
    )
    assert values(job.table("warnings"), "user_id", "first_fail_s", "last_fail_s") == [
        (2, 12, 13)
    ]
    assert values(job.table("late"), "epoch_s") == [8]
    assert harness.kept(spark, "warnings", "epoch_s") == [100]


def test_failure_burst_closes_without_new_events_for_user(spark, tmp_path):
    harness = JobHarness(spark, tmp_path, logins.login_fail_bursts, LOGINS, delay=0)
    assert values(
        harness.send(*map(failure, range(5))).table("warnings"), "first_fail_s", "fails"
    ) == [(0, 3)]
    job = harness.send(failure(5), failure(6, user=2))
    assert values(job.table("warnings"), "first_fail_s", "fails") == [(0, 3), (3, 3)]


def test_unpaid_order_times_out_at_deadline(spark, tmp_path):
    harness = JobHarness(spark, tmp_path, orders.order_pay_timeouts, ORDERS)
    job = harness.send(
        (1, "create", "", 0),
        (2, "create", "", 5),
        (2, "pay", "tx", 6),
        (3, "create", "", 899),
    )
    assert (
        values(job.table("paid"), "order_id"),
        values(job.table("timeouts"), "order_id"),
    ) == ([2], [])
    assert values(
        harness.send((4, "create", "", 900)).table("timeouts"), "order_id"
    ) == [1]


def test_revised_order_status_is_retracted_and_rerouted(spark, tmp_path):
    harness = JobHarness(spark, tmp_path, orders.order_status, ORDERS)
    job = harness.send((1, "create", "", 0), (2, "create", "", DAY))
    assert values(job.table("exceptions"), "order_id", "status") == [(1, "timeout")]
    job = harness.send((1, "pay", "tx", 10), mode=Mode.FINISH)
    assert values(job.table("paid"), "order_id") == [1]
    assert values(job.table("exceptions"), "order_id", "status") == [(2, "timeout")]
    side_output = spark.read.parquet(
        f"{harness.output}/outcomes/route=exceptions"
    ).orderBy("batch_id", "order_id")
    assert [(row.order_id, row.retracted) for row in side_output.collect()] == [
        (1, False),
        (1, True),
        (2, False),
    ]


def test_finalized_orders_are_evicted_from_state(spark, tmp_path):
    harness = JobHarness(
        spark, tmp_path, orders.order_status_with_grace, ORDERS, delay=10
    )
    assert (
        harness.send((1, "create", "", 0), (2, "create", "", 969))
        .table("outcomes")
        .isEmpty()
    )
    job = harness.send((1, "pay", "tx", 959), (2, "create", "", 970))
    assert values(job.table("outcomes"), "order_id", "status") == [(1, "paid_late")]
    assert harness.kept(spark, "outcomes", "order_id") == [2, 2]


def test_event_at_watermark_is_not_late(spark, tmp_path):
    harness = JobHarness(
        spark, tmp_path, ingest.deduplicate_behavior, BEHAVIOR, delay=0
    )
    harness.send(view(10, user=1))
    assert values(
        harness.send(view(10, user=1), view(10, user=2)).table("events"), "user_id"
    ) == [1, 2]


def test_reconciliation_waits_for_the_slower_feed(spark, tmp_path):
    harness = JobHarness(
        spark, tmp_path, payments.payment_reconciliation, ORDERS, RECEIPTS
    )
    harness.inboxes[1].send(("old", "card", 0), ("", "card", 1), (None, "card", 1))
    job = harness.send((1, "pay", "a", 100), (2, "pay", "b", 200), (3, "pay", "c", 900))
    assert job.table("unmatched_payments").isEmpty()
    assert values(job.table("receipt_quarantine"), "reason") == [
        "empty_tx_id",
        "missing_tx_id",
    ]

    harness.inboxes[1].send(("a", "card", 101), ("c", "card", 899))
    job = harness.run()
    tables = ("matched", "unmatched_payments", "unmatched_receipts")
    assert [values(job.table(name), "tx_id") for name in tables] == [
        ["a"],
        ["b"],
        ["old"],
    ]


def test_late_request_updates_emitted_ranking(spark, tmp_path):
    harness = JobHarness(
        spark, tmp_path, pages.hot_pages, ACCESS_LINES, size=10, slide=10, n=1
    )
    job = harness.send(
        make_access_log_row(1, "/b"), make_access_log_row(30, "/x.css"), ("garbage",)
    )
    assert values(job.table("rankings")) == [(10, 1, "/b", 1)]
    assert job.table("reports").isEmpty()
    assert values(job.table("quarantine"), "line") == ["garbage"]

    job = harness.send(
        make_access_log_row(2, "/c"),
        make_access_log_row(3, "/c"),
        make_access_log_row(71, "/x.css"),
        make_access_log_row(4, "/b"),
    )
    assert values(job.table("rankings")) == [(10, 1, "/c", 2)]
    assert values(job.table("too_late"), "url", "epoch_s") == [("/b", 4)]
    assert "No 1: URL = /c count = 2" in values(job.table("reports"), "value")


def test_bitmap_count_updates_incrementally_and_ignores_replayed_input(spark, tmp_path):
    harness = JobHarness(spark, tmp_path, traffic.bitmap_visitors, BEHAVIOR, bits=64)
    assert values(harness.send(view(5, user=13)).table("counts")) == [("uv", HOUR, 1)]
    harness.send(view(4, user=26), view(6, user=14))
    assert values(harness.send(view(5, user=13), view(6, user=14)).table("counts")) == [
        ("uv", HOUR, 2)
    ]
    assert spark.read.parquet(str(harness.output / "counts")).count() == 2


def test_live_leaderboard_drops_closed_windows(spark, tmp_path):
    harness = JobHarness(
        spark, tmp_path, trending.hot_items_live_board, BEHAVIOR, size=20, slide=10, n=1
    )
    assert values(harness.send(view(1, item=7)).table("board")) == [
        (10, 1, 7, 1, 1),
        (20, 1, 7, 1, 1),
    ]
    job = harness.send(view(12, item=8), view(2, item=7))
    assert values(job.table("board")) == [(20, 1, 7, 2, 12), (30, 1, 8, 1, 12)]


def test_changelog_retracts_only_current_rows(spark, tmp_path):
    harness = JobHarness(
        spark, tmp_path, trending.hot_items_sql, BEHAVIOR, size=60, slide=60, n=1
    )
    harness.send(view(1, item=7), view(2, item=8))
    job = harness.send(view(3, item=8))
    changes = values(job.table("changelog"), "batch_id", "is_add", "item_id", "cnt")
    assert [change[1:] for change in changes] == [
        (True, 7, 1),
        (False, 7, 1),
        (True, 8, 2),
    ]


def test_streaming_temp_views_can_be_read_to_end_of_input(spark, tmp_path, odd_dir):
    source = Source(BEHAVIOR.path(odd_dir))
    trending.hot_items_sql(
        spark,
        source,
        str(tmp_path / "out"),
        events_view="all_events",
        counts_view="all_counts",
    )
    for view_name, sql in {
        "all_events": "FROM behavior_events",
        "all_counts": trending_sql.ITEM_VIEW_COUNTS,
    }.items():
        writer = spark.sql(f"SELECT * FROM {view_name}").writeStream.trigger(
            availableNow=True
        )
        writer.start(
            str(tmp_path / view_name),
            checkpointLocation=str(tmp_path / f"{view_name}_progress"),
        ).awaitTermination()
        assert (
            assert_matches_sql(
                spark.read.parquet(str(tmp_path / view_name)), odd_dir, sql
            )
            > 0
        )


def test_reprocessing_corrected_day_clears_its_blacklist_entries(spark, tmp_path):
    def update_blacklist(run_name, *days):
        feed_dir = FeedDirectory(tmp_path / run_name, AD_CLICKS)
        feed_dir.send(*((day, 1, "north", "town", day * DAY) for day in days))
        return values(
            ads.store_blacklist(
                spark, feed_dir.source, str(tmp_path / "blacklist"), limit=1
            ),
            "user_id",
        )

    assert update_blacklist("first", 1, 1, 2, 2) == [1, 2]
    assert update_blacklist("corrected", 1) == [2]


def test_click_routing_picks_up_new_blacklist_days_without_dropping_clicks(
    spark, tmp_path
):
    def make_click(user, day):
        return user, 1, "north", "town", day * DAY

    blacklist_path = str(tmp_path / "blacklist")
    harness = JobHarness(
        spark, tmp_path, ads.blocked_user_clicks, AD_CLICKS, blacklist=blacklist_path
    )
    feed_dir = harness.inboxes[0]
    daily_batches = [
        [make_click(1, 0), make_click(1, 0), make_click(None, 0)],
        [make_click(1, 1), make_click(2, 1), make_click(2, 1)],
        [make_click(2, 2), make_click(3, 10**7), make_click(3, 10**12)],
    ]
    for batch in daily_batches:
        feed_dir.send(*batch)
        ads.store_blacklist(spark, feed_dir.source, blacklist_path, limit=1)
        job = harness.run()
    assert values(job.table("diverted"), "seq") == [4, 7]
    assert values(job.table("passed"), "seq") == [1, 2, 3, 5, 6, 8, 9]


def test_failure_between_sink_writes_causes_no_data_loss_or_duplicates(
    spark, tmp_path, odd_dir, monkeypatch
):
    harness = JobHarness(
        spark,
        tmp_path,
        orders.order_pay_timeouts,
        ORDERS,
        delay=odd_feeds.MAX_DELAY_SECONDS,
    )
    rows = odd_feeds.get_feed_rows(ORDERS)
    original_write = AppendTable.write

    def fail_on_timeouts_table(table, *args):
        if table.path.endswith("timeouts"):
            raise OSError("disk full")
        original_write(table, *args)

    for batch, mode in ((rows[:250], Mode.CATCH_UP), (rows[250:], Mode.FINISH)):
        harness.inboxes[0].deliver(batch)
        with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
            patch.setattr(AppendTable, "write", fail_on_timeouts_table)
            harness.run(mode)
        assert not spark.streams.active
        job = harness.run(mode)
    assert_matches_sql(
        job.table("paid").unionByName(job.table("timeouts")),
        odd_dir,
        orders_sql.PAY_TIMEOUTS,
    )


def test_rate_limited_run_consumes_all_input_before_finishing(spark, tmp_path):
    feed_dir = FeedDirectory(tmp_path, LOGINS)
    # Spread one synthetic user's failed logins over five files so that bursts span micro-batch boundaries.
    for start in range(0, 20, 4):
        feed_dir.send(*map(failure, range(start, start + 4)))
    source = Source(feed_dir.source.path, options={"maxFilesPerTrigger": "1"})
    job = logins.login_fail_bursts(spark, source, str(tmp_path / "out"), delay=0)
    assert (
        assert_matches_sql(job.table("warnings"), tmp_path, security_sql.FAIL_BURSTS)
        == 7
    )
    assert [batch["numInputRows"] for batch in job.progress][:5] == [4] * 5


def test_follow_mode_emits_results_while_running(spark, tmp_path):
    harness = JobHarness(spark, tmp_path, traffic.page_views, BEHAVIOR)
    harness.send(view(10))
    with session_settings(spark, {TRIGGER_INTERVAL: "100 milliseconds"}):
        job = harness.run(Mode.FOLLOW)
    try:
        harness.inboxes[0].send(view(20), view(2 * HOUR))
        deadline = time.monotonic() + 120
        while job.table("counts").isEmpty() and time.monotonic() < deadline:
            time.sleep(0.2)
        assert values(job.table("counts")) == [("pv", HOUR, 2)]
    finally:
        job.stop()
    assert not spark.streams.active


def test_incremental_merge_is_order_independent_idempotent_and_retryable(
    spark, tmp_path, odd_dir, monkeypatch
):
    rows = odd_feeds.get_feed_rows(BEHAVIOR)
    table_path = tmp_path / "table"
    feed_dir = FeedDirectory(tmp_path, BEHAVIOR)
    for start in range(0, len(rows), 300):
        feed_dir.deliver(rows[start : start + 300])
    load_paths = sorted(feed_dir.folder.iterdir())

    def merge_load(load_no):
        return summaries.merge_traffic_load(
            spark, Source(str(load_paths[load_no])), str(table_path), load_no
        )

    merge_load(0)
    initial_files = set(table_path.glob("hours/*/*.parquet"))
    merge_load(2)
    assert initial_files <= set(table_path.glob("hours/*/*.parquet"))

    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr(
            storage, "replace_partitions", Mock(side_effect=OSError("disk full"))
        )
        merge_load(1)
    orphaned_staging_dir = table_path / "visits" / "_draft-interrupted"
    orphaned_staging_dir.mkdir()
    (orphaned_staging_dir / "part-0.parquet").write_text(
        "made-up remains of an interrupted write"
    )
    merge_load(1)
    assert_matches_sql(merge_load(0), odd_dir, traffic_sql.VIEWS_AND_VISITORS)


def test_backfill_overwrites_only_selected_days(spark, tmp_path):
    def run_backfill(run_name, rows, day=None):
        feed_dir = FeedDirectory(tmp_path / run_name, BEHAVIOR)
        feed_dir.send(*rows)
        history = trending.hot_items_backfill(
            spark,
            feed_dir.source,
            str(tmp_path / "history"),
            first_day=day,
            last_day=day,
            size=600,
            n=1,
        )
        return [
            (local_day.day, window_end - midnight, item)
            for local_day, window_end, _, item, _ in values(history)
        ]

    midnight = 16 * HOUR
    times = (midnight - 1, midnight + DAY + 1)
    third_day_rows = [(3, DAY + 300, 7), (3, DAY + 600, 7)]
    assert run_backfill("all", [view(time, item=7) for time in times]) == [
        (1, 0, 7),
        (2, 300, 7),
        *third_day_rows,
    ]
    corrected = run_backfill(
        "second", [view(time, item=8) for time in times], date(1970, 1, 2)
    )
    assert corrected == [(1, 0, 7), (2, 300, 8), *third_day_rows]
    assert run_backfill("emptied", [view(0)], date(1970, 1, 3)) == [
        (1, 0, 7),
        (2, 300, 8),
    ]


def test_restart_rejects_changed_window_settings(spark, tmp_path):
    harness = JobHarness(spark, tmp_path, traffic.sliding_visitors, BEHAVIOR)
    harness.send(view(10))
    with pytest.raises(ValueError, match="need a new output folder"):
        traffic.sliding_visitors(
            spark, harness.inboxes[0].source, str(harness.output), slide=60
        )


@pytest.mark.parametrize(
    ("job", "feed", "table", "sql"),
    [
        (ingest.deduplicate_behavior, BEHAVIOR, "events", ingest_sql.DISTINCT_BEHAVIOR),
        (orders.order_status, ORDERS, "outcomes", orders_sql.ORDER_STATUS),
    ],
    ids=["deduplication", "order status"],
)
def test_failure_after_write_keeps_state_and_output_consistent(
    spark, tmp_path, odd_dir, monkeypatch, job, feed, table, sql
):
    harness = JobHarness(spark, tmp_path, job, feed)
    rows = odd_feeds.get_feed_rows(feed)
    original_write = AppendTable.write

    def write_and_fail(*args):
        original_write(*args)
        raise OSError("connection lost")

    harness.inboxes[0].deliver(rows[: len(rows) // 2])
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="connection lost"
    ):
        patch.setattr(AppendTable, "write", write_and_fail)
        harness.run()
    harness.inboxes[0].deliver(rows[len(rows) // 2 :])
    assert_matches_sql(harness.run(Mode.FINISH).table(table), odd_dir, sql)


def test_state_can_be_restored_from_a_full_snapshot(spark, tmp_path):
    harness = JobHarness(spark, tmp_path, traffic.page_views, BEHAVIOR)
    with session_settings(
        spark,
        {
            "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "false"
        },
    ):
        harness.send(view(10))
        assert values(harness.send(view(20), mode=Mode.FINISH).table("counts")) == [
            ("pv", HOUR, 2)
        ]
