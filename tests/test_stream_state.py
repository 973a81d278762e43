"""What the jobs keep in Spark's state, when it goes, and what reaches their sinks. All events are made up."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shoplens.analytics.trending import (
    HOT_ITEMS_SQL,
    hot_items_in_sql,
    rank_hot_items_in_sql,
)
from shoplens.functions.times import DAY, HOUR
from shoplens.jobs import (
    ads,
    logins,
    marketing,
    orders,
    pages,
    payments,
    traffic,
    trending,
)
from shoplens.plans import security_sql, traffic_sql, trending_sql
from shoplens.session import session_settings
from shoplens.sources.feeds import (
    ACCESS_LINES,
    AD_CLICKS,
    BEHAVIOR,
    BEHAVIOR_TOPIC,
    FEED_LINES,
    LOGIN_HISTORY,
    LOGINS,
    MARKETING,
    ORDERS,
    RECEIPTS,
)
from shoplens.sources.streams import Source
from shoplens.stateful.keyed import unpack_state
from shoplens.streaming.job import STATE_BUCKETS, TRIGGER_INTERVAL, MicroBatch, Mode
from tests import odd_feeds
from tests.support import assert_matches_sql, get_physical_plan, values
from tests.test_jobs import JobHarness, failure, make_access_log_row, view
from tests.test_stream_costs import make_rate_limited_source


@pytest.fixture
def sink_rows(monkeypatch):
    """The rows with which each micro-batch reaches a job's sink."""
    cache, seen = MicroBatch.cache, []

    def recording(batch, rows):
        is_input = not batch.cached
        cache(batch, rows)
        seen.extend(rows.collect() if is_input else [])
        return rows

    monkeypatch.setattr(MicroBatch, "cache", recording)
    return seen


def get_streaming_plan(spark, deployment):
    settings = {
        TRIGGER_INTERVAL: "100 milliseconds",
        "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    }
    with session_settings(
        spark, settings | {"spark.sql.maxMetadataStringLength": "1000"}
    ):
        job = deployment.run(Mode.FOLLOW)
    try:
        (query,) = spark.streams.active
        query.processAllAvailable()
        return query._jsq.explainInternal(False)
    finally:
        job.stop()


def test_one_statement_counts_and_ranks_without_expanding_raw_events(spark, odd_dir):
    events = BEHAVIOR.read(spark, odd_dir)
    _, below_expansion = get_physical_plan(hot_items_in_sql(events)).split(
        "Generate explode"
    )
    assert (
        "partial_count" in below_expansion and "EqualTo(behavior,pv)" in below_expansion
    )
    assert (
        assert_matches_sql(
            rank_hot_items_in_sql(events), odd_dir, trending_sql.HOT_ITEMS
        )
        > 0
    )


CUSTOM_WINDOWS_SQL = """
    SELECT window.end AS window_end, item_id, count(*) AS cnt
    FROM behavior
    WHERE behavior = 'pv' AND item_id IS NOT NULL
    GROUP BY window(timestamp_seconds(epoch_s), '1 hour', '5 minutes'), item_id
"""


@pytest.mark.parametrize(
    ("statement", "expected"),
    [
        (HOT_ITEMS_SQL.replace(":n", "5"), trending_sql.HOT_ITEMS),
        (CUSTOM_WINDOWS_SQL, trending_sql.ITEM_VIEW_COUNTS),
    ],
    ids=["integer slides", "timestamp windows"],
)
def test_a_statement_on_raw_events_gives_its_result_on_the_whole_input(
    side_by_side, tmp_path, statement, expected
):
    def check(spark, statement, expected):
        folder = tmp_path / str(len(statement))
        source = make_rate_limited_source(folder, BEHAVIOR, 4)
        job = trending.raw_event_sql(
            spark,
            source,
            str(folder / "out"),
            statement,
            delay=odd_feeds.MAX_DELAY_SECONDS,
        )
        assert len(list(folder.glob("out/results/batch_id=*"))) > 3
        results = job.table("results").withColumn(
            "window_end", F.col("window_end").cast("long")
        )
        return assert_matches_sql(results, folder, expected)

    assert side_by_side(check) > 0


def test_payments_meet_receipts_in_a_stream_join_whose_state_drains(spark, tmp_path):
    def waiting():
        return [
            set(values(pairing.state(spark, "pairs", joinSide=side), "value.tx_id"))
            for side in ("left", "right")
        ]

    pairing = JobHarness(
        spark, tmp_path, payments.payment_receipt_join, ORDERS, RECEIPTS
    )
    pairing.inboxes[0].send((1, "pay", "old", 10))
    pairing.inboxes[1].send(("old", "card", 6))
    assert "StreamingSymmetricHashJoin" in get_streaming_plan(spark, pairing)
    assert waiting() == [{"old"}, {"old"}]

    pairing.inboxes[1].send(
        *(("old", "card", time) for time in (7, 15, 16)), ("new", "card", 100)
    )
    assert values(pairing.send((2, "pay", "new", 200)).table("pairs"), "receipt_s") == [
        7,
        15,
    ]
    assert waiting() == [{"new"}, {"new"}]
    pairing.run(Mode.FINISH)
    assert waiting() == [set(), set()]


@pytest.mark.parametrize(("before", "after"), [(0, 0), (0, 6), (11, 0), (1, 14)])
def test_the_stream_join_finds_each_pair_once_for_any_bounds(
    side_by_side, tmp_path, before, after
):
    def lags(spark, before, after):
        folder = tmp_path / f"{before}-{after}"
        pairing = JobHarness(
            spark,
            folder,
            payments.payment_receipt_join,
            ORDERS,
            RECEIPTS,
            before=before,
            after=after,
        )
        pairing.inboxes[1].send(*(("tx", "card", time) for time in range(-20, 20)))
        return values(pairing.send((1, "pay", "tx", 0)).table("pairs"), "receipt_s")

    assert side_by_side(lags) == list(range(-before, after + 1))


def test_a_timer_reports_a_silent_order_and_removes_its_state(spark, tmp_path):
    timeouts = JobHarness(spark, tmp_path, orders.order_pay_timeouts, ORDERS)
    assert timeouts.send((1, "create", "", HOUR)).table("timeouts").isEmpty()
    assert timeouts.kept(spark, "outcomes", "order_id") == [1]
    job = timeouts.send((2, "create", "", DAY + HOUR))
    assert values(job.table("timeouts"), "order_id") == [1]
    assert job.progress[-1]["numInputRows"] == 0
    assert (
        timeouts.output / f"timeouts/batch_id={job.progress[-1]['batchId']}"
    ).exists()
    assert timeouts.kept(spark, "outcomes", "order_id") == [2]


def test_a_user_with_a_third_of_all_logins_spreads_over_tasks_and_is_warned_once(
    spark, tmp_path
):
    runs = JobHarness(
        spark, tmp_path, logins.login_fail_runs, LOGINS, slice_seconds=50, delay=DAY
    )
    runs.send(
        *(
            failure(time, user)
            for time in range(3000)
            for user in (0, 1 + time, 5000 + time)
        )
    )
    hot_rows = Counter()
    for partition, kept in values(
        runs.state(spark, "warnings"), "partition_id", "value.groupState.kept"
    ):
        hot_rows[partition] += unpack_state(kept)["user_id"].to_pylist().count(0)
    assert max(hot_rows.values()) < hot_rows.total() / 3
    assert (
        assert_matches_sql(
            runs.run(Mode.FINISH).table("warnings"), tmp_path, security_sql.FAIL_TRIPLES
        )
        == 2998
    )
    assert runs.state(spark, "warnings").isEmpty()


def test_720_overlapping_windows_keep_one_count_per_pane_in_several_buckets(
    spark, tmp_path
):
    totals = JobHarness(spark, tmp_path, marketing.marketing_totals, MARKETING)
    for hour in range(2):
        job = totals.send(
            *(
                (1, "CLICK", "store", hour * 3_600_000 + 500 * tick)
                for tick in range(7200)
            )
        )
        assert totals.kept(spark, "counts", "cnt") == [10] * 720
    assert totals.state(spark, "counts").count() == job.buckets > 1
    assert values(job.table("counts"), "cnt") == [*range(10, 7200, 10), *[7200] * 720]


def test_repeated_transactions_match_one_to_one_and_leave_on_the_watermark(
    spark, tmp_path
):
    def advance(time, pays=(), receipts=()):
        matching.inboxes[1].send(
            *(("tx", "card", at) for at in receipts), ("clock", "card", time)
        )
        return matching.send(
            *((None, "pay", "tx", at) for at in pays), (2**63 - 1, "pay", "clock", time)
        )

    matching = JobHarness(
        spark, tmp_path, payments.payment_reconciliation, ORDERS, RECEIPTS
    )
    job = advance(5, pays=[0, 1, 3], receipts=[2])
    assert values(job.table("unmatched_payments"), "pay_s") == [0]
    assert matching.kept(spark, "reconciliation", "tx_id").count(b"tx") == 1
    job = advance(12, receipts=[8, 9])
    pairs = values(job.table("matched"), "pay_s", "receipt_s", "order_id")
    assert pairs == [(1, 2, None), (3, 8, None), (5, 5, 2**63 - 1)]
    assert job.table("unmatched_receipts").isEmpty()
    assert values(advance(13).table("unmatched_receipts"), "receipt_s") == [9]
    assert b"tx" not in matching.kept(spark, "reconciliation", "tx_id")


def test_only_final_rankings_reach_the_sink(spark, tmp_path, sink_rows):
    ranking = JobHarness(spark, tmp_path, trending.hot_items_from_files, FEED_LINES)
    ranking.send(
        *(
            ("behavior", "a.csv", f"1,{item % 997},1,pv,{item % 900}")
            for item in range(5000)
        )
    )
    assert sorted(row.window_end for row in sink_rows) == [300] * 5 + [600] * 5
    rankings = ranking.run(Mode.FINISH).table("rankings")
    assert assert_matches_sql(
        rankings, tmp_path, trending_sql.HOT_ITEMS_FROM_FILES
    ) == len(sink_rows)


def test_only_final_visitor_counts_reach_the_sink_and_the_scan_is_pruned(
    spark, tmp_path, sink_rows
):
    visitors = JobHarness(spark, tmp_path, traffic.unique_visitors, BEHAVIOR)
    visitors.inboxes[0].send(*(view(time, user=time // 2) for time in range(2 * HOUR)))
    plan = get_streaming_plan(spark, visitors)
    assert plan.count("StateStoreSave") == 2
    assert re.search(
        r"EqualTo\(behavior,pv\).*ReadSchema: struct<user_id:bigint,behavior:string,epoch_s:bigint>",
        plan,
    )
    assert values(visitors.run(Mode.FINISH).table("counts"), "cnt") == [1800, 1800]
    assert len(sink_rows) == 2


def test_a_redelivered_message_counts_once_and_is_quarantined_once(spark, tmp_path):
    ranking = JobHarness(
        spark,
        tmp_path,
        trending.hot_items_from_topic,
        BEHAVIOR_TOPIC,
        size=60,
        slide=60,
    )
    now = odd_feeds.get_feed_rows(BEHAVIOR_TOPIC)[0][2]
    for mode in (Mode.CATCH_UP, Mode.FINISH):
        ranking.inboxes[0].deliver(
            [(1, 0, now, "1,7,1,pv,5"), (2, 0, now, "1,7,1,pv,5"), (3, 0, now, None)]
            * 2
        )
        job = ranking.run(mode)
    assert values(job.table("rankings")) == [(60, 1, 7, 2)]
    assert values(job.table("quarantine"), "topic_partition", "msg_offset") == [(0, 3)]


def test_one_late_request_re_ranks_only_its_own_windows(spark, tmp_path, sink_rows):
    ranking = JobHarness(
        spark, tmp_path, pages.hot_pages, ACCESS_LINES, size=10, slide=5, n=1
    )
    ranking.send(
        *(
            make_access_log_row(second, url)
            for second in range(50)
            for url in ("/a", "/b")
        )
    )
    published = set(ranking.output.glob("rankings/*/part*"))
    sink_rows.clear()
    ranking.send(make_access_log_row(21, "/b"))
    changed = [row for row in sink_rows if "first_end" in row]
    assert {
        (row.url, end) for row in changed for end in (row.first_end, row.last_end)
    } == {("/b", 25), ("/b", 30)}
    revised = map(str, set(ranking.output.glob("rankings/*/part*")) - published)
    assert values(spark.read.parquet(*revised)) == [
        (25, 1, "/b", 11),
        (30, 1, "/b", 11),
    ]


def test_the_bitmap_has_one_state_row_per_bucket_until_its_window_closes(
    spark, tmp_path
):
    visitors = JobHarness(spark, tmp_path, traffic.bitmap_visitors, BEHAVIOR)
    job = visitors.send(*(view(10, user=7919 * user) for user in range(20_000)))
    assert visitors.state(spark, "counts").count() <= job.buckets
    job = visitors.send(
        *(view(20, user=7919 * user) for user in range(15_000, 25_000)), view(HOUR)
    )
    assert visitors.state(spark, "counts").count() == 1
    assert values(job.table("open_counts")) == [(2 * HOUR, 1)]
    assert_matches_sql(job.table("counts"), tmp_path, traffic_sql.BITMAP_VISITORS)


def test_a_flood_of_clicks_leaves_one_row_of_state_until_its_day_is_over(
    spark, tmp_path
):
    capping = JobHarness(spark, tmp_path, ads.capped_ad_clicks, AD_CLICKS)
    capping.send(*((1, 1, "north", None, time // 100) for time in range(30_000)))
    assert values(capping.state(spark, "arrivals"), "key.user_id") == [1]
    assert capping.state(spark, "passed").isEmpty()
    job = capping.send((2, 1, None, "town", DAY), (1, 1, "north", None, 300))
    assert values(job.table("passed"), "seq") == list(range(1, 101))
    assert (
        values(capping.state(spark, "arrivals"), "key.user_id")
        == capping.kept(spark, "passed", "user_id")
        == [2]
    )


@pytest.mark.parametrize("start", [ads.click_blacklist, ads.ad_clicks_by_province])
def test_clicks_are_numbered_in_order_while_some_wait_and_some_have_passed(
    side_by_side, tmp_path, start
):
    def warned(spark, start):
        watching = JobHarness(
            spark, tmp_path / start.__name__, start, AD_CLICKS, limit=3, delay=10
        )
        watching.send(
            *((1, 1, "", "", at) for at in (0, 1, 20, 21, 22)),
            (2, 1, "", "", 2),
            (2, 1, "", "", 3),
        )
        job = watching.send(
            *((user, 1, "", "", at) for user, at in ((1, 15), (2, 31), (2, 30))),
            mode=Mode.FINISH,
        )
        return values(job.table("blacklist"), "user_id", "epoch_s")

    assert side_by_side(warned) == [(1, 20), (2, 31)]


def test_a_resumed_job_keeps_the_buckets_that_it_began_with(spark, tmp_path):
    pairs = JobHarness(spark, tmp_path, logins.login_fail_pairs, LOGINS)
    with session_settings(spark, {STATE_BUCKETS: "3"}):
        pairs.send(*(failure(10, user) for user in range(50)))
    job = pairs.send(*(failure(11, user) for user in range(50)), mode=Mode.FINISH)
    assert (job.buckets, job.table("warnings").count()) == (3, 50)


def test_addresses_are_learned_from_history_and_across_restarts(spark, tmp_path):
    def sign_in(user, ip, time):
        return user, ip, "success", time

    watching = JobHarness(
        spark, tmp_path, logins.new_address_logins, LOGIN_HISTORY, LOGINS
    )
    history, news = watching.inboxes
    history.send(sign_in(1, "home", 10**9), (1, "cafe", "fail", 0), sign_in(1, "", 0))
    news.send(
        sign_in(1, "home", 1),
        sign_in(1, "cafe", 2),
        sign_in(2, "first", 3),
        sign_in(2, "second", 50),
    )
    assert values(watching.run().table("warnings"), "user_id", "ip", "known_ips") == [
        (1, "cafe", 1)
    ]
    news.send(
        sign_in(1, "cafe", 60),
        sign_in(2, "overtaken", 49),
        sign_in(1, "abroad", 61),
        sign_in(1, "abroad", 61),
    )
    warnings = watching.run(Mode.FINISH).table("warnings")
    assert values(warnings, "ip", "known_ips") == [
        ("abroad", 2),
        ("cafe", 1),
        ("overtaken", 1),
        ("second", 2),
    ]
    assert_matches_sql(warnings, tmp_path, security_sql.NEW_IP_ADDRESSES)


def test_text_that_is_not_utf8_passes_through_the_state_unchanged(spark, tmp_path):
    # The province is deliberately corrupted.
    click = spark.sql("SELECT 1L, 1L, 1L, string(X'6EFF'), 'town', 5L").toDF(
        *AD_CLICKS.columns
    )
    click.write.parquet(f"{tmp_path}/clicks")
    job = ads.capped_ad_clicks(spark, Source(f"{tmp_path}/clicks"), f"{tmp_path}/out")
    assert values(job.table("passed"), F.hex("province")) == ["6EFF"]
