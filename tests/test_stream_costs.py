"""How often jobs read their sources, how much state they write, and how hot keys are spread."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shoplens.analytics.payments import match_payments
from shoplens.jobs import (
    ads,
    ingest,
    logins,
    orders,
    pages,
    payments,
    traffic,
    trending,
)
from shoplens.plans import ingest as ingest_plans
from shoplens.plans import orders as order_plans
from shoplens.plans import orders_sql
from shoplens.sources.feeds import (
    ACCESS_LINES,
    AD_CLICKS,
    BEHAVIOR,
    BEHAVIOR_TOPIC,
    LOGINS,
    ORDERS,
    RECEIPTS,
)
from shoplens.sources.streams import Source
from shoplens.streaming.job import MicroBatch
from shoplens.streaming.tables import UpsertTable
from tests import odd_feeds
from tests.support import FeedDirectory, assert_matches_sql, make_df, values
from tests.test_jobs import JobHarness, failure, make_access_log_row, view

NUM_KEYS = 20_000


def make_rate_limited_source(folder, feed, files):
    inbox = FeedDirectory(folder, feed)
    rows = odd_feeds.get_feed_rows(feed)
    for part in range(files):
        inbox.deliver(rows[part * len(rows) // files : (part + 1) * len(rows) // files])
    return Source(inbox.source.path, options={"maxFilesPerTrigger": "1"})


@pytest.mark.parametrize(
    ("start", "feed", "reads"),
    [
        (logins.login_fail_pairs, LOGINS, 1),
        (orders.order_pay_timeouts, ORDERS, 1),
        (trending.hot_items_sql, BEHAVIOR, 1),
        (traffic.page_views, BEHAVIOR, 1),
        (traffic.bitmap_visitors, BEHAVIOR, 1),
        (ads.ad_clicks_by_province, AD_CLICKS, 2),
        (traffic.unique_visitors, BEHAVIOR, 2),
    ],
)
def test_a_source_is_read_once_and_once_more_for_a_streaming_aggregate(
    side_by_side, tmp_path, start, feed, reads
):
    def rows_read(spark, start, feed, reads):
        folder = tmp_path / start.__name__
        job = start(
            spark,
            make_rate_limited_source(folder, feed, 2),
            str(folder / "out"),
            delay=60,
        )
        return sum(batch["numInputRows"] for batch in job.progress)

    assert (
        0 < side_by_side(rows_read) <= reads * (len(odd_feeds.get_feed_rows(feed)) + 1)
    )


@pytest.mark.parametrize(
    ("start", "feed", "event"),
    [
        (
            ads.capped_ad_clicks,
            AD_CLICKS,
            lambda key, time: (key, 1, "north", "town", time),
        ),
        (traffic.bitmap_visitors, BEHAVIOR, lambda key, time: view(time, user=key)),
        (traffic.sliding_visitors, BEHAVIOR, lambda key, time: view(time, user=key)),
        (logins.ip_spraying_alerts, LOGINS, lambda key, time: failure(time, user=key)),
        (orders.order_status, ORDERS, lambda key, time: (key, "create", "", time)),
        (
            pages.hot_pages,
            ACCESS_LINES,
            lambda key, time: make_access_log_row(time, f"/{key}"),
        ),
    ],
)
def test_one_more_event_writes_only_a_few_rows_of_state(
    side_by_side, tmp_path, start, feed, event
):
    def rows_written(spark, start, feed, event):
        deployment = JobHarness(spark, tmp_path / start.__name__, start, feed)
        deployment.send(*(event(key, 10) for key in range(NUM_KEYS)))
        earlier_files = set(deployment.output.glob("_checkpoints/**/*.parquet"))
        job = deployment.send(event(0, 11))
        new_files = (
            set(deployment.output.glob("_checkpoints/**/*.parquet")) - earlier_files
        )
        updates = sum(
            state["numRowsUpdated"]
            for batch in job.progress
            for state in batch["stateOperators"]
        )
        return updates + sum(pq.read_metadata(file).num_rows for file in new_files)

    assert side_by_side(rows_written) <= 5


def test_a_run_in_one_batch_caches_only_totals_and_rejects(
    spark, tmp_path, monkeypatch
):
    def counting_cache(batch, rows):
        sizes.append(cache(batch, rows).count())
        return rows

    cache, sizes = MicroBatch.cache, []
    monkeypatch.setattr(MicroBatch, "cache", counting_cache)
    views = JobHarness(spark, tmp_path, traffic.page_views, BEHAVIOR)
    job = views.send(*map(view, range(1000)), view(None), mode="finish")
    assert values(job.table("counts"), "cnt") == [1000]
    assert values(job.table("quarantine"), "reason") == ["missing_epoch_s"]
    assert sum(sizes) <= 3
    with pytest.raises(ValueError, match="has finished"):
        views.send(view(5), mode="finish")


def test_topic_state_holds_no_payload_and_an_old_unseen_message_lands(spark, tmp_path):
    landing = JobHarness(spark, tmp_path, ingest.land_topic, BEHAVIOR_TOPIC)
    now = odd_feeds.get_feed_rows(BEHAVIOR_TOPIC)[0][2]
    for deliveries in (
        [(1, 0, now, "new")],
        [(1, 0, now, "new"), (1, 1, now.replace(year=now.year - 4), "lagging")],
    ):
        landing.inboxes[0].deliver(deliveries)
        job = landing.run()
    assert values(job.table("messages"), "payload") == ["lagging", "new"]
    stored = b"".join(
        file.read_bytes()
        for file in landing.output.glob("_checkpoints/land/state/**/schema")
    )
    assert b"msg_offset" in stored and b"payload" not in stored


def test_a_paced_finish_equals_an_unpaced_one_and_keeps_no_tables_of_its_own(
    spark, tmp_path
):
    job = orders.order_pay_timeouts(
        spark, make_rate_limited_source(tmp_path, ORDERS, 5), str(tmp_path / "out")
    )
    assert_matches_sql(
        job.table("paid").unionByName(job.table("timeouts")),
        tmp_path,
        orders_sql.PAY_TIMEOUTS,
    )
    assert not list(tmp_path.glob("out/_checkpoints/**/*.parquet"))


def test_an_upsert_table_shows_the_newest_rows_and_can_be_replayed(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["key"])
    for batch_id in range(21):
        for _ in range(2):
            table.write(
                batch_id,
                make_df(spark, [(min(batch_id, 3), batch_id)], key="int", value="int"),
            )
    assert values(UpsertTable(spark, str(tmp_path), ["key"]).read()) == [
        (0, 0),
        (1, 1),
        (2, 2),
        (3, 20),
    ]
    assert table.history().count() == 21


def test_a_hot_transaction_without_pairs_costs_no_comparisons(spark, tmp_path):
    pairing = JobHarness(
        spark, tmp_path, payments.payment_receipt_join, ORDERS, RECEIPTS
    )
    pairing.inboxes[1].send(*[("hot", "card", 7)] * 50_000)
    assert (
        pairing.send(*[(1, "pay", "hot", 0)] * 50_000, mode="finish")
        .table("pairs")
        .isEmpty()
    )


@pytest.mark.parametrize(("n_pays", "n_receipts"), [(6000, 3), (3, 6000)])
def test_the_pairs_of_a_hot_transaction_are_spread_over_tasks(
    spark, n_pays, n_receipts
):
    def side(count, extra):
        return spark.range(0, count, 1, 1).selectExpr(
            "id AS seq", "'hot' AS tx_id", "0L AS epoch_s", f"id AS {extra}"
        )

    pairs = match_payments(side(n_pays, "order_id"), side(n_receipts, "channel"))
    assert len(set(values(pairs, "pay_seq", "receipt_seq"))) == pairs.count() == 18_000
    assert (
        max(values(pairs.groupBy(F.spark_partition_id()).count(), "count"))
        <= 18_000 / 2
    )


@pytest.mark.parametrize(
    ("query", "tables"),
    [(order_plans.unmatched_receipts, 2), (ingest_plans.feed_health, 7)],
)
def test_ordered_analyses_scan_each_feed_once_in_their_final_plan(
    spark, odd_dir, split_hot_keys, query, tables
):
    plan = query(spark, odd_dir)._jdf.queryExecution().sparkPlan().collectLeaves()
    locations = [
        plan.apply(leaf).metadata().apply("Location") for leaf in range(plan.size())
    ]
    assert sum(odd_dir in location for location in locations) == tables
