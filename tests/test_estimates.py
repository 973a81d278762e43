"""Test that approximate results stay within their documented error bounds."""

from datetime import timedelta
from itertools import combinations

import pytest

from shoplens.analytics.audience import VisitorBloomFilter
from shoplens.analytics.pages import find_heavy_hitter_pages
from shoplens.analytics.traffic import count_page_views_by_shard, merge_partial_counts
from shoplens.jobs import summaries
from shoplens.plans import orders, orders_sql, pages, pages_sql, traffic, traffic_sql
from shoplens.sources.feeds import BEHAVIOR
from shoplens.sources.streams import Source
from tests.brute_force import group_by_key
from tests.support import FeedDirectory, fetch_sql_rows, values, read_page_views


@pytest.fixture(params=["small_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_partial_counts_sum_to_total_and_are_balanced(spark, data_dir):
    totals_df = traffic.page_views_from_partials(spark, data_dir)
    assert values(totals_df.drop("largest_partial")) == sorted(
        fetch_sql_rows(data_dir, traffic_sql.PAGE_VIEWS)
    )
    for cnt, largest_partial in values(totals_df, "cnt", "largest_partial"):
        assert cnt / 10 <= largest_partial <= (cnt / 5 if cnt >= 200 else cnt)


def test_no_shard_exceeds_one_sixth_of_high_volume_window(spark):
    views_df = spark.range(200_000).selectExpr(
        "3 * id AS seq", "'pv' AS behavior", "id DIV 1000 * 3600 AS epoch_s"
    )
    totals = values(
        merge_partial_counts(count_page_views_by_shard(views_df)),
        "cnt",
        "largest_partial",
    )
    assert len(totals) == 200 and all(
        cnt == 1000 and largest_partial <= cnt / 6 for cnt, largest_partial in totals
    )


def test_approx_visitor_rollup_is_within_tolerance(spark, data_dir):
    exact = {
        row[:2]: row[2:4]
        for row in fetch_sql_rows(data_dir, traffic_sql.TRAFFIC_ROLLUP)
        if row[3]
    }
    estimated = {
        row[:2]: row[2:]
        for row in values(traffic.approx_visitor_rollup(spark, data_dir))
    }
    assert estimated.keys() == exact.keys()
    for period, (_, visitors) in exact.items():
        assert estimated[period][1] == pytest.approx(visitors, rel=0.05, abs=2)
    assert estimated["all", None][0] == len(
        read_page_views(data_dir, "user_id", "epoch_s")
    )


def test_new_visitors_are_never_overcounted(spark, data_dir):
    cohorts = fetch_sql_rows(data_dir, traffic_sql.VISITOR_RETENTION)
    cohorts_by_day = group_by_key(
        (cohort + timedelta(days), (days, visitors))
        for cohort, days, visitors, *_ in cohorts
    )
    counts = values(traffic.approx_new_visitors(spark, data_dir))
    assert [day for day, *_ in counts] == sorted(cohorts_by_day)
    for day, visitors, new_visitors in counts:
        visitors_by_cohort_age = dict(cohorts_by_day[day])
        exact_new_visitors = visitors_by_cohort_age.get(0, 0)
        assert visitors == sum(visitors_by_cohort_age.values())
        assert (
            exact_new_visitors - max(3, 0.02 * exact_new_visitors)
            <= new_visitors
            <= exact_new_visitors
        )


def test_visitor_bloom_filter_scales_and_stays_compact(spark, tmp_path):
    bloom_filter = VisitorBloomFilter(spark, str(tmp_path))
    user_counts = [100, 3_000, 60_000, 120_000]
    for day_offset, num_users in enumerate(user_counts):
        bloom_filter.add_day(8 + day_offset, spark.range(num_users).toDF("user_id"))
    for (_, visitors, new_visitors), returning_visitors in zip(
        values(bloom_filter.daily_counts()), [0, *user_counts]
    ):
        assert (
            0.995 * (visitors - returning_visitors)
            <= new_visitors
            <= visitors - returning_visitors
        )
    assert (
        sum(file.stat().st_size for file in (tmp_path / "shards" / "11").iterdir())
        < 4 * user_counts[-1]
    )
    with pytest.raises(ValueError, match="already reaches to day 11"):
        bloom_filter.add_day(7, spark.range(1).toDF("user_id"))


def test_summaries_accumulate_across_incremental_loads(spark, tmp_path):
    feed_dir = FeedDirectory(tmp_path, BEHAVIOR)
    for day, users in enumerate([(1, 2), (2, 3, 4)]):
        feed_dir.send(*((user, 1, 1, "pv", day * 86_400) for user in users))
    first_source, second_source = (
        Source(str(file)) for file in sorted(feed_dir.folder.iterdir())
    )
    for load_id, source in [(0, first_source), (1, second_source), (1, second_source)]:
        rollup_df = summaries.sketch_visitors(
            spark, source, str(tmp_path / "sketches"), load_id
        )
        new_visitors_df = summaries.count_new_visitors(
            spark, source, str(tmp_path / "memory")
        )
    assert values(rollup_df.where("grain = 'all'"), "views", "visitors") == [(5, 4)]
    assert values(new_visitors_df, "visitors", "new_visitors") == [(2, 2), (3, 2)]


def test_rejects_day_split_across_loads_and_counts_far_future_day(spark, tmp_path):
    def run_load(name, *visits):
        feed_dir = FeedDirectory(tmp_path / name, BEHAVIOR)
        feed_dir.send(*((user, 1, 1, "pv", time) for user, time in visits))
        counts_df = summaries.count_new_visitors(
            spark, feed_dir.source, str(tmp_path / "memory")
        )
        return values(
            counts_df.selectExpr("unix_date(local_day)", "visitors", "new_visitors")
        )

    assert run_load("morning", (1, 0)) == [(0, 1, 1)]
    with pytest.raises(ValueError, match="with other visitors"):
        run_load("evening and next day", (2, 10), (2, 86_400))
    assert run_load("milliseconds", (1, 86_400 * 20_000_000)) == [
        (0, 1, 1),
        (20_000_000, 1, 0),
    ]


def test_audience_overlap_is_within_tolerance(spark, data_dir):
    viewers = group_by_key(
        (view.category_id, view.user_id)
        for view in read_page_views(data_dir, "user_id", "category_id")
    )
    audiences = {category: set(users) for category, users in viewers.items()}
    overlaps = values(traffic.approx_audience_overlap(spark, data_dir))
    assert [row[:2] for row in overlaps] == list(combinations(sorted(audiences), 2))
    for left, right, est_union, est_intersection in overlaps:
        exact_union = len(audiences[left] | audiences[right])
        assert 0 <= est_intersection <= est_union
        assert (est_union, est_intersection) == pytest.approx(
            (exact_union, len(audiences[left] & audiences[right])),
            abs=max(2, exact_union / 20),
        )


def test_heavy_hitter_counts_are_within_tolerance(spark, data_dir):
    exact = {
        (end, url): cnt
        for end, url, cnt in fetch_sql_rows(data_dir, pages_sql.HOURLY_URL_COUNTS)
    }
    totals = {
        end: sum(counts)
        for end, counts in group_by_key(
            (end, cnt) for (end, _), cnt in exact.items()
        ).items()
    }
    heavy_hitters = values(pages.approx_heavy_pages(spark, data_dir))
    assert {key for key, cnt in exact.items() if cnt >= totals[key[0]] / 100} <= {
        row[:2] for row in heavy_hitters
    }
    for end, url, est_cnt, total in heavy_hitters:
        assert total == totals[end]
        assert abs(est_cnt - exact[end, url]) <= total / 200 <= exact[end, url]


def test_finds_heavy_hitters_when_url_cardinality_exceeds_sketch_size(spark):
    # Per 1,000 requests, five pages get ten each, five get four each, and the remaining URLs are unique.
    url_expr = "CASE WHEN id % 1000 < 50 THEN id % 5 WHEN id % 1000 < 70 THEN 5 + id % 5 ELSE id END"
    requests_df = spark.range(200_000).selectExpr(
        "0L AS epoch_ms", "'GET' AS http_method", f"'/' || {url_expr} AS url"
    )
    heavy_hitters = values(find_heavy_hitter_pages(requests_df), "url", "est_cnt")
    assert [url for url, _ in heavy_hitters] == [f"/{page}" for page in range(5)]
    assert all(abs(est_cnt - 2000) <= 200_000 / 800 for _, est_cnt in heavy_hitters)


def test_pay_delay_percentiles_are_within_rank_tolerance(spark, data_dir):
    delays_by_day = group_by_key(
        sorted(fetch_sql_rows(data_dir, orders_sql.PAY_DELAYS))
    )
    daily_percentiles = values(orders.pay_delay_percentiles(spark, data_dir))
    assert [day for day, *_ in daily_percentiles] == sorted(delays_by_day)
    for day, n, *estimates in daily_percentiles:
        assert n == len(delays_by_day[day])
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            ranks = [
                rank
                for rank, delay in enumerate(delays_by_day[day], start=1)
                if delay == estimate
            ]
            assert any(abs(rank - quantile * n) <= 0.005 * n + 1 for rank in ranks)
