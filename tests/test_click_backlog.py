"""Test that task count, rather than task size, scales with the click backlog. All clicks are synthetic."""

import pyarrow.parquet as pq
import pytest

from shoplens import storage
from shoplens.jobs import ads
from shoplens.operators.skew import get_shuffle_partitions
from shoplens.plans import ads_sql
from shoplens.session import session_settings
from shoplens.sources.feeds import AD_CLICKS
from tests.support import assert_matches_sql
from tests.test_jobs import JobHarness


@pytest.fixture
def small_tasks(spark, monkeypatch):
    monkeypatch.setattr("shoplens.streaming.job._STORED_BYTES_PER_TASK", 10_000)
    monkeypatch.setattr("shoplens.streaming.job._ROWS_PER_TASK", 50)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


def make_click_rows(user_ids, time=10):
    return [(user_id, 1, "north", "town", time) for user_id in user_ids]


def get_state_partition_counts(job):
    return {
        operator["numShufflePartitions"]
        for batch in job.progress
        for operator in batch["stateOperators"]
    }


def test_task_size_stays_bounded_as_backlog_grows(spark, tmp_path, small_tasks):
    def measure_max_clicks_per_task(num_clicks):
        harness = JobHarness(
            spark, tmp_path / str(num_clicks), ads.capped_ad_clicks, AD_CLICKS
        )
        assert (
            harness.send(*make_click_rows(range(num_clicks)), mode="finish")
            .table("passed")
            .count()
            == num_clicks
        )
        return max(
            pq.read_metadata(file).num_rows
            for file in harness.output.glob("passed/*/part*")
        )

    assert measure_max_clicks_per_task(7_500) < 2 * measure_max_clicks_per_task(1_500)
    assert get_shuffle_partitions(spark) == 2


@pytest.mark.parametrize(
    ("start", "table", "sql"),
    [
        (ads.capped_ad_clicks, "passed", ads_sql.CAPPED_CLICKS),
        (ads.click_blacklist, "blacklist", ads_sql.CLICK_BLACKLIST),
        (ads.ad_clicks_by_province, "blacklist", ads_sql.CLICK_BLACKLIST),
    ],
    ids=["cap", "blacklist", "provinces"],
)
def test_partitioned_state_survives_restart_with_larger_source(
    spark, tmp_path, small_tasks, start, table, sql
):
    harness = JobHarness(spark, tmp_path, start, AD_CLICKS)
    first_run = harness.send(*make_click_rows([*range(2_000), *[1, 2, 3] * 60]))
    second_run = harness.send(
        *make_click_rows([*range(3_000), *[1, 2, 3] * 60], time=20), mode="finish"
    )
    assert first_run.buckets == second_run.buckets > 2
    assert (
        get_state_partition_counts(first_run)
        == get_state_partition_counts(second_run)
        == {first_run.buckets}
    )
    assert assert_matches_sql(second_run.table(table), tmp_path, sql) > 0


def test_get_size_bytes_supports_files_directories_and_globs(spark, tmp_path):
    for path, size in {"day=1/a": 3, "day=1/b": 40, "day=2/a": 500}.items():
        (tmp_path / path).parent.mkdir(exist_ok=True)
        (tmp_path / path).write_bytes(bytes(size))
    expected_sizes = {
        "day=1/a": 3,
        "day=1": 43,
        "": 543,
        "day=*/a": 503,
        "day=3": 0,
        "week=*": 0,
    }
    assert {
        path: storage.get_size_bytes(spark, f"{tmp_path}/{path}")
        for path in expected_sizes
    } == expected_sizes
