"""Test the state stored for open sliding windows, using synthetic events."""

from collections import Counter

from shoplens.jobs import trending
from shoplens.session import session_settings
from shoplens.sources.feeds import BEHAVIOR
from shoplens.streaming.job import STATE_BUCKETS, Mode
from tests.support import values
from tests.test_jobs import JobHarness, view


def test_open_windows_store_one_row_per_bucket_and_sum_correctly_after_restart(
    spark, tmp_path
):
    initial = [(10, item) for item in range(1000)] + [(20, 7), (310, 7)]
    later = [(time, item) for time in (320, 330, 3000) for item in range(0, 2000, 7)]
    statement = "SELECT * FROM item_window_counts"
    harness = JobHarness(
        spark, tmp_path, trending.behavior_stream_sql, BEHAVIOR, statement=statement
    )
    job = harness.send(*(view(time, item=item) for time, item in initial))
    updates = sum(
        state["numRowsUpdated"]
        for batch in job.progress
        for state in batch["stateOperators"]
    )
    assert updates <= len(initial) + 13 * job.buckets

    with session_settings(spark, {STATE_BUCKETS: str(job.buckets + 1)}):
        job = harness.send(
            *(view(time, item=item) for time, item in later), mode=Mode.FINISH
        )
    counts = Counter(
        ((time // 300 + step) * 300, item)
        for time, item in initial + later
        for step in range(1, 13)
    )
    assert values(job.table("results")) == sorted(
        (*key, cnt) for key, cnt in counts.items()
    )
