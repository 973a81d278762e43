"""Test how a backlog of raw events is buffered in state until its windows close. All events are synthetic."""

from shoplens.functions.times import DAY
from shoplens.jobs import trending
from shoplens.session import session_settings
from shoplens.sources.feeds import BEHAVIOR
from shoplens.stateful.keyed import unpack_state
from shoplens.streaming.job import STATE_BUCKETS, Mode
from tests.support import values
from tests.test_jobs import JobHarness, view

PER_SLIDE_SQL = "SELECT epoch_s - epoch_s % 300 + 300 AS window_end, count(*) AS cnt FROM behavior GROUP BY 1"


def test_backlog_is_buffered_in_small_compressed_state_values(spark, tmp_path):
    event_times = range(0, 2 * DAY, 10)
    harness = JobHarness(
        spark,
        tmp_path,
        trending.raw_event_sql,
        BEHAVIOR,
        statement=PER_SLIDE_SQL,
        delay=3 * DAY,
    )
    with session_settings(spark, {STATE_BUCKETS: "1"}):
        harness.send(*map(view, event_times))
    serialized_states = values(harness.state(spark, "results"), "value.groupState.kept")
    buffers = [*map(unpack_state, serialized_states)]
    assert sum(map(len, buffers)) == len(event_times)
    assert max(map(len, buffers)) <= len(event_times) / 8
    assert (
        sum(map(len, serialized_states)) < sum(buffer.nbytes for buffer in buffers) / 2
    )
    assert values(harness.run(Mode.FINISH).table("results"), "cnt") == [30] * (
        2 * DAY // 300
    )
