"""Job that detects user-defined event sequence patterns in a feed."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from shoplens.functions.times import MINUTE, to_epoch_seconds
from shoplens.jobs.ingest import read_typed_stream
from shoplens.operators.patterns import Pattern, Step
from shoplens.sources.feeds import BEHAVIOR, TYPED_FEEDS
from shoplens.sources.streams import Source
from shoplens.stateful.patterns import SLICE_SECONDS, detect_pattern_matches
from shoplens.streaming.intake import validate_rows
from shoplens.streaming.job import Job, MicroBatch, Mode

_FEEDS = {feed.table: feed for feed in TYPED_FEEDS}


def event_pattern_matches(
    spark: SparkSession,
    source: Source,
    output: str,
    steps: Sequence[Step],
    *,
    keys: Sequence[str] = ("user_id", "item_id"),
    within: int = 15 * MINUTE,
    feed: str = BEHAVIOR.table,
    slice_seconds: int = SLICE_SECONDS,
    timeouts: bool = False,
    delay: int | None = None,
    mode: Mode = Mode.FINISH,
) -> Job:
    """Write each per-key event sequence that matches ``steps`` in less than ``within`` seconds to ``matches``.

    Step syntax is ``[directly ]NAME: CONDITION``, with a SQL condition on the feed's columns. A match contains the keys
    and each step's ``NAME_seq`` and ``NAME_s``. Matches may overlap. If ``timeouts`` is set, events that match the
    first step but never complete the pattern go to the ``timeouts`` table. Rows missing a key or event time go to
    ``quarantine``.
    """
    if feed not in _FEEDS:
        raise ValueError(f"unknown feed {feed!r}; choose from {list(_FEEDS)}")
    pattern = Pattern(steps, within)
    step_specs = [[step.name, str(step.condition), step.directly] for step in steps]
    job = Job(
        spark,
        [source],
        output,
        mode,
        keys=list(keys),
        steps=step_specs,
        within=within,
        slice_seconds=slice_seconds,
    )
    matches_table = job.append_table("matches")
    timeouts_table = job.append_table("timeouts")

    def write_results(batch: MicroBatch) -> None:
        is_match = F.col(pattern.columns[-1]).isNotNull()
        matches_table.write(
            batch.batch_id, batch.rows.where(is_match).select(*keys, *pattern.columns)
        )
        if timeouts:
            timeouts_table.write(
                batch.batch_id, batch.rows.where(~is_match).drop(*pattern.columns)
            )

    rows = read_typed_stream(job, source, _FEEDS[feed])
    rows = (
        rows
        if "epoch_s" in rows.columns
        else rows.withColumn("epoch_s", to_epoch_seconds())
    )
    validated = validate_rows(rows, [*keys, "epoch_s"])
    # Evaluate conditions before the shuffle so the columns they reference are not stored in state.
    step_flags = {f"_fits_{step.name}": step.fits for step in steps}
    events = job.watermarked(
        validated.select(*keys, "seq", "epoch_s", **step_flags).events_and_rejects,
        job.delay(delay),
    )
    precomputed_pattern = Pattern(
        [replace(step, condition=F.col(name)) for step, name in zip(steps, step_flags)],
        within,
    )
    job.each_result(
        "matches",
        detect_pattern_matches(
            events, keys, precomputed_pattern, job.buckets, slice_seconds, timeouts
        ),
        write_results,
    )
    return job.run()
