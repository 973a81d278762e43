"""Ingestion jobs: load text files, land and publish topic messages, and deduplicate events."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.events import all_not_null
from shoplens.functions.times import next_second
from shoplens.sources.feeds import (
    BEHAVIOR,
    DELIMITED_FEEDS,
    FEED_LINES,
    WEB_REQUESTS,
    Feed,
)
from shoplens.sources.lines import (
    filter_malformed,
    add_line_numbers,
    parse_access_log,
    parse_delimited,
    rejected_lines,
    filter_valid,
)
from shoplens.sources.streams import (
    Source,
    stream_feed,
    stream_lines,
    stream_messages,
    to_kafka_records,
)
from shoplens.storage import RollingWorkDirs, read_json, store, write_json_once
from shoplens.streaming.aggregates import deduplicate_keys
from shoplens.streaming.clock import DUE_TIME_COLUMN, with_due_time
from shoplens.streaming.intake import validate_rows
from shoplens.streaming.job import Job, MicroBatch, Mode, union_by_name

# Topic of raw behaviour lines consumed by the item ranking job.
BEHAVIOR_TOPIC_NAME = "hotitems"

ACCESS_LOG = "access_log"
MESSAGE_KEY = ["topic_partition", "msg_offset"]


class MalformedLineError(ValueError):
    """Raised in strict mode when a line does not match its layout."""


def load_lines(
    spark: SparkSession,
    source: Source,
    output: str,
    layout: str,
    *,
    strict: bool = False,
    mode: Mode = Mode.FINISH,
) -> Job:
    """Load headerless text into the typed table ``events`` and malformed lines into ``quarantine``.

    ``layout`` is ``behavior``, ``ad_click``, ``login``, ``order``, ``receipt`` or ``access_log``. Each file is loaded
    only once. With ``strict``, a malformed line fails the job before any rows of that micro-batch are written.
    """
    if layout == ACCESS_LOG:
        feed, parsed = WEB_REQUESTS, parse_access_log(stream_lines(spark, source))
    elif layout in DELIMITED_FEEDS:
        feed = DELIMITED_FEEDS[layout]
        parsed = parse_delimited(stream_lines(spark, source, layout), feed)
    else:
        raise ValueError(
            f"unknown layout {layout!r}; choose from {[*DELIMITED_FEEDS, ACCESS_LOG]}"
        )

    job = Job(spark, [source], output, mode, layout=layout)
    events_table = job.append_table("events")
    quarantine_table = job.append_table("quarantine")
    assign_seq = make_seq_assigner(job)

    def load_batch(batch: MicroBatch) -> None:
        batch.cache(batch.rows)
        lines = assign_seq(batch)
        rejects = get_rejected_lines(lines)
        if strict and (first_reject := rejects.orderBy("seq").first()):
            raise MalformedLineError(
                f"{first_reject.reason} in {first_reject.file_name}: {first_reject.line!r}"
            )
        events_table.write(batch.batch_id, filter_valid(lines).select(*feed.columns))
        quarantine_table.write(batch.batch_id, rejects)

    job.each_batch("load", clear_valid_raw_lines(parsed), load_batch)
    return job.run(ends=False)


def validate_lines(spark: SparkSession, source: Source, output: str) -> DataFrame:
    """Validate a table of lines from all comma-separated feeds as a batch job and write the rejects to a new table."""
    return store(rejected_lines(source.read(spark, FEED_LINES)), output)


def resolve_typed_source(
    job: Job, source: Source, feed: Feed, mode: Mode | None = None
) -> Source:
    """Return a source of typed rows for ``feed``. Raw text is first loaded into a table under the job's output path."""
    if not source.is_text:
        return source
    staging_dir = f"{job.output}/loaded_{feed.table}"
    job.adopt(
        load_lines(job.spark, source, staging_dir, feed.layout, mode=mode or job.mode)
    )
    return Source(f"{staging_dir}/events/batch_id=*")


def read_typed_stream(job: Job, source: Source, feed: Feed) -> DataFrame:
    return stream_feed(job.spark, resolve_typed_source(job, source, feed), feed)


def make_seq_assigner(job: Job) -> Callable[[MicroBatch], DataFrame]:
    """Return a function that adds ``seq`` to a micro-batch if missing. Plain text lines are numbered from 0."""
    recent_checkpoints = RollingWorkDirs(kept=2)

    def assign_seq(batch: MicroBatch) -> DataFrame:
        if "seq" in batch.rows.columns:
            return batch.rows
        previous_path, current_path = (
            f"{job.checkpoints}/lines_read/{batch.batch_id - lag}.json"
            for lag in (1, 0)
        )
        lines_read = (
            read_json(job.spark, previous_path)["lines"] if batch.batch_id else 0
        )
        with recent_checkpoints.adding(job.spark, current_path):
            write_json_once(
                job.spark, current_path, {"lines": lines_read + batch.rows.count()}
            )
        return batch.cache(add_line_numbers(batch.rows, lines_read))

    return assign_seq


def clear_valid_raw_lines(parsed: DataFrame) -> DataFrame:
    """Set ``line`` to null for valid rows, as only quarantined rows need the raw text."""
    return parsed.withColumn("line", F.when(all_not_null("reason"), F.col("line")))


def get_rejected_lines(parsed: DataFrame) -> DataFrame:
    return filter_malformed(parsed).select("seq", "file_name", "line", "reason")


def publish_behavior_lines(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    topic: str = BEHAVIOR_TOPIC_NAME,
    brokers: str | None = None,
    mode: Mode = Mode.FINISH,
) -> Job:
    """Publish each raw behaviour line as a message with a null key.

    Messages go to Kafka if ``brokers`` is set (at least once), otherwise to the ``messages`` table (exactly once).
    """
    job = Job(spark, [source], output, mode)
    fallback_table = job.append_table("messages")
    assign_seq = make_seq_assigner(job)

    def publish_batch(batch: MicroBatch) -> None:
        messages = assign_seq(batch).select(
            "seq",
            F.lit(topic).alias("topic"),
            F.lit(None).cast("string").alias("msg_key"),
            F.col("line").alias("payload"),
        )
        if brokers:
            to_kafka_records(messages).write.format("kafka").option(
                "kafka.bootstrap.servers", brokers
            ).save()
        else:
            fallback_table.write(batch.batch_id, messages)

    job.each_batch(
        "publish", stream_lines(spark, source, BEHAVIOR.layout), publish_batch
    )
    return job.run(ends=False)


def land_topic(
    spark: SparkSession, source: Source, output: str, *, mode: Mode = Mode.FINISH
) -> Job:
    """Write deduplicated topic messages to ``messages``; the ``offsets`` view summarises them per partition."""
    job = Job(spark, [source], output, mode)
    messages_table = job.append_table("messages")
    message_stream = stream_messages(spark, source)
    job.add_view("offsets", lambda: summarize_partition_offsets(messages_table.read()))

    def write_new_messages(batch: MicroBatch) -> None:
        new_offsets = batch.rows.where("_is_unseen")
        messages = batch.rows.where(~all_not_null("_is_unseen")).distinct()
        messages_table.write(
            batch.batch_id,
            messages.join(new_offsets, MESSAGE_KEY, "semi").select(
                *message_stream.columns
            ),
        )

    # Spark's Kafka source delivers each offset once. Others are deduplicated, with only partition and offset in state.
    if source.format == "kafka":
        job.each_batch(
            "land",
            message_stream,
            lambda batch: messages_table.write(batch.batch_id, batch.rows),
        )
    else:
        offsets = deduplicate_keys(message_stream, MESSAGE_KEY).withColumn(
            "_is_unseen", F.lit(True)
        )
        job.each_result(
            "land", union_by_name(offsets, message_stream), write_new_messages, "update"
        )
    return job.run(ends=False)


def summarize_partition_offsets(messages: DataFrame) -> DataFrame:
    """Return each topic partition's offset range and its counts of messages, missing offsets and null payloads."""
    first_offset = F.min("msg_offset")
    last_offset = F.max("msg_offset")
    return messages.groupBy("topic_partition").agg(
        F.count("*").alias("messages"),
        first_offset.alias("first_offset"),
        last_offset.alias("last_offset"),
        (last_offset - first_offset + 1 - F.count("*")).alias("missing_offsets"),
        F.count_if(F.col("payload").isNull()).alias("null_payloads"),
    )


def deduplicate_behavior(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    delay: int | None = None,
    mode: Mode = Mode.FINISH,
) -> Job:
    """Write deduplicated behaviour events to ``events``; rows that differ only in ``seq`` are duplicates.

    Without a ``delay``, state is never evicted, so duplicates are detected however late they arrive. With one, events
    that arrive too late to be checked are written to ``late``.
    """
    job = Job(spark, [source], output, mode, forgets=delay is not None)
    validated = validate_rows(read_typed_stream(job, source, BEHAVIOR), ["epoch_s"])
    keys = [*BEHAVIOR.fields]
    if delay is None:
        deduplicated = deduplicate_keys(validated.events, keys)
        side_output = validated.rejects
    else:
        deduplicated = deduplicate_keys(
            with_due_time(
                job.watermarked(validated.events, job.delay(delay)), next_second()
            ),
            [*keys, DUE_TIME_COLUMN],
        )
        side_output = job.set_aside(validated, delay, next_second())
    job.append_results(
        "events", union_by_name(deduplicated, side_output), output_mode="update"
    )
    return job.run(ends=False)
