"""Streaming jobs: groups of queries that share an output directory and start, finish and resume together."""

import json
import threading
import uuid
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, field, replace
from enum import StrEnum
from functools import cached_property, reduce

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from shoplens import storage
from shoplens.functions.events import all_of
from shoplens.functions.times import EARLIEST, LATEST
from shoplens.operators.skew import get_shuffle_partitions
from shoplens.session import session_settings
from shoplens.sources.streams import Source, stream_files
from shoplens.streaming.clock import (
    DUE_TIME_COLUMN,
    clamp_event_time,
    watermark_to_epoch_seconds,
    with_watermark,
)
from shoplens.streaming.intake import (
    SIDE_OUTPUT_PREFIX,
    LATE_OUTPUT_COLUMN,
    Intake,
    get_side_output_columns,
)
from shoplens.streaming.tables import AppendTable, SnapshotTable, UpsertTable

# Session config keys: the trigger interval of a long-running job, and the number of hash buckets a new job uses for
# the keys of its state functions. The latter defaults to the job's number of shuffle partitions.
TRIGGER_INTERVAL = "spark.shoplens.triggerInterval"
STATE_BUCKETS = "spark.shoplens.stateBuckets"

# Defaults that the session can override: avoid writing small cached results as many tiny files, store state on disk
# in RocksDB, and merge a hot user's session windows before the shuffle.
_STREAM_DEFAULTS = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}
_SETTINGS_LOCK = threading.Lock()

_LATE_FROM = "_late_from"
_RELAYED_WATERMARK = "watermark_s"
_ROWS_PER_TASK = 50_000

# Data expands to several times its stored size when cached or shuffled. Each partition needs its own state store, so
# the estimated partition count is capped; only the session config can exceed the cap.
_STORED_BYTES_PER_TASK = 4 * 2**20
_SHUFFLED_BYTES_PER_TASK = 16 * 2**20
_MOST_PARTITIONS = 2_000


class Mode(StrEnum):
    """Execution mode of a job run.

    ``CATCH_UP`` processes the available data and stops, leaving open windows and pending state for the next run.
    ``FINISH`` also marks the end of input, which finalizes them permanently. ``FOLLOW`` keeps running in the background.
    """

    CATCH_UP = "catch-up"
    FINISH = "finish"
    FOLLOW = "follow"


@dataclass
class MicroBatch:
    """The new ``rows`` of a query, with Spark's watermarks for the current and previous batches.

    After a failure, the same ``batch_id`` is replayed with the same rows and watermarks.
    """

    batch_id: int
    rows: DataFrame
    watermark: int
    previous_watermark: int
    cached: list[DataFrame] = field(default_factory=list)

    def cache(self, rows: DataFrame) -> DataFrame:
        """Persist ``rows`` until this batch completes."""
        self.cached.append(rows.persist())
        return rows


class Job:
    """Registers a job's queries and tables, and runs the queries. Checkpoints are stored in ``<output>/_checkpoints``.

    ``fixed`` holds the settings that stored state and results depend on. They must not change between runs.
    ``progress`` collects Spark's recent progress reports from the queries that have stopped.

    If the ``sized_by`` source has a large backlog, the job uses more shuffle partitions than the session configures.
    Its state retains the partition and bucket counts of the first run.
    """

    def __init__(
        self,
        spark: SparkSession,
        sources: Sequence[Source],
        output: str,
        mode: Mode,
        *,
        sized_by: Source | None = None,
        **fixed,
    ) -> None:
        self.spark = spark
        self.output = output
        self.mode = Mode(mode)
        if self.mode is not Mode.FOLLOW and any(
            source.format == "socket" for source in sources
        ):
            raise ValueError(
                "a socket has no stored lines to catch up on or finish; use the mode 'follow'"
            )
        self.checkpoints = f"{output}/_checkpoints"
        self._backlog_tasks = (
            _estimate_partition_count(spark, sized_by) if sized_by else 0
        )
        num_partitions = max(self._backlog_tasks, get_shuffle_partitions(spark))
        self._fixed = fixed
        self.buckets = int(spark.conf.get(STATE_BUCKETS, str(num_partitions)))
        self.is_resumed = storage.exists(spark, f"{self.checkpoints}/settings.json")
        if self.is_resumed:
            saved_settings = storage.read_json(
                spark, f"{self.checkpoints}/settings.json"
            )
            if saved_settings.get("fixed") != fixed:
                raise ValueError(
                    f"the job in {output} began with {saved_settings}; other settings need a new output folder"
                )
            self.buckets = saved_settings["buckets"]
        self.progress: list[dict] = []
        self._is_paced = any(source.is_paced for source in sources)
        self._readers: dict[str, Callable[[], DataFrame]] = {}
        self._stages: list[dict[str, DataStreamWriter]] = [{}]
        self._queries: list[StreamingQuery] = []
        self._error: Exception | None = None

    def table(self, name: str) -> DataFrame:
        """Read the current contents of one of the job's tables. The late-rows table exists only once it has a row."""
        return self._readers[name]()

    def add_view(self, name: str, reader: Callable[[], DataFrame]) -> None:
        """Register the ``reader`` that :meth:`table` calls for ``name``."""
        self._readers[name] = reader

    def append_table(self, name: str, file_format: str = "parquet") -> AppendTable:
        return self._register(
            name, AppendTable(self.spark, f"{self.output}/{name}", file_format)
        )

    def upsert_table(self, name: str, keys: Sequence[str]) -> UpsertTable:
        return self._register(
            name, UpsertTable(self.spark, f"{self.output}/{name}", keys)
        )

    def snapshot_table(self, name: str) -> SnapshotTable:
        return self._register(name, SnapshotTable(self.spark, f"{self.output}/{name}"))

    def delay(self, requested: int | None, default: int = 0) -> int | None:
        """Resolve this run's watermark delay. Unless one is requested, a ``FINISH`` run waits for all late events."""
        if requested is None:
            return None if self.mode is Mode.FINISH else default
        if requested < 0:
            raise ValueError("a delay cannot be negative")
        return requested

    def watermarked(
        self,
        rows: DataFrame,
        delay: int | None,
        event_time: Column | None = None,
        is_kept: Column | bool = True,
        feed: str = "",
    ) -> DataFrame:
        """Add a watermark to ``rows`` that lags ``event_time`` by ``delay`` and advances fully at the end of input.

        With multiple watermarks, Spark uses the minimum and restores only that one on restart. The latest event time of
        a named ``feed`` is therefore saved and replayed at the next start.
        """
        ticks_df = self._ticks.where(F.col("feed").isNull() | (F.col("feed") == feed))
        events_df = rows.withColumns(
            {
                "_time": clamp_event_time() if event_time is None else event_time,
                "_is_tick": F.lit(False),
            }
        )
        combined_df = union_by_name(
            events_df,
            ticks_df.select(
                F.col("latest_s").alias("_time"), F.lit(True).alias("_is_tick")
            ),
        )
        if feed:
            combined_df = combined_df.observe(feed, F.max("_time").alias("latest_s"))
        is_tick = F.col("_is_tick")
        event_time = F.col("_time")
        return with_watermark(
            combined_df,
            event_time,
            is_tick & event_time.isNull(),
            ~is_tick & is_kept,
            delay,
        ).drop("_time", "_is_tick")

    def set_aside(
        self,
        intake: Intake,
        delay: int | None,
        late_threshold: Column,
        once: bool = False,
    ) -> DataFrame:
        """Return side-output rows that Spark's aggregations and joins would silently drop, to union with their results.

        These are the rejected rows, deduplicated if ``once`` is set, and the events that arrive after the watermark has
        reached their ``late_threshold``.
        """
        rejected_df = intake.rejects.dropDuplicates() if once else intake.rejects
        if delay is None and not self.is_resumed:
            return rejected_df
        late_candidates = intake.select(
            **{LATE_OUTPUT_COLUMN: F.struct(*intake.shown), _LATE_FROM: late_threshold}
        )
        return (
            union_by_name(late_candidates.events, rejected_df)
            if once
            else late_candidates.events_and_rejects
        )

    def each_batch(
        self,
        name: str,
        rows: DataFrame,
        handler: Callable[[MicroBatch], None],
        output_mode: str = "append",
    ) -> None:
        """Register a query that calls ``handler`` with every micro-batch of ``rows``."""
        # Spark disables adaptive query execution for stateful streams, but the handler runs ordinary batch queries.
        aqe_settings = {
            "spark.sql.adaptive.enabled": self.spark.conf.get(
                "spark.sql.adaptive.enabled"
            )
        }

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            batch = MicroBatch(
                batch_id,
                batch_df,
                *(self._watermark(name, batch_id - lag) for lag in (0, 1)),
            )
            try:
                self.refuse_after_end(batch.previous_watermark)
                with session_settings(batch_df.sparkSession, aqe_settings):
                    handler(batch)
            except Exception as error:
                self._error = self._error or error
                raise
            finally:
                for cached_df in reversed(batch.cached):
                    cached_df.unpersist()

        self._stages[-1][name] = (
            rows.drop(DUE_TIME_COLUMN)
            .writeStream.outputMode(output_mode)
            .foreachBatch(process_batch)
        )

    def each_result(
        self,
        name: str,
        rows: DataFrame,
        handler: Callable[[MicroBatch], None],
        output_mode: str = "append",
        late: str = "late",
        tracks_watermark: bool = False,
    ) -> None:
        """Write side-output rows to their tables, and call ``handler`` with the remaining rows.

        In append mode, ``handler`` is skipped for a batch with no results, unless that batch must create the tables, or
        ``tracks_watermark`` is set and the watermark has advanced.
        """
        side_columns = get_side_output_columns(rows)
        tables = [
            self.append_table(
                late
                if column == LATE_OUTPUT_COLUMN
                else column.removeprefix(SIDE_OUTPUT_PREFIX)
            )
            for column in side_columns
        ]
        predicates = [
            *map(F.isnotnull, side_columns),
            all_of(map(F.isnull, side_columns)),
        ]
        count_exprs = [
            F.count_if(predicate).alias(column)
            for predicate, column in zip(predicates, [*side_columns, "results"])
        ]

        def route_batch(batch: MicroBatch) -> None:
            batch_df, observation = batch.rows, Observation()
            if _LATE_FROM in batch_df.columns:
                batch_df = batch_df.where(
                    F.col(LATE_OUTPUT_COLUMN).isNull()
                    | (F.col(_LATE_FROM) <= batch.previous_watermark)
                )
            # Populating the cache updates Spark's state, which is required even for a replayed batch whose outputs exist.
            batch.cache(batch_df).observe(observation, *count_exprs).write.format(
                "noop"
            ).mode("append").save()
            counts = [*map(observation.get.get, [*side_columns, "results"])]
            *side_dfs, results_df = (
                _shrink_partitions(batch_df.where(predicate), n, sum(counts))
                for predicate, n in zip(predicates, counts)
            )
            for column, table, count, side_df in zip(
                side_columns, tables, counts, side_dfs
            ):
                if count or (batch.batch_id == 0 and column != LATE_OUTPUT_COLUMN):
                    table.write(batch.batch_id, side_df.select(f"{column}.*"))
            creates_tables = (
                batch.watermark == LATEST
                if self.mode is Mode.FINISH
                else batch.batch_id == 0
            )
            watermark_advanced = (
                tracks_watermark and batch.watermark > batch.previous_watermark
            )
            if (
                counts[-1]
                or creates_tables
                or watermark_advanced
                or output_mode == "update"
            ):
                handler(
                    replace(
                        batch,
                        rows=(results_df if counts[-1] else results_df.limit(0)).drop(
                            _LATE_FROM, *side_columns
                        ),
                    )
                )

        self.each_batch(name, rows, route_batch, output_mode)

    def append_results(
        self,
        name: str,
        rows: DataFrame,
        transform: Callable[[DataFrame], DataFrame] = lambda rows: rows,
        **options: str,
    ) -> None:
        """Like :meth:`each_result`, but apply ``transform`` and append all results to the table ``name``."""
        table = self.append_table(name)
        self.each_result(
            name,
            rows,
            lambda batch: table.write(batch.batch_id, transform(batch.rows)),
            **options,
        )

    def follow(self, table: str, schema: StructType | str) -> DataFrame:
        """Read one of the job's own tables as a stream. Queries added after this call run in a new, later stage."""
        self._stages.append({})
        return stream_files(
            self.spark, f"{self.output}/{table}/batch_id=*", "parquet", schema
        )

    def relay(self, name: str, rows: DataFrame) -> DataFrame:
        """Forward ``rows`` and their watermark to a downstream query, since Spark allows one state function per query.

        Rows are staged in the table ``name``, and an upstream micro-batch is never split across downstream batches.
        """
        table = self.append_table(name)
        watermark = F.col(_RELAYED_WATERMARK)

        def forward_batch(batch: MicroBatch) -> None:
            watermark_df = batch.rows.sparkSession.range(0, 1, 1, 1).withColumn(
                "id", F.lit(batch.watermark).cast("long")
            )
            table.write(
                batch.batch_id,
                union_by_name(batch.rows, watermark_df.toDF(_RELAYED_WATERMARK)),
            )

        self.each_result(name, rows, forward_batch, tracks_watermark=True)
        schema = StructType(list(rows.drop(*get_side_output_columns(rows)).schema)).add(
            _RELAYED_WATERMARK, "long"
        )
        relayed_df = with_watermark(
            self.follow(name, schema),
            watermark,
            watermark == LATEST,
            watermark.isNull(),
            0,
        )
        return relayed_df.drop(_RELAYED_WATERMARK)

    def refuse_after_end(self, watermark: int) -> None:
        if watermark == LATEST:
            raise ValueError(
                f"the job in {self.output} has finished; further input needs a new output folder"
            )

    def adopt(self, upstream: "Job") -> None:
        """Track the running queries of ``upstream`` so they are awaited and stopped together with this job's own."""
        self._queries += upstream._queries

    def run(self, ends: bool = True) -> "Job":
        """Start the queries and, except in ``FOLLOW`` mode, wait for them to terminate.

        A job with no state to finalize passes ``ends=False``, and accepts more input even after a ``FINISH`` run.
        """
        settings = dict(fixed=self._fixed, buckets=self.buckets)
        storage.write_json_once(
            self.spark, f"{self.checkpoints}/settings.json", settings
        )
        if self.mode is Mode.FOLLOW:
            for stage in self._stages:
                self._start(
                    stage,
                    processingTime=self.spark.conf.get(TRIGGER_INTERVAL, "5 seconds"),
                )
            return self
        if self.mode is Mode.FINISH and ends:
            if self._is_paced:
                # The end-of-input marker must not arrive before rows that a rate limit defers to later batches.
                self._catch_up()
            storage.write_json_once(
                self.spark, f"{self.checkpoints}/ticks/end.json", {}
            )
        self._catch_up()
        return self

    def process_available(self) -> None:
        """Block until a long-running job has processed and committed all data currently available in its sources."""
        for query in self._queries:
            query.processAllAvailable()

    def wait(self) -> None:
        """Block until all queries terminate. On the first failure, stop the other queries and raise the error."""
        try:
            while not all([query.awaitTermination(1) for query in self._queries]):
                continue
        except StreamingQueryException as error:
            raise (self._error or error) from None
        finally:
            self.stop()

    def stop(self) -> None:
        latest_by_feed: dict[str, int] = {}
        for query in self._queries:
            query.stop()
            for report in query.recentProgress:
                self.progress.append(report)
                for feed, metrics in report.observedMetrics.items():
                    if metrics.latest_s is not None and self.mode is not Mode.FINISH:
                        latest_by_feed[feed] = max(
                            metrics.latest_s, latest_by_feed.get(feed, EARLIEST)
                        )
        self._queries = []
        for feed, latest_s in latest_by_feed.items():
            tick = dict(feed=feed, latest_s=latest_s)
            storage.write_json_once(
                self.spark, f"{self.checkpoints}/ticks/{uuid.uuid4().hex}.json", tick
            )

    @cached_property
    def _ticks(self) -> DataFrame:
        """Control rows that only advance watermarks. Each advances one feed or, if empty, marks end of input for all."""
        return stream_files(
            self.spark,
            f"{self.checkpoints}/ticks/*.json",
            "json",
            "feed string, latest_s long",
        )

    def _watermark(self, name: str, batch_id: int) -> int:
        """Read a batch's watermark from the second line of its offset log, which Spark writes before running it."""
        if batch_id < 0:
            return EARLIEST
        _version, metadata, *_ = storage.read_lines(
            self.spark, f"{self.checkpoints}/{name}/offsets/{batch_id}"
        )
        return watermark_to_epoch_seconds(json.loads(metadata)["batchWatermarkMs"])

    def _register[Table: AppendTable](self, name: str, table: Table) -> Table:
        self.add_view(name, table.read)
        return table

    def _catch_up(self) -> None:
        for stage in self._stages:
            self._start(stage, availableNow=True)
            self.wait()

    def _start(
        self, writers: dict[str, DataStreamWriter], **trigger: str | bool
    ) -> None:
        """Start the queries. Each copies the session config on startup, so the overrides can be temporary."""
        with _SETTINGS_LOCK:
            settings = self._query_settings()
            with session_settings(self.spark, settings), ExitStack() as on_failure:
                on_failure.callback(self.stop)
                for name, writer in writers.items():
                    writer = writer.option(
                        "checkpointLocation", f"{self.checkpoints}/{name}"
                    ).trigger(**trigger)
                    self._queries.append(writer.start())
                on_failure.pop_all()

    def _query_settings(self) -> dict[str, str]:
        defaults, overrides = dict(_STREAM_DEFAULTS), {}
        if self._backlog_tasks > get_shuffle_partitions(self.spark):
            overrides["spark.sql.shuffle.partitions"] = str(self._backlog_tasks)
            defaults["spark.sql.adaptive.advisoryPartitionSizeInBytes"] = str(
                _SHUFFLED_BYTES_PER_TASK
            )
        return {
            name: value
            for name, value in defaults.items()
            if self.spark.conf.get(name, None) is None
        } | overrides


def union_by_name(*dfs: DataFrame) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _estimate_partition_count(spark: SparkSession, source: Source) -> int:
    """Estimate the partition count for the data currently in ``source``. Only file sources have a known size."""
    size_bytes = storage.get_size_bytes(spark, source.path) if source.path else 0
    return min(1 + size_bytes // _STORED_BYTES_PER_TASK, _MOST_PARTITIONS)


def _shrink_partitions(
    filtered_df: DataFrame, count: int, batch_size: int
) -> DataFrame:
    """Reduce ``filtered_df``, a subset of a batch, to no more partitions than its ``count`` rows need.

    Coalescing also lowers the parallelism of the full batch scan, so a small subset of a large batch is repartitioned.
    """
    num_partitions = 1 + count // _ROWS_PER_TASK
    return (
        filtered_df.coalesce(num_partitions)
        if batch_size <= 2 * num_partitions * _ROWS_PER_TASK
        else filtered_df.repartition(num_partitions)
    )
