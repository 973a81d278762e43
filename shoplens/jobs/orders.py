"""Jobs that track order payment status."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.analytics.orders import (
    GRACE_PERIOD,
    ORDER_REQUIRED_COLUMNS,
    PAID,
    PAY_TIMEOUT,
    deadline_overflows,
    earliest_time_aggregates,
    event_time_columns,
    outcome,
)
from shoplens.functions.events import is_create, is_pay
from shoplens.jobs.ingest import read_typed_stream
from shoplens.sources.feeds import ORDERS
from shoplens.sources.streams import Source
from shoplens.stateful.orders import (
    aggregate_order_sessions,
    match_creates_to_payments,
    finalize_order_versions,
    format_payment_outcomes,
)
from shoplens.streaming.aggregates import compute_running_totals
from shoplens.streaming.intake import Intake, validate_rows
from shoplens.streaming.job import Job, MicroBatch, Mode, union_by_name


def order_pay_timeouts(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    timeout: int = PAY_TIMEOUT,
    delay: int | None = None,
    mode: Mode = Mode.FINISH,
) -> Job:
    """Write each order create event to ``paid`` if it is paid in time, or to ``timeouts`` at its deadline."""
    job = Job(spark, [source], output, mode, timeout=timeout)
    paid_table = job.append_table("paid")
    timeouts_table = job.append_table("timeouts")

    def write_outcomes(batch: MicroBatch) -> None:
        outcomes = format_payment_outcomes(batch.rows, timeout)
        paid_table.write(batch.batch_id, outcomes.where(F.col("status") == PAID))
        timeouts_table.write(batch.batch_id, outcomes.where(F.col("status") != PAID))

    job.each_result(
        "outcomes",
        track_create_outcomes(job, source, timeout, job.delay(delay)),
        write_outcomes,
    )
    return job.run()


def order_status(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    timeout: int = PAY_TIMEOUT,
    delay: int | None = None,
    mode: Mode = Mode.FINISH,
) -> Job:
    """Upsert one outcome per order into ``outcomes``; subsequent events update it however late they arrive.

    Outcomes are routed to ``paid`` or ``exceptions``. When an order is updated, the other route receives a row marked
    ``retracted``, so each route can be read independently. An order missing its create or pay event is not emitted
    until its deadline.
    """
    job = Job(spark, [source], output, mode, timeout=timeout)
    route_conditions = {
        "paid": F.col("status") == PAID,
        "exceptions": F.col("status") != PAID,
    }
    tables = {
        route: job.upsert_table(f"outcomes/route={route}", ["order_id"])
        for route in route_conditions
    }
    for route, table in tables.items():
        job.add_view(
            route,
            lambda table=table: table.read()
            .where(~F.col("retracted"))
            .drop("retracted"),
        )
    job.add_view(
        "outcomes", lambda: job.table("paid").unionByName(job.table("exceptions"))
    )

    def upsert_outcomes(batch: MicroBatch) -> None:
        outcomes = batch.rows.select(
            "order_id", "create_s", "pay_s", outcome(timeout), "is_new"
        )
        for route, matches_route in route_conditions.items():
            updates = outcomes.where(matches_route | ~F.col("is_new")).drop("is_new")
            tables[route].write(
                batch.batch_id, updates.withColumn("retracted", ~matches_route)
            )

    # The aggregation keeps one state row per order indefinitely. It has no timers, so a second query handles deadlines.
    events = _read_create_and_pay_events(job, source)
    updated_orders = compute_running_totals(
        events.events,
        ["order_id"],
        *earliest_time_aggregates(),
        F.max("epoch_s").alias("epoch_s"),
    )
    job.append_results(
        "versions", union_by_name(updated_orders, events.rejects), output_mode="update"
    )
    versions = job.watermarked(
        job.follow("versions", updated_orders.schema), job.delay(delay)
    )
    job.each_result(
        "outcomes",
        finalize_order_versions(versions, timeout, job.buckets),
        upsert_outcomes,
    )
    return job.run()


def order_status_with_grace(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    timeout: int = PAY_TIMEOUT,
    grace: int = GRACE_PERIOD,
    delay: int | None = None,
    mode: Mode = Mode.FINISH,
) -> Job:
    """Write each order's final outcome to ``outcomes`` ``grace`` seconds after its deadline, then evict its state."""
    job = Job(spark, [source], output, mode, timeout=timeout, grace=grace)
    event_times = (
        _read_create_and_pay_events(job, source)
        .select(*ORDER_REQUIRED_COLUMNS, **event_time_columns())
        .events_and_rejects
    )
    sessions = aggregate_order_sessions(
        job.watermarked(event_times, job.delay(delay)), timeout + grace, job.buckets
    )
    columns = (
        "order_id",
        F.col("epoch_s").alias("opened_s"),
        "create_s",
        "pay_s",
        outcome(timeout),
    )
    job.append_results("outcomes", sessions, lambda df: df.select(*columns))
    return job.run()


def track_create_outcomes(
    job: Job,
    source: Source,
    timeout: int,
    delay: int | None,
    quarantine: str = "quarantine",
) -> DataFrame:
    """Emit each create event once it is paid or times out, with incomplete events marked for quarantine."""
    events = _read_create_and_pay_events(job, source, quarantine).without_overflow(
        deadline_overflows(timeout)
    )
    projected = events.select(
        "seq", "order_id", "event_type", "epoch_s"
    ).events_and_rejects
    return match_creates_to_payments(
        job.watermarked(projected, delay), timeout, job.buckets
    )


def _read_create_and_pay_events(
    job: Job, source: Source, quarantine: str = "quarantine"
) -> Intake:
    events = validate_rows(
        read_typed_stream(job, source, ORDERS),
        [*ORDER_REQUIRED_COLUMNS, "event_type"],
        quarantine,
    )
    return events.where(is_create() | is_pay())
