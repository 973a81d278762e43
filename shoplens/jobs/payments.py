"""Jobs that reconcile payments with payment provider receipts."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from shoplens.analytics.payments import (
    MATCHED,
    RECEIPT_AFTER,
    RECEIPT_BEFORE,
    UNMATCHED_PAY,
    UNMATCHED_RECEIPT,
)
from shoplens.functions.events import has_transaction
from shoplens.functions.times import next_second
from shoplens.jobs.ingest import read_typed_stream
from shoplens.operators.timeline import EVENT_ORDER
from shoplens.sources.feeds import ORDERS, RECEIPTS
from shoplens.sources.streams import Source
from shoplens.stateful import reconciliation
from shoplens.stateful.payments import interval_join_receipts
from shoplens.streaming.intake import Intake, validate_rows
from shoplens.streaming.job import Job, MicroBatch, Mode, union_by_name

RECONCILIATION_TABLES = {
    MATCHED: "matched",
    UNMATCHED_PAY: "unmatched_payments",
    UNMATCHED_RECEIPT: "unmatched_receipts",
}


def payment_reconciliation(
    spark: SparkSession,
    orders: Source,
    receipts: Source,
    output: str,
    *,
    before: int = RECEIPT_BEFORE,
    after: int = RECEIPT_AFTER,
    slice_seconds: int = reconciliation.LEDGER_SLICE_SECONDS,
    delay: int | None = None,
    mode: Mode = Mode.FINISH,
) -> Job:
    """Match payments and receipts one to one, into ``matched``, ``unmatched_payments`` and ``unmatched_receipts``.

    A receipt waits ``before`` seconds for its payment and a payment ``after`` seconds for its receipt. The watermark
    follows the slower of the two feeds. A hot transaction is spread over tasks in slices of ``slice_seconds``, which
    affects only the cost.
    """
    job = Job(
        spark,
        [orders, receipts],
        output,
        mode,
        before=before,
        after=after,
        slice_seconds=slice_seconds,
    )
    tables = {
        status: job.append_table(name) for status, name in RECONCILIATION_TABLES.items()
    }

    def write_batch(batch: MicroBatch) -> None:
        reconciled = batch.cache(reconciliation.format_reconciliation_rows(batch.rows))
        for status, table in tables.items():
            table.write(batch.batch_id, reconciled.where(F.col("status") == status))

    inputs = _read_ledger_inputs(job, orders, receipts).items()
    ledger = union_by_name(
        *(
            job.watermarked(intake.events_and_rejects, job.delay(delay), feed=feed)
            for feed, intake in inputs
        )
    )
    entries = job.relay(
        "entries",
        reconciliation.link_ledger_entries(
            ledger, before, after, job.buckets, slice_seconds
        ),
    )
    boundary_entries = reconciliation.match_boundary_entries(
        entries, before, after, job.buckets
    )
    job.each_result(
        "reconciliation",
        union_by_name(
            boundary_entries, reconciliation.filter_interior_entries(entries)
        ),
        write_batch,
    )
    return job.run()


def payment_receipt_join(
    spark: SparkSession,
    orders: Source,
    receipts: Source,
    output: str,
    *,
    before: int = RECEIPT_BEFORE,
    after: int = RECEIPT_AFTER,
    delay: int | None = None,
    mode: Mode = Mode.FINISH,
) -> Job:
    """Join each payment to all receipts from ``before`` seconds earlier to ``after`` seconds later, into ``pairs``."""
    job = Job(spark, [orders, receipts], output, mode, before=before, after=after)
    inputs, delay = _read_ledger_inputs(job, orders, receipts), job.delay(delay)
    payments, receipt_events = (
        job.watermarked(intake.events, delay, feed=feed)
        for feed, intake in inputs.items()
    )
    side_outputs = (
        job.set_aside(intake, delay, next_second()) for intake in inputs.values()
    )
    job.append_results(
        "pairs",
        union_by_name(
            interval_join_receipts(payments, receipt_events, before, after),
            *side_outputs,
        ),
    )
    return job.run()


def _read_ledger_inputs(
    job: Job, orders: Source, receipts: Source
) -> dict[str, Intake]:
    order_events = read_typed_stream(job, orders, ORDERS)
    receipt_events = read_typed_stream(job, receipts, RECEIPTS)
    payments = validate_rows(order_events, ["epoch_s"], "order_quarantine").where(
        has_transaction()
    )
    valid_receipts = validate_rows(
        receipt_events,
        ["epoch_s", "tx_id"],
        "receipt_quarantine",
        empty_tx_id=has_transaction(),
    )
    return {
        "payments": payments.select(
            "tx_id", "order_id", *EVENT_ORDER, is_receipt=F.lit(False)
        ),
        "receipts": valid_receipts.select(
            "tx_id", "channel", *EVENT_ORDER, is_receipt=F.lit(True)
        ),
    }
