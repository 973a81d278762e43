"""Queries for orders, payments and receipts."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from shoplens.analytics import orders, payments
from shoplens.jobs import orders as order_jobs
from shoplens.jobs import payments as payment_jobs
from shoplens.plans.replay import run_job
from shoplens.sources.feeds import ORDERS, RECEIPTS


def order_pay_timeouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each order creation event as paid within fifteen minutes or timed out."""
    job = run_job(order_jobs.order_pay_timeouts, spark, data_dir, ORDERS)
    return job.table("paid").unionByName(job.table("timeouts"))


def order_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one status per order: paid, paid late, paid without a create event, or timed out."""
    return run_job(order_jobs.order_status, spark, data_dir, ORDERS).table("outcomes")


def order_status_with_grace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order statuses, finalized after a one-minute grace period past the deadline."""
    return run_job(order_jobs.order_status_with_grace, spark, data_dir, ORDERS).table(
        "outcomes"
    )


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match payments to receipts one-to-one, keeping unmatched records from both sides."""
    job = run_job(
        payment_jobs.payment_reconciliation, spark, data_dir, ORDERS, RECEIPTS
    )
    return reduce(
        DataFrame.unionByName,
        map(job.table, payment_jobs.RECONCILIATION_TABLES.values()),
    )


def payment_receipt_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interval join each payment to its receipts from three seconds before to five seconds after it."""
    return run_job(
        payment_jobs.payment_receipt_join, spark, data_dir, ORDERS, RECEIPTS
    ).table("pairs")


def unmatched_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments with no receipt in the join interval, with a reason based on the nearest receipt."""
    return payments.unmatched_payments(
        ORDERS.read(spark, data_dir), RECEIPTS.read(spark, data_dir)
    )


def unmatched_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find receipts left unmatched by reconciliation, with the reason for each."""
    return payments.unmatched_receipts(
        ORDERS.read(spark, data_dir), RECEIPTS.read(spark, data_dir)
    )


def order_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each order's settlement status from its creation, payment and provider confirmation."""
    return payments.compute_order_settlement(
        ORDERS.read(spark, data_dir), RECEIPTS.read(spark, data_dir)
    )


def receipt_channel_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute on-time receipt counts and receipt lag per payment channel and hour."""
    return payments.compute_receipt_lag_by_channel(
        ORDERS.read(spark, data_dir), RECEIPTS.read(spark, data_dir)
    )


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders awaiting payment at each minute, and how many of them eventually time out."""
    return orders.compute_open_order_backlog(ORDERS.read(spark, data_dir))


def pay_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily percentiles of the delay between order creation and payment."""
    return orders.estimate_pay_delay_percentiles(ORDERS.read(spark, data_dir))
