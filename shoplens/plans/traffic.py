"""Queries for page views, visitors and sessions."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.analytics import audience, traffic
from shoplens.analytics.traffic_table import TrafficTable
from shoplens.jobs import summaries
from shoplens.jobs import traffic as jobs
from shoplens.plans.replay import run_job
from shoplens.sources.feeds import BEHAVIOR
from shoplens.storage import new_scratch_path

_NUM_BATCHES = 3


def page_views_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page views per hour."""
    return run_job(jobs.page_views, spark, data_dir, BEHAVIOR).table("counts")


def unique_visitors_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact number of unique visitors per hour."""
    return run_job(jobs.unique_visitors, spark, data_dir, BEHAVIOR).table("counts")


def bitmap_visitors_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate unique visitors per hour by counting the set bits in a bitmap of hashed user IDs."""
    return run_job(jobs.bitmap_visitors, spark, data_dir, BEHAVIOR).table("counts")


def sliding_unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact number of unique visitors in a one-hour window sliding every five minutes."""
    return run_job(jobs.sliding_visitors, spark, data_dir, BEHAVIOR).table("counts")


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's events with a 30-minute inactivity gap."""
    return run_job(jobs.user_sessions, spark, data_dir, BEHAVIOR).table("sessions")


def page_views_from_partials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly page views by summing the stored partial counts from ten shards."""
    return run_job(summaries.page_view_partials, spark, data_dir, BEHAVIOR)


def running_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each view that increments its hour's running bitmap visitor count."""
    return traffic.compute_running_visitor_counts(BEHAVIOR.read(spark, data_dir))


def bitmap_size_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the hourly visitor undercount for four bitmap sizes."""
    return traffic.audit_bitmap_sizes(BEHAVIOR.read(spark, data_dir))


def traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up views, visitors, purchases and buyers by hour, by day and overall."""
    return traffic.roll_up_traffic(BEHAVIOR.read(spark, data_dir))


def visitor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily retention rates for each day's cohort of first-time visitors."""
    return traffic.compute_visitor_retention(BEHAVIOR.read(spark, data_dir))


def traffic_table_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into the hourly views and visitors table in arrival-order batches, then return the table."""
    events = BEHAVIOR.read(spark, data_dir)
    min_seq, max_seq = (
        seq or 0 for seq in events.agg(F.min("seq"), F.max("seq")).first()
    )
    boundaries = [
        min_seq + (max_seq + 1 - min_seq) * load_no // _NUM_BATCHES
        for load_no in range(_NUM_BATCHES + 1)
    ]
    table = TrafficTable(spark, new_scratch_path(spark, "traffic_table"))
    for load_no, (start, end) in enumerate(pairwise(boundaries)):
        table.merge(events.where(F.col("seq").between(start, end - 1)), load_no)
    return table.read()


def approx_visitor_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate unique visitors by hour, by day and overall from stored hourly sketches."""
    return run_job(summaries.sketch_visitors, spark, data_dir, BEHAVIOR, load_no=0)


def approx_new_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily first-time visitors using an approximate membership test for previously seen users."""
    return run_job(summaries.count_new_visitors, spark, data_dir, BEHAVIOR)


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of visitors shared by each pair of categories."""
    return audience.estimate_audience_overlap(BEHAVIOR.read(spark, data_dir))
