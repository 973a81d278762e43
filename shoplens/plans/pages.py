"""Queries for page requests and late-arriving data."""

from pyspark.sql import DataFrame, SparkSession

from shoplens.analytics import lateness, pages
from shoplens.jobs import pages as jobs
from shoplens.plans.replay import run_job
from shoplens.sources.feeds import ACCESS_LINES, WEB_REQUESTS


def hot_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top three pages over a ten-minute window sliding every five seconds, allowing one minute of lateness."""
    return run_job(
        jobs.hot_pages, spark, data_dir, ACCESS_LINES, trust_future_times=True
    ).table("rankings")


def too_late_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return page requests that the ranking job excludes because all their windows have closed."""
    return run_job(
        jobs.too_late_requests, spark, data_dir, ACCESS_LINES, trust_future_times=True
    ).table("too_late")


def url_view_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per page over a ten-minute window sliding every five seconds."""
    return pages.count_url_views(WEB_REQUESTS.read(spark, data_dir))


def hot_pages_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a formatted report for each page ranking and write the reports to text files."""
    return run_job(jobs.hot_pages_report, spark, data_dir, WEB_REQUESTS)


def request_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page request as on time, late or too late for the ranking."""
    return lateness.classify_request_lateness(WEB_REQUESTS.read(spark, data_dir))


def late_count_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute updated counts for published windows that receive late requests."""
    return lateness.compute_late_count_updates(WEB_REQUESTS.read(spark, data_dir))


def hot_page_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find published ranks that changed because of late requests."""
    return lateness.find_hot_page_revisions(WEB_REQUESTS.read(spark, data_dir))


def approx_heavy_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters (pages with at least 1% of an hour's requests) using bounded memory."""
    return pages.find_heavy_hitter_pages(WEB_REQUESTS.read(spark, data_dir))


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visitor transitions from one page to another."""
    return pages.count_page_transitions(WEB_REQUESTS.read(spark, data_dir))


def page_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank scores over the page transition graph."""
    return pages.compute_page_rank(WEB_REQUESTS.read(spark, data_dir))
