"""Queries for the most viewed items."""

from pyspark.sql import DataFrame, SparkSession

from shoplens.analytics import trending
from shoplens.jobs import trending as jobs
from shoplens.operators.ranking import apply_changes
from shoplens.plans.replay import run_job
from shoplens.sources.feeds import BEHAVIOR, BEHAVIOR_TOPIC, FEED_LINES


def hot_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most viewed items in a one-hour window sliding every five minutes."""
    return trending.hot_items(BEHAVIOR.read(spark, data_dir))


def hot_items_in_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top five items per sliding window with a single SQL statement over the stored table."""
    return trending.hot_items_in_sql(BEHAVIOR.read(spark, data_dir))


def hot_items_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top five items per sliding window from a stream of raw behavior lines."""
    return run_job(jobs.hot_items_from_files, spark, data_dir, FEED_LINES).table(
        "rankings"
    )


def hot_items_from_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top five items per sliding window from a stream of topic messages."""
    return run_job(jobs.hot_items_from_topic, spark, data_dir, BEHAVIOR_TOPIC).table(
        "rankings"
    )


def hot_items_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the top five items per sliding window by applying the changelog of the streaming SQL views."""
    return apply_changes(
        run_job(jobs.hot_items_sql, spark, data_dir, BEHAVIOR)
        .table("changelog")
        .drop("batch_id")
    )


def behavior_stream_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use streaming SQL to measure how concentrated each window's views are among its top items."""
    job = run_job(
        jobs.behavior_stream_sql,
        spark,
        data_dir,
        BEHAVIOR,
        statement=trending.CONCENTRATION_SQL,
    )
    return job.table("results")


def raw_event_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use streaming SQL on raw events to count cart adds, purchases and shoppers per category and sliding window."""
    job = run_job(
        jobs.raw_event_sql,
        spark,
        data_dir,
        BEHAVIOR,
        statement=trending.CATEGORY_SALES_SQL,
    )
    return job.table("results")


def hot_items_live_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the provisional top five items for each open window."""
    return run_job(jobs.hot_items_live_board, spark, data_dir, BEHAVIOR).table("board")


def hot_items_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill item rankings for all days and return the stored history."""
    return run_job(jobs.hot_items_backfill, spark, data_dir, BEHAVIOR)


def item_view_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views per item in a one-hour window sliding every five minutes."""
    return trending.count_item_views(BEHAVIOR.read(spark, data_dir))


def hot_item_rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the additions and retractions between consecutive item rankings."""
    return trending.compute_hot_item_rank_changes(BEHAVIOR.read(spark, data_dir))


def hot_items_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most viewed items per category and hour."""
    return trending.rank_items_by_category(BEHAVIOR.read(spark, data_dir))


def hot_items_by_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five items per sliding window, ranked by unique visitors."""
    return trending.rank_items_by_visitors(BEHAVIOR.read(spark, data_dir))


def rising_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five items with the largest hour-over-hour increase in views, at five-minute intervals."""
    return trending.find_rising_items(BEHAVIOR.read(spark, data_dir))
