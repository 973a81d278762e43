"""Queries that ingest, deduplicate and validate the feeds."""

from pyspark.sql import DataFrame, SparkSession

from shoplens.analytics import quality
from shoplens.jobs import ingest
from shoplens.plans.replay import run_job
from shoplens.sources.feeds import (
    ACCESS_LINES,
    AD_CLICKS,
    BEHAVIOR,
    BEHAVIOR_TOPIC,
    FEED_LINES,
    LOGINS,
    ORDERS,
    RECEIPTS,
    TYPED_FEEDS,
    Feed,
)


def ingest_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid behaviour lines into a typed table."""
    return _load_feed(spark, data_dir, BEHAVIOR)


def ingest_ad_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid ad click lines into a typed table."""
    return _load_feed(spark, data_dir, AD_CLICKS)


def ingest_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid login lines into a typed table."""
    return _load_feed(spark, data_dir, LOGINS)


def ingest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid order lines into a typed table."""
    return _load_feed(spark, data_dir, ORDERS)


def ingest_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid receipt lines into a typed table."""
    return _load_feed(spark, data_dir, RECEIPTS)


def ingest_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid access log lines into a typed table with timestamps normalized to UTC."""
    return run_job(
        ingest.load_lines, spark, data_dir, ACCESS_LINES, layout=ingest.ACCESS_LOG
    ).table("events")


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a quarantine table of invalid lines from all CSV feeds, with their rejection reasons."""
    return run_job(ingest.validate_lines, spark, data_dir, FEED_LINES)


def publish_behavior_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each behaviour line as a topic message with a null key."""
    return run_job(ingest.publish_behavior_lines, spark, data_dir, FEED_LINES).table(
        "messages"
    )


def topic_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each message exactly once and return message counts and offsets per topic partition."""
    return run_job(ingest.land_topic, spark, data_dir, BEHAVIOR_TOPIC).table("offsets")


def behavior_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redelivered behaviour events."""
    return run_job(ingest.deduplicate_behavior, spark, data_dir, BEHAVIOR).table(
        "events"
    )


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report out-of-order events, missing timestamps and duplicates for each typed feed."""
    return quality.compute_feed_health(
        {feed.table: feed.read(spark, data_dir) for feed in TYPED_FEEDS}
    )


def _load_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    return run_job(
        ingest.load_lines, spark, data_dir, FEED_LINES, layout=feed.layout
    ).table("events")
