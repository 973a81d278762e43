"""Queries for app marketing events."""

from pyspark.sql import DataFrame, SparkSession

from shoplens.analytics import marketing
from shoplens.jobs import marketing as jobs
from shoplens.plans.replay import run_job
from shoplens.sources.feeds import MARKETING


def marketing_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count marketing events per channel and behaviour over a one-hour window sliding every five seconds."""
    return run_job(jobs.marketing_by_channel, spark, data_dir, MARKETING).table(
        "counts"
    )


def marketing_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count marketing events across all channels over a one-hour window sliding every five seconds."""
    return run_job(jobs.marketing_totals, spark, data_dir, MARKETING).table("counts")


def channel_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users per channel at each funnel step: click, download, install and uninstall."""
    return marketing.compute_channel_funnel(MARKETING.read(spark, data_dir))
