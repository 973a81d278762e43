"""Queries for ad clicks and click fraud."""

from pyspark.sql import DataFrame, SparkSession

from shoplens.analytics import ads
from shoplens.jobs import ads as jobs
from shoplens.models import click_fraud
from shoplens.plans.replay import run_job
from shoplens.sources.feeds import AD_CLICKS, BEHAVIOR, CLICK_REVIEWS
from shoplens.sources.streams import Source
from shoplens.storage import new_scratch_path


def ad_clicks_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ad clicks per province over a one-hour window sliding every five minutes."""
    return run_job(jobs.ad_clicks_by_province, spark, data_dir, AD_CLICKS).table(
        "counts"
    )


def click_blacklist_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaming job's warnings for users who click an ad more than 100 times in a day."""
    return run_job(jobs.click_blacklist, spark, data_dir, AD_CLICKS).table("blacklist")


def capped_ad_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 100 clicks per user, ad and local day."""
    return run_job(jobs.capped_ad_clicks, spark, data_dir, AD_CLICKS).table("passed")


def blocked_user_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clicks blocked because the user was on the previous day's stored blacklist."""
    blacklist_path = new_scratch_path(spark, "blacklist")
    jobs.store_blacklist(spark, Source(AD_CLICKS.path(data_dir)), blacklist_path)
    job = run_job(
        jobs.blocked_user_clicks, spark, data_dir, AD_CLICKS, blacklist=blacklist_path
    )
    return job.table("diverted").drop("province", "city")


def click_blacklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one warning per user, ad and local day with more than 100 clicks."""
    return ads.click_blacklist(AD_CLICKS.read(spark, data_dir))


def clean_clicks_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks per province and sliding window, before and after applying the daily cap."""
    return ads.count_capped_clicks_by_province(AD_CLICKS.read(spark, data_dir))


def ad_billing_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute billable clicks, reach and rank per ad and day."""
    return ads.compute_daily_billing(AD_CLICKS.read(spark, data_dir))


def click_limit_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest daily click limits against analyst labels, reporting precision, recall and dropped clicks."""
    return ads.backtest_click_limits(
        AD_CLICKS.read(spark, data_dir), CLICK_REVIEWS.read(spark, data_dir)
    )


def ad_purchase_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each purchase to the buyer's last eligible ad click in the preceding 24 hours."""
    return ads.attribute_purchases(
        BEHAVIOR.read(spark, data_dir), AD_CLICKS.read(spark, data_dir)
    )


def click_ring_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find click ring members: users who repeatedly click the same group of ads together."""
    return ads.find_click_ring_users(AD_CLICKS.read(spark, data_dir))


def click_fraud_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on analyst labels and return the fraud probability of every user with clicks."""
    model_dir = new_scratch_path(spark, "click_fraud")
    return click_fraud.train(
        AD_CLICKS.read(spark, data_dir), CLICK_REVIEWS.read(spark, data_dir), model_dir
    )
