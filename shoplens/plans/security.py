"""Account security queries and combined alerts from all detectors."""

from pyspark.sql import DataFrame, SparkSession

from shoplens.analytics import logins, risk
from shoplens.jobs import alerts
from shoplens.jobs import logins as jobs
from shoplens.models import login_anomaly
from shoplens.plans.replay import run_job
from shoplens.sources.feeds import AD_CLICKS, LOGIN_HISTORY, LOGINS, ORDERS


def login_fail_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect two consecutive failed logins within two seconds."""
    return run_job(jobs.login_fail_pairs, spark, data_dir, LOGINS).table("warnings")


def login_fail_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect three consecutive failed logins in under five seconds."""
    return run_job(jobs.login_fail_runs, spark, data_dir, LOGINS).table("warnings")


def login_fail_bursts_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect two-second bursts of failed logins with the streaming detector."""
    return run_job(jobs.login_fail_bursts, spark, data_dir, LOGINS).table("warnings")


def ip_spraying_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect IP addresses with failed logins on ten or more accounts within an hour."""
    return run_job(jobs.ip_spraying_alerts, spark, data_dir, LOGINS).table("alerts")


def new_address_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect an account's first successful login from each new IP address, also checking its stored login history."""
    return run_job(
        jobs.new_address_logins, spark, data_dir, LOGIN_HISTORY, LOGINS
    ).table("warnings")


def alert_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine alerts from the click, login and order detectors into one table."""
    return run_job(alerts.alert_feed, spark, data_dir, AD_CLICKS, LOGINS, ORDERS).table(
        "alerts"
    )


def login_fail_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect two-second bursts of failed logins in the stored login events."""
    return logins.fail_bursts(LOGINS.read(spark, data_dir))


def login_fail_strict_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect pairs of failed logins, dropping late events with a three-second watermark delay."""
    return logins.strict_fail_pairs(LOGINS.read(spark, data_dir))


def login_takeover_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find successful logins that immediately follow a rapid series of failures."""
    return logins.find_takeover_suspects(LOGINS.read(spark, data_dir))


def login_attack_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts whose failed logins share IP addresses."""
    return logins.find_attack_clusters(LOGINS.read(spark, data_dir))


def login_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each login by its deviation from the account's usual hours, IP addresses and failure rate."""
    return login_anomaly.compute_anomaly_scores(LOGINS.read(spark, data_dir))


def user_risk_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count click-fraud and failed-login alerts per user and day."""
    return risk.compute_daily_user_risk(
        AD_CLICKS.read(spark, data_dir), LOGINS.read(spark, data_dir)
    )
