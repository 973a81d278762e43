"""Risk metrics and alerts that combine the results of the click, login and order detectors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.analytics.ads import DAILY_CLICK_LIMIT, get_blacklisted_users
from shoplens.analytics.logins import PAIR_SPAN, TRIPLE_WITHIN, filter_valid_logins
from shoplens.analytics.orders import TIMEOUT
from shoplens.functions.events import all_not_null, is_failure
from shoplens.functions.times import SHOP_UTC_OFFSET, local_day
from shoplens.operators.sequences import streak_start
from shoplens.operators.timeline import Timeline

# Alert types.
CLICK_FRAUD = "click_fraud"
LOGIN_FAIL = "login_fail"
ORDER_TIMEOUT = "order_timeout"


def compute_daily_user_risk(
    clicks: DataFrame,
    logins: DataFrame,
    limit: int = DAILY_CLICK_LIMIT,
    utc_offset: int = SHOP_UTC_OFFSET,
) -> DataFrame:
    """Count ads clicked over the limit and failed-login pairs and triples, for each user and day that has any."""
    matches = Timeline.of(filter_valid_logins(logins), ["user_id"]).nearby(
        lambda window: {
            "pair_s": streak_start(window, is_failure(), 2, PAIR_SPAN),
            "triple_s": streak_start(window, is_failure(), 3, TRIPLE_WITHIN - 1),
        },
        behind=2,
    )
    failures = (
        matches.rows.where(all_not_null("pair_s") | all_not_null("triple_s"))
        .groupBy("user_id", local_day(utc_offset=utc_offset).alias("local_day"))
        .agg(
            F.count("pair_s").alias("fail_pairs"),
            F.count("triple_s").alias("fail_triples"),
        )
    )
    blacklisted_users = get_blacklisted_users(
        clicks, limit, utc_offset
    ).withColumnRenamed("listed_ads", "blacklisted_ads")
    return blacklisted_users.join(failures, ["user_id", "local_day"], "full").fillna(0)


def click_fraud_alerts(blacklist_warnings: DataFrame) -> DataFrame:
    return blacklist_warnings.select(
        _alert_columns(CLICK_FRAUD, "seq", "user_id", "epoch_s")
    )


def build_login_fail_alerts(failure_warnings: DataFrame) -> DataFrame:
    return failure_warnings.select(
        _alert_columns(LOGIN_FAIL, "last_seq", "user_id", "last_fail_s")
    )


def build_order_timeout_alerts(create_outcomes: DataFrame) -> DataFrame:
    timeouts = create_outcomes.where(F.col("status") == TIMEOUT)
    return timeouts.select(
        _alert_columns(ORDER_TIMEOUT, "create_seq", "order_id", "deadline_s")
    )


def _alert_columns(
    kind: str, source_seq: str, subject_id: str, alert_s: str
) -> list[Column]:
    return [
        F.lit(kind).alias("kind"),
        F.col(source_seq).alias("source_seq"),
        F.col(subject_id).alias("subject_id"),
        F.col(alert_s).alias("alert_s"),
    ]
