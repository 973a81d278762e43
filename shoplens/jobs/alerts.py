"""Job that combines the click, login and order detectors into one alert feed."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shoplens.analytics import risk
from shoplens.analytics.ads import CAP_REQUIRED_COLUMNS, DAILY_CLICK_LIMIT
from shoplens.analytics.logins import LOGIN_WATERMARK_DELAY, TRIPLE_WITHIN
from shoplens.analytics.orders import PAY_TIMEOUT
from shoplens.functions.times import SHOP_UTC_OFFSET
from shoplens.jobs.ingest import read_typed_stream
from shoplens.jobs.logins import read_valid_logins
from shoplens.jobs.orders import track_create_outcomes
from shoplens.sources.feeds import AD_CLICKS
from shoplens.sources.streams import Source
from shoplens.stateful.clicks import rank_daily_clicks
from shoplens.stateful.logins import (
    detect_consecutive_failures,
    format_failure_warnings,
)
from shoplens.stateful.orders import format_payment_outcomes
from shoplens.streaming.intake import validate_rows
from shoplens.streaming.job import Job, Mode


def alert_feed(
    spark: SparkSession,
    clicks: Source,
    logins: Source,
    orders: Source,
    output: str,
    *,
    limit: int = DAILY_CLICK_LIMIT,
    utc_offset: int = SHOP_UTC_OFFSET,
    times: int = 3,
    within: int = TRIPLE_WITHIN,
    timeout: int = PAY_TIMEOUT,
    delay: int | None = None,
    mode: Mode = Mode.FINISH,
) -> Job:
    """Write click fraud, consecutive login failures and order timeouts to ``alerts``, partitioned by ``kind``.

    Each detector has its own watermark, so an idle feed does not block the others.
    """
    job_params = dict(
        limit=limit, utc_offset=utc_offset, times=times, within=within, timeout=timeout
    )
    job = Job(
        spark, [clicks, logins, orders], output, mode, sized_by=clicks, **job_params
    )
    alerts_table = job.append_table("alerts")
    job.add_view(
        "alerts",
        lambda: alerts_table.read().select(
            "kind", "source_seq", "subject_id", "alert_s"
        ),
    )
    delay = job.delay(delay, LOGIN_WATERMARK_DELAY)

    def append_alerts(
        kind: str, detections: DataFrame, build_alerts: Callable[[DataFrame], DataFrame]
    ) -> None:
        table_name = f"alerts/kind={kind}"
        late_table_name = f"late_for_{kind}"
        job.append_results(
            table_name,
            detections,
            lambda df: build_alerts(df).drop("kind"),
            late=late_table_name,
        )

    ad_clicks = validate_rows(
        read_typed_stream(job, clicks, AD_CLICKS),
        CAP_REQUIRED_COLUMNS,
        "click_quarantine",
    ).select("seq", *CAP_REQUIRED_COLUMNS)
    watermarked_clicks = job.watermarked(ad_clicks.events_and_rejects, delay)
    over_limit_clicks = rank_daily_clicks(
        watermarked_clicks, limit + 1, limit + 1, utc_offset, job.buckets
    )
    consecutive_failures = detect_consecutive_failures(
        read_valid_logins(job, logins, delay, "login_quarantine"),
        times,
        within,
        job.buckets,
    )
    order_outcomes = track_create_outcomes(
        job, orders, timeout, delay, "order_quarantine"
    )
    append_alerts(risk.CLICK_FRAUD, over_limit_clicks, risk.click_fraud_alerts)
    append_alerts(
        risk.LOGIN_FAIL,
        consecutive_failures,
        lambda df: risk.build_login_fail_alerts(format_failure_warnings(df, times, "")),
    )
    append_alerts(
        risk.ORDER_TIMEOUT,
        order_outcomes,
        lambda df: risk.build_order_timeout_alerts(
            format_payment_outcomes(df, timeout)
        ),
    )
    return job.run()
