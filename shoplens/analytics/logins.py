"""Detect attacks on accounts from login events. Any login that is not a failure ends a failure streak."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.events import SUCCESS, all_not_null, has_ip_address, is_failure
from shoplens.functions.times import DISTANT_FUTURE, HOUR, MINUTE
from shoplens.operators.episodes import with_episode_start
from shoplens.operators.graphs import find_connected_components
from shoplens.operators.sequences import followed_by, streak_start, find_streaks
from shoplens.operators.skew import salted_lookup_join
from shoplens.operators.timeline import (
    EVENT_ORDER,
    Timeline,
    before,
    with_max_event_time,
)
from shoplens.operators.windows import (
    SlidingWindows,
    explode_spans,
    window_totals,
    with_span,
)
from shoplens.storage import materialize

# Time limits in seconds: the *_SPAN limits are inclusive and the *_WITHIN limits are exclusive.
PAIR_SPAN = BURST_SPAN = 2
TRIPLE_WITHIN = 5
STRICT_PAIR_WITHIN = 3

PAIR_MESSAGE = "login fail 2 times in {span}s"
RUN_MESSAGE = "login fail {times} times"

# Seconds that a streaming detector waits for late logins.
LOGIN_WATERMARK_DELAY = 3

SPRAYING_WINDOWS = SlidingWindows(size=HOUR, slide=5 * MINUTE)
SPRAYING_USER_THRESHOLD = 10

LOGIN_REQUIRED_COLUMNS = ("user_id", "epoch_s")


def filter_valid_logins(logins: DataFrame) -> DataFrame:
    """Keep logins with a user id and event time, selecting only the columns needed for pattern detection."""
    return logins.where(all_not_null(*LOGIN_REQUIRED_COLUMNS)).select(
        "user_id", *EVENT_ORDER, "login_state"
    )


def fail_pairs(logins: DataFrame, span: int = PAIR_SPAN) -> DataFrame:
    """Return a warning for each pair of consecutive failures at most ``span`` seconds apart."""
    return build_streak_warnings(
        _find_failure_streaks(logins, 2, span), PAIR_MESSAGE.format(span=span)
    )


def fail_runs(
    logins: DataFrame, times: int = 3, within: int = TRIPLE_WITHIN
) -> DataFrame:
    """Return a warning whenever ``times`` consecutive failures span less than ``within`` seconds."""
    return build_streak_warnings(
        _find_failure_streaks(logins, times, within - 1),
        RUN_MESSAGE.format(times=times),
    )


def strict_fail_pairs(
    logins: DataFrame,
    within: int = STRICT_PAIR_WITHIN,
    delay: int = LOGIN_WATERMARK_DELAY,
) -> DataFrame:
    """Simulate a streaming pair detector that drops logins ``delay`` or more seconds behind the max event time."""
    with_max_time = with_max_event_time(
        filter_valid_logins(logins), "epoch_s", "latest_s"
    )
    on_time = with_max_time.where(
        F.col("latest_s").isNull() | (F.col("latest_s") - F.col("epoch_s") < delay)
    )
    return fail_runs(materialize(on_time.drop("latest_s")), 2, within)


def fail_bursts(
    logins: DataFrame, span: int = BURST_SPAN, min_fails: int = 2
) -> DataFrame:
    """Return one warning per uninterrupted burst of at least ``min_fails`` failures.

    A failure outside any burst starts a new one, which includes the failures in the next ``span`` seconds.
    """
    is_uninterrupted = F.col("interrupted_s") > F.col("first_fail_s") + span
    return build_burst_warnings(
        find_all_bursts(logins, span).where(
            is_uninterrupted & (F.col("fails") >= min_fails)
        ),
        span,
    )


def find_all_bursts(logins: DataFrame, span: int = BURST_SPAN) -> DataFrame:
    """Find failure bursts of any size, with the time of the user's next non-failed login as ``interrupted_s``."""
    failures = followed_by(
        filter_valid_logins(logins), ["user_id"], is_failure(), ~is_failure()
    )
    streak_keys = ["user_id", "interrupted_s"]
    failures_per_second = (
        failures.withColumn(
            "interrupted_s", F.coalesce("next_s", F.lit(DISTANT_FUTURE))
        )
        .groupBy(*streak_keys, "epoch_s")
        .agg(F.count("*").alias("fails"), F.min("seq").alias("seq"))
    )
    return (
        with_episode_start(failures_per_second, streak_keys, span + 1, events=logins)
        .groupBy(*streak_keys, F.col("opened_s").alias("first_fail_s"))
        .agg(
            F.min_by("seq", "epoch_s").alias("first_seq"),
            F.max("epoch_s").alias("last_fail_s"),
            F.sum("fails").alias("fails"),
        )
    )


def build_burst_warnings(bursts: DataFrame, span: int) -> DataFrame:
    message = F.format_string(f"login fail in {span}s for %s times", "fails")
    return bursts.select(
        "user_id",
        "first_seq",
        "first_fail_s",
        "last_fail_s",
        "fails",
        message.alias("message"),
    )


def find_takeover_suspects(
    logins: DataFrame,
    times: int = 3,
    within: int = TRIPLE_WITHIN,
    max_gap: int = MINUTE,
) -> DataFrame:
    """Find successful logins that directly follow a rapid failure streak, suggesting a guessed password.

    A streak is rapid if it contains ``times`` consecutive failures that span less than ``within`` seconds.
    """
    failed = is_failure()
    timeline = Timeline.of(
        logins.where(all_not_null(*LOGIN_REQUIRED_COLUMNS)), ["user_id"]
    ).nearby(
        lambda window_spec: {
            "is_rapid": streak_start(
                window_spec, failed, times, within - 1
            ).isNotNull(),
            "previous_fail_s": F.lag(F.when(failed, F.col("epoch_s"))).over(
                window_spec
            ),
        },
        behind=max(times - 1, 1),
    )
    # A failure streak has the same run_no as the login that ends it.
    numbered = timeline.where(failed | all_not_null("previous_fail_s")).running(
        run_no=before(F.sum, F.when(~failed, 1))
    )

    succeeded_within_gap = (F.col("login_state") == SUCCESS) & (
        F.col("epoch_s") - F.col("previous_fail_s") <= max_gap
    )
    streaks = numbered.rows.groupBy("user_id", "run_no").agg(
        F.max(F.when(succeeded_within_gap, F.col("seq"))).alias("success_seq"),
        F.max(F.when(succeeded_within_gap, F.col("epoch_s"))).alias("success_s"),
        F.max(F.when(succeeded_within_gap, F.col("ip"))).alias("ip"),
        F.count_if(failed).alias("fails"),
        F.min("epoch_s").alias("first_fail_s"),
        F.count_distinct(F.when(failed, F.col("ip"))).alias("fail_ips"),
        F.bool_or("is_rapid").alias("is_rapid"),
    )
    return streaks.where(F.col("is_rapid") & all_not_null("success_seq")).drop(
        "run_no", "is_rapid"
    )


def spraying_alerts(
    logins: DataFrame,
    windows: SlidingWindows = SPRAYING_WINDOWS,
    min_users: int = SPRAYING_USER_THRESHOLD,
) -> DataFrame:
    """Detect password spraying: IP addresses with failed logins to at least ``min_users`` accounts in a window."""
    spans = with_span(
        logins.where(all_not_null(*LOGIN_REQUIRED_COLUMNS) & has_ip_address()), windows
    )
    per_account = window_totals(
        spans, windows, ["ip", "user_id"], **account_aggregates()
    )
    totals = window_totals(per_account, windows, ["ip"], **ip_aggregates())
    return explode_spans(totals.where(F.col("failed_users") >= min_users), windows)


def account_aggregates() -> dict[str, Column]:
    return {"fails": F.count_if(is_failure()), "attempts": F.count("*")}


def ip_aggregates() -> dict[str, Column]:
    """Return per-IP aggregates over :func:`account_aggregates` results, where each account appears once per window."""
    return {
        "failed_users": F.count_if(F.col("fails") > 0),
        "fails": F.sum("fails"),
        "attempts": F.sum("attempts"),
    }


def find_attack_clusters(logins: DataFrame) -> DataFrame:
    """Cluster accounts into connected components, linked by failed logins from shared IP addresses.

    A cluster's id is its smallest user id. Each IP is represented by its smallest user id (the anchor), so a
    high-traffic IP adds one edge per user rather than one per pair of users.
    """
    failures = logins.where(is_failure() & all_not_null("user_id") & has_ip_address())
    user_ips = materialize(failures.select("user_id", "ip").distinct())
    edges = materialize(
        salted_lookup_join(
            user_ips,
            user_ips.groupBy("ip").agg(F.min("user_id").alias("anchor")),
            ["ip"],
        ).drop("ip")
    )
    components = find_connected_components(edges).withColumnRenamed("node", "user_id")

    members = materialize(
        edges.groupBy("user_id")
        .agg(F.count_if(F.col("user_id") == F.col("anchor")).alias("anchored_ips"))
        .join(components, "user_id", "left")
        .select(
            "user_id", F.coalesce("root", "user_id").alias("cluster_id"), "anchored_ips"
        )
    )
    cluster_sizes = members.groupBy("cluster_id").agg(
        F.count("*").alias("cluster_users"), F.sum("anchored_ips").alias("cluster_ips")
    )
    return salted_lookup_join(members, cluster_sizes, ["cluster_id"]).select(
        "user_id", "cluster_id", "cluster_users", "cluster_ips"
    )


def build_streak_warnings(last_failures: DataFrame, message: str) -> DataFrame:
    """Build a warning from the last failure of each streak, where ``first_s`` is the streak's start time."""
    return last_failures.select(
        "user_id",
        F.col("first_s").alias("first_fail_s"),
        F.col("epoch_s").alias("last_fail_s"),
        F.col("seq").alias("last_seq"),
        F.lit(message).alias("message"),
    )


def _find_failure_streaks(logins: DataFrame, times: int, max_span: int) -> DataFrame:
    return find_streaks(
        filter_valid_logins(logins), ["user_id"], is_failure(), times, max_span
    )
