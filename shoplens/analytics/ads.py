"""Ad click analytics: counts, daily capping against click fraud, billing and attribution."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.events import all_not_null, is_buy
from shoplens.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    SHOP_UTC_OFFSET,
    local_day,
    period_end,
)
from shoplens.operators.graphs import find_bipartite_core
from shoplens.operators.ranking import top_n
from shoplens.operators.sequences import join_as_of
from shoplens.operators.skew import salted_lookup_join
from shoplens.operators.timeline import (
    EVENT_ORDER,
    Timeline,
    after,
    running_row_number,
    cumulative,
)
from shoplens.operators.windows import (
    SlidingWindows,
    explode_spans,
    count_per_window,
    window_totals,
    with_span,
)
from shoplens.storage import materialize

CLICK_WINDOWS = SlidingWindows(size=HOUR, slide=5 * MINUTE)
DAILY_CLICK_LIMIT = 100

CAP_REQUIRED_COLUMNS = ("user_id", "ad_id", "epoch_s")
CAP_KEY = ("user_id", "ad_id", "local_day")


def clicks_by_province(
    clicks: DataFrame, windows: SlidingWindows = CLICK_WINDOWS
) -> DataFrame:
    """Count clicks per window and province, including those over the daily limit."""
    return count_per_window(
        clicks.where(all_not_null("epoch_s")), windows, ["province"]
    )


def prepare_clicks(clicks: DataFrame, utc_offset: int = SHOP_UTC_OFFSET) -> DataFrame:
    """Drop clicks with nulls in the columns required for capping and add ``local_day``."""
    return clicks.where(all_not_null(*CAP_REQUIRED_COLUMNS)).withColumn(
        "local_day", local_day(utc_offset=utc_offset)
    )


def cap_clicks(
    clicks: DataFrame, limit: int = DAILY_CLICK_LIMIT, utc_offset: int = SHOP_UTC_OFFSET
) -> DataFrame:
    """Keep the first ``limit`` clicks per user, ad and local day, numbered as ``click_no``."""
    day_end = period_end(DAY, utc_offset=utc_offset)
    first_clicks = top_n(
        prepare_clicks(clicks, utc_offset),
        ["user_id", "ad_id", day_end],
        EVENT_ORDER,
        limit,
    )
    return first_clicks.withColumnRenamed("rank_no", "click_no")


def click_blacklist(
    clicks: DataFrame, limit: int = DAILY_CLICK_LIMIT, utc_offset: int = SHOP_UTC_OFFSET
) -> DataFrame:
    """Return one warning per user, ad and local day, for the first click over the limit."""
    return build_blacklist_warnings(cap_clicks(clicks, limit + 1, utc_offset), limit)


def build_blacklist_warnings(ranked_clicks: DataFrame, limit: int) -> DataFrame:
    """Build blacklist warnings from clicks that already have a ``click_no`` column."""
    first_over_limit = ranked_clicks.where(F.col("click_no") == limit + 1)
    return first_over_limit.select(
        *CAP_KEY, "seq", "epoch_s", F.lit(f"click over {limit} times.").alias("message")
    )


def get_blacklisted_users(
    clicks: DataFrame, limit: int = DAILY_CLICK_LIMIT, utc_offset: int = SHOP_UTC_OFFSET
) -> DataFrame:
    """Return blacklisted users per ``local_day``, with the number of ads over the limit as ``listed_ads``."""
    over_limit = count_daily_clicks(clicks, utc_offset).where(F.col("clicks") > limit)
    return over_limit.groupBy("user_id", "local_day").agg(
        F.count("*").alias("listed_ads")
    )


def flag_blacklisted_clicks(
    clicks: DataFrame, blacklist: DataFrame, utc_offset: int = SHOP_UTC_OFFSET
) -> DataFrame:
    """Add ``local_day`` and ``listed_ads``, which is null unless the user was blacklisted on the previous day."""
    blocked_days = blacklist.withColumn("local_day", F.date_add("local_day", 1))
    clicks_with_day = clicks.withColumn("local_day", local_day(utc_offset=utc_offset))
    return salted_lookup_join(
        clicks_with_day, blocked_days, ["user_id", "local_day"], "left"
    ).select(*clicks_with_day.columns, "listed_ads")


def count_daily_clicks(
    clicks: DataFrame, utc_offset: int = SHOP_UTC_OFFSET
) -> DataFrame:
    """Count clicks per user, ad and local day."""
    return (
        prepare_clicks(clicks, utc_offset)
        .groupBy(*CAP_KEY)
        .agg(F.count("*").alias("clicks"))
    )


def count_capped_clicks_by_province(
    clicks: DataFrame,
    windows: SlidingWindows = CLICK_WINDOWS,
    limit: int = DAILY_CLICK_LIMIT,
    utc_offset: int = SHOP_UTC_OFFSET,
) -> DataFrame:
    """Count clicks per window and province before and after capping. Clicks with no user or ad are never blocked."""
    raw_clicks = clicks.where(all_not_null("epoch_s")).select(
        "province",
        "epoch_s",
        F.lit(True).alias("is_raw"),
        (~all_not_null(*CAP_REQUIRED_COLUMNS)).alias("is_clean"),
    )
    capped_clicks = cap_clicks(clicks, limit, utc_offset).select(
        "province",
        "epoch_s",
        F.lit(False).alias("is_raw"),
        F.lit(True).alias("is_clean"),
    )
    spans = with_span(raw_clicks.unionByName(capped_clicks), windows)
    totals = window_totals(
        spans,
        windows,
        ["province"],
        raw_cnt=F.count_if("is_raw"),
        clean_cnt=F.count_if("is_clean"),
    )
    blocked_count = (F.col("raw_cnt") - F.col("clean_cnt")).alias("blocked_cnt")
    return explode_spans(totals, windows).select(
        "window_end", "province", "raw_cnt", blocked_count, "clean_cnt"
    )


def compute_daily_billing(
    clicks: DataFrame, limit: int = DAILY_CLICK_LIMIT, utc_offset: int = SHOP_UTC_OFFSET
) -> DataFrame:
    """Aggregate clicks per ad and day, and rank each day's ads by billable clicks (at most ``limit`` per user)."""
    daily_billing = materialize(
        count_daily_clicks(clicks, utc_offset)
        .groupBy("local_day", "ad_id")
        .agg(
            F.sum("clicks").alias("total_clicks"),
            F.sum(F.least("clicks", F.lit(limit))).alias("billable_clicks"),
            F.count("*").alias("clickers"),
            F.count_if(F.col("clicks") > limit).alias("blacklisted_users"),
        )
    )
    with_sort_key = daily_billing.withColumn("_shortfall", -F.col("billable_clicks"))
    ranked = (
        Timeline.of(with_sort_key, ["local_day"], ["_shortfall", "ad_id"])
        .running(rank_no=running_row_number())
        .rows
    )
    return ranked.select(*daily_billing.columns, F.col("rank_no").cast("int"))


def backtest_click_limits(
    clicks: DataFrame,
    fraud_labels: DataFrame,
    current_limit: int = DAILY_CLICK_LIMIT,
    utc_offset: int = SHOP_UTC_OFFSET,
) -> DataFrame:
    """Evaluate candidate daily click limits against the analysts' ``fraud_labels``.

    Reports blacklisted users, dropped clicks and missed fraud for each limit. The candidates are ``current_limit``
    and each user's peak (their maximum clicks on one ad in one day). All are evaluated in a single pass, using
    running sums over a histogram of daily click counts.
    """
    daily_counts = materialize(
        count_daily_clicks(clicks, utc_offset).select(
            "user_id", F.col("clicks").alias("click_limit")
        )
    )
    user_peaks = (
        daily_counts.groupBy("user_id")
        .agg(F.max("click_limit").alias("click_limit"))
        .join(fraud_labels, "user_id", "left")
    )
    histogram_input = (
        daily_counts.select("click_limit", F.lit("tally").alias("kind"))
        .union(
            clicks.sparkSession.range(
                current_limit, current_limit + 1, 1, 1
            ).withColumn("kind", F.lit("in force"))
        )
        .unionByName(
            user_peaks.withColumn("kind", F.lit("peak")), allowMissingColumns=True
        )
    )
    conditions = dict(
        tallies=F.col("kind") == "tally",
        users=F.col("kind") == "peak",
        tried=F.col("kind") != "tally",
    )
    conditions.update(frauds=F.col("is_fraud"), honest=~F.col("is_fraud"))
    count_exprs = (
        F.count_if(condition).alias(name) for name, condition in conditions.items()
    )
    histogram = materialize(histogram_input.groupBy("click_limit").agg(*count_exprs))
    running_sums = Timeline.of(histogram, [], ["click_limit"]).running(
        listed_users=after(F.sum, F.col("users")),
        fraud_listed=after(F.sum, F.col("frauds")),
        honest_listed=after(F.sum, F.col("honest")),
        fraud_missed=cumulative(F.sum, F.col("frauds")),
        tallies_over=after(F.sum, F.col("tallies")),
        clicks_over=after(F.sum, F.col("tallies") * F.col("click_limit")),
    )
    candidate_limits = running_sums.rows.fillna(0).where(F.col("tried") > 0)
    true_positives = F.col("fraud_listed")
    return candidate_limits.select(
        "click_limit",
        "listed_users",
        (F.col("clicks_over") - F.col("tallies_over") * F.col("click_limit")).alias(
            "dropped_clicks"
        ),
        "fraud_listed",
        "honest_listed",
        "fraud_missed",
        F.try_divide(true_positives, true_positives + F.col("honest_listed")).alias(
            "fraud_precision"
        ),
        F.try_divide(true_positives, true_positives + F.col("fraud_missed")).alias(
            "fraud_recall"
        ),
    )


def attribute_purchases(
    events: DataFrame,
    clicks: DataFrame,
    lookback: int = DAY,
    limit: int = DAILY_CLICK_LIMIT,
    utc_offset: int = SHOP_UTC_OFFSET,
) -> DataFrame:
    """Attribute each purchase to the buyer's last click within the cap, if at most ``lookback`` seconds earlier."""
    purchases = events.where(is_buy() & all_not_null("user_id", "epoch_s")).select(
        "user_id", "item_id", *EVENT_ORDER
    )
    eligible_clicks = materialize(
        cap_clicks(clicks, limit, utc_offset).select("user_id", "ad_id", *EVENT_ORDER)
    )
    click = F.when(
        F.col("click.epoch_s") >= F.col("epoch_s") - lookback, F.col("click")
    )
    return join_as_of(purchases, eligible_clicks, ["user_id"], "click").select(
        F.col("seq").alias("buy_seq"),
        "user_id",
        "item_id",
        F.col("epoch_s").alias("buy_s"),
        click["seq"].alias("click_seq"),
        click["ad_id"].alias("ad_id"),
        click["epoch_s"].alias("click_s"),
    )


def find_click_ring_users(
    clicks: DataFrame, min_clicks: int = 3, min_ads: int = 3, min_users: int = 3
) -> DataFrame:
    """Find members of click rings: groups of users who stay under the cap but repeatedly click the same few ads.

    An edge connects a user to an ad they clicked at least ``min_clicks`` times. The core is the largest subgraph in
    which every user has at least ``min_ads`` ads and every ad has at least ``min_users`` users.
    """
    edges = (
        clicks.where(all_not_null("user_id", "ad_id"))
        .groupBy("user_id", "ad_id")
        .agg(F.count("*").alias("clicks"))
        .where(F.col("clicks") >= min_clicks)
    )
    core = find_bipartite_core(edges, "user_id", "ad_id", min_ads, min_users)
    return core.groupBy("user_id").agg(
        F.count("*").alias("core_ads"), F.sum("clicks").alias("core_clicks")
    )
