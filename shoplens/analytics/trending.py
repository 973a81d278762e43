"""Item popularity rankings over behaviour events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.events import all_not_null, is_view
from shoplens.functions.times import HOUR, MINUTE, period_end
from shoplens.operators.ranking import (
    build_ranking_changelog,
    expand_top_n_candidates,
    top_n,
    top_per_window,
)
from shoplens.operators.windows import (
    SPAN_COLS,
    SlidingWindows,
    merge_spans,
    count_per_window,
    window_totals,
    with_span,
)

ITEM_WINDOWS = SlidingWindows(size=HOUR, slide=5 * MINUTE)
TOP_ITEMS = 5

_RANKING_SQL = """
    SELECT window_end, rank_no, item_id, cnt
    FROM (
        SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, item_id) AS rank_no
        FROM {counts}
    )
    WHERE rank_no <= :n
"""

# The full ranking as one query over the ``behavior`` view. Events are pre-aggregated per slide, and only those counts
# are exploded into windows. Times stay integers, so the query is valid for any time whose window ends fit in 64 bits.
HOT_ITEMS_SQL = """
    WITH slides AS (
        SELECT item_id, try_add(epoch_s, :size - pmod(epoch_s, :slide)) AS last_end, count(*) AS views
        FROM behavior
        WHERE behavior = 'pv' AND item_id IS NOT NULL AND epoch_s IS NOT NULL
        GROUP BY item_id, last_end
    ), counts AS (
        SELECT window_end, item_id, sum(views) AS cnt
        FROM slides LATERAL VIEW explode(sequence(last_end - (:size - :slide), last_end, :slide)) AS window_end
        GROUP BY window_end, item_id
    ), ranked AS (
        SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, item_id) AS rank_no FROM counts
    )
    SELECT window_end, rank_no, item_id, cnt FROM ranked WHERE rank_no <= :n
"""

# Cart additions, purchases and distinct shoppers per category and sliding window, over the ``behavior`` view.
CATEGORY_SALES_SQL = """
    WITH slides AS (
        SELECT category_id, user_id, try_add(epoch_s, :size - pmod(epoch_s, :slide)) AS last_end,
            count_if(behavior = 'cart') AS carts, count_if(behavior = 'buy') AS buys
        FROM behavior
        WHERE behavior IN ('cart', 'buy') AND epoch_s IS NOT NULL
        GROUP BY category_id, user_id, last_end
    ), categories AS (
        SELECT window_end, category_id, sum(carts) AS carts, sum(buys) AS buys, count(DISTINCT user_id) AS shoppers
        FROM slides LATERAL VIEW explode(sequence(last_end - (:size - :slide), last_end, :slide)) AS window_end
        GROUP BY window_end, category_id
    )
    SELECT *, try_divide(buys, sum(buys) OVER (PARTITION BY window_end)) AS buy_share FROM categories
"""

# View concentration: the minimum number of items that account for 50% and 90% of each window's views. Items with
# equal counts are grouped first, so each window sorts only a few rows regardless of how many items it has.
CONCENTRATION_SQL = """
    WITH levels AS (
        SELECT window_end, cnt, count(*) AS items FROM item_window_counts GROUP BY window_end, cnt
    ), stacked AS (
        SELECT *,
            sum(cnt * items) OVER (PARTITION BY window_end) AS views,
            sum(cnt * items) OVER (PARTITION BY window_end ORDER BY cnt DESC) - cnt * items AS above
        FROM levels
    )
    SELECT window_end, views, sum(items) AS items,
        sum(least(items, greatest(0, (views - 2 * above + 2 * cnt - 1) DIV (2 * cnt)))) AS items_for_50,
        sum(least(items, greatest(0, (9 * views - 10 * above + 10 * cnt - 1) DIV (10 * cnt)))) AS items_for_90
    FROM stacked
    GROUP BY window_end, views
"""


def filter_item_views(events: DataFrame) -> DataFrame:
    return events.where(is_view() & all_not_null("item_id", "epoch_s"))


def count_item_views(
    events: DataFrame, windows: SlidingWindows = ITEM_WINDOWS
) -> DataFrame:
    """Count views per item and window."""
    return count_per_window(filter_item_views(events), windows, ["item_id"])


def hot_items(
    events: DataFrame, windows: SlidingWindows = ITEM_WINDOWS, n: int = TOP_ITEMS
) -> DataFrame:
    """Return the ``n`` most viewed items per window, breaking ties by lowest item id."""
    totals = window_totals(
        with_span(filter_item_views(events), windows),
        windows,
        ["item_id"],
        cnt=F.count("*"),
    )
    return top_per_window(totals, windows, "item_id", "cnt", n)


def hot_items_in_sql(
    events: DataFrame, windows: SlidingWindows = ITEM_WINDOWS, n: int = TOP_ITEMS
) -> DataFrame:
    """Compute the same ranking as :func:`hot_items` entirely in SQL, using ``HOT_ITEMS_SQL``."""
    statement = (
        f"WITH behavior AS (SELECT * FROM {{events}}) SELECT * FROM ({HOT_ITEMS_SQL})"
    )
    return events.sparkSession.sql(
        statement, args=dict(size=windows.size, slide=windows.slide, n=n), events=events
    )


def rank_hot_items_in_sql(
    events: DataFrame, windows: SlidingWindows = ITEM_WINDOWS, n: int = TOP_ITEMS
) -> DataFrame:
    """Compute the same ranking as :func:`hot_items`, counting with the DataFrame API and ranking in SQL."""
    totals = window_totals(
        with_span(filter_item_views(events), windows),
        windows,
        ["item_id"],
        cnt=F.count("*"),
    )
    return rank_in_sql(
        expand_top_n_candidates(totals, windows, [F.desc("cnt"), "item_id"], n), n
    )


def rank_in_sql(counts: DataFrame, n: int) -> DataFrame:
    """Rank per-window item ``counts`` in SQL through a dedicated temporary view."""
    return counts.sparkSession.sql(_RANKING_SQL, args={"n": n}, counts=counts)


def compute_hot_item_rank_changes(
    events: DataFrame, windows: SlidingWindows = ITEM_WINDOWS, n: int = TOP_ITEMS
) -> DataFrame:
    """Return the changelog of additions and retractions in the ranking between consecutive windows."""
    changes = build_ranking_changelog(hot_items(events, windows, n), windows.slide)
    return changes.select("window_end", "is_add", "rank_no", "item_id", "cnt")


def rank_items_by_visitors(
    events: DataFrame, windows: SlidingWindows = ITEM_WINDOWS, n: int = TOP_ITEMS
) -> DataFrame:
    """Rank items by distinct visitors, so repeat views from reloads and crawlers cannot inflate the ranking."""
    views = with_span(filter_item_views(events).where(all_not_null("user_id")), windows)
    views_per_visitor = window_totals(
        views, windows, ["item_id", "user_id"], views=F.count("*")
    )
    totals = window_totals(
        views_per_visitor,
        windows,
        ["item_id"],
        visitors=F.count("*"),
        views=F.sum("views"),
    )
    return top_per_window(totals, windows, "item_id", "visitors", n)


def find_rising_items(
    events: DataFrame, windows: SlidingWindows = ITEM_WINDOWS, n: int = TOP_ITEMS
) -> DataFrame:
    """Return the items with the largest increase in views over the window that ends one window size earlier."""
    panes = merge_spans(
        with_span(filter_item_views(events), windows), ["item_id"], cnt=F.count("*")
    )
    shift = F.col("_shift")
    current_and_shifted = panes.withColumn(
        "_shift", F.explode(F.lit([0, windows.size]))
    ).withColumns({span_col: F.col(span_col) + shift for span_col in SPAN_COLS})
    totals = window_totals(
        current_and_shifted,
        windows,
        ["item_id"],
        cnt=F.sum(F.when(shift == 0, F.col("cnt")).otherwise(0)),
        previous_cnt=F.sum(F.when(shift > 0, F.col("cnt")).otherwise(0)),
    )
    gains = totals.withColumn("gain", F.col("cnt") - F.col("previous_cnt")).where(
        F.col("gain") > 0
    )
    return top_per_window(gains, windows, "item_id", "gain", n)


def rank_items_by_category(
    events: DataFrame, size: int = HOUR, n: int = TOP_ITEMS
) -> DataFrame:
    """Return the ``n`` most viewed items per category and period, with their share of the category's views."""
    group_cols = ["window_end", "category_id"]
    counts = (
        filter_item_views(events)
        .groupBy(period_end(size).alias("window_end"), "category_id", "item_id")
        .agg(F.count("*").alias("cnt"))
    )
    # A struct join key makes the join null-safe, so rows with a null category still match.
    totals = (
        counts.groupBy(*group_cols)
        .agg(F.sum("cnt").alias("views"))
        .select(F.struct(*group_cols).alias("group"), "views")
    )
    top_items = top_n(counts, group_cols, [F.desc("cnt"), "item_id"], n).withColumn(
        "group", F.struct(*group_cols)
    )
    view_share = F.col("cnt") / F.col("views")
    return top_items.join(totals, "group").select(
        *group_cols, "rank_no", "item_id", "cnt", view_share.alias("view_share")
    )
