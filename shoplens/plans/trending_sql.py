"""SQL equivalents of the queries in :mod:`shoplens.plans.trending`."""

from shoplens.plans.ingest_sql import TYPED_BEHAVIOR, TYPED_TOPIC_BEHAVIOR
from shoplens.plans.sql_parts import local_day, period_end, top_n_per_group, window_ends

_IS_VIEW = "behavior = 'pv' AND item_id IS NOT NULL AND epoch_s IS NOT NULL"


def _windowed_views_sql(events: str = "behavior_events") -> str:
    return f"(SELECT *, {window_ends('epoch_s', 3600, 300)} AS window_end FROM {events} WHERE {_IS_VIEW})"


def _view_counts_sql(events: str = "behavior_events") -> str:
    return f"SELECT window_end, item_id, count(*) AS cnt FROM {_windowed_views_sql(events)} GROUP BY ALL"


def _hot_items_sql(events: str = "behavior_events") -> str:
    return f"SELECT window_end, rank_no, item_id, cnt FROM {top_n_per_group(_view_counts_sql(events), 'cnt DESC, item_id', 5)}"


ITEM_VIEW_COUNTS = _view_counts_sql()
HOT_ITEMS = _hot_items_sql()
HOT_ITEMS_FROM_FILES = _hot_items_sql(f"({TYPED_BEHAVIOR})")
HOT_ITEMS_FROM_TOPIC = _hot_items_sql(f"({TYPED_TOPIC_BEHAVIOR})")

HOT_ITEMS_HISTORY = (
    f"SELECT {local_day('window_end - 1')} AS local_day, * FROM ({HOT_ITEMS})"
)

LIVE_LEADERBOARD = f"""
    SELECT *, (SELECT max(epoch_s) FROM behavior_events WHERE {_IS_VIEW}) AS as_of_s
    FROM ({HOT_ITEMS})
    WHERE window_end > (SELECT max(epoch_s) FROM behavior_events WHERE {_IS_VIEW})
"""

RANK_CHANGES = f"""
    WITH boards AS ({HOT_ITEMS}), earlier AS (SELECT * REPLACE (window_end + 300 AS window_end) FROM boards)
    SELECT window_end, true AS is_add, rank_no, item_id, cnt FROM (FROM boards EXCEPT FROM earlier)
    UNION ALL
    SELECT window_end, false, rank_no, item_id, cnt FROM (FROM earlier EXCEPT FROM boards)
"""

_CATEGORY_SHARES = f"""
    SELECT *, cnt / sum(cnt) OVER (PARTITION BY window_end, category_id) AS view_share
    FROM (
        SELECT {period_end("epoch_s", 3600)} AS window_end, category_id, item_id, count(*) AS cnt
        FROM behavior_events WHERE {_IS_VIEW} GROUP BY ALL
    )
"""
HOT_ITEMS_BY_CATEGORY = f"""
    SELECT window_end, category_id, rank_no, item_id, cnt, view_share
    FROM {top_n_per_group(_CATEGORY_SHARES, "cnt DESC, item_id", 5, "window_end, category_id")}
"""

_VIEWER_COUNTS = f"""
    SELECT window_end, item_id, count(DISTINCT user_id) AS visitors, count(*) AS views
    FROM {_windowed_views_sql()} WHERE user_id IS NOT NULL GROUP BY ALL
"""
HOT_ITEMS_BY_VISITORS = f"""
    SELECT window_end, rank_no, item_id, visitors, views FROM {top_n_per_group(_VIEWER_COUNTS, "visitors DESC, item_id", 5)}
"""

_GAINS = f"""
    WITH counts AS ({ITEM_VIEW_COUNTS})
    SELECT this.*, coalesce(earlier.cnt, 0) AS previous_cnt, this.cnt - previous_cnt AS gain
    FROM counts this
    LEFT JOIN counts earlier ON earlier.item_id = this.item_id AND earlier.window_end = this.window_end - 3600
    WHERE gain > 0
"""
RISING_ITEMS = f"""
    SELECT window_end, rank_no, item_id, cnt, previous_cnt, gain FROM {top_n_per_group(_GAINS, "gain DESC, item_id", 5)}
"""

ATTENTION_CONCENTRATION = f"""
    SELECT window_end, total::BIGINT AS views, count(*) AS items,
           count(*) FILTER (100 * ahead < 50 * total) AS items_for_50,
           count(*) FILTER (100 * ahead < 90 * total) AS items_for_90
    FROM (
        SELECT window_end, sum(cnt) OVER (PARTITION BY window_end) AS total,
               sum(cnt) OVER (PARTITION BY window_end ORDER BY cnt DESC, item_id) - cnt AS ahead
        FROM ({ITEM_VIEW_COUNTS})
    )
    GROUP BY window_end, total
"""

CATEGORY_SALES = f"""
    SELECT window_end, category_id,
           count(*) FILTER (behavior = 'cart') AS carts, count(*) FILTER (behavior = 'buy') AS buys,
           count(DISTINCT user_id) AS shoppers, buys / nullif(sum(buys) OVER (PARTITION BY window_end), 0) AS buy_share
    FROM (SELECT *, {window_ends("epoch_s", 3600, 300)} AS window_end FROM behavior_events)
    WHERE behavior IN ('cart', 'buy')
    GROUP BY window_end, category_id
"""
