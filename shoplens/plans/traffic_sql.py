"""SQL equivalents of the queries in :mod:`shoplens.plans.traffic`."""

from shoplens.plans.sql_parts import local_day, period_end, window_ends

_HOUR_END = period_end("epoch_s", 3600)
_VIEWS = f"(SELECT *, {_HOUR_END} AS window_end FROM behavior_events WHERE behavior = 'pv' AND epoch_s IS NOT NULL)"
_VISITS = f"(SELECT * FROM {_VIEWS} WHERE user_id IS NOT NULL)"


def _bitmap_offset_sql(bits: str = "536870912") -> str:
    char_codes = "[ascii(c)::BIGINT FOR c IN string_split(user_id::VARCHAR, '')]"
    return f"list_reduce(list_prepend(0, {char_codes}), lambda h, code: (h * 61 + code) % {bits})"


PAGE_VIEWS = f"SELECT 'pv' AS metric, window_end, count(*) AS cnt FROM {_VIEWS} GROUP BY window_end"

UNIQUE_VISITORS = f"""
    SELECT 'uv' AS metric, window_end, count(DISTINCT user_id) AS cnt FROM {_VISITS} GROUP BY window_end
"""

BITMAP_VISITORS = f"""
    SELECT 'uv' AS metric, window_end, count(DISTINCT {_bitmap_offset_sql()}) AS cnt FROM {_VISITS} GROUP BY window_end
"""

SLIDING_VISITORS = f"""
    SELECT window_end, count(DISTINCT user_id) AS visitors
    FROM (SELECT user_id, {window_ends("epoch_s", 3600, 300)} AS window_end FROM {_VISITS}) GROUP BY window_end
"""

VIEWS_AND_VISITORS = f"""
    SELECT window_end, count(*) AS views, count(DISTINCT user_id) AS visitors FROM {_VIEWS} GROUP BY window_end
"""

RUNNING_VISITORS = f"""
    SELECT window_end, row_number() OVER (PARTITION BY window_end ORDER BY epoch_s, seq) AS cnt,
           seq, user_id, epoch_s, bit_offset
    FROM (
        SELECT * FROM (SELECT *, {_bitmap_offset_sql()} AS bit_offset FROM {_VISITS})
        QUALIFY row_number() OVER (PARTITION BY window_end, bit_offset ORDER BY epoch_s, seq) = 1
    )
"""

BITMAP_SIZE_AUDIT = f"""
    SELECT window_end, bitmap_bits, count(DISTINCT user_id) AS visitors,
           count(DISTINCT {_bitmap_offset_sql("bitmap_bits")}) AS bits_set, (visitors - bits_set) / visitors AS undercount
    FROM (SELECT *, unnest([1024, 65536, 4194304, 536870912])::BIGINT AS bitmap_bits FROM {_VISITS})
    GROUP BY window_end, bitmap_bits
"""

TRAFFIC_ROLLUP = f"""
    SELECT grain, period_end,
           count(*) FILTER (behavior = 'pv') AS views, count(DISTINCT user_id) FILTER (behavior = 'pv') AS visitors,
           count(*) FILTER (behavior = 'buy') AS buys, count(DISTINCT user_id) FILTER (behavior = 'buy') AS buyers,
           views / nullif(visitors, 0) AS views_per_visitor
    FROM (
        SELECT *, unnest(['hour', 'day', 'all']) AS grain,
               unnest([{_HOUR_END}, {period_end("epoch_s", 86400, 28800)}, NULL]) AS period_end
        FROM behavior_events WHERE behavior IN ('pv', 'buy') AND epoch_s IS NOT NULL
    )
    GROUP BY grain, period_end
"""

VISITOR_RETENTION = f"""
    WITH days AS (SELECT DISTINCT user_id, {local_day("epoch_s")} AS local_day FROM {_VISITS}),
    members AS (
        SELECT *, count(*) OVER (PARTITION BY cohort_day) AS cohort_size
        FROM (SELECT user_id, min(local_day) AS cohort_day FROM days GROUP BY user_id)
    )
    SELECT cohort_day, (local_day - cohort_day)::INTEGER AS days_later, count(*) AS visitors, cohort_size,
           count(*) / cohort_size AS retention
    FROM days JOIN members USING (user_id) GROUP BY cohort_day, days_later, cohort_size
"""

USER_SESSIONS = """
    SELECT user_id, min(epoch_s) AS start_s, max(epoch_s) AS end_s, count(*) AS actions,
           count(*) FILTER (behavior = 'pv') AS views, count(*) FILTER (behavior = 'buy') AS buys
    FROM (
        SELECT *, count(*) FILTER (idle > 1800) OVER (PARTITION BY user_id ORDER BY epoch_s, seq) AS session_no
        FROM (
            SELECT *, epoch_s - lag(epoch_s) OVER (PARTITION BY user_id ORDER BY epoch_s, seq) AS idle
            FROM behavior_events WHERE user_id IS NOT NULL AND epoch_s IS NOT NULL
        )
    )
    GROUP BY user_id, session_no
"""
