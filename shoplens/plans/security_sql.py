"""SQL equivalents of the queries in :mod:`shoplens.plans.security`."""

from shoplens.plans.ads_sql import CLICK_BLACKLIST
from shoplens.plans.orders_sql import PAY_TIMEOUTS
from shoplens.plans.sql_parts import PRECEDING_ROWS_WINDOW, local_day, window_ends

_LOGINS = """(
    SELECT *, coalesce(login_state = 'fail', false) AS failed
    FROM login_events WHERE user_id IS NOT NULL AND epoch_s IS NOT NULL
)"""

_ON_TIME_LOGINS = f"(FROM {_LOGINS} QUALIFY coalesce(max(epoch_s) OVER {PRECEDING_ROWS_WINDOW} - epoch_s, 0) < 3)"

_USER_WINDOW = "PARTITION BY user_id ORDER BY epoch_s, seq"


def _failure_streaks_sql(
    num_failures: int, longest: int, message: str, logins: str = _LOGINS
) -> str:
    return f"""
        SELECT user_id, min(epoch_s) OVER streak AS first_fail_s, epoch_s AS last_fail_s, seq AS last_seq,
               '{message}' AS message
        FROM {logins}
        WINDOW streak AS ({_USER_WINDOW} ROWS {num_failures - 1} PRECEDING)
        QUALIFY count(*) FILTER (failed) OVER streak = {num_failures} AND last_fail_s - first_fail_s <= {longest}
    """


FAIL_PAIRS = _failure_streaks_sql(2, 2, "login fail 2 times in 2s")
FAIL_TRIPLES = _failure_streaks_sql(3, 4, "login fail 3 times")
STRICT_FAIL_PAIRS = _failure_streaks_sql(2, 2, "login fail 2 times", _ON_TIME_LOGINS)

FAIL_BURSTS = f"""
    WITH RECURSIVE numbered AS MATERIALIZED (
        SELECT *, row_number() OVER ({_USER_WINDOW}) AS place,
               coalesce(lag(failed) OVER ({_USER_WINDOW}) AND epoch_s - lag(epoch_s) OVER ({_USER_WINDOW}) <= 2, false)
               AS follows_failure
        FROM {_LOGINS}
    ), walk AS (
        SELECT user_id, place, failed, epoch_s, seq AS first_seq, epoch_s AS first_fail_s
        FROM numbered WHERE failed AND NOT follows_failure
        UNION ALL
        SELECT n.user_id, n.place, n.failed, n.epoch_s,
               if(n.epoch_s > first_fail_s + 2, n.seq, first_seq),
               if(n.epoch_s > first_fail_s + 2, n.epoch_s, first_fail_s)
        FROM walk JOIN numbered n ON n.user_id = walk.user_id AND n.place = walk.place + 1
        WHERE n.follows_failure
    )
    SELECT user_id, first_seq, first_fail_s, max(epoch_s) AS last_fail_s, count(*) AS fails,
           'login fail in 2s for ' || count(*) || ' times' AS message
    FROM walk GROUP BY user_id, first_seq, first_fail_s HAVING bool_and(failed) AND count(*) >= 2
"""

TAKEOVER_SUSPECTS = f"""
    WITH numbered AS (
        SELECT *, row_number() OVER ({_USER_WINDOW}) AS place,
               count(*) FILTER (NOT failed) OVER ({_USER_WINDOW}) AS run_no
        FROM {_LOGINS}
    ), runs AS (
        SELECT user_id, max(place) + 1 AS place, count(*) AS fails, min(epoch_s) AS first_fail_s,
               max(epoch_s) AS last_fail_s, count(DISTINCT ip) AS fail_ips
        FROM (
            SELECT *, epoch_s - lag(epoch_s, 2) OVER (PARTITION BY user_id, run_no ORDER BY place) AS span
            FROM numbered WHERE failed
        )
        GROUP BY user_id, run_no HAVING min(span) < 5
    )
    SELECT user_id, seq AS success_seq, epoch_s AS success_s, ip, fails, first_fail_s, fail_ips
    FROM runs JOIN numbered USING (user_id, place)
    WHERE login_state = 'success' AND epoch_s - last_fail_s <= 60
"""

SPRAYING_ALERTS = f"""
    SELECT window_end, ip, count(DISTINCT user_id) FILTER (failed) AS failed_users,
           count(*) FILTER (failed) AS fails, count(*) AS attempts
    FROM (SELECT *, {window_ends("epoch_s", 3600, 300)} AS window_end FROM {_LOGINS} WHERE ip <> '')
    GROUP BY window_end, ip HAVING failed_users >= 10
"""

DAILY_USER_RISK = f"""
    SELECT user_id, local_day, count(*) FILTER (kind = 'ad') AS blacklisted_ads,
           count(*) FILTER (kind = 'pair') AS fail_pairs, count(*) FILTER (kind = 'triple') AS fail_triples
    FROM (
        SELECT user_id, local_day, 'ad' AS kind FROM ({CLICK_BLACKLIST})
        UNION ALL SELECT user_id, {local_day("last_fail_s")}, 'pair' FROM ({FAIL_PAIRS})
        UNION ALL SELECT user_id, {local_day("last_fail_s")}, 'triple' FROM ({FAIL_TRIPLES})
    )
    GROUP BY user_id, local_day
"""

ALERTS = f"""
    SELECT 'click_fraud' AS kind, seq AS source_seq, user_id AS subject_id, epoch_s AS alert_s FROM ({CLICK_BLACKLIST})
    UNION ALL SELECT 'login_fail', last_seq, user_id, last_fail_s FROM ({FAIL_TRIPLES})
    UNION ALL SELECT 'order_timeout', create_seq, order_id, deadline_s FROM ({PAY_TIMEOUTS}) WHERE status = 'timeout'
"""

NEW_IP_ADDRESSES = """
    SELECT seq, user_id, ip, epoch_s,
           row_number() OVER (PARTITION BY user_id ORDER BY is_news, epoch_s, seq) - 1 AS known_ips
    FROM (
        FROM (SELECT *, false AS is_news FROM login_history UNION ALL SELECT *, true FROM login_events)
        WHERE login_state = 'success' AND user_id IS NOT NULL AND epoch_s IS NOT NULL AND ip != ''
        QUALIFY row_number() OVER (PARTITION BY user_id, ip ORDER BY is_news, epoch_s, seq) = 1
    )
    QUALIFY is_news AND known_ips > 0
"""
