"""Reference SQL for the queries in :mod:`shoplens.plans.ads`."""

from shoplens.plans.sql_parts import local_day, window_ends

_WINDOWED_CLICKS = f"(SELECT *, {window_ends('epoch_s', 3600, 300)} AS window_end FROM ad_clicks WHERE epoch_s IS NOT NULL)"

_NUMBERED_CLICKS = f"""(
    SELECT *, {local_day("epoch_s")} AS local_day,
           row_number() OVER (PARTITION BY user_id, ad_id, local_day ORDER BY epoch_s, seq)::INTEGER AS click_no
    FROM ad_clicks WHERE user_id IS NOT NULL AND ad_id IS NOT NULL AND epoch_s IS NOT NULL
)"""

CLICKS_BY_PROVINCE = (
    f"SELECT window_end, province, count(*) AS cnt FROM {_WINDOWED_CLICKS} GROUP BY ALL"
)

CAPPED_CLICKS = f"SELECT * FROM {_NUMBERED_CLICKS} WHERE click_no <= 100"

CLICK_BLACKLIST = f"""
    SELECT user_id, ad_id, local_day, seq, epoch_s, 'click over 100 times.' AS message
    FROM {_NUMBERED_CLICKS} WHERE click_no = 101
"""

BLOCKED_CLICKS = f"""
    SELECT c.seq, c.user_id, c.ad_id, c.epoch_s, {local_day("c.epoch_s")} AS local_day, count(*) AS listed_ads
    FROM ad_clicks c JOIN ({CLICK_BLACKLIST}) listed
      ON listed.user_id = c.user_id AND listed.local_day + 1 = {local_day("c.epoch_s")}
    GROUP BY c.seq, c.user_id, c.ad_id, c.epoch_s
"""

CLEAN_CLICKS_BY_PROVINCE = f"""
    SELECT window_end, province, count(*) AS raw_cnt, count(*) FILTER (click_no > 100) AS blocked_cnt,
           raw_cnt - blocked_cnt AS clean_cnt
    FROM {_WINDOWED_CLICKS} LEFT JOIN (SELECT seq, click_no FROM {_NUMBERED_CLICKS}) USING (seq)
    GROUP BY window_end, province
"""

DAILY_BILLING = f"""
    SELECT *, row_number() OVER (PARTITION BY local_day ORDER BY billable_clicks DESC, ad_id)::INTEGER AS rank_no
    FROM (
        SELECT local_day, ad_id, count(*) AS total_clicks, count(*) FILTER (click_no <= 100) AS billable_clicks,
               count(DISTINCT user_id) AS clickers, count(*) FILTER (click_no = 101) AS blacklisted_users
        FROM {_NUMBERED_CLICKS} GROUP BY local_day, ad_id
    )
"""

PURCHASE_ATTRIBUTION = f"""
    SELECT buy.seq AS buy_seq, buy.user_id, buy.item_id, buy.epoch_s AS buy_s,
           click.seq AS click_seq, click.ad_id, click.epoch_s AS click_s
    FROM (FROM behavior_events WHERE behavior = 'buy' AND user_id IS NOT NULL AND epoch_s IS NOT NULL) buy
    LEFT JOIN ({CAPPED_CLICKS}) click
      ON click.user_id = buy.user_id AND click.epoch_s BETWEEN buy.epoch_s - 86400 AND buy.epoch_s
    QUALIFY row_number() OVER (PARTITION BY buy.seq ORDER BY click.epoch_s DESC, click.seq DESC) = 1
"""

LIMIT_BACKTEST = f"""
    WITH tallies AS (SELECT user_id, count(*) AS tally FROM {_NUMBERED_CLICKS} GROUP BY user_id, ad_id, local_day),
    peaks AS (SELECT max(tally) AS peak, is_fraud FROM tallies LEFT JOIN click_reviews USING (user_id)
              GROUP BY user_id, is_fraud)
    SELECT *, fraud_listed / nullif(fraud_listed + honest_listed, 0) AS fraud_precision,
           fraud_listed / nullif(fraud_listed + fraud_missed, 0) AS fraud_recall
    FROM (
        SELECT click_limit,
               (SELECT count(*) FROM peaks WHERE peak > click_limit) AS listed_users,
               (SELECT coalesce(sum(greatest(tally - click_limit, 0)), 0) FROM tallies)::BIGINT AS dropped_clicks,
               (SELECT count(*) FROM peaks WHERE peak > click_limit AND is_fraud) AS fraud_listed,
               (SELECT count(*) FROM peaks WHERE peak > click_limit AND NOT is_fraud) AS honest_listed,
               (SELECT count(*) FROM peaks WHERE peak <= click_limit AND is_fraud) AS fraud_missed
        FROM (SELECT peak AS click_limit FROM peaks UNION SELECT 100)
    )
"""
