"""SQL equivalents of the queries in :mod:`shoplens.plans.shoppers`."""

from shoplens.plans.sql_parts import period_end

_ACTIONS = """
    SELECT *, row_number() OVER (ORDER BY epoch_s, seq) AS place FROM behavior_events
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND epoch_s IS NOT NULL
"""

PURCHASE_FUNNEL = f"""
    WITH actions AS ({_ACTIONS}),
    viewers AS (
        SELECT user_id, item_id, min(place) FILTER (behavior = 'pv') AS viewed,
               max(place) FILTER (behavior = 'buy') AS bought
        FROM actions GROUP BY user_id, item_id HAVING viewed IS NOT NULL
    ), journeys AS (
        SELECT item_id, viewed, bought, min(place) FILTER (behavior IN ('cart', 'fav') AND place > viewed) AS saved
        FROM viewers JOIN actions USING (user_id, item_id) GROUP BY user_id, item_id, viewed, bought
    )
    SELECT item_id, count(*) AS viewers, count(saved) AS savers, count(*) FILTER (bought > saved) AS buyers,
           count(*) FILTER (bought > viewed) - buyers AS direct_buyers
    FROM journeys GROUP BY item_id
"""

ABANDONED_CARTS = f"""
    WITH actions AS ({_ACTIONS})
    SELECT cart.seq AS cart_seq, cart.user_id, cart.item_id, cart.epoch_s AS cart_s, min(buy.epoch_s) AS later_buy_s
    FROM (FROM actions WHERE behavior = 'cart') cart
    LEFT JOIN (FROM actions WHERE behavior = 'buy') buy
      ON buy.user_id = cart.user_id AND buy.item_id = cart.item_id AND buy.place > cart.place
    GROUP BY cart.seq, cart.user_id, cart.item_id, cart.epoch_s
    HAVING later_buy_s IS NULL OR later_buy_s >= cart_s + 900
"""

CATEGORY_FORECAST = f"""
    WITH counts AS (
        SELECT category_id, {period_end("epoch_s", 3600)} AS t, count(*) AS views FROM behavior_events
        WHERE behavior = 'pv' AND category_id IS NOT NULL AND epoch_s IS NOT NULL GROUP BY ALL
    ), grid AS (
        SELECT category_id, unnest((SELECT generate_series(min(t), max(t), 3600) FROM counts)) AS t
        FROM (SELECT DISTINCT category_id FROM counts)
    ), series AS (
        SELECT category_id, t, coalesce(views, 0) AS y, lag(y, 24) OVER (PARTITION BY category_id ORDER BY t) AS x
        FROM grid LEFT JOIN counts USING (category_id, t)
    ), fits AS (
        SELECT category_id, if(min(x) = max(x), 0, regr_slope(y, x)) AS b, avg(y) - b * avg(x) AS a
        FROM series WHERE x IS NOT NULL GROUP BY category_id
    )
    SELECT category_id, t + 86400 AS window_end, if(a + b * y < 1e-9, 0, a + b * y) AS forecast
    FROM series JOIN fits USING (category_id) WHERE t > (SELECT max(t) - 86400 FROM counts)
"""

VIEWED_TOGETHER = """
    WITH seen AS (
        SELECT DISTINCT user_id, item_id, epoch_s FROM behavior_events
        WHERE behavior = 'pv' AND user_id IS NOT NULL AND item_id IS NOT NULL AND epoch_s IS NOT NULL
    ), audiences AS (
        SELECT item_id, count(DISTINCT user_id) AS viewers FROM seen GROUP BY ALL
    ), related AS (
        SELECT one.item_id, other.item_id AS related_item_id, count(DISTINCT user_id) AS shared_users
        FROM seen one JOIN seen other USING (user_id)
        WHERE one.item_id != other.item_id AND abs(one.epoch_s - other.epoch_s) <= 1800
        GROUP BY ALL HAVING shared_users >= 2
    ), scored AS (
        SELECT related.*, shared_users / (a.viewers + b.viewers - shared_users) AS similarity
        FROM related JOIN audiences a USING (item_id) JOIN audiences b ON b.item_id = related_item_id
    )
    SELECT item_id,
           row_number() OVER (PARTITION BY item_id ORDER BY similarity DESC, related_item_id)::INTEGER AS rank_no,
           related_item_id, shared_users, similarity
    FROM scored QUALIFY rank_no <= 10
"""

QUICK_PURCHASES = """
    SELECT user_id, item_id, seq AS view_seq, save_seq, buy_seq, epoch_s AS view_s, buy_s
    FROM (
        SELECT *, lag(behavior) OVER backwards AS next_behavior, lag(seq) OVER backwards AS save_seq,
               last_value(CASE WHEN behavior = 'buy' THEN seq END IGNORE NULLS) OVER backwards AS buy_seq,
               min(epoch_s) FILTER (behavior = 'buy') OVER backwards AS buy_s
        FROM behavior_events
        WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND epoch_s IS NOT NULL
        WINDOW backwards AS (PARTITION BY user_id, item_id ORDER BY epoch_s DESC, seq DESC)
    )
    WHERE behavior = 'pv' AND next_behavior IN ('cart', 'fav') AND buy_s::HUGEINT - epoch_s < 900
"""
