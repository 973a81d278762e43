"""Reference SQL for the queries in :mod:`shoplens.plans.orders`."""

from shoplens.plans.sql_parts import local_day, period_end

_EVENTS = "(FROM order_events WHERE order_id IS NOT NULL AND epoch_s IS NOT NULL AND event_type IN ('create', 'pay'))"

_PAYMENTS = """(
    SELECT tx_id, order_id, seq AS pay_seq, epoch_s AS pay_s FROM order_events WHERE tx_id <> '' AND epoch_s IS NOT NULL
)"""

_RECEIPTS = """(
    SELECT tx_id, channel, seq AS receipt_seq, epoch_s AS receipt_s
    FROM receipt_events WHERE tx_id <> '' AND epoch_s IS NOT NULL
)"""

_ORDER_STATUS_COLUMNS = """
    min(epoch_s) FILTER (event_type = 'create') AS create_s, min(epoch_s) FILTER (event_type = 'pay') AS pay_s,
    CASE WHEN pay_s IS NULL THEN 'timeout' WHEN create_s IS NULL THEN 'paid_without_create'
         WHEN pay_s < create_s + 900 THEN 'paid' ELSE 'paid_late' END AS status
"""

ORDER_STATUS = (
    f"SELECT order_id, {_ORDER_STATUS_COLUMNS} FROM {_EVENTS} GROUP BY order_id"
)

PAY_DELAYS = f"""
    SELECT {local_day("create_s")} AS local_day, pay_s - create_s AS delay_s
    FROM ({ORDER_STATUS}) WHERE delay_s IS NOT NULL
"""

PAY_TIMEOUTS = f"""
    SELECT c.order_id, c.seq AS create_seq, c.epoch_s AS create_s, c.epoch_s + 900 AS deadline_s,
           if(count(p.seq) > 0, 'paid', 'timeout') AS status, min(p.epoch_s) AS pay_s
    FROM (FROM {_EVENTS} WHERE event_type = 'create') c
    LEFT JOIN (FROM {_EVENTS} WHERE event_type = 'pay') p
      ON p.order_id = c.order_id AND [p.epoch_s, p.seq] > [c.epoch_s, c.seq] AND p.epoch_s < c.epoch_s + 900
    GROUP BY c.order_id, c.seq, c.epoch_s
"""

STATUS_WITH_GRACE = f"""
    WITH RECURSIVE steps AS MATERIALIZED {_EVENTS}, episodes AS (
        SELECT order_id, min(epoch_s) AS opened_s FROM steps GROUP BY order_id
        UNION ALL
        SELECT order_id, min(epoch_s) FROM episodes JOIN steps USING (order_id)
        WHERE epoch_s >= opened_s + 960 GROUP BY order_id
    )
    SELECT order_id, opened_s, {_ORDER_STATUS_COLUMNS}
    FROM episodes JOIN steps USING (order_id) WHERE epoch_s >= opened_s AND epoch_s < opened_s + 960
    GROUP BY order_id, opened_s
"""

PAYMENT_RECEIPT_PAIRS = f"""
    SELECT * FROM {_PAYMENTS} JOIN {_RECEIPTS} USING (tx_id) WHERE receipt_s BETWEEN pay_s - 3 AND pay_s + 5
"""

RECONCILIATION = f"""
    WITH RECURSIVE entries AS MATERIALIZED (
        SELECT *, coalesce(pay_s, receipt_s) AS t, pay_s IS NULL AS is_receipt,
               row_number() OVER (PARTITION BY tx_id ORDER BY t, coalesce(pay_seq, receipt_seq), is_receipt) AS place
        FROM (FROM {_PAYMENTS} UNION ALL BY NAME FROM {_RECEIPTS})
    ), walk AS (
        SELECT *, false AS takes_previous FROM entries WHERE place = 1
        UNION ALL
        SELECT e.*, NOT w.takes_previous AND e.is_receipt <> w.is_receipt AND e.t - w.t <= if(w.is_receipt, 3, 5)
        FROM walk w JOIN entries e ON e.tx_id = w.tx_id AND e.place = w.place + 1
    )
    SELECT a.tx_id,
           CASE WHEN b.takes_previous THEN 'matched' WHEN a.is_receipt THEN 'unmatched_receipt'
                ELSE 'unmatched_pay' END AS status,
           coalesce(a.order_id, b.order_id) AS order_id, coalesce(a.pay_seq, b.pay_seq) AS pay_seq,
           coalesce(a.pay_s, b.pay_s) AS pay_s, coalesce(a.channel, b.channel) AS channel,
           coalesce(a.receipt_seq, b.receipt_seq) AS receipt_seq, coalesce(a.receipt_s, b.receipt_s) AS receipt_s
    FROM (FROM walk WHERE NOT takes_previous) a
    LEFT JOIN (FROM walk WHERE takes_previous) b ON b.tx_id = a.tx_id AND b.place = a.place + 1
"""

UNMATCHED_PAYMENTS = f"""
    SELECT pay_seq, order_id, tx_id, pay_s, receipt_s - pay_s AS gap_s,
           CASE WHEN gap_s IS NULL THEN 'no_receipt' WHEN gap_s < 0 THEN 'receipt_early'
                ELSE 'receipt_late' END AS reason
    FROM {_PAYMENTS} LEFT JOIN {_RECEIPTS} USING (tx_id)
    WHERE pay_seq NOT IN (SELECT pay_seq FROM ({PAYMENT_RECEIPT_PAIRS}))
    QUALIFY row_number() OVER (PARTITION BY pay_seq ORDER BY abs(gap_s), gap_s) = 1
"""

UNMATCHED_RECEIPTS = f"""
    SELECT receipt_seq, tx_id, channel, receipt_s,
           CASE WHEN tx_id NOT IN (SELECT tx_id FROM {_PAYMENTS}) THEN 'no_payment'
                WHEN receipt_seq IN (SELECT receipt_seq FROM ({PAYMENT_RECEIPT_PAIRS})) THEN 'surplus'
                ELSE 'out_of_time' END AS reason
    FROM ({RECONCILIATION}) WHERE status = 'unmatched_receipt'
"""

ORDER_SETTLEMENT = f"""
    WITH pays AS (
        SELECT order_id, tx_id, seq IN (SELECT pay_seq FROM ({PAYMENT_RECEIPT_PAIRS})) AS confirmed
        FROM {_EVENTS} WHERE event_type = 'pay' AND tx_id <> ''
    )
    SELECT order_id, create_s, pay_s, status, count(DISTINCT tx_id) AS tx_count,
           count(DISTINCT tx_id) FILTER (confirmed) AS confirmed_count,
           status = 'paid' AND tx_count = 1 AND confirmed_count = 1 AS settled
    FROM ({ORDER_STATUS}) LEFT JOIN pays USING (order_id) GROUP BY order_id, create_s, pay_s, status
"""

CHANNEL_HEALTH = f"""
    SELECT {period_end("receipt_s", 3600)} AS window_end, channel, count(*) AS receipts,
           count(*) FILTER (lag_s BETWEEN -3 AND 5) AS timely, count(*) - count(lag_s) AS orphans,
           avg(lag_s) AS mean_lag_s, max(lag_s) AS max_lag_s
    FROM (
        SELECT channel, receipt_s, receipt_s - pay_s AS lag_s FROM {_RECEIPTS} LEFT JOIN {_PAYMENTS} USING (tx_id)
        QUALIFY row_number() OVER (PARTITION BY receipt_seq ORDER BY abs(lag_s), pay_s) = 1
    )
    GROUP BY window_end, channel
"""

ORDER_BACKLOG = f"""
    SELECT minute_s, count(*) AS waiting, count(*) FILTER (status <> 'paid') AS will_time_out
    FROM (
        SELECT status, unnest(range({period_end("create_s - 1", 60)}, least(pay_s, create_s + 900), 60)) AS minute_s
        FROM ({ORDER_STATUS}) WHERE create_s IS NOT NULL
    )
    GROUP BY minute_s
"""
