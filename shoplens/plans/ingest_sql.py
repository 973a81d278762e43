"""Reference SQL for the queries in :mod:`shoplens.plans.ingest`."""

from shoplens.plans.sql_parts import PRECEDING_ROWS_WINDOW


def _parse_integer_sql(position: int, sql_type: str = "BIGINT") -> str:
    return f"CASE WHEN regexp_full_match(f[{position}], '[+-]?[0-9]+') THEN try_cast(f[{position}] AS {sql_type}) END"


def _parse_lines_sql(lines: str, **fields: str) -> str:
    columns = (
        f"{f'f[{position}]' if sql_type == 'TEXT' else _parse_integer_sql(position, sql_type)} AS {name}"
        for position, (name, sql_type) in enumerate(fields.items(), start=1)
    )
    return f"""
        SELECT * FROM (SELECT seq, {", ".join(columns)} FROM (SELECT seq, string_split(line, ',') AS f FROM {lines}))
        WHERE {" AND ".join(f"{name} IS NOT NULL" for name in fields)}
    """


def _feed_health_sql(table: str, time_ms: str) -> str:
    return f"""
        SELECT '{table}' AS feed, count(*) AS total_rows, count(*) - count(t) AS untimed,
               count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (seq) FROM {table})) AS repeats,
               count(*) FILTER (behind > 0) AS out_of_order, count(*) FILTER (behind > 3000) AS over_3s,
               count(*) FILTER (behind > 60000) AS over_60s, greatest(max(behind), 0) AS max_lag_ms
        FROM (SELECT {time_ms} AS t, max({time_ms}) OVER {PRECEDING_ROWS_WINDOW} - {time_ms} AS behind FROM {table})
        HAVING count(*) > 0
    """


_BEHAVIOR_FIELDS = dict(
    user_id="BIGINT",
    item_id="BIGINT",
    category_id="INTEGER",
    behavior="TEXT",
    epoch_s="BIGINT",
)

TYPED_BEHAVIOR = _parse_lines_sql(
    "feed_lines WHERE feed = 'behavior'", **_BEHAVIOR_FIELDS
)

TYPED_TOPIC_BEHAVIOR = _parse_lines_sql(
    "(SELECT DISTINCT topic_partition, msg_offset AS seq, payload AS line FROM behavior_topic)",
    **_BEHAVIOR_FIELDS,
)

TYPED_AD_CLICKS = _parse_lines_sql(
    "feed_lines WHERE feed = 'ad_click'",
    user_id="BIGINT",
    ad_id="BIGINT",
    province="TEXT",
    city="TEXT",
    epoch_s="BIGINT",
)

TYPED_LOGINS = _parse_lines_sql(
    "feed_lines WHERE feed = 'login'",
    user_id="BIGINT",
    ip="TEXT",
    login_state="TEXT",
    epoch_s="BIGINT",
)

TYPED_ORDERS = _parse_lines_sql(
    "feed_lines WHERE feed = 'order'",
    order_id="BIGINT",
    event_type="TEXT",
    tx_id="TEXT",
    epoch_s="BIGINT",
)

TYPED_RECEIPTS = _parse_lines_sql(
    "feed_lines WHERE feed = 'receipt'", tx_id="TEXT", channel="TEXT", epoch_s="BIGINT"
)

TYPED_ACCESS_LOG = r"""
    SELECT seq, f[1] AS ip, f[2] AS user_name,
           epoch_ms(local_time) - if(f[5][1] = '-', -1, 1) * (hours * 60 + minutes) * 60000 AS epoch_ms,
           f[6] AS http_method, f[7] AS url
    FROM (
        SELECT seq, string_split(line, ' ') AS f, try_strptime(f[4], '%d/%m/%Y:%H:%M:%S') AS local_time,
               try_cast(f[5][2:3] AS BIGINT) AS hours, try_cast(f[5][4:5] AS BIGINT) AS minutes
        FROM access_lines
    )
    WHERE regexp_full_match(f[4], '\d\d/\d\d/\d{4}:\d\d:\d\d:\d\d') AND local_time IS NOT NULL
      AND regexp_full_match(f[5], '[+-]\d{4}') AND minutes < 60 AND hours * 60 + minutes <= 1080 AND f[7] <> ''
"""

REJECTED_LINES = """
    WITH layouts(feed, kinds) AS (
        VALUES ('behavior', 'LLITL'), ('ad_click', 'LLTTL'), ('login', 'LTTL'), ('order', 'LTTL'), ('receipt', 'TTL')
    ), split AS (
        SELECT *, string_split(line, ',') AS f FROM feed_lines LEFT JOIN layouts USING (feed)
    ), bad_numbers AS (
        SELECT seq, min(i)::INTEGER AS field_no
        FROM (SELECT *, unnest(range(1, length(kinds) + 1)) AS i FROM split WHERE len(f) >= length(kinds))
        WHERE kinds[i] <> 'T' AND (
            NOT regexp_full_match(f[i], '[+-]?[0-9]+') OR try_cast(f[i] AS BIGINT) IS NULL
            OR (kinds[i] = 'I' AND try_cast(f[i] AS INTEGER) IS NULL)
        )
        GROUP BY seq
    )
    SELECT seq, feed, file_name, line,
           CASE WHEN kinds IS NULL THEN 'unknown_feed' WHEN len(f) < length(kinds) THEN 'too_few_fields'
                WHEN field_no IS NOT NULL THEN 'bad_number' END AS reason,
           field_no
    FROM split LEFT JOIN bad_numbers USING (seq)
    WHERE reason IS NOT NULL
"""

BEHAVIOR_MESSAGES = """
    SELECT seq, 'hotitems' AS topic, NULL::VARCHAR AS msg_key, line AS payload FROM feed_lines WHERE feed = 'behavior'
"""

TOPIC_OFFSETS = """
    SELECT topic_partition, count(*) AS messages, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
           last_offset - first_offset + 1 - messages AS missing_offsets, count(*) - count(payload) AS null_payloads
    FROM (SELECT DISTINCT topic_partition, msg_offset, payload FROM behavior_topic)
    GROUP BY topic_partition
"""

DISTINCT_BEHAVIOR = (
    "SELECT DISTINCT * EXCLUDE (seq) FROM behavior_events WHERE epoch_s IS NOT NULL"
)

FEED_HEALTH = " UNION ALL ".join(
    [
        *(
            _feed_health_sql(table, "epoch_ms")
            for table in ("web_requests", "app_marketing")
        ),
        *(
            _feed_health_sql(table, "epoch_s * 1000")
            for table in (
                "behavior_events",
                "ad_clicks",
                "login_events",
                "order_events",
                "receipt_events",
            )
        ),
    ]
)
