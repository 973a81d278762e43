"""SQL equivalents of the queries in :mod:`shoplens.plans.pages`."""

from shoplens.plans.ingest_sql import TYPED_ACCESS_LOG
from shoplens.plans.sql_parts import (
    PRECEDING_ROWS_WINDOW,
    EPOCH_SECONDS,
    floor_to,
    period_end,
    top_n_per_group,
    window_ends,
)

_IS_ON_TIME = "watermark_ms IS NULL OR watermark_ms < window_end * 1000"
_IS_WITHIN_ALLOWED_LATENESS = (
    "watermark_ms IS NULL OR watermark_ms < (window_end + 60) * 1000"
)


def _page_requests_sql(requests: str = "web_requests") -> str:
    return rf"""(
        SELECT * FROM (SELECT *, max(epoch_ms) OVER {PRECEDING_ROWS_WINDOW} - 1000 AS watermark_ms FROM {requests})
        WHERE http_method = 'GET' AND epoch_ms IS NOT NULL AND NOT regexp_matches(url, '\.(css|js|png|ico)$')
    )"""


def _windowed_requests_sql(requests: str = "web_requests") -> str:
    return f"(SELECT *, {window_ends(EPOCH_SECONDS, 600, 5)} AS window_end FROM {_page_requests_sql(requests)})"


def _url_counts_sql(predicate: str = "true", requests: str = "web_requests") -> str:
    return f"SELECT window_end, url, count(*) AS cnt FROM {_windowed_requests_sql(requests)} WHERE {predicate} GROUP BY ALL"


def _top_pages_sql(counts_sql: str) -> str:
    return f"SELECT window_end, rank_no, url, cnt FROM {top_n_per_group(counts_sql, 'cnt DESC, url', 3)}"


HOURLY_URL_COUNTS = f"""
    SELECT {period_end(EPOCH_SECONDS, 3600)} AS window_end, url, count(*) AS cnt FROM {_page_requests_sql()} GROUP BY ALL
"""

URL_VIEW_COUNTS = _url_counts_sql()
HOT_PAGES = _top_pages_sql(
    _url_counts_sql(_IS_WITHIN_ALLOWED_LATENESS, f"({TYPED_ACCESS_LOG})")
)

TOO_LATE_REQUESTS = f"""
    SELECT seq, {EPOCH_SECONDS} AS epoch_s, ip, url, watermark_ms // 1000 AS watermark_s
    FROM {_page_requests_sql(f"({TYPED_ACCESS_LOG})")} WHERE {floor_to("epoch_ms", 5000)} + 660000 <= watermark_ms
"""

PAGE_REPORTS = f"""
    SELECT window_end,
           'Window end: ' || strftime(make_timestamp(window_end * 1000000), '%Y-%m-%d %H:%M:%S.0') || chr(10)
           || string_agg('No ' || rank_no || ': URL = ' || url || ' count = ' || cnt, chr(10) ORDER BY rank_no)
           AS report
    FROM ({_top_pages_sql(URL_VIEW_COUNTS)}) GROUP BY window_end
"""

REQUEST_LATENESS = f"""
    SELECT seq, url, epoch_ms, watermark_ms,
           CASE WHEN {floor_to("epoch_ms", 5000)} + 660000 <= watermark_ms THEN 'too_late'
                WHEN {floor_to("epoch_ms", 5000)} + 5000 <= watermark_ms THEN 'late' ELSE 'on_time' END AS status
    FROM {_page_requests_sql()}
"""

LATE_COUNT_UPDATES = f"""
    SELECT seq, window_end, url, row_number() OVER (PARTITION BY window_end, url ORDER BY seq) AS cnt
    FROM {_windowed_requests_sql()}
    QUALIFY watermark_ms >= window_end * 1000 AND watermark_ms < (window_end + 60) * 1000
"""

PAGE_REVISIONS = f"""
    SELECT window_end, rank_no, published.url AS first_url, published.cnt AS first_cnt,
           settled.url AS final_url, settled.cnt AS final_cnt
    FROM ({_top_pages_sql(_url_counts_sql(_IS_WITHIN_ALLOWED_LATENESS))}) settled
    LEFT JOIN ({_top_pages_sql(_url_counts_sql(_IS_ON_TIME))}) published USING (window_end, rank_no)
    WHERE first_url IS DISTINCT FROM final_url OR first_cnt IS DISTINCT FROM final_cnt
"""

PAGE_TRANSITIONS = f"""
    SELECT from_url, url AS to_url, count(*) AS moves,
           count(*) / sum(count(*)) OVER (PARTITION BY from_url) AS exit_share
    FROM (
        SELECT url, lag(url) OVER visit AS from_url, epoch_ms - lag(epoch_ms) OVER visit AS pause
        FROM {_page_requests_sql()} WHERE ip IS NOT NULL
        WINDOW visit AS (PARTITION BY ip ORDER BY epoch_ms, seq)
    )
    WHERE from_url <> url AND pause <= 1800000
    GROUP BY from_url, url
"""

PAGE_IMPORTANCE = f"""
    WITH RECURSIVE moves AS MATERIALIZED ({PAGE_TRANSITIONS}),
    urls AS MATERIALIZED (
        SELECT url, count(*) OVER () AS n FROM (SELECT from_url AS url FROM moves UNION SELECT to_url FROM moves)
    ),
    scores(step, url, score) AS (
        SELECT 0, url, 1.0::DOUBLE / n FROM urls
        UNION ALL (
            WITH passed AS (
                SELECT step, to_url, sum(score * coalesce(exit_share, 1)) AS amount
                FROM scores LEFT JOIN moves ON url = from_url WHERE step < 20 GROUP BY ALL
            )
            SELECT (SELECT max(step) FROM passed) + 1, url,
                   0.15 / n + 0.85 * (
                       coalesce(amount, 0) + (SELECT coalesce(sum(amount), 0) FROM passed WHERE to_url IS NULL) / n
                   )
            FROM urls LEFT JOIN passed ON url = to_url WHERE EXISTS (FROM passed)
        )
    )
    SELECT url, score FROM scores WHERE step = 20
"""
