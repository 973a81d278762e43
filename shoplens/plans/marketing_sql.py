"""Reference SQL for the queries in :mod:`shoplens.plans.marketing`."""

from shoplens.plans.sql_parts import EPOCH_SECONDS, window_ends

_WINDOWED_EVENTS = f"""(
    SELECT channel, behavior, {window_ends(EPOCH_SECONDS, 3600, 5)} AS window_end
    FROM app_marketing WHERE epoch_ms IS NOT NULL AND behavior IS DISTINCT FROM 'UNINSTALL'
)"""


def _funnel_step_sql(previous_cte: str, behavior: str) -> str:
    return f"""
        SELECT e.channel, e.user_id, min(e.place) AS place, '{behavior}' AS step
        FROM steps e JOIN {previous_cte} p ON e.channel IS NOT DISTINCT FROM p.channel AND e.user_id = p.user_id
        WHERE e.behavior = '{behavior}' AND e.place > p.place GROUP BY e.channel, e.user_id
    """


CHANNEL_COUNTS = f"SELECT window_end, channel, behavior, count(*) AS cnt FROM {_WINDOWED_EVENTS} GROUP BY ALL"

TOTAL_COUNTS = f"""
    SELECT window_end, 'total' AS channel, 'total' AS behavior, count(*) AS cnt FROM {_WINDOWED_EVENTS} GROUP BY window_end
"""

CHANNEL_FUNNEL = f"""
    WITH steps AS (
        SELECT *, row_number() OVER (ORDER BY epoch_ms, seq) AS place
        FROM app_marketing WHERE user_id IS NOT NULL AND epoch_ms IS NOT NULL
    ), clicks AS (
        SELECT channel, user_id, min(place) AS place, 'CLICK' AS step
        FROM steps WHERE behavior = 'CLICK' GROUP BY channel, user_id
    ),
    downloads AS ({_funnel_step_sql("clicks", "DOWNLOAD")}),
    installs AS ({_funnel_step_sql("downloads", "INSTALL")}),
    uninstalls AS ({_funnel_step_sql("installs", "UNINSTALL")})
    SELECT channel, count(*) FILTER (step = 'CLICK') AS clickers, count(*) FILTER (step = 'DOWNLOAD') AS downloaders,
           count(*) FILTER (step = 'INSTALL') AS installers, count(*) FILTER (step = 'UNINSTALL') AS uninstallers,
           installers / clickers AS install_rate
    FROM (FROM clicks UNION ALL FROM downloads UNION ALL FROM installs UNION ALL FROM uninstalls)
    GROUP BY channel
"""
