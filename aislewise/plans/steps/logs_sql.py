"""DuckDB reference queries for the search steps over the default period."""

from aislewise.plans.orders_sql import IN_PERIOD
from aislewise.plans.study_sql import (
    ENGAGED_COHORT,
    PLATFORM_OF_EXPORT,
    UNIFIED_SEARCHES,
    VISIT_KEY,
)

PERIOD_MENU_SEARCHES = f"""
SELECT *, search_ts::DATE AS search_date FROM menu_searches WHERE search_date {IN_PERIOD}
"""

RENAMED_VERTICALS = """
SELECT *, if(vertical = 'groceries', 'market', vertical) AS funnel_vertical FROM nested_searches
"""

PERIOD_NESTED_SEARCHES = f"""
SELECT search_date, {VISIT_KEY}, funnel_vertical AS vertical, search_text FROM ({RENAMED_VERTICALS})
WHERE search_date {IN_PERIOD} AND search_text IS NOT NULL
"""

SEARCH_AND_LOAD_DAYS = """
SELECT search_ts::DATE AS search_date, loaded_at::DATE AS load_date, count(*) AS n_rows
FROM menu_searches GROUP BY ALL
"""

SNAPSHOT_VERTICALS = """
SELECT shop_id, snapshot_date AS search_date, lower(business_name) AS vertical
FROM partner_snapshots
"""

KEYED_SESSION_USERS = f"""
SELECT session_date AS search_date, {VISIT_KEY}, user_id FROM web_sessions
WHERE session_date {IN_PERIOD}
"""

FEED_PLATFORMS = f"""
SELECT session_date, {VISIT_KEY}, export_id, {PLATFORM_OF_EXPORT} AS feed_platform FROM web_sessions
"""

MEMBER_SEARCHES = (
    f"SELECT * FROM ({UNIFIED_SEARCHES}) WHERE user_id IN ({ENGAGED_COHORT})"
)
