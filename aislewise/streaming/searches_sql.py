"""DuckDB reference queries for the final output of the search streaming jobs."""

from aislewise.functions.text_sql import with_search_term
from aislewise.plans.shops_sql import DAILY_VERTICALS
from aislewise.plans.study_sql import IS_KNOWN_USER, VISIT_KEY

MENU_SEARCH_COUNTS = f"""
SELECT date_trunc('hour', search_ts) AS hour_start, vertical, count(*) AS n_searches,
       count(*) FILTER (coalesce(search_text, '') = '') AS n_without_text
FROM (SELECT DISTINCT * EXCLUDE (loaded_at), search_ts::DATE AS snapshot_date FROM menu_searches)
LEFT JOIN ({DAILY_VERTICALS}) USING (shop_id, snapshot_date)
WHERE search_ts IS NOT NULL GROUP BY ALL
"""

ABANDONED_SEARCHES = f"""
WITH abandoned AS (
    SELECT session_date, {VISIT_KEY} FROM funnel_sessions WHERE tribe = 'Groceries' GROUP BY ALL
    HAVING count(*) FILTER (greatest(add_to_cart, cart_clicked, checkout_loaded) > 0) = 0)
SELECT session_date, {VISIT_KEY}, user_id, max(search_ts) AS last_search_ts,
       first(search_text ORDER BY search_ts DESC, search_text DESC) AS last_search_text
FROM (SELECT *, search_ts::DATE AS session_date FROM menu_searches)
JOIN abandoned USING (session_date, {VISIT_KEY})
WHERE search_text IS NOT NULL AND {IS_KNOWN_USER} GROUP BY ALL
"""

SEARCHES_WITH_TERMS = f"""
SELECT search_ts, user_id, search_text, term FROM {with_search_term("FROM menu_searches")}
"""
