"""DuckDB reference queries for the non-converter study over the default period."""

from aislewise.plans.orders_sql import END, IN_PERIOD, START, segments_between

FLAGS = (
    "shop_list, shop_details, product_clicked, product_choice_opened, "
    "add_to_cart, cart_clicked, checkout_loaded, transacted"
)
VISIT_KEY = "visitor_id, visit_id, platform"
VERTICAL_VISIT_KEY = f"session_date, {VISIT_KEY}, vertical"

IS_KNOWN_USER = "user_id NOT IN ('0', 'NOT_SET', 'not_yet')"
IS_ACTIVE = f"tribe = 'Groceries' AND greatest({FLAGS}) > 0"
IS_NON_CONVERTING = (
    "segment IN ('Y_Food_&_N_QC', 'N_Food_&_N_QC') "
    "AND add_to_cart = 0 AND cart_clicked = 0 AND checkout_loaded = 0"
)
HAS_PRODUCT_INTERACTION = (
    "greatest(searched, product_clicked, product_choice_opened) > 0"
)

MENU_SEARCH_LOG = f"""
SELECT search_ts::DATE AS search_date, {VISIT_KEY}, user_id,
       lower(business_name) AS vertical, search_text
FROM menu_searches LEFT JOIN partner_snapshots shop
  ON shop.shop_id = menu_searches.shop_id AND snapshot_date = search_ts::DATE
WHERE search_ts::DATE {IN_PERIOD}
"""

NESTED_SEARCH_LOG = f"""
SELECT search_date, {VISIT_KEY}, user_id,
       if(vertical = 'groceries', 'market', vertical) AS vertical, search_text
FROM nested_searches
JOIN (SELECT session_date AS search_date, * FROM web_sessions) USING (search_date, {VISIT_KEY})
WHERE search_date {IN_PERIOD} AND search_text IS NOT NULL
"""

UNIFIED_SEARCHES = f"{MENU_SEARCH_LOG} UNION ALL {NESTED_SEARCH_LOG}"

PLATFORM_OF_EXPORT = "MAP {'e0': 'Android', 'e1': 'iOS', 'e2': 'Web Desktop', 'e3': 'Web Mobile'}[export_id]"

SESSION_HEADERS = f"""
SELECT session_date, {VISIT_KEY}, max(country) AS country
FROM (SELECT * REPLACE ({PLATFORM_OF_EXPORT} AS platform) FROM web_sessions)
WHERE session_date {IN_PERIOD} GROUP BY ALL
"""

BROWSING_ROWS = f"""
FROM funnel_sessions WHERE session_date {IN_PERIOD} AND {IS_ACTIVE} AND {IS_KNOWN_USER}
"""

FLAGGED_BROWSING_ROWS = f"""
SELECT *, EXISTS (
    FROM ({UNIFIED_SEARCHES}) log
    WHERE log.search_date = seen.session_date AND log.visitor_id = seen.visitor_id
      AND log.visit_id = seen.visit_id AND log.platform = seen.platform
      AND log.vertical = seen.vertical)::INT AS searched
FROM ({BROWSING_ROWS}) seen
"""

_BEHAVIOUR_FLAGS = FLAGS.replace("shop_details", "shop_details, searched").split(", ")


def behaviour_between(start: str, end: str) -> str:
    """Build SQL for each user's maximum flags between two SQL dates within the default period."""
    max_exprs = ", ".join(f"max({flag}) AS {flag}" for flag in _BEHAVIOUR_FLAGS)
    return f"""
    SELECT user_id, country, vertical, {max_exprs}
    FROM ({FLAGGED_BROWSING_ROWS}) WHERE session_date BETWEEN {start} AND {end} GROUP BY ALL
    """


def user_base_between(start: str, end: str) -> str:
    """Build SQL for the user base between two SQL dates within the default period."""
    return f"""
    SELECT behaviour.*,
           coalesce(food_in_period, 0) AS food_in_period, coalesce(qc_in_period, 0) AS qc_in_period,
           coalesce(qc_before, 0) AS qc_before, coalesce(market_before, 0) AS market_before,
           coalesce(segment, 'N_Food_&_N_QC') AS segment
    FROM ({behaviour_between(start, end)}) behaviour
    LEFT JOIN ({segments_between(start, end)}) buyer ON buyer.user_id::VARCHAR = behaviour.user_id
    """


USER_BASE = user_base_between(START, END)

INTERACTION_REPORT = f"""
SELECT segment, ({HAS_PRODUCT_INTERACTION})::INT AS product_interaction, count(DISTINCT user_id) AS n_users
FROM ({USER_BASE}) WHERE {IS_NON_CONVERTING} GROUP BY ALL
"""

ENGAGED_COHORT = f"""
SELECT DISTINCT user_id FROM ({USER_BASE}) WHERE {IS_NON_CONVERTING} AND {HAS_PRODUCT_INTERACTION}
"""

SEARCHES_WITH_COUNTRY = f"""
SELECT log.*, country FROM ({UNIFIED_SEARCHES}) log
LEFT JOIN (SELECT session_date AS search_date, * FROM ({SESSION_HEADERS}))
USING (search_date, {VISIT_KEY})
"""

COHORT_SEARCHES = f"""
SELECT user_id, country, vertical, search_text
FROM ({SEARCHES_WITH_COUNTRY}) WHERE user_id IN ({ENGAGED_COHORT})
"""

STUDY_OUTPUT_COUNTS = f"""
SELECT 'user_base' AS output_name, count(*) AS n_rows, count(DISTINCT user_id) AS n_users
FROM ({USER_BASE})
UNION ALL
SELECT 'interaction_report', count(*), coalesce(sum(n_users), 0)::BIGINT FROM ({INTERACTION_REPORT})
UNION ALL
SELECT 'cohort_searches', count(*), count(DISTINCT user_id) FROM ({COHORT_SEARCHES})
"""
