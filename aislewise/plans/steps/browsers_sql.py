"""DuckDB reference queries for the browsing steps over the default period."""

from aislewise.plans.audiences_sql import USER_BASE_ACCOUNTS
from aislewise.plans.orders_sql import END, START
from aislewise.plans.study_sql import (
    IS_ACTIVE,
    IS_KNOWN_USER,
    IS_NON_CONVERTING,
    HAS_PRODUCT_INTERACTION,
    USER_BASE,
    behaviour_between,
)

KNOWN_USER_ROWS = f"SELECT * FROM funnel_sessions WHERE {IS_KNOWN_USER}"

ACTIVE_GROCERY_ROWS = f"SELECT * FROM funnel_sessions WHERE {IS_ACTIVE}"

BROWSER_BEHAVIOUR = behaviour_between(START, END)

BROWSER_COUNTS = (
    f"SELECT country, vertical, count(*) AS n_users FROM ({USER_BASE}) GROUP BY ALL"
)

BROWSER_SEGMENTS = f"""
SELECT DISTINCT user_id, food_in_period, qc_in_period, qc_before, market_before, segment
FROM ({USER_BASE})
"""

BROWSER_ACCOUNTS = f"""
SELECT DISTINCT * EXCLUDE (country, vertical, segment) FROM ({USER_BASE_ACCOUNTS})
"""

NON_CONVERTING_ROWS = f"SELECT * FROM ({USER_BASE}) WHERE {IS_NON_CONVERTING}"

PRODUCT_INTERACTIONS = f"""
SELECT *, ({HAS_PRODUCT_INTERACTION})::INT AS product_interaction FROM ({USER_BASE})
"""
