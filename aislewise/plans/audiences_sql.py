"""DuckDB SQL equivalents of the audience jobs for the default period."""

from aislewise.plans.orders_sql import END, IS_QC, START, USER_ORDER_SEGMENTS
from aislewise.plans.study_sql import (
    ENGAGED_COHORT,
    IS_KNOWN_USER,
    HAS_PRODUCT_INTERACTION,
    USER_BASE,
    user_base_between,
)

NON_DELETED_USERS = """
SELECT DISTINCT user_id, customer_id, registered_date FROM app_users WHERE NOT is_deleted
"""

USER_BASE_ACCOUNTS = f"""
SELECT base.user_id, country, vertical, segment, customer_id, registered_date,
       account.user_id IS NOT NULL AS has_live_account
FROM ({USER_BASE}) base LEFT JOIN ({NON_DELETED_USERS}) account ON account.user_id::VARCHAR = base.user_id
"""

STRICT_NON_CONVERTERS = f"""
SELECT user_id, segment, qc_before,
       list_sort(list_distinct(list(vertical) FILTER ({HAS_PRODUCT_INTERACTION}))) AS verticals
FROM ({USER_BASE})
WHERE user_id IN ({ENGAGED_COHORT}) AND user_id IN (SELECT user_id::VARCHAR FROM ({NON_DELETED_USERS}))
GROUP BY ALL
HAVING max(greatest(add_to_cart, cart_clicked, checkout_loaded, transacted)) <= 0
"""

BROWSERS = f"""
SELECT DISTINCT user_id, segment, qc_before, market_before,
       user_id IN ({ENGAGED_COHORT}) AS is_engaged
FROM ({USER_BASE})
"""

SEGMENT_HISTORY_OVERVIEW = f"""
SELECT *, n_users / sum(n_users) OVER (PARTITION BY segment) AS user_share
FROM (SELECT segment,
             if(market_before = 1, 'market', if(qc_before = 1, 'other_qc', 'none')) AS qc_history,
             count(*) AS n_users, count(*) FILTER (is_engaged) AS n_engaged
      FROM ({BROWSERS}) GROUP BY ALL)
"""

SEGMENT_TRANSITIONS = f"""
WITH september AS (
    SELECT DISTINCT user_id, segment FROM ({user_base_between(START, "DATE '2022-09-30'")})),
october AS (
    SELECT DISTINCT user_id, segment FROM ({user_base_between("DATE '2022-10-01'", END)}))
SELECT *, n_users / sum(n_users) OVER (PARTITION BY from_segment) AS user_share
FROM (SELECT coalesce(september.segment, 'absent') AS from_segment,
             coalesce(october.segment, 'absent') AS to_segment, count(*) AS n_users
      FROM september FULL JOIN october USING (user_id) GROUP BY ALL)
"""

LATER_BUYERS = f"""
SELECT user_id::VARCHAR AS user_id, min(order_date) AS first_day FROM customer_orders
WHERE {IS_QC} AND order_date BETWEEN DATE '2022-11-01' AND DATE '2022-11-30' GROUP BY ALL
"""

COHORT_LATER_CONVERSION = f"""
SELECT segment, is_engaged, count(*) AS n_users, count(first_day) AS n_converted,
       count(first_day) / count(*) AS conversion, avg(first_day - {END}) AS mean_days
FROM ({BROWSERS}) LEFT JOIN ({LATER_BUYERS}) USING (user_id) GROUP BY ALL
"""

VISITOR_IDENTITY_GROUPS = f"""
WITH RECURSIVE links AS (
    SELECT DISTINCT visitor_id, user_id FROM web_sessions
    WHERE visitor_id IS NOT NULL AND {IS_KNOWN_USER}),
sharers AS (
    SELECT DISTINCT a.user_id, b.user_id AS other FROM links a JOIN links b USING (visitor_id)),
reached(user_id, origin) AS (
    SELECT user_id, user_id FROM links
    UNION
    SELECT other, origin FROM reached JOIN sharers USING (user_id) WHERE origin < other),
members AS (SELECT user_id, min(origin) AS group_id FROM reached GROUP BY ALL),
buyers AS (SELECT user_id::VARCHAR FROM ({USER_ORDER_SEGMENTS}) WHERE qc_in_period = 1),
totals AS (
    SELECT group_id, count(DISTINCT user_id) AS n_users, count(DISTINCT visitor_id) AS n_visitors,
           bool_or(user_id IN (FROM buyers)) AS group_has_qc
    FROM members JOIN links USING (user_id) GROUP BY ALL)
SELECT * FROM members JOIN totals USING (group_id)
"""
