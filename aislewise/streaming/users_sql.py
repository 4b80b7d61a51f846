"""DuckDB reference queries for the final output of the per-user streams over the default period."""

from aislewise.plans.orders_sql import IN_PERIOD, IS_COUNTED, IS_QC, USER_ORDER_SEGMENTS
from aislewise.plans.study_sql import BROWSING_ROWS, FLAGS

FUNNEL_FLAGS = f"""
SELECT user_id, country, vertical, max(COLUMNS({FLAGS.split(", ")})), max(session_date) AS last_day
FROM ({BROWSING_ROWS}) GROUP BY ALL
"""

USER_SEGMENTS = f"""
SELECT * FROM ({USER_ORDER_SEGMENTS})
LEFT JOIN (SELECT user_id, min(order_date) AS first_qc_day FROM customer_orders
           WHERE order_date {IN_PERIOD} AND {IS_QC} GROUP BY ALL) USING (user_id)
"""

PURCHASE_LATENCY = f"""
WITH placed AS (
    SELECT DISTINCT user_id, order_id, ordered_at FROM customer_orders
    WHERE order_date {IN_PERIOD} AND {IS_COUNTED}),
gaps AS (
    SELECT *, row_number() OVER by_time AS turn,
           coalesce(ordered_at::DATE - (lag(ordered_at) OVER by_time)::DATE, 0)::INT AS gap
    FROM placed WHERE COLUMNS(*) IS NOT NULL
    WINDOW by_time AS (PARTITION BY user_id ORDER BY ordered_at, order_id))
SELECT user_id, count(*) AS n_orders, max(ordered_at) AS last_ordered_at,
       arg_max(gap, turn) AS last_latency_days, max(gap) AS max_latency_days
FROM gaps GROUP BY ALL
"""
