"""DuckDB reference queries for the order jobs over the default period."""

from aislewise.functions.text_sql import with_search_term

START = "DATE '2022-09-01'"
END = "DATE '2022-10-31'"
IN_PERIOD = f"BETWEEN {START} AND {END}"

QC_COUNTERS = "n_market, n_pharmacy, n_drinks, n_pets, n_shops, n_flowers, n_kiosks"
IS_COUNTED = "business_type_id NOT IN (0, 9, 10, 11, 13)"
IS_FOOD = f"({IS_COUNTED} AND greatest(n_restaurant, n_coffee) > 0)"
IS_QC = f"({IS_COUNTED} AND greatest({QC_COUNTERS}) > 0)"


def segments_between(start: str, end: str) -> str:
    """Build a query for each ordering user's flags and segment between two SQL dates, inclusive."""
    in_period = f"order_date BETWEEN {start} AND {end}"
    is_prior_qc = f"order_date < {start} AND business_type_id NOT IN (1, 7) AND {IS_QC}"
    return f"""
    SELECT user_id,
           (count(*) FILTER ({in_period} AND {IS_FOOD}) > 0)::INT AS food_in_period,
           (count(*) FILTER ({in_period} AND {IS_QC}) > 0)::INT AS qc_in_period,
           (count(*) FILTER ({is_prior_qc}) > 0)::INT AS qc_before,
           (count(*) FILTER ({is_prior_qc} AND n_market > 0) > 0)::INT AS market_before,
           'NY'[food_in_period + 1] || '_Food_&_' || 'NY'[qc_in_period + 1] || '_QC' AS segment
    FROM customer_orders WHERE user_id IS NOT NULL GROUP BY user_id
    """


USER_ORDER_SEGMENTS = segments_between(START, END)

ORDER_SEQUENCE_LATENCY = f"""
SELECT *, row_number() OVER by_time AS order_number,
       if(ordered_at IS NULL, NULL,
          coalesce(ordered_at::DATE - (lag(ordered_at) OVER by_time)::DATE, 0))::INT AS latency_days
FROM (SELECT DISTINCT * EXCLUDE (order_date, loaded_at) FROM customer_orders
      WHERE order_date {IN_PERIOD} AND {IS_COUNTED})
WINDOW by_time AS (
    PARTITION BY user_id
    ORDER BY ordered_at NULLS FIRST, order_id NULLS FIRST, business_type_id NULLS FIRST,
             n_restaurant NULLS FIRST, n_coffee NULLS FIRST,
             {QC_COUNTERS.replace(",", " NULLS FIRST,")} NULLS FIRST)
"""

PRIOR_ORDERS = f"""
SELECT DISTINCT user_id, order_id, ordered_at, business_type_id, {QC_COUNTERS}
FROM customer_orders
WHERE order_date < {START} AND {IS_COUNTED} AND business_type_id NOT IN (1, 7)
"""

FOOD_TO_QC_ADOPTION = f"""
WITH firsts AS (
    SELECT min(order_date) FILTER ({IS_FOOD}) AS food, min(order_date) FILTER ({IS_QC}) AS qc
    FROM customer_orders WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT date_trunc('month', food)::DATE AS start_month, count(*) AS n_starters,
       count(qc) AS n_adopted, count(*) FILTER (qc - food <= 30) AS n_within_30_days,
       median(qc - food)::DOUBLE AS median_days
FROM firsts WHERE food IS NOT NULL AND (qc IS NULL OR food < qc) GROUP BY ALL
"""

SEARCH_ORDER_ATTRIBUTION = f"""
WITH placed AS (
    SELECT user_id, order_id, ordered_at, coalesce(bool_or({IS_QC}), false) AS is_qc
    FROM customer_orders
    WHERE order_date {IN_PERIOD} AND {IS_COUNTED}
      AND user_id IS NOT NULL AND order_id IS NOT NULL AND ordered_at IS NOT NULL
    GROUP BY ALL),
searches AS (FROM {with_search_term("FROM menu_searches")} WHERE term IS NOT NULL AND user_id <> '0')
SELECT placed.*, search_ts, term
FROM placed LEFT JOIN searches
  ON searches.user_id = placed.user_id::VARCHAR
 AND search_ts BETWEEN ordered_at - INTERVAL 24 HOURS AND ordered_at
QUALIFY row_number() OVER (
    PARTITION BY placed.user_id, order_id, ordered_at ORDER BY search_ts DESC, term) = 1
"""

PAYMENTS_AND_ORDERS = f"""
WITH payments AS (
    SELECT user_id, vertical, session_date AS activity_date,
           count(DISTINCT (visitor_id, visit_id, platform, 1)) AS n
    FROM funnel_sessions
    WHERE session_date {IN_PERIOD} AND tribe = 'Groceries' AND transacted > 0
      AND user_id NOT IN ('0', 'NOT_SET', 'not_yet')
      AND 'n_' || vertical IN string_split('{QC_COUNTERS}', ', ')
    GROUP BY ALL
), purchases AS (
    SELECT user_id::VARCHAR AS user_id, counter[3:] AS vertical, order_date AS activity_date,
           count(DISTINCT [order_id]) AS n
    FROM (UNPIVOT customer_orders ON {QC_COUNTERS} INTO NAME counter VALUE reading)
    WHERE order_date {IN_PERIOD} AND {IS_COUNTED} AND reading > 0 AND user_id IS NOT NULL
    GROUP BY ALL
), days AS (
    SELECT user_id, vertical, activity_date,
           coalesce(payments.n, 0) AS n_sessions, coalesce(purchases.n, 0) AS n_orders
    FROM payments FULL JOIN purchases USING (user_id, vertical, activity_date)
)
SELECT *, CASE
    WHEN n_sessions > 0 AND n_orders > 0 THEN 'same_day'
    WHEN EXISTS (
        FROM days near
        WHERE near.user_id = own.user_id AND near.vertical = own.vertical
          AND abs(near.activity_date - own.activity_date) = 1
          AND if(own.n_orders = 0, near.n_orders, near.n_sessions) > 0) THEN 'adjacent_day'
    WHEN n_orders = 0 THEN 'funnel_only' ELSE 'orders_only' END AS outcome
FROM days own
"""
