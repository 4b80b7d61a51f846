"""DuckDB reference queries for the purchase steps over the default period."""

from aislewise.plans.orders_sql import (
    IN_PERIOD,
    IS_COUNTED,
    IS_QC,
    ORDER_SEQUENCE_LATENCY,
    START,
    USER_ORDER_SEGMENTS,
)

_ORDER_KEY = "user_id, order_id, ordered_at"

ORDERS_BEFORE_PERIOD = f"SELECT * FROM customer_orders WHERE order_date < {START}"

COUNTED_ORDERS = f"SELECT * FROM customer_orders WHERE {IS_COUNTED}"

DISTINCT_PERIOD_ORDERS = f"""
SELECT * EXCLUDE (order_number, latency_days) FROM ({ORDER_SEQUENCE_LATENCY})
"""

BOOKING_LAGS = f"""
SELECT {_ORDER_KEY}, order_date, (ordered_at::DATE - order_date)::INT AS lag_days FROM customer_orders
"""

PERIOD_FLAGS = (
    f"SELECT user_id, food_in_period, qc_in_period FROM ({USER_ORDER_SEGMENTS})"
)

HISTORY_FLAGS = f"SELECT user_id, qc_before, market_before FROM ({USER_ORDER_SEGMENTS})"

SEGMENT_SIZES = (
    f"SELECT segment, count(*) AS n_users FROM ({USER_ORDER_SEGMENTS}) GROUP BY ALL"
)

PERIOD_QC_BUYERS = f"""
SELECT user_id::VARCHAR AS user_id, min(order_date) AS first_qc_day FROM customer_orders
WHERE user_id IS NOT NULL AND order_date {IN_PERIOD} AND {IS_QC} GROUP BY ALL
"""

ORDER_NUMBERS = f"SELECT {_ORDER_KEY}, order_number FROM ({ORDER_SEQUENCE_LATENCY})"

ORDER_GAPS = f"SELECT {_ORDER_KEY}, latency_days FROM ({ORDER_SEQUENCE_LATENCY})"
