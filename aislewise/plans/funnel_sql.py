"""DuckDB SQL equivalents of the funnel reports for the default period."""

from aislewise.plans.orders_sql import END, START
from aislewise.plans.study_sql import (
    BROWSING_ROWS,
    FLAGGED_BROWSING_ROWS,
    FLAGS,
    VERTICAL_VISIT_KEY,
    USER_BASE,
)

FUNNEL_CONVERSION = f"""
SELECT ['country_vertical', 'country', 'vertical', 'all'][grouping(country, vertical) + 1]
           AS grouped_by,
       country, vertical, count(DISTINCT user_id) AS n_users,
       count(DISTINCT user_id) FILTER (shop_details > 0) AS n_shop_details,
       count(DISTINCT user_id) FILTER (searched > 0) AS n_searched,
       count(DISTINCT user_id) FILTER (product_clicked > 0) AS n_product_clicked,
       count(DISTINCT user_id) FILTER (add_to_cart > 0) AS n_add_to_cart,
       count(DISTINCT user_id) FILTER (checkout_loaded > 0) AS n_checkout_loaded,
       count(DISTINCT user_id) FILTER (transacted > 0) AS n_transacted,
       n_transacted / n_users AS conversion
FROM ({USER_BASE}) GROUP BY CUBE (country, vertical) HAVING count(*) > 0
"""

FUNNEL_DROPOFF = f"""
WITH steps AS (
    SELECT user_id, segment, vertical, unnest([{FLAGS}]) AS flag, unnest(range(1, 9)) AS depth,
           unnest(string_split('{FLAGS}', ', ')) AS step
    FROM ({USER_BASE})),
furthest AS (
    SELECT user_id, segment, vertical, arg_max(step, depth) AS last_step,
           count(DISTINCT depth) < max(depth) AS has_gaps
    FROM steps WHERE flag > 0 GROUP BY ALL)
SELECT segment, vertical, last_step, count(*) AS n_users, count(*) FILTER (has_gaps) AS n_with_gaps,
       count(*) / sum(count(*)) OVER (PARTITION BY segment, vertical) AS user_share
FROM furthest GROUP BY segment, vertical, last_step
"""

VERTICAL_VISITS = f"""
SELECT {VERTICAL_VISIT_KEY}, max(searched) = 1 AS searched, max(product_clicked) > 0 AS clicked,
       max(add_to_cart) > 0 AS carted, max(transacted) > 0 AS paid
FROM ({FLAGGED_BROWSING_ROWS}) WHERE COLUMNS({VERTICAL_VISIT_KEY.split(", ")}) IS NOT NULL GROUP BY ALL
"""

SEARCH_CONVERSION_LIFT = f"""
SELECT vertical, platform,
       count(*) FILTER (searched) AS n_searched,
       count(*) FILTER (searched AND carted) AS n_searched_carted,
       count(*) FILTER (NOT searched) AS n_other,
       count(*) FILTER (NOT searched AND carted) AS n_other_carted,
       if(n_searched > 0 AND n_other_carted > 0,
          (n_searched_carted / n_searched) / (n_other_carted / n_other), NULL) AS lift
FROM ({VERTICAL_VISITS}) GROUP BY vertical, platform
"""

VERTICAL_OVERLAP = f"""
WITH browsed AS (
    SELECT *, count(*) OVER (PARTITION BY vertical) AS n_users
    FROM (SELECT DISTINCT user_id, vertical FROM ({USER_BASE}) WHERE qc_in_period = 0))
SELECT a.vertical AS vertical_a, b.vertical AS vertical_b,
       a.n_users AS n_users_a, b.n_users AS n_users_b, count(*) AS n_both,
       n_both / (n_users_a + n_users_b - n_both) AS overlap
FROM browsed a JOIN browsed b ON a.user_id = b.user_id AND a.vertical < b.vertical
GROUP BY a.vertical, b.vertical, a.n_users, b.n_users
"""

ROLLING_ACTIVE_BROWSERS = f"""
WITH active AS (
    SELECT DISTINCT vertical, user_id, session_date AS active_day,
           min(session_date) OVER (PARTITION BY vertical, user_id) AS first_day
    FROM ({BROWSING_ROWS})),
calendar AS (
    SELECT vertical, unnest(generate_series({START}, {END}, INTERVAL 1 DAY))::DATE AS session_date
    FROM (SELECT DISTINCT vertical FROM active))
SELECT calendar.*,
       count(DISTINCT user_id) FILTER (active_day = session_date) AS n_users,
       count(DISTINCT user_id) AS n_users_7d,
       count(DISTINCT user_id) FILTER (first_day = session_date) AS n_new
FROM calendar LEFT JOIN active
  ON active.vertical IS NOT DISTINCT FROM calendar.vertical
 AND active_day BETWEEN session_date - 6 AND session_date
GROUP BY ALL
"""

EXACT_BROWSER_REACH = f"""
SELECT grain, span_start, vertical, count(*) AS n_rows, count(DISTINCT user_id) AS n_users
FROM (SELECT vertical, user_id, unnest(['day', 'month', 'period']) AS grain,
             unnest([session_date, date_trunc('month', session_date)::DATE, {START}]) AS span_start
      FROM ({BROWSING_ROWS}))
GROUP BY ALL
"""
