"""DuckDB reference queries for the shop snapshot jobs."""

DAILY_VERTICALS = """
SELECT shop_id, snapshot_date, max(lower(business_name)) AS vertical
FROM partner_snapshots WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL
"""

SHOP_VERTICAL_HISTORY = f"""
WITH days AS (
    SELECT *, row_number() OVER (PARTITION BY shop_id ORDER BY snapshot_date)
            - row_number() OVER (PARTITION BY shop_id, vertical ORDER BY snapshot_date) AS spell
    FROM ({DAILY_VERTICALS}))
SELECT shop_id, min(snapshot_date) AS first_day, max(snapshot_date) AS last_day, vertical,
       count(*) AS n_days,
       lead(min(snapshot_date)) OVER (PARTITION BY shop_id ORDER BY min(snapshot_date)) AS next_from
FROM days GROUP BY shop_id, vertical, spell
"""

MENU_SEARCH_LATEST_VERTICAL = f"""
SELECT search_ts, visitor_id, typed.shop_id, search_text, snapshot_date, vertical
FROM (SELECT *, row_number() OVER () AS search_no FROM menu_searches) typed
LEFT JOIN ({DAILY_VERTICALS}) shop
  ON shop.shop_id = typed.shop_id AND snapshot_date <= search_ts::DATE
QUALIFY row_number() OVER (PARTITION BY search_no ORDER BY snapshot_date DESC) = 1
"""
