"""DuckDB reference queries for the load jobs over the default period."""

from aislewise.plans.orders_sql import IN_PERIOD
from aislewise.plans.study_sql import (
    FLAGS,
    IS_KNOWN_USER,
    MENU_SEARCH_LOG,
    NESTED_SEARCH_LOG,
    UNIFIED_SEARCHES,
    VISIT_KEY,
)

_IS_BEFORE_CUTOFF = "loaded_at < TIMESTAMP '2022-10-15'"

SEARCH_LOG_BACKFILL = f"""
WITH early_menu AS (FROM menu_searches WHERE {_IS_BEFORE_CUTOFF}),
early_nested AS (FROM nested_searches WHERE {_IS_BEFORE_CUTOFF}),
early_sessions AS (FROM web_sessions WHERE {_IS_BEFORE_CUTOFF}),
early_log AS (
    WITH menu_searches AS (FROM early_menu), nested_searches AS (FROM early_nested),
         web_sessions AS (FROM early_sessions)
    {UNIFIED_SEARCHES}),
touched AS (
    SELECT search_ts::DATE AS search_date FROM menu_searches WHERE NOT {_IS_BEFORE_CUTOFF}
    UNION SELECT search_date FROM nested_searches WHERE NOT {_IS_BEFORE_CUTOFF}
    UNION SELECT session_date FROM web_sessions WHERE NOT {_IS_BEFORE_CUTOFF})
SELECT search_date, coalesce(n_before, 0) AS n_before, coalesce(n_after, 0) AS n_after,
       coalesce(is_rewritten, false) AS is_rewritten
FROM (SELECT search_date, count(*) AS n_before FROM early_log GROUP BY ALL)
FULL JOIN (SELECT search_date, count(*) AS n_after FROM ({UNIFIED_SEARCHES}) GROUP BY ALL)
USING (search_date)
FULL JOIN (SELECT search_date, true AS is_rewritten FROM touched WHERE search_date {IN_PERIOD})
USING (search_date)
"""

FUNNEL_OUTCOMES = f"""
SELECT *, CASE
    WHEN session_date IS NULL OR visitor_id IS NULL OR visit_id IS NULL OR platform IS NULL
        THEN 'no_session_key'
    WHEN ({IS_KNOWN_USER}) IS NOT TRUE THEN 'unknown_user'
    WHEN len(list_filter([{FLAGS}], lambda flag: flag IN (0, 1))) < 8 THEN 'bad_flag'
    WHEN greatest({FLAGS}) = 0 THEN 'inactive'
    WHEN row_number() OVER (
        PARTITION BY session_date, {VISIT_KEY}, user_id, country, vertical, tribe, {FLAGS}
        ORDER BY loaded_at) = 1 THEN 'accepted'
    ELSE 'repeat' END AS outcome
FROM funnel_sessions
"""

FUNNEL_OUTCOME_COUNTS = f"""
SELECT session_date, outcome, count(*) AS n_rows FROM ({FUNNEL_OUTCOMES}) GROUP BY ALL
"""

SEARCH_JOIN_AUDIT = f"""
WITH searches AS (
    SELECT 'menu_searches' AS source_table, search_ts::DATE AS search_date,
           (SELECT count(*) FROM partner_snapshots shop
            WHERE shop.shop_id = typed.shop_id AND snapshot_date = search_ts::DATE) AS n_matches
    FROM menu_searches typed
    UNION ALL
    SELECT 'nested_searches', search_date,
           if(search_text IS NULL, NULL,
              (SELECT count(*) FROM web_sessions visit
               WHERE session_date = search_date AND visit.visitor_id = typed.visitor_id
                 AND visit.visit_id = typed.visit_id AND visit.platform = typed.platform))
    FROM nested_searches typed),
logged AS (
    SELECT 'menu_searches' AS source_table, search_date, count(*) AS n FROM ({MENU_SEARCH_LOG})
    GROUP BY ALL
    UNION ALL SELECT 'nested_searches', search_date, count(*) FROM ({NESTED_SEARCH_LOG}) GROUP BY ALL)
SELECT source_table, search_date, count(*) AS n_raw,
       count(*) FILTER (n_matches IS NULL) AS n_dropped_text,
       count(*) FILTER (n_matches = 0) AS n_unmatched, count(*) FILTER (n_matches = 1) AS n_single,
       count(*) FILTER (n_matches > 1) AS n_multiplied, coalesce(max(n), 0) AS n_output
FROM searches LEFT JOIN logged USING (source_table, search_date)
WHERE search_date {IN_PERIOD} GROUP BY ALL
"""
