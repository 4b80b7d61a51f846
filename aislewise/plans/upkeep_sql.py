"""DuckDB SQL equivalents of the maintenance job reports with default settings."""

from aislewise.plans.catalog_sql import PRODUCT_CORPUS, PRODUCT_NAMES_CLEAN
from aislewise.plans.orders_sql import START
from aislewise.plans.study_sql import (
    COHORT_SEARCHES,
    IS_NON_CONVERTING,
    SEARCHES_WITH_COUNTRY,
    HAS_PRODUCT_INTERACTION,
    UNIFIED_SEARCHES,
    USER_BASE,
    user_base_between,
)

DELETED_IDS = """
SELECT user_id::VARCHAR FROM app_users WHERE is_deleted AND user_id IS NOT NULL
EXCEPT SELECT user_id::VARCHAR FROM app_users WHERE NOT is_deleted
"""

PURGED_TABLES = {
    "user_base": USER_BASE,
    "search_log": UNIFIED_SEARCHES,
    "cohort_searches": COHORT_SEARCHES,
}

PURGE_COUNTS = " UNION ALL ".join(f"""
    SELECT '{name}' AS output_name, vertical, count(*) AS n_before,
           count(*) FILTER (is_gone IS NOT TRUE) AS n_after,
           count(DISTINCT user_id) FILTER (is_gone) AS n_users_removed
    FROM (SELECT *, user_id IN ({DELETED_IDS}) AS is_gone FROM ({table_sql})) GROUP BY vertical
    """ for name, table_sql in PURGED_TABLES.items())

_SEPTEMBER_END = "DATE '2022-09-30'"
_SEPTEMBER_BASE = user_base_between(START, _SEPTEMBER_END)
_SEPTEMBER_SEARCHES = f"""
SELECT user_id, country, vertical, search_text FROM ({SEARCHES_WITH_COUNTRY})
WHERE search_date <= {_SEPTEMBER_END} AND user_id IN (
    SELECT user_id FROM ({_SEPTEMBER_BASE}) WHERE {IS_NON_CONVERTING} AND {HAS_PRODUCT_INTERACTION})
"""
_SECOND_CORPUS = f"SELECT clean_text FROM ({PRODUCT_NAMES_CLEAN}) WHERE country_id = 2"

EDITION_CHANGES = " UNION ALL ".join(
    f"""(
    WITH earlier AS MATERIALIZED ({before_sql}), later AS MATERIALIZED ({after_sql})
    SELECT 1 AS edition, '{name}' AS output_name, count(*) AS n_rows, count(*) AS n_added,
           0::BIGINT AS n_removed
    FROM earlier
    UNION ALL
    SELECT 2, '{name}', (SELECT count(*) FROM later),
           (SELECT count(*) FROM (FROM later EXCEPT ALL FROM earlier)),
           (SELECT count(*) FROM (FROM earlier EXCEPT ALL FROM later))
    )"""
    for name, before_sql, after_sql in [
        ("user_base", _SEPTEMBER_BASE, USER_BASE),
        ("cohort_searches", _SEPTEMBER_SEARCHES, COHORT_SEARCHES),
        ("product_corpus", _SECOND_CORPUS, PRODUCT_CORPUS),
    ]
)
