"""Tests that each pipeline step matches its reference SQL query."""

import pytest

from aislewise.plans import study_sql, terms_sql
from aislewise.plans.steps import (
    browsers,
    browsers_sql,
    logs,
    logs_sql,
    names,
    names_sql,
    purchases,
    purchases_sql,
)
from tests.support import assert_same_table, run_sql

SQL_BY_STEP = {
    browsers.known_user_rows: browsers_sql.KNOWN_USER_ROWS,
    browsers.active_grocery_rows: browsers_sql.ACTIVE_GROCERY_ROWS,
    browsers.non_converting_rows: browsers_sql.NON_CONVERTING_ROWS,
    browsers.flagged_browsing_rows: study_sql.FLAGGED_BROWSING_ROWS,
    browsers.browser_accounts: browsers_sql.BROWSER_ACCOUNTS,
    browsers.browser_segments: browsers_sql.BROWSER_SEGMENTS,
    browsers.browser_behaviour: browsers_sql.BROWSER_BEHAVIOUR,
    browsers.browser_counts: browsers_sql.BROWSER_COUNTS,
    browsers.product_interactions: browsers_sql.PRODUCT_INTERACTIONS,
    browsers.user_base_rows: study_sql.USER_BASE,
    logs.period_menu_searches: logs_sql.PERIOD_MENU_SEARCHES,
    logs.keyed_session_users: logs_sql.KEYED_SESSION_USERS,
    logs.period_nested_searches: logs_sql.PERIOD_NESTED_SEARCHES,
    logs.menu_searches_with_vertical: study_sql.MENU_SEARCH_LOG,
    logs.nested_searches_with_user: study_sql.NESTED_SEARCH_LOG,
    logs.member_searches: logs_sql.MEMBER_SEARCHES,
    logs.searches_with_country: study_sql.SEARCHES_WITH_COUNTRY,
    logs.all_search_texts: terms_sql.ALL_SEARCH_TEXTS,
    logs.search_and_load_days: logs_sql.SEARCH_AND_LOAD_DAYS,
    logs.snapshot_verticals: logs_sql.SNAPSHOT_VERTICALS,
    logs.feed_platforms: logs_sql.FEED_PLATFORMS,
    logs.renamed_verticals: logs_sql.RENAMED_VERTICALS,
    logs.cohort_search_rows: study_sql.COHORT_SEARCHES,
    names.country_products: names_sql.COUNTRY_PRODUCTS,
    names.filled_listings: names_sql.NULL_FILLED_LISTINGS,
    names.product_keywords: names_sql.PRODUCT_KEYWORDS,
    names.product_numbers: names_sql.PRODUCT_NUMBERS,
    names.names_on_one_line: names_sql.NAMES_WITHOUT_NEWLINES,
    names.names_in_ascii: names_sql.NAMES_IN_ASCII,
    names.names_without_punctuation: names_sql.NAMES_WITHOUT_PUNCTUATION,
    names.names_without_short_tokens: names_sql.NAMES_WITHOUT_SHORT_TOKENS,
    names.names_without_digits: names_sql.NAMES_WITHOUT_DIGITS,
    names.names_trimmed: names_sql.NAMES_TRIMMED,
    names.spelling_terms: names_sql.SPELLING_TERMS,
    names.composed_search_words: names_sql.COMPOSED_SEARCH_WORDS,
    names.product_vectors: names_sql.PRODUCT_VECTORS,
    purchases.orders_before_period: purchases_sql.ORDERS_BEFORE_PERIOD,
    purchases.counted_orders: purchases_sql.COUNTED_ORDERS,
    purchases.period_flags: purchases_sql.PERIOD_FLAGS,
    purchases.history_flags: purchases_sql.HISTORY_FLAGS,
    purchases.distinct_period_orders: purchases_sql.DISTINCT_PERIOD_ORDERS,
    purchases.order_numbers: purchases_sql.ORDER_NUMBERS,
    purchases.order_gaps: purchases_sql.ORDER_GAPS,
    purchases.booking_lags: purchases_sql.BOOKING_LAGS,
    purchases.segment_sizes: purchases_sql.SEGMENT_SIZES,
    purchases.period_qc_buyers: purchases_sql.PERIOD_QC_BUYERS,
}


@pytest.mark.parametrize("job", SQL_BY_STEP, ids=lambda job: job.__name__)
def test_step_matches_reference_sql(spark, awkward_dir, job, side_by_side):
    result = side_by_side(lambda job: job(spark, awkward_dir).toArrow())
    assert len(result) > 0
    assert_same_table(result, run_sql(awkward_dir, SQL_BY_STEP[job]))
