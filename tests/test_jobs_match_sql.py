"""Test that every job with an exact result matches its reference SQL query."""

import inspect

import pytest

from aislewise.plans import (
    audiences,
    audiences_sql,
    catalog,
    catalog_sql,
    demand,
    demand_sql,
    funnel,
    funnel_sql,
    index,
    index_sql,
    loads,
    loads_sql,
    orders,
    orders_sql,
    shops,
    shops_sql,
    study,
    study_sql,
    terms,
    terms_sql,
    upkeep,
    upkeep_sql,
    words,
    words_sql,
)
from aislewise.streaming import searches, searches_sql, users, users_sql
from tests.support import assert_same_table, run_sql

SQL_BY_JOB = {
    study.unified_searches: study_sql.UNIFIED_SEARCHES,
    study.session_headers: study_sql.SESSION_HEADERS,
    study.user_base_build: study_sql.USER_BASE,
    study.interaction_report: study_sql.INTERACTION_REPORT,
    study.engaged_cohort: study_sql.ENGAGED_COHORT,
    study.cohort_searches_build: study_sql.COHORT_SEARCHES,
    study.browse_study_run: study_sql.STUDY_OUTPUT_COUNTS,
    orders.user_order_segments: orders_sql.USER_ORDER_SEGMENTS,
    orders.order_sequence_latency: orders_sql.ORDER_SEQUENCE_LATENCY,
    upkeep.deleted_accounts_purge: upkeep_sql.PURGE_COUNTS,
    upkeep.named_results_publish: upkeep_sql.EDITION_CHANGES,
    orders.payment_order_reconciliation: orders_sql.PAYMENTS_AND_ORDERS,
    orders.earlier_orders: orders_sql.PRIOR_ORDERS,
    orders.food_to_qc_adoption: orders_sql.FOOD_TO_QC_ADOPTION,
    orders.search_order_attribution: orders_sql.SEARCH_ORDER_ATTRIBUTION,
    audiences.live_users: audiences_sql.NON_DELETED_USERS,
    audiences.user_base_accounts: audiences_sql.USER_BASE_ACCOUNTS,
    audiences.strict_non_converters: audiences_sql.STRICT_NON_CONVERTERS,
    audiences.segment_history_overview: audiences_sql.SEGMENT_HISTORY_OVERVIEW,
    audiences.segment_transitions: audiences_sql.SEGMENT_TRANSITIONS,
    audiences.cohort_later_conversion: audiences_sql.COHORT_LATER_CONVERSION,
    audiences.visitor_identity_groups: audiences_sql.VISITOR_IDENTITY_GROUPS,
    funnel.funnel_conversion: funnel_sql.FUNNEL_CONVERSION,
    funnel.funnel_dropoff: funnel_sql.FUNNEL_DROPOFF,
    funnel.search_conversion_lift: funnel_sql.SEARCH_CONVERSION_LIFT,
    funnel.vertical_overlap: funnel_sql.VERTICAL_OVERLAP,
    funnel.rolling_active_browsers: funnel_sql.ROLLING_ACTIVE_BROWSERS,
    terms.search_terms: terms_sql.SEARCH_TERMS,
    terms.trending_terms: terms_sql.TRENDING_TERMS,
    terms.term_conversion: terms_sql.TERM_CONVERSION,
    terms.search_reformulations: terms_sql.SEARCH_REFORMULATIONS,
    terms.spelling_suggestions: terms_sql.SPELLING_SUGGESTIONS,
    demand.searches_per_user: demand_sql.SEARCHES_PER_USER,
    demand.cohort_top_terms: demand_sql.COHORT_TOP_TERMS,
    demand.cohort_distinctive_terms: demand_sql.COHORT_DISTINCTIVE_TERMS,
    demand.cohort_unmet_demand: demand_sql.COHORT_UNMET_DEMAND,
    demand.cohort_category_demand: demand_sql.COHORT_CATEGORY_DEMAND,
    shops.shop_vertical_history: shops_sql.SHOP_VERTICAL_HISTORY,
    shops.menu_search_latest_vertical: shops_sql.MENU_SEARCH_LATEST_VERTICAL,
    loads.user_base_merge: study_sql.USER_BASE,
    loads.search_log_backfill: loads_sql.SEARCH_LOG_BACKFILL,
    loads.funnel_load_validated: loads_sql.FUNNEL_OUTCOME_COUNTS,
    loads.search_join_audit: loads_sql.SEARCH_JOIN_AUDIT,
    catalog.product_names_clean: catalog_sql.PRODUCT_NAMES_CLEAN,
    catalog.product_full_text_clean: catalog_sql.PRODUCT_FULL_TEXT_CLEAN,
    catalog.catalog_profile: catalog_sql.CATALOG_PROFILE,
    catalog.product_corpus_export: catalog_sql.PRODUCT_CORPUS,
    catalog.name_ngram_counts: catalog_sql.NAME_NGRAM_COUNTS,
    catalog.product_names_without_units: catalog_sql.PRODUCT_NAMES_WITHOUT_UNITS,
    words.unseen_word_vectors: words_sql.UNSEEN_WORD_VECTORS,
    words.search_vectors: words_sql.SEARCH_VECTORS,
    words.similar_words: words_sql.SIMILAR_WORDS,
    words.model_vocabulary_coverage: words_sql.MODEL_VOCABULARY_COVERAGE,
    index.product_index_build: index_sql.INDEX_ENTRIES,
    index.product_index_upsert: index_sql.INDEX_CHANGES,
    index.keyword_top_products: index_sql.KEYWORD_TOP_PRODUCTS,
    index.misfiled_products: index_sql.MISCATEGORISED_PRODUCTS,
    users.stream_funnel_flags: users_sql.FUNNEL_FLAGS,
    users.stream_user_segments: users_sql.USER_SEGMENTS,
    users.stream_purchase_latency: users_sql.PURCHASE_LATENCY,
    searches.stream_menu_search_counts: searches_sql.MENU_SEARCH_COUNTS,
    searches.stream_nested_search_users: study_sql.NESTED_SEARCH_LOG,
    searches.stream_abandoned_searches: searches_sql.ABANDONED_SEARCHES,
}

# These jobs write the user base or index that other jobs read, so each uses an isolated store.
REWRITERS = {
    study.user_base_build,
    study.cohort_searches_build,
    study.browse_study_run,
    loads.user_base_merge,
    upkeep.deleted_accounts_purge,
    index.product_index_build,
    index.product_index_upsert,
}

each_job = pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)


@pytest.fixture(scope="module")
def store_dir(spark, medium_dir, tmp_path_factory):
    """Build the study and index from the realistic dataset and return the store directory."""
    store_path = str(tmp_path_factory.mktemp("store"))
    study.browse_study_run(spark, medium_dir, store_dir=store_path)
    index.product_index_build(spark, medium_dir, store_dir=store_path)
    return store_path


@each_job
def test_standalone_job_on_edge_case_data(spark, awkward_dir, job, side_by_side):
    result = side_by_side(lambda job: job(spark, awkward_dir).toArrow())
    assert len(result) > 0
    assert_same_table(result, run_sql(awkward_dir, SQL_BY_JOB[job]))


@each_job
def test_job_on_realistic_data_with_store(
    spark, medium_dir, store_dir, job, side_by_side
):
    def run_job(job):
        read_only = (
            "store_dir" in inspect.signature(job).parameters and job not in REWRITERS
        )
        return job(
            spark, medium_dir, **({"store_dir": store_dir} if read_only else {})
        ).toArrow()

    result = side_by_side(run_job)
    assert len(result) > 0
    assert_same_table(result, run_sql(medium_dir, SQL_BY_JOB[job]))
