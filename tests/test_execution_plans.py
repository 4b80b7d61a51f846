"""Physical plan tests: predicate pushdown, skew join handling and pre-shuffle rank limits."""

import re

import pytest
from pyspark.sql import functions as F

from aislewise.operators.containment import find_unmatched_terms
from aislewise.operators.joins import lookup_join
from aislewise.operators.ordering import top_k
from aislewise.operators.rows import repartition_evenly
from aislewise.period import STUDY_PERIOD
from aislewise.plans import catalog, demand, loads, orders, study, terms, words
from aislewise.sources.inputs import InputTables
from tests.support import (
    get_executed_plan,
    max_python_workers_per_task,
    settings,
    collect_shuffle_stats,
    write_tables,
)

VERBOSE_PLAN_CONF = {"spark.sql.maxMetadataStringLength": "2000"}

# Lower the thresholds so that Spark treats a small table as large and skewed.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


def find_file_scan(plan, table):
    return next(
        line for line in plan.splitlines() if "FileScan" in line and table in line
    )


def test_scans_push_down_period_filter_and_prune_columns(spark, small_dir):
    with settings(spark, VERBOSE_PLAN_CONF):
        plan = get_executed_plan(study.engaged_cohort(spark, small_dir))
    for table, column in [
        ("funnel_sessions", "session_date"),
        ("web_sessions", "session_date"),
        ("menu_searches", "search_ts"),
        ("nested_searches", "search_date"),
        ("partner_snapshots", "snapshot_date"),
    ]:
        assert f"GreaterThanOrEqual({column},2022-09-01" in find_file_scan(plan, table)
        assert "loaded_at" not in find_file_scan(plan, table)
    assert "search_text" not in find_file_scan(plan, "menu_searches")


def test_attribution_and_audit_push_down_time_filters(spark, small_dir):
    with settings(spark, VERBOSE_PLAN_CONF):
        attribution_plan = get_executed_plan(
            orders.search_order_attribution(spark, small_dir)
        )
        audit_plan = get_executed_plan(loads.search_join_audit(spark, small_dir))
    search_scan = find_file_scan(attribution_plan, "menu_searches")
    snapshot_scan = find_file_scan(audit_plan, "partner_snapshots")
    assert "GreaterThanOrEqual(search_ts,2022-08-31" in search_scan
    assert re.search(r"LessThanOrEqual\(search_ts,2022-(10-31|11-01)", search_scan)
    assert "GreaterThanOrEqual(snapshot_date,2022-09-01" in snapshot_scan
    assert "LessThanOrEqual(snapshot_date,2022-10-31" in snapshot_scan


def test_transliteration_runs_in_jvm(spark, small_dir):
    assert not re.search(
        "Python|Arrow",
        get_executed_plan(catalog.name_transliteration(spark, small_dir)),
    )


@pytest.mark.parametrize(
    "job", [demand.cohort_top_terms, catalog.product_names_clean, terms.search_terms]
)
def test_text_cleaning_runs_once_in_jvm(spark, small_dir, job):
    plan = get_executed_plan(job(spark, small_dir))
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)
    assert plan.count("trim(lower(") == 1


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_lookup_join_splits_skewed_partition(spark, how):
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("key")
    df = spark.range(90_000, numPartitions=8).select(key, "id")
    lookup_df = df.groupBy("key").count()
    with settings(spark, LARGE_TABLE_CONF):
        assert "skew=true" not in get_executed_plan(df.join(lookup_df, "key", how))
        assert "skew=true" in get_executed_plan(
            lookup_join(df, lookup_df, ["key"], how)
        )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_splits_skewed_partition_without_shuffling_hash_column(spark, how):
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("key")
    df = spark.range(90_000, numPartitions=8).select(key, "id")
    with settings(spark, LARGE_TABLE_CONF):
        joined_df = lookup_join(
            df, df.groupBy("key").count(), ["key"], how, send_hash=False
        )
        assert "skew=true" in get_executed_plan(joined_df)
        assert (["key", "id"], 90_000) in collect_shuffle_stats(joined_df)


def test_top_k_applies_partial_limit_before_shuffle(spark):
    df = spark.range(1000).withColumn("key", F.col("id") % 2)
    plan = get_executed_plan(top_k(df, ["key"], ["id"], 3))
    assert re.search(r"(?s)Exchange.*WindowGroupLimit.*Partial", plan)


def test_repartition_evenly_distributes_small_aggregate_across_partitions(spark):
    words_df = spark.range(1000).select((F.col("id") % 100).alias("word")).distinct()
    partition_ids = (
        repartition_evenly(words_df).select(F.spark_partition_id()).collect()
    )
    assert len(set(partition_ids)) >= 8


def test_similar_words_uses_one_python_worker_per_task(spark, tmp_path):
    vectors = [
        {"word": "aceite", "vector": [1.0, 0.0]},
        {"word": "oliva", "vector": [1.0, 1.0]},
    ]
    folder = write_tables(
        tmp_path, word_vectors=vectors, menu_searches=[], nested_searches=[]
    )
    similar_df = words.similar_words(spark, folder)
    assert [row[:3] for row in similar_df.collect()] == [("aceite", 1, "oliva")]
    assert max_python_workers_per_task(similar_df) == 1


def test_long_product_name_is_not_shuffled_once_per_word(spark):
    product_names = [(1, " ".join(f"w{n}" for n in range(300))), (1, "w1 other")]
    search_terms = [(1, "w7 w1"), (1, "w7 other")]
    with settings(spark, LARGE_TABLE_CONF):
        unmatched_df = find_unmatched_terms(
            spark.createDataFrame(search_terms, "country_id long, term string"),
            spark.createDataFrame(product_names, "country_id long, clean_text string"),
        )
        shuffle_row_counts = [
            n_rows
            for columns, n_rows in collect_shuffle_stats(unmatched_df)
            if "_words" in str(columns)
        ]
    assert unmatched_df.collect() == [(1, "w7 other")]
    assert max(shuffle_row_counts) <= 2


def test_cohort_searches_reuse_shared_search_log(spark, awkward_dir):
    shared_study = study.Study(InputTables(spark, awkward_dir), STUDY_PERIOD)
    shared_study.share_log()
    input_files = " ".join(shared_study.cohort_searches().inputFiles())
    assert not re.search("menu_searches|nested_searches|partner_snapshots", input_files)
