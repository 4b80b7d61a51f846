"""Audience jobs: user accounts, campaign targeting and segment changes over time."""

from __future__ import annotations

from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.domain import USER_BASE_KEY, CART_STEPS
from aislewise.functions.rules import (
    any_positive,
    id_to_string,
    is_engaged,
    is_known_user,
    has_product_interaction,
)
from aislewise.operators.cohorts import (
    browser_profiles,
    non_deleted_accounts,
    with_accounts,
)
from aislewise.operators.components import connected_components
from aislewise.operators.joins import lookup_join
from aislewise.operators.ordering import share_of_group
from aislewise.operators.orders import qc_buyers
from aislewise.period import STUDY_PERIOD, Period
from aislewise.plans.study import Study
from aislewise.sources.inputs import InputTables
from aislewise.sources.scratch import materialize


def live_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated, non-deleted accounts."""
    return non_deleted_accounts(InputTables(spark, data_dir)["app_users"])


def user_base_accounts(
    spark: SparkSession,
    data_dir: str,
    period: Period = STUDY_PERIOD,
    store_dir: str | None = None,
) -> DataFrame:
    """Left join the user base to non-deleted accounts and flag whether each user has one."""
    inputs = InputTables(spark, data_dir)
    user_base = Study(inputs, period, store_dir).base()
    return with_accounts(
        user_base.select(*USER_BASE_KEY, "segment"), inputs["app_users"]
    )


def strict_non_converters(
    spark: SparkSession,
    data_dir: str,
    period: Period = STUDY_PERIOD,
    store_dir: str | None = None,
) -> DataFrame:
    """Build a campaign audience of engaged users with a non-deleted account and no cart activity.

    `verticals` lists the verticals in which each user searched for or opened a product.
    """
    inputs = InputTables(spark, data_dir)
    user_base = Study(inputs, period, store_dir).base()
    interaction_vertical = F.when(has_product_interaction(), F.col("vertical"))
    users = user_base.groupBy("user_id", "segment", "qc_before").agg(
        F.sort_array(F.collect_set(interaction_vertical)).alias("verticals"),
        F.bool_or(is_engaged()).alias("is_engaged"),
        F.count_if(any_positive([*CART_STEPS, "transacted"])).alias("n_carts"),
    )
    accounts = non_deleted_accounts(inputs["app_users"]).select(
        id_to_string("user_id").alias("user_id")
    )
    return (
        users.filter(F.col("is_engaged") & (F.col("n_carts") == 0))
        .join(accounts.distinct(), "user_id")
        .drop("is_engaged", "n_carts")
    )


def segment_history_overview(
    spark: SparkSession,
    data_dir: str,
    period: Period = STUDY_PERIOD,
    store_dir: str | None = None,
) -> DataFrame:
    """Break down each segment by prior QC order history: market, other QC or none."""
    qc_history = (
        F.when(F.col("market_before") == 1, "market")
        .when(F.col("qc_before") == 1, "other_qc")
        .otherwise("none")
    )
    return (
        browser_profiles(Study(InputTables(spark, data_dir), period, store_dir).base())
        .groupBy("segment", qc_history.alias("qc_history"))
        .agg(F.count("*").alias("n_users"), F.count_if("is_engaged").alias("n_engaged"))
        .withColumn("user_share", share_of_group("n_users", "segment"))
    )


def segment_transitions(
    spark: SparkSession,
    data_dir: str,
    period: Period = STUDY_PERIOD,
    store_dir: str | None = None,
) -> DataFrame:
    """Count users' month-over-month segment transitions within the period.

    Each month has its own stored user base, which `user_base_build` can rebuild independently. A
    user who browsed in only one of two consecutive months is labelled 'absent' in the other.
    """
    if len(period.months()) < 2:
        raise ValueError(
            "transitions need a period that reaches into at least two months"
        )
    inputs = InputTables(spark, data_dir)
    monthly_segments = [
        Study(inputs, month, store_dir)
        .stored_base()
        .select("user_id", "segment")
        .distinct()
        for month in period.months()
    ]
    transitions = [
        previous.toDF("user_id", "from_segment").join(
            current.toDF("user_id", "to_segment"), "user_id", "full"
        )
        for previous, current in pairwise(monthly_segments)
    ]
    return (
        reduce(DataFrame.unionByName, transitions)
        .fillna("absent")
        .groupBy("from_segment", "to_segment")
        .agg(F.count("*").alias("n_users"))
        .withColumn("user_share", share_of_group("n_users", "from_segment"))
    )


def cohort_later_conversion(
    spark: SparkSession,
    data_dir: str,
    period: Period = STUDY_PERIOD,
    store_dir: str | None = None,
) -> DataFrame:
    """Compute the QC conversion rate and mean days to convert in the month after the period."""
    inputs = InputTables(spark, data_dir)
    buyers = qc_buyers(inputs["customer_orders"], period.following_month())
    n_users = F.count("*")
    n_converted = F.count("first_qc_day")
    return (
        browser_profiles(Study(inputs, period, store_dir).base())
        .join(buyers, "user_id", "left")
        .groupBy("segment", "is_engaged")
        .agg(
            n_users.alias("n_users"),
            n_converted.alias("n_converted"),
            (n_converted / n_users).alias("conversion"),
            F.avg(F.datediff("first_qc_day", F.lit(period.end))).alias("mean_days"),
        )
    )


def visitor_identity_groups(
    spark: SparkSession, data_dir: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Group accounts linked through shared devices, and flag groups that placed a QC order.

    An apparent non-converter may belong to a household that orders under another account.
    """
    inputs = InputTables(spark, data_dir)
    signed_in = inputs["web_sessions"].filter(
        F.col("visitor_id").isNotNull() & is_known_user()
    )
    device_links = materialize(
        signed_in.select("visitor_id", "user_id").distinct(), "device-links"
    )

    # Connect each device's users to its owner (minimum user_id) to avoid generating all pairs.
    owners = device_links.groupBy("visitor_id").agg(F.min("user_id").alias("owner"))
    links_with_owner = lookup_join(device_links, owners, ["visitor_id"])
    is_owner = F.col("user_id") == F.col("owner")
    components = connected_components(
        links_with_owner.filter(~is_owner).select("user_id", "owner")
    )

    members = materialize(
        links_with_owner.groupBy("user_id")
        .agg(F.count_if(is_owner).alias("n_owned"))
        .join(components.withColumnRenamed("node", "user_id"), "user_id", "left")
        .join(qc_buyers(inputs["customer_orders"], period), "user_id", "left")
        .withColumn("group_id", F.coalesce("root", "user_id")),
        "group-members",
    )
    group_stats = members.groupBy("group_id").agg(
        F.count("*").alias("n_users"),
        F.sum("n_owned").alias("n_visitors"),
        (F.count("first_qc_day") > 0).alias("group_has_qc"),
    )
    enriched_members = lookup_join(
        members.select("user_id", "group_id"), group_stats, ["group_id"]
    )
    return enriched_members.select("user_id", *group_stats.columns)
