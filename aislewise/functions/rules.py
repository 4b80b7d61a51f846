"""Business rules as column expressions, shared by batch and streaming jobs."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from aislewise.domain import (
    CART_STEPS,
    FOOD_COUNTERS,
    NO_QC_SEGMENTS,
    OTHER_SERVICE_TYPES,
    PLACEHOLDER_USER_IDS,
    PRODUCT_INTERACTION_EVENTS,
    QC_COUNTERS,
)


def any_positive(columns: Iterable[str]) -> Column:
    """Check whether any column is positive; null if none is and at least one is null."""
    return reduce(operator.or_, (F.col(name) > 0 for name in columns))


def all_not_null(columns: Iterable[str]) -> Column:
    """Check whether all columns are non-null."""
    return reduce(operator.and_, (F.col(name).isNotNull() for name in columns))


def as_flag(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0)


def is_known_user(placeholders: Iterable[str] = PLACEHOLDER_USER_IDS) -> Column:
    """Check whether the string `user_id` is neither null nor a placeholder."""
    return F.col("user_id").isNotNull() & ~F.col("user_id").isin(*placeholders)


def id_to_string(column: str) -> Column:
    """Cast a numeric ID to a string for matching against the string IDs that trackers log.

    Always cast in this direction: logged IDs may be non-numeric, and '07' must not match user 7.
    """
    return F.col(column).cast("string")


def product_number(raw_id: Column) -> Column:
    """Parse a listing's ID as a long; null unless it is 1 to 18 digits after trimming spaces."""
    trimmed = F.trim(raw_id)
    return F.when(trimmed.rlike(r"\A[0-9]{1,18}\z"), trimmed.try_cast("long"))


def has_business_type_not_in(excluded_types: Iterable[int]) -> Column:
    """Check whether an order has a non-null business type outside `excluded_types`."""
    return ~F.col("business_type_id").isin(*excluded_types)


def is_counted_order() -> Column:
    """Check whether an order's business type belongs to Food or QC."""
    return has_business_type_not_in(OTHER_SERVICE_TYPES)


def is_food_order() -> Column:
    """Check whether a counted order was confirmed in a Food vertical."""
    return is_counted_order() & any_positive(FOOD_COUNTERS)


def is_qc_order() -> Column:
    """Check whether a counted order was confirmed in a QC vertical."""
    return is_counted_order() & any_positive(QC_COUNTERS)


def segment_label() -> Column:
    """The segment named by `food_in_period` and `qc_in_period`, such as 'Y_Food_&_N_QC'."""
    food = F.when(F.col("food_in_period") == 1, "Y_Food").otherwise("N_Food")
    qc = F.when(F.col("qc_in_period") == 1, "Y_QC").otherwise("N_QC")
    return F.concat_ws("_&_", food, qc)


def is_non_converting() -> Column:
    """Check whether a user base row is in a no-QC segment with all cart flags 0 (not null)."""
    no_cart = reduce(operator.and_, (F.col(step) == 0 for step in CART_STEPS))
    return F.col("segment").isin(*NO_QC_SEGMENTS) & no_cart


def has_product_interaction() -> Column:
    """Check whether a user base row records searching for or opening a product."""
    return any_positive(PRODUCT_INTERACTION_EVENTS)


def is_engaged() -> Column:
    """Check whether a user base row qualifies its user for the engaged cohort; never null."""
    return F.coalesce(is_non_converting() & has_product_interaction(), F.lit(False))


def map_export_to_platform(export_id: Column, platforms: Mapping[str, str]) -> Column:
    """Map an export ID to its platform, or to null if the ID is unknown."""
    cases = [
        F.when(export_id == feed_id, platform)
        for feed_id, platform in platforms.items()
    ]
    return F.coalesce(*cases, F.lit(None).cast("string"))


def funnel_vertical(logged_vertical: Column) -> Column:
    """Map the vertical of a vertical-wide search to its funnel name ('groceries' to 'market')."""
    return F.when(logged_vertical == "groceries", "market").otherwise(logged_vertical)
