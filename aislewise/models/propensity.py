"""Logistic regression predicting whether a user browsing groceries places a QC order next month."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.functions.rules import id_to_string, is_food_order, is_qc_order
from aislewise.operators.funnel import (
    BEHAVIOUR_FLAGS,
    browsing_rows,
    max_aggregates,
    with_searched,
)
from aislewise.operators.searches import searched_vertical_visits
from aislewise.period import Period
from aislewise.sources.inputs import Tables

# Lookback windows end on the prediction date, so features are consistent in training and scoring.
BROWSING_LOOKBACK_DAYS = 30
ORDER_LOOKBACK_DAYS = (30, 90, 365)
N_FEATURES = 1 + len(BEHAVIOUR_FLAGS) + 2 * len(ORDER_LOOKBACK_DAYS)

REGULARIZATION = 0.01


def build_features_as_of(
    as_of_date: date, users: DataFrame, tables: Tables
) -> DataFrame:
    """Add a `features` vector of each user's activity up to and including `as_of_date`.

    Features count distinct active days, so duplicate rows don't affect them.
    """
    lookback = Period(
        as_of_date - timedelta(days=BROWSING_LOOKBACK_DAYS - 1), as_of_date
    )
    sessions = browsing_rows(tables["funnel_sessions"], lookback)
    browsing = (
        with_searched(sessions, searched_vertical_visits(tables, lookback))
        .groupBy("user_id", "session_date")
        .agg(*max_aggregates(BEHAVIOUR_FLAGS))
        .groupBy("user_id")
        .agg(
            F.count("*").alias("browsing_days"),
            *(
                F.count_if(F.col(flag) > 0).alias(f"{flag}_days")
                for flag in BEHAVIOUR_FLAGS
            ),
        )
    )
    age_days = F.datediff(F.lit(as_of_date), "order_date")
    orders = (
        tables["customer_orders"]
        .filter(F.col("user_id").isNotNull() & (F.col("order_date") <= as_of_date))
        .filter(
            F.col("order_date") > as_of_date - timedelta(days=max(ORDER_LOOKBACK_DAYS))
        )
        .groupBy("user_id", "order_date")
        .agg(
            F.bool_or(is_food_order()).alias("food"),
            F.bool_or(is_qc_order()).alias("qc"),
        )
        .groupBy(id_to_string("user_id").alias("user_id"))
        .agg(
            *(
                F.count_if(F.col(kind) & (age_days < n_days)).alias(
                    f"{kind}_days_in_{n_days}"
                )
                for kind in ("food", "qc")
                for n_days in ORDER_LOOKBACK_DAYS
            )
        )
    )
    feature_columns = browsing.columns[1:] + orders.columns[1:]
    features = array_to_vector(
        F.array(*(F.log1p(F.zeroifnull(name)) for name in feature_columns))
    )
    joined = users.join(browsing, "user_id", "left").join(orders, "user_id", "left")
    return joined.select(*users.columns, features.alias("features"))


def fit(examples: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression that predicts `bought_later` from `features`.

    Two all-zero examples, one per class, act as a prior. They keep the fit finite when a month has
    only buyers or only non-buyers, and give a probability of 0.5 when the training set is empty.
    """
    zero_features = array_to_vector(F.array_repeat(F.lit(0.0), N_FEATURES))
    prior_examples = examples.sparkSession.range(2, numPartitions=1).select(
        zero_features, "id"
    )
    estimator = LogisticRegression(
        labelCol="bought_later", regParam=REGULARIZATION, tol=1e-5
    )
    return estimator.fit(
        examples.select("features", "bought_later").union(prior_examples)
    )


def score(users: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Replace `features` with `score`, the predicted purchase probability."""
    probability = F.round(vector_to_array("probability")[1], 6).alias("score")
    return model.transform(users).select(*users.drop("features").columns, probability)
