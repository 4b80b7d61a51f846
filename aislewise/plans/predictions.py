"""ML jobs that predict product categories, search verticals and purchase propensity."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.domain import PRODUCT_KEY
from aislewise.functions.rules import as_flag
from aislewise.functions.times import timestamp_ntz_literal
from aislewise.models import naive_bayes, propensity
from aislewise.operators.catalog import current_products
from aislewise.operators.funnel import BASE_TABLES, browsing_users, with_segments
from aislewise.operators.joins import lookup_join
from aislewise.operators.orders import qc_buyers, user_segments
from aislewise.operators.searches import search_log
from aislewise.operators.terms import with_term
from aislewise.period import STUDY_PERIOD, Period
from aislewise.sources.inputs import InputTables, Tables
from aislewise.sources.scratch import materialize, resolve_store_folder
from aislewise.sources.tables import StoredFolder, StoredTable

# By default, the category classifier is trained on listings loaded before this time.
CATEGORY_TRAINING_CUTOFF = datetime(2022, 9, 1)


def product_category_classifier(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    trained_before: datetime = CATEGORY_TRAINING_CUTOFF,
) -> DataFrame:
    """Train a classifier on the names of older listings and predict each product's category."""
    listings = InputTables(spark, data_dir)["products"].filter(
        F.col("country_id").isNotNull()
    )
    is_training = (F.col("category_path") != "") & (
        F.col("loaded_at") < timestamp_ntz_literal(trained_before)
    )
    products = current_products(listings).select(
        *PRODUCT_KEY,
        "category_path",
        is_training.alias("is_training"),
        F.col("clean_text").alias("text"),
    )
    products = materialize(products, "current-products").filter(F.col("text") != "")
    features = naive_bayes.extract_name_features(F.col("text")).alias("features")

    training_data = (
        products.filter("is_training")
        .groupBy("text", F.col("category_path").alias("label"))
        # Log-scale the weight so that duplicates of one listing can't dominate a category.
        .agg(F.log2(F.count("*") + 1).alias("weight"))
        .select(features, "label", "weight")
    )
    model_table = StoredTable(
        spark, f"{resolve_store_folder(spark, store_dir)}/models/product_category"
    )
    model = model_table.replace(naive_bayes.fit(training_data))

    text_features = products.select("text").distinct().select("text", features)
    return lookup_join(
        products, naive_bayes.predict(text_features, model), ["text"], "left"
    ).select(
        *PRODUCT_KEY,
        "category_path",
        "is_training",
        F.col("label").alias("predicted_path"),
    )


def search_vertical_classifier(
    spark: SparkSession,
    data_dir: str,
    period: Period = STUDY_PERIOD,
    store_dir: str | None = None,
) -> DataFrame:
    """Train on the period's first month and predict each term's vertical to impute missing ones."""
    is_training = (
        period.months()[0].covers("search_date") & F.col("vertical").isNotNull()
    )
    text_counts = (
        search_log(InputTables(spark, data_dir), period)
        .groupBy("search_text", F.col("vertical").alias("label"))
        .agg(F.count_if(is_training).alias("n_training"), F.count("*").alias("n_rows"))
    )
    term_counts = materialize(
        with_term(text_counts).drop("search_text"), "term-verticals"
    )
    features = naive_bayes.extract_term_features(F.col("term")).alias("features")

    training_data = term_counts.filter(F.col("n_training") > 0).select(
        features, "label", F.col("n_training").alias("weight")
    )
    model_path = f"{resolve_store_folder(spark, store_dir)}/models/search_vertical/{period.label}"
    model = StoredTable(spark, model_path).replace(naive_bayes.fit(training_data))

    terms = term_counts.groupBy("term").agg(
        F.sum("n_training").alias("n_training"),
        F.sum(F.when(F.col("label").isNull(), F.col("n_rows")).otherwise(0)).alias(
            "n_unknown"
        ),
    )
    predictions = naive_bayes.predict(
        terms.select(F.col("term").alias("text"), features), model
    )
    return terms.join(predictions.toDF("term", "predicted_vertical"), "term", "left")


def qc_purchase_propensity(
    spark: SparkSession,
    data_dir: str,
    period: Period = STUDY_PERIOD,
    store_dir: str | None = None,
) -> DataFrame:
    """Score each browsing user's probability of placing a QC order in the month after the period.

    The model is trained on the same task shifted back one month, so no data from after the period
    leaks into training. `bought_later` is the ground-truth label.
    """
    months = period.months()
    if len(months) < 2:
        raise ValueError(
            "a forecast needs a period that reaches into at least two months"
        )
    tables = InputTables(spark, data_dir).open(*BASE_TABLES)
    training_data = _build_labelled_features(
        tables, Period(period.start, months[-2].end), months[-1]
    )
    model = propensity.fit(materialize(training_data, "examples"))
    model_path = (
        f"{resolve_store_folder(spark, store_dir)}/models/propensity/{period.label}"
    )
    saved_model_dir = StoredFolder(spark, model_path).replace(model.save)

    user_features = _build_labelled_features(tables, period, period.following_month())
    scored = propensity.score(
        user_features, LogisticRegressionModel.load(saved_model_dir)
    )
    segmented = with_segments(scored, user_segments(tables["customer_orders"], period))
    return segmented.select("user_id", "segment", "bought_later", "score")


def _build_labelled_features(
    tables: Tables, browsing_period: Period, label_period: Period
) -> DataFrame:
    """Build each browsing user's end-of-period features and `bought_later` label."""
    users = (
        browsing_users(tables["funnel_sessions"], browsing_period)
        .join(qc_buyers(tables["customer_orders"], label_period), "user_id", "left")
        .select(
            "user_id", as_flag(F.col("first_qc_day").isNotNull()).alias("bought_later")
        )
    )
    return propensity.build_features_as_of(browsing_period.end, users, tables)
