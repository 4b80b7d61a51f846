"""Jobs that analyse search demand from the cohort of engaged, non-converting users."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.domain import HOME_COUNTRY_ID, PRODUCT_KEY
from aislewise.functions.vectors import is_nonzero
from aislewise.models.product_index import ProductIndex
from aislewise.models.topics import with_topics
from aislewise.models.word_training import load_model
from aislewise.operators.catalog import current_products
from aislewise.operators.cohorts import browser_profiles, engaged_users
from aislewise.operators.containment import find_unmatched_terms
from aislewise.operators.joins import lookup_join
from aislewise.operators.neighbours import find_nearest
from aislewise.operators.ordering import top_k
from aislewise.operators.searches import searches_by_user
from aislewise.operators.terms import with_term
from aislewise.period import STUDY_PERIOD, Period
from aislewise.plans.index import Catalog, category_centres
from aislewise.plans.study import Study
from aislewise.sources.inputs import InputTables
from aislewise.sources.scratch import materialize, resolve_store_folder


def _term_counts(searches: DataFrame, *keys: str) -> DataFrame:
    """Count searches by `keys` and term, materializing the result because callers read it twice."""
    counts = (
        with_term(searches).groupBy(*keys, "term").agg(F.count("*").alias("n_searches"))
    )
    return materialize(counts, "cohort-terms")


def searches_per_user(
    spark: SparkSession,
    data_dir: str,
    period: Period = STUDY_PERIOD,
    store_dir: str | None = None,
) -> DataFrame:
    """Return each cohort member's search counts and most frequent search term."""
    study = Study(InputTables(spark, data_dir), period, store_dir)
    members = engaged_users(study.stored_base())
    searches = with_term(study.cohort_searches(), keep_termless=True)
    # Grouping sets count searches by term and by vertical in a single pass.
    counts = searches.groupingSets(
        [["user_id", "term"], ["user_id", "vertical"]], "user_id", "term", "vertical"
    ).agg(F.count("*").alias("n"), (F.grouping("term") == 0).alias("is_by_term"))
    sort_key = F.when(
        F.col("term").isNotNull(), F.struct((-F.col("n")).alias("rarity"), "term")
    )
    user_stats = counts.groupBy("user_id").agg(
        F.sum(F.when(F.col("is_by_term"), F.col("n"))).alias("n_searches"),
        F.count("vertical").alias("n_verticals"),
        F.count("term").alias("n_terms"),
        F.min(sort_key)["term"].alias("top_term"),
    )
    return members.join(user_stats, "user_id", "left").fillna(0)


def cohort_top_terms(
    spark: SparkSession,
    data_dir: str,
    period: Period = STUDY_PERIOD,
    store_dir: str | None = None,
    k: int = 20,
) -> DataFrame:
    """Rank the cohort's top `k` search terms per country and vertical by distinct users."""
    counts = (
        with_term(
            Study(InputTables(spark, data_dir), period, store_dir).cohort_searches()
        )
        .groupBy("country", "vertical", "term")
        .agg(
            F.count_distinct("user_id").alias("n_users"),
            F.count("*").alias("n_searches"),
        )
    )
    order_by = [F.desc("n_users"), F.desc("n_searches"), "term"]
    ranked = top_k(counts, ["country", "vertical"], order_by, k)
    return ranked.select(
        "country", "vertical", "rank_no", "term", "n_users", "n_searches"
    )


def cohort_distinctive_terms(
    spark: SparkSession,
    data_dir: str,
    period: Period = STUDY_PERIOD,
    store_dir: str | None = None,
) -> DataFrame:
    """Compute each search term's lift among cohort members relative to QC buyers.

    `lift` is the ratio of the shares of each group's searchers who used the term. Both shares use
    Laplace (add-one) smoothing, so that rare terms don't produce extreme values.
    """
    study = Study(InputTables(spark, data_dir), period, store_dir)
    is_member = F.col("is_engaged")
    members_and_buyers = browser_profiles(study.base()).filter(
        is_member | (F.col("qc_in_period") == 1)
    )
    searches = lookup_join(
        searches_by_user(study.tables, period), members_and_buyers, ["user_id"]
    )
    user_terms = materialize(
        with_term(searches).select("term", "user_id", is_member).distinct(), "uses"
    )

    count_exprs = [
        F.count_if(is_member).alias("n_members"),
        F.count_if(~is_member).alias("n_buyers"),
    ]
    totals = user_terms.drop("term").distinct().agg(*count_exprs).first()

    def smoothed_share(count_col: str) -> Column:
        return (F.col(count_col) + 1) / (totals[count_col] + 2)

    counts = user_terms.groupBy("term").agg(*count_exprs)
    return counts.withColumn(
        "lift", smoothed_share("n_members") / smoothed_share("n_buyers")
    )


def cohort_unmet_demand(
    spark: SparkSession,
    data_dir: str,
    period: Period = STUDY_PERIOD,
    store_dir: str | None = None,
) -> DataFrame:
    """Return the cohort's search terms that match no product name in the same country."""
    inputs = InputTables(spark, data_dir)
    study = Study(inputs, period, store_dir)
    study.share_log()
    searches = lookup_join(study.cohort_searches(), inputs["countries"], ["country"])
    counts = _term_counts(searches, "user_id", "country_id", "country", "vertical")
    terms = counts.select("country_id", "term").distinct()
    unmatched_terms = find_unmatched_terms(terms, current_products(inputs["products"]))
    return (
        lookup_join(counts, unmatched_terms, ["country_id", "term"], send_hash=False)
        .groupBy("country", "vertical", "term")
        .agg(F.count("*").alias("n_users"), F.sum("n_searches").alias("n_searches"))
    )


def cohort_product_suggestions(
    spark: SparkSession,
    data_dir: str,
    period: Period = STUDY_PERIOD,
    store_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Match each cohort member's search terms to the nearest product in the same country.

    One index covers all countries, so their catalogs are indexed and searched in a single pass.
    """
    inputs = InputTables(spark, data_dir)
    model = load_model(inputs, model_dir)
    products = lookup_join(
        inputs["products"], inputs["countries"], ["country_id"], "left_semi"
    )
    path = f"{resolve_store_folder(spark, store_dir)}/catalog/all/index"
    index = ProductIndex.refresh(path, products, model)

    study = Study(inputs, period, store_dir)
    searches = lookup_join(study.cohort_searches(), inputs["countries"], ["country"])
    counts = _term_counts(searches, "user_id", "country_id", "country")
    matches = index.search_texts(
        counts.select("country_id", "term").distinct(), "term", 1
    )
    suggestions = matches.join(
        index.entries().select(*PRODUCT_KEY, "product_name"), list(PRODUCT_KEY)
    )
    return lookup_join(counts, suggestions, ["country_id", "term"]).select(
        "user_id",
        "country",
        "term",
        "n_searches",
        "product_id",
        "product_name",
        "cosine",
    )


def cohort_category_demand(
    spark: SparkSession,
    data_dir: str,
    period: Period = STUDY_PERIOD,
    country_id: int = HOME_COUNTRY_ID,
    store_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Aggregate cohort demand by vertical and nearest category centroid in a country's catalog."""
    inputs = InputTables(spark, data_dir)
    catalog = Catalog(inputs, country_id, store_dir, model_dir)
    centroids = category_centres(catalog.vectors())
    counts = _term_counts(
        Study(inputs, period, store_dir).cohort_searches(), "user_id", "vertical"
    )
    embeddings = catalog.model.embed(counts.select("term").distinct(), "term").drop(
        "n_used"
    )
    matches = find_nearest(
        embeddings.filter(is_nonzero("vector")),
        centroids.filter(is_nonzero("vector")),
        1,
    )
    n_searches = F.sum("n_searches")
    return (
        counts.join(matches, "term")
        .groupBy("vertical", "category_path")
        .agg(
            n_searches.alias("n_searches"),
            F.count_distinct("user_id").alias("n_users"),
            (F.sum(F.col("cosine") * F.col("n_searches")) / n_searches).alias(
                "mean_cosine"
            ),
        )
    )


def cohort_search_topics(
    spark: SparkSession,
    data_dir: str,
    period: Period = STUDY_PERIOD,
    store_dir: str | None = None,
    n_topics: int = 20,
    seed: int = 42,
    model_dir: str | None = None,
) -> DataFrame:
    """Cluster the cohort's search terms into topics using their embeddings."""
    inputs = InputTables(spark, data_dir)
    model = load_model(inputs, model_dir)
    searches = with_term(Study(inputs, period, store_dir).cohort_searches())
    embeddings = model.embed(
        searches.groupBy("term").agg(F.count("*").alias("n_searches")), "term"
    )
    nonzero_embeddings = embeddings.filter(is_nonzero("vector")).drop("n_used")
    return with_topics(nonzero_embeddings, n_topics, seed)
