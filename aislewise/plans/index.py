"""Jobs that build, update, search and evaluate the product name embedding index.

Each job loads the word model from `model_dir`, falling back to the model in the input tables. For
jobs that search the index, a non-zero `n_probes` overrides the stored number of cells to probe.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from posixpath import basename

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aislewise.domain import HOME_COUNTRY_ID
from aislewise.functions.times import timestamp_ntz_literal
from aislewise.functions.vectors import cosine
from aislewise.models.index_tuning import evaluate_index_settings
from aislewise.models.product_index import (
    IndexSettings,
    ProductIndex,
    embed_products,
    filter_indexable,
)
from aislewise.models.word_training import load_model
from aislewise.operators.averages import mean_vectors
from aislewise.operators.catalog import latest_versions, filter_by_country
from aislewise.operators.components import connected_components
from aislewise.operators.joins import lookup_join
from aislewise.operators.neighbours import find_nearest, rounded_cosine
from aislewise.operators.terms import searched_terms
from aislewise.plans.catalog import catalog_dir
from aislewise.sources.inputs import InputTables
from aislewise.sources.scratch import materialize

# Default upsert cutoff: listings loaded at or after this time are treated as new.
UPSERT_CUTOFF = datetime(2022, 9, 1)

# Cosine tolerance within which a product ties with a keyword's lowest-ranked exact match.
TIE_MARGIN = 0.00001


class Catalog:
    """Access to one country's products, the saved word model and the product index."""

    def __init__(
        self,
        inputs: InputTables,
        country_id: int,
        store_dir: str | None = None,
        model_dir: str | None = None,
    ) -> None:
        self.country_id = country_id
        self.products = filter_by_country(inputs["products"], country_id)
        self.model = load_model(inputs, model_dir)
        index_name = (
            f"{basename(model_dir.rstrip('/'))}_index" if model_dir else "index"
        )
        self._index_path = (
            f"{catalog_dir(inputs.spark, store_dir, country_id)}/{index_name}"
        )

    def stored_index(self) -> ProductIndex | None:
        """Return the stored index for this word model, or None if there is none."""
        return ProductIndex.open(self._index_path, self.model)

    def build_index(
        self, products: DataFrame, settings: IndexSettings = IndexSettings()
    ) -> ProductIndex:
        """Build and save a new index from the given subset of the country's products."""
        return ProductIndex.build(self._index_path, products, self.model, settings)

    def index(self) -> ProductIndex:
        """Return the stored index, building it first if it does not exist."""
        return self.stored_index() or self.build_index(self.products)

    def vectors(self) -> DataFrame:
        """Return indexable products and their vectors for exact search, without building an index."""
        if index := self.stored_index():
            return index.entries()
        return filter_indexable(
            embed_products(latest_versions(self.products), self.model)
        )

    def as_queries(self, df: DataFrame) -> DataFrame:
        """Add `country_id` so that the rows query this country's index entries."""
        return df.withColumn("country_id", F.lit(self.country_id).cast("long"))

    def exact_keyword_matches(self, k: int) -> DataFrame:
        """Return the exact top `k` products for each word in the model."""
        candidates = self.vectors().select("product_id", "vector")
        return find_nearest(
            self.model.directed_words(), candidates, k, smaller="queries"
        )


def category_centres(products: DataFrame) -> DataFrame:
    """Compute each non-empty `category_path`'s centroid `vector` from unit-length product vectors."""
    categorised = products.filter(F.col("category_path") != "")
    centroids = mean_vectors(categorised, "category_path", scaled=True)
    return materialize(centroids.drop("n"), "category-centres")


def product_index_build(
    spark: SparkSession,
    data_dir: str,
    country_id: int = HOME_COUNTRY_ID,
    store_dir: str | None = None,
    model_dir: str | None = None,
    density: float = IndexSettings.density,
    n_probes: int = IndexSettings.n_probes,
) -> DataFrame:
    """Build and save a search index of one country's product names, and return its entries."""
    catalog = Catalog(InputTables(spark, data_dir), country_id, store_dir, model_dir)
    entries = catalog.build_index(
        catalog.products, IndexSettings(density, n_probes)
    ).entries()
    return entries.select(
        "product_id", "product_name", "category_path", "clean_text", "vector"
    )


def product_index_upsert(
    spark: SparkSession,
    data_dir: str,
    country_id: int = HOME_COUNTRY_ID,
    store_dir: str | None = None,
    since: datetime = UPSERT_CUTOFF,
    model_dir: str | None = None,
) -> DataFrame:
    """Upsert listings loaded at or after `since` into the index, and return each product's outcome.

    If the index does not exist, it is first built from the listings loaded before `since`.
    """
    catalog = Catalog(InputTables(spark, data_dir), country_id, store_dir, model_dir)
    is_new = F.col("loaded_at") >= timestamp_ntz_literal(since)
    index = catalog.stored_index() or catalog.build_index(
        catalog.products.filter(~is_new)
    )
    listing = F.struct("product_name", "category_path")
    before = index.entries().select("product_id", listing.alias("before"))
    index.upsert(catalog.products.filter(is_new))
    after = index.entries().withColumn("after", listing)
    outcome = (
        F.when(F.col("before").isNull(), "added")
        .when(F.col("after").isNull(), "removed")
        .when(F.col("before") != F.col("after"), "changed")
        .otherwise("kept")
    )
    joined = before.join(after, "product_id", "full")
    return joined.select("product_id", outcome.alias("outcome"), "clean_text", "vector")


def similar_products(
    spark: SparkSession,
    data_dir: str,
    country_id: int = HOME_COUNTRY_ID,
    store_dir: str | None = None,
    k: int = 10,
    model_dir: str | None = None,
    n_probes: int = 0,
) -> DataFrame:
    """Find the `k` nearest neighbours of each indexed product, with their names and categories."""
    index = Catalog(
        InputTables(spark, data_dir), country_id, store_dir, model_dir
    ).index()
    details = index.entries().select(
        F.col("product_id").alias("similar_id"),
        F.col("product_name").alias("similar_name"),
        F.col("category_path").alias("similar_category"),
    )
    neighbours = index.similar(k, n_probes=n_probes).join(details, "similar_id")
    return neighbours.select("product_id", "rank_no", *details.columns, "cosine")


def search_product_matches(
    spark: SparkSession,
    data_dir: str,
    country_id: int = HOME_COUNTRY_ID,
    store_dir: str | None = None,
    k: int = 10,
    model_dir: str | None = None,
    n_probes: int = 0,
) -> DataFrame:
    """Query the stored index for the `k` nearest products to each search term."""
    inputs = InputTables(spark, data_dir)
    catalog = Catalog(inputs, country_id, store_dir, model_dir)
    index = catalog.index()
    return (
        index.search_texts(
            catalog.as_queries(searched_terms(inputs)), "term", k, n_probes
        )
        .join(index.entries().select("product_id", "product_name"), "product_id")
        .select("term", "rank_no", "product_id", "product_name", "cosine")
    )


def keyword_top_products(
    spark: SparkSession,
    data_dir: str,
    country_id: int = HOME_COUNTRY_ID,
    store_dir: str | None = None,
    k: int = 10,
    model_dir: str | None = None,
) -> DataFrame:
    """Find the exact top `k` products for each model word, as ground truth for index recall."""
    catalog = Catalog(InputTables(spark, data_dir), country_id, store_dir, model_dir)
    return catalog.exact_keyword_matches(k).select(
        "word", "rank_no", "product_id", "cosine"
    )


def misfiled_products(
    spark: SparkSession,
    data_dir: str,
    country_id: int = HOME_COUNTRY_ID,
    store_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Find products whose name embedding is closer to another category's centroid than their own."""
    catalog = Catalog(InputTables(spark, data_dir), country_id, store_dir, model_dir)
    categorised = catalog.vectors().filter(F.col("category_path") != "")
    categorised = materialize(
        categorised.select("product_id", "category_path", "vector"), "filed-products"
    )
    centroids = category_centres(categorised)
    products = categorised.join(
        centroids.toDF("category_path", "centre"), "category_path"
    ).select(
        "product_id",
        "category_path",
        cosine("vector", "centre").alias("own_cosine"),
        "vector",
    )
    nearest_categories = find_nearest(
        products, centroids.toDF("best_path", "vector"), 1
    )
    return (
        nearest_categories.filter(
            rounded_cosine("cosine") > rounded_cosine("own_cosine")
        )
        .withColumnRenamed("cosine", "best_cosine")
        .drop("rank_no")
    )


def product_families(
    spark: SparkSession,
    data_dir: str,
    country_id: int = HOME_COUNTRY_ID,
    store_dir: str | None = None,
    min_cosine: float = 0.95,
    model_dir: str | None = None,
) -> DataFrame:
    """Cluster near-duplicate listings into families so that search results can be deduplicated."""
    index = Catalog(
        InputTables(spark, data_dir), country_id, store_dir, model_dir
    ).index()
    components = connected_components(index.links(min_cosine)).toDF(
        "product_id", "family_id"
    )
    family_sizes = components.groupBy("family_id").agg(
        (F.count("*") + 1).alias("family_size")
    )
    members = (
        index.entries()
        .join(components, "product_id", "left")
        .select("product_id", F.coalesce("family_id", "product_id").alias("family_id"))
    )
    families = lookup_join(members, family_sizes, ["family_id"], "left").fillna(
        1, ["family_size"]
    )
    return families.select("product_id", "family_id", "family_size")


def index_recall_report(
    spark: SparkSession,
    data_dir: str,
    country_id: int = HOME_COUNTRY_ID,
    store_dir: str | None = None,
    k: int = 10,
    model_dir: str | None = None,
    n_probes: int = 0,
) -> DataFrame:
    """Measure the stored index's recall per keyword against the exact top `k` matches."""
    catalog = Catalog(InputTables(spark, data_dir), country_id, store_dir, model_dir)
    retrieved = catalog.index().search(
        catalog.as_queries(catalog.model.directed_words()), k, n_probes
    )
    exact_stats = (
        catalog.exact_keyword_matches(k)
        .groupBy("word")
        .agg(
            F.max("rank_no").alias("n_exact"),
            F.max_by("cosine", "rank_no").alias("last_cosine"),
        )
    )
    is_hit = F.col("cosine") >= F.col("last_cosine") - TIE_MARGIN
    return (
        exact_stats.join(retrieved, "word", "left")
        .groupBy(*exact_stats.columns)
        .agg(
            F.sort_array(F.collect_list("product_id")).alias("found_ids"),
            F.count_if(is_hit).cast("int").alias("n_hits"),
        )
        .withColumn("recall", F.col("n_hits") / F.col("n_exact"))
    )


def index_tuning_report(
    spark: SparkSession,
    data_dir: str,
    country_id: int = HOME_COUNTRY_ID,
    store_dir: str | None = None,
    k: int = 10,
    densities: Sequence[float] = (0.5, 1.0, 4.0),
    probe_counts: Sequence[int] = (1, 2, 4, 6, 12),
    target_recall: float = 0.95,
    model_dir: str | None = None,
) -> DataFrame:
    """Compare cell densities and probe counts by recall, search cost and cell skew.

    The model's words are used as queries. `density` is the cell count divided by the square root of
    the catalog size, `recall` the fraction of the exact top `k` in the probed cells, `pair_share`
    the fraction of all keyword-product pairs scored, and `largest_cell_share` the fraction of
    products in the largest cell. `is_recommended` marks the cheapest configuration that meets
    `target_recall`, or the one with the highest recall if none does. Pass that row's settings to
    `product_index_build`.
    """
    catalog = Catalog(InputTables(spark, data_dir), country_id, store_dir, model_dir)
    products = catalog.vectors().select("country_id", "product_id", "vector")
    products = materialize(products, "product-vectors")
    keywords = catalog.model.directed_words()
    exact_matches = find_nearest(
        keywords, products.drop("country_id"), k, smaller="queries"
    )
    trials = evaluate_index_settings(
        products,
        catalog.as_queries(keywords),
        materialize(exact_matches, "exact"),
        densities,
        probe_counts,
    )
    capped_recall = F.least("recall", F.lit(target_recall))
    # The window partition is small: one row per configuration.
    ranking_window = Window.partitionBy("n_products").orderBy(
        capped_recall.desc(), "pair_share", "density", "n_probes"
    )
    return trials.withColumn("is_recommended", F.row_number().over(ranking_window) == 1)
