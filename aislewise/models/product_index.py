"""A persisted index of product-name embeddings for approximate nearest-neighbour cosine search.

Products are clustered into cells around centroids (see `operators.cells`), and a query probes only
the cells nearest to its vector. One index can hold the catalogs of several countries; a query is
always restricted to its own country. The index consists of four tables:

- `listings`: the latest version of each product with its vector, clustered by cell. Products with
  a zero vector are retained with a `reason`, so that a stale version cannot be reinserted.
- `centres`: the centroids used for the most recent cell assignment.
- `cells`: the non-empty cells, with precomputed sizes so that queries don't have to count rows.
- `unusable`: rejected rows with a non-numeric product id.
"""

from __future__ import annotations

import math
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aislewise.domain import PRODUCT_KEY
from aislewise.functions.matrices import BatchTransform
from aislewise.functions.rules import product_number
from aislewise.functions.vectors import is_nonzero
from aislewise.models.word_model import WordModel, sorted_words
from aislewise.operators.catalog import (
    VERSION_COLUMNS,
    latest_versions,
    with_clean_name,
)
from aislewise.operators.cells import (
    CENTROID_COLUMNS,
    GROUP_PRODUCTS,
    Centres,
    fit_centroids,
    with_vectors,
)
from aislewise.operators.joins import (
    lookup_join,
    broadcast_if_small,
    null_safe_anti_join,
)
from aislewise.operators.neighbours import find_edges_in_cells, find_nearest_in_cells
from aislewise.operators.ordering import top_k
from aislewise.operators.rows import repartition_evenly
from aislewise.sources.inputs import SCHEMAS
from aislewise.sources.scratch import materialize, scratch_scope
from aislewise.sources.tables import (
    ClusteredTable,
    KeyedTable,
    StoredFolder,
    StoredTable,
)

# Split a cell once its distinct vector count exceeds this multiple of the target cell size.
CELL_SKEW_FACTOR = 3

# Maximum number of probed cells pushed down as a scan filter. Above this, a semi join is used.
MAX_FILTERED_CELLS = 2_000

# A search prunes at most this many duplicate groups, largest first. The rest are searched in full.
MAX_THINNED_SETS = 100_000

# Lower bound on the default probe count, which is log2 of the number of cells.
MIN_PROBES = 6

# Near-duplicates fall in the same or an adjacent cell, so linking them needs fewer probes.
N_LINK_PROBES = 3

# Products that match on these columns are duplicates: their names embed to the same vector, even
# if they differ in word order or in words that the model can't embed.
_DEDUP_KEY = ("cell", "vector_hash")

# The same key on the query side, where it identifies the single query shared by duplicates.
LOOKUP_KEY = ("own_cell", "vector_hash")


@dataclass(frozen=True)
class IndexSettings:
    """Tuning parameters: cells per square root of the catalog size, and cells probed per query.

    If `n_probes` is 0, the probe count scales with the number of cells as the index grows.
    `index_tuning_report` shows the recall and cost of other values.
    """

    density: float = 1.0
    n_probes: int = 0

    def probes_among(self, n_cells: int) -> int:
        """Return the number of cells to probe in a catalog with `n_cells` cells."""
        return self.n_probes or max(MIN_PROBES, int(math.log2(n_cells or 1)))


def embed_products(versions: DataFrame, model: WordModel) -> DataFrame:
    """Add `clean_text`, `vector` and a rejection `reason`, which is null for indexable products."""
    return _with_rejection_reason(
        model.embed(with_clean_name(versions), "clean_text").drop("n_used")
    )


def _with_rejection_reason(embedded: DataFrame) -> DataFrame:
    reason = F.when(is_nonzero("vector"), None).otherwise("zero_vector")
    return embedded.withColumn("reason", reason)


def _with_vector_hash(embedded: DataFrame) -> DataFrame:
    return embedded.withColumn("vector_hash", F.xxhash64("vector"))


def filter_indexable(embedded: DataFrame) -> DataFrame:
    """Filter the output of `embed_products` to products with a non-zero vector."""
    return embedded.filter(F.col("reason").isNull()).drop("reason")


def _keep_first_k_duplicates(products: DataFrame, k: int) -> DataFrame:
    """Keep the `k` products with the smallest ids in each duplicate group.

    Ties are broken by ascending id, so the remaining duplicates can never rank in a top `k`.
    """
    return top_k(products, _DEDUP_KEY, ["product_id"], k).drop("rank_no")


def _find_excess_duplicates(products: DataFrame, k: int) -> DataFrame:
    """Return the largest duplicate groups with their `k`th id (`last_id`) and `n_surplus` count."""
    ids = products.select(*_DEDUP_KEY, "product_id")
    sizes = ids.groupBy(*_DEDUP_KEY).agg((F.count("*") - k).alias("n_surplus"))
    cutoffs = (
        _keep_first_k_duplicates(ids, k)
        .groupBy(*_DEDUP_KEY)
        .agg(F.max("product_id").alias("last_id"))
    )
    groups = sizes.filter("n_surplus > 0").join(cutoffs, list(_DEDUP_KEY))
    return broadcast_if_small(
        groups.orderBy(F.desc("n_surplus"), *_DEDUP_KEY).limit(MAX_THINNED_SETS)
    )


def _compute_cell_sizes(products: DataFrame) -> DataFrame:
    return products.groupBy("country_id", "cell").agg(
        F.count("*").alias("n_products"),
        F.count_distinct("vector_hash").alias("n_vectors"),
    )


class ProductIndex:
    """A product index stored in one folder, together with the word model used to embed it."""

    def __init__(self, folder: str, model: WordModel, settings: IndexSettings) -> None:
        self.spark: SparkSession = model.vectors.sparkSession
        self.model = model
        self.settings = settings
        self._listings = ClusteredTable(
            self.spark, f"{folder}/listings", PRODUCT_KEY, "cell"
        )
        self._unusable = KeyedTable(
            self.spark, f"{folder}/unusable", SCHEMAS["products"]
        )
        self._centres = StoredTable(self.spark, f"{folder}/centres")
        self._cells = StoredTable(self.spark, f"{folder}/cells")
        self._routing: Centres | None = None

    @classmethod
    def build(
        cls,
        path: str,
        products: DataFrame,
        model: WordModel,
        settings: IndexSettings = IndexSettings(),
    ) -> ProductIndex:
        """Index raw product rows. An existing index at `path` stays active until this completes."""
        folder = StoredFolder(products.sparkSession, path).replace(
            lambda folder: cls(folder, model, settings).upsert(products),
            model=model.fingerprint,
            settings=asdict(settings),
        )
        return cls(folder, model, settings)

    @classmethod
    def open(cls, path: str, model: WordModel) -> ProductIndex | None:
        """Open the index at `path`. Return None if it is missing or uses a different model."""
        stored = StoredFolder(model.vectors.sparkSession, path)
        if "settings" in stored.notes and stored.notes["model"] == model.fingerprint:
            return cls(
                stored.location(), model, IndexSettings(**stored.notes["settings"])
            )
        return None

    @classmethod
    def refresh(cls, path: str, products: DataFrame, model: WordModel) -> ProductIndex:
        """Upsert raw product rows into the index at `path`, or build one if `open` finds none."""
        if index := cls.open(path, model):
            index.upsert(products)
            return index
        return cls.build(path, products, model)

    def listings(self) -> DataFrame:
        """Return all current products; those excluded from search have a non-null `reason`."""
        return self._listings.read()

    def entries(self) -> DataFrame:
        """Return the searchable products."""
        return filter_indexable(self.listings())

    def cells(self) -> DataFrame:
        """Return each non-empty cell with its centroid, `n_products` and distinct `n_vectors`."""
        # This is the last step of an upsert. If it was interrupted, the next read completes it.
        if self._cells.notes.get("listings") != self._listings.version:
            centroids = self._centres.read().select("cell", "vector")
            cell_stats = _compute_cell_sizes(self.entries()).join(centroids, "cell")
            self._cells.replace(cell_stats, listings=self._listings.version)
        return self._cells.read()

    def set_aside(self) -> DataFrame:
        """Return the rejected rows with their `reason`: 'unusable_id' or 'zero_vector'."""
        invalid_ids = self._unusable.read()
        zero_vectors = self.listings().filter(F.col("reason").isNotNull())
        zero_vectors = zero_vectors.withColumn(
            "product_id", F.col("product_id").cast("string")
        )
        return invalid_ids.unionByName(zero_vectors.select(*invalid_ids.columns))

    def upsert(self, products: DataFrame) -> None:
        """Upsert raw product rows, embedding only versions newer than the stored ones.

        Oversized cells are split, so searches stay as fast as on a freshly built index.
        """
        products = products.filter(F.col("country_id").isNotNull())
        invalid_ids = products.filter(
            product_number(F.col("product_id")).isNull()
        ).distinct()
        self._unusable.upsert(invalid_ids.withColumn("reason", F.lit("unusable_id")))
        with scratch_scope():
            versions = self._newer_versions(products)
            if not self._listings.exists() and (embed := self.model.embedding_step()):
                self._store_by_names(versions, embed)
            else:
                self._store_by_vectors(versions)
        self._routing = None
        self.cells()

    def search(
        self, queries: DataFrame, k: int, n_probes: int | None = None
    ) -> DataFrame:
        """Find `k` approximate nearest products per query: `product_id`, `cosine`, `rank_no`.

        If the query's country has fewer than `k` products, all of them are returned. Queries need
        a `country_id` and a `vector`, and must be unique on their other columns, which are passed
        through. A zero vector returns no results. `n_probes` overrides the index setting.
        """
        return self._search(queries, k, n_probes)

    def search_texts(
        self, queries: DataFrame, text: str, k: int, n_probes: int | None = None
    ) -> DataFrame:
        """Run `search` on queries that have a cleaned text column instead of a vector."""
        if embed := self.model.embedding_step():
            tokenized = repartition_evenly(queries).withColumn(
                "_words", sorted_words(text)
            )
            return self._search(tokenized, k, n_probes, embed)
        return self.search(self.model.embed(queries, text).drop("n_used"), k, n_probes)

    def similar(
        self, k: int, product_keys: DataFrame | None = None, n_probes: int | None = None
    ) -> DataFrame:
        """Find `k` neighbours per product, including itself: `similar_id`, `cosine`, `rank_no`.

        `product_keys` restricts the queried products to the given (`country_id`, `product_id`)
        pairs. Duplicates share a single query.
        """
        copies = self.copies(product_keys)
        queries = self.shared_queries(None if product_keys is None else copies)
        matches = self.search(queries, k, n_probes).withColumnRenamed(
            "product_id", "similar_id"
        )
        return lookup_join(copies.drop("country_id"), matches, LOOKUP_KEY).drop(
            *LOOKUP_KEY
        )

    def copies(self, product_keys: DataFrame | None = None) -> DataFrame:
        """Map each (`country_id`, `product_id`), or only `product_keys`, to its `LOOKUP_KEY`."""
        products = self.entries().withColumnRenamed("cell", "own_cell")
        keys = products.select(*PRODUCT_KEY, *LOOKUP_KEY)
        return (
            keys
            if product_keys is None
            else keys.join(product_keys, list(PRODUCT_KEY), "left_semi")
        )

    def shared_queries(self, copies: DataFrame | None = None) -> DataFrame:
        """Build one `search` query per `LOOKUP_KEY` in the index, or in `copies` if given."""
        if copies is None:
            deduped = _keep_first_k_duplicates(self.entries(), 1)
        else:
            keys = materialize(
                copies.select(*LOOKUP_KEY).toDF(*_DEDUP_KEY).distinct(), "keys"
            )
            deduped = _keep_first_k_duplicates(
                self._entries_in(keys.select("cell").distinct()), 1
            )
            deduped = deduped.join(keys, list(_DEDUP_KEY))
        return deduped.selectExpr(
            "country_id", "cell AS own_cell", "vector_hash", "vector"
        )

    def links(self, min_cosine: float) -> DataFrame:
        """Return product id edges linking duplicates and pairs with similarity >= `min_cosine`."""
        deduped = _keep_first_k_duplicates(self.entries(), 1).select(
            *PRODUCT_KEY, *_DEDUP_KEY, "vector"
        )
        deduped = materialize(
            self._router().with_cells(deduped, N_LINK_PROBES), "firsts"
        )
        similarity_edges = find_edges_in_cells(
            deduped.select("product_id", "vector", "cells"),
            deduped.select("product_id", "vector", "cell"),
            min_cosine,
        )
        roots = deduped.select(*_DEDUP_KEY, F.col("product_id").alias("root"))
        duplicate_edges = lookup_join(self.entries(), roots, _DEDUP_KEY).select(
            "product_id", "root"
        )
        return similarity_edges.union(
            duplicate_edges.filter(F.col("product_id") != F.col("root"))
        )

    def _search(
        self,
        queries: DataFrame,
        k: int,
        n_probes: int | None,
        embed: BatchTransform | None = None,
    ) -> DataFrame:
        """Run a search. With `embed`, one Python worker embeds and routes each query's `_words`."""
        router = self._router()
        n_probes = n_probes or self.settings.probes_among(router.most_in_a_country)
        routed = materialize(
            router.with_cells_and_groups(queries, n_probes, k, embed), "queries"
        )
        probed_rows = self._entries_in(
            routed.select(F.explode("cells").alias("cell")).distinct()
        )
        # Prune duplicates by id so that only the vectors being searched are shuffled.
        excess = _find_excess_duplicates(probed_rows, k)
        candidates = (
            lookup_join(probed_rows, excess, _DEDUP_KEY, "left")
            .filter("last_id IS NULL OR product_id <= last_id")
            .select("product_id", "vector", "cell")
        )
        cell_sizes = self.cells().select("cell", "n_products")
        group_sizes = router.with_group(
            cell_sizes.union(excess.select("cell", -F.col("n_surplus")))
        )
        group_sizes = group_sizes.groupBy("cell_group").agg(
            F.sum("n_products").alias("count")
        )
        probes = routed.select(
            F.explode(F.array_distinct("cell_groups")).alias("cell_group")
        )
        matches = find_nearest_in_cells(
            with_vectors(routed, embed).drop("_words"),
            router.with_group(candidates),
            k,
            GROUP_PRODUCTS,
            item_counts=group_sizes,
            query_counts=probes.groupBy("cell_group").count(),
        )
        query_columns = queries.drop("vector", "_words").columns
        return top_k(
            matches.drop("rank_no"), query_columns, [F.desc("cosine"), "product_id"], k
        )

    def _router(self) -> Centres:
        self._routing = self._routing or Centres(self.cells())
        return self._routing

    def _entries_in(self, cells: DataFrame) -> DataFrame:
        cell_ids = [row.cell for row in cells.limit(MAX_FILTERED_CELLS + 1).collect()]
        if len(cell_ids) > MAX_FILTERED_CELLS:
            return lookup_join(
                self.entries(), broadcast_if_small(cells), ["cell"], "left_semi"
            )
        return self.entries().filter(F.col("cell").isin(cell_ids))

    def _newer_versions(self, products: DataFrame) -> DataFrame:
        versions = latest_versions(products)
        if not self._listings.exists():
            return versions
        version = F.struct(*VERSION_COLUMNS)
        stored = self.listings().select(*PRODUCT_KEY, version.alias("stored"))
        joined = versions.join(stored, list(PRODUCT_KEY), "left")
        return joined.filter(
            F.col("stored").isNull() | (version > F.col("stored"))
        ).drop("stored")

    def _store_by_names(self, versions: DataFrame, embed: BatchTransform) -> None:
        """Populate a new index, writing each vector once and never shuffling it.

        Vectors are much larger than product names, so each step recomputes them from the names.
        """

        def tokenize(df: DataFrame) -> DataFrame:
            return df.withColumn("_words", sorted_words("clean_text"))

        def embed_names(df: DataFrame) -> DataFrame:
            return _with_rejection_reason(
                with_vectors(tokenize(df), embed).drop("_words")
            )

        names = with_clean_name(versions)
        validated = tokenize(
            materialize(embed_names(names).drop("vector"), "product-names")
        )
        fitted = fit_centroids(
            filter_indexable(validated), self.settings.density, embed=embed
        )
        assigned = fitted.with_cell(validated, embed).select(*names.columns, "cell")
        self._centres.replace(fitted.table.hint("rebalance"))
        columns = [*names.columns, "vector", "reason", "vector_hash", "cell"]
        self._listings.replace_completed(
            assigned, lambda df: _with_vector_hash(embed_names(df))[columns]
        )

    def _store_by_vectors(self, versions: DataFrame) -> None:
        updates = materialize(
            _with_vector_hash(embed_products(versions, self.model)), "embedded-products"
        )
        if self._listings.exists():
            assigned, centroids = self._place_and_split(updates)
        else:
            fitted = fit_centroids(filter_indexable(updates), self.settings.density)
            assigned = fitted.with_cell(updates)
            centroids = fitted.table
        self._centres.replace(centroids.hint("rebalance"))
        self._listings.upsert(assigned)

    def _place_and_split(self, updates: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the listings to upsert, with cell assignments, and all existing and new centroids.

        Products in oversized cells, or in countries with no cells yet, get new cells. Existing
        centroids are retained so that the index stays consistent if the listings write fails.
        """
        assigned = materialize(self._router().with_cell(updates), "placed")
        catalog = null_safe_anti_join(
            self.listings(), assigned, PRODUCT_KEY
        ).unionByName(assigned)
        catalog = catalog.filter(F.col("reason").isNull())
        # Each country's window partition has only one row per cell.
        n_in_country = F.sum("n_products").over(Window.partitionBy("country_id"))
        limit = CELL_SKEW_FACTOR * F.sqrt(n_in_country) / self.settings.density
        sizes = _compute_cell_sizes(catalog).withColumn("limit", limit)
        oversized = broadcast_if_small(sizes.filter("n_vectors > limit").select("cell"))
        to_cluster = lookup_join(catalog, oversized, ["cell"], "left_semi").unionByName(
            assigned.filter(F.col("reason").isNull() & F.col("cell").isNull())
        )
        to_cluster = materialize(to_cluster, "homeless")
        existing = self.cells().select(*CENTROID_COLUMNS)
        if to_cluster.isEmpty():
            return assigned, existing
        fitted = fit_centroids(
            to_cluster, self.settings.density, catalog, self._listings.version
        )
        centroids = existing.union(materialize(fitted.table, "centres"))
        reassigned = Centres(centroids.join(oversized, "cell", "left_anti")).with_cell(
            to_cluster.drop("cell")
        )
        return (
            null_safe_anti_join(assigned, to_cluster, PRODUCT_KEY).unionByName(
                reassigned
            ),
            centroids,
        )
