"""Clustering of catalogs into cells by cosine similarity: the index's coarse quantizer.

This is an inverted file (IVF) index over spherical k-means (Jegou, Douze and Schmid, 2011). A
catalog of `n` products gets about `sqrt(n)` cells, with no upper limit, which balances the cost of
finding the nearest cells against the cost of scanning them.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructType

from aislewise.functions.matrices import (
    Batches,
    BatchTransform,
    bottom_k_indices,
    iter_score_batches,
    sum_rows_by_group,
    to_matrix,
    to_vectors,
    normalize_rows,
)
from aislewise.functions.vectors import is_nonzero
from aislewise.operators.averages import mean_vectors, mean_vectors_from_sums
from aislewise.operators.joins import lookup_join, broadcast_if_small
from aislewise.operators.neighbours import find_nearest_in_cells
from aislewise.operators.rows import hashed_fraction
from aislewise.sources.scratch import materialize

# Maximum centroids to broadcast (52 MB at 100 dimensions). Larger tables use a tiled search.
MAX_BROADCAST_CENTRES = 65_536

# Maximum products in a group of neighbouring cells searched together (52 MB at 100 dimensions).
GROUP_PRODUCTS = 65_536

CENTROID_COLUMNS = ("country_id", "cell", "n_products", "vector")


class Centres:
    """Centroid table (`CENTROID_COLUMNS`) that assigns rows to cells by `country_id` and `vector`.

    When a method is given an `embed` batch transform, rows may have `_words` instead of `vector`.
    Their vectors are then computed and consumed within the task.
    """

    def __init__(self, table: DataFrame) -> None:
        self.table = table.select(*CENTROID_COLUMNS)

    @cached_property
    def most_in_a_country(self) -> int:
        """The maximum number of cells in any country."""
        return (
            self.table.groupBy("country_id").count().agg(F.max("count")).first()[0] or 0
        )

    def with_cell(
        self, df: DataFrame, embed: BatchTransform | None = None
    ) -> DataFrame:
        """Add the nearest `cell` in each row's country, or null for a zero vector."""
        routed = self.with_cells(df, 1, embed=embed)
        return routed.withColumn("cell", F.get("cells", 0)).drop("cells")

    def with_cells(
        self,
        df: DataFrame,
        n_cells: int,
        min_products: int = 1,
        embed: BatchTransform | None = None,
    ) -> DataFrame:
        """Add `cells`: the `n_cells` nearest cells in each row's country, nearest first.

        More cells are appended until the selection covers at least `min_products` products.
        """
        if (centroids_bc := self._shared) is None:
            routed = self._with_cells_by_tiles(
                with_vectors(df, embed), n_cells, min_products
            )
            return routed.select(*df.columns, "cells")
        columns = df.columns

        def route(batches: Batches) -> Batches:
            router = _CellRouter(centroids_bc.value)
            for batch in embed(batches) if embed else batches:
                cells = router.route(batch, n_cells, min_products)
                yield batch.select(columns).append_column("cells", cells)

        schema = StructType(list(df.schema)).add("cells", ArrayType(LongType()))
        return df.mapInArrow(route, schema)

    def with_cells_and_groups(
        self,
        df: DataFrame,
        n_cells: int,
        min_products: int,
        embed: BatchTransform | None = None,
    ) -> DataFrame:
        """Add `cells` as in `with_cells`, plus the corresponding `cell_groups`."""
        if (centroids_bc := self._shared_groups) is None:
            routed = self.with_cells(df, n_cells, min_products, embed)
            return routed.withColumn("cell_groups", F.col("cells"))
        columns = df.columns

        def route(batches: Batches) -> Batches:
            router = _CellRouter(centroids_bc.value)
            centroids = centroids_bc.value
            for batch in embed(batches) if embed else batches:
                cells = router.route(batch, n_cells, min_products)
                indices = np.searchsorted(
                    centroids["cell"].to_numpy(), cells.values.to_numpy()
                )
                groups = centroids["cell_group"].to_numpy()[indices]
                groups = pa.ListArray.from_arrays(cells.offsets, groups)
                routed = batch.select(columns).append_column("cells", cells)
                yield routed.append_column("cell_groups", groups)

        extra_fields = StructType.fromDDL("cells array<long>, cell_groups array<long>")
        return df.mapInArrow(route, StructType([*df.schema, *extra_fields]))

    def with_group(self, df: DataFrame) -> DataFrame:
        """Add each row's `cell_group`. Above the broadcast limit, each `cell` is its own group."""
        if (centroids_bc := self._shared_groups) is None:
            return df.withColumn("cell_group", F.col("cell"))
        groups = df.sparkSession.createDataFrame(
            centroids_bc.value.select(["cell", "cell_group"])
        )
        return df.join(F.broadcast(groups), "cell")

    def cell_means(
        self, df: DataFrame, embed: BatchTransform | None = None
    ) -> DataFrame:
        """Assign rows to their nearest `cell` and return each cell's count `n` and mean `vector`.

        A single Python worker assigns and pre-aggregates a task's rows, emitting one row per cell.
        """
        if (centroids_bc := self._shared) is None:
            return mean_vectors(self.with_cell(with_vectors(df, embed)), "cell")

        def sum_by_cell(batches: Batches) -> Batches:
            return _CellRouter(centroids_bc.value).sums(
                embed(batches) if embed else batches
            )

        return mean_vectors_from_sums(
            df.mapInArrow(sum_by_cell, "cell long, n long, vector array<double>")
        )

    @cached_property
    def _shared_groups(self) -> Broadcast | None:
        if self._shared is None:
            return None
        centroids = self._shared.value
        sc = self.table.sparkSession.sparkContext
        # Use smaller groups for a small catalog so that every core gets one.
        products_per_core = (
            centroids["n_products"].to_numpy().sum() / sc.defaultParallelism
        )
        groups = _group_cells(centroids, min(GROUP_PRODUCTS, products_per_core))
        return sc.broadcast(centroids.append_column("cell_group", pa.array(groups)))

    @cached_property
    def _shared(self) -> Broadcast | None:
        collected = self.table.limit(MAX_BROADCAST_CENTRES + 1).toArrow()
        if len(collected) > MAX_BROADCAST_CENTRES:
            self.table = materialize(self.table, "centres")
            return None
        spark = self.table.sparkSession
        self.table = spark.createDataFrame(collected, self.table.schema)
        return spark.sparkContext.broadcast(collected.sort_by("cell"))

    def _with_cells_by_tiles(
        self, df: DataFrame, n_cells: int, min_products: int
    ) -> DataFrame:
        """Add `cells` by exact search over the centroids, treating each country as one cell."""
        with_ids = materialize(
            df.withColumn("_id", F.monotonically_increasing_id()), "routed"
        )
        queries = with_ids.filter(is_nonzero("vector")).selectExpr(
            "_id", "vector", "array(country_id) AS cells"
        )
        centroids = self.table.selectExpr(
            "cell AS centre", "vector", "country_id AS cell"
        )
        nearest = find_nearest_in_cells(queries, centroids, max(n_cells, min_products))
        sizes = self.table.selectExpr("cell AS centre", "n_products")
        running_total = F.sum("n_products").over(
            Window.partitionBy("_id").orderBy("rank_no")
        )
        selected = (
            lookup_join(nearest, sizes, ["centre"])
            .withColumn("n_before", running_total - F.col("n_products"))
            .filter((F.col("rank_no") <= n_cells) | (F.col("n_before") < min_products))
            .groupBy("_id")
            .agg(
                F.sort_array(
                    F.collect_list(F.struct("rank_no", "centre"))
                ).centre.alias("cells")
            )
        )
        routed = with_ids.join(selected, "_id", "left")
        return routed.select(*df.columns, F.coalesce("cells", F.array()).alias("cells"))


def with_vectors(df: DataFrame, embed: BatchTransform | None) -> DataFrame:
    """Add a `vector` column using `embed`, or return `df` unchanged if `embed` is None."""
    if embed is None:
        return df
    schema = StructType(list(df.schema)).add("vector", ArrayType(DoubleType()))
    return df.mapInArrow(embed, schema)


def fit_centroids(
    products: DataFrame,
    density: float = 1.0,
    catalog: DataFrame | None = None,
    generation: int = 0,
    embed: BatchTransform | None = None,
) -> Centres:
    """Fit centroids that cluster `products` into cells of about `sqrt(n) / density` products.

    `n` is the country's product count in `catalog`, which defaults to `products`.
    `products` has `country_id`, `product_id` and a non-zero `vector`, and is scanned three times.
    Seeds are sampled by a hash of the product id, then refined with one k-means iteration. More
    iterations would add little, since a lookup probes several cells anyway. Each `generation`
    uses different seeds and cell ids. For `embed`, see `Centres`.
    """
    country_stats = products.groupBy("country_id").agg(
        F.min("product_id").alias("first_id"), F.count("*").alias("count")
    )
    if catalog is not None:
        sizes = catalog.groupBy("country_id").count()
        country_stats = country_stats.drop("count").join(sizes, "country_id")
    sample_hash = hashed_fraction("product_id", F.lit(generation))
    # Always include the lowest product id so that every country has at least one seed.
    is_seed = (sample_hash < density / F.sqrt("count")) | (
        F.col("product_id") == F.col("first_id")
    )
    cell = F.xxhash64("country_id", "product_id", F.lit(generation))
    sampled = lookup_join(
        products, broadcast_if_small(country_stats), ["country_id"]
    ).filter(is_seed)
    seeds = Centres(
        with_vectors(sampled, embed).withColumns({"cell": cell, "n_products": F.lit(1)})
    )
    means = seeds.cell_means(
        products.select("country_id", "_words" if embed else "vector"), embed
    )
    cell_countries = seeds.table.select("cell", "country_id")
    return Centres(
        means.withColumnRenamed("n", "n_products").join(cell_countries, "cell")
    )


def _group_cells(centroids: pa.Table, max_products: float) -> np.ndarray:
    """Group each country's cells, bisecting until a group has one cell or fits `max_products`."""
    country_ids = centroids["country_id"].to_numpy()
    sizes = centroids["n_products"].to_numpy()
    unit_vectors = normalize_rows(to_matrix(centroids["vector"]))
    groups = np.empty(len(centroids), dtype=np.int64)
    stack = [
        np.flatnonzero(country_ids == country) for country in np.unique(country_ids)
    ]
    while stack:
        cells = stack.pop()
        if len(cells) == 1 or sizes[cells].sum() <= max_products:
            groups[cells] = cells[0]
        else:
            split_mask = _bisect_points(unit_vectors[cells])
            stack += [cells[split_mask], cells[~split_mask]]
    return groups


def _bisect_points(points: np.ndarray, n_iterations: int = 8) -> np.ndarray:
    """Split points into two non-empty clusters by 2-means, initialized along the principal axis."""
    points = points - points.mean(axis=0)
    axis = points[:1]
    for _ in range(n_iterations):
        axis = normalize_rows(axis @ points.T @ points)
    mask = np.arange(len(points)) % 2 == 1
    next_mask = points @ axis[0] > 0
    for _ in range(n_iterations):
        if next_mask.all() or not next_mask.any():
            break
        mask = next_mask
        mean_a = points[mask].mean(axis=0)
        mean_b = points[~mask].mean(axis=0)
        next_mask = points @ (mean_a - mean_b) > (mean_a @ mean_a - mean_b @ mean_b) / 2
    return mask


class _CellRouter:
    """Assigns rows to cells using broadcast centroids that are preprocessed once per task."""

    def __init__(self, centroids: pa.Table) -> None:
        self.cells = centroids["cell"].to_numpy()
        self.sizes = centroids["n_products"].to_numpy()
        country_ids = centroids["country_id"].to_numpy()
        self.countries = {}
        for country in np.unique(country_ids):
            indices = np.flatnonzero(country_ids == country)
            self.countries[country] = indices, normalize_rows(
                to_matrix(centroids["vector"].take(indices))
            )

    def route(
        self, batch: pa.RecordBatch, n_cells: int, min_products: int
    ) -> pa.ListArray:
        vectors = to_matrix(batch["vector"])
        country_ids = batch["country_id"].to_numpy()
        nonzero_mask = vectors.any(axis=1)
        selected = np.full((len(batch), max(n_cells, min_products)), -1)
        for country in np.intersect1d(country_ids, list(self.countries)):
            cell_indices, unit_vectors = self.countries[country]
            row_indices = np.flatnonzero((country_ids == country) & nonzero_mask)
            k = min(selected.shape[1], len(cell_indices))
            for start, scores in iter_score_batches(vectors[row_indices], unit_vectors):
                nearest = cell_indices[
                    bottom_k_indices(np.negative(scores, out=scores), k)
                ]
                n_before = np.cumsum(self.sizes[nearest], axis=1) - self.sizes[nearest]
                is_selected = (np.arange(k) < n_cells) | (n_before < min_products)
                selected[row_indices[start : start + len(nearest)], :k] = np.where(
                    is_selected, nearest, -1
                )
        offsets = np.append(0, np.cumsum((selected >= 0).sum(axis=1))).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, self.cells[selected[selected >= 0]])

    def sums(self, batches: Batches) -> Batches:
        counts = np.zeros(len(self.cells), dtype=np.int64)
        sums = None
        for batch in batches:
            cells = self.route(batch, 1, 1)
            vectors = to_matrix(batch["vector"])[cells.value_lengths().to_numpy() > 0]
            indices = np.searchsorted(self.cells, cells.values.to_numpy())
            unique_indices, groups, sizes = np.unique(
                indices, return_inverse=True, return_counts=True
            )
            if sums is None:
                sums = np.zeros((len(self.cells), vectors.shape[1]))
            counts[unique_indices] += sizes
            sums[unique_indices] += sum_rows_by_group(
                groups, vectors, len(unique_indices)
            )
        if len(non_empty := np.flatnonzero(counts)):
            columns = [
                self.cells[non_empty],
                counts[non_empty],
                to_vectors(sums[non_empty]),
            ]
            yield pa.record_batch(columns, ["cell", "n", "vector"])
