"""Nearest neighbour search by cosine similarity.

Queries and items are DataFrames with a non-zero `vector` column. A query is keyed by all its other
columns, an item by its single other column. Spark co-locates bounded blocks of queries and items,
and each task scores them with a matrix multiplication and emits only the top matches per query.

Similarities are compared at six decimal places, with ties broken by the smaller item id, so results
do not depend on floating-point noise or partitioning.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aislewise.functions.matrices import (
    Batches,
    bottom_k_indices,
    iter_score_batches,
    to_matrix,
    normalize_rows,
)
from aislewise.operators.components import merge_labels
from aislewise.operators.joins import lookup_join, broadcast_if_small
from aislewise.operators.ordering import top_k
from aislewise.operators.rows import repartition_evenly
from aislewise.sources.scratch import materialize

# A side is broadcast only if its vectors fit within this size.
MAX_BROADCAST_BYTES = 64 << 20

# Approximate number of items per tile: 13 MB at 100 dimensions.
TILE_ROWS = 16_384

# Maximum query-to-item ratio of a search tile, and the batch size for streaming its queries.
QUERIES_PER_ITEM = 4
MAX_QUERIES_PER_BATCH = 4_096

_COSINE_SCALE = 1_000_000
_TILE_KEY = ["cell_group", "_row", "_column"]


def find_nearest(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    smaller: Literal["items", "queries"] = "items",
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return the exact `k` nearest items for each query, with `cosine` and `rank_no`.

    The `smaller` side is scanned twice, first to compute its size. If it fits, it is broadcast and
    the other side is never shuffled; otherwise both sides are partitioned into tiles.
    """
    spark = queries.sparkSession
    small_side = items if smaller == "items" else queries
    n_values = small_side.agg(F.sum(F.size("vector"))).first()[0] or 0
    if 8 * n_values > max_broadcast_bytes:
        queries = repartition_evenly(materialize(queries, "queries")).withColumn(
            "cells", F.lit([0])
        )
        items = repartition_evenly(materialize(items, "items")).withColumn(
            "cell", F.lit(0)
        )
        return find_nearest_in_cells(queries, items, k, tile_rows)

    broadcast = spark.sparkContext.broadcast(small_side.toArrow())
    schema = _match_schema(queries, items)
    if smaller == "items":
        return queries.mapInArrow(
            _per_batch(lambda batch: _top_k_matches(k, batch, broadcast.value)), schema
        )
    candidates = items.mapInArrow(
        lambda batches: _running_top_k(k, broadcast.value, batches), schema
    )
    return _global_top_k(candidates, k)


def find_nearest_in_cells(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    tile_rows: int = TILE_ROWS,
    item_counts: DataFrame | None = None,
    query_counts: DataFrame | None = None,
) -> DataFrame:
    """Return the `k` nearest items per query among those whose `cell` is in the query's `cells`.

    If items have a `cell_group`, queries must list the `cell_groups` of their cells. A query is
    shuffled to each group once, however many cells it probes there, and gets `k` candidates back.
    `item_counts` supplies an approximate `count` per `cell_group` (or `cell`, if ungrouped) to
    avoid counting the items. `query_counts` does the same for the queries of each `cell_group`.
    """
    if "cell_group" not in items.columns:
        queries = queries.withColumn("cell_groups", F.col("cells"))
        items = items.withColumn("cell_group", F.col("cell"))
    schema = _match_schema(queries.drop("cell_groups"), items.drop("cell_group"))
    *query_cols, item_col, _, _ = schema.names
    probes = queries.withColumn(
        "cell_group", F.explode(F.array_distinct("cell_groups"))
    )
    tile_shape = (QUERIES_PER_ITEM * tile_rows, tile_rows)
    probes, items = _partition_into_tiles(
        probes.drop("cell_groups"), items, tile_shape, item_counts, query_counts
    )
    candidates = (
        probes.unionByName(items, allowMissingColumns=True)
        .repartition(*_TILE_KEY)
        .sortWithinPartitions(*_TILE_KEY, F.asc_nulls_last("cell"))
        .mapInArrow(partial(_search_tiles, k, query_cols, item_col), schema)
    )
    return _global_top_k(candidates, k)


def find_edges_in_cells(
    queries: DataFrame, items: DataFrame, min_cosine: float, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return edges connecting each query to the items in its `cells` scoring at least `min_cosine`.

    Each side has a single numeric id column. A tile emits a spanning star per connected component
    instead of all pairs, so output size stays linear even with thousands of near-duplicates.
    """
    probes = queries.withColumn("cell_group", F.explode("cells")).drop("cells")
    items = items.withColumnRenamed("cell", "cell_group")
    probes, items = _partition_into_tiles(probes, items, (tile_rows, tile_rows))
    tiles = probes.groupBy(*_TILE_KEY).cogroup(items.groupBy(*_TILE_KEY))
    return tiles.applyInArrow(
        _per_tile(partial(_spanning_edges, min_cosine)), "node long, root long"
    )


def _partition_into_tiles(
    probes: DataFrame,
    items: DataFrame,
    tile_shape: tuple[int, int],
    item_counts: DataFrame | None = None,
    probe_counts: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Partition both sides into a grid of tiles per `cell_group`, sized by the group's row counts.

    A side without precomputed counts is scanned twice, the first time without its vectors.
    """
    if item_counts is None:
        item_counts = items.groupBy("cell_group").count()
    if probe_counts is None:
        probe_counts = probes.groupBy("cell_group").count()
    n_rows, n_columns = (F.ceil(F.col("count") / tile_size) for tile_size in tile_shape)
    heights = probe_counts.select("cell_group", n_rows.alias("_n_row"))
    widths = item_counts.withColumnRenamed("cell", "cell_group")
    widths = widths.select("cell_group", n_columns.alias("_n_column"))
    grid = broadcast_if_small(heights.join(widths, "cell_group"))

    def assign_tiles(df: DataFrame, hash_axis: str, replica_axis: str) -> DataFrame:
        key_cols = [name for name in df.columns if name != "vector"]
        tiled = lookup_join(df, grid, ["cell_group"]).select(
            *df.columns,
            F.pmod(F.xxhash64(*key_cols), f"_n{hash_axis}").alias(hash_axis),
            F.explode(F.sequence(F.lit(0), F.col(f"_n{replica_axis}") - 1)).alias(
                replica_axis
            ),
        )
        return tiled.toDF(*tiled.columns)

    return assign_tiles(probes, "_row", "_column"), assign_tiles(
        items, "_column", "_row"
    )


def _match_schema(queries: DataFrame, items: DataFrame) -> StructType:
    fields = [
        *queries.drop("vector", "cells").schema,
        *items.drop("vector", "cell").schema,
    ]
    return (
        StructType(fields)
        .add("cosine", "double")
        .add("rank_no", "integer")
        .toNullable()
    )


def rounded_cosine(column: str) -> Column:
    """Scale and round a cosine similarity to the whole number used for comparisons."""
    return F.rint(F.col(column) * _COSINE_SCALE)


def _global_top_k(candidates: DataFrame, k: int) -> DataFrame:
    *query_cols, item_col, _, _ = candidates.columns
    return top_k(
        candidates.drop("rank_no"),
        query_cols,
        [rounded_cosine("cosine").desc(), item_col],
        k,
    )


def _per_batch(func: Callable[[pa.Table], pa.Table]):
    def map_batches(batches: Batches) -> Batches:
        for batch in batches:
            yield from func(pa.table(batch)).to_batches()

    return map_batches


def _per_tile(func: Callable[[pa.Table, pa.Table], pa.Table]):
    return lambda queries, items: func(
        queries.drop_columns(_TILE_KEY), items.drop_columns(_TILE_KEY)
    )


def _compute_cosines(
    queries: pa.Table, items: pa.Table
) -> Iterator[tuple[int, np.ndarray]]:
    if len(queries) and len(items):
        yield from iter_score_batches(
            *(normalize_rows(to_matrix(t["vector"])) for t in (queries, items))
        )


def _top_k_matches(k: int, queries: pa.Table, items: pa.Table) -> pa.Table:
    (item_col,) = items.drop_columns("vector").column_names
    items = items.sort_by(item_col)
    k = min(k, len(items))
    top_indices = np.empty((len(queries), k), dtype=np.int64)
    cosines = np.empty((len(queries), k))
    for offset, scores in _compute_cosines(queries, items):
        row_slice = slice(offset, offset + len(scores))
        top_indices[row_slice] = _top_k_indices(
            scores, np.arange(len(items)) / len(items), k
        )
        cosines[row_slice] = np.take_along_axis(scores, top_indices[row_slice], axis=1)
    return _build_match_table(
        queries.drop_columns("vector"), items.select([item_col]), top_indices, cosines
    )


def _top_k_indices(cosines: np.ndarray, tiebreaker: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of each row's `k` highest cosines; `tiebreaker` is in [0, 1)."""
    sort_keys = cosines * -_COSINE_SCALE
    np.rint(sort_keys, out=sort_keys)
    sort_keys += tiebreaker
    return bottom_k_indices(sort_keys, k)


def _build_match_table(
    queries: pa.Table, items: pa.Table, item_indices: np.ndarray, cosines: np.ndarray
) -> pa.Table:
    """Build one row per query and matched item; -1 in `item_indices` means no match."""
    rows, ranks = np.nonzero(item_indices >= 0)
    return (
        queries.take(rows)
        .append_column(items.column_names[0], items[0].take(item_indices[rows, ranks]))
        .append_column("cosine", pa.array(cosines[rows, ranks]))
        .append_column("rank_no", pa.array(ranks + 1, pa.int32()))
    )


def _search_tiles(k: int, query: list[str], item: str, batches: Batches) -> Batches:
    """Yield top-k matches per tile. Input must be sorted by tile: items by cell, then queries."""
    current_tile, item_ids, cells = None, [], []
    for batch in batches:
        is_item = batch["cell"].is_valid().to_numpy(zero_copy_only=False)
        keys = np.column_stack(
            [*(batch[key].fill_null(0) for key in [*_TILE_KEY, "cell"]), is_item]
        )
        boundaries = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
        for start, end in pairwise(np.unique([0, *boundaries, len(batch)])):
            if current_tile != (tile_key := keys[start, : len(_TILE_KEY)].tolist()):
                current_tile, item_ids, cells = tile_key, [], []
            rows = pa.table(batch[start:end])
            if is_item[start]:
                # Copy the ids, since a slice would keep the whole batch in memory.
                item_ids.append(rows.select([item]).take(np.arange(len(rows))))
                cells.append(
                    (rows["cell"][0].as_py(), normalize_rows(to_matrix(rows["vector"])))
                )
                continue
            for offset in range(0, len(rows) if cells else 0, MAX_QUERIES_PER_BATCH):
                query_batch = rows.slice(offset, MAX_QUERIES_PER_BATCH)
                items = pa.concat_tables(item_ids)
                matches = _top_k_in_cells(
                    k, query_batch, cells, pc.rank(items[0]).to_numpy()
                )
                yield from _build_match_table(
                    query_batch.select(query), items, *matches
                ).to_batches()


def _top_k_in_cells(
    k: int,
    queries: pa.Table,
    cells: list[tuple[int, np.ndarray]],
    item_ranks: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and cosines of each query's top `k` items in the cells it probes.

    `cells` is a list of (cell id, unit vectors) pairs.
    """
    vectors = normalize_rows(to_matrix(queries["vector"]))
    probed_cells = queries["cells"].combine_chunks()
    query_indices = np.repeat(np.arange(len(queries)), probed_cells.value_lengths())
    probed_cells = probed_cells.flatten().to_numpy()
    tiebreaker = item_ranks / (len(item_ranks) + 1)
    k = min(k, len(item_ranks))
    top_indices = np.full((len(queries), k), -1)
    cosines = np.full((len(queries), k), -np.inf)
    end = 0
    for cell, items in cells:
        start = end
        end = end + len(items)
        cell_queries = query_indices[probed_cells == cell]
        for offset, scores in iter_score_batches(vectors[cell_queries], items):
            rows = cell_queries[offset : offset + len(scores)]
            columns = _top_k_indices(scores, tiebreaker[start:end], min(k, len(items)))
            candidate_indices = np.hstack([top_indices[rows], start + columns])
            candidate_cosines = np.hstack(
                [cosines[rows], np.take_along_axis(scores, columns, axis=1)]
            )
            selected = _top_k_indices(
                candidate_cosines, tiebreaker[candidate_indices], k
            )
            top_indices[rows] = np.take_along_axis(candidate_indices, selected, axis=1)
            cosines[rows] = np.take_along_axis(candidate_cosines, selected, axis=1)
    return top_indices, cosines


def _running_top_k(k: int, queries: pa.Table, batches: Batches) -> Batches:
    """Keep a running top-k across item batches, so a task emits at most `k` rows per query."""
    top_matches = None
    for batch in batches:
        matches = _top_k_matches(k, queries, pa.table(batch))
        top_matches = (
            _merge_top_k(k, len(queries), top_matches, matches)
            if top_matches
            else matches
        )
    return iter(top_matches.to_batches() if top_matches else [])


def _merge_top_k(k: int, n_queries: int, left: pa.Table, right: pa.Table) -> pa.Table:
    combined = pa.concat_tables([left, right])
    indices_by_side = np.split(np.arange(len(combined)), [len(left)])
    rows = np.hstack([indices.reshape(n_queries, -1) for indices in indices_by_side])
    tiebreaker = pc.rank(combined[-3], tiebreaker="dense").to_numpy() / (
        len(combined) + 1
    )
    sort_keys = np.rint(combined["cosine"].to_numpy() * -_COSINE_SCALE) + tiebreaker
    top_indices = bottom_k_indices(sort_keys[rows], min(k, rows.shape[1]))
    ranks = np.tile(np.arange(top_indices.shape[1], dtype=np.int32) + 1, n_queries)
    top_matches = combined.take(np.take_along_axis(rows, top_indices, axis=1).ravel())
    return top_matches.drop_columns("rank_no").append_column("rank_no", pa.array(ranks))


def _spanning_edges(min_cosine: float, queries: pa.Table, items: pa.Table) -> pa.Table:
    id_arrays = [
        table.drop_columns("vector")[0].to_numpy() for table in (queries, items)
    ]
    ids, node_indices = np.unique(np.concatenate(id_arrays), return_inverse=True)
    labels = np.arange(len(ids))
    for offset, scores in _compute_cosines(queries, items):
        rows, columns = np.nonzero(scores >= min_cosine)
        labels = merge_labels(
            labels, node_indices[offset + rows], node_indices[len(queries) + columns]
        )
    is_leaf = ids != ids[labels]
    return pa.table({"node": ids[is_leaf], "root": ids[labels][is_leaf]})
