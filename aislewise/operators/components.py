"""Distributed connected components for graphs of any size.

Edges are rewritten, preserving connectivity, until every component is a star rooted at its
smallest node. Each iteration applies the large-star and small-star operations of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (2014), which converge quickly even on long chains.
Both use min aggregations and joins, so the neighbours of a high-degree node are never collected.
Between iterations, each task also merges its local edges, like a map-side combiner.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.functions.matrices import Batches
from aislewise.operators.joins import lookup_join
from aislewise.sources.scratch import Workspace

# Approximate number of edges a task merges at a time.
MAX_EDGES_PER_BATCH = 1_000_000

# Minimum number of partitions, regardless of the edge count.
MIN_TASKS = 4


def connected_components(
    edge_list: DataFrame, edges_at_once: int = MAX_EDGES_PER_BATCH
) -> DataFrame:
    """Return (`node`, `root`) for every node except the smallest in each component, its root.

    `edge_list` must have two non-null columns of the same orderable type. It is evaluated once.
    """
    with Workspace("edges") as workspace:
        input_edges = workspace.keep(edge_list.toDF("node", "root"))
        # Larger partitions let each task merge more edges locally.
        n_partitions = max(MIN_TASKS, input_edges.count() // edges_at_once + 1)
        edges = workspace.keep(
            _merged(
                input_edges.repartition(n_partitions, "root"), edges_at_once
            ).distinct()
        )
        workspace.drop(input_edges)
        while not _is_star_forest(edges):
            previous = edges
            edges = workspace.keep(
                _merged(_small_star(_large_star(edges)), edges_at_once).distinct()
            )
            workspace.drop(previous)
        return workspace.result(edges)


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run union-find over the (`left`, `right`) pairs, labelling each set by its smallest member."""
    labels = labels.copy()
    while (unmerged := labels[left] != labels[right]).any():
        left = labels[left[unmerged]]
        right = labels[right[unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels


def _merged(edges: DataFrame, edges_at_once: int) -> DataFrame:
    # Sort for determinism, so a task retried after executor loss produces the same stars.
    sorted_edges = edges.sortWithinPartitions("root", "node")
    return sorted_edges.mapInArrow(
        partial(_merge_batches, edges_at_once), edges.schema.toNullable()
    )


def _merge_batches(limit: int, batches: Batches) -> Batches:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= limit:
            yield _to_star_edges(pa.concat_batches(buffer))
            buffer = []
    if buffer:
        yield _to_star_edges(pa.concat_batches(buffer))


def _to_star_edges(edges: pa.RecordBatch) -> pa.RecordBatch:
    nodes = pc.unique(pa.concat_arrays(edges.columns)).sort()
    left, right = (
        pc.index_in(endpoints, nodes).to_numpy() for endpoints in edges.columns
    )
    indices = np.arange(len(nodes))
    roots = merge_labels(indices, left, right)
    leaves = indices[roots != indices]
    return pa.record_batch(
        {"node": nodes.take(leaves), "root": nodes.take(roots[leaves])}
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its smallest neighbour."""
    min_by_root = _min_neighbours(edges).withColumnRenamed("node", "root")
    joined = lookup_join(edges, min_by_root, ["root"], "left")
    return joined.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to the smallest of them."""
    joined = lookup_join(edges, _min_neighbours(edges), ["node"])
    source_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return joined.select(source_node.alias("node"), F.col("lowest").alias("root"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that no node has multiple roots and no root has a root of its own."""
    nodes_and_roots = edges.select("node").union(edges.select("root").distinct())
    return nodes_and_roots.groupBy("node").count().filter(F.col("count") > 1).isEmpty()
