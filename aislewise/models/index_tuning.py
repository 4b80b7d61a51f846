"""Evaluate product index settings without building an index for each one.

A lookup finds a true neighbour if and only if it probes that neighbour's cell, and it scores every
product in the probed cells. Recall and cost can therefore be computed from cell assignments alone.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.operators.cells import fit_centroids
from aislewise.sources.scratch import materialize


def evaluate_index_settings(
    products: DataFrame,
    keywords: DataFrame,
    ground_truth: DataFrame,
    densities: Sequence[float],
    probe_counts: Sequence[int],
) -> DataFrame:
    """Compute recall, search cost and cell skew for each cell density and probe count.

    `ground_truth` holds each keyword's exact nearest products as (`word`, `product_id`) rows.
    """
    assignment_dfs, probe_dfs = [], []
    for density in densities:
        centroids = fit_centroids(products, density)
        density_col = F.lit(float(density)).alias("density")
        assignment_dfs.append(
            centroids.with_cell(products).select(density_col, "product_id", "cell")
        )
        routed = centroids.with_cells(keywords, max(probe_counts))
        probe_dfs.append(
            routed.select(
                density_col, "word", F.posexplode("cells").alias("turn", "cell")
            )
        )
    assignments = materialize(reduce(DataFrame.union, assignment_dfs), "placements")
    probes = reduce(DataFrame.union, probe_dfs)

    cell_sizes = assignments.groupBy("density", "cell").agg(F.count("*").alias("size"))
    index_stats = cell_sizes.groupBy("density").agg(
        F.sum("size").alias("n_products"),
        F.count("*").alias("n_cells"),
        (F.max("size") / F.sum("size")).alias("largest_cell_share"),
    )
    neighbour_counts = (
        ground_truth.join(assignments, "product_id")
        .groupBy("density", "word", "cell")
        .count()
    )
    search_metrics = (
        probes.join(cell_sizes, ["density", "cell"], "left")
        .join(neighbour_counts, ["density", "word", "cell"], "left")
        .withColumn("n_probes", F.explode(F.lit(list(probe_counts))))
        .filter(F.col("turn") < F.col("n_probes"))
        .groupBy("density", "n_probes")
        .agg(
            (F.zeroifnull(F.sum("count")) / ground_truth.count()).alias("recall"),
            (F.sum("size") / F.count_if(F.col("turn") == 0)).alias("n_scored"),
        )
    )
    return index_stats.join(search_metrics, "density").select(
        "density",
        "n_probes",
        "n_products",
        "n_cells",
        "recall",
        (F.col("n_scored") / F.col("n_products")).alias("pair_share"),
        "largest_cell_share",
    )
