"""Cluster vectors into topics using MLlib's k-means with cosine distance."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.functions.vectors import cosine, unit
from aislewise.operators.averages import mean_vectors
from aislewise.sources.scratch import materialize

MAX_ITERATIONS = 100

# Centroids that move less than this cosine distance are considered converged.
CONVERGENCE_TOLERANCE = 1e-4

# K-means can produce an empty cluster, so it is retried with a new seed, up to this many attempts.
MAX_INIT_ATTEMPTS = 10


def with_topics(df: DataFrame, n_topics: int, seed: int) -> DataFrame:
    """Replace a non-zero `vector` with its zero-based `topic` and `cosine` to the topic centroid.

    Rows are weighted equally. There are fewer than `n_topics` topics only if there are fewer
    distinct unit vectors.
    """
    points = materialize(df.withColumn("vector", unit("vector")), "topic-points")
    # Cast to float because the vectors of 'pan' and 'pan pan pan' can differ in their last bit.
    vector_hash = F.xxhash64(F.col("vector").cast("array<float>"))
    n_topics = points.select(vector_hash).distinct().limit(n_topics).count()
    assigned = points.withColumn("topic", F.lit(0))
    if n_topics > 1:
        assigned = _assign_clusters(
            points.withColumn("features", array_to_vector("vector")), n_topics, seed
        )

    # Small enough to broadcast: one row per topic.
    centroids = mean_vectors(assigned, "topic").select(
        "topic", F.col("vector").alias("centre")
    )
    return assigned.join(F.broadcast(centroids), "topic").select(
        *df.drop("vector").columns, "topic", cosine("vector", "centre").alias("cosine")
    )


def _assign_clusters(points: DataFrame, n_topics: int, seed: int) -> DataFrame:
    for attempt in range(MAX_INIT_ATTEMPTS):
        estimator = KMeans(
            predictionCol="topic",
            k=n_topics,
            distanceMeasure="cosine",
            initSteps=2 + attempt,
            maxIter=MAX_ITERATIONS,
            tol=CONVERGENCE_TOLERANCE,
            seed=seed + attempt,
        )
        model = estimator.fit(points)
        if sum(size > 0 for size in model.summary.clusterSizes) == n_topics:
            return model.transform(points)
    raise RuntimeError(
        f"k-means left a topic empty in each of {MAX_INIT_ATTEMPTS} starts"
    )
