"""Mean vector aggregation by key."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.functions.matrices import (
    Batches,
    sum_rows_by_group,
    to_matrix,
    to_vectors,
    normalize_rows,
)


def mean_vectors(df: DataFrame, key: str, scaled: bool = False) -> DataFrame:
    """Return the row count `n` and mean `vector` per non-null `key`.

    If `scaled` is set, input vectors are normalized to unit length before averaging.

    Each batch is pre-aggregated before the shuffle and the partial sums are merged as a sorted
    stream, so no group has to fit in memory. One SQL aggregate per dimension would be equivalent,
    but with a hundred dimensions the generated code is too large for the JVM to compile.
    """
    schema = (
        f"{key} {df.schema[key].dataType.simpleString()}, n long, vector array<double>"
    )
    counted = df.select(key, F.lit(1).alias("n"), "vector")
    return mean_vectors_from_sums(
        counted.mapInArrow(partial(map, partial(_sum_by_key, scaled=scaled)), schema)
    )


def mean_vectors_from_sums(sums: DataFrame) -> DataFrame:
    """Compute `mean_vectors` from partial aggregates: a key, row count `n` and summed `vector`."""
    key = sums.columns[0]
    return (
        sums.repartition(key)
        .sortWithinPartitions(key)
        .mapInArrow(_average_sorted_batches, sums.schema)
    )


def _sum_by_key(batch: pa.RecordBatch, scaled: bool = False) -> pa.RecordBatch:
    """Sum counts and vectors per key, returning keys in order of first appearance."""
    keys = batch[0].dictionary_encode()
    vectors = to_matrix(batch["vector"])
    groups = keys.indices.to_numpy()
    counts = np.bincount(groups, weights=batch["n"].to_numpy()).astype(np.int64)
    sums = sum_rows_by_group(
        groups, normalize_rows(vectors) if scaled else vectors, len(counts)
    )
    return pa.record_batch(
        [keys.dictionary, counts, to_vectors(sums)], batch.schema.names
    )


def _average_sorted_batches(batches: Batches) -> Batches:
    pending: list[pa.RecordBatch] = []
    for batch in map(_sum_by_key, batches):
        sums = _sum_by_key(pa.concat_batches([*pending, batch]))
        pending = [sums[-1:]]
        yield _compute_means(sums[:-1])
    yield from map(_compute_means, pending)


def _compute_means(sums: pa.RecordBatch) -> pa.RecordBatch:
    means = to_matrix(sums["vector"]) / sums["n"].to_numpy()[:, None]
    return sums.set_column(2, "vector", to_vectors(means))
