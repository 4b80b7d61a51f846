"""Exact top-k inner product search using M-trees.

Vectors are hash-partitioned by id into shards of bounded size, so duplicate vectors do not cause
skew. Each shard is indexed by one tree. Queries are partitioned into blocks. A task searches one
tree for one block and returns `k` rows per query, which are reduced again before the shuffle.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aislewise.llm.columns import index_range
from aislewise.llm.mtree import MTree, TopKSearch
from aislewise.sources.scratch import materialize

# Below this squared norm, every inner product fits in a long.
_MAX_SQUARED_NORM = 9e18

_SEARCH_RESULT_SCHEMA = pa.schema(
    dict.fromkeys(("query_id", "vec_id", "score"), pa.int64())
)


def quantize(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Convert (`vec_id`, `embedding`) to (`vec_id`, `vector`), mapping x to floor(`scale` * x).

    Drops rows with a null id, null vectors, vectors with a null or non-finite component, and
    vectors whose inner products could overflow a long. Duplicate ids keep the lexicographically
    greatest vector. Other columns are ignored.
    """
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    squared_norm = F.aggregate(scaled, F.lit(0.0), lambda acc, x: acc + x * x)
    # This comparison filters out both null and NaN, which Spark sorts above every number.
    valid_df = embeddings.filter(
        F.col("vec_id").isNotNull() & (squared_norm < _MAX_SQUARED_NORM)
    )
    return valid_df.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.max(F.transform(scaled, lambda x: F.floor(x))).alias("vector")
    )


def build_trees(
    vectors: DataFrame, shard_rows: int = 8192, page_size: int = 128
) -> DataFrame:
    """Index the output of `quantize` as (`shard`, `tree`) rows, which can be persisted."""
    if page_size < 2:
        raise ValueError("a page holds at least two entries")

    def build_tree(table: pa.Table) -> pa.Table:
        table = table.sort_by("vec_id")
        tree = MTree.build(
            table["vec_id"].to_numpy(), _to_vector_matrix(table["vector"]), page_size
        )
        return pa.table({"shard": table["shard"][:1], "tree": [tree.to_bytes()]})

    sharded = vectors.select(
        "vec_id", "vector", _assign_partitions(vectors, shard_rows)[1].alias("shard")
    )
    trees = sharded.groupBy("shard").applyInArrow(build_tree, "shard int, tree binary")
    return materialize(trees, "trees")


def search_trees(
    trees: DataFrame, queries: DataFrame, k: int = 10, block_rows: int = 4096
) -> DataFrame:
    """Return the top `k` inner products per query as (`query_id`, `rank`, `vec_id`, `score`).

    `queries` must come from `quantize`. A query never matches its own id, and ties go to the
    smaller id. If there are fewer than `k` candidates, all are returned. The shorter of two vectors
    is zero-padded. The result is empty if there are no queries or no vectors.
    """
    n_blocks, block = _assign_partitions(queries, block_rows)
    n_shards = trees.agg(F.coalesce(F.max("shard"), F.lit(0))).first()[0] + 1
    query_blocks = queries.select(
        "vec_id",
        "vector",
        block.alias("block"),
        F.explode(index_range(F.lit(n_shards))).alias("shard"),
    )
    shards = trees.withColumn("block", F.explode(index_range(F.lit(n_blocks))))
    candidates = (
        shards.groupBy("shard", "block")
        .cogroup(query_blocks.groupBy("shard", "block"))
        .applyInArrow(
            partial(_search_tree, k), "query_id long, vec_id long, score long"
        )
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        candidates.withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def _assign_partitions(
    vectors: DataFrame, rows_per_partition: int
) -> tuple[int, Column]:
    """Return the partition count and partition id column, targeting `rows_per_partition`."""
    n_partitions = vectors.count() // rows_per_partition + 1
    return n_partitions, F.pmod(F.xxhash64("vec_id"), F.lit(n_partitions)).cast("int")


def _to_vector_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max()), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def _search_tree(k: int, shard: pa.Table, block: pa.Table) -> pa.Table:
    if not (len(shard) and len(block)):
        return _SEARCH_RESULT_SCHEMA.empty_table()
    tree = MTree.from_bytes(shard["tree"][0].as_py())
    search = TopKSearch(
        tree, block["vec_id"].to_numpy(), _to_vector_matrix(block["vector"]), k
    )
    return pa.table(list(search.run()), schema=_SEARCH_RESULT_SCHEMA)
