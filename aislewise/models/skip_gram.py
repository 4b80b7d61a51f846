"""Skip-gram training in which a word's *components* are the word itself and its character n-grams.

The model follows Bojanowski et al., "Enriching Word Vectors with Subword Information" (2017),
except that a word's own vector has the same weight as all its subwords combined. Unrelated brand
names share syllables, and their embeddings would otherwise be dominated by spelling.

Spark aggregates the corpus into weighted word-context pairs and partitions them into blocks of
bounded size. In each epoch, a block is joined with only the vectors it needs and trains them by
gradient descent. The per-block updates to a vector are then merged, weighted by accumulated
gradient magnitude. The model remains a DataFrame throughout, so it need not fit on one machine.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.functions.matrices import (
    sum_rows_by_group,
    to_matrix,
    to_vectors,
    normalize_rows,
)
from aislewise.functions.text import pieces_of, split_words
from aislewise.operators.averages import mean_vectors
from aislewise.operators.catalog import count_words
from aislewise.operators.joins import lookup_join
from aislewise.operators.rows import repartition_evenly
from aislewise.sources.scratch import materialize

# Target number of pair and component rows per block, which also bounds the vectors it needs.
ROWS_PER_BLOCK = 150_000
MIN_BLOCKS = 8

# Checkpoint interval in epochs, which bounds the recomputation after an executor is lost.
PASSES_PER_JOB = 5

STEPS_PER_PASS = 12
LEARNING_RATE = 0.1

# All pairs in a mini-batch share one set of negative samples, weighted to count as five per pair.
NEGATIVES_PER_STEP = 64
NEGATIVES_PER_PAIR = 5

_BLOCK_VECTOR_SCHEMA = "block int, id long, vector array<float>"


@dataclass(frozen=True)
class TrainingSettings:
    """Hyperparameters for training word vectors."""

    dimension: int = 100
    window: int = 5
    min_count: int = 5
    passes: int = 5
    seed: int = 42


def build_vocabulary(corpus: DataFrame, settings: TrainingSettings) -> DataFrame:
    """Return the words in `clean_text` seen at least `min_count` times, with `n_occurrences`."""
    frequent_words = count_words(corpus).filter(
        F.col("n_occurrences") >= settings.min_count
    )
    return materialize(frequent_words, "vocabulary")


def train_skip_gram(
    corpus: DataFrame,
    vocabulary: DataFrame,
    settings: TrainingSettings,
    with_pieces: bool = True,
) -> DataFrame:
    """Train a `vector` for each vocabulary `token`, whose `kind` is 'word' or 'piece' (subword)."""
    components = _word_components(vocabulary.select("word"), with_pieces)
    pairs = _context_pairs(corpus, vocabulary, settings.window)
    n_rows = pairs.select("word").union(components.select("word")).count()
    n_blocks = max(MIN_BLOCKS, math.ceil(n_rows / ROWS_PER_BLOCK))
    blocks = materialize(_partition_into_blocks(pairs, components, n_blocks), "blocks")
    model = (
        blocks.select("block", "id")
        .distinct()
        .withColumn("vector", _initial_vector(settings))
    )
    model = model.withColumn("is_first", F.lit(True))
    for epoch in range(settings.passes):
        if epoch and epoch % PASSES_PER_JOB == 0:
            model = materialize(model, "vectors")
        learning_rate = LEARNING_RATE * (1 - epoch / settings.passes)
        model = _train_epoch(
            blocks, model, n_blocks, learning_rate, settings.seed + epoch
        )
    trained_vectors = model.filter("is_first").select("id", "vector")

    # A word with no context pairs keeps its initial vector.
    return (
        components.select("kind", "token", "id")
        .distinct()
        .join(trained_vectors, "id", "left")
        .select(
            "kind",
            "token",
            F.coalesce("vector", _initial_vector(settings)).alias("vector"),
        )
    )


def blend_subword_vectors(components: DataFrame) -> DataFrame:
    """Average each word's vector with the mean of its subword vectors; subwords are unchanged."""
    word_vectors, subwords = (
        components.filter(F.col("kind") == kind) for kind in ("word", "piece")
    )
    words = repartition_evenly(word_vectors.select(F.col("token").alias("word")))
    exploded = words.withColumn("token", F.explode(pieces_of(F.col("word"))))
    means = mean_vectors(lookup_join(exploded, subwords, ["token"]), "word").toDF(
        "token", "n", "mean"
    )
    blended = F.zip_with(
        "vector", "mean", lambda left, right: ((left + right) / 2).cast("float")
    )
    return (
        word_vectors.join(means, "token")
        .select("kind", "token", blended.alias("vector"))
        .union(subwords)
    )


def _word_components(words: DataFrame, with_pieces: bool) -> DataFrame:
    """Return each word's components: `kind`, `token`, `id` and weight (`share`) in its vector."""

    def build_component(kind: str, token: Column, share: Column | float) -> DataFrame:
        return words.withColumns(
            {"kind": F.lit(kind), "share": F.lit(share), "token": token}
        )

    components = build_component("word", F.col("word"), 0.5 if with_pieces else 1.0)
    if with_pieces:
        subwords = pieces_of(F.col("word"))
        components = components.unionByName(
            build_component("piece", F.explode(subwords), 0.5 / F.size(subwords))
        )
    return components.withColumn("id", F.xxhash64("kind", "token"))


def _initial_vector(settings: TrainingSettings) -> Column:
    """Derive small pseudo-random values from `id`, so that all blocks initialize identically."""
    scale = 1 / (2**31 * settings.dimension)
    positions = F.sequence(F.lit(1), F.lit(settings.dimension))
    return F.transform(
        positions,
        lambda pos: (F.hash("id", pos, F.lit(settings.seed)) * scale).cast("float"),
    )


def _context_pairs(corpus: DataFrame, vocabulary: DataFrame, window: int) -> DataFrame:
    """Return the (`word`, `context`) pairs within the window; closer pairs get more `weight`."""
    sentences = corpus.groupBy(split_words("clean_text").alias("words")).count()
    offsets = F.lit([offset for offset in range(-window, window + 1) if offset])
    distance_weight = (window + 1 - F.abs("offset")) / window
    pairs = (
        sentences.select("*", F.posexplode("words").alias("at", "word"))
        .withColumn("offset", F.explode(offsets))
        .withColumn("context", F.get("words", F.col("at") + F.col("offset")))
        .filter(F.col("context").isNotNull())
        .groupBy("word", "context")
        .agg(F.sum(F.col("count") * distance_weight).alias("weight"))
        .join(vocabulary.select("word"), "word")
        .join(vocabulary.select(F.col("word").alias("context")), "context")
    )
    return materialize(pairs, "word-pairs")


def _partition_into_blocks(
    pairs: DataFrame, components: DataFrame, n_blocks: int
) -> DataFrame:
    """Return context ids (with `weight`) and component ids (with `share`) per `block` and `word`.

    A word's pairs are co-located so that few blocks need its components. Words whose pairs would
    exceed a tenth of a block are salted across several blocks.
    """
    n_salts = F.ceil(F.count("*") * 10 / ROWS_PER_BLOCK).alias("n_portions")
    salt = F.pmod(F.xxhash64("context"), "n_portions")
    block_pairs = lookup_join(
        pairs, pairs.groupBy("word").agg(n_salts), ["word"]
    ).withColumn("block", F.pmod(F.xxhash64("word", salt), F.lit(n_blocks)).cast("int"))
    contexts = block_pairs.withColumn("id", F.xxhash64(F.lit("context"), "context"))
    block_components = (
        block_pairs.select("block", "word").distinct().join(components, "word")
    )
    combined = contexts.unionByName(block_components, allowMissingColumns=True)
    return combined.select(
        "block", F.xxhash64("word").alias("word"), "id", "weight", "share"
    )


def _train_epoch(
    blocks: DataFrame, model: DataFrame, n_blocks: int, learning_rate: float, seed: int
) -> DataFrame:
    """Train each block on its own vector replicas, then return the merged vectors per block."""

    def train(rows: pa.Table) -> pa.Table:
        is_data = rows["vector"].is_null()
        is_model = rows["vector"].is_valid()
        return _train_block(
            learning_rate, seed, rows.filter(is_data), rows.filter(is_model)
        )

    # Blocks are small but compute-heavy, so AQE must not coalesce their partitions.
    n_tasks = min(
        n_blocks, int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    updates = (
        blocks.unionByName(model, allowMissingColumns=True)
        .repartitionById(n_tasks, "block")
        .groupBy("block")
        .applyInArrow(
            train, f"{_BLOCK_VECTOR_SCHEMA}, move array<float>, evidence float"
        )
    )
    shards = updates.withColumn("part", F.pmod("id", F.lit(n_blocks))).groupBy("part")
    return shards.applyInArrow(
        _merge_block_updates, f"{_BLOCK_VECTOR_SCHEMA}, is_first boolean"
    )


def _merge_block_updates(copies: pa.Table) -> pa.Table:
    """Update each vector by the `evidence`-weighted direction and magnitude of its block deltas.

    The deltas partly cancel, so a plain mean would shrink the update as the block count grows.
    """
    copies = copies.sort_by([("id", "ascending"), ("block", "ascending")])
    _, first_rows, ids = np.unique(
        copies["id"].to_numpy(), return_index=True, return_inverse=True
    )
    deltas = to_matrix(copies["move"], np.float32)
    weights = copies["evidence"].to_numpy()
    directions = normalize_rows(
        sum_rows_by_group(ids, deltas * weights[:, None], len(first_rows))
    )
    normalized_weights = weights / np.bincount(ids, weights)[ids]
    magnitudes = np.bincount(ids, np.linalg.norm(deltas, axis=1) * normalized_weights)
    merged = (
        to_matrix(copies["vector"].take(first_rows)) + directions * magnitudes[:, None]
    )
    return (
        copies.select(["block", "id"])
        .append_column("vector", to_vectors(merged.astype(np.float32)[ids]))
        .append_column("is_first", pa.array(first_rows[ids] == np.arange(len(ids))))
    )


def _train_block(
    learning_rate: float, seed: int, block: pa.Table, model: pa.Table
) -> pa.Table:
    """Run one epoch of negative sampling over a block's pairs, with per-vector Adagrad updates."""
    # Seed the RNG and sort the inputs so that task retries are deterministic.
    rng = np.random.default_rng(seed)
    model = model.sort_by("id")
    block = block.sort_by([("word", "ascending"), ("id", "ascending")])
    initial_vectors = to_matrix(model["vector"], np.float32)
    vectors = initial_vectors.copy()
    rows = np.searchsorted(model["id"].to_numpy(), block["id"].to_numpy())
    distinct_words, words = np.unique(block["word"].to_numpy(), return_inverse=True)
    weights, shares = (
        block[name].to_numpy().astype(np.float32) for name in ("weight", "share")
    )
    pairs = np.flatnonzero(np.isnan(shares))
    components = np.flatnonzero(np.isnan(weights))
    noise_weights = weights[pairs].astype(float) ** 0.75
    grad_sq_sums = np.full(len(vectors), 1e-12, dtype=np.float32)

    def apply_gradients(targets: np.ndarray, gradients: np.ndarray) -> None:
        targets, inverse = np.unique(targets, return_inverse=True)
        summed = sum_rows_by_group(inverse, gradients, len(targets))
        grad_sq_sums[targets] += np.square(summed).mean(axis=1)
        vectors[targets] += (
            summed * (learning_rate / np.sqrt(grad_sq_sums[targets]))[:, None]
        )

    def sum_by_word(indices: np.ndarray, values: np.ndarray) -> np.ndarray:
        return sum_rows_by_group(words[indices], values, len(distinct_words))

    for batch in np.array_split(rng.permutation(pairs), STEPS_PER_PASS):
        word_vecs = sum_by_word(
            components, vectors[rows[components]] * shares[components, None]
        )
        contexts = rows[batch]
        negatives = rows[
            rng.choice(pairs, NEGATIVES_PER_STEP, p=noise_weights / noise_weights.sum())
        ]
        input_vecs = word_vecs[words[batch]]
        pos_vecs = vectors[contexts]
        neg_vecs = vectors[negatives]

        pos_error = (
            weights[batch, None] * _sigmoid(-np.vecdot(input_vecs, pos_vecs))[:, None]
        )
        # A word's pairs share their negatives, so compute that term once with their total weight.
        neg_error = sum_by_word(batch, weights[batch, None]) * _sigmoid(
            word_vecs @ neg_vecs.T
        )
        neg_error *= NEGATIVES_PER_PAIR / NEGATIVES_PER_STEP
        word_gradients = sum_by_word(batch, pos_error * pos_vecs) - neg_error @ neg_vecs
        apply_gradients(
            np.append(contexts, negatives),
            np.vstack([pos_error * input_vecs, -neg_error.T @ word_vecs]),
        )
        apply_gradients(rows[components], word_gradients[words[components]])
    # All replicas of a vector start out equal, so only the first emits the initial value.
    emitted_rows = pa.array(np.arange(len(model)), mask=~model["is_first"].to_numpy())
    return (
        model.select(["block", "id"])
        .append_column("vector", to_vectors(initial_vectors).take(emitted_rows))
        .append_column("move", to_vectors(vectors - initial_vectors))
        .append_column("evidence", pa.array(np.sqrt(grad_sq_sums)))
    )


def _sigmoid(scores: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(scores / 2)
