"""A naive Bayes classifier for short texts, with training and inference implemented as joins.

A feature's per-label frequency is interpolated with its overall frequency (Jelinek-Mercer
smoothing). A feature then contributes only to the labels it was seen with, so the model is a sparse
table. It grows with the vocabulary and stays distributed, unlike MLlib's dense matrix.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aislewise.functions.text import split_words
from aislewise.operators.joins import lookup_join
from aislewise.sources.scratch import materialize

# Smoothing weight of a feature's per-label frequency relative to its overall frequency.
OWN_RATE_WEIGHT = 9.0

# Texts are scored in blocks of about this many features (roughly 40,000 product names).
FEATURES_PER_BLOCK = 200_000

# Number of (feature, label) scores that a task sums per batch.
_GAIN_BATCH_SIZE = 1 << 18

# Sentinel feature present in every text. The model keeps it only for the most frequent label.
_ANY_TEXT = ""


def extract_name_features(clean_name: Column) -> Column:
    """Return a product name's distinct words plus its tagged first word, often the product type."""
    words = split_words(clean_name)
    return F.array_append(
        F.array_distinct(words), F.concat(F.lit("first "), F.get(words, 0))
    )


def extract_term_features(term: Column) -> Column:
    """Return a search term, its words, and its character 4-grams for typo tolerance."""
    ngrams = F.regexp_extract_all(
        F.concat(F.lit(" "), term, F.lit(" ")), F.lit("(?=(.{4}))")
    )
    ngram_features = F.transform(ngrams, lambda ngram: F.concat(F.lit("run "), ngram))
    term_feature = F.array(F.concat(F.lit("term "), term))
    return F.array_distinct(F.concat(term_feature, split_words(term), ngram_features))


def fit(examples: DataFrame) -> DataFrame:
    """Train a model on examples with `features`, `label` and `weight` columns.

    A label's score for a text is its `prior` plus the `gain` of each of the text's features.
    """
    counts = materialize(
        examples.withColumn("feature", F.explode(F.array_append("features", _ANY_TEXT)))
        .groupBy("feature", "label")
        .agg(F.sum("weight").alias("n")),
        "feature-counts",
    )
    is_sentinel = F.col("feature") == _ANY_TEXT
    label_stats = counts.groupBy("label").agg(
        F.log(F.sum(F.when(is_sentinel, F.col("n")))).alias("prior"),
        (F.sum("n") / counts.agg(F.sum("n")).first()[0]).alias("label_share"),
    )
    # Each window partition has at most one row per label.
    feature_window = Window.partitionBy("feature")
    feature_stats = counts.withColumns(
        {
            "share": F.col("n") / F.sum("n").over(feature_window),
            "place": F.row_number().over(feature_window.orderBy(F.desc("n"), "label")),
        }
    )
    is_retained = ~is_sentinel | (F.col("place") == 1)
    gain = F.log1p(OWN_RATE_WEIGHT * F.col("share") / F.col("label_share"))
    return lookup_join(
        feature_stats.filter(is_retained), label_stats, ["label"]
    ).select(
        "feature",
        "label",
        "prior",
        F.when(is_sentinel, 0.0).otherwise(gain).alias("gain"),
    )


def predict(texts: DataFrame, model: DataFrame) -> DataFrame:
    """Predict the most likely `label` for each distinct `text` from its `features`.

    A text with no known features gets the most frequent label. An empty model returns no rows.

    Common words eventually occur with every label, so joining their gains to each text would fan
    out. Instead, texts are hash-partitioned into blocks, and each block is joined to the model once
    per distinct feature. Only the label list is broadcast.
    """
    spark = texts.sparkSession
    labels = model.groupBy("label", "prior").agg(
        F.bool_or(F.col("feature") == _ANY_TEXT).alias("is_commonest")
    )
    labels = labels.toArrow().sort_by("label")
    schema = texts.select("text").crossJoin(model.select("label")).schema.toNullable()
    if not len(labels):
        return spark.createDataFrame([], schema)
    label_ids = pa.table(
        {"label": labels["label"], "number": np.arange(len(labels), dtype=np.int32)}
    )
    # Fixed-point gains make sums order-independent, so ties are broken deterministically.
    gain = F.struct("number", (F.col("gain") * 1e6).cast("long").alias("millionths"))
    gains_by_feature = (
        model.join(F.broadcast(spark.createDataFrame(label_ids)), "label")
        .groupBy("feature")
        .agg(F.collect_list(gain).alias("gains"))
    )

    texts = materialize(texts.select("text", "features"), "texts")
    n_features = (
        texts.agg(F.sum(F.greatest(F.size("features"), F.lit(1)))).first()[0] or 0
    )
    n_tasks = spark.sparkContext.defaultParallelism
    n_blocks = max(math.ceil(n_features / FEATURES_PER_BLOCK), n_tasks)
    texts = texts.withColumn(
        "block", F.pmod(F.xxhash64("text"), F.lit(n_blocks)).cast("int")
    )
    block_features = texts.select(
        "block", F.explode("features").alias("feature")
    ).distinct()
    block_gains = lookup_join(block_features, gains_by_feature, ["feature"])

    def group_by_block(df: DataFrame):
        # Blocks are small but compute-heavy, so repartition explicitly to prevent AQE coalescing.
        return df.toDF(*df.columns).repartition(n_blocks, "block").groupBy("block")

    labels_bc = spark.sparkContext.broadcast(labels)
    blocks = group_by_block(texts).cogroup(group_by_block(block_gains))
    return blocks.applyInArrow(
        lambda block, gains: _select_best_labels(block, gains, labels_bc.value), schema
    )


def _select_best_labels(
    texts: pa.Table, block_gains: pa.Table, labels: pa.Table
) -> pa.Table:
    """Return the highest-scoring label for each text, breaking ties by label order.

    Candidates are the most frequent label and the labels seen with the text's features.
    """
    features = texts["features"].combine_chunks()
    gains = block_gains["gains"].combine_chunks()
    gain_indices = pc.index_in(
        features.flatten(), block_gains["feature"].combine_chunks()
    )
    lengths = features.value_lengths().fill_null(0).to_numpy()
    text_ids = np.repeat(np.arange(len(texts)), lengths)
    offsets = np.append(0, np.cumsum(lengths))
    priors = labels["prior"].to_numpy()
    is_most_frequent = labels["is_commonest"].to_numpy()
    batch_ids = np.cumsum(lengths + 1) * len(labels) // _GAIN_BATCH_SIZE
    batch_starts = np.flatnonzero(np.diff(batch_ids, prepend=-1))
    best_label_ids = np.empty(len(texts), dtype=np.int64)
    for start, end in zip(batch_starts, [*batch_starts[1:], len(texts)]):
        batch_slice = slice(offsets[start], offsets[end])
        shape = (end - start, len(labels))
        batch_gains = gains.take(gain_indices[batch_slice])
        label_ids, scaled_gains = (
            field.to_numpy() for field in batch_gains.flatten().flatten()
        )
        row_offsets = (text_ids[batch_slice] - start) * len(labels)
        flat_indices = (
            np.repeat(row_offsets, batch_gains.value_lengths().fill_null(0)) + label_ids
        )
        is_candidate = np.tile(is_most_frequent, end - start)
        is_candidate[flat_indices] = True
        gain_sums = np.bincount(flat_indices, scaled_gains, len(is_candidate)).reshape(
            shape
        )
        scores = np.where(
            is_candidate.reshape(shape), priors + gain_sums / 1e6, -np.inf
        )
        best_label_ids[start:end] = scores.argmax(axis=1)
    return pa.table(
        {"text": texts["text"], "label": labels["label"].take(best_label_ids)}
    )
