"""Jobs that run the corpus operators with production settings on the tables in a data directory."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.llm.extraction import extract_main_text
from aislewise.llm.jaccard import find_near_duplicate_groups
from aislewise.llm.language import identify_languages, train_language_model
from aislewise.llm.license_templates import KEY_PHRASES, NOTICES
from aislewise.llm.licenses import scan_licenses
from aislewise.llm.line_dedup import delete_repeated_lines
from aislewise.llm.mixing import plan_mix
from aislewise.llm.ngram_model import score_documents, train_ngram_model
from aislewise.llm.packing import pack_documents
from aislewise.llm.quality import evaluate_quality
from aislewise.llm.tables import read_table
from aislewise.llm.top_k import build_trees, quantize, search_trees
from aislewise.sources.scratch import materialize

# Training mix: weights are assigned to sources round-robin, with a budget of 150% of all words.
MIX_CONFIG = {"weights": (5, 2, 1), "total_share": 1.5, "max_epochs": 2}

VOCABULARY_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to the training mix."""
    plan = plan_mix(read_table(spark, data_dir, "documents"), **MIX_CONFIG)
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def nearest_embeddings(
    spark: SparkSession, data_dir: str, query_step: int = 100
) -> DataFrame:
    """Find the top 10 inner-product neighbors of vectors whose id is a multiple of `query_step`."""
    vectors = materialize(
        quantize(read_table(spark, data_dir, "embeddings")), "vectors"
    )
    return search_trees(
        build_trees(vectors), vectors.filter(F.col("vec_id") % query_step == 0)
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with its detected licenses; `base` columns cover key phrases only."""
    scan_results = scan_licenses(
        read_table(spark, data_dir, "documents"), KEY_PHRASES + NOTICES
    )
    spans = F.col("spans")
    phrase_spans = F.filter(spans, lambda span: span.template < len(KEY_PHRASES))

    def format_labels(spans_col: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(spans_col.label)), ",")

    return scan_results.select(
        "doc_id",
        "n_words",
        F.size(phrase_spans).cast("long").alias("n_base"),
        F.array_min(phrase_spans.first_word).alias("first_word"),
        F.array_max(phrase_spans.first_word).alias("last_word"),
        format_labels(phrase_spans).alias("base_labels"),
        format_labels(spans).alias("labels"),
        F.coalesce(F.array_max(spans.score), F.lit(0.0)).alias("score"),
    )


def pack_training_documents(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents with the production vocabulary and add a checksum of each chunk's token ids.

    The vocabulary is loaded from `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment
    variable.
    """
    vocabulary_path = Path(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE
    )
    return pack_documents(documents, vocabulary_path, EOS_TOKEN_ID).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packing_layout(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document chunk within the packed 2,048-token sequences."""
    return pack_training_documents(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("ids")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on three of four folds."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(n_folds=4)
    predictions = identify_languages(
        documents, train_language_model(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using four-word shingles and a Jaccard threshold of 0.85."""
    documents = read_table(spark, data_dir, "documents")
    return find_near_duplicate_groups(documents, shingle_words=4, threshold=0.85)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality relative to its language and whether it passes the filter."""
    return evaluate_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "char_distance",
        "word_distance",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article text from each web page."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def deduplicated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate line sequences, boilerplate and whole texts, keeping each first occurrence."""
    texts = delete_repeated_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return texts.select(
        "doc_id", "text", F.size("removed_lines").cast("long").alias("n_removed")
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram model trained on six of seven folds."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(n_folds=7)
    model = train_ngram_model(documents.filter(~held_out))
    return score_documents(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
    )


def _is_held_out(n_folds: int, fold: int = 2) -> Column:
    """Check whether a document is in the held-out fold. Null ids are never held out."""
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return (checksum % n_folds).eqNullSafe(fold)
