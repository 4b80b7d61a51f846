"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. All but the last preserve their input
columns, including extra ones, and keep `n_chars` in sync with the text. See each stage's operator
for how it handles nulls, empty or very long texts, ties and duplicate rows. Empty input produces
empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.llm.jaccard import drop_near_duplicates
from aislewise.llm.jobs import MIX_CONFIG, pack_training_documents
from aislewise.llm.line_dedup import drop_repeated_lines
from aislewise.llm.mixing import mix_sources
from aislewise.llm.quality import drop_low_quality
from aislewise.llm.tables import read_table
from aislewise.sources.scratch import Workspace


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return drop_low_quality(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate spans of consecutive lines and drop documents that become empty."""
    return _recompute_n_chars(drop_repeated_lines(docs))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (80% Jaccard similarity on 5-word shingles), keeping the smallest ID."""
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its word budget. Documents repeat per epoch with the same ID."""
    return _recompute_n_chars(mix_sources(docs, **MIX_CONFIG))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack all documents, returning one row per chunk with its IDs."""
    return pack_training_documents(docs)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", remove_near_copies),
    ("source_mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with Workspace("pipeline") as workspace:
        for _, stage in cleaning_stages:
            previous, docs = docs, workspace.keep(stage(spark, docs, sf_dir))
            workspace.drop(previous)
        return workspace.result(final_stage(spark, docs, sf_dir))


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast("long"))
