"""Jobs that apply the saved word model to the words in product names and searches.

Each job loads the model from `model_dir` if given, and from the input tables otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.functions.text import clean_text, pieces_of, split_words
from aislewise.functions.times import to_calendar_date
from aislewise.functions.vectors import is_nonzero
from aislewise.models.word_model import WordModel
from aislewise.models.word_training import load_model
from aislewise.operators.joins import lookup_join
from aislewise.operators.neighbours import find_nearest
from aislewise.operators.ordering import top_k
from aislewise.operators.terms import searched_terms, searched_words
from aislewise.plans.catalog import raw_texts
from aislewise.sources.inputs import InputTables
from aislewise.sources.scratch import materialize

# Words whose neighbours are always listed, for manual spot checks of the model.
SPOT_CHECK_WORDS = ("aceite",)


def unseen_word_vectors(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compose vectors from subwords for out-of-vocabulary words in product names and searches."""
    inputs = InputTables(spark, data_dir)
    texts = raw_texts(inputs).select("raw_text").distinct()
    words = texts.select(
        F.explode(split_words(clean_text(F.col("raw_text")))).alias("word")
    )
    return load_model(inputs, model_dir).compose(words.distinct())


def search_vectors(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Embed every search term in the same vector space as the product names."""
    inputs = InputTables(spark, data_dir)
    terms = searched_terms(inputs).withColumn("n_words", F.size(split_words("term")))
    return load_model(inputs, model_dir).embed(terms, "term")


def similar_words(
    spark: SparkSession,
    data_dir: str,
    k: int = 10,
    also: Sequence[str] = SPOT_CHECK_WORDS,
    model_dir: str | None = None,
) -> DataFrame:
    """Return the `k` nearest vocabulary words for every searched word, including misspellings."""
    inputs = InputTables(spark, data_dir)
    model = load_model(inputs, model_dir)
    extra_words = spark.range(1).select(
        F.explode(F.lit(list(also)).cast("array<string>"))
    )
    words = searched_words(inputs).union(extra_words).distinct()
    # Materialize first: embedding and searching in one stage would use two Python workers per core.
    return find_nearest_words(
        materialize(model.embed(words, "word"), "probes"), model, k
    )


def find_nearest_words(words: DataFrame, model: WordModel, k: int) -> DataFrame:
    """Return the `k` nearest vocabulary words to each `word` by `vector`, excluding itself."""
    queries = words.filter(is_nonzero("vector")).select("word", "vector")
    # Fetch one extra neighbour, since an in-vocabulary word matches itself.
    candidates = find_nearest(
        queries, model.directed_words().toDF("similar_word", "vector"), k + 1
    )
    neighbours = candidates.filter(F.col("word") != F.col("similar_word"))
    ranked = top_k(neighbours, ["word"], ["rank_no"], k)
    return ranked.select("word", "rank_no", "similar_word", "cosine")


def model_vocabulary_coverage(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Report monthly vocabulary coverage of incoming text, to help decide when to retrain.

    Each word is `known` (in the vocabulary), `composed` (from known subwords) or `lost` (neither).
    """
    inputs = InputTables(spark, data_dir)
    model = load_model(inputs, model_dir)
    load_month = F.trunc(to_calendar_date("loaded_at"), "month").alias("load_month")
    word_counts = materialize(
        raw_texts(inputs)
        .groupBy("source_table", load_month, "raw_text")
        .count()
        .withColumn("word", F.explode(split_words(clean_text(F.col("raw_text")))))
        .groupBy("source_table", "load_month", "word")
        .agg(F.sum("count").alias("n"))
        .join(
            model.vectors.select("word", F.lit("known").alias("status")), "word", "left"
        ),
        "word-usage",
    )
    oov_words = word_counts.filter(F.col("status").isNull()).select("word").distinct()
    subwords = oov_words.withColumn("piece", F.explode(pieces_of(F.col("word"))))
    matched_subwords = lookup_join(
        subwords, model.pieces().select("piece").distinct(), ["piece"]
    )
    composed_words = matched_subwords.select(
        "word", F.lit("composed").alias("fallback")
    ).distinct()

    status = F.coalesce("status", "fallback", F.lit("lost"))
    return (
        word_counts.join(composed_words, "word", "left")
        .groupBy("source_table", "load_month")
        .agg(
            F.sum("n").alias("n_words"),
            *(
                F.sum(F.when(status == name, F.col("n")).otherwise(0)).alias(
                    f"n_{name}"
                )
                for name in ("known", "composed", "lost")
            ),
            F.count_if(status != "known").alias("n_distinct_unseen"),
        )
    )
