"""Set containment matching: whether a single product name contains every word of a search term."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.functions.text import split_words
from aislewise.operators.joins import lookup_join
from aislewise.sources.scratch import materialize

# Each word's posting list is split into shards of about this many names.
NAMES_PER_SHARD = 4096

_WORD_KEY = ("country_id", "word")


def find_unmatched_terms(
    terms: DataFrame, products: DataFrame, names_per_shard: int = NAMES_PER_SHARD
) -> DataFrame:
    """Return the distinct (`country_id`, `term`) pairs that match no product name in that country.

    A name matches if its `clean_text` contains every word of the term, so only names with the
    term's rarest word are checked, stopping at the first match. Single-word terms and terms with an
    out-of-vocabulary word are resolved from word counts alone. Names and words are shuffled as
    numeric ids.
    """
    word_set = F.sort_array(F.array_distinct(split_words("clean_text"))).alias(
        "name_words"
    )
    names = _with_row_id(
        products.select("country_id", word_set).distinct(), "name_id", "name-words"
    )
    postings = names.select(
        "country_id", "name_id", F.explode("name_words").alias("word")
    )
    word_counts = postings.groupBy(*_WORD_KEY).agg(F.count("*").alias("n_names"))
    vocabulary = _with_row_id(word_counts, "word_id", "word-usage")

    term_words = F.array_distinct(split_words("term"))
    exploded_terms = terms.select(
        "country_id", "term", F.explode(term_words).alias("word")
    )
    frequency_key = F.struct(
        F.zeroifnull("n_names").alias("n_names"), F.col("word_id").alias("anchor")
    )
    anchored_terms = materialize(
        lookup_join(exploded_terms, vocabulary, _WORD_KEY, "left", send_hash=False)
        .groupBy("country_id", "term")
        .agg(
            F.min(frequency_key).alias("rarest"),
            F.collect_set("word_id").alias("term_words"),
        )
        .select("country_id", "term", "rarest.*", "term_words"),
        "anchored-terms",
    )
    oov_terms = anchored_terms.filter(F.col("n_names") == 0)
    candidate_terms = anchored_terms.filter(
        (F.col("n_names") > 0) & (F.size("term_words") > 1)
    )

    n_shards = F.ceil(F.col("n_names") / names_per_shard)
    shards = _anchor_postings(postings, vocabulary, candidate_terms).select(
        F.col("word_id").alias("name_word"),
        F.pmod(F.xxhash64("name_id"), n_shards).alias("name_shard"),
        "commoner_words",
    )
    probes = candidate_terms.select(
        "*",
        F.array_remove("term_words", F.col("anchor")).alias("other_words"),
        F.explode(F.sequence(F.lit(0), n_shards - 1)).alias("shard"),
    )
    join_conditions = [
        F.col("anchor") == F.col("name_word"),
        F.col("shard") == F.col("name_shard"),
        F.forall("other_words", lambda word: F.array_contains("commoner_words", word)),
    ]
    # Force a sort-merge join: Spark's size estimate ignores the explode, so a broadcast is unsafe.
    matched = probes.join(shards.hint("shuffle_merge"), join_conditions, "left_semi")
    unmatched = candidate_terms.join(matched, ["country_id", "term"], "left_anti")
    return oov_terms.unionByName(unmatched).select("country_id", "term")


def _with_row_id(df: DataFrame, id_column: str, label: str) -> DataFrame:
    """Add a unique row id and materialize the result so the ids are stable across reads."""
    return materialize(df.withColumn(id_column, F.monotonically_increasing_id()), label)


def _anchor_postings(
    postings: DataFrame, vocabulary: DataFrame, terms: DataFrame
) -> DataFrame:
    """Return the postings for each term's `anchor`, with the name's `commoner_words`.

    The anchor is a term's rarest word, so rarer words in a name cannot contribute to a match, nor
    can words that appear in no term. Both are pruned because a name is shuffled once per anchor.
    """
    query_words = (
        terms.select("anchor", F.explode("term_words").alias("word_id"))
        .groupBy("word_id")
        .agg(F.bool_or(F.col("word_id") == F.col("anchor")).alias("is_anchor"))
        .join(vocabulary, "word_id")
    )
    rarest_first = F.sort_array(
        F.collect_list(F.struct("n_names", "word_id", "is_anchor"))
    )
    more_frequent_words = F.slice("word_ids", F.col("place") + 2, F.size("word_ids"))
    return (
        lookup_join(postings, query_words, _WORD_KEY, send_hash=False)
        .groupBy("name_id")
        .agg(rarest_first.alias("words"))
        .withColumn("word_ids", F.col("words.word_id"))
        .select("name_id", "word_ids", F.posexplode("words").alias("place", "word"))
        .filter(F.col("word.is_anchor") & (F.col("place") + 1 < F.size("word_ids")))
        .select(
            "name_id",
            "word.word_id",
            "word.n_names",
            more_frequent_words.alias("commoner_words"),
        )
    )
