"""Nearest-neighbour lookups for words, product ids and raw texts using a trained model."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.domain import HOME_COUNTRY_ID
from aislewise.functions.rules import product_number
from aislewise.functions.text import clean_text
from aislewise.functions.vectors import is_nonzero
from aislewise.models.product_index import LOOKUP_KEY
from aislewise.models.skip_gram import TrainingSettings
from aislewise.operators.joins import lookup_join
from aislewise.operators.terms import search_texts
from aislewise.plans.index import Catalog
from aislewise.plans.training import save_subword_model, subword_model_dir, words_in_use
from aislewise.plans.words import find_nearest_words
from aislewise.sources.inputs import InputTables
from aislewise.sources.scratch import materialize, resolve_store_folder
from aislewise.sources.tables import StoredTable

_REQUEST_KEY = ["kind", "request"]


def trained_model_lookups(
    spark: SparkSession,
    data_dir: str,
    country_id: int = HOME_COUNTRY_ID,
    store_dir: str | None = None,
    model_dir: str | None = None,
    words: Sequence[str] = (),
    ids: Sequence[str] = (),
    texts: Sequence[str] = (),
    k: int = 10,
    settings: TrainingSettings = TrainingSettings(),
) -> DataFrame:
    """Find the words nearest to `words`, and the products nearest to product `ids` and raw `texts`.

    If none are given, every word, product id and search text in the inputs is looked up.
    `model_dir` defaults to the store's subword model. The model and index are built only if the
    store has no matching ones.
    """
    inputs = InputTables(spark, data_dir)
    store_dir = resolve_store_folder(spark, store_dir)
    if model_dir is None:
        model_dir = subword_model_dir(spark, store_dir, country_id)
        if StoredTable(spark, model_dir).notes.get("settings") != asdict(settings):
            save_subword_model(inputs, country_id, store_dir, settings)
    values_by_kind = {"word": words, "id": ids, "text": texts}
    if rows := [
        (kind, str(value))
        for kind, values in values_by_kind.items()
        for value in values
    ]:
        requests = spark.createDataFrame(rows, _REQUEST_KEY)
    else:
        requests = _all_requests(inputs, country_id)
    return resolve_requests(
        requests, Catalog(inputs, country_id, store_dir, model_dir), k
    )


def resolve_requests(requests: DataFrame, catalog: Catalog, k: int) -> DataFrame:
    """Return the `vector`, matches (`found`) and `cosines` for each distinct `kind` and `request`.

    A 'word' request matches other words in the model; an 'id' or 'text' request matches product ids
    in the index. A request with a missing or zero embedding, such as an unknown id, gets a null
    vector and no matches.
    """
    requests = materialize(
        requests.select(*_REQUEST_KEY).dropna().distinct(), "requests"
    )
    words, ids, texts = (
        requests.filter(F.col("kind") == kind) for kind in ("word", "id", "text")
    )
    request = F.col("request")
    model = catalog.model
    index = catalog.index()

    words = model.word_vectors(words.select(request.alias("word"))).filter(
        is_nonzero("vector")
    )
    words = materialize(words.select("word", "vector"), "requests")
    word_matches = _collect_matches(
        find_nearest_words(words, model, k), ["word"], "similar_word"
    )
    word_results = words.join(word_matches, "word", "left").selectExpr(
        "'word' AS kind", "word AS request", "vector", "near"
    )

    # Join ids and texts to their matches before attaching vectors. Duplicates share one lookup.
    ids = ids.withColumn("product_id", product_number(request))
    ids = lookup_join(ids, index.copies().drop("country_id"), ["product_id"], "left")
    ids = materialize(ids, "requests")
    texts = materialize(texts.withColumn("clean_text", clean_text(request)), "requests")
    text_queries = catalog.as_queries(
        model.embed(texts.select("clean_text").distinct(), "clean_text")
    )
    queries = index.shared_queries(ids.dropna()).unionByName(
        text_queries.drop("n_used"), allowMissingColumns=True
    )
    matches = _collect_matches(
        index.search(queries, k), queries.drop("vector").columns, "product_id"
    )
    matches = materialize(matches, "answers")
    ids = lookup_join(ids, matches.select(*LOOKUP_KEY, "near"), LOOKUP_KEY, "left")
    texts = lookup_join(
        texts, matches.select("clean_text", "near"), ["clean_text"], "left"
    )
    result_dfs = [
        requests.filter(~F.col("kind").isin("id", "text")).join(
            word_results, _REQUEST_KEY, "left"
        ),
        lookup_join(
            ids, index.entries().select("product_id", "vector"), ["product_id"], "left"
        ),
        model.embed(texts, "clean_text"),
    ]
    results = reduce(
        DataFrame.union,
        (df.select(*_REQUEST_KEY, "vector", "near") for df in result_dfs),
    )
    return results.select(
        *_REQUEST_KEY,
        F.when(is_nonzero("vector"), F.col("vector")).alias("vector"),
        F.coalesce("near.item", F.array()).alias("found"),
        F.coalesce("near.cosine", F.array()).alias("cosines"),
    )


def _collect_matches(
    matches: DataFrame, keys: Sequence[str], item_column: str
) -> DataFrame:
    """Collect each query's matches into `near`, as (string `item`, `cosine`) structs, best first."""
    pair = F.struct(F.col(item_column).cast("string").alias("item"), "cosine").alias(
        "pair"
    )
    sorted_matches = F.sort_array(F.collect_list(F.struct(-F.col("cosine"), pair)))
    return matches.groupBy(*keys).agg(sorted_matches["pair"].alias("near"))


def _all_requests(inputs: InputTables, country_id: int) -> DataFrame:
    products = inputs["products"].filter(F.col("country_id") == country_id)
    return (
        words_in_use(inputs, country_id)
        .select(F.lit("word"), "word")
        .union(products.select(F.lit("id"), "product_id"))
        .union(search_texts(inputs).select(F.lit("text"), "search_text"))
        .toDF(*_REQUEST_KEY)
    )
