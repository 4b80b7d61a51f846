"""Embed words and texts using a table of word vectors.

An out-of-vocabulary (OOV) word is embedded as the mean of its known subwords (character n-grams).
A subword model has a learned vector for each subword; otherwise a subword's vector is the mean of
the vocabulary words that contain it. A text's vector is the mean of its L2-normalized word vectors,
ignoring zero vectors.

A model whose estimated size is within the broadcast limit is broadcast, so texts are embedded
map-side. A larger model is joined to the words of the distinct texts, with the same result.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import cached_property, lru_cache, partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aislewise.functions.matrices import (
    Batches,
    BatchTransform,
    sum_rows_by_group,
    to_matrix,
    to_vectors,
    normalize_rows,
)
from aislewise.functions.text import SUBWORD_LENGTHS, pieces_of, split_words
from aislewise.functions.vectors import is_nonzero, zeros
from aislewise.operators.averages import mean_vectors
from aislewise.operators.joins import lookup_join
from aislewise.operators.rows import repartition_evenly
from aislewise.sources.scratch import materialize

# A model is broadcast only if its in-memory size on an executor is within this limit.
MAX_BROADCAST_BYTES = 256 << 20

# Number of word vectors a task holds in memory at a time: 3 MB at 100 dimensions.
MAX_WORDS_PER_BATCH = 4_096

# Per-task memory budget for each of the two LRU caches: OOV word vectors and subword vectors.
MEMORY_BYTES = 16 << 20

# Upper bound on the broadcast overhead per subword of a word: a string, a list and a dict entry.
_BYTES_PER_PIECE = 200


def sorted_words(text_col: str) -> Column:
    """Split cleaned text into sorted words, so word order can't affect the floating-point sum."""
    return F.sort_array(split_words(text_col))


class WordModel:
    """Word embeddings backed by a (`word`, `vector`) table with unique words and one dimension.

    `learned_pieces` is the (`piece`, `vector`) table of a subword model.
    """

    def __init__(
        self,
        vectors: DataFrame,
        max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
        learned_pieces: DataFrame | None = None,
    ) -> None:
        self.vectors = vectors.select("word", "vector")
        self._max_broadcast_bytes = max_broadcast_bytes
        self._learned_pieces = learned_pieces

    @property
    def dimension(self) -> int:
        """The embedding dimension, or 0 for an empty model."""
        return self._summary.dimension

    @property
    def fingerprint(self) -> int:
        """A hash of all words and vectors, used to check which model an index was built with."""
        return self._summary.fingerprint

    def directed_words(self) -> DataFrame:
        """Return the vocabulary words that have a non-zero vector."""
        return self.vectors.filter(is_nonzero("vector"))

    def pieces(self) -> DataFrame:
        """Return the learned subword vectors, or else each word's subwords with its own vector."""
        if self._learned_pieces is not None:
            return self._learned_pieces
        return self.vectors.select(
            F.explode(pieces_of(F.col("word"))).alias("piece"), "vector"
        )

    def compose(self, words: DataFrame) -> DataFrame:
        """Compute `n_known_pieces` and a subword-based `vector` for each distinct OOV `word`."""
        oov_words = words.join(self.vectors, "word", "left_anti")
        if not self._fits:
            return self._compose_by_joins(materialize(oov_words, "words"))
        schema = "word string, n_known_pieces int, vector array<double>"
        return repartition_evenly(oov_words).mapInArrow(
            partial(_compose_batches, self._shared), schema
        )

    def word_vectors(self, words: DataFrame) -> DataFrame:
        """Return a `vector` per distinct `word`: stored if `in_vocabulary`, else from subwords."""
        in_vocab = self.vectors.join(words, "word", "left_semi")
        return in_vocab.select(
            "word", F.lit(True).alias("in_vocabulary"), "vector"
        ).union(
            self.compose(words).select(
                "word", F.lit(False), F.col("vector").cast("array<float>")
            )
        )

    def embed(self, df: DataFrame, text_col: str) -> DataFrame:
        """Embed the cleaned text of distinct rows, adding `vector` and the `n_used` word count."""
        if not self._fits:
            return self._embed_by_joins(materialize(df, "texts"), text_col)
        schema = StructType(
            [*df.schema, *StructType.fromDDL("n_used int, vector array<double>")]
        )
        tokenized = repartition_evenly(df).withColumn("_words", sorted_words(text_col))
        return tokenized.mapInArrow(
            partial(_embed_batches, self._shared, "_words"), schema
        )

    def embedding_step(self) -> BatchTransform | None:
        """Return a batch transform that adds the same `vector` column as `embed`.

        Batches need a `_words` column built with `sorted_words`. Returns None if the model is too
        large to broadcast.
        """
        return partial(_embed_batches, self._shared, "n_used") if self._fits else None

    @property
    def _fits(self) -> bool:
        return self._summary.n_bytes <= self._max_broadcast_bytes

    @cached_property
    def _summary(self) -> Row:
        n_subwords = F.length("word") * len(SUBWORD_LENGTHS)
        entries = self.vectors.withColumn("n_pieces", n_subwords)
        if self._learned_pieces is not None:
            entries = self.vectors.union(self._learned_pieces).withColumn(
                "n_pieces", F.lit(1)
            )
        n_bytes = 4 * F.size("vector") + _BYTES_PER_PIECE * F.col("n_pieces")
        summary = entries.agg(
            F.zeroifnull(F.max(F.size("vector"))).alias("dimension"),
            F.zeroifnull(F.min(F.size("vector"))).alias("shortest"),
            F.zeroifnull(F.sum(n_bytes)).alias("n_bytes"),
            F.zeroifnull(F.bit_xor(F.xxhash64("word", "vector"))).alias("fingerprint"),
        ).first()
        if summary.shortest != summary.dimension:
            raise ValueError("the word model holds vectors of different lengths")
        return summary

    @cached_property
    def _shared(self) -> Broadcast:
        """A broadcast variable holding the `_Lexicon` constructor arguments."""
        model = self.vectors.toArrow().sort_by("word")
        word_to_row = {word: row for row, word in enumerate(model["word"].to_pylist())}
        subword_to_rows: dict[str, list[int]] = {}
        if self._learned_pieces is None:
            for word, row in word_to_row.items():
                for subword in _extract_subwords(word):
                    subword_to_rows.setdefault(subword, []).append(row)
        else:
            subwords = self._learned_pieces.toDF("word", "vector").toArrow()
            subword_to_rows = {
                subword: [row]
                for row, subword in enumerate(subwords[0].to_pylist(), len(model))
            }
            model = pa.concat_tables([model, subwords], promote_options="permissive")
        embeddings = to_matrix(model["vector"], np.float32)
        return self.vectors.sparkSession.sparkContext.broadcast(
            (embeddings, word_to_row, subword_to_rows)
        )

    def _compose_by_joins(self, oov_words: DataFrame) -> DataFrame:
        subwords = oov_words.withColumn("piece", F.explode(pieces_of(F.col("word"))))
        known_subwords = lookup_join(
            subwords, mean_vectors(self.pieces(), "piece"), ["piece"]
        )
        return self._with_means(
            oov_words, mean_vectors(known_subwords, "word"), "n_known_pieces"
        )

    def _embed_by_joins(self, df: DataFrame, text_col: str) -> DataFrame:
        texts = df.select(F.col(text_col).alias("text")).distinct()
        tokens = texts.withColumn("word", F.explode(split_words("text")))
        oov_vectors = self.compose(tokens.select("word").distinct()).drop(
            "n_known_pieces"
        )
        nonzero_vectors = self.vectors.unionByName(oov_vectors).filter(
            is_nonzero("vector")
        )
        # Sum once per bag of words, so that texts with the same words get bit-identical vectors.
        matched = lookup_join(tokens, nonzero_vectors.select("word"), ["word"])
        bags = matched.groupBy("text").agg(
            F.array_join(F.sort_array(F.collect_list("word")), " ")
        )
        bags = materialize(bags.toDF(text_col, "bag"), "bags")
        words = (
            bags.select("bag")
            .distinct()
            .withColumn("word", F.explode(split_words("bag")))
        )
        means = mean_vectors(
            lookup_join(words, nonzero_vectors, ["word"]), "bag", scaled=True
        )
        return self._with_means(
            df, lookup_join(bags, means, ["bag"]).drop("bag"), "n_used"
        )

    def _with_means(self, df: DataFrame, means: DataFrame, count_col: str) -> DataFrame:
        return lookup_join(df, means, means.columns[:1], "left").select(
            *df.columns,
            F.zeroifnull("n").cast("int").alias(count_col),
            F.coalesce("vector", zeros(self.dimension)).alias("vector"),
        )


def _extract_subwords(word: str) -> Iterable[str]:
    """Return a word's distinct character n-grams; the Python equivalent of `pieces_of`."""
    padded = f"<{word}>"
    ngrams = [
        padded[i : i + n] for n in SUBWORD_LENGTHS for i in range(len(padded) - n + 1)
    ]
    return dict.fromkeys(ngrams)


class _Lexicon:
    """Executor-side vector lookups over a broadcast model.

    `stored` is the embedding matrix, `row_of` maps each word to its row, and `holders` maps each
    subword to the rows that are averaged to get its vector.
    """

    def __init__(
        self, stored: np.ndarray, row_of: dict[str, int], holders: dict[str, list[int]]
    ):
        self.stored = stored
        self.row_of = row_of
        self.holders = holders
        cache_size = MEMORY_BYTES // (8 * stored.shape[1] + _BYTES_PER_PIECE)
        self._piece_vector = lru_cache(cache_size)(self._mean_of_holders)
        self._composed = lru_cache(cache_size)(self._mean_of_pieces)

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the number of subwords used for each word (0 if in vocabulary) and its vector."""
        word_list = words.to_pylist()
        rows = np.fromiter(map(self.row_of.get, word_list, repeat(-1)), np.int64)
        counts = np.zeros(len(words), dtype=np.int32)
        vectors = np.zeros((len(words), self.stored.shape[1]))
        vectors[rows >= 0] = self.stored[rows[rows >= 0]]
        for i in np.flatnonzero(rows < 0):
            counts[i], vectors[i] = self._composed(word_list[i])
        return counts, vectors

    def _mean_of_pieces(self, word: str) -> tuple[int, np.ndarray | float]:
        subwords = [
            subword for subword in _extract_subwords(word) if subword in self.holders
        ]
        return len(subwords), sum(map(self._piece_vector, subwords)) / max(
            len(subwords), 1
        )

    def _mean_of_holders(self, subword: str) -> np.ndarray:
        rows = self.holders[subword]
        if len(rows) == 1:
            return self.stored[rows[0]].astype(np.float64)
        return self.stored[rows].sum(axis=0, dtype=np.float64) / len(rows)


def _compose_batches(model: Broadcast, batches: Batches) -> Batches:
    lexicon = _Lexicon(*model.value)
    for batch in batches:
        counts, vectors = lexicon.look_up(batch["word"])
        columns = {
            "word": batch["word"],
            "n_known_pieces": counts,
            "vector": to_vectors(vectors),
        }
        yield pa.record_batch(columns)


def _embed_batches(model: Broadcast, left_out: str, batches: Batches) -> Batches:
    lexicon = _Lexicon(*model.value)
    for batch in _split_large_batches(batches):
        words = batch["_words"].flatten().dictionary_encode()
        vectors = normalize_rows(lexicon.look_up(words.dictionary)[1])[
            words.indices.to_numpy()
        ]
        text_ids = np.repeat(np.arange(len(batch)), batch["_words"].value_lengths())
        n_used = np.bincount(text_ids[vectors.any(axis=1)], minlength=len(batch))
        means = (
            sum_rows_by_group(text_ids, vectors, len(batch))
            / np.maximum(n_used, 1)[:, None]
        )
        yield (
            batch.append_column("n_used", pa.array(n_used, pa.int32()))
            .append_column("vector", to_vectors(means))
            .drop_columns(left_out)
        )


def _split_large_batches(batches: Batches) -> Batches:
    """Recursively halve batches until each has at most `MAX_WORDS_PER_BATCH` words, or one row."""
    for batch in batches:
        if len(batch) > 1 and len(batch["_words"].flatten()) > MAX_WORDS_PER_BATCH:
            yield from _split_large_batches(
                [batch[: len(batch) // 2], batch[len(batch) // 2 :]]
            )
        else:
            yield batch
