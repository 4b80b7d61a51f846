"""Count the n-grams in a block of texts, partition them by shard and aggregate per-text scores."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from aislewise.llm.arrays import (
    lengths_to_offsets,
    hash_words,
    find_run_starts,
    to_binary,
)
from aislewise.llm.ngram_trie import NO_WORD, PROBABILITIES, SplitWords, find

# Hash of the token between texts. It is both the first word's context and the end-of-text token.
BOUNDARY_TOKEN = np.uint64(2**64 - 1)


def tokenize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return all tokens, with a boundary token before each text, and the token count per text."""
    word_hashes, n_words = hash_words(texts)
    return (
        np.insert(word_hashes, lengths_to_offsets(n_words)[:-1], BOUNDARY_TOKEN),
        n_words + 1,
    )


@dataclass(frozen=True)
class ShardLayout:
    """Sharding scheme for n-grams: by first word, or by the first two if that word is split."""

    order: int
    n_shards: int
    split: SplitWords

    @property
    def word_columns(self) -> list[str]:
        """The column name for each word position in an n-gram."""
        return [f"word_{position}" for position in range(self.order)]


class NgramBlock:
    """The distinct n-grams starting at the tokens of a block of texts, ordered by shard.

    `counts` holds the number of occurrences of each n-gram.
    """

    def __init__(self, texts: pa.Array, layout: ShardLayout) -> None:
        tokens, self.n_tokens = tokenize_texts(texts)
        encoded = pa.array(tokens).dictionary_encode()
        hashes = encoded.dictionary.to_numpy()
        fingerprints = np.append(
            np.maximum(hashes >> 32, 1), np.uint64(NO_WORD)
        ).astype(np.uint32)
        columns = _build_ngram_columns(
            encoded.indices.to_numpy(), self.n_tokens, layout.order, len(hashes)
        )

        keys = _build_sort_keys(columns, len(fingerprints))
        key_order = np.argsort(keys)
        starts = find_run_starts(keys[key_order])
        counts, unique_indices = np.diff(starts, append=len(keys)), key_order[starts]

        first_words = columns[0][unique_indices]
        n_splits = np.append(layout.split.n_parts, 1)[find(hashes, layout.split.hashes)]
        base_shards = (hashes % np.uint64(layout.n_shards)).astype(np.int64)
        shard_offsets = fingerprints[columns[1][unique_indices]] % n_splits[first_words]
        shards = (base_shards[first_words] + shard_offsets) % layout.n_shards
        shard_order = np.argsort(
            shards.astype(np.min_scalar_type(layout.n_shards)), kind="stable"
        )

        unique_indices = unique_indices[shard_order]
        self._names = layout.word_columns
        self._shards = shards[shard_order]
        self._words = [
            hashes[first_words[shard_order]],
            *(fingerprints[c[unique_indices]] for c in columns[1:]),
        ]
        self.counts = counts[shard_order].astype(np.int32)
        self._by_key = key_order
        self._key_starts = starts
        self._by_shard = shard_order

    def of_tokens(self) -> np.ndarray:
        """Return the index of the n-gram that starts at each token."""
        ngram_indices = np.empty(len(self._by_shard), np.int32)
        ngram_indices[self._by_shard] = np.arange(len(ngram_indices))
        token_to_ngram = np.empty(len(self._by_key), np.int32)
        token_to_ngram[self._by_key] = ngram_indices.repeat(
            np.diff(self._key_starts, append=len(token_to_ngram))
        )
        return token_to_ngram

    def cells(self, **extra_columns: np.ndarray) -> dict[str, pa.Array]:
        """Return one row per shard with its n-grams, first n-gram index and `extra_columns`."""
        starts = find_run_starts(self._shards)
        offsets = np.append(starts, len(self._shards))
        columns = dict(zip(self._names, self._words)) | extra_columns
        return {
            "shard": pa.array(self._shards[starts]),
            "first": pa.array(starts),
            **{name: to_binary(column, offsets) for name, column in columns.items()},
        }


def score_texts(
    n_tokens: np.ndarray, counts: np.ndarray, codes: np.ndarray, unigram_total: int
) -> dict[str, np.ndarray]:
    """Aggregate the trie lookup results for the n-gram at each token into per-text scores."""
    offsets = lengths_to_offsets(n_tokens)
    starts = offsets[:-1]
    position_in_text = np.arange(offsets[-1]) - starts.repeat(n_tokens)
    # Shift so each position refers to the next token; a text's boundary is also its end token.
    target_counts = np.roll(counts, -1)
    target_counts[offsets[1:] - 1] = counts[starts]
    probabilities = (target_counts + 1) / unigram_total
    unigram_scores = np.add.reduceat(np.log10(probabilities), starts)
    for lag in range(codes.shape[1]):
        indices = np.flatnonzero(position_in_text >= lag)
        backoff, ngram_probs = (
            PROBABILITIES[codes[:, lag, field][indices - lag]] for field in (0, 1)
        )
        probabilities[indices] = ngram_probs + backoff * probabilities[indices]
    return {
        "n_tokens": n_tokens.astype(np.int64),
        "n_known": np.add.reduceat(target_counts > 0, starts, dtype=np.int64),
        "unigram_score": unigram_scores,
        "score": np.add.reduceat(np.log10(np.minimum(probabilities, 1)), starts),
    }


def _build_ngram_columns(
    word_ids: np.ndarray, n_tokens: np.ndarray, order: int, pad_id: int
) -> list[np.ndarray]:
    """Return one column of word ids per n-gram position, with `pad_id` past the end of a text."""
    last_indices = np.cumsum(n_tokens) - 1
    columns = [word_ids, np.roll(word_ids, -1)]
    while len(columns) < order:
        columns.append(np.roll(columns[-1], -1))
        columns[-1][last_indices] = pad_id
    return columns


def _build_sort_keys(columns: list[np.ndarray], vocab_size: int) -> np.ndarray:
    """Encode each n-gram as one integer that preserves the lexicographic order of its word ids."""
    keys = columns[0].astype(np.int64)
    for column in columns[1:]:
        if (int(keys.max()) + 1) * vocab_size >= 2**63:
            keys = np.unique(keys, return_inverse=True)[1]
        keys = keys * vocab_size + column
    return keys
