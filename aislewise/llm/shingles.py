"""Shingle sets and their prefixes, computed per task for the Jaccard similarity join."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash

from aislewise.functions.matrices import Batches
from aislewise.llm.arrays import (
    lengths_to_offsets,
    hash_words,
    find_run_starts,
    mix64,
    expand_ranges,
    split_batches_by_bytes,
)

SKETCH_SCHEMA = "size long, digest binary, screen array<long>"
SET_SCHEMA = "size long, tokens array<long>, prefixes array<array<int>>"

# Any odd multiplier works for the rolling hash of a shingle; this is the golden ratio constant.
_ROLLING_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class Shingler:
    """Converts texts to sets of 64-bit tokens, one per distinct shingle of `width` words."""

    width: int
    threshold: Fraction
    n_hash_orders: int

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct tokens of each text.

        A text with fewer than `width` words yields one shingle, or none if it has no words.
        """
        word_hashes, n_words = hash_words(texts)
        # Zero padding between texts completes the shingle of a short text.
        offsets = lengths_to_offsets(n_words + self.width)
        padded = np.zeros(offsets[-1], np.uint64)
        padded[expand_ranges(offsets[:-1], n_words)] = word_hashes
        rolling_hashes = padded.copy()
        for shift in range(1, self.width):
            rolling_hashes *= _ROLLING_HASH_MULTIPLIER
            rolling_hashes[:-shift] += padded[shift:]
        tokens = mix64(rolling_hashes)
        n_shingles = np.maximum(n_words - self.width + 1, n_words > 0)
        sorted_tokens = (
            np.sort(tokens[start : start + n]) for start, n in zip(offsets, n_shingles)
        )
        return [row[find_run_starts(row)] for row in sorted_tokens]

    def sketches(self, batches: Batches) -> Batches:
        """Replace `text` with the size, digest and smallest tokens of its shingle set.

        The smallest tokens are those below a fixed cutoff: about twice as many as a matching set
        can be missing at the similarity threshold.
        """
        cutoff = np.uint64(min(int(2 * (1 - self.threshold) * 2**64), 2**64 - 1))
        for batch in split_batches_by_bytes(batches):
            sets = self.sets(batch["text"])
            yield _replace_text_column(
                batch,
                size=pa.array(map(len, sets), pa.int64()),
                digest=pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
                screen=_to_list_array(
                    [row[: row.searchsorted(cutoff)] for row in sets], np.int64
                ),
            )

    def whole_sets(self, batches: Batches) -> Batches:
        """Replace `text` with its shingle set's size, tokens and one prefix per hash order."""
        seeds = range(1, self.n_hash_orders + 1)
        for batch in split_batches_by_bytes(batches):
            sets = self.sets(batch["text"])
            prefixes = [self._prefix(tokens, seed) for tokens in sets for seed in seeds]
            offsets = np.arange(len(sets) + 1, dtype=np.int32) * len(seeds)
            yield _replace_text_column(
                batch,
                size=pa.array(map(len, sets), pa.int64()),
                tokens=_to_list_array(sets, np.int64),
                # Truncating prefix tokens to 32 bits can only add candidate pairs to verify.
                prefixes=pa.ListArray.from_arrays(
                    offsets, _to_list_array(prefixes, np.int32)
                ),
            )

    def _prefix(self, tokens: np.ndarray, seed: int) -> np.ndarray:
        max_missing = int(len(tokens) * (1 - self.threshold))
        return np.partition(mix64(tokens + np.uint64(seed)), max_missing)[
            : max_missing + 1
        ]


def _to_list_array(rows: list[np.ndarray], dtype: type) -> pa.ListArray:
    offsets = lengths_to_offsets([len(row) for row in rows]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(rows).astype(dtype))


def _replace_text_column(batch: pa.RecordBatch, **columns: pa.Array) -> pa.RecordBatch:
    other_columns = {name: batch[name] for name in batch.schema.names if name != "text"}
    return pa.record_batch(other_columns | columns)
