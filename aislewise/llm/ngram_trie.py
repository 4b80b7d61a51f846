"""One shard of an n-gram model, stored as an Elias-Fano trie (Pibiri and Venturini, 2017).

The first level stores the first words of the shard's n-grams as 64-bit hashes with exact counts.
Each subsequent level has four buffers:

- pointers: the start offset of the successors of each context (a node in the previous level);
- successors: their word ids, offset by the last value of the preceding context so that the whole
  level is monotonically increasing;
- one byte per context for its back-off weight;
- one byte per successor for its discounted probability.

Together these implement interpolated absolute discounting. Words after the first are identified by
32-bit fingerprints, which only need to distinguish the successors of one context. The buffers are
serialized into one flat binary image that is read in place from a file-backed or anonymous mmap.
"""

from __future__ import annotations

import mmap
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from aislewise.llm.arrays import lengths_to_offsets, find_run_starts
from aislewise.llm.elias_fano import EliasFano, encode

# Sentinel fingerprint used to pad n-grams at the end of a text.
NO_WORD = 0

# Code c represents the probability 2 ** -((c / 36) ** 2), so precision is highest near 1. The last
# code represents 0.
_CODES_PER_ROOT_BIT = 36
CERTAIN, IMPOSSIBLE = 0, 255
PROBABILITIES = np.append(
    np.exp2(-np.square(np.arange(IMPOSSIBLE) / _CODES_PER_ROOT_BIT)), 0.0
)


def quantize(probabilities: np.ndarray) -> np.ndarray:
    """Quantize positive probabilities to the nearest 8-bit codes."""
    codes = np.rint(np.sqrt(-np.log2(probabilities)) * _CODES_PER_ROOT_BIT)
    return np.minimum(codes, IMPOSSIBLE - 1).astype(np.uint8)


def find(values: np.ndarray, uniques: np.ndarray) -> np.ndarray:
    """Return the index of each value in `uniques`, or -1 if not found."""
    return (
        pc.index_in(values, pa.array(uniques)).fill_null(-1).to_numpy().astype(np.int64)
    )


@dataclass(frozen=True)
class SplitWords:
    """High-frequency words whose n-grams are spread over `n_parts` shards each to reduce skew."""

    hashes: np.ndarray
    counts: np.ndarray
    n_parts: np.ndarray


def build_serialized_trie(
    ngrams: Sequence[np.ndarray],
    counts: np.ndarray,
    discounts: Sequence[float],
    split_words: SplitWords,
) -> bytes:
    """Build a serialized trie from a column of first-word hashes followed by fingerprint columns."""
    first_words, nodes = _factorize(ngrams[0])
    context_counts = np.bincount(nodes, counts)
    split_indices = find(first_words, split_words.hashes)
    context_counts[split_indices >= 0] = split_words.counts[
        split_indices[split_indices >= 0]
    ]
    vocabulary, word_ids = _factorize(np.concatenate(ngrams[1:]))
    buffers = [
        first_words.astype("<u8").tobytes(),
        encode(lengths_to_offsets(context_counts)),
        encode(vocabulary),
    ]

    rows = np.arange(len(counts))
    for column, level_word_ids, discount in zip(
        ngrams[1:], word_ids.reshape(-1, len(counts)), discounts
    ):
        has_word = column[rows] != NO_WORD
        rows = rows[has_word]
        pairs, nodes = np.unique(
            nodes[has_word].astype(np.int64) * len(vocabulary) + level_word_ids[rows],
            return_inverse=True,
        )
        node_counts = np.bincount(nodes, counts[rows])
        buffers += _serialize_level(
            *np.divmod(pairs, len(vocabulary)), node_counts, context_counts, discount
        )
        context_counts = node_counts
    return _pack_buffers(buffers)


class NgramTrie:
    """Looks up n-grams in a trie serialized by `build_serialized_trie`."""

    def __init__(self, image: mmap.mmap | bytes) -> None:
        first_words, cumulative_counts, vocabulary, *level_buffers = _unpack_buffers(
            image
        )
        self._heads = _SortedHashIndex(np.frombuffer(first_words, "<u8"))
        self._totals = EliasFano(cumulative_counts)
        encoded = EliasFano(vocabulary)
        self._vocabulary = _SortedHashIndex(
            encoded[np.arange(len(encoded))].astype(np.uint32)
        )
        self._levels = [_TrieLevel(*buffers) for buffers in batched(level_buffers, 4)]

    @classmethod
    def mapped(cls, image: bytes | pa.Buffer) -> NgramTrie:
        """Copy `image` into an anonymous memory map so that the trie outlives the source batch."""
        buffer = mmap.mmap(-1, len(image))
        buffer.write(image)
        return cls(buffer)

    @staticmethod
    def unseen(ngrams: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Return the `look_up` result for n-grams whose first word is not in the trie."""
        shape = (len(ngrams[0]), len(ngrams) - 1, 2)
        return np.zeros(shape[0], np.int64), np.full(
            shape, (CERTAIN, IMPOSSIBLE), np.uint8
        )

    def fan_outs(self, words: np.ndarray) -> np.ndarray:
        """Count the distinct successors of each word in this shard."""
        nodes = self._heads.find(words)
        return np.where(
            nodes >= 0, _deltas_at(self._levels[0].pointers, np.maximum(nodes, 0)), 0
        )

    def look_up(self, ngrams: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Return the count of each n-gram's first word and two codes for each subsequent word.

        The codes are the context's quantized back-off weight and the word's quantized discounted
        probability in that context. Lookup keys are deduplicated and sorted at each level for CPU
        cache locality.
        """
        first_words, inverse = _factorize_runs(ngrams[0])
        nodes = self._heads.find(first_words)
        counts = np.zeros(len(nodes), np.int64)
        counts[nodes >= 0] = _deltas_at(self._totals, nodes[nodes >= 0])
        counts = counts[inverse]
        codes = np.empty((len(inverse), len(self._levels), 2), np.uint8)
        for depth, (level, column) in enumerate(zip(self._levels, ngrams[1:])):
            pairs, inverse = _factorize_runs(nodes[inverse] << 32 | column)
            word_ids = self._vocabulary.find(pairs.astype(np.uint32))
            nodes, level_codes = level.descend(pairs >> 32, word_ids)
            codes[:, depth] = level_codes.take(inverse, axis=0)
        return counts, codes


class _SortedHashIndex:
    """Index of sorted, distinct hashes, bucketed by high bits as they are uniformly distributed."""

    def __init__(self, hashes: np.ndarray) -> None:
        n_bits = len(hashes).bit_length() + 1
        self._shift = 8 * hashes.itemsize - n_bits
        self._starts = lengths_to_offsets(
            np.bincount(self._top(hashes), minlength=1 << n_bits)
        )
        self._hashes = np.append(hashes, hashes.dtype.type(np.iinfo(hashes.dtype).max))

    def find(self, values: np.ndarray) -> np.ndarray:
        """Return the index of each value, or -1 if not found."""
        indices = self._starts[self._top(values)]
        pending = np.flatnonzero(self._hashes[indices] < values)
        while len(pending):
            indices[pending] += 1
            pending = pending[self._hashes[indices[pending]] < values[pending]]
        found = (self._hashes[indices] == values) & (indices < len(self._hashes) - 1)
        return np.where(found, indices, -1)

    def _top(self, values: np.ndarray) -> np.ndarray:
        return (values >> self._shift).astype(np.intp)


class _TrieLevel:
    def __init__(
        self,
        pointers: memoryview,
        successors: memoryview,
        backoffs: memoryview,
        probs: memoryview,
    ) -> None:
        self.pointers = EliasFano(pointers)
        self.successors = EliasFano(successors)
        self.backoffs = np.frombuffer(backoffs, np.uint8)
        self.own = np.frombuffer(probs, np.uint8)

    def descend(
        self, contexts: np.ndarray, word_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the child node and codes for each (context, word) pair; -1 marks a missing entry."""
        nodes = np.full(len(contexts), -1)
        codes = np.full((len(contexts), 2), (CERTAIN, IMPOSSIBLE), np.uint8)
        valid_rows = np.flatnonzero(contexts >= 0)
        codes[valid_rows, 0] = self.backoffs[contexts[valid_rows]]
        valid_rows = valid_rows[word_ids[valid_rows] >= 0]

        starts = find_run_starts(contexts[valid_rows])
        run_lengths = np.diff(starts, append=len(valid_rows))
        run_contexts = contexts[valid_rows[starts]]
        # `successors` has a leading 0, so node i is at index i + 1 and a context's base precedes its nodes.
        bases = self.successors[self.pointers[run_contexts]].repeat(run_lengths)
        ends = self.pointers[run_contexts + 1].repeat(run_lengths)
        indices, is_match = self.successors.successor(bases + word_ids[valid_rows] + 1)
        found = is_match & (indices <= ends)
        nodes[valid_rows[found]] = indices[found] - 1
        codes[valid_rows[found], 1] = self.own[indices[found] - 1]
        return nodes, codes


def _deltas_at(values: EliasFano, indices: np.ndarray) -> np.ndarray:
    return values[indices + 1] - values[indices]


def _factorize_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Like `_factorize`, but faster when equal values are mostly adjacent."""
    starts = find_run_starts(values)
    uniques, inverse = np.unique(values[starts], return_inverse=True)
    return uniques, inverse.repeat(np.diff(starts, append=len(values)))


def _factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique values and the index of each input value among them."""
    encoded = pa.array(values).dictionary_encode()
    uniques, inverse = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
    return uniques, inverse.astype(np.int32)[encoded.indices.to_numpy()]


def _serialize_level(
    contexts: np.ndarray,
    word_ids: np.ndarray,
    counts: np.ndarray,
    context_counts: np.ndarray,
    discount: float,
) -> list[bytes]:
    """Serialize a trie level from its nodes, sorted by (context, word), and the per-context counts."""
    fan_outs = np.bincount(contexts, minlength=len(context_counts))
    deltas = np.diff(word_ids, prepend=0)
    context_starts = find_run_starts(contexts)
    deltas[context_starts] = word_ids[context_starts] + 1
    return [
        encode(lengths_to_offsets(fan_outs)),
        encode(lengths_to_offsets(deltas)),
        quantize(
            np.where(fan_outs > 0, discount * fan_outs / context_counts, 1.0)
        ).tobytes(),
        quantize((counts - discount) / context_counts[contexts]).tobytes(),
    ]


def _pack_buffers(buffers: Sequence[bytes]) -> bytes:
    """Concatenate buffers after a header containing their count and offsets."""
    header = np.array(
        [len(buffers), *lengths_to_offsets(list(map(len, buffers)))], "<i8"
    )
    return b"".join([header.tobytes(), *buffers])


def _unpack_buffers(image: mmap.mmap | bytes) -> list[memoryview]:
    n_buffers = int(np.frombuffer(image, "<i8", 1)[0])
    offsets = np.frombuffer(image, "<i8", n_buffers + 1, offset=8)
    body = memoryview(image)[8 * (n_buffers + 2) :]
    return [body[start:end] for start, end in pairwise(offsets)]
