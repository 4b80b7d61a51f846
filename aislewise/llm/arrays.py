"""Vectorized array helpers for tasks that process batches of text."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from aislewise.functions.matrices import Batches

# Approximate bytes of text a task processes at a time; a longer text gets its own block.
BLOCK_BYTES = 6 << 20

# Words up to this length use vectorized hashing, eight bytes at a time.
_SHORT_WORD_BYTES = 64

_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], dtype=np.uint64)


def split_batches_by_bytes(
    batches: Batches, column: str = "text", limit: int = BLOCK_BYTES
) -> Batches:
    """Split batches into slices that each hold up to roughly `limit` bytes of `column`."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        end_offsets = np.cumsum(sizes, dtype=np.int64)
        total_bytes = int(sizes.sum())
        target_bytes = total_bytes // (total_bytes // limit + 1) + 1
        for start, end in runs(end_offsets // target_bytes):
            yield batch.slice(start, end - start)
            # Arrow's pool would otherwise retain the block's memory, where NumPy can't reuse it.
            pa.default_memory_pool().release_unused()


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    is_start = np.ones(len(values), dtype=bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def runs(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """Iterate over the `(start, end)` indices of each run of consecutive equal values."""
    return pairwise([*find_run_starts(values).tolist(), len(values)])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack `values` into a binary column with one row per slice between consecutive `offsets`."""
    values = np.ascontiguousarray(values)
    row_bytes = values.nbytes // max(len(values), 1)
    byte_offsets = pa.array(np.asarray(offsets) * row_bytes, pa.int32()).buffers()[1]
    buffers = [None, byte_offsets, pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_binary(column: pa.Array | pa.ChunkedArray, dtype: type | str) -> np.ndarray:
    """Unpack a column produced by `to_binary` into a flat array."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of 64-bit values."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each word in `texts`, in order, and the word count of each text.

    Words are split on ASCII whitespace, and A-Z are lowercased. A null text has no words.
    """
    encoded = texts.fill_null("").cast(pa.large_binary())
    joined = b" ".join([b"", *encoded.to_pylist(), b" " * 8]).lower()
    data = np.frombuffer(joined, np.uint8)
    is_whitespace = (data == 0x20) | (data - np.uint8(0x09) <= 0x0D - 0x09)
    boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]) + 1
    starts = boundaries[::2].copy()
    lengths = boundaries[1::2] - boundaries[::2]
    text_offsets = lengths_to_offsets(pc.binary_length(encoded).to_numpy() + 1)

    uint64_view = np.ndarray(len(data) - 7, "<u8", joined, strides=(1,))

    def read_chunk(word_indices: np.ndarray | slice, offset: int) -> np.ndarray:
        masks = _BYTE_MASKS[np.minimum(lengths[word_indices] - offset, 8)]
        return uint64_view[starts[word_indices] + offset] & masks

    hashes = mix64(read_chunk(slice(None), 0)) + lengths.astype(np.uint64)
    remaining = np.flatnonzero(lengths > 8)
    for offset in range(8, _SHORT_WORD_BYTES, 8):
        hashes[remaining] = mix64(
            mix64(hashes[remaining]) ^ read_chunk(remaining, offset)
        )
        remaining = remaining[lengths[remaining] > offset + 8]
    for i in remaining:
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i] : starts[i] + lengths[i]])
    return hashes, np.diff(np.searchsorted(starts, text_offsets))
