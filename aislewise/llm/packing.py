"""Pack tokenized documents into fixed-capacity sequences using the minimum bin slack heuristic.

Each document is split into full-capacity chunks and a remainder, which is buffered in a pool. Each
new sequence starts with the longest pending chunk. A subset-sum search over the other lengths, using
an integer as a bitset, then finds the multiset that best fills the sequence (Gupta and Ho, 1999).

A pool of a thousand chunks is enough for near-optimal packing, so each task packs its own partition:
there is no shuffle, and a task holds only one block of texts in memory at a time.
"""

from __future__ import annotations

import os
from bisect import bisect_right, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import count
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.functions.matrices import Batches
from aislewise.llm.arrays import lengths_to_offsets, split_batches_by_bytes, to_binary
from aislewise.llm.token_ids import Encoder

# Bytes of text added to the pool at a time (about a thousand documents).
_POOL_BYTES = 3 << 20

_TOKEN_ID_DTYPE = np.dtype("<u4")
_CHUNK_METADATA_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "doc_tokens",
    "sequence_id",
    "offset",
)


class DocumentChunk(NamedTuple):
    """A contiguous slice of token ids at offset `start` in a document of `doc_tokens` tokens."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple[DocumentChunk, DocumentChunk]:
        """Split the chunk into its first `length` tokens and the remainder."""
        remainder = self._replace(start=self.start + length, ids=self.ids[length:])
        return self._replace(ids=self.ids[:length]), remainder


def solve_bounded_knapsack(
    length_counts: Iterable[tuple[int, int]], capacity: int
) -> dict[int, int]:
    """Return the count of each length that best fills `capacity`, given (length, available) pairs.

    Ties are broken in favor of lengths that appear earlier in the input.
    """
    capacity_mask = (2 << capacity) - 1
    reachable_sums, history = 1, []
    for length, n_available in length_counts:
        if reachable_sums >> capacity:
            break
        history.append((length, reachable_sums))
        for _ in range(min(n_available, capacity // length)):
            reachable_sums |= (reachable_sums << length) & capacity_mask
    total = reachable_sums.bit_length() - 1
    selected = {}
    for length, previous_sums in reversed(history):
        while not previous_sums >> total & 1:
            total -= length
            selected[length] = selected.get(length, 0) + 1
    return dict(reversed(selected.items()))


class ChunkPool:
    """A buffer of chunks not yet assigned to a sequence, indexed by length."""

    def __init__(self, capacity: int, max_slack: int) -> None:
        self.capacity = capacity
        self.max_slack = max_slack
        self.n_tokens = 0
        self._lengths: list[int] = []
        self._waiting: dict[int, list[DocumentChunk]] = {}

    def add(self, chunk: DocumentChunk) -> None:
        """Add a full or partial document, splitting it into chunks of at most `capacity` tokens."""
        while len(chunk.ids):
            head, chunk = chunk.cut(self.capacity)
            length = len(head.ids)
            if length not in self._waiting:
                insort(self._lengths, length)
            self._waiting.setdefault(length, []).append(head)
            self.n_tokens += length

    def sequences(self, min_tokens: int) -> Iterator[list[DocumentChunk]]:
        """Yield packed sequences while the pool holds at least `min_tokens` tokens."""
        while self.n_tokens >= min_tokens:
            chunks = [self._take(self._lengths[-1])]
            remaining = self.capacity - len(chunks[0].ids)
            candidates = reversed(
                self._lengths[: bisect_right(self._lengths, remaining)]
            )
            selected = solve_bounded_knapsack(
                ((length, len(self._waiting[length])) for length in candidates),
                remaining,
            )
            chunks += [
                self._take(length) for length, n in selected.items() for _ in range(n)
            ]
            slack = remaining - sum(length * n for length, n in selected.items())
            if slack > self.max_slack and self._lengths:
                head, remainder = self._take(self._lengths[-1]).cut(slack)
                chunks.append(head)
                self.add(remainder)
            yield chunks

    def _take(self, length: int) -> DocumentChunk:
        chunk = self._waiting[length].pop()
        if not self._waiting[length]:
            del (
                self._waiting[length],
                self._lengths[bisect_right(self._lengths, length) - 1],
            )
        self.n_tokens -= length
        return chunk


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str | Path,
    eos_id: int,
    capacity: int = 2048,
    max_slack: int = 16,
) -> DataFrame:
    """Tokenize (`doc_id`, `text`) rows, append `eos_id` to each, and pack every token exactly once.

    Returns one row per chunk: `doc_id`, `start` (token offset in the document), `length`,
    `doc_tokens`, `sequence_id`, `offset` (in the sequence, contiguous from 0) and `ids` (little-endian
    uint32). Sequence ids are unique but not consecutive, and depend on the input partitioning.
    If whole chunks cannot fill a sequence to within `max_slack` of `capacity`, one is split to fill
    it, so only the last sequence of a task can exceed `max_slack`.

    A null or empty text yields only `eos_id`, and long texts span multiple sequences. Duplicate rows
    and null ids are packed too. Other columns are ignored, and empty input produces empty output.
    """
    if capacity < 1 or max_slack < 0:
        raise ValueError("needs a positive capacity and a slack of 0 or more")
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    tokenizer_broadcast = documents.sparkSession.sparkContext.broadcast(
        {"definition": tokenizer_json}
    )
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    # Sort so that a task retried after executor loss produces identical sequences.
    return texts.sortWithinPartitions("doc_id", "text").mapInArrow(
        _Packer(tokenizer_broadcast, eos_id, capacity, max_slack).pack,
        ", ".join(
            [*(f"{name} long" for name in _CHUNK_METADATA_COLUMNS), "ids binary"]
        ),
    )


def assemble_sequences(
    chunks: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Concatenate and pad the chunks of each sequence, returning (`sequence_id`, `lengths`, `ids`)."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "length", "ids"))
    ).alias("parts")
    concatenated = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded = F.rpad(
        concatenated,
        capacity * _TOKEN_ID_DTYPE.itemsize,
        F.lit(_TOKEN_ID_DTYPE.type(pad_id).tobytes()),
    )
    return (
        chunks.groupBy("sequence_id")
        .agg(sorted_chunks)
        .select(
            "sequence_id", F.col("parts.length").alias("lengths"), padded.alias("ids")
        )
    )


@dataclass(frozen=True)
class _Packer:
    vocabulary: Broadcast
    end_id: int
    capacity: int
    max_slack: int

    def pack(self, batches: Batches) -> Batches:
        pool = ChunkPool(self.capacity, self.max_slack)
        sequence_ids = count(TaskContext.get().partitionId() << 32)
        for block in split_batches_by_bytes(batches, limit=_POOL_BYTES):
            ids, offsets = self._encoder().encode(block["text"])
            ids_with_eos = np.insert(
                ids.astype(_TOKEN_ID_DTYPE, copy=False), offsets[1:], self.end_id
            )
            documents = np.split(ids_with_eos, offsets[1:-1] + np.arange(1, len(block)))
            for doc_id, token_ids in zip(
                block["doc_id"].to_pylist(), documents, strict=True
            ):
                pool.add(DocumentChunk(doc_id, len(token_ids), 0, token_ids))
            yield from _to_record_batches(
                pool.sequences(min_tokens=self.capacity), sequence_ids
            )
        yield from _to_record_batches(pool.sequences(min_tokens=1), sequence_ids)

    def _encoder(self) -> Encoder:
        """Return the encoder, stored on the broadcast value so workers reuse its word cache across tasks."""
        cache = self.vocabulary.value
        if "encoder" not in cache:
            # Spark already runs one task per core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            cache["encoder"] = Encoder(cache["definition"])
        return cache["encoder"]


def _to_record_batches(
    sequences: Iterable[list[DocumentChunk]], sequence_ids: Iterator[int]
) -> Batches:
    rows, token_arrays = [], []
    for chunks, sequence_id in zip(sequences, sequence_ids):
        offset = 0
        for doc_id, doc_tokens, start, token_ids in chunks:
            rows.append(
                (doc_id, start, len(token_ids), doc_tokens, sequence_id, offset)
            )
            token_arrays.append(token_ids)
            offset += len(token_ids)
    if rows:
        metadata_columns = [pa.array(column, pa.int64()) for column in zip(*rows)]
        packed_ids = to_binary(
            np.concatenate(token_arrays),
            lengths_to_offsets(list(map(len, token_arrays))),
        )
        yield pa.record_batch(
            [*metadata_columns, packed_ids], names=[*_CHUNK_METADATA_COLUMNS, "ids"]
        )
