"""Tests that sequence packing places every token ID exactly once with little padding."""

import os
import random
import string
import zlib
from collections import Counter, defaultdict
from itertools import product
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from aislewise.llm import token_ids
from aislewise.llm.jobs import VOCABULARY_FILE, packing_layout
from aislewise.llm.packing import (
    DocumentChunk,
    ChunkPool,
    assemble_sequences,
    solve_bounded_knapsack,
    pack_documents,
)
from aislewise.llm.token_ids import Encoder
from tests.llm.corpora import make_df, make_edge_case_rows, with_conflicting_columns
from tests.support import read_table

# Synthetic text fragments that exercise tokenizer edge cases.
TEXT_FRAGMENTS = [
    *" \t\n\r\x0b\x0c\x1c\x85  ́'sΣİé7.,😀\x00",
    "<|endoftext|>",
    "word",
    "  ",
]


def vocabulary(name=VOCABULARY_FILE):
    return Path(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(str(vocabulary()))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(1, 30), st.integers(1, 3), max_size=5),
    st.integers(0, 60),
)
def test_bounded_knapsack_matches_brute_force(length_counts, capacity):
    choices = product(*(range(available + 1) for available in length_counts.values()))
    totals = (
        sum(length * n for length, n in zip(length_counts, counts))
        for counts in choices
    )
    chosen = solve_bounded_knapsack(length_counts.items(), capacity)
    assert sum(length * n for length, n in chosen.items()) == max(
        t for t in totals if t <= capacity
    )
    assert all(n <= length_counts[length] for length, n in chosen.items())


def packed_lengths(lengths, capacity, max_slack):
    pool = ChunkPool(capacity, max_slack)
    for length in lengths:
        pool.add(DocumentChunk(None, length, 0, np.zeros(length)))
    return [
        [len(chunk.ids) for chunk in chunks] for chunks in pool.sequences(min_tokens=1)
    ]


def test_subset_sum_packing_outperforms_greedy_packing():
    assert packed_lengths([5, 4, 3, 3, 3, 2, 2, 2], 12, 12) == [
        [5, 4, 3],
        [3, 3, 2, 2, 2],
    ]
    assert packed_lengths([4, 4, 3, 3, 3, 3], 10, 10) == [[4, 3, 3], [4, 3, 3]]


def test_chunks_are_split_only_to_stay_within_max_slack():
    assert packed_lengths([6, 6, 6], 10, max_slack=4) == [[6], [6], [6]]
    assert packed_lengths([6, 6, 6], 10, max_slack=1) == [[6, 4], [6, 2]]


@pytest.mark.parametrize("name", [VOCABULARY_FILE, "byte_bpe_50k.json"])
@pytest.mark.parametrize("memory", [3000, token_ids.MEMORY_BYTES])
def test_encoder_matches_reference_tokenizer(name, memory, monkeypatch):
    monkeypatch.setattr(token_ids, "MEMORY_BYTES", memory)
    tokenizer_json = vocabulary(name).read_text()
    encoder = Encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    rng = random.Random(0)
    assert encoder.works_by_word == (name == VOCABULARY_FILE)
    for _ in range(30):
        texts = [
            None,
            *(
                "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(20)))
                for _ in range(20)
            ),
        ]
        ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert [tokens.tolist() for tokens in np.split(ids, offsets[1:-1])] == expected


def test_plain_words_skip_preprocessing_and_match_reference_ids(ids_of, monkeypatch):
    # Synthetic words covering all letters through Latin Extended, with and without punctuation.
    rng = random.Random(1)
    encoder = Encoder(vocabulary().read_text())
    suffixes = ["", "", *string.punctuation, "...", "'s", "<|endoftext|>"]
    for code_point_limit in (0x7F, 0x100, 0x250):
        letters = [
            letter for letter in map(chr, range(code_point_limit)) if letter.isalpha()
        ]
        stems = ["".join(rng.choices(letters, k=rng.randrange(9))) for _ in range(3000)]
        words = [stem + rng.choice(suffixes) for stem in [*letters, *stems]]
        ids, offsets = encoder.encode(pa.array(words))
        assert [[*tokens, 1] for tokens in np.split(ids, offsets[1:-1])] == list(
            map(ids_of, words)
        )

    monkeypatch.setattr(encoder, "_call", slow_path_spy := Mock(wraps=encoder._call))
    encoder.encode(pa.array(["Größere Ñandúes, größere ñandúes. R2D2"]))
    preprocessed = {
        word for call in slow_path_spy.call_args_list for word in call.args[0]
    }
    assert preprocessed == {"", ",", ".", "R2D2"}


def test_layout_covers_all_documents_with_high_utilization(spark, small_dir, ids_of):
    chunks = packing_layout(spark, small_dir).collect()
    documents = read_table(small_dir, "documents").to_pylist()
    ids = {row["doc_id"]: ids_of(row["text"]) for row in documents}
    doc_lengths = Counter()
    sequence_lengths = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        tokens = ids[chunk.doc_id][chunk.start : chunk.start + chunk.length]
        assert (chunk.start, chunk.doc_tokens) == (
            doc_lengths[chunk.doc_id],
            len(ids[chunk.doc_id]),
        )
        assert chunk.ids_crc32 == zlib.crc32(np.array(tokens, "<u4"))
        doc_lengths[chunk.doc_id] += chunk.length
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert doc_lengths == {doc_id: len(tokens) for doc_id, tokens in ids.items()}
    assert max(
        sequence_lengths.values()
    ) <= 2048 and sequence_lengths.total() > 0.98 * 2048 * len(sequence_lengths)


def test_edge_case_rows_round_trip_through_packing(spark, ids_of):
    chunks_df = pack_documents(
        with_conflicting_columns(make_df(spark, make_edge_case_rows())),
        vocabulary(),
        1,
        capacity=64,
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(chunks_df, capacity=64, pad_id=49407).collect()
    }
    actual = defaultdict(Counter)
    expected = defaultdict(Counter)
    for chunk in chunks_df.collect():
        tokens = sequences[chunk.sequence_id][
            chunk.offset : chunk.offset + chunk.length
        ]
        actual[chunk.doc_id].update(enumerate(tokens.tolist(), start=chunk.start))
    for doc_id, text, *_ in make_edge_case_rows():
        expected[doc_id].update(enumerate(ids_of(text)))
    assert actual == expected
    assert {len(ids) for ids in sequences.values()} == {64}
    n_non_padding = sum((ids != 49407).sum() for ids in sequences.values())
    assert n_non_padding == sum(counts.total() for counts in expected.values())


def test_empty_input_returns_no_rows(spark):
    assert pack_documents(make_df(spark, []), vocabulary(), 1).count() == 0
