"""Encode batches of texts as token ids using a `tokenizers` vocabulary."""

from __future__ import annotations

import json
import re
import string
from collections.abc import Callable, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from aislewise.llm.arrays import lengths_to_offsets, runs

# Size limit for each of an encoder's caches: one for words and one for letter runs.
MEMORY_BYTES = 32 << 20

# Input bytes per tokenizer call. The tokenizer needs about 100 times its input size in memory.
_ENCODE_BATCH_BYTES = 1 << 16

# Synthetic text with every kind of ASCII whitespace, to detect whitespace-sensitive tokenizers.
_PROBE_TEXT = " It's  one\ttwo,\n\n3 4\r\nnew york\x0b. .\x0cé ́ "

# A *plain* word is a run of these letters, optionally followed by ASCII punctuation.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)

# This pipeline passes a plain word's letters to the model as a single lowercase pre-token.
_LETTER_RUN_PIPELINE = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}

# Number of letter runs joined into one text when calling the model directly.
_RUN_BATCH_SIZE = 256


class Encoder:
    """Encodes texts exactly as the tokenizer does, without special tokens.

    If the tokenizer discards whitespace, a word's ids do not depend on its context. Each distinct
    word is then encoded only once, which is many times faster. Normalization and pre-tokenization
    cost more than the BPE merges, so the letters of plain words bypass them where possible.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = _WordCache(self._new_words)
        self._runs = None
        if _LetterRunEncoder.suits(json.loads(definition), self._tokenizer):
            self._runs = _WordCache(_LetterRunEncoder(self._tokenizer).encode)
        text_ids, word_ids = (
            self._each(pa.array(texts)).values
            for texts in ([_PROBE_TEXT], _PROBE_TEXT.split())
        )
        self.works_by_word = text_ids.equals(word_ids)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text offsets, treating null texts as empty."""
        texts = texts.fill_null("").cast(pa.large_string())
        if not self.works_by_word:
            ids = self._each(texts)
            return ids.values.to_numpy(), ids.offsets.to_numpy()
        words = pc.ascii_split_whitespace(texts)
        dict_encoded = words.values.dictionary_encode()
        ids = self._words.recall(dict_encoded.dictionary).take(dict_encoded.indices)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[words.offsets.to_numpy()]

    def _new_words(self, words: pa.Array) -> pa.LargeListArray:
        if self._runs is None:
            return self._each(words)
        heads = pc.ascii_rtrim(words, string.punctuation)
        tails = pc.utf8_ltrim(words, _LETTERS)
        is_plain = pc.equal(pc.utf8_ltrim(heads, _LETTERS), "")
        heads = pc.utf8_lower(pc.if_else(is_plain, heads, "")).dictionary_encode()
        tails = pc.if_else(is_plain, tails, words).dictionary_encode()
        parts = [self._runs.recall(heads.dictionary), self._each(tails.dictionary)]
        indices = np.column_stack([heads.indices, tails.indices]) + [0, len(parts[0])]
        ids = pa.concat_arrays(parts).take(indices.ravel())
        return pa.LargeListArray.from_arrays(ids.offsets.to_numpy()[::2], ids.values)

    def _each(self, texts: pa.Array) -> pa.LargeListArray:
        batch_ranges = runs(
            np.cumsum(pc.binary_length(texts).to_numpy()) // _ENCODE_BATCH_BYTES
        )
        chunks = [
            self._call(texts[start:end].to_pylist()) for start, end in batch_ranges
        ]
        return pa.concat_arrays(chunks or [self._call([])])

    def _call(self, texts: Sequence[str]) -> pa.LargeListArray:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = [encoding.ids for encoding in encodings]
        values = np.fromiter(chain.from_iterable(ids), np.uint32)
        return pa.LargeListArray.from_arrays(
            lengths_to_offsets(list(map(len, ids))), values
        )


class _WordCache:
    """Caches token ids by word, in append-only chunks so existing entries are never copied."""

    def __init__(self, encode: Callable[[pa.Array], pa.LargeListArray]) -> None:
        self._encode = encode
        self._words = [pa.array([], pa.large_string())]
        self._ids = [pa.array([], pa.large_list(pa.uint32()))]
        self._n_bytes = 0

    def recall(self, words: pa.Array) -> pa.LargeListArray:
        """Return the token ids of `words`, which must be distinct, encoding only cache misses."""
        # Hashing the batch's words and scanning the cache is cheaper than the reverse.
        matches = pc.index_in(pa.chunked_array(self._words), words)
        cached_ids = pa.chunked_array(self._ids).filter(matches.is_valid())
        indices = np.full(len(words), -1)
        indices[matches.drop_null().to_numpy()] = np.arange(len(cached_ids))
        is_new = indices < 0
        new_words = words.filter(is_new)
        indices[is_new] = len(cached_ids) + np.arange(len(new_words))
        new_ids = self._encode(new_words) if len(new_words) else self._ids[0]
        n_bytes = self._n_bytes + new_words.nbytes + new_ids.nbytes
        if len(new_words) and n_bytes <= MEMORY_BYTES:
            self._words.append(new_words)
            self._ids.append(new_ids)
            self._n_bytes = n_bytes
        return pa.concat_arrays([*cached_ids.chunks, new_ids]).take(indices)


class _LetterRunEncoder:
    """Encodes runs of `_LETTERS` with only the tokenizer's model, which marks each run's end."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._spellings = _spellings(tokenizer)
        self._bare = Tokenizer(tokenizer.model)
        self._bare.pre_tokenizer = WhitespaceSplit()
        vocabulary = self._bare.get_vocab()
        suffix = tokenizer.model.end_of_word_suffix
        self._is_last = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self._is_last[
            [idx for token, idx in vocabulary.items() if token.endswith(suffix)]
        ] = True

    @staticmethod
    def suits(settings: dict, tokenizer: Tokenizer) -> bool:
        """Return whether this fast path produces the same ids as the full tokenizer."""
        model = settings["model"]
        added_tokens = settings.get("added_tokens") or []
        return (
            all(
                settings.get(name) == steps
                for name, steps in _LETTER_RUN_PIPELINE.items()
            )
            and model.get("end_of_word_suffix") == "</w>"
            and not any(
                map(
                    model.get, ["dropout", "ignore_merges", "continuing_subword_prefix"]
                )
            )
            # An added token with a letter after punctuation cannot occur inside a plain word.
            and all(
                re.search(r"[<|\[][A-Za-z]", token["content"]) for token in added_tokens
            )
            and all(
                f"{chars[-1]}</w>" in model["vocab"]
                for chars in _spellings(tokenizer).values()
            )
        )

    def encode(self, letter_runs: pa.Array) -> pa.LargeListArray:
        run_list = letter_runs.to_pylist()
        texts = (
            " ".join(run_list[start : start + _RUN_BATCH_SIZE]).translate(
                self._spellings
            )
            for start in range(0, len(run_list), _RUN_BATCH_SIZE)
        )
        ids = (self._bare.encode_batch_fast([text])[0].ids for text in texts)
        values = np.fromiter(chain.from_iterable(ids), np.uint32)
        offsets = np.append(0, np.flatnonzero(self._is_last[values]) + 1)
        is_nonempty = pc.binary_length(letter_runs).to_numpy() > 0
        return pa.LargeListArray.from_arrays(
            offsets[lengths_to_offsets(is_nonempty)], values
        )


def _spellings(tokenizer: Tokenizer) -> dict[int, str]:
    """Map each code point in `_LETTERS` to its normalized, pre-tokenized form."""
    normalize = tokenizer.normalizer.normalize_str
    split = tokenizer.pre_tokenizer.pre_tokenize_str
    return {ord(letter): split(normalize(letter))[0][0] for letter in _LETTERS}
