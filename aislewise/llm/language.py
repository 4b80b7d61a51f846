"""Language identification with string kernels.

The kernel is the cosine-normalized number of byte n-grams (n = 1 to 4) present in both texts
(Popescu and Ionescu, 2013). A one-vs-rest ridge regression is fitted for each language, using a
Nystrom approximation over a set of landmark texts (Williams and Seeger, 2001).

Presence features become less informative as texts get longer, so texts are split into segments and
a document's output is the mean over all its segments.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.functions.matrices import Batches
from aislewise.llm.arrays import split_batches_by_bytes
from aislewise.llm.columns import nested_literal
from aislewise.llm.tables import collect_at_most
from aislewise.sources.scratch import Workspace

UNDETERMINED = "und"

# Bounds the per-language counts collected to the driver and the number of columns in the model.
MAX_LANGUAGES = 2_000

_SEGMENT_BYTES = 2048
_SEGMENT_BATCH_SIZE = 64
_FEATURE_BITS = 14
_TRAINING_TASKS = 16

# Odd multipliers for hashing n-grams of one, two, three and four bytes.
_HASH_MULTIPLIERS = (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F)

_LETTER = r"\p{L}"


@dataclass(frozen=True)
class LanguageModel:
    """A linear classifier whose `weights` have a row per n-gram feature and a column per language.

    The weights are the precomputed product of the landmark features and their regression
    coefficients, so scoring a batch takes one small matrix multiplication and no kernel matrix.
    """

    languages: Sequence[str]
    weights: np.ndarray


def train_language_model(
    labelled: DataFrame,
    max_documents: int = 12_000,
    n_landmarks: int = 512,
    ridge: float = 1e-4,
) -> LanguageModel:
    """Train on a sample of at most `max_documents` (`text`, `lang`) rows, balanced by language.

    Sampling is deterministic by text hash, and duplicates count once. Rows with a null language or
    no letters are ignored; if no rows remain, the returned model has no languages.
    """
    with Workspace("language") as workspace:
        sample = workspace.keep(_sample_by_language(labelled, max_documents))
        languages = sorted(
            row.lang for row in sample.select("lang").distinct().collect()
        )
        if not languages:
            return LanguageModel([], np.zeros((1 << _FEATURE_BITS, 0), np.float32))
        landmark_docs = sample.orderBy("priority", "lang").limit(n_landmarks)
        landmarks = sorted(
            bytes(row.segment)
            for row in landmark_docs.mapInArrow(
                _extract_middle_segments, "segment binary"
            ).collect()
        )
        partial_sums = (
            sample.repartition(
                _TRAINING_TASKS, F.pmod(F.xxhash64("text"), F.lit(_TRAINING_TASKS))
            )
            .sortWithinPartitions("priority", "lang")
            .mapInArrow(
                partial(_accumulate_normal_equations, landmarks, languages),
                "sums binary",
            )
            .collect()
        )
        n_documents = sample.count()
    sums = sum(
        np.frombuffer(row.sums).reshape(len(landmarks), -1) for row in partial_sums
    )
    basis = _extract_features(landmarks).astype(np.float64)
    # Diagonal jitter keeps the system nonsingular when two landmarks have the same n-grams.
    penalty = ridge * n_documents * (basis @ basis.T + 1e-3 * np.eye(len(basis)))
    coefficients = np.linalg.solve(
        sums[:, : len(basis)] + penalty, sums[:, len(basis) :]
    )
    return LanguageModel(languages, (basis.T @ coefficients).astype(np.float32))


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict (`doc_id`, `lang_pred`, `score`) for each (`doc_id`, `text`) row from its text alone.

    `score` is the highest regression output, clipped to [0, 1]. Ties go to the language that sorts
    first. The prediction is `und` with score 0 if the text is null or has no letters, or if the
    model has no languages. Texts are never truncated, duplicate rows and null ids are preserved,
    other columns are ignored, and empty input yields empty output.
    """
    text = F.when(F.col("text").rlike(_LETTER), F.col("text").cast("string"))
    return documents.select(
        F.col("doc_id").cast("long"), text.alias("text")
    ).mapInArrow(
        partial(_predict, model), "doc_id long, lang_pred string, score double"
    )


def _sample_by_language(labelled: DataFrame, max_documents: int) -> DataFrame:
    """Draw a stratified sample sorted by `priority`, an approximate random rank per language."""
    valid_docs = labelled.select(
        F.col("text").cast("string"), F.col("lang").cast("string")
    ).filter(F.col("lang").isNotNull() & F.col("text").rlike(_LETTER))
    distinct_counts = valid_docs.groupBy("lang").agg(F.approx_count_distinct("text"))
    sizes = dict(collect_at_most(distinct_counts, MAX_LANGUAGES, "languages"))
    uniform = F.shiftrightunsigned(F.xxhash64("text"), 11) / 2.0**53
    return (
        valid_docs.withColumn(
            "priority",
            uniform * nested_literal(sizes, "map<string, long>")[F.col("lang")],
        )
        .filter(F.col("priority") <= max_documents / max(len(sizes), 1))
        .distinct()
        .orderBy("priority", "lang")
        .limit(max_documents)
    )


def _split_into_segments(texts: pa.Array) -> Iterator[list[bytes]]:
    """Lowercase each text and split it into evenly sized segments. Null texts have no segments."""
    for text in pc.utf8_lower(texts.fill_null("")).cast(pa.large_binary()).to_pylist():
        n = -(-len(text) // _SEGMENT_BYTES)
        yield [text[i * len(text) // n : (i + 1) * len(text) // n] for i in range(n)]


def _extract_features(segments: Sequence[bytes]) -> np.ndarray:
    """Return an L2-normalized presence vector of hashed n-grams for each segment.

    The dot product of two rows is their kernel value.
    """
    padding = b" " * (len(_HASH_MULTIPLIERS) - 1)
    joined = padding.join([b"", *segments, b""])
    windows = np.ndarray(len(joined) - len(padding), "<u4", joined, strides=(1,)).copy()
    row_starts = np.arange(len(segments)) << _FEATURE_BITS
    row_offsets = np.repeat(
        row_starts, [len(padding) + len(segment) for segment in segments]
    )
    present = np.zeros((len(segments), 1 << _FEATURE_BITS), bool)
    for n_bytes, multiplier in enumerate(_HASH_MULTIPLIERS, start=1):
        ngrams = windows & np.uint32((1 << 8 * n_bytes) - 1)
        present.ravel()[
            row_offsets + (ngrams * np.uint32(multiplier) >> 32 - _FEATURE_BITS)
        ] = True
    n_present = np.bitwise_count(present.view(np.uint64)).sum(axis=1, keepdims=True)
    return present * (n_present**-0.5).astype(np.float32)


def _iter_feature_batches(
    texts: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (source row indices, segment weights, features) for each batch of segments."""
    weighted_segments = (
        (row_index, 1 / len(segments), segment)
        for row_index, segments in enumerate(_split_into_segments(texts))
        for segment in segments
    )
    for batch in batched(weighted_segments, _SEGMENT_BATCH_SIZE):
        row_indices, segment_weights, segments = zip(*batch)
        yield np.array(row_indices), np.array(segment_weights)[
            :, None
        ], _extract_features(segments)


def _extract_middle_segments(batches: Batches) -> Batches:
    for batch in split_batches_by_bytes(batches):
        middle_segments = [
            segments[len(segments) // 2]
            for segments in _split_into_segments(batch["text"])
        ]
        yield pa.record_batch({"segment": pa.array(middle_segments, pa.binary())})


def _accumulate_normal_equations(
    landmarks: list[bytes], languages: list[str], batches: Batches
) -> Batches:
    """Compute a partition's partial sum of [K'K | K'Y], where K is the landmark kernel matrix."""
    basis = None
    sums = np.zeros((len(landmarks), len(landmarks) + len(languages)))
    for batch in split_batches_by_bytes(batches):
        basis = _extract_features(landmarks) if basis is None else basis
        targets = np.eye(len(languages))[
            pc.index_in(batch["lang"], pa.array(languages))
        ]
        for row_indices, segment_weights, features in _iter_feature_batches(
            batch["text"]
        ):
            kernels = (features @ basis.T).astype(np.float64)
            sums += (kernels * segment_weights).T @ np.hstack(
                [kernels, targets[row_indices]]
            )
    if basis is not None:
        yield pa.record_batch({"sums": [sums.tobytes()]})


def _predict(model: LanguageModel, batches: Batches) -> Batches:
    labels = pa.array([*model.languages, UNDETERMINED], pa.string())
    for batch in split_batches_by_bytes(batches):
        outputs = np.zeros((len(batch), len(labels)))
        outputs[:, -1] = np.where(batch["text"].is_null(), np.inf, -np.inf)
        for row_indices, segment_weights, features in _iter_feature_batches(
            batch["text"]
        ):
            np.add.at(
                outputs[:, :-1],
                row_indices,
                segment_weights * (features @ model.weights),
            )
        scores = outputs[:, :-1].max(axis=1, initial=0).clip(max=1).round(4)
        predictions = labels.take(outputs.argmax(axis=1))
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "lang_pred": predictions, "score": scores}
        )
