"""Distributed training and scoring for a corpus-wide n-gram language model.

The model is unpruned, so it is stored as a table of bounded-size tries and is never broadcast.
Texts are processed in blocks: each block deduplicates its n-grams and routes them to the shards
that own them. During training, each shard builds a trie from the n-grams it receives. During
scoring, each shard looks them up, and the results are regrouped by block id. Lookups are co-located
with the tries, so only lookup requests and results are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from aislewise.functions.matrices import Batches
from aislewise.llm.arrays import (
    lengths_to_offsets,
    from_binary,
    runs,
    split_batches_by_bytes,
    to_binary,
)
from aislewise.llm.columns import index_range
from aislewise.llm.ngram_blocks import (
    NgramBlock,
    ShardLayout,
    score_texts,
    tokenize_texts,
)
from aislewise.llm.ngram_trie import (
    NgramTrie,
    SplitWords,
    build_serialized_trie,
    find,
    quantize,
)
from aislewise.sources.scratch import Workspace
from aislewise.sources.tables import StoredTable

# A word is split across shards once its count exceeds this fraction of the shard size.
_SPLIT_THRESHOLD_RATIO = 1 / 8

# Split words are sent to every task, so their number is capped (50 MB). Above roughly 250 billion
# tokens, the cap makes the largest shards grow, but no n-grams are dropped.
MAX_SPLIT_WORDS = 2_000_000

# Approximate size of a lookup batch, in bytes of first-word hashes.
_LOOKUP_BYTES = 4 << 20

# Metadata needed to score a block. It is shuffled with the requests under a negative shard id.
_BLOCK_METADATA_FIELDS = {
    "doc_ids": pa.list_(pa.int64()),
    "n_tokens": pa.binary(),
    "of_token": pa.binary(),
}
_BLOCK_POSITION_FIELDS = {"block": pa.int64(), "first": pa.int64()}
_LOOKUP_RESULT_SCHEMA = pa.schema(
    _BLOCK_POSITION_FIELDS
    | {"counts": pa.binary(), "codes": pa.binary()}
    | _BLOCK_METADATA_FIELDS
)
_TRIE_KEY = ("shard", "replica")
_TRIE_SCHEMA = "shard long, image binary, split array<long>, fan_outs array<long>"
_SCORE_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, unigram_score double, score double"
)


@dataclass(frozen=True)
class NgramModel:
    """Serialized tries as (`shard`, `image`) rows, plus model-wide metadata.

    `n_tokens` and `n_words` are the total and distinct training token counts. `split_backoffs` holds
    the quantized back-off weights of the split words, which cannot be computed from a single shard.
    """

    tries: DataFrame
    layout: ShardLayout
    split_backoffs: np.ndarray
    n_tokens: int
    n_words: int

    def save(self, path: str) -> None:
        """Save the model to `path`, overwriting any existing model."""
        StoredTable(self.tries.sparkSession, path).replace(
            self.tries,
            shape=[self.layout.order, self.layout.n_shards],
            split=[column.tolist() for column in vars(self.layout.split).values()],
            split_backoffs=self.split_backoffs.tolist(),
            totals=[self.n_tokens, self.n_words],
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> NgramModel:
        """Load a model written by `save`."""
        table = StoredTable(spark, path)
        tries, metadata = table.read(), table.notes
        hashes, *split_stats = metadata["split"]
        split_words = SplitWords(
            np.array(hashes, np.uint64), *np.array(split_stats, np.int64)
        )
        backoffs = np.array(metadata["split_backoffs"], np.uint8)
        return cls(
            tries,
            ShardLayout(*metadata["shape"], split_words),
            backoffs,
            *metadata["totals"],
        )


def train_ngram_model(
    documents: DataFrame,
    discounts: Sequence[float] = (0.75, 0.9),
    shard_tokens: int = 1_000_000,
) -> NgramModel:
    """Train a model on the `text` column. `discounts` has one value per order, starting at bigrams.

    Texts are split on ASCII whitespace, with A-Z lowercased and one end token appended. A null or
    empty text yields only the end token, and duplicate rows are all counted. A model trained on empty
    input gives every text probability 1. `shard_tokens` controls task size and does not affect scores.
    """
    if not discounts or not all(0 < discount < 1 for discount in discounts):
        raise ValueError("needs one or more discounts between 0 and 1")
    texts = documents.select(F.col("text").cast("string"))
    with Workspace("ngrams") as workspace:
        partial_counts = texts.mapInArrow(_count_words, "word long, count long")
        word_counts = workspace.keep(
            partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
        )
        n_words, n_tokens = word_counts.agg(
            F.count("*"), F.coalesce(F.sum("count"), F.lit(0))
        ).first()
        split_threshold = max(
            int(shard_tokens * _SPLIT_THRESHOLD_RATIO), n_tokens // MAX_SPLIT_WORDS + 1
        )
        split_words = _find_split_words(word_counts, split_threshold)
        layout = ShardLayout(
            len(discounts) + 1, n_tokens // shard_tokens + 1, split_words
        )
        workspace.drop(word_counts)

        def build_shard(cells: pa.Table) -> pa.Table:
            return _build_trie(layout, discounts, cells)

        binary_fields = ", ".join(
            f"{name} binary" for name in [*layout.word_columns, "counts"]
        )
        tries = workspace.result(
            texts.mapInArrow(
                partial(_count_ngrams, layout),
                f"shard long, first long, {binary_fields}",
            )
            .repartition(layout.n_shards, "shard")
            .groupBy("shard")
            .applyInArrow(build_shard, _TRIE_SCHEMA)
        )
    backoffs = quantize(discounts[0] * _sum_split_fan_outs(tries) / split_words.counts)
    return NgramModel(
        tries.select("shard", "image"), layout, backoffs, n_tokens, n_words
    )


def score_documents(
    documents: DataFrame, model: NgramModel, n_waves: int = 4, n_replicas: int = 1
) -> DataFrame:
    """Return (`doc_id`, `n_tokens`, `n_known`, `unigram_score`, `score`) per (`doc_id`, `text`) row.

    `score` is the text's log10 probability under the model, and `unigram_score` is the same under the
    underlying add-one smoothed unigram model. `n_known` counts the tokens seen in training.

    Rows are scored in `n_waves` sequential waves, which limits shuffle space to that of one wave.
    `n_replicas` spreads each shard's lookups over that many tasks, for corpora much larger than the
    training corpus. Neither affects scores. The waves share a bucketed copy of the tries, so the
    session needs permission to create and drop a table.

    A null or empty text is scored as one end token, and long texts are not truncated. Duplicate rows
    and null ids are preserved, other columns are ignored, and empty input produces empty output.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    wave_id = F.pmod(F.xxhash64("doc_id"), F.lit(n_waves))
    scorer = _Scorer(
        model.layout, model.split_backoffs, model.n_tokens + model.n_words + 1
    )
    n_tasks = _get_lookup_task_count(
        documents.sparkSession, model.layout.n_shards * n_replicas
    )
    replicas = model.tries.withColumn(
        "replica", F.explode(index_range(F.lit(n_replicas)))
    )
    with Workspace("scores") as workspace:
        tries = workspace.keep_bucketed(replicas, n_tasks, _TRIE_KEY)
        wave_scores = [
            workspace.result(
                scorer.score(texts.where(wave_id == wave), tries, n_replicas, n_tasks)
            )
            for wave in range(n_waves)
        ]
    return reduce(DataFrame.union, wave_scores)


def _get_lookup_task_count(spark: SparkSession, n_tries: int) -> int:
    """Return the larger of the trie and shuffle partition counts, capped at Spark's bucket limit."""
    target_tasks = max(n_tries, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return min(
        target_tasks, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )


def _count_words(batches: Batches) -> Batches:
    for block in split_batches_by_bytes(batches):
        words, counts = np.unique(tokenize_texts(block["text"])[0], return_counts=True)
        yield pa.record_batch({"word": words.view(np.int64), "count": counts})


def _find_split_words(word_counts: DataFrame, split_threshold: int) -> SplitWords:
    frequent_words = (
        word_counts.where(F.col("count") > split_threshold).toArrow().sort_by("word")
    )
    counts = frequent_words["count"].to_numpy()
    return SplitWords(
        frequent_words["word"].to_numpy().view(np.uint64),
        counts,
        counts // split_threshold + 1,
    )


def _count_ngrams(layout: ShardLayout, batches: Batches) -> Batches:
    for block in split_batches_by_bytes(batches):
        ngrams = NgramBlock(block["text"], layout)
        yield pa.record_batch(ngrams.cells(counts=ngrams.counts))


def _decode_ngrams(
    layout: ShardLayout, cells: pa.Table | pa.RecordBatch
) -> list[np.ndarray]:
    first, *rest = (cells[name] for name in layout.word_columns)
    return [
        from_binary(first, np.uint64),
        *(from_binary(column, np.uint32) for column in rest),
    ]


def _build_trie(
    layout: ShardLayout, discounts: Sequence[float], cells: pa.Table
) -> pa.Table:
    counts = from_binary(cells["counts"], np.int32)
    image = build_serialized_trie(
        _decode_ngrams(layout, cells), counts, discounts, layout.split
    )
    fan_outs = NgramTrie(image).fan_outs(layout.split.hashes)
    split_indices = np.flatnonzero(fan_outs)
    split_columns = {"split": [split_indices], "fan_outs": [fan_outs[split_indices]]}
    return pa.table({"shard": cells["shard"][:1], "image": [image], **split_columns})


def _sum_split_fan_outs(tries: DataFrame) -> np.ndarray:
    """Count the distinct successors of each split word across all shards."""
    shard_fan_outs = tries.select(F.inline(F.arrays_zip("split", "fan_outs")))
    totals = shard_fan_outs.groupBy("split").agg(F.sum("fan_outs").alias("fan_out"))
    return totals.toArrow().sort_by("split")["fan_out"].to_numpy()


@dataclass(frozen=True)
class _Scorer:
    layout: ShardLayout
    split_backoffs: np.ndarray
    unigram_total: int

    def score(
        self, texts: DataFrame, tries: DataFrame, n_replicas: int, n_tasks: int
    ) -> DataFrame:
        def score_block(rows: pa.Table) -> pa.Table:
            return self._sum_up(rows)

        # Sort so that a task retried after executor loss produces identical blocks.
        requests = (
            texts.sortWithinPartitions("doc_id", "text")
            .mapInArrow(self._ask, from_arrow_schema(self._questions()))
            .withColumn("replica", F.pmod(F.hash("block"), F.lit(n_replicas)))
            .repartition(n_tasks, *_TRIE_KEY)
        )
        # Both sides are co-partitioned and the union preserves that, so Spark skips the second
        # repartition. It is kept so that correctness does not depend on this optimization.
        return (
            requests.unionByName(tries, allowMissingColumns=True)
            .repartition(n_tasks, *_TRIE_KEY)
            .sortWithinPartitions("shard", F.col("image").isNull())
            .mapInArrow(self._answer, from_arrow_schema(_LOOKUP_RESULT_SCHEMA))
            .groupBy("block")
            .applyInArrow(score_block, _SCORE_SCHEMA)
        )

    def _questions(self) -> pa.Schema:
        word_fields = dict.fromkeys(self.layout.word_columns, pa.binary())
        return pa.schema(
            {"shard": pa.int64()}
            | _BLOCK_POSITION_FIELDS
            | word_fields
            | _BLOCK_METADATA_FIELDS
        )

    def _ask(self, batches: Batches) -> Batches:
        block_ids = count(TaskContext.get().partitionId() << 32)
        for block, block_id in zip(split_batches_by_bytes(batches), block_ids):
            ngrams = NgramBlock(block["text"], self.layout)
            cells = ngrams.cells()
            yield _build_record_batch(
                self._questions(), block=[block_id] * len(cells["shard"]), **cells
            )
            yield _build_record_batch(
                self._questions(),
                block=[block_id],
                shard=[-1 - block_id],
                doc_ids=[block["doc_id"].to_pylist()],
                n_tokens=[ngrams.n_tokens.astype(np.int64).tobytes()],
                of_token=[ngrams.of_tokens().tobytes()],
            )

    def _answer(self, batches: Batches) -> Batches:
        """Process lookup requests sorted by shard, trie row first. Empty shards have no trie row."""
        trie_cache: dict[int, NgramTrie] = {}
        for batch in batches:
            shards = batch["shard"].to_numpy()
            for start, end in runs(shards):
                shard, rows = shards[start], batch.slice(start, end - start)
                if shard < 0:
                    yield _build_record_batch(
                        _LOOKUP_RESULT_SCHEMA,
                        **{
                            name: rows[name]
                            for name in ("block", *_BLOCK_METADATA_FIELDS)
                        },
                    )
                    continue
                if rows["image"][0].is_valid:
                    trie_cache = {shard: NgramTrie.mapped(rows["image"][0].as_buffer())}
                    rows = rows.slice(len(rows) - rows["image"].null_count)
                for cells in split_batches_by_bytes([rows], "word_0", _LOOKUP_BYTES):
                    yield self._look_up(trie_cache.get(shard), cells)

    def _look_up(self, trie: NgramTrie | None, cells: pa.RecordBatch) -> pa.RecordBatch:
        ngrams = _decode_ngrams(self.layout, cells)
        counts, codes = trie.look_up(ngrams) if trie else NgramTrie.unseen(ngrams)
        split_indices = find(ngrams[0], self.layout.split.hashes)
        split_rows = np.flatnonzero(split_indices >= 0)
        counts[split_rows] = self.layout.split.counts[split_indices[split_rows]]
        codes[split_rows, 0, 0] = self.split_backoffs[split_indices[split_rows]]
        offsets = lengths_to_offsets(pc.binary_length(cells["word_0"]).to_numpy() // 8)
        return _build_record_batch(
            _LOOKUP_RESULT_SCHEMA,
            block=cells["block"],
            first=cells["first"],
            counts=to_binary(counts, offsets),
            codes=to_binary(codes, offsets),
        )

    def _sum_up(self, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("first")
        results, metadata = rows[:-1], rows[-1:]
        token_to_ngram = from_binary(metadata["of_token"], np.int32)
        codes = from_binary(results["codes"], np.uint8).reshape(
            -1, self.layout.order - 1, 2
        )
        scores = score_texts(
            from_binary(metadata["n_tokens"], np.int64),
            from_binary(results["counts"], np.int64)[token_to_ngram],
            codes.take(token_to_ngram, axis=0),
            self.unigram_total,
        )
        return pa.table({"doc_id": metadata["doc_ids"][0].values, **scores})


def _build_record_batch(schema: pa.Schema, **data: Sequence) -> pa.RecordBatch:
    """Build a record batch with `schema`, filling missing columns with nulls."""
    n_rows = len(data["block"])
    columns = [data.get(field.name, pa.nulls(n_rows, field.type)) for field in schema]
    return pa.record_batch(columns, schema=schema)
