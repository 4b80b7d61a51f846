"""End-to-end tests for the corpus pipeline, where each stage reads the previous stage's output."""

import random
from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpora import (
    make_df,
    make_edge_case_rows,
    random_text,
    with_conflicting_columns,
    words,
)
from tests.support import read_table


def test_each_stage_applies_its_transformation(spark, tmp_path):
    rng = random.Random(6)
    passage = random_text(rng, 60)
    original = random_text(rng, 300)
    rows = [(i, random_text(rng, 80), "en", f"source{i % 3}") for i in range(40)]
    rows += [
        (
            50,
            " ".join(f"{word}###$$$%%%" for word in words(random_text(rng, 200))),
            "en",
            "source0",
        ),
        (51, f"{passage}\nfirst", "en", "source0"),
        (52, f"{passage}\nsecond", "en", "source1"),
        (53, rows[0][1], "en", "source1"),
        (54, original, "en", "source2"),
        (55, f"{original} more", "en", "source2"),
    ]
    docs = make_df(spark, rows + make_edge_case_rows()).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    docs, results = with_conflicting_columns(docs), []
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        results.append(docs.collect())

    filtered, passage_deduped, near_deduped, mixed, chunks = results
    ids = [
        {row.doc_id for row in result}
        for result in (filtered, passage_deduped, near_deduped)
    ]
    assert {row[0] for row in rows} - ids[0] == {50}
    assert (ids[0] - ids[1], ids[1] - ids[2]) == ({53}, {55})
    assert [row.text for row in passage_deduped if row.doc_id == 52] == ["second"]
    assert all(row.n_chars == len(row.text) for row in passage_deduped + mixed)
    n_words = [
        sum(len(words(row.text)) for row in result) for result in (near_deduped, mixed)
    ]
    assert abs(n_words[1] - 1.5 * n_words[0]) <= 3
    packed_doc_counts = Counter(chunk.doc_id for chunk in chunks if chunk.start == 0)
    assert packed_doc_counts == Counter(row.doc_id for row in mixed)


def test_sample_documents_are_packed_with_high_utilization(spark, small_dir):
    chunks_df = corpus_pipeline.run(spark, small_dir)
    sequence_lengths = [
        row[1] for row in chunks_df.groupBy("sequence_id").sum("length").collect()
    ]
    assert max(sequence_lengths) <= 2048 and sum(sequence_lengths) > 0.95 * 2048 * len(
        sequence_lengths
    )
    n_packed = chunks_df.select("doc_id").distinct().count()
    assert n_packed > 0.5 * len(read_table(small_dir, "documents"))


def test_empty_corpus_returns_no_chunks(spark, tmp_path):
    make_df(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
