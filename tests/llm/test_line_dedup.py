"""Tests that winnowing-based line deduplication matches a brute-force scan of all line spans."""

import random
from collections import Counter

import pytest

from aislewise.llm.jobs import deduplicated_texts
from aislewise.llm.jobs_sql import DEDUPLICATED_TEXTS
from aislewise.llm.line_dedup import delete_repeated_lines, drop_repeated_lines
from tests.llm.corpora import (
    assert_native_plan,
    run_corpus_sql,
    make_df,
    make_edge_case_rows,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_table, sort_rows, collect_sorted


def find_boilerplate_lines(rows):
    texts = {tuple(filter(words, text.split("\n"))) for _, text in rows} - {()}
    counts = Counter(line for text in texts for line in set(text))
    short_line_threshold = max(100, len(texts) / 100)
    return {
        line
        for line, n in counts.items()
        if n >= (5 if len(words(line)) > 2 else short_line_threshold)
    }


def brute_force(rows, min_lines, min_chars):
    seen_spans = set()
    seen_texts = set()
    boilerplate = find_boilerplate_lines(rows)
    results = []
    for doc_id, text in sorted(rows):
        lines = text.split("\n")
        line_numbers, removed = [
            i for i, line in enumerate(lines) if words(line)
        ], set()
        for start in range(len(line_numbers)):
            for end in range(start + 1, len(line_numbers) + 1):
                span = tuple(lines[i] for i in line_numbers[start:end])
                if span in seen_spans and (
                    len(span) >= min_lines or len("".join(span)) >= min_chars
                ):
                    removed.update(line_numbers[start:end])
                if span in seen_spans and len(span) == 1 and span[0] in boilerplate:
                    removed.add(line_numbers[start])
                seen_spans.add(span)
        if (nonblank_lines := tuple(lines[i] for i in line_numbers)) in seen_texts:
            removed.update(line_numbers)
        seen_texts.add(nonblank_lines)
        deduped_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )
        results.append((doc_id, deduped_text, sorted(removed)))
    return sort_rows(results)


@pytest.mark.parametrize(
    ("min_lines", "min_chars"), [(1, 200), (3, 200), (3, 12), (5, 16)]
)
def test_deletions_match_brute_force(spark, min_lines, min_chars):
    rng = random.Random(min_lines)
    lines = ["", " \r", "a", "b", "c", "d", "é", "six ch", "also 6", "twelve chars"]
    rows = [(i, "\n".join(rng.choices(lines, k=rng.randrange(14)))) for i in range(200)]
    result_df = delete_repeated_lines(make_df(spark, rows[::-1]), min_lines, min_chars)
    expected = brute_force(rows, min_lines, min_chars)
    assert (
        collect_sorted(result_df.select("doc_id", "text", "removed_lines")) == expected
    )
    assert_native_plan(result_df)


def test_edge_case_rows_without_repeated_lines_are_unchanged(spark):
    documents_df = with_conflicting_columns(make_df(spark, make_edge_case_rows()))
    deduped_df = drop_repeated_lines(documents_df)
    assert deduped_df.columns == documents_df.columns and collect_sorted(
        deduped_df
    ) == collect_sorted(documents_df)


def test_keeps_first_occurrence_and_drops_emptied_documents(spark):
    span = "one\ntwo\nthree"
    rows = [
        (None, f"{span}\nmine"),
        (7, span),
        (4, span),
        (4, span),
        (9, "one\n\ntwo\nthree\nend"),
    ]
    deduped_df = drop_repeated_lines(make_df(spark, rows)).select("doc_id", "text")
    assert collect_sorted(deduped_df) == [
        (None, "mine"),
        (4, span),
        (4, span),
        (9, "\nend"),
    ]


def get_removed_lines(spark, rows):
    results = delete_repeated_lines(make_df(spark, rows[::-1])).collect()
    return {row.doc_id: row.removed_lines for row in results if row.removed_lines}


def test_keeps_only_first_occurrence_of_boilerplate_line(spark):
    rows = [(0, "Tell a friend\nstory 0\nTell a friend\nOh yes")]
    rows += [(i, f"story {i}\nTell a friend\nOh yes") for i in range(1, 5)]
    assert get_removed_lines(spark, rows) == {0: [2], 1: [1], 2: [1], 3: [1], 4: [1]}


def test_duplicate_short_texts_are_removed_and_counted_once(spark):
    rows = [(i, "see you soon\nbye") for i in range(6)]
    rows += [(6, "see you soon\n\nbye"), (7, "see you soon"), (8, "bye"), (9, "bye")]
    rows += [(10, " "), (11, " ")]
    assert get_removed_lines(spark, rows) == {i: [0, 1] for i in range(1, 6)} | {
        6: [0, 2],
        9: [0],
    }


def test_removing_one_or_two_word_lines_requires_min_document_frequency(spark):
    endings = ["Read more"] * 110 + ["Yes."] * 109 + [""] * 10_781
    rows = [(i, f"story {i}\n{ending}") for i, ending in enumerate(endings)]
    assert get_removed_lines(spark, rows) == {i: [1] for i in range(1, 110)}


def test_empty_input_returns_no_rows(spark):
    assert delete_repeated_lines(make_df(spark, [])).collect() == []


def test_job_matches_reference_sql(spark, medium_dir):
    expected = run_corpus_sql(medium_dir, DEDUPLICATED_TEXTS)
    assert_same_table(deduplicated_texts(spark, medium_dir).toArrow(), expected)
