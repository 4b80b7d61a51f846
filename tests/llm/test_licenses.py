"""Tests for license scanning: exact matching of key phrases and fuzzy matching of notices."""

import random
import re

import pytest

from aislewise.llm.jobs import license_report
from aislewise.llm.license_templates import LicenseTemplate
from aislewise.llm.licenses import scan_licenses
from tests.llm.corpora import (
    assert_native_plan,
    make_df,
    ascii_lower,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import sort_rows, read_table

PHRASES = {
    "cc-by": "cc by",
    "gpl": "general public license",
    "reserved": "all rights reserved",
}

# A synthetic license notice with 20 distinct words.
NOTICE = [f"term{i}" for i in range(20)]


def expected_base_result(doc_id, text):
    tokens = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
    matches = [
        (start, label)
        for start in range(len(tokens))
        for label, phrase in PHRASES.items()
        if tokens[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    first = min(starts, default=None)
    last = max(starts, default=None)
    return doc_id, len(tokens), len(matches), first, last, labels


def test_counts_every_key_phrase_occurrence(spark, small_dir, tmp_path):
    rng = random.Random(2)
    fragments = (
        "CC by cc-BY all Rights reserved. general_public license licenseé nc \n".split(
            " "
        )
    )
    rows = [
        (1000 + i, " ".join(rng.choices(fragments, k=rng.randrange(60))))
        for i in range(200)
    ]
    rows += [
        (2000, "cc by"),
        (2001, "cc"),
        (2002, "cc by " * 5000),
        (2003, "ALL RIGHTS\nRESERVED"),
    ]
    rows += [
        (row["doc_id"], row["text"])
        for row in read_table(small_dir, "documents").to_pylist()
    ]
    rows += [row[:2] for row in make_edge_case_rows()]
    with_conflicting_columns(make_df(spark, rows)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    report_df = license_report(spark, tmp_path)
    results = report_df.collect()
    assert sort_rows(row[:6] for row in results) == sort_rows(
        expected_base_result(*row) for row in set(rows)
    )
    for row in results:
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert (row.score > 0) == bool(row.labels) and row.score <= 1
    assert {"mit", "apache-2.0", "cc-by,cc-by-nc"} <= {row.labels for row in results}
    assert_native_plan(report_df)


def test_merges_adjacent_diagonals_and_verifies_spans(spark):
    cases = [
        (["x"] * 3 + NOTICE, [(3, 22, 1.0)]),
        (NOTICE[:10] + ["x", "y"] + NOTICE[10:], [(0, 21, 20 / 22)]),
        (NOTICE[:8] + NOTICE[10:], [(0, 17, 0.9)]),
        (NOTICE[:5] + ["x"] + NOTICE[6:], [(0, 19, 0.95)]),
        (NOTICE + NOTICE, [(0, 19, 1.0), (20, 39, 1.0)]),
        (NOTICE[:14], [(0, 13, 0.7)]),
        (NOTICE[:13], []),
        (NOTICE[10:] + NOTICE[:10], []),
        (NOTICE[:10] + ["x"] * 30 + NOTICE[10:], []),
    ]
    documents_df = make_df(
        spark, [(i, " ".join(tokens)) for i, (tokens, _) in enumerate(cases)]
    )
    result_df = scan_licenses(
        documents_df, [LicenseTemplate("made-up", " ".join(NOTICE))]
    ).orderBy("doc_id")
    spans = [
        [(s.first_word, s.last_word, s.score) for s in row.spans]
        for row in result_df.collect()
    ]
    assert spans == [expected for _, expected in cases]


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(make_df(spark, [])).count() == 0


def test_rejects_template_without_words(spark):
    with pytest.raises(ValueError, match="no words"):
        scan_licenses(make_df(spark, []), [LicenseTemplate("blank", "...")])
