"""Line-level deduplication that finds repeated runs of lines by winnowing.

In each window of consecutive lines, the minimum line hash is selected as a fingerprint (Schleimer,
Wilkerson and Aiken, 2003). Two copies of a run that spans a full window therefore share a
fingerprint at the same offset. Positions with a non-unique fingerprint are expanded in both
directions into candidate runs, and each candidate is compared with its first occurrence. Longer
runs are the union of overlapping candidates, so there is no pairwise self-join and a line shared
by millions of documents costs only one row per occurrence.

Boilerplate lines and duplicate short texts do not span a full window. They are found by counting
the distinct texts that contain each line across the corpus, and by grouping on the full text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.llm.columns import (
    WORD_PATTERN,
    document_key,
    let,
    index_range,
    unwrap_rows,
    wrap_rows,
)
from aislewise.operators.joins import lookup_join
from aislewise.sources.scratch import Workspace

# A line that appears in at least this many distinct texts is boilerplate.
MIN_TEXTS = 5

# Lines of one or two words also repeat by chance, increasingly so as the corpus grows. They count
# as boilerplate only if they appear in this many distinct texts and this percentage of the total.
SHORT_LINE_MIN_TEXTS = 100
SHORT_LINE_MIN_PERCENT = 1

_THREE_WORDS_PATTERN = r"^\s*+\S++\s++\S++\s++\S"


def find_repeated_lines(
    documents: DataFrame,
    min_lines: int = 3,
    min_chars: int = 200,
    min_texts: int = MIN_TEXTS,
) -> DataFrame:
    """Return (`key`, `lines`) with the zero-based numbers of each document's repeated lines.

    A line is repeated if it is part of one of the following and the same content also starts at an
    earlier position: in a document with a smaller `document_key`, or earlier in the same document.

    - A run of at least `min_lines` lines, or of at least `min_chars` characters.
    - A line that appears in at least `min_texts` distinct texts. Lines of one or two words must
      also meet `SHORT_LINE_MIN_TEXTS` and `SHORT_LINE_MIN_PERCENT`.
    - A full text of any length, compared with other full texts.

    Lines are split on line feeds and must match exactly. Lines without words are ignored: they do
    not count toward a threshold, break a run, or make two texts distinct.
    """
    if min_lines < 1:
        raise ValueError("a run has at least one line")
    with Workspace("lines") as workspace:
        texts = documents.select(
            document_key().alias("key"), _parse_lines(F.col("text")).alias("lines")
        )
        texts = workspace.keep(texts).filter(F.size("lines") > 0)
        texts = texts.withColumn("content", F.xxhash64("lines.hash"))
        return workspace.result(
            _find_duplicate_runs(texts, min_lines, min_chars, workspace)
            .union(_find_duplicate_boilerplate(texts, min_texts, workspace))
            .union(_find_duplicate_short_texts(texts, min_lines, min_chars))
            .groupBy("key")
            .agg(F.sort_array(F.collect_set("line")).alias("lines"))
        )


def delete_repeated_lines(
    documents: DataFrame,
    min_lines: int = 3,
    min_chars: int = 200,
    min_texts: int = MIN_TEXTS,
) -> DataFrame:
    """Return every (`doc_id`, `text`) row with the lines from `find_repeated_lines` removed.

    Adds a `removed_lines` column of line numbers, overwriting any column of that name. Null and
    empty texts are unchanged; a later duplicate of a full text keeps only its blank lines. Rows
    with a null id are ordered last, and rows with the same id and text get the same result. Long
    texts are never truncated, and empty input produces empty output.
    """
    rows = _with_repeated_lines(documents, min_lines, min_chars, min_texts)
    return unwrap_rows(
        rows,
        text=_build_deduplicated_text(),
        removed_lines=F.coalesce("lines", F.array()),
    )


def drop_repeated_lines(
    documents: DataFrame,
    min_lines: int = 3,
    min_chars: int = 200,
    min_texts: int = MIN_TEXTS,
) -> DataFrame:
    """Like `delete_repeated_lines`, but adds no column and drops rows that lose all their words."""
    rows = _with_repeated_lines(documents, min_lines, min_chars, min_texts)
    rows = rows.withColumn("text", _build_deduplicated_text())
    retained_rows = rows.filter(
        F.col("lines").isNull() | F.col("text").rlike(WORD_PATTERN)
    )
    return unwrap_rows(retained_rows, text=F.col("text"))


def _with_repeated_lines(
    documents: DataFrame, min_lines: int, min_chars: int, min_texts: int
) -> DataFrame:
    rows = wrap_rows(documents).withColumn(
        "key", document_key("row.doc_id", "row.text")
    )
    # The line numbers are much smaller than the texts; a shuffle hash join avoids sorting the texts.
    repeated_lines = find_repeated_lines(
        documents, min_lines, min_chars, min_texts
    ).hint("shuffle_hash")
    return lookup_join(rows, repeated_lines, ["key"], "left")


def _find_duplicate_runs(
    texts: DataFrame, min_lines: int, min_chars: int, workspace: Workspace
) -> DataFrame:
    """Return (`key`, `line`) for the lines of each repeated run, excluding its first occurrence."""
    fingerprints = _compute_fingerprints(F.col("lines"), min_lines, min_chars)
    positions = workspace.keep(texts.select("key", F.inline(fingerprints)))
    shared_fingerprints = (
        positions.groupBy("fingerprint").count().filter("count > 1").drop("count")
    )
    matches = lookup_join(positions, shared_fingerprints, ["fingerprint"])
    runs = workspace.keep(
        matches.select(
            "key", F.inline(_expand_fingerprints_to_runs(min_lines, min_chars))
        )
    )
    position = F.struct("key", F.col("lines")[0].alias("line"))
    first_occurrences = runs.groupBy("run").agg(F.min(position).alias("earliest"))
    duplicates = lookup_join(runs, first_occurrences, ["run"]).filter(
        position > F.col("earliest")
    )
    return duplicates.select("key", F.explode("lines").alias("line"))


def _find_duplicate_boilerplate(
    texts: DataFrame, min_texts: int, workspace: Workspace
) -> DataFrame:
    """Return (`key`, `line`) for each boilerplate line, excluding its first occurrence."""
    lines = texts.select("key", "content", F.inline("lines")).withColumnRenamed(
        "number", "line"
    )
    position = F.struct("key", "line")
    n_texts = F.col("n_texts")
    line_stats = lines.groupBy("hash", "is_brief").agg(
        F.count_distinct("content").alias("n_texts"), F.min(position).alias("earliest")
    )
    total_texts = texts.select("content").distinct().count()
    is_frequent = (n_texts >= SHORT_LINE_MIN_TEXTS) & (
        100 * n_texts >= SHORT_LINE_MIN_PERCENT * total_texts
    )
    boilerplate = line_stats.filter(
        (n_texts >= min_texts) & (~F.col("is_brief") | is_frequent)
    )
    occurrences = lookup_join(
        lines, workspace.keep(boilerplate.select("hash", "earliest")), ["hash"]
    )
    return occurrences.filter(position > F.col("earliest")).select("key", "line")


def _find_duplicate_short_texts(
    texts: DataFrame, min_lines: int, min_chars: int
) -> DataFrame:
    """Return (`key`, `line`) for the lines of later duplicates of texts too short to form a run."""
    short_texts = texts.filter(
        ~_meets_min_run_length(F.col("lines"), min_lines, min_chars)
    )
    first_occurrences = short_texts.groupBy("content").agg(
        F.min("key").alias("earliest")
    )
    duplicates = lookup_join(short_texts, first_occurrences, ["content"]).filter(
        F.col("key") > F.col("earliest")
    )
    return duplicates.select("key", F.explode("lines.number").alias("line"))


def _build_deduplicated_text() -> Column:
    """Return the row's text without the lines whose numbers are listed in `lines`."""

    def join_retained_lines(all_lines: Column) -> Column:
        retained_indices = F.array_except(index_range(F.size(all_lines)), "lines")
        return F.array_join(
            F.transform(retained_indices, lambda index: all_lines[index]), "\n"
        )

    text = F.col("row.text")
    return F.when(F.col("lines").isNull(), text).otherwise(
        let(F.split(text, "\n"), join_retained_lines)
    )


def _parse_lines(text: Column) -> Column:
    """Return (`hash`, `chars`, `is_brief`, `number`) for each line that contains a word."""

    def build_line_struct(line: Column, line_number: Column) -> Column:
        is_short = (~line.rlike(_THREE_WORDS_PATTERN)).alias("is_brief")
        fields = F.xxhash64(line).alias("hash"), F.length(line).alias("chars"), is_short
        return F.when(
            line.rlike(WORD_PATTERN), F.struct(*fields, line_number.alias("number"))
        )

    return F.array_compact(F.transform(F.split(text, "\n"), build_line_struct))


def _meets_min_run_length(lines: Column, min_lines: int, min_chars: int) -> Column:
    total_chars = F.aggregate(lines, F.lit(0), lambda acc, line: acc + line.chars)
    return (F.size(lines) >= min_lines) | (total_chars >= min_chars)


def _compute_fingerprints(lines: Column, min_lines: int, min_chars: int) -> Column:
    """Return each window's minimum hash (`fingerprint`), its `context` lines and its offset `at`."""

    def find_window_argmin(start: Column) -> Column:
        # The window is the shortest qualifying run from `start`; near the end there may be none.
        candidates = F.array(
            *(F.slice(lines, start + 1, n + 1) for n in range(min_lines))
        )
        window = F.get(
            F.filter(
                candidates, lambda run: _meets_min_run_length(run, min_lines, min_chars)
            ),
            0,
        )
        min_position = let(
            window.hash, lambda hashes: F.array_position(hashes, F.array_min(hashes))
        )
        return start + min_position.cast("int") - 1

    def build_fingerprint_struct(index: Column) -> Column:
        offset = F.least(index, F.lit(min_lines - 1))
        return F.struct(
            lines[index].hash.alias("fingerprint"),
            F.slice(lines, index - offset + 1, offset + min_lines).alias("context"),
            offset.alias("at"),
        )

    indices = F.array_distinct(
        F.array_compact(F.transform(index_range(F.size(lines)), find_window_argmin))
    )
    return F.transform(indices, build_fingerprint_struct)


def _expand_fingerprints_to_runs(min_lines: int, min_chars: int) -> Column:
    """Return hashes (`run`) and numbers (`lines`) of runs of up to `min_lines` at a fingerprint."""
    context, offset = F.col("context"), F.col("at")
    candidates = [
        F.when(
            (offset >= left) & (offset + right < F.size(context)),
            F.slice(context, offset - left + 1, left + 1 + right),
        )
        for left in range(min_lines)
        for right in range(min_lines - left)
    ]
    return F.transform(
        F.filter(
            F.array(*candidates),
            lambda run: _meets_min_run_length(run, min_lines, min_chars),
        ),
        lambda run: F.struct(run.hash.alias("run"), run.number.alias("lines")),
    )
