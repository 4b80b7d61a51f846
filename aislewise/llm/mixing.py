"""Mix data sources according to target weights.

Each source's documents are ordered by a pseudorandom hash key, and words are sampled in that
order until the source's word budget is reached, repeating for additional epochs if needed. The
key space is split into ranges of similar size, so larger sources have more ranges. Cumulative
word counts are computed within each range and offset by the totals of the preceding ranges.

Only keys and word counts are sorted. They determine each source's cutoff key, which is broadcast
and compared with the documents in their existing partitions to avoid shuffling the full corpus.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import accumulate, cycle

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aislewise.llm.columns import (
    WORD_PATTERN,
    count_words,
    index_range,
    unwrap_rows,
    wrap_rows,
)
from aislewise.llm.tables import collect_at_most
from aislewise.sources.scratch import Workspace, materialize

Source = str | None
Weights = Mapping[Source, float] | Sequence[float]

# One row per source is collected and broadcast.
MAX_SOURCES = 1_000_000

# Approximate upper bound on the number of documents in each key range that a task sorts.
ROWS_PER_RANGE = 100_000

_WORD_END_PATTERN = r"(?<=\S)(?=\s)"


def allocate_word_budget(
    source_sizes: Mapping[Source, int],
    weights: Weights,
    total_share: float,
    max_epochs: float,
) -> dict[Source, Fraction]:
    """Return the target word count for each source.

    The budget is `total_share` times the total word count, allocated by weight. Each source is
    capped at `max_epochs` times its size, and the excess is redistributed to the other sources.
    If `weights` is a mapping, omitted sources get zero weight. If it is a sequence, weights are
    assigned round-robin to the sources in code point order, with null last.
    """
    if not isinstance(weights, Mapping):
        weights = dict(
            zip(
                sorted(source_sizes, key=lambda name: (name is None, name)),
                cycle(weights),
            )
        )
    if min([*weights.values(), total_share, max_epochs]) < 0:
        raise ValueError("weights, share and epochs must not be negative")
    active_weights = {
        name: Fraction(weights[name]) for name in source_sizes if weights.get(name)
    }
    remaining_words = Fraction(total_share) * sum(source_sizes.values())
    remaining_weight = sum(active_weights.values())
    targets = dict.fromkeys(source_sizes, Fraction(0))
    # Sort by size-to-weight ratio so that sources that reach their cap are processed first.
    for name in sorted(
        active_weights, key=lambda name: source_sizes[name] / active_weights[name]
    ):
        max_words = Fraction(max_epochs) * source_sizes[name]
        targets[name] = min(
            remaining_words * active_weights[name] / remaining_weight, max_words
        )
        remaining_words -= targets[name]
        remaining_weight -= active_weights[name]
    return targets


def plan_mix(
    documents_df: DataFrame,
    weights: Weights,
    total_share: float = 1.0,
    max_epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Add the number of words to sample from each (`doc_id`, `text`, `source`) row.

    Adds or replaces the columns `size` (word count), `source_size`, `target` (see
    `allocate_word_budget`) and `taken` (sampled words, including repeats). For each source, `taken`
    sums to the target rounded to the nearest word. Allocations are independent of partitioning.

    Null or blank text has size 0, and a null source is treated as its own source. All rows are
    counted, including duplicates and rows without an ID. Rows with the same ID, text and source
    are interchangeable. Empty input produces an empty DataFrame.
    """
    plan_df = _allocate_rows(
        wrap_rows(documents_df), weights, total_share, max_epochs, seed
    )
    output_columns = {name: F.col(name) for name in ("size", "source_size", "target")}
    return unwrap_rows(
        plan_df, **output_columns, taken=F.col("copies") * F.col("size") + F.col("part")
    )


def mix_sources(
    documents_df: DataFrame,
    weights: Weights,
    total_share: float = 1.0,
    max_epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Sample documents according to `plan_mix`, preserving the input columns.

    A row is emitted once per epoch that samples words from it, so rows without words are dropped.
    If a source's budget ends within a document, that copy is truncated after the last sampled word.
    """
    plan_df = _allocate_rows(
        wrap_rows(documents_df), weights, total_share, max_epochs, seed
    )
    text = F.col("row.text")
    n_epochs = F.col("copies") + (F.col("part") > 0).cast("long")
    exploded_df = plan_df.filter(text.rlike(WORD_PATTERN)).withColumn(
        "epoch", F.explode(index_range(n_epochs))
    )
    is_full_copy = F.col("epoch") < F.col("copies")
    return unwrap_rows(
        exploded_df,
        text=F.when(is_full_copy, text).otherwise(
            _truncate_to_words(text, F.col("part"))
        ),
    )


def _allocate_rows(
    df: DataFrame, weights: Weights, total_share: float, max_epochs: float, seed: int
) -> DataFrame:
    """Add each row's number of full copies (`copies`) and partial-copy word count (`part`)."""
    keyed_df = df.select(
        "row",
        F.col("row.source").cast("string").alias("source"),
        _random_key(F.lit(seed), F.col("row.doc_id"), F.col("row.text")).alias("key"),
        count_words("row.text").alias("size"),
    )
    with Workspace("mix") as workspace:
        key_sizes_df = workspace.keep(
            keyed_df.groupBy("source", "key").agg(
                F.sum("size").alias("size"), F.count("*").alias("n_rows")
            )
        )
        cutoffs_df = workspace.result(
            _with_cutoffs(
                _compute_source_budgets(key_sizes_df, weights, total_share, max_epochs),
                key_sizes_df,
            )
        )
    joined_df = _join_sources(keyed_df, cutoffs_df)
    is_at_cutoff = F.col("key").eqNullSafe(F.col("cut"))
    plan_df = _with_allocation(
        joined_df,
        F.col("key") < F.col("cut"),
        F.when(is_at_cutoff, F.col("words_left")),
    )
    if cutoffs_df.filter("is_shared").isEmpty():
        return plan_df
    is_tied = is_at_cutoff & F.col("is_shared")
    return plan_df.filter(~is_tied).unionByName(
        _allocate_tied_rows(joined_df.filter(is_tied))
    )


def _allocate_tied_rows(df: DataFrame) -> DataFrame:
    """Allocate `words_left` among rows tied at the cutoff key, rekeying them to avoid skew."""
    rekeyed_df = materialize(
        df.withColumn("key", _random_key(F.monotonically_increasing_id())), "mix"
    )
    remaining_words = F.col("words_left") - F.col("words_before")
    size = F.col("size")
    part = F.when(remaining_words.between(0, size - 1), remaining_words)
    return _with_allocation(
        _with_cumulative_words(rekeyed_df), remaining_words >= size, part
    ).drop("words_before")


def _with_allocation(df: DataFrame, in_last_epoch: Column, part: Column) -> DataFrame:
    copies = F.col("epochs") + F.when(in_last_epoch, 1).otherwise(0)
    return df.withColumns({"copies": copies, "part": F.coalesce(part, F.lit(0))})


def _random_key(*values: Column) -> Column:
    """Return a 63-bit hash, which is non-negative so that key order matches range order."""
    return F.shiftrightunsigned(F.xxhash64(*values), 1)


def _compute_source_budgets(
    key_sizes_df: DataFrame, weights: Weights, total_share: float, max_epochs: float
) -> DataFrame:
    """Compute each source's key ranges and budget as full `epochs` plus remaining words (`rest`)."""
    spark = key_sizes_df.sparkSession
    totals_df = key_sizes_df.groupBy("source").agg(F.sum("size"), F.sum("n_rows"))
    source_totals = collect_at_most(totals_df, MAX_SOURCES, "sources")
    source_sizes = {name: size for name, size, _ in source_totals}
    targets = allocate_word_budget(source_sizes, weights, total_share, max_epochs)
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows_per_range = min(
        sum(n_rows for _, _, n_rows in source_totals) // (2 * n_partitions) + 1,
        ROWS_PER_RANGE,
    )
    range_counts = [n_rows // rows_per_range + 1 for _, _, n_rows in source_totals]
    range_specs = zip(accumulate(range_counts, initial=0), range_counts)
    return spark.createDataFrame(
        [
            (
                name,
                size,
                float(targets[name]),
                *divmod(round(targets[name]), max(size, 1)),
                *range_spec,
            )
            for (name, size), range_spec in zip(source_sizes.items(), range_specs)
        ],
        "source string, source_size long, target double, epochs long, rest long, "
        "first_range long, n_ranges long",
    )


def _join_sources(df: DataFrame, sources_df: DataFrame) -> DataFrame:
    lookup_df = F.broadcast(sources_df.withColumnRenamed("source", "name"))
    return df.join(lookup_df, F.col("source").eqNullSafe(F.col("name"))).drop("name")


def _with_cutoffs(budgets_df: DataFrame, key_sizes_df: DataFrame) -> DataFrame:
    """Add the last epoch's cutoff key (`cut`) and the budget remaining at that key (`words_left`).

    `is_shared` is true if multiple rows have the cutoff key. Sources without words get a null cutoff.
    """
    remaining_words = F.col("rest") - F.col("words_before")
    cutoffs_df = (
        _with_cumulative_words(_join_sources(key_sizes_df, budgets_df))
        .filter(remaining_words.between(0, F.col("size") - 1))
        .select(
            "first_range",
            F.col("key").alias("cut"),
            remaining_words.alias("words_left"),
            (F.col("n_rows") > 1).alias("is_shared"),
        )
    )
    return budgets_df.join(F.broadcast(cutoffs_df), "first_range", "left")


def _with_cumulative_words(df: DataFrame) -> DataFrame:
    """Add `words_before`, the sum of `size` over rows with the same source and a smaller key."""

    def exclusive_prefix_sum(partition_col: str, order_col: str) -> Column:
        window = (
            Window.partitionBy(partition_col)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum("size").over(window) - F.col("size")

    # Keys are uniformly distributed, so equal-width ranges are balanced without sampling.
    scaled_key = F.shiftright("key", 31) * F.col("n_ranges")
    ranged_df = df.withColumn(
        "range", F.col("first_range") + F.shiftright(scaled_key, 32)
    )
    range_totals_df = ranged_df.groupBy("first_range", "range").agg(
        F.sum("size").alias("size")
    )
    offsets_df = range_totals_df.select(
        "range", exclusive_prefix_sum("first_range", "range").alias("offset")
    )
    return (
        ranged_df.join(offsets_df, "range")
        .withColumn(
            "words_before", F.col("offset") + exclusive_prefix_sum("range", "key")
        )
        .drop("range", "offset")
    )


def _truncate_to_words(text: Column, count: Column) -> Column:
    return F.array_join(
        F.slice(F.split(text, _WORD_END_PATTERN), 1, count.cast("int")), ""
    )
