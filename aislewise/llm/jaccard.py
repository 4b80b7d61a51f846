"""Near-duplicate detection: an exact Jaccard join on word shingles with multiple prefix filters.

Sufficiently similar sets share a prefix token under any global token ordering (Rong et al.,
"Efficient and Scalable Processing of String Similarity Join", 2013). Candidate pairs are generated
under the rarest-first ordering, prefix-filtered under additional hash orderings, and only then
verified on the full sets. Three optimizations keep the cost near linear without missing any
matching pair:

- Identical sets are deduplicated into one node.
- Sets with too many exclusive tokens to reach the threshold are pruned. Most sets can be ruled out
  from their lowest hashes alone, so only the remainder are fully indexed.
- The sets in a token's posting list are first compared with one pivot. After that, only sets from
  different components are paired, so a near-duplicate group is never expanded into all its pairs.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aislewise.llm.columns import document_key, index_range, unwrap_rows, wrap_rows
from aislewise.llm.shingles import SET_SCHEMA, SKETCH_SCHEMA, Shingler
from aislewise.operators.components import connected_components
from aislewise.operators.joins import lookup_join
from aislewise.sources.scratch import Workspace

# Broadcast up to this many document keys to look up their texts; otherwise use a shuffle join.
BROADCAST_KEYS = 1_000_000

# Approximate number of sets per tile side when self-joining a token's posting list.
TILE_SIDE = 512


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    n_orders: int = 3,
) -> DataFrame:
    """Return (`doc_id`, `n_shingles`, `component_id`) for each (`doc_id`, `text`) row.

    Each text is represented by its distinct shingles after ASCII lowercasing; a text with fewer
    than `shingle_words` words is a single shingle. Two texts match if their Jaccard similarity is
    at least `threshold`, compared using integer arithmetic. `component_id` is the smallest id in
    the connected component. Shingles are compared by 64-bit hash, and `n_orders` affects only
    performance.

    Null or blank texts have an empty set and no matches. Duplicate rows are preserved. Rows with a
    null id are matched normally, but `component_id` is null only if the group has no non-null id.
    Texts are never truncated, other columns are ignored, and empty input yields empty output.
    """
    return _assign_duplicate_groups(
        documents, shingle_words, threshold, n_orders
    ).select(
        "key.doc_id",
        F.col("size").alias("n_shingles"),
        F.col("first.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    n_orders: int = 3,
) -> DataFrame:
    """Keep the row with the smallest `document_key` in each near-duplicate group, unchanged.

    See `find_near_duplicate_groups` for how groups are formed.
    """
    groups = _assign_duplicate_groups(documents, shingle_words, threshold, n_orders)
    canonical_keys = groups.select(F.col("first").alias("key")).distinct()
    rows = wrap_rows(documents).withColumn(
        "key", document_key("row.doc_id", "row.text")
    )
    return unwrap_rows(
        rows.dropDuplicates(["key"]).join(canonical_keys, "key", "left_semi")
    )


def _assign_duplicate_groups(
    documents: DataFrame, shingle_words: int, threshold: float, n_orders: int
) -> DataFrame:
    """Return (`key`, `size`, `first`) per row, where `first` is the smallest key in its group."""
    if not (0 < threshold <= 1 and shingle_words >= 1 and n_orders >= 2):
        raise ValueError(
            "needs a threshold in (0, 1], a word per shingle and two orders or more"
        )
    shingler = Shingler(
        shingle_words, Fraction(threshold).limit_denominator(10**6), n_orders - 1
    )
    texts = documents.select(document_key().alias("key"), F.col("text").cast("string"))
    schema = f"key {texts.schema['key'].dataType.simpleString()}, {SKETCH_SCHEMA}"
    with Workspace("near-copies") as workspace:
        sketches = workspace.keep(texts.mapInArrow(shingler.sketches, schema))
        nodes = workspace.keep(_deduplicate_sets(sketches))
        candidates = workspace.keep(_filter_candidate_nodes(nodes, shingler.threshold))
        if candidates.count() <= BROADCAST_KEYS:
            candidates = F.broadcast(candidates)
        candidate_texts = (
            texts.join(candidates, "key")
            .select("node", "text")
            .dropDuplicates(["node"])
        )
        sets = workspace.keep(
            candidate_texts.mapInArrow(shingler.whole_sets, f"node long, {SET_SCHEMA}")
        )
        members = _with_component(
            nodes, _find_connected_components(sets, shingler.threshold, workspace)
        )
        canonical_keys = members.groupBy("component").agg(F.min("first").alias("first"))
        digest_groups = lookup_join(
            members.select("digest", "component"), canonical_keys, ["component"]
        )
        rows = lookup_join(sketches, digest_groups, ["digest"], "left")
        return workspace.result(
            rows.select("key", "size", F.coalesce("first", "key").alias("first"))
        )


def _deduplicate_sets(sketches: DataFrame) -> DataFrame:
    """Create one node per distinct non-empty set. Node ids are stable only once materialized."""
    return (
        sketches.filter("size > 0")
        .groupBy("digest", "size")
        .agg(F.min("key").alias("first"), F.any_value("screen").alias("screen"))
        .withColumn("node", F.monotonically_increasing_id())
    )


def _meets_ratio(part: Column, share: Fraction, total: Column) -> Column:
    return part * share.denominator >= total * share.numerator


def _meets_jaccard_threshold(overlap: Column, threshold: Fraction) -> Column:
    """Check whether sets of `size` and `other_size` sharing `overlap` tokens meet `threshold`."""
    return _meets_ratio(
        overlap, threshold, F.col("size") + F.col("other_size") - overlap
    )


def _filter_candidate_nodes(nodes: DataFrame, threshold: Fraction) -> DataFrame:
    """Return (`key`, `node`) after pruning sets with too many exclusive tokens to match."""
    exclusive_token_counts = (
        nodes.select("node", F.explode("screen").alias("token"))
        .groupBy("token")
        .agg(F.count("*").alias("n_sets"), F.min("node").alias("node"))
        .filter("n_sets = 1")
        .groupBy("node")
        .count()
    )
    max_overlap = F.col("size") - F.coalesce("count", F.lit(0))
    return (
        nodes.join(exclusive_token_counts, "node", "left")
        .filter(_meets_ratio(max_overlap, threshold, F.col("size")))
        .select(F.col("first").alias("key"), "node")
    )


def _find_connected_components(
    sets: DataFrame, threshold: Fraction, workspace: Workspace
) -> DataFrame:
    """Return (`node`, `root`) for the connected components of the similarity graph of `sets`."""
    postings = workspace.keep(_build_prefix_postings(sets, threshold))
    roots = connected_components(
        _verified(_generate_pivot_pairs(postings, threshold), sets, threshold)
    )
    cross_component_postings = workspace.keep(
        _get_cross_component_postings(_with_component(postings, roots))
    )
    pairs = workspace.keep(
        _generate_cross_component_pairs(cross_component_postings, threshold)
    )
    if pairs.isEmpty():
        return roots
    return connected_components(roots.union(_verified(pairs, sets, threshold)))


def _with_component(df: DataFrame, roots: DataFrame) -> DataFrame:
    joined = df.join(roots, "node", "left")
    return joined.withColumn("component", F.coalesce("root", "node")).drop("root")


def _build_prefix_postings(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Build an inverted index of the shared tokens in each set's rarest-first prefix.

    `rest` is the number of tokens from that position to the end of the set, inclusive.
    """
    tokens = sets.select("node", "size", F.explode("tokens").alias("token"))
    shared_tokens = tokens.groupBy("token").count().filter("count > 1")
    frequency_desc_window = Window.partitionBy("node").orderBy(
        F.desc("count"), F.desc("token")
    )
    return (
        lookup_join(tokens, shared_tokens, ["token"])
        .withColumn("rest", F.row_number().over(frequency_desc_window).cast("long"))
        .filter(_meets_ratio(F.col("rest"), threshold, F.col("size")))
        .drop("count")
    )


def _alias_as_other(*names: str) -> list[Column]:
    return [F.col(name).alias(f"other_{name}") for name in names]


def _apply_positional_filter(
    token_matches: DataFrame, threshold: Fraction
) -> DataFrame:
    """Keep the distinct pairs with enough tokens remaining at a shared token to reach `threshold`.

    A true match always passes this filter at its first shared token.
    """
    candidates = token_matches.filter(
        _meets_jaccard_threshold(F.least("rest", "other_rest"), threshold)
    )
    return candidates.select("node", "other_node").distinct()


def _generate_pivot_pairs(postings: DataFrame, threshold: Fraction) -> DataFrame:
    """Pair each set with its tokens' pivots. A pivot is the set with the fewest rarer tokens."""
    n_rarer_tokens = (F.col("size") - F.col("rest")).alias("oddness")
    pivot = F.min(
        F.struct(n_rarer_tokens, *_alias_as_other("node", "size", "rest"))
    ).alias("pivot")
    pivots = postings.groupBy("token").agg(pivot).select("token", "pivot.*")
    token_matches = lookup_join(postings, pivots, ["token"]).filter(
        "node != other_node"
    )
    return _apply_positional_filter(token_matches, threshold)


def _get_cross_component_postings(postings: DataFrame) -> DataFrame:
    """Return the postings of tokens that span multiple components, hash-partitioned into tiles."""
    tokens = (
        postings.groupBy("token")
        .agg(
            (F.min("component") < F.max("component")).alias("is_contested"),
            F.ceil(F.count("*") / TILE_SIDE).cast("int").alias("n_tiles"),
        )
        .filter("is_contested")
        .drop("is_contested")
    )
    cross_component_postings = lookup_join(postings, tokens, ["token"])
    return cross_component_postings.withColumn(
        "tile", F.pmod(F.hash("node"), "n_tiles")
    )


def _generate_cross_component_pairs(
    postings: DataFrame, threshold: Fraction
) -> DataFrame:
    """Generate all cross-component pairs that pass the filters under the rarest-first ordering.

    Sets are joined to components first, and only then to the members of the other components, so
    pairs within a component are never generated.
    """
    # The smaller set of a pair only needs the shorter prefix required to match an equal-sized set.
    in_short_prefix = _meets_ratio(
        F.col("rest"), 2 * threshold / (1 + threshold), F.col("size")
    )
    short_prefix_postings = postings.filter(in_short_prefix).select(
        "token",
        "n_tiles",
        *_alias_as_other("component", "tile", "node", "size", "rest"),
    )
    components = (
        short_prefix_postings.groupBy("token", "n_tiles", "other_component")
        .agg(F.collect_set("other_tile").alias("other_tiles"))
        .withColumn("tile", F.explode(index_range(F.col("n_tiles"))))
        .drop("n_tiles")
    )
    probes = (
        lookup_join(postings, components, ["token", "tile"])
        .filter("component != other_component")
        .withColumn("other_tile", F.explode("other_tiles"))
    )
    token_matches = lookup_join(
        probes,
        short_prefix_postings.drop("n_tiles"),
        ["token", "other_component", "other_tile"],
    )
    is_other_smaller = F.array("other_size", "other_node") < F.array("size", "node")
    return _apply_positional_filter(token_matches.filter(is_other_smaller), threshold)


def _verified(pairs: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the `pairs` that meet the Jaccard threshold.

    Full sets are joined only for pairs that pass the prefix filter under every ordering.
    """

    def join_set_columns(pairs_df: DataFrame, *names: str) -> DataFrame:
        joined = lookup_join(pairs_df, sets.select("node", *names), ["node"])
        return lookup_join(
            joined, sets.select(*_alias_as_other("node", *names)), ["other_node"]
        )

    prefix_overlaps = F.zip_with("prefixes", "other_prefixes", F.array_intersect)
    all_prefixes_overlap = F.forall(
        prefix_overlaps, lambda intersection: F.size(intersection) > 0
    )
    candidates = join_set_columns(pairs, "prefixes").filter(all_prefixes_overlap)
    overlap = F.size(F.array_intersect("tokens", "other_tokens")).cast("long")
    return (
        join_set_columns(candidates.select("node", "other_node"), "size", "tokens")
        .filter(_meets_jaccard_threshold(overlap, threshold))
        .select("node", "other_node")
    )
