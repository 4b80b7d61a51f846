"""Main-text extraction from web pages using per-host wrapper induction.

Each task aligns its pages into one partial wrapper per host. Only the partial wrappers are
shuffled, and they are merged in two stages to avoid skew: even for a host with a third of all
pages, the merge cost is bounded by the size of its template.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.functions.matrices import Batches
from aislewise.llm.arrays import split_batches_by_bytes
from aislewise.llm.articles import WrapperMismatchError, extract_article_blocks
from aislewise.llm.columns import null_to_empty
from aislewise.llm.markup import collapse_lists, parse_page
from aislewise.llm.wrappers import Pattern
from aislewise.operators.joins import lookup_join
from aislewise.sources.scratch import materialize

# Above this token count, a wrapper's least frequent parts are pruned. Its template is preserved.
MAX_WRAPPER_TOKENS = 4_000

# Broadcast the wrappers up to this total size; otherwise use a shuffle join.
BROADCAST_BYTES = 64 << 20

# Number of salt buckets per host in the first stage of merging partial wrappers.
_MERGE_PARTITIONS = 64
_BATCH_SIZE = 64

_WRAPPER_SCHEMA = "host string, wrapper binary"


def learn_wrappers(pages: DataFrame) -> DataFrame:
    """Infer one (`host`, `wrapper`) row per host from all (`url`, `html`) rows.

    The result can be stored and reused. Pages whose URL has no host are ignored.
    """
    host_pages = pages.select(
        _extract_host().alias("host"), null_to_empty("html").alias("html")
    ).filter("host != ''")
    wrappers = host_pages.mapInArrow(_align_pages, _WRAPPER_SCHEMA)
    for keys in (["host", F.spark_partition_id() % _MERGE_PARTITIONS], ["host"]):
        by_host = wrappers.repartition(*keys).sortWithinPartitions("host", "wrapper")
        wrappers = by_host.mapInArrow(_align_wrappers, _WRAPPER_SCHEMA)
    return materialize(wrappers, "wrappers")


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Return (`page_id`, `url`, `text`) for each (`page_id`, `url`, `html`) row.

    `text` is the article and its headline: blocks in page order, joined by blank lines, with
    character references decoded and whitespace collapsed. If `wrappers` is omitted, it is learned
    from `pages`. When a page's wrapper is missing or does not match, extraction falls back to a
    wrapper inferred from that page alone. With a pruned wrapper, the fallback applies only to the
    parts missing from the wrapper.

    Null or empty HTML yields empty text, and malformed or very long HTML is parsed in full. Ties
    between regions go to the first. Duplicate rows and rows with null ids or URLs are preserved,
    and duplicate pages do not cause their article to be treated as template. Other columns are
    ignored, and empty input yields empty output.
    """
    wrappers = learn_wrappers(pages) if wrappers is None else wrappers
    n_bytes = wrappers.agg(
        F.sum(F.octet_length("wrapper") + F.octet_length("host"))
    ).first()[0]
    if (n_bytes or 0) <= BROADCAST_BYTES:
        wrappers = F.broadcast(wrappers)
    host_pages = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        null_to_empty("html").alias("html"),
        _extract_host().alias("host"),
    )
    return lookup_join(host_pages, wrappers, ["host"], "left").mapInArrow(
        _extract_text_batches, "page_id long, url string, text string"
    )


def page_wrapper(html: str) -> Pattern:
    """Build a wrapper from a single page, replacing each text node's content with its digest."""
    page = parse_page(html)
    text_nodes = [node for node in page.walk() if node.text]
    longest_text = max((node.text for node in text_nodes), key=len, default="")
    page_fingerprints = [xxhash.xxh3_64_intdigest(longest_text.encode())]
    for node in text_nodes:
        node.text, node.witnesses = (
            xxhash.xxh3_64_hexdigest(node.text.encode()),
            page_fingerprints,
        )
    return collapse_lists(page)


def extract_page_text(html: str, wrapper: Pattern | None) -> str:
    """Extract the article text from a single page."""
    page = parse_page(html)
    try:
        return "\n\n".join(extract_article_blocks(page, wrapper or page_wrapper(html)))
    except WrapperMismatchError:
        return "\n\n".join(extract_article_blocks(page, page_wrapper(html)))


def _extract_host() -> Column:
    authority_pattern = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]*)"
    return F.lower(F.regexp_extract(null_to_empty("url"), authority_pattern, 1))


def _merge_patterns(patterns: Iterable[Pattern]) -> bytes:
    """Merge any number of `patterns` into one serialized wrapper of bounded size."""
    wrapper = None
    for batch in batched(patterns, _BATCH_SIZE):
        for pattern in batch:
            wrapper = wrapper.align(pattern) if wrapper else pattern
        wrapper.abridge(MAX_WRAPPER_TOKENS)
    return wrapper.to_bytes()


def _merge_patterns_by_host(patterns: Iterator[tuple[str, Pattern]]) -> Batches:
    groups = groupby(patterns, key=itemgetter(0))
    wrappers = (
        (host, _merge_patterns(map(itemgetter(1), group))) for host, group in groups
    )
    for batch in batched(wrappers, _BATCH_SIZE):
        hosts, data = zip(*batch)
        yield pa.record_batch(
            {"host": pa.array(hosts), "wrapper": pa.array(data, pa.binary())}
        )


def _align_pages(batches: Batches) -> Batches:
    sorted_batches = (batch.sort_by("host") for batch in batches)
    return _merge_patterns_by_host(
        (host.as_py(), page_wrapper(html.as_py()))
        for batch in sorted_batches
        for host, html in zip(batch["host"], batch["html"])
    )


def _align_wrappers(batches: Batches) -> Batches:
    return _merge_patterns_by_host(
        (host, Pattern.from_bytes(data))
        for batch in batches
        for host, data in zip(batch["host"].to_pylist(), batch["wrapper"].to_pylist())
    )


def _extract_text_batches(batches: Batches) -> Batches:
    for batch in split_batches_by_bytes(batches, "html"):
        batch, texts = batch.sort_by("host"), []
        for data, rows in groupby(
            zip(batch["wrapper"], batch["html"]), lambda row: row[0].as_py()
        ):
            wrapper = data and Pattern.from_bytes(data)
            texts += [extract_page_text(html.as_py(), wrapper) for _, html in rows]
        yield batch.select(["page_id", "url"]).append_column(
            "text", pa.array(texts, pa.string())
        )
