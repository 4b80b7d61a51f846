"""Tests for per-host wrapper induction and article extraction. All pages are synthetic."""

import html
import random
import re
from functools import reduce
from string import ascii_lowercase

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from aislewise.llm import extraction
from aislewise.llm.articles import extract_article_blocks
from aislewise.llm.extraction import (
    extract_main_text,
    learn_wrappers,
    extract_page_text,
    page_wrapper,
)
from aislewise.llm.jobs import page_texts
from aislewise.llm.markup import parse_page
from aislewise.llm.wrappers import Pattern
from tests.llm.corpora import make_df, random_text, with_conflicting_columns
from tests.support import sort_rows, read_table, collect_sorted

PAGE_COLUMNS = {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}

HTML_FRAGMENTS = """<div> </div> <p> </p> <li> <ul> </ul> <td> <table> <h1> <nav> </nav> <article> <hr> <b>
    <a/href=x> </a> <svg> <!-- --> <script> </script> < > " = &amp; &#0; &#xD800; one two""".split()
HTML_PAGE_STRATEGY = st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=25).map("".join)


def induce_wrapper(pages):
    return Pattern.from_bytes(
        reduce(Pattern.align, map(page_wrapper, pages)).to_bytes()
    )


def make_non_semantic_page(rng, n_paragraphs):
    """Return an HTML page with no semantic layout tags or class names, and its article text."""
    blocks = [random_text(rng, 5), *(random_text(rng, 40) for _ in range(n_paragraphs))]
    links = "".join(
        f"<li><a href='/x'>{random_text(rng, 2)}</a>"
        for _ in range(rng.randrange(3, 9))
    )
    comments = "".join(
        f"<div class=r><div class=s>{random_text(rng, 1)}</div><p>{random_text(rng, 60)}</p></div>"
        for _ in range(rng.randrange(6))
    )
    ad = f"<div class=o>{random_text(rng, 9)}</div>" * rng.randrange(2)
    body = "".join(f"<p>{block}</p>" for block in blocks[1:])
    return (
        f"<div class=a><h1>The Site</h1><ul>{links}</ul></div>{ad}<div class=b><div class=c>"
        f"<h1>{blocks[0]}</h1><div class=d>{body}<div class=e>Tell a friend</div></div>"
        f"<div class=f>{comments}</div></div><div class=g>{random_text(rng, 12)}</div></div>"
        "<div class=h>Imprint and terms</div>"
    ), "\n\n".join(blocks)


def test_alignment_infers_variable_optional_and_repeated_nodes():
    wrapper = induce_wrapper(
        [
            "<h2>News</h2><h3>one</h3><dl><dt>a<dd>b</dl>",
            "<h2>News</h2><pre>sale</pre><h3>two</h3><dl><dt>c<dd>d<dt>e<dd>f</dl>",
        ]
    )
    header, ad, title, terms = wrapper.children
    assert [child.optional for child in wrapper.children] == [False, True, False, False]
    assert (
        ad.token == "pre" and header.children[0].text and title.children[0].text is None
    )
    assert [child.token for child in terms.children] == ["dt", "dd"]
    assert all(child.repeated for child in terms.children)


@settings(deadline=None, max_examples=300)
@given(st.lists(HTML_PAGE_STRATEGY, min_size=1, max_size=5))
def test_wrapper_matches_all_training_pages(pages):
    wrapper = induce_wrapper(pages)
    for page in pages:
        assert all(
            block.strip() for block in extract_article_blocks(parse_page(page), wrapper)
        )


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("plain  text", "plain text"),
        (
            "<P>a &lt;b&gt; &amp;amp; &#233;&#x41;&nbsp;\n c<BR>d</P>e",
            "a <b> &amp; éA c d\n\ne",
        ),
        ("<p>un<b>bro</b>ken <a href='>'>link</a><p><i>open", "unbroken link\n\nopen"),
        ("<title>t</title><script>'</p><p>no'</script><!-- <p>no --><p>1 < 2", "1 < 2"),
        (
            "<p>a <span class=ad><span>x</span>y</span><button>z</button>b<p hidden>c",
            "a b",
        ),
        (
            "<form><h1>t</h1><p>story</p><form><label>q</label> Find</form></form>",
            "t\n\nstory",
        ),
        (
            "<article><header><h1>t</h1>by me</header><p>s</p><aside>x</aside><ul><li>i<li>j</ul>"
            "<div id=comments><article><p>a far longer remark</article></div></article><p>legal",
            "t\n\ns\n\ni\n\nj",
        ),
        ("<div>one<br>line<br> <br/>next</div>", "one line\n\nnext"),
        (
            "<article><h1>t</h1><p>s<ul><li>i<ul><li>j</ul><li>k<ul><li>l</ul></ul><div class=z>"
            + "<div><h4>a name</h4><p>a remark</p></div>" * 2,
            "t\n\ns\n\ni\n\nj\n\nk\n\nl",
        ),
        ("<div>" * 5000 + "deep<p>er", "deep\n\ner"),
        (f"<p>&#{'0' * 5000}65;&#{'9' * 5000};", "A�"),
        ("<p>cut <a href='", "cut"),
    ],
    ids=lambda value: value[:12],
)
def test_extracts_text_from_single_page(markup, text):
    assert (
        extract_page_text(markup, None)
        == extract_page_text(markup, induce_wrapper([markup]))
        == text
    )
    assert (
        extract_page_text(markup, induce_wrapper(["<h6>another template</h6>"])) == text
    )


@pytest.mark.parametrize("broadcast_bytes", [0, extraction.BROADCAST_BYTES])
def test_handles_non_semantic_templates_and_edge_cases(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(extraction, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(5)
    rows = [
        (i, f"https://Site.example/{i}", *make_non_semantic_page(rng, 1 + i % 7))
        for i in range(60)
    ]
    paragraphs = [random_text(rng, 8) for _ in range(20_000)]
    rows += [
        (100 + i, "//copies.example", "<h1>t</h1><p>same", "t\n\nsame")
        for i in range(5)
    ]
    rows += [
        (200, "http://long.example", "<p>".join(paragraphs), "\n\n".join(paragraphs))
    ]
    rows += [(201, "https://site.example", None, ""), (202, "", "", "")]
    rows += [(None, None, "<p>stray", "stray")] * 2
    result_df = extract_main_text(
        with_conflicting_columns(make_df(spark, rows, PAGE_COLUMNS))
    )
    assert collect_sorted(result_df) == sort_rows(
        (page_id, url, text) for page_id, url, _, text in rows
    )


def new_name(rng):
    return "".join(rng.choices(ascii_lowercase, k=12))


def make_divs_with_ids(rng, n_divs):
    return "".join(f"<div id={new_name(rng)}>x</div>" for _ in range(n_divs))


@pytest.mark.parametrize("n_tasks", [1, 7])
@pytest.mark.parametrize("growth", ["rare boxes", "renamed article", "large template"])
def test_wrapper_size_limit_does_not_change_extracted_text(spark, growth, n_tasks):
    rng = random.Random(8)
    rows, template = [], f"<div class=t>{make_divs_with_ids(rng, 2100)}</div>"
    for i in range(40 if growth == "large template" else 700):
        page, text = make_non_semantic_page(rng, 1 + i % 7)
        if growth == "rare boxes":
            page += make_divs_with_ids(rng, 5)
        if growth == "renamed article":
            page = page.replace("class=c", f"class={new_name(rng)}")
        rows += [(i, "//small.example", page, text)] * (i < 40)
        rows += [
            (i, "//large.example", page + template * (growth == "large template"), text)
        ]
    small_site, large_site = (
        [row[2] for row in rows if size in row[1]] for size in ("small", "large")
    )
    small_size, large_size = (
        len(list(induce_wrapper(site).walk())) for site in (small_site, large_site)
    )
    assert small_size < extraction.MAX_WRAPPER_TOKENS < large_size

    pages_df = make_df(spark, rows, PAGE_COLUMNS).repartition(n_tasks)
    wrappers_df = learn_wrappers(pages_df)
    result_df = extract_main_text(pages_df, wrappers_df)
    assert collect_sorted(result_df) == sort_rows(
        (page_id, url, text) for page_id, url, _, text in rows
    )
    max_tokens = max(
        extraction.MAX_WRAPPER_TOKENS, 2 * len(list(parse_page(large_site[0]).walk()))
    )
    for row in wrappers_df.collect():
        assert len(list(Pattern.from_bytes(row.wrapper).walk())) <= max_tokens


def test_pruned_article_nodes_are_still_extracted():
    rng = random.Random(9)
    pages = [make_non_semantic_page(rng, 12) for _ in range(200)]
    pages[0] = pages[0][0].replace("<p>", "<p class=lead>", 1), pages[0][1]
    pages[1] = pages[1][0].replace("class=c", "class=special"), pages[1][1]
    full_wrapper = induce_wrapper(page for page, _ in pages)
    pruned_wrapper = full_wrapper.copy().abridge(0)
    assert not {"p lead", "div special"} & {
        node.token for node in pruned_wrapper.walk()
    }
    for page, text in pages:
        assert (
            text
            in extract_page_text(page, pruned_wrapper)
            == extract_page_text(page, full_wrapper)
        )


@settings(deadline=None, max_examples=300)
@given(st.lists(HTML_PAGE_STRATEGY, min_size=3, max_size=8))
def test_pruned_wrapper_matches_all_training_pages(pages):
    wrapper = induce_wrapper(pages[1:]).abridge(0).align(page_wrapper(pages[0]))
    for page in pages:
        assert all(
            block.strip() for block in extract_article_blocks(parse_page(page), wrapper)
        )


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(make_df(spark, [], PAGE_COLUMNS)).collect() == []


def test_extracts_article_elements_from_sample_pages(spark, medium_dir):
    expected = []
    for page in read_table(medium_dir, "pages").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert collect_sorted(page_texts(spark, medium_dir)) == sort_rows(expected)
