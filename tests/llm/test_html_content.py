"""Tests for best-region search against brute force and for content extraction on handwritten pages."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from blocklag.llm import queries
from blocklag.llm.html_content import (
    ContentWeights,
    find_best_region,
    extract_content,
    fit_content_weights,
    extract_main_text,
)
from tests.llm.support import generate_text, table, with_conflicting_columns
from tests.support.compare import (
    collect_dicts,
    read_table_records,
    collect_sorted_tuples,
)

PAGES_SCHEMA = "page_id long, html string"
MENU_HTML = (
    "<ul>"
    + "".join(
        f"<li><a href='/{name}'>{name} page</a>" for name in ("home", "news", "shop")
    )
    + "</ul>"
)


def make_page(seed: int, content_tag: str = "article") -> tuple[str, str]:
    """Return a page's HTML and expected main text. Only `content_tag` can mark the content semantically."""
    headline, *paragraphs = (
        " ".join(generate_text(seed * 9 + i, n_words).split())
        for i, n_words in enumerate((5, 40, 25, 2))
    )
    body = f"<h1>{headline}</h1>" + "".join(
        f"<p>{paragraph}</p>" for paragraph in paragraphs
    )
    boilerplate = f"<div>{MENU_HTML}</div><div>{generate_text(seed, 8)}</div>"
    return (
        f"<html><body>{boilerplate}<{content_tag}>{body}</{content_tag}>{boilerplate}</body></html>",
        " ".join([headline, *paragraphs]),
    )


@pytest.fixture(scope="module")
def weights(spark):
    return fit_content_weights(
        table(
            spark,
            [(0, None), *((seed, make_page(seed)[0]) for seed in range(60))],
            PAGES_SCHEMA,
        ),
        40,
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(-5, 5), max_size=30))
def test_best_region_has_maximum_sum(scores):
    start, stop = find_best_region(scores)
    region_sums = (
        sum(scores[low:high])
        for high in range(len(scores) + 1)
        for low in range(high + 1)
    )
    assert sum(scores[start:stop]) == max(region_sums)


def test_best_region_returns_first_on_tie():
    assert find_best_region([-1, 2, -5, 2]) == (1, 2)


def test_fitted_weights_extract_content_from_unseen_pages_without_semantic_tags(
    weights,
):
    untagged_pages = [make_page(seed, "div") for seed in range(100, 120)]
    assert all(
        extract_main_text(source, weights) == content
        for source, content in untagged_pages
    )
    assert not any(
        extract_main_text(source, ContentWeights()) == content
        for source, content in untagged_pages
    )


@pytest.mark.parametrize(
    ("source", "text"),
    [
        ("<article><p>un<b>bro</b>ken<br>a\n\t b", "unbroken a b"),
        ("<article>a&nbsp;&lt;i&gt; &amp;amp; &#233;&#x1F642;", "a <i> &amp; é🙂"),
        (
            "<title>no</title><ARTICLE>a<script>x='</p></article>'</script><!-- <p>no -->b<style>p{}</style> c",
            "ab c",
        ),
        (
            "<article><p title='a > b' data-x=\"<p>\">1 < 2 and 3 > 2</article>",
            "1 < 2 and 3 > 2",
        ),
        (
            f"<article><p>one<aside>{MENU_HTML * 9}</aside><div class='ad-slot'>buy</div><p>two</article>",
            "one two",
        ),
        (
            "<article><header><h1>Head</h1><p>By somebody</header><p>text<footer>tags</footer></article>",
            "Head text",
        ),
        (
            f"<main><p>short</p><div id=readerComments><article>{generate_text(0, 300)}</article></div></main>",
            "short",
        ),
        (
            f"<form><nav>{MENU_HTML}</nav><article>text<form>Sign up</form><p hidden>no</article></form>",
            "text",
        ),
        (
            "<div class=cookie-notice><p>We use them.</div><div class='post has-sidebar'><p>text</div><p>end",
            "text",
        ),
        (
            f"<div>{MENU_HTML}</div><p><a href=x>Linked</a> words at <a href=y>both ends</a></p>",
            "Linked words at both ends",
        ),
        (
            "<div class=sidebar-left><aside>side</aside><article>text<p class=share>no</article></div>",
            "text",
        ),
        ("<div class=ad>buy</div><article><h1></h1></article>", ""),
        (f"<nav>{MENU_HTML}</nav><footer>only furniture</footer>", ""),
        ("no markup at all", "no markup at all"),
        (f"<p>a &#{'9' * 5000}; b <a href='never closed", "a � b"),
    ],
    ids=lambda value: value[:20],
)
def test_extracts_main_text_from_handwritten_pages(weights, source, text):
    assert extract_main_text(source, weights) == text


def test_edge_case_pages_produce_one_output_row_each(spark, weights):
    deeply_nested_html = "<article>" + "<div><b>word </i>" * 20_000 + "<" * 20_000
    rows = [
        (1, None),
        (2, ""),
        (3, "<p>twice 🙂"),
        (3, "<p>twice 🙂"),
        (None, deeply_nested_html),
    ]
    result_df = extract_content(
        with_conflicting_columns(table(spark, rows, PAGES_SCHEMA), "text n_chars"),
        weights,
    )
    assert collect_sorted_tuples(result_df.select("page_id", "text", "n_chars")) == [
        (None, "word " * 20_000 + "<" * 20_000, 120_000),
        (1, "", 0),
        (2, "", 0),
        *[(3, "twice 🙂", 7)] * 2,
    ]


def test_empty_input_returns_default_weights_and_no_rows(spark):
    empty_df = table(spark, [], PAGES_SCHEMA)
    fitted_weights = fit_content_weights(empty_df)
    assert extract_main_text(make_page(1)[0], fitted_weights) == make_page(1)[1]
    assert collect_dicts(extract_content(empty_df, fitted_weights)) == []


def test_query_extracts_article_from_every_sample_page(spark, sample_dir):
    expected = []
    for row in read_table_records(sample_dir, "pages"):
        article = re.search("<article>(.*)</article>", row["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((row["page_id"], row["url"], text, len(text)))
    assert collect_sorted_tuples(
        queries.extract_page_texts(spark, sample_dir)
    ) == sorted(expected)
