"""Main content extraction from web pages using maximum subsequence segmentation (Pasternack and Roth, 2009).

A page is tokenized into tags and words. A word's score is the probability that it is content given its context, and a
tag's score is the negated probability that it is not. The probabilities are estimated from labelled pages. A linear
scan then finds the contiguous region with the highest total score.
"""

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from blocklag.llm.arrays import slice_batches, sliced_udf
from blocklag.llm.frames import uniform
from blocklag.llm.words import sanitize_text

# HTML elements, grouped by parsing and layout behaviour.
_RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark nobr q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
_PROSE_TAGS = _HEADING_TAGS | {"blockquote", "p", "pre"}
_LIST_TAGS = frozenset("dd dl dt li ol ul".split())
_SECTION_TAGS = frozenset(
    "address article aside div figure footer form header hr main menu nav section table".split()
)
_PARAGRAPH_CLOSING_TAGS = _PROSE_TAGS | _LIST_TAGS | _SECTION_TAGS
_SIBLING_CLOSED_TAGS = frozenset("dd dt li option td th tr".split())
_PAGE_LEVEL_TAGS = frozenset("body head html".split())

# Tags and class/id/role keywords that indicate boilerplate such as menus, notices and ads.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select svg template".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies footer header masthead menu modal nav navbar navigation newsletter notice pagination "
    "popup promo related replies share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
# Keywords indicating that a class, such as "has-sidebar", describes the layout rather than marking boilerplate.
_LAYOUT_KEYWORDS = frozenset("category has no tag with without".split())
_CONTENT_NAMES = frozenset(
    "article article-body article-content articlebody content entry entry-content main main-content post post-body "
    "post-content story story-body".split()
)

_MARKUP_PATTERN = re.compile(
    rf"""<!--(?:-?>|.*?(?:--!?>|\Z))
       | <({"|".join(_RAW_TEXT_TAGS)})(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*+>?|\Z)
       | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
       | <[!?/][^>]*+>?""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{100,};?")
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_CONTENT_MARKER_PATTERN = (
    r"(?i)<(?:article|main)[\s>]|role=.?main|itemprop=.?articleBody"
)

_WORD = "word"
_BLOCK_TAG = "block tag"
_INLINE_TAG = "inline tag"
# Page zones: marked content, boilerplate nested in it, other boilerplate, the rest of a marked page, an unmarked page.
_CONTENT = "content"
_INSERT = "insert"
_FURNITURE = "furniture"
_AROUND = "around"
_UNMARKED = "unmarked"
# Content markers, from least to most specific.
_NO_MARK, _BY_NAME, _AS_MAIN, _AS_ARTICLE = range(4)
_MIN_MARKED_FRACTION = 0.2
_LONG_RUN_WORDS = 20
_PRIOR_TOKENS = 2
_MIN_WEIGHT = 1e-9


class TokenContext(NamedTuple):
    """Features that determine a token's weight, coarsest first. There are at most a few hundred combinations."""

    kind: str
    zone: str
    linked: bool
    in_long_run: bool
    block: str


class _Element(NamedTuple):
    name: str = ""
    block: str = "other"
    linked: bool = False
    mark: int = _NO_MARK
    furniture: str | None = None


class _Token(NamedTuple):
    kind: str
    element: _Element
    text: str
    size: int

    def setting(self, zone: str) -> tuple:
        return (
            self.kind,
            zone,
            self.element.linked,
            self.size >= _LONG_RUN_WORDS,
            self.element.block,
        )


class ContentWeights:
    """Token weights estimated from the content and total token counts of each context in labelled pages.

    Rare contexts are smoothed towards coarser ones. With no labelled pages, content markers are trusted as is, and on
    an unmarked page words and tags have equal and opposite weights.
    """

    def __init__(self, counts: Iterable[tuple[TokenContext, int, int]] = ()):
        self._inside = Counter()
        self._total = Counter()
        self._weights = {}
        for context, content_count, total_count in counts:
            for prefix in self._from_coarse_to_fine(context):
                self._inside[prefix] += content_count
                self._total[prefix] += total_count

    def __getitem__(self, context: tuple) -> float:
        if context not in self._weights:
            kind, zone = context[:2]
            prob = 0.5 if zone == _UNMARKED else float(_is_content(kind, zone))
            for prefix in self._from_coarse_to_fine(context):
                prob = (self._inside[prefix] + _PRIOR_TOKENS * prob) / (
                    self._total[prefix] + _PRIOR_TOKENS
                )
            prob = min(max(prob, _MIN_WEIGHT), 1 - _MIN_WEIGHT)
            self._weights[context] = prob if kind == _WORD else prob - 1
        return self._weights[context]

    @staticmethod
    def _from_coarse_to_fine(context: tuple) -> list[tuple]:
        return [context[:length] for length in range(2, len(context) + 1)]


def fit_content_weights(
    pages: DataFrame, sample_pages: int = 3000, seed: int = 0
) -> ContentWeights:
    """Fit token weights on a random sample of at most `sample_pages` distinct labelled pages.

    A page is labelled if its author or an annotator has marked the content in its `html` with `<article>`, `<main>`,
    `role="main"` or `itemprop="articleBody"`. Each page is counted twice, once as is and once as if it had no markers
    or attribute hints, so that the weights generalize to pages without them.
    """
    labelled = pages.select("html", uniform(seed, "html").alias("draw")).filter(
        col("html").rlike(_CONTENT_MARKER_PATTERN)
    )
    sample_keys = labelled.select("draw").distinct().orderBy("draw").limit(sample_pages)
    sampled = labelled.filter(col("draw") <= sample_keys.agg(F.max("draw")).first()[0])

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        content_counts = Counter()
        total_counts = Counter()
        for html in (
            html
            for batch in slice_batches(batches, "html")
            for html in batch["html"].to_pylist()
        ):
            tokens, marker = _parse_page(html)
            if marker < _AS_MAIN:
                continue
            for token in tokens:
                zone = _classify_zone(token.element, marker)
                for context in (token.setting(zone), token.setting(_UNMARKED)):
                    content_counts[context] += token.size * _is_content(
                        token.kind, zone
                    )
                    total_counts[context] += token.size
        for context, total in total_counts.items():
            yield pa.RecordBatch.from_pylist(
                [
                    TokenContext(*context)._asdict()
                    | {"inside": content_counts[context], "total": total}
                ]
            )

    schema = "kind string, zone string, linked boolean, in_long_run boolean, block string, inside long, total long"
    partial_counts = (
        sampled.select(sanitize_text("html").alias("html"))
        .distinct()
        .mapInArrow(count_tokens, schema)
    )
    counts = (
        partial_counts.groupBy(*TokenContext._fields).sum("inside", "total").collect()
    )
    return ContentWeights(
        (TokenContext(*context), content_count, total)
        for *context, content_count, total in counts
    )


def extract_content(pages: DataFrame, weights: ContentWeights) -> DataFrame:
    """Add `text`, the result of `extract_main_text` on the full `html`, and `n_chars`, its length in code points.

    Null HTML and pages without content produce an empty string. Malformed markup is parsed much as a browser would,
    with no limit on length or nesting depth. Rows are processed independently, so duplicates are preserved and empty
    input gives empty output. Existing columns with the same names are replaced.
    """

    def extract(htmls: pa.Array) -> pa.Array:
        return pa.array(
            [extract_main_text(html, weights) for html in htmls.to_pylist()],
            pa.string(),
        )

    with_text = pages.withColumn(
        "text", sliced_udf(extract, "string")(sanitize_text("html"))
    )
    return with_text.withColumn("n_chars", F.length("text").cast("long"))


def extract_main_text(html: str, weights: ContentWeights) -> str:
    """Return the text of the highest-scoring region, with character references decoded.

    The region is expanded to block boundaries, and boilerplate inside it, such as an ad between two paragraphs, is
    dropped. Words and blocks are separated by single spaces.
    """
    tokens, marker = _parse_page(html)
    start, stop = find_best_region(
        token.size * weights[token.setting(_classify_zone(token.element, marker))]
        for token in tokens
    )
    while 0 < start < stop and tokens[start - 1].kind != _BLOCK_TAG:
        start -= 1
    while start < stop < len(tokens) and tokens[stop].kind != _BLOCK_TAG:
        stop += 1
    fragments = (
        text
        for kind, element, text, _ in tokens[start:stop]
        if kind != _WORD or not element.furniture
    )
    return " ".join("".join(fragments).split())


def find_best_region(scores: Iterable[float]) -> tuple[int, int]:
    """Return the (start, stop) of the maximum-sum subarray, using Kadane's algorithm.

    Ties go to the first region. The region is empty if no score is positive.
    """
    best_sum = 0.0
    best_region = (0, 0)
    running_sum = 0.0
    start = 0
    for stop, score in enumerate(scores, 1):
        running_sum += score
        if running_sum <= 0:
            running_sum, start = 0.0, stop
        elif running_sum > best_sum:
            best_sum, best_region = running_sum, (start, stop)
    return best_region


def _parse_page(html: str) -> tuple[list[_Token], int]:
    """Return a page's tokens and content marker.

    Attribute hints such as an "ads-on" class are ignored if they would classify an entire marked page as boilerplate.
    """
    tokens = list(_tokenize_html(html, trust_outer_names=True))
    if not any(
        kind == _WORD and size and not element.furniture
        for kind, element, _, size in tokens
    ):
        fallback_tokens = list(_tokenize_html(html, trust_outer_names=False))
        if marker := _select_content_marker(fallback_tokens):
            return fallback_tokens, marker
    return tokens, _select_content_marker(tokens)


def _select_content_marker(tokens: list[_Token]) -> int:
    """Return the most specific marker covering over `_MIN_MARKED_FRACTION` of the non-link, non-boilerplate words.

    The threshold prevents a teaser's own `<article>` from being selected.
    """
    word_counts = [0] * (_AS_ARTICLE + 1)
    for kind, element, _, size in tokens:
        if kind == _WORD and not element.furniture and not element.linked:
            word_counts[element.mark] += size
    markers = (_AS_ARTICLE, _AS_MAIN, _BY_NAME)
    return next(
        (
            marker
            for marker in markers
            if sum(word_counts[marker:]) > _MIN_MARKED_FRACTION * sum(word_counts)
        ),
        _NO_MARK,
    )


def _classify_zone(element: _Element, page_marker: int) -> str:
    if element.mark >= page_marker > _NO_MARK:
        return _INSERT if element.furniture else _CONTENT
    return _FURNITURE if element.furniture else _AROUND if page_marker else _UNMARKED


def _is_content(kind: str, zone: str) -> bool:
    """Return whether a token is labelled as content.

    For boilerplate nested in content, tags count as content so that the region can span them, but words do not.
    """
    return zone == _CONTENT or (zone == _INSERT and kind != _WORD)


def _tokenize_html(html: str, trust_outer_names: bool) -> Iterator[_Token]:
    """Yield a token for each tag and text run, along with its element. Comments, scripts and styles are skipped."""
    stack = [_Element()]
    open_tag_counts = Counter()
    position = 0

    def close_element(name: str) -> _Element:
        while True:
            element = stack.pop()
            open_tag_counts[element.name] -= 1
            if element.name == name:
                return element

    def build_text_token(raw_text: str) -> _Token:
        text = (
            unescape(_OVERLONG_CHAR_REF_PATTERN.sub("\ufffd", raw_text))
            if "&" in raw_text
            else raw_text
        )
        return _Token(_WORD, stack[-1], text, len(text.split()))

    for markup in _MARKUP_PATTERN.finditer(html):
        if markup.start() > position:
            yield build_text_token(html[position : markup.start()])
        position = markup.end()
        _, closing, name, attributes = markup.groups()
        if not name or (name := name.lower()) in _PAGE_LEVEL_TAGS:
            continue
        is_inline = name in _INLINE_TAGS
        if closing:
            element = close_element(name) if open_tag_counts[name] else stack[-1]
        else:
            if open_tag_counts["p"] and name in _PARAGRAPH_CLOSING_TAGS:
                close_element("p")
            if name in _SIBLING_CLOSED_TAGS and stack[-1].name == name:
                close_element(name)
            element = _build_child_element(
                stack[-1], name, attributes, trust_outer_names
            )
            if (
                name not in _VOID_TAGS
                and not attributes.endswith((" /", '"/', "'/"))
                and attributes != "/"
            ):
                stack.append(element)
                open_tag_counts[name] += 1
        yield _Token(
            _INLINE_TAG if is_inline else _BLOCK_TAG,
            element,
            "" if is_inline and name != "br" else " ",
            1,
        )
    if position < len(html):
        yield build_text_token(html[position:])


def _build_child_element(
    parent: _Element, name: str, attributes: str, trust_outer_names: bool
) -> _Element:
    marker, is_boilerplate = (
        _parse_attribute_hints(attributes) if attributes else (_NO_MARK, False)
    )
    is_boilerplate &= trust_outer_names or parent.mark > _NO_MARK
    marker = max(marker, {"article": _AS_ARTICLE, "main": _AS_MAIN}.get(name, _NO_MARK))
    boilerplate_tag = parent.furniture
    # Some sites wrap the whole page in a form, and an article's own header contains its headline.
    is_headline = (
        boilerplate_tag == "header" and parent.mark > _NO_MARK and name in _HEADING_TAGS
    )
    if (
        marker == _AS_MAIN
        or (boilerplate_tag == "form" and marker == _AS_ARTICLE)
        or is_headline
    ):
        boilerplate_tag = None
    if not boilerplate_tag and (is_boilerplate or name in _BOILERPLATE_TAGS):
        boilerplate_tag = name

    block = (
        "prose" if name in _PROSE_TAGS else "item" if name in _LIST_TAGS else "other"
    )
    return _Element(
        name,
        parent.block if name in _INLINE_TAGS else block,
        parent.linked or name == "a",
        parent.mark if boilerplate_tag else max(marker, parent.mark),
        boilerplate_tag,
    )


def _parse_attribute_hints(attributes: str) -> tuple[int, bool]:
    """Return the content marker implied by an element's attributes, and whether it is boilerplate or hidden."""
    values = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    if (
        "hidden" in values
        or "display:none" in values.get("style", "").replace(" ", "").lower()
    ):
        return _NO_MARK, True
    if values.get("itemprop", "").lower() == "articlebody":
        return _AS_ARTICLE, False
    if values.get("role", "").lower() == "main":
        return _AS_MAIN, False
    names = " ".join(
        values.get(attribute, "") for attribute in ("class", "id", "role")
    ).split()
    name_words = (
        {word.lower() for word in _NAME_WORD_PATTERN.findall(name)} for name in names
    )
    if any(
        words & _BOILERPLATE_KEYWORDS and not words & _LAYOUT_KEYWORDS
        for words in name_words
    ):
        return _NO_MARK, True
    return (
        _BY_NAME if any(name.lower() in _CONTENT_NAMES for name in names) else _NO_MARK
    ), False
