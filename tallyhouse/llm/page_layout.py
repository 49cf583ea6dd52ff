"""Markup heuristics for detecting boilerplate blocks and locating a page's main article."""

import re
from collections.abc import Callable, Iterable
from itertools import accumulate

from tallyhouse.llm.page_blocks import Block, Element

# Tags and id, class and role keywords that commonly identify page sections.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert adverts advertisement advertising alert banner breadcrumb
    breadcrumbs byline comment commentlist comments complementary consent contentinfo cookie cookies
    copyright dialog disclaimer discussion foot footer gdpr header login masthead menu modal nav
    navbar navigation newsletter notice pager pagination popup promo recommended related replies
    reply respond share sharing side sidebar signup social sponsor sponsored subscribe toolbar
    topbar widget""".split()
)
_CONTENT_WORDS = frozenset("article content entry main post story".split())
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Generated names (x7ad3f) and state classes (has-sidebar) do not describe an element's purpose.
_IGNORED_NAME_PATTERN = re.compile(
    r"(?<!\S)(?:(?:has|with|no|tag|category)[-_]|\S*?\d[A-Za-z])\S*"
)


def find_boilerplate(blocks: list[Block], elements: list[Element]) -> list[bool]:
    """Flag each block that is inside boilerplate, such as a menu, footer, advert, form or comment.

    Elements that wrap most of the page are exempt, as is an article or article header that
    contains a headline.
    """
    text_length = _make_range_sum(len(block.text) for block in blocks)
    headline_count = _make_range_sum(block.element.tag == "h1" for block in blocks)
    total_text_length = sum(len(block.text) for block in blocks)
    depth_changes = [0] * (len(blocks) + 1)
    for element in filter(_is_boilerplate, elements):
        has_headline = headline_count(element) > 0
        max_text_ratio = 0.5 if has_headline else 0.9 if element.tag == "form" else 1
        is_article_part = element.tag in ("article", "main") or _is_content(
            element.parent
        )
        if (
            text_length(element) > max_text_ratio * total_text_length
            or has_headline
            and is_article_part
        ):
            continue
        depth_changes[element.start] += 1
        depth_changes[element.end] -= 1
    return [depth > 0 for depth in accumulate(depth_changes[:-1])]


def find_article(
    blocks: list[Block], elements: list[Element], content_lengths: list[int]
) -> range | None:
    """Return the block range of the main article, or None if there is no clear container.

    ``content_lengths`` holds the length of each candidate main-text block, and 0 for the others.
    Prefers an ``article``, then an element marked as main content, then a headline ancestor.
    """
    content_length = _make_range_sum(content_lengths)
    block_count = _make_range_sum(map(bool, content_lengths))
    total_length = sum(content_lengths)
    h1_indices = (
        i
        for i, block in enumerate(blocks)
        if content_lengths[i] and block.element.tag == "h1"
    )
    # The site name may also be an h1, but it is followed by navigation rather than body text.
    headline_idx = max(
        h1_indices, key=lambda i: sum(content_lengths[i + 1 : i + 5]), default=None
    )
    ancestors = (
        [] if headline_idx is None else _get_ancestors(blocks[headline_idx].element)
    )
    ancestors = [element for element in ancestors if block_count(element) > 1]

    large_elements = [
        element for element in elements if 3 * content_length(element) > total_length
    ]
    large_elements.sort(key=content_length, reverse=True)
    candidates = [
        *(
            element
            for element in ancestors + large_elements
            if element.tag == "article"
        ),
        *filter(_is_content, large_elements),
        *(
            element
            for element in ancestors
            if min(block_count(element), 3)
            * (content_length(element) - content_lengths[headline_idx])
            > total_length
        ),
    ]
    if not candidates:
        return None
    parts = [
        part
        for part in elements
        if _is_article_continuation(candidates[0], part, blocks, content_lengths)
    ]
    first, last = parts[0], parts[-1]
    follows_headline = headline_idx is not None and not any(
        content_lengths[headline_idx + 1 : first.start]
    )
    return range(
        min(headline_idx, first.start) if follows_headline else first.start, last.end
    )


def _is_article_continuation(
    article: Element, other: Element, blocks: list[Block], content_lengths: list[int]
) -> bool:
    """Match the article itself, siblings with the same names, or later paragraph-heavy siblings."""
    if (other.parent, other.tag) != (article.parent, article.tag):
        return False
    if other is article or other.names and other.names == article.names:
        return True
    content_elements = [
        blocks[i].element for i in range(other.start, other.end) if content_lengths[i]
    ]
    paragraph_count = sum(
        element.tag == "p" and element.parent is other for element in content_elements
    )
    can_continue = other.start > article.start and not _is_content(article)
    return can_continue and paragraph_count >= max(2, 0.75 * (other.end - other.start))


def _make_range_sum(values: Iterable[int]) -> Callable[[Element], int]:
    prefix_sums = [0, *accumulate(values)]
    return lambda element: prefix_sums[element.end] - prefix_sums[element.start]


def _get_ancestors(element: Element) -> list[Element]:
    ancestors = []
    while (element := element.parent).tag not in ("", "body"):
        ancestors.append(element)
    return ancestors


def _has_name_keyword(element: Element, keywords: frozenset[str]) -> bool:
    if not element.names or element.tag == "body":
        return False
    name_tokens = _NAME_WORD_PATTERN.findall(
        _IGNORED_NAME_PATTERN.sub("", element.names)
    )
    return not keywords.isdisjoint(map(str.lower, name_tokens))


def _is_boilerplate(element: Element) -> bool:
    return element.tag in _BOILERPLATE_TAGS or _has_name_keyword(
        element, _BOILERPLATE_WORDS
    )


def _is_content(element: Element) -> bool:
    return element.tag in ("article", "main") or _has_name_keyword(
        element, _CONTENT_WORDS
    )
