"""Parse HTML into blocks of visible text and track their enclosing elements."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# HTML tags grouped by how they render: block-level, void and non-text.
_BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr legend li main menu nav ol p pre section summary
    table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed frame hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    """audio button canvas datalist iframe noembed noframes noscript object script select style svg
    template textarea title video""".split()
)
# Optional end tags: maps each start tag to the elements it implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# int() rejects strings with thousands of digits, and eight already exceed the largest code point.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False)
class Element:
    """An HTML element spanning the page's blocks from ``start`` to ``end`` (exclusive)."""

    tag: str
    names: str = ""
    parent: "Element | None" = None
    is_mute: bool = False
    is_link: bool = False
    start: int = 0
    end: int = 0


@dataclass
class Block:
    """A run of text between block-level tags, with its innermost enclosing block-level element."""

    text: str
    link_density: float
    element: Element


def split_page(html: str) -> tuple[list[Block], list[Element]]:
    """Return text blocks and block-level elements in document order. Tolerates malformed HTML."""
    parser = _BlockParser()
    parser.feed(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", html.removeprefix("\ufeff")))
    parser.close()
    return parser.blocks, parser.elements


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.blocks: list[Block] = []
        self.elements: list[Element] = []
        self._container = Element("")
        self._open = [self._container]
        self._open_tags = Counter([""])
        self._text: list[str] = []
        self._link_length = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS and self._open[-1].is_mute == self._container.is_mute:
            while self._container.tag in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
                self.handle_endtag(self._container.tag)
        elif tag in ("a", "br"):
            self.handle_endtag(tag)
        if tag in _BLOCK_TAGS:
            self._end_block()
        if tag not in _VOID_TAGS:
            self._push(tag, dict(attrs))

    def handle_endtag(self, tag: str) -> None:
        if not self._open_tags[tag]:
            if tag == "br" or tag in _BLOCK_TAGS:
                self.handle_data(" ")
            return
        while self._pop().tag != tag:
            pass

    def handle_data(self, data: str) -> None:
        innermost = self._open[-1]
        if not innermost.is_mute:
            self._text.append(data)
            if innermost.is_link:
                self._link_length += len(" ".join(data.split()))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do; the base class may raise on it."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        """Finish parsing, discarding any truncated tag or comment at the end of the input."""
        if re.match("<[!/?A-Za-z]", self.rawdata):
            self.rawdata = ""
        super().close()
        self.handle_endtag("")

    def _push(self, tag: str, attributes: dict[str, str | None]) -> None:
        enclosing = self._open[-1]
        element = Element(
            tag, "", self._container, enclosing.is_mute or tag in _IGNORED_TAGS
        )
        element.is_link = enclosing.is_link or (tag == "a" and "href" in attributes)
        if attributes:
            names = map(attributes.get, ("id", "class", "role", "itemprop"))
            element.names = " ".join(filter(None, names))
            if "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
                attributes.get("style") or ""
            ):
                element.is_mute = True
        self._open.append(element)
        self._open_tags[tag] += 1
        if tag in _BLOCK_TAGS:
            element.start = len(self.blocks)
            self.elements.append(element)
            self._container = element

    def _pop(self) -> Element:
        element = self._open.pop()
        self._open_tags[element.tag] -= 1
        if element is self._container:
            self._end_block()
            element.end = len(self.blocks)
            self._container = element.parent
        return element

    def _end_block(self) -> None:
        if text := " ".join("".join(self._text).split()):
            self.blocks.append(
                Block(text, self._link_length / len(text), self._container)
            )
        self._text, self._link_length = [], 0
