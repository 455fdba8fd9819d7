"""Split HTML into leaf blocks: runs of visible text with no block element boundary inside them."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# Elements that start and end a block.
BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody
    td tfoot th thead tr ul""".split()
)
# Elements that have no end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is excluded from the page text.
_IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
# Maps a start tag to the open elements it implicitly closes, since their end tags are optional.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
_NAMING_ATTRIBUTES = ("class", "id", "role")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NAME_TOKEN_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# HTMLParser raises on character references with thousands of digits. Valid code points have at most seven.
_OVERLONG_CHARREF_PATTERN = re.compile("&#[0-9]{100,};?")


@dataclass(eq=False, repr=False, slots=True)
class Element:
    """A block element spanning `blocks[start:end]`. `names` holds the tokens of its class, id and role attributes."""

    tag: str
    names: frozenset[str]
    parent: "Element | None"
    start: int
    end: int = 0


class Block(NamedTuple):
    """A block's whitespace-normalized text, its containing element, and the fraction of its text inside links."""

    text: str
    element: Element
    link_share: float


class Page(NamedTuple):
    """A page's blocks and block elements, both in document order. The first element is a synthetic root."""

    blocks: list[Block]
    elements: list[Element]


def parse_page(html: str) -> Page:
    """Parse any string as HTML, tolerating unclosed and unmatched tags. Character references are decoded.

    A single `<br>` inside a block counts as whitespace, and two in a row end the block.
    """
    parser = _BlockParser()
    parser.feed(_OVERLONG_CHARREF_PATTERN.sub("�", html))
    parser.close()
    return parser.page


def _names(attributes: dict[str, str]) -> frozenset[str]:
    attribute_text = " ".join(
        [value for name, value in attributes.items() if name in _NAMING_ATTRIBUTES]
    )
    return frozenset(map(str.lower, _NAME_TOKEN_PATTERN.findall(attribute_text)))


def _is_hidden(tag: str, attributes: dict[str, str]) -> bool:
    """Check whether an element is hidden. `html` and `body` are exempt: pages only hide them until a script runs."""
    hidden = (
        "hidden" in attributes
        or "style" in attributes
        and _HIDDEN_STYLE_PATTERN.search(attributes["style"])
    )
    return bool(hidden) and tag not in ("html", "body")


class _OpenElement(NamedTuple):
    tag: str
    element: Element
    silent: bool
    linked: bool


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        root = Element("", frozenset(), None, 0)
        self.page = Page([], [root])
        self._open = [_OpenElement("", root, False, False)]
        self._open_tags = Counter()
        self._texts = []
        self._linked_length = 0
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS and not self._within_silent_inline():
            self._end_block()
            while self._open[-1].element.tag in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
                self._close_top()
        if tag == "br":
            self._break_line()
        if tag in _VOID_TAGS:
            return
        parent = self._open[-1]
        attributes = {name: value or "" for name, value in attrs}
        element = parent.element
        if tag in BLOCK_TAGS:
            element = Element(tag, _names(attributes), element, len(self.page.blocks))
            self.page.elements.append(element)
        skip_text = parent.silent or tag in _IGNORED_TAGS or _is_hidden(tag, attributes)
        self._open.append(
            _OpenElement(
                tag,
                element,
                skip_text,
                parent.linked or tag == "a" and "href" in attributes,
            )
        )
        self._open_tags[self._scope(tag, element)] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._open_tags[self._scope(tag, self._open[-1].element)]:
            while self._close_top() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self._open[-1].silent:
            self._texts.append(data)
            self._after_break = self._after_break and data.isspace()
            if self._open[-1].linked:
                self._linked_length += len(" ".join(data.split()))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip `<![...>` as a comment, as browsers do. The default implementation may raise an error."""
        return self.parse_bogus_comment(i)

    def close(self) -> None:
        # Unparsed input that starts like markup is a truncated tag or comment, so don't flush it as text.
        if not re.match("<[A-Za-z/!?]", self.rawdata):
            super().close()
        while self._open:
            self._close_top()

    @staticmethod
    def _scope(tag: str, element: Element) -> tuple[str, Element | None]:
        """Return the open-tag key. Inline tags are scoped to their block so they cannot close a block opened later."""
        return tag, None if tag in BLOCK_TAGS or tag in _IGNORED_TAGS else element

    def _within_silent_inline(self) -> bool:
        return self._open[-1].silent and self._open[-1].tag not in BLOCK_TAGS

    def _close_top(self) -> str:
        top = self._open[-1]
        if top.tag == top.element.tag:
            if not top.silent:
                self._end_block()
            top.element.end = len(self.page.blocks)
        self._open_tags[self._scope(top.tag, top.element)] -= 1
        return self._open.pop().tag

    def _break_line(self) -> None:
        if not self._open[-1].silent:
            if self._after_break:
                self._end_block()
            self._texts.append(" ")
            self._after_break = True

    def _end_block(self) -> None:
        if text := " ".join("".join(self._texts).split()):
            self.page.blocks.append(
                Block(text, self._open[-1].element, self._linked_length / len(text))
            )
        self._texts, self._linked_length, self._after_break = [], 0, False
