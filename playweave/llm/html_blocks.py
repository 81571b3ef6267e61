"""Split an HTML page into the leaf text blocks of its DOM, tolerating malformed markup."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# Elements that do not end the surrounding text block.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label mark "
    "nobr picture q rp rt ruby s samp small source span strike strong sub sup time tt u var "
    "wbr".split()
)
# Elements that end a paragraph or heading. Any other element inside one, such as a formula or a
# custom element, is treated as inline.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body button caption center dd details dialog dir div dl dt "
    "fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu "
    "nav ol p pre search section summary table tbody td tfoot th thead tr ul".split()
)
_PROSE_TAGS = frozenset("h1 h2 h3 h4 h5 h6 p".split())
# Void elements, and wrappers that carry no information about the blocks inside them.
_NON_CONTAINER_TAGS = frozenset(
    "area base body col embed head hr html link meta param track".split()
)
# Elements whose content is not readable page text.
_SKIPPED_TAGS = frozenset(
    "audio canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
# Maps a start tag to the open tags it implicitly closes and the scope tags that stop the search.
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
}
# Search at most this many open elements for an implied end tag, which keeps parsing linear.
_MAX_UNCLOSED_TAGS = 32
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# References this long can exceed Python's int conversion limit and are not valid code points.
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#\d{100,};?")


@dataclass(eq=False)
class Element:
    """A block-level element. `names` holds its class, id and role attributes."""

    tag: str
    names: str = ""
    is_hidden: bool = False
    parent: "Element | None" = None


@dataclass(frozen=True)
class Block:
    """The text between two block boundaries, with whitespace collapsed."""

    text: str
    element: Element
    link_share: float


@dataclass(frozen=True)
class Page:
    """A page's blocks and elements in document order. The first element is the root."""

    title: str
    blocks: list[Block]
    elements: list[Element]


def parse_page(html: str | None) -> Page:
    """Parse a full page, decoding character references. Null is treated as an empty page."""
    parser = _BlockParser()
    parser.feed(_OVERLONG_CHAR_REF_PATTERN.sub("�", html or ""))
    parser.close()
    return Page(" ".join("".join(parser.title).split()), parser.blocks, parser.elements)


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.title: list[str] = []
        self.blocks: list[Block] = []
        self.elements = [Element("body")]
        self._open = [*self.elements]
        self._n_open: Counter[str] = Counter()
        self._unread: str | None = None
        self._n_open_unread: Counter[str] = Counter()
        self._parts: list[str] = []
        self._in_link, self._link_chars = False, 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._unread:
            self._n_open_unread[tag] += 1
        elif tag in _SKIPPED_TAGS:
            self._unread, self._n_open_unread = tag, Counter([tag])
        elif tag == "br":
            self._parts.append(" ")
        elif tag == "a":
            self._in_link = any(name == "href" for name, _ in attrs)
        elif tag in _BLOCK_TAGS or not (
            tag in _INLINE_TAGS or self._open[-1].tag in _PROSE_TAGS
        ):
            self._end_block()
            self._end_implied(tag)
            if tag not in _NON_CONTAINER_TAGS:
                self._begin(tag, dict(attrs))

    def handle_endtag(self, tag: str) -> None:
        if self._unread and self._n_open_unread[tag]:
            self._n_open_unread[tag] -= 1
            if not self._n_open_unread[self._unread]:
                self._unread = None
        elif tag == "a":
            self._in_link = False
        elif self._n_open[tag] or (tag == "p" and not self._unread):
            self._end_block()
            # An unclosed skipped element, such as <video> or <svg>, ends with its parent.
            self._in_link, self._unread = False, None
            if self._n_open[tag]:
                self._end(tag)

    def handle_data(self, data: str) -> None:
        if self._unread == "title":
            self.title.append(data)
        elif not self._unread:
            self._parts.append(data)
            self._link_chars += len(data.strip()) if self._in_link else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse `<![...>` as a comment, as browsers do; the base class raises on unknown types."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        self._end_block()

    def _begin(self, tag: str, attributes: dict[str, str | None]) -> None:
        names = " ".join(filter(None, map(attributes.get, ("class", "id", "role"))))
        is_hidden = "hidden" in attributes or bool(
            _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
        )
        self.elements.append(Element(tag, names, is_hidden, self._open[-1]))
        self._open.append(self.elements[-1])
        self._n_open[tag] += 1

    def _end(self, tag: str) -> None:
        """Close the innermost open element with this tag and any unclosed descendants."""
        while True:
            closed_tag = self._open.pop().tag
            self._n_open[closed_tag] -= 1
            if closed_tag == tag:
                return

    def _end_implied(self, tag: str) -> None:
        if self._n_open["p"]:
            self._end("p")
        end_tags, scope_tags = _IMPLIED_END_TAGS.get(tag, ((), ()))
        if any(self._n_open[t] for t in end_tags):
            open_tags = (
                element.tag for element in reversed(self._open[-_MAX_UNCLOSED_TAGS:])
            )
            nearest = next(
                (t for t in open_tags if t in end_tags or t in scope_tags), None
            )
            if nearest in end_tags:
                self._end(nearest)

    def _end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self.blocks.append(
                Block(text, self._open[-1], min(1, self._link_chars / len(text)))
            )
        self._parts, self._link_chars = [], 0
