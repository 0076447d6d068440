"""Parse a web page into text blocks, each with its tag path from the root."""

import re
from collections import Counter
from dataclasses import dataclass, field
from enum import IntEnum
from functools import lru_cache
from html.parser import HTMLParser
from itertools import count
from typing import NamedTuple, Self

# HTML elements, grouped by their role in text extraction.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object option script select style svg template "
    "textarea title video".split()
)
_PROSE_TAGS = frozenset(
    "address blockquote caption dd details dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup hr li "
    "ol p pre summary table tbody td tfoot th thead tr ul".split()
)
_LAYOUT_TAGS = frozenset("article body center div fieldset html main section".split())
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BLOCK_TAGS = _PROSE_TAGS | _LAYOUT_TAGS | _BOILERPLATE_TAGS
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
    "p": _BLOCK_TAGS,
}

# Keywords in class, id and role attributes that commonly indicate boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb "
    "breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright "
    "dialog disclaimer foot footer gdpr header login masthead menu modal nav navbar navigation "
    "newsletter notice pager pagination popup promo recommended related replies reply search "
    "share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
_MODIFIER_PREFIXES = ("category-", "has-", "no-", "tag-", "with-")
_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_MARKUP_PATTERN = re.compile(r"<[!/?A-Za-z]")
_MAX_NESTING_DEPTH = 256


class Region(IntEnum):
    """Semantic page region, ordered by how strongly the markup indicates main content."""

    PAGE = 0
    MAIN = 1
    ARTICLE = 2


@dataclass(eq=False, slots=True)
class TagPath:
    """The path of block elements from the root to a text node, excluding inline elements.

    ``furniture`` holds one label for each element on the path that is marked as boilerplate,
    such as ``nav`` or ``comments``.
    """

    tag: str = ""
    parent: "TagPath | None" = None
    depth: int = 0
    is_layout: bool = True
    region: Region = Region.PAGE
    furniture: tuple[str, ...] = ()
    _children: dict[tuple[str, str], "TagPath"] = field(default_factory=dict)

    def child(self, tag: str, attr_text: str = "") -> Self:
        """Return the child path, shared by elements with the same tag and class/id/role text."""
        if self.depth == _MAX_NESTING_DEPTH:
            return self.parent.child(tag, attr_text)
        if (tag, attr_text) not in self._children:
            region = self.region
            boilerplate_labels = self.furniture
            if tag == "main":
                region = max(region, Region.MAIN)
                boilerplate_labels = ()
            elif tag == "article":
                region = Region.ARTICLE
            elif tag == "h1" and boilerplate_labels == ("header",) and region:
                boilerplate_labels = ()
            boilerplate_labels += _get_boilerplate_labels(tag, attr_text)
            is_layout = tag not in _PROSE_TAGS or tag == "td" and bool(attr_text)
            path = TagPath(
                tag, self, self.depth + 1, is_layout, region, boilerplate_labels
            )
            self._children[tag, attr_text] = path
        return self._children[tag, attr_text]


class Block(NamedTuple):
    """A text block. ``box`` identifies its parent container; ``n_linked`` is its link text length."""

    path: TagPath
    box: int
    text: str
    n_linked: int


def extract_text_blocks(html: str) -> list[Block]:
    """Return visible, non-empty blocks in page order, with entities decoded and whitespace collapsed."""
    parser = _BlockParser()
    parser.feed(html)
    # Leftover input that starts like markup is a truncated tag or comment, so don't flush it as text.
    if not _MARKUP_PATTERN.match(parser.rawdata):
        parser.close()
    parser.end_block()
    return parser.blocks


@lru_cache(maxsize=4096)
def _get_boilerplate_labels(tag: str, attr_text: str) -> tuple[str, ...]:
    if tag in _BOILERPLATE_TAGS:
        return (tag,)
    if tag in ("html", "body", "main"):
        return ()
    filtered = " ".join(
        name for name in attr_text.split() if not name.startswith(_MODIFIER_PREFIXES)
    )
    return tuple(
        sorted(
            _BOILERPLATE_KEYWORDS.intersection(
                map(str.lower, _WORD_PATTERN.findall(filtered))
            )
        )[:1]
    )


class _OpenElement(NamedTuple):
    tag: str
    path: TagPath
    is_unseen: bool
    in_link: bool
    boxes: tuple[int, int]


class _BlockParser(HTMLParser):
    """Collects text blocks, closing unclosed elements and ignoring unmatched end tags like a browser."""

    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self._open = [_OpenElement("", TagPath(), False, False, (0, 0))]
        self._numbers = count(1)
        self._n_open: Counter[str] = Counter()
        self._texts: list[str] = []
        self._n_linked = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            while tag in _IMPLICITLY_CLOSED_BY.get(
                parent_tag := self._open[-1].path.tag, ()
            ):
                self.handle_endtag(parent_tag)
            self.end_block()
        if tag in _VOID_TAGS:
            self._texts.append(" " if tag == "br" else "")
            return
        _, path, is_hidden, in_link, container_ids = self._open[-1]
        attr_map = {name: value or "" for name, value in attrs}
        # Ignore the ids of headings and paragraphs: they are anchors derived from the text itself.
        keys = (
            ("class", "role")
            if tag in _PROSE_TAGS and tag != "ul"
            else ("class", "id", "role")
        )
        attr_text = re.sub(
            r"\d+", "", " ".join(attr_map[key] for key in keys if key in attr_map)
        )
        is_hidden |= tag in _HIDDEN_TAGS or "hidden" in attr_map
        is_hidden |= "style" in attr_map and bool(
            _HIDDEN_STYLE_PATTERN.search(attr_map["style"])
        )
        if tag in _BLOCK_TAGS:
            path = path.child(tag, attr_text)
            container_ids = (container_ids[1], next(self._numbers))
        elif attr_text and not self._n_open["code"]:
            is_hidden |= bool(_get_boilerplate_labels(tag, attr_text))
        in_link |= tag == "a" and "href" in attr_map
        self._open.append(_OpenElement(tag, path, is_hidden, in_link, container_ids))
        self._n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        closed_tag = None
        while self._n_open[tag] and closed_tag != tag:
            if self._open[-1].tag in _BLOCK_TAGS:
                self.end_block()
            closed_tag = self._open.pop().tag
            self._n_open[closed_tag] -= 1

    def handle_data(self, data: str) -> None:
        if not self._open[-1].is_unseen:
            self._texts.append(data)
            if self._open[-1].in_link:
                self._n_linked += len(data.strip())

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        return self.parse_bogus_comment(start, report)

    def end_block(self) -> None:
        if text := " ".join("".join(self._texts).split()):
            element = self._open[-1]
            n_link_chars = min(self._n_linked, len(text))
            self.blocks.append(
                Block(element.path, element.boxes[0], text, n_link_chars)
            )
        self._texts, self._n_linked = [], 0
