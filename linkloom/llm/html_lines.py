"""Event-driven parsing of HTML into lines: text blocks with their tag counts."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# Tags grouped by their semantics in the HTML standard.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu "
    "nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INVISIBLE_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template "
    "textarea title video".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
# Open elements that each start tag implicitly closes, in addition to an open paragraph.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Keywords in class, id and role attributes that commonly indicate boilerplate.
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog footer header masthead menu modal "
    "nav navbar navigation newsletter notice pager pagination popup promo recommended related "
    "replies reply share sharing sidebar signup social sponsor sponsored subscribe toolbar "
    "widget".split()
)
ARTICLE_TAGS = frozenset({"article", "main"})

_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element and the state it inherits from its ancestors.

    ``furniture``, ``article`` and ``block`` are the nearest boilerplate, article and block-level
    ancestors, including the element itself. It spans ``first_line`` to ``end_line`` (exclusive).
    """

    tag: str
    parent: Element | None = None
    unseen: bool = False
    furniture: Element | None = None
    article: Element | None = None
    block: Element | None = None
    first_line: int = 0
    end_line: int = 0


@dataclass(frozen=True, slots=True)
class Line:
    """A block's text, its non-link text ratio and the number of tags since the previous line."""

    text: str
    plain_share: float
    n_tags: int
    block: Element


class _LineParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self._top = Element("")
        self._top.block = self._top
        self._open: Counter[str] = Counter()
        self._parts: list[str] = []
        self._n_tags = self._n_linked = 0
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if (
            tag in BLOCK_TAGS
            and not self._top.unseen
            or tag == "br"
            and self._after_break
        ):
            self._end_line()
        if tag in BLOCK_TAGS:
            while (
                self._top.block.tag == "p"
                or self._top.block.tag in IMPLIED_END_TAGS.get(tag, ())
            ):
                self._close(self._top.block.tag)
        elif tag == "a" == self._top.tag:
            self._close(tag)
        self._n_tags += 1
        if tag == "br":
            self._parts.append(" ")
            self._after_break = True
        elif tag not in VOID_TAGS:
            self._top = self._element(tag, dict(attrs))
            self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._open[tag]:
            self._n_tags += 1
            self._close(tag)
        elif tag == "p":
            self._end_line()

    def handle_data(self, data: str) -> None:
        current = self._top
        # Inline boilerplate, such as a span with a boilerplate class, is dropped here.
        if not current.unseen and current.furniture is current.block.furniture:
            self._parts.append(data)
            self._n_linked += len(data) if self._open["a"] else 0
            self._after_break &= data.isspace()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do; the inherited method fails on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        while self._top.parent:
            self._close(self._top.tag)
        self._end_line()
        self._top.end_line = len(self.lines)

    def _element(self, tag: str, attrs: dict[str, str | None]) -> Element:
        parent = self._top
        is_hidden = (
            "hidden" in attrs
            or _HIDDEN_STYLE_PATTERN.search(attrs.get("style") or "") is not None
        )
        element = Element(
            tag, parent, parent.unseen or is_hidden or tag in INVISIBLE_TAGS
        )
        element.first_line = len(self.lines)
        element.block = element if tag in BLOCK_TAGS else parent.block
        element.article = element if tag in ARTICLE_TAGS else parent.article
        is_boilerplate = (
            tag in BOILERPLATE_TAGS or bool(attrs) and _has_boilerplate_name(tag, attrs)
        )
        element.furniture = element if is_boilerplate else parent.furniture
        return element

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag`` and any unclosed descendants."""
        while True:
            element = self._top
            if element.block is element and not element.unseen:
                self._end_line()
            element.end_line = len(self.lines)
            self._open[element.tag] -= 1
            self._top = element.parent
            if element.tag == tag:
                return

    def _end_line(self) -> None:
        raw_text = "".join(self._parts)
        if text := " ".join(raw_text.split()):
            non_link_ratio = 1 - self._n_linked / len(raw_text)
            self.lines.append(Line(text, non_link_ratio, self._n_tags, self._top.block))
            self._n_tags = 0
        self._parts, self._n_linked, self._after_break = [], 0, False


def _has_boilerplate_name(tag: str, attrs: dict[str, str | None]) -> bool:
    if tag in ("html", "body", "main"):
        return False
    attr_values = " ".join(attrs.get(name) or "" for name in ("class", "id", "role"))
    return any(
        token.lower() in BOILERPLATE_KEYWORDS
        for token in _NAME_TOKEN_PATTERN.findall(attr_values)
    )


def parse_html_lines(html: str) -> list[Line]:
    """Return a page's visible text blocks in order, tolerating unclosed and unmatched tags."""
    parser = _LineParser()
    parser.feed(html)
    parser.close()
    return parser.lines
