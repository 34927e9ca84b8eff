"""Event-driven parsing of HTML into text lines and their enclosing elements."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# Tags and roles grouped by their purpose in the HTML standard.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_TEXT_TAGS = frozenset(
    "title script style template noscript iframe object svg canvas audio video select textarea button".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th
    thead tr ul""".split()
)
BOILERPLATE_TAGS = frozenset("nav aside header footer form dialog menu".split())
BOILERPLATE_ROLES = frozenset(
    "navigation banner contentinfo complementary search form menu menubar toolbar dialog alertdialog alert".split()
)
# Maps a start tag to the open elements it implicitly closes, where the standard makes the end tag optional.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Keywords commonly found in the classes and ids of boilerplate elements.
BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement advertising banner sponsor sponsored promo nav navbar navigation menu
    breadcrumb breadcrumbs pagination pager header masthead topbar toolbar footer copyright sidebar aside widget
    related recommended share sharing social cookie cookies consent gdpr notice popup modal overlay newsletter
    subscribe signup login comment comments reply replies discussion disqus""".split()
)
# Prefixes and suffixes joined to those keywords without a separator, as in "topnav" or "commentlist".
POSITION_PREFIXES = "main top bottom left right side site user".split()
CONTAINER_SUFFIXES = "area bar block box container form links list section slot unit wrap wrapper".split()
# Names with these qualifiers describe the element's context or topic, as in "has-sidebar" or "tag-ads".
QUALIFIERS = frozenset("has with no not without tag category".split())

_NAME_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_BOILERPLATE_WORD = re.compile(
    f"(?:{'|'.join(POSITION_PREFIXES)})?(?:{'|'.join(sorted(BOILERPLATE_WORDS))}){{1,2}}(?:{'|'.join(CONTAINER_SUFFIXES)})?"
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERSIZED_CHAR_REF = re.compile(r"&#\d{100,};?")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element spanning the lines from ``first_line`` (inclusive) to ``end_line`` (exclusive)."""

    tag: str
    classes: str
    parent: "Element | None"
    first_line: int
    end_line: int = 0
    block: "Element | None" = None
    hidden: bool = False
    is_link: bool = False
    is_furniture: bool = False
    is_article: bool = False

    @property
    def lines(self) -> range:
        return range(self.first_line, self.end_line)


@dataclass(slots=True)
class Line:
    """Text between two block boundaries, with its enclosing block and the tag count since the previous line."""

    text: str
    link_chars: int
    tags: int
    block: Element


def _has_boilerplate_name(names: str) -> bool:
    for name in names.split():
        words = [word.lower() for word in _NAME_WORD.findall(name)]
        if QUALIFIERS.isdisjoint(words[:-1]) and any(
            map(_BOILERPLATE_WORD.fullmatch, words)
        ):
            return True
    return False


def _has_boilerplate_attributes(
    element: Element, attributes: dict[str, str | None]
) -> bool:
    """Check whether the attributes indicate boilerplate. Heading ids are ignored, as they just repeat the text."""
    if attributes.get("role") in BOILERPLATE_ROLES or any(
        f"{name}-".startswith("data-ad-") for name in attributes
    ):
        return True
    attrs_to_check = ["class", "itemprop"]
    if element.tag not in HEADING_TAGS and element.parent.block.tag not in HEADING_TAGS:
        attrs_to_check.append("id")
    if element.tag in BLOCK_TAGS:
        if attributes.get("aria-hidden") == "true":
            return True
        if len((attributes.get("aria-label") or "").split()) <= 2:
            attrs_to_check.append("aria-label")
    return _has_boilerplate_name(
        " ".join(attributes.get(name) or "" for name in attrs_to_check)
    )


class LineParser(HTMLParser):
    """Collects a page's ``lines`` and block ``elements`` in document order, tolerating malformed markup."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        root = Element("", "", None, 0)
        root.block = root
        self.lines: list[Line] = []
        self.elements = [root]
        self._open, self._open_tags = root, Counter()
        self._pieces = []
        self._link_chars = 0
        self._tags = 0
        # Oversized character references can exceed Python's int conversion limit and are not valid code points.
        self.feed(_OVERSIZED_CHAR_REF.sub("\N{REPLACEMENT CHARACTER}", html))
        self.close()
        while self._open.parent:
            self._close_element()
        self._end_line()
        root.end_line = len(self.lines)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS or tag == "br":
            self._end_line()
        if tag in BLOCK_TAGS and not self._open.hidden:
            while (
                self._open.block.tag == "p"
                or self._open.block.tag in IMPLIED_END_TAGS.get(tag, ())
            ):
                self._close_element()
        self._tags += 1
        if tag not in VOID_TAGS:
            self._open_element(tag, dict(attrs))

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        target_depth = self._open_tags[tag] - 1
        # An inline end tag, such as an unmatched </b>, never closes a block element.
        while 0 <= target_depth < self._open_tags[tag] and (
            tag in BLOCK_TAGS or self._open.block is not self._open
        ):
            self._close_element()

    def handle_data(self, data: str) -> None:
        if not self._open.hidden:
            self._pieces.append(data)
            if self._open.is_link:
                self._link_chars += len(" ".join(data.split()))

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do; the inherited method fails on unknown keywords."""
        return self.parse_bogus_comment(start, report)

    def _open_element(self, tag: str, attributes: dict[str, str | None]) -> None:
        parent = self._open
        element = Element(tag, attributes.get("class") or "", parent, len(self.lines))
        element.hidden = parent.hidden or tag in NON_TEXT_TAGS
        element.is_link = parent.is_link or tag == "a" and "href" in attributes
        element.is_furniture = tag in BOILERPLATE_TAGS
        element.is_article = tag == "article" or tag == "main"
        if attributes.keys() - {"href"} and tag not in ("html", "body"):
            role = attributes.get("role")
            element.hidden |= "hidden" in attributes or bool(
                _HIDDEN_STYLE.search(attributes.get("style") or "")
            )
            element.is_article |= (
                role in ("main", "article")
                or attributes.get("itemprop") == "articleBody"
            )
            element.is_furniture |= _has_boilerplate_attributes(element, attributes)
        if tag in BLOCK_TAGS and not element.hidden:
            element.block = element
            self.elements.append(element)
        else:
            element.block = parent.block
            element.hidden |= (
                element.is_furniture
                and not self._open_tags["pre"]
                and not self._open_tags["code"]
            )
        self._open = element
        self._open_tags[tag] += 1

    def _close_element(self) -> None:
        element = self._open
        if element.block is element:
            self._end_line()
        element.end_line = len(self.lines)
        self._open = element.parent
        self._open_tags[element.tag] -= 1

    def _end_line(self) -> None:
        if self._pieces and not self._open.hidden:
            if text := " ".join("".join(self._pieces).split()):
                self.lines.append(
                    Line(text, self._link_chars, self._tags, self._open.block)
                )
                self._tags = 0
            self._pieces, self._link_chars = [], 0
