"""Extract text lines from HTML, with blank lines separating the page's sections."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass
from enum import IntEnum
from itertools import filterfalse, takewhile
from typing import NamedTuple

# Matches comments, raw text elements, tags and declarations. As in a browser, unterminated
# markup extends to the end of the page, so the scan never has to backtrack.
_MARKUP_RE = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(?P<raw>script|style|title|textarea|iframe|noscript)(?=[\s>])
        (?:[^<>]*/>|.*?(?:</(?P=raw)\s*>|\Z))
      | <(?P<closing>/?)(?P<tag>[a-z][^\s/>]*)
        (?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)
      | <[!?][^>]*(?:>|\Z)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_RE = re.compile(r"""([\w-]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
# Eight digits already exceed the Unicode range, and int() rejects thousands of digits.
_LONG_CHAR_REF_RE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

# HTML tags by role: void elements, elements that start a new line, elements that split a page
# into sections, and boilerplate elements that never contain the main content.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_LINE_BREAK_TAGS = frozenset(
    "address blockquote br caption dd details dl dt figcaption figure h1 h2 h3 h4 h5 h6 header hr"
    " li ol p pre summary table tbody tfoot th thead tr ul".split()
)
_SECTION_TAGS = frozenset(
    "article aside body center div footer form main nav section td".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form menu nav object select svg template video".split()
)

# Keywords that commonly mark boilerplate in a class, id or role. Asides may contain their own
# articles, while the general boilerplate keywords also appear on whole-page wrappers.
_ASIDE_WORDS = frozenset(
    "comment comments complementary disqus discussion recommended related replies reply teaser"
    " trending".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs byline consent"
    " contentinfo cookie cookies copyright foot footer gdpr login masthead menu modal nav navbar"
    " navigation newsletter notice pager pagination popup promo search share sharing side sidebar"
    " signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
# Modifier classes such as `has-sidebar` or `comments-open` do not identify an element's role.
_MODIFIER_CLASS_RE = re.compile(
    r"^(?:has|with|no|tag|category|layout)[-_]|[-_](?:open|closed|enabled|disabled|free|layout)$"
)
_HEADER_WORDS = frozenset({"banner", "header", "masthead"})
_HIDDEN_STYLE_RE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


class ContentSignal(IntEnum):
    """How strongly the markup indicates that text is the page's main content."""

    NONE, MAIN, ARTICLE = range(3)


_CONTENT_SIGNALS = {"main": ContentSignal.MAIN, "article": ContentSignal.ARTICLE}


class _StripReason(IntEnum):
    """Why an element is stripped. Lower values are easier to override."""

    NONE, NAMED, TAGGED, ASIDE = range(4)


class Line(NamedTuple):
    """A block of text. `length` excludes link text."""

    text: str = ""
    length: int = 0
    claim: ContentSignal = ContentSignal.NONE


@dataclass
class _Element:
    """Parser state for an open element, including state inherited from its ancestors."""

    tag: str = "html"
    stripped: _StripReason = _StripReason.NONE
    claim: ContentSignal = ContentSignal.NONE
    in_link: bool = False
    divides: bool = False
    has_blocks: bool = False
    first_line: int = 0


def extract_lines(page: str, gap: int) -> list[Line]:
    """Return the page's text blocks in order, with `gap` blank lines around each section."""
    extractor, position = _LineExtractor(gap), 0
    for match in _MARKUP_RE.finditer(page):
        extractor.add_text(page[position : match.start()])
        position = match.end()
        closing, tag, attributes = match.group("closing", "tag", "attributes")
        if closing:
            extractor.close(tag.lower())
        elif tag:
            extractor.open(tag.lower(), attributes.lower())
    extractor.add_text(page[position:])
    extractor.end_line()
    return extractor.lines


class _LineExtractor:
    """Tracks open elements and collects text lines, tolerating unclosed and unmatched tags."""

    def __init__(self, gap: int) -> None:
        self.lines: list[Line] = []
        self._gap = [Line()] * gap
        self._open = [_Element()]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._linked = 0
        self._after_title: int | None = None

    def add_text(self, text: str) -> None:
        if text and not self._open[-1].stripped:
            decoded = html.unescape(_LONG_CHAR_REF_RE.sub(r"&#\1", text))
            self._pieces.append(decoded)
            if self._open[-1].in_link:
                self._linked += len(" ".join(decoded.split()))

    def open(self, tag: str, attributes: str) -> None:
        is_block = tag in _LINE_BREAK_TAGS or tag in _SECTION_TAGS
        if is_block:
            self.end_line()
        if is_block and tag != "br" and self._open_tags["p"]:
            self.close("p")
        if tag == "a" or (
            tag in ("li", "td", "th", "dd", "dt") and self._open[-1].tag == tag
        ):
            self.close(tag)
        parent = self._open[-1]
        if tag == "h1" and parent.stripped == _StripReason.NAMED:
            self._restore_wrappers()
        element = _make_child_element(parent, tag, attributes)
        if is_block and not parent.has_blocks and not element.stripped:
            parent.has_blocks = True
            # Keep a title with the next section, unless that section starts with its own heading.
            if parent.first_line != self._after_title or tag in ("h1", "h2"):
                self._mark_edge(parent, parent.first_line)
        if tag in _VOID_TAGS or (attributes.endswith("/") and tag != "a"):
            return
        if element.claim > parent.claim:
            element.has_blocks = True
            self._mark_edge(element, len(self.lines))
        element.first_line = len(self.lines)
        self._open.append(element)
        self._open_tags[tag] += 1

    def close(self, tag: str) -> None:
        if tag in _LINE_BREAK_TAGS or tag in _SECTION_TAGS:
            self.end_line()
        while self._open_tags[tag]:
            element = self._open.pop()
            self._open_tags[element.tag] -= 1
            if element.has_blocks:
                self._mark_edge(element, len(self.lines))
            if element.tag == "h1" and not element.stripped and self._open[-1].divides:
                self._after_title = len(self.lines)
            if element.tag == tag:
                break

    def end_line(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            non_link_length = len(text) - self._linked
            signal = self._open[-1].claim
            is_menu = non_link_length < self._linked and signal < ContentSignal.ARTICLE
            self.lines.append(Line(text, 0 if is_menu else non_link_length, signal))
        self._pieces, self._linked = [], 0

    def _mark_edge(self, element: _Element, index: int) -> None:
        """Insert a gap at the boundary of a section that has blocks or is marked as main content."""
        if (
            element.divides
            and not element.stripped
            and index
            and self.lines[index - 1].text
        ):
            self.lines[index:index] = self._gap

    def _restore_wrappers(self) -> None:
        """Stop stripping the page title's ancestors, even if they match boilerplate keywords."""
        for element in takewhile(
            lambda ancestor: ancestor.stripped, reversed(self._open)
        ):
            element.stripped = _StripReason.NONE


def _make_child_element(parent: _Element, tag: str, attributes: str) -> _Element:
    attrs = {
        name: "".join(groups) for name, *groups in _ATTRIBUTE_RE.findall(attributes)
    }
    signal = _CONTENT_SIGNALS.get(tag) or _CONTENT_SIGNALS.get(
        attrs.get("role"), ContentSignal.NONE
    )
    strip_reason = max(parent.stripped, _get_strip_reason(parent, tag, attrs))
    # Only top-level <section> tags split the page, so an article's sections stay together.
    is_section = (
        parent.tag in ("html", "body") if tag == "section" else tag in _SECTION_TAGS
    )
    return _Element(
        tag,
        stripped=(
            _StripReason.NONE
            if signal and strip_reason < _StripReason.ASIDE
            else strip_reason
        ),
        claim=max(parent.claim, signal),
        in_link=(parent.in_link and not signal) or (tag == "a" and "href" in attrs),
        divides=is_section and parent.claim < ContentSignal.ARTICLE,
    )


def _get_strip_reason(
    parent: _Element, tag: str, attrs: dict[str, str]
) -> _StripReason:
    words: set[str] = set()
    if attrs and (tag in _LINE_BREAK_TAGS or tag in _SECTION_TAGS) and tag != "body":
        names = " ".join(
            attrs.get(name, "") for name in ("class", "id", "role")
        ).split()
        words.update(
            re.findall(
                "[a-z0-9]+", " ".join(filterfalse(_MODIFIER_CLASS_RE.search, names))
            )
        )
    in_article = parent.claim == ContentSignal.ARTICLE
    is_hidden = "hidden" in attrs or _HIDDEN_STYLE_RE.search(attrs.get("style", ""))
    # Per the HTML standard, treat a nested article as a comment on the outer article.
    is_comment = tag == "article" and in_article
    if is_hidden or is_comment or tag in ("aside", "template") or words & _ASIDE_WORDS:
        return _StripReason.ASIDE
    if tag in _BOILERPLATE_TAGS or (
        (tag == "header" or words & _HEADER_WORDS) and not parent.claim
    ):
        return _StripReason.TAGGED
    return _StripReason.NAMED if words & _BOILERPLATE_WORDS else _StripReason.NONE
