"""Parse a web page into a tree of block elements over a flat list of text blocks.

The parser accepts any input and runs in linear time without recursion. Optional end tags are
implied, unmatched end tags are ignored, and elements still open at the end of input are closed.
An unclosed link or menu does not extend over the article: an unclosed inline element ends with
its block, and unclosed boilerplate ends where the content begins.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

from earshot.llm.page_roles import (
    ARTICLE,
    CONTENT_ROLES,
    FURNITURE,
    HEADINGS,
    PLAIN,
    SIDE_ROLES,
    SUSPECT,
    Traits,
    traits_of,
)
from earshot.operators.markup import VOID_TAGS, markup_pattern

# Block tags that structure body text, followed by those that only group other blocks.
TEXT_TAGS = HEADINGS | set(
    "blockquote caption dd dl dt figcaption figure li ol p pre table tbody tfoot thead tr ul".split()
)
_BLOCK_TAGS = TEXT_TAGS | set(
    "address article aside center details dialog div fieldset footer form header hgroup hr legend main menu nav"
    " section summary td th".split()
)
# Open elements that each start tag implicitly closes. Every block tag also closes an open paragraph or heading.
_IMPLICITLY_CLOSED_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead", "tbody"},
}
_MARKUP_PATTERN = markup_pattern(
    "script", "style", "title", "textarea", "iframe", "noscript", "noembed", "noframes"
)


@dataclass(eq=False)
class Element:
    """A block element spanning the page's text blocks from ``start`` (inclusive) to ``end`` (exclusive)."""

    tag: str
    traits: Traits
    parent: Element | None
    start: int
    end: int = 0
    lacks_end_tag: bool = False


class Block(NamedTuple):
    """A run of whitespace-normalized text, with its link character count and its parent element."""

    text: str
    linked: int
    owner: Element


class Page(NamedTuple):
    """A parsed page. Both lists are in document order, so the root is first and parents precede their children."""

    elements: list[Element]
    blocks: list[Block]


class _InlineElement(NamedTuple):
    """An open inline element, with the flags that apply to its text and the block depth at its start tag."""

    tag: str
    depth: int
    in_link: bool
    is_muted: bool
    lacks_end_tag: bool = False


def _safe_unescape(text: str) -> str:
    try:
        return unescape(text)
    except ValueError:
        # Python rejects numeric character references with thousands of digits.
        return text


def _find_unclosed_tags(tag_names: Sequence[str]) -> set[int]:
    """Return the indices of start tags that have no matching end tag."""
    open_by_tag = defaultdict(list)
    for index, name in enumerate(tag_names):
        if not name.startswith("/"):
            open_by_tag[name].append(index)
        elif stack := open_by_tag.get(name[1:]):
            stack.pop()
    return {index for stack in open_by_tag.values() for index in stack}


class _TreeBuilder:
    def __init__(self) -> None:
        self.page = Page([Element("body", Traits(PLAIN), None, 0)], [])
        self._open = self.page.elements[:]
        self._inlines = [_InlineElement("", 0, False, False)]
        self._n_open: Counter[str] = Counter()
        self._n_inline: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._linked = 0
        self._after_break = False
        self._has_article = False

    def text(self, raw: str) -> None:
        inline = self._inlines[-1]
        if not inline.is_muted:
            text = _safe_unescape(raw)
            self._pieces.append(text)
            self._after_break &= text.isspace()
            if inline.in_link:
                self._linked += len(" ".join(text.split()))

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.page.blocks.append(Block(text, self._linked, self._open[-1]))
        self._pieces, self._linked = [], 0

    def _close_element(self) -> str:
        element = self._open.pop()
        element.end = len(self.page.blocks)
        self._n_open[element.tag] -= 1
        while self._inlines[-1].depth > len(self._open):
            self._close_inline()
        return element.tag

    def _close_inline(self) -> str:
        tag = self._inlines.pop().tag
        self._n_inline[tag] -= 1
        return tag

    def _line_break(self) -> None:
        """Treat a single line break as whitespace, and end the block on two consecutive breaks."""
        if self._after_break:
            self._end_block()
        self._pieces.append(" ")
        self._after_break = True

    def _start_inline(self, tag: str, traits: Traits, lacks_end_tag: bool) -> None:
        if tag == "a":
            self.end_tag("a")
        # Syntax highlighting classes such as "comment" do not indicate boilerplate.
        is_link_or_code = tag == "a" or self._n_open["pre"] or self._n_inline["code"]
        parent = self._inlines[-1]
        is_boilerplate = traits.role == FURNITURE or (
            traits.role == SUSPECT and not is_link_or_code
        )
        in_link = parent.in_link or traits.is_link
        is_muted = parent.is_muted or is_boilerplate
        self._inlines.append(
            _InlineElement(tag, len(self._open), in_link, is_muted, lacks_end_tag)
        )
        self._n_inline[tag] += 1

    def _in_running_text(self) -> bool:
        return self._open[-1].tag == "p" or self._open[-1].tag in HEADINGS

    def _imply_end_tags(self, tag: str, traits: Traits) -> None:
        """Close open elements that cannot contain the new block element."""
        while self._in_running_text() or self._open[
            -1
        ].tag in _IMPLICITLY_CLOSED_TAGS.get(tag, ()):
            self._close_element()
        if traits.role in CONTENT_ROLES and not self._has_article:
            while (
                self._open[-1].lacks_end_tag
                and self._open[-1].traits.role in SIDE_ROLES
            ):
                self._close_element()
        # After the first article, articles nested in boilerplate are treated as teasers or comments.
        self._has_article |= traits.role == ARTICLE or (
            tag == "p" and self._open[-1].traits.role in CONTENT_ROLES
        )
        while self._inlines[-1].lacks_end_tag:
            self._close_inline()

    def start_tag(self, tag: str, traits: Traits, lacks_end_tag: bool) -> None:
        has_content = not (traits.closes_itself or tag in VOID_TAGS)
        if tag == "br":
            self._line_break()
        elif tag in _BLOCK_TAGS or ("-" in tag and not self._in_running_text()):
            self._end_block()
            self._imply_end_tags(tag, traits)
            if has_content:
                self._open.append(
                    Element(
                        tag,
                        traits,
                        self._open[-1],
                        len(self.page.blocks),
                        0,
                        lacks_end_tag,
                    )
                )
                self.page.elements.append(self._open[-1])
                self._n_open[tag] += 1
        elif has_content and tag not in ("html", "head", "body"):
            self._start_inline(tag, traits, lacks_end_tag)

    def end_tag(self, tag: str) -> None:
        if self._n_inline[tag]:
            while self._close_inline() != tag:
                pass
        elif self._n_open[tag]:
            self._end_block()
            while self._close_element() != tag:
                pass
        elif tag == "p":
            # Browsers treat an unmatched </p> as an empty paragraph.
            self._end_block()

    def finish(self) -> Page:
        self._end_block()
        while self._open:
            self._close_element()
        return self.page


def parse_page(html: str, get_traits: Callable[[str, str], Traits] = traits_of) -> Page:
    """Parse a page's visible text into a tree, dropping scripts, styles, comments and inline boilerplate."""
    builder = _TreeBuilder()
    parts = _MARKUP_PATTERN.split(html.removeprefix("\N{BYTE ORDER MARK}"))
    builder.text(parts[0])
    tag_names = [(name or "").lower() for name in parts[1::4]]
    unclosed_indices = _find_unclosed_tags(tag_names)
    for index, (name, attributes, text) in enumerate(
        zip(tag_names, parts[3::4], parts[4::4], strict=True)
    ):
        if name.startswith("/"):
            builder.end_tag(name[1:])
        elif name:
            builder.start_tag(
                name, get_traits(name, attributes), index in unclosed_indices
            )
        if text:
            builder.text(text)
    return builder.finish()
