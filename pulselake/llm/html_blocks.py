"""Parse an HTML page into text blocks and a tree of block elements, each with a hash of its subtree.

Inline markup is stripped, and unclosed tags and duplicate end tags are tolerated as they are in browsers.
Parsing time is linear in the page size, regardless of nesting depth.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Callable, Collection
from dataclasses import dataclass, field
from itertools import accumulate

import xxhash

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)
      | <(?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*"[^"]*"|=\s*'[^']*'|=)*+)(?:>|\Z)
      | <[!?/][^>]*+(?:>|\Z)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([\w-]++)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#\d{20,};?")

# HTML tags grouped by their role in a page.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav object select svg template".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_TEXT_TAGS = _HEADING_TAGS | frozenset(
    "address caption dd dt figcaption li p pre summary td th".split()
)
_LAYOUT_TAGS = frozenset(
    """article blockquote center details div dl fieldset figure hgroup main ol section table tbody tfoot thead tr
    ul""".split()
)
_CONTROL_TAGS = frozenset("button object select svg template".split())
_BLOCK_TAGS = (_BOILERPLATE_TAGS - _CONTROL_TAGS) | _TEXT_TAGS | _LAYOUT_TAGS
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_PAGE_TAGS = frozenset("html head body".split())

# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords in a class, id or role that indicate boilerplate, and labels that are exempt despite containing one.
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies dialog footer header masthead menu modal nav navbar navigation newsletter notice
    pagination popup promo related replies search share sidebar social sponsor sponsored subscribe widget""".split()
)
_NON_BOILERPLATE_LABEL_PATTERN = re.compile(
    r"(?:has|no|with|tag|category)-.*|(?:article|content|entry|post|story)[-_]+header"
)


@dataclass(slots=True)
class Element:
    """A block element spanning the page's blocks ``[first, end)``, with ``prose`` characters of direct text."""

    tag: str
    first: int
    is_furniture: bool = False
    is_main: bool = False
    content: list[str] = field(default_factory=list)
    end: int = 0
    digest: int = 0
    prose: int = 0


class Page:
    """A parsed page: its text ``blocks`` and its non-empty ``elements`` in post-order (children first)."""

    def __init__(self, markup: str) -> None:
        self.blocks: list[str] = []
        self.elements: list[Element] = []
        self._mostly_links: list[bool] = []
        self._open = [Element("body", 0)]
        self._open_tags = Counter()
        self._words: list[str] = []
        self._link_chars, self._in_link = 0, False
        # Stack of (tag, start depth) for the open inline elements whose text is dropped.
        self._hidden: list[tuple[str, int]] = []

        pos = 0
        for token in _MARKUP_PATTERN.finditer(markup):
            if token.start() > pos:
                self._add_text(markup[pos : token.start()])
            pos = token.end()
            _, closing, tag, attributes = token.groups()
            if tag and closing:
                self._end_tag(tag.lower())
            elif tag:
                self._start_tag(tag.lower(), attributes)
        self._add_text(markup[pos:])
        self._end_block()
        while self._open:
            self._close()

    def is_mostly_links(self, block_index: int) -> bool:
        return self._mostly_links[block_index]

    def blocks_in(self, elements: Collection[Element]) -> set[int]:
        """Return the indices of the blocks inside any of ``elements``."""
        block_indices, max_end = set(), 0
        for first, end in sorted((element.first, element.end) for element in elements):
            block_indices.update(range(max(first, max_end), end))
            max_end = max(max_end, end)
        return block_indices

    def measure(self, block_indices: Collection[int]) -> Callable[[Element], int]:
        """Return a constant-time function that counts an element's characters within the given blocks."""
        prefix_sums = [
            0,
            *accumulate(
                len(text) * (index in block_indices)
                for index, text in enumerate(self.blocks)
            ),
        ]
        return lambda element: prefix_sums[element.end] - prefix_sums[element.first]

    def _add_text(self, raw: str) -> None:
        if not self._hidden:
            self._words.append(
                html.unescape(_OVERLONG_CHARREF_PATTERN.sub("\ufffd", raw))
                if "&" in raw
                else raw
            )
            self._link_chars += self._in_link and len(raw.strip())

    def _start_tag(self, tag: str, attributes: str) -> None:
        if tag in _VOID_TAGS or tag in _PAGE_TAGS:
            if tag == "hr":
                self._end_block()
            elif tag == "br":
                self._add_text(" ")
            return
        hints = _extract_attribute_hints(tag, attributes) if attributes else set()
        if tag in _BOILERPLATE_TAGS:
            hints.add(tag)
        if self._open_tags["article"]:
            # Inside an article, treat a header as content and a nested article as a comment (boilerplate).
            hints = hints - {"header"} | {tag} & {"article"}
        if tag in _BLOCK_TAGS:
            self._end_block()
            while self._open[-1].tag == "p" or self._open[
                -1
            ].tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close()
            self._open.append(
                Element(
                    tag,
                    len(self.blocks),
                    bool(hints - {"main"}),
                    tag == "main" or "main" in hints,
                )
            )
            self._open_tags[tag] += 1
        elif self._hidden or hints - {"main"}:
            if not attributes.endswith("/") and (
                not self._hidden or tag == self._hidden[0][0]
            ):
                self._hidden.append((tag, len(self._open)))
        elif tag == "a":
            self._in_link = True

    def _end_tag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            target_open_count = self._open_tags[tag] - 1
            while self._open_tags[tag] > max(target_open_count, 0):
                self._close()
        elif self._hidden and tag == self._hidden[0][0]:
            self._hidden.pop()
        elif tag == "a":
            self._in_link = False

    def _end_block(self) -> None:
        if self._words and (text := " ".join("".join(self._words).split())):
            self._mostly_links.append(2 * self._link_chars > len(text))
            self.blocks.append(text)
            self._open[-1].content.append(text)
            container = self._open[-2 if self._open[-1].tag in _TEXT_TAGS else -1]
            container.prose += 0 if self._mostly_links[-1] else len(text)
        self._words, self._link_chars = [], 0

    def _close(self) -> None:
        """Close the innermost element and its inline elements, then hash its tag, direct text and child hashes."""
        element = self._open.pop()
        self._open_tags[element.tag] -= 1
        if self._hidden and self._hidden[0][1] > len(self._open):
            self._hidden.clear()
        element.end = len(self.blocks)
        if element.content:
            element.digest = xxhash.xxh3_64_intdigest(
                "\n".join([element.tag, *element.content]).encode()
            )
            self.elements.append(element)
            if self._open:
                self._open[-1].content.append(f"\t{element.digest}")


def _extract_attribute_hints(tag: str, attributes: str) -> set[str]:
    """Return the attribute keywords that mark an element as boilerplate or as the page's ``main`` content.

    Heading ids are ignored because they are just link anchors derived from the heading text.
    """
    hints = set()
    for name, raw_value in _ATTRIBUTE_PATTERN.findall(attributes.lower()):
        value = raw_value.strip("\"'")
        if (name, value) == ("role", "main"):
            hints.add("main")
        elif name in ("class", "role") or name == "id" and tag not in _HEADING_TAGS:
            labels = " ".join(
                label
                for label in value.split()
                if not _NON_BOILERPLATE_LABEL_PATTERN.fullmatch(label)
            )
            hints |= _BOILERPLATE_KEYWORDS.intersection(re.findall("[a-z]+", labels))
        elif name == "hidden" or (name, value) == ("aria-hidden", "true"):
            hints.add("hidden")
        elif name == "style" and "display:none" in value.replace(" ", ""):
            hints.add("hidden")
    return hints
