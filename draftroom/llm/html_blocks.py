"""Split a web page into leaf blocks: the runs of text between block-level tags, in document order.

Inline elements that are hidden or named like boilerplate (adverts, notices or comments) also become
blocks, so they can be classified separately from the surrounding line.
"""

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

from draftroom.llm.html_events import BLOCK_TAGS, START, TEXT, iter_html_events
from draftroom.llm.page_parts import (
    INLINE_BOILERPLATE_NAMES,
    PART_NAMES,
    split_compound_name,
)

# Annotates an element as main text, or as boilerplate if the value is "no". Used only to label
# training pages, never as a feature.
MAIN_ATTRIBUTE = "data-main-text"

# Maps a start tag to the open elements it implicitly closes. Every block-level tag also closes <p>.
_CLOSED_BY = {
    "li": ("p", "li"),
    "dt": ("p", "dt", "dd"),
    "dd": ("p", "dt", "dd"),
    "td": ("p", "td", "th"),
    "th": ("p", "td", "th"),
    "tr": ("p", "td", "th", "tr"),
}

# Elements that never have content.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)

# Once a path reaches this size, only tags and known page-part names are added. This avoids
# quadratic cost on deeply nested pages.
_MAX_PATH_NAMES = 512
_INFORMATIVE_NAMES = frozenset([*PART_NAMES, *(f"<{tag}>" for tag in BLOCK_TAGS)])

# An element with a headline and at least this fraction of the text is a frame (page-level wrapper).
_FRAME_SHARE = 0.3

_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop", "aria-label")
_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


class Element:
    """A DOM element that can contain text blocks.

    Attributes:
        tag: The original tag for block-level elements, div for custom elements, otherwise span.
        names: The element's `<tag>` and the tokens in its class names, id and role.
        article: The nearest enclosing `<article>`, including the element itself, if any.
        path: All names from the root down to this element.
        text_length: Number of non-link characters in this element and the two levels below it.
        whole_length: Total number of characters in this element and all its descendants.
        frame_path: Names of the elements on the path that are frames or contain all the page's
            text. Such names, like `has-sidebar`, describe the whole page rather than one section.
        inner_path: Names of the remaining elements on the path.
        levels_to_headline: Levels up to the nearest element containing an `<h1>`, or None.
    """

    def __init__(
        self,
        tag: str,
        names: frozenset[str],
        marked: bool | None,
        parent: "Element | None",
    ):
        self.tag = tag
        self.names = names
        self.parent = parent
        self.text_length = self.whole_length = 0
        self.levels_to_headline = 0 if tag == "h1" else None
        self.article = self if tag == "article" else parent and parent.article
        self.depth = parent.depth + 1 if parent else 0
        self.path = _extend_path(parent.path, names) if parent else names
        self.frame_path = self.path
        self.inner_path = frozenset()
        self.marked = parent.marked if marked is None else marked

    def lineage(self, max_levels: int) -> list["Element"]:
        """Return this element followed by its ancestors, up to `max_levels` elements in total."""
        ancestors = [self]
        while len(ancestors) < max_levels and ancestors[-1].parent:
            ancestors.append(ancestors[-1].parent)
        return ancestors


class Block(NamedTuple):
    """A leaf block whose `text` has character references decoded and whitespace collapsed.

    `shared_depth` is the depth of the lowest common ancestor of this block and the previous one.
    `gap` is the separator between them: a blank line, or a space or empty string within a line.
    """

    text: str
    element: Element
    link_share: float
    shared_depth: int
    gap: str


def page_blocks(page: str) -> list[Block]:
    """Parse a page into its non-empty text blocks."""
    parser = _BlockParser()
    for event, tag, value in iter_html_events(page):
        if event == TEXT:
            parser.add_text(value)
        elif event == START:
            parser.start_tag(tag, value)
        else:
            parser.end_tag(tag)
    parser.end_block()
    _find_frames(*parser.elements)
    return parser.blocks


def join_block_text(blocks: Iterable[Block], mask: Iterator[bool]) -> str:
    """Join the blocks selected by `mask`, using the longest separator between consecutive ones."""
    parts, separator = [], ""
    for block in blocks:
        separator = max(separator, block.gap, key=len)
        if next(mask):
            parts += [separator, block.text]
            separator = ""
    return "".join(parts[1:])


def _extend_path(path: frozenset[str], names: frozenset[str]) -> frozenset[str]:
    if len(path) >= _MAX_PATH_NAMES:
        names = _INFORMATIVE_NAMES.intersection(
            word for name in names for word in split_compound_name(name)
        )
    return path if names <= path else path | names


def _find_frames(root: Element, *elements: Element) -> None:
    """Set the attributes that depend on the whole page. `elements` must be in document order."""
    for element in reversed(elements):
        element.parent.whole_length += element.whole_length
        if element.levels_to_headline == 0:
            element.parent.levels_to_headline = 0
    for element in elements:
        parent = element.parent
        has_headline = element.levels_to_headline == 0
        if element.whole_length < root.whole_length * (
            _FRAME_SHARE if has_headline else 1
        ):
            element.frame_path = parent.frame_path
            element.inner_path = _extend_path(parent.inner_path, element.names)
        if not has_headline and parent.levels_to_headline is not None:
            element.levels_to_headline = parent.levels_to_headline + 1


class _OpenTag(NamedTuple):
    """A parser stack entry. `element` is the parent of nested blocks; `holder` owns direct text."""

    tag: str
    element: Element
    holder: Element
    block_tag: str


class _BlockParser:
    def __init__(self):
        root = Element("", frozenset(), False, None)
        self.blocks: list[Block] = []
        self.elements = [root]
        self._open = [_OpenTag("", root, root, "")]
        self._open_tags = Counter()
        self._parts: list[str] = []
        self._linked = self._shared_depth = 0
        self._link_depth, self._gap = None, ""

    def add_text(self, text: str) -> None:
        self._parts.append(text)
        if self._link_depth is not None:
            self._linked += len(text.strip())

    def start_tag(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
            while self._open[-1].block_tag in _CLOSED_BY.get(tag, ("p",)):
                self._close()
            if tag != "hr":
                element = self._new_element(tag, *_parse_element(tag, attributes))
                self._push(_OpenTag(tag, element, element, tag))
        elif tag == "br":
            self._parts.append(" ")
        elif tag not in _VOID_TAGS:
            self._start_inline(tag, attributes)
        if tag == "a":
            self._link_depth = len(self._open) if "href" in attributes.lower() else None

    def end_tag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
        target_count = self._open_tags[tag] - 1
        while self._open_tags[tag] > target_count >= 0:
            self._close()
        if tag == "a":
            self._link_depth = None

    def end_block(self) -> None:
        self._end_leaf()
        self._gap = "\n\n"

    def _start_inline(self, tag: str, attributes: str) -> None:
        parent, is_custom = self._open[-1], "-" in tag
        normalized_tag = "div" if is_custom else "span"
        names, marked = _parse_element(
            normalized_tag, f"class={tag} {attributes}" if is_custom else attributes
        )
        # Syntax highlighters give code comments a "comment" class; these are not boilerplate.
        in_code = self._open_tags["pre"] or self._open_tags["code"]
        words = (word for name in names for word in split_compound_name(name))
        if "hidden" in names or not (
            in_code or INLINE_BOILERPLATE_NAMES.isdisjoint(words)
        ):
            self._end_leaf()
            element = self._new_element(normalized_tag, names, marked)
            self._push(_OpenTag(tag, element, element, parent.block_tag))
        elif is_custom:
            self._push(
                parent._replace(
                    tag=tag, element=self._new_element(normalized_tag, names, marked)
                )
            )
        elif self._open_tags[tag] or tag == "code":
            self._push(parent._replace(tag=tag))

    def _end_leaf(self) -> None:
        if not self._parts:
            return
        raw_text = "".join(self._parts)
        element = self._open[-1].holder
        text = " ".join(raw_text.split())
        self._gap = self._gap or " " * raw_text[:1].isspace()
        if text:
            link_length = min(self._linked, len(text))
            shared_depth = min(self._shared_depth, element.depth)
            self.blocks.append(
                Block(text, element, link_length / len(text), shared_depth, self._gap)
            )
            self._shared_depth, self._gap = element.depth, " " * raw_text[-1].isspace()
            element.whole_length += len(text)
            for ancestor in element.lineage(3):
                ancestor.text_length += len(text) - link_length
        self._parts, self._linked = [], 0

    def _new_element(
        self, tag: str, names: frozenset[str], marked: bool | None
    ) -> Element:
        self.elements.append(Element(tag, names, marked, self._open[-1].element))
        return self.elements[-1]

    def _push(self, entry: _OpenTag) -> None:
        self._open.append(entry)
        self._open_tags[entry.tag] += 1

    def _close(self) -> None:
        if self._open[-1].holder is not self._open[-2].holder:
            self._end_leaf()
        self._open_tags[self._open.pop().tag] -= 1
        self._shared_depth = min(self._shared_depth, self._open[-1].element.depth)
        if self._link_depth is not None and self._link_depth > len(self._open):
            self._link_depth = None


def _parse_element(tag: str, attributes: str) -> tuple[frozenset[str], bool | None]:
    """Return an element's path names and its main-text label, which is None if not annotated."""
    names, marked = [f"<{tag}>"], None
    for attribute, value in _ATTRIBUTE.findall(attributes):
        attribute = attribute.lower()
        if attribute in _NAMING_ATTRIBUTES:
            names += (word.lower() for word in _NAME.findall(value))
        elif attribute == "hidden" or "display:none" in value.replace(" ", ""):
            names.append("hidden")
        elif attribute == MAIN_ATTRIBUTE:
            marked = value.strip("\"'") != "no"
    return frozenset(names), marked
