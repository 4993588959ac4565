"""Tokenize the visible content of a web page into tag and text events, in document order.

Malformed markup is handled much as in a browser, in time linear in the length of the page.
"""

import html
import re
from collections import Counter
from collections.abc import Iterator

START, END, TEXT = range(3)

# Elements that end the current text block. All others, such as `b`, `span` and `br`, are treated
# as inline.
BLOCK_TAGS = frozenset(
    """address article aside blockquote body button caption center dd details dialog div dl dt
    fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr label legend li main
    menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split()
)

# End-tag patterns for raw-text elements, whose content is neither parsed as markup nor displayed.
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?![\w-])[^>]*>?|\Z", re.IGNORECASE)
    for tag in "iframe noscript script style textarea title".split()
}

# Elements whose content is markup but is not rendered as text. Within hidden content, only scope
# boundaries can contain block-level elements; other unclosed elements end at the next block tag.
_HIDDEN_TAGS = ("select", "svg", "template")
_SCOPE_BOUNDARY_TAGS = ("foreignobject", "template")

_MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?][^>]*>?"
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?""",
    re.DOTALL,
)

# Used to truncate long numeric character references: no code point has eight digits, and Python
# rejects integer strings with thousands of digits.
_LONG_REFERENCE = re.compile(r"&#(?=[0-9]{8})0*([0-9]{1,8})[0-9]*")


def iter_html_events(page: str) -> Iterator[tuple[int, str, str]]:
    """Yield (START, tag, attributes), (END, tag, '') and (TEXT, '', decoded text) events."""
    hidden, position = _HiddenElementStack(), 0
    while markup := _MARKUP.search(page, position):
        if markup.start() > position and not hidden.open:
            yield TEXT, "", _decode_references(page[position : markup.start()])
        position = markup.end()
        closing, tag, attributes = markup.groups("")
        tag = tag.lower()
        # A self-closing slash is ignored in HTML, but closes the element in SVG.
        if attributes.endswith("/") and "svg" in (tag, *hidden.open[-1:]):
            continue
        if tag in _RAW_TEXT_END_PATTERNS:
            position = (
                position
                if closing
                else _RAW_TEXT_END_PATTERNS[tag].search(page, position).end()
            )
        elif tag and not (
            (hidden.open or tag in _HIDDEN_TAGS) and hidden.takes(tag, bool(closing))
        ):
            yield (END if closing else START), tag, attributes
    if position < len(page) and not hidden.open:
        yield TEXT, "", _decode_references(page[position:])


class _HiddenElementStack:
    """A stack of the `open` elements whose content is hidden."""

    def __init__(self):
        self.open: list[str] = []
        self._counts = Counter()

    def takes(self, tag: str, is_closing: bool) -> bool:
        """Update the stack for `tag` and return whether the tag is part of hidden content."""
        if tag in BLOCK_TAGS:
            while self.open and self.open[-1] not in _SCOPE_BOUNDARY_TAGS:
                self._counts[self.open.pop()] -= 1
            return bool(self.open)
        if is_closing:
            target_count = self._counts[tag] - 1
            while self._counts[tag] > target_count >= 0:
                self._counts[self.open.pop()] -= 1
        elif tag in _HIDDEN_TAGS or tag in _SCOPE_BOUNDARY_TAGS:
            self.open.append(tag)
            self._counts[tag] += 1
        return True


def _decode_references(text: str) -> str:
    return html.unescape(_LONG_REFERENCE.sub(r"&#\1", text)) if "&" in text else text
