"""Training labels for main-text extraction, generated without manual annotation.

Labels come from two sources. Pages that wrap their main text in an `<article>` element provide weak
labels. Synthetic pages place corpus text in random layouts, so the model learns to recognize page
parts even when tags and class names carry little or no signal.
"""

import html
import random
import string
from collections.abc import Sequence

import numpy as np

from draftroom.llm.html_blocks import MAIN_ATTRIBUTE, Block
from draftroom.llm.page_parts import (
    INLINE_BOILERPLATE_PARTS,
    NAME_PREFIXES,
    NAME_SUFFIXES,
    PART_NAMES,
    PARTS,
)

# Common boilerplate phrases for each page part.
_PHRASES = {
    "menu": "Home|About|Contact|News|Log in|Next|Previous",
    "notice": "We use cookies to improve your experience.|Accept all|Close|Privacy settings",
    "advert": "Advertisement|Sponsored|Buy now|Learn more",
    "links": "Related articles|Read more|Share this|Most popular|You may also like",
    "form": "Subscribe to our newsletter|Your email|Search|Send|Sign up",
    "comments": "Comments|Leave a reply|Reply|2 days ago|Anonymous says:",
    "footer": "&copy; 2024|All rights reserved.|Privacy policy|Terms of use",
}

# Parts that can be a single paragraph, distinguishable from article text only by CSS class.
_ONE_LINE_PARTS = ("notice", "advert", "comments", "footer")

_TABLE_FRAME = "<table><tr><td>{}<tr><td>{}<td>{}<td>{}<tr><td>{}</table>"

_PART_HEADINGS = "h1 h2 h2 h2 h3 h3 h3 h4"

_BOILERPLATE_MARKERS = frozenset(
    {"<nav>", "<aside>", "<footer>", "<form>", "<dialog>", "<button>"}.union(
        *(names.split() for part, (_, names) in PARTS.items() if part in _PHRASES)
    )
)
_PROSE_TAGS = frozenset("article blockquote h1 h2 h3 h4 li ol p pre ul".split())


def landmark_labels(blocks: Sequence[Block]) -> np.ndarray:
    """Label each block as main text (1), boilerplate (0) or unknown (NaN).

    Labels are derived from the `<article>` that contains an `<h1>`. All labels are NaN unless the
    page has exactly one such article.
    """
    labels = np.full(len(blocks), np.nan, np.float32)
    articles = {block.element.article for block in blocks if block.element.tag == "h1"}
    if len(articles - {None}) != 1:
        return labels
    (article,) = articles - {None}
    for index, block in enumerate(blocks):
        enclosing = block.element.article
        in_article = enclosing is not None and article in (
            enclosing,
            enclosing.parent.article,
        )
        if not in_article or (block.element.path - article.path) & _BOILERPLATE_MARKERS:
            labels[index] = 0
        elif block.link_share < 0.5 and all(
            name.strip("<>") in _PROSE_TAGS
            for name in block.element.path - article.path
        ):
            labels[index] = 1
    return labels


class SyntheticLayout:
    """Generates a random HTML page from slices of `words`, with the main text labelled."""

    def __init__(self, words: Sequence[str], seed: int):
        self._words = words
        self._random = random.Random(seed)
        self._semantic, self._named = self._random.choices((0, 0.5, 1, 1), k=2)
        self._paragraph_tag = "div" if self._chance(0.12) else "p"
        self._paragraph_words = self._random.choice((8, 30, 60, 120))
        self._tabular = self._chance(0.25 - 0.25 * self._semantic)
        self._unboxed = self._chance(0.15)
        self._stock_share = self._random.choice((0, 0.6))

    def page(self) -> str:
        centre = self._some(0.12, "menu", "advert", "notice") + self._article()
        centre += self._some(0.35, "links", "comments", "form", "advert")
        if self._unboxed or self._chance(0.5):
            centre = self._box("wrapper", centre, "main", framing=True)
        top = self._some(0.6, "header", "menu") + self._some(0.3, "notice", "advert")
        left, right = self._some(0.3, "sidebar"), self._some(
            0.3, "sidebar", "comments", "advert"
        )
        bottom = self._some(0.85, "footer") + self._some(0.15, "notice")
        if self._tabular:
            top, right, bottom = (
                cell if self._chance(0.6) else self._text(1, 30)
                for cell in (top, right, bottom)
            )
            body = _TABLE_FRAME.format(top, left, centre, right, bottom)
        elif self._chance(0.4):
            body = (
                top + self._box("wrapper", left + centre + right, framing=True) + bottom
            )
        else:
            body = top + left + centre + right + bottom
        if self._chance(0.05):
            body = self._article() if self._chance(0.5) else self._prose()
        elif self._chance(0.03) and self._semantic + self._named >= 1:
            body = self._some(
                0.6, "header", "menu", "notice", "advert", "form", "footer"
            )
        for _ in range(self._random.choice((0, 0, 1, 2, 3))):
            body = self._box(
                "wrapper", body, self._pick("div div div div form"), framing=True
            )
        return (
            f'<body class="{self._mentions()}">{body}</body>'
            if self._chance(0.9)
            else body
        )

    def _article(self) -> str:
        title = self._title() if self._chance(0.88) else ""
        if title and self._chance(0.12):
            title = self._box("header", title + self._some(0.4, "menu"))
        body = self._prose()
        while self._chance(0.25):
            body = self._box("article", body, "section") + self._some(
                0.2, "advert", "links"
            )
            body += self._box("article", self._prose(), "section")
        if self._chance(0.3):
            body = self._box("article", body, "div")
        body += self._some(0.15, "links", "footer", "comments", "form")
        if self._unboxed:
            return title + body
        if self._chance(0.1):
            return title + self._box("article", body)
        tag = self._pick("article article article main")
        return self._box("article", title + body, tag, framing="<h1" in title)

    def _title(self) -> str:
        tag = "h1" if self._chance(0.8) else self._pick("h2 h2 div")
        name = self._pick("title headline entry-title") * self._chance(self._named / 2)
        return f'<{tag} class="{name}" {MAIN_ATTRIBUTE}>{self._text(1, 14)}</{tag}>'

    def _prose(self) -> str:
        count = self._random.choice((1, 1, 2, 3, 5, 8, 12, 25))
        return "".join(
            self._prose_block()
            + self._some(0.025, "advert", "advert", "links", "form", "notice")
            for _ in range(count)
        )

    def _prose_block(self) -> str:
        if self._chance(0.8):
            text = self._text(1, 2 * self._paragraph_words)
            if self._chance(0.15):
                text += f" {self._link()} {self._text(4, 30)}"
            if self._chance(0.03):
                fragments = [text, self._text(1, 20) * self._chance(0.7)]
                text = self._inline(self._random.choice(INLINE_BOILERPLATE_PARTS)).join(
                    self._shuffled(fragments)
                )
            return self._main(self._paragraph_tag, text)
        tag = self._pick("h2 h2 h3 ul ol blockquote pre table figcaption")
        if tag in ("ul", "ol"):
            return self._main(
                tag, self._several(lambda: f"<li>{self._text(1, 20)}</li>")
            )
        if tag == "table":
            row = "<tr><td>{}<td>{}</tr>".format
            return self._main(
                tag, self._several(lambda: row(self._text(1, 4), self._text(1, 8)))
            )
        if tag in ("blockquote", "pre"):
            return self._main(tag, self._pick("<p>{}</p> {}").format(self._text(5, 50)))
        paragraph = self._main(self._paragraph_tag, self._text(5, 80))
        return self._main(tag, self._text(1, 9)) + paragraph

    def _boilerplate(self, part: str) -> str:
        def line(tags: str, max_words: int, probability: float = 1) -> str:
            text = self._phrase(part, max_words)
            tag = self._pick(tags)
            return (text if tag == "bare" else f"<{tag}>{text}</{tag}>") * self._chance(
                probability
            )

        def render_comment() -> str:
            if item_tag == "p" and self._named == 1:
                return line("p", 90)
            author = (
                f"<div>{self._link()}</div>"
                if author_tag == "a"
                else line(author_tag, 4, 0.8)
            )
            body = author + line(text_tag, 90) + line("p", 60, 0.2)
            if nested:
                body = f"<div>{body}</div>"
            tag = "div" if item_tag == "p" else item_tag
            return self._box(part, body + self._link() * self._chance(0.3), tag)

        def render_teaser() -> str:
            return self._box(
                "article", f"<h3>{self._link(self._text(3, 9))}</h3>{line('p', 40)}"
            )

        item_tag = self._pick("div div article li p")
        nested = self._chance(0.3)
        author_tag = self._pick("div p h4 h5 span a")
        text_tag = self._pick("p p div bare")
        renderers = {
            "header": lambda: line("div p h1 h2", 5)
            + line("p", 14, 0.4)
            + self._some(0.5, "menu"),
            "menu": lambda: self._links(part, 2),
            "notice": lambda: line("p bare", 45) + line("button", 2, 0.5),
            "advert": lambda: line("p bare bare", 40)
            + self._link() * self._chance(0.3),
            "links": lambda: line("h2 h3 p", 4, 0.6)
            + (
                self._several(render_teaser)
                if self._chance(0.15)
                else self._links(part, 10)
            ),
            "sidebar": lambda: line(_PART_HEADINGS, 4, 0.7)
            + "".join(line("p p div", 70, 0.5) for _ in range(3))
            + self._box("wrapper", line("p", 70)) * nested
            + self._some(0.5, "links", "advert", "form"),
            "form": lambda: line("p h3", 25, 0.6)
            + line("label", 5, 0.7)
            + line("button", 2),
            "comments": lambda: line(_PART_HEADINGS, 3, 0.7)
            + self._several(render_comment),
            "footer": lambda: self._some(0.4, "menu")
            + line("p div bare", 35)
            + line("p", 20, 0.3),
        }
        if part in _ONE_LINE_PARTS and self._chance(0.15 * self._named):
            name = self._varied(self._pick(PARTS[part][1]))
            return f'<p class="{name}">{self._phrase(part, 40)}</p>'
        if part in INLINE_BOILERPLATE_PARTS and self._chance(0.08 * self._named):
            return self._inline(part)
        return self._box(part, renderers[part]())

    def _inline(self, part: str) -> str:
        name = (
            "hidden" if self._chance(0.2) else self._varied(self._pick(PARTS[part][1]))
        )
        return f'<span class="{name}" {MAIN_ATTRIBUTE}="no">{self._phrase(part, 20)}</span>'

    def _box(
        self,
        part: str,
        content: str,
        semantic_tag: str | None = None,
        framing: bool = False,
    ) -> str:
        default_tag, class_names = PARTS[part]
        tag = (semantic_tag or default_tag) if self._chance(self._semantic) else "div"
        if tag in ("aside", "dialog", "section") and self._chance(0.5):
            tag = "div"
        classes = (
            [self._varied(self._pick(class_names))] if self._chance(self._named) else []
        )
        if classes and framing:
            classes.append(self._mentions())
        if self._tabular and tag == "div" and not classes and self._chance(0.6):
            return f"<table><tr><td>{content}</table>"
        if self._chance(0.3):
            classes.append(self._random.choice(string.ascii_lowercase))
        return f'<{tag} class="{" ".join(classes)}">{content}</{tag}>'

    def _varied(self, name: str) -> str:
        if self._chance(0.12):
            return f"{self._pick(NAME_PREFIXES)}-{name}"
        return f"{name}-{self._pick(NAME_SUFFIXES)}" if self._chance(0.15) else name

    def _mentions(self) -> str:
        """Return random container classes that refer to other page parts, e.g. `has-sidebar`."""
        count = self._random.choice((0, 0, 0, 1, 2, 4))
        return " ".join(
            f"has-{name}" for name in self._random.sample(PART_NAMES, count)
        )

    def _links(self, part: str, max_words: int) -> str:
        template = self._pick(
            "<li>{}</li> <li>{}</li> <div>{}</div> <p>{}</p> {}&nbsp;|"
        )
        links = self._several(
            lambda: template.format(self._link(self._phrase(part, max_words)))
        )
        return f"<ul>{links}</ul>" if template.startswith("<li>") else links

    def _link(self, text: str | None = None) -> str:
        return f'<a href="/">{text or self._text(1, 4)}</a>'

    def _main(self, tag: str, content: str) -> str:
        return f"<{tag} {MAIN_ATTRIBUTE}>{content}</{tag}>"

    def _some(self, probability: float, *parts: str) -> str:
        shuffled = self._shuffled(parts)
        return "".join(
            self._boilerplate(part) for part in shuffled if self._chance(probability)
        )

    def _shuffled(self, items: Sequence[str]) -> list[str]:
        return self._random.sample(items, len(items))

    def _several(self, render_item) -> str:
        return "".join(render_item() for _ in range(self._random.randint(1, 6)))

    def _phrase(self, part: str, max_words: int) -> str:
        if part in _PHRASES and self._chance(self._stock_share / (1 + max_words // 20)):
            return self._random.choice(_PHRASES[part].split("|"))
        return self._text(1, max_words)

    def _text(self, min_words: int, max_words: int) -> str:
        count = self._random.randint(min_words, max_words)
        start = self._random.randrange(max(1, len(self._words) - count))
        return html.escape(" ".join(self._words[start : start + count]))

    def _pick(self, choices: str) -> str:
        return self._random.choice(choices.split())

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
