"""Tests for main text extraction. The pages, articles and reader comments here are fictional."""

import html
import re
from html.parser import HTMLParser
from itertools import repeat

import numpy as np
import pytest

from draftroom.llm.bilstm import ForwardPass, Sequences, init_weights
from draftroom.llm.extraction import (
    extract_main_text,
    extract_main_text_batch,
    train_labeller,
)
from draftroom.llm.html_blocks import join_block_text, page_blocks
from draftroom.llm.html_events import BLOCK_TAGS
from draftroom.llm.page_layouts import SyntheticLayout
from draftroom.llm.page_parts import split_compound_name
from draftroom.llm.queries import page_main_texts
from draftroom.workspace import create_local_df
from tests.llm import corpus
from tests.support import collect_sorted_rows

STORY = [
    "The ferry returns",
    "After two winters in the dock, the old ferry crossed the river again on Monday morning, "
    "carrying a brass band, the mayor and some forty bicycles.",
    "It was late.",
    "Repairs had cost twice what the council planned, mostly because the hull turned out to be "
    "held together by paint. Fares stay the same until the end of the year.",
]
TITLE = f"<h1>{STORY[0]}</h1>"
BODY = "".join(f"<p>{text}</p>" for text in STORY[1:])
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{name}">{name}</a></li>' for name in "ABCD")
    + "</ul>"
)
COMMENT_HTML = "<p>I took this boat to school for years and I am glad that it is back at long last.</p>"

HAND_MADE_PAGES = {
    "semantic": f"""<header><h1>River Times</h1><nav>{LINKS}</nav></header><main><article>{TITLE}
        {BODY}<aside>{COMMENT_HTML}</aside></article><section id="comments"><h2>2 replies</h2>
        <article>{COMMENT_HTML}</article><article>{COMMENT_HTML}</article></section></main>
        <footer><p>Printed by the river since 1901.</p></footer>""",
    "named": f"""<div id="cookieBanner"><p>This site stores a few things on your device.</p></div>
        <div class="top-menu">{LINKS}</div><div class="container"><div class="entry-content">{TITLE}
        <div class="ad-box">Boats for sale, all sizes, this week only.</div>{BODY}</div>
        <div class="sidebar"><h3>About us</h3>{COMMENT_HTML}</div><div class="comment-list">
        <div class="comment">{COMMENT_HTML}</div></div></div><div class="site-footer">Since 1901</div>""",
    "unnamed": f"""<div><div>{LINKS}</div></div><div><div>{TITLE}{BODY}</div>
        <div><h3>More</h3>{LINKS}</div></div><div>{LINKS}<div>&copy; River Times</div></div>""",
    "table": f"""<table><tr><td colspan=2><a href=/>River Times</a><tr><td>{LINKS}<td>{TITLE}{BODY}
        <tr><td colspan=2>&copy; River Times</table>""",
    "form": f"""<article><header>{TITLE}</header>{BODY}<form><p>Get these stories by mail.</p>
        <label>Address <input></label><button>Go</button></form></article>""",
    "bare": TITLE + BODY,
    "misleading frame": f"""<body class="has-sidebar comments-open"><div id="menu">{LINKS}</div>
        <div class="layout sidebar-right"><div class="post tag-social">{TITLE}{BODY}</div>
        <div class="sidebar">{COMMENT_HTML}</div></div><div id="footer">Since 1901</div></body>""",
    "named paragraphs": f"""<article>{TITLE}<p class="sponsored">Boats for sale, all sizes.</p>
        {BODY}<p class="comment">Glad to hear it, and about time too.</p></article>""",
    "headed comments": f"""<article>{TITLE}{BODY}</article><section id="comments"><h1>Replies</h1>
        {f'<div class="comment">{COMMENT_HTML}</div>' * 9}</section>""",
    "page in a form": f"""<form><div id="header">{LINKS}</div><div id="mainContent">{TITLE}{BODY}
        </div><div id="footer">Since 1901</div></form>""",
    "run-together names": f"""<div id="topnav">{LINKS}</div><div id="cookiebar">{COMMENT_HTML}</div>
        <div id="storybody">{TITLE}{BODY}<div class="adbox">{COMMENT_HTML}</div></div>
        <div id="usercomments">{COMMENT_HTML * 9}</div><div id="rightsidebar">{COMMENT_HTML}</div>""",
    "unclosed icon": f'<header><svg><path d="M0"></header><article>{TITLE}{BODY}</article>',
    "empty comments": f"<!--><!---><article>{TITLE}<!-- x --!>{BODY}</article>",
    "slash in a script tag": f"<article>{TITLE}<script src=/js/>var leak=1;</script>{BODY}",
    "nested templates": f"<article>{TITLE}<template><template></template>{COMMENT_HTML}</template>{BODY}",
    "custom elements": f"""<article>{TITLE}{BODY}<user-comments class="comments">{COMMENT_HTML}
        </user-comments><amp-ad>Boats for sale, all sizes.</amp-ad></article>""",
    "inline intruders": f"""<article>{TITLE}<span class="advert">Boats for sale.</span>"""
    + BODY.replace(
        "the old", '<span class="advert">Buy <span>a</span> boat.</span>the old'
    )
    .replace("late.", "la<span hidden>Not for readers.</span>te.")
    .replace("the hull", '<tool-tip>the</tool-tip> <span class="term">hull</span>'),
    "deep nesting": f"""<article>{TITLE}{BODY}{"<div>" * 600}<div class="comments">
        {"<div>" * 9}{COMMENT_HTML}""",
}


class ReferenceBlockParser(HTMLParser):
    """Split a well-formed page into text blocks using the standard library HTML parser."""

    UNSHOWN = ("script", "style", "title", "svg", "template", "select", "noscript")

    def __init__(self, page):
        super().__init__()
        self.hidden, self.lines = 0, [""]
        self.feed(page)
        self.close()

    def handle_starttag(self, tag, attrs):
        self.hidden += tag in self.UNSHOWN
        self.lines += [""] * (tag in BLOCK_TAGS and not self.hidden)
        self.handle_data(" " * (tag == "br"))

    def handle_endtag(self, tag):
        self.hidden -= tag in self.UNSHOWN
        self.lines += [""] * (tag in BLOCK_TAGS and not self.hidden)

    def handle_data(self, data):
        self.lines[-1] += "" if self.hidden else data


def article_text(page):
    article = page[page.index("<article>") : page.index("</article>")]
    blocks = (re.sub("<[^>]*>", "", block) for block in re.split("<p>|</h1>", article))
    return "\n\n".join(
        filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
    )


@pytest.fixture(scope="module")
def labeller(spark):
    """Return a labeller whose training data excludes all test pages."""
    return train_labeller(create_local_df(spark, [], "html string"))


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<p>a <b>bo</b>ld<br>\n line<p>next", ["a bold line", "next"]),
        (
            "&lt;p&gt; &amp;amp; &#233;&nbsp;&bogus; 1 < 2",
            ["<p> &amp; é &bogus; 1 < 2"],
        ),
        (
            '<title>t</title><SCRIPT>"</p>"</Script ><style>p{}</style><!-- <p>c -->x',
            ["x"],
        ),
        ('<div title="a > b">1<div>2</div>3</div></div></p>4', ["1", "2", "3", "4"]),
        ("<svg/>a<svg><text>b</text></svg>c<script>never closed", ["ac"]),
        pytest.param(f"a&#{'9' * 5000};b", ["a\ufffdb"], id="huge reference"),
        pytest.param(
            f"a&#{'0' * 5000}233;b&#00000000;", ["aéb\ufffd"], id="padded reference"
        ),
        (
            "<svg><title/><foreignObject><p>a</p></foreignObject><text>b</text></svg>c",
            ["c"],
        ),
        ("<div><select><option>a</div>b", ["b"]),
        ('<pre>x <span class="comment"># y</span></pre>', ["x # y"]),
        ("text<a href='cut off", ["text"]),
    ],
)
def test_splits_pages_into_normalized_text_blocks(page, blocks):
    assert [block.text for block in page_blocks(page)] == blocks


def test_blocks_match_reference_parser(spark, training_dir):
    pages = [
        page
        for (page,) in collect_sorted_rows(
            spark.read.parquet(f"{training_dir}/pages.parquet"), "html"
        )
    ]
    pages += [
        SyntheticLayout(["a&b", "<c>", *corpus.words(500, 1)], seed).page()
        for seed in range(300)
    ]
    pages += map(
        HAND_MADE_PAGES.get, ("nested templates", "inline intruders", "deep nesting")
    )
    for page in pages:
        expected_lines = (
            " ".join(line.split()) for line in ReferenceBlockParser(page).lines
        )
        assert join_block_text(page_blocks(page), repeat(True)) == "\n\n".join(
            filter(None, expected_lines)
        )


def test_separates_article_wrapper_names_from_inner_path():
    blocks = {
        block.text: block for block in page_blocks(HAND_MADE_PAGES["misleading frame"])
    }
    article_element = blocks[STORY[1]].element
    comment_element = blocks[COMMENT_HTML[3:-4]].element
    assert "sidebar" in article_element.frame_path and article_element.inner_path == {
        "<p>"
    }
    assert comment_element.inner_path == {"<div>", "sidebar", "<p>"}
    assert (article_element.levels_to_headline, comment_element.levels_to_headline) == (
        1,
        2,
    )


@pytest.mark.parametrize(
    ("name", "words"),
    [
        ("adbox", {"ad", "box"}),
        ("xcomments2", {"comments"}),
        ("reader", set()),
        ("<nav>", set()),
    ],
)
def test_splits_compound_names_into_known_words(name, words):
    assert set(split_compound_name(name)) == {name, *words}


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    initial_weights = init_weights(n_names=4, n_numbers=3, seed=0)
    weights = {
        name: rng.normal(0, 0.3, values.shape)
        for name, values in initial_weights.items()
    }
    numeric_features = rng.normal(size=(7, 3))
    logit_gradients = rng.normal(size=7)
    batch = Sequences(
        np.array([4, 1, 2]), numeric_features, np.full(7, 2), np.arange(14) % 4
    )
    for name, gradient in (
        ForwardPass(weights, batch).gradients(logit_gradients).items()
    ):
        perturbation = 1e-6 * rng.normal(size=gradient.shape)
        plus, minus = (
            ForwardPass(weights | {name: weights[name] + delta}, batch)
            for delta in (perturbation, -perturbation)
        )
        assert (plus.logits - minus.logits) @ logit_gradients / 2 == pytest.approx(
            (gradient * perturbation).sum()
        )


def test_logits_use_bidirectional_context_from_same_page_only():
    def compute_logits(perturbed_index):
        numeric_features = np.float32(np.arange(8) == perturbed_index)[:, None]
        batch = Sequences(
            np.array([5, 3]), numeric_features, np.ones(8, int), np.zeros(8, int)
        )
        return ForwardPass(init_weights(1, 1, seed=0), batch).logits

    assert (compute_logits(2) != compute_logits(None)).tolist() == [True] * 5 + [
        False
    ] * 3


@pytest.mark.parametrize("layout", HAND_MADE_PAGES)
def test_extracts_article_from_handwritten_layouts(labeller, layout):
    assert extract_main_text_batch([HAND_MADE_PAGES[layout]], labeller) == [
        "\n\n".join(STORY)
    ]


def test_labeller_generalizes_to_unseen_synthetic_layouts(labeller):
    pages = [
        SyntheticLayout(corpus.words(5000, 1), seed=f"unseen {index}").page()
        for index in range(200)
    ]
    correct_chars = incorrect_chars = 0
    for page, text in zip(pages, extract_main_text_batch(pages, labeller), strict=True):
        blocks = page_blocks(page)
        expected = set(
            join_block_text(blocks, (block.element.marked for block in blocks)).split(
                "\n\n"
            )
        )
        actual = set(text.split("\n\n"))
        correct_chars = correct_chars + len("".join(expected & actual))
        incorrect_chars = incorrect_chars + len("".join(expected ^ actual))
    assert incorrect_chars < 0.04 * correct_chars


def test_handles_edge_case_pages(spark, labeller):
    paragraphs = [f"{STORY[1]} {index}" for index in range(5000)]
    long_block = corpus.generate_text(100_000, 1)
    cases = [
        (None, ""),
        ("", ""),
        ("<script>only()</script>", ""),
        (f"<nav>{LINKS}</nav>", ""),
        *[(TITLE + BODY, "\n\n".join(STORY))] * 2,
        ("<article><p>" + "<p>".join(paragraphs), "\n\n".join(paragraphs)),
        (f"<article><p>{long_block}", long_block),
        (f"<article>{TITLE}{'<div>' * 50_000}{BODY}", "\n\n".join(STORY)),
    ]
    rows = [(page_id, page, "stale") for page_id, (page, _) in enumerate(cases)]
    pages_df = create_local_df(spark, rows, "page_id long, html string, text string")
    extracted_df = extract_main_text(
        corpus.with_conflicting_columns(pages_df), labeller
    )
    assert collect_sorted_rows(extracted_df, "page_id", "text") == list(
        enumerate(text for _, text in cases)
    )
    assert extract_main_text(pages_df.limit(0), labeller).collect() == []


def test_extracts_articles_from_sample_pages(spark, training_dir, labeller):
    pages = collect_sorted_rows(
        spark.read.parquet(f"{training_dir}/pages.parquet"), "page_id", "html"
    )
    expected = [article_text(page) for _, page in pages]
    actual = collect_sorted_rows(
        page_main_texts(spark, training_dir), "page_id", "text", "n_chars"
    )
    assert [row[1:] for row in actual] == [(text, len(text)) for text in expected]
    held_out_texts = extract_main_text_batch([page for _, page in pages], labeller)
    assert (
        np.mean([a == b for a, b in zip(held_out_texts, expected, strict=True)]) >= 0.98
    )
