"""Tests for HTML main-text extraction: parsing, decoding, and accuracy on unseen pages."""

import html
import itertools
import re
from collections import Counter

import numpy as np
import pytest

from moodmill.llm import queries
from moodmill.llm.pages import dom
from moodmill.llm.pages.extraction import (
    extract_main_text,
    fit_extractor,
    general_extractor,
    predict_main_texts,
)
from moodmill.llm.pages.forest import Forest
from moodmill.llm.pages.layouts import generate_pages
from moodmill.llm.tables import read_table
from tests.llm.support import index_by_id, prose

A, B, C = (prose(40, seed) + "." for seed in range(3))
NAV_LINKS_HTML = '<ul><li><a href="/">Home</a><li><a href="/n">News</a><li><a href="/s">Sport</a></ul>'

# These pages and their reader comments are synthetic test data.
PAGES = {
    "semantic tags": f"""<header><h1>Site</h1><nav>{NAV_LINKS_HTML}</nav></header>
        <div role=dialog>We use cookies. <button>OK</button></div><main><article>
        <header><h1>Title</h1></header><p>{A}<div class="ad-slot">Buy this, now.</div><p>{B}
        <footer>Filed under news</footer></article><section id=comments><h2>Comments</h2>
        <article><p>{C} {C} {C}</article></section></main><aside><p>{C}</aside>
        <footer>© Us</footer>""",
    "class names": f"""<div id="topMenu">{NAV_LINKS_HTML}</div><div class="wrap">
        <div class="sidebar"><p>{C}</div><div class="story-body"><h1>Title</h1><div>{A}</div>
        <form><p>Join us<input></form><div>{B}</div></div>
        <div class="comment-list"><div><b>Al</b><p>{C}</div></div></div><div id=footer>{C}</div>""",
    "no names": f"""<div class=x1>{NAV_LINKS_HTML}</div><div class=x2><h1>Title</h1><p>{A}<p>{B}</div>
        <div class=x3><h3>More</h3>{NAV_LINKS_HTML}</div><div class=x4>All rights reserved.</div>""",
    "no names, with a notice and comments": f"""<div class=a>We use cookies on this site.</div>
        <div class=b>{NAV_LINKS_HTML}</div><div class=c><div class=d><h1>Title</h1><p>{A}<p>{B}</div>
        <div class=e><h3>2 comments</h3><div><b>Al</b><p>{C}</div><div><b>Bo</b><p>{C}</div></div>
        </div><div class=f>© Us</div>""",
    "table": f"""<table><tr><td>{NAV_LINKS_HTML}<td><h1>Title</h1><p>{A}<p style="display: none">{C}<p>{B}
        <td>{NAV_LINKS_HTML}<tr><td colspan=3>Made by us, in our town.</table>""",
    "filed under misleading words": f"""<div class="page has-sidebar"><nav>{NAV_LINKS_HTML}</nav>
        <article class="post category-social tag-search comments-open"><h2>Title</h2><p>{A}
        <div class=adsense><p>Buy the best bed in town.</div><p>{B}</article>
        <div class=category-menu><p>{C}</div></div>""",
    "top-level headings around the article": f"""<header><h1>Site</h1><p>All the news</header>
        <article><h2>Title</h2><p>{A}<p>{B}</article><aside><h1>About</h1>{f"<p>{C}" * 8}</aside>
        <section class=comments><h1>Comments</h1><p>{C}<p>{C}</section>""",
    "named furniture only": f"""<nav>{NAV_LINKS_HTML}</nav><div><h1>Title</h1><div>{A}</div><div>{B}</div>
        </div><footer>© Us</footer>""",
    "cut off": f"<nav>{NAV_LINKS_HTML}</nav><article><h1>Title</h1><p><b>{A}<br><p>{B}</p><a href='x",
}


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        ("<P>a <b>b</b> <i>c</i>d<br>e\n\t f<p>g", ["a b cd e f", "g"]),
        ("x &amp;lt; &#x1F600;&eacute &am < 3<hr>y", ["x &lt; 😀é &am < 3", "y"]),
        (
            '<title>t</title><script>a="</p>"</script><style>b</style><!-- <p>c -->d',
            ["d"],
        ),
        ("<p title='>'>a</span></div>b<script>never closed", ["ab"]),
        ("<div>a<div>b</div>c</div><ul><li>d<li>e</ul>f<!-- open", list("abcdef")),
        ("<p>a <svg><path/></svg><svg/>b<select><option></select> c", ["a b c"]),
        (f"&#{'0' * 5000}65;&#{'9' * 5000};", ["A\ufffd"]),
    ],
)
def test_parses_text_blocks_from_edge_case_markup(page, expected):
    assert list(dom.blocks(dom.parse(page)).values()) == expected


def test_decode_returns_highest_scoring_consistent_assignment():
    nodes = dom.parse("<div>a<p>b</p></div><div><p>c</p><p>d</p></div>")
    parents = [node.parent for node in nodes]

    def is_consistent(mask) -> bool:
        required = {
            parent for parent, selected in zip(parents, mask, strict=True) if selected
        }
        return all(mask[parent] == (parent in required) for parent in parents[1:])

    all_masks = itertools.product([False, True], repeat=len(nodes))
    valid_masks = np.array([*filter(is_consistent, all_masks)])
    log_odds = np.random.default_rng(1).normal(size=(200, len(nodes)))
    decoded = Forest([nodes] * len(log_odds)).decode(log_odds.ravel())
    assert np.array_equal(
        decoded, valid_masks[(log_odds @ valid_masks.T).argmax(axis=1)].ravel()
    )


@pytest.mark.parametrize("layout", PAGES)
def test_extracts_article_from_handwritten_layouts(layout):
    assert predict_main_texts(general_extractor(), [PAGES[layout]]) == [
        f"Title\n\n{A}\n\n{B}"
    ]


@pytest.mark.parametrize(
    ("markup", "expected"),
    [
        ('<pre>x = 1 <span class="token comment"># one</span></pre>', ["x = 1 # one"]),
        ('<h2 id="social-impact">Social impact</h2>', ["Social impact"]),
        ('<h2><span id="Legal_status">Legal status</span></h2>', ["Legal status"]),
        (
            f'<section id="related-work"><h2>Related work</h2><p>{C}</section>',
            ["Related work", C],
        ),
        (f'<section id="related-box"><h2>More from us</h2><p>{C}</section>', []),
        (f'<section id="reader-comments"><h2>Reader comments</h2><p>{C}</section>', []),
    ],
    ids=["code", "heading", "span in heading", "section", "box", "comments"],
)
def test_content_derived_ids_and_classes_do_not_mark_text_as_boilerplate(
    markup, expected
):
    page = f"<nav>{NAV_LINKS_HTML}</nav><article><h1>Title</h1><p>{A}</p>{markup}<p>{B}</article>"
    assert predict_main_texts(general_extractor(), [page]) == [
        "\n\n".join(["Title", A, *expected, B])
    ]


def test_word_overlap_is_high_on_unseen_layouts():
    pages, targets = zip(*generate_pages(400, seed=99), strict=True)
    actual = predict_main_texts(general_extractor(), pages)
    pairs = [
        (Counter(a.split()), Counter(b.split()))
        for a, b in zip(actual, targets, strict=True)
    ]
    assert (
        sum((a & b).total() for a, b in pairs) / sum((a | b).total() for a, b in pairs)
        > 0.98
    )
    assert actual[:30] == [
        predict_main_texts(general_extractor(), [page])[0] for page in pages[:30]
    ]


def test_handles_empty_long_and_deeply_nested_pages(spark):
    paragraphs = [prose(60, seed) for seed in range(4000)]
    cases = {
        None: "",
        "": "",
        f"<nav>{NAV_LINKS_HTML}</nav>": "",
        "<p>😀&nbsp; é": "😀 é",
        f"<nav>{NAV_LINKS_HTML}</nav><article><p>{'<p>'.join(paragraphs)}": "\n\n".join(
            paragraphs
        ),
        f"{'<div>' * 20_000}<article><h1>Title</h1><p>{A}": f"Title\n\n{A}",
    }
    pages = spark.createDataFrame(zip(cases), "html string")
    actual = extract_main_text(pages, general_extractor()).collect()
    assert actual == [(page, text, len(text)) for page, text in cases.items()]


def test_extractor_learns_main_text_from_labelled_pages(spark):
    def make_page(seed):
        return f"<article><p>{prose(30, seed)}</article><aside><p>{prose(9, -seed - 999)}</aside>"

    rows = [(make_page(seed), prose(9, -seed - 999)) for seed in range(60)] + [
        (None, None)
    ]
    extractor = fit_extractor(spark.createDataFrame(rows, "html string, text string"))
    assert predict_main_texts(extractor, [make_page(77)]) == [prose(9, -77 - 999)]


def test_query_extracts_article_text_from_each_page(spark, data_dir):
    actual = index_by_id(queries.html_extraction(spark, data_dir))
    for page_id, url, page in read_table(spark, data_dir, "pages").collect():
        article = page.partition("<article>")[2].partition("</article>")[0]
        parts = (re.sub("<[^>]*>?", "", part) for part in article.split("<p>"))
        blocks = (html.unescape(part).split() for part in parts)
        text = "\n\n".join(" ".join(words) for words in blocks if words)
        assert actual[page_id] == (page_id, url, text, len(text))
