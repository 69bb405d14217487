"""Test main-text extraction from HTML. All pages are synthetic, including the malformed ones."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import random_text, stored_rows, table
from tests.support import collect_sorted_rows
from weeklymart.llm import queries
from weeklymart.llm.extraction import extract_main_text, extract_page_text

ONE, TWO, THREE = (
    f"{random_text(n, 20)}, {random_text(n + 10, 20)}." for n in range(3)
)
BOILERPLATE_TEXT = f"{random_text(50, 25)}, {random_text(51, 25)}."
BODY = f"<p>{ONE}</p><p>{TWO}</p><p>{THREE}</p>"
LINKS = "".join(f'<li><a href="/{n}">{random_text(n + 60, 4)}</a>' for n in range(6))
COMMENTS = f'<div class="comment"><p>{BOILERPLATE_TEXT}</p></div>' * 30
REPLIES = f"<article>{f'<p>{BOILERPLATE_TEXT}</p>' * 5}</article>" * 8
POSTS = "".join(
    f'<div><div class="k">reader {n} wrote</div><p>{BOILERPLATE_TEXT}</p></div>'
    for n in range(9)
)
TEASERS = "".join(
    f'<div><h4><a href="/{n}">Story {n}</a></h4><p>{BOILERPLATE_TEXT}</p></div>'
    for n in range(9)
)
TAG_SOUP_TOKENS = "<p> </p> <div> </div> <li> <td> <article> <nav> <form> <h1> </b> <![ <!-- &# < x".split()

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1><p>{BOILERPLATE_TEXT}</p></header><nav><ul>{LINKS}</ul></nav><main><article><h1>Title</h1>"
    f"{BODY}</article><aside><p>{BOILERPLATE_TEXT}</p></aside></main><footer>{BOILERPLATE_TEXT}</footer>",
    "named": f'<div id="cookieNotice">{BOILERPLATE_TEXT}</div><div class="post-body"><h1>Title</h1>{BODY}</div>'
    f'<div class="sidebar"><p>{BOILERPLATE_TEXT}</p></div><div id="comments">{COMMENTS}</div>',
    "unnamed": f"<div><ul>{LINKS}</ul></div><div><h1>Title</h1>{BODY}</div><div>{random_text(7, 8)}</div>",
    "table": f"<table><tr><td><ul>{LINKS}</ul><td><h1>Title</h1>{BODY}<tr><td>{random_text(7, 8)}</table>",
    "line breaks": f"<div><ul>{LINKS}</ul></div><div><h1>Title</h1>{ONE}<br><br>{TWO}<br/>{THREE}</div>",
    "siblings": f'<div><h1>Title</h1><div class="x"><p>{ONE}</p><p>{TWO}</p></div><div class="advert">{BOILERPLATE_TEXT}</div>'
    f'<div class="x"><p>{THREE}</p></div><ul>{LINKS}</ul></div>',
    "cousins": f"<ul>{LINKS}</ul><div><h1>Title</h1>"
    + "".join(f"<div><div><p>{text}</p></div></div>" for text in (ONE, TWO, THREE))
    + "</div>",
    "sections": f"<article><header><h1>Title</h1><p>By someone</p></header><section><p>{ONE}<p>{TWO}</section>"
    f'<div class="share">{BOILERPLATE_TEXT}</div><ul>{LINKS}</ul><form><p>{BOILERPLATE_TEXT}</p></form><section><p>{THREE}</section>'
    f'<section class="comments">{COMMENTS}</section></article>',
    "title outside the body": f'<div class="post"><h1>Title</h1><div class="entry-content">{BODY}</div></div>',
    "wrapped in a form": f"<form><ul>{LINKS}</ul><div><h1>Title</h1>{BODY}</div></form>",
    "wrapper with a suspect name": f'<div class="page sidebar-left"><div><h1>Title</h1>{BODY}</div></div>',
    "wrapper named after the header": f'<div class="below-header"><article><h1>Title</h1>{BODY}</article></div>',
    "generated class names": f'<div><h1>Title</h1><p class="x7ad3f">{ONE}<p class="c-4ad">{TWO}<p>{THREE}</div>',
    "inner articles": f"<article><h1>Title</h1>{BODY}<section><h2>Replies</h2>{REPLIES}</section></article>",
    "comments as further articles": f"<main><article><h1>Title</h1>{BODY}</article>{REPLIES}</main>",
    "hidden": f'<div><h1>Title</h1>{BODY}<p hidden>{BOILERPLATE_TEXT}</p><p style="display: none">{BOILERPLATE_TEXT}</p></div>',
    "unnamed comments": f"<div><h1>Title</h1>{BODY}</div><div><div>{POSTS}</div></div>",
    "headed comments": f"<article><h1>Title</h1>{BODY}<section><h2>Comments (9)</h2>{POSTS}</section></article>",
    "unnamed teasers": f"<div><h1>Title</h1>{BODY}</div><div>{TEASERS}</div>",
    "unnamed notice": f"<div><p>{BOILERPLATE_TEXT}</p></div><div><h1>Title</h1>{BODY}</div>",
    "side column": f"<table><tr><td><h1>Title</h1>{BODY}<td><p>{BOILERPLATE_TEXT}</table>",
    "misnamed wrapper": f'<div class="content-sidebar"><div><h2>Title</h2>{BODY}</div><p class="side">{BOILERPLATE_TEXT}</div>',
    "misnamed article": f'<article class="post comments-open"><h2>Title</h2>{BODY}</article><div>Imprint</div>',
    "form beside a footer": f"<form><ul>{LINKS}</ul><div><h2>Title</h2>{BODY}</div></form><div>Imprint</div>",
    "no container": f"<title>Tab</title><h1>Title</h1>{BODY}",
    "unclosed": f"<script>a='</p><p>'</script><div><h1><a href=/>Title</a><p><b>{ONE}<p>{TWO}</b></i></span><p>{THREE}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert extract_page_text(LAYOUTS[layout].encode()) == "\n".join(
        ["Title", ONE, TWO, THREE]
    )


def test_preserves_all_article_content():
    page = f"""<article><p>{ONE}</p><h2 id="related-work">Related  work</h2><p>No.</p><ul><li>a<li>b <i>c</i>d</ul>
        <blockquote>q &amp;&#x41;&#66;\t&eacute;</blockquote><pre>x\n <span class="comment"># y</span></pre>
        <p><a href="/">Source</a></p><table><tr><td>1<td>2</table><p>in<script>1</script>line<!-- c --></p></article>"""
    expected_blocks = [
        ONE,
        "Related work",
        "No.",
        "a",
        "b cd",
        "q &AB é",
        "x # y",
        "Source",
        "1",
        "2",
        "inline",
    ]
    assert extract_page_text(page.encode()).split("\n") == expected_blocks


def test_preserves_paragraphs_around_large_table():
    page = f"<div><p>{ONE}</p><table><thead><tr><th>h</thead><tbody>{f'<tr><td>{TWO}' * 20}</table><p>{THREE}</div>"
    assert extract_page_text(page.encode()).split("\n") == [
        ONE,
        "h",
        *[TWO] * 20,
        THREE,
    ]


def test_preserves_short_siblings_of_top_scoring_container():
    page = f"<div><h1>Title</h1><section>{BODY * 3}</section><ul><li>a</ul><section><p>End.</p></section></div>"
    assert extract_page_text(page.encode()).split("\n") == [
        "Title",
        *[ONE, TWO, THREE] * 3,
        "a",
        "End.",
    ]


@pytest.mark.parametrize(
    "page",
    [
        f"<div>{POSTS}</div>",
        f"<article><h1>Title</h1>{BODY}<div>{TEASERS}</div></article>",
        f"<div><h1>Title</h1>{BODY}</div><div>{TEASERS}</div>".replace('"/', '"#'),
    ],
    ids=["a thread alone", "a list in the article", "sections that link to themselves"],
)
def test_preserves_repeated_entries_in_main_content(page):
    assert extract_page_text(page.encode()).count(BOILERPLATE_TEXT) == 9


def test_missing_article_does_not_fall_back_to_boilerplate():
    assert (
        extract_page_text(
            f'<div id="comments"><h2>30 comments</h2>{COMMENTS}</div>'.encode()
        )
        == ""
    )
    assert (
        extract_page_text(
            f'<article></article><div class="sidebar"><h2>About</h2>{BODY}</div>'.encode()
        )
        == ""
    )


def test_penalizes_high_link_density():
    teasers = f'<p><a href="/">{BOILERPLATE_TEXT}</a></p>' * 5
    assert (
        extract_page_text(f"<div>{teasers}</div><div><p>{ONE}</p></div>".encode())
        == ONE
    )


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.sampled_from(TAG_SOUP_TOKENS)))
def test_malformed_html_returns_trimmed_blocks(tokens):
    text = extract_page_text("".join(tokens).encode())
    assert text == text.strip() and "\n\n" not in text


def test_handles_edge_case_pages(spark):
    long_page, deep_page = (
        f"<div>{f'<p>{ONE}</p>' * 5_000}<p>end</p></div>",
        "<div>" * 20_000 + "deep &#" + "9" * 5_000,
    )
    rows = [
        (1, None, None),
        (2, "u", ""),
        (None, "u", "𝔸"),
        (None, "u", "𝔸"),
        (3, "u", f"<nav>{ONE}</nav>"),
    ]
    actual = collect_sorted_rows(
        extract_main_text(
            table(spark, "pages", [*rows, (4, "u", long_page), (5, "u", deep_page)])
        )
    )
    long_text = f"{ONE}\n" * 5_000 + "end"
    assert actual[:5] == [
        (None, "u", "𝔸", 1),
        (None, "u", "𝔸", 1),
        (1, None, "", 0),
        (2, "u", "", 0),
        (3, "u", "", 0),
    ]
    assert actual[5:] == [
        (4, "u", long_text, len(long_text)),
        (5, "u", "deep \ufffd", 6),
    ]
    assert extract_main_text(table(spark, "pages", [])).isEmpty()


def test_score_tie_selects_first_article():
    tied_text = ONE.upper()
    page = f"<div><article><p>{ONE}</p></article></div><div><article><p>{tied_text}</p></article></div>"
    assert extract_page_text(page.encode()) == ONE


def test_sample_page_text_matches_article_element(spark, sample_tables):
    texts = dict(
        collect_sorted_rows(queries.page_texts(spark, sample_tables), "page_id", "text")
    )
    for page in stored_rows(sample_tables, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        assert (
            texts[page["page_id"]].split()
            == html.unescape(re.sub("<[^>]*>", " ", article)).split()
        )
