"""Tests for main text extraction from HTML. All pages are synthetic."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from siltbed.llm import jobs
from siltbed.llm.main_text import extract_main_text, main_text
from tests.llm.support import (
    frame,
    sample_rows,
    collect_tuples,
    with_conflicting_columns,
)

FIRST_PARAGRAPH = "The river rose overnight, and by morning the lower fields, the road and the mill were wet."
SECOND_PARAGRAPH = "Nobody was hurt. The council, which met at noon, promised a new dyke; work starts in May."
BODY = f"<h1>High water</h1><p>{FIRST_PARAGRAPH}</p><h2>Plans</h2><p>{SECOND_PARAGRAPH}</p><ul><li>Sand<li>Clay</ul>"
ARTICLE = (
    f"High water\n\n{FIRST_PARAGRAPH}\n\nPlans\n\n{SECOND_PARAGRAPH}\n\nSand\n\nClay"
)
LINKS = "".join(f'<a href="/{n}">Section number {n}</a> ' for n in range(12))
COMMENTS_HTML = (
    "<p>I think, as I said before, that this is long, rambling, and quite beside it.</p>"
    * 9
)


@pytest.mark.parametrize(
    "page",
    [
        f"""<html><head><title>Site</title><style>p {{}}</style></head><body class="has-sidebar">
        <header><h1>Site</h1><nav>{LINKS}</nav></header><div id="cookieNotice">{COMMENTS_HTML}</div>
        <main><article>{BODY}<div class="ad-slot">Buy now, pay later.</div>
        <script>write("</p>x")</script><section id="comments">{COMMENTS_HTML}</section></article>
        <aside>{COMMENTS_HTML}</aside></main><form>{COMMENTS_HTML}</form><footer>{COMMENTS_HTML}</footer>""",
        f"""<div class="a">{LINKS}</div><div class="b">Open daily, from nine.</div>
        <div class="c">{BODY}</div><div class="d"><p>Printed here.</p></div>""",
        f'<table><tr><td class="l">{LINKS}<td class="m">{BODY}<td class="r">Weather: rain</table>',
        f"<form><div>{COMMENTS_HTML}</div><article>{BODY}</article></form>",
        f"<article>{BODY.replace('<h1', '<header><h1').replace('h1><p', 'h1>By us</header><p')}",
        f'<div class="sidebar-left"><div class="sidebar">{COMMENTS_HTML}</div><div>{BODY}</div></div>',
        f'<main><div class="x">{BODY}</div>'
        + '<div class="y"><p>Well said, I agree.</div>' * 40,
    ],
    ids=[
        "marked",
        "unmarked",
        "table",
        "in a form",
        "own header",
        "wrapped",
        "many replies",
    ],
)
def test_extracts_article_across_layouts(page):
    assert main_text(page) == ARTICLE


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p> Fish &amp;\n chips&#33;<br>To<b>day</b> &lt;p&gt;</p>",
            "Fish & chips! Today <p>",
        ),
        ("<p><b>One<p>Two</i></div><p hidden>Not this<p>Three", "One\n\nTwo\n\nThree"),
        (f'<div class="ad">{FIRST_PARAGRAPH}</div><article><p>Hm</p></article>', "Hm"),
        (
            f"<nav>{LINKS}</nav><article></article><footer>{FIRST_PARAGRAPH}</footer>",
            "",
        ),
        ("Only text, < no markup", "Only text, < no markup"),
        ("<![odd[ x ]]><p>After.</p><!-- open", "After."),
        ("<div>" * 5_000 + "Deep.", "Deep."),
    ],
    ids=[
        "references",
        "unclosed",
        "tiny",
        "no article",
        "plain",
        "declarations",
        "deep",
    ],
)
def test_handles_markup_edge_cases(page, text):
    assert main_text(page) == text


TAGS = "p li td tr table a b div main script title h1 svg form br".split()
HTML_FRAGMENTS = [
    *(f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")),
    "<",
    "<!",
    "<![",
    "&#",
    "x.",
    " ",
]


@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=40).map("".join))
def test_malformed_html_yields_whitespace_normalized_blocks(page):
    assert all(
        block == " ".join(block.split()) for block in main_text(page).split("\n\n")
    )


def test_extraction_preserves_rows_and_columns(spark):
    rows = [
        (1, None),
        (2, ""),
        (2, ""),
        (None, BODY),
        (3, f"<p>{FIRST_PARAGRAPH}</p>" * 5_000),
    ]
    pages_df = with_conflicting_columns(
        frame(spark, rows, "page_id BIGINT, html STRING"), "text"
    )
    texts = ["", "", "", "\n\n".join([FIRST_PARAGRAPH] * 5_000), ARTICLE]
    expected = [
        (page_id, text, "mine") for page_id, text in zip([1, 2, 2, 3, None], texts)
    ]
    assert collect_tuples(extract_main_text(pages_df).drop("html")) == expected
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_job_extracts_article_element_from_each_sample_page(spark, sample_dir):
    expected = []
    for page_id, url, page in sample_rows(
        sample_dir, "pages", "page_id", "url", "html"
    ):
        article = page.partition("<article>")[2].partition("</article>")[0]
        blocks = (
            re.sub("<.*?>", "", block) for block in re.split("</?(?:p|h1)>", article)
        )
        text = "\n\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )
        expected.append((page_id, url, text, len(text)))
    assert collect_tuples(jobs.extract_page_texts(spark, sample_dir)) == sorted(
        expected, key=repr
    )
