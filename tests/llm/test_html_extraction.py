"""Test main-text extraction on hand-written HTML pages. All pages are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderloom.llm import queries
from orderloom.llm.html_extraction import main_text
from tests.helpers import to_multiset, read_parquet_rows

STOP_WORDS = frozenset("the of and to a in is it".split())
FIRST_PARAGRAPH = (
    "The river rose in the night and it is the talk of the town. " * 4
    + "It fell again."
)
SECOND_PARAGRAPH = (
    "A bridge to the north is closed and the ferry is in the dock. " * 4
    + "Nobody minds."
)
BOILERPLATE_PARAGRAPH = (
    "We use the cookies of a partner and it is in the interest of all. " * 4 + "Agree."
)
NAV_LINKS_HTML = (
    '<ul><li><a href="/">Home</a><li><a href="/news">The news of the day</a></ul>'
)


def blocks(page):
    return main_text(page, STOP_WORDS).split("\n\n")


@pytest.mark.parametrize(
    "around",
    [
        f"<nav>{NAV_LINKS_HTML}</nav>",
        f"<div>{NAV_LINKS_HTML}</div>",
        f"<header><h1>The Site</h1><p>{BOILERPLATE_PARAGRAPH}</p></header>",
        f"<footer><p>{BOILERPLATE_PARAGRAPH}</p></footer>",
        f"<aside><article><p>{BOILERPLATE_PARAGRAPH}</p></article></aside>",
        f'<div class="cookieNotice"><p>{BOILERPLATE_PARAGRAPH}</p></div>',
        f'<section id="comments"><article><p>{BOILERPLATE_PARAGRAPH * 9}</p></article></section>',
        f"<form><p>{BOILERPLATE_PARAGRAPH}</p><select><option>one</select><button>Go</button></form>",
        f'<div style="display: none">{BOILERPLATE_PARAGRAPH}</div><!-- <p>{BOILERPLATE_PARAGRAPH}</p> -->',
        f'<script>document.write("<p>{BOILERPLATE_PARAGRAPH}</p>")</script><style>p {{margin: 0}}</style>',
    ],
    ids=lambda around: around[:18],
)
@pytest.mark.parametrize("tag", ["article", "main", "div"])
def test_removes_boilerplate_around_article(around, tag):
    article = f"<{tag}><h1>Flood</h1><p>{FIRST_PARAGRAPH}</p><p>Short</p><p>{SECOND_PARAGRAPH}</p><p>End.</p></{tag}>"
    page = f"<html><head><title>Site</title></head><body>{around}{article}{around}</body></html>"
    assert blocks(page) == ["Flood", FIRST_PARAGRAPH, "Short", SECOND_PARAGRAPH, "End."]


def test_short_blocks_inherit_label_from_nearest_classified_neighbours():
    article = [FIRST_PARAGRAPH, "Photo: a boat", SECOND_PARAGRAPH]
    parts = [
        "Log in",
        NAV_LINKS_HTML,
        "Sections",
        NAV_LINKS_HTML,
        *article,
        NAV_LINKS_HTML,
        "© Site",
        "Top",
    ]
    assert blocks("".join(f"<div>{part}</div>" for part in parts)) == article


def test_removes_unmarked_boilerplate_outside_titled_section():
    title = '<div class="post-header"><h1>Flood</h1></div>'
    section = f"<div>{title}<div><p>{FIRST_PARAGRAPH}<p>Short<p>{SECOND_PARAGRAPH}</div></div>"
    page = f"<body><div>{BOILERPLATE_PARAGRAPH}</div><div>{section}<div><p>{BOILERPLATE_PARAGRAPH}<p>{BOILERPLATE_PARAGRAPH}</div></div></body>"
    assert blocks(page) == ["Flood", FIRST_PARAGRAPH, "Short", SECOND_PARAGRAPH]


def test_removes_blocks_without_stop_words_unless_inside_article():
    keywords = "cheap boats ferries bridges " * 9 + "tickets"
    assert blocks(f"<div>{FIRST_PARAGRAPH}</div><div>{keywords}</div>") == [
        FIRST_PARAGRAPH
    ]
    assert blocks(f"<article><p>{FIRST_PARAGRAPH}<div>{keywords}</div></article>") == [
        FIRST_PARAGRAPH,
        keywords,
    ]


def test_removes_boilerplate_inside_article_but_keeps_wrapper_elements():
    header = "<header><h1>Flood</h1><p>By a reporter</p></header>"
    inner_html = f'{header}<p>{FIRST_PARAGRAPH}<div class="ad">{BOILERPLATE_PARAGRAPH}</div><p>Dry.<h3>More</h3>{NAV_LINKS_HTML}'
    page = f'<form><div class="sidebar-layout"><article class="tag-cookies">{inner_html}</article></div>'
    assert blocks(page) == ["Flood", FIRST_PARAGRAPH, "Dry."]


@pytest.mark.parametrize(
    "page, expected",
    [
        ("", [""]),
        (NAV_LINKS_HTML, [""]),
        ("plain text", ["plain text"]),
        (
            "<p> caf&eacute; &amp;lt;\n\t&#128512;&nbsp;un<b>cut</b> </p>",
            ["café &lt; 😀 uncut"],
        ),
        (
            "<P>one<br>line<br> <br/>two<p><b>three<p>1 < 2",
            ["one line", "two", "three", "1 < 2"],
        ),
        ("<table><tr><td>a<td>b<tr><td>c</table></div></b>", ["a", "b", "c"]),
        ('<p>cut <![bogus]> off</p><a href="/nev', ["cut off"]),
        ("<div>" * 20_000 + "deep", ["deep"]),
    ],
    ids=range(8),
)
def test_handles_whitespace_entities_and_malformed_markup(page, expected):
    assert blocks(page) == expected


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from([*'<>/!-[&#;= "x9', "p", "<li>", "</p>", "<svg>", "<script>"])
    )
)
def test_arbitrary_markup_yields_whitespace_normalized_blocks(fragments):
    assert all(block == " ".join(block.split()) for block in blocks("".join(fragments)))


def test_job_extracts_full_article_from_generated_pages(spark, corpus_dir):
    def extract_article(page):
        paragraphs = re.search("<article>(.*)</article>", page, re.DOTALL)[1].split(
            "<p>"
        )
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", " ", paragraph)).split())
            for paragraph in paragraphs
        )
        return "\n\n".join(filter(None, texts))

    pages = read_parquet_rows(corpus_dir, "pages")
    expected = [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in pages
    ]
    assert to_multiset(queries.html_extraction(spark, corpus_dir)) == to_multiset(
        expected
    )
