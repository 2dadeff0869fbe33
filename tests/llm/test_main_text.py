"""Tests for article text extraction, using synthetic HTML pages."""

import html
import re

import pytest

from meterbook.llm.main_text import extract_main_text, extract_article_text
from meterbook.llm.queries import page_texts, read_table
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import with_clashing_columns

ONE = "Rain fell all night, softly at first, and then, towards morning, in sheets."
SECOND_PARAGRAPH = (
    "By noon, the river had left its bed, and the lower road, as ever, was closed."
)
AD_TEXT = (
    "Buy now, pay later, or never, as you like, for all that we care, dear reader."
)
ARTICLE_HTML = f"<p>{ONE}</p><p>{SECOND_PARAGRAPH}</p>"


@pytest.mark.parametrize(
    "furniture",
    [
        *(
            f"<{tag}><p>{AD_TEXT}</p></{tag}>"
            for tag in "nav header footer aside form".split()
        ),
        *(
            f'<div class="{name}"><p>{AD_TEXT}</p></div>'
            for name in ("ad", "cookie-notice")
        ),
        f'<section id="readerComments">{f"<article><p>{AD_TEXT}</p></article>" * 9}</section>',
        f'<div role="navigation">{AD_TEXT}</div><div hidden>{AD_TEXT}</div>',
        f'<script>var x = "</p><p>{AD_TEXT}";</script><style>p {{}}</style><!-- <p>{AD_TEXT} -->',
        f'<ul>{f"<li><a href=x>{AD_TEXT}</a>" * 9}</ul>',
    ],
)
@pytest.mark.parametrize(
    "layout", ["{0}<div>{1}</div>{0}", "<article>{0}{1}{0}</article>"]
)
def test_removes_boilerplate_around_and_inside_article(furniture, layout):
    assert (
        extract_article_text(
            f"<title>T</title><body>{layout.format(furniture, ARTICLE_HTML)}"
        )
        == f"{ONE} {SECOND_PARAGRAPH}"
    )


@pytest.mark.parametrize(
    "frame",
    [
        "<form>{0}<article>{1}</article>{0}</form>",
        "<form>{0}<main>{1}{0}</main></form>",
        '<div class="layout sidebar-left">{0}<main>{1}</main></div>',
        '<form><div id="content-sidebar-wrap"><div role="main">{1}</div>{0}</div></form>',
    ],
)
def test_article_wrapper_is_not_treated_as_boilerplate(frame):
    boilerplate = f'<div class="sidebar"><article><p>{AD_TEXT}</article></div><form><p>{AD_TEXT}</form>'
    assert (
        extract_article_text(frame.format(boilerplate, ARTICLE_HTML))
        == f"{ONE} {SECOND_PARAGRAPH}"
    )


@pytest.mark.parametrize(
    "start",
    ["<template><main>", "<div hidden><main>", '<form class="comment"><article>'],
)
def test_hidden_elements_and_comment_forms_are_not_treated_as_wrappers(start):
    assert extract_article_text(f"{start}{ARTICLE_HTML}") == ""


def test_selects_content_by_score_without_semantic_markup():
    sidebar = "<div><div><p>Open daily</p></div></div>"
    assert (
        extract_article_text(f"{sidebar}<div><div>{ARTICLE_HTML}</div></div>{sidebar}")
        == f"{ONE} {SECOND_PARAGRAPH}"
    )


def test_keeps_content_siblings_of_top_scoring_container():
    page = f"<h1>Flood</h1><div>{ARTICLE_HTML * 2}</div><div>Print</div><div>{ARTICLE_HTML}</div><p>Ends.</p>"
    assert extract_article_text(page) == " ".join(
        ["Flood", *[ONE, SECOND_PARAGRAPH] * 3, "Ends."]
    )


def test_keeps_entire_article_when_a_child_scores_higher():
    page = f"<article><div>Lead</div><blockquote>{ARTICLE_HTML * 20}</blockquote></article><p>Else</p>"
    assert extract_article_text(page) == " ".join(
        ["Lead", *[ONE, SECOND_PARAGRAPH] * 20]
    )


def test_handles_html_entities_whitespace_and_unclosed_tags():
    page = "<article><h1> A&amp;B </h1><p><b>caf&eacute;\n\t x<br>y<p>&#x1F600;<i>z</i>&lt;p&gt;"
    page += (
        "<ul><li>1<li>2</ul><table><tr><td>3<td>4</table>tail <a href=x>link</a> end"
    )
    assert extract_article_text(page) == "A&B café x y 😀z<p> 1 2 3 4 tail link end"


def test_handles_edge_case_long_deeply_nested_and_duplicate_pages(spark):
    text_by_page = {
        None: "",
        "": "",
        "<nav>menu</nav>": "",
        "plain text": "plain text",
        "<![bogus]></p></div><p>kept": "kept",
        "<div>" * 50_000 + ONE: ONE,
        f"<article>{ARTICLE_HTML * 10_000}": " ".join([ONE, SECOND_PARAGRAPH] * 10_000),
    }
    rows = [(n, None, page) for n, page in enumerate(text_by_page)] + [
        (None, "url", "plain text")
    ] * 2
    input_df = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    expected = [
        (n, url, text_by_page[page], len(text_by_page[page])) for n, url, page in rows
    ]
    assert (
        collect_sorted_rows(extract_main_text(with_clashing_columns(input_df)))
        == expected
    )
    assert extract_main_text(input_df.limit(0)).isEmpty()


def test_invalid_utf8_does_not_fail_the_job(spark):
    page_df = spark.sql("SELECT 1 AS page_id, 'url' AS url, string(x'61FF62') AS html")
    assert extract_main_text(page_df).first().text == "a\ufffdb"


def test_sample_page_texts_match_their_article_elements(spark, sample):
    def extract_expected_text(page: str) -> str:
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    expected = {
        p.page_id: extract_expected_text(p.html)
        for p in read_table(spark, sample, "pages").collect()
    }
    assert (
        dict(page_texts(spark, sample).select("page_id", "text").collect()) == expected
    )
