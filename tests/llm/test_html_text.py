"""Test HTML text extraction against the expected visible text. All pages, including malformed ones, are synthetic."""

import random
import re

import pytest

from playtally.llm import queries
from playtally.llm.html_text import extract_text
from tests.builders import make_df, collect_as_dict
from tests.cross_check import get_data_folder
from tests.llm.corpora import exported, with_conflicting_columns

PAGES = {
    "null": (None, ""),
    "empty": ("", ""),
    "plain text": (" a <  b\n& c<", "a < b & c<"),
    "inline tags": (
        "<p>un<b>break</b>able <i> and </i> apart</p>",
        "unbreakable and apart",
    ),
    "block spacing": (
        "<h1>T</h1><p>a<p>b<div>c</div><div>d<br>e<br><br>f</div>",
        "T\n\na\n\nb\n\nc\nd\ne\n\nf",
    ),
    "references": (
        "caf&eacute; &#x1F3B5; &lt;p&gt; a&nbsp;&nbsp;b &amp",
        "café \U0001f3b5 <p> a  b &",
    ),
    "head and scripts": (
        "<!DOCTYPE html><head><title>t<b></title><style>p{}</style><SCRIPT>x='</p><!--'</SCRIPT >seen<!-- <p>no -->",
        "seen",
    ),
    "angle in attribute": (
        """<a title="1 > 0" data-x='<p>' href=it's>link</a>""",
        "link",
    ),
    "hidden": (
        '<p hidden>a<p style="color:red; DISPLAY: none">b<p>c<template><p>d</template><dialog>e</dialog>'
        '<div style="visibility:hidden">f<b style="visibility:visible">g</b></div><noscript>h</noscript>',
        "c\n\ng",
    ),
    "details": (
        "<details><summary>a</summary>b</details><details open><summary>c</summary>d</details>",
        "a\nc\nd",
    ),
    "display": (
        'a<span style="display:block">b</span><div style="display:inline">c</div>d',
        "a\nb\ncd",
    ),
    "lists": (
        "<ul><li>a<li>b<br>c<ol start=9><li>d<li>e<li value=1>f</ol></ul>after",
        "* a\n* b\n  c\n  9. d\n  10. e\n  1. f\n\nafter",
    ),
    "list in a list": (
        "<ol reversed><li>a</li><ul><li>b</ul><li>c</ol>",
        "2. a\n  * b\n1. c",
    ),
    "definitions and quotes": (
        "<dl><dt>a<dd>b<dt>c</dl><blockquote><p>d<p>e</blockquote>",
        "a\n  b\nc\n\n  d\n\n  e",
    ),
    "preformatted": (
        "<p>a</p><pre>\n  x  <b>y</b>\n\n z\n</pre>b",
        "a\n\n  x  y\n\n z\n\nb",
    ),
    "raw text": (
        "<textarea><b>a</b> &amp;</textarea><xmp>&amp;</xmp>",
        "<b>a</b> &\n\n&amp;",
    ),
    "table": (
        "<table><caption>Plays</caption><tfoot><td>all<td align=right>1200"
        "<thead><th>genre<th>n<tbody><tr><td>東京<td align=right>7</table>",
        "Plays\ngenre  n\n東京      7\nall    1200",
    ),
    "spans": (
        "<table><tr><td rowspan=2>a<br>b<td colspan=2>wide cell<td>z<tr><td>c<td>d<td>y</table>",
        "a  wide cell  z\nb\n   c  d       y",
    ),
    "nested table": (
        "<table><td>a<td><table><td>b<td>c<tr><td>dd<td>e</table><td>f</table>",
        "a  b   c  f\n   dd  e",
    ),
    "strays in a table": (
        "<table>a<tr><b>b</b><td>c</td></div></tr></table><td>d",
        "ab\nc\n\nd",
    ),
    "bad nesting": (
        "<b>a<p>b</b>c</p></span></p><h1>d</h2>e<svg><desc/><text>f</text></svg>",
        "a\n\nbc\n\nd\n\nef",
    ),
    "cut off": ("<p>a<p>b <a href='x", "a\n\nb"),
    "unclosed comment": ("a<!-- b<p>c", "a"),
    "deep": (
        "<div><span>" * 3_000 + "a<p hidden>b</p><p>c" + "</div>" * 3_000 + "d",
        "a\n\nc\nd",
    ),
    "long": (
        f'<img src="{"x" * 500_000}"><script>{"<" * 500_000}</script>'
        + "<p>a" * 20_000,
        "\n\n".join("a" * 20_000),
    ),
    "overlong reference": ("&#" + "9" * 5_000 + ";", "\ufffd"),
}


def extract_page_texts(spark, pages: dict) -> dict:
    pages_df = make_df(
        spark, "name string, html string, text string", list(pages.items())
    )
    return collect_as_dict(
        extract_text(with_conflicting_columns(pages_df.union(pages_df))), "name", "text"
    )


@pytest.fixture(scope="module")
def texts(spark):
    return extract_page_texts(spark, {name: html for name, (html, _) in PAGES.items()})


@pytest.mark.parametrize("name", PAGES)
def test_extracted_text_matches_browser_rendering(texts, name):
    assert texts[name] == PAGES[name][1]


def test_malformed_html_does_not_drop_or_duplicate_words(spark):
    rng = random.Random(1)
    tags = "p div b a ul ol li dl dd table tr td th tbody thead caption pre h1 br select option button".split()

    def random_fragment(index):
        return rng.choice(
            [f"<{rng.choice(tags)}>"] * 3 + [f"</{rng.choice(tags)}>", f" w{index} "]
        )

    pages = {
        str(page_id): "".join(map(random_fragment, range(rng.choice([80, 80, 2_000]))))
        for page_id in range(200)
    }
    for name, text in extract_page_texts(spark, pages).items():
        assert sorted(re.findall(r"w\d+", text)) == sorted(
            re.findall(r"w\d+", pages[name])
        )


def test_empty_input_returns_no_rows(spark):
    assert extract_page_texts(spark, {}) == {}


def test_page_texts_query_keeps_paragraphs_and_strips_scripts(spark):
    text_by_page_id = collect_as_dict(
        queries.page_texts(spark, get_data_folder("sf0.001")), "page_id", "text"
    )
    for page in exported("pages"):
        text = text_by_page_id[page["page_id"]]
        assert "track(" not in text and "margin" not in text
        assert all(
            " ".join(paragraph.split()) in text
            for paragraph in re.findall(r"<p>([^<&]+)</p>", page["html"])
        )
