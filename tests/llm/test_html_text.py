"""Tests for extracting visible text from HTML. All markup, valid or malformed, is synthetic."""

import html

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from admart.llm.html_layout import render
from admart.llm.html_text import extract_text
from admart.llm.jobs import page_texts
from admart.runtime import create_local_dataframe
from tests.compare import get_physical_plan
from tests.data import values
from tests.llm.corpus import (
    conflicting_columns_preserved,
    generate_text,
    with_conflicting_columns,
)

hypothesis_settings = settings(
    max_examples=500, deadline=None, database=None, derandomize=True
)

HTML_CASES = {
    "spaces collapse": ("  a \n <b> b </b> c<i>d</i>&nbsp;&nbsp;e ", "a b cd  e"),
    "blocks": (
        "a<div>b</div><div><div>c</div></div><h1>d</h1><p>e</p>f",
        "a\nb\nc\n\nd\n\ne\n\nf",
    ),
    "breaks": ("<br>a<br>b<br/><br>c</br>d<br><p>e", "a\nb\n\nc\nd\n\ne"),
    "preformatted": ("a<pre>\n  b   c\n\n d</pre>e  f", "a\n\n  b   c\n\n d\n\ne f"),
    "references": (
        "&lt;p&gt; &amp;amp; &copy &#233; &#x1F389; a < b",
        "<p> &amp; © é 🎉 a < b",
    ),
    "head": ("<!DOCTYPE html><head><title>a</title><meta x><link y>b<body>c", "bc"),
    "scripts": (
        "a<script>x = '</p><b>'</SCRIPT >b<!-- <p>c -->d<style>e</style>",
        "abd",
    ),
    "unfinished": ("a<p title='b>c'>d<a href=\"e>f", "a\n\nd"),
    "hidden": (
        "<p hidden>a<p>b<span style='DISPLAY: none !important'>c<b>d</span>e",
        "be",
    ),
    "visibility": (
        "<i style=visibility:hidden>a<b style='visibility:visible'>b</b>c</i>",
        "b",
    ),
    "sheets": (
        "<p class='x y'>a<p id=z>b<p class=w>c<u>d</u><p class=y style=display:block>e"
        "<style>/* .w{display:none} */ .y, #z, u {display:none} @media print {.w {display:none}}",
        "c\n\ne",
    ),
    "later rules win": (
        "<style>.off {display:none} .on {display:inline} .gone {display:none}</style>"
        "<i class='on off'>a</i><i class='off on'>b</i><i class='gone on'>c</i>",
        "ab",
    ),
    "specific rules win": (
        "<style>#x {display:inline} I.ad, b#y {display:none} .ad {display:inline}</style>"
        "<i class=ad>a</i><b class=ad>b</b><i class=ad id=x>c</i><b id=y>d</b><i id=y>e</i>",
        "bce",
    ),
    "important rules win": (
        "<style>.off {display:none !important} .off, #x {display:inline}</style>"
        "<i class=off id=x style=display:inline>a</i><i class=off style=display:inline!important>b",
        "b",
    ),
    "item numbers": (
        "<ol><li>a<li value=7>b<li>c<li value=x>d</ol>",
        "1. a\n7. b\n8. c\n9. d",
    ),
    "closed": (
        "<details>a<summary>b</summary><p>c</details><dialog>d</dialog>e",
        "b\ne",
    ),
    "open": (
        "<details open><summary>a</summary>b</details><template><p>c</template>d",
        "a\nb\nd",
    ),
    "misnested": (
        "<b><p>a</b>b</p>c<span hidden><div>d</span></div>e</div></p>f",
        "ab\n\nce\n\nf",
    ),
    "drawings": ("a<svg><title/><desc>b</desc><text>c</text></svg>d", "acd"),
    "lists": (
        "a<ul><li>b<li>c<br>d<ol start=9><li>e<li>f</ol><li hidden>g<li>h</ul>i",
        "a\n\n* b\n* c\n  d\n  9. e\n  10. f\n* h\n\ni",
    ),
    "terms": ("<dl><dt>a<dd>b<dt>c<dd>d</dl><blockquote>e", "a\n  b\nc\n  d\n\n  e"),
    "table": (
        "<table><caption>Stock<thead><th>Item<th>Count<tbody><tr><td>Pineapple<td>3<tr><td><td>12",
        "Stock\nItem       Count\nPineapple  3\n           12",
    ),
    "spans": (
        "<table><tr><td rowspan=2>a<td colspan=2>wide cell<td>z<tr><td>b<td>c<br>d<td>e</table>",
        "a  wide cell  z\n   b  c       e\n      d",
    ),
    "row template": ("<table><template><tr><td>a</td></tr></template><tr><td>b", "b"),
    "wide letters": ("<table><tr><td>日本<td>a<tr><td>é<td>b", "日本  a\né     b"),
    "nested tables": (
        "<table>stray<td>a<td><table><td>b<td>c<tr><td>dd<td>e</table><td>f</table>g",
        "stray\na  b   c  f\n   dd  e\n\ng",
    ),
}


@pytest.mark.parametrize("name", HTML_CASES)
def test_layout(name):
    page, expected = HTML_CASES[name]
    assert render(page) == expected


VISIBLE_TAGS = "p div b a h1 h2 ul ol li dl dt dd pre br table caption tbody tr td th blockquote".split()
TAGS = st.builds(
    "<{}{}>".format, st.sampled_from(["", "", "/"]), st.sampled_from(VISIBLE_TAGS)
)


@hypothesis_settings
@given(st.lists(st.lists(TAGS, max_size=4).map("".join), max_size=25))
def test_malformed_markup_does_not_drop_or_duplicate_words(markup):
    page = "".join(f"{tags} w{number} " for number, tags in enumerate(markup))
    words = [word for word in render(page).split() if word.startswith("w")]
    expected = [f"w{number}" for number in range(len(markup))]
    assert sorted(words) == sorted(expected) if "<table>" in page else words == expected


@hypothesis_settings
@given(st.text("ab<>&\"'=/!-# ;é\n"))
def test_accepts_any_string_and_round_trips_escaped_text(text):
    render(text)
    assert render(html.escape(text)) == " ".join(text.split())


@pytest.mark.parametrize(
    "opening",
    [
        "<div>",
        "<b>",
        "<ul><li>",
        "<table><td>",
        "<td colspan=999999999>",
        "<p><i></div>",
    ],
)
def test_renders_deeply_nested_markup_without_truncation(opening):
    text = render(
        "<table><td>" + f"{opening}x " * 20_000 + "<i hidden>y</i>&#" + "9" * 5000
    )
    assert text.count("x") == 20_000 and "y" not in text and len(text) < 2_000_000


def test_edge_case_rows(spark):
    long_text = generate_text(1, 200_000)
    rows = [(None, "<p>a"), (1, None), *[(2, "")] * 2, (3, f"<p>{long_text}")]
    pages_df = with_conflicting_columns(
        create_local_dataframe(spark, rows, "page_id bigint, html string")
    )
    result_df = extract_text(pages_df.selectExpr("*", "0 AS text"))
    expected = [(None, "a"), (1, None), (2, ""), (2, ""), (3, long_text)]
    assert values(result_df, "page_id", "text") == expected
    assert conflicting_columns_preserved(result_df.collect())
    assert extract_text(pages_df.limit(0)).isEmpty()


def test_job_strips_markup_without_shuffle(spark, small_dir):
    texts_df = page_texts(spark, small_dir)
    assert all(
        text.startswith("* ") and "</" not in text for text in values(texts_df, "text")
    )
    assert "Exchange" not in get_physical_plan(texts_df)
