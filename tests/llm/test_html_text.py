"""Test HTML-to-text rendering with fixed examples and random tag soup."""

import random
import re

import pytest
from pyspark.sql import functions as F

from tests.compare import collect_sorted_rows
from txgate.llm import queries
from txgate.llm.html_text import MAX_COLUMN_WIDTH, extract_text, render

EXAMPLES = {
    "spaces": ("  a \n <b>b</b><i>c </i> d&nbsp;&nbsp;e ", "a bc d  e"),
    "blocks": ("<h1>T</h1>a<div><div>b</div></div><p>c</p><p>d", "T\n\na\nb\n\nc\n\nd"),
    "breaks": ("a<br>b<br><br>c<br><p>d</br>e", "a\nb\n\nc\n\nd\ne"),
    "references": ("&lt;p&gt; &copy &#x1F600; &nope; 1 < 2", "<p> © 😀 &nope; 1 < 2"),
    "preformatted": ("a<pre>\n  x\n\n    y</pre>b", "a\n\n  x\n\n    y\n\nb"),
    "head": ("<!DOCTYPE html><head><title>t</title><style>p{}</style><p>a", "a"),
    "script": ('a<script>var t="</p><p>x";</SCRIPT >b<!-- <p>c -->d<script>e', "abd"),
    "attributes": ("<a title='x > y' href=a>b</a><img alt=\"c\">", "b"),
    "hidden": (
        '<p hidden>a<p>b<span style="color:red; DISPLAY : none !important">c</span>',
        "b",
    ),
    "visibility": (
        '<div style="visibility:hidden">a<i style="visibility:visible">b</i>',
        "b",
    ),
    "closed": (
        "<details><summary>s</summary>x</details><dialog>y</dialog><template>z",
        "s",
    ),
    "select": ("a<select><option>x<option selected>y<option>z</select>b", "a y b"),
    "foreign": ("<svg><title>x</title><defs/><text>a</text></svg>b", "ab"),
    "lists": (
        "<ul><li>a<ol start=9><li>b<li>c<br>d</ol><li hidden>x<li>e</ul>f",
        "- a\n  9. b\n  10. c\n      d\n- e\n\nf",
    ),
    "countdown": (
        "<ol reversed><li>a<ol><li>b</ol><li hidden>x<li>c",
        "2. a\n   1. b\n1. c",
    ),
    "renumbered": (
        "<ol><li>a<li value=7>b<li>c<li value=x>d",
        "1. a\n7. b\n8. c\n9. d",
    ),
    "letters": (
        "<ol type=a start=26><li>a<li type=A>b<li value=0>c",
        "z. a\nAA. b\n0. c",
    ),
    "roman": (
        "<ol type=I start=3999><li>a<li>b<li type=i value=1448>c",
        "MMMCMXCIX. a\n4000. b\nmcdxlviii. c",
    ),
    "definitions": (
        "<dl><dt>a<dd>b<dt>c</dl><blockquote>q</blockquote>",
        "a\n  b\nc\n\n  q",
    ),
    "table": (
        "<table><caption>C<tr><th>Name<th>N<tr><td>漢字<td>10<tbody><td>x<td>2</table>",
        "C\nName | N\n漢字 | 10\nx    | 2",
    ),
    "spans": (
        "<table><tr><td rowspan=2>a<td>b<td>c<tr><td>dd<td>e<tr><td colspan=2>f<td>g</table>",
        "a | b  | c\n  | dd | e\nf      | g",
    ),
    "tall cell": ("<table><td>a<td>b<br>c</table>", "a | b\n  | c"),
    "nested table": (
        "<table><td>a<td><table><td>b<td>c</table><td>d</table>",
        "a | b | c | d",
    ),
    "outside cells": ("<table><tr><td>a</td>stray</tr></table><td>b", "stray\na\n\nb"),
    "misnested": (
        "<b><p>a</b>b</p></div></span>c<h1>d<h2>e</h1>f",
        "ab\n\nc\n\nd\n\ne\n\nf",
    ),
    "cut off": ('<p>a<a href="x', "a"),
}


@pytest.mark.parametrize(("html", "text"), EXAMPLES.values(), ids=EXAMPLES)
def test_renders_expected_text(html, text):
    assert render(html) == text


def test_tag_soup_renders_each_word_once():
    tags = "p div b a ul ol li table tbody tr td th caption pre h1 br dl dd span body".split()
    rng = random.Random(8)
    for _ in range(3000):
        words = [f"w{index}x" for index in range(25)]
        html = "".join(
            f"<{rng.choice(['', '', '/'])}{rng.choice(tags)}>{w}" for w in words
        )
        assert sorted(re.findall(r"w\d+x", render(html))) == sorted(words), html


@pytest.mark.parametrize(
    "opening", ["<div>", "<ul><li>", "<table><td>", "<b>", "<blockquote>"]
)
def test_deep_nesting_preserves_all_text(opening):
    assert render(f"{opening}x " * 3000).count("x") == 3000


@pytest.mark.parametrize("piece", ["<", "<a ", "<!--", "<a b='", "&#1", "1"])
def test_handles_long_malformed_markup(piece):
    assert render("a&#" + piece * 100_000).startswith("a")


def test_long_cell_is_not_truncated_and_column_padding_is_capped():
    long_row, short_row = render(f"<table><td>{'x' * 999}<td>a<tr><td>b<td>c").split(
        "\n"
    )
    assert long_row == "x" * 999 + " | a"
    assert short_row == "b".ljust(MAX_COLUMN_WIDTH) + " | c"


def test_returns_one_row_per_edge_case_page(spark):
    rows = [(1, None), (2, ""), (3, "<p>a"), (3, "<p>a"), (None, "<p>word " * 100_000)]
    pages = spark.createDataFrame(rows, "page_id BIGINT, html STRING").withColumn(
        "text", F.lit(1)
    )
    long_text = "\n\n".join(["word"] * 100_000)
    assert collect_sorted_rows(extract_text(pages)) == [
        (1, ""),
        (2, ""),
        (3, "a"),
        (3, "a"),
        (None, long_text),
    ]


def test_query_returns_same_words_as_stripping_markup(spark, sample_dir):
    pages = queries.read(spark, sample_dir, "pages")
    rows = collect_sorted_rows(
        queries.page_texts(spark, sample_dir).join(pages, "page_id"), "html", "text"
    )
    assert len(rows) == pages.count()
    for html, text in rows:
        stripped = re.sub(r"(?s)<head>.*</head>|<[^>]*>|&\w+;", " ", html)
        assert re.findall(r"\w+", text) == re.findall(r"\w+", stripped)
