"""Tests for main text extraction from HTML. All pages defined here are synthetic."""

from __future__ import annotations

import html
import re

import pytest
from pyspark.sql import functions as F

from parcelpace.llm import queries
from parcelpace.llm.main_text import extract_main_text
from parcelpace.session import create_small_dataframe
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    generate_prose,
    sample,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

ONE, TWO, OTHER = (generate_prose(seed, 60) for seed in range(3))
MEDIUM_LENGTH_LINE = (
    "This is the kind of line that is too long to be short and too short to be long."
)
KEYWORDS = "cheap parcels, fast shipping, best couriers, " * 6
LINKS = '<ul><li><a href="/">Home</a><li><a href="/about">About us</a></ul>'

CASES = {
    "null": (None, ""),
    "empty": ("", ""),
    "only furniture": (f"<nav>{LINKS}</nav><footer>{OTHER}</footer>", ""),
    "no markup": (ONE, ONE),
    "short between good": (f"<p>{ONE}<div><p>Yes.</div><p>{TWO}", f"{ONE} Yes. {TWO}"),
    "short between bad": (f"{LINKS}<p>Menu</p>{LINKS}<p>{ONE}</p>", ONE),
    "short beside good elsewhere": (f"<div><p>{ONE}</div><div><p>Print</div>", ONE),
    "short beside good in one place": (
        f"<div><p>{ONE}<p>End.</div>{LINKS}",
        f"{ONE} End.",
    ),
    "heading before good": (
        f"{LINKS}<h1>Title</h1><div><p>{ONE}</div>",
        f"Title {ONE}",
    ),
    "nearly good beside good": (
        f"<div><p>{ONE}</div><p>{MEDIUM_LENGTH_LINE}",
        f"{ONE} {MEDIUM_LENGTH_LINE}",
    ),
    "nearly good between bad": (f"<p>{ONE}{LINKS}<p>{MEDIUM_LENGTH_LINE}{LINKS}", ONE),
    "nothing better than nearly good": (
        f"{LINKS}<p>{MEDIUM_LENGTH_LINE}{LINKS}",
        MEDIUM_LENGTH_LINE,
    ),
    "few stop words": (f"<p>{ONE}</p><div><p>{KEYWORDS}</div><p>{TWO}", f"{ONE} {TWO}"),
    "few stop words beside good in one place": (
        f"<p>{KEYWORDS}<p>{ONE}",
        KEYWORDS + ONE,
    ),
    "nothing with stop words": (
        f"{LINKS}<div><p>{KEYWORDS}<p>Now.</div>Top",
        f"{KEYWORDS}Now.",
    ),
    "unnamed notice and comments": (
        f"<div>{MEDIUM_LENGTH_LINE}</div><div><h1>T</h1><p>{ONE}<p>{TWO}</div><div><p>{OTHER}</div>",
        f"T {ONE} {TWO}",
    ),
    "headline in a division of its own": (
        f"<div><h1>T</h1></div><div><p>{ONE}",
        f"T {ONE}",
    ),
    "named header": (f'<div class="site-header">{OTHER}</div><p>{ONE}', ONE),
    "few stop words in an article": (
        f"<article>{KEYWORDS}</article>",
        KEYWORDS.strip(),
    ),
    "long link": (f'<p>{ONE}<p><a href="/x">{OTHER}</a>', ONE),
    "link in a paragraph": (
        f'<p>{ONE} <a href="/x">see</a>, {TWO}',
        f"{ONE} see, {TWO}",
    ),
    "links in an article": (
        f"<article><p>Hi.{LINKS}<p>More{LINKS}<p>Bye.</article>",
        "Hi. Bye.",
    ),
    "outside the article": (
        f"<div>{OTHER}</div><main><article>Hi.</article>Or</main>",
        "Hi.",
    ),
    "headers": (
        f"<header>{OTHER}</header><article><header><h1>T</h1></header>Hi",
        "T Hi",
    ),
    "named furniture": (
        f'<div id="cookie-notice">{OTHER}</div><p>{ONE}<div class="x ad">{OTHER}</div><p>{TWO}'
        f"<aside>{OTHER}</aside><form>{OTHER}</form><p hidden>{OTHER}"
        f"<section class=comments><article>{OTHER}</article></section>",
        f"{ONE} {TWO}",
    ),
    "a remark on the layout": (
        f'<body class="ads"><div class="has-sidebar"><p>{ONE}',
        ONE,
    ),
    "a wrapper named like furniture": (
        f'<div class="sidebar-layout"><h1>T</h1><p>{ONE}<div class="sidebar">{OTHER}</div></div>',
        f"T {ONE}",
    ),
    "an article named like furniture": (
        f'<article class="post comments-open"><h1>T</h1>{ONE}</article><p>Top',
        f"T {ONE}",
    ),
    "a headline in furniture": (
        f'<div id="masthead"><h1>Site</h1>Motto</div><p>{ONE}',
        ONE,
    ),
    "a second headline in long furniture": (
        f'<div><h1>T</h1><p>{ONE}</div><div id="comments"><h1>Talk</h1><p>{TWO}<p>{OTHER}</div>',
        f"T {ONE}",
    ),
    "names in camel case": (
        f'<div CLASS="cookieBanner">{OTHER}</div><p>{ONE}<div id="readerComments">{TWO}</div>',
        ONE,
    ),
    "invisible": (
        f'<p>{ONE}<p style="visibility: hidden">{TWO}<p style="display:none">{TWO}',
        ONE,
    ),
    "teasers as articles": (
        f"<article><h2>Also</h2>{OTHER}</article><article>Today<h1>T</h1>{ONE}</article>",
        f"Today T {ONE}",
    ),
    "comments as nested articles": (
        f"<article><h1>T</h1><p>{ONE}<article>{OTHER}</article><article>{TWO}</article></article>",
        f"T {ONE}",
    ),
    "the text in a nested article": (
        f"<article><h1>T</h1>By me<article>{ONE}</article></article>",
        f"T By me {ONE}",
    ),
    "comments under a heading": (
        f"<h1>T</h1><p>{ONE}<h3>2 Comments</h3><p>{TWO}<p>{OTHER}<h3>Leave a Reply</h3>",
        f"T {ONE}",
    ),
    "a section about comments": (
        f"<article><p>{ONE}<h2>Comments</h2><p>{TWO}<h2>Loops</h2></article>",
        f"{ONE} Comments {TWO} Loops",
    ),
    "a count of comments before the text": (
        f"<article><h1>T</h1><h4>2 comments</h4><p>{ONE}</article>",
        f"T 2 comments {ONE}",
    ),
    "a page in a form": (f"<form><div><main><p>{ONE}</main></div></form>", ONE),
    "scripts and comments": (
        '<article>a<script>x="</p><p>no"</script><!-- <p>no --><style>p{}</style>b</article>',
        "ab",
    ),
    "references and space": (
        "<ARTICLE>\n 1 &lt;b&gt; 2&nbsp;&amp;amp; &#233;&#x1F40C;<BR/>x < y\t<i>z</i>! </ARTICLE>",
        "1 <b> 2 &amp; é🐌 x < y z!",
    ),
    "bracket in an attribute": ("<article><img alt=\"a > b\"><p title='>'>Hi", "Hi"),
    "broken markup": (
        "</div></p><article><b><p>One<p>Two</i></article><p class='",
        "One Two",
    ),
    "huge reference": (f"<article>a&#{'9' * 5000};b", "a�b"),
    "deep": ("<div>" * 20_000 + ONE, ONE),
    "very long": ("<p>" + f"{ONE}<p>So.<p>" * 3000, " ".join([f"{ONE} So."] * 3000)),
}


@pytest.fixture(scope="module")
def extracted(spark):
    rows = [(name, page) for name, (page, _) in CASES.items()]
    pages_df = with_conflicting_columns(
        create_small_dataframe(spark, rows * 2, "name string, html string")
    )
    return extract_main_text(pages_df.withColumn("text", F.lit(0))).collect()


@pytest.mark.parametrize("name", CASES)
def test_extracts_expected_text(extracted, name):
    expected_text = CASES[name][1]
    actual = [(row.text, row.n_chars) for row in extracted if row.name == name]
    assert actual == [(expected_text, len(expected_text))] * 2


def test_preserves_other_columns(extracted):
    assert_conflicting_columns_preserved(extracted)


def test_empty_input(spark):
    assert (
        extract_main_text(create_small_dataframe(spark, [], "html string")).count() == 0
    )


def test_extracts_article_text_from_sample_pages(spark, sample_dir):
    expected = []
    for page_id, url, page in sample(sample_dir, "pages", "page_id", "url", "html"):
        article = page.partition("<article>")[2].partition("</article>")[0]
        text = " ".join(html.unescape(re.sub("<.*?>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(queries.page_texts(spark, sample_dir), expected)
