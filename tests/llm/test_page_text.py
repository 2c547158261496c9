"""Main text of invented pages: what goes, what stays, tags as the HTML standard reads them, and time."""

from __future__ import annotations

import time

import pytest

from cohortkit.llm import page_text

ARTICLE = "<h1>Title</h1><p>The first part of an article has enough words to count.</p><p>The second part has some more of them.</p>"
TEXT = "Title\n\nThe first part of an article has enough words to count.\n\nThe second part has some more of them."


def text_of(html: str) -> str:
    return page_text.page_text(html, None)


@pytest.mark.parametrize(
    "name",
    "user-comments reader-comments post-comments commentlist ad-slot google-ad adsbygoogle mainnav submenu page-footer newsletter-signup signup-form info-notice siteFooter sidebar2".split(),
)
@pytest.mark.parametrize("mark", ["class", "id"])
def test_furniture_beside_the_article_goes(name, mark):
    assert text_of(f'<body><div class="wrap">{ARTICLE}<div {mark}="{name}"><p>Something else on the page.</p></div></div></body>') == TEXT


@pytest.mark.parametrize(
    "page",
    [
        ARTICLE,
        ARTICLE.replace("<p>The second", "<div><p>The second") + "</div>",
        f"<html><head><title>x</title><meta charset=utf-8>{ARTICLE}",
        f"<ul><li><a href=/>Home</a><li><a href=/b>News</a></ul>{ARTICLE}",
        f'<div class="post"><div class="post-header"><h1>Title</h1></div>{ARTICLE[14:]}</div>',
        f"{ARTICLE}<!-- remark > --><!--> <p hidden>No</p><script>'</p>'</script><style>p {{}}</style>",
    ],
)
def test_pages_without_usual_tags_keep_all_text(page):
    assert text_of(page) == TEXT


@pytest.mark.parametrize("tag", ["p class=social", "blockquote class=share", "h2 class=header", "pre class=ad"])
def test_named_text_inside_an_article_stays(tag):
    assert text_of(f"<article>{ARTICLE}<{tag}>Named text.</{tag.split()[0]}></article>") == f"{TEXT}\n\nNamed text."


@pytest.mark.parametrize(
    "markup",
    ["<img alt='it's'>", "<span don't>", '<span title="a > b">', "<img alt=it's src=x>", '<span a="1"b=\'2\'>', "<br/>", "</>", "<? x ?>", "<span hidden>No</span>"],
)
def test_tags_are_read_as_the_standard_says(markup):
    assert text_of(ARTICLE.replace("some more", f"some {markup} more")) == TEXT


def test_a_title_in_the_site_header_does_not_hide_the_article():
    page = f'<div class="header"><h1>Site</h1></div><div class="widget">{ARTICLE.replace("h1", "h2")}</div>'
    assert text_of(page) == TEXT


def test_text_that_looks_like_a_tag_stays():
    assert text_of("<p>1 < 2 and a <3 b &lt;p&gt; &amp;amp;</p>") == "1 < 2 and a <3 b <p> &amp;"


@pytest.mark.parametrize(
    "piece", ['"', "<a '", '<a "', "<div>", "<p", "<", "</", "<!--", "<li>x", "</b>", "<div></p>", '<p class="a', "<style>", "<p><b>", "&", "<a b=", "<div class=x>x"]
)
def test_odd_pages_take_time_in_proportion(piece):
    page = f"{ARTICLE}{piece * (300_000 // len(piece))}"
    start = time.perf_counter()
    page_text.page_text(page, "/body")
    assert time.perf_counter() - start < 6


def test_layouts_give_the_text_of_their_article():
    """The same article in several layouts of a host's pages."""
    menu = '<div class="x1"><a href="/1">One</a> <a href="/2">Two</a></div>'
    layouts = [
        f"<body>{menu}<main>{ARTICLE}</main><footer>Firm</footer></body>",
        f'<body><header><a href="/">Site</a></header><div id="content">{ARTICLE}<section id="comments"><p>{"I agree with that. " * 30}</p></section></div></body>',
        f'<table><tr><td class="menu"><a href="/">Home</a></td><td>{ARTICLE}</td></tr></table>',
        f'<div class="page"><div class="row">{menu}<div class="col">{ARTICLE}</div><div class="related-posts"><p>Read this too, it is good.</p></div></div></div>',
    ]
    assert [text_of(page) for page in layouts] == [TEXT] * len(layouts)
