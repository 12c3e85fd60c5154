"""Main text of pages. All pages are made up for the tests."""

from __future__ import annotations

import pytest

from salescope.llm.article_text import article_text, extract_articles

PARAGRAPH = "The harbour was quiet in the morning, and the boats that had left at dawn were not yet back from the sea."
OTHER = "It is said that the town has had a market on this square for as long as there have been people to sell to."
LONG_NOTICE = "We and our partners use cookies to improve the site, and by going on you agree to the use of all of them."


@pytest.mark.parametrize(
    "html, text",
    [
        (None, ""),
        ("", ""),
        ("<p>", ""),
        ("plain words", "plain words"),
        (f"<title>T</title><h1>Boats</h1><p>{PARAGRAPH}<p>Yes.<p>{OTHER}", f"Boats {PARAGRAPH} Yes. {OTHER}"),
        (f"<article><h1>A &amp; B</h1><p>x<b>y</b>z<br>1\n\t2&nbsp;3</article><p>{PARAGRAPH}", "A & B xyz 1 2 3"),
        (f"<nav><a href=/>Home</a></nav><div class='site-ads'>{OTHER}</div><main><p>Short.</p></main><footer>{OTHER}</footer>", "Short."),
        (f"<form><div id=cookie-notice>{LONG_NOTICE}</div><article><header><h1>Boats</h1></header><p>{PARAGRAPH}</p></article></form>", f"Boats {PARAGRAPH}"),
        (f"<article><p>{PARAGRAPH}</p><section class=comments><p>{OTHER}</p></section></article>", PARAGRAPH),
        (f"<article><p>{PARAGRAPH}</p><aside>{OTHER}</aside><script>var a = '<p>b</p>';</script><p>End.</p></article>", f"{PARAGRAPH} End."),
        (f"<div class=has-sidebar><div><h2>Boats</h2><p>{PARAGRAPH}</p></div><div><ul><li><a>One more story</a><li><a>Another one</a></ul><p>Read on</p></div></div>", f"Boats {PARAGRAPH}"),
        (f"<article><p hidden>{OTHER}</p><p>%%% ### *** %%% ### *** %%%</p><p>{PARAGRAPH}</p></article></div></b>", f"%%% ### *** %%% ### *** %%% {PARAGRAPH}"),
        ("<article>" + f"<p>{PARAGRAPH}</p>" * 2000 + "</article>", " ".join([PARAGRAPH] * 2000)),
        ("<div>" * 20000 + "deep", "deep"),
    ],
)
def test_article_text(html, text):
    assert article_text(html) == text


def test_every_page_gives_a_row(spark):
    rows = [(1, "u", None, "x"), (2, None, f"<p>{PARAGRAPH}", "x"), (2, None, f"<p>{PARAGRAPH}", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    assert sorted((r.page_id, r.url or "", r.text) for r in extract_articles(pages).collect()) == [(1, "u", ""), (2, "", PARAGRAPH), (2, "", PARAGRAPH)]
    assert extract_articles(pages.limit(0)).collect() == []
