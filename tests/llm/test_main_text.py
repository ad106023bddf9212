"""Main text of made-up web pages."""

from pingroute.llm.main_text import extract_text, main_text

PAGE = """<!DOCTYPE html><html><head><title>Shop</title><style>p{}</style></head><body class="has-sidebar">
<header><h1>Daily News</h1></header><div id="cookie-notice">We use cookies, as all do, to serve you, and others.</div>
<nav><a href="/">Home</a></nav><div class="content">
<h1>Storm &amp; flood</h1><p>Rain fell, rivers rose, and <b>two</b>&nbsp;bridges
closed on Monday, officials said.<p>Short.<script>if (a<b) write("</p>")</script>
<div class="ad-slot">Buy boots, coats, hats, and tents, today, now!</div>
<ul><li>north<li>south</ul><p>The water is expected to fall, slowly, over the week, says <a href="x">the office</a>.</p></div>
<section id="comments"><article><p>First, and so, so, so, so, so, so, long a comment, it is, that it, wins, any, count.</p></article>
</section><footer>All rights reserved.</footer>"""
TEXT = """Storm & flood
Rain fell, rivers rose, and two bridges closed on Monday, officials said.
Short.
north
south
The water is expected to fall, slowly, over the week, says the office."""


def test_only_the_article_stays():
    assert main_text(PAGE) == TEXT
    assert main_text(f'<form id="server">{PAGE}</form>') == TEXT


def test_short_articles_win_over_long_adverts():
    assert main_text('<div class="ad">Buy, buy, buy, and buy again, all day long.</div><article><h1>On.</h1></article>') == "On."


def test_odd_pages_have_a_defined_text():
    assert [main_text(p) for p in (None, "", "plain  text", "a < b", "<nav>menu</nav>", "<p", "<" * 3)] == [
        "", "", "plain text", "a < b", "", "", "<<<"]
    assert main_text("<div>" * 5000 + "deep") == "deep"
    assert main_text("<a<a" * 20000) == ""


def test_pages_keep_their_other_columns(spark):
    pages = spark.createDataFrame([(1, PAGE, "old"), (1, PAGE, None), (None, None, "x")], "id bigint, html string, text string")
    rows = extract_text(pages).collect()
    assert sorted((r.id or 0, r.text) for r in rows) == [(0, ""), (1, TEXT), (1, TEXT)]
    assert extract_text(pages.where("false")).collect() == []
