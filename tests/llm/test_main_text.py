"""Main text of made-up pages."""

from __future__ import annotations

import time

from wordmill.llm.main_text import extract_main_text, main_text

AROUND = (
    "<html><head><title>T</title><script>var t='</p>';</script></head><body><nav><a href=/>Home</a></nav>"
    "<div class='ad'>Buy now, cheap, good, fast.</div>{}<aside><p>Side, note.</p></aside>"
    "<form><p>Your name, please.</p></form><footer>&copy; us</footer></body></html>"
)


def test_article_with_loose_markup():
    article = "<article><h1>Head &amp; line</h1><p><b>One\n two<br>three<p>Le.</p><!-- <p>no</p> --><p>a &lt; b, c</article>"
    assert main_text(AROUND.format(article)) == "Head & line\nOne two three\nLe.\na < b, c"


def test_comments_and_menus_inside_an_article_go():
    article = (
        "<article><p>Text, here.</p><ul><li><a href=1>x</a></li><li><a href=2>y</a></li></ul>"
        "<div id='comments'><p>I disagree, strongly.</p></div></article>"
    )
    assert main_text(AROUND.format(article)) == "Text, here."


def test_content_without_an_article_element():
    body = (
        "<div class=top><a href=1>News</a> <a href=2>Sport</a></div><div><h2>Title</h2>"
        "<p>A long paragraph, with several marks, goes on and on.</p><p>Short.</p></div>"
    )
    assert main_text(AROUND.format(body)) == "Title\nA long paragraph, with several marks, goes on and on.\nShort."


def test_text_outside_teasers_marked_as_articles():
    text = "A long paragraph, with several marks, that goes on and on, as the text of a page does."
    body = f"<div><h1>Title</h1><p>{text}</p><p>{text}</p></div><article><p>More news</p></article>"
    assert main_text(AROUND.format(body)) == f"Title\n{text}\n{text}"


def test_short_notes_beside_long_text_in_an_article():
    text = "A long paragraph, with several marks, that goes on and on, as the text of a page does."
    body = f"<article><h1>Title</h1><div><h2>Part</h2><p>{text}</p><p>{text}</p></div></article><div><p>Log in</p></div>"
    assert main_text(AROUND.format(body)) == f"Title\nPart\n{text}\n{text}"


def test_names_of_chapters_are_not_taken_for_asides():
    body = (
        "<article><section id='social-impact'><p>Some text, here.</p></section><h2 id=related-work>Related work</h2>"
        "<h2 id=related>Related</h2><p data-id='menu'>More text, there.</p><div class='box share'>Tell all, now.</div></article>"
    )
    assert main_text(AROUND.format(body)) == "Some text, here.\nRelated work\nRelated\nMore text, there."


def test_odd_pages(spark):
    pages = [(1, "u", None), (2, None, ""), (3, "u", "plain"), (3, "u", "plain"), (None, "u", "<p>x<"), (5, "u", "<p>a<scr")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").selectExpr("*", "1 as text")
    found = sorted((str(r.page_id), r.text) for r in extract_main_text(df).collect())
    assert found == [("1", ""), ("2", ""), ("3", "plain"), ("3", "plain"), ("5", "a"), ("None", "x<")]
    assert main_text("<p>" * 20_000 + "x") == "x"


def test_every_block_of_an_article_stays():
    """One long quotation and a list of linked sources, made up for the test."""
    short = "".join(f"<p>Paragraph {i} says little.</p>" for i in range(8))
    quotation = "<blockquote><p>" + "A long, long quotation, with many marks; it goes on. " * 60 + "</p></blockquote>"
    sources = "<ul>" + "".join(f"<li><a href='/s{i}'>Source {i}</a></li>" for i in range(5)) + "</ul>"
    menu = "<div><ul><li><a href='/'>Home</a></li><li><a href='/b'>Shop</a></li></ul></div>"
    for tag in ("article", "section"):
        page = f"<body>{menu}<{tag}><h1>Title</h1>{short}{quotation}{sources}</{tag}></body>"
        lines = main_text(page).split("\n")
        assert len(lines) == 1 + 8 + 1 + 5 and lines[0] == "Title" and lines[-1] == "Source 4"


def test_broken_tags_take_linear_time():
    started = time.perf_counter()
    for part in ("<a ", "<a \"", "<a '\"", "<!", "</", "<b x=\"y>"):
        main_text("<p>Text.</p>" + part * 300_000)
        main_text(part * 300_000 + ">")
    assert time.perf_counter() - started < 30
    assert main_text("<p title=\"x>Hello there.</p><p>More.</p>") == "Hello there.\nMore."
