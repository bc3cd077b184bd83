"""Main text of web pages that are made up for the test."""

from __future__ import annotations

import time

from clickreef.llm.main_text import main_text, page_blocks

PAGES = "page_id bigint, url string, html string, host string, page int"
FRAME = "<html><head><title>No</title></head><body><nav><ul><li><a>Home</a></li></ul></nav><div>Read our terms before you buy.</div>{}<footer>&copy; x</footer>"


def texts(spark, pages):
    rows = [(i, url, page, "h", 0) for i, (url, page) in enumerate(pages)]
    got = main_text(spark.createDataFrame(rows, PAGES)).collect()
    assert all(row.n_chars == len(row.text) for row in got) and len(got) == len(pages)
    return [row.text for row in sorted(got, key=lambda row: row.page_id)]


def test_articles_stay_and_the_hosts_template_goes(spark):
    same = FRAME.format("<article><h1>Cod &amp; eel</h1><p><b>A<br>day \n in  May<p>End</p><div class='comments'><p>Nice!</p></div></article>")
    other = FRAME.format("<article><p>Cr&eacute;pe<script>var a='</p>';</script></p></article><p>Only this page says so</p>")
    host = "http://a.test/"
    got = texts(spark, [(host, same), (host + "2", same), (host, other), (host, None), (None, ""), (None, "no tags")])
    assert got == ["Cod & eel\nA day in May\nEnd"] * 2 + ["Crépe\nOnly this page says so", "", "", "no tags"]


def test_page_without_article_element(spark):
    page = "<body class='has-sidebar'><div class=c><h1>T</h1><p>one two</p><p>three</div><div class='cookie-notice'>We bake</div></body>"
    assert texts(spark, [("http://b.test", page)] * 2) == ["T\none two\nthree"] * 2
    assert main_text(spark.createDataFrame([], PAGES)).collect() == []


def test_broken_markup_is_read_in_linear_time():
    start = time.monotonic()
    for page in ('<a title="x ' * 20_000, "<a '" * 20_000, "<b>" * 20_000 + "x</p>" * 2_000, "<!--" * 20_000, "<script>" * 20_000):
        page_blocks(page)
    assert time.monotonic() - start < 10
