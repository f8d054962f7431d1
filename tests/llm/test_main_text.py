"""Main text of web pages. All pages here are made up for the tests."""

from __future__ import annotations

import pytest

from shoplane.llm.main_text import extract, main_text

AROUND = """<head><title>T</title><script>var t = "</p>";</script><style>p{}</style></head>
<body class="with-sidebar"><header><h1>Site</h1></header><nav><a href=/a>a</a></nav><div class="ad">Buy, now, here.</div>
%s
<aside>More, elsewhere</aside><div id="comments"><p>I, for one, do, not, agree, with, this.</p></div>
<div class="cookie-notice">We use cookies.</div><form>Name <input></form><footer>&copy; us</footer>"""


@pytest.mark.parametrize(("page", "text"), [
    (AROUND % "<article><h1>Title</h1><p><b>One &amp; two.<br><p>Three\n  four</p><ul><li>a<li>b</ul></article>", "Title\nOne & two.\nThree four\na\nb"),
    (AROUND % "<div class=story><h1>Title</h1><div><p>Some words, and more, in a row.</p><p>The <a href=/x>end</a>.</p></div></div>",
     "Title\nSome words, and more, in a row.\nThe end."),
    (AROUND % "", ""),
    ("<article>short</article><p>Long text, with commas, beside it, is not part, of it.</p>", "short"),
    ("<article><p>Part<section><p>deep</section><table><tr><td>x<td>y</table></article>", "Part\ndeep\nx\ny"),
    ("<ul><li><a href=/1>only</a><li><a href=/2>links</a></ul>", ""),
    ("no markup at all", "no markup at all"),
    ("<p>never closed", "never closed"),
    ("<script>if (a < b) c = '<p>'", ""),
    ("", ""),
    (None, ""),
])
def test_pages(page, text):
    assert main_text(page) == text


def test_long_and_deep_pages_are_read_whole():
    assert main_text("<article>" + "<p>word, word</p>" * 20_000 + "</article>").count("\n") == 19_999
    assert main_text("<div>" * 3_000 + "inside") == "inside"


def test_column(spark):
    pages = spark.createDataFrame([(1, "<p>a</p>", "x"), (1, "<p>a</p>", "x"), (2, None, None)], "page_id int, html string, text string")
    got = pages.select("*", extract("html").alias("main")).collect()
    assert sorted((r.page_id, r.text or "", r.main) for r in got) == [(1, "x", "a"), (1, "x", "a"), (2, "", "")]
    assert pages.limit(0).select(extract("html")).collect() == []
