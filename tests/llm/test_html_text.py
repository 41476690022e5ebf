"""Layout, implied tags and visibility. All pages are made up."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from corbel.llm import html_text

CASES = {
    "<p>One<p>two  <b>bold</b>\n text<br>next": "One\n\ntwo bold text\nnext",
    "<div>a</div><div>b</div>c": "a\nb\nc",
    "<ul><li>x<li>y<ol><li>1st<li>2nd</ol></ul>z": "- x\n- y\n  1. 1st\n  2. 2nd\n\nz",
    "<table><tr><th>Name<th>n<tr><td>long name<td>1</table>end": "Name       n\nlong name  1\n\nend",
    "<head><title>t</title></head><body>v<script>a<b</script><i hidden>h</i><i style='display: none'>n</i>w": "vw",
    "<html><head>\n<title>t</title>\n<body><p>v": "v",
    "<head><meta charset='utf-8'><noscript><img alt='n'></noscript><style>s</style><div>v</div>w": "v\nw",
    "<head><link rel='icon'> v <title>t</title><b>w</b></head>": "v w",
    "<head><noscript><link><body>v": "v",
    "a<!-- <p>no</p> -->b &amp; c &lt;p&gt;": "ab & c <p>",
    "<pre>  x\n   y</pre>": "  x\n   y",
    "<h1>T</h1><img alt='sea'> 3 < 4 <": "T\n\nsea 3 < 4 <",
    "<table><tr><td><table><tr><td>in</table><td>out</table>": "in  out",
    "": "",
}


@pytest.mark.parametrize("html", CASES)
def test_rendering(html):
    assert html_text.page_text(html) == CASES[html]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(["<p>", "</p>", "<li>", "<ul>", "</ul>", "<td>", "<tr>", "<table>", "</table>", "<", "'", '"', "a=", "<b x='", "w1 ", "w2", "<!--", "-->", "<pre>"]), max_size=30))
def test_any_markup_can_be_read(parts):
    html_text.page_text("".join(parts))


def test_deep_and_long_pages():
    assert html_text.page_text("<div>" * 3000 + "x" + "<table><tr><td>" * 60 + "y").split() == ["x", "y"]
    assert html_text.page_text("<p>word " * 50_000).count("word") == 50_000


def test_pages_table(spark):
    pages = spark.createDataFrame([(1, "<p>a", "old"), (2, None, "old"), (3, "", "old")], "page_id long, html string, text string")
    assert [tuple(r) for r in html_text.extract_text(pages).orderBy("page_id").collect()] == [(1, "a"), (2, None), (3, "")]


def test_broken_markup_takes_no_longer():
    import time

    start = time.monotonic()
    for page in ("<a " + "'x' " * 50_000, "<a " * 50_000, "<a title='x " + '"' * 50_001, "<!" * 50_000):
        html_text.parse("before " + page)
    assert time.monotonic() - start < 5
