"""Main text of pages. All pages are made up for the tests."""

from __future__ import annotations

import pytest

from feedlens.llm import html_text
from feedlens.llm.queries import page_texts

LONG = "Many words stand in this paragraph, which tells a story that goes on for quite some time before it ends."
AROUND = """<html><body class="has-sidebar"><header><a href="/">Home</a> A slogan of many words about this lovely site</header>
<nav><ul><li><a>One</a><li><a>Two</a></ul></nav><div class="cookie-notice">We use cookies, many of them, all the time.</div>{}
<aside>Other stories</aside><form>Write to us <input> now</form><footer>&copy; me</footer><script>var a = "<p>x</p>"</script>"""


@pytest.mark.parametrize("html, text", [
    ("<article><h1>A title</h1><p>One.<p>Two &amp; <b>th</b>ree&nbsp;\n\t4</article>", "A title One. Two & three 4"),
    ("<main><p>a<br>b</p><!-- no --><style>p{}</style><pre>c\n d</pre></main>", "a b c d"),
    ("<main><p>a</p><section id=comments><article class=comment>I like it</article></section><p>b</p></main>", "a b"),
    ("<main><p>a <span class='share'>Share this</span> b</p><div class=ad>Buy</div><ul><li>c<li><a>d</a></ul></main>", "a b c d"),
    ("<article>&lt;b&gt; 1 < 2 &#8364; &eacute;</article>", "<b> 1 < 2 € é"),
    (f"<h1>Title</h1><p>{LONG}</p><p>{LONG}</p>", f"Title {LONG} {LONG}"),
])
def test_article_without_its_surroundings(html, text):
    assert html_text.main_text(html) == text
    assert html_text.main_text(AROUND.format(html)) == text


def test_odd_pages():
    assert html_text.main_text("") == html_text.main_text("<p>") == html_text.main_text("<!-- a") == ""
    assert html_text.main_text("just words") == "just words"
    assert html_text.main_text("<article>" + "<div>" * 20_000 + "deep" + "</p>" * 20_000) == "deep"
    assert len(html_text.main_text("<article>" + "<p>word" * 200_000)) == 200_000 * 5 - 1


def test_tree_gives_the_answers_of_its_examples():
    rows = [[float(x) for x in line.split()] for line in html_text.EXAMPLES.strip().splitlines()[1:]]
    for *row, keep in rows:
        answers = [html_text.decide(html_text.main_text_tree(), [place, *row]) for place in (-1, 0, 1)]
        assert answers == [False, bool(keep), True]


def test_query_keeps_rows_and_nulls(spark, tmp_path):
    rows = [(1, "u", "<article>é😀</article>", "x"), (1, "u", "<article>é😀</article>", "x"), (2, None, None, None), (None, "v", "", "y")]
    spark.createDataFrame(rows, "page_id long, url string, html string, text string").write.parquet(f"{tmp_path}/pages.parquet")
    got = [tuple(r) for r in page_texts(spark, str(tmp_path)).collect()]
    assert len(got) == 4 and set(got) == {(1, "u", "é😀", 2), (2, None, "", 0), (None, "v", "", 0)}
