"""Main text of web pages made up for the tests."""

import time

import pytest

from tidemark.llm import html_text


def texts(spark, rows):
    pages = spark.createDataFrame([(*r, "extra", 1) for r in rows], "page_id long, url string, html string, text string, places int").repartition(3)
    return {r["page_id"]: r["text"] for r in html_text.main_text(pages).collect()}


@pytest.mark.parametrize("page,expected", [
    ("", ""), ("plain &amp; simple", "plain & simple"),
    ("<article><h1>A&nbsp;b</h1><p>one\n two<p><b>three</b> four<br>five</article>", "A\xa0b\n\none two\n\nthree four five"),
    ("<body class='has-sidebar ad-free'><div class='site-header'>x</div><main>kept<div id=comments><article>no</article></div></main><p>y</p>", "kept"),
    ("<article><header><h1>Title</h1></header>text<aside>no</aside> more<form>no<input>no</form><footer>no</footer></article>", "Title\n\ntext\n\nmore"),
    ("<article>a<script>var t='</p>';</script>b<!-- c --><style>p{}</style></article>", "ab"),
    ("<article title='a > b'>x<p title=\"it's\">y</article", "x\n\ny</article"),
    ("<ul class=menu><li>no<li>no</ul><div>yes", "yes"),
])
def test_structure(page, expected):
    assert "\n\n".join(b.text for b in _kept(page)) == expected


def _kept(page):
    found = list(html_text.blocks(page))
    return [b for b in found if b.stated] or [b for b in found if b.stated is None]


def test_stray_quotes_and_long_pages_are_read_in_time():
    begin = time.time()
    assert list(html_text.blocks("<a'\"" * 100_000))
    assert len(list(html_text.blocks("<p>word " * 200_000))) == 200_000
    assert time.time() - begin < 30


def test_unmarked_furniture_is_found_by_repetition(spark):
    """Pages without telling markup: a list of links and a closing line that the host repeats."""
    links, closing = "Home News Sport Weather Travel Culture Science Health Money", "All rights belong to the people who wrote this page for you"
    body = "words {0} that only page {0} has, {0} of them and {0} more, and a common phrase that everyone on this host likes to use"
    page = "<div id=x1><a>{}</a></div><div id=x2><p>{}<p>second {}</div><div id=x3>{}</div>"
    rows = [(i, f"http://Host.example:80/{i}", page.format(links, body.format(f"a{i} b{i} c{i} d{i} e{i} f{i} g{i}"), i, closing)) for i in range(12)]
    alone = (20, "http://other.example/", rows[0][2])
    copies = [(30 + i, "https://copies.example/a", rows[0][2]) for i in range(5)]  # one page, stored five times
    got = texts(spark, [*rows, alone, *copies, (40, None, None), (41, "no url", "<nav>x</nav>")])
    assert len(got) == 20 and got[40] == got[41] == ""
    for i in range(12):
        assert got[i].startswith("words") and got[i].endswith(f"second {i}"), got[i]
    assert got[20] == got[30] == got[34] == f"{links}\n\n{got[0]}\n\n{closing}"


def test_republished_articles_stay(spark):
    page = "<nav>{}</nav><article><p>the same long article text that many pages of one host carry, word for word, again</article>"
    got = texts(spark, [(i, "http://h.example/", page.format(i)) for i in range(6)])
    assert set(got.values()) == {"the same long article text that many pages of one host carry, word for word, again"}


def test_no_pages(spark):
    assert texts(spark, []) == {}


def test_every_word_begins_a_suffix():
    words = [f"w{i}" for i in range(50)]
    found = list(html_text._suffixes(list(html_text.blocks(f"<div id=x>{' '.join(words)}</div>"))))
    assert [len(s) // 4 for _, s in found] == [min(html_text.SUFFIX_WORDS, 50 - i) for i in range(50)]
