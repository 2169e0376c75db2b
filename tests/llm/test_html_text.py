"""Main text of made-up pages and sites: what must stay, what must go, and hostile markup."""

import random
import time

import pytest

from forgemetrics.llm.html_text import extract_text, main_text, parse, style_marks

LONG = " ".join(["running text of the page"] * 20)


@pytest.mark.parametrize("html, text", [
    ("<body><form id=server><nav>Menu</nav><article><p>Main</article></form>", "Main"),
    (f"<body><form><div><p>{LONG}</div></form><form><label>Name</label><input></form>", LONG),
    ("<article><p>Main</p><form><label>Name</label><p>Sign up</form></article>", "Main"),
    ("<article><header><h1>Title</h1><p>by a person</header><p>Main</article>", "Title\nMain"),
    ("<header><h1>Site</h1></header><article><h1>Title</h1><p>Main</article>", "Title\nMain"),
    (f"<div class=post><p>{LONG}</div><article class=teaser>Read this, too</article>", f"{LONG}\nRead this, too"),
    ("<div>Short</div><article><p>Main</article>", "Main"),
    ("<p>Cut <b>off<a href='x", "Cut off"),
    ("<p title=\"it's\">a < b<p title='>'>&lt;p&gt; &amp; c", "a < b\n<p> & c"),
])
def test_pages(html, text):
    assert main_text(parse(html), set()) == text


@pytest.mark.parametrize("html", ["<a " * 330_000, "<div>" * 200_000, "<div>x" * 150_000, "<div>" * 50_000 + "</ul></a>" * 90_000,
                                  "<!x" * 300_000, '<a "' * 200_001, "<a \"'>" * 150_001])
def test_hostile_markup_takes_time_in_proportion(html):
    start = time.process_time()
    page = parse(html)
    style_marks(page)
    main_text(page, {1})
    assert time.process_time() - start < 20


def test_an_article_fetched_often_stays_and_boxes_go(spark):
    pick = random.Random(3)
    word = lambda: "".join(pick.choices("abcdefgh", k=6))
    prose = lambda: " ".join(word() for _ in range(40))
    page = "<nav>Home</nav><article><h1>{}</h1><p>{}<div>Get our app today</div></article><div class=x>{}</div>"
    often = "Often", prose()
    articles = [(word(), prose()) for _ in range(60)] + [often] * 12
    rows = [(n, "http://a.org/p", page.format(*article, prose())) for n, article in enumerate(articles)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 AS _host", "2 AS host", "3 AS frame")
    found = extract_text(df)
    assert found.columns == [*df.columns, "main_text"]
    rows = found.collect()
    assert {r.page_id: r.main_text for r in rows} == {n: "\n".join(article) for n, article in enumerate(articles)}
    assert {(r._host, r.host, r.frame) for r in rows} == {(1, 2, 3)}
