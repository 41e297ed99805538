"""Main text of pages whose class names, formulas and depth are out of the ordinary; all pages are made up for the test."""

from __future__ import annotations

import pytest

from velotale.llm.page_text import extract_main_text, learn_wrapper, main_blocks, read_page


def text_of(html):
    page = read_page(html)
    return "\n".join(main_blocks(learn_wrapper([page]), page))


@pytest.mark.parametrize("name", ["no-sidebar", "comments-open", "has-ads", "sidebar", "single widget-area"])
@pytest.mark.parametrize("holder", ["body", "main", "div", "article"])
def test_names_of_what_holds_the_article(name, holder):
    if holder in ("div", "article") and name == "sidebar":
        pytest.skip("a side bar")
    article = "<h1>Tram</h1><p>It runs.</p>"
    inner = article if holder == "article" else f"<article>{article}</article>"
    assert text_of(f'<nav>Menu</nav><{holder} class="{name}">{inner}</{holder}><div class="site-footer">Imprint</div>') == "Tram\nIt runs."


def test_named_parts_are_left_out():
    html = (
        "<body><article><h1>Tram</h1><p>It runs.</p><div class='social-links'>Share it</div>"
        "<article class='comment'><p>Nice!</p></article><div class='comments'>First!</div></article></body>"
    )
    assert text_of(html) == "Tram\nIt runs."


def test_formulas_stay():
    html = "<article><p>So <math><mrow><mi>a</mi><mo>=</mo><mn>2</mn></mrow><annotation>a=2</annotation></math> holds.</p><svg><text>Fig. 1</text></svg></article>"
    assert text_of(html) == "So a=2 holds.\nFig. 1"


def test_deep_pages(spark):
    deep = "<article><p>Top</p>" + "<div>" * 5000 + "<p>Deep</p>" + "</div>" * 5000 + "<p>End</p></article>"
    pages = spark.createDataFrame([(1, "http://a.example/1", deep), (2, "http://a.example/2", "<article>Flat</article>")], "page_id long, url string, html string")
    assert {r.page_id: r.text for r in extract_main_text(pages).collect()} == {1: "Top\nDeep\nEnd", 2: "Flat"}
