"""Main text of small made-up pages."""

from __future__ import annotations

from shopledger.llm.main_text import fit_page_trees, main_text

PAGE = (
    '<html><head><title>T</title><script>var t="</p>";</script></head><body><nav><ul><li><a href="/">Home</a></li></ul></nav>'
    '<div class="ad">Buy now.</div><article><h1>Title {k} &amp; more</h1><p><b>First line.<br><p>Second  paragraph of the '
    'story, long enough. It goes on.</p>{extra}</article><footer>&copy; all</footer></body></html>'
)


def test_article_text_without_furniture(spark):
    pages = [PAGE.format(k=k, extra="") for k in range(60)]
    pages += [PAGE.format(k=1, extra='<div class="comments"><p>I disagree with it all. So there.</p></div>'), None, "",
              "<p", "<div>" * 3000, pages[0][:-52]]
    table = spark.createDataFrame([(i, "u", h) for i, h in enumerate(pages)], "page_id long, url string, html string")
    text = {r.page_id: r.text for r in main_text(table, fit_page_trees(table)).collect()}
    body = "\n\nFirst line.\n\nSecond paragraph of the story, long enough. It goes on."
    assert all(text[k] == f"Title {k} & more{body}" for k in range(60))
    assert text[60] == f"Title 1 & more{body}" and text[65] == text[0]
    assert [text[k] for k in range(61, 65)] == [""] * 4


def test_pages_that_mark_no_article_keep_their_text(spark):
    pages = [PAGE.format(k=k, extra="").replace("article>", "div>") for k in range(60)]
    table = spark.createDataFrame([(i, "u", h) for i, h in enumerate(pages)], "page_id long, url string, html string")
    text = {r.page_id: r.text for r in main_text(table, fit_page_trees(table)).collect()}
    assert all("Second paragraph of the story" in t and "Home" not in t and "Buy now" not in t for t in text.values())
