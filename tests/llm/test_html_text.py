"""Main texts of made-up web pages: odd markup, very deep and long pages, and sites without telling names."""

import time

import pytest

from lakeworks.llm import html_text, queries
from lakeworks.llm.html_text import article_text


def text_of(html):
    return article_text(html, [], set())


def test_quotes_inside_plain_values():
    assert text_of("<p title=it's>One</p><p>Two's</p>") == "One\nTwo's"
    assert text_of("""<p title="a > b" x='">'>One</p>""") == "One"
    assert text_of('<p title="open>One') == "One"


@pytest.mark.parametrize("depth", [900, 1_500, 40_000])
def test_deep_pages(depth):
    html = "<div>" * depth + "deep" + "</div>" * depth + "<p>after"
    assert "deep" in text_of(html)
    wrapper = html_text.Wrapper.of_page(html)
    assert html_text.Wrapper.from_json(wrapper.joined(wrapper).to_json()).pages == 2


@pytest.mark.parametrize("piece", ["<a ", "<a b='", '<a b="c', "<!-", "<p class=a ", "<script>", "<", "= ", "<p>x", "<h2>a<p>b<ul><li>c</ul><table><td>d"])
def test_time_grows_with_the_length(piece):
    def seconds(size):
        html = piece * (size // len(piece)) + "'"
        start = time.process_time()
        html_text.Wrapper.of_page(html).joined(html_text.Wrapper.of_page(html))
        text_of(html)
        return time.process_time() - start

    seconds(10_000)
    assert seconds(400_000) < 20 * max(seconds(50_000), 0.02)


# Made-up pages of one site: no article element, and names that say nothing.
PLAIN = """<html><body><div class="x"><div>Start <a>Contact</a></div></div><table><tr><td><div>{n} words about {n}.</div>
<div>Read more on our site.</div><div>{long}</div></td><td>Our offers</td></tr></table><div class="y">All rights reserved</div></body></html>"""


def test_site_without_telling_names(spark):
    rows = [(k, f"http://plain.net/{k}", PLAIN.format(n="n" * k, long=f"sentence {'z' * k} " * 20), "old") for k in range(1, 7)]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string, article string")
    found = {r.page_id: r.article for r in html_text.extract_articles(pages).collect()}
    for k in range(1, 7):
        assert found[k] == f"{'n' * k} words about {'n' * k}.\n" + (f"sentence {'z' * k} " * 20).strip()


def test_equal_pages_keep_their_text(spark):
    pages = spark.createDataFrame([(k, "http://copies.net/", "<article><h1>One</h1><p>Two three") for k in range(6)], "page_id int, url string, html string")
    assert {r.article for r in html_text.extract_articles(pages).collect()} == {"One\nTwo three"}


def test_every_column_of_the_job(spark, mid_dir):
    """In these pages the article element holds all of the article and nothing else."""
    import re
    from html import unescape

    pages = {r.page_id: r for r in spark.read.parquet(f"{mid_dir}/pages.parquet").collect()}
    found = queries.page_articles(spark, mid_dir).collect()
    assert len(found) == len(pages) and found[0].asDict().keys() == {"page_id", "url", "text", "n_chars"}
    for row in found:
        inner = re.search("<article>(.*)</article>", pages[row.page_id].html, re.S)[1]
        blocks = [" ".join(unescape(re.sub("<[^>]*>", "", re.sub("<br>", " ", b))).split()) for b in re.split("</?(?:h1|p)>", inner)]
        assert row.text == "\n".join(filter(None, blocks)) and row.n_chars == len(row.text) and row.url == pages[row.page_id].url
