from __future__ import annotations

from collections import Counter
from itertools import product

import numpy as np
import pytest

from courtcast.llm import html_extraction, queries
from courtcast.llm.html_outline import Blocks, Outline
from courtcast.llm.sample_pages import MARK, PageWriter

# Made-up pages.
BLOG = """<!DOCTYPE html><html><head><title>Trains &amp; boats</title><script>var a = "<p>no</p>";</script></head><body>
<div class="cookie-banner"><p>We use cookies to improve this site.</p><button>Accept</button></div>
<header class="site-header"><a href="/">Travel notes</a><nav><ul><li><a href="/a">Home</a></li><li><a href="/b">About</a></li></ul></nav></header>
<div class="container"><main><article class="post"><h1>By train &amp; boat</h1>
<p>We left   the city early,
and the river was <b>very</b> calm.<br>Nobody spoke for an hour.</p>
<div class="advertisement">Buy cheap tickets today! <a href="/x">Click</a></div>
<p>Later, the coast came into view, with its white houses and its long pier.</p></article>
<section id="comments"><h3>2 comments</h3><div class="comment"><p>Lovely story, I went there last year and liked it a lot.</p></div></section></main>
<aside class="sidebar"><h3>Popular</h3><ul><li><a href="/1">Ten cheap hotels</a></li><li><a href="/2">What to pack</a></li></ul></aside></div>
<footer>&copy; 2020 Travel notes &middot; <a href="/legal">Imprint</a></footer></body></html>"""
BLOG_TEXT = (
    "By train & boat We left the city early, and the river was very calm. Nobody spoke for an hour. "
    "Later, the coast came into view, with its white houses and its long pier."
)


@pytest.fixture(scope="module")
def trees(spark):
    return html_extraction.train_block_trees(spark)


def _runs(html: str | None) -> list[str]:
    return [text for text in Outline(html).texts if text]


def test_runs_of_odd_pages():
    assert _runs(None) == _runs("") == _runs("<p></p>") == []
    assert _runs("a<b>b</b> c<br>d<p>e &amp;&nbsp;f<p>g") == ["ab c d", "e & f", "g"]
    assert _runs("<p>whole</p><p cl") == ["whole"]
    assert _runs("<p>text</p><!-- never <p>closed") == ["text"]
    assert _runs("<script>if (a < b) '</p>'</script><style>p{}</style><div hidden>no</div>yes") == ["yes"]
    assert _runs("<ul><li>one<li>two</ul></div></p>end") == ["one", "two", "end"]
    assert _runs("<table><tr><td>1<td>2<tr><td>3</table>") == ["1", "2", "3"]
    assert len(_runs("<div>x" * 3000)) == 3000


def _score(found: str, expected: str) -> float:
    a, b = Counter(found.split()), Counter(expected.split())
    return 2 * (a & b).total() / (a.total() + b.total()) if a or b else 1.0


def test_text_of_unseen_pages(trees):
    html = [PageWriter(seed).write() for seed in range(10**6, 10**6 + 300)]
    expected = [" ".join(text.replace(MARK, "") for text in Outline(page).texts if MARK in text) for page in html]
    found = html_extraction.main_texts(trees, [page.replace(MARK, "") for page in html])
    scores = [_score(a, b) for a, b in zip(found, expected)]
    assert np.mean(scores) > 0.9 and np.median(scores) == 1


def test_text_of_a_blog_page(trees):
    assert html_extraction.main_texts(trees, [BLOG, None, ""]) == [BLOG_TEXT, "", ""]


def test_chosen_blocks_are_the_likeliest_without_contradiction():
    rng = np.random.default_rng(1)
    pages = ["<div>a<p>b</p></div><div>c</div>", "x<ul><li>y</li><li>z</li></ul>", "<section><div><p>q</p></div></section>"]
    for page in pages:
        blocks = Blocks([Outline(page)])
        n = len(blocks.parent)
        runs = [bool(text) for text in blocks.texts]
        for _ in range(40):
            odds = rng.normal(size=n)
            best, top = 0.0, (False,) * n
            for choice in product([False, True], repeat=n - 1):
                choice = (any(choice), *choice)
                parts = [any(choice[c] for c in range(1, n) if blocks.parent[c] == v) for v in range(n)]
                if all(runs[v] or choice[v] == parts[v] for v in range(n)) and all(choice[blocks.parent[v]] for v in range(n) if choice[v]):
                    gain = sum(odds[v] for v in range(1, n) if choice[v])
                    if gain > best:
                        best, top = gain, choice
            assert tuple(html_extraction.consistent(blocks, odds)) == top


def test_all_pages_have_a_row(spark, tmp_path):
    rows = [(1, "http://a", BLOG, "clash"), (2, None, None, None), (2, None, "", None), (3, "x", "<nav><a href=a>Home</a></nav>", "clash")]
    spark.createDataFrame(rows, "page_id long, url string, html string, text string").write.parquet(str(tmp_path / "pages.parquet"))
    found = queries.page_texts(spark, str(tmp_path)).orderBy("page_id").collect()
    assert [(r.page_id, r.text, r.n_chars) for r in found[:3]] == [(1, BLOG_TEXT, len(BLOG_TEXT)), (2, "", 0), (2, "", 0)]
    assert len(found) == 4
