"""Page parsing on known answers, and the block labeller on pages it never saw."""

from __future__ import annotations

import numpy as np
import pytest

from marketlake.llm import extraction
from marketlake.llm.blocks import page_blocks
from marketlake.llm.recurrent import Items, SequenceLabeller


def test_blocks_of_broken_markup():
    html = (
        "<p>a<b>b</b>c<br>d &amp; e&eacute;<div class='sideBar ad_2'>x  <a href='a>b'>link</a></div><!-- <p>no --><p title=don't>q"
        "<script>if (a < b) '</p>'</script>1 < 2<li>one<li>two<textarea><i>raw</textarea></ul><p"
    )
    found = page_blocks(html)
    assert [b.text for b in found] == ["abc d & eé", "x link", "q", "1 < 2", "one", "two", "<i>raw"]
    assert found[1].path == ("div", ".side", ".bar", ".ad") and found[1].linked > 0.5
    assert page_blocks(None) == page_blocks("") == page_blocks("<script>never closed <p>text") == []


def test_gradients_match_differences():
    random = np.random.default_rng(1)
    lengths = np.array([3, 1, 5])
    counts = random.integers(1, 4, 9)
    items = Items(lengths, [(random.integers(0, 7, counts.sum()), counts)], random.standard_normal((9, 2)))
    labels = np.array([1, 0, 1, -1, 1, 0, 0, 1, 1])
    model = SequenceLabeller((7,), 2, width=3, hidden=4)
    for name in model.weights:
        model.weights[name] = model.weights[name] + 0.3 * random.standard_normal(model.weights[name].shape)

    def loss() -> float:
        p = model.probabilities(items).astype(float)[labels >= 0]
        return float(-np.log(np.where(labels[labels >= 0] == 1, p, 1 - p)).mean())

    for name, gradient in model.gradients(items, labels).items():
        weight = model.weights[name]
        place = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        before = weight[place]
        weight[place] = before + 3e-3
        more = loss()
        weight[place] = before - 3e-3
        assert (more - loss()) / 6e-3 == pytest.approx(gradient[place], abs=1e-4), name
        weight[place] = before


# Made-up page in a layout that no training page has.
PAGE = """<html><head><title>T</title><style>p{}</style></head><body class="home"><div id="cookie-notice"><p>We use cookies here.</p></div>
<header><a href="/">Site</a></header><nav><a href=a>A</a></nav><div class="layout"><div class="post-content"><h1>Big &amp; news</h1>
<p>First <b>para</b>graph.</p><div class="ad-slot">Buy now</div><p>Second\n one &eacute;t&eacute;.</p></div><aside><p>Another story.</p></aside>
<section id="comments"><div class="comment"><p>I agree with this text.</p></div></section></div><form><button>Go</button></form>
<footer>&copy; 2020</footer></body></html>"""


def test_main_texts_of_pages(spark, sf001):
    pages = spark.read.parquet(f"{sf001}/pages.parquet")
    model = extraction.train(pages.where("page_id % 2 = 0"))
    held_out = [r.html for r in pages.where("page_id % 2 = 1").collect()]
    right = 0
    for html, text in zip(held_out, extraction.main_texts(model, iter(held_out)), strict=True):
        article = html[html.index("<article>") : html.index("</article>")]
        right += text == " ".join(b.text for b in page_blocks(article))
    assert right >= 0.99 * len(held_out)

    rows = [(1, PAGE), (2, None), (3, ""), (4, "<p></p>"), (5, "<article>" + "<p>word</p>" * 20_000 + "</article>")]
    table = spark.createDataFrame(rows, "page_id long, html string")
    found = {r.page_id: r.text for r in table.select("page_id", extraction.main_text(model, table.html).alias("text")).collect()}
    assert found[1] == "Big & news First paragraph. Second one été."
    assert found[2] == found[3] == found[4] == ""
    assert found[5].split() == ["word"] * 20_000
    assert table.where("false").select(extraction.main_text(model, table.html)).count() == 0
