"""Page text on pages made up here, and the labeller's accuracy on layouts it has not seen."""

import numpy as np
import pytest

from admart.llm import html_text

PAGE = """<!DOCTYPE html><html><head><title>No title</title><style>p{x}</style><script>var a="</p><p>code";</script></head><body>
<header><a href="/">Home</a></header><nav><ul><li><a href="/a">One<li><a>Two</a></ul></nav><!-- <p>hidden</p> -->
<div class="ad">Buy now</div><article><h1>A &amp; B</h1><p>First <b>bold</b>
   text&nbsp;here.<p title="a > b">Second&#33;<br>line<ul><li>item</li></ul></article>
<div class="comments"><p>I disagree strongly with this article.</p></div><footer>&copy; site</footer></body></html>"""


@pytest.fixture(scope="module")
def words():
    return [f"word{i}" for i in range(400)]


def test_blocks_are_leaves_with_decoded_text():
    texts = [b.text for b in html_text.read_blocks(PAGE)]
    assert texts == [
        "Home", "One", "Two", "Buy now", "A & B", "First bold text here.", "Second! line", "item",
        "I disagree strongly with this article.", "© site",
    ]
    assert html_text.read_blocks("plain 1 < 2 text") == [html_text.Block((), "plain 1 < 2 text")]
    assert html_text.read_blocks('<p class="x>broken quote</p>after') [-1].text == "after"


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    size = html_text.PATH_SIZE + html_text.WORD_SIZE + 2
    pages = [rng.normal(size=(n, size)) for n in (5, 3)]
    model = html_text.Labeller()
    x, real = model._pad(pages)
    target = rng.random(real.shape[:2])
    loss = lambda: -np.sum(real[:, :, 0] * (target * np.log(p := model._forward(x, real)[0]) + (1 - target) * np.log(1 - p)))
    found, _, kept = model._forward(x, real)
    spread = (np.where(real[:, :, 0], found - target, 0))[:, :, None] * model.weights[2]
    slopes = [
        model._run_back(spread[:, :, : html_text.HIDDEN], real, model.weights[0], kept[0]),
        model._run_back(spread[::-1, :, html_text.HIDDEN : -1], real[::-1], model.weights[1], kept[1]),
    ]
    for d in (0, 1):
        for _ in range(12):
            at = tuple(rng.integers(0, s) for s in model.weights[d].shape)
            before = model.weights[d][at]
            model.weights[d][at] = before + 1e-5
            up = loss()
            model.weights[d][at] = before - 1e-5
            down = loss()
            model.weights[d][at] = before
            assert abs((up - down) / 2e-5 - slopes[d][at]) < 1e-4


def test_article_text_of_pages_and_odd_rows(spark, words):
    rows = [(1, "u", PAGE, "x"), (2, None, None, "x"), (3, "u", "", "x"), (1, "u", PAGE, "x"), (None, "u", "<nav>menu</nav>", "x")]
    rows.append((4, "u", "<article>" + "<p>long text here.</p>" * 20_000 + "</article>", None))
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = html_text.main_text(pages).collect()
    want = "A & B\nFirst bold text here.\nSecond! line\nitem"
    by_id = {r.page_id: r.text for r in got}
    assert len(got) == 6 and [r.text for r in got if r.page_id == 1] == [want, want]
    assert (by_id[2], by_id[3], by_id[None]) == ("", "", "") and by_id[4].count("\n") == 19_999
    assert all(r.n_chars == len(r.text) for r in got)
    rng, describer = np.random.default_rng(99), html_text.Describer()
    unseen = [html_text.compose(rng, words) for _ in range(150)]
    scores = np.concatenate(html_text.learn(pages).predict([describer.describe(b) for b in unseen]))
    truth = np.array([html_text.named_part(b.path) for blocks in unseen for b in blocks])
    assert np.mean((scores > 0.5) == (truth == 1)) > 0.97
    assert html_text.main_text(pages.limit(0)).collect() == []
