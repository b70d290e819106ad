"""Main text of made-up web pages: exact messages, odd markup, and accuracy on pages not trained on."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from candlewick.llm import pages
from tests.llm.conftest import prose

MAIN = ["article", "main", 'div class="post"', 'section id="story"', "div"]
APART = ["nav", "footer", "aside", 'div class="comments"', 'div class="ad"', "form", 'div id="sidebar"', 'div class="cookie-notice"']


def page(seed: int) -> tuple[str, str]:
    """A labelled page made up for the tests, and its main text."""
    draw = random.Random(seed)
    texts = [prose(seed * 20 + k, draw.randint(3, 60)).replace("\n", " ") for k in range(draw.randint(2, 6))]

    def held(kind: list[str], main: int, inner: str) -> str:
        name = draw.choice(kind)
        return f'<{name} data-main="{main}">{inner}</{name.split()[0]}>'

    def aside() -> str:
        return held(APART, 0, f"<p>{prose(seed * 20 + draw.randint(10, 19), 12)}</p>")

    inner = "".join(f"<p>{t}</p>" for t in texts[:-1]) + (aside() if draw.random() < 0.3 else "") + f"<p>{texts[-1]}</p>"
    return f"<html><body>{aside()}{aside()}{held(MAIN, 1, inner)}{aside()}</body></html>", " ".join(texts)


@pytest.fixture(scope="module")
def model(spark):
    return pages.train_model(spark.createDataFrame([(page(k)[0],) for k in range(300)] + [(None,)], "html string"))


def extracted(spark, model, rows: list[str | None]) -> list[str]:
    table = spark.createDataFrame(list(enumerate(rows)), "page_id bigint, html string").repartition(3)
    return [r.text for r in sorted(pages.extract_text(table, model).collect())]


def test_pages_not_trained_on(spark, model):
    made = [page(k) for k in range(1000, 1200)]
    plain = [html.replace(' data-main="1"', "").replace(' data-main="0"', "") for html, _ in made]
    got = extracted(spark, model, plain)
    assert np.mean([text == want for text, (_, want) in zip(got, made, strict=True)]) > 0.93


def test_odd_markup(spark, model):
    body = "This is a text, long enough to be read. It has two sentences."
    cases = {
        None: "",
        "": "",
        "<nav><a href=x>Only a menu</a></nav>": "",
        f"<article><p>{body}<p>a &lt;b&gt; &amp;amp; &#233;</article>": f"{body} a <b> &amp; é",
        f"<ARTICLE><P>{body}<br>next\n\t line<script>if (a</p>b) '<p>'</script></P>": f"{body} next line",
        f"<article><p>{body}</p><p>with<b>out</b> a gap<!-- <p>not shown</p> --></p": f"{body} without a gap",
        f'<article title="a > b"><p>{body}</p></article><footer>end <a href="': body,
        f"<article><div><p>{body}</div></b></i></article></div></div>": body,
        f"<article>{'<div>' * 3000}{body}": body,
    }
    assert extracted(spark, model, list(cases)) == list(cases.values())


def test_very_long_page(spark, model):
    text = prose(5, 200_000).replace("\n", " ")
    assert extracted(spark, model, [f"<nav>menu</nav><article><p>{text}</p></article>"]) == [text]


def test_marginals_equal_those_of_all_labellings():
    """Messages against summing over every way to label a small page."""
    draw = np.random.default_rng(3)
    tree = pages.read_page('<div class="a"><p>one</p><nav>two<p>three</p></nav></div><section><p>four, five.</p></section>')
    forest = pages.Forest([tree, tree])
    model = pages.PageModel(draw.normal(size=pages.WEIGHTS), draw.normal(size=(3, 2, 2)))
    n = len(tree.parent)
    total, main = 0.0, np.zeros(n)
    for sides in itertools.product((0, 1), repeat=n - 1):
        sides = (0, *sides)
        score = sum(model.weights[f] * side for own, side in zip(tree.features, sides, strict=True) for f in own)
        score += sum(model.potentials[tree.kind[k], sides[tree.parent[k]], sides[k]] for k in range(1, n))
        total += np.exp(score)
        main += np.exp(score) * np.array(sides)
    assert np.allclose(model.marginals(forest)[0], np.tile(main / total, 2))


def test_columns_and_empty_table(spark, model):
    table = spark.createDataFrame([(1, "old", "<article><p>New text, which is long enough. Yes.</p></article>")], "id int, text string, html string")
    found = pages.extract_text(table, model)
    assert found.columns == ["id", "html", "text"]
    assert found.first().text == "New text, which is long enough. Yes."
    assert pages.extract_text(table.limit(0), model).count() == 0
    assert extracted(spark, pages.train_model(table.limit(0)), ["<p>a</p>"]) == [""]
