"""Main text of pages that were made up for these tests, with every kind of clutter around and inside the article."""

from __future__ import annotations

import random

import numpy as np
import pytest

from govlake.llm import main_text

PAGES = "page_id long, url string, html string, text string, n_chars string"

#: The first two stand outside articles only.
CLUTTER = [
    '<div class="site-menu"><a href="/a">All of the news from every part of the county today</a></div>',
    '<header><div class="logo"><a href="/">Evening Post</a></div><p>News since 1901</p></header>',
    '<aside><h3>Most read</h3><p>{0}</p><article>{1}</article></aside>',
    '<div id="cookie-notice"><p>We use cookies. {0}</p><button>Accept all</button></div>',
    '<form action="/s"><label>Search</label><input name=q><select><option>All<option>News</select></form>',
    '<div class="advertisement">{0}</div>',
    '<section class="comments"><h2>3 comments</h2><article class="comment"><p>{0}</p></article><p>{1}</p></section>',
    '<script>if (a < b) document.write("<p>{0}</p>")</script><style>p > b {{ color: red }}</style><!-- <p>{0}</p> -->',
    '<noscript>Please turn on scripts. {0}</noscript><template><p>{0}</p></template>',
]


def made_up_page(chance: random.Random, tag: str) -> tuple[str, str]:
    """A page and its main text; clutter stands before, after and within the article."""
    prose = lambda low, high: " ".join(chance.choice(["harbour", "the", "of", "é&agrave;", "R&amp;D", "x<b>y</b>z", "bridge\n", "10%"]) for _ in range(chance.randint(low, high)))
    clutter = lambda kinds=CLUTTER: chance.choice(kinds).format(prose(1, 60), prose(1, 60))
    parts = [f"<h1>{prose(3, 9)}</h1>"] + [f"<p title='a > b'>{prose(1, 90)}" + chance.choice(["", "</p>"]) for _ in range(chance.randint(2, 8))]
    inner = [x for part in parts for x in ([part, clutter(CLUTTER[2:])] if chance.random() < 0.2 else [part])]
    page = f"<!DOCTYPE html><html><head><title>{prose(3, 5)}</title></head><body class='has-sidebar'>{clutter()}{clutter()}<{tag}>{''.join(inner)}</{tag}>{clutter()}<footer>&copy; {prose(2, 40)}</footer></body></html>"
    plain = " ".join(parts).replace("<h1>", "").replace("</h1>", "").replace("<p title='a > b'>", "").replace("</p>", "").replace("<b>", "").replace("</b>", "")
    return page, " ".join(plain.replace("&agrave;", "à").replace("&amp;", "&").split())


def test_article_is_told_from_clutter(spark):
    chance = random.Random(5)
    made = [made_up_page(chance, chance.choice(["article", "main"])) for _ in range(300)]
    rows = [(k, None if k % 9 == 0 else f"u{k}", page, "clash", None) for k, (page, _) in enumerate(made)]
    found = {r.page_id: r for r in main_text.main_texts(spark.createDataFrame(rows, PAGES).repartition(4)).collect()}
    wrong = [(text, found[k].text) for k, (_, text) in enumerate(made) if found[k].text != text]
    assert not wrong
    assert all(r.n_chars == len(r.text) and r.url == rows[k][1] for k, r in found.items())


def test_odd_pages(spark):
    article = "<article><p>One two three four five six seven eight.</p>"
    cases = [None, "", "   ", "<", "<p", "<!-- open", "<script>never ends", "a < b and more words in a plain text page without markup", article, article + "<p>cut &am", article + '<p class="', article + "</div></b></p>tail of it</article>", "<article>" + "<div>" * 20_000 + "deep text", "<article>" + "long text " * 200_000]
    expected = ["", "", "", None, "", "", "", None, "One two three four five six seven eight.", "One two three four five six seven eight. cut &am", "One two three four five six seven eight.", "One two three four five six seven eight. tail of it", "deep text", ("long text " * 200_000).strip()]
    rows = [(k % 12, "u", html, None, None) for k, html in enumerate(cases)] + [(8, "u", article, None, None)]
    found = main_text.main_texts(spark.createDataFrame(rows, PAGES)).collect()
    assert len(found) == len(rows)
    texts = [r.text for r in found]
    assert all(want in texts for want in expected if want is not None) and None not in texts
    assert main_text.main_texts(spark.createDataFrame([], PAGES)).count() == 0


def test_tree_holds_on_pages_it_was_not_trained_on():
    rows, labels, page = main_text.labelled_blocks()
    right = 0
    for one in set(page.tolist()):
        out = page == one
        right += (main_text.classify(main_text.grow_tree(rows[~out], labels[~out]), rows[out]) == labels[out]).sum()
    assert right >= 0.88 * len(labels)


@pytest.mark.parametrize("size", [1, 2, 40])
def test_tree_repeats_its_training_rows(size):
    chance = np.random.default_rng(size)
    rows = np.column_stack([chance.permutation(size), chance.integers(0, 3, size)]).astype(float)
    labels = chance.random(size) < 0.5
    assert (main_text.classify(main_text.grow_tree(rows, labels), rows) == labels).all()
