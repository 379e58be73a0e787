import random
from itertools import product

import numpy as np

from tallyline.llm import pages

NO_WEIGHTS = np.zeros(8)
PAGE = """<html><body class="page"><header><h1>Site</h1></header><div class="cookie-notice">We use cookies. Accept?</div>
<div class="post"><h2>Title &amp; more</h2><p>First para with &lt;b&gt;.<p>Second <i>one</i>,
is longer.<ul><li>item a<li>item b</ul><div class="ad">Buy now</div><script>var p = "<p>";</script></div>
<section class="comments"><article><p>I liked it.</article></section><aside>See also</aside>
<form><label>Name</label></form><footer>&copy; 2020</footer></body></html>"""


def test_article_without_what_surrounds_it():
    assert pages.main_text(PAGE, NO_WEIGHTS) == (
        "Title & more\n\nFirst para with <b>.\n\nSecond one, is longer.\n\nitem a\n\nitem b")


def test_labels_are_a_minimum_cut():
    pick = random.Random(2)
    for _ in range(300):
        n = pick.randint(1, 7)
        near = [{} for _ in range(n)]
        for i, j in product(range(n), range(n)):
            if j < i and pick.random() < 0.5:
                near[i][j] = near[j][i] = 2 * pick.random()
        odds = [pick.uniform(-2, 2) for _ in range(n)]

        def cost(labels):
            own = sum(max(-x, 0) if keep else max(x, 0) for x, keep in zip(odds, labels))
            return own + sum(c for i in range(n) for j, c in near[i].items() if j < i and labels[i] != labels[j])

        assert abs(cost(pages.cheapest_labels(odds, near)) - min(map(cost, product([False, True], repeat=n)))) < 1e-9


def test_odd_pages(spark):
    rows = [(1, "u", None, "x"), (2, None, "", "x"), (3, "u", "<", "x"), (3, "u", "<", "x"), (None, "u", PAGE, "x"),
            (5, "u", "<article>" + "<p>long text here.</p>" * 3000, "x"), (6, "u", "<article>cut <b", "x")]
    schema = "page_id long, url string, html string, text string"
    found = pages.extract_pages(spark.createDataFrame(rows, schema)).collect()
    assert len(found) == len(rows)
    assert [r["text"] for r in found if r["page_id"] in (1, 2)] == ["", ""]
    assert [r["text"].count("long text") for r in found if r["page_id"] == 5] == [3000]
    assert pages.extract_pages(spark.createDataFrame([], schema)).count() == 0
