"""Ranked search against scoring every document with plain integer arithmetic."""

from __future__ import annotations

import math
import random
import re

import numpy as np

from tallyline.llm.lexical_search import TermIndex, ranked_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def all_scores(docs, items, k):
    split = [(i, terms(t)) for i, t in docs if i is not None]
    n_docs, all_words = sum(bool(t) for _, t in split), sum(len(t) for _, t in split)
    result = []
    for item in {i for i, _ in items if i is not None}:
        asked = {t for i, text in items if i == item for t in terms(text)}
        scored = []
        for doc_id, words in split:
            score = 0
            m = 100 - 50 + (50 * len(words) * n_docs) // max(1, all_words)
            for term in asked & set(words):
                df = sum(term in w for _, w in split)
                tf = words.count(term)
                score += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) * (10**9 * tf // (1000 * tf + 20 * m))
            if score > 0:
                scored.append((-score, doc_id))
        result += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scored)[:k], 1)]
    return sorted(result)


def test_ranks_equal_scoring_everything(spark):
    pick = random.Random(5)
    words = [f"w{i}" for i in range(60)] + ["Straße", "ЖУК", "x_y", "A-b"]

    def text(most):
        return " ".join(words[min(int(pick.expovariate(0.08)), len(words) - 1)] for _ in range(pick.randint(0, most)))

    docs = [(i, text(40)) for i in range(300)] + [(7, "w1 w2 w59"), (7, "w1 w2 w59"), (None, "w3 w4"), (900, None), (901, " . ")]
    items = [(i, text(12)) for i in range(20)] + [(3, "w50 w51"), (None, "w1"), (30, None), (31, "nothing-known")]
    frame = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, rank int").repartition(5)
    got = ranked_documents(frame, spark.createDataFrame(items, "item_id long, text string"), k=10).collect()
    assert sorted(map(tuple, got)) == all_scores(docs, items, 10)


def test_common_terms_create_no_accumulators():
    texts = ["rare common"] * 5 + ["common"] * 500
    index = TermIndex(texts, {b"rare": 0, b"common": 1}, 505, 510)
    found, scores, accumulators = index.best(np.array([0, 1]), np.array([4000, 1]), k=3)
    assert accumulators == 5 and found.tolist() == [0, 1, 2, 3, 4]
    assert (scores == 4000 * index.amount[0] + index.amount[5]).all()


def test_odd_and_missing_tables(odd_docs, no_docs, spark):
    items = odd_docs.selectExpr("doc_id item_id", "text", "score")
    rows = ranked_documents(odd_docs, items).collect()
    assert {r.rank for r in rows if r.item_id == 6} == set(range(1, 1 + sum(r.item_id == 6 for r in rows)))
    assert sum(r.item_id == r.doc_id == 6 for r in rows) == 2
    assert ranked_documents(no_docs, items).count() == 0
    assert ranked_documents(odd_docs, items.limit(0)).count() == 0
