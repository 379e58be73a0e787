"""Importance resampling against plain sorting and sums."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from tallyline.llm import resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def buckets(text, longest=1):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(r.encode()) % 10_000 for r in runs]


def plain_draw(docs, target, longest=1):
    corpus = Counter(b for _, t in docs for b in buckets(t, longest)[1])
    wanted = Counter(b for t in target for b in buckets(t, longest)[1])
    s, t = sum(corpus.values()), sum(wanted.values())
    rows = []
    for doc_id, text in docs:
        n, found = buckets(text, longest)
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * (s + 10_000) / ((corpus[b] + 1) * (t + 10_000)))) for b in found)
        h = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        rows.append((doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), n))
    order = sorted((r for r in rows if r[4] >= 20), key=lambda r: (-r[3], r[0] is not None, r[0] or 0))
    ranks = list(range(1, 1 + len(order) // 10)) + [None] * len(order)
    return Counter([(*r[:4], rank) for r, rank in zip(order, ranks)] + [(*r[:4], None) for r in rows if r[4] < 20])


@pytest.fixture(scope="module")
def corpus():
    pick = random.Random(3)
    words = [f"w{i}" for i in range(80)] + ["Ünder", "A_b", "x-1"]
    docs = [(i, " ".join(pick.choices(words, k=pick.randint(0, 60)))) for i in range(900)]
    hot = " ".join(words[:30])
    return docs + [(5000, hot)] * 300 + [(None, hot), (None, None), (6000, "")], [" ".join(words[:20]), None, "w3 w3"]


@pytest.mark.parametrize("longest", [1, 2])
@pytest.mark.parametrize("segment_rows", [50, 1_000_000])
def test_draw_equals_sorting_everything(spark, corpus, longest, segment_rows, monkeypatch):
    monkeypatch.setattr(resampling, "SEGMENT_ROWS", segment_rows)
    docs, target = corpus
    frame = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, rank string").repartition(7)
    got = resampling.resembling_documents(frame, spark.createDataFrame([(t,) for t in target], "text string"), longest=longest)
    assert Counter(map(tuple, got.collect())) == plain_draw(docs, target, longest)


def test_documents_like_the_target_are_drawn_more_often(spark):
    docs = [(i, ("river stone light " if i % 10 else "proof lemma theorem ") * 3 + "word " * 20) for i in range(1000)]
    target = spark.createDataFrame([("proof lemma theorem " * 5,)], "text string")
    drawn = resampling.resembling_documents(spark.createDataFrame(docs, "doc_id long, text string"), target).where("rank is not null")
    assert drawn.where("doc_id % 10 = 0").count() > 80 and drawn.count() == 100


def test_odd_and_missing_tables(odd_docs, no_docs):
    assert resampling.resembling_documents(odd_docs, odd_docs).count() == odd_docs.count()
    assert resampling.resembling_documents(odd_docs, no_docs).count() == odd_docs.count()
    assert resampling.resembling_documents(no_docs, odd_docs).count() == 0
