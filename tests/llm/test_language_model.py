import math
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tallyline.llm import language_model as lm


def test_counts_and_held_out_likelihood(spark, small_dir, monkeypatch):
    monkeypatch.setattr(lm, "BLOCK_BYTES", 100_000)
    rows = lm.language_model_scores(spark, small_dir).collect()
    texts = {r["doc_id"]: lm.tokens(r["text"].encode()) for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    counts = Counter(w for r in rows if not r["held_out"] for w in texts[r["doc_id"]])
    n = sum(counts.values())
    for r in rows:
        words = texts[r["doc_id"]]
        assert (r["train_tokens"], r["n_tokens"], r["n_known"]) == (n, len(words), sum(w in counts for w in words))
        base = sum(math.log10((counts[w] + 0.1) / (n + 0.1 * (len(counts) + 1))) for w in words)
        assert math.isclose(r["base_score"], base, rel_tol=1e-9)
    held_out = [r for r in rows if r["held_out"]]
    assert sum(r["score"] for r in held_out) > sum(r["base_score"] for r in held_out)


def plain_scores(docs, learnt, kind, classes):
    """Log10 probability of each text by the class model, token by token."""
    words, moves = Counter(), Counter()
    for text in learnt:
        seen = lm.tokens(text)
        words.update(seen)
        moves.update(zip([0, *[kind(w) for w in seen]], [kind(w) for w in seen]))
    of_class, size = Counter(), Counter(map(kind, words))
    for w, n in words.items():
        of_class[kind(w)] += n
    left = Counter()
    for (a, _), n in moves.items():
        left[a] += n
    every = sum(of_class.values()) + 0.1 * classes
    scores = []
    for text in docs:
        before, total = 0, 0.0
        for w in lm.tokens(text):
            c = kind(w)
            step = (moves[before, c] + 5 * (of_class[c] + 0.1) / every) / (left[before] + 5)
            total += math.log10(step * (words[w] + 0.1) / (of_class[c] + 0.1 * (size[c] + 1)))
            before = c
        scores.append(total)
    return scores


def test_scores_equal_a_plain_class_model(spark, monkeypatch):
    """Every training word has a class of its own; only words that training never saw go by their ending."""
    monkeypatch.setattr(lm, "BLOCK_BYTES", 2_000)
    nouns, verbs = [f"n{i}" for i in range(30)], [f"v{i}" for i in range(30)]
    texts = [" ".join(f"{nouns[(i + 7 * j) % 30]} {verbs[(i + j) % 30]}" for j in range(1, 20)) for i in range(40)]
    texts += [None, "", "Never Seen n1", texts[0]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    held_out = F.col("doc_id") >= 40
    classes = lm.learn_classes(docs.where(~held_out), classes=3, frequent=45)
    placed = {bytes(r["word"]): r["placed"] for r in classes.others.collect()}
    assert set(placed) | set(classes.words) == {w.encode() for w in nouns + verbs} | {lm.END}
    # Words that stand in the same places meet in one class.
    label = classes.words | placed
    assert len({label[w.encode()] for w in nouns}) == len({label[w.encode()] for w in verbs}) == 1 != len(set(label.values()))
    rows = sorted(lm.score_documents(docs, held_out, classes).collect(), key=lambda r: r["doc_id"])
    encoded = [(t or "").encode() for t in texts]
    plain = plain_scores(encoded, encoded[:40], lambda w: placed.get(w, classes.of(w)), 3)
    assert all(math.isclose(r["score"], p, rel_tol=1e-9) for r, p in zip(rows, plain, strict=True))


def test_exchange_finds_alternating_classes():
    pairs = np.zeros((7, 7))
    pairs[1:4, 4:7] = pairs[4:7, 1:4] = 10
    label = lm.exchange(pairs, 3)
    assert label[0] == 0
    assert len(set(label[1:4])) == len(set(label[4:7])) == 1 and label[1] != label[4]


def test_odd_rows(odd_docs, no_docs):
    classes = lm.learn_classes(odd_docs, classes=4)
    rows = lm.score_documents(odd_docs, F.lit(False), classes).collect()
    assert len(rows) == odd_docs.count() and {r["n_tokens"] for r in rows if r["doc_id"] in (2, 3, 4)} == {1}
    assert all(r["score"] < 0 and r["perplexity"] > 1 for r in rows)
    assert lm.score_documents(no_docs, F.lit(False), lm.learn_classes(no_docs)).count() == 0


def test_neighbour_counts_do_not_depend_on_how_many_words_are_laid_out_at_once(spark, monkeypatch):
    docs = spark.range(60).selectExpr("id as doc_id", "concat_ws(' ', 'a', 'w' || id % 23, 'b', 'v' || id % 17, id) as text")
    found = []
    for words in (4096, 3):
        monkeypatch.setattr(lm, "WORDS_AT_A_TIME", words)
        found.append(sorted(lm.learn_classes(docs, classes=4, frequent=5).others.collect()))
    assert found[0] == found[1] and len(found[0]) == 23 + 17 + 60 + 2 - 5
