from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tallyline.llm import mixing


def test_targets_reshare_what_exceeds_a_source():
    assert mixing.targets([100, 100, 100], [1, 2, 3]) == pytest.approx([50, 100, 150])
    assert mixing.targets([10, 1000], [2, 1]) == pytest.approx([30, 980])
    assert mixing.targets([0, 0], [1, 2]) == [0, 0] and mixing.targets([], []) == []


def test_permutation_hits_every_index_once(spark):
    found = spark.range(1000).select(mixing.permuted(F.col("id"), F.lit(1000), F.lit(3)).alias("to")).collect()
    order = [r["to"] for r in found]
    assert sorted(order) == list(range(1000)) != order


def test_sources_come_near_their_targets(spark, small_dir):
    rows = mixing.mixed_documents(spark, small_dir).collect()
    taken, target = defaultdict(int), {}
    for r in rows:
        assert 0 <= r["taken"] <= 3 * r["size"]
        taken[r["source_size"], r["target"]] += r["taken"]
    assert len(rows) == spark.read.parquet(f"{small_dir}/documents.parquet").count()
    assert all(abs(words - target) <= 0.1 * target for (_, target), words in taken.items())
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mixed_documents(spark, small_dir).collect()))


def test_texts_hold_the_words_counted(odd_docs, no_docs):
    counts = {str(r["doc_id"]): r for r in mixing.mix_counts(odd_docs, block_words=16).groupBy("doc_id").agg(
        F.sum("taken").alias("taken")).collect()}
    texts = mixing.mixed_texts(odd_docs, block_words=16).groupBy("doc_id").agg(
        F.sum(F.size(F.split("text", " "))).alias("words")).collect()
    assert {str(r["doc_id"]): r["words"] for r in texts} == {d: r["taken"] for d, r in counts.items() if r["taken"]}
    assert mixing.mix_counts(no_docs).count() == mixing.mixed_texts(no_docs).count() == 0


def test_rows_keep_their_number_and_repeated_ones_fill_their_own_places(spark):
    rows = [(1, "a b c d e", "x"), (1, "a b c d e", "x"), (None, "f g", None), (None, "f g", None), (2, "", "x"), (2, "", "x"), (3, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert mixing.mix_counts(docs, block_words=2).count() == len(rows)
    slots = mixing.mixed_texts(docs, block_words=2).collect()
    assert len({(r["slot"], r["first_word"]) for r in slots}) == len(slots)
    taken = mixing.mix_counts(docs, block_words=2).agg(F.sum("taken")).first()[0]
    assert sum(len(r["text"].split()) for r in slots) == taken
