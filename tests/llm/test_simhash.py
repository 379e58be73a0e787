import numpy as np
import pytest
import xxhash

from tallyline.llm import simhash
from tallyline.llm.components import connected_components
from tallyline.llm.gray_index import GrayIndex


def groups(codes, distance):
    """Smallest position reachable over links, by comparing everything."""
    label = np.arange(len(codes))
    near = np.bitwise_count(codes[:, None] ^ codes[None, :]) <= distance
    while True:
        least = np.where(near, label[None, :], len(codes)).min(axis=1)
        if (least == label).all():
            return label
        label = least


def test_fingerprint_follows_its_definition():
    text = "One two  THREE four\tfive One two three four fünf"
    words = "one two three four five one two three four fünf".split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]), 42) for i in range(7)]
    expected = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) > 3.5)
    assert simhash.fingerprint(text.encode(), 4) == expected
    assert simhash.fingerprint(b"A b", 4) == xxhash.xxh64_intdigest("a b", 42)
    assert simhash.fingerprint(None, 4) == simhash.fingerprint(b" \n", 4) == 0


@pytest.mark.parametrize("bits", [12, 20, 64])
def test_index_links_like_comparing_everything(bits):
    pick = np.random.default_rng(bits)
    codes = np.unique(pick.integers(0, 2**bits, 700, dtype=np.uint64, endpoint=False))
    codes = np.unique(np.concatenate([codes, codes[:200] ^ np.uint64(0b10110), codes[:50] ^ np.uint64(2**63)]))
    index = GrayIndex(codes)
    assert (index.linked(4) == groups(index.codes, 4)).all()


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 90), (90, 95), (7, 7)], "a long, b long")
    found = {r["node"]: r["root"] for r in connected_components(edges).collect()}
    assert found == {i: 0 for i in range(1, 41)} | {100: 90, 95: 90}


def test_corpus_groups(spark, small_dir):
    rows = simhash.near_duplicate_groups(spark, small_dir).collect()
    codes, ids = np.array([int(r["fingerprint"], 16) for r in rows], np.uint64), np.array([r["doc_id"] for r in rows])
    label = groups(codes, 4)
    assert [r["component_id"] for r in rows] == [ids[label == x].min() for x in label]


def test_odd_rows_and_survivors(odd_docs, no_docs):
    found = simhash.near_duplicates(odd_docs)
    assert found.count() == odd_docs.count()
    assert {r["component_id"] for r in found.where("doc_id in (2, 3, 4)").collect()} == {2}
    kept = simhash.without_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(str(r["doc_id"]) for r in kept.collect()) == ["1", "10", "2", "6", "9", "None"]
    assert simhash.without_near_duplicates(no_docs).count() == 0
