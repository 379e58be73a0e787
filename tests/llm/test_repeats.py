import random
from collections import Counter

import pyarrow as pa
import pytest

from tallyline.llm import repeats


def plain_removal(texts, length):
    counts = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    found = []
    for t in texts:
        gone = [False] * len(t)
        for i in range(len(t) - length + 1):
            if counts[t[i:i + length]] > 1:
                gone[i:i + length] = [True] * length
        runs = sum(g and not before for g, before in zip(gone, [False, *gone]))
        found.append((len(t), sum(gone), runs, bytes(b for b, g in zip(t, gone) if not g)))
    return found


def made_up_texts(n):
    pick = random.Random(3)
    passages = ["".join(pick.choice("abcd ") for _ in range(pick.randint(30, 200))) for _ in range(20)]

    def part():
        return pick.choice([pick.choice(passages), "".join(pick.choice("abcdef") for _ in range(pick.randint(0, 90))),
                            "a" * pick.randint(0, 60), "ab" * pick.randint(0, 40), "é" * pick.randint(0, 30)])

    return ["".join(part() for _ in range(pick.randint(0, 9))) for _ in range(n)]


# Production limits, and limits so low that every phrase is cut and every trigger crowded.
@pytest.mark.parametrize(("at_once", "in_one_task"), [(1 << 21, 20_000), (100, 1)])
def test_equals_comparing_every_string(spark, monkeypatch, at_once, in_one_task):
    monkeypatch.setattr(repeats, "PARSED_AT_ONCE", at_once)
    monkeypatch.setattr(repeats, "PHRASES_IN_ONE_TASK", in_one_task)
    texts = made_up_texts(120)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    found = {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"]))
             for r in repeats.without_repeats(docs, 40).collect()}
    assert [found[i] for i in range(len(texts))] == plain_removal([t.encode() for t in texts], 40)


def test_odd_rows(odd_docs, no_docs):
    found = repeats.without_repeats(odd_docs).collect()
    removed = sorted((str(r["doc_id"]), r["n_removed"]) for r in found if r["n_removed"])
    sizes = {str(r["doc_id"]): r["n_bytes"] for r in found}
    # Documents 6 repeat each other; 9 and 10 repeat themselves.
    assert removed == sorted((d, sizes[d]) for d in ("6", "6", "9", "10") + (("1", "5") if sizes["1"] >= 400 else ()))
    assert repeats.without_repeats(no_docs).count() == 0


def test_entries_are_compared_a_few_triggers_at_a_time():
    """A task holds about a batch of entries, not its whole partition, and never parts those of one trigger."""
    triggers = [-5, -5, 1, 1, 1, 1, 1, 2, 3, 3, 4, 4, 7]
    for size in range(1, len(triggers) + 1):
        batches = [pa.record_batch({"trigger": triggers[i:i + size]}) for i in range(0, len(triggers), size)]
        found = [t.column("trigger").to_pylist() for t in repeats._whole_triggers(iter(batches)) if len(t)]
        assert sum(found, []) == triggers
        assert sum(len(set(f)) for f in found) == len(set(triggers))
        assert max(map(len, found)) <= size + 5
