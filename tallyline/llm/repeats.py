"""Removal of long byte strings that occur more than once in the corpus, by prefix-free parsing.

Triggers of a rolling hash cut every text into overlapping phrases: a trigger is
the least hash among its neighbours, and its phrase holds all strings of the
wanted length around it, so equal strings always fall into phrases with the same
trigger. Highly repetitive text thus becomes a small dictionary of distinct
phrases and a parse that says where each occurs.

Only strings that are equal over the wanted length matter, so of the suffix
order of dictionary and parse just its classes of equal prefixes are needed. The
parse settles phrases that occur twice as a whole. What is left are distinct
phrases with a common trigger, mostly where a repeated passage begins or ends;
the suffixes of those dictionary entries are compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm.tables import map_texts, read_table, stored

# Bytes parsed at a time; a phrase that is cut here is settled with the dictionary.
PARSED_AT_ONCE = 1 << 21
# Distinct phrases of one trigger that a single task compares; more are compared by a shuffle.
PHRASES_IN_ONE_TASK = 20_000

_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 2**64)
_LOW = np.uint64(0xFFFFFFFF)


def _powers(factor: int, n: int) -> np.ndarray:
    return np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n, factor, np.uint64)]))


class RollingHash:
    """Hashes of any substring of a text from one pass over it."""

    _up, _down = _powers(_FACTOR, 1 << 12), _powers(_INVERSE, 1 << 12)
    _letters = np.random.default_rng(11).integers(0, 2**64, (2, 256), dtype=np.uint64)

    def __init__(self, text: np.ndarray, letters: int = 0):
        if len(text) >= len(self._up):
            RollingHash._up = _powers(_FACTOR, 2 * len(text))
            RollingHash._down = _powers(_INVERSE, 2 * len(text))
        self.sums = np.zeros(len(text) + 1, np.uint64)
        np.cumsum(self._letters[letters][text] * self._up[: len(text)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.sums[end] - self.sums[start]) * self._down[start]

    def windows(self, length: int) -> np.ndarray:
        """Hash of the string of ``length`` bytes at every position."""
        return (self.sums[length:] - self.sums[:-length]) * self._down[: len(self.sums) - length]


def _sliding_least(keys: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbours."""
    rows = np.concatenate([keys, np.full(-len(keys) % width, 2**64 - 1, np.uint64)]).reshape(-1, width)
    ahead = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(rows, axis=1).ravel()
    n = len(keys) - width + 1
    return np.minimum(ahead[:n], behind[width - 1: width - 1 + n])


def phrases(text: bytes, length: int) -> dict[str, np.ndarray]:
    """Cut a text into phrases, each standing for ``strings`` successive strings of ``length`` bytes from ``start``.

    ``trigger`` is the hash of the shorter string that caused the phrase,
    ``phrase`` the hash of all its bytes. Shorter texts have no phrases.
    """
    short, found = max(1, 3 * length // 8), []
    raw = np.frombuffer(text, np.uint8)
    for offset in range(0, len(raw) - length + 1, PARSED_AT_ONCE):
        part = raw[offset: offset + PARSED_AT_ONCE + length - 1]
        triggers = RollingHash(part).windows(short)
        mixed = (triggers ^ (triggers >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        # Of equal hashes the last counts, so each phrase has one trigger position.
        keys = (mixed & ~_LOW) | (_LOW - np.arange(len(mixed), dtype=np.uint64))
        least = _sliding_least(keys, length - short + 1)
        start = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
        strings = np.diff(np.append(start, len(least)))
        at = (_LOW - (least[start] & _LOW)).astype(np.int64)
        whole = RollingHash(part, 1).of(start, start + strings + length - 1)
        found.append((start + offset, strings, triggers[at].view(np.int64), whole.view(np.int64)))
    columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 4
    return dict(zip(("start", "strings", "trigger", "phrase"), columns))


def _runs(marked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values."""
    edge = np.flatnonzero(np.diff(np.concatenate([[False], marked, [False]]).astype(np.int8)))
    return edge[::2], edge[1::2]


def parse(texts: DataFrame, length: int) -> DataFrame:
    """The phrases of all texts: ``row``, ``row_bytes``, ``start``, ``strings``, ``trigger``, ``phrase``."""
    def compute(rows: list) -> dict:
        parsed = [phrases(t or b"", length) for t in rows]
        return {name: [p[name] for p in parsed] for name in ("start", "strings", "trigger", "phrase")}

    lists = map_texts(texts.where(F.col("row_bytes") >= length), F.col("text"), [F.col("row"), F.col("row_bytes")],
                      compute, "start array<long>, strings array<long>, trigger array<long>, phrase array<long>")
    each = lists.select("row", "row_bytes", F.explode(F.arrays_zip("start", "strings", "trigger", "phrase")).alias("p"))
    return each.select("row", "row_bytes", F.col("p.start").cast("int").alias("start"),
                       F.col("p.strings").cast("int").alias("strings"), "p.trigger", "p.phrase")


def _dictionary_entries(texts: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """The bytes of each wanted phrase, read from one text where it occurs."""
    places = wanted.groupBy("row", "row_bytes").agg(F.collect_list(F.struct(
        "start", "strings", "trigger", "crowded")).alias("places"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row, size, text, found in zip(*(batch.column(i).to_pylist() for i in range(4))):
                out += [(row, size, p["start"], p["trigger"], p["crowded"],
                         text[p["start"]: p["start"] + p["strings"] + length - 1]) for p in found or ()]
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], names=names)

    names = ["row", "row_bytes", "start", "trigger", "crowded", "entry"]
    # A left join of the same columns as the one that removes the repeats, so that both use one shuffle of the texts.
    joined = texts.join(places, ["row", "row_bytes"], "left").select("row", "row_bytes", "text", "places", "doc_id")
    return joined.mapInArrow(cut, "row long, row_bytes long, start long, trigger long, crowded boolean, entry binary")


def _suffix_hashes(entries: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the first ``length`` bytes of all long enough suffixes of the entries, and how many each entry has."""
    counts = np.array([len(e) - length + 1 for e in entries])
    return np.concatenate([RollingHash(np.frombuffer(e, np.uint8), 1).windows(length) for e in entries]), counts


def _whole_triggers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Entries that arrive in order of their triggers, a batch or so at a time but never cut within a trigger."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        trigger = batch.column("trigger").to_numpy()
        last = int(np.searchsorted(trigger, trigger[-1]))
        if last or (held and held[-1].column("trigger")[-1].as_py() != trigger[0]):
            yield pa.Table.from_batches([*held, batch.slice(0, last)])
            held = []
        held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held)


def _shared_suffixes(entries: DataFrame, length: int) -> DataFrame:
    """Spans of the entries' texts whose strings also occur in another entry."""
    span = "row long, row_bytes long, start long, end long"

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in filter(len, _whole_triggers(batches)):
            hashes, counts = _suffix_hashes(rows.column("entry").to_pylist(), length)
            _, which, times = np.unique(hashes, return_inverse=True, return_counts=True)
            # A false value after each entry keeps runs within it.
            marked = np.insert(times[which] > 1, np.cumsum(counts), False)
            first, last = _runs(marked)
            begins = np.concatenate([[0], np.cumsum(counts + 1)])
            entry = np.searchsorted(begins, first, side="right") - 1
            start = rows.column("start").to_numpy()[entry] + first - begins[entry]
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows.column("row").to_numpy()[entry]), pa.array(rows.column("row_bytes").to_numpy()[entry]),
                 pa.array(start), pa.array(start + last - first + length - 1)], names=["row", "row_bytes", "start", "end"])

    few = entries.where("not crowded").repartition("trigger").sortWithinPartitions("trigger").mapInArrow(compare, span)

    crowded = map_texts(
        entries.where("crowded"), F.col("entry"), [F.col(c) for c in ("row", "row_bytes", "start", "trigger")],
        lambda rows: {"suffixes": [_suffix_hashes([e], length)[0].view(np.int64) for e in rows]}, "suffixes array<long>")
    each = crowded.select("row", "row_bytes", "trigger", "start", F.posexplode("suffixes").alias("at", "suffix"))
    repeated = each.groupBy("trigger", "suffix").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    many = each.join(repeated, ["trigger", "suffix"]).select(
        "row", "row_bytes", (F.col("start") + F.col("at")).alias("start"),
        (F.col("start") + F.col("at") + length).alias("end"))
    return few.union(many)


def repeated_spans(texts: DataFrame, length: int) -> DataFrame:
    """``row``, ``row_bytes``, ``start`` and ``end`` of spans made of strings that start at two places or more."""
    parsed = stored(parse(texts, length), "parse")
    dictionary = parsed.groupBy("trigger", "phrase").agg(
        F.count("*").alias("times"), F.min(F.struct("row", "row_bytes", "start", "strings")).alias("first"))
    whole = (parsed.join(dictionary.where("times > 1").select("trigger", "phrase"), ["trigger", "phrase"])
             .select("row", "row_bytes", F.col("start").cast("long").alias("start"),
                     (F.col("start") + F.col("strings") + length - 1).cast("long").alias("end")))
    shared = dictionary.groupBy("trigger").agg(F.count("*").alias("entries")).where("entries > 1")
    wanted = dictionary.join(shared, "trigger").select(
        "first.*", "trigger", (F.col("entries") > PHRASES_IN_ONE_TASK).alias("crowded"))
    return whole.union(_shared_suffixes(_dictionary_entries(texts, wanted, length), length))


def keyed_texts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` as bytes under a key that also tells repeated and missing ids apart."""
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    return docs.select("doc_id", text.alias("text")).select(
        F.xxhash64("doc_id", "text").alias("row"), F.octet_length("text").cast("long").alias("row_bytes"),
        "doc_id", "text")


def without_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """Remove every byte covered by a ``length``-byte string that also starts anywhere else.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs removed)
    and ``kept``, the bytes that stay. Strings never cross documents, overlaps
    count, and null texts are empty. Rows that repeat are copies of each other.
    """
    texts = keyed_texts(docs)
    spans = (repeated_spans(texts, length).groupBy("row", "row_bytes")
             .agg(F.collect_set(F.struct("start", "end")).alias("spans")))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, found in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                kept, done, removed, runs = [], 0, 0, 0
                for start, end in sorted((s["start"], s["end"]) for s in found or ()):
                    if start > done or not runs:
                        kept.append(text[done:start])
                        runs += 1
                        removed += end - start
                    elif end > done:
                        removed += end - done
                    done = max(done, end)
                kept.append(text[done:])
                out.append((len(text), removed, runs, b"".join(kept)))
            columns = [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
            if out:
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=[doc_id.name, *result])

    doc_id, result = docs.schema["doc_id"], ("n_bytes", "n_removed", "n_spans", "kept")
    joined = texts.join(spans, ["row", "row_bytes"], "left").select("doc_id", "text", "spans")
    return joined.mapInArrow(remove, f"doc_id {doc_id.dataType.simpleString()}, n_bytes long, n_removed long, "
                                     "n_spans long, kept binary")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What the corpus loses when all strings of 400 bytes that repeat are removed, and a digest of what each document keeps."""
    return (without_repeats(read_table(spark, folder, "documents"))
            .select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")))
