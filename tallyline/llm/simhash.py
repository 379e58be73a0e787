"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

Fingerprints are compared where they can be alike: if two of them differ in at
most ``d`` of 64 bits and the bits are cut into more than ``d`` blocks, enough
blocks are equal. Distinct fingerprints are dealt out by each such choice of
blocks, and every task searches its share with a Gray-order index. A task
reports one link per fingerprint, never all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm.components import connected_components
from tallyline.llm.gray_index import GrayIndex
from tallyline.llm.tables import map_texts, read_table, stored

SEED = 42
# Fingerprints indexed together; those that share their blocks always are, however many.
INDEXED_TOGETHER = 256
# Bits set in each byte value, lowest bit first.
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_LANES = np.arange(8, dtype=np.int64) * 256


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """SimHash of a text's word shingles as an unsigned 64-bit number.

    A-Z are lower-cased and repeated shingles count each time. A text of fewer
    words is one shingle; a null or blank text gives zero.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - shingle_words + 1)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in
                       zip(starts[:n].tolist(), ends[len(words) - n:].tolist())], dtype="<u8")
    lanes = (hashes.view(np.uint8).reshape(n, 8) + _LANES).ravel()
    set_in = np.bincount(lanes, minlength=2048).reshape(8, 256) @ _BITS
    return int.from_bytes(np.packbits(set_in.ravel() * 2 > n, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """``doc_id`` and ``bits`` (the fingerprint as a signed long) of every document."""
    def compute(texts: list) -> dict:
        found = np.array([fingerprint(t, shingle_words) for t in texts], np.uint64)
        return {"bits": found.view(np.int64)}

    return map_texts(docs, F.col("text").cast("binary"), [F.col("doc_id")], compute, "bits long")


def _blocks_of(bits: Column, blocks: int, distance: int) -> Column:
    """One entry per choice of blocks that two fingerprints may share: its number and the shared bits."""
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    choices = []
    for number, chosen in enumerate(combinations(range(blocks), blocks - distance)):
        mask = sum((2 ** edges[i + 1] - 2 ** edges[i]) for i in chosen)
        signed = mask - 2**64 if mask >= 2**63 else mask
        choices.append(F.struct(F.lit(number).alias("choice"), bits.bitwiseAND(F.lit(signed)).alias("shared")))
    return F.array(*choices)


def near_links(distinct: DataFrame, distance: int = 4, blocks: int = 5) -> DataFrame:
    """Links ``(a, b)`` that join every two fingerprints at most ``distance`` bits apart, directly or by others.

    More ``blocks`` make more copies of each fingerprint and smaller shares to
    search: 5 suit up to some hundred million distinct fingerprints, 6 or 7 more.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [tuple(column.to_numpy() for column in b.columns) for b in batches if b.num_rows]
        if not parts:
            return
        choice, shared, bits = (np.concatenate(column) for column in zip(*parts))
        order = np.lexsort([shared, choice])
        choice, shared, bits = choice[order], shared[order], bits[order]
        # Cut between keys, about every INDEXED_TOGETHER fingerprints, and between choices.
        key = np.flatnonzero(np.concatenate([[True], (np.diff(shared) != 0) | (np.diff(choice) != 0)]))
        lot = key // INDEXED_TOGETHER + choice[key].astype(np.int64) * len(bits)
        for codes in np.split(bits, key[1:][np.diff(lot) != 0]):
            index = GrayIndex(codes.view(np.uint64))
            first = index.linked(distance)
            linked = np.flatnonzero(first != np.arange(len(first)))
            found = index.codes.view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(found[linked]), pa.array(found[first[linked]])], names=["a", "b"])

    keyed = (distinct.select("bits", F.explode(_blocks_of(F.col("bits"), blocks, distance)).alias("block"))
             .select(F.col("block.choice").alias("choice"), "bits", F.col("block.shared").alias("shared")))
    return (keyed.repartition("choice", "shared").select("choice", "shared", "bits")
            .mapInArrow(search, "a long, b long").distinct())


def near_duplicates(docs: DataFrame, shingle_words: int = 4, distance: int = 4, blocks: int = 5) -> DataFrame:
    """``doc_id``, ``bits`` and ``component_id`` of every row of ``docs``.

    ``component_id`` is the smallest id that can be reached over links of at
    most ``distance`` differing bits. Texts without words have fingerprint zero
    and link like any other. Rows without an id get their group's smallest id,
    or null where the group has none; repeated rows each get a row.
    """
    marked = stored(fingerprints(docs, shingle_words), "fingerprints")
    distinct = marked.groupBy("bits").agg(F.min("doc_id").alias("least_id"))
    roots = connected_components(near_links(distinct.select("bits"), distance, blocks))
    grouped = (distinct.join(roots, distinct["bits"] == roots["node"], "left")
               .select("bits", "least_id", F.coalesce("root", "bits").alias("root")))
    least = grouped.groupBy("root").agg(F.min("least_id").alias("component_id"))
    return marked.join(grouped.join(least, "root").select("bits", "component_id"), "bits")


def without_near_duplicates(docs: DataFrame, shingle_words: int = 4, distance: int = 4) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id.

    All columns stay. Rows that repeat an id are one document, of which one row
    stays. Documents without an id cannot be told apart and all stay.
    """
    found = near_duplicates(docs.select("doc_id", "text"), shingle_words, distance)
    # Most documents stay untouched, so only the ids of the others meet the texts.
    others = stored(found.where("doc_id is not null").groupBy("doc_id")
                    .agg(F.bool_or(F.col("doc_id") == F.col("component_id")).alias("stays"), F.count("*").alias("n"))
                    .where("n > 1 or not stays").select("doc_id", "stays"), "duplicates")
    once = docs.join(others.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)
    repeated = others.where("stays")
    if repeated.isEmpty():
        return once
    again = docs.join(repeated.select("doc_id"), "doc_id", "left_semi").select(*docs.columns)
    return once.unionByName(again.dropDuplicates(["doc_id"]))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint and near-duplicate group of every document of the corpus."""
    found = near_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
