"""Ranked lexical search with limited accumulators.

The documents stream past the queries: each task indexes a few megabytes of
texts at a time and keeps the best documents of every query so far. A query's
terms are taken one after another, rarest first. Each adds its scores to the
accumulators of its documents. Once a document that holds only the terms left
could not reach the k-th best partial score, no accumulators are created any
more; those that exist are still brought to their exact scores. The tasks' best
documents are merged at the end.

Scores are whole numbers, so ties are real ties and every run gives the same ranks.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import _parse_datatype_string

from tallyline.llm.tables import count_in_texts, map_texts, read_table, stored
from tallyline.llm.terms import terms_of

# Texts that are indexed at a time, and the queries that one pass over the documents answers.
INDEX_BYTES = 16 << 20
QUERY_BYTES = 16 << 20
FOUND = "item_id long, doc_id long, score long"


def weigh_length(words: np.ndarray, docs: int, all_words: int) -> np.ndarray:
    """A document's length against the mean, in hundredths, half of it fixed."""
    return 50 + 50 * words.astype(np.int64) * docs // max(1, all_words)


class TermIndex:
    """Postings of some documents for the terms that queries ask for."""

    def __init__(self, texts: Sequence[str | None], wanted: dict[bytes, int], docs: int, all_words: int):
        words = np.zeros(len(texts), np.int64)
        term, doc, times = [], [], []
        for i, text in enumerate(texts):
            split = terms_of(text)
            words[i] = len(split)
            counts = Counter(split)
            known = [w for w in counts if w in wanted]
            term += [wanted[w] for w in known]
            times += [counts[w] for w in known]
            doc += [i] * len(known)
        order = np.argsort(np.array(term, np.int64), kind="stable")
        self.doc = np.array(doc, np.int64)[order]
        times = np.array(times, np.int64)[order]
        self.amount = 1_000_000_000 * times // (1000 * times + 20 * weigh_length(words, docs, all_words)[self.doc])
        self.first = np.searchsorted(np.array(term, np.int64)[order], np.arange(len(wanted) + 1))
        self.size = len(texts)

    def best(self, terms: np.ndarray, weights: np.ndarray, k: int, least: int = 0) -> tuple[np.ndarray, np.ndarray, int]:
        """Documents that may be among the ``k`` best, their scores, and how many accumulators were created.

        ``terms`` come rarest first. ``least`` is a score that ``k`` other documents
        are known to reach. Documents with equal scores are all returned.
        """
        parts = [slice(self.first[t], self.first[t + 1]) for t in terms]
        highest = np.array([w * self.amount[p].max(initial=0) for w, p in zip(weights, parts)], np.int64)
        left = np.cumsum(highest[::-1])[::-1]
        total = np.zeros(self.size, np.int64)
        kept = None
        for part, weight, bound in zip(parts, weights, left):
            doc, amount = self.doc[part], self.amount[part]
            if kept is None:
                created = np.flatnonzero(total)
                if len(created) >= k:
                    least = max(least, int(np.partition(total[created], -k)[-k]))
                if bound < least:
                    kept = created
            if kept is None:
                total[doc] += weight * amount
            elif len(kept) and len(doc):
                at = np.minimum(np.searchsorted(doc, kept), len(doc) - 1)
                total[kept] += weight * amount[at] * (doc[at] == kept)
        kept = np.flatnonzero(total) if kept is None else kept
        scores = total[kept]
        if len(kept) > k:
            least = max(least, int(np.partition(scores, -k)[-k]))
        good = scores >= max(least, 1)
        return kept[good], scores[good], len(kept)


def _search(queries: list[tuple], wanted: dict[bytes, int], docs: int, all_words: int, k: int):
    """A function for ``mapInArrow`` that returns the best documents of one task's part for each query."""
    prepared = [(np.array([wanted[t] for t in terms], np.int64), np.array(weights, np.int64)) for _, terms, weights in queries]
    schema = to_arrow_schema(_parse_datatype_string(FOUND))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries)

        def index(ids: list, texts: list) -> None:
            ids, part = np.array(ids, np.int64), TermIndex(texts, wanted, docs, all_words)
            for q, (terms, weights) in enumerate(prepared):
                old_ids, old_scores = best[q]
                found, scores, _ = part.best(terms, weights, k, int(old_scores[-1]) if len(old_scores) == k else 0)
                if len(found):
                    all_ids, all_scores = np.append(old_ids, ids[found]), np.append(old_scores, scores)
                    first = np.lexsort([all_ids, -all_scores])[:k]
                    best[q] = all_ids[first], all_scores[first]

        ids, texts, size = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids.append(doc_id)
                texts.append(text)
                size += len(text or "")
                if size >= INDEX_BYTES:
                    index(ids, texts)
                    ids, texts, size = [], [], 0
        if ids:
            index(ids, texts)
        for (item, _, _), (found, scores) in zip(queries, best):
            if len(found):
                yield pa.RecordBatch.from_arrays([pa.array([item] * len(found), pa.int64()), pa.array(found), pa.array(scores)],
                                                 schema=schema)

    return run


def _weighed(spark: SparkSession, asked: DataFrame, df: dict[bytes, int], docs: int) -> list[tuple]:
    """Each query's terms, rarest first, with their weights; ``asked`` is one bounded block of queries."""
    weight = F.floor(1000 * F.log((2.0 * docs + 2) / (2.0 * F.col("df") + 1))).cast("long")
    terms = spark.createDataFrame([(bytearray(t), n) for t, n in df.items()], "term binary, df long").select("term", "df", weight.alias("w"))
    weights = {bytes(r.term): (r.df, r.w) for r in terms.collect()}
    queries = []
    for row in asked.collect():
        known = sorted({bytes(t) for t in row.terms} & weights.keys(), key=lambda t: (weights[t][0], t))
        queries.append((row.item_id, known, [weights[t][1] for t in known]))
    return queries


def ranked_documents(docs: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` highest-scoring documents of each item: ``item_id``, ``rank``, ``doc_id`` and ``score``.

    ``items`` has ``item_id`` and ``text``; rows that share an id are one item.
    Equal scores are ranked by id. Each row of ``docs`` counts as a document of
    its own, repeated rows included; rows without an id are left out, as are
    items without an id. Items that share no term with any document give no rows.

    Queries are dealt into blocks of bounded size; each block takes two passes
    over the documents, so neither a task nor Spark's driver holds more than one.
    """
    spark = docs.sparkSession
    rows = docs.where("doc_id is not null").select("doc_id", "text")
    split = map_texts(items.where("item_id is not null"), F.col("text"), [F.col("item_id")],
                      lambda texts: {"terms": [sorted(set(terms_of(t))) for t in texts]}, "terms array<binary>")
    asked = stored(split.groupBy("item_id").agg(F.array_distinct(F.flatten(F.collect_list("terms"))).alias("terms")), "search-items")
    size = asked.agg(F.sum(F.aggregate("terms", F.lit(0).cast("long"), lambda n, t: n + F.octet_length(t) + 40))).first()[0] or 0
    blocks = 1 + size // QUERY_BYTES
    found = []
    for block in range(blocks):
        part = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block)
        wanted = {bytes(r.term) for r in part.select(F.explode("terms").alias("term")).distinct().collect()}

        def documents_with(texts: list, wanted=wanted) -> dict[bytes, int]:
            """Documents that hold each wanted term; under one-letter signs, documents with terms and all terms."""
            terms = [terms_of(t) for t in texts]
            counts = Counter(chain.from_iterable(wanted.intersection(t) for t in terms))
            return counts | {b"#": sum(map(bool, terms)), b"*": sum(map(len, terms))}

        counts = {bytes(r.value): r.n for r in count_in_texts(rows, documents_with, "binary").collect()}
        with_terms, all_words = counts.pop(b"#", 0), counts.pop(b"*", 0)
        queries = _weighed(spark, part, counts, with_terms)
        number = {t: i for i, t in enumerate(sorted(counts))}
        found.append(rows.mapInArrow(_search(queries, number, with_terms, all_words, k), FOUND))
    together = found[0]
    for part in found[1:]:
        together = together.unionByName(part)
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return together.withColumn("rank", rank).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def benchmark_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """For each benchmark item, the 50 documents of the whole corpus that match it best."""
    return ranked_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
