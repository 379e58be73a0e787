"""Drawing the documents that look most like a target, in proportion to how likely the target makes them.

Words and short runs of words are hashed into buckets. A bucket's gain compares
how often the target and the corpus use it, and a document's weight is the sum
of its features' gains. Adding noise to each weight and keeping the highest
scores draws without replacement, in proportion to the weights.

The highest scores are found by sorting in parallel with regular samples: each
task sorts its run of documents, scores taken at regular places in all runs
split the order into segments, each segment is merged by itself, and the counts
of the segments before it turn places into ranks. Segments beyond the draw are
never exchanged.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.llm.tables import count_in_texts, map_texts, read_table, stored
from tallyline.llm.terms import terms_of

BUCKETS = 10_000
# Documents of a segment, and the most scores that are looked at to split the order into segments.
SEGMENT_ROWS = 2_000_000
MOST_SAMPLES = 1 << 18


def features_of(text: str | None, longest: int) -> np.ndarray:
    """The buckets of all runs of 1 to ``longest`` consecutive words, repeats included."""
    words = terms_of(text)
    runs = words if longest == 1 else [b" ".join(words[i:i + n]) for n in range(1, longest + 1)
                                       for i in range(len(words) - n + 1)]
    return np.fromiter(map(crc32, runs), np.int64, len(runs)) % BUCKETS


def bucket_counts(docs: DataFrame, longest: int) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    def count(texts: list) -> dict[int, int]:
        counts = np.bincount(np.concatenate([features_of(t, longest) for t in texts]), minlength=BUCKETS)
        used = np.flatnonzero(counts)
        return dict(zip(used.tolist(), counts[used].tolist()))

    counts = np.zeros(BUCKETS, np.int64)
    # One row for each bucket at most.
    for row in count_in_texts(docs, count, "long").collect():
        counts[row.value] = row.n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of how much likelier the target makes each bucket, rounded down."""
    likelier = (target + 1.0) * (corpus.sum() + BUCKETS) / ((corpus + 1.0) * (target.sum() + BUCKETS))
    return np.floor(1000 * np.log(likelier)).astype(np.int64)


def score_documents(docs: DataFrame, target: DataFrame, longest: int = 1, seed: str = "2024") -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features``, ``weight`` and ``score`` of every row.

    A null or empty text has no features and weight 0. The noise in a score
    depends on the seed and the id alone; rows without an id share theirs.
    """
    gains = bucket_gains(bucket_counts(docs, longest), bucket_counts(target, longest))

    def weigh(texts: list) -> dict:
        features = [features_of(t, longest) for t in texts]
        return {"n_words": [len(terms_of(t)) for t in texts] if longest > 1 else [len(f) for f in features],
                "n_features": [len(f) for f in features], "weight": [int(gains[f].sum()) for f in features]}

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    noise = F.floor(-1000 * F.log(-F.log(share))).cast("long")
    return (map_texts(docs, F.col("text"), [F.col("doc_id")], weigh, "n_words long, n_features long, weight long")
            .withColumn("score", F.col("weight") + noise))


def ranked_first(scored: DataFrame, eligible: str, percent: int) -> DataFrame:
    """All rows, with ``rank`` 1, 2, 3... for the highest ``percent`` of the scores of eligible ones.

    Equal scores are ranked by id; repeated rows get a rank each.
    """
    # Sorted runs: rows that can be drawn come first, the highest score at the front.
    candidate = F.expr(eligible)
    order = ["score_down", "doc_id", "run", "place"]
    runs = stored(scored.withColumn("candidate", candidate).withColumn("score_down", -F.col("score"))
                  .sortWithinPartitions(F.desc("candidate"), "score_down", "doc_id")
                  .withColumn("run", F.spark_partition_id())
                  .withColumn("place", F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)), "sorted-runs")
    candidates = runs.where("candidate")
    count = candidates.count()
    drawn = percent * count // 100
    segments = 1 + count // SEGMENT_ROWS
    step = max(1, count // MOST_SAMPLES)
    splitters = []
    if segments > 1:
        samples = sorted((r.score_down, r.doc_id is not None, r.doc_id or 0, r.run, r.place) for r in
                         candidates.where(F.col("place") % step == step - 1).select(*order).collect())
        splitters = [samples[len(samples) * i // segments] for i in range(1, segments)]

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = zip(*(batch.column(c).to_pylist() for c in order))
            segment = [bisect_right(splitters, (s, i is not None, i or 0, r, p)) for s, i, r, p in keys]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(segment, pa.int64())],
                                             names=[*batch.schema.names, "segment"])

    schema = runs.schema.add("segment", "long")
    split_runs = stored(candidates.mapInArrow(split, schema), "segments") if splitters else \
        candidates.withColumn("segment", F.lit(0).cast("long"))
    sizes = dict(split_runs.groupBy("segment").count().collect())
    before = [0, *accumulate(sizes.get(i, 0) for i in range(segments))]
    reached = sum(b < drawn for b in before[:-1])
    offsets = F.array(*[F.lit(b).cast("long") for b in before[:max(1, reached)]])

    place = F.row_number().over(Window.partitionBy("segment").orderBy(*order)) + F.get(offsets, F.col("segment").cast("int"))
    ranked = split_runs.where(F.col("segment") < reached).withColumn("rank", place.cast("long"))
    nothing = F.lit(None).cast("long").alias("rank")
    columns = scored.columns
    return (ranked.select(*columns, F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank"))
            .unionByName(split_runs.where(F.col("segment") >= reached).select(*columns, nothing))
            .unionByName(runs.where("candidate is not true").select(*columns, nothing)))


def resembling_documents(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20,
                         longest: int = 1, seed: str = "2024") -> DataFrame:
    """Draw ``percent`` of the documents with at least ``least_words`` words, favouring those like ``target``.

    Returns every row's ``doc_id``, ``n_features``, ``weight``, ``score`` and
    ``rank`` in the draw, which is null for documents that were not drawn.
    """
    scored = score_documents(docs, target, longest, seed)
    return ranked_first(scored, f"n_words >= {least_words}", percent).select("doc_id", "n_features", "weight", "score", "rank")


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the corpus, drawn by likeness to the benchmark's texts."""
    return resembling_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
