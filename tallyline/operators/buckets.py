"""Tables kept by key bucket, so that a merge rewrites only the buckets its batch touches.

A table's folder is partitioned by a hash of the merge key. A merge reads the
buckets that the batch's keys fall into (partition pruning leaves the others
unread) and replaces those in place with Spark's dynamic partition overwrite.
The number of buckets is part of the folder names, so a table keeps the number
it was first written with; choose it so that a bucket is a few files.

Merges must keep every stored key: a bucket left without rows is not replaced.
If a load fails half-way, running it again completes it, as merges by key do.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS, BUCKET = "key_buckets", "key_bucket"


def bucket_of(keys: Sequence[Column], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")


def write_buckets(rows: DataFrame, path: str, keys: Sequence[str], buckets: int, replace: bool = False) -> None:
    """Write ``rows`` by bucket to a new folder, or ``replace`` those buckets of an old one that ``rows`` has."""
    placed = (rows.withColumn(BUCKETS, F.lit(buckets))
              .withColumn(BUCKET, bucket_of([F.col(k) for k in keys], buckets)))
    # Adaptive execution evens out the files: small buckets share a task, a large one is split.
    writer = placed.hint("rebalance", BUCKET).write.partitionBy(BUCKETS, BUCKET)
    if replace:
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def merge_into_buckets(stored: DataFrame, path: str, keys: Sequence[str], batch_keys: DataFrame,
                       merge: Callable[[DataFrame], DataFrame]) -> list[int]:
    """Replace the buckets that ``batch_keys`` fall into with ``merge`` of their stored rows.

    ``stored`` is the table read from ``path`` with its partition columns, and
    ``batch_keys`` has the key columns in the order of ``keys``. Returns the
    buckets rewritten; there are at most as many as the table has.
    """
    first = stored.select(BUCKETS).first()
    if first is None:
        raise ValueError(f"no bucket has been written to {path}")
    buckets = first[0]
    # Equal keys of different types have different hashes.
    same_type = [F.col(f"`{c}`").cast(stored.schema[k].dataType) for c, k in zip(batch_keys.columns, keys, strict=True)]
    dealt = batch_keys.select(bucket_of(same_type, buckets).alias(BUCKET))
    touched = sorted(r[0] for r in dealt.distinct().collect())
    if touched:
        merged = merge(stored.where(F.col(BUCKET).isin(touched)).drop(BUCKETS, BUCKET))
        write_buckets(merged, path, keys, buckets, replace=True)
    return touched
