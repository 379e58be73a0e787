"""Stable surrogate keys: consecutive ids for new natural keys, in natural-key order.

Numbering in key order needs a global order, but a window over the whole
input would pull every row into one task. Instead the new keys are
range-partitioned into buckets, sorted within each, and written once with their
positions as a table in the shared checkpoint folder, so both stay fixed even if
an executor is lost and a partition has to be recomputed. Each bucket's row count
(one small row per bucket) gives its starting offset. Because range buckets are
disjoint and ordered, bucket offset plus position is the key's rank in the whole
input. Rows are shuffled once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tallyline.session import shared_dir

_BUCKET = "_key_bucket"
_OFFSET = "_key_offset"
_PLACE = "_key_place"
# Spark's increasing ids hold the partition above these bits and the row's position in it below.
_POSITION_BITS = 33


def _order_columns(order_by: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order_by]


def max_id(df: DataFrame | None, id_col: str = "id") -> int:
    """The greatest id in ``df`` (0 when empty or absent): where new ids continue from."""
    if df is None:
        return 0
    value = df.agg(F.max(id_col)).collect()[0][0]
    return int(value) if value is not None else 0


def place_of(bucket: int, position: int) -> int:
    """The place of the row at a position (from 0) of a bucket, as ``sorted_places`` numbers them."""
    return (bucket << _POSITION_BITS) + position


def sorted_places(df: DataFrame, order_by: Sequence[str | Column], place_col: str,
                  buckets: int | None = None) -> tuple[DataFrame, list[tuple[int, int]]]:
    """``df`` stored in ``order_by`` order, each row with its place, and every bucket's number and row count.

    Places rise in that order, but not without gaps: see ``place_of``.
    """
    spark, order_cols = df.sparkSession, _order_columns(order_by)
    path = shared_dir(spark, "key-buckets")
    dealt = df.repartitionByRange(buckets, *order_cols) if buckets else df.repartitionByRange(*order_cols)
    dealt.sortWithinPartitions(*order_cols).withColumn(place_col, F.monotonically_increasing_id()).write.parquet(path)
    schema = StructType(list(df.schema.fields) + [StructField(place_col, LongType())])
    placed = spark.read.schema(schema).parquet(path)
    counts = placed.groupBy(F.shiftright(place_col, _POSITION_BITS)).count().collect()
    return placed, sorted((r[0], r[1]) for r in counts)


def assign_ids(df: DataFrame, order_by: Sequence[str | Column], id_col: str = "id", start: int = 0,
               buckets: int | None = None) -> DataFrame:
    """Number the rows of ``df`` ``start + 1, start + 2, …`` in ``order_by`` order.

    ``order_by`` must identify rows uniquely (a natural key), so the numbering is
    deterministic. The id column is placed first. ``buckets`` ranges of keys are
    numbered side by side; unless given, adaptive execution sizes them by the
    bytes it measures, from as many as there are shuffle partitions.
    """
    spark = df.sparkSession
    placed, counts = sorted_places(df, order_by, _PLACE, buckets)
    staged = placed.withColumn(_BUCKET, F.shiftright(_PLACE, _POSITION_BITS))
    offsets, running = [], start
    for bucket, n in counts:
        offsets.append((bucket, running))
        running += n
    if not offsets:
        return staged.select(F.lit(None).cast("long").alias(id_col), *df.columns)
    # One row per bucket: its size is bounded by the bucket count, not by the data.
    offset_df = spark.createDataFrame(offsets, f"{_BUCKET} long, {_OFFSET} long")
    position = F.col(_PLACE).bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    numbered = staged.join(F.broadcast(offset_df), _BUCKET).withColumn(id_col, F.col(_OFFSET) + position + 1)
    return numbered.select(id_col, *[c for c in df.columns if c != id_col])


def add_new_ids(rows: DataFrame, existing: DataFrame | None, order_by: Sequence[str | Column],
                id_col: str = "id") -> DataFrame:
    """Give rows without an id the next ids after the greatest id in ``existing``."""
    return assign_ids(rows, order_by, id_col=id_col, start=max_id(existing, id_col))
