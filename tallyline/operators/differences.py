"""Where a copy of a table differs from its source, compared range by range.

Keys are hashed into ranges, and each side is summed up in one small row per
range. Only ranges whose sums differ are compared row by row, so checking a copy
that is nearly right costs one pass over each side and a join of a few rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RANGES = 1 << 16


def _hashed(df: DataFrame, key: str, columns: Sequence[str], ranges: int) -> DataFrame:
    return df.select("*", F.pmod(F.xxhash64(key), F.lit(ranges)).alias("_range"), F.xxhash64(key, *columns).alias("_hash"))


def range_sums(df: DataFrame, key: str, columns: Sequence[str], ranges: int = RANGES) -> DataFrame:
    """``range``, ``rows`` and two sums over the hashes of its rows, in any order of rows."""
    hashed = _hashed(df, key, columns, ranges)
    return hashed.groupBy(F.col("_range").alias("range")).agg(
        F.count("*").alias("rows"), F.bit_xor("_hash").alias("mixed"),
        F.sum(F.col("_hash").cast("decimal(20,0)")).alias("total"))


def differing_ranges(source: DataFrame, copy: DataFrame, key: str, columns: Sequence[str],
                     ranges: int = RANGES) -> DataFrame:
    """The ranges of keys in which the two tables do not hold the same rows."""
    sides = [range_sums(df, key, columns, ranges) for df in (source, copy)]
    same = F.struct("rows", "mixed", "total")
    return (sides[0].select("range", same.alias("a")).join(sides[1].select("range", same.alias("b")), "range", "full")
            .where(~F.col("a").eqNullSafe(F.col("b"))).select("range"))


def table_differences(source: DataFrame, copy: DataFrame, key: str, columns: Sequence[str],
                      ranges: int = RANGES) -> DataFrame:
    """Keys that are ``missing`` from the copy, ``extra`` in it or ``changed``.

    ``key`` identifies a row on either side. Returns it with ``difference`` and
    the columns of both sides as ``source`` and ``copy``, NULL where the row is absent.
    """
    wanted = differing_ranges(source, copy, key, columns, ranges)
    rows = [_hashed(df.select(key, *columns), key, columns, ranges)
            .join(wanted.withColumnRenamed("range", "_range"), "_range", "left_semi")
            .select(key, F.struct(*columns).alias(side)) for df, side in ((source, "source"), (copy, "copy"))]
    difference = (F.when(F.col("copy").isNull(), F.lit("missing")).when(F.col("source").isNull(), F.lit("extra"))
                  .otherwise(F.lit("changed")))
    return (rows[0].join(rows[1], key, "full").where(~F.col("source").eqNullSafe(F.col("copy")))
            .select(key, difference.alias("difference"), "source", "copy"))


def mended(copy: DataFrame, differences: DataFrame, key: str) -> DataFrame:
    """The copy with the listed rows put right, and no others touched."""
    columns = [c for c in copy.columns if c != key]
    kept = copy.join(differences.select(key), key, "left_anti").select(*copy.columns)
    right = differences.where(F.col("difference") != "extra").select(key, *[F.col("source")[c].alias(c) for c in columns])
    return kept.unionByName(right)
