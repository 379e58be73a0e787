"""What changed between two states of a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_changes(before: DataFrame, after: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """One row with the number of keys ``inserted``, ``updated``, ``removed`` and ``unchanged``.

    A key is updated if any of ``columns`` differs; NULL equals NULL, in keys
    too. Each state holds a key at most once.
    """
    def state(df: DataFrame, name: str) -> DataFrame:
        return df.select(*keys, F.struct(F.lit(0).alias("present"), *columns).alias("row"), F.lit(name).alias("state"))

    def row_of(name: str):
        return F.max(F.when(F.col("state") == F.lit(name), F.col("row"))).alias(name)

    both = state(before, "old").unionByName(state(after, "new")).groupBy(*keys).agg(row_of("old"), row_of("new"))
    old, new = F.col("old"), F.col("new")
    return both.agg(F.count_if(old.isNull()).alias("inserted"), F.count_if(old != new).alias("updated"),
                    F.count_if(new.isNull()).alias("removed"), F.count_if(old == new).alias("unchanged"))
