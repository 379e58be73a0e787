"""Groups of rows that are linked by a chain of pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.session import shared_dir


def _stored(df: DataFrame) -> DataFrame:
    path = shared_dir(df.sparkSession, "linked-groups")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def linked_groups(links: DataFrame) -> DataFrame:
    """``member`` and ``leader`` for every value in ``links(a, b)``; the leader is the group's smallest value.

    Each step gives a member the smallest leader among its neighbours and then
    that leader's own, so distances to the leader shrink fast. Each is written
    to the shared folder, which cuts the lineage.
    """
    both = _stored(links.select("a", "b").union(links.select("b", "a")).distinct())
    groups = _stored(both.groupBy(F.col("a").alias("member")).agg(F.least("member", F.min("b")).alias("leader")))
    while True:
        near = (both.join(groups.select(F.col("member").alias("b"), "leader"), "b")
                .groupBy(F.col("a").alias("member")).agg(F.min("leader").alias("near")))
        best = groups.join(near, "member").select("member", "leader", F.least("leader", "near").alias("best"))
        jump = groups.select(F.col("member").alias("best"), F.col("leader").alias("next"))
        moved = _stored(best.join(jump, "best").select("member", F.least("best", "next").alias("now"), "leader"))
        changed = not moved.where("now <> leader").isEmpty()
        groups = moved.select("member", F.col("now").alias("leader"))
        if not changed:
            return groups
