"""Merges that rewrite only the key buckets a batch touches."""

from __future__ import annotations

import datetime as dt
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tallyline.operators.buckets import BUCKET, BUCKETS, bucket_of, merge_into_buckets, write_buckets
from tallyline.operators.merge import upsert
from tallyline.plans import staging
from tallyline.schemas import SOURCES, USER_DOCS
from tallyline.sources.warehouse import Warehouse


def data_files(path) -> dict[str, set[str]]:
    found: dict[str, set[str]] = {}
    for file in Path(path).rglob("*.parquet"):
        found.setdefault(file.parent.name, set()).add(file.name)
    return found


def test_other_buckets_keep_their_files(spark):
    path = tempfile.mkdtemp(prefix="buckets-") + "/table"
    write_buckets(spark.range(500).selectExpr("id", "'old' as v"), path, ["id"], 16)
    before = data_files(path)
    # The batch's ids have another type than the stored ones.
    batch = spark.createDataFrame([(7, "new"), (9, "new"), (1000, "new")], "id int, v string")
    stored = spark.read.parquet(path)
    touched = merge_into_buckets(stored, path, ["id"], batch.select("id"),
                                 lambda part: upsert(part, batch, ["id"], keep_from_target=(), id_col=None))
    expected = {r[0] for r in spark.createDataFrame([(7,), (9,), (1000,)], "id long")
                .select(bucket_of([F.col("id")], 16)).collect()}
    after = data_files(path)
    assert set(touched) == expected == {int(b.split("=")[1]) for b in after if after[b] != before.get(b)}
    rows = spark.read.parquet(path).select("id", "v").collect()
    assert sorted(rows) == sorted([(i, "new" if i in (7, 9) else "old") for i in range(500)] + [(1000, "new")])


def test_an_empty_batch_writes_nothing(spark):
    path = tempfile.mkdtemp(prefix="buckets-") + "/table"
    write_buckets(spark.range(20).toDF("id"), path, ["id"], 4)
    before, stored = data_files(path), spark.read.parquet(path)
    assert merge_into_buckets(stored, path, ["id"], stored.where("false").select("id"), lambda part: part) == []
    assert data_files(path) == before


def test_only_touched_buckets_are_read(spark):
    path = tempfile.mkdtemp(prefix="buckets-") + "/table"
    write_buckets(spark.range(200).toDF("id"), path, ["id"], 8)
    plans = []

    def merge(part):
        plans.append(part._jdf.queryExecution().executedPlan().toString())
        return part

    merge_into_buckets(spark.read.parquet(path), path, ["id"], spark.range(1), merge)
    assert f"PartitionFilters: [isnotnull({BUCKET}" in plans[0] and f"PushedFilters: [" in plans[0]


@pytest.mark.parametrize("created", [False, True])
def test_staged_documents_equal_those_of_one_merge(spark, small_dir, created):
    """A few changed documents rewrite a few buckets, and new ones continue the ids of the whole table."""
    docs = spark.read.schema(SOURCES["user_docs"]).parquet(f"{small_dir}/user_docs.parquet").dropDuplicates(["_id"])
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="staged-"), key_buckets=32)
    if created:
        wh.create("stg", "ordersystem_users")

    def load(batch):
        return wh.merge("stg", "ordersystem_users", "object_id", batch.select("_id"),
                        lambda part, whole: staging.stage_documents(part, batch, USER_DOCS, whole))

    assert load(docs) is None
    first = wh.read("stg", "ordersystem_users").select("object_id", "id").collect()
    known = docs.orderBy("_id").limit(1)
    later = known.withColumn("update_ts", F.lit(dt.datetime(2030, 1, 1)))
    new = later.withColumn("_id", F.lit("new-document"))
    assert 1 <= len(load(later.unionByName(new))) <= 2
    after = {r.object_id: (r.id, r.update_ts) for r in wh.read("stg", "ordersystem_users").collect()}
    assert {k: v[0] for k, v in after.items()} == dict(first) | {"new-document": len(first) + 1}
    assert after[known.first()["_id"]][1] == dt.datetime(2030, 1, 1)
    assert BUCKETS not in wh.read("stg", "ordersystem_users").columns
