"""Merge operators and surrogate keys."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tallyline.operators.changes import count_changes
from tallyline.operators.keys import assign_ids
from tallyline.operators.merge import (
    append_with_identity, guarded_upsert, insert_if_absent, land_documents, upsert,
)
from tallyline.plans.staging import stage_content


def rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_ids_follow_key_order_across_buckets(spark):
    keys = spark.range(1000).select(F.format_string("k%04d", (F.lit(999) - F.col("id"))).alias("key"))
    numbered = assign_ids(keys, ["key"], start=10, buckets=4)
    got = rows(numbered, "key", "id")
    assert got == [(f"k{i:04d}", 11 + i) for i in range(1000)]


def test_upsert_overwrites_with_null_and_keeps_id(spark):
    target = spark.createDataFrame([(1, "a", "x"), (2, "b", "y")], "id long, key string, v string")
    batch = spark.createDataFrame([("a", None), ("c", "z")], "key string, v string")
    merged = upsert(target, batch, ["key"])
    assert rows(merged, "id", "key", "v") == [(1, "a", None), (2, "b", "y"), (3, "c", "z")]


def test_insert_if_absent_leaves_existing_rows(spark):
    target = spark.createDataFrame([(1, "a", "x")], "id long, key string, v string")
    batch = spark.createDataFrame([("a", "changed"), ("b", "new")], "key string, v string")
    assert rows(insert_if_absent(target, batch, ["key"]), "id", "key", "v") == [(1, "a", "x"), (2, "b", "new")]


def test_guarded_upsert_only_changes_ids_above_the_cursor(spark):
    stored = spark.createDataFrame([(4, "old4"), (6, "old6")], "id long, v string")
    batch = spark.createDataFrame([(3, "new3"), (4, "new4"), (6, "new6")], "id long, v string")
    merged = guarded_upsert(stored, batch, "id", cursor=5)
    assert rows(merged, "id", "v") == [(3, "new3"), (4, "old4"), (6, "new6")]


def test_content_keyed_values_ignore_key_order_and_number_spelling(spark):
    t0, t1 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    feed = spark.createDataFrame([(t1, '{"a":1,"b":2}'), (t0, '{"b": 2.0, "a": 1}'), (t1, '{"a":1,"b":3}'),
                                  (t0, 'not json')], "fetch_ts timestamp_ntz, body string")
    staged = stage_content(None, feed)
    assert rows(staged, "data", "load_ts", "update_ts") == [('{"a":1,"b":2}', t0, t1), ('{"a":1,"b":3}', t1, t1)]
    again = stage_content(staged, feed)
    assert rows(again, "id", "data", "load_ts", "update_ts") == rows(staged, "id", "data", "load_ts", "update_ts")


def test_older_snapshot_never_replaces_a_newer_one(spark):
    doc = "struct<v:string>"
    stored = spark.createDataFrame([(1, "o1", '{"v": "new"}', dt.datetime(2024, 1, 2), ("new",))],
                                   f"id long, object_id string, object_value string, update_ts timestamp_ntz, "
                                   f"object_doc {doc}")
    late = spark.createDataFrame([("o1", '{"v": "old"}', dt.datetime(2024, 1, 1), ("old",)),
                                  ("o2", '{"v": "b"}', dt.datetime(2024, 1, 1), ("b",))],
                                 f"object_id string, object_value string, update_ts timestamp_ntz, object_doc {doc}")
    merged = land_documents(stored, late)
    assert rows(merged, "id", "object_id", "object_value") == [(1, "o1", '{"v": "new"}'), (2, "o2", '{"v": "b"}')]


def test_append_with_identity_skips_loaded_source_ids(spark):
    batch = spark.createDataFrame([(5, "u5"), (2, "u2"), (9, "u2")], "source_id long, order_user_id string")
    first = append_with_identity(None, batch)
    assert rows(first, "id", "source_id", "order_user_id") == [(1, 2, "u2"), (2, 5, "u5"), (3, 9, "u2")]
    again = append_with_identity(first, batch)
    assert rows(again, "id", "source_id") == rows(first, "id", "source_id")


def test_changes_between_two_states(spark):
    schema = "k string, a int, b string"
    before = spark.createDataFrame([("x", 1, None), ("y", 1, "b"), ("z", 1, "b"), (None, 1, "b")], schema)
    after = spark.createDataFrame([("x", 1, None), ("y", 1, None), ("new", 1, "b"), (None, 1, "b")], schema)
    row = count_changes(before, after, ["k"], ["a", "b"]).first()
    assert row.asDict() == {"inserted": 1, "updated": 1, "removed": 1, "unchanged": 2}
    assert count_changes(before, before, ["k", "a", "b"], []).first()["unchanged"] == 4


def shuffles(df) -> list[str]:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.splitlines() if "Exchange" in line and "BroadcastExchange" not in line]


def test_numbered_rows_are_not_shuffled_again(spark):
    rows = spark.range(1000).select(F.col("id").alias("key"), F.lit("text").alias("payload"))
    numbered = assign_ids(rows, ["key"], start=5, buckets=7)
    assert not shuffles(numbered)
    assert [(r.key, r.id) for r in numbered.orderBy("key").collect()] == [(i, i + 6) for i in range(1000)]


def test_landed_documents_are_shuffled_once(spark):
    at = dt.datetime(2024, 1, 1)
    docs = spark.createDataFrame([("b", "x", at, ("1",)), ("a", "y", at, ("2",)), (None, "z", at, ("3",))],
                                 "object_id string, object_value string, update_ts timestamp_ntz, object_doc struct<n:string>")
    first = land_documents(None, docs)
    assert len(shuffles(first)) == 1
    stored = {(r.object_id, r.id) for r in first.collect()}
    assert stored == {(None, 1), ("a", 2), ("b", 3)}
    again = land_documents(first, docs.union(docs.select(F.lit("0"), "object_value", "update_ts", "object_doc").limit(1)))
    assert {(r.object_id, r.id) for r in again.collect()} == stored | {("0", 4)}
