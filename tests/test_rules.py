"""Row rules, repeated keys, orphans and typed conformance, each with a broken row, a sound one and a NULL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from tallyline.operators.merge import upsert
from tallyline.operators.quality import (
    RuleViolation, conform_types, orphan_rows, raise_on_violations, rule_violations, unique_violations,
)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_rules_name_the_rows_that_break_them(spark):
    df = spark.createDataFrame([("a", -1), ("b", 5), ("c", None)], "k string, n int")
    broken = rule_violations(df, F.col("k"), {"positive": F.col("n") > 0, "small": F.col("n") > -1})
    assert rows(broken) == [("a", "positive"), ("a", "small")]
    with pytest.raises(RuleViolation, match="positive"):
        raise_on_violations(broken, "load")
    raise_on_violations(broken.where("k = 'b'"), "load")


def test_null_keys_never_collide(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,), (None,)], "k string")
    assert rows(unique_violations(df, F.col("k"), "k")) == [("k", "a", 2)]
    merged = upsert(None, spark.createDataFrame([(None, 1), (None, 2), ("a", 3)], "k string, v int"), ["k"])
    assert merged.count() == merged.select("id").distinct().count() == 3


def test_orphans(spark):
    child = spark.createDataFrame([("x", "p1"), ("y", "p9"), ("z", None)], "c string, p string")
    parent = spark.createDataFrame([("p1",)], "id string")
    assert rows(orphan_rows(child, F.col("c"), F.col("p"), parent, "id", "p")) == [("p", "y", "p9")]


def test_integers_are_rounded_half_up(spark):
    df = spark.sql("select 2.5BD as n, 'a' as s union all select -2.5BD, null")
    target = StructType([StructField("n", IntegerType()), StructField("s", StringType())])
    assert {r["n"] for r in conform_types(df, target).collect()} == {3, -3}


def test_upsert_that_drops_absent_keys_keeps_ids(spark):
    target = spark.createDataFrame([(1, "a", "x"), (2, "b", "y")], "id long, key string, v string")
    batch = spark.createDataFrame([("b", "z"), ("c", "n")], "key string, v string")
    assert rows(upsert(target, batch, ["key"], drop_absent=True).select("id", "key", "v")) == [(2, "b", "z"), (3, "c", "n")]
