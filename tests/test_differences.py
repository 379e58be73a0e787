"""Comparing a copy with its source, and mending it."""

from __future__ import annotations

import pytest

from tallyline.operators.differences import differing_ranges, mended, table_differences

SCHEMA = "k string, v string, n int"


@pytest.fixture(scope="module")
def source(spark):
    return spark.createDataFrame([(f"k{i}", f"v{i % 7}" if i % 5 else None, i) for i in range(5000)], SCHEMA)


def test_planted_differences_are_found_and_mended(spark, source):
    copy = (source.where("n not in (10, 11)").selectExpr("k", "if(n = 20, 'other', if(n = 25, 'now set', v)) v", "n")
            .unionByName(spark.createDataFrame([("k1-copy", "v1", 1)], SCHEMA)))
    found = table_differences(source, copy, "k", ["v", "n"])
    assert {(r.k, r.difference) for r in found.collect()} == {
        ("k10", "missing"), ("k11", "missing"), ("k20", "changed"), ("k25", "changed"), ("k1-copy", "extra")}
    assert differing_ranges(source, copy, "k", ["v", "n"]).count() <= 5
    right = mended(copy, found, "k")
    assert right.exceptAll(source).isEmpty() and source.exceptAll(right).isEmpty()


def test_equal_and_empty_tables(source):
    assert differing_ranges(source, source.repartition(3), "k", ["v", "n"]).isEmpty()
    assert table_differences(source, source.limit(0), "k", ["v", "n"]).where("difference = 'missing'").count() == 5000
    assert table_differences(source.limit(0), source, "k", ["v", "n"]).where("difference = 'extra'").count() == 5000
