"""Column functions: fee tiers, rounding, canonical JSON text."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tallyline.functions.jsontext import document_text, value_text
from tallyline.functions.money import mean_half_up, tiered_fee, whole
from tallyline.functions.timefmt import round_to_second


def test_fee_tiers_on_band_edges(spark):
    cases = [("3.99", "2000", "100.00"), ("3.99", "2001", "100.05"), ("4", "2142", "150.00"),
             ("4", "2143", "150.01"), ("4.5", "2187", "175.00"), ("4.89", "2188", "175.04"),
             ("4.9", "2000", "200.00"), ("4.9", "2001", "200.10")]
    df = spark.createDataFrame([(Decimal(r), Decimal(s)) for r, s, _ in cases], "rate decimal(10,4), amount decimal(10,2)")
    got = [row[0] for row in df.select(tiered_fee(F.col("rate"), F.col("amount"))).collect()]
    assert got == [Decimal(f) for _, _, f in cases]


def test_fee_is_null_for_null_inputs(spark):
    df = spark.createDataFrame([(None, 2000), (4, None)], "rate int, amount int")
    assert [r[0] for r in df.select(tiered_fee(F.col("rate"), F.col("amount"))).collect()] == [None, None]


def test_mean_rounds_once_half_up(spark):
    # 100 ratings averaging 4.005 exactly, and ratings whose mean is just below 4.005.
    exact = spark.createDataFrame([(801, 200)], "total long, n long")
    below = spark.createDataFrame([(400499, 100000)], "total long, n long")
    assert exact.select(mean_half_up(F.col("total"), F.col("n"))).first()[0] == Decimal("4.01")
    assert below.select(mean_half_up(F.col("total"), F.col("n"))).first()[0] == Decimal("4.00")


def test_whole_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(Decimal("4.5"),), (Decimal("600.10"),), (Decimal("2500.5"),), (Decimal("-4.5"),)],
                               "x decimal(24,8)")
    assert [r[0] for r in df.select(whole(F.col("x"))).collect()] == [5, 600, 2501, -5]


def test_round_to_second_rounds_half_up(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 10, 0, 0, 500000),),
                                (dt.datetime(2024, 1, 1, 10, 0, 0, 499999),)], "ts timestamp_ntz")
    got = [r[0] for r in df.select(round_to_second(F.col("ts"))).collect()]
    assert got == [dt.datetime(2024, 1, 1, 10, 0, 1), dt.datetime(2024, 1, 1, 10, 0, 0)]


def test_value_text_ignores_key_order_spacing_and_number_spelling(spark):
    df = spark.createDataFrame([('{"a":1,"b":2}',), ('{ "b": 2.0, "a": 1 }',), ('{"n": "\\u0432"}',),
                                ('{"a":1,"a":2}',), ('{"a":',)], "s string")
    got = [r[0] for r in df.select(value_text(F.col("s"))).collect()]
    assert got[0] == got[1] == '{"a":1,"b":2}'
    assert got[2] == '{"n":"в"}'
    assert got[3] is None and got[4] is None


def test_document_text_form(spark):
    df = spark.createDataFrame(
        [("x1", Decimal("250.00"), Decimal("100.10"), dt.datetime(2024, 3, 1, 12, 0, 0, 250000), None,
          [("p1", "Тест \"q\"", 2)])],
        "_id string, b decimal(12,2), a decimal(12,2), ts timestamp_ntz, z string, "
        "items array<struct<name:string,id:string,n:int>>")
    text = df.select(document_text(df.schema)).first()[0]
    assert text == ('{"_id": "x1", "a": 100.1, "b": 250, "items": [{"id": "Тест \\"q\\"", "n": 2, "name": "p1"}], '
                    '"ts": "2024-03-01 12:00:00", "z": null}')


def test_number_spelling_does_not_matter(spark):
    same = ['{"a": 1.5e3, "b": "1.5e3"}', '{"b":"1.5e3","a":1500}', '{"a":1500.0,"b":"1.5e3"}', '{"a":15E+2,"b":"1.5e3"}']
    broken = ["01e5", "1e5.3", '{"a": "1e5', "1e"]
    df = spark.createDataFrame([(t,) for t in same + broken], "t string")
    found = [r[0] for r in df.select(value_text(F.col("t"))).collect()]
    assert found == ['{"a":1500,"b":"1.5e3"}'] * len(same) + [None] * len(broken)
