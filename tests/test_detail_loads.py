"""Detail loads when a later version breaks a rule or holds a number that is too large."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest

from tallyline.plans import detail
from tallyline.schemas import BONUS_OUTBOX, RESTAURANT_DOCS


def staged_orders(spark, date: dt.datetime):
    rows = [(1, "o1", (date,)), (2, "o2", (dt.datetime(2023, 5, 2),))]
    return spark.createDataFrame(rows, "id long, object_id string, object_doc struct<date:timestamp_ntz>")


def test_timestamp_goes_when_its_date_leaves_the_range(spark):
    first = detail.load_dm_timestamps(staged_orders(spark, dt.datetime(2023, 5, 1)))
    assert first.rows.count() == 2
    second = detail.load_dm_timestamps(staged_orders(spark, dt.datetime(2021, 5, 1)), first.rows)
    assert [r.order_key for r in second.rows.collect()] == ["o2"]
    assert [r.record_key for r in second.rejects.collect()] == ["o1"]


def test_product_goes_when_its_price_turns_negative(spark):
    def versions(*prices):
        menus = [("r1", "R", [("p1", "P", Decimal(p), None), ("p2", "Q", Decimal("1.00"), None)], dt.datetime(2024, 1, 1 + i))
                 for i, p in enumerate(prices)]
        return spark.createDataFrame(menus, RESTAURANT_DOCS)

    restaurants = spark.createDataFrame([(7, "r1")], "id long, restaurant_id string")
    first = detail.load_dm_products(versions("5.00"), restaurants)
    second = detail.load_dm_products(versions("5.00", "-5.00"), restaurants, first.rows)
    assert first.rows.count() == 2
    assert [(r.product_id, r.id) for r in second.rows.collect()] == [("p2", 2)]


def test_amounts_too_large_fail_the_load(spark):
    value = json.dumps({"delivery_id": "d1", "rate": 5, "sum": 3 * 10**16, "tip_sum": 0})
    at = dt.datetime(2024, 1, 1)
    staged = spark.createDataFrame([(value, at, at)], "data string, load_ts timestamp_ntz, update_ts timestamp_ntz")
    with pytest.raises(Exception, match="NUMERIC_VALUE_OUT_OF_RANGE"):
        detail.decode_deliveries(staged).select("sum").collect()
    line = {"product_id": "p", "price": 10**16, "quantity": 1, "bonus_payment": 0, "bonus_grant": 0}
    event = (1, at, "bonus_transaction", json.dumps({"order_id": "o", "product_payments": [line]}))
    with pytest.raises(Exception, match="NUMERIC_VALUE_OUT_OF_RANGE"):
        detail.sale_lines(spark.createDataFrame([event], BONUS_OUTBOX)).select("price").collect()


def test_text_that_is_no_number_still_reads_as_missing(spark):
    at = dt.datetime(2024, 1, 1)
    staged = spark.createDataFrame([('{"delivery_id":"d1","sum":"4.5"}', at, at)],
                                   "data string, load_ts timestamp_ntz, update_ts timestamp_ntz")
    row = detail.decode_deliveries(staged).first()
    assert (row["sum"], row.rate) == (Decimal("4.5"), None)


def test_sale_lines_are_decoded_without_a_shuffle(spark):
    at = dt.datetime(2024, 1, 1)
    line = {"product_id": "p", "price": "2.50", "quantity": 1, "bonus_payment": 0, "bonus_grant": 0}
    # Events made up for the test; the second holds a line whose price is no number.
    values = [[line, line], [line, {**line, "price": "dear"}]]
    events = [(i, at, "bonus_transaction", json.dumps({"order_id": "o", "product_payments": v})) for i, v in enumerate(values)]
    lines = detail.sale_lines(spark.createDataFrame(events, BONUS_OUTBOX))
    assert "Exchange" not in lines._jdf.queryExecution().executedPlan().toString()
    assert [(r.event_id, r.pos, r.price) for r in lines.collect()] == [(0, 0, Decimal("2.5")), (0, 1, Decimal("2.5"))]


def test_menu_of_versions_of_the_same_time_is_that_of_the_greatest_text(spark):
    at = dt.datetime(2024, 1, 1)
    menus = [("r1", name, [("p1", product, Decimal("1.00"), None)], at) for name, product in
             (("B", "from b"), ("C", "from c"), ("A", "from a"))]
    # The text begins with the document's id and its menu.
    found = detail.menu_items(spark.createDataFrame(menus, RESTAURANT_DOCS)).collect()
    assert [(r.product_id, r.product_name, r.active_from) for r in found] == [("p1", "from c", at)]
