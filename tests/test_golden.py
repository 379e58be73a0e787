"""A small scenario through every layer, against results worked out by hand.

All names, ids, prices and times below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json
import tempfile
from decimal import Decimal

import pytest

from tallyline import jobs
from tallyline.plans.refresh import WarehouseRefresh
from tallyline.schemas import CDM, SOURCES
from tallyline.sources.tables import SourceTables
from tallyline.sources.warehouse import Warehouse
from tallyline.streaming.marts import stream_courier_payouts

D = Decimal
T0 = dt.datetime(2024, 1, 1)

MENUS = {"r1": ("Alpha", [("p1", "Soup", D("100.10")), ("p2", "Pie", D("250.00"))]),
         "r2": ("Beta", [("p3", "Tea", D("80.00"))])}

# order: user, restaurant, date, final status, lines (product, price, quantity, paid, granted)
ORDERS = {
    "o1": ("u1", "r1", dt.datetime(2024, 3, 1, 12, 0), "CLOSED",
           [("p1", "100.10", 1, "10", "5"), ("p2", "250", 2, "0", "25")]),
    "o2": ("u2", "r1", dt.datetime(2024, 3, 1, 18, 30), "CLOSED", [("p2", "250", 1, "50", "10")]),
    "o3": ("u1", "r2", dt.datetime(2024, 3, 2, 9, 0), "CANCELLED", [("p3", "80", 1, "0", "4")]),
    "o4": ("u2", "r2", dt.datetime(2024, 3, 31, 23, 50), "CLOSED", [("p3", "80", 3, "0", "12")]),
    "o5": ("u1", "r1", dt.datetime(2024, 3, 5, 10, 0), "CLOSED", None),
}

# delivery: order, courier, address, time, rate, sum, tip (as the API spells them)
DELIVERIES = {
    "d1": ("o1", "c1", "A", "2024-03-01 12:00:00.25", "3", "600.10", "50"),
    "d2": ("o2", "c1", "B", "2024-03-01 18:30:00", "4.5", "2500.5", "10"),
    "d3": ("o3", "c1", "A", "2024-03-02 09:00:00", "4", "3000", "0"),
    "d4": ("o4", "c1", "B", "2024-04-01 00:10:00", "5", "240", "15"),
    "d5": ("o5", "c2", "A", "2024-03-05 10:00:00", "4", "1000", "33"),
}


def _sources(spark) -> str:
    folder = tempfile.mkdtemp(prefix="golden-")
    hour = dt.timedelta(hours=1)
    orders = []
    for oid, (user, rest, date, status, _) in ORDERS.items():
        statuses = [("OPEN", date - hour), (status, date)]
        if oid == "o2":
            statuses.reverse()
        orders.append((oid, date, (user,), (rest,), [], statuses, status, D("0"), D("0"), D("0"), D("0"), date))
    restaurants = [(rid, name, [(p, pname, price, None) for p, pname, price in menu], T0)
                   for rid, (name, menu) in MENUS.items()]
    users = [("u1", "first", "First User", T0, T0), ("u2", "second", "Second User", T0, T0)]
    events = []
    for i, (oid, (user, _, date, _, lines)) in enumerate(list(ORDERS.items()) + [("o999", ORDERS["o1"])]):
        if lines is None:
            continue
        # p1's price is a quoted number; o4's lines arrive as a string holding the array.
        payments = [{"product_id": p, "price": D(price) if p == "p1" else float(price), "quantity": q,
                     "bonus_payment": paid, "bonus_grant": granted} for p, price, q, paid, granted in lines]
        lines_value = json.dumps(payments, default=str) if oid == "o4" else payments
        value = json.dumps({"user_id": user, "order_id": oid, "product_payments": lines_value}, default=str)
        events.append((i + 1, date, "bonus_transaction", value))
    events.append((100, T0, "user_rank", json.dumps({"user_id": "u1", "rank_id": 1})))
    couriers = [(T0, json.dumps({"_id": "c1", "name": "Courier One"})),
                (T0, json.dumps({"name": "Courier Two", "_id": "c2"}))]
    deliveries = []
    for did, (oid, cid, addr, ts, rate, amount, tip) in DELIVERIES.items():
        body = (f'{{"order_id": "{oid}", "delivery_id": "{did}", "courier_id": "{cid}", "address": "{addr}", '
                f'"delivery_ts": "{ts}", "rate": {rate}, "sum": {amount}, "tip_sum": {tip}}}')
        deliveries.append((dt.datetime(2024, 4, 2), body))
    tables = {
        "order_docs": orders, "restaurant_docs": restaurants, "user_docs": users,
        "bonus_users": [(1, "u1"), (2, "u2")], "bonus_ranks": [(1, "Starter", D("0"), D("0"))],
        "bonus_outbox": events, "courier_feed": couriers, "delivery_feed": deliveries,
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, SOURCES[name]).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture(scope="module")
def warehouse(spark):
    folder = _sources(spark)
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="golden-wh-"))
    WarehouseRefresh(SourceTables(spark, folder), wh, quarantine=True).run()
    return wh


def test_settlement_report(warehouse):
    cols = ["restaurant_name", "settlement_date", "orders_count", "orders_total_sum", "orders_bonus_payment_sum",
            "orders_bonus_granted_sum", "order_processing_fee", "restaurant_reward_sum"]
    got = sorted(tuple(r) for r in warehouse.read("cdm", "dm_settlement_report").select(*cols).collect())
    assert got == [
        ("Alpha", dt.date(2024, 3, 1), 2, D("850.10"), D("60.00"), D("40.00"), D("212.53"), D("577.58")),
        ("Beta", dt.date(2024, 3, 31), 1, D("240.00"), D("0.00"), D("12.00"), D("60.00"), D("180.00")),
    ]


def test_courier_payouts(warehouse):
    cols = ["courier_name", "settlement_year", "settlement_month", "orders_count", "orders_total_sum", "rate_avg",
            "order_processing_fee", "courier_order_sum", "courier_tips_sum", "courier_reward_sum"]
    got = sorted(tuple(r) for r in warehouse.read("cdm", "courier_payouts").select(*cols).collect())
    assert got == [
        ("Courier One", 2024, 3, 3, D("6101.00"), D("4.00"), D("1525.25"), D("560.10"), D("60.00"), D("617.10")),
        ("Courier One", 2024, 4, 1, D("240.00"), D("5.00"), D("60.00"), D("200.00"), D("15.00"), D("214.25")),
        ("Courier Two", 2024, 3, 1, D("1000.00"), D("4.00"), D("250.00"), D("150.00"), D("33.00"), D("181.35")),
    ]


def test_stored_delivery_amounts_round_half_away_from_zero(warehouse):
    got = {r.delivery_key: (r.rate, r.sum) for r in warehouse.read("dds", "fct_delivery").collect()}
    assert got["d1"] == (3, 600) and got["d2"] == (5, 2501)


def test_unknown_order_sales_are_dropped_and_statuses_newest_first_resolve(warehouse):
    orders = {r.order_key: r.order_status for r in warehouse.read("dds", "dm_orders").collect()}
    assert orders == {"o1": "CLOSED", "o2": "CLOSED", "o3": "CANCELLED", "o4": "CLOSED", "o5": "CLOSED"}
    sales = warehouse.read("dds", "fct_product_sales").select("order_key").distinct().collect()
    assert sorted(r.order_key for r in sales) == ["o1", "o2", "o3", "o4"]


def _built(spark, folder, warehouse=None):
    wh = warehouse or Warehouse(spark, tempfile.mkdtemp(prefix="golden-wh-"))
    WarehouseRefresh(SourceTables(spark, folder), wh, mart_mode="replace", quarantine=True).run()
    return wh


def _without_ids(df):
    return sorted(str(r) for r in df.select(*[c for c in df.columns if c != "id" and not c.endswith("_id")]).collect())


def test_rows_that_a_later_version_makes_invalid_leave_every_table(spark):
    folder, later = _sources(spark), T0 + dt.timedelta(days=400)
    wh = _built(spark, folder)
    ids = {r["order_key"]: r["id"] for r in wh.read("dds", "dm_orders").collect()}
    # Delivery d2 loses its rating, and user u1 the login, so that orders o1, o3 and o5 no longer resolve.
    body = json.dumps({"order_id": "o2", "delivery_id": "d2", "courier_id": "c1", "address": "B", "rate": None,
                       "delivery_ts": "2024-03-01 18:30:00", "sum": 2500.5, "tip_sum": 10})
    for name, row in (("delivery_feed", (later, body)), ("user_docs", ("u1", None, "First User", T0, later))):
        spark.createDataFrame([row], SOURCES[name]).write.mode("append").parquet(f"{folder}/{name}.parquet")
    _built(spark, folder, wh)
    fresh = _built(spark, folder)
    for layer, table in (("dds", "dm_users"), ("dds", "dm_orders"), ("dds", "fct_delivery"), ("dds", "fct_product_sales"),
                         ("cdm", "courier_payouts"), ("cdm", "dm_settlement_report")):
        assert _without_ids(wh.read(layer, table)) == _without_ids(fresh.read(layer, table)), table
    kept = {r["order_key"]: r["id"] for r in wh.read("dds", "dm_orders").collect()}
    assert kept == {k: ids[k] for k in ("o2", "o4")}


def test_streams_read_sources_that_are_folders_of_part_files(spark):
    folder = _sources(spark)
    for name in ("delivery_feed", "courier_feed", "order_docs", "bonus_outbox"):
        # A second part file that repeats the first changes no mart.
        spark.read.parquet(f"{folder}/{name}.parquet").write.mode("append").parquet(f"{folder}/{name}.parquet")
    batch = _built(spark, folder)
    assert _without_ids(jobs.streaming_courier_payouts(spark, folder)) == _without_ids(
        batch.read("cdm", "courier_payouts").select(*CDM["courier_payouts"].fieldNames()))
    assert _without_ids(jobs.streaming_settlement_report(spark, folder)) == _without_ids(
        batch.read("cdm", "dm_settlement_report").select(*CDM["dm_settlement_report"].fieldNames()))


def test_a_replayed_micro_batch_ends_in_the_same_mart(spark, monkeypatch):
    folder, checkpoint = _sources(spark), tempfile.mkdtemp(prefix="golden-ck-")
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="golden-wh-"))
    refresh = WarehouseRefresh(SourceTables(spark, folder), wh, quarantine=True)
    with monkeypatch.context() as stopped:
        # Stop after the detail tables are written and before the mart is.
        stopped.setattr(refresh, "run_marts", lambda *a, **k: 1 / 0)
        with pytest.raises(Exception, match="division by zero"):
            stream_courier_payouts(spark, folder, refresh, checkpoint)
    found = stream_courier_payouts(spark, folder, refresh, checkpoint)
    assert _without_ids(found) == _without_ids(_built(spark, folder).read("cdm", "courier_payouts"))
