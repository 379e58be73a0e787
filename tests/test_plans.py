"""Plan checks: no Python UDF, no cartesian product, no window over the whole input, pushed filters."""

from __future__ import annotations

import tempfile

import pytest

from tallyline.plans import detail, marts, staging
from tallyline.plans.refresh import WarehouseRefresh
from tallyline.schemas import ORDER_DOCS
from tallyline.sources.tables import SourceTables
from tallyline.sources.warehouse import Warehouse

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def loaded(spark, small_dir):
    refresh = WarehouseRefresh(SourceTables(spark, small_dir), Warehouse(spark, tempfile.mkdtemp(prefix="plans-")),
                               quarantine=True)
    refresh.run()
    return refresh


def test_detail_and_mart_plans_stay_in_the_jvm(loaded):
    wh = loaded.wh
    frames = {
        "dm_orders": detail.load_dm_orders(wh.read("stg", "ordersystem_orders"),
                                           detail.latest_deliveries(wh.read("stg", "deliveries")),
                                           wh.read("dds", "dm_users"), wh.read("dds", "dm_restaurants"),
                                           wh.read("dds", "dm_timestamps"), wh.read("dds", "dm_deliveries"),
                                           wh.read("dds", "dm_orders")).rows,
        "fct_product_sales": detail.load_fct_product_sales(wh.read("stg", "bonussystem_events"),
                                                           wh.read("dds", "dm_orders"),
                                                           wh.read("dds", "dm_products"),
                                                           wh.read("dds", "fct_product_sales")).rows,
        "settlement": marts.settlement_report(wh.read("dds", "fct_product_sales"), wh.read("dds", "dm_orders"),
                                              wh.read("dds", "dm_restaurants")).rows,
        "payouts": marts.courier_payouts(wh.read("dds", "fct_delivery"), wh.read("dds", "dm_deliveries"),
                                         wh.read("dds", "dm_courier")).rows,
    }
    for name, df in frames.items():
        text = plan_text(df)
        for op in FORBIDDEN:
            assert op not in text, f"{name} plans {op}"
        for line in text.splitlines():
            if "Window [" in line:
                assert "_key_bucket" in line, f"{name} has a window not partitioned by key bucket"


def test_cursor_filter_and_columns_reach_the_scan(spark, small_dir):
    from pyspark.sql import functions as F
    docs = SourceTables(spark, small_dir).order_docs()
    batch = staging.canonical_documents(docs.where(F.col("update_ts") > F.lit("2025-01-01").cast("timestamp_ntz")),
                                        ORDER_DOCS)
    text = plan_text(batch)
    assert "PushedFilters: [IsNotNull(update_ts), GreaterThan(update_ts" in text
    fees = SourceTables(spark, small_dir).delivery_feed().select("body")
    assert "ReadSchema: struct<body:string>" in plan_text(fees)


def test_documents_move_before_their_text_is_written(spark, small_dir):
    text = plan_text(staging.latest_documents(SourceTables(spark, small_dir).order_docs(), ORDER_DOCS))
    assert [line for line in text.splitlines() if "Exchange" in line and "hashpartitioning(_id" in line]
    assert text.count("Exchange") == 1


def test_menu_items_do_not_carry_the_text_of_their_version(spark, small_dir):
    text = plan_text(detail.menu_items(SourceTables(spark, small_dir).restaurant_docs()))
    grouped = [line for line in text.splitlines() if "Aggregate(" in line]
    assert grouped and not [line for line in grouped if "object_value" in line]
