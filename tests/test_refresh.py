"""Whole refreshes: reruns, incremental runs, crashes between rows and cursor."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

import pytest

from tallyline import jobs
from tallyline.operators.quality import RuleViolation
from tallyline.plans.refresh import WarehouseRefresh
from tallyline.schemas import LAYERS, SOURCES
from tallyline.sources.tables import SourceTables
from tallyline.sources.warehouse import Warehouse


def snapshot(wh: Warehouse) -> dict:
    out = {}
    for layer, tables in LAYERS.items():
        for table in tables:
            if table == "srv_wf_settings" and layer == "dds":
                continue
            df = wh.read(layer, table)
            cols = [c for c in df.columns if c != "object_doc"]
            out[(layer, table)] = sorted(tuple(r) for r in df.select(*cols).collect())
    return out


def test_rerun_changes_nothing(spark, small_dir):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="refresh-"))
    WarehouseRefresh(SourceTables(spark, small_dir), wh, quarantine=True).run()
    first = snapshot(wh)
    WarehouseRefresh(SourceTables(spark, small_dir), wh, quarantine=True).run()
    assert snapshot(wh) == first


def test_two_incremental_runs_equal_one_on_natural_keys(spark, small_dir):
    cut = dt.datetime(2025, 1, 1)
    inc = Warehouse(spark, tempfile.mkdtemp(prefix="refresh-inc-"))
    WarehouseRefresh(SourceTables(spark, small_dir, cut), inc, quarantine=True).run()
    first_ids = {r.object_id: r.id for r in inc.read("stg", "ordersystem_orders").collect()}
    WarehouseRefresh(SourceTables(spark, small_dir), inc, quarantine=True).run()
    full = Warehouse(spark, tempfile.mkdtemp(prefix="refresh-full-"))
    WarehouseRefresh(SourceTables(spark, small_dir), full, quarantine=True).run()
    for table, cols in [("ordersystem_orders", ["object_id", "object_value", "update_ts"]),
                        ("deliveries", ["data", "load_ts", "update_ts"]),
                        ("bonussystem_events", ["id", "event_ts", "event_type", "event_value"])]:
        a = sorted(tuple(r) for r in inc.read("stg", table).select(*cols).collect())
        b = sorted(tuple(r) for r in full.read("stg", table).select(*cols).collect())
        assert a == b, table
    later_ids = {r.object_id: r.id for r in inc.read("stg", "ordersystem_orders").collect()}
    assert all(later_ids[k] == v for k, v in first_ids.items())
    payout_cols = ["id_courier", "settlement_year", "settlement_month", "orders_count", "orders_total_sum",
                   "courier_reward_sum"]
    a = sorted(tuple(r) for r in inc.read("cdm", "courier_payouts").select(*payout_cols).collect())
    b = sorted(tuple(r) for r in full.read("cdm", "courier_payouts").select(*payout_cols).collect())
    assert set(b) <= set(a)


def test_resume_after_crash_moves_no_id(spark, small_dir):
    report = {r.table_name: r for r in jobs.resume_after_failed_load(spark, small_dir).collect()}
    assert len(report) == 8
    for row in report.values():
        assert row.moved_ids == 0
        assert row.distinct_keys == row.row_count


def test_capped_document_batches_equal_one_batch(spark, small_dir):
    runs = jobs.document_batches_until_caught_up(spark, small_dir, cap=300).collect()
    total = SourceTables(spark, small_dir).order_docs().count()
    assert sum(r.rows_read for r in runs) == total
    assert runs[-1].rows_read == 0 and len(runs) >= 3


def test_rank_runs_take_one_rank_each(spark, small_dir):
    runs = jobs.rank_catch_up_runs(spark, small_dir).collect()
    n = SourceTables(spark, small_dir).bonus_ranks().count()
    assert len(runs) == n + 1
    assert [r.rows_read for r in runs] == [1] * n + [0]


def test_a_broken_rule_fails_the_load_unless_quarantine_is_chosen(spark):
    ranks = spark.createDataFrame([(1, "Gold", Decimal(5), Decimal(0)), (2, "Odd", Decimal(-1), Decimal(0))],
                                  SOURCES["bonus_ranks"])
    sources = SourceTables(spark, "", given={"bonus_ranks": ranks})
    strict = WarehouseRefresh(sources, Warehouse(spark, tempfile.mkdtemp(prefix="refresh-strict-")))
    with pytest.raises(RuleViolation, match="rank_percent_non_negative"):
        strict.stage_ranks()
    assert not strict.wh.exists("stg", "bonussystem_ranks") and strict.settings() == {}
    lenient = WarehouseRefresh(sources, Warehouse(spark, tempfile.mkdtemp(prefix="refresh-lenient-")), quarantine=True)
    lenient.stage_ranks()
    assert [r.id for r in lenient.wh.read("stg", "bonussystem_ranks").collect()] == [1]
    assert [r.record_key for r in lenient.wh.read("quarantine", "ranks").collect()] == ["2"]


def test_what_an_incremental_refresh_changed(spark, small_dir):
    changes = {r.table_name: r for r in jobs.incremental_warehouse_refresh(spark, small_dir).collect()}
    assert len(changes) == 21
    orders = SourceTables(spark, small_dir).order_docs().select("_id").distinct().count()
    row = changes["ordersystem_orders"]
    assert row.inserted > 0 and row.removed == 0 and row.inserted + row.updated + row.unchanged == orders
    assert changes["bonussystem_users"].inserted == 0
