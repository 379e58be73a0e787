"""The warehouse refresh: sources to staging to detail to marts, with cursors and audits.

``WarehouseRefresh`` runs the loads against a ``Warehouse`` store:

- Staging: each source lands its new rows by its own cursor (documents by
  change time in capped batches, ranks and bonus users by id, the outbox by a
  guarded full rescan, feed records by content). Rows are written first and the
  cursor last, and every merge is idempotent, so a run that crashes between
  the two is repaired by simply running again. The three source systems load
  in parallel threads; one failing source does not undo the others.
- Detail: the eleven loads run in dependency order against all of staging,
  each followed by an audit row with its source's latest change time.
- Marts: both marts are recomputed over all detail rows and merged into the
  stored mart on their grain (or replace it).

Every table written is read back from the store, so later steps start from
Parquet rather than a long lineage, and a lost executor only recomputes work
since the last write.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import threading
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.operators.cursors import (
    ID_CURSOR_START, OFFSET_CURSOR_START, TIME_CURSOR_START, read_settings, save_cursor, settings_rows,
)
from tallyline.operators.merge import upsert
from tallyline.operators.quality import RuleViolation, raise_on_violations
from tallyline.plans import detail, marts, staging
from tallyline.schemas import ORDER_DOCS, RESTAURANT_DOCS, USER_DOCS
from tallyline.sources.cursor_scans import capped_document_scan, document_cursor_scan, id_cursor_batch_scan, id_cursor_scan, outbox_scan
from tallyline.sources.tables import SourceTables
from tallyline.session import shared_dir
from tallyline.sources.warehouse import Warehouse

# Staging table, source table and workflow key of each staging load.
STAGING_LOADS = {
    "ordersystem_restaurants": ("restaurant_docs", "ordersystem_restaurants_origin_to_stg_workflow"),
    "ordersystem_users": ("user_docs", "ordersystem_users_origin_to_stg_workflow"),
    "ordersystem_orders": ("order_docs", "ordersystem_orders_origin_to_stg_workflow"),
    "bonussystem_ranks": ("bonus_ranks", "example_ranks_origin_to_stg_workflow"),
    "bonussystem_users": ("bonus_users", "example_users_origin_to_stg_workflow"),
    "bonussystem_events": ("bonus_outbox", "example_events_origin_to_stg_workflow"),
    "couriers": ("courier_feed", "couriers_origin_to_stg_workflow"),
    "deliveries": ("delivery_feed", "deliveries_origin_to_stg_workflow"),
}

# Source systems whose loads run side by side.
SOURCE_SYSTEMS = {
    "order_system": ["ordersystem_restaurants", "ordersystem_users", "ordersystem_orders"],
    "bonus_system": ["bonussystem_ranks", "bonussystem_users", "bonussystem_events"],
    "delivery_system": ["couriers", "deliveries"],
}

# Detail loads in dependency order: table, audit workflow key, staging source and its change-time column.
DETAIL_LOADS = [
    ("dm_users", "dm_users", "ordersystem_users", "update_ts"),
    ("dm_restaurants", "dm_restaurants", "ordersystem_restaurants", "update_ts"),
    ("dm_timestamps", "dm_timestamps", "ordersystem_orders", "update_ts"),
    ("dm_courier", "dm_courier", "couriers", "update_ts"),
    ("dm_delivery_address", "dm_delivery_address", "deliveries", "update_ts"),
    ("dm_delivery_ts", "dm_delivery_ts", "deliveries", "update_ts"),
    ("dm_products", "dm_product", "ordersystem_restaurants", "update_ts"),
    ("dm_deliveries", "dm_deliveries", "deliveries", "update_ts"),
    ("dm_orders", "dm_orders", "ordersystem_orders", "update_ts"),
    ("fct_product_sales", "fct_product_sales", "bonussystem_events", "event_ts"),
    ("fct_delivery", "fct_delivery", "deliveries", "update_ts"),
]

DETAIL_DEPENDS = {
    "dm_products": ["dm_restaurants"],
    "dm_deliveries": ["dm_courier", "dm_delivery_ts", "dm_delivery_address"],
    "fct_delivery": ["dm_deliveries"],
    "dm_orders": ["dm_users", "dm_restaurants", "dm_timestamps", "dm_deliveries"],
    "fct_product_sales": ["dm_orders", "dm_products"],
}

MART_KEYS = {
    "dm_settlement_report": ["restaurant_id", "settlement_date"],
    "courier_payouts": ["courier_id", "settlement_year", "settlement_month"],
}

PAGE_SIZE = 50
DEFAULT_DOCUMENT_CAP = 10_000
DEFAULT_RUN_TS = dt.datetime(2026, 1, 1)
_CURSOR_FMT = "%Y-%m-%d %H:%M:%S.%f"


def _parse_cursor_ts(text: str) -> dt.datetime:
    return dt.datetime.strptime(text, _CURSOR_FMT)


def _fmt_cursor_ts(value: dt.datetime) -> str:
    return value.strftime(_CURSOR_FMT)


def _round_second(value: dt.datetime | None) -> dt.datetime | None:
    if value is None:
        return None
    base = value.replace(microsecond=0)
    return base + dt.timedelta(seconds=1) if value.microsecond >= 500_000 else base


def detail_closure(tables: Iterable[str]) -> list[str]:
    """The detail tables needed to build ``tables``, in load order."""
    wanted: set[str] = set()
    stack = list(tables)
    while stack:
        t = stack.pop()
        if t not in wanted:
            wanted.add(t)
            stack.extend(DETAIL_DEPENDS.get(t, []))
    return [t for t, *_ in DETAIL_LOADS if t in wanted]


def detail_levels(tables: list[str]) -> list[list[str]]:
    """Group detail loads into levels whose members depend only on earlier levels."""
    done: set[str] = set()
    levels: list[list[str]] = []
    pending = list(tables)
    while pending:
        ready = [t for t in pending if all(d in done or d not in tables for d in DETAIL_DEPENDS.get(t, []))]
        levels.append(ready)
        done.update(ready)
        pending = [t for t in pending if t not in ready]
    return levels


def staging_for(detail_tables: Iterable[str]) -> list[str]:
    """The staging tables the given detail loads read."""
    needs = {
        "dm_users": ["ordersystem_users"], "dm_restaurants": ["ordersystem_restaurants"],
        "dm_timestamps": ["ordersystem_orders"], "dm_products": ["ordersystem_restaurants"],
        "dm_courier": ["couriers"], "dm_delivery_address": ["deliveries"], "dm_delivery_ts": ["deliveries"],
        "dm_deliveries": ["deliveries"], "fct_delivery": ["deliveries"],
        "dm_orders": ["ordersystem_orders", "deliveries"], "fct_product_sales": ["bonussystem_events"],
    }
    out: list[str] = []
    for t in detail_tables:
        for s in needs[t]:
            if s not in out:
                out.append(s)
    return [s for s in STAGING_LOADS if s in out]


@dataclass
class StagingRun:
    """What one staging load did: rows read per batch and the cursor after each batch."""

    table: str
    batches: list[tuple[int, object]] = field(default_factory=list)
    error: str | None = None


class WarehouseRefresh:
    """One warehouse and the sources that feed it.

    A load whose rows break a rule fails before it writes. With ``quarantine``
    it leaves those rows out instead and stores them in the quarantine tables.
    """

    def __init__(self, sources: SourceTables, warehouse: Warehouse, *, document_cap: int | None = None,
                 rank_batch: int | None = None, quarantine: bool = False, run_ts: dt.datetime = DEFAULT_RUN_TS,
                 mart_mode: str = "merge"):
        self.sources = sources
        self.wh = warehouse
        self.spark = warehouse.spark
        self.document_cap = document_cap
        self.rank_batch = rank_batch
        self.quarantine = quarantine
        self.run_ts = run_ts
        self.mart_mode = mart_mode
        self._settings_lock = threading.Lock()

    # ------------------------------------------------------------ cursors
    def settings(self, layer: str = "stg") -> dict[str, dict]:
        rows = self.wh.read(layer, "srv_wf_settings").collect()
        return {r[0]: json.loads(r[1]) for r in rows}

    def cursor(self, workflow_key: str, name: str, default):
        return read_settings(self.wh.read_or_none("stg", "srv_wf_settings"), workflow_key).get(name, default)

    def save_cursor(self, workflow_key: str, values: dict, layer: str = "stg") -> None:
        with self._settings_lock:
            stored = self.wh.read_or_none(layer, "srv_wf_settings")
            self.wh.write(layer, "srv_wf_settings", save_cursor(stored, self.spark, workflow_key, values))

    # ------------------------------------------------------------ staging loads
    def stage_documents(self, table: str, *, crash_before_cursor: bool = False) -> StagingRun:
        """Land documents in capped batches by change time until caught up."""
        source_name, wf = STAGING_LOADS[table]
        schema = {"ordersystem_orders": ORDER_DOCS, "ordersystem_restaurants": RESTAURANT_DOCS,
                  "ordersystem_users": USER_DOCS}[table]
        src = self.sources.read(source_name)
        run = StagingRun(table)
        cursor = _parse_cursor_ts(self.cursor(wf, "last_loaded_ts", TIME_CURSOR_START))
        if self.document_cap is None:
            batch, cut = document_cursor_scan(src, cursor)
            if cut is None:
                run.batches.append((0, cursor))
                return run
            rows_read = batch.count()
            self.wh.merge("stg", table, "object_id", batch.select("_id"),
                          lambda part, whole: staging.stage_documents(part, batch, schema, whole))
            self._after_documents(run, wf, batch, rows_read, cut, crash_before_cursor)
            return run
        while True:
            started = cursor
            for batch, rows_read, cut in capped_document_scan(src, cursor, self.document_cap):
                self.wh.land("stg", table, staging.untold_documents(batch, schema), cut)
                self._after_documents(run, wf, batch, rows_read, cut, crash_before_cursor)
                if crash_before_cursor:
                    return run
                cursor = cut
            if cursor == started:
                self.wh.merge_landed("stg", table)
                run.batches.append((0, cursor))
                return run

    def _after_documents(self, run: StagingRun, workflow_key: str, batch: DataFrame, rows_read: int, cut: dt.datetime,
                         crash_before_cursor: bool) -> None:
        """What follows once a batch of documents is staged: the log of restaurant versions, then the cursor."""
        if run.table == "ordersystem_restaurants":
            self._log_restaurant_versions(batch)
        if not crash_before_cursor:
            self.save_cursor(workflow_key, {"last_loaded_ts": _fmt_cursor_ts(cut)})
        run.batches.append((rows_read, None if crash_before_cursor else cut))

    def _log_restaurant_versions(self, batch: DataFrame) -> None:
        """Keep every restaurant version landed: product history needs menus the latest version dropped."""
        stored = self.wh.read_or_none("log", "restaurant_versions")
        versions = batch.select(*[f"`{f.name}`" for f in RESTAURANT_DOCS.fields])
        merged = versions if stored is None else stored.unionByName(versions)
        self.wh.write("log", "restaurant_versions", merged.dropDuplicates())

    def stage_ranks(self, *, crash_before_cursor: bool = False) -> StagingRun:
        """Land ranks by id cursor, ``rank_batch`` a run, quarantining rule breakers."""
        _, wf = STAGING_LOADS["bonussystem_ranks"]
        src = self.sources.bonus_ranks()
        run = StagingRun("bonussystem_ranks")
        while True:
            cursor = int(self.cursor(wf, "last_loaded_id", ID_CURSOR_START))
            if self.rank_batch:
                batch = id_cursor_batch_scan(src, cursor, self.rank_batch)
            else:
                batch = id_cursor_scan(src, cursor)
            top = batch.agg(F.max("id"), F.count(F.lit(1))).collect()[0]
            if top[1] == 0:
                run.batches.append((0, cursor))
                return run
            violations = staging.rank_violations(batch)
            if not self.quarantine:
                raise_on_violations(violations, "bonussystem_ranks")
            stored = self.wh.read_or_none("stg", "bonussystem_ranks")
            self.wh.write("stg", "bonussystem_ranks", staging.stage_ranks(stored, batch))
            self._append_quarantine("ranks", violations)
            new_cursor = int(top[0])
            if crash_before_cursor:
                run.batches.append((int(top[1]), None))
                return run
            self.save_cursor(wf, {"last_loaded_id": new_cursor})
            run.batches.append((int(top[1]), new_cursor))

    def _append_quarantine(self, table: str, rows: DataFrame) -> None:
        stored = self.wh.read_or_none("quarantine", table)
        merged = rows if stored is None else stored.unionByName(rows)
        self.wh.write("quarantine", table, merged.distinct())

    def stage_bonus_users(self, *, crash_before_cursor: bool = False) -> StagingRun:
        _, wf = STAGING_LOADS["bonussystem_users"]
        cursor = int(self.cursor(wf, "last_loaded_id", ID_CURSOR_START))
        batch = id_cursor_scan(self.sources.bonus_users(), cursor)
        top = batch.agg(F.max("id"), F.count(F.lit(1))).collect()[0]
        run = StagingRun("bonussystem_users")
        if top[1] == 0:
            run.batches.append((0, cursor))
            return run
        stored = self.wh.read_or_none("stg", "bonussystem_users")
        self.wh.write("stg", "bonussystem_users", staging.stage_bonus_users(stored, batch))
        if not crash_before_cursor:
            self.save_cursor(wf, {"last_loaded_id": int(top[0])})
        run.batches.append((int(top[1]), None if crash_before_cursor else int(top[0])))
        return run

    def stage_events(self, *, crash_before_cursor: bool = False) -> StagingRun:
        """Rescan the whole outbox; stored events at or below the cursor never change."""
        _, wf = STAGING_LOADS["bonussystem_events"]
        cursor = int(self.cursor(wf, "last_loaded_id", 0))
        guard = max(cursor, 0)
        batch = outbox_scan(self.sources.bonus_outbox())
        top = batch.agg(F.max("id"), F.count(F.lit(1))).collect()[0]
        run = StagingRun("bonussystem_events")
        if top[1] == 0:
            run.batches.append((0, cursor))
            return run
        stored = self.wh.read_or_none("stg", "bonussystem_events")
        self.wh.write("stg", "bonussystem_events", staging.stage_events(stored, batch, guard))
        new_cursor = max(int(top[0]), cursor)
        if not crash_before_cursor:
            self.save_cursor(wf, {"last_loaded_id": new_cursor})
        run.batches.append((int(top[1]), None if crash_before_cursor else new_cursor))
        return run

    def stage_feed(self, table: str, feed: DataFrame | None = None, *, offset: int | None = None,
                   crash_before_cursor: bool = False) -> StagingRun:
        """Land delivery-service records by content; the cursor is the final page offset.

        ``offset`` is the one a paged scan reached; a feed table's is that of its
        rows in pages.
        """
        source_name, wf = STAGING_LOADS[table]
        feed = feed if feed is not None else self.sources.read(source_name)
        n = feed.count()
        stored = self.wh.read_or_none("stg", table)
        loader = staging.stage_couriers if table == "couriers" else staging.stage_deliveries
        self.wh.write("stg", table, loader(stored, feed))
        if offset is None:
            offset = PAGE_SIZE * math.ceil(n / PAGE_SIZE) if n else OFFSET_CURSOR_START
        if not crash_before_cursor:
            self.save_cursor(wf, {"last_loaded_offset": offset})
        return StagingRun(table, [(n, None if crash_before_cursor else offset)])

    def stage_from_api(self, table: str, fetch, fetch_ts: dt.datetime, page_size: int = PAGE_SIZE) -> StagingRun:
        """Land couriers or deliveries straight from the paged API behind ``fetch``.

        Every page is read until the first empty one (a failed page fails the
        load), the records are merged by content as of ``fetch_ts``, and the
        cursor records the final page offset.
        """
        from tallyline.sources.paged_api import as_feed, last_loaded_offset, paged_api_scan
        pages = paged_api_scan(self.spark, fetch, page_size)
        path = shared_dir(self.spark, "api-pages")
        pages.write.parquet(path)
        fetched = self.spark.read.schema(pages.schema).parquet(path)
        return self.stage_feed(table, as_feed(fetched, fetch_ts), offset=last_loaded_offset(fetched, page_size))

    def stage(self, table: str, **kw) -> StagingRun:
        if table.startswith("ordersystem_"):
            return self.stage_documents(table, **kw)
        if table == "bonussystem_ranks":
            return self.stage_ranks(**kw)
        if table == "bonussystem_users":
            return self.stage_bonus_users(**kw)
        if table == "bonussystem_events":
            return self.stage_events(**kw)
        return self.stage_feed(table, **kw)

    def write_payload_quarantine(self) -> None:
        """Quarantine every source record that cannot be decoded (recomputed in full)."""
        from tallyline.plans.checks import quarantined_payloads
        self.wh.write("quarantine", "payloads", quarantined_payloads(self.sources))

    def run_staging(self, tables: Iterable[str] | None = None, parallel: bool = True,
                    strict: bool = False) -> dict[str, StagingRun]:
        """Run staging loads, one thread per source system; a failure is recorded, not spread.

        With ``strict`` any failed load raises once every source has finished.
        """
        wanted = list(tables) if tables is not None else list(STAGING_LOADS)
        groups = [[t for t in members if t in wanted] for members in SOURCE_SYSTEMS.values()]
        groups = [g for g in groups if g]
        results: dict[str, StagingRun] = {}

        def run_group(group: list[str]) -> None:
            for t in group:
                try:
                    results[t] = self.stage(t)
                except Exception as exc:  # a failing source must not undo the others
                    results[t] = StagingRun(t, error=f"{type(exc).__name__}: {exc}")
                    return

        if parallel and len(groups) > 1:
            with ThreadPoolExecutor(max_workers=len(groups)) as pool:
                list(pool.map(run_group, groups))
        else:
            for g in groups:
                run_group(g)
        failed = {t: r.error for t, r in results.items() if r.error}
        if strict and failed:
            raise RuntimeError(f"staging failed: {failed}")
        return results

    # ------------------------------------------------------------ detail loads
    def _stored(self, table: str) -> DataFrame | None:
        return self.wh.read_or_none("dds", table)

    def _dds(self, table: str) -> DataFrame:
        return self.wh.read("dds", table)

    def _stg(self, table: str) -> DataFrame:
        return self.wh.read("stg", table)

    def prepare_deliveries(self) -> None:
        """Decode the staged delivery values once and keep each delivery's latest value, for the loads that use them."""
        self.wh.write("work", "delivery_values", detail.decode_deliveries(self._stg("deliveries")))
        self.wh.write("work", "latest_deliveries", detail.latest_deliveries(decoded=self._decoded()))

    def prepare_sales(self) -> None:
        """Decode the lines of the staged bonus transactions once, for the sales load and its rejects."""
        self.wh.write("work", "sale_lines", detail.sale_lines(self._stg("bonussystem_events")))

    def _decoded(self) -> DataFrame:
        return self.wh.read("work", "delivery_values")

    def _latest(self) -> DataFrame:
        return self.wh.read("work", "latest_deliveries")

    def detail_load(self, table: str) -> detail.Load:
        """Compute one detail load against its stored table."""
        stored = self._stored(table)
        if table == "dm_users":
            return detail.load_dm_users(self._stg("ordersystem_users"), stored)
        if table == "dm_restaurants":
            return detail.load_dm_restaurants(self._stg("ordersystem_restaurants"), stored)
        if table == "dm_timestamps":
            return detail.load_dm_timestamps(self._stg("ordersystem_orders"), stored)
        if table == "dm_products":
            versions = self.wh.read("log", "restaurant_versions")
            return detail.load_dm_products(versions, self._dds("dm_restaurants"), stored)
        if table == "dm_courier":
            return detail.load_dm_courier(self._stg("couriers"), stored)
        if table == "dm_delivery_address":
            return detail.load_dm_delivery_address(self._stg("deliveries"), stored, decoded=self._decoded())
        if table == "dm_delivery_ts":
            return detail.load_dm_delivery_ts(self._stg("deliveries"), stored, decoded=self._decoded())
        if table == "dm_deliveries":
            return detail.load_dm_deliveries(self._stg("deliveries"), self._dds("dm_courier"),
                                             self._dds("dm_delivery_ts"), self._dds("dm_delivery_address"), stored,
                                             latest=self._latest(), decoded=self._decoded())
        if table == "fct_delivery":
            return detail.load_fct_delivery(self._stg("deliveries"), self._dds("dm_deliveries"), stored,
                                            latest=self._latest())
        if table == "dm_orders":
            return detail.load_dm_orders(self._stg("ordersystem_orders"), self._latest(), self._dds("dm_users"),
                                         self._dds("dm_restaurants"), self._dds("dm_timestamps"),
                                         self._dds("dm_deliveries"), stored)
        if table == "fct_product_sales":
            return detail.load_fct_product_sales(self._stg("bonussystem_events"), self._dds("dm_orders"),
                                                 self._dds("dm_products"), stored,
                                                 lines=self.wh.read("work", "sale_lines"))
        raise KeyError(table)

    def audit(self, source_table: str, column: str) -> dict:
        """Latest change time of a staging source and the run clock, both to whole seconds."""
        value = self._stg(source_table).agg(F.max(column)).collect()[0][0]
        rounded = _round_second(value)
        return {"max_source_ts": rounded.strftime("%Y-%m-%d %H:%M:%S") if rounded else None,
                "run_ts": _round_second(self.run_ts).strftime("%Y-%m-%d %H:%M:%S")}

    def save_audits(self, audits: dict[str, dict]) -> None:
        """Store audit rows in the detail settings table, one per workflow key (a rerun overwrites)."""
        if not audits:
            return
        with self._settings_lock:
            stored = self.wh.read_or_none("dds", "srv_wf_settings")
            self.wh.write("dds", "srv_wf_settings",
                          upsert(stored, settings_rows(self.spark, audits), ["workflow_key"],
                                 keep_from_target=(), id_col=None))

    def run_detail(self, tables: Iterable[str] | None = None, parallel: bool = True) -> dict[str, DataFrame | None]:
        """Run detail loads in dependency order, each followed by its audit row.

        Loads whose inputs are all ready run side by side in threads, so the
        cluster is not left idle by one small dimension at a time.
        """
        wanted = detail_closure(tables) if tables is not None else [t for t, *_ in DETAIL_LOADS]
        rejects: dict[str, DataFrame | None] = {}
        specs = {t: (wf, src, col) for t, wf, src, col in DETAIL_LOADS}

        def load_one(table: str) -> None:
            wf, source_table, column = specs[table]
            load = self.detail_load(table)
            if not self.quarantine and load.rejects is not None:
                raise_on_violations(load.rejects, table)
            self.wh.write("dds", table, load.rows)
            rejects[table] = load.rejects
            self.save_audits({wf: self.audit(source_table, column)})

        uses_deliveries = {"dm_delivery_address", "dm_delivery_ts", "dm_deliveries", "fct_delivery", "dm_orders"}
        if uses_deliveries & set(wanted):
            self.prepare_deliveries()
        if "fct_product_sales" in wanted:
            self.prepare_sales()
        for level in detail_levels(wanted):
            if parallel and len(level) > 1:
                with ThreadPoolExecutor(max_workers=len(level)) as pool:
                    list(pool.map(load_one, level))
            else:
                for table in level:
                    load_one(table)
        found = [r for r in rejects.values() if r is not None]
        if found:
            union = found[0]
            for r in found[1:]:
                union = union.unionByName(r)
            self.wh.write("quarantine", "detail_rules", union.distinct())
        return rejects

    # ------------------------------------------------------------ marts
    def mart(self, name: str) -> marts.Mart:
        if name == "dm_settlement_report":
            return marts.settlement_report(self._dds("fct_product_sales"), self._dds("dm_orders"),
                                           self._dds("dm_restaurants"))
        return marts.courier_payouts(self._dds("fct_delivery"), self._dds("dm_deliveries"), self._dds("dm_courier"))

    def run_marts(self, names: Iterable[str] = ("dm_settlement_report", "courier_payouts"),
                  mode: str | None = None) -> None:
        """Recompute each mart and merge it into (or replace) the stored mart."""
        mode = mode or self.mart_mode
        all_violations = []

        def build(name: str) -> None:
            result = self.mart(name)
            if not self.quarantine:
                raise_on_violations(result.violations, name)
            stored = self.wh.read_or_none("cdm", name)
            fresh = result.rows
            if mode == "merge" and stored is not None:
                fresh = upsert(stored, result.rows, MART_KEYS[name], keep_from_target=(), id_col=None)
            self.wh.write("cdm", name, fresh)
            all_violations.append(result.violations)

        names = list(names)
        with ThreadPoolExecutor(max_workers=max(1, len(names))) as pool:
            list(pool.map(build, names))
        union = all_violations[0]
        for v in all_violations[1:]:
            union = union.unionByName(v)
        self.wh.write("quarantine", "mart_rules", union)

    # ------------------------------------------------------------ whole refresh
    def run(self) -> DataFrame:
        """Staging, then detail, then marts; a failed layer stops the next. Returns rows per table."""
        results = self.run_staging()
        failed = {t: r.error for t, r in results.items() if r.error}
        if failed:
            raise RuleViolation(f"staging failed: {failed}")
        # The payload quarantine reads only the sources, so it runs beside the detail loads.
        with ThreadPoolExecutor(max_workers=1) as pool:
            quarantine = pool.submit(self.write_payload_quarantine)
            self.run_detail()
            quarantine.result()
        self.run_marts()
        return self.layer_report()

    def layer_report(self, layers: Iterable[str] = ("stg", "dds", "cdm")) -> DataFrame:
        """``layer, table_name, row_count`` of every layer table written."""
        from tallyline.schemas import LAYERS
        written = [(layer, table) for layer in layers for table in LAYERS[layer] if self.wh.exists(layer, table)]
        with ThreadPoolExecutor(max_workers=8) as pool:
            counts = list(pool.map(lambda lt: self.wh.row_count(*lt), written))
        rows = [(layer, table, n) for (layer, table), n in zip(written, counts)]
        return self.spark.createDataFrame(rows, "layer string, table_name string, row_count long")
