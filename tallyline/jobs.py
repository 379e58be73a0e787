"""Ready-to-run jobs: each takes a session and a folder of source tables and returns a DataFrame.

Jobs that build warehouse tables run the real loads into a fresh warehouse in
the shared checkpoint folder (``spark.checkpoint.dir``) and return the table
they produce, read back from that warehouse. Sources are the Parquet files
``<source_dir>/<name>.parquet``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.jsontext import evaluated_once, parsed_value
from tallyline.operators.changes import count_changes
from tallyline.operators.cursors import save_cursor
from tallyline.operators.differences import differing_ranges, mended, table_differences
from tallyline.plans import checks, marts, pay_runs, periods, reports, staging
from tallyline.plans.addresses import address_groups
from tallyline.plans.detail import decode_deliveries, latest_deliveries
from tallyline.plans.document_changes import field_changes
from tallyline.plans.refresh import (
    DEFAULT_DOCUMENT_CAP, STAGING_LOADS, WarehouseRefresh, detail_closure, staging_for,
)
from tallyline.schemas import CDM, DDS, ORDER_DOCS, SOURCES, STG, TABLE_KEYS, business_columns
from tallyline.session import shared_dir
from tallyline.sources.document_exports import documents, read_export, undecodable
from tallyline.sources.tables import SourceTables
from tallyline.sources.warehouse import Warehouse

# Cut-off between the first and second run of the restatement jobs.
DEFAULT_RESTATE_CUTOFF = dt.datetime(2025, 1, 1)


def new_refresh(spark: SparkSession, source_dir: str, cutoff: dt.datetime | None = None,
                warehouse: Warehouse | None = None, quarantine: bool = True, **options) -> WarehouseRefresh:
    """A refresh of the sources in ``source_dir`` into a new (or the given) warehouse.

    The jobs here quarantine rows that break a rule; without ``quarantine`` the
    load that meets one fails.
    """
    wh = warehouse or Warehouse(spark, shared_dir(spark, "warehouse"))
    return WarehouseRefresh(SourceTables(spark, source_dir, cutoff), wh, quarantine=quarantine, **options)


def _detail_table(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    r = new_refresh(spark, source_dir)
    wanted = detail_closure([table])
    r.run_staging(staging_for(wanted), strict=True)
    r.run_detail([table])
    return r.wh.read("dds", table).select(*DDS[table].fieldNames())


# Fields of the API records that must hold numbers.
FEED_NUMBERS = {"couriers": (), "deliveries": staging.DELIVERY_NUMBERS}


def _staged(spark: SparkSession, source_dir: str, table: str, **options) -> DataFrame:
    r = new_refresh(spark, source_dir, **options)
    run = r.stage(table)
    if run.error:
        raise RuntimeError(run.error)
    if table in FEED_NUMBERS:
        feed = STAGING_LOADS[table][0]
        r.wh.write("quarantine", "payloads",
                   staging.feed_quarantine(r.sources.read(feed), feed, FEED_NUMBERS[table]))
    df = r.wh.read("stg", table)
    if table.startswith("ordersystem_"):
        return staging.staged_document_view(df)
    return df.select(*STG[table].fieldNames())


# ---------------------------------------------------------------- staging

def canonical_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every order-document row as canonical JSON text."""
    return staging.canonical_documents(SourceTables(spark, source_dir).order_docs(), ORDER_DOCS)


def stage_restaurant_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return _staged(spark, source_dir, "ordersystem_restaurants")


def stage_user_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return _staged(spark, source_dir, "ordersystem_users")


def stage_order_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return _staged(spark, source_dir, "ordersystem_orders")


def stage_bonus_ranks(spark: SparkSession, source_dir: str) -> DataFrame:
    return _staged(spark, source_dir, "bonussystem_ranks")


def stage_bonus_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return _staged(spark, source_dir, "bonussystem_users")


def stage_bonus_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return _staged(spark, source_dir, "bonussystem_events")


def stage_couriers(spark: SparkSession, source_dir: str) -> DataFrame:
    return _staged(spark, source_dir, "couriers")


def stage_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    return _staged(spark, source_dir, "deliveries")


# ---------------------------------------------------------------- detail

def load_dm_users(spark, source_dir):
    return _detail_table(spark, source_dir, "dm_users")


def load_dm_restaurants(spark, source_dir):
    return _detail_table(spark, source_dir, "dm_restaurants")


def load_dm_timestamps(spark, source_dir):
    return _detail_table(spark, source_dir, "dm_timestamps")


def load_dm_products(spark, source_dir):
    return _detail_table(spark, source_dir, "dm_products")


def load_dm_courier(spark, source_dir):
    return _detail_table(spark, source_dir, "dm_courier")


def load_dm_delivery_address(spark, source_dir):
    return _detail_table(spark, source_dir, "dm_delivery_address")


def load_dm_delivery_ts(spark, source_dir):
    return _detail_table(spark, source_dir, "dm_delivery_ts")


def load_dm_deliveries(spark, source_dir):
    return _detail_table(spark, source_dir, "dm_deliveries")


def load_fct_delivery(spark, source_dir):
    return _detail_table(spark, source_dir, "fct_delivery")


def load_dm_orders(spark, source_dir):
    return _detail_table(spark, source_dir, "dm_orders")


def load_fct_product_sales(spark, source_dir):
    return _detail_table(spark, source_dir, "fct_product_sales")


# ---------------------------------------------------------------- marts

def _marts(spark: SparkSession, source_dir: str, names: list[str]) -> WarehouseRefresh:
    r = new_refresh(spark, source_dir)
    needed = {"dm_settlement_report": ["fct_product_sales"], "courier_payouts": ["fct_delivery"]}
    tables = [t for n in names for t in needed[n]]
    r.run_staging(staging_for(detail_closure(tables)), strict=True)
    r.run_detail(tables)
    r.run_marts(names)
    return r


def settlement_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily restaurant settlement over closed orders."""
    r = _marts(spark, source_dir, ["dm_settlement_report"])
    return r.wh.read("cdm", "dm_settlement_report").select(*CDM["dm_settlement_report"].fieldNames())


def courier_payouts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly courier payout (the flagship report)."""
    r = _marts(spark, source_dir, ["courier_payouts"])
    return r.wh.read("cdm", "courier_payouts").select(*CDM["courier_payouts"].fieldNames())


def courier_payouts_from_raw(spark: SparkSession, source_dir: str) -> DataFrame:
    """Courier payouts from the two delivery-service feeds only, against empty tables."""
    return courier_payouts(spark, source_dir)


def _payout_inputs(spark: SparkSession, source_dir: str) -> WarehouseRefresh:
    r = new_refresh(spark, source_dir)
    r.run_staging(staging_for(detail_closure(["fct_delivery"])), strict=True)
    r.run_detail(["fct_delivery"])
    return r


def tiered_courier_fee(spark: SparkSession, source_dir: str) -> DataFrame:
    """The tiered fee of every delivery fact."""
    r = _payout_inputs(spark, source_dir)
    return marts.delivery_fees(r.wh.read("dds", "fct_delivery"))


def courier_delivery_fees(spark: SparkSession, source_dir: str) -> DataFrame:
    """Statement lines behind each courier payout."""
    r = _payout_inputs(spark, source_dir)
    return marts.courier_delivery_fees(r.wh.read("dds", "fct_delivery"), r.wh.read("dds", "dm_deliveries"),
                                       r.wh.read("dds", "dm_courier"))


# ---------------------------------------------------------------- reports beside the marts

def loyalty_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current rank, balance and bonuses of every user of the bonus system."""
    sources = SourceTables(spark, source_dir)
    return reports.loyalty_status(sources.bonus_users(), staging.stage_ranks(None, sources.bonus_ranks()),
                                  sources.bonus_outbox())


def menu_price_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The versioned product dimension, written and read back."""
    path = shared_dir(spark, "menu-price-history")
    reports.menu_price_history(SourceTables(spark, source_dir).restaurant_docs()).write.parquet(path)
    return spark.read.parquet(path)


def menu_price_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """What closed orders were charged against the menu prices of their time."""
    sources = SourceTables(spark, source_dir)
    return reports.menu_price_audit(sources.order_docs(), menu_price_history(spark, source_dir))


def settlement_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """What the order system documents as sold against what is settled, per restaurant and day."""
    closed = reports.closed_orders(SourceTables(spark, source_dir).order_docs())
    return reports.settlement_reconciliation(closed, settlement_report(spark, source_dir))


def unsettled_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Closed orders that the restaurant settlement leaves out, with the reason."""
    wh = _marts(spark, source_dir, ["dm_settlement_report"]).wh
    sources = SourceTables(spark, source_dir)
    return reports.unsettled_orders(
        reports.closed_orders(sources.order_docs()), sources.bonus_outbox(), wh.read("dds", "dm_users"),
        wh.read("dds", "dm_restaurants"), wh.read("dds", "dm_orders"), wh.read("dds", "fct_product_sales"),
        wh.read("cdm", "dm_settlement_report"))


def _written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` stored in the shared folder and read back."""
    path = shared_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def restaurant_customer_reach(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, customers and new customers per restaurant for days, weeks, months and years."""
    closed = reports.closed_orders(SourceTables(spark, source_dir).order_docs())
    return periods.reach_by_period(_written(periods.daily_reach(closed), "daily-reach"))


def courier_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Percentiles of each courier's ratings, order amounts and delivery times, by month and year."""
    r = _payout_inputs(spark, source_dir)
    paid = marts.courier_delivery_fees(r.wh.read("dds", "fct_delivery"), r.wh.read("dds", "dm_deliveries"),
                                       r.wh.read("dds", "dm_courier"))
    values = r.wh.read("work", "delivery_values").where(F.col("delivery_id").isNotNull())
    latest = values.groupBy(F.col("delivery_id").alias("delivery_key")).agg(
        F.max(F.struct("update_ts", "data"))["data"].alias("data"))
    monthly = _written(periods.monthly_distributions(periods.courier_measures(paid, latest)), "monthly-distributions")
    return periods.percentiles_by_period(monthly)


def courier_pay_runs(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """The ledger of monthly pay runs; deliveries of unknown couriers are stored as rule violations."""
    sources, wh = SourceTables(spark, source_dir), warehouse or Warehouse(spark, shared_dir(spark, "warehouse"))
    rewards = _written(pay_runs.delivery_rewards(sources.delivery_feed()), "delivery-rewards")
    couriers = _written(pay_runs.known_couriers(sources.courier_feed()), "known-couriers")
    wh.write("quarantine", "mart_rules", pay_runs.unknown_courier_violations(rewards, couriers))
    return _written(pay_runs.pay_ledger(rewards, couriers), "pay-ledger")


def order_money_discrepancies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose money differs between the three source systems."""
    sources = SourceTables(spark, source_dir)
    values = decode_deliveries(staging.feed_values(sources.delivery_feed(), staging.DELIVERY_NUMBERS))
    return reports.order_money_discrepancies(sources.order_docs(), sources.bonus_outbox(), latest_deliveries(decoded=values))


def delivery_address_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivery addresses with the group of spellings each belongs to, and how many deliveries went there."""
    values = _written(decode_deliveries(staging.feed_values(SourceTables(spark, source_dir).delivery_feed(),
                                                            staging.DELIVERY_NUMBERS)), "delivery-values")
    addresses = _written(values.select("address").where(F.col("address").isNotNull()).distinct(), "addresses")
    return address_groups(addresses, latest_deliveries(decoded=values))


def document_field_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """What changed in each new version of an order, restaurant or user document."""
    sources = SourceTables(spark, source_dir)
    tables = {"orders": "order_docs", "restaurants": "restaurant_docs", "users": "user_docs"}
    return reduce(DataFrame.unionByName, [
        field_changes(sources.read(table), SOURCES[table]).select(F.lit(name).alias("collection"), "*")
        for name, table in tables.items()])


def staging_differences(source: DataFrame, copy: DataFrame) -> DataFrame:
    """Staged documents that are missing, changed or left over in a copy of the table.

    The copy is then mended from the listed rows alone and checked again; a
    difference that is left fails the job.
    """
    columns = ["object_value", "update_ts"]
    copy = _written(copy.select("object_id", *columns), "staging-copy")
    found = _written(table_differences(source, copy, "object_id", columns), "staging-differences")
    put_right = _written(mended(copy, found, "object_id"), "staging-mended")
    if not differing_ranges(source, put_right, "object_id", columns).isEmpty():
        raise RuntimeError("the copy still differs from its source after mending the listed rows")
    return found.select("object_id", "difference", F.col("source.update_ts").alias("source_update_ts"),
                        F.col("copy.update_ts").alias("copy_update_ts"))


# ---------------------------------------------------------------- refreshes and cursors

def warehouse_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """One refresh from all sources to both marts; rows of every layer table."""
    return new_refresh(spark, source_dir).run()


def source_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """The eight staging loads, in parallel by source system; rows per staging table."""
    r = new_refresh(spark, source_dir)
    results = r.run_staging()
    failed = {t: run.error for t, run in results.items() if run.error}
    if failed:
        raise RuntimeError(f"staging failed: {failed}")
    r.write_payload_quarantine()
    report = r.layer_report(["stg"])
    return report.select("table_name", "row_count")


def detail_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staging, then all eleven detail loads with their audits; rows per detail table."""
    r = new_refresh(spark, source_dir)
    r.run_staging(strict=True)
    r.run_detail()
    return r.layer_report(["dds"]).select("table_name", "row_count")


def detail_load_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """The audit row each detail load records: its source's latest change time and the run time."""
    r = new_refresh(spark, source_dir)
    r.run_staging(strict=True)
    r.run_detail()
    settings = r.wh.read("dds", "srv_wf_settings")
    fields = "struct<max_source_ts:string,run_ts:string>"
    parsed = settings.select("workflow_key", F.from_json("workflow_settings", fields).alias("s"))
    return parsed.select("workflow_key", F.col("s.max_source_ts").cast("timestamp_ntz").alias("max_source_ts"),
                         F.col("s.run_ts").cast("timestamp_ntz").alias("run_ts"))


WORKFLOW_CURSOR_NAMES = {
    "ordersystem_restaurants": "last_loaded_ts", "ordersystem_users": "last_loaded_ts",
    "ordersystem_orders": "last_loaded_ts", "bonussystem_ranks": "last_loaded_id",
    "bonussystem_users": "last_loaded_id", "bonussystem_events": "last_loaded_id",
}


def workflow_cursors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cursor each id- and time-cursor staging workflow stores after landing everything."""
    r = new_refresh(spark, source_dir)
    r.run_staging(list(WORKFLOW_CURSOR_NAMES), strict=True)
    stored = r.settings("stg")
    rows = []
    for table, name in WORKFLOW_CURSOR_NAMES.items():
        wf = STAGING_LOADS[table][1]
        value = stored.get(wf, {}).get(name)
        if value is None:
            value = "-1" if name == "last_loaded_id" else "2022-01-01 00:00:00.000000"
        rows.append((wf, name, str(value)))
    return spark.createDataFrame(rows, "workflow_key string, cursor_name string, cursor_value string")


def init_warehouse_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Create the 23 layer tables under their declared schemas; they read back empty."""
    wh = Warehouse(spark, shared_dir(spark, "warehouse"))
    rows = []
    from tallyline.schemas import LAYERS
    for layer, tables in LAYERS.items():
        for table, schema in tables.items():
            count = wh.create(layer, table)
            rows.append((layer, table, len(schema.fields), schema.simpleString(), count))
    return spark.createDataFrame(rows, "layer string, table_name string, column_count int, "
                                       "table_schema string, row_count long")


# ---------------------------------------------------------------- incremental runs

def rank_catch_up_runs(spark: SparkSession, source_dir: str, batch_size: int = 1) -> DataFrame:
    """One rank-batch run after another until caught up; the cursor after each run."""
    r = new_refresh(spark, source_dir, rank_batch=batch_size)
    run = r.stage_ranks()
    rows = [(i + 1, n, int(c)) for i, (n, c) in enumerate(run.batches)]
    return spark.createDataFrame(rows, "run_no int, rows_read int, last_loaded_id int")


def document_batches_until_caught_up(spark: SparkSession, source_dir: str,
                                     cap: int = DEFAULT_DOCUMENT_CAP) -> DataFrame:
    """Order documents in capped batches by change time; rows read and cursor after each run."""
    r = new_refresh(spark, source_dir, document_cap=cap)
    run = r.stage_documents("ordersystem_orders")
    rows = [(i + 1, int(n), c) for i, (n, c) in enumerate(run.batches)]
    return spark.createDataFrame(rows, "run_no int, rows_read long, cursor_after timestamp_ntz")


def resume_after_failed_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every staging load crashes after its rows and before its cursor, then runs again."""
    r = new_refresh(spark, source_dir)
    rows = []
    for table in STAGING_LOADS:
        key = TABLE_KEYS["stg", table][0]
        r.stage(table, crash_before_cursor=True)
        first = _written(r.wh.read("stg", table).select(key, F.col("id").alias("first_id")), "first-ids")
        run = r.stage(table)
        if run.error:
            raise RuntimeError(run.error)
        after = r.wh.read("stg", table)
        stats = after.agg(F.count(F.lit(1)).alias("n"), F.count_distinct(key).alias("k")).collect()[0]
        moved = (after.select(key, "id").join(first, key)
                 .where(F.col("id") != F.col("first_id")).count()) if key != "id" else 0
        rows.append((table, int(stats["n"]), int(stats["k"]), int(moved)))
    return spark.createDataFrame(rows, "table_name string, row_count long, distinct_keys long, moved_ids long")


def _restate(spark: SparkSession, source_dir: str, mart: str, cutoff: dt.datetime, mode: str) -> DataFrame:
    wh = Warehouse(spark, shared_dir(spark, "warehouse"))
    needed = {"dm_settlement_report": ["fct_product_sales"], "courier_payouts": ["fct_delivery"]}[mart]
    for run_cutoff in (cutoff, None):
        r = new_refresh(spark, source_dir, cutoff=run_cutoff, warehouse=wh, mart_mode=mode)
        r.run_staging(staging_for(detail_closure(needed)), strict=True)
        r.run_detail(needed)
        r.run_marts([mart], mode=mode)
    return wh.read("cdm", mart).select(*CDM[mart].fieldNames())


def restate_courier_payouts(spark: SparkSession, source_dir: str, cutoff: dt.datetime = DEFAULT_RESTATE_CUTOFF,
                            mode: str = "merge") -> DataFrame:
    """The payout mart after a run up to ``cutoff`` and a second run over everything."""
    return _restate(spark, source_dir, "courier_payouts", cutoff, mode)


def restate_settlements(spark: SparkSession, source_dir: str, cutoff: dt.datetime = DEFAULT_RESTATE_CUTOFF,
                        mode: str = "merge") -> DataFrame:
    """The settlement mart after a run up to ``cutoff`` and a second run over everything."""
    return _restate(spark, source_dir, "dm_settlement_report", cutoff, mode)


def incremental_warehouse_refresh(spark: SparkSession, source_dir: str,
                                  cutoff: dt.datetime = DEFAULT_RESTATE_CUTOFF) -> DataFrame:
    """A refresh up to ``cutoff`` and one of everything later; what the second changed in every table."""
    wh = Warehouse(spark, shared_dir(spark, "warehouse"))
    new_refresh(spark, source_dir, cutoff=cutoff, warehouse=wh).run()
    # Documents are merged in place, so what is there now has to be kept apart.
    before = {(layer, table): _written(wh.read(layer, table), "before-refresh") if table.startswith("ordersystem_")
              else wh.read(layer, table) for layer, table in TABLE_KEYS}
    new_refresh(spark, source_dir, warehouse=wh).run()
    counts = [count_changes(before[layer, table], wh.read(layer, table), keys,
                            business_columns(layer, table)).select(F.lit(table).alias("table_name"), "*")
              for (layer, table), keys in TABLE_KEYS.items()]
    return reduce(DataFrame.unionByName, counts)


def stage_document_exports(spark: SparkSession, exports: Mapping[str, str]) -> DataFrame:
    """The order system's collections staged from exported JSON files.

    ``exports`` names the folder of each collection: ``restaurants``, ``users``
    and ``orders``. Lines that are no documents are quarantined.
    """
    collections = {name: f"ordersystem_{name}" for name in exports}
    lines = {name: read_export(spark, folder, SOURCES[STAGING_LOADS[collections[name]][0]])
             for name, folder in exports.items()}
    given = {STAGING_LOADS[table][0]: documents(lines[name]) for name, table in collections.items()}
    wh = Warehouse(spark, shared_dir(spark, "warehouse"))
    r = WarehouseRefresh(SourceTables(spark, "", given=given), wh, quarantine=True)
    wh.write("quarantine", "payloads", reduce(DataFrame.unionByName, [
        undecodable(lines[name], STAGING_LOADS[table][0]) for name, table in collections.items()]))
    r.run_staging(collections.values(), strict=True)
    return reduce(DataFrame.unionByName, [
        wh.read("stg", table).select(F.lit(name).alias("collection"), "object_id", "object_value", "update_ts")
        for name, table in collections.items()])


# ---------------------------------------------------------------- data quality

def quarantined_payloads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Source records that cannot be decoded, as stored in the quarantine table."""
    r = new_refresh(spark, source_dir)
    r.write_payload_quarantine()
    return r.wh.read("quarantine", "payloads")


def source_rule_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw rows that break a staging rule, as stored in the quarantine table."""
    wh = new_refresh(spark, source_dir).wh
    wh.write("quarantine", "source_rules", checks.source_rule_violations(SourceTables(spark, source_dir)))
    return wh.read("quarantine", "source_rules")


def unique_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.unique_key_violations(SourceTables(spark, source_dir))


def orphan_references(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.orphan_references(SourceTables(spark, source_dir))


def _detail_rules(r: WarehouseRefresh) -> DataFrame:
    return (r.wh.read("quarantine", "detail_rules")
            .where(F.col("table_name").isin(*checks.DETAIL_RULE_TABLES)).distinct())


def detail_rule_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows the detail loads reject, with the rule they break."""
    r = new_refresh(spark, source_dir)
    r.run_staging(strict=True)
    r.run_detail()
    return _detail_rules(r)


def mart_rule_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mart groups and deliveries that break the mart rules."""
    r = new_refresh(spark, source_dir)
    r.run()
    return r.wh.read("quarantine", "mart_rules").distinct()


def data_quality_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Violations per check job and rule, over every data-quality job, as stored for monitoring."""
    sources = SourceTables(spark, source_dir)
    r = new_refresh(spark, source_dir)
    r.run()
    orders = _written(checks.latest_orders(sources), "latest-orders")
    deliveries = r.wh.read("work", "latest_deliveries")
    # Each check is stored before the next begins: side by side in one query, their sorts share a task's memory.
    named = {
        "source_rule_violations": (_written(checks.source_rule_violations(sources, orders), "violations"), "rule"),
        "quarantined_payloads": (r.wh.read("quarantine", "payloads"), "reason"),
        "detail_rule_violations": (_detail_rules(r), "rule"),
        "mart_rule_violations": (r.wh.read("quarantine", "mart_rules").distinct(), "rule"),
        "unique_key_violations": (
            _written(checks.unique_key_violations(sources, orders, deliveries), "violations"), "check"),
        "orphan_references": (_written(checks.orphan_references(sources, orders, deliveries), "violations"), "reference"),
    }
    r.wh.write("quarantine", "summary", checks.summarize(named))
    return r.wh.read("quarantine", "summary")


# ---------------------------------------------------------------- streaming

def _stream_refresh(spark: SparkSession, source_dir: str) -> tuple[WarehouseRefresh, str]:
    r = new_refresh(spark, source_dir)
    return r, shared_dir(spark, "stream-checkpoint")


def outbox_stream_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """The outbox landed as a stream; restartable from its checkpoint."""
    from tallyline.streaming.ingest import ingest_outbox
    r, checkpoint = _stream_refresh(spark, source_dir)
    return ingest_outbox(spark, source_dir, r.wh, checkpoint).select(*STG["bonussystem_events"].fieldNames())


def order_document_stream_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order snapshots landed as a stream, latest per order across micro-batches."""
    from tallyline.streaming.ingest import ingest_order_documents
    r, checkpoint = _stream_refresh(spark, source_dir)
    return ingest_order_documents(spark, source_dir, r.wh, checkpoint)


def delivery_stream_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivery records landed as a stream into content-keyed staging."""
    from tallyline.streaming.ingest import ingest_deliveries
    r, checkpoint = _stream_refresh(spark, source_dir)
    return ingest_deliveries(spark, source_dir, r.wh, checkpoint).select(*STG["deliveries"].fieldNames())


def streaming_courier_payouts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The payout mart kept current while both feeds stream in."""
    from tallyline.streaming.marts import stream_courier_payouts
    r, checkpoint = _stream_refresh(spark, source_dir)
    return stream_courier_payouts(spark, source_dir, r, checkpoint).select(*CDM["courier_payouts"].fieldNames())


def streaming_settlement_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The settlement mart kept current while order snapshots and outbox events stream in."""
    from tallyline.streaming.marts import stream_settlement_report
    r, checkpoint = _stream_refresh(spark, source_dir)
    return stream_settlement_report(spark, source_dir, r, checkpoint).select(
        *CDM["dm_settlement_report"].fieldNames())


def sales_awaiting_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bonus sale lines released as soon as their order has arrived, both read as streams."""
    from tallyline.streaming.sales import stream_released_sales
    SourceTables(spark, source_dir)
    return stream_released_sales(spark, source_dir, shared_dir(spark, "released-sales"), shared_dir(spark, "stream-checkpoint"))


# ---------------------------------------------------------------- paged API

def _fetched_pages(spark: SparkSession, table: str, fetch, page_size: int, warehouse: Warehouse | None) -> DataFrame:
    """Every page the API serves, read once; the offset reached is saved as the cursor of ``table``'s load."""
    from tallyline.sources.paged_api import last_loaded_offset, paged_api_scan
    scan = paged_api_scan(spark, fetch, page_size)
    path = shared_dir(spark, "api-pages")
    scan.write.parquet(path)
    pages = spark.read.schema(scan.schema).parquet(path)
    wh = warehouse or Warehouse(spark, shared_dir(spark, "warehouse"))
    wh.write("stg", "srv_wf_settings", save_cursor(
        wh.read_or_none("stg", "srv_wf_settings"), spark, STAGING_LOADS[table][1],
        {"last_loaded_offset": last_loaded_offset(pages, page_size)}))
    return pages


def paged_courier_fetch(spark: SparkSession, fetch, page_size: int = 50,
                        warehouse: Warehouse | None = None) -> DataFrame:
    """Courier records read page by page from the API behind ``fetch``, as served."""
    pages = _fetched_pages(spark, "couriers", fetch, page_size, warehouse)
    fields = staging.text_fields(F.try_parse_json(F.col("body")), ("_id", "name"))
    return pages.select("page_offset", "position", fields.alias("f")).select(
        "page_offset", "position", F.col("f._id").alias("courier_id"), F.col("f.name").alias("name"))


def paged_delivery_fetch(spark: SparkSession, fetch, page_size: int = 50,
                         warehouse: Warehouse | None = None) -> DataFrame:
    """Delivery records read page by page from the API behind ``fetch``, with their canonical text."""
    pages = _fetched_pages(spark, "deliveries", fetch, page_size, warehouse)
    parsed = evaluated_once(pages, "value", parsed_value(F.col("body")))
    return parsed.select("page_offset", "position", F.try_variant_get("value", "$.delivery_id", "string").alias(
        "delivery_id"), F.to_json("value").alias("data"), "body")


def api_load_runs(spark: SparkSession, runs: DataFrame, fetch, page_size: int = 50,
                  warehouse: Warehouse | None = None) -> DataFrame:
    """Load runs of couriers and deliveries, staged from the API behind ``fetch``, with a log row for each.

    ``runs`` has ``resource`` (couriers or deliveries) and ``run_date``;
    ``fetch(run, offset, limit)`` gives a page of what the API serves in a run.
    """
    from tallyline.sources.paged_api import as_feed, paged_runs_scan
    scan = paged_runs_scan(runs.select("resource", "run_date"), fetch, page_size)
    path = shared_dir(spark, "api-runs")
    scan.write.parquet(path)
    pages = spark.read.schema(scan.schema).parquet(path)
    wh = warehouse or Warehouse(spark, shared_dir(spark, "warehouse"))
    refresh = WarehouseRefresh(SourceTables(spark, ""), wh, quarantine=True)
    logs, rejected = [], []
    for table, numbers in FEED_NUMBERS.items():
        served = pages.where(F.col("resource") == F.lit(table))
        log = reports.load_run_log(staging.decode_feed(served, numbers), page_size)
        last = log.orderBy(F.desc("run_date")).select("last_loaded_offset").first()
        feed = as_feed(served, F.col("run_date"))
        refresh.stage_feed(table, feed, offset=last[0] if last else 0)
        rejected.append(staging.feed_quarantine(feed, STAGING_LOADS[table][0], numbers))
        logs.append(log)
    wh.write("quarantine", "payloads", reduce(DataFrame.unionByName, rejected))
    return reduce(DataFrame.unionByName, logs)


def api_stream_ingest(spark: SparkSession, fetches: dict, page_size: int = 50,
                      warehouse: Warehouse | None = None, folder: str | None = None) -> DataFrame:
    """Couriers and deliveries staged from the API as streams, with a row for each page served so far.

    ``fetches`` maps couriers and deliveries to ``fetch(offset, limit)``
    functions. Give the same ``warehouse`` and ``folder`` again to go on where
    an earlier run stopped.
    """
    from tallyline.streaming.api_pages import ingest_api
    from tallyline.streaming.ingest import StreamingStaging
    merging = StreamingStaging(warehouse or Warehouse(spark, shared_dir(spark, "warehouse")))
    folder = folder or shared_dir(spark, "api-streams")
    logs = []
    for table, fetch in fetches.items():
        landed = ingest_api(spark, table, fetch, merging, f"{folder}/{table}", page_size)
        decoded = staging.decode_feed(landed, FEED_NUMBERS[table]).select("page_offset", "data", "reason")
        log = reports.page_log(_written(decoded, "api-values"))
        logs.append(log.select(F.lit(table).alias("resource"), *log.columns))
    return reduce(DataFrame.unionByName, logs)


# ---------------------------------------------------------------- operators on their own

def surrogate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stable ids for every order id, numbered in id order without a global sort."""
    from tallyline.operators.keys import assign_ids
    orders = SourceTables(spark, source_dir).order_docs().select(F.col("_id").alias("object_id")).distinct()
    return assign_ids(orders, ["object_id"])


def upsert_users_in_two_loads(spark: SparkSession, source_dir: str,
                              cutoff: dt.datetime = DEFAULT_RESTATE_CUTOFF) -> DataFrame:
    """The user dimension after a load up to ``cutoff`` and a second load merging every later version."""
    wh = Warehouse(spark, shared_dir(spark, "warehouse"))
    for run_cutoff in (cutoff, None):
        r = new_refresh(spark, source_dir, cutoff=run_cutoff, warehouse=wh)
        r.run_staging(["ordersystem_users"], strict=True)
        r.run_detail(["dm_users"])
    return wh.read("dds", "dm_users").select(*DDS["dm_users"].fieldNames())


def conform_delivery_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each delivery's latest amounts conformed to the fact's integer columns (rounded, overflow fails)."""
    from tallyline.operators.quality import conform_types
    from pyspark.sql.types import IntegerType, StringType, StructField, StructType
    values = staging.feed_values(SourceTables(spark, source_dir).delivery_feed(), staging.DELIVERY_NUMBERS)
    latest = latest_deliveries(values)
    target = StructType([StructField("delivery_id", StringType()), StructField("sum", IntegerType()),
                         StructField("rate", IntegerType()), StructField("tip_sum", IntegerType())])
    return conform_types(latest, target)
