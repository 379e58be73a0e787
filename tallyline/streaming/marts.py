"""Streaming marts: the payout and settlement marts kept current as records stream in.

Both feeds (or the order snapshots and the outbox) are read as one stream by
unioning them under a common envelope, so a single checkpoint covers both and
micro-batches are handled one at a time. Each micro-batch is merged into
staging, then the detail tables and the mart are derived from all that has
been staged. Every step depends only on what is stored before it, so a batch
that is replayed after a stop between any two writes ends in the same mart.
Nothing is discarded for being late: a delivery fetched weeks after its month,
or an order that only now finds its match, restates its month or day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.plans.refresh import WarehouseRefresh, detail_closure
from tallyline.schemas import BONUS_OUTBOX, ORDER_DOCS
from tallyline.sources.warehouse import Warehouse
from tallyline.streaming.ingest import StreamingStaging, run_stream, stream_table


def _envelope(stream: DataFrame, kind: str, fields: dict[str, object]) -> DataFrame:
    cols = [F.lit(kind).alias("kind")]
    for name, schema in fields.items():
        if name == kind:
            cols.append(F.struct(*[F.col(f"`{c}`") for c in stream.columns]).alias(name))
        else:
            cols.append(F.lit(None).cast(schema).alias(name))
    return stream.select(*cols)


def stream_courier_payouts(spark: SparkSession, folder: str, refresh: WarehouseRefresh, checkpoint: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the payout mart equal to the payouts over every feed record processed so far."""
    wh: Warehouse = refresh.wh
    staging_handler = StreamingStaging(wh)
    feeds = {"delivery": "delivery_feed", "courier": "courier_feed"}
    streams = [stream_table(spark, folder, table, max_files_per_trigger).select(
        F.lit(kind).alias("kind"), F.struct("fetch_ts", "body").alias("record")) for kind, table in feeds.items()]
    unioned = streams[0].unionByName(streams[1])
    tables = detail_closure(["fct_delivery"])

    def handle(batch: DataFrame, epoch: int) -> None:
        parts = {kind: batch.where(F.col("kind") == F.lit(kind)).select("record.*") for kind in feeds}
        for kind, table in (("courier", "couriers"), ("delivery", "deliveries")):
            staging_handler.feed_batch(table)(parts[kind], epoch)
        refresh.run_detail(tables)
        refresh.run_marts(["courier_payouts"], mode="replace")

    run_stream(unioned, handle, checkpoint)
    return wh.read("cdm", "courier_payouts")


def stream_settlement_report(spark: SparkSession, folder: str, refresh: WarehouseRefresh, checkpoint: str,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the settlement mart equal to the settlement over the snapshots and events processed so far.

    Restaurants, users, couriers and deliveries are loaded as batches first; a
    sale whose order has not arrived yet stays in staging and counts as soon as
    its order is loaded, because every micro-batch rebuilds the facts from all
    of staging.
    """
    wh: Warehouse = refresh.wh
    for table in ("ordersystem_restaurants", "ordersystem_users", "couriers", "deliveries"):
        run = refresh.stage(table)
        if run.error:
            raise RuntimeError(run.error)
    staging_handler = StreamingStaging(wh)
    fields = {"order": ORDER_DOCS, "event": BONUS_OUTBOX}
    orders = _envelope(stream_table(spark, folder, "order_docs", max_files_per_trigger), "order", fields)
    events = _envelope(stream_table(spark, folder, "bonus_outbox", max_files_per_trigger), "event", fields)
    tables = detail_closure(["fct_product_sales"])

    def handle(batch: DataFrame, epoch: int) -> None:
        orders = batch.where(F.col("kind") == F.lit("order")).select("order.*")
        events = batch.where(F.col("kind") == F.lit("event")).select("event.*")
        staging_handler.order_batch(orders, epoch)
        staging_handler.outbox_batch(events, epoch)
        refresh.run_detail(tables)
        refresh.run_marts(["dm_settlement_report"], mode="replace")

    run_stream(orders.unionByName(events), handle, checkpoint)
    return wh.read("cdm", "dm_settlement_report")
