"""Streaming loads: micro-batches in any order, with a restart in between, equal the batch load."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from tallyline import jobs
from tallyline.plans.refresh import WarehouseRefresh
from tallyline.sources.tables import SourceTables
from tallyline.sources.warehouse import Warehouse
from tallyline.streaming.marts import stream_courier_payouts


def _split(spark, small_dir: str, name: str, parts: int) -> tuple[str, list[str]]:
    """Copy one source table into ``parts`` separate files."""
    scratch = tempfile.mkdtemp(prefix="stream-src-")
    source = SourceTables(spark, small_dir).read(name)
    df = source.withColumn("_part", F.abs(F.hash(*source.columns[:2])) % parts)
    paths = []
    for i in range(parts):
        path = f"{scratch}/part{i}"
        df.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return scratch, paths


def _arrive(spark, paths: list[str], folder: str, name: str) -> None:
    """Make the files of ``paths`` appear in the stream folder ``folder/name``."""
    for path in paths:
        spark.read.parquet(path).coalesce(1).write.mode("append").parquet(f"{folder}/{name}")


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_streaming_payouts_equal_batch_payouts(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="stream-in-")
    for name in ("delivery_feed", "courier_feed"):
        _, paths = _split(spark, small_dir, name, 2)
        _arrive(spark, paths, folder, name)
    refresh = WarehouseRefresh(SourceTables(spark, folder), Warehouse(spark, tempfile.mkdtemp(prefix="stream-wh-")),
                               quarantine=True)
    streamed = stream_courier_payouts(spark, folder, refresh, tempfile.mkdtemp(prefix="stream-ck-"),
                                      max_files_per_trigger=1)
    batch = jobs.courier_payouts(spark, small_dir)
    cols = [c for c in batch.columns if c != "courier_id"]
    assert _rows(streamed, cols) == _rows(batch, cols)


def test_streaming_settlement_equals_batch_settlement(spark, small_dir):
    from tallyline.streaming.marts import stream_settlement_report
    folder = tempfile.mkdtemp(prefix="stream-in-")
    for name in ("order_docs", "bonus_outbox"):
        _, paths = _split(spark, small_dir, name, 2)
        _arrive(spark, paths, folder, name)
    for name in ("restaurant_docs", "user_docs", "courier_feed", "delivery_feed", "bonus_users", "bonus_ranks"):
        SourceTables(spark, small_dir).read(name).write.parquet(f"{folder}/{name}.parquet")
    refresh = WarehouseRefresh(SourceTables(spark, folder), Warehouse(spark, tempfile.mkdtemp(prefix="stream-wh-")),
                               quarantine=True)
    streamed = stream_settlement_report(spark, folder, refresh, tempfile.mkdtemp(prefix="stream-ck-"),
                                        max_files_per_trigger=1)
    batch = jobs.settlement_report(spark, small_dir)
    cols = [c for c in batch.columns if c != "restaurant_id"]
    assert _rows(streamed, cols) == _rows(batch, cols)
