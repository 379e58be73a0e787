"""Documents loaded in capped batches: each is staged at the cost of the batch, and none is lost."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from tallyline import jobs
from tallyline.plans import staging
from tallyline.schemas import USER_DOCS
from tallyline.sources import warehouse
from tallyline.sources.cursor_scans import capped_document_scan
from tallyline.sources.warehouse import Warehouse


def staged(wh: Warehouse) -> list[tuple]:
    rows = wh.read("stg", "ordersystem_users").select("id", "object_id", "object_value", "update_ts")
    return sorted(tuple(r) for r in rows.collect())


def test_batches_are_stored_in_one_rewrite(spark, small_dir, monkeypatch):
    """The table is not rewritten for every batch, and holds what merging batch after batch gives, ids included."""
    rewrites, real = [], warehouse.write_buckets
    monkeypatch.setattr(warehouse, "write_buckets", lambda rows, path, *rest: rewrites.append(path) or real(rows, path, *rest))
    r = jobs.new_refresh(spark, small_dir, document_cap=25)
    run = r.stage_documents("ordersystem_users")
    assert len(run.batches) > 3 and len(rewrites) == 1
    docs, one_by_one, after = r.sources.user_docs(), None, dt.datetime(2022, 1, 1)
    assert sum(n for n, _ in run.batches) == docs.count()
    for _, cut in run.batches[:-1]:
        batch = docs.where((F.col("update_ts") > F.lit(after)) & (F.col("update_ts") <= F.lit(cut)))
        one_by_one, after = staging.stage_documents(one_by_one, batch, USER_DOCS).localCheckpoint(), cut
    assert staged(r.wh) == sorted(tuple(x) for x in staging.staged_document_view(one_by_one).collect())


def test_a_load_that_stops_between_batches_loses_none(spark, small_dir, monkeypatch):
    r = jobs.new_refresh(spark, small_dir, document_cap=20)
    save, saved = r.save_cursor, []

    def failing(*args, **kw):
        if len(saved) == 2:
            raise RuntimeError("stopped")
        saved.append(save(*args, **kw))

    monkeypatch.setattr(r, "save_cursor", failing)
    with pytest.raises(RuntimeError, match="stopped"):
        r.stage_documents("ordersystem_users")
    # What was landed before the stop is in the table for every reader.
    assert 20 <= len(staged(Warehouse(spark, r.wh.root)))
    again = jobs.new_refresh(spark, small_dir, document_cap=20, warehouse=Warehouse(spark, r.wh.root))
    again.stage_documents("ordersystem_users")
    whole = jobs.new_refresh(spark, small_dir, document_cap=20)
    whole.stage_documents("ordersystem_users")
    assert staged(again.wh) == staged(whole.wh)


def test_tied_documents_share_a_batch(spark):
    times = [1, 2, 2, 2, 3, 4, 5, 5]
    rows = spark.createDataFrame([(i, dt.datetime(2024, 1, t)) for i, t in enumerate(times)], "n int, update_ts timestamp_ntz")
    found = [(n, cut.day, sorted(r.n for r in batch.collect()))
             for batch, n, cut in capped_document_scan(rows, dt.datetime(2022, 1, 1), 2)]
    assert found == [(4, 2, [0, 1, 2, 3]), (2, 4, [4, 5]), (2, 5, [6, 7])]
    assert not list(capped_document_scan(rows, dt.datetime(2025, 1, 1), 2))
