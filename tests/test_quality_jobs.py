"""What the data-quality and paged-fetch jobs store beside the rows they return."""

from __future__ import annotations

import datetime as dt

from tallyline import jobs
from tallyline.operators.cursors import read_settings
from tallyline.session import shared_dir
from tallyline.sources.warehouse import Warehouse


def test_fetch_saves_the_offset_reached(spark):
    def fetch(offset, limit):
        return [f'{{"_id": "c{i:03}", "name": "n{i:03}"}}' for i in range(offset, min(offset + limit, 120))]

    wh = Warehouse(spark, shared_dir(spark, "warehouse"))
    assert jobs.paged_courier_fetch(spark, fetch, warehouse=wh).count() == 120
    key = jobs.STAGING_LOADS["couriers"][1]
    assert read_settings(wh.read("stg", "srv_wf_settings"), key) == {"last_loaded_offset": 150}


def test_undecodable_records_are_quarantined(spark, monkeypatch):
    # Made-up feed with one sound record, one that is cut off and one that is no object.
    folder, stores = shared_dir(spark, "sources"), []
    rows = [(dt.datetime(2024, 1, 1), body) for body in ('{"_id": "a", "name": "A"}', '{"_id": ', "[1]")]
    spark.createDataFrame(rows, "fetch_ts timestamp_ntz, body string").write.parquet(f"{folder}/courier_feed.parquet")
    make = jobs.new_refresh
    monkeypatch.setattr(jobs, "new_refresh", lambda *a, **k: stores.append(make(*a, **k)) or stores[-1])

    assert [r["data"] for r in jobs.stage_couriers(spark, folder).collect()] == ['{"_id":"a","name":"A"}']
    stored = {tuple(r) for r in stores[0].wh.read("quarantine", "payloads").collect()}
    assert stored == {("courier_feed", '{"_id": ', "invalid_json"), ("courier_feed", "[1]", "not_object")}
