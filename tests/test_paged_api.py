"""The paged API source: pages of 50 until an empty page; a failed page fails the scan."""

from __future__ import annotations

import json

import pytest

from tallyline.sources.paged_api import last_loaded_offset, paged_api_scan, paged_source

# Courier records made up for the test.
RECORDS = [json.dumps({"_id": f"c{i:03d}", "name": f"Courier {i:03d}"}) for i in range(120)]


def api(records: list[str], fail_at: int | None = None):
    """A fetch function over ``records`` (a closure, so Spark ships it to the workers by value)."""
    def fetch(offset: int, limit: int) -> list[str]:
        if offset == fail_at:
            raise RuntimeError("page request failed")
        return records[offset:offset + limit]
    return fetch


def test_reads_every_page_until_an_empty_one(spark):
    pages = paged_api_scan(spark, api(RECORDS), page_size=50, partitions=3)
    rows = pages.orderBy("page_offset", "position").collect()
    assert [r.body for r in rows] == RECORDS
    sizes = pages.groupBy("page_offset").count().orderBy("page_offset").collect()
    assert [(r[0], r[1]) for r in sizes] == [(0, 50), (50, 50), (100, 20)]
    assert last_loaded_offset(pages) == 150


def test_a_failed_page_fails_the_scan(spark):
    with pytest.raises(Exception, match="page request failed"):
        paged_api_scan(spark, api(RECORDS, fail_at=50), page_size=50, partitions=2).collect()


def test_couriers_land_from_the_api_with_the_page_offset(spark):
    import datetime as dt
    import tempfile

    from tallyline.plans.refresh import WarehouseRefresh
    from tallyline.sources.tables import SourceTables
    from tallyline.sources.warehouse import Warehouse

    refresh = WarehouseRefresh(SourceTables(spark, tempfile.mkdtemp()), Warehouse(spark, tempfile.mkdtemp()))
    run = refresh.stage_from_api("couriers", api(RECORDS), dt.datetime(2024, 1, 1))
    assert run.batches == [(120, 150)]
    assert refresh.wh.read("stg", "couriers").count() == 120
    assert refresh.settings()["couriers_origin_to_stg_workflow"] == {"last_loaded_offset": 150}


def test_load_runs_log_what_was_new(spark):
    import datetime as dt
    import tempfile

    from tallyline import jobs
    from tallyline.sources.warehouse import Warehouse

    # Deliveries made up for the test; 4 and 4.0 are the same value.
    served = {
        1: ['{"delivery_id": "d%d", "rate": 4}' % i for i in range(60)] + ["{broken"],
        2: ['{"delivery_id": "d0", "rate": 4.0}', '{"delivery_id": "d0", "rate": 5}', '{"delivery_id": "d0", "rate": 5}',
            '{"delivery_id": "d1", "rate": "good"}'],
    }

    def fetch(run: dict, offset: int, limit: int) -> list[str]:
        return served[run["run_date"].day][offset:offset + limit]

    days = [dt.date(2024, 1, day) for day in served]
    runs = spark.createDataFrame([("deliveries", day) for day in days], "resource string, run_date date")
    wh = Warehouse(spark, tempfile.mkdtemp())
    log = jobs.api_load_runs(spark, runs, fetch, warehouse=wh).orderBy("run_date").collect()
    assert [tuple(r)[2:] for r in log] == [(61, 2, 100, 1, 60, 0), (4, 1, 50, 1, 1, 1)]
    assert wh.read("stg", "deliveries").count() == 61
    assert {r.reason for r in wh.read("quarantine", "payloads").collect()} == {"invalid_json", "bad_number"}


def test_a_partition_requests_neighbouring_pages():
    pages, partitions, block = 20_000, 8, 100
    requested = []
    for i in range(partitions):
        def fetch(offset: int, limit: int) -> list[str]:
            requested.append((i, offset))
            return ["{}"] if offset < pages else []
        source = paged_source(fetch, page_size=1, partitions=partitions)
        reader = source({}).reader(None)
        for _ in reader.read(reader.partitions()[i]):
            pass
    served = [offset for _, offset in requested if offset < pages]
    assert sorted(served) == list(range(pages))
    assert len(requested) == pages + partitions
    assert len({(i, offset // block) for i, offset in requested}) < 3 * pages // block
