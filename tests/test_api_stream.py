"""The paged API as a stream: restarts ask for no finished page again and miss no record."""

from __future__ import annotations

import json
import tempfile
from pathlib import Path

import pytest

from tallyline import jobs
from tallyline.sources.warehouse import Warehouse


def api(records: list[str], requests: str, fail_at: int | None = None):
    """A fetch function that leaves a file for each request of more than one record."""
    def fetch(offset: int, limit: int) -> list[str]:
        if limit > 1:
            if offset == fail_at:
                raise RuntimeError("page request failed")
            (Path(requests) / f"{offset}-{limit}").touch(exist_ok=False)
        return records[offset:offset + limit]
    return fetch


def test_restarts_go_on_where_the_last_run_ended(spark):
    # Courier records made up for the test: 100 values, then repeats and a broken one.
    records = [json.dumps({"_id": f"c{i % 100:03d}", "name": "Courier"}) for i in range(170)] + ["{broken", "[]"]
    requests, folder = tempfile.mkdtemp(), tempfile.mkdtemp()
    wh = Warehouse(spark, tempfile.mkdtemp())

    def run(listed: int, fail_at: int | None = None) -> list[tuple]:
        log = jobs.api_stream_ingest(spark, {"couriers": api(records[:listed], requests, fail_at)}, warehouse=wh, folder=folder)
        return sorted(tuple(r)[1:] for r in log.collect())

    assert run(70) == [(0, 50, 0, 50), (50, 20, 0, 20)]
    assert run(70) == [(0, 50, 0, 50), (50, 20, 0, 20)]
    with pytest.raises(Exception, match="page request failed"):
        run(100, fail_at=70)
    assert run(172) == [(0, 50, 0, 50), (50, 50, 0, 50), (100, 50, 0, 0), (150, 22, 2, 0)]
    assert {p.name for p in Path(requests).iterdir()} == {"0-50", "50-20", "70-30", "100-50", "150-22"}
    assert wh.read("stg", "couriers").count() == 100
    assert {r.reason for r in wh.read("quarantine", "payloads").collect()} == {"invalid_json", "not_object"}


def test_landed_records_are_parsed_once(spark):
    """The page log is made of the decoded values as stored, not of the bodies again."""
    records = [json.dumps({"_id": f"c{i}", "name": "Courier made up for the test"}) for i in range(60)]
    log = jobs.api_stream_ingest(spark, {"couriers": lambda offset, limit: records[offset:offset + limit]})
    assert "body#" not in log._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(tuple(r)[1:] for r in log.collect()) == [(0, 50, 0, 50), (50, 10, 0, 10)]
