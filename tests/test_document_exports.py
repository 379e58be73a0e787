"""Collections exported as JSON files: typed values read back, other lines set aside."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from tallyline.schemas import SOURCES
from tallyline.sources.document_exports import documents, read_export, undecodable

# Lines made up for the test; the last three are damaged on purpose.
LINES = [
    '{"_id": {"$oid": "r1"}, "name": "Alpha", "menu": [{"_id": {"$oid": "p1"}, "name": null, '
    '"price": {"$numberDecimal": "2.50"}, "category": "soups"}], "update_ts": {"$date": "2024-01-02T03:04:05.678901Z"}}',
    '{"update_ts": {"$date": "2024-01-02T00:00:00Z"}, "menu": null, "_id": {"$oid": "r2"}}',
    '{"_id": {"$oid": "r3"}, "name": "No time"}',
    '["no object"]',
    '{"_id": {"$oid": "r4"}, "update_ts": {"$date": "2024-01-02T00:00:00Z"}, "name": "cut',
]


def test_documents_and_damaged_lines(spark, tmp_path):
    (tmp_path / "a.json").write_text("\n".join(LINES[:2]))
    (tmp_path / "b.json").write_text("\n".join(LINES[2:]))
    lines = read_export(spark, str(tmp_path), SOURCES["restaurant_docs"])
    found = [tuple(r) for r in documents(lines).orderBy("_id").collect()]
    assert found == [("r1", "Alpha", [("p1", None, D("2.50"), "soups")], dt.datetime(2024, 1, 2, 3, 4, 5, 678901)),
                     ("r2", None, None, dt.datetime(2024, 1, 2))]
    assert {r.record_key for r in undecodable(lines, "restaurant_docs").collect()} == set(LINES[2:])
