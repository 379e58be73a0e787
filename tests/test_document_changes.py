"""Field changes: replaying them over a document's first version gives its last one."""

from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict

import pytest

from tallyline import jobs
from tallyline.plans.document_changes import field_changes
from tallyline.plans.staging import canonical_documents
from tallyline.schemas import SOURCES, USER_DOCS
from tallyline.sources.tables import SourceTables


def parts(value, path=""):
    """Paths and values of parsed JSON, as they stand in its canonical text."""
    below = value.items() if isinstance(value, dict) else enumerate(value) if isinstance(value, list) and value else None
    if below is None:
        text = str(value) if isinstance(value, (int, Number)) else json.dumps(value, ensure_ascii=False)
        return {path: text}
    return {p: v for name, part in below for p, v in parts(part, f"{path}/{name}" if path else str(name)).items()}


class Number(str):
    """A number as it is written."""


@pytest.mark.parametrize("table", ["order_docs", "restaurant_docs", "user_docs"])
def test_changes_lead_from_the_first_version_to_the_last(spark, small_dir, table):
    docs = SourceTables(spark, small_dir).read(table)
    versions = defaultdict(dict)
    for r in canonical_documents(docs, SOURCES[table]).collect():
        versions[r.object_id][r.update_ts] = max(r.object_value, versions[r.object_id].get(r.update_ts, ""))
    changes = defaultdict(list)
    for r in field_changes(docs, SOURCES[table]).collect():
        changes[r.object_id, r.update_ts].append(r)
    assert changes
    for object_id, texts in versions.items():
        state = None
        for at in sorted(texts):
            doc = json.loads(texts[at], parse_float=Number, parse_int=Number)
            del doc["update_ts"]
            if state is None:
                state = parts(doc)
                assert (object_id, at) not in changes
            for c in changes[object_id, at] if (object_id, at) in changes else []:
                assert state.get(c.path) == c.old_value != c.new_value
                state.pop(c.path, None)
                if c.new_value is not None:
                    state[c.path] = c.new_value
            assert state == parts(doc)


def test_one_version_for_each_change_time_and_nulls(spark):
    t = [dt.datetime(2024, 1, i) for i in (1, 2, 3)]
    rows = [("a", None, "x", t[0], t[0]), ("a", "l", "x", t[0], t[1]), ("a", "k", "x", t[0], t[1]), ("a", "l", None, t[0], t[2]),
            ("b", "l", "x", t[0], t[0])]
    got = field_changes(spark.createDataFrame(rows, USER_DOCS), USER_DOCS).collect()
    assert sorted((r.object_id, r.update_ts, r.path, r.old_value, r.new_value) for r in got) == [
        ("a", t[1], "login", "null", '"l"'), ("a", t[2], "name", '"x"', "null")]


def test_job_covers_all_collections(spark, small_dir):
    rows = jobs.document_field_changes(spark, small_dir)
    assert {r.collection for r in rows.select("collection").distinct().collect()} == {"orders", "restaurants", "users"}
