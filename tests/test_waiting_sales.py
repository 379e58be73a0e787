"""Sales that wait for their order, streamed in parts with restarts. All events are made up for the test."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter
from decimal import Decimal

from tallyline import jobs
from tallyline.schemas import BONUS_OUTBOX
from tallyline.sources.tables import SourceTables
from tallyline.streaming.sales import released_sales, stream_released_sales

AT = dt.datetime(2024, 1, 1)


def sale(event_id: int, order: str, *lines: dict, text: bool = False):
    payments = json.dumps(lines) if text else list(lines)
    return event_id, AT, "bonus_transaction", json.dumps({"order_id": order, "product_payments": payments})


def test_lines_come_out_once_whatever_arrives_first(spark, small_dir, tmp_path):
    orders = SourceTables(spark, small_dir).order_docs()
    first, second = [r[0] for r in orders.select("_id").distinct().orderBy("_id").limit(2).collect()]
    line = {"product_id": "p", "price": "2.005", "quantity": 2, "bonus_payment": 1, "bonus_grant": None}
    waves = [
        ([sale(1, first, line, line), sale(2, second, line, text=True), sale(3, "unknown", line)], None),
        ([sale(4, first, {"product_id": None})], first),
        ([sale(5, first, {**line, "price": "many"}), (6, AT, "bonus_transaction", "{"), (7, AT, "user_rank", "{}")], first),
        ([], second),
    ]
    # The streams start with folders that hold their columns and no rows.
    events = spark.createDataFrame([], BONUS_OUTBOX)
    events.write.parquet(f"{tmp_path}/in/bonus_outbox")
    orders.limit(0).write.parquet(f"{tmp_path}/in/order_docs")
    released = []
    for rows, order in waves:
        if rows:
            spark.createDataFrame(rows, BONUS_OUTBOX).write.mode("append").parquet(f"{tmp_path}/in/bonus_outbox")
        if order:
            orders.where(f"_id = '{order}'").write.mode("append").parquet(f"{tmp_path}/in/order_docs")
        result = stream_released_sales(spark, f"{tmp_path}/in", f"{tmp_path}/out", f"{tmp_path}/checkpoint", 1)
        released.append(sorted((r.event_id, r.line_no) for r in result.collect()))
    assert released == [[], [(1, 1), (1, 2), (4, 1)], [(1, 1), (1, 2), (4, 1)], [(1, 1), (1, 2), (2, 1), (4, 1)]]
    row = result.where("event_id = 2").first()
    assert (row.product_key, row.quantity, row.price, row.bonus_payment, row.bonus_grant) == (
        "p", 2, Decimal("2.01"), Decimal("1.00"), None)


def test_stream_equals_batch(spark, small_dir):
    sources = SourceTables(spark, small_dir)
    batch = released_sales(sources.bonus_outbox(), sources.order_docs())
    assert Counter(jobs.sales_awaiting_orders(spark, small_dir).collect()) == Counter(batch.collect())
