"""Sales that wait for their order: each bonus sale line comes out once its order has arrived.

Sale lines and orders are two streams, joined on the order id. Spark keeps both
sides in its keyed state store, so a line waits as long as it takes and an order
may come first; later snapshots of an order release nothing again. No watermark
is set, since an order may be weeks late and no line may be lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.money import amount, cents, whole
from tallyline.plans.detail import BONUS_TRANSACTION
from tallyline.plans.staging import SALE_LINE_NUMBERS, event_reasons, text_fields
from tallyline.streaming.ingest import stream_table

# State grows with the orders and lines seen, so it is kept on disk rather than on the heap.
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def decoded_sale_lines(outbox: DataFrame) -> DataFrame:
    """Every line of the decodable bonus transactions, one event at a time, so that it also works on a stream."""
    sales = event_reasons(outbox.where(F.col("event_type") == F.lit(BONUS_TRANSACTION))).where(F.col("reason").isNull())
    lines = sales.select(F.col("id").alias("event_id"), F.try_variant_get("v", "$.order_id", "string").alias("order_key"),
                         F.posexplode("lines").alias("pos", "line"))
    f = text_fields(F.col("line"), ("product_id", *SALE_LINE_NUMBERS))
    return lines.select("event_id", (F.col("pos") + 1).alias("line_no"), "order_key", f.alias("f")).select(
        "event_id", "line_no", "order_key", F.col("f.product_id").alias("product_key"),
        whole(amount(F.col("f.quantity"))).alias("quantity"),
        *[cents(amount(F.col(f"f.{c}"))).alias(c) for c in ("price", "bonus_payment", "bonus_grant")])


def released_sales(outbox: DataFrame, order_docs: DataFrame) -> DataFrame:
    """Sale lines whose order is known; the same for tables and for streams."""
    lines = decoded_sale_lines(outbox.dropDuplicates(["id"]))
    orders = order_docs.select(F.col("_id").alias("order_key")).dropDuplicates(["order_key"])
    return lines.join(orders, "order_key").select(
        "event_id", "line_no", "order_key", "product_key", "quantity", "price", "bonus_payment", "bonus_grant")


def stream_released_sales(spark: SparkSession, folder: str, target: str, checkpoint: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Write the lines that can be released by now to ``target`` and return all released so far.

    Run it again with the same checkpoint to go on where it stopped.
    """
    sales = released_sales(stream_table(spark, folder, "bonus_outbox", max_files_per_trigger),
                           stream_table(spark, folder, "order_docs", max_files_per_trigger))
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        query = (sales.writeStream.format("parquet").option("path", target).option("checkpointLocation", checkpoint)
                 .outputMode("append").trigger(availableNow=True).start())
    finally:
        spark.conf.set(STATE_STORE, before)
    query.awaitTermination()
    return spark.read.schema(sales.schema).parquet(target)
