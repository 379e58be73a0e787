"""Staging loads: land raw source rows as they are, merged idempotently.

Documents are staged as canonical JSON text, one row per document id (the
latest change wins). Feed records from the delivery service are staged by
content: one row per distinct JSON value, with the first and last time it was
fetched. Bonus-system rows keep their source values. Every function here is a
pure DataFrame transformation of (stored table, new batch) into the new table.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyline.functions.jsontext import document_text, evaluated_once, is_json_object, parsed_value, value_as_text, with_value
from tallyline.operators.merge import append_with_identity, content_upsert, guarded_upsert, land_documents, upsert
from tallyline.operators.quality import rule_violations

# Numeric fields of each feed record and of each bonus-transaction line that
# must be a JSON number or a string holding one.
DELIVERY_NUMBERS = ("rate", "sum", "tip_sum")
SALE_LINE_NUMBERS = ("price", "quantity", "bonus_payment", "bonus_grant")

# Limits a staged loyalty rank must meet.
RANK_NAME_MAX = 2048


# ---------------------------------------------------------------- documents

def canonical_documents(docs: DataFrame, schema: StructType) -> DataFrame:
    """One canonical JSON text per document row: ``object_id, object_value, update_ts``."""
    return docs.select(F.col("_id").alias("object_id"), document_text(schema).alias("object_value"),
                       F.col("update_ts"))


def document_batch(docs: DataFrame, schema: StructType) -> DataFrame:
    """Documents ready to land: canonical text plus the typed document at full precision."""
    doc = F.struct(*[F.col(f"`{f.name}`") for f in schema.fields])
    return docs.select(F.col("_id").alias("object_id"), document_text(schema).alias("object_value"),
                       F.col("update_ts"), doc.alias("object_doc"))


def untold_documents(docs: DataFrame, schema: StructType) -> DataFrame:
    """Documents ready to land, whose text is left to the merge."""
    doc = F.struct(*[F.col(f"`{f.name}`") for f in schema.fields])
    return docs.select(F.col("_id").alias("object_id"), F.lit(None).cast("string").alias("object_value"),
                       F.col("update_ts"), doc.alias("object_doc"))


def stage_documents(stored: DataFrame | None, docs: DataFrame, schema: StructType,
                    numbered_in: DataFrame | None = None) -> DataFrame:
    """Merge a batch of documents into the staged collection: latest per id, stable ids."""
    return land_documents(stored, untold_documents(docs, schema), numbered_in, text=value_as_text(F.col("object_doc"), schema))


def staged_document_view(staged: DataFrame) -> DataFrame:
    """The staged document columns without the typed copy."""
    return staged.select("id", "object_id", "object_value", "update_ts")


# ---------------------------------------------------------------- delivery-service feeds

def decode_feed(feed: DataFrame, numbers: tuple[str, ...] = ()) -> DataFrame:
    """Feed records with their canonical text ``data`` and quarantine ``reason`` added, parsing each body once.

    ``data`` is NULL when the body is not one valid JSON value. ``reason`` is
    NULL for records that can be staged, otherwise ``invalid_json``,
    ``not_object`` or ``bad_number`` (a listed numeric field that is neither a
    JSON number nor a string holding one).
    """
    def check(v: Column) -> Column:
        reason = (F.when(v.isNull(), F.lit("invalid_json"))
                  .when(~is_json_object(F.col("body")), F.lit("not_object")))
        if numbers:
            reason = reason.when(any_bad_number(v, numbers), F.lit("bad_number"))
        return F.struct(F.to_json(v).alias("data"), reason.alias("reason"))

    checked = evaluated_once(feed, "c", with_value(parsed_value(F.col("body")), check))
    return checked.select(*feed.columns, "c.data", "c.reason")


def text_fields(value: Column, fields: tuple[str, ...]) -> Column:
    """Fields of a JSON object as text, in one pass over the value.

    A number keeps its exact digits, a string its content and a nested value
    its JSON text; a missing field or JSON null gives NULL.
    """
    return F.try_variant_get(value, "$", "struct<" + ",".join(f"`{f}`:string" for f in fields) + ">")


def is_bad_number(text: Column) -> Column:
    """A present value that is neither a JSON number nor a string holding one."""
    return text.isNotNull() & text.try_cast("decimal(38,10)").isNull()


def any_bad_number(value: Column, fields: tuple[str, ...]) -> Column:
    """True when any of the fields of a JSON object holds something that is not a number."""
    return F.coalesce(with_value(text_fields(value, fields), lambda texts: holds_bad_number(texts, fields)), F.lit(False))


def holds_bad_number(texts: Column, fields: tuple[str, ...]) -> Column:
    """True when any of the fields, read as text by ``text_fields``, holds something that is not a number."""
    return reduce(or_, [is_bad_number(texts[f]) for f in fields])


def feed_quarantine(feed: DataFrame, source_table: str, numbers: tuple[str, ...] = ()) -> DataFrame:
    """``source_table, record_key, reason`` for feed bodies that cannot be staged; the key is the body."""
    return (decode_feed(feed, numbers).where(F.col("reason").isNotNull())
            .select(F.lit(source_table).alias("source_table"), F.col("body").alias("record_key"), "reason")
            .distinct())


def stage_content(stored: DataFrame | None, feed: DataFrame, numbers: tuple[str, ...] = ()) -> DataFrame:
    """Merge fetched records into content-keyed staging, leaving quarantined records out."""
    good = decode_feed(feed, numbers).where(F.col("reason").isNull())
    return content_upsert(stored, good.select("data", "fetch_ts"))


def stage_couriers(stored: DataFrame | None, feed: DataFrame) -> DataFrame:
    return stage_content(stored, feed)


def stage_deliveries(stored: DataFrame | None, feed: DataFrame) -> DataFrame:
    return stage_content(stored, feed, DELIVERY_NUMBERS)


# ---------------------------------------------------------------- bonus system

def stage_events(stored: DataFrame | None, outbox: DataFrame, cursor: int) -> DataFrame:
    """Merge the outbox: new ids are inserted, stored ids above ``cursor`` are replaced."""
    batch = outbox.select("id", "event_ts", "event_type", "event_value")
    return guarded_upsert(stored, batch, "id", cursor)


def rank_rules() -> dict[str, Column]:
    """Rules a loyalty rank must meet to be staged."""
    return {
        "rank_percent_non_negative": F.col("bonus_percent") >= F.lit(0),
        "rank_name_length": F.length("name") <= F.lit(RANK_NAME_MAX),
    }


def rank_violations(ranks: DataFrame) -> DataFrame:
    """``source_table, record_key, rule`` for ranks breaking a staging rule."""
    return (rule_violations(ranks, F.col("id"), rank_rules())
            .select(F.lit("bonus_ranks").alias("source_table"), "record_key", "rule"))


def stage_ranks(stored: DataFrame | None, ranks: DataFrame) -> DataFrame:
    """Merge ranks that meet the rules on their id, values exactly as in the source."""
    rules = rank_rules()
    ok = F.lit(True)
    for pred in rules.values():
        ok = ok & F.coalesce(pred, F.lit(True))
    good = ranks.where(ok).select("id", "name", "bonus_percent", "min_payment_threshold")
    return upsert(stored, good, ["id"], keep_from_target=(), id_col=None)


def stage_bonus_users(stored: DataFrame | None, users: DataFrame) -> DataFrame:
    """Append bonus users under new staging ids, skipping source ids already staged."""
    batch = users.select(F.col("id").alias("source_id"), "order_user_id")
    return append_with_identity(stored, batch, "source_id").select("id", "source_id", "order_user_id")


def latest_documents(docs: DataFrame, schema: StructType) -> DataFrame:
    """The version of each document id that staging keeps, without staging ids."""
    # Documents move without their text, which is as long again.
    batch = document_batch(docs.repartition("_id"), schema)
    latest = F.max(F.struct("update_ts", "object_value", "object_doc")).alias("w")
    return (batch.groupBy("object_id").agg(latest)
            .select("object_id", "w.object_value", "w.update_ts", "w.object_doc"))


def product_payments(value: Column) -> Column:
    """The ``product_payments`` array of a decoded event: the array itself or a string holding it."""
    return F.coalesce(
        F.try_variant_get(value, "$.product_payments", "array<variant>"),
        F.try_variant_get(F.try_parse_json(F.try_variant_get(value, "$.product_payments", "string")), "$",
                          "array<variant>"))


def parse_events(outbox: DataFrame) -> DataFrame:
    """Outbox rows with the value parsed (``v``) and the sale lines array (``lines``), if any."""
    parsed = evaluated_once(outbox, "v", F.try_parse_json(F.col("event_value")))
    return evaluated_once(parsed, "lines", product_payments(F.col("v")))


def event_reasons(outbox: DataFrame) -> DataFrame:
    """Outbox rows with the reason each undecodable event is quarantined (NULL when fine).

    Reasons: ``invalid_json``, ``not_object``, ``bad_product_payments`` (a sale
    whose lines are neither an array nor a string holding one) and
    ``bad_number``. The parsed value ``v`` and the ``lines`` array are kept.
    """
    parsed = parse_events(outbox)
    v, lines = F.col("v"), F.col("lines")
    is_sale = F.col("event_type") == F.lit("bonus_transaction")
    reason = (F.when(v.isNull(), F.lit("invalid_json"))
              .when(~is_json_object(F.col("event_value")), F.lit("not_object"))
              .when(is_sale & lines.isNull(), F.lit("bad_product_payments"))
              .when(is_sale & F.exists(lines, lambda e: any_bad_number(e, SALE_LINE_NUMBERS)), F.lit("bad_number")))
    return evaluated_once(parsed, "reason", reason)


def feed_values(feed: DataFrame, numbers: tuple[str, ...] = ()) -> DataFrame:
    """Distinct decodable feed values with first and last fetch, without staging ids."""
    good = decode_feed(feed, numbers).where(F.col("reason").isNull())
    return good.select("data", "fetch_ts").groupBy("data").agg(F.min("fetch_ts").alias("load_ts"), F.max("fetch_ts").alias("update_ts"))
