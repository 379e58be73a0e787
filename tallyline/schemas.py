"""Declared schemas: the raw sources and the 23 staging, detail and mart tables.

Nothing is inferred. Sources are read under these schemas, JSON payloads are
decoded with explicit paths and types, and every layer table is written and
read back under the schema listed here, so an absent table reads as empty.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType, DateType, DecimalType, IntegerType, LongType, ShortType, StringType,
    StructField, StructType, TimestampNTZType,
)

TS = TimestampNTZType()
MONEY = DecimalType(14, 2)
PAYOUT_MONEY = DecimalType(10, 2)


def _struct(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# ---------------------------------------------------------------- raw sources

ORDER_DOCS = _struct(
    ("_id", StringType()),
    ("date", TS),
    ("user", _struct(("id", StringType()))),
    ("restaurant", _struct(("id", StringType()))),
    ("order_items", ArrayType(_struct(("id", StringType()), ("name", StringType()),
                                      ("price", DecimalType(12, 2)), ("quantity", IntegerType())))),
    ("statuses", ArrayType(_struct(("status", StringType()), ("dttm", TS)))),
    ("final_status", StringType()),
    ("cost", MONEY),
    ("payment", MONEY),
    ("bonus_payment", MONEY),
    ("bonus_grant", MONEY),
    ("update_ts", TS),
)

RESTAURANT_DOCS = _struct(
    ("_id", StringType()),
    ("name", StringType()),
    ("menu", ArrayType(_struct(("_id", StringType()), ("name", StringType()),
                               ("price", DecimalType(12, 2)), ("category", StringType())))),
    ("update_ts", TS),
)

USER_DOCS = _struct(
    ("_id", StringType()),
    ("login", StringType()),
    ("name", StringType()),
    ("registration_ts", TS),
    ("update_ts", TS),
)

BONUS_USERS = _struct(("id", LongType()), ("order_user_id", StringType()))

BONUS_RANKS = _struct(
    ("id", IntegerType()),
    ("name", StringType()),
    ("bonus_percent", DecimalType(19, 5)),
    ("min_payment_threshold", DecimalType(19, 5)),
)

BONUS_OUTBOX = _struct(
    ("id", LongType()),
    ("event_ts", TS),
    ("event_type", StringType()),
    ("event_value", StringType()),
)

FEED = _struct(("fetch_ts", TS), ("body", StringType()))

SOURCES: dict[str, StructType] = {
    "order_docs": ORDER_DOCS,
    "restaurant_docs": RESTAURANT_DOCS,
    "user_docs": USER_DOCS,
    "bonus_users": BONUS_USERS,
    "bonus_ranks": BONUS_RANKS,
    "bonus_outbox": BONUS_OUTBOX,
    "courier_feed": FEED,
    "delivery_feed": FEED,
}

# ---------------------------------------------------------------- staging layer

def staged_documents(doc_schema: StructType) -> StructType:
    """A staged document: canonical JSON text plus the typed document at full precision."""
    return _struct(("id", LongType()), ("object_id", StringType()), ("object_value", StringType()),
                   ("update_ts", TS), ("object_doc", doc_schema))


STG_CONTENT = _struct(("id", LongType()), ("data", StringType()), ("load_ts", TS), ("update_ts", TS))

SETTINGS = _struct(("workflow_key", StringType()), ("workflow_settings", StringType()))

QUARANTINE = _struct(("source_table", StringType()), ("record_key", StringType()), ("reason", StringType()))

STG: dict[str, StructType] = {
    "bonussystem_events": _struct(("id", LongType()), ("event_ts", TS), ("event_type", StringType()),
                                  ("event_value", StringType())),
    "bonussystem_ranks": BONUS_RANKS,
    "bonussystem_users": _struct(("id", LongType()), ("source_id", LongType()), ("order_user_id", StringType())),
    "couriers": STG_CONTENT,
    "deliveries": STG_CONTENT,
    "ordersystem_orders": staged_documents(ORDER_DOCS),
    "ordersystem_restaurants": staged_documents(RESTAURANT_DOCS),
    "ordersystem_users": staged_documents(USER_DOCS),
    "srv_wf_settings": SETTINGS,
}

# ---------------------------------------------------------------- detail layer

DDS: dict[str, StructType] = {
    "dm_users": _struct(("id", LongType()), ("user_id", StringType()), ("user_login", StringType()),
                        ("user_name", StringType())),
    "dm_restaurants": _struct(("id", LongType()), ("restaurant_id", StringType()), ("restaurant_name", StringType()),
                              ("active_from", TS), ("active_to", TS)),
    "dm_timestamps": _struct(("id", LongType()), ("order_key", StringType()), ("ts", TS), ("year", ShortType()),
                             ("month", ShortType()), ("day", ShortType()), ("time", StringType()),
                             ("date", DateType())),
    "dm_products": _struct(("id", LongType()), ("restaurant_id", LongType()), ("restaurant_key", StringType()),
                           ("product_id", StringType()), ("product_name", StringType()),
                           ("product_price", MONEY), ("active_from", TS), ("active_to", TS)),
    "dm_courier": _struct(("id", LongType()), ("id_courier", StringType()), ("name", StringType()),
                          ("update_ts", TS)),
    "dm_delivery_address": _struct(("id", LongType()), ("address", StringType())),
    "dm_delivery_ts": _struct(("id", LongType()), ("delivery_ts", TS)),
    "dm_deliveries": _struct(("id", LongType()), ("delivery_key", StringType()), ("courier_key", StringType()),
                             ("delivery_ts", TS), ("address", StringType()), ("courier_id", LongType()),
                             ("delivery_ts_id", LongType()), ("address_id", LongType())),
    "dm_orders": _struct(("id", LongType()), ("order_key", StringType()), ("order_status", StringType()),
                         ("order_ts", TS), ("user_key", StringType()), ("restaurant_key", StringType()),
                         ("delivery_key", StringType()), ("user_id", LongType()), ("restaurant_id", LongType()),
                         ("timestamp_id", LongType()), ("delivery_id", LongType())),
    "fct_product_sales": _struct(("id", LongType()), ("product_id", LongType()), ("order_id", LongType()),
                                 ("restaurant_key", StringType()), ("product_key", StringType()),
                                 ("order_key", StringType()), ("count", IntegerType()), ("price", MONEY),
                                 ("total_sum", MONEY), ("bonus_payment", MONEY), ("bonus_grant", MONEY)),
    "fct_delivery": _struct(("id", LongType()), ("delivery_id", LongType()), ("delivery_key", StringType()),
                            ("sum", IntegerType()), ("rate", IntegerType()), ("tip_sum", IntegerType())),
    "srv_wf_settings": SETTINGS,
}

# ---------------------------------------------------------------- marts

SETTLEMENT_REPORT = _struct(
    ("restaurant_key", StringType()), ("restaurant_id", StringType()), ("restaurant_name", StringType()),
    ("settlement_date", DateType()), ("orders_count", IntegerType()), ("orders_total_sum", MONEY),
    ("orders_bonus_payment_sum", MONEY), ("orders_bonus_granted_sum", MONEY),
    ("order_processing_fee", MONEY), ("restaurant_reward_sum", MONEY),
)

COURIER_PAYOUTS = _struct(
    ("id_courier", StringType()), ("courier_id", LongType()), ("courier_name", StringType()),
    ("settlement_year", IntegerType()), ("settlement_month", IntegerType()), ("orders_count", IntegerType()),
    ("orders_total_sum", PAYOUT_MONEY), ("rate_avg", DecimalType(3, 2)), ("order_processing_fee", PAYOUT_MONEY),
    ("courier_order_sum", PAYOUT_MONEY), ("courier_tips_sum", PAYOUT_MONEY), ("courier_reward_sum", PAYOUT_MONEY),
)

CDM: dict[str, StructType] = {
    "dm_settlement_report": SETTLEMENT_REPORT,
    "courier_payouts": COURIER_PAYOUTS,
}

LAYERS: dict[str, dict[str, StructType]] = {"stg": STG, "dds": DDS, "cdm": CDM}

# What identifies a row of each layer table, apart from its surrogate id.
TABLE_KEYS: dict[tuple[str, str], list[str]] = {
    ("stg", "ordersystem_restaurants"): ["object_id"],
    ("stg", "ordersystem_users"): ["object_id"],
    ("stg", "ordersystem_orders"): ["object_id"],
    ("stg", "bonussystem_ranks"): ["id"],
    ("stg", "bonussystem_users"): ["source_id"],
    ("stg", "bonussystem_events"): ["id"],
    ("stg", "couriers"): ["data"],
    ("stg", "deliveries"): ["data"],
    ("dds", "dm_users"): ["user_id"],
    ("dds", "dm_restaurants"): ["restaurant_id"],
    ("dds", "dm_timestamps"): ["order_key"],
    ("dds", "dm_courier"): ["id_courier"],
    ("dds", "dm_delivery_address"): ["address"],
    ("dds", "dm_delivery_ts"): ["delivery_ts"],
    ("dds", "dm_products"): ["restaurant_key", "product_id"],
    ("dds", "dm_deliveries"): ["delivery_key"],
    ("dds", "dm_orders"): ["order_key"],
    ("dds", "fct_product_sales"): ["restaurant_key", "product_key", "order_key"],
    ("dds", "fct_delivery"): ["delivery_key"],
    ("cdm", "dm_settlement_report"): ["restaurant_key", "settlement_date"],
    ("cdm", "courier_payouts"): ["id_courier", "settlement_year", "settlement_month"],
}


def business_columns(layer: str, table: str) -> list[str]:
    """The columns of a layer table that are neither its key, a surrogate id nor the typed copy of a document."""
    keys = TABLE_KEYS[layer, table]
    return [f.name for f in LAYERS[layer][table].fields if f.name not in keys and f.name != "object_doc"
            and not (isinstance(f.dataType, LongType) and f.name.endswith("id"))]


# Staged delivery values decoded once per detail run, and each delivery's latest value.
_DELIVERY_FIELDS = (("order_id", StringType()), ("delivery_id", StringType()), ("courier_id", StringType()),
                    ("address", StringType()), ("delivery_ts", TS), ("rate", DecimalType(24, 8)),
                    ("sum", DecimalType(24, 8)), ("tip_sum", DecimalType(24, 8)))
DELIVERY_VALUES = _struct(("data", StringType()), ("load_ts", TS), ("update_ts", TS), *_DELIVERY_FIELDS)
LATEST_DELIVERIES = _struct(("delivery_id", StringType()),
                            *[f for f in _DELIVERY_FIELDS if f[0] != "delivery_id"])

SALE_LINES = _struct(("event_id", LongType()), ("event_ts", TS), ("pos", IntegerType()), ("order_key", StringType()),
                     ("product_key", StringType()),
                     *[(c, DecimalType(24, 8)) for c in ("price", "quantity", "bonus_payment", "bonus_grant")])

VIOLATIONS = {
    "source": _struct(("source_table", StringType()), ("record_key", StringType()), ("rule", StringType())),
    "detail": _struct(("table_name", StringType()), ("record_key", StringType()), ("rule", StringType())),
    "mart": _struct(("mart", StringType()), ("record_key", StringType()), ("rule", StringType())),
}

QUALITY_SUMMARY = _struct(("check_job", StringType()), ("rule", StringType()), ("violations", LongType()))
