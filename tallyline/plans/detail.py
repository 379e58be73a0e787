"""Detail loads: typed dimensions and facts with stable surrogate keys, built from staging.

Each load takes staged tables (and the dimensions it resolves against), plus
the stored version of its own table, and returns the merged table together
with the rows it rejects as ``table_name, record_key, rule``. JSON payloads
are decoded with explicit paths and types through Spark's variant type, so
quoted numbers and exact decimals are read correctly and nothing goes through
Python per row.

Dimensions that grow with the facts (timestamps, deliveries, orders) are
joined by shuffle, never force-broadcast; small ones (couriers, restaurants)
are left to adaptive execution, which broadcasts them once their measured
size is under the broadcast threshold.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ShortType

from tallyline.functions.jsontext import evaluated_once
from tallyline.functions.money import WIDE, amount, cents, whole
from tallyline.functions.timefmt import parse_wall_clock, round_to_second
from tallyline.operators.merge import insert_if_absent, upsert
from tallyline.operators.quality import rule_violations
from tallyline.plans.staging import SALE_LINE_NUMBERS, document_batch, holds_bad_number, parse_events, text_fields
from tallyline.schemas import RESTAURANT_DOCS
from tallyline.session import written

# Every dimension row is open-ended: no history is kept, rows are overwritten in place.
ACTIVE_TO = dt.datetime(2099, 12, 31)

# Calendar range a detail timestamp must fall in.
YEAR_RANGE = (2022, 2499)

CLOSED = "CLOSED"
BONUS_TRANSACTION = "bonus_transaction"


@dataclass
class Load:
    """A detail table after a load, and the rows the load rejected."""

    rows: DataFrame
    rejects: DataFrame | None = None


def _rejects(df: DataFrame, table: str) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), "record_key", "rule")


def _active_to() -> Column:
    return F.lit(ACTIVE_TO).cast("timestamp_ntz")


# ---------------------------------------------------------------- order-system dimensions

def load_dm_users(stg_users: DataFrame, stored: DataFrame | None = None) -> Load:
    """Users whose latest login and name are both present, under their staging ids; others are removed."""
    users = stg_users.select("id", F.col("object_id").alias("user_id"),
                             F.col("object_doc.login").alias("user_login"),
                             F.col("object_doc.name").alias("user_name"))
    good = users.where(F.col("user_login").isNotNull() & F.col("user_name").isNotNull())
    return Load(upsert(stored, good, ["id"], keep_from_target=(), id_col=None, drop_absent=True))


def load_dm_restaurants(stg_restaurants: DataFrame, stored: DataFrame | None = None) -> Load:
    """Restaurants from their latest staged version, overwritten in place."""
    rows = stg_restaurants.select("id", F.col("object_id").alias("restaurant_id"),
                                  F.col("object_doc.name").alias("restaurant_name"),
                                  F.col("update_ts").alias("active_from"), _active_to().alias("active_to"))
    return Load(upsert(stored, rows, ["id"], keep_from_target=(), id_col=None))


def load_dm_timestamps(stg_orders: DataFrame, stored: DataFrame | None = None) -> Load:
    """Calendar parts of each order's date, one row per order under its staging id."""
    ts = F.col("object_doc.date")
    rows = stg_orders.select(
        "id", F.col("object_id").alias("order_key"), ts.alias("ts"),
        F.year(ts).cast(ShortType()).alias("year"), F.month(ts).cast(ShortType()).alias("month"),
        F.dayofmonth(ts).cast(ShortType()).alias("day"), F.date_format(ts, "HH:mm:ss").alias("time"),
        F.to_date(ts).alias("date"))
    rules = {
        "timestamp_year_range": F.col("year").between(*YEAR_RANGE),
        "timestamp_month_range": F.col("month").between(1, 12),
        "timestamp_day_range": F.col("day").between(1, 31),
    }
    ok = F.lit(True)
    for pred in rules.values():
        ok = ok & F.coalesce(pred, F.lit(True))
    rejects = _rejects(rule_violations(rows, F.col("order_key"), rules), "dm_timestamps")
    # The batch holds every staged order, so a stored row it lacks was rejected since.
    return Load(upsert(stored, rows.where(ok), ["id"], keep_from_target=(), id_col=None, drop_absent=True), rejects)


def menu_items(restaurant_versions: DataFrame) -> DataFrame:
    """Each (restaurant, menu item) of any version, from the latest version that lists it."""
    # A version's place among its restaurant's stands for its text, which would be copied to each of its items.
    place = F.rank().over(Window.partitionBy("object_id").orderBy("update_ts", "object_value"))
    versions = document_batch(restaurant_versions, RESTAURANT_DOCS).withColumn("version", place)
    items = versions.select(F.col("object_id").alias("restaurant_key"), "update_ts", "version",
                            F.explode("object_doc.menu").alias("item"))
    items = items.where(F.col("item._id").isNotNull())
    latest = F.max(F.struct("version", "update_ts", F.col("item.name").alias("name"),
                            F.col("item.price").alias("price"))).alias("w")
    return (items.groupBy("restaurant_key", F.col("item._id").alias("product_id")).agg(latest)
            .select("restaurant_key", "product_id", F.col("w.name").alias("product_name"),
                    F.col("w.price").alias("price"), F.col("w.update_ts").alias("active_from")))


def load_dm_products(restaurant_versions: DataFrame, dm_restaurants: DataFrame,
                     stored: DataFrame | None = None) -> Load:
    """Every menu item ever listed, with the price and name of the latest version listing it."""
    items = menu_items(restaurant_versions)
    restaurants = dm_restaurants.select(F.col("restaurant_id").alias("restaurant_key"),
                                        F.col("id").alias("restaurant_id"))
    rows = (items.join(restaurants, "restaurant_key")
            .select("restaurant_id", "restaurant_key", "product_id", "product_name",
                    cents(F.col("price")).alias("product_price"), "active_from", _active_to().alias("active_to")))
    # The table and its rejects share the menus.
    rows = written(rows, "menu-products")
    rules = {"product_price_non_negative": F.col("product_price") >= F.lit(0)}
    key = F.concat_ws("/", "restaurant_key", "product_id")
    rejects = _rejects(rule_violations(rows, key, rules), "dm_products")
    good = rows.where(F.coalesce(rules["product_price_non_negative"], F.lit(True)))
    merged = upsert(stored, good, ["restaurant_key", "product_id"], order_by=["restaurant_key", "product_id"],
                    drop_absent=True)
    return Load(merged, rejects)


# ---------------------------------------------------------------- delivery-service dimensions

def decode_couriers(stg_couriers: DataFrame) -> DataFrame:
    parsed = stg_couriers.select("data", "load_ts", "update_ts",
                                 text_fields(F.try_parse_json(F.col("data")), ("_id", "name")).alias("f"))
    return parsed.select("data", "load_ts", "update_ts", F.col("f._id").alias("id_courier"),
                         F.col("f.name").alias("name"))


def load_dm_courier(stg_couriers: DataFrame, stored: DataFrame | None = None) -> Load:
    """One row per courier: the name of its last-fetched record; first-load time kept."""
    couriers = decode_couriers(stg_couriers).where(F.col("id_courier").isNotNull())
    latest = (couriers.groupBy("id_courier")
              .agg(F.max(F.struct("update_ts", "data", "name")).alias("w"), F.min("load_ts").alias("update_ts"))
              .select("id_courier", F.col("w.name").alias("name"), "update_ts"))
    merged = upsert(stored, latest, ["id_courier"], keep_from_target=("id", "update_ts"), order_by=["id_courier"])
    return Load(merged.select("id", "id_courier", "name", "update_ts"))


DELIVERY_FIELDS = ("order_id", "delivery_id", "courier_id", "address", "delivery_ts", "rate", "sum", "tip_sum")


def decode_deliveries(stg_deliveries: DataFrame) -> DataFrame:
    """Every staged delivery value with its fields decoded; amounts as exact decimals."""
    parsed = stg_deliveries.select("data", "load_ts", "update_ts",
                                   text_fields(F.try_parse_json(F.col("data")), DELIVERY_FIELDS).alias("f"))
    f = F.col("f")
    return parsed.select(
        "data", "load_ts", "update_ts", *[f[c].alias(c) for c in ("order_id", "delivery_id", "courier_id", "address")],
        parse_wall_clock(f["delivery_ts"]).alias("delivery_ts"),
        *[amount(f[c]).alias(c) for c in ("rate", "sum", "tip_sum")])


def latest_deliveries(stg_deliveries: DataFrame | None = None, decoded: DataFrame | None = None) -> DataFrame:
    """The latest value of each delivery id (latest fetch, then greatest text).

    Pass ``decoded`` (the output of ``decode_deliveries``) to reuse values decoded once.
    """
    d = (decoded if decoded is not None else decode_deliveries(stg_deliveries)).where(
        F.col("delivery_id").isNotNull())
    fields = ["order_id", "courier_id", "address", "delivery_ts", "rate", "sum", "tip_sum"]
    w = F.max(F.struct("update_ts", "data", *fields)).alias("w")
    return d.groupBy("delivery_id").agg(w).select("delivery_id", *[F.col(f"w.{f}").alias(f) for f in fields])


def load_dm_delivery_address(stg_deliveries: DataFrame, stored: DataFrame | None = None,
                             decoded: DataFrame | None = None) -> Load:
    """Every distinct address text of any staged value, compared exactly."""
    decoded = decoded if decoded is not None else decode_deliveries(stg_deliveries)
    addresses = decoded.select("address").where(F.col("address").isNotNull()).distinct()
    return Load(insert_if_absent(stored, addresses, ["address"]))


def load_dm_delivery_ts(stg_deliveries: DataFrame, stored: DataFrame | None = None,
                        decoded: DataFrame | None = None) -> Load:
    """Every distinct delivery time at full precision; new ids follow time order."""
    decoded = decoded if decoded is not None else decode_deliveries(stg_deliveries)
    times = (decoded.select("delivery_ts")
             .where(F.col("delivery_ts").isNotNull()).distinct())
    return Load(insert_if_absent(stored, times, ["delivery_ts"]))


def load_dm_deliveries(stg_deliveries: DataFrame, dm_courier: DataFrame, dm_delivery_ts: DataFrame,
                       dm_delivery_address: DataFrame, stored: DataFrame | None = None,
                       latest: DataFrame | None = None, decoded: DataFrame | None = None) -> Load:
    """Each delivery resolved to courier, time and address ids; a miss stays NULL."""
    decoded = decoded if decoded is not None else decode_deliveries(stg_deliveries)
    latest = latest if latest is not None else latest_deliveries(decoded=decoded)
    rows = (latest.select(F.col("delivery_id").alias("delivery_key"), F.col("courier_id").alias("courier_key"),
                          "delivery_ts", "address")
            .join(dm_courier.select(F.col("id_courier").alias("courier_key"), F.col("id").alias("courier_id")),
                  "courier_key", "left")
            .join(dm_delivery_ts.select("delivery_ts", F.col("id").alias("delivery_ts_id")), "delivery_ts", "left")
            .join(dm_delivery_address.select("address", F.col("id").alias("address_id")), "address", "left")
            .select("delivery_key", "courier_key", "delivery_ts", "address", "courier_id", "delivery_ts_id",
                    "address_id"))
    missing_id = (decoded.where(F.col("delivery_id").isNull())
                  .select(F.col("data").alias("record_key"), F.lit("delivery_id_required").alias("rule")).distinct())
    merged = upsert(stored, rows, ["delivery_key"], order_by=["delivery_key"], distinct_keys=True)
    return Load(merged.select("id", "delivery_key", "courier_key", "delivery_ts", "address", "courier_id",
                              "delivery_ts_id", "address_id"), _rejects(missing_id, "dm_deliveries"))


def load_fct_delivery(stg_deliveries: DataFrame, dm_deliveries: DataFrame, stored: DataFrame | None = None,
                      latest: DataFrame | None = None) -> Load:
    """Amount, rating and tip of each known delivery, rounded half away from zero to integers.

    A delivery whose latest record lacks a measure is rejected, and removed if it was stored.
    """
    latest = latest if latest is not None else latest_deliveries(stg_deliveries)
    known = latest.join(dm_deliveries.select(F.col("id").alias("delivery_id_sk"),
                                             F.col("delivery_key").alias("delivery_id")), "delivery_id")
    complete = F.col("rate").isNotNull() & F.col("sum").isNotNull() & F.col("tip_sum").isNotNull()
    rejects = known.where(~complete).select(F.col("delivery_id").alias("record_key"),
                                            F.lit("delivery_measures_required").alias("rule"))
    rows = known.where(complete).select(
        F.col("delivery_id_sk").alias("delivery_id"), F.col("delivery_id").alias("delivery_key"),
        whole(F.col("sum")).alias("sum"), whole(F.col("rate")).alias("rate"), whole(F.col("tip_sum")).alias("tip_sum"))
    merged = upsert(stored, rows, ["delivery_id"], order_by=["delivery_key"], drop_absent=True, distinct_keys=True)
    return Load(merged.select("id", "delivery_id", "delivery_key", "sum", "rate", "tip_sum"),
                _rejects(rejects, "fct_delivery"))


# ---------------------------------------------------------------- orders and sales

def latest_status(statuses: Column) -> Column:
    """The status with the greatest time; on a tie the later array position wins."""
    ranked = F.transform(statuses, lambda s, i: F.struct(s["dttm"].alias("dttm"), i.alias("pos"),
                                                         s["status"].alias("status")))
    return F.array_max(ranked)


def load_dm_orders(stg_orders: DataFrame, latest_delivery_values: DataFrame, dm_users: DataFrame,
                   dm_restaurants: DataFrame, dm_timestamps: DataFrame, dm_deliveries: DataFrame,
                   stored: DataFrame | None = None) -> Load:
    """Each order's latest status, resolved to user, restaurant, order-time and delivery ids.

    The order time is the timestamp row whose time, rounded half up to whole
    seconds, equals the latest status time so rounded (lowest order id on a
    tie). Orders with no statuses vanish; unresolved ones are rejected. Neither
    stays in the table if an earlier load stored it.
    """
    orders = (stg_orders.where(F.size("object_doc.statuses") > 0)
              .select(F.col("object_id").alias("order_key"), F.col("object_doc.user.id").alias("user_key"),
                      F.col("object_doc.restaurant.id").alias("restaurant_key"),
                      latest_status(F.col("object_doc.statuses")).alias("last"))
              .select("order_key", "user_key", "restaurant_key", F.col("last.status").alias("order_status"),
                      round_to_second(F.col("last.dttm")).alias("status_second")))
    by_second = (dm_timestamps.where(F.col("ts").isNotNull())
                 .groupBy(round_to_second(F.col("ts")).alias("status_second"))
                 .agg(F.min(F.struct("order_key", "id", "ts")).alias("m"))
                 .select("status_second", F.col("m.id").alias("timestamp_id"), F.col("m.ts").alias("order_ts")))
    delivery_of_order = (latest_delivery_values.where(F.col("order_id").isNotNull())
                         .groupBy(F.col("order_id").alias("order_key"))
                         .agg(F.max(F.struct("delivery_ts", "delivery_id")).alias("m"))
                         .select("order_key", F.col("m.delivery_id").alias("delivery_key")))
    resolved = (orders
                .join(by_second, "status_second", "left")
                .join(dm_users.select(F.col("user_id").alias("user_key"), F.col("id").alias("user_id")),
                      "user_key", "left")
                .join(dm_restaurants.select(F.col("restaurant_id").alias("restaurant_key"),
                                            F.col("id").alias("restaurant_id")), "restaurant_key", "left")
                .join(delivery_of_order, "order_key", "left")
                .join(dm_deliveries.select("delivery_key", F.col("id").alias("delivery_id")), "delivery_key", "left"))
    # The table and its rejects share the joins.
    resolved = written(resolved, "resolved-orders")
    rules = {
        "order_user_known": F.col("user_id").isNotNull(),
        "order_restaurant_known": F.col("restaurant_id").isNotNull(),
        "order_timestamp_match": F.col("timestamp_id").isNotNull(),
    }
    rejects = _rejects(rule_violations(resolved, F.col("order_key"), rules), "dm_orders")
    good = resolved.where(rules["order_user_known"] & rules["order_restaurant_known"] & rules["order_timestamp_match"])
    cols = ["order_key", "order_status", "order_ts", "user_key", "restaurant_key", "delivery_key", "user_id",
            "restaurant_id", "timestamp_id", "delivery_id"]
    merged = upsert(stored, good.select(*cols), ["order_key"], order_by=["order_key"], drop_absent=True, distinct_keys=True)
    return Load(merged.select("id", *cols), rejects)


def sale_lines(stg_events: DataFrame) -> DataFrame:
    """Lines of decodable bonus transactions: ``event_id, event_ts, pos, order_key, product_key`` and amounts.

    ``product_payments`` may be the array itself or a string holding it;
    numbers may be quoted. An event whose JSON does not decode has no lines,
    and an event with any line holding something other than a number is
    quarantined whole, so none of its lines is returned.
    """
    sales = parse_events(stg_events.where(F.col("event_type") == F.lit(BONUS_TRANSACTION)))
    events = sales.select(F.col("id").alias("event_id"), "event_ts",
                          F.try_variant_get(F.col("v"), "$.order_id", "string").alias("order_key"), "lines")
    fields = ("product_id",) + SALE_LINE_NUMBERS
    decoded = evaluated_once(events, "decoded", F.transform("lines", lambda line: text_fields(line, fields)))
    bad = F.exists("decoded", lambda f: holds_bad_number(f, SALE_LINE_NUMBERS))
    good = decoded.where(~bad).select("event_id", "event_ts", "order_key", F.posexplode("decoded").alias("pos", "f"))
    return good.select("event_id", "event_ts", "pos", "order_key", F.col("f.product_id").alias("product_key"),
                       *[amount(F.col(f"f.{c}")).alias(c) for c in SALE_LINE_NUMBERS])


def load_fct_product_sales(stg_events: DataFrame, dm_orders: DataFrame, dm_products: DataFrame,
                           stored: DataFrame | None = None, lines: DataFrame | None = None) -> Load:
    """One sales line per product, restaurant and known order, at the event's price.

    A product sold twice in one order keeps its latest line (latest event time,
    then later array position). A product id on several menus (a chain) gives
    one line per restaurant. Pass ``lines`` (the output of ``sale_lines``) to
    reuse lines decoded once.
    """
    lines = lines if lines is not None else sale_lines(stg_events)
    orders = dm_orders.select("order_key", F.col("id").alias("order_id"))
    known = lines.join(orders, "order_key")
    products = dm_products.select(F.col("product_id").alias("product_key"), F.col("id").alias("product_id"),
                                  "restaurant_key")
    # Lines of unknown products are few, so they are found before their orders are looked up.
    unknown_product = (lines.join(products.select("product_key").distinct(), "product_key", "left_anti")
                       .join(orders, "order_key")
                       .select(F.concat_ws("/", F.col("event_id").cast("string"), "product_key").alias("record_key"),
                               F.lit("sale_product_known").alias("rule")))
    amounts = ["price", "quantity", "bonus_payment", "bonus_grant"]
    latest = (known.groupBy("order_key", "order_id", "product_key")
              .agg(F.max(F.struct("event_ts", "pos", "event_id", *amounts)).alias("w"))
              .select("order_key", "order_id", "product_key", *[F.col(f"w.{c}").alias(c) for c in
                                                                 ["event_id", *amounts]]))
    measured = (latest.join(products, "product_key")
                .select("product_id", "order_id", "restaurant_key", "product_key", "order_key", "event_id",
                        whole(F.col("quantity")).alias("count"), cents(F.col("price")).alias("price"),
                        # A whole quantity keeps every fraction digit of the product until it is rounded.
                        cents(F.col("price") * F.round("quantity", 0).cast("decimal(10,0)")).alias("total_sum"),
                        cents(F.col("bonus_payment")).alias("bonus_payment"),
                        cents(F.col("bonus_grant")).alias("bonus_grant")))
    # The table and its rejects share the joins.
    measured = written(measured, "measured-sales")
    measures = ["count", "price", "total_sum", "bonus_payment", "bonus_grant"]
    non_negative = F.lit(True)
    for m in measures:
        non_negative = non_negative & F.coalesce(F.col(m) >= 0, F.lit(True))
    negative = (measured.where(~non_negative)
                .select(F.concat_ws("/", F.col("event_id").cast("string"), "product_key").alias("record_key"),
                        F.lit("sale_measure_non_negative").alias("rule")))
    good = measured.where(non_negative).drop("event_id")
    merged = upsert(stored, good, ["product_id", "order_id"], order_by=["restaurant_key", "product_key", "order_key"],
                    drop_absent=True, distinct_keys=True)
    cols = ["id", "product_id", "order_id", "restaurant_key", "product_key", "order_key", *measures]
    return Load(merged.select(*cols), _rejects(unknown_product.unionByName(negative).distinct(), "fct_product_sales"))


__all__ = [
    "Load", "load_dm_users", "load_dm_restaurants", "load_dm_timestamps", "load_dm_products", "load_dm_courier",
    "load_dm_delivery_address", "load_dm_delivery_ts", "load_dm_deliveries", "load_fct_delivery", "load_dm_orders",
    "load_fct_product_sales", "latest_deliveries", "decode_deliveries", "sale_lines", "menu_items", "WIDE",
]
