"""Data-quality jobs: undecodable payloads, source rules, repeated keys, orphans and a summary.

Each job returns one row per violation, keyed by the record that breaks the
rule, so a monitoring table can count them and a load can quarantine them.
All checks are joins and grouped counts over whole tables; none collects rows.
Checks run together can be given the latest order documents (``orders``) and the
latest value of each delivery (``deliveries``), so that these are found once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions.timefmt import SECONDS_FORMAT, round_to_second
from tallyline.operators.quality import orphan_rows, rule_violations, unique_violations
from tallyline.plans import staging
from tallyline.plans.detail import BONUS_TRANSACTION, latest_deliveries, sale_lines
from tallyline.schemas import ORDER_DOCS, RESTAURANT_DOCS, USER_DOCS
from tallyline.sources.tables import SourceTables


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def quarantined_payloads(sources: SourceTables) -> DataFrame:
    """Outbox events and feed records whose JSON cannot be decoded to the expected shape."""
    events = (staging.event_reasons(sources.bonus_outbox()).where(F.col("reason").isNotNull())
              .select(F.lit("bonus_outbox").alias("source_table"), F.col("id").cast("string").alias("record_key"),
                      "reason"))
    couriers = staging.feed_quarantine(sources.courier_feed(), "courier_feed")
    deliveries = staging.feed_quarantine(sources.delivery_feed(), "delivery_feed", staging.DELIVERY_NUMBERS)
    return _union([events, couriers, deliveries]).distinct()


def latest_orders(sources: SourceTables) -> DataFrame:
    """The latest version of each order document, as the checks read it."""
    return staging.latest_documents(sources.order_docs(), ORDER_DOCS).select("object_id", "object_doc")


def _latest_deliveries(sources: SourceTables) -> DataFrame:
    return latest_deliveries(staging.feed_values(sources.delivery_feed(), staging.DELIVERY_NUMBERS))


def source_rule_violations(sources: SourceTables, orders: DataFrame | None = None) -> DataFrame:
    """Raw rows breaking a staging rule: ranks, users' latest versions, orders, menus."""
    ranks = staging.rank_violations(sources.bonus_ranks())
    users = staging.latest_documents(sources.user_docs(), USER_DOCS)
    user_rules = rule_violations(users, F.col("object_id"), {
        "user_login_required": F.col("object_doc.login").isNotNull(),
        "user_name_required": F.col("object_doc.name").isNotNull(),
    }).select(F.lit("user_docs").alias("source_table"), "record_key", "rule")
    orders = orders if orders is not None else latest_orders(sources)
    order_rules = rule_violations(orders, F.col("object_id"), {
        "order_statuses_present": F.size(F.coalesce(F.col("object_doc.statuses"), F.array())) > 0,
    }).select(F.lit("order_docs").alias("source_table"), "record_key", "rule")
    restaurants = staging.latest_documents(sources.restaurant_docs(), RESTAURANT_DOCS)
    menu_rules = rule_violations(restaurants, F.col("object_id"), {
        "menu_price_non_negative": ~F.exists(F.coalesce(F.col("object_doc.menu"), F.array()),
                                             lambda item: F.coalesce(item["price"] < 0, F.lit(False))),
    }).select(F.lit("restaurant_docs").alias("source_table"), "record_key", "rule")
    return _union([ranks, user_rules, order_rules, menu_rules]).distinct()


def unique_key_violations(sources: SourceTables, orders: DataFrame | None = None,
                          deliveries: DataFrame | None = None) -> DataFrame:
    """Natural keys that repeat where the warehouse needs them unique."""
    bonus_users = unique_violations(sources.bonus_users(), F.col("order_user_id"), "bonus_user_order_user")
    latest = deliveries if deliveries is not None else _latest_deliveries(sources)
    per_order = unique_violations(latest, F.col("order_id"), "delivery_per_order", counted=F.col("delivery_id"))
    orders = orders if orders is not None else latest_orders(sources)
    second = F.date_format(round_to_second(F.col("object_doc.date")), SECONDS_FORMAT)
    order_second = unique_violations(orders, second, "order_second", counted=F.col("object_id"))
    statuses = F.coalesce(F.col("object_doc.statuses"), F.array())
    top = F.array_max(F.transform(statuses, lambda s: s["dttm"]))
    ties = F.size(F.filter(statuses, lambda s: s["dttm"] == top))
    status_tie = (orders.select(F.col("object_id").alias("key_value"), ties.cast("long").alias("n"))
                  .where(F.col("n") > 1).select(F.lit("latest_status_tie").alias("check"), "key_value", "n"))
    menus = (sources.restaurant_docs().select("_id", F.explode("menu").alias("item"))
             .select(F.col("_id").alias("restaurant"), F.col("item._id").alias("product")))
    many_menus = unique_violations(menus, F.col("product"), "product_on_many_menus", counted=F.col("restaurant"))
    lines = sale_lines(sources.bonus_outbox())
    repeat = unique_violations(lines, F.concat(F.col("event_id").cast("string"), F.lit("/"), "product_key"),
                               "sale_product_repeat")
    return _union([bonus_users, per_order, order_second, status_tie, many_menus, repeat])


def orphan_references(sources: SourceTables, orders: DataFrame | None = None,
                      deliveries: DataFrame | None = None) -> DataFrame:
    """Non-null references whose parent does not exist in the sources."""
    orders = orders if orders is not None else latest_orders(sources)
    users = sources.user_docs()
    restaurants = sources.restaurant_docs()
    menu_items = restaurants.select(F.explode("menu").alias("item")).select(F.col("item._id").alias("product"))
    items = orders.select("object_id", F.explode("object_doc.order_items").alias("item"))
    events = sources.bonus_outbox().where(F.col("event_type") == F.lit(BONUS_TRANSACTION))
    events = staging.event_reasons(events).where(F.col("reason").isNull())
    sale_orders = events.select("id", F.try_variant_get(F.col("v"), "$.order_id", "string").alias("order_id"))
    latest = deliveries if deliveries is not None else _latest_deliveries(sources)
    couriers = staging.feed_values(sources.courier_feed()).select(
        F.try_variant_get(F.parse_json(F.col("data")), "$._id", "string").alias("courier"))
    order_ids = sources.order_docs().select("_id")
    parts = [
        orphan_rows(orders, F.col("object_id"), F.col("object_doc.user.id"), users, "_id", "order_user"),
        orphan_rows(orders, F.col("object_id"), F.col("object_doc.restaurant.id"), restaurants, "_id",
                    "order_restaurant"),
        orphan_rows(items, F.col("object_id"), F.col("item.id"), menu_items, "product", "order_item_product"),
        orphan_rows(sale_orders, F.col("id"), F.col("order_id"), order_ids, "_id", "sale_order"),
        orphan_rows(latest, F.col("delivery_id"), F.col("order_id"), order_ids, "_id", "delivery_order"),
        orphan_rows(latest, F.col("delivery_id"), F.col("courier_id"), couriers, "courier", "delivery_courier"),
        orphan_rows(sources.bonus_users(), F.col("id"), F.col("order_user_id"), users, "_id",
                    "bonus_user_order_user"),
    ]
    return _union(parts)


DETAIL_RULE_TABLES = ("dm_orders", "fct_product_sales", "dm_deliveries", "fct_delivery")


def summarize(named: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """``check_job, rule, violations``: violations per rule of each job; rules never broken are absent."""
    parts = [df.groupBy(F.col(rule_col).alias("rule")).agg(F.count(F.lit(1)).cast("long").alias("violations"))
             .select(F.lit(job).alias("check_job"), "rule", "violations")
             for job, (df, rule_col) in named.items()]
    return _union(parts)
