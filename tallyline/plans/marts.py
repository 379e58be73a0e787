"""Marts: the daily restaurant settlement and the monthly courier payout.

Both aggregate in two steps that Spark runs with map-side partial
aggregation, so a restaurant or courier with a large share of the rows only
adds partial rows per task, never one oversized group in one task. Money is
summed exactly as decimals and rounded half up to cents once, at the end;
a total that does not fit the mart's precision fails the job.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions.money import (
    COURIER_TIP_SHARE, DEFAULT_FEE_TIERS, PROCESSING_FEE_SHARE, cents, mean_half_up, tiered_fee,
)
from tallyline.plans.detail import CLOSED

SETTLEMENT_COLUMNS = ["restaurant_key", "restaurant_id", "restaurant_name", "settlement_date", "orders_count",
                      "orders_total_sum", "orders_bonus_payment_sum", "orders_bonus_granted_sum",
                      "order_processing_fee", "restaurant_reward_sum"]
PAYOUT_COLUMNS = ["id_courier", "courier_id", "courier_name", "settlement_year", "settlement_month", "orders_count",
                  "orders_total_sum", "rate_avg", "order_processing_fee", "courier_order_sum", "courier_tips_sum",
                  "courier_reward_sum"]


@dataclass
class Mart:
    """Mart rows and the rows breaking the mart rules (``mart, record_key, rule``)."""

    rows: DataFrame
    violations: DataFrame


# ---------------------------------------------------------------- settlement

def settlement_groups(fct_product_sales: DataFrame, dm_orders: DataFrame, dm_restaurants: DataFrame,
                      fee_share=PROCESSING_FEE_SHARE) -> DataFrame:
    """Every settlement group, before the mart rules are applied."""
    closed = dm_orders.where(F.col("order_status") == F.lit(CLOSED)).select(
        F.col("id").alias("order_id"), F.to_date("order_ts").alias("settlement_date"))
    lines = fct_product_sales.select("order_id", "restaurant_key", "total_sum", "bonus_payment", "bonus_grant")
    per_order = (lines.join(closed, "order_id")
                 .groupBy("restaurant_key", "settlement_date", "order_id")
                 .agg(F.sum("total_sum").alias("total"), F.sum("bonus_payment").alias("paid"),
                      F.sum("bonus_grant").alias("granted")))
    per_day = (per_order.groupBy("restaurant_key", "settlement_date")
               .agg(F.count(F.lit(1)).alias("orders_count"), F.sum("total").alias("total"),
                    F.sum("paid").alias("paid"), F.sum("granted").alias("granted")))
    fee = F.lit(fee_share) * F.col("total")
    restaurants = dm_restaurants.select(F.col("restaurant_id").alias("restaurant_key"),
                                        F.col("id").cast("string").alias("restaurant_id"), "restaurant_name")
    return (per_day.join(restaurants, "restaurant_key", "left")
            .select("restaurant_key", "restaurant_id", "restaurant_name", "settlement_date",
                    F.col("orders_count").cast("int").alias("orders_count"),
                    cents(F.col("total")).alias("orders_total_sum"),
                    cents(F.col("paid")).alias("orders_bonus_payment_sum"),
                    cents(F.col("granted")).alias("orders_bonus_granted_sum"),
                    cents(fee).alias("order_processing_fee"),
                    cents(F.col("total") - F.col("paid") - fee).alias("restaurant_reward_sum")))


def settlement_violations(groups: DataFrame) -> DataFrame:
    """Settlement groups with a negative amount, and those with a negative reward."""
    money = ["orders_total_sum", "orders_bonus_payment_sum", "orders_bonus_granted_sum", "order_processing_fee",
             "restaurant_reward_sum"]
    any_negative = F.lit(False)
    for m in money:
        any_negative = any_negative | F.coalesce(F.col(m) < 0, F.lit(False))
    key = F.concat_ws("/", "restaurant_key", F.date_format("settlement_date", "yyyy-MM-dd")).alias("record_key")
    rules = F.array_compact(F.array(
        F.when(any_negative, F.lit("settlement_amounts_non_negative")),
        F.when(F.coalesce(F.col("restaurant_reward_sum") < 0, F.lit(False)), F.lit("settlement_reward_non_negative"))))
    return (groups.select(key, rules.alias("rules")).where(F.size("rules") > 0)
            .select(F.lit("dm_settlement_report").alias("mart"), "record_key", F.explode("rules").alias("rule")))


def settlement_report(fct_product_sales: DataFrame, dm_orders: DataFrame, dm_restaurants: DataFrame,
                      fee_share=PROCESSING_FEE_SHARE) -> Mart:
    """Daily settlement per restaurant over closed orders; groups breaking a rule are held back.

    Sales lines are grouped by the restaurant of the product sold (not of the
    order) and the calendar date of the order time.
    """
    groups = settlement_groups(fct_product_sales, dm_orders, dm_restaurants, fee_share)
    money = ["orders_total_sum", "orders_bonus_payment_sum", "orders_bonus_granted_sum", "order_processing_fee",
             "restaurant_reward_sum"]
    ok = F.lit(True)
    for m in money:
        ok = ok & F.coalesce(F.col(m) >= 0, F.lit(True))
    return Mart(groups.where(ok).select(*SETTLEMENT_COLUMNS), settlement_violations(groups))


# ---------------------------------------------------------------- courier payout

def paid_deliveries(fct_delivery: DataFrame, dm_deliveries: DataFrame, tiers=DEFAULT_FEE_TIERS) -> DataFrame:
    """Every delivery fact with its courier, month and tiered fee (unknown couriers included)."""
    deliveries = dm_deliveries.select(F.col("id").alias("delivery_id"), "courier_id", "delivery_ts")
    return (fct_delivery.join(deliveries, "delivery_id")
            .select("delivery_key", "courier_id", "delivery_ts", "sum", "rate", "tip_sum",
                    F.year("delivery_ts").alias("settlement_year"), F.month("delivery_ts").alias("settlement_month"),
                    tiered_fee(F.col("rate"), F.col("sum"), tiers).alias("fee")))


def payout_violations(paid: DataFrame, dm_courier: DataFrame) -> DataFrame:
    """Deliveries whose courier is unknown or whose time is missing."""
    known = dm_courier.select(F.col("id").alias("courier_id"), F.lit(True).alias("_known"))
    checked = paid.join(known, "courier_id", "left")
    rules = F.array_compact(F.array(
        F.when(F.col("_known").isNull(), F.lit("payout_courier_known")),
        F.when(F.col("delivery_ts").isNull(), F.lit("payout_month_known"))))
    return (checked.select(F.col("delivery_key").alias("record_key"), rules.alias("rules"))
            .where(F.size("rules") > 0)
            .select(F.lit("courier_payouts").alias("mart"), "record_key", F.explode("rules").alias("rule")))


def payable(paid: DataFrame, dm_courier: DataFrame) -> DataFrame:
    """Deliveries that count towards a payout: known courier and a delivery time."""
    couriers = dm_courier.select(F.col("id").alias("courier_id"), "id_courier", F.col("name").alias("courier_name"))
    return paid.where(F.col("delivery_ts").isNotNull()).join(couriers, "courier_id")


def courier_delivery_fees(fct_delivery: DataFrame, dm_deliveries: DataFrame, dm_courier: DataFrame,
                          tiers=DEFAULT_FEE_TIERS, tip_share=COURIER_TIP_SHARE) -> DataFrame:
    """Statement lines behind each payout: every paid delivery with its fee and reward."""
    lines = payable(paid_deliveries(fct_delivery, dm_deliveries, tiers), dm_courier)
    return lines.select(
        "delivery_key", "id_courier", F.col("settlement_year").cast("int").alias("settlement_year"),
        F.col("settlement_month").cast("int").alias("settlement_month"), "delivery_ts", "sum", "rate", "tip_sum",
        "fee", cents(F.col("fee") + F.lit(tip_share) * F.col("tip_sum"), 10).alias("reward"))


def courier_payouts(fct_delivery: DataFrame, dm_deliveries: DataFrame, dm_courier: DataFrame,
                    tiers=DEFAULT_FEE_TIERS, fee_share=PROCESSING_FEE_SHARE, tip_share=COURIER_TIP_SHARE) -> Mart:
    """Monthly payout per courier over every delivery fact, cancelled orders included."""
    paid = paid_deliveries(fct_delivery, dm_deliveries, tiers)
    good = paid.where(F.col("delivery_ts").isNotNull() & F.col("courier_id").isNotNull())
    monthly = (good.groupBy("courier_id", "settlement_year", "settlement_month")
               .agg(F.count(F.lit(1)).alias("n"), F.sum("sum").alias("total"), F.sum("rate").alias("rates"),
                    F.sum("fee").alias("fees"), F.sum("tip_sum").alias("tips")))
    couriers = dm_courier.select(F.col("id").alias("courier_id"), "id_courier", F.col("name").alias("courier_name"))
    total = F.col("total").cast("decimal(38,0)")
    tips = F.col("tips").cast("decimal(38,0)")
    rows = (monthly.join(couriers, "courier_id")
            .select("id_courier", "courier_id", "courier_name",
                    F.col("settlement_year").cast("int").alias("settlement_year"),
                    F.col("settlement_month").cast("int").alias("settlement_month"),
                    F.col("n").cast("int").alias("orders_count"),
                    cents(total, 10).alias("orders_total_sum"),
                    mean_half_up(F.col("rates"), F.col("n")).alias("rate_avg"),
                    cents(F.lit(fee_share) * total, 10).alias("order_processing_fee"),
                    cents(F.col("fees"), 10).alias("courier_order_sum"),
                    cents(tips, 10).alias("courier_tips_sum"),
                    cents(F.col("fees") + F.lit(tip_share) * tips, 10).alias("courier_reward_sum")))
    return Mart(rows.select(*PAYOUT_COLUMNS), payout_violations(paid, dm_courier))


def delivery_fees(fct_delivery: DataFrame, tiers=DEFAULT_FEE_TIERS) -> DataFrame:
    """The tiered fee of every delivery fact."""
    return fct_delivery.select("delivery_key", "rate", "sum", tiered_fee(F.col("rate"), F.col("sum"), tiers).alias("fee"))
