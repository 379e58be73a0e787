"""Monthly pay runs: what is newly earned, and corrections to months that were already paid.

A run on the first of a month knows the records fetched before it. A delivery's
reward is exact to the cent, so what a courier has earned is a plain sum, and
each run only has to book what changed: the new value of a delivery less the one
it replaces. All runs come out of one pass over the feeds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.functions.money import COURIER_TIP_SHARE, cents, tiered_fee, whole
from tallyline.plans import staging
from tallyline.plans.detail import decode_couriers, decode_deliveries

MONEY = "decimal(10,2)"


def first_run_after(fetched: Column) -> Column:
    """The first run that knows a record: the start of the month after its fetch."""
    return F.add_months(F.trunc(fetched, "month"), 1)


def delivery_rewards(delivery_feed: DataFrame) -> DataFrame:
    """Each delivery's reward from one run until the next run that knows a newer record of it."""
    good = staging.decode_feed(delivery_feed, staging.DELIVERY_NUMBERS).where(F.col("reason").isNull())
    values = decode_deliveries(good.select("data", F.col("fetch_ts").alias("load_ts"), F.col("fetch_ts").alias("update_ts")))
    fields = ["courier_id", "delivery_ts", "rate", "sum", "tip_sum"]
    latest = (values.where(F.col("delivery_id").isNotNull())
              .groupBy("delivery_id", first_run_after(F.col("update_ts")).alias("run_date"))
              .agg(F.max(F.struct("update_ts", "data", *fields)).alias("w")))
    until = F.lead("run_date").over(Window.partitionBy("delivery_id").orderBy("run_date"))
    known = latest.select("delivery_id", "run_date", until.alias("until"), *[F.col(f"w.{f}").alias(f) for f in fields])
    complete = F.forall(F.array("rate", "sum", "tip_sum"), lambda v: v.isNotNull()) & F.col("delivery_ts").isNotNull()
    reward = tiered_fee(whole(F.col("rate")), whole(F.col("sum"))) + F.lit(COURIER_TIP_SHARE) * whole(F.col("tip_sum"))
    return known.where(complete).select(
        "delivery_id", "run_date", "until", F.col("courier_id").alias("id_courier"),
        F.year("delivery_ts").alias("settlement_year"), F.month("delivery_ts").alias("settlement_month"),
        cents(reward, 10).alias("reward"))


def known_couriers(courier_feed: DataFrame) -> DataFrame:
    """Each courier and the first run that knows them."""
    couriers = decode_couriers(staging.feed_values(courier_feed)).where(F.col("id_courier").isNotNull())
    return couriers.groupBy("id_courier").agg(first_run_after(F.min("load_ts")).alias("known_from"))


def unknown_courier_violations(rewards: DataFrame, couriers: DataFrame) -> DataFrame:
    """Deliveries that no run pays, since their courier never appears in the list."""
    return (rewards.where(F.col("until").isNull()).join(couriers, "id_courier", "left_anti")
            .select(F.lit("courier_payouts").alias("mart"), F.col("delivery_id").alias("record_key"),
                    F.lit("payout_courier_known").alias("rule")))


def pay_ledger(rewards: DataFrame, couriers: DataFrame) -> DataFrame:
    """One row per run, courier and settlement month whose earnings changed since the run before."""
    paid = (rewards.join(couriers, "id_courier").withColumn("start", F.greatest("run_date", "known_from"))
            .where(F.col("until").isNull() | (F.col("start") < F.col("until"))))
    bookings = F.array_compact(F.array(
        F.struct(F.col("start").alias("run_date"), F.col("reward").alias("due")),
        F.when(F.col("until").isNotNull(), F.struct(F.col("until").alias("run_date"), (-F.col("reward")).alias("due")))))
    group = ["id_courier", "settlement_year", "settlement_month"]
    changed = (paid.select(*group, F.explode(bookings).alias("b")).groupBy("b.run_date", *group)
               .agg(F.sum("b.due").cast(MONEY).alias("due")).where(F.col("due") != 0))
    earned = F.sum("due").over(Window.partitionBy(*group).orderBy("run_date")).cast(MONEY)
    return changed.withColumn("earned", earned).select(
        "run_date", *group, (F.col("earned") - F.col("due")).cast(MONEY).alias("paid_before"), "earned", "due")
