"""Results kept by day or month that combine into longer periods without the source rows.

Distinct customers are kept as bitmaps: a day's bitmap has a bit for each
customer of a restaurant, and the union of the days' bitmaps counts a week, a
month or a year exactly. Distributions are kept as quantile sketches, which
merge the same way within a small error of rank.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions.timefmt import parse_wall_clock
from tallyline.operators.keys import assign_ids
from tallyline.plans.staging import text_fields

PERIODS = ("day", "week", "month", "year")

# Sketch size: with 800 the error of rank is about a third of a point, far below the two points allowed.
SKETCH_SIZE = 800
PERCENTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def daily_reach(orders: DataFrame) -> DataFrame:
    """Orders, new customers and a bitmap of the customers, per restaurant and day.

    ``orders`` has ``restaurant_key``, ``user_key`` and ``order_date``. Customers are
    numbered restaurant by restaurant, so those of one restaurant lie side by
    side and share few bitmaps of 32,768 bits. A row stands for one restaurant,
    day and bitmap; orders without a customer have a row without one.
    """
    placed = orders.where(F.col("restaurant_key").isNotNull()).select("restaurant_key", "user_key", F.to_date("order_date").alias("day"))
    customers = (placed.where(F.col("user_key").isNotNull()).groupBy("restaurant_key", "user_key")
                 .agg(F.min("day").alias("first_day")))
    numbered = assign_ids(customers, ["restaurant_key", "user_key"], id_col="customer")
    counted = placed.groupBy("restaurant_key", "user_key", "day").agg(F.count("*").alias("orders"))
    known = counted.join(numbered, ["restaurant_key", "user_key"], "left")
    return (known.groupBy("restaurant_key", "day", F.expr("bitmap_bucket_number(customer)").alias("bucket"))
            .agg(F.sum("orders").alias("orders"), F.count_if(F.col("day") == F.col("first_day")).alias("new_customers"),
                 F.expr("bitmap_construct_agg(bitmap_bit_position(customer))").alias("customers")))


def reach_by_period(daily: DataFrame, periods: tuple[str, ...] = PERIODS) -> DataFrame:
    """Orders, customers and new customers per restaurant and period, from what ``daily_reach`` keeps."""
    starts = F.explode(F.array(*[F.struct(F.lit(p).alias("period"), F.trunc("day", p).alias("period_start")) if p != "day"
                                 else F.struct(F.lit(p).alias("period"), F.col("day").alias("period_start"))
                                 for p in periods])).alias("p")
    return (daily.select("*", starts).groupBy("restaurant_key", "p.period", "p.period_start", "bucket")
            .agg(F.sum("orders").alias("orders"), F.sum("new_customers").alias("new_customers"),
                 F.expr("bitmap_count(bitmap_or_agg(customers))").alias("customers"))
            .groupBy("restaurant_key", "period", "period_start")
            .agg(*[F.sum(c).alias(c) for c in ("orders", "customers", "new_customers")]))


def courier_measures(paid: DataFrame, latest_values: DataFrame) -> DataFrame:
    """One row per paid delivery and measure that has a value: rating, order amount and minutes to the door.

    ``paid`` are the statement lines of ``marts.courier_delivery_fees``;
    ``latest_values`` has each delivery's ``delivery_key`` and latest JSON text ``data``.
    """
    times = latest_values.select("delivery_key", text_fields(F.try_parse_json("data"), ("order_ts",))["order_ts"].alias("ordered"))
    seconds = F.expr("timestampdiff(MICROSECOND, order_ts, delivery_ts)") / 1e6
    measures = F.array(*[F.struct(F.lit(name).alias("measure"), value.cast("double").alias("value")) for name, value in {
        "rate": F.col("rate"), "sum": F.col("sum"), "minutes": seconds / 60}.items()])
    return (paid.join(times.withColumn("order_ts", parse_wall_clock(F.col("ordered"))), "delivery_key", "left")
            .select("id_courier", F.trunc("delivery_ts", "month").alias("month"), F.explode(measures).alias("m"))
            .select("id_courier", "month", "m.measure", "m.value").where(F.col("value").isNotNull()))


def monthly_distributions(measures: DataFrame) -> DataFrame:
    """A sketch and a count of the values per courier, month and measure."""
    return (measures.groupBy("id_courier", "month", "measure")
            .agg(F.count("*").alias("deliveries"), F.expr(f"kll_sketch_agg_double(value, {SKETCH_SIZE})").alias("sketch")))


def percentiles_by_period(monthly: DataFrame) -> DataFrame:
    """Percentiles per courier, period and measure; years are merged from their months."""
    starts = F.explode(F.array(*[F.struct(F.lit(p).alias("period"), F.trunc("month", p).alias("period_start"))
                                 for p in ("month", "year")])).alias("p")
    merged = (monthly.select("*", starts).groupBy("id_courier", "p.period", "p.period_start", "measure")
              .agg(F.sum("deliveries").alias("deliveries"), F.expr(f"kll_merge_agg_double(sketch, {SKETCH_SIZE})").alias("sketch")))
    return merged.select("id_courier", "period", "period_start", "measure", "deliveries",
                         *[F.expr(f"kll_sketch_get_quantile_double(sketch, {share}D)").alias(name)
                           for name, share in PERCENTILES.items()])
