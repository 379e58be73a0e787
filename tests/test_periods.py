"""Daily and monthly results that combine into longer periods."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from tallyline import jobs
from tallyline.plans import periods

STARTS = {
    "day": lambda d: d, "week": lambda d: d - dt.timedelta(days=d.weekday()),
    "month": lambda d: d.replace(day=1), "year": lambda d: d.replace(month=1, day=1),
}


def test_reach_of_every_period_is_exact(spark):
    pick = random.Random(2)
    first = dt.datetime(2023, 11, 20, 23, 30)
    orders = [(pick.choice(["r1", "r1", "r1", "r2", None]), pick.choice([f"u{pick.randint(0, 60)}", None]),
               first + dt.timedelta(hours=pick.randint(0, 2400))) for _ in range(3000)]
    orders += orders[:50]
    expected = defaultdict(lambda: [0, set(), 0])
    first_day = {}
    for restaurant, user, at in orders:
        if restaurant and user:
            first_day[restaurant, user] = min(at.date(), first_day.get((restaurant, user), at.date()))
    for restaurant, user, at in orders:
        for period, start in STARTS.items():
            if restaurant:
                group = expected[restaurant, period, start(at.date())]
                group[0] += 1
                group[1] |= {user} - {None}
    for (restaurant, _), day in first_day.items():
        for period, start in STARTS.items():
            expected[restaurant, period, start(day)][2] += 1
    frame = spark.createDataFrame(orders, "restaurant_key string, user_key string, order_date timestamp_ntz")
    got = periods.reach_by_period(periods.daily_reach(frame)).collect()
    assert {(r.restaurant_key, r.period, r.period_start): (r.orders, r.customers, r.new_customers) for r in got} == {
        key: (n, len(users), new) for key, (n, users, new) in expected.items()}


def test_percentiles_stay_within_two_points_of_rank(spark):
    pick = random.Random(4)
    values = [("c1", dt.date(2024, 1 + i % 12, 1), "sum", float(int(pick.paretovariate(1) * 100))) for i in range(60_000)]
    values += [("c2", dt.date(2024, 3, 1), "rate", 4.0)]
    monthly = periods.monthly_distributions(spark.createDataFrame(values, "id_courier string, month date, measure string, value double"))
    rows = periods.percentiles_by_period(monthly).collect()
    assert len(rows) == 12 + 1 + 2
    assert sum(r.deliveries for r in rows if r.period == "month") == sum(r.deliveries for r in rows if r.period == "year")
    for r in rows:
        group = [v for c, m, _, v in values if c == r.id_courier and (r.period == "year" or m == r.period_start)]
        for share, found in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            assert found in group
            assert sum(v <= found for v in group) >= (share - 0.02) * len(group)
            assert sum(v >= found for v in group) >= (1 - share - 0.02) * len(group)


def test_jobs_on_the_source_tables(spark, small_dir):
    reach = jobs.restaurant_customer_reach(spark, small_dir).collect()
    closed = jobs.reports.closed_orders(jobs.SourceTables(spark, small_dir).order_docs()).where("restaurant_key is not null").count()
    assert {p: sum(r.orders for r in reach if r.period == p) for p in STARTS} == dict.fromkeys(STARTS, closed)
    payouts = jobs.courier_payouts(spark, small_dir).collect()
    rated = jobs.courier_percentiles(spark, small_dir).where("period = 'month' and measure = 'rate'").collect()
    assert {(r.id_courier, r.period_start.year, r.period_start.month): r.deliveries for r in rated} == {
        (p.id_courier, p.settlement_year, p.settlement_month): p.orders_count for p in payouts}
