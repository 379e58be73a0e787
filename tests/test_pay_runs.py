"""Pay runs against the payouts over what each run knows."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from tallyline import jobs


def payouts(spark, folder: str, cutoff: dt.datetime | None) -> dict:
    refresh = jobs.new_refresh(spark, folder, cutoff=cutoff)
    refresh.run_staging(["couriers", "deliveries"], strict=True)
    refresh.run_detail(["fct_delivery"])
    refresh.run_marts(["courier_payouts"])
    return {(r.id_courier, r.settlement_year, r.settlement_month): r.courier_reward_sum
            for r in refresh.wh.read("cdm", "courier_payouts").collect()}


def test_runs_add_up_to_the_payouts_known_at_each_time(spark, small_dir):
    ledger = jobs.courier_pay_runs(spark, small_dir).collect()
    assert any(r.due < 0 for r in ledger) or any(r.paid_before for r in ledger)
    assert all(r.earned == r.paid_before + r.due and r.due for r in ledger)
    for run in (dt.date(2025, 2, 1), None):
        paid = defaultdict(int)
        for r in ledger:
            if run is None or r.run_date <= run:
                paid[r.id_courier, r.settlement_year, r.settlement_month] += r.due
        known = run and dt.datetime.combine(run, dt.time()) - dt.timedelta(microseconds=1)
        assert {k: v for k, v in paid.items() if v} == payouts(spark, small_dir, known)
