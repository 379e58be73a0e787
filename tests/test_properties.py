"""Property tests: money rules against plain decimal arithmetic, ids against ranks."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyline.functions.money import DEFAULT_FEE_TIERS, mean_half_up, tiered_fee
from tallyline.operators.keys import assign_ids

rates = st.decimals(min_value=Decimal("0"), max_value=Decimal("5"), places=2)
amounts = st.decimals(min_value=Decimal("0"), max_value=Decimal("99999"), places=2)


def expected_fee(rate: Decimal, amount: Decimal) -> Decimal:
    tier = [t for t in DEFAULT_FEE_TIERS if t.lower is None or rate >= t.lower][-1]
    return max(tier.share * amount, tier.floor).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(rates, amounts), min_size=1, max_size=40))
def test_fee_matches_decimal_arithmetic(spark, pairs):
    df = spark.createDataFrame(pairs, "rate decimal(10,2), amount decimal(10,2)")
    got = [r[0] for r in df.select(tiered_fee(F.col("rate"), F.col("amount"))).collect()]
    assert got == [expected_fee(r, a) for r, a in pairs]


@settings(max_examples=10, deadline=None)
@given(st.lists(st.lists(st.integers(min_value=1, max_value=5), min_size=1, max_size=30), min_size=1, max_size=10))
def test_mean_is_rounded_once_half_up(spark, groups):
    rows = [(sum(g), len(g)) for g in groups]
    df = spark.createDataFrame(rows, "total long, n long")
    got = [r[0] for r in df.select(mean_half_up(F.col("total"), F.col("n"))).collect()]
    want = [(Decimal(t) / Decimal(n)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP) for t, n in rows]
    assert got == want


@settings(max_examples=8, deadline=None)
@given(st.sets(st.text(alphabet="abcxyzЖ0", min_size=1, max_size=6), min_size=1, max_size=60),
       st.integers(min_value=1, max_value=7), st.integers(min_value=0, max_value=1000))
def test_ids_are_ranks_whatever_the_buckets(spark, keys, buckets, start):
    df = spark.createDataFrame([(k,) for k in keys], "key string").repartition(3)
    got = {r.key: r.id for r in assign_ids(df, ["key"], start=start, buckets=buckets).collect()}
    ordered = sorted(keys, key=lambda k: k.encode("utf-8"))
    assert got == {k: start + i + 1 for i, k in enumerate(ordered)}
