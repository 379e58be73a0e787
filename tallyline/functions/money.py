"""Exact money arithmetic: half-up rounding to cents and the tiered courier fee.

Money never passes through floating point. Amounts are decimals; rounding is
Spark's decimal ``round``, which rounds half away from zero, and the final cast
to the column's precision fails the job on overflow because ANSI mode is on.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType

# Amounts read from JSON text keep eight fraction digits before rounding.
WIDE = DecimalType(24, 8)


def amount(text: Column) -> Column:
    """A number from JSON text; text that holds none gives NULL, a number too large for WIDE fails the job."""
    return F.when(text.try_cast("decimal(38,10)").isNotNull(), text.cast(WIDE))


def cents(col: Column, precision: int = 14) -> Column:
    """Round half up to cents and store as decimal(precision, 2)."""
    return F.round(col, 2).cast(DecimalType(precision, 2))


def whole(col: Column) -> Column:
    """Round half away from zero to an integer (4.5 gives 5, 2500.5 gives 2501)."""
    return F.round(col.cast(WIDE), 0).cast(IntegerType())


def dec(value: str | int) -> Column:
    """An exact decimal literal."""
    return F.lit(Decimal(str(value)))


@dataclass(frozen=True)
class FeeTier:
    """Deliveries rated at least ``lower`` (and below the next tier) earn ``share`` of the amount, at least ``floor``."""

    lower: Decimal | None
    share: Decimal
    floor: Decimal


# Courier fee tiers by the delivery's rating: below 4 earns 5% with a floor of
# 100; from 4 up to 4.5, 7% and 150; from 4.5 up to 4.9, 8% and 175; from 4.9, 10% and 200.
DEFAULT_FEE_TIERS = (
    FeeTier(None, Decimal("0.05"), Decimal("100")),
    FeeTier(Decimal("4"), Decimal("0.07"), Decimal("150")),
    FeeTier(Decimal("4.5"), Decimal("0.08"), Decimal("175")),
    FeeTier(Decimal("4.9"), Decimal("0.10"), Decimal("200")),
)

# Share of the order total reported as the processing fee, and the share of tips a courier keeps.
PROCESSING_FEE_SHARE = Decimal("0.25")
COURIER_TIP_SHARE = Decimal("0.95")


def tiered_fee_exact(rate: Column, amount: Column, tiers=DEFAULT_FEE_TIERS) -> Column:
    """The unrounded fee: ``max(share * amount, floor)`` of the tier the rating falls in.

    A NULL rating or amount gives NULL (``greatest`` alone would return the floor).
    """
    rate_d = rate.cast(WIDE)
    amount_d = amount.cast(WIDE)
    ordered = sorted(tiers, key=lambda t: Decimal("-Infinity") if t.lower is None else t.lower)
    expr = None
    for i, tier in enumerate(ordered):
        upper = ordered[i + 1].lower if i + 1 < len(ordered) else None
        cond = F.lit(True)
        if tier.lower is not None:
            cond = cond & (rate_d >= F.lit(tier.lower))
        if upper is not None:
            cond = cond & (rate_d < F.lit(upper))
        value = F.greatest(F.lit(tier.share) * amount_d, F.lit(tier.floor).cast(WIDE))
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    guarded = F.when(rate.isNull() | amount.isNull(), F.lit(None))
    return guarded.otherwise(expr)


def tiered_fee(rate: Column, amount: Column, tiers=DEFAULT_FEE_TIERS, precision: int = 10) -> Column:
    """The courier fee of one delivery, rounded half up to cents."""
    return cents(tiered_fee_exact(rate, amount, tiers), precision)


def mean_half_up(total: Column, count: Column, scale: int = 2, precision: int = 3) -> Column:
    """Exact mean of integers rounded half up to ``scale`` places, in integer arithmetic.

    ``floor((2 * 10^scale * total + n) / (2n))`` is the half-up rounding of
    ``10^scale * total / n`` for non-negative totals, so the mean is rounded once.
    """
    factor = 10 ** scale
    exact = DecimalType(38, 0)
    scaled = (F.lit(2 * factor) * total.cast("long") + count.cast("long")).cast(exact)
    denominator = (F.lit(2) * count.cast("long")).cast(exact)
    # Subtracting the remainder first makes the division exact, so no rounding happens in it.
    units = (scaled - F.pmod(scaled, denominator)) / denominator
    return (units / F.lit(Decimal(factor))).cast(DecimalType(precision, scale))
