"""Money expressions: fees, exact sums and report rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Surcharge the customer pays on credit-card orders of platform two.
CREDIT_SURCHARGE_RATE = 4 / 100
# Commission platform two keeps on every order.
PLATFORM_COMMISSION_RATE = 8 / 100

# Sums are taken in decimal so that they do not depend on the order in which
# partitions are combined.
MONEY = "decimal(20,6)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def credit_surcharge(total, method, rate: float = CREDIT_SURCHARGE_RATE, credit_name: str = "CREDITO") -> Column:
    """Amount paid: ``total + total * rate`` when the normalised method is credit."""
    t = _col(total)
    return F.when(_col(method) == F.lit(credit_name), t + t * F.lit(rate)).otherwise(t)


def platform_commission(total, rate: float = PLATFORM_COMMISSION_RATE) -> Column:
    """Platform commission on the total before surcharge, not rounded."""
    return _col(total) * F.lit(rate)


def exact_sum(c) -> Column:
    """Sum of a money column, skipping nulls; null when every value is null."""
    return F.sum(_col(c).cast(MONEY)).cast("double")


def money_total(c) -> Column:
    """Sum of a money column, skipping nulls; 0 when every value is null."""
    return F.coalesce(exact_sum(c), F.lit(0.0))


def round_half_even(x, digits: int = 2) -> Column:
    """Round a double the way report tables do: scale, round half to even, scale back."""
    scale = float(10**digits)
    return F.rint(_col(x) * F.lit(scale)) / F.lit(scale)


def safe_ratio(numerator, denominator) -> Column:
    """``numerator / denominator``, 0 when the denominator is 0 or null."""
    return F.coalesce(F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double")), F.lit(0.0))
