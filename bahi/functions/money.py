"""Exact decimal money arithmetic.

Percentages are multiplied by the decimal literal 0.01 instead of divided by
100, so a gross amount keeps all six of its decimals and never turns into a
double. Rounding is half-up, and happens only where a figure is stored or
reported.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from bahi.schemas import GROSS, MONEY, PCT

ONE_PERCENT = Decimal("0.01")
DEFAULT_PURCHASE_RATE = Decimal("18.00")
ZERO = Decimal("0.00")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c: str | Column) -> Column:
    """Cast to DECIMAL(18,2)."""
    return col(c).cast(MONEY)


def round_money(c: str | Column) -> Column:
    """Round half-up to 2 decimals and cast to DECIMAL(18,2)."""
    return F.round(col(c), 2).cast(MONEY)


def zero_money() -> Column:
    return F.lit(ZERO).cast(MONEY)


def pct_of(amount: str | Column, pct: str | Column) -> Column:
    """``amount x pct / 100``, exact."""
    return col(amount) * col(pct) * F.lit(ONE_PERCENT)


def gross(amount: str | Column, pct: str | Column) -> Column:
    """``amount x (1 + pct / 100)``, exact with six decimals; NULL when either is NULL."""
    return col(amount) * (F.lit(Decimal(1)) + col(pct) * F.lit(ONE_PERCENT))


def as_gross(c: Column) -> Column:
    """Cast an exact six-decimal amount to DECIMAL(38,6)."""
    return c.cast(GROSS)


def sum0(c: str | Column) -> Column:
    """Sum where NULLs add nothing and no rows give 0."""
    return F.coalesce(F.sum(col(c)), F.lit(0))


def bill_gst(basic: str | Column, pct: str | Column) -> Column:
    """GST of a bill: basic x pct / 100 rounded half-up when the rate is above 0, else 0."""
    return F.when(col(pct) > 0, round_money(pct_of(basic, pct))).otherwise(
        F.when(col(basic).isNotNull(), zero_money()))


def pct_literal(value) -> Column:
    return F.lit(Decimal(str(value))).cast(PCT)
